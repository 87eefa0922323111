"""Running totals and next values over groups of any size.

A window that adds up a whole group sorts it in one task. Here the rows of a group are added up in blocks first;
only the totals of the blocks follow one another in a window, and each block then runs on from the total before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(rows: DataFrame, keys: list[str], order: str, block: Column, value: str, into: str) -> DataFrame:
    """``rows`` with a column ``into``: the sum of ``value`` over the rows of the same ``keys`` that come earlier.

    Rows are in the order of the column ``order``, which tells them apart. ``block`` must never fall along that order.
    ``keys`` must not be null. ``rows`` is read twice.
    """
    parts = [*keys, "_block"]
    rows = rows.withColumn("_block", block)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*parts).agg(F.sum(value).alias("_sum"))
              .select(*parts, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("_before") + F.coalesce(F.sum(value).over(inside), F.lit(0))
    return rows.join(blocks, parts).withColumn(into, total).drop("_block", "_before")


def with_next(rows: DataFrame, key: str, order: str, block: Column, into: str) -> DataFrame:
    """``rows`` with a column ``into``: the next greater value of ``order`` among the rows of the same ``key``, else null.

    ``order`` tells the rows of a key apart, and ``block`` must never fall along it. ``rows`` is read twice.
    """
    rows = rows.withColumn("_block", block)
    blocks = (rows.groupBy(F.col(key).alias("_key"), F.col("_block").alias("_at")).agg(F.min(order).alias("_first"))
              .withColumn("_next", F.lead("_first").over(Window.partitionBy("_key").orderBy("_at"))))
    inside = F.lead(order).over(Window.partitionBy(key, "_block").orderBy(order))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col("_block").eqNullSafe(F.col("_at"))
    return (rows.withColumn("_inside", inside).join(blocks, same)
            .withColumn(into, F.coalesce("_inside", "_next")).drop("_block", "_inside", "_key", "_at", "_first", "_next"))

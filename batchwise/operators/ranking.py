"""Top-N helpers.

``top_n_per_group`` is ``row_number() <= n`` over a window. Spark rewrites that filter into a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards at most ``n`` rows
per group and a hot group never reaches one task whole.

``top_k`` is a global ``ORDER BY ... LIMIT k`` (``TakeOrderedAndProject``: each task keeps its
own ``k`` best rows) followed by numbering the ``k`` survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_positive(n: int, name: str = "N") -> int:
    if n is None or int(n) <= 0:
        raise ValueError(f"{name} must be a positive number, got {n!r}")
    return int(n)


def top_n_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order``; ``rank_col`` keeps the 1-based rank."""
    n = check_positive(n)
    window = Window.partitionBy(*group_cols).orderBy(*order)
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows of ``df`` in ``order``, numbered 1..k in ``rank_col``."""
    k = check_positive(k, "K")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def numbered(df: DataFrame, col: str, into: str) -> DataFrame:
    """``df`` with a column ``into``: whole numbers that rise with ``col``, so they can stand for its values in joins,
    groupings and comparisons. Values must differ. Numbers have gaps, and hold only once the result is stored."""
    return df.repartitionByRange(col).sortWithinPartitions(col).withColumn(into, F.monotonically_increasing_id())

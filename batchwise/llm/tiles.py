"""Comparing rows that share a key, in tiles of bounded size.

A key may be shared by two rows or by a third of a table. Keys of a single row are left out. Rows of
very common keys are dealt into parts, and each pair of parts meets in a tile of its own; so every two
rows of a key still meet exactly once, while no tile outgrows a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """``entries`` (key, id, ...) of keys with at least two rows, plus part, low and high.

    (key, low, high) names the tile. Rows there are of part low or high; when the two differ, only
    pairs across them belong to this tile.
    """
    side = F.ceil(F.col("n") / F.lit(tile_rows)).cast("int")
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key", side.alias("side"))
    dealt = (entries.join(shared, "key").withColumn("part", F.pmod(F.xxhash64("id"), F.col("side")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("side") - 1))))
    return (dealt.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("side", "other"))


def in_tiles(rows: DataFrame, *then: str) -> DataFrame:
    """Bring the rows of each tile together, ordered by the columns ``then``."""
    return rows.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", *then)


def each_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile at a time, from batches in the order of ``in_tiles``; single rows are left out."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        names = [np.asarray(batch.column(c)) for c in ("key", "low", "high")]
        changes = np.flatnonzero(np.logical_or.reduce([c[1:] != c[:-1] for c in names])) + 1
        cuts = [0, *changes.tolist(), batch.num_rows]
        for first, end in zip(cuts, cuts[1:]):
            name = tuple(c[first].item() for c in names)
            if name != last and waiting:
                yield from _joined(waiting)
                waiting = []
            last = name
            waiting.append(batch.slice(first, end - first))
    if waiting:
        yield from _joined(waiting)


def _joined(waiting: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(b.num_rows for b in waiting) > 1:
        yield pa.Table.from_batches(waiting).combine_chunks()

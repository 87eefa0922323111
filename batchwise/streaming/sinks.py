"""Idempotent micro-batch sinks for keyed running results, with compaction.

A streaming aggregate in ``update`` mode emits, per micro-batch, the keys whose values changed
with their full running values (Spark keeps the running state in its checkpointed state store).
``keyed_batches`` writes each micro-batch to its own ``deltas/batch_id=N`` folder, overwriting
that folder if the batch is replayed after a failure, so a restart never duplicates rows.

``read_current`` turns the folders into the current table: the latest value of each key.
``compact`` writes that table as a new ``snapshots/upto=N`` folder; later reads start from the
newest snapshot and only look at the delta folders written after it (partition pruning skips
the rest), so the cost of a read stays bounded however long the stream runs. Nothing is
overwritten or removed, so a compaction can run while the stream keeps writing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.sources import filesystem


def keyed_batches(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing micro-batch ``N`` to ``path/deltas/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/deltas/batch_id={batch_id}")
    return write


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """(last micro-batch, folder) of the newest snapshot that was written to the end."""
    root = f"{path.rstrip('/')}/snapshots"
    done = [(int(n.split("=", 1)[1].split("-")[0]), f"{root}/{n}") for n in filesystem.list_dirs(spark, root)
            if n.startswith("upto=") and filesystem.is_finished(spark, f"{root}/{n}")]
    return max(done) if done else None


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    names = filesystem.list_dirs(spark, f"{root}/deltas")
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def _merged(spark: SparkSession, root: str, keys: Sequence[str], upto: int | None,
            where: Column | None = None) -> DataFrame:
    """Latest row per key, among the rows that meet ``where``, from the newest snapshot and the deltas after it, up to ``upto``."""
    since, folder = _latest_snapshot(spark, root) or (None, None)
    parts = []
    if _batch_ids(spark, root):
        deltas = spark.read.parquet(f"{root}/deltas")
        if since is not None:
            deltas = deltas.where(F.col("batch_id") > since)
        if upto is not None:
            deltas = deltas.where(F.col("batch_id") <= upto)
        parts.append(deltas)
    if since is not None:
        snapshot = spark.read.parquet(folder)
        parts.append(snapshot.withColumn("batch_id", F.lit(since).cast("long")))
    if not parts:
        raise FileNotFoundError(f"no micro-batch has been written under {root}")
    stored = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    if where is not None:
        stored = stored.where(where)
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return stored.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of each key: the newest snapshot, updated by the later micro-batches."""
    return _merged(spark, path.rstrip("/"), keys, None)


def read_before(spark: SparkSession, path: str, keys: Sequence[str], batch_id: int,
                where: Column | None = None) -> DataFrame | None:
    """The latest row of each key before micro-batch ``batch_id``, also when that batch is replayed; None before the
    first. Fails when a snapshot already holds the batch, as its rows can't be taken out again.

    Only stored rows that meet ``where`` are moved and compared. If a row meets it, the later rows of its key must too."""
    root = path.rstrip("/")
    newest = _latest_snapshot(spark, root)
    if newest and newest[0] >= batch_id:
        raise RuntimeError(f"micro-batch {batch_id} is already part of {newest[1]}")
    if not newest and not any(number < batch_id for number in _batch_ids(spark, root)):
        return None
    return _merged(spark, root, keys, batch_id - 1, where)


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> str:
    """Write the current table as ``snapshots/upto=N``, N the last micro-batch it includes, and
    return that folder. Micro-batches written meanwhile stay in their delta folders; with no new
    micro-batch since the last compaction, the existing snapshot is returned. A snapshot whose write was
    cut off is passed over; the new one then lies beside it, as ``upto=N-1``, ``upto=N-2`` ..."""
    root = path.rstrip("/")
    batches = _batch_ids(spark, root)
    if not batches:
        raise FileNotFoundError(f"no micro-batch has been written under {root}")
    newest = _latest_snapshot(spark, root)
    if newest and newest[0] >= batches[-1]:
        return newest[1]
    target, attempt = f"{root}/snapshots/upto={batches[-1]}", 0
    while filesystem.exists(spark, target):
        attempt += 1
        target = f"{root}/snapshots/upto={batches[-1]}-{attempt}"
    _merged(spark, root, keys, batches[-1]).write.mode("errorifexists").parquet(target)
    return target

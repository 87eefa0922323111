"""Writers for text outputs: key/value lines, labelled reports, hash shards and per-region
folders.

Writers default to Spark's ``errorifexists`` mode, so an existing result is never overwritten
by accident; ``replace=True`` switches to ``overwrite`` for jobs that are rerun on one path.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.records import key_value_line, labelled_line
from batchwise.operators.ranking import check_positive
from batchwise.sources import filesystem


def save_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_lines(df: DataFrame, path: str, line: Column, replace: bool = False) -> None:
    """Write one text line per row of ``df``, rendered by the string column ``line``."""
    df.select(line.alias("value")).write.mode(save_mode(replace)).option("lineSep", "\n").text(path)


def write_key_values(df: DataFrame, path: str, key: str, value: str | None = None,
                     replace: bool = False) -> None:
    """``key<TAB>value`` lines, the key alone when the value is null; keys are written as
    stored, with no quoting, escaping or trimming."""
    write_lines(df, path, key_value_line(key, value), replace)


def write_labelled_records(df: DataFrame, path: str, layout: str,
                           columns: dict[str, str] | None = None, replace: bool = False) -> None:
    """One ``label=value, ...`` line per row in one of the report layouts."""
    write_lines(df, path, labelled_line(layout, columns), replace)


_PART = re.compile(r"^part-(\d+)")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(shard, at, lines): runs of sorted lines of one shard, compressed, with the place of the first."""
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns))
        runs = [(shard, list(run)) for shard, run in groupby(rows, itemgetter(0))]
        yield pa.RecordBatch.from_arrays([
            pa.array([shard for shard, _ in runs], pa.int32()), pa.array([run[0][1] for _, run in runs], pa.int64()),
            pa.array([zlib.compress("\n".join(line for *_, line in run).encode(), 1) for _, run in runs], pa.binary())],
            ["shard", "at", "lines"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(value): the lines of each run as one text, a few runs at a time."""
    for batch in batches:
        for lines in batch.column("lines"):
            yield pa.RecordBatch.from_arrays([pa.array([zlib.decompress(lines.as_py()).decode()], pa.string())], ["value"])


def sorted_runs(df: DataFrame, key: str, shards: int, line: Column) -> DataFrame:
    """(shard, at, lines): the rendered rows of ``df``, sorted by ``key`` inside each shard, in compressed runs of
    thousands of lines. ``at`` rises along a shard. All tasks share the sorting, however few the shards."""
    shard = F.pmod(F.hash(key), F.lit(shards)).alias("shard")
    rows = df.select(shard, F.col(key).alias("key"), F.coalesce(line, F.lit("")).alias("line"))
    return (rows.repartitionByRange("shard", "key").sortWithinPartitions("shard", "key")
            .select("shard", F.monotonically_increasing_id().alias("at"), "line")
            .mapInArrow(_packed, "shard int, at long, lines binary"))


def write_sharded(df: DataFrame, path: str, key: str, shards: int = 3,
                  line: Column | None = None, replace: bool = False) -> None:
    """Write exactly ``shards`` text files: rows are hash-partitioned by ``key`` so each key
    lands in one file, and every file is sorted by ``key`` in byte order. ``line`` renders a
    row (default: the ``value`` column). Shards that received no rows get an empty file.

    The few tasks that write the files only put compressed runs of sorted lines in order."""
    check_positive(shards, "shards")
    runs = sorted_runs(df, key, shards, line if line is not None else F.col("value"))
    laid_out = runs.repartitionById(shards, "shard").sortWithinPartitions("shard", "at").mapInArrow(_unpacked, "value string")
    laid_out.write.mode(save_mode(replace)).option("lineSep", "\n").text(path)
    fill_missing_shards(df.sparkSession, path, shards)


def fill_missing_shards(spark: SparkSession, path: str, shards: int) -> None:
    """Add an empty part file for every shard number below ``shards`` that received no rows,
    so a sharded output always holds exactly ``shards`` files."""
    present = {int(m.group(1)) for m in map(_PART.match, filesystem.list_files(spark, path)) if m}
    for shard in range(shards):
        if shard not in present:
            filesystem.touch(spark, f"{path.rstrip('/')}/part-{shard:05d}-empty.txt")


def fill_missing_regions(spark: SparkSession, path: str, regions: Iterable[int], region: str = "region_id") -> None:
    """Add a folder with one empty file for each of ``regions`` that received no rows."""
    present = set(filesystem.list_dirs(spark, path))
    for number in regions:
        if f"{region}={number}" not in present:
            filesystem.touch(spark, f"{path.rstrip('/')}/{region}={number}/part-00000-empty.txt")


def write_by_region(df: DataFrame, path: str, region: str = "region_id", order: str = "phone",
                    line: Column | None = None, replace: bool = False) -> None:
    """One folder ``region=<id>`` per region present, each region's rows in ascending byte
    order of ``order`` across its part files (read in name order).

    Rows are range-partitioned on (region, order), so the work is spread over many tasks even
    though there are only ten regions, and each task writes a contiguous, sorted slice.
    With ``line`` the folders hold text lines, otherwise Parquet rows.
    """
    laid_out = df.repartitionByRange(region, order).sortWithinPartitions(region, order)
    if line is not None:
        (laid_out.select(F.col(region), line.alias("value")).write.mode(save_mode(replace))
         .partitionBy(region).option("lineSep", "\n").text(path))
    else:
        laid_out.write.mode(save_mode(replace)).partitionBy(region).parquet(path)


"""Queries that exercise the writers on results derived from the tables: each writes to a fresh
folder and returns what it reads back, so the result shows exactly what landed on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.records import key_value_line
from batchwise.plans import text, traffic
from batchwise.session import fresh_path
from batchwise.sinks import text as sinks
from batchwise.sources import sequence
from batchwise.sources.text import read_key_counts, read_lines


def write_labelled_records(spark: SparkSession, tables_dir: str, out: str | None = None,
                           layout: str = "traffic_ranking") -> DataFrame:
    """Per-phone traffic totals written as ``phone=P, upFlow=U, downFlow=D, amountFlow=T``
    report lines; returns the lines read back."""
    out = out or fresh_path(spark, "labelled-records")
    sinks.write_labelled_records(traffic.traffic_totals(spark, tables_dir), out, layout)
    return read_lines(spark, out)


def write_sequence_file(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Word counts written as a SequenceFile of Text and IntWritable; returns the records."""
    out = out or fresh_path(spark, "word-count-seq")
    counts = text.word_count(spark, tables_dir).select(F.col("word").alias("key"), "n")
    sequence.write_sequence_file(counts, out)
    return sequence.read_sequence_file(spark, out)


def write_by_region(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Per-phone totals written as one folder per home region, each sorted by phone; returns
    the rows read back with region_id taken from the folder."""
    out = out or fresh_path(spark, "by-region")
    sinks.write_by_region(traffic.traffic_by_region(spark, tables_dir), out)
    return spark.read.parquet(out).select(
        F.col("region_id").cast("int").alias("region_id"), "phone", "up", "down", "total")


def write_sharded(spark: SparkSession, tables_dir: str, out: str | None = None,
                  shards: int = 3) -> DataFrame:
    """Word counts written as exactly ``shards`` hash shards sorted by word; returns the rows."""
    out = out or fresh_path(spark, "word-count-shards")
    sinks.write_sharded(text.word_count(spark, tables_dir), out, "word", shards,
                        line=key_value_line("word", "n"))
    return read_key_counts(spark, out).withColumnRenamed("key", "word")


# DuckDB statements stating what the writer queries read back.
WRITE_LABELLED_RECORDS_SQL = """
SELECT format('phone={}, upFlow={}, downFlow={}, amountFlow={}', phone, up, down, up + down) AS line
FROM (SELECT phone, CAST(sum(up_bytes) AS BIGINT) AS up, CAST(sum(down_bytes) AS BIGINT) AS down
      FROM flow_log GROUP BY phone)"""

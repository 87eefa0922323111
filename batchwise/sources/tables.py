"""Parquet table access by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwise.session import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables. Column pruning and filters reach the
    scan through Catalyst, so callers simply select what they need."""
    return spark.read.parquet(table_path(tables_dir, name))


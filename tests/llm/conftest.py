from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark: SparkSession):
    """Make a documents table with extra columns that have the names of results."""

    def make(rows):
        schema = "doc_id bigint, text string, lang string, source string, stats string, found string, kept int"
        return spark.createDataFrame([(*row, *[None] * (7 - len(row))) for row in rows], schema)

    return make

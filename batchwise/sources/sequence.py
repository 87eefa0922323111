"""Hadoop SequenceFiles of ``Text`` keys and ``IntWritable`` values.

There is no DataFrame source for SequenceFiles, so these two functions use the RDD API at the
I/O edge only; everything before and after them stays in DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INT_MAX = 2**31 - 1
TEXT = "org.apache.hadoop.io.Text"
INT_WRITABLE = "org.apache.hadoop.io.IntWritable"


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "n") -> None:
    """Write (key, value) rows as a SequenceFile of Text keys and IntWritable values.

    A value outside the 32-bit range fails the job instead of wrapping, and an existing
    ``path`` fails the write (Hadoop's output check), so earlier output is never mixed in.
    """
    checked = df.select(
        F.col(key).cast("string").alias("k"),
        F.when(F.col(value).between(-INT_MAX - 1, INT_MAX), F.col(value).cast("int"))
        .otherwise(F.raise_error(F.concat(F.lit("count does not fit 32 bits: "),
                                          F.col(value).cast("string")))).alias("v"))
    checked.rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """(key, n) from a SequenceFile of Text keys and IntWritable values."""
    pairs = spark.sparkContext.sequenceFile(path, TEXT, INT_WRITABLE)
    return spark.createDataFrame(pairs, "key string, n bigint")


def sequence_file_classes(spark: SparkSession, path: str) -> tuple[str, str]:
    """Key and value class names recorded in the header of the first part file under ``path``."""
    head = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .orderBy("path").select("content").first())
    if head is None:
        raise FileNotFoundError(path)
    data = bytes(head[0])
    if data[:3] != b"SEQ":
        raise ValueError(f"{path} is not a SequenceFile")
    pos = 4
    names = []
    for _ in range(2):
        length = data[pos]
        pos += 1
        names.append(data[pos:pos + length].decode("utf-8"))
        pos += length
    return names[0], names[1]

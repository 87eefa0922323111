"""A stored search index that follows deliveries of documents.

Every delivery adds one folder ``delivery=N`` with the word counts of its documents and, with a null word, one mark for
each document that it delivers or withdraws. A document's entries are those of the last delivery that marks it, so a
delivery costs as much as its own documents, whatever the index holds. Readers pass over a folder whose write was cut off.
``compact_index`` writes the current entries as one folder ``upto=N``, from which later reads start. One job at a time may
write to an index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators.index import spread, term_frequency
from batchwise.sources import filesystem

STORED = "word string, doc string, n bigint, delivery int"


def _numbers(spark: SparkSession, table: str, kind: str, finished: bool = True) -> list[int]:
    """The numbers N of the folders ``kind=N``, in order."""
    names = [n for n in filesystem.list_dirs(spark, table) if n.startswith(f"{kind}=")]
    return sorted(int(n.split("=", 1)[1]) for n in names if not finished or filesystem.is_finished(spark, f"{table}/{n}"))


def _write(entries: DataFrame, documents: DataFrame, number: int, path: str) -> None:
    marks = documents.select(F.lit(None).cast("string").alias("word"), "doc", F.lit(None).cast("bigint").alias("n")).distinct()
    # sorted files let a search for a word skip all pages that don't hold it
    (entries.select("word", "doc", "n").unionByName(marks).withColumn("delivery", F.lit(number))
     .sortWithinPartitions("word", "doc").write.parquet(path))


def apply_delivery(spark: SparkSession, table: str, lines: DataFrame | None = None, withdrawn: DataFrame | None = None) -> None:
    """Bring the index at ``table`` up to date with one delivery.

    Each document of ``lines`` (doc, line) replaces its earlier version as a whole; those of ``withdrawn`` (doc) leave
    the index, unless ``lines`` delivers them too. Applying a delivery again changes nothing. Rows without a document
    are left out.
    """
    if lines is None:
        lines = spark.createDataFrame([], "doc string, line string")
    lines = lines.select("doc", "line").where("doc IS NOT NULL")
    documents = lines.select("doc")
    if withdrawn is not None:
        documents = documents.unionByName(withdrawn.select("doc").where("doc IS NOT NULL"))
    table = table.rstrip("/")
    number = max(_numbers(spark, table, "delivery", finished=False), default=0) + 1
    _write(term_frequency(spread(lines)), documents, number, f"{table}/delivery={number}")


def read_index(spark: SparkSession, table: str) -> DataFrame:
    """(word, doc, n): the current entries. A condition on ``word`` reaches the scan."""
    table = table.rstrip("/")
    base = max(_numbers(spark, table, "upto"), default=0)
    paths = [f"{table}/upto={base}"] if base else []
    paths += [f"{table}/delivery={n}" for n in _numbers(spark, table, "delivery") if n > base]
    if not paths:
        return spark.createDataFrame([], "word string, doc string, n bigint")
    stored = spark.read.schema(STORED).parquet(*paths)
    latest = stored.where("word IS NULL").groupBy("doc").agg(F.max("delivery").alias("delivery"))
    return stored.where("word IS NOT NULL").join(latest, ["doc", "delivery"], "left_semi").select("word", "doc", "n")


def compact_index(spark: SparkSession, table: str) -> None:
    """Store the current entries in one folder, so that reads no longer visit the deliveries before. Those stay for
    readers that are still using them."""
    table = table.rstrip("/")
    number = max(_numbers(spark, table, "delivery"), default=0)
    if number > max(_numbers(spark, table, "upto", finished=False), default=0):
        entries = read_index(spark, table)
        _write(entries, entries.select("doc"), number, f"{table}/upto={number}")

"""Readers for delimited text written by people or by earlier jobs.

All readers scan a directory with Spark's file sources, which skip files whose names start
with ``_`` or ``.`` and split the work by file and block across executors. Small files are
read whole, many to a task.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.functions.text import split_last
from batchwise.sources import filesystem


SMALL_FILE_BYTES = 128 * 1024
JOINED_TASKS = 32
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def _whole_file_lines(files: DataFrame, line_sep: str | None) -> DataFrame:
    """(_metadata, value): the lines of files read whole, cut as Spark's text source cuts them. Bytes are handled as
    Latin-1 characters meanwhile, so those that are not valid UTF-8 stay as they are."""
    marked = F.substring("content", 1, 3) == F.lit(BYTE_ORDER_MARK)
    content = F.when(marked, F.substring("content", 4, SMALL_FILE_BYTES)).otherwise(F.col("content"))
    end = re.escape(line_sep.encode().decode("latin-1")) if line_sep else "\r\n|\r|\n"
    cut = files.select("_metadata", F.split(F.decode(content, "ISO-8859-1"), end, -1).alias("parts"))
    after_last_end = (F.element_at("parts", -1) == "").cast("int")
    lines = cut.select("_metadata", F.explode(F.slice("parts", F.lit(1), F.size("parts") - after_last_end)).alias("part"))
    return lines.select("_metadata", F.encode("part", "ISO-8859-1").cast("string").alias("value"))


def _text(spark: SparkSession, path: str, line_sep: str | None, *columns: Column) -> DataFrame:
    """``columns`` of every line under ``path``. Spark counts each file as 4 MB or more when it deals files out to
    tasks, so a folder of many small files would be read in tasks of a few kilobytes, each with its own
    output file later on. Up to ``JOINED_TASKS`` such tasks are therefore joined into one. They read each file whole,
    since the text source copies all Hadoop settings for every file it opens, which takes longer than reading a small one."""
    reader = spark.read.option("lineSep", line_sep) if line_sep else spark.read
    files = spark.read.format("binaryFile").load(path)
    is_packed = F.lower("_metadata.file_name").rlike(filesystem.packed_names(spark))
    is_small = (F.col("_metadata.file_size") < SMALL_FILE_BYTES) & ~is_packed
    dealt, least = files.where(is_small).rdd.getNumPartitions(), 4 * spark.sparkContext.defaultParallelism
    if dealt <= least:
        return reader.text(path).select(*columns)
    small = _whole_file_lines(files.where(is_small), line_sep).select(*columns).coalesce(max(least, -(-dealt // JOINED_TASKS)))
    if files.where(~is_small).rdd.getNumPartitions() == 0:  # saves listing the folder again
        return small
    return reader.text(path).where(~is_small).select(*columns).union(small)


def read_lines(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """(line): one row per line of every file under ``path``, without its line end. Repeated
    and empty lines are kept; with the default separator a lone CR stays inside the line. Without a
    separator a line ends at LF, CR or CRLF."""
    return _text(spark, path, line_sep, F.col("value").alias("line"))


def file_base_name() -> Column:
    """The base name of the file a row came from, exactly as on disk.

    ``_metadata.file_name`` is URI-encoded (``%20`` for a space, ``%25`` for ``%``); plus signs
    are protected before decoding so they do not turn into spaces."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_documents(spark: SparkSession, path: str, line_sep: str | None = "\n") -> DataFrame:
    """(doc, line): every line tagged with its file's base name."""
    return _text(spark, path, line_sep, file_base_name().alias("doc"), F.col("value").alias("line"))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def read_tagged_tables(spark: SparkSession, path: str, order_prefix: str = "order") -> DataFrame:
    """(kind, order_id, user_id, name, age, friend) from one directory of comma-separated files.

    Files whose base name starts with ``order_prefix`` hold ``order_id,user_id`` lines
    (kind ``orders``); all other files hold ``user_id,name,age,friend`` lines (kind ``users``).
    Empty fields read as null; a line with the wrong field count fails the job.
    """
    raw = _text(spark, path, "\n", file_base_name().startswith(order_prefix).alias("is_order"),
                F.split(F.col("value"), ",", -1).alias("f"), F.col("value"))
    expected = F.when(F.col("is_order"), F.lit(2)).otherwise(F.lit(4))
    checked = raw.where(F.when(F.size("f") == expected, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed table line: "), F.col("value")))))

    def field(i: int) -> Column:
        return _blank_to_null(F.col("f")[i])

    users = ~F.col("is_order")
    return checked.select(
        F.when(F.col("is_order"), F.lit("orders")).otherwise(F.lit("users")).alias("kind"),
        F.when(F.col("is_order"), field(0).cast("bigint")).alias("order_id"),
        F.when(F.col("is_order"), field(1)).otherwise(field(0)).cast("bigint").alias("user_id"),
        F.when(users, field(1)).alias("name"),
        F.when(users, field(2).cast("int")).alias("age"),
        F.when(users, field(3)).alias("friend"))


def parse_key_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(key, n) from ``key<TAB>count`` lines, split at the last tab so keys may hold tabs.
    A line without a tab or with a non-integer count fails the job, whichever columns are read."""
    key, count = split_last(line_col, "\t")
    checked = lines.where(F.when(key.isNotNull() & count.try_cast("bigint").isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("line without a tab and a whole number: "), F.col(line_col)))))
    return checked.select(key.alias("key"), count.cast("bigint").alias("n"))


def read_key_counts(spark: SparkSession, path: str) -> DataFrame:
    """(key, n) from the ``key<TAB>count`` text an earlier job wrote under ``path``."""
    return parse_key_counts(read_lines(spark, path))


def parse_friend_lists(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(person, friends) from ``person:f1,f2`` lines, names exactly as written. Nothing after the
    colon gives an empty list. A line without a colon fails the job, whichever columns are read."""
    line = F.col(line_col)
    colon = F.locate(":", line)
    checked = lines.where(F.when(colon > 0, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("friend list without a colon: "), line))))
    names = line.substr(colon + 1, F.length(line))
    return checked.select(
        line.substr(F.lit(1), colon - 1).alias("person"),
        F.when(names == "", F.array().cast("array<string>")).otherwise(F.split(names, ",", -1)).alias("friends"))


def read_friend_lists(spark: SparkSession, path: str) -> DataFrame:
    """(person, friends) from the text files under ``path``."""
    return parse_friend_lists(read_lines(spark, path))

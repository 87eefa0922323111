"""Jobs on folders of plain text files, as collectors and people leave them.

A line ends at LF, CR or CRLF. The first invalid line fails a job; with ``on_invalid="quarantine"`` the
invalid lines are written as a table to ``rejects_out`` and the job goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.operators import friends, pages, traffic, words
from batchwise.session import fresh_path
from batchwise.sinks.rejects import set_aside
from batchwise.sources.text import parse_friend_lists, read_documents, read_lines


def traffic_folder_job(spark: SparkSession, folder: str, on_invalid: str = "fail",
                       rejects_out: str | None = None) -> DataFrame:
    """(file, lines, rejected, phones, up, down, total) for every traffic log in ``folder`` that has a
    line. Rejected lines are set aside as (file, line)."""
    lines = read_documents(spark, folder, line_sep=None).withColumnRenamed("doc", "file")
    _, rejects = traffic.parse_traffic_lines(lines, on_invalid)
    if on_invalid == "quarantine":
        set_aside(rejects, rejects_out)
    return traffic.file_accounts(lines, on_invalid)


def landing_folder_job(spark: SparkSession, traffic_folder: str, requests_folder: str, corpus_folder: str,
                       friends_folder: str, out: str | None = None, on_invalid: str = "fail",
                       rejects_out: str | None = None) -> DataFrame:
    """(report, item, n) from four folders of text files, stored at ``out`` with a folder for each report.

    ``traffic``: bytes of each phone; ``pages``: requests of each page; ``words``: occurrences of each
    token; ``friends``: how many friends two people share, as ``a,b``. Rejected lines are set aside as
    (report, line).
    """
    out = out or fresh_path(spark, "landing-reports")
    rows, bad_traffic = traffic.parse_traffic_lines(read_lines(spark, traffic_folder, None), on_invalid)
    requests, bad_requests = pages.parse_request_lines(read_lines(spark, requests_folder, None), on_invalid)
    lists = read_lines(spark, friends_folder, None)
    if on_invalid == "quarantine":
        named = F.contains("line", F.lit(":"))
        rejects = {"traffic": bad_traffic, "pages": bad_requests, "friends": lists.where(~named)}
        set_aside(_labelled(rejects, "line"), rejects_out)
        lists = lists.where(named)
    edges = friends.adjacency_to_edges(parse_friend_lists(lists))
    shared = friends.common_friend_counts(friends.shared_friend_pairs(edges))
    reports = {
        "traffic": traffic.traffic_totals(rows, up="up", down="down").select(F.col("phone").alias("item"), F.col("total").alias("n")),
        "pages": pages.page_views(requests).withColumnRenamed("page", "item"),
        "words": words.word_count(read_lines(spark, corpus_folder, None)).withColumnRenamed("word", "item"),
        "friends": shared.select(F.concat_ws(",", "a", "b").alias("item"), F.col("shared").alias("n")),
    }
    _labelled(reports, "item", "n").write.partitionBy("report").parquet(out)
    return spark.read.schema("item string, n bigint, report string").parquet(out).select("report", "item", "n")


def _labelled(parts: dict[str, DataFrame], *columns: str) -> DataFrame:
    """The rows of all parts under each other, with the name of their part as ``report``."""
    first, *others = (part.select(F.lit(name).alias("report"), *columns) for name, part in parts.items())
    for other in others:
        first = first.unionByName(other)
    return first

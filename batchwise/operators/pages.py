"""Page request log: parsing, counts, rankings, top N overall, per day and per site."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.functions.text import request_fields
from batchwise.operators.ranking import check_positive, top_k, top_n_per_group


def parse_request_lines(requests: DataFrame, on_invalid: str = "skip",
                        keep: tuple[str, ...] = ("ts",)) -> tuple[DataFrame, DataFrame]:
    """Parse ``yyyy/MM/dd page`` lines into (day, page, *keep).

    One trailing CR and trailing spaces are dropped and the line is cut at single spaces; day
    and page are the first two fields exactly as written (page is empty after two spaces).
    A line without a second field is invalid. ``on_invalid``: ``"skip"`` leaves it out,
    ``"fail"`` fails the job, ``"quarantine"`` leaves it out of rows and returns it in rejects.
    """
    if on_invalid not in ("skip", "fail", "quarantine"):
        raise ValueError("on_invalid must be 'skip', 'fail' or 'quarantine'")
    carried = [c for c in keep if c in requests.columns]
    cut = requests.select("line", *carried, request_fields("line").alias("f"))
    # The one-element inline keeps the cut fields computed once per line: filters on day and
    # page cannot be pushed below a generator and re-inline the split into the filter.
    parsed = cut.select("line", *carried, F.inline(F.array(F.struct(
        F.try_element_at("f", F.lit(1)).alias("day"),
        F.when(F.size("f") >= 2, F.try_element_at("f", F.lit(2))).alias("page")))))
    valid = F.col("page").isNotNull()
    if on_invalid == "fail":
        kept = parsed.where(F.when(valid, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid request line: "), F.col("line")))))
    else:
        kept = parsed.where(valid)
    rows = kept.select("day", "page", *carried)
    rejects = parsed.where(~valid).select("line", *carried)
    return rows, rejects


def page_views(pages: DataFrame) -> DataFrame:
    """(page, n): requests per full page string."""
    return pages.groupBy("page").agg(F.count(F.lit(1)).alias("n"))


def rank_pages(counts: DataFrame, collapse: bool = True) -> DataFrame:
    """Distinct (page, n) rows ordered by n descending, then page in byte order.

    ``collapse=False`` skips the distinct step for input that is already one row per page,
    such as the output of ``page_views``.
    """
    rows = counts.select("page", "n")
    if collapse:
        rows = rows.distinct()
    return rows.orderBy(F.col("n").desc(), F.col("page").asc())


def top_pages(counts: DataFrame, n: int = 5) -> DataFrame:
    """(page, n): the ``n`` most requested pages, ties by page; a prefix of ``rank_pages``."""
    check_positive(n)
    return counts.orderBy(F.col("n").desc(), F.col("page").asc()).limit(n).select("page", "n")


def top_pages_per_day(pages: DataFrame, n: int = 5) -> DataFrame:
    """(day, rank, page, n): the ``n`` most requested pages of each day."""
    counts = pages.groupBy("day", "page").agg(F.count(F.lit(1)).alias("n"))
    return top_n_per_group(counts, ["day"], [F.col("n").desc(), F.col("page").asc()], n,
                           rank_col="rank").select(
        "day", F.col("rank").cast("int").alias("rank"), "page", "n")


def approx_top_pages(pages: DataFrame, support: float = 0.001) -> DataFrame:
    """(page, n): the pages whose estimated count reaches ``support`` times the number of requests.

    One pass with a frequent-items sketch of fixed size. With m tracked items a count is overestimated by at
    most 2.7 / m of all requests and never underestimated; m = 10 / support keeps that below
    support / 2. So every page with at least ``support`` of the requests is reported, and none with less
    than half of it. ``support`` must be at least 0.00001, where the sketch reaches its largest size.
    """
    if not 0.00001 <= support < 1:
        raise ValueError("support must lie between 0.00001 and 1")
    best = pages.where(F.col("page").isNotNull()).agg(
        F.expr(f"approx_top_k(page, {math.ceil(2 / support)}, {math.ceil(10 / support)})").alias("best"),
        F.count(F.lit(1)).alias("requests"))
    return (best.select("requests", F.inline("best").alias("page", "n"))
            .where(F.col("n") >= F.col("requests") * F.lit(support)).select("page", "n"))


def site_of(page: str = "page"):
    """The page text before its first slash, or the whole page without one."""
    return F.substring_index(F.col(page), "/", 1)


def top_sites(pages: DataFrame, n: int = 5) -> DataFrame:
    """(rank, site, n): the ``n`` most requested sites."""
    counts = pages.groupBy(site_of().alias("site")).agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("site").asc()], n).select(
        F.col("rank").cast("int").alias("rank"), "site", "n")

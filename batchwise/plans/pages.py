"""Page queries over ``page_requests`` (line, ts, received_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwise.operators import pages
from batchwise.sinks.rejects import set_aside
from batchwise.sources.tables import read_table


def requested_pages(spark: SparkSession, tables_dir: str, on_invalid: str = "skip") -> DataFrame:
    """(day, page, ts) of every request line with a page."""
    rows, _ = pages.parse_request_lines(read_table(spark, tables_dir, "page_requests"), on_invalid)
    return rows


def load_request_log(spark: SparkSession, tables_dir: str, on_invalid: str = "fail",
                     rejects_out: str | None = None) -> DataFrame:
    """(day, page, ts) of every request line. A line without a page fails the job; in quarantine
    mode such lines are written to ``rejects_out`` instead."""
    rows, rejects = pages.parse_request_lines(read_table(spark, tables_dir, "page_requests"), on_invalid)
    if on_invalid == "quarantine":
        set_aside(rejects, rejects_out)
    return rows


def page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(page, n)."""
    return pages.page_views(requested_pages(spark, tables_dir).select("page"))


def top_pages(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """(page, n) for the ``n`` most requested pages."""
    return pages.top_pages(page_views(spark, tables_dir), n)


def rank_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All (page, n) ordered by n descending, then page. page_views is already one row per
    page, so the collapse of identical rows has nothing to do and is skipped."""
    return pages.rank_pages(page_views(spark, tables_dir), collapse=False)


def top_pages_per_day(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """(day, rank, page, n)."""
    return pages.top_pages_per_day(requested_pages(spark, tables_dir).select("day", "page"), n)


def top_sites(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """(rank, site, n)."""
    return pages.top_sites(requested_pages(spark, tables_dir).select("page"), n)


# DuckDB statements stating what the page queries return, over ``page_requests``.
REQUEST_FIELDS_SQL = """
cleaned AS (
  SELECT ts, rtrim(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END, ' ') AS s
  FROM page_requests),
fields AS (
  SELECT ts, CASE WHEN s = '' THEN [''] ELSE string_split(s, ' ') END AS f FROM cleaned),
requests AS (SELECT f[1] AS day, f[2] AS page, ts FROM fields WHERE len(f) >= 2)
"""

LOAD_REQUEST_LOG_SQL = f"WITH {REQUEST_FIELDS_SQL} SELECT day, page, ts FROM requests"

PAGE_VIEWS_SQL = f"WITH {REQUEST_FIELDS_SQL} SELECT page, count(*) AS n FROM requests GROUP BY page"

RANK_PAGES_SQL = f"""WITH {REQUEST_FIELDS_SQL}
SELECT page, count(*) AS n FROM requests GROUP BY page ORDER BY n DESC, page"""

TOP_PAGES_SQL = f"""WITH {REQUEST_FIELDS_SQL}
SELECT page, count(*) AS n FROM requests GROUP BY page ORDER BY n DESC, page LIMIT 5"""

TOP_PAGES_PER_DAY_SQL = f"""WITH {REQUEST_FIELDS_SQL},
counts AS (SELECT day, page, count(*) AS n FROM requests GROUP BY day, page)
SELECT day, CAST(rank AS INTEGER) AS rank, page, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, page) AS rank FROM counts)
WHERE rank <= 5"""

TOP_SITES_SQL = f"""WITH {REQUEST_FIELDS_SQL},
counts AS (SELECT split_part(page, '/', 1) AS site, count(*) AS n FROM requests GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, site) AS INTEGER) AS rank, site, n
FROM counts ORDER BY n DESC, site LIMIT 5"""


def approx_top_pages(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """(page, n): heavily requested pages found in one pass with a bounded-memory sketch."""
    return pages.approx_top_pages(requested_pages(spark, tables_dir).select("page"), support)

"""Traffic queries over ``flow_log`` and ``region_prefixes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwise.operators import activity, traffic
from batchwise.session import fresh_path
from batchwise.sinks.rejects import set_aside
from batchwise.sources.tables import read_table
from batchwise.sources.versions import read_latest


def flow_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_log")


def prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_prefixes").select("prefix", "region_id")


def traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(phone, up, down, total) per phone."""
    return traffic.traffic_totals(flow_log(spark, tables_dir))


def assign_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(phone, region_id) for every distinct phone."""
    phones = flow_log(spark, tables_dir).select("phone").distinct()
    return traffic.assign_region(phones, prefixes(spark, tables_dir)).select("phone", "region_id")


def traffic_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(region_id, phone, up, down, total)."""
    return traffic.traffic_by_region(flow_log(spark, tables_dir), prefixes(spark, tables_dir))


def rank_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phones by total traffic descending, then phone."""
    return traffic.rank_subscribers(traffic_totals(spark, tables_dir))


def top_subscribers_per_region(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """(region_id, rank, phone, total)."""
    return traffic.top_subscribers_per_region(traffic_by_region(spark, tables_dir), n)


def traffic_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(region_id, phones, up, down, total)."""
    return traffic.traffic_region_summary(flow_log(spark, tables_dir), prefixes(spark, tables_dir))


def approx_distinct_phones_per_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(region_id, phones) estimated."""
    return traffic.approx_distinct_phones_per_region(flow_log(spark, tables_dir),
                                                     prefixes(spark, tables_dir))


def approx_traffic_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(region_id, p50, p95) of per-phone totals."""
    return traffic.approx_traffic_quantiles(flow_log(spark, tables_dir), prefixes(spark, tables_dir))


def daily_traffic_per_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(phone, day, records, up, down, total)."""
    return traffic.daily_traffic_per_phone(flow_log(spark, tables_dir))


def host_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(host, records, up, down, total)."""
    return traffic.host_traffic_totals(flow_log(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, records, late_1h, late_1d, max_delay_ms) per UTC event day."""
    return traffic.late_arrival_report(flow_log(spark, tables_dir))


def load_traffic_log(spark: SparkSession, tables_dir: str, on_invalid: str = "fail",
                     rejects_out: str | None = None) -> DataFrame:
    """(file, line_no, phone, up, down, total) parsed from the raw ``flow_lines``. An invalid line
    fails the job; in quarantine mode such lines are written to ``rejects_out`` instead."""
    rows, rejects = traffic.parse_traffic_lines(read_table(spark, tables_dir, "flow_lines"), on_invalid)
    if on_invalid == "quarantine":
        set_aside(rejects, rejects_out)
    return rows


def dedupe_flow_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct ``flow_log`` row once."""
    return traffic.dedupe_records(flow_log(spark, tables_dir))


def busiest_moments(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """(region_id, sessions, busiest_at): the most sessions open at once in each home region, and when first."""
    return activity.busiest_moments(flow_log(spark, tables_dir), prefixes(spark, tables_dir), pause_minutes)


def phones_in_period(spark: SparkSession, tables_dir: str, days: int = 7, table: str | None = None) -> DataFrame:
    """(first_day, last_day, phones): about how many different phones were active in each period of ``days`` days.

    The records that arrived on the day they happened on are summed up in one small sketch per day at ``table``; those
    that came later are then added to their day. The periods are answered from the sketches alone.
    """
    table = table or fresh_path(spark, "day-sketches")
    records = flow_log(spark, tables_dir).select("ts_ms", "received_at", "phone")
    late = traffic.arrival_day() > traffic.event_day()
    for delivery in (records.where(~late), records.where(late)):
        activity.add_to_day_sketches(delivery, table)
    return activity.phones_in_period(read_latest(spark, table), days)


# DuckDB statements stating what the traffic queries return, over ``flow_log``,
# ``flow_lines`` and ``region_prefixes``.
PHONE_TOTALS_SQL = """
totals AS (
  SELECT phone, CAST(sum(up_bytes) AS BIGINT) AS up, CAST(sum(down_bytes) AS BIGINT) AS down,
         CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS total
  FROM flow_log GROUP BY phone),
located AS (
  SELECT t.*, CAST(coalesce(p.region_id, 9) AS INTEGER) AS region_id
  FROM totals t LEFT JOIN region_prefixes p
    ON length(t.phone) >= 3 AND substr(t.phone, 1, 3) = p.prefix)
"""

TRAFFIC_TOTALS_SQL = f"WITH {PHONE_TOTALS_SQL} SELECT phone, up, down, total FROM totals"

ASSIGN_REGION_SQL = f"WITH {PHONE_TOTALS_SQL} SELECT phone, region_id FROM located"

TRAFFIC_BY_REGION_SQL = f"WITH {PHONE_TOTALS_SQL} SELECT region_id, phone, up, down, total FROM located"

RANK_SUBSCRIBERS_SQL = f"""WITH {PHONE_TOTALS_SQL}
SELECT phone, up, down, total FROM totals ORDER BY total DESC, phone"""

TOP_SUBSCRIBERS_PER_REGION_SQL = f"""WITH {PHONE_TOTALS_SQL}
SELECT region_id, CAST(rank AS INTEGER) AS rank, phone, total FROM (
  SELECT *, row_number() OVER (PARTITION BY region_id ORDER BY total DESC, phone) AS rank
  FROM located) WHERE rank <= 3"""

TRAFFIC_REGION_SUMMARY_SQL = f"""WITH {PHONE_TOTALS_SQL}
SELECT region_id, count(*) AS phones, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(total) AS BIGINT) AS total
FROM located GROUP BY region_id"""

DAILY_TRAFFIC_PER_PHONE_SQL = """
SELECT phone, CAST(to_timestamp(ts_ms / 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records,
       CAST(sum(up_bytes) AS BIGINT) AS up, CAST(sum(down_bytes) AS BIGINT) AS down,
       CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS total
FROM flow_log GROUP BY 1, 2"""

HOST_TRAFFIC_TOTALS_SQL = """
SELECT host, count(*) AS records, CAST(sum(up_bytes) AS BIGINT) AS up,
       CAST(sum(down_bytes) AS BIGINT) AS down, CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS total
FROM flow_log WHERE host IS NOT NULL AND host <> '' GROUP BY host"""

DEDUPE_FLOW_LOG_SQL = "SELECT DISTINCT * FROM flow_log"

LATE_ARRIVAL_REPORT_SQL = """
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(received_at) // 1000 - ts_ms > 3600000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(received_at) // 1000 - ts_ms > 86400000) AS late_1d,
       max(epoch_us(received_at) // 1000 - ts_ms) AS max_delay_ms
FROM flow_log GROUP BY 1"""

LOAD_TRAFFIC_LOG_SQL = """
WITH cleaned AS (
  SELECT file, line_no,
         string_split(rtrim(CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END,
                            chr(9)), chr(9)) AS f
  FROM flow_lines),
parsed AS (
  SELECT file, line_no, f[2] AS phone,
         CASE WHEN len(f) >= 9 AND regexp_full_match(f[-3], ' *-?[0-9]+ *') THEN TRY_CAST(trim(f[-3]) AS BIGINT) END AS up,
         CASE WHEN len(f) >= 9 AND regexp_full_match(f[-2], ' *-?[0-9]+ *') THEN TRY_CAST(trim(f[-2]) AS BIGINT) END AS down
  FROM cleaned)
SELECT file, line_no, phone, up, down, up + down AS total FROM parsed
WHERE up IS NOT NULL AND down IS NOT NULL"""


def traffic_category_labeler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``flow_log`` with empty or null categories filled from the labelled records, plus
    category_source (given, host, site or unknown)."""
    from batchwise.operators.labels import label_categories

    return label_categories(flow_log(spark, tables_dir))


def traffic_by_category_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, category, records, up, down, total) after empty categories have been filled."""
    from batchwise.operators.labels import category_traffic_per_day, label_categories

    return category_traffic_per_day(label_categories(flow_log(spark, tables_dir)))


def subscriber_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(first_day, days_later, phones): how many of the phones first seen on a day are active again on each later day."""
    return activity.subscriber_retention(flow_log(spark, tables_dir))


SUBSCRIBER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT phone, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM flow_log),
since AS (SELECT day, min(day) OVER (PARTITION BY phone) AS first_day FROM active)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS phones FROM since GROUP BY ALL"""


def subscriber_sessions(spark: SparkSession, tables_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Length and volume of each subscriber's sessions."""
    return traffic.subscriber_sessions(flow_log(spark, tables_dir), pause_minutes)


SUBSCRIBER_SESSIONS_SQL = """
WITH opened AS (
  SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS opens
  FROM flow_log WINDOW w AS (PARTITION BY phone ORDER BY ts_ms)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY phone ORDER BY ts_ms RANGE UNBOUNDED PRECEDING) AS session FROM opened)
SELECT phone, make_timestamp(min(ts_ms) * 1000) AS session_start, make_timestamp(max(ts_ms) * 1000) AS session_end,
       count(*) AS records, CAST(sum(up_bytes) AS BIGINT) AS up, CAST(sum(down_bytes) AS BIGINT) AS down,
       CAST(sum(up_bytes) + sum(down_bytes) AS BIGINT) AS total
FROM numbered GROUP BY phone, session"""

BUSIEST_MOMENTS_SQL = f"""
WITH sessions AS (
  SELECT s.*, coalesce(r.region_id, 9) AS region_id
  FROM ({SUBSCRIBER_SESSIONS_SQL}) s LEFT JOIN region_prefixes r ON substr(s.phone, 1, 3) = r.prefix),
open AS (
  SELECT x.region_id, x.session_start AS moment, count(*) AS sessions
  FROM (SELECT DISTINCT region_id, session_start FROM sessions) x JOIN sessions y
    ON x.region_id = y.region_id AND x.session_start BETWEEN y.session_start AND y.session_end
  GROUP BY ALL)
SELECT region_id, sessions, moment AS busiest_at FROM open
QUALIFY row_number() OVER (PARTITION BY region_id ORDER BY sessions DESC, moment) = 1"""

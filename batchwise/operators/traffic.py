"""Mobile traffic: per-phone totals, home regions, rankings and summaries.

Totals are aggregated per phone before anything is joined, so the region lookup touches one
row per phone instead of one per record. The region lookup is a join on the phone's first three
characters; Spark broadcasts the prefix table as long as its size allows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwise.functions.text import integer_field, tab_fields
from batchwise.operators.ranking import check_positive, top_n_per_group

DEFAULT_REGION = 9


def _traffic_fields(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """``lines`` with phone, up and down, up or down being null on invalid lines, and those of the columns
    file and line_no that it has."""
    origin = [c for c in ("file", "line_no") if c in lines.columns]
    cut = lines.select(*(F.col(c).cast("bigint" if c == "line_no" else "string").alias(c) for c in origin), "line",
                       tab_fields("line").alias("f"))
    enough = F.size("f") >= 9
    # The one-element inline keeps the cut fields computed once per line: filters on the parsed
    # values cannot be pushed below a generator and re-inline the split into the filter.
    return cut.select(*origin, "line", F.inline(F.array(F.struct(
        F.when(enough, F.try_element_at("f", F.lit(2))).alias("phone"),
        F.when(enough, integer_field(F.try_element_at("f", F.lit(-3)))).alias("up"),
        F.when(enough, integer_field(F.try_element_at("f", F.lit(-2)))).alias("down"))))), origin


def _valid_traffic() -> Column:
    return F.col("up").isNotNull() & F.col("down").isNotNull()


def _fail_on_invalid(parsed: DataFrame, origin: list[str]) -> DataFrame:
    return parsed.where(F.when(_valid_traffic(), F.lit(True)).otherwise(F.raise_error(F.concat(
        F.lit("invalid traffic line "), F.concat_ws(":", *(F.col(c).cast("string") for c in origin or ["line"]))))))


def parse_traffic_lines(lines: DataFrame, on_invalid: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Parse raw tab-separated traffic lines (``line``, and ``file`` and ``line_no`` where known).

    Returns ``(rows, rejects)``. rows: (file, line_no, phone, up, down, total) for every valid
    line; phone is field 2 exactly as written, up and down the third- and second-last fields.
    A line is valid with at least 9 fields and integer byte counts. With ``on_invalid="fail"``
    the first invalid line fails the job when rows are computed; with ``"quarantine"`` invalid
    lines are left out of rows and returned in rejects as (file, line_no, line). Both go without
    file or line_no where ``lines`` does.
    """
    if on_invalid not in ("fail", "quarantine"):
        raise ValueError("on_invalid must be 'fail' or 'quarantine'")
    parsed, origin = _traffic_fields(lines)
    kept = _fail_on_invalid(parsed, origin) if on_invalid == "fail" else parsed.where(_valid_traffic())
    rows = kept.select(*origin, "phone", "up", "down", (F.col("up") + F.col("down")).alias("total"))
    return rows, parsed.where(~_valid_traffic()).select(*origin, "line")


def file_accounts(lines: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """(file, lines, rejected, phones, up, down, total): what became of the raw lines of each file.

    phones counts the different phones on valid lines, up and down add up their bytes. An invalid line
    fails the job unless ``on_invalid`` is ``"quarantine"``."""
    parsed, origin = _traffic_fields(lines)
    if on_invalid == "fail":
        parsed = _fail_on_invalid(parsed, origin)
    valid = _valid_traffic()
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~valid).alias("rejected"),
        F.count_distinct(F.when(valid, F.col("phone"))).alias("phones"),
        *(F.coalesce(F.sum(F.when(valid, F.col(c))), F.lit(0)).cast("bigint").alias(c) for c in ("up", "down")),
    ).withColumn("total", F.col("up") + F.col("down"))


def traffic_totals(records: DataFrame, phone: str = "phone", up: str = "up_bytes",
                   down: str = "down_bytes") -> DataFrame:
    """(phone, up, down, total): sums per phone, 64-bit; total is derived after the shuffle."""
    sums = records.groupBy(F.col(phone).alias("phone")).agg(
        F.sum(F.col(up).cast("bigint")).alias("up"), F.sum(F.col(down).cast("bigint")).alias("down"))
    return sums.withColumn("total", F.col("up") + F.col("down"))


def assign_region(df: DataFrame, prefixes: DataFrame, phone: str = "phone", width: int = 3,
                  default: int = DEFAULT_REGION) -> DataFrame:
    """``df`` plus region_id: the prefix table's region for the phone's first ``width``
    characters, compared exactly, else ``default`` (also for shorter phones)."""
    lookup = prefixes.select(F.col("prefix").alias("_prefix"), F.col("region_id").alias("_region"))
    key = F.when(F.length(phone) >= width, F.substring(phone, 1, width))
    joined = df.join(lookup, key == F.col("_prefix"), "left")
    return joined.withColumn("region_id", F.coalesce(F.col("_region"), F.lit(default)).cast("int")) \
                 .drop("_prefix", "_region")


def traffic_by_region(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(region_id, phone, up, down, total): per-phone totals placed in their home region."""
    return assign_region(traffic_totals(records), prefixes).select(
        "region_id", "phone", "up", "down", "total")


def rank_subscribers(totals: DataFrame) -> DataFrame:
    """Phones by total descending, then phone; a range-partitioned global sort."""
    return totals.orderBy(F.col("total").desc(), F.col("phone").asc())


def top_subscribers_per_region(by_region: DataFrame, n: int = 3) -> DataFrame:
    """(region_id, rank, phone, total): the ``n`` phones with the most traffic per region."""
    check_positive(n)
    return top_n_per_group(by_region, ["region_id"], [F.col("total").desc(), F.col("phone").asc()],
                           n, rank_col="rank").select(
        "region_id", F.col("rank").cast("int").alias("rank"), "phone", "total")


def traffic_region_summary(records: DataFrame, prefixes: DataFrame) -> DataFrame:
    """(region_id, phones, up, down, total) per region. Phones are distinct after the
    per-phone aggregate, so the distinct count needs no second pass over records."""
    return (traffic_by_region(records, prefixes).groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("phones"), F.sum("up").alias("up"),
                 F.sum("down").alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def approx_distinct_phones_per_region(records: DataFrame, prefixes: DataFrame,
                                      relative_error: float = 0.01) -> DataFrame:
    """(region_id, phones): HyperLogLog++ estimate of distinct phones per region, in one pass
    over the records with a fixed-size sketch per region."""
    located = assign_region(records.select("phone"), prefixes)
    return (located.groupBy("region_id")
            .agg(F.approx_count_distinct("phone", relative_error).cast("double").alias("phones")))


def approx_traffic_quantiles(records: DataFrame, prefixes: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """(region_id, p50, p95) of per-phone totals; rank error at most m / accuracy."""
    quantiles = F.percentile_approx("total", [0.5, 0.95], accuracy)
    return (traffic_by_region(records, prefixes).groupBy("region_id")
            .agg(quantiles.alias("q"))
            .select("region_id", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95")))


def event_day(ts_ms: str = "ts_ms"):
    """UTC calendar date of epoch milliseconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(ts_ms) / F.lit(86_400_000)).cast("int"))


def daily_traffic_per_phone(records: DataFrame) -> DataFrame:
    """(phone, day, records, up, down, total) per phone and UTC event day."""
    return (records.groupBy("phone", event_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("up_bytes").cast("bigint")).alias("up"),
                 F.sum(F.col("down_bytes").cast("bigint")).alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def host_traffic_totals(records: DataFrame) -> DataFrame:
    """(host, records, up, down, total) for rows naming a host; host compared exactly."""
    return (records.where(F.col("host").isNotNull() & (F.col("host") != ""))
            .groupBy("host")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.col("up_bytes").cast("bigint")).alias("up"),
                 F.sum(F.col("down_bytes").cast("bigint")).alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def dedupe_records(records: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal. Copies collapse in the map-side partial
    aggregate, so a row repeated a million times costs one row per task in the shuffle."""
    return records.distinct()


def late_arrival_report(records: DataFrame) -> DataFrame:
    """(day, records, late_1h, late_1d, max_delay_ms) per UTC event day: how many records reached
    the collector more than an hour, and more than a day, after their event time."""
    delay = F.unix_millis(F.col("received_at")) - F.col("ts_ms")
    return (records.groupBy(event_day().alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(delay > 3_600_000, True)).alias("late_1h"),
                 F.count(F.when(delay > 86_400_000, True)).alias("late_1d"),
                 F.max(delay).alias("max_delay_ms")))


def subscriber_sessions(records: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """(phone, session_start, session_end, records, up, down, total): each phone's records cut where more
    than ``pause_minutes`` pass without one. Records without a time form a session without times.

    Records are first joined to runs inside single hours, then the runs of a phone to sessions. So a phone
    that holds a large part of all records is cut by many tasks.
    """
    return join_runs(session_runs(records), pause_minutes)


def session_runs(records: DataFrame) -> DataFrame:
    """(phone, start, end, records, up, down): one run for each moment with records of a phone, in epoch milliseconds."""
    return records.groupBy("phone", F.col("ts_ms").alias("start"), F.col("ts_ms").alias("end")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("up_bytes").cast("bigint")).alias("up"),
        F.sum(F.col("down_bytes").cast("bigint")).alias("down"))


def join_runs(runs: DataFrame, pause_minutes: int) -> DataFrame:
    """The sessions that ``runs`` of records make up; runs may lie inside each other."""
    pause, hour = pause_minutes * 60_000, 3_600_000

    def joined(parts: DataFrame, *keys: str) -> DataFrame:
        in_time = Window.partitionBy(*keys).orderBy("start", "end")
        last = F.max("end").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.col("start") - last > pause, F.lit(True))
        session = F.sum("opens").over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return (parts.withColumn("opens", opens.cast("int")).withColumn("session", session)
                .groupBy(*keys, "session")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("records").alias("records"),
                     F.sum("up").alias("up"), F.sum("down").alias("down")).drop("session"))

    inside = joined(runs.withColumn("hour", F.floor(F.col("start") / hour)), "phone", "hour").drop("hour")
    return joined(inside, "phone").select(
        "phone", F.timestamp_millis("start").alias("session_start"), F.timestamp_millis("end").alias("session_end"),
        "records", "up", "down", (F.col("up") + F.col("down")).alias("total"))


def arrival_day() -> Column:
    """UTC date on which the collector got a record."""
    return F.date_from_unix_date(F.floor(F.unix_millis(F.col("received_at")) / F.lit(86_400_000)).cast("int"))


def load_arrival_day(records: DataFrame, day: date | None, table: str) -> None:
    """Put the records that arrived on ``day`` into the table at ``table``, stored by event day.

    Inside an event day each arrival day has its own folder, and a load replaces only the folders of its
    arrival day. So late records join the day they happened on, and a repeated load changes nothing. The day
    is looked up as a range of arrival times, so files and row groups of other days are skipped.
    """
    arrived = F.col("received_at")
    if day is None:
        inside = arrived.isNull()
    else:
        start, end = (datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=n) for n in (0, 1))
        inside = (arrived >= F.lit(start)) & (arrived < F.lit(end))
    (records.where(inside).withColumn("event_day", event_day()).withColumn("arrival_day", arrival_day())
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_day", "arrival_day").parquet(table))

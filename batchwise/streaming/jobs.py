"""Structured Streaming jobs over arriving traffic records, request lines, corpus lines and
orders.

Every job takes a streaming DataFrame (any source: files, Kafka, ...), output paths and a
checkpoint folder, and returns the started ``StreamingQuery`` objects. Progress and operator
state live in the checkpoint folder, so a stopped job restarted on the same folder continues
where it left off without losing or double counting rows. All sinks are exactly-once: Spark's
file sink, or ``foreachBatch`` writes keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchwise.operators import pages, traffic, words
from batchwise.operators.orders import enrich_orders
from batchwise.sources.filesystem import materialize
from batchwise.streaming.sinks import keyed_batches, read_before, read_current

AVAILABLE_NOW = {"availableNow": True}


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def finish(query: StreamingQuery, poll_seconds: float = 1.0) -> None:
    """Wait for a query that ends by itself, and fail if it failed or dropped rows behind its watermark.

    Such rows reach neither the table nor the table of late rows. Spark keeps only the last progress reports,
    by default 100, so they are read every ``poll_seconds`` while the query runs; call this right after its start.
    """
    dropped: dict[int, int] = {}  # by batch, as an idle trigger reports its last batch again
    ended = False
    while not ended:
        ended = query.awaitTermination(poll_seconds)
        for report in query.recentProgress:
            rows = sum(state.numRowsDroppedByWatermark for state in report.stateOperators)
            dropped[report.batchId] = max(rows, dropped.get(report.batchId, 0))
    if query.exception():
        raise query.exception()
    if total := sum(dropped.values()):
        raise RuntimeError(f"{total} rows arrived behind the watermark and were dropped; allow a longer delay")


def traffic_totals(records: DataFrame, table: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Running per-phone totals; after each micro-batch the changed phones are written to the
    totals table (see ``streaming.sinks.read_current``)."""
    totals = traffic.traffic_totals(records)
    return _start(totals.writeStream.outputMode("update").foreachBatch(keyed_batches(table)),
                  checkpoint, trigger)


def word_count(lines: DataFrame, table: str, checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Running word counts, kept current in the counts table after each micro-batch."""
    counts = words.word_count(lines)
    return _start(counts.writeStream.outputMode("update").foreachBatch(keyed_batches(table)),
                  checkpoint, trigger)


SESSION = ("phone", "session_start")


def subscriber_sessions(records: DataFrame, table: str, checkpoint: str, pause_minutes: int = 30,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the sessions of all subscribers current after each micro-batch; see ``read_sessions``.

    No record is too late. New records are joined with the stored sessions of their phones that they may touch;
    these then grow or become one. Each micro-batch writes the sessions that it changed, and a row without
    records for every session start that is gone.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        # Files get the least and largest of a time only in this format; by these, reads skip files of other times.
        batch.sparkSession.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        times = Observation()
        runs, _ = materialize(traffic.session_runs(batch).observe(times, F.min("start").alias("first"), F.max("end").alias("last")),
                              "session-runs")
        start, end, pause = F.unix_millis("session_start"), F.unix_millis("session_end"), pause_minutes * 60_000
        first, last = (F.lit(times.get[name]).cast("bigint") for name in ("first", "last"))
        # A session never gets shorter, so if a stored row of it lies in this time, the later ones do too.
        in_time = (F.col("session_end") >= F.timestamp_millis(first - pause)) & (F.col("session_start") <= F.timestamp_millis(last + pause))
        stored = read_before(batch.sparkSession, table, SESSION, batch_id, in_time)
        if stored is None:
            keyed_batches(table)(traffic.join_runs(runs, pause_minutes), batch_id)
            return
        span = runs.groupBy("phone").agg((F.min("start") - pause).alias("low"), (F.max("end") + pause).alias("high"))
        near, _ = materialize(stored.where("records > 0").join(span, "phone").where((end >= F.col("low")) & (start <= F.col("high")))
                              .drop("low", "high"), "near-sessions")
        old = near.select("phone", start.alias("start"), end.alias("end"), "records", "up", "down")
        now = traffic.join_runs(old.unionByName(runs), pause_minutes)
        both = now.alias("now").join(near.alias("old"), list(SESSION), "full")
        gone = F.col("now.records").isNull()
        values = [F.when(gone, F.col(f"old.{c}")).otherwise(F.col(f"now.{c}")).alias(c) for c in ("session_end", "up", "down", "total")]
        changed = (both.where(~F.col("now.records").eqNullSafe(F.col("old.records")))
                   .select(*SESSION, F.coalesce("now.records", F.lit(0)).alias("records"), *values))
        keyed_batches(table)(changed, batch_id)

    return _start(records.writeStream.foreachBatch(update), checkpoint, trigger)


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """(phone, session_start, session_end, records, up, down, total) as of the last micro-batch."""
    return read_current(spark, table, SESSION).where("records > 0")


def dedupe_records(records: DataFrame, table: str, checkpoint: str, event_time: str = "received_at",
                   delay: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct record once to a Parquet table.

    Copies are equal in every column, the arrival time included, so the deduplication state of
    a row can be dropped once the watermark on ``event_time`` has passed it.
    """
    distinct = records.withWatermark(event_time, delay).dropDuplicates(records.columns)
    return _start(distinct.writeStream.outputMode("append").format("parquet").option("path", table),
                  checkpoint, trigger)


def hourly_page_views(requests: DataFrame, table: str, late_table: str, checkpoint: str,
                      allowed_lateness: str = "1 hour", delay: str = "2 hours",
                      trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Requests per (hour of ts, page), each window written once it can no longer change.

    A request counts when it has a page and a ts and arrived at most ``allowed_lateness`` after
    ts; later ones go to ``late_table``. The watermark ``delay`` is larger than the allowed
    lateness, so a request that counts is never dropped by Spark as too old.
    """
    parsed, _ = pages.parse_request_lines(requests, "skip", keep=("ts", "received_at"))
    timed = parsed.where(F.col("ts").isNotNull()).withWatermark("ts", delay)
    on_time = F.col("received_at") <= F.col("ts") + F.expr(f"INTERVAL {allowed_lateness}")
    counts = (timed.where(on_time).groupBy(F.window("ts", "1 hour").alias("w"), "page")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "page", "n"))
    main = _start(counts.writeStream.outputMode("append").format("parquet").option("path", table),
                  checkpoint + "/counts", trigger)
    late = parsed.where(F.col("ts").isNotNull() & ~on_time)
    side = _start(late.writeStream.outputMode("append").format("parquet").option("path", late_table),
                  checkpoint + "/late", trigger)
    return main, side


def region_traffic_windows(records: DataFrame, prefixes: DataFrame, table: str, late_table: str,
                           checkpoint: str, allowed_lateness: str = "2 hours",
                           delay: str = "3 hours", trigger: dict | None = None
                           ) -> tuple[StreamingQuery, StreamingQuery]:
    """Traffic per (home region, 10-minute event-time window); rows arriving more than
    ``allowed_lateness`` after their event time go to ``late_table``."""
    timed = records.withColumn("event_time", F.timestamp_millis("ts_ms"))
    on_time = F.col("received_at") <= F.col("event_time") + F.expr(f"INTERVAL {allowed_lateness}")
    located = traffic.assign_region(timed.withWatermark("event_time", delay), prefixes)
    windows = (located.where(on_time)
               .groupBy("region_id", F.window("event_time", "10 minutes").alias("w"))
               .agg(F.count(F.lit(1)).alias("records"),
                    F.sum(F.col("up_bytes").cast("bigint")).alias("up"),
                    F.sum(F.col("down_bytes").cast("bigint")).alias("down"))
               .select("region_id", F.col("w.start").alias("window_start"), "records", "up", "down",
                       (F.col("up") + F.col("down")).alias("total")))
    main = _start(windows.writeStream.outputMode("append").format("parquet").option("path", table),
                  checkpoint + "/windows", trigger)
    late = timed.where(~on_time).drop("event_time")
    side = _start(late.writeStream.outputMode("append").format("parquet").option("path", late_table),
                  checkpoint + "/late", trigger)
    return main, side


def enrich_order_stream(orders: DataFrame, current: DataFrame, table: str, unmatched_table: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Join arriving orders to the current accounts; matched rows go to ``table``, orders without
    a user or account to ``unmatched_table``. Both outputs are written per micro-batch id, so a
    replayed batch overwrites its own earlier attempt.

    The accounts are read once: they are written as a table in the shared folder before the
    stream starts, and every micro-batch joins against that table.
    """
    accounts, _ = materialize(current.select("user_id", "name", "age", "friend"), "stream-accounts")

    def write(batch: DataFrame, batch_id: int) -> None:
        heads = batch.select("order_id", "user_id", "source_file")
        enrich_orders(heads, accounts).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        unmatched = heads.where(F.col("user_id").isNull()).unionByName(
            heads.where(F.col("user_id").isNotNull()).join(accounts.select("user_id"), "user_id", "left_anti")
            .select("order_id", "user_id", "source_file"))
        unmatched.write.mode("overwrite").parquet(f"{unmatched_table}/batch_id={batch_id}")

    return _start(orders.writeStream.foreachBatch(write), checkpoint, trigger)

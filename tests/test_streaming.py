"""Streaming jobs fed with small files written here, one file per run, each run a restart of
the job on the same checkpoint."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchwise.operators import traffic, words
from batchwise.sources import filesystem
from batchwise.streaming import jobs, sinks
from batchwise.streaming.sinks import read_current

FLOW = ("ts_ms long, phone string, access_point string, ip string, host string, category string, "
        "up_packets long, down_packets long, up_bytes long, down_bytes long, status int, received_at timestamp")
BASE = dt.datetime(2026, 3, 1)


def flow_row(minute, phone, up, down, late_hours=0.0):
    event = BASE + dt.timedelta(minutes=minute)
    ts_ms = int(event.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return (ts_ms, phone, "MAC", "ip", "h", "c", 1, 1, up, down, 200, event + dt.timedelta(hours=late_hours))


def run_in_pieces(spark, folder, schema, pieces, start):
    for number, rows in enumerate(pieces):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/in/chunk-{number:03d}")
        stream = spark.readStream.schema(schema).parquet(f"{folder}/in/chunk-*")
        started = start(stream)
        for query in started if isinstance(started, tuple) else (started,):
            query.awaitTermination()
            assert query.exception() is None


# Made-up traffic records for the tests.
PIECES = [[flow_row(1, "135a", 10, 1), flow_row(2, "136b", 5, 5)],
          [flow_row(3, "135a", 10, 1), flow_row(3, "135a", 10, 1)],
          [flow_row(70, "999", 1, 1), flow_row(5, "136b", 2, 2, late_hours=3)]]


def test_traffic_totals_survive_restarts(spark, scratch):
    run_in_pieces(spark, scratch, FLOW, PIECES,
                  lambda s: jobs.traffic_totals(s, f"{scratch}/totals", f"{scratch}/ckpt"))
    got = sorted(tuple(r) for r in read_current(spark, f"{scratch}/totals", ["phone"])
                 .select("phone", "up", "down", "total").collect())
    batch = spark.createDataFrame([r for p in PIECES for r in p], FLOW)
    assert got == sorted(tuple(r) for r in traffic.traffic_totals(batch).collect())


def test_dedupe_appends_each_row_once(spark, scratch):
    run_in_pieces(spark, scratch, FLOW, PIECES,
                  lambda s: jobs.dedupe_records(s, f"{scratch}/clean", f"{scratch}/ckpt"))
    got = spark.read.schema(FLOW).parquet(f"{scratch}/clean")
    batch = spark.createDataFrame([r for p in PIECES for r in p], FLOW).distinct()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_word_count_stream(spark, scratch):
    schema = "doc string, line_no int, line string"
    pieces = [[("d", 1, "a b a"), ("d", 2, "")], [("d", 3, "b  c "), ("d", 1, "a b a")]]
    run_in_pieces(spark, scratch, schema, pieces,
                  lambda s: jobs.word_count(s, f"{scratch}/counts", f"{scratch}/ckpt"))
    got = {r.word: r.n for r in read_current(spark, f"{scratch}/counts", ["word"]).collect()}
    batch = spark.createDataFrame([r for p in pieces for r in p], schema)
    assert got == {r.word: r.n for r in words.word_count(batch).collect()}


def test_region_windows_split_late_rows(spark, scratch):
    prefixes = spark.createDataFrame([("135", 0), ("136", 1)], "prefix string, region_id int")
    closing = [flow_row(60 * 24 * 3, "closing", 0, 0, late_hours=72)]
    run_in_pieces(spark, scratch, FLOW, PIECES + [closing],
                  lambda s: jobs.region_traffic_windows(s, prefixes, f"{scratch}/win", f"{scratch}/late",
                                                        f"{scratch}/ckpt"))
    got = sorted((r.region_id, r.window_start.minute, r.records, r.up, r.down, r.total)
                 for r in spark.read.parquet(f"{scratch}/win").collect())
    assert got == [(0, 0, 3, 30, 3, 33), (1, 0, 1, 5, 5, 10), (9, 10, 1, 1, 1, 2)]
    late = spark.read.parquet(f"{scratch}/late").where(F.col("phone") != "closing")
    assert [r.phone for r in late.collect()] == ["136b"]


def test_compaction_keeps_the_current_table(spark, scratch):
    from batchwise.streaming.sinks import compact

    table, checkpoint = f"{scratch}/totals", f"{scratch}/ckpt"

    def start(stream):
        return jobs.traffic_totals(stream, table, checkpoint)

    run_in_pieces(spark, scratch, FLOW, PIECES[:2], start)
    before = sorted(map(tuple, read_current(spark, table, ["phone"]).collect()))
    first = compact(spark, table, ["phone"])
    assert sorted(map(tuple, read_current(spark, table, ["phone"]).collect())) == before
    later = [[flow_row(80, "135a", 1, 1)], PIECES[2]]
    for number, rows in enumerate(later, start=2):
        spark.createDataFrame(rows, FLOW).coalesce(1).write.parquet(f"{scratch}/in/chunk-{number:03d}")
        stream = spark.readStream.schema(FLOW).parquet(f"{scratch}/in/chunk-*")
        query = start(stream)
        query.awaitTermination()
        if number == 2:
            second = compact(spark, table, ["phone"])
            assert second != first
            assert compact(spark, table, ["phone"]) == second
    batch = spark.createDataFrame([r for p in PIECES for r in p] + later[0], FLOW)
    got = read_current(spark, table, ["phone"]).select("phone", "up", "down", "total")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, traffic.traffic_totals(batch).collect()))


def test_hourly_views_set_late_requests_aside(spark, scratch):
    schema = "line string, ts timestamp, received_at timestamp"

    def request(page, minute, late_minutes=0):
        at = BASE + dt.timedelta(minutes=minute)
        return (f"2026/03/01 {page}", at, at + dt.timedelta(minutes=late_minutes))

    pieces = [[request("a", 5), request("a", 50), request("b", 10, 60)], [request("a", 20, 61), request("a", 70)],
              [request("closing", 60 * 24)]]
    run_in_pieces(spark, scratch, schema, pieces, lambda s: jobs.hourly_page_views(
        s, f"{scratch}/views", f"{scratch}/late", f"{scratch}/ckpt"))
    views = spark.read.parquet(f"{scratch}/views").collect()
    assert sorted((r.window_start.hour, r.page, r.n) for r in views) == [(0, "a", 2), (0, "b", 1), (1, "a", 1)]
    assert [(r.page, r.ts.minute) for r in spark.read.parquet(f"{scratch}/late").collect()] == [("a", 20)]


def test_orders_without_account_go_to_their_own_table(spark, scratch):
    accounts = spark.createDataFrame([(1, "Ann", 30, "Bob")], "user_id long, name string, age int, friend string")
    pieces = [[(10, 1, "f"), (11, None, "f")], [(12, 9, "f"), (13, 1, "f")]]
    run_in_pieces(spark, scratch, "order_id long, user_id long, source_file string", pieces,
                  lambda s: jobs.enrich_order_stream(s, accounts, f"{scratch}/out", f"{scratch}/alone", f"{scratch}/ckpt"))
    matched = [r.order_id for r in spark.read.parquet(f"{scratch}/out").where("name IS NOT NULL").collect()]
    assert sorted(matched) == [10, 13]
    assert sorted(r.order_id for r in spark.read.parquet(f"{scratch}/alone").collect()) == [11, 12]


def test_a_replayed_batch_replaces_itself(spark, scratch):
    from batchwise.streaming.sinks import keyed_batches

    write = keyed_batches(f"{scratch}/table")
    for number, rows in ((0, [("a", 1), ("b", 1)]), (1, [("a", 5)]), (1, [("a", 2)])):
        write(spark.createDataFrame(rows, "word string, n long"), number)
    assert sorted(map(tuple, read_current(spark, f"{scratch}/table", ["word"]).collect())) == [("a", 2), ("b", 1)]


def test_late_records_join_and_extend_sessions(spark, scratch):
    # made-up records: the third run closes the gap between two stored sessions, the last one comes before all others
    pieces = [[flow_row(0, "135a", 1, 2), flow_row(50, "135a", 1, 2), flow_row(300, "135a", 1, 2), flow_row(5, "", 3, 3)],
              [flow_row(90, "135a", 4, 4), flow_row(400, "136b", 1, 1), flow_row(50, "135a", 1, 2)],
              [flow_row(25, "135a", 7, 7, late_hours=9), flow_row(6, "", 1, 0)],
              [flow_row(-500, "135a", 1, 1), flow_row(310, "135a", 1, 1)]]
    for number in range(len(pieces)):
        run_in_pieces(spark, f"{scratch}/{number}", FLOW, pieces[:number + 1],
                      lambda s: jobs.subscriber_sessions(s, f"{scratch}/{number}/sessions", f"{scratch}/{number}/ckpt"))
        got = jobs.read_sessions(spark, f"{scratch}/{number}/sessions")
        batch = traffic.subscriber_sessions(spark.createDataFrame([r for p in pieces[:number + 1] for r in p], FLOW))
        assert got.columns == batch.columns and sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))


def test_a_replayed_batch_of_sessions_changes_nothing(spark, scratch):
    def start(stream, checkpoint):
        return jobs.subscriber_sessions(stream, f"{scratch}/sessions", checkpoint)

    run_in_pieces(spark, scratch, FLOW, PIECES[:1], lambda s: start(s, f"{scratch}/one"))
    before = sorted(map(tuple, jobs.read_sessions(spark, f"{scratch}/sessions").collect()))
    jobs.finish(start(spark.readStream.schema(FLOW).parquet(f"{scratch}/in/chunk-*"), f"{scratch}/two"))
    assert sorted(map(tuple, jobs.read_sessions(spark, f"{scratch}/sessions").collect())) == before


def test_sessions_are_updated_from_those_of_the_same_time(spark, scratch, monkeypatch):
    # made-up records: the second run comes a month later and meets one session of its own time
    pieces = [[flow_row(0, "135a", 1, 1), flow_row(60 * 24 * 30, "135a", 1, 1)], [flow_row(60 * 24 * 30 + 5, "135a", 2, 2)]]
    found, stored = [], []

    def read_before(*args):
        sessions = sinks.read_before(*args)
        found.append(sessions and [r.session_start for r in sessions.collect()])
        assert not sessions or "GreaterThanOrEqual(session_end," in sessions._jdf.queryExecution().executedPlan().toString()
        return sessions

    def materialize(df, label):
        stored.append(label)
        return filesystem.materialize(df, label)

    monkeypatch.setattr(jobs, "read_before", read_before)
    monkeypatch.setattr(jobs, "materialize", materialize)
    setting = "spark.sql.parquet.outputTimestampType"
    kept = spark.conf.get(setting)
    run_in_pieces(spark, scratch, FLOW, pieces, lambda s: jobs.subscriber_sessions(s, f"{scratch}/sessions", f"{scratch}/ckpt"))
    assert spark.conf.get(setting) == kept
    assert found == [None, [BASE + dt.timedelta(days=30)]]
    assert stored == ["session-runs", "session-runs", "near-sessions"]
    for file in glob.glob(f"{scratch}/sessions/deltas/*/*.parquet"):
        assert all(pq.read_metadata(file).row_group(0).column(i).statistics.has_min_max for i in (1, 2))
    assert sorted((r.session_start, r.records) for r in jobs.read_sessions(spark, f"{scratch}/sessions").collect()) == [
        (BASE, 1), (BASE + dt.timedelta(days=30), 2)]


def test_records_without_phone_or_time_meet_no_stored_session(spark, scratch):
    # made-up records, without a phone, a time or byte counts
    def without(row, *places):
        return tuple(None if i in places else value for i, value in enumerate(row))

    pieces = [[without(flow_row(0, "", 1, 1), 1), without(flow_row(0, "135a", 1, 1), 0), without(flow_row(0, "136b", 1, 1), 8, 9)],
              [without(flow_row(5, "", 2, 2), 1), without(flow_row(5, "135a", 2, 2), 0), without(flow_row(5, "136b", 2, 2), 8)],
              [without(flow_row(9, "135a", 4, 4), 0)]]
    run_in_pieces(spark, scratch, FLOW, pieces, lambda s: jobs.subscriber_sessions(s, f"{scratch}/sessions", f"{scratch}/ckpt"))
    got = jobs.read_sessions(spark, f"{scratch}/sessions").selectExpr(
        "phone", "minute(session_start)", "minute(session_end)", "records", "up", "down", "total").collect()
    assert sorted(map(tuple, got), key=str) == [
        ("135a", None, None, 1, 4, 4, 8), ("136b", 0, 5, 2, None, 2, None), (None, 0, 0, 1, 1, 1, 2), (None, 5, 5, 1, 2, 2, 4)]


def test_dropped_rows_count_after_their_reports_are_gone(spark, scratch):
    # made-up events: the third file comes long after its time, six files before the end
    schema = "at timestamp, n int"
    for number, minute in enumerate([1000, 1001, 1, *range(1002, 1008)]):
        rows = spark.createDataFrame([(BASE + dt.timedelta(minutes=minute), number)], schema)
        rows.coalesce(1).write.parquet(f"{scratch}/in/chunk-{number:03d}")
    events = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/chunk-*")
    hourly = events.withWatermark("at", "1 minute").groupBy(F.window("at", "1 hour")).count()
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    try:
        query = (hourly.writeStream.format("noop").outputMode("append").option("checkpointLocation", f"{scratch}/ckpt")
                 .trigger(availableNow=True).start())
        with pytest.raises(RuntimeError, match="1 rows arrived behind the watermark"):
            jobs.finish(query, poll_seconds=0.02)
        assert not any(s.numRowsDroppedByWatermark for p in query.recentProgress for s in p.stateOperators)
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")

"""Loading the traffic log by arrival day, and friend lists from text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from batchwise.operators import traffic
from batchwise.plans import jobs
from batchwise.sources.text import parse_friend_lists


def test_daily_load_keeps_every_row_and_reloads_add_nothing(spark, data_dir, scratch):
    tables = os.path.join(data_dir, "sf0.001")
    log = spark.read.parquet(f"{tables}/flow_log.parquet")
    stored = jobs.traffic_daily_load_job(spark, tables, f"{scratch}/days")
    expected = log.select(traffic.event_day().alias("event_day"), *log.columns)
    assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()
    day = log.select(F.max(traffic.arrival_day())).first()[0]
    traffic.load_arrival_day(log, day, f"{scratch}/days")
    assert spark.read.parquet(f"{scratch}/days").count() == log.count()


def test_friend_lists_from_text(spark):
    lines = spark.createDataFrame([("ann:bob, cy,bob",), ("dee:",), (" Eve:x:y",)], "line string")
    assert [tuple(r) for r in parse_friend_lists(lines).collect()] == [
        ("ann", ["bob", " cy", "bob"]), ("dee", []), (" Eve", ["x:y"])]
    with pytest.raises(Exception, match="without a colon"):
        parse_friend_lists(spark.createDataFrame([("ann",)], "line string")).count()

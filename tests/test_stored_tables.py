"""Stored tables that follow changes: the search index, the account history; and who stays. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from batchwise.operators import accounts, live_index
from batchwise.operators.index import term_frequency

ACCOUNTS = "user_id long, name string, age int, friend string, updated_at timestamp"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_index_follows_deliveries(spark, scratch):
    table = scratch + "/index"

    def deliver(*lines):
        live_index.apply_delivery(spark, table, spark.createDataFrame(lines, "doc string, line string"))

    def withdraw(*docs):
        live_index.apply_delivery(spark, table, withdrawn=spark.createDataFrame([(d,) for d in docs], "doc string"))

    def current():
        return rows(live_index.read_index(spark, table))

    assert current() == []
    deliver(("a", "x y x"), ("a", "x"), ("b", "y"), ("c", ""), (None, "x"), ("d", None))
    first = [("", "c", 1), ("x", "a", 3), ("y", "a", 1), ("y", "b", 1)]
    assert current() == first
    for _ in range(2):
        deliver(("a", "z"), ("e", "x"))
        assert current() == [("", "c", 1), ("x", "e", 1), ("y", "b", 1), ("z", "a", 1)]
    live_index.compact_index(spark, table)
    live_index.compact_index(spark, table)
    assert current() == [("", "c", 1), ("x", "e", 1), ("y", "b", 1), ("z", "a", 1)]
    for _ in range(2):
        withdraw("a", "c", "unknown", None)
        assert current() == [("x", "e", 1), ("y", "b", 1)]
    deliver(("b", "   "), ("a", "back"))
    assert current() == [("back", "a", 1), ("x", "e", 1)]


def test_index_passes_over_a_delivery_that_broke_off(spark, scratch):
    table = scratch + "/index"
    lines = spark.createDataFrame([("a", "x y")], "doc string, line string")
    live_index.apply_delivery(spark, table, lines)
    # as a job leaves it that was stopped while writing: rows without the mark of success
    broken = spark.createDataFrame([("z", "a", 1, 2), (None, "a", None, 2)], live_index.STORED)
    broken.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(table + "/delivery=2")
    assert not os.path.exists(table + "/delivery=2/_SUCCESS")
    assert rows(live_index.read_index(spark, table)) == [("x", "a", 1), ("y", "a", 1)]
    live_index.apply_delivery(spark, table, lines.withColumn("line", F.lit("z")))
    assert rows(live_index.read_index(spark, table)) == [("z", "a", 1)]


def test_words_of_a_delivery_are_counted_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    counted = []

    def count(lines):
        counted.append(lines.rdd.getNumPartitions())
        return term_frequency(lines)

    monkeypatch.setattr(live_index, "term_frequency", count)
    live_index.apply_delivery(spark, scratch + "/index", spark.createDataFrame([("a", "x y"), ("b", "x")], "doc string, line string").coalesce(1))
    assert counted == [8]
    assert rows(live_index.read_index(spark, scratch + "/index")) == [("x", "a", 1), ("x", "b", 1), ("y", "a", 1)]


def test_history_is_the_same_in_any_order(spark, scratch):
    at = [dt.datetime(2026, 1, d, h) for d in (1, 2, 9) for h in (0, 5)]
    changes = [(1, "a", 1, None, at[0]), (1, "a", 1, None, at[1]), (1, "b", None, "f", at[4]), (1, "b", 2, None, at[4]),
               (2, None, None, None, at[3]), (1, " a", 0, "f", at[5]), (2, None, None, None, at[3]), (None, "n", 1, None, at[0]),
               (None, "n", 2, None, at[2])]
    want = sorted([(1, at[0], at[1], "a", 1, None), (1, at[1], at[4], "a", 1, None), (1, at[4], at[5], "b", 2, None),
                   (1, at[5], None, " a", 0, "f"), (2, at[3], None, None, None, None), (None, at[0], at[2], "n", 1, None),
                   (None, at[2], None, "n", 2, None)], key=repr)
    draw = random.Random(3)
    for trial in range(3):
        draw.shuffle(changes)
        for part in (changes[:4], changes[4:], changes[2:6]):
            stored = accounts.merge_account_history(spark.createDataFrame(part, ACCOUNTS), f"{scratch}/history {trial}")
        assert rows(stored) == want

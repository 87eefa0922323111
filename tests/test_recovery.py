"""Stored tables stay readable after a write that was cut off."""

from __future__ import annotations

import os

from batchwise.operators import accounts
from batchwise.streaming.sinks import compact, keyed_batches, read_current


def test_merge_passes_over_an_unfinished_version(spark, scratch):
    table = f"{scratch}/accounts"
    changes = spark.sql("SELECT 1L user_id, 'Ann' name, 30 age, 'Bo' friend, timestamp'2026-03-01' updated_at")
    accounts.upsert_accounts(spark, changes, table)
    os.makedirs(f"{table}/version=2/_temporary/0")
    assert accounts.read_current_table(spark, table).count() == 1
    later = changes.selectExpr("2L user_id", "name", "age", "friend", "updated_at")
    assert accounts.upsert_accounts(spark, later, table).count() == 2
    assert os.path.exists(f"{table}/version=3/_SUCCESS")
    assert accounts.read_current_table(spark, table).count() == 2


def test_compaction_passes_over_an_unfinished_snapshot(spark, scratch):
    table = f"{scratch}/counts"
    write = keyed_batches(table)
    write(spark.sql("SELECT 'a' word, 1L n"), 0)
    write(spark.sql("SELECT 'a' word, 3L n"), 1)
    os.makedirs(f"{table}/snapshots/upto=1/_temporary/0")
    assert [tuple(r) for r in read_current(spark, table, ["word"]).collect()] == [("a", 3)]
    folder = compact(spark, table, ["word"])
    assert folder.endswith("upto=1-1") and compact(spark, table, ["word"]) == folder
    assert [tuple(r) for r in read_current(spark, table, ["word"]).collect()] == [("a", 3)]

"""Sessions open at once, phones per period, phrases and offers on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from batchwise.operators import phrases, recommend
from batchwise.operators.running import with_total_before
from batchwise.operators.traffic import subscriber_sessions
from tests.test_plans import plan_of

MINUTE = 60_000


def test_totals_run_on_over_blocks(spark):
    draw = random.Random(1)
    rows = [(key, at, draw.randint(-5, 5)) for key in "ab" for at in draw.sample(range(1000), 200)]
    table = spark.createDataFrame(rows, "key string, at int, value int")
    for width in (1, 30, 5000):
        got = with_total_before(table, ["key"], "at", F.floor(F.col("at") / width), "value", "before").collect()
        assert sorted(tuple(r) for r in got) == sorted(
            (k, at, v, sum(w for j, t, w in rows if j == k and t < at)) for k, at, v in rows)


def test_phrases_run_over_line_ends(spark, scratch):
    lines = [("d", 1, "a b a"), ("d", 2, "b a b"), ("d", 4, "a"), ("d", 5, ""), ("d", 6, "b"), ("d", 9, "a  b"), ("d", 5000, "a"), ("d", 9000, "  "),
             ("d", 9001, "b"), ("e", 1, "a"), ("f", 1, "b a b"), (None, 1, "a b"), ("g", 1, None)]
    phrases.store_positions(phrases.word_positions(spark.createDataFrame(lines, "doc string, line_no int, line string")), scratch + "/index")
    index = spark.read.parquet(scratch + "/index")

    def found(*words):
        return sorted(tuple(r) for r in phrases.find_phrase(index, list(words)).collect())

    assert found("a", "b") == [("d", 1, 0), ("d", 1, 2), ("d", 2, 1), ("d", 5000, 0), ("f", 1, 1)]
    assert found("b", "a", "b") == [("d", 1, 1), ("d", 2, 0), ("d", 9, 2), ("f", 1, 0)]
    assert found("e") == [] and len(found("a")) == 8
    for wrong in ([], ["a", ""]):
        with pytest.raises(ValueError):
            phrases.find_phrase(index, wrong)


def test_offers_are_new_and_follow_taste(spark):
    draw = random.Random(4)
    kinds = [[f"tea {i}" for i in range(15)], [f"screw {i}" for i in range(15)]]
    rows = [(user, product) for user in range(300) for product in draw.sample(kinds[user % 2], 5)]
    rows += [(user, "bag") for user in range(0, 300, 3)] + [(900, p) for own in kinds for p in own] + [(901, "odd"), (None, "x"), (5, None)]
    lines = spark.createDataFrame([*rows, *rows[:50]], "user_id long, product string")
    purchases = recommend.bought(lines)
    assert purchases.count() == len(rows) - 2
    popular = purchases.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    owned = defaultdict(set)
    for user, product in rows[:-2]:
        owned[user].add(product)
    for basket in (256, 10):
        offers = defaultdict(list)
        for r in recommend.recommend(purchases, 5, recommend.learn_pairs(purchases, popular, basket=basket)).orderBy("user_id", "rank").collect():
            offers[r.user_id].append(r)
        for user, own in owned.items():
            left = 32 - len(own)
            assert [r["rank"] for r in offers[user]] == list(range(1, min(5, left) + 1))
            assert not own & {r["product"] for r in offers[user]} and len({r["product"] for r in offers[user]}) == min(5, left)
            assert all(a.score >= b.score for a, b in zip(offers[user], offers[user][1:]))
    rates = recommend.hit_rates(purchases, 5).first()
    assert rates.buyers == 301 and rates.model > 1.3 * rates.most_bought
    with pytest.raises(ValueError):
        recommend.recommend(purchases, 0)
    assert recommend.recommend(purchases.limit(0), 5).collect() == []


def test_offers_stay_where_their_buyer_is(spark):
    """Each purchase gives some twenty offers, so only the purchases may be moved."""
    purchases = spark.createDataFrame([(u, f"p{(u * i) % 11}") for u in range(1, 9) for i in range(6)], "user_id long, product string")
    pairs = spark.createDataFrame([("p1", "p2", 1.0), ("p2", "p1", 1.0)], "owned string, product string, gain double")
    offers = recommend.recommend(purchases, 2, pairs)
    assert offers.count() == 16
    plan = plan_of(offers)
    assert "hashpartitioning(user_id" in plan and not re.search(r"hashpartitioning\(user_id#\d+L, [a-z]+#", plan)


def test_sessions_end_after_a_longer_pause(spark):
    records = [("1", 0, 1), ("1", 30, 2), ("1", 61, 4), ("1", 61, 4), ("2", 10, 8)]
    table = spark.createDataFrame([(p, m * MINUTE, n, 2 * n) for p, m, n in records], "phone string, ts_ms long, up_bytes long, down_bytes long")
    start = dt.datetime(1970, 1, 1)
    want = [("1", 0, 30, 2, 3, 6, 9), ("1", 61, 61, 2, 8, 16, 24), ("2", 10, 10, 1, 8, 16, 24)]
    assert sorted(tuple(r) for r in subscriber_sessions(table).collect()) == [
        (p, start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=b), *rest) for p, a, b, *rest in want]

"""Request-log parsing, page rankings and the frequent-page summary."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from batchwise.operators import pages

LINES = ["2024/03/01 shop.example/cart", "2024/03/01 shop.example/cart\r",
         "2024/03/01 shop.example/cart  ", "2024/03/01  shop.example/x", "2024/03/02 Shop.example/cart",
         "2024/03/02 site.example/p%20q extra", "2024/03/02", "", "   ", "bad-date page.example/"]


def requests(spark, lines):
    return spark.createDataFrame([(line, None) for line in lines], "line string, ts timestamp")


def test_parse_request_lines(spark):
    rows, rejects = pages.parse_request_lines(requests(spark, LINES), "quarantine")
    got = [(r.day, r.page) for r in rows.collect()]
    assert got == [("2024/03/01", "shop.example/cart")] * 3 + [
        ("2024/03/01", ""), ("2024/03/02", "Shop.example/cart"), ("2024/03/02", "site.example/p%20q"),
        ("bad-date", "page.example/")]
    assert sorted(r.line for r in rejects.collect()) == sorted(["2024/03/02", "", "   "])
    strict, _ = pages.parse_request_lines(requests(spark, LINES), "fail")
    with pytest.raises(Exception, match="invalid request line"):
        strict.collect()


def test_top_pages_ties_keep_smaller_page(spark):
    rows = [(p, n) for p, n in [("b", 5), ("a", 5), ("c", 9), ("d", 1), ("e", 5)]]
    counts = spark.createDataFrame(rows, "page string, n long").repartition(3)
    assert [r.page for r in pages.top_pages(counts, 3).collect()] == ["c", "a", "b"]
    ranked = [(r.page, r.n) for r in pages.rank_pages(counts).collect()]
    assert [(r.page, r.n) for r in pages.top_pages(counts, 4).collect()] == ranked[:4]
    with pytest.raises(ValueError):
        pages.top_pages(counts, 0)


def test_rank_pages_collapses_identical_rows(spark):
    counts = spark.createDataFrame([("a", 2), ("a", 2), ("b", 3)], "page string, n long")
    assert [(r.page, r.n) for r in pages.rank_pages(counts).collect()] == [("b", 3), ("a", 2)]


def test_top_sites_and_days(spark):
    rows, _ = pages.parse_request_lines(requests(spark, LINES))
    sites = [(r.rank, r.site, r.n) for r in pages.top_sites(rows, 2).collect()]
    assert sites == [(1, "shop.example", 3), (2, "", 1)]
    days = [(r.day, r.rank, r.page, r.n) for r in pages.top_pages_per_day(rows, 1).orderBy("day").collect()]
    assert days[0] == ("2024/03/01", 1, "shop.example/cart", 3)


def test_approx_top_pages_keeps_its_bounds(spark):
    rng = random.Random(7)
    items = [f"hot{i}" for i in range(5) for _ in range(300 * (i + 1))]
    items += [f"page{rng.randrange(20000)}" for _ in range(30000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "page string").repartition(6)
    support = 0.01
    truth = Counter(items)
    total = len(items)
    got = {r.page: r.n for r in pages.approx_top_pages(df, support).collect()}
    for item, count in truth.items():
        if count >= support * total:
            assert item in got
    for item, n in got.items():
        assert truth[item] >= support * total / 2
        assert truth[item] <= n <= truth[item] + support * total / 2

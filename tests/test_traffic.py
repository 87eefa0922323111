"""Traffic parsing, totals, regions and estimates."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from batchwise.operators import traffic
from batchwise.plans import traffic as queries

# Made-up phone numbers and log lines for the tests.
GOOD = "1700000000000 \t13500000001\tMAC:LAB\t192.0.2.1\tcdn.example\tnews\t3\t5\t300\t4500\t200"
NINE = "1700000000001 \t13600000002\tMAC:LAB\t192.0.2.2\t3\t5\t100\t200\t200"
TRAILING_TAB = GOOD + "\t"
WITH_CR = GOOD + "\r"
TWELVE = "1700000000002 \t13500000001\tMAC\t192.0.2.1\th\tc\t3\t5\t7\t8\t200\t9"
SPACED = "1700000000003 \t13900000003\tMAC\t192.0.2.1\th\tc\t3\t5\t 512\t8 \t200"
BAD = ["1\t2\t3", "", "1700 \t139\tMAC\tip\th\tc\t3\t5\t12a\t8\t200",
       "1700 \t139\tMAC\tip\th\tc\t3\t5\t1e3\t8\t200", "1700 \t139\tMAC\tip\th\tc\t3\t5\t-\t8\t200"]


def lines_df(spark, lines):
    return spark.createDataFrame([("f.log", i + 1, line) for i, line in enumerate(lines)],
                                 "file string, line_no long, line string")


def test_parse_reads_bytes_from_the_end(spark):
    rows, rejects = traffic.parse_traffic_lines(
        lines_df(spark, [GOOD, NINE, TRAILING_TAB, WITH_CR, TWELVE, SPACED]), "quarantine")
    got = [(r.phone, r.up, r.down, r.total) for r in rows.orderBy("line_no").collect()]
    assert got == [("13500000001", 300, 4500, 4800), ("13600000002", 100, 200, 300),
                   ("13500000001", 300, 4500, 4800), ("13500000001", 300, 4500, 4800),
                   ("13500000001", 8, 200, 208), ("13900000003", 512, 8, 520)]
    assert rejects.count() == 0


def test_invalid_lines_fail_or_are_quarantined(spark):
    df = lines_df(spark, [GOOD] + BAD)
    rows, rejects = traffic.parse_traffic_lines(df, "quarantine")
    assert rows.count() == 1
    assert sorted(r.line for r in rejects.collect()) == sorted(BAD)
    strict, _ = traffic.parse_traffic_lines(df, "fail")
    with pytest.raises(Exception, match="invalid traffic line"):
        strict.collect()


def test_sums_do_not_wrap(spark):
    df = spark.createDataFrame([("p", 2_000_000_000, 1), ("p", 2_000_000_000, 1)],
                               "phone string, up_bytes long, down_bytes long")
    row = traffic.traffic_totals(df).first()
    assert (row.up, row.down, row.total) == (4_000_000_000, 2, 4_000_000_002)


def test_region_lookup_edges(spark):
    prefixes = spark.createDataFrame([("135", 0), ("136", 1), ("13", 5)], "prefix string, region_id int")
    phones = spark.createDataFrame([("13512345678",), ("13",), ("",), ("+8613512345678",),
                                    (" 13512345678",), ("13612",), ("99999999999",)], "phone string")
    got = {r.phone: r.region_id for r in traffic.assign_region(phones, prefixes).collect()}
    assert got == {"13512345678": 0, "13": 9, "": 9, "+8613512345678": 9, " 13512345678": 9,
                   "13612": 1, "99999999999": 9}


def test_all_ten_regions_and_daily_sums(spark, sf001):
    by_region = queries.traffic_by_region(spark, sf001)
    assert {r.region_id for r in by_region.select("region_id").distinct().collect()} == set(range(10))
    daily = queries.daily_traffic_per_phone(spark, sf001).groupBy("phone").agg(
        F.sum("up").alias("up"), F.sum("down").alias("down"))
    totals = queries.traffic_totals(spark, sf001)
    assert daily.join(totals, ["phone", "up", "down"], "left_anti").count() == 0
    assert daily.count() == totals.count()


def test_approx_distinct_phones_within_five_percent(spark, sf001):
    approx = {r.region_id: r.phones for r in queries.approx_distinct_phones_per_region(spark, sf001).collect()}
    exact = {r.region_id: r.phones for r in queries.traffic_region_summary(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for region, value in exact.items():
        assert abs(approx[region] - value) <= 0.05 * value


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    totals = {}
    for row in queries.traffic_by_region(spark, sf001).collect():
        totals.setdefault(row.region_id, []).append(row.total)
    for row in queries.approx_traffic_quantiles(spark, sf001).collect():
        values = sorted(totals[row.region_id])
        m = len(values)
        for q, got in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(q * m)
            slack = max(1, math.ceil(0.01 * m))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_top_subscribers_keep_smaller_phone_on_ties(spark):
    df = spark.createDataFrame([(0, "b", 5), (0, "a", 5), (0, "c", 9), (1, "z", 1)],
                               "region_id int, phone string, total long")
    got = [(r.region_id, r.rank, r.phone) for r in
           traffic.top_subscribers_per_region(df, 2).orderBy("region_id", "rank").collect()]
    assert got == [(0, 1, "c"), (0, 2, "a"), (1, 1, "z")]
    with pytest.raises(ValueError):
        traffic.top_subscribers_per_region(df, 0)


def test_rank_subscribers_order_holds_across_partitions(spark):
    rows = [(f"p{i:03d}", i % 7, 0, i % 7) for i in range(200)]
    df = spark.createDataFrame(rows, "phone string, up long, down long, total long").repartition(7)
    got = [(r.total, r.phone) for r in traffic.rank_subscribers(df).collect()]
    assert got == sorted(got, key=lambda t: (-t[0], t[1]))


def test_dedupe_keeps_rows_differing_in_any_column(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, None)], "a int, b string")
    assert sorted(traffic.dedupe_records(df).collect(), key=str) == sorted(
        spark.createDataFrame([(1, None), (1, "x"), (2, None)], "a int, b string").collect(), key=str)


def test_category_labeler_beats_majority_guess(spark, sf001):
    from batchwise.operators.labels import holdout_accuracy, label_categories

    records = queries.flow_log(spark, sf001)
    model, majority = holdout_accuracy(records)
    assert model > majority
    filled = label_categories(records)
    assert filled.count() == records.count()
    given = filled.where("category_source = 'given'").count()
    assert given == records.where("category IS NOT NULL AND trim(category) <> ''").count()
    assert filled.where("category_source IN ('host', 'site') AND category IS NULL").count() == 0


def test_category_traffic_adds_up_to_the_log(spark, sf001):
    per_day = queries.traffic_by_category_per_day(spark, sf001)
    got = per_day.agg(F.sum("records"), F.sum("up"), F.sum("down")).first()
    want = queries.flow_log(spark, sf001).agg(F.count(F.lit(1)), F.sum("up_bytes"), F.sum("down_bytes")).first()
    assert tuple(got) == tuple(want)
    assert per_day.count() == per_day.select("day", "category").distinct().count()

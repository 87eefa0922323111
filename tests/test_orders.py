"""Order lines, top lines per order, the order-user join and the accounts table."""

from __future__ import annotations

import contextlib
import io

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from batchwise.operators import accounts, orders
from batchwise.operators.friends import shared_friend_pairs

SCHEMA = "order_id long, user_id long, product string, price decimal(12,2), qty int"


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_amount_is_exact(spark):
    row = orders.with_amount(lines(spark, [(1, 1, "tea", Decimal("0.10"), 3)])).first()
    assert row.amount == Decimal("0.30")
    assert orders.with_amount(lines(spark, [(1, 1, "x", None, 3)])).schema["amount"].dataType.simpleString() == "decimal(23,2)"


def test_top_lines_ties_short_orders_and_bad_n(spark):
    rows = [(1, 7, "b", Decimal("2.00"), 1), (1, 7, "a", Decimal("1.00"), 2), (1, 7, "c", Decimal("5.00"), 1),
            (1, 7, "z", Decimal("1.00"), 1), (2, 8, "only", Decimal("3.00"), 1),
            (3, 9, "～", Decimal("1.00"), 1), (3, 9, "\U0001F600", Decimal("1.00"), 1),
            (4, 1, "dup", Decimal("1.00"), 1), (4, 1, "dup", Decimal("1.00"), 1), (4, 1, "x", None, 9)]
    got = [(r.order_id, r.product) for r in orders.top_lines_per_order(lines(spark, rows), 3)
           .orderBy("order_id", F.col("amount").desc(), "product").collect()]
    assert got == [(1, "c"), (1, "a"), (1, "b"), (2, "only"), (3, "～"), (3, "\U0001F600"),
                   (4, "dup"), (4, "dup")]
    one = orders.top_lines_per_order(lines(spark, rows), 1).where("order_id = 3").first()
    assert one.product == "～"
    with pytest.raises(ValueError):
        orders.top_lines_per_order(lines(spark, rows), 0)
    assert sorted(orders.first_lines_per_order(lines(spark, rows), 2).collect()) == \
        sorted(orders.top_lines_per_order(lines(spark, rows), 2).collect())


def test_parse_order_lines(spark):
    # Made-up order lines for the test.
    text = spark.createDataFrame([("1,2,  green tea ,0.10, 3",), ("3,4,绿茶,12.5,4",)], "value string")
    got = [(r.product, r.price, r.qty, r.amount) for r in orders.parse_order_lines(text).collect()]
    assert got == [("  green tea ", Decimal("0.10"), 3, Decimal("0.30")),
                   ("绿茶", Decimal("12.50"), 4, Decimal("50.00"))]
    for bad in ("1,2,x,1.0", "1,2,x,1.0,q", "1,2,x,1.0,3,extra"):
        with pytest.raises(Exception):
            orders.parse_order_lines(spark.createDataFrame([(bad,)], "value string")).collect()


def test_cluster_order_lines_layout(spark):
    rows = [(o, 1, f"p{i}", Decimal(i), 1) for o in range(20) for i in range(5)] + [(3, 1, "n", None, 1)]
    clustered = orders.cluster_order_lines(lines(spark, rows), 2)
    parts = clustered.rdd.glom().collect()
    assert len(parts) == 2
    owner = {}
    for index, part in enumerate(parts):
        keys = [(r.order_id, -(r.amount if r.amount is not None else Decimal(-1))) for r in part]
        assert keys == sorted(keys)
        for r in part:
            assert owner.setdefault(r.order_id, index) == index


ACCOUNTS = "user_id long, name string, age int, friend string, updated_at timestamp"


def test_current_account_choice(spark):
    import datetime as dt
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    # Made-up account versions for the test.
    rows = [(1, "ada", 30, "lin", t1), (1, "Ada", 31, None, t2), (1, "Ada", None, "x", t2),
            (2, None, None, None, t1), (2, "bo", 0, None, t1)]
    got = {r.user_id: (r.name, r.age, r.friend) for r in
           accounts.current_accounts(spark.createDataFrame(rows, ACCOUNTS)).collect()}
    assert got == {1: ("Ada", 31, None), 2: ("bo", 0, None)}


def test_enrich_and_orphans_account_for_every_order(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    users = spark.createDataFrame([(1, "ada", 30, "lin", t), (1, "ada", 30, "lin", t), (2, "bo", 4, "x", t)], ACCOUNTS)
    heads = spark.createDataFrame([(10, 1, "order.txt.1"), (10, 1, "order.txt.2"), (11, None, "order.txt.1"),
                                   (12, 3, "order.txt.1"), (13, 2, "order.txt.2")],
                                  "order_id long, user_id long, source_file string")
    current = accounts.current_accounts(users)
    for merge in (False, True):
        joined = sorted(tuple(r) for r in orders.enrich_orders(heads, current, merge=merge).collect())
        assert joined == [(10, 1, "ada", 30, "lin"), (10, 1, "ada", 30, "lin"), (13, 2, "bo", 4, "x")]
    orphans = sorted(tuple(r) for r in orders.orders_without_account(heads, users).collect())
    assert orphans == [(11, None, "order.txt.1", "no_user"), (12, 3, "order.txt.1", "unknown_user")]


def test_merge_join_plan_streams_orders(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    users = spark.createDataFrame([(1, "ada", 30, "lin", t)], ACCOUNTS)
    heads = spark.createDataFrame([(10, 1, "f")], "order_id long, user_id long, source_file string")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        orders.enrich_orders(heads, accounts.current_accounts(users), merge=True).explain()
    assert "SortMergeJoin" in out.getvalue()


def test_upsert_is_idempotent_and_order_free(spark, scratch):
    import datetime as dt
    t = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    rows = [(1, "a", 1, None, t[0]), (1, "b", 2, None, t[2]), (2, "c", 3, "f", t[1]), (2, "c", 3, "f", t[1])]
    changes = spark.createDataFrame(rows, ACCOUNTS)
    once = f"{scratch}/once"
    accounts.upsert_accounts(spark, changes, once)
    twice = accounts.upsert_accounts(spark, changes, once)
    split = f"{scratch}/split"
    accounts.upsert_accounts(spark, changes.where(F.col("updated_at") <= t[1]), split)
    later = accounts.upsert_accounts(spark, changes.where(F.col("updated_at") > t[1]), split)
    expect = sorted(tuple(r) for r in accounts.current_accounts(changes).collect())
    assert sorted(tuple(r) for r in twice.collect()) == expect
    assert sorted(tuple(r) for r in later.collect()) == expect
    assert sorted(tuple(r) for r in accounts.read_current_table(spark, once).collect()) == expect


def test_orders_get_the_account_of_their_time(spark):
    import datetime as dt
    t = [dt.datetime(2026, 1, d) for d in range(1, 7)]
    # Made-up account versions for the test: two at the same moment, one repeated, one without values.
    versions = [(1, "ada", 30, "lin", t[1]), (1, "ada", 30, "lin", t[1]), (1, "ada", 31, None, t[3]), (1, "ada", None, "x", t[3]),
                (1, None, None, None, t[4]), (2, "bo", 5, "y", t[5])]
    heads = [(10, "f1", 1, t[0]), (11, "f1", 1, t[1]), (11, "f2", 1, t[2]), (12, "f1", 1, t[3]), (13, "f1", 1, t[5]),
             (14, "f1", 2, t[4]), (15, "f1", None, t[5]), (16, "f1", 9, t[5])]
    found = orders.enrich_orders_as_of(
        spark.createDataFrame(heads, "order_id long, source_file string, user_id long, placed_at timestamp"),
        spark.createDataFrame(versions, ACCOUNTS))
    assert sorted((tuple(r) for r in found.collect()), key=lambda r: r[:2]) == [
        (11, "f1", 1, t[1], "ada", 30, "lin", t[1]), (11, "f2", 1, t[2], "ada", 30, "lin", t[1]),
        (12, "f1", 1, t[3], "ada", 31, None, t[3]), (13, "f1", 1, t[5], None, None, None, t[4])]


def test_products_bought_together(spark):
    rows = [(order, None, product, None, 0) for order, products in
            {1: ["tea", "cup", "tea", None], 2: ["cup", "tea"], 3: ["tea"], 4: ["Tea", "cup", "jam"], None: ["jam", "tea"]}.items()
            for product in products]
    assert sorted(map(tuple, orders.products_bought_together(lines(spark, rows)).collect())) == [
        ("Tea", "cup", 1, 1, 3), ("Tea", "jam", 1, 1, 1), ("cup", "jam", 1, 3, 1), ("cup", "tea", 2, 3, 3)]


def test_orders_listed_in_two_files(spark):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "f1", 7, t), (1, "f2", None, t), (2, "f1", 7, t), (3, "f2", 8, t), (4, "f1", 9, t), (4, "F1", 9, t)]
    heads = spark.createDataFrame(rows, "order_id long, source_file string, user_id long, placed_at timestamp")
    assert sorted((tuple(r) for r in orders.order_heads_duplicates(heads).collect()), key=lambda r: r[:2]) == [
        (1, "f1", 7, t), (1, "f2", None, t), (4, "F1", 9, t), (4, "f1", 9, t)]


def test_pairs_of_products_are_counted_by_number(spark, monkeypatch):
    """Grouping by two long names would hold both of them for every pair."""
    paired = []

    def pairs_of(edges):
        paired.append(dict(edges.dtypes)["person"])
        return shared_friend_pairs(edges)

    monkeypatch.setattr(orders, "shared_friend_pairs", pairs_of)
    rows = [(order, 1, name, None, 1) for order in range(3) for name in ("ä", "B", "a")]
    assert sorted(map(tuple, orders.products_bought_together(lines(spark, rows)).collect())) == [
        ("B", "a", 3, 3, 3), ("B", "ä", 3, 3, 3), ("a", "ä", 3, 3, 3)]
    assert paired == ["bigint"]

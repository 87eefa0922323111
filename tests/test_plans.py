"""Physical plans: the shapes the operators are designed for show up in Spark's plans, and no
row-at-a-time Python runs in the table queries."""

from __future__ import annotations

import contextlib
import io

import pytest

from batchwise.plans import friends, orders, pages, text, traffic


def plan_of(df) -> str:
    """The physical plan text that ``explain`` prints."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", [
    text.word_count, text.inverted_index, traffic.traffic_by_region, pages.top_pages,
    orders.top_lines_per_order, orders.enrich_orders, friends.common_friends, traffic.traffic_region_summary,
])
def test_no_python_udf_in_table_queries(spark, sf001, query):
    plan = plan_of(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_of(text.word_count(spark, sf001))
    assert "partial_count" in plan


def test_top_n_per_group_limits_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(orders.top_lines_per_order(spark, sf001))
    assert "WindowGroupLimit" in plan_of(traffic.top_subscribers_per_region(spark, sf001))


def test_top_pages_keeps_k_rows_per_task(spark, sf001):
    assert "TakeOrderedAndProject" in plan_of(pages.top_pages(spark, sf001))


def test_region_lookup_is_broadcast(spark, sf001):
    assert "BroadcastHashJoin" in plan_of(traffic.traffic_by_region(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_of(traffic.traffic_totals(spark, sf001))
    assert "ReadSchema: struct<phone:string,up_bytes:bigint,down_bytes:bigint>" in plan


def test_host_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(traffic.host_traffic_totals(spark, sf001))
    assert "PushedFilters: [IsNotNull(host), Not(EqualTo(host,))]" in plan

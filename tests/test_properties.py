"""Properties that tie the operators together: prefixes, equal results by different routes, and
results that do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchwise.operators import friends, index, orders, pages, traffic, words
from batchwise.plans import friends as friend_queries
from batchwise.plans import orders as order_queries
from batchwise.plans import pages as page_queries
from batchwise.plans import text, traffic as traffic_queries


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("n", [5, 10])
def test_top_pages_is_a_prefix_of_rank_pages(spark, sf001, n):
    ranked = [tuple(r) for r in page_queries.rank_pages(spark, sf001).collect()]
    assert [tuple(r) for r in page_queries.top_pages(spark, sf001, n).collect()] == ranked[:n]


def test_merge_join_equals_default_join(spark, sf001):
    assert rows(order_queries.enrich_orders(spark, sf001)) == rows(order_queries.enrich_orders_merge(spark, sf001))


OPERATORS = {
    "word_count": lambda t: words.word_count(t["corpus"]),
    "salted": lambda t: words.salted_partial_counts(t["corpus"], 3),
    "inverted_index": lambda t: index.inverted_index(index.term_frequency(t["corpus"])),
    "traffic_by_region": lambda t: traffic.traffic_by_region(t["flow"], t["prefixes"]),
    "top_subscribers": lambda t: traffic.top_subscribers_per_region(
        traffic.traffic_by_region(t["flow"], t["prefixes"]), 3),
    "top_pages_per_day": lambda t: pages.top_pages_per_day(pages.parse_request_lines(t["requests"])[0], 5),
    "top_lines": lambda t: orders.top_lines_per_order(t["lines"], 3),
    "common_friends": lambda t: friends.common_friends(
        friends.shared_friend_pairs(friends.adjacency_to_edges(t["lists"]))),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    def tables(parts):
        return {
            "corpus": text.corpus(spark, sf001).repartition(parts),
            "flow": traffic_queries.flow_log(spark, sf001).repartition(parts),
            "prefixes": traffic_queries.prefixes(spark, sf001),
            "requests": spark.read.parquet(f"{sf001}/page_requests.parquet").repartition(parts),
            "lines": order_queries.purchase_lines(spark, sf001).repartition(parts),
            "lists": friend_queries.friend_lists(spark, sf001).repartition(parts),
        }
    one = rows(OPERATORS[name](tables(1)))
    many = rows(OPERATORS[name](tables(7)))
    assert one == many


def test_every_phone_lands_in_exactly_one_region(spark, sf001):
    by_region = traffic_queries.traffic_by_region(spark, sf001)
    assert by_region.count() == by_region.select("phone").distinct().count()
    assert by_region.where(~F.col("region_id").between(0, 9)).count() == 0

"""Every table query against its DuckDB statement on the sf0.01 tables."""

from __future__ import annotations

from functools import partial

import pytest

from batchwise.plans import friends, jobs, orders, pages, text, traffic
from tests.oracle import assert_same_rows, duck

CASES = [
    (text.tokenize, text.TOKENIZE_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.salted_partial_counts, text.SALTED_PARTIAL_COUNTS_SQL),
    (text.term_frequency, text.TERM_FREQUENCY_SQL),
    (text.inverted_index, text.INVERTED_INDEX_SQL),
    (text.document_frequency, text.DOCUMENT_FREQUENCY_SQL),
    (text.top_words, text.TOP_WORDS_SQL),
    (text.search_documents, text.SEARCH_DOCUMENTS_SQL),
    (traffic.traffic_totals, traffic.TRAFFIC_TOTALS_SQL),
    (traffic.assign_region, traffic.ASSIGN_REGION_SQL),
    (traffic.traffic_by_region, traffic.TRAFFIC_BY_REGION_SQL),
    (traffic.rank_subscribers, traffic.RANK_SUBSCRIBERS_SQL),
    (traffic.top_subscribers_per_region, traffic.TOP_SUBSCRIBERS_PER_REGION_SQL),
    (traffic.traffic_region_summary, traffic.TRAFFIC_REGION_SUMMARY_SQL),
    (traffic.daily_traffic_per_phone, traffic.DAILY_TRAFFIC_PER_PHONE_SQL),
    (traffic.host_traffic_totals, traffic.HOST_TRAFFIC_TOTALS_SQL),
    (partial(traffic.load_traffic_log, on_invalid="quarantine"), traffic.LOAD_TRAFFIC_LOG_SQL),
    (traffic.late_arrival_report, traffic.LATE_ARRIVAL_REPORT_SQL),
    (traffic.dedupe_flow_log, traffic.DEDUPE_FLOW_LOG_SQL),
    (partial(pages.load_request_log, on_invalid="quarantine"), pages.LOAD_REQUEST_LOG_SQL),
    (pages.page_views, pages.PAGE_VIEWS_SQL),
    (pages.top_pages, pages.TOP_PAGES_SQL),
    (pages.rank_pages, pages.RANK_PAGES_SQL),
    (pages.top_pages_per_day, pages.TOP_PAGES_PER_DAY_SQL),
    (pages.top_sites, pages.TOP_SITES_SQL),
    (orders.top_lines_per_order, orders.TOP_LINES_PER_ORDER_SQL),
    (orders.first_lines_per_order, orders.TOP_LINES_PER_ORDER_SQL),
    (orders.cluster_order_lines, orders.CLUSTER_ORDER_LINES_SQL),
    (orders.order_totals, orders.ORDER_TOTALS_SQL),
    (orders.top_products_by_revenue, orders.TOP_PRODUCTS_BY_REVENUE_SQL),
    (orders.user_spend, orders.USER_SPEND_SQL),
    (orders.enrich_orders, orders.ENRICH_ORDERS_SQL),
    (orders.enrich_orders_merge, orders.ENRICH_ORDERS_SQL),
    (orders.orders_without_account, orders.ORDERS_WITHOUT_ACCOUNT_SQL),
    (orders.upsert_accounts, orders.UPSERT_ACCOUNTS_SQL),
    (text.similar_words, text.SIMILAR_WORDS_SQL),
    (text.phrase_search, text.PHRASE_SEARCH_SQL),
    (traffic.busiest_moments, traffic.BUSIEST_MOMENTS_SQL),
    (traffic.subscriber_retention, traffic.SUBSCRIBER_RETENTION_SQL),
    (jobs.account_history_job, jobs.ACCOUNT_HISTORY_SQL),
    (friends.friend_triangles, friends.FRIEND_TRIANGLES_SQL),
    (text.word_weights, text.WORD_WEIGHTS_SQL),
    (traffic.subscriber_sessions, traffic.SUBSCRIBER_SESSIONS_SQL),
    (orders.order_heads_duplicates, orders.ORDER_HEADS_DUPLICATES_SQL),
    (orders.enrich_orders_as_of, orders.ENRICH_ORDERS_AS_OF_SQL),
    (orders.products_bought_together, orders.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (friends.adjacency_to_edges, friends.ADJACENCY_TO_EDGES_SQL),
    (friends.shared_friend_pairs, friends.SHARED_FRIEND_PAIRS_SQL),
    (friends.common_friends, friends.COMMON_FRIENDS_SQL),
    (friends.common_friend_counts, friends.COMMON_FRIEND_COUNTS_SQL),
    (friends.mutual_friendships, friends.MUTUAL_FRIENDSHIPS_SQL),
    (friends.one_way_friendships, friends.ONE_WAY_FRIENDSHIPS_SQL),
    (friends.friend_degrees, friends.FRIEND_DEGREES_SQL),
    (friends.friend_recommendations, friends.FRIEND_RECOMMENDATIONS_SQL),
    (friends.friend_components, friends.FRIEND_COMPONENTS_SQL),
    (friends.friend_hops_from, friends.FRIEND_HOPS_FROM_SQL),
]

NAMES = [getattr(f, "func", f).__name__ for f, _ in CASES]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("query, sql", CASES, ids=NAMES)
def test_query_matches_sql(spark, sf001, con, query, sql):
    assert_same_rows(query(spark, sf001), con, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=NAMES)
def test_query_matches_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck(odd_dir), sql)

"""Order queries over ``purchase_lines``, ``order_heads`` and ``accounts``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from batchwise.operators import accounts, orders, recommend
from batchwise.session import fresh_path
from batchwise.sources.filesystem import materialize
from batchwise.sources.tables import read_table


def purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchase_lines").select(
        "order_id", "user_id", "product", "price", "qty")


def current_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts.current_accounts(read_table(spark, tables_dir, "accounts"))


def top_lines_per_order(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return orders.top_lines_per_order(purchase_lines(spark, tables_dir), n)


def first_lines_per_order(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    return orders.first_lines_per_order(purchase_lines(spark, tables_dir), n)


def cluster_order_lines(spark: SparkSession, tables_dir: str, shards: int = 2) -> DataFrame:
    return orders.cluster_order_lines(purchase_lines(spark, tables_dir), shards)


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_totals(purchase_lines(spark, tables_dir))


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return orders.top_products_by_revenue(purchase_lines(spark, tables_dir), k)


def user_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.user_spend(purchase_lines(spark, tables_dir), current_accounts(spark, tables_dir))


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.enrich_orders(read_table(spark, tables_dir, "order_heads"),
                                current_accounts(spark, tables_dir))


def enrich_orders_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.enrich_orders(read_table(spark, tables_dir, "order_heads"),
                                current_accounts(spark, tables_dir), merge=True)


def orders_without_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.orders_without_account(read_table(spark, tables_dir, "order_heads"),
                                         read_table(spark, tables_dir, "accounts"))


def upsert_accounts(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the ``accounts`` change log into a stored current-accounts table and return it.
    Without ``table`` a fresh table under the session's shared folder is used."""
    from batchwise.session import fresh_path

    target = table or fresh_path(spark, "current-accounts")
    return accounts.upsert_accounts(spark, read_table(spark, tables_dir, "accounts"), target)


def product_recommendations(spark: SparkSession, tables_dir: str, k: int = 5, report_out: str | None = None) -> DataFrame:
    """(user_id, rank, product, score): the ``k`` products to offer each buyer next.

    Logs and writes to ``report_out``, as JSON, how often such offers hold a purchase that was kept from the model,
    and how often the most bought products do.
    """
    purchases, _ = materialize(recommend.bought(purchase_lines(spark, tables_dir)), "purchases")
    report = report_out or fresh_path(spark, "offer-hit-rates")
    recommend.hit_rates(purchases, k).write.json(report)
    for rates in spark.read.json(report).collect():
        logging.getLogger(__name__).info("%d buyers; hit rate %.3f, most bought products %.3f", rates.buyers, rates.model, rates.most_bought)
    popular = purchases.groupBy("product").agg({"*": "count"}).withColumnRenamed("count(1)", "buyers")
    return recommend.recommend(purchases, k, recommend.learn_pairs(purchases, popular))


# DuckDB statements stating what the order queries return, over ``purchase_lines``,
# ``order_heads`` and ``accounts``.
TOP_LINES_PER_ORDER_SQL = """
SELECT order_id, user_id, product, price, qty, CAST(price * qty AS DECIMAL(23,2)) AS amount
FROM purchase_lines WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price * qty DESC, product ASC NULLS LAST,
                           price, qty, user_id ASC NULLS LAST) <= 3"""

CLUSTER_ORDER_LINES_SQL = """
SELECT order_id, user_id, product, price, qty, CAST(price * qty AS DECIMAL(23,2)) AS amount
FROM purchase_lines"""

ORDER_TOTALS_SQL = """
SELECT order_id, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(price * qty) AS DECIMAL(33,2)) AS amount
FROM purchase_lines GROUP BY order_id"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH revenue AS (
  SELECT product, CAST(sum(price * qty) AS DECIMAL(33,2)) AS revenue, CAST(sum(qty) AS BIGINT) AS units
  FROM purchase_lines WHERE product IS NOT NULL AND price IS NOT NULL GROUP BY product)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product) AS INTEGER) AS rank, product, revenue, units
FROM revenue ORDER BY revenue DESC, product LIMIT 10"""

CURRENT_ACCOUNTS_SQL = """
current_accounts AS (
  SELECT user_id, name, age, friend, updated_at FROM accounts
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC, name DESC NULLS LAST,
                             age DESC NULLS LAST, friend DESC NULLS LAST) = 1)
"""

UPSERT_ACCOUNTS_SQL = f"WITH {CURRENT_ACCOUNTS_SQL} SELECT * FROM current_accounts"

USER_SPEND_SQL = f"""WITH {CURRENT_ACCOUNTS_SQL},
spend AS (
  SELECT user_id, count(DISTINCT order_id) AS orders, CAST(sum(price * qty) AS DECIMAL(33,2)) AS amount
  FROM purchase_lines WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT s.user_id, c.name, s.orders, s.amount FROM spend s LEFT JOIN current_accounts c USING (user_id)"""

ENRICH_ORDERS_SQL = f"""WITH {CURRENT_ACCOUNTS_SQL}
SELECT o.order_id, o.user_id, c.name, c.age, c.friend
FROM order_heads o JOIN current_accounts c ON o.user_id = c.user_id"""

ORDERS_WITHOUT_ACCOUNT_SQL = """
SELECT order_id, user_id, source_file,
       CASE WHEN user_id IS NULL THEN 'no_user' ELSE 'unknown_user' END AS reason
FROM order_heads o
WHERE user_id IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.user_id = o.user_id)"""


def order_heads_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders listed in more than one source file, to check the join input before enrichment."""
    return orders.order_heads_duplicates(read_table(spark, tables_dir, "order_heads"))


def enrich_orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with the account that their buyer had at the time."""
    return orders.enrich_orders_as_of(read_table(spark, tables_dir, "order_heads"),
                                      read_table(spark, tables_dir, "accounts"))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that share orders, with the number of orders."""
    return orders.products_bought_together(purchase_lines(spark, tables_dir))


ORDER_HEADS_DUPLICATES_SQL = """
SELECT order_id, source_file, user_id, placed_at FROM order_heads WHERE order_id IN (
  SELECT order_id FROM order_heads GROUP BY order_id HAVING count(DISTINCT source_file) > 1)"""

ENRICH_ORDERS_AS_OF_SQL = """
WITH heads AS (SELECT *, row_number() OVER () AS r FROM order_heads)
SELECT order_id, source_file, h.user_id, placed_at, name, age, friend, updated_at AS account_since
FROM heads h JOIN accounts a ON h.user_id = a.user_id AND updated_at <= placed_at
QUALIFY row_number() OVER (PARTITION BY r ORDER BY updated_at DESC, name DESC NULLS LAST,
                           age DESC NULLS LAST, friend DESC NULLS LAST) = 1"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product FROM purchase_lines
                 WHERE product IS NOT NULL AND order_id IS NOT NULL),
single AS (SELECT product, count(*) AS n FROM baskets GROUP BY product),
pairs AS (SELECT x.product AS a, y.product AS b, count(*) AS orders
          FROM baskets x JOIN baskets y ON x.order_id = y.order_id AND x.product < y.product GROUP BY ALL)
SELECT a AS product_a, b AS product_b, orders, sa.n AS orders_a, sb.n AS orders_b
FROM pairs JOIN single sa ON a = sa.product JOIN single sb ON b = sb.product"""

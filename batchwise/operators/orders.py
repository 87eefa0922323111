"""Order lines and the order-user join.

Money stays DECIMAL end to end: amount = price x qty is DECIMAL(23,2) for a DECIMAL(12,2)
price, and sums widen to DECIMAL(33,2), so 0.10 x 3 is exactly 0.30.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwise.functions.text import drop_one_cr
from batchwise.operators.friends import shared_friend_pairs
from batchwise.operators.ranking import check_positive, numbered, top_k, top_n_per_group
from batchwise.sources.filesystem import materialize

LINE_COLUMNS = ("order_id", "user_id", "product", "price", "qty", "amount")


def with_amount(lines: DataFrame) -> DataFrame:
    """Order lines plus amount = price x qty (null when price is null)."""
    return lines.withColumn("amount", F.col("price") * F.col("qty"))


def parse_order_lines(text: DataFrame, line_col: str = "value",
                      price_type: str = "decimal(12,2)") -> DataFrame:
    """Parse ``order_id,user_id,product,price,qty`` lines into typed columns plus amount.

    Fields are cut at every comma with no quoting; the product is kept exactly. A line with
    another field count or an unparseable number fails the job, whichever columns are read; spaces
    around numbers are allowed.
    """
    fields = F.split(drop_one_cr(line_col), ",", -1)
    numbers = F.lit(True)
    for at, kind in ((0, "bigint"), (1, "bigint"), (3, price_type), (4, "int")):
        numbers = numbers & F.trim(F.get(F.col("f"), F.lit(at))).try_cast(kind).isNotNull()
    checked = text.select(fields.alias("f")).where(
        F.when((F.size("f") == 5) & numbers, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("order line without 5 fields and valid numbers: "), F.array_join("f", ",")))))
    typed = checked.select(
        F.trim(F.col("f")[0]).cast("bigint").alias("order_id"),
        F.trim(F.col("f")[1]).cast("bigint").alias("user_id"),
        F.col("f")[2].alias("product"),
        F.trim(F.col("f")[3]).cast(price_type).alias("price"),
        F.trim(F.col("f")[4]).cast("int").alias("qty"))
    return with_amount(typed)


def line_ranking() -> list[Column]:
    """Order inside one order: amount descending, then the other columns ascending, so that
    ties are settled the same way under any partitioning."""
    return [F.col("amount").desc(), F.col("product").asc_nulls_last(), F.col("price").asc(),
            F.col("qty").asc(), F.col("user_id").asc_nulls_last()]


def top_lines_per_order(lines: DataFrame, n: int = 3) -> DataFrame:
    """Each order's ``n`` largest lines by amount; shorter orders keep all; null prices skipped.

    ``row_number() <= n`` becomes a ``WindowGroupLimit`` before the shuffle, so a huge order
    sends at most ``n`` lines per map task to its reducer.
    """
    check_positive(n)
    priced = with_amount(lines.where(F.col("price").isNotNull()))
    return top_n_per_group(priced, ["order_id"], line_ranking(), n).select(*LINE_COLUMNS)


def first_lines_per_order(lines: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` lines of each order sorted by amount descending (ties settled by the
    remaining columns); the same rows as ``top_lines_per_order``."""
    return top_lines_per_order(lines, n)


def cluster_order_lines(lines: DataFrame, shards: int = 2) -> DataFrame:
    """Every line, with amount, laid out in ``shards`` partitions: one order's lines share a
    partition, sorted by order_id, then amount descending with nulls last."""
    check_positive(shards, "shards")
    return (with_amount(lines).repartition(shards, "order_id")
            .sortWithinPartitions(F.col("order_id").asc(), F.col("amount").desc_nulls_last())
            .select(*LINE_COLUMNS))


def order_totals(lines: DataFrame) -> DataFrame:
    """(order_id, lines, units, amount) per order; amount null when no line has a price."""
    return (with_amount(lines).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("qty").cast("bigint")).alias("units"),
                 F.sum("amount").alias("amount")))


def top_products_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """(rank, product, revenue, units): the ``k`` products with the largest summed amount."""
    priced = with_amount(lines.where(F.col("product").isNotNull() & F.col("price").isNotNull()))
    revenue = priced.groupBy("product").agg(F.sum("amount").alias("revenue"),
                                            F.sum(F.col("qty").cast("bigint")).alias("units"))
    return top_k(revenue, [F.col("revenue").desc(), F.col("product").asc()], k).select(
        F.col("rank").cast("int").alias("rank"), "product", "revenue", "units")


def user_spend(lines: DataFrame, current: DataFrame) -> DataFrame:
    """(user_id, name, orders, amount) per buyer, with the buyer's current name.

    Lines are first folded per (user, order), then per user, so two heavy buyers reach the
    final aggregate as a handful of partial rows.
    """
    per_order = (with_amount(lines.where(F.col("user_id").isNotNull()))
                 .groupBy("user_id", "order_id").agg(F.sum("amount").alias("amount")))
    per_user = per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(33,2)").alias("amount"))
    names = current.select("user_id", "name")
    return per_user.join(names, "user_id", "left").select("user_id", "name", "orders", "amount")


def enrich_orders(orders: DataFrame, current: DataFrame, merge: bool = False) -> DataFrame:
    """(order_id, user_id, name, age, friend): inner many-to-one join of orders to the current
    account of their user. Orders without a user or account give no row; duplicates stay.

    ``merge=True`` asks for a sort-merge join with the orders streamed and the one account row
    per user buffered, so a user with millions of orders never has to fit in memory. Otherwise
    Spark chooses: a broadcast when the account side is small, else a sort-merge join with
    adaptive skew splitting.
    """
    accounts = current.select("user_id", "name", "age", "friend")
    if merge:
        accounts = accounts.hint("merge")
    return (orders.where(F.col("user_id").isNotNull()).select("order_id", "user_id")
            .join(accounts, "user_id", "inner")
            .select("order_id", "user_id", "name", "age", "friend"))


def orders_without_account(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """(order_id, user_id, source_file, reason) for the orders ``enrich_orders`` drops.

    Null users are split off before the join so they never pile up in one join partition.
    """
    heads = orders.select("order_id", "user_id", "source_file")
    no_user = heads.where(F.col("user_id").isNull()).withColumn("reason", F.lit("no_user"))
    known = accounts.select("user_id").distinct()
    unknown = (heads.where(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti")
               .select("order_id", "user_id", "source_file").withColumn("reason", F.lit("unknown_user")))
    return no_user.unionByName(unknown)


def order_heads_duplicates(orders: DataFrame) -> DataFrame:
    """(order_id, source_file, user_id, placed_at): all listings of orders found in two or more files."""
    twice = (orders.groupBy("order_id").agg(F.min("source_file").alias("first"), F.max("source_file").alias("last"))
             .where(F.col("first") < F.col("last")).select("order_id"))
    return (orders.select("order_id", "source_file", "user_id", "placed_at")
            .join(twice, "order_id", "left_semi").select("order_id", "source_file", "user_id", "placed_at"))


def enrich_orders_as_of(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each order with its user's account as it stood when the order was placed.

    (order_id, source_file, user_id, placed_at, name, age, friend, account_since). Among versions of
    the same moment the greatest (name, age, friend) counts, nulls lowest. Orders without a user, or
    whose user had no account yet, give no row.

    Every version gets the time at which the next one replaces it, so an order meets exactly one
    version in a join on user_id. Only the few versions of a user are sorted, never their orders.
    """
    versions = (accounts.where(F.col("updated_at").isNotNull()).groupBy("user_id", "updated_at")
                .agg(F.max(F.struct("name", "age", "friend")).alias("v")))
    until = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    spans = versions.select("user_id", "v.*", F.col("updated_at").alias("account_since"), until.alias("until"))
    heads = orders.where(F.col("user_id").isNotNull()).select("order_id", "source_file", "user_id", "placed_at")
    valid = (F.col("account_since") <= F.col("placed_at")) & (
        F.col("until").isNull() | (F.col("placed_at") < F.col("until")))
    return heads.join(spans, "user_id").where(valid).select(
        "order_id", "source_file", "user_id", "placed_at", "name", "age", "friend", "account_since")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """(product_a, product_b, orders, orders_a, orders_b): in how many orders two products appear
    together and singly, product_a before product_b. Very large orders are spread over several tasks.
    Pairs are counted by the products' numbers; names come back once they are counted."""
    baskets, _ = materialize(
        lines.where(F.col("product").isNotNull() & F.col("order_id").isNotNull()).select("order_id", "product")
        .distinct(), "baskets")
    single, _ = materialize(numbered(baskets.groupBy("product").agg(F.count(F.lit(1)).alias("n")), "product", "id"),
                            "products")
    pairs = shared_friend_pairs(baskets.join(single, "product").select(
        F.col("id").alias("person"), F.col("order_id").alias("friend")))
    together = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))
    one, two = (single.select(F.col("id").alias(c), F.col("product").alias(f"product_{c}"), F.col("n").alias(f"orders_{c}"))
                for c in "ab")
    return together.join(one, "a").join(two, "b").select("product_a", "product_b", "orders", "orders_a", "orders_b")

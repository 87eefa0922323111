"""Which products to offer a buyer next, learned from what all buyers bought.

A product's score for a buyer starts with how many people bought it. Each product that the buyer has already
bought adds the evidence of people who bought both: how much more often that happened than by chance. So buyers
with one purchase, or with unusual ones, still get sensible offers, and products that go together move up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwise.operators.ranking import check_positive, numbered, top_n_per_group
from batchwise.operators.running import with_total_before
from batchwise.sources.filesystem import materialize

BASKET = 256  # products of one buyer that are compared with each other
DOUBT = 5.0  # joint purchases by chance that a pair must outweigh
FEW_PRODUCTS = 100_000  # up to so many, every task holds the products' numbers and partners
TASK_PURCHASES = 50_000  # purchases whose buyers are served by one task


def bought(lines: DataFrame) -> DataFrame:
    """(user_id, product): what each buyer has bought, once each, from lines that name both."""
    return lines.where("user_id IS NOT NULL AND product IS NOT NULL").select("user_id", "product").distinct()


def learn_pairs(purchases: DataFrame, popular: DataFrame, partners: int = 20, basket: int = BASKET) -> DataFrame:
    """(owned, product, gain): what having bought ``owned`` adds to the score of ``product``.

    ``popular`` is (product, buyers). Each product keeps the ``partners`` that gain most. A buyer of very many products
    would make a pair of any two; such purchases are dealt into baskets of about ``basket`` products, and a pair
    that meets in one of n baskets counts n times, which gives the same counts on average.

    Each pair of a buyer counts 1 / (m - 1) for m products. If people bought at random, some more and some less, two
    products with a and b buyers would then meet a * b / (all purchases) times. Pairs are counted by the products' numbers.
    """
    products, _ = materialize(numbered(popular, "product", "id"), "numbered-products")
    held = _holding(products)
    baskets = (purchases.groupBy("user_id").agg(F.count(F.lit(1)).alias("m")).where("m > 1")
               .withColumn("baskets", F.ceil(F.col("m") / F.lit(basket)).cast("int"))
               .select("user_id", "baskets", (F.col("baskets") / (F.col("m") - 1)).alias("weight")))
    dealt = (purchases.join(baskets, "user_id").withColumn("basket", F.pmod(F.xxhash64("product", "user_id"), F.col("baskets")))
             .join(held(products), "product"))
    one = dealt.select("user_id", "basket", "weight", F.col("id").alias("a"))
    two = dealt.select("user_id", "basket", F.col("id").alias("b"))
    both = one.join(two, ["user_id", "basket"]).where("a < b").groupBy("a", "b").agg(F.sum("weight").alias("joint"))
    total = popular.agg(F.sum("buyers").alias("purchases"))
    expected = F.col("one.buyers") * F.col("two.buyers") / F.col("purchases")
    gain = F.log((F.col("joint") + DOUBT) / (expected + DOUBT))
    known = (both.join(held(products).alias("one"), F.col("a") == F.col("one.id")).join(held(products).alias("two"), F.col("b") == F.col("two.id"))
             .join(F.broadcast(total)).select("a", "b", gain.alias("gain")).where("gain > 0"))
    ways = known.select("gain", F.inline(F.array(F.struct(F.col("a").alias("from"), F.col("b").alias("to")),
                                                 F.struct(F.col("b").alias("from"), F.col("a").alias("to")))))
    best = top_n_per_group(ways, ["from"], [F.desc("gain"), F.asc("to")], partners)
    names = [products.select(F.col("id").alias(number), F.col("product").alias(name)) for number, name in (("from", "owned"), ("to", "product"))]
    return best.join(names[0], "from").join(names[1], "to").select("owned", "product", "gain")


def _holding(products: DataFrame):
    """What marks a table of one row per product to be held by every task, if there are few products."""
    return F.broadcast if products.count() <= FEW_PRODUCTS else lambda table: table


def _by_buyers(popular: DataFrame) -> DataFrame:
    """(place, product, buyers): products from the most bought one, place 1, downwards; equal ones in a fixed mixed order."""
    rows = popular.select("product", "buyers", F.lit(1).alias("one"),
                          F.struct((-F.col("buyers")).alias("less"), F.xxhash64("product").alias("mix"), "product").alias("order"))
    block = F.struct("order.less", F.shiftright("order.mix", 54).alias("part"))
    return with_total_before(rows, [], "order", block, "one", "before").select(
        (F.col("before") + 1).cast("int").alias("place"), "product", "buyers")


def recommend(purchases: DataFrame, k: int = 5, pairs: DataFrame | None = None) -> DataFrame:
    """(user_id, rank, product, score): the ``k`` best products that each buyer of ``purchases`` has not bought.

    Without ``pairs``, the most bought products are offered. Fewer than ``k`` come only where fewer are left. A buyer
    of m products is sure to find k new ones among the m + k most bought, so no more than these are looked at.

    A buyer's purchases are brought together once, with places for product names. All offers to the buyer are made and
    weighed there, so they are never moved.
    """
    check_positive(k, "K")
    popular, _ = materialize(purchases.groupBy("product").agg(F.count(F.lit(1)).alias("buyers")), "product-buyers")
    products, _ = materialize(numbered(_by_buyers(popular), "product", "by_name"), "product-places")
    held = _holding(products)
    places = products.select("product", "place")
    tasks = 8 + purchases.count() // TASK_PURCHASES
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    owned = (purchases.join(held(places), "product").select("user_id", "place").repartition(tasks, "user_id").withColumn("nth", nth))

    def offer(place: Column, bought: bool, gain: Column) -> Column:
        return F.struct(place.alias("offer"), F.lit(bought).alias("bought"), gain.alias("gain"))

    # the n-th purchase brings in place n + k, the first one also all before
    most_bought = F.sequence(F.when(F.col("nth") == 1, 1).otherwise(F.col("nth") + k), F.col("nth") + k)
    offers = [F.array(offer(F.col("place"), True, F.lit(0.0))), F.transform(most_bought, lambda p: offer(p, False, F.lit(0.0)))]
    if pairs is not None:
        near = (pairs.join(held(places), "product").withColumnRenamed("place", "near").drop("product")
                .join(held(places), F.col("owned") == F.col("product"))
                .groupBy("place").agg(F.collect_list(offer(F.col("near"), False, F.col("gain"))).alias("partners")))
        owned = owned.join(held(near), "place", "left")
        offers.append(F.coalesce("partners", F.array()))
    new = (owned.select("user_id", F.inline(F.concat(*offers))).groupBy("user_id", "offer")
           .agg(F.sum("gain").alias("gain"), F.bool_or("bought").alias("bought")).where("NOT bought")
           .join(held(products.select(F.col("place").alias("offer"), "buyers", "by_name")), "offer")
           .select("user_id", "offer", "by_name", (F.log("buyers") + F.col("gain")).alias("score")))
    best = top_n_per_group(new, ["user_id"], [F.desc("score"), F.asc("by_name")], k, "rank")
    return (best.join(held(products.select(F.col("place").alias("offer"), "product")), "offer")
            .select("user_id", "rank", "product", "score"))


def hit_rates(purchases: DataFrame, k: int = 5) -> DataFrame:
    """(buyers, model, most_bought): the share of buyers for whom a held-out purchase is among ``k`` offers.

    One product is held out of every buyer with several, and the model learns from the rest. most_bought is the
    same share when everyone is offered the most bought products.
    """
    draw: Column = F.xxhash64("user_id", "product")
    chosen = purchases.groupBy("user_id").agg(F.min_by("product", draw).alias("product"), F.count(F.lit(1)).alias("n")).where("n > 1")
    held, _ = materialize(chosen.select("user_id", "product"), "held-out")
    rest, _ = materialize(purchases.join(held, ["user_id", "product"], "left_anti"), "learned-from")
    popular = rest.groupBy("product").agg(F.count(F.lit(1)).alias("buyers"))
    found = [recommend(rest, k, pairs).join(held, ["user_id", "product"], "left_semi").agg(F.count(F.lit(1)).alias(name))
             for name, pairs in (("model", learn_pairs(rest, popular)), ("most_bought", None))]
    buyers = held.agg(F.count(F.lit(1)).alias("buyers"))
    return buyers.join(found[0]).join(found[1]).select("buyers", *(
        (F.col(name) / F.greatest("buyers", F.lit(1))).alias(name) for name in ("model", "most_bought")))

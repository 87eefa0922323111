"""How closely people are linked: triangles and cores of the friend graph, direction aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchwise.sources.filesystem import delete, discard, materialize, materialize_by


def all_handles(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """(handle) for everyone once: people with a list, even an empty one, and those they list."""
    return (lists.where("person IS NOT NULL").select(F.col("person").alias("handle"))
            .unionByName(edges.select(F.col("friend").alias("handle"))).distinct())


def links(edges: DataFrame) -> DataFrame:
    """(a, b), a < b, for every two people of whom at least one lists the other."""
    return edges.where("person <> friend").select(F.least("person", "friend").alias("a"), F.greatest("person", "friend").alias("b")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.inline(F.array(F.struct(F.col("a").alias("handle"), F.col("b").alias("other")),
                                         F.struct(F.col("b").alias("handle"), F.col("a").alias("other")))))


def triangles(edges: DataFrame, handles: DataFrame) -> DataFrame:
    """(handle, neighbours, triangles) for each of ``handles``: how many people it is linked with, and how many trios
    of mutually linked people it belongs to.

    Each link points to the person with more links. Then nobody points to more people than the square root of twice
    the number of links, however popular they are, and pairs are only made of the people someone points to.
    """
    pairs, _ = materialize(links(edges), "links")
    degrees, _ = materialize(_both_ways(pairs).groupBy("handle").agg(F.count(F.lit(1)).alias("neighbours")), "neighbours")
    rank = [degrees.select(F.col("handle").alias(c), F.struct("neighbours", F.col("handle").alias("name")).alias(f"rank_{c}")) for c in "ab"]
    low, high = F.least("rank_a", "rank_b"), F.greatest("rank_a", "rank_b")
    pointed, _ = materialize(pairs.join(rank[0], "a").join(rank[1], "b").select(low["name"].alias("low"), high.alias("high")), "pointed-links")
    one, two = pointed.select("low", F.col("high").alias("x")), pointed.select("low", F.col("high").alias("y"))
    closing = pointed.select(F.col("low").alias("mid"), F.col("high.name").alias("top"))
    trios = (one.join(two, "low").where("x < y").select("low", F.col("x.name").alias("mid"), F.col("y.name").alias("top"))
             .join(closing, ["mid", "top"]))
    counts = trios.select(F.explode(F.array("low", "mid", "top")).alias("handle")).groupBy("handle").agg(F.count(F.lit(1)).alias("triangles"))
    return (handles.join(degrees, "handle", "left").join(counts, "handle", "left")
            .select("handle", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("neighbours", "triangles"))))


def cores(edges: DataFrame, handles: DataFrame) -> DataFrame:
    """(handle, core) for each of ``handles``: the largest k for which it belongs to a set of people who are each linked
    to at least k others of the set; 0 without links.

    Everyone starts with their number of links. In every round each person lowers theirs to the largest h such that h
    of the people linked with them still have h or more, until no number changes.

    Handles are numbered first, and the links are stored by the person whose number of links they pass on. A round
    moves numbers only, from executor to executor. A person's neighbours are counted as they come, never gathered.
    """
    spark = edges.sparkSession
    pairs, pairs_path = materialize(links(edges), "links")
    names, _ = materialize(_both_ways(pairs).select("handle").distinct().withColumn("id", F.monotonically_increasing_id()), "linked-names")
    one, two = (names.select(F.col("handle").alias(c), F.col("id").alias(f"id_{c}")) for c in "ab")
    numbered = pairs.join(one, "a").join(two, "b").select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))
    both, both_kept = materialize_by(_both_ways(numbered), "linked", "other")
    delete(spark, pairs_path)
    state, path = materialize(both.groupBy(F.col("other").alias("handle")).agg(F.count(F.lit(1)).alias("core")).withColumn("changed", F.lit(True)), "cores")
    while not state.where("changed").isEmpty():
        others = state.select(F.col("handle").alias("other"), F.col("core").alias("its")).hint("shuffle_hash")
        own = state.select("handle", "core").hint("shuffle_hash")
        counts = (both.join(others, "other").select("handle", "its").join(own, "handle")
                  .groupBy("handle", "core", F.least("its", "core").alias("its")).agg(F.count(F.lit(1)).alias("n")))
        as_high = F.sum("n").over(Window.partitionBy("handle").orderBy(F.desc("its")))
        lowered = (counts.withColumn("h", F.least(F.col("its"), as_high)).groupBy("handle", "core").agg(F.max("h").alias("h"))
                   .select("handle", F.col("h").alias("core"), (F.col("h") < F.col("core")).alias("changed")))
        state, next_path = materialize(lowered, "cores")
        delete(spark, path)
        path = next_path
    discard(spark, both_kept)
    found = names.join(state.select(F.col("handle").alias("id"), "core"), "id").select("handle", "core")
    return handles.join(found, "handle", "left").select("handle", F.coalesce("core", F.lit(0)).cast("int").alias("core"))

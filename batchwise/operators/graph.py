"""Iterative graph jobs over friend edges: connected components, hop distances and influence.

Connected components use the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014). Every round is a pair of
aggregate-and-join steps, so no node's neighbourhood is ever collected in one place, and the
number of rounds grows with log(n) rather than with the graph's diameter. The final stars are
centred on the smallest handle of each component.

Each round's pairs are written as a Parquet table into the session's shared folder and read
back, which cuts the lineage and lets a lost executor resume from the last finished round; the
round tables are removed once the next round has been written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwise.session import shared_root
from batchwise.sources.filesystem import delete, discard, materialize, materialize_by

MAX_ROUNDS = 200


def _large_star(pairs: DataFrame) -> DataFrame:
    sym = pairs.select(F.col("x").alias("u"), F.col("y").alias("v")).unionByName(
        pairs.select(F.col("y").alias("u"), F.col("x").alias("v")))
    least = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (sym.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("x"), F.col("m").alias("y")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    oriented = pairs.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v"))
    least = oriented.groupBy("u").agg(F.min("v").alias("m"))
    moved = (oriented.join(least, "u").where(F.col("v") != F.col("m"))
             .select(F.col("v").alias("x"), F.col("m").alias("y")))
    centre = least.select(F.col("u").alias("x"), F.col("m").alias("y"))
    return moved.unionByName(centre).distinct()


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every node has at most one parent and no parent has a parent itself: one
    aggregate over (node, parents, is_parent), stopped at the first offending node."""
    roles = (pairs.select(F.col("x").alias("node"), F.lit(1).alias("parents"), F.lit(False).alias("is_parent"))
             .unionByName(pairs.select(F.col("y").alias("node"), F.lit(0).alias("parents"),
                                       F.lit(True).alias("is_parent"))))
    offending = (roles.groupBy("node").agg(F.sum("parents").alias("parents"),
                                           F.max("is_parent").alias("is_parent"))
                 .where((F.col("parents") > 1) | ((F.col("parents") == 1) & F.col("is_parent"))))
    return offending.limit(1).count() == 0


def connected_components(spark: SparkSession, edges: DataFrame, src: str = "person",
                         dst: str = "friend") -> DataFrame:
    """(handle, component, size) for every handle of ``edges``, direction ignored.

    component is the smallest handle, in byte order, connected to the handle by a path; size
    counts the component's handles. Self-loops add a handle but connect nothing.
    """
    shared_root(spark)
    handles = (edges.select(F.col(src).alias("handle"))
               .unionByName(edges.select(F.col(dst).alias("handle"))).distinct())
    pairs, path = materialize(edges.where(F.col(src) != F.col(dst))
                              .select(F.greatest(src, dst).alias("x"), F.least(src, dst).alias("y"))
                              .distinct(), "components")
    for _ in range(MAX_ROUNDS):
        pairs, next_path = materialize(_small_star(_large_star(pairs)), "components")
        delete(spark, path)
        path = next_path
        if _is_star_forest(pairs):
            break
    else:
        raise RuntimeError("connected components did not converge")
    parent = pairs.select(F.col("x").alias("handle"), F.col("y").alias("component"))
    labelled = handles.join(parent, "handle", "left").select(
        "handle", F.coalesce("component", "handle").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("handle", "component", "size")


def hops_from(spark: SparkSession, edges: DataFrame, source: str, src: str = "person",
              dst: str = "friend") -> DataFrame:
    """(handle, hops): breadth-first distances along directed edges from ``source``.

    One join per level. Each level's newly reached handles are written as a table in the shared
    folder, so the plan stays short however deep the search goes; the visited set is the union
    of those level tables. An unknown source gives only its own row.
    """
    shared_root(spark)
    links, _ = materialize(edges.select(F.col(src).alias("handle"), F.col(dst).alias("next")), "hops-links")
    visited = spark.createDataFrame([(source, 0)], "handle string, hops int")
    frontier = visited.select("handle")
    level = 0
    while True:
        level += 1
        reached, _ = materialize(
            frontier.join(links, "handle").select(F.col("next").alias("handle")).distinct()
            .join(visited.select("handle"), "handle", "left_anti"), "hops-level")
        if reached.isEmpty():
            return visited
        visited = visited.unionByName(reached.withColumn("hops", F.lit(level)))
        if level % 8 == 0:
            visited, _ = materialize(visited, "hops-visited")
        frontier = reached


def influence(edges: DataFrame, handles: DataFrame, damping: float = 0.85, error: float = 0.01) -> DataFrame:
    """(handle, score): the attention that each handle gets, by PageRank; the scores add up to 1.

    ``edges`` holds distinct (person, friend) listings, ``handles`` everyone once. A person passes the share
    ``damping`` of their score on to those they list, in equal parts; the rest, and what people who list nobody would pass on,
    goes to all handles alike. As everyone gets the same from the latter, it only scales the scores and is left out
    until the end. Each round moves what the round before has added.

    ``error`` bounds how far a score may be off, relative to its exact value. If no handle's gain is more than g times
    its last one, with g below 1, then all later gains together are at most g / (1 - g) times the present one.

    Handles are numbered first, and the links are stored by the person who passes attention on. A round then moves only
    numbers: the gains to the links, and what they add up to for each friend.
    """
    spark = edges.sparkSession
    names, _ = materialize(handles.select("handle", F.monotonically_increasing_id().alias("id")), "influence-names")
    pairs, pairs_kept = materialize_by(
        edges.join(names.select(F.col("handle").alias("person"), F.col("id").alias("source")), "person")
        .join(names.select(F.col("handle").alias("friend"), F.col("id").alias("target")), "friend", "left")
        .select("source", "target"), "influence-pairs", "source")
    listed = pairs.groupBy("source").agg((F.lit(damping) / F.count(F.lit(1))).alias("share"))
    state, path = materialize(names.select("id", F.lit(1.0).alias("score"), F.lit(1.0).alias("gain"), F.lit(0.0).alias("growth"))
                              .join(listed.withColumnRenamed("source", "id"), "id", "left"), "influence")
    while True:
        passing = state.where("gain > 0 AND share IS NOT NULL").select(F.col("id").alias("source"), (F.col("gain") * F.col("share")).alias("part"))
        passed = (pairs.join(passing.hint("shuffle_hash"), "source")
                  .groupBy(F.col("target").alias("id")).agg(F.sum("part").alias("new")))
        new = F.coalesce("new", F.lit(0.0))
        grown = state.join(passed.hint("merge"), "id", "left").select(
            "id", (F.col("score") + new).alias("score"), new.alias("gain"), F.coalesce(F.try_divide(new, "gain"), F.lit(0.0)).alias("growth"), "share")
        state, next_path = materialize(grown, "influence")
        delete(spark, path)
        path = next_path
        growth, gain, total = state.agg(F.max("growth"), F.max(F.col("gain") / F.col("score")), F.sum("score")).first()
        if total is None or growth < 1 and gain * growth / (1 - growth) <= error / 2:
            discard(spark, pairs_kept)
            return names.join(state, "id").select("handle", (F.col("score") / F.lit(total or 1.0)).alias("score"))

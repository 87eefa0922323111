"""Friend lists as a directed graph of (person, friend) edges.

Edges are distinct: repeated rows or repeated list elements give one edge; a null or empty
list, or a null element, gives none. Names are compared exactly and byte-wise.

Pairs of people sharing a friend come from a self-join of the edges on ``friend`` with
``a < b``. A friend listed by d people yields d(d-1)/2 pairs; that is the answer, so there is
no cap. The input of such a join is small even when its output is huge, so size-based skew
handling does not see it: a celebrity handle listed by a million people would make one task emit
half a trillion pairs. Friends listed by more than ``block`` people are therefore spread over a
grid of s x s cells (s = ceil(d / block)): each person gets a cell by hash, each side is
replicated over the other side's cells, and every pair is produced exactly once, in the cell
(cell of a, cell of b). Friends listed by fewer people keep one cell, which is the plain join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwise.operators.ranking import check_positive, top_n_per_group
from batchwise.sources.filesystem import materialize


def adjacency_to_edges(lists: DataFrame, person: str = "person", friends: str = "friends") -> DataFrame:
    """(person, friend): one row per distinct listing."""
    return (lists.select(F.col(person).alias("person"), F.explode(friends).alias("friend"))
            .where(F.col("friend").isNotNull() & F.col("person").isNotNull()).distinct())


PAIR_BLOCK = 4096


def shared_friend_pairs(edges: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """(a, b, friend): every unordered pair a < b of people who both list ``friend``.

    A friend listed by more than ``block`` people is split into cells so that no join key
    yields more than about ``block`` x ``block`` pairs. Whether any friend is that popular is
    checked first; without one, the plain self-join already respects the bound. The edges are
    written once to the shared folder, so the check and both sides of the self-join read that table
    instead of computing the distinct edges again.
    """
    check_positive(block, "block")
    edges, _ = materialize(edges, "friend-edges")
    hot = (edges.groupBy("friend").agg(F.count(F.lit(1)).alias("d")).where(F.col("d") > block)
           .select("friend", F.ceil(F.col("d") / F.lit(block)).cast("int").alias("cells")))
    if hot.isEmpty():
        left = edges.select(F.col("person").alias("a"), "friend")
        right = edges.select(F.col("person").alias("b"), "friend")
        return left.join(right, "friend").where(F.col("a") < F.col("b")).select("a", "b", "friend")
    keyed, _ = materialize(edges.join(hot, "friend", "left")
                           .select("person", "friend", F.coalesce(F.col("cells"), F.lit(1)).alias("cells")),
                           "pair-edges")
    own_cell = F.pmod(F.xxhash64("person"), F.col("cells")).cast("int")
    every_cell = F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    left = keyed.select(F.col("person").alias("a"), "friend", own_cell.alias("cell_a"),
                        every_cell.alias("cell_b"))
    right = keyed.select(F.col("person").alias("b"), "friend", every_cell.alias("cell_a"),
                         own_cell.alias("cell_b"))
    return (left.join(right, ["friend", "cell_a", "cell_b"]).where(F.col("a") < F.col("b"))
            .select("a", "b", "friend"))


def common_friends(pairs: DataFrame) -> DataFrame:
    """(a, b, friends): the friends each pair shares, each once, ascending byte order."""
    return pairs.groupBy("a", "b").agg(F.sort_array(F.collect_set("friend")).alias("friends"))


def common_friend_counts(pairs: DataFrame) -> DataFrame:
    """(a, b, shared): number of distinct friends each pair shares."""
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def friends_text_line():
    """``a-b<TAB>f1,f2,...`` for a common-friends row."""
    return F.concat(F.col("a"), F.lit("-"), F.col("b"), F.lit("\t"), F.array_join("friends", ","))


def pair_text_line():
    """``a-b<TAB>friend`` for a shared-friend triple."""
    return F.concat(F.col("a"), F.lit("-"), F.col("b"), F.lit("\t"), F.col("friend"))


def mutual_friendships(edges: DataFrame) -> DataFrame:
    """(a, b) with a < b where a lists b and b lists a."""
    forward = edges.where(F.col("person") < F.col("friend")).select(
        F.col("person").alias("a"), F.col("friend").alias("b"))
    backward = edges.where(F.col("friend") < F.col("person")).select(
        F.col("friend").alias("a"), F.col("person").alias("b"))
    return forward.join(backward, ["a", "b"], "left_semi")


def one_way_friendships(edges: DataFrame) -> DataFrame:
    """(person, friend) listings that are not returned; self-listings are left out."""
    reverse = edges.select(F.col("friend").alias("person"), F.col("person").alias("friend"))
    return (edges.where(F.col("person") != F.col("friend"))
            .join(reverse, ["person", "friend"], "left_anti"))


def friend_degrees(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """(handle, listed, listed_by) for every person with a row and every listed friend.

    One union and one aggregate: each edge contributes to both ends, each person row adds a
    zero so people with empty lists appear too.
    """
    out_deg = edges.select(F.col("person").alias("handle"), F.lit(1).alias("o"), F.lit(0).alias("i"))
    in_deg = edges.select(F.col("friend").alias("handle"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    people = lists.where(F.col("person").isNotNull()).select(
        F.col("person").alias("handle"), F.lit(0).alias("o"), F.lit(0).alias("i"))
    return (out_deg.unionByName(in_deg).unionByName(people).groupBy("handle")
            .agg(F.sum("o").cast("bigint").alias("listed"), F.sum("i").cast("bigint").alias("listed_by")))


def friend_recommendations(edges: DataFrame, counts: DataFrame, k: int = 3) -> DataFrame:
    """(person, rank, candidate, shared): the ``k`` people a person does not list yet who
    share the most listed friends with them, ties by candidate in byte order."""
    check_positive(k, "K")
    both = counts.select("shared", F.inline(F.array(
        F.struct(F.col("a").alias("person"), F.col("b").alias("candidate")),
        F.struct(F.col("b").alias("person"), F.col("a").alias("candidate")))))
    listed = edges.select("person", F.col("friend").alias("candidate"))
    fresh = both.join(listed, ["person", "candidate"], "left_anti")
    return top_n_per_group(fresh, ["person"], [F.col("shared").desc(), F.col("candidate").asc()],
                           k, rank_col="rank").select(
        "person", F.col("rank").cast("int").alias("rank"), "candidate", "shared")

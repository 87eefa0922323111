"""Friend-graph queries over ``friend_lists`` (person, friends)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchwise.operators import circles, friends, graph
from batchwise.sources.tables import read_table


def friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_lists").select("person", "friends")


def adjacency_to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.adjacency_to_edges(friend_lists(spark, tables_dir))


def shared_friend_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.shared_friend_pairs(adjacency_to_edges(spark, tables_dir))


def common_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.common_friends(shared_friend_pairs(spark, tables_dir))


def common_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.common_friend_counts(shared_friend_pairs(spark, tables_dir))


def mutual_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.mutual_friendships(adjacency_to_edges(spark, tables_dir))


def one_way_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.one_way_friendships(adjacency_to_edges(spark, tables_dir))


def friend_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    lists = friend_lists(spark, tables_dir)
    return friends.friend_degrees(lists, friends.adjacency_to_edges(lists))


def friend_recommendations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    edges = adjacency_to_edges(spark, tables_dir)
    counts = friends.common_friend_counts(friends.shared_friend_pairs(edges))
    return friends.friend_recommendations(edges, counts, k)


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.connected_components(spark, adjacency_to_edges(spark, tables_dir))


def friend_hops_from(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Hop distances from ``source``; by default from the first person in byte order."""
    edges = adjacency_to_edges(spark, tables_dir)
    if source is None:
        first = friend_lists(spark, tables_dir).where("person IS NOT NULL").agg({"person": "min"}).first()
        source = first[0] if first else ""
    return graph.hops_from(spark, edges, source)


def friend_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(handle, score): who gets most attention, from people who get much themselves."""
    lists = friend_lists(spark, tables_dir)
    edges = friends.adjacency_to_edges(lists).where("person <> friend")
    return graph.influence(edges, circles.all_handles(lists, friends.adjacency_to_edges(lists)))


def friend_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(handle, neighbours, triangles): how closely knit everyone's circle is."""
    lists = friend_lists(spark, tables_dir)
    edges = friends.adjacency_to_edges(lists)
    return circles.triangles(edges, circles.all_handles(lists, edges))


def friend_cores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(handle, core): how deep everyone sits in the friend graph."""
    lists = friend_lists(spark, tables_dir)
    edges = friends.adjacency_to_edges(lists)
    return circles.cores(edges, circles.all_handles(lists, edges))


# DuckDB statements stating what the friend queries return, over ``friend_lists``.
EDGES_SQL = """
edges AS (
  SELECT DISTINCT person, friend FROM (SELECT person, unnest(friends) AS friend FROM friend_lists)
  WHERE friend IS NOT NULL AND person IS NOT NULL),
pairs AS (
  SELECT x.person AS a, y.person AS b, x.friend
  FROM edges x JOIN edges y ON x.friend = y.friend AND x.person < y.person)
"""

ADJACENCY_TO_EDGES_SQL = f"WITH {EDGES_SQL} SELECT person, friend FROM edges"

SHARED_FRIEND_PAIRS_SQL = f"WITH {EDGES_SQL} SELECT a, b, friend FROM pairs"

COMMON_FRIENDS_SQL = f"""WITH {EDGES_SQL}
SELECT a, b, list(friend ORDER BY friend) AS friends FROM pairs GROUP BY a, b"""

COMMON_FRIEND_COUNTS_SQL = f"WITH {EDGES_SQL} SELECT a, b, count(*) AS shared FROM pairs GROUP BY a, b"

MUTUAL_FRIENDSHIPS_SQL = f"""WITH {EDGES_SQL}
SELECT x.person AS a, x.friend AS b FROM edges x JOIN edges y ON x.person = y.friend AND x.friend = y.person
WHERE x.person < x.friend"""

ONE_WAY_FRIENDSHIPS_SQL = f"""WITH {EDGES_SQL}
SELECT person, friend FROM edges x WHERE person <> friend
AND NOT EXISTS (SELECT 1 FROM edges y WHERE y.person = x.friend AND y.friend = x.person)"""

FRIEND_DEGREES_SQL = f"""WITH {EDGES_SQL},
handles AS (SELECT person AS handle FROM friend_lists WHERE person IS NOT NULL
            UNION SELECT friend FROM edges)
SELECT h.handle,
       (SELECT count(*) FROM edges e WHERE e.person = h.handle) AS listed,
       (SELECT count(*) FROM edges e WHERE e.friend = h.handle) AS listed_by
FROM handles h"""

FRIEND_RECOMMENDATIONS_SQL = f"""WITH {EDGES_SQL},
counts AS (SELECT a, b, count(*) AS shared FROM pairs GROUP BY a, b),
both_ways AS (SELECT a AS person, b AS candidate, shared FROM counts
              UNION ALL SELECT b, a, shared FROM counts),
fresh AS (SELECT * FROM both_ways w WHERE NOT EXISTS (
            SELECT 1 FROM edges e WHERE e.person = w.person AND e.friend = w.candidate))
SELECT person, CAST(rank AS INTEGER) AS rank, candidate, shared FROM (
  SELECT *, row_number() OVER (PARTITION BY person ORDER BY shared DESC, candidate) AS rank FROM fresh)
WHERE rank <= 3"""

FRIEND_COMPONENTS_SQL = f"""WITH RECURSIVE {EDGES_SQL},
links AS (SELECT person AS u, friend AS v FROM edges UNION SELECT friend, person FROM edges),
reach(h, r) AS (SELECT u, u FROM links UNION SELECT reach.h, links.v FROM reach JOIN links ON reach.r = links.u)
SELECT h AS handle, min(r) AS component, count(*) AS size FROM reach GROUP BY h"""

FRIEND_HOPS_FROM_SQL = f"""WITH RECURSIVE {EDGES_SQL},
source AS (SELECT min(person) AS s FROM friend_lists WHERE person IS NOT NULL),
bound AS (SELECT count(*) AS n FROM (SELECT person FROM edges UNION SELECT friend FROM edges)),
walk(h, d) AS (SELECT s, 0 FROM source
               UNION SELECT e.friend, walk.d + 1 FROM walk JOIN edges e ON e.person = walk.h
               WHERE walk.d < (SELECT n FROM bound))
SELECT h AS handle, CAST(min(d) AS INTEGER) AS hops FROM walk GROUP BY h"""

FRIEND_TRIANGLES_SQL = f"""WITH {EDGES_SQL},
links AS (SELECT DISTINCT least(person, friend) AS a, greatest(person, friend) AS b FROM edges WHERE person <> friend),
trios AS (SELECT x.a, x.b, y.b AS c FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b),
handles AS (SELECT person AS handle FROM friend_lists WHERE person IS NOT NULL UNION SELECT friend FROM edges)
SELECT handle, (SELECT count(*) FROM links WHERE a = handle OR b = handle) AS neighbours,
       (SELECT count(*) FROM trios WHERE handle IN (a, b, c)) AS triangles
FROM handles"""

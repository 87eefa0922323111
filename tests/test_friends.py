"""Friend edges, shared friends, recommendations, components and hop distances, checked
against plain-Python brute force on small graphs built here."""

from __future__ import annotations

import random
from collections import deque
from itertools import combinations

from batchwise.operators import friends, graph

# Made-up handles for the tests.
LISTS = [("p", ["x", "x"]), ("q", ["x"]), ("r", []), ("s", None), ("p", ["x"]), ("t", ["t", "X", "x "]),
         ("u", ["p", None]), ("p", ["u"])]


def lists_df(spark, rows):
    return spark.createDataFrame(rows, "person string, friends array<string>").repartition(3)


def edge_set(rows):
    return {(p, f) for p, fs in rows for f in (fs or []) if f is not None}


def test_edges_and_the_one_triple(spark):
    edges = friends.adjacency_to_edges(lists_df(spark, LISTS))
    assert {tuple(r) for r in edges.collect()} == edge_set(LISTS)
    pairs = {tuple(r) for r in friends.shared_friend_pairs(edges).collect()}
    assert pairs == {("p", "q", "x")}


def random_lists(seed, people=40, handles=60, degree=6):
    rng = random.Random(seed)
    names = [f"h{i:02d}" for i in range(handles)]
    return [(names[i], [rng.choice(names) for _ in range(rng.randrange(degree))]) for i in range(people)]


def test_pairs_common_counts_and_recommendations_match_brute_force(spark):
    rows = random_lists(1)
    edges_py = edge_set(rows)
    listed = {}
    for p, f in edges_py:
        listed.setdefault(p, set()).add(f)
    expect_pairs = {(a, b, f) for a, b in combinations(sorted(listed), 2) for f in listed[a] & listed[b]}
    edges = friends.adjacency_to_edges(lists_df(spark, rows))
    pairs = friends.shared_friend_pairs(edges)
    assert {tuple(r) for r in pairs.collect()} == expect_pairs
    common = {(r.a, r.b): r.friends for r in friends.common_friends(pairs).collect()}
    assert common == {(a, b): sorted(listed[a] & listed[b]) for a, b, _ in expect_pairs}
    counts = friends.common_friend_counts(pairs)
    recs = {(r.person, r.rank): (r.candidate, r.shared)
            for r in friends.friend_recommendations(edges, counts, 3).collect()}
    want = {}
    for p in listed:
        cands = [(-len(listed[p] & listed[q]), q) for q in listed
                 if q != p and q not in listed[p] and listed[p] & listed[q]]
        for rank, (neg, q) in enumerate(sorted(cands)[:3], start=1):
            want[(p, rank)] = (q, -neg)
    assert recs == want


def test_mutual_one_way_and_self_account_for_every_edge(spark):
    rows = random_lists(2, people=30, handles=30, degree=10)
    edges = friends.adjacency_to_edges(lists_df(spark, rows))
    mutual = {tuple(r) for r in friends.mutual_friendships(edges).collect()}
    one_way = {tuple(r) for r in friends.one_way_friendships(edges).collect()}
    loops = {(p, f) for p, f in edge_set(rows) if p == f}
    rebuilt = one_way | loops | {(a, b) for a, b in mutual} | {(b, a) for a, b in mutual}
    assert rebuilt == edge_set(rows)
    assert all(a < b for a, b in mutual)


def test_degrees(spark):
    rows = LISTS
    got = {r.handle: (r.listed, r.listed_by) for r in
           friends.friend_degrees(lists_df(spark, rows), friends.adjacency_to_edges(lists_df(spark, rows))).collect()}
    assert got["r"] == (0, 0) and got["s"] == (0, 0)
    assert got["x"] == (0, 2) and got["p"] == (2, 1) and got["t"] == (3, 1)


def components_brute(edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for h in parent:
        groups.setdefault(find(h), []).append(h)
    return {h: (min(g), len(g)) for g in groups.values() for h in g}


def test_components_match_union_find(spark):
    rows = random_lists(3, people=80, handles=120, degree=3)
    rows.append(("chain0", ["chain1"]))
    rows += [(f"chain{i}", [f"chain{i + 1}"]) for i in range(1, 25)]
    rows.append(("solo", ["solo"]))
    edges = friends.adjacency_to_edges(lists_df(spark, rows))
    got = {r.handle: (r.component, r.size) for r in graph.connected_components(spark, edges).collect()}
    assert got == components_brute(edge_set(rows))


def test_hops_match_breadth_first_search(spark):
    rows = random_lists(4, people=60, handles=80, degree=3)
    edges = friends.adjacency_to_edges(lists_df(spark, rows))
    adjacency = {}
    for p, f in edge_set(rows):
        adjacency.setdefault(p, set()).add(f)
    source = rows[0][0]
    dist, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for nxt in adjacency.get(node, ()):
            if nxt not in dist:
                dist[nxt] = dist[node] + 1
                queue.append(nxt)
    got = {r.handle: r.hops for r in graph.hops_from(spark, edges, source).collect()}
    assert got == dist
    assert {r.handle: r.hops for r in graph.hops_from(spark, edges, "nobody").collect()} == {"nobody": 0}


def test_hot_friends_are_split_into_cells_without_losing_or_doubling_pairs(spark):
    rng = random.Random(5)
    people = [f"p{i:03d}" for i in range(120)]
    rows = [(p, ["celeb", "star"] + [rng.choice(people) for _ in range(3)]) for p in people]
    rows += [("q", ["celeb", "celeb"]), ("r", ["star"])]
    edges = friends.adjacency_to_edges(lists_df(spark, rows))
    listed = {}
    for p, f in edge_set(rows):
        listed.setdefault(f, set()).add(p)
    expect = {(a, b, f) for f, ps in listed.items() for a, b in combinations(sorted(ps), 2)}
    for block in (1, 7, 50, 10_000):
        got = [tuple(r) for r in friends.shared_friend_pairs(edges, block).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expect

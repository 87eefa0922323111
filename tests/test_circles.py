"""Influence, triangles and cores against direct solutions on small graphs made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from batchwise.operators import circles, friends, graph

DRAW = random.Random(11)
GRAPHS = {
    "random": [(f"p{i}", [f"p{DRAW.randrange(60)}" for _ in range(DRAW.choice([0, 1, 3, 9]))]) for i in range(50)],
    "ring": [(f"p{i}", [f"p{(i + 1) % 7}"]) for i in range(7)],
    "chain": [(f"p{i}", [f"p{i + 1}"]) for i in range(9)],
    "star": [(f"p{i}", ["hub", "hub", None, f"p{i}"]) for i in range(30)] + [("hub", None), ("HUB", [])],
    "empty": [],
}


@pytest.fixture(params=GRAPHS)
def small(request, spark):
    """The tables of one graph, its handles and its listings."""
    rows = GRAPHS[request.param]
    lists = spark.createDataFrame(rows, "person string, friends array<string>")
    edges = friends.adjacency_to_edges(lists)
    listed = {(p, f) for p, own in rows for f in own or [] if f is not None}
    names = sorted({p for p, _ in rows} | {f for _, f in listed})
    return edges, circles.all_handles(lists, edges), names, {(p, f) for p, f in listed if p != f}


def test_influence_equals_the_direct_solution(small):
    edges, handles, names, listed = small
    n = len(names)
    step = np.zeros((n, n))
    for j, name in enumerate(names):
        own = [names.index(f) for p, f in listed if p == name]
        step[own or slice(None), j] = 1 / (len(own) or n)
    got = {r.handle: r.score for r in graph.influence(edges.where("person <> friend"), handles).collect()}
    assert sorted(got) == names
    if names:
        exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
        assert np.allclose([got[name] for name in names], exact, rtol=0.01, atol=0) and abs(sum(got.values()) - 1) < 1e-9


def test_triangles_equal_brute_force(small):
    edges, handles, names, listed = small
    near = {name: {b for a, b in listed if a == name} | {a for a, b in listed if b == name} for name in names}
    want = {a: (len(near[a]), sum(c in near[b] for b, c in itertools.combinations(near[a], 2))) for a in names}
    assert {r.handle: (r.neighbours, r.triangles) for r in circles.triangles(edges, handles).collect()} == want


def test_cores_equal_peeling(small):
    edges, handles, names, listed = small
    near = {name: {b for a, b in listed if a == name} | {a for a, b in listed if b == name} for name in names}
    want, k = {}, 0
    while near:  # take out the person with the fewest links left, again and again
        least = min(near, key=lambda name: len(near[name]))
        k = max(k, len(near[least]))
        want[least] = k
        for other in near.pop(least):
            near[other].discard(least)
    assert {r.handle: r.core for r in circles.cores(edges, handles).collect()} == want


@pytest.mark.parametrize("module, run, label", [(graph, graph.influence, "influence"), (circles, circles.cores, "cores")])
def test_rounds_read_links_in_place_and_broadcast_nothing(spark, monkeypatch, module, run, label):
    plans = []
    write = module.materialize

    def watched(df, name):
        if name == label:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(module, "materialize", watched)
    edges = spark.createDataFrame([("a", "b"), ("c", "b"), ("d", "b")], "person string, friend string")
    handles = spark.createDataFrame([(h,) for h in "abcd"], "handle string")
    assert run(edges, handles).count() == 4
    assert len(plans) > 1
    assert all("Broadcast" not in plan and "Bucketed: true" in plan for plan in plans[1:])
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(("linked_", "influence_"))]

"""Graph jobs against brute-force answers computed in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from forumlens.operators import graph
from forumlens.operators.graph import connected_components, random_walk_rank
from forumlens.plans import graphs
from forumlens.sources.tables import Forum

from .conftest import ODD


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in list(parent)}


def test_components_of_chains_cycles_and_self_edges(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 60)]           # a long chain
    edges += [(100 + i, 100 + (i + 1) % 9) for i in range(9)]   # a cycle
    edges += [(500, 500), (-1, 700)]                       # a self edge and a negative id
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(150)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_long_chain_with_falling_ids_settles_quickly(spark, monkeypatch):
    rounds = []
    store = graph.RoundTables.store
    monkeypatch.setattr(graph.RoundTables, "store",
                        lambda self, frame, pinned=False: rounds.append(1) or store(self, frame, pinned))
    n = 5000
    edges = [(0, n)] + [(i, i - 1) for i in range(n, 1, -1)]   # the chain 0, n, n-1, ..., 1
    got = connected_components(spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert len(got) == n + 1 and {r.component for r in got} == {0}
    assert len(rounds) <= 22


def test_interaction_components_on_tables(spark):
    posts = Forum(spark, ODD).posts
    edges = [(r.asker, r.answerer) for r in graphs.answer_edges(posts).collect()]
    expected = union_find(edges)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = graphs.user_interaction_components(posts).collect()
    assert {r.UserId: (r.ComponentId, r.ComponentSize) for r in got} == \
        {v: (root, sizes[root]) for v, root in expected.items()}


def exact_rank(edges, damping=0.85):
    vertices = sorted({v for e in edges for v in e})
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    weights = np.zeros((n, n))
    for a, b in edges:
        weights[index[a], index[b]] += 1
    out = weights.sum(axis=1)
    transition = np.divide(weights, out[:, None], out=np.zeros_like(weights), where=out[:, None] > 0)
    dangling = (out == 0).astype(float)
    # R = (1-d)/N + d (T^T R + (dangling . R)/N): solve the linear system exactly.
    system = np.eye(n) - damping * (transition.T + np.outer(np.ones(n), dangling) / n)
    rank = np.linalg.solve(system, np.full(n, (1 - damping) / n))
    return {v: rank[index[v]] for v in vertices}


def test_rank_matches_linear_solution(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(20), rng.randrange(20)) for _ in range(70)] + [(30, 31), (31, 30), (40, 40)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.vertex: r.rank for r in random_walk_rank(df).collect()}
    expected = exact_rank(edges)
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for v, value in expected.items():
        assert got[v] == pytest.approx(value, rel=1e-3)


def test_answerer_rank_on_tables(spark):
    posts = Forum(spark, ODD).posts
    edges = [(r.asker, r.answerer) for r in graphs.answer_edges(posts).collect()]
    expected = exact_rank(edges)
    got = {r.UserId: r.Rank for r in graphs.answerer_rank(posts).collect()}
    assert set(got) == set(expected)
    for v, value in expected.items():
        assert got[v] == pytest.approx(value, rel=1e-3)

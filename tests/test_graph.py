"""Graph algorithms against brute force on small graphs built here."""

import itertools
import random

import numpy as np
import pytest

from larder.operators import graph


def _graph(spark, n, edges):
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)], "id string")
    rows = [(f"n{a:03d}", f"n{b:03d}") for a, b in edges]
    directed = spark.createDataFrame(rows, "src string, dst string")
    return nodes, directed


def _random_edges(n, m, hubs=(), seed=3):
    rng = random.Random(seed)
    edges = {(rng.randrange(n), rng.randrange(n)) for _ in range(m)}
    for h in hubs:  # hubs are friends with most nodes
        edges |= {(h, v) for v in range(n) if rng.random() < 0.7}
    edges.add((1, 1))  # a self reference, ignored
    return sorted(edges)


def _adjacency(n, edges):
    adj = {i: set() for i in range(n)}
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return adj


@pytest.mark.parametrize("hubs", [(), (0, 5)])
def test_components_match_search(spark, hubs):
    n = 60
    edges = _random_edges(n, 35, hubs)
    nodes, directed = _graph(spark, n, edges)
    got = {r.id: r.component for r in graph.connected_components(nodes, graph.undirected(directed)).collect()}
    adj = _adjacency(n, edges)
    for start in range(n):
        seen, todo = {start}, [start]
        while todo:
            for v in adj[todo.pop()]:
                if v not in seen:
                    seen.add(v)
                    todo.append(v)
        assert got[f"n{start:03d}"] == f"n{min(seen):03d}"


def test_components_of_a_long_chain(spark):
    n = 40
    edges = [(i, i + 1) for i in range(n - 1)][::-1]
    nodes, directed = _graph(spark, n, edges)
    got = {r.component for r in graph.connected_components(nodes, graph.undirected(directed)).collect()}
    assert got == {"n000"}


def test_pagerank_fails_rather_than_stop_early(spark):
    nodes, directed = _graph(spark, 4, [(0, 1), (1, 2), (2, 3), (3, 1)])
    with pytest.raises(RuntimeError):
        graph.pagerank(nodes, directed, max_iter=2)


@pytest.mark.parametrize("hubs,max_hubs", [((), 4), ((0, 5, 9), 2), ((0, 5, 9), 4)])
def test_second_degree_matches_brute_force(spark, hubs, max_hubs, monkeypatch):
    monkeypatch.setattr(graph, "PAIR_BLOCK", 3)
    n = 50
    edges = _random_edges(n, 60, hubs)
    nodes, directed = _graph(spark, n, edges)
    got = {r.id: (r.friends, r.second_degree) for r in
           graph.second_degree(nodes, graph.undirected(directed), hubs=max_hubs).collect()}
    adj = _adjacency(n, edges)
    for u in range(n):
        two = set(itertools.chain.from_iterable(adj[w] for w in adj[u])) - adj[u] - {u}
        assert got[f"n{u:03d}"] == (len(adj[u]), len(two))


def test_pagerank_matches_power_iteration(spark):
    n = 30
    edges = [(a, b) for a, b in _random_edges(n, 70, (4,)) if a != b]
    nodes, directed = _graph(spark, n, edges)
    ranked = graph.pagerank(nodes, directed)
    got = {r.id: r.rank for r in ranked.collect()}
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("larder_rank_links_")]
    out = np.zeros(n)
    for a, _ in edges:
        out[a] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, 0.15 / n) + 0.85 * r[out == 0].sum() / n
        for a, b in edges:
            nxt[b] += 0.85 * r[a] / out[a]
        r = nxt
    for i in range(n):
        assert got[f"n{i:03d}"] == pytest.approx(r[i], rel=1e-6)

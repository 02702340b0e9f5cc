"""Connected components against a brute-force union-find, including long chains and hubs."""

from __future__ import annotations

import random

from stockcover.operators.graph import connected_components


def _brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    nodes = [f"n{i:04d}" for i in range(600)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 120)]
    edges += [("n0300", nodes[j]) for j in range(301, 360)]
    edges += [(rng.choice(nodes[400:]), rng.choice(nodes[400:])) for _ in range(150)]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "u string, v string"))
    assert {r.node: r.component for r in got.collect()} == _brute(nodes, edges)

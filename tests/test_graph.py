"""Graph algorithms against direct computations."""

import numpy as np

from forumspark.operators.graph import connected_components, pagerank


def test_pagerank_matches_power_iteration(spark):
    edges = [(1, 2, 1.0), (1, 3, 2.0), (2, 3, 1.0), (3, 1, 1.0), (4, 3, 1.0), (3, 5, 1.0), (2, 6, 3.0)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src long, dst long, weight double")).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = np.zeros(n)
        for i in range(n):
            if out[i] > 0:
                contrib += r[i] * w[i] / out[i]
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    for node, i in idx.items():
        assert abs(got[node] - r[i]) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_union_find(spark):
    nodes = ["a", "b", "c", "d", "e", "f", "g"]
    links = [("b", "c"), ("c", "d"), ("f", "g"), ("a", "d")]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame([(x,) for x in nodes], "node string"),
        spark.createDataFrame(links, "a string, b string")).collect()}
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {x: min(y for y in nodes if find(y) == find(x)) for x in nodes}

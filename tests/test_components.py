"""Connected components against union-find, on long chains and odd graphs."""

import random

from repolens.operators.components import connected_components


def labels_by_union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def run(spark, nodes, edges):
    out = connected_components(spark.createDataFrame([(n,) for n in nodes], "id long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    return {r["id"]: r["label"] for r in out.collect()}


def test_shuffled_chain_is_one_component(spark):
    ids = list(range(5000))
    random.Random(3).shuffle(ids)
    assert set(run(spark, ids, list(zip(ids, ids[1:]))).values()) == {0}


def test_random_graph_with_loops_and_repeated_edges(spark):
    rng = random.Random(5)
    nodes = list(range(0, 900, 3))
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(170)] + [(3, 3), (6, 9), (9, 6), (6, 9)]
    assert run(spark, nodes, edges) == labels_by_union_find(nodes, edges)


def test_no_edges(spark):
    assert run(spark, [4, 2], []) == {4: 4, 2: 2}

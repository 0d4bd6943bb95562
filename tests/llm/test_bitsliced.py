"""Bit-sliced search against sorting all inner products."""

import math
import random

from repolens.llm.bitsliced import quantise, top_inner_products


def test_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.25, rng.uniform(-1, 1)]) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)]  # copies tie
    odd = [(400, None), (401, [1.0, None]), (402, [math.nan] * 6), (403, [math.inf] * 6), (404, []), (405, [2.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(5)
    vectors = quantise(table)
    got = {}
    for r in top_inner_products(vectors, vectors.filter("vec_id % 50 = 0 or vec_id = 404"), 10).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    exact = {r["vec_id"]: r["vector"] for r in vectors.collect()}
    assert set(exact) == {i for i, _ in rows} | {404, 405}
    assert set(got) == {i for i in exact if i % 50 == 0} | {404}
    for q, found in got.items():
        scores = sorted((-sum(a * b for a, b in zip(exact[q], v)), i) for i, v in exact.items() if i != q)[:10]
        assert sorted(found) == [(n, i, -s) for n, (s, i) in enumerate(scores, 1)]


def test_few_rows_and_none(spark):
    table = spark.createDataFrame([(100, [1.0, 2.0]), (7, [1.0, -1.0])], "vec_id long, embedding array<float>")
    vectors = quantise(table)
    assert [tuple(r) for r in top_inner_products(vectors, vectors.filter("vec_id = 100")).collect()] == [(100, 1, 7, -1024 * 1024)]
    assert top_inner_products(vectors.filter("false"), vectors.filter("false")).collect() == []


def test_large_components_and_repeated_queries(spark):
    rows = [(100, [3.0e6, 1.0]), (1, [2.0e6, 0.0]), (2, [1.9e6, 5.0e5]), (3, [1.0e14, -1.0e14]), (4, [-1.0e14, 0.0])]
    vectors = quantise(spark.createDataFrame(rows + rows[:1], "vec_id long, embedding array<double>"))
    found = [tuple(r)[1:] for r in top_inner_products(vectors, vectors.filter("vec_id = 100")).orderBy("rank").collect()]
    exact = {i: 1024 * 1024 * int(3.0e6 * a + b) for i, (a, b) in rows}
    cut = lambda s: max(-2**63, min(2**63 - 1, s))
    assert found == [(1, 3, cut(exact[3])), (2, 1, exact[1]), (3, 2, exact[2]), (4, 4, cut(exact[4]))]

"""Clustering and scores against brute-force NumPy versions on small inputs."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolens.operators import metrics, neighbours
from repolens.operators.pairwise import block_count, block_rows, nearest_group_sums, within
from repolens.plans import models

NINE = [(0, 0), (0, 1), (1, 0), (10, 10), (10, 11), (11, 10), (20, 0), (20, 1), (21, 0)]


def points(spark, pts, labels=None):
    rows = [(i, float(x), float(y), labels[i] if labels else 0) for i, (x, y) in enumerate(pts)]
    return spark.createDataFrame(rows, "id long, x double, y double, cluster int")


def brute_silhouette(x, lab):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    s = []
    for i in range(len(x)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == o].mean() for o in set(lab) if o != lab[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def test_silhouette_and_davies_bouldin_nine_points(spark):
    lab = [0, 0, 0, 1, 1, 1, 2, 2, 2]
    df = points(spark, NINE, lab)
    s = metrics.silhouette(df, "id", "cluster", ["x", "y"], block_size=4).first()
    assert s.silhouette == pytest.approx(0.918888, abs=1e-6)
    db = metrics.davies_bouldin(df, "cluster", ["x", "y"]).first()
    assert db.davies_bouldin == pytest.approx(0.092495, abs=1e-6)


def test_silhouette_matches_brute_force_with_noise_and_singletons(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(57, 3))
    lab = rng.integers(-1, 3, size=57)
    lab[5] = 7  # a singleton cluster scores 0
    rows = [(i, *map(float, x[i]), int(lab[i])) for i in range(57)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double, cluster int")
    got = metrics.silhouette(df, "id", "cluster", ["a", "b", "c"], block_size=10).first()
    assert got.silhouette == pytest.approx(brute_silhouette(x, lab), abs=1e-9)
    est = metrics.silhouette_estimate(df, "id", "cluster", ["a", "b", "c"], sample_size=20).first()
    assert abs(est.silhouette - got.silhouette) < 0.3
    single = df.withColumn("cluster", F.lit(0))
    assert metrics.silhouette(single, "id", "cluster", ["a", "b", "c"]).first().silhouette is None


def brute_dbscan(x, eps, min_samples):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    near = d <= eps
    core = near.sum(1) >= min_samples
    comp = -np.ones(len(x), dtype=int)
    c = 0
    for i in np.where(core)[0]:
        if comp[i] >= 0:
            continue
        stack = [i]
        comp[i] = c
        while stack:
            j = stack.pop()
            for k in np.where(near[j] & core)[0]:
                if comp[k] < 0:
                    comp[k] = c
                    stack.append(k)
        c += 1
    return core, comp, near


def test_near_blocks_leave_out_distant_ones(spark):
    line = spark.range(4096).select("id", F.col("id").cast("double").alias("x"))
    points = neighbours.index_points(line, "id", ["x"], 64)
    assert neighbours.near_blocks(points, 2.0).count() == 64 + 2 * 63


def test_pca_variance_nine_points(spark):
    df = points(spark, NINE)
    out = metrics.pca_variance(df, ["x", "y"]).orderBy("component").collect()
    assert [r.ratio for r in out] == pytest.approx([0.748759, 0.251241], abs=1e-6)
    assert [r.selected for r in out] == [True, True]


def test_cluster_count_ignores_noise(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([-1, 0, 0, 2, -1])], "id long, cluster int")
    assert metrics.cluster_count(df).first().n_clusters == 2
    assert metrics.cluster_count(df.filter("id < 0")).first().n_clusters == 0


def numpy_kmeans(x, k, starts=10, iters=300, seed=0):
    """Plain Lloyd iteration with k-means++ seeding; returns the lowest within-cluster sum of squares."""
    rng = np.random.default_rng(seed)
    best = np.inf
    for _ in range(starts):
        centres = [x[rng.integers(len(x))]]
        for _ in range(1, k):
            d = np.min(((x[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), 1)
            centres.append(x[rng.choice(len(x), p=d / d.sum())] if d.sum() > 0 else x[rng.integers(len(x))])
        c = np.array(centres)
        for _ in range(iters):
            lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
            new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
            if np.allclose(new, c):
                break
            c = new
        best = min(best, float(((x - c[lab]) ** 2).sum()))
    return best


def test_final_clustering_is_stable_and_near_the_best_cost(spark, data_dir):
    import os

    from repolens.plans import models
    from repolens.roles import FEATURES

    base = os.path.join(data_dir, "sf0.01")
    labelled = models.final_clustering_table(spark, base).toPandas()
    x = labelled[FEATURES].to_numpy(float)
    lab = labelled["cluster"].to_numpy()
    means = np.array([x[lab == j].mean(0) for j in range(3)])
    assert all((lab == j).any() for j in range(3))
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(x)), lab] <= d.min(1) + 1e-9)
    wcss = float(((x - means[lab]) ** 2).sum())
    assert wcss <= 1.02 * numpy_kmeans(x, 3)


def test_elbow_curve_is_within_two_percent_of_numpy_kmeans(spark, data_dir):
    import os

    from repolens.plans import models
    from repolens.roles import FEATURES

    base = os.path.join(data_dir, "sf0.01")
    x = models.robust_scale(spark, base).toPandas()[FEATURES].to_numpy(float)
    got = {r.k: r.wcss for r in models.elbow_curve(spark, base).collect()}
    assert sorted(got) == [2, 3, 4, 5, 6]
    for k, wcss in got.items():
        assert wcss <= 1.02 * numpy_kmeans(x, k, seed=k)


def test_silhouette_many_equals_one_at_a_time(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(40, 2))
    rows = [(i, float(a), float(b), int(i % 3), int(i % 2) - 1, 0) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "id long, x double, y double, l0 int, l1 int, l2 int")
    many = {r.labelling: r.silhouette for r in metrics.silhouette_many(df, "id", ["l0", "l1", "l2"], ["x", "y"],
                                                                       block_size=16).collect()}
    for lab in ("l0", "l1"):
        one = metrics.silhouette(df.withColumnRenamed(lab, "cluster"), "id", "cluster", ["x", "y"]).first()
        assert many[lab] == pytest.approx(one.silhouette, abs=1e-9)
        assert many[lab] == pytest.approx(brute_silhouette(x, df.select(lab).toPandas()[lab].to_numpy()), abs=1e-9)
    assert many["l2"] is None


def test_silhouette_of_many_clusters_keeps_only_the_nearest(spark):
    """A point reports its own and nearest clusters, not a sum for each of the 150."""
    rng = np.random.default_rng(6)
    x, lab = rng.normal(size=(600, 2)), rng.permutation(600) % 150
    df = spark.createDataFrame([(i, float(a), float(b), int(c), i % 3) for i, ((a, b), c) in enumerate(zip(x, lab))],
                               "_key long, x double, y double, many int, few int")
    got = {r.labelling: r.silhouette for r in metrics.silhouette_many(df, "_key", ["many", "few"], ["x", "y"], block_size=170).collect()}
    assert got["many"] == pytest.approx(brute_silhouette(x, lab), abs=1e-9)
    assert got["few"] == pytest.approx(brute_silhouette(x, np.arange(600) % 3), abs=1e-9)
    points = df.withColumn("_weight", F.lit(1)).withColumn("many", F.col("many").cast("long"))
    assert nearest_group_sums(points, ["x", "y"], "many", 600, block_size=170).count() <= 600 * 4 * 4


def test_scores_of_large_tables_count_every_row(spark):
    """120,000 rows on eleven places: the score equals the one worked out from every row."""
    ids = np.arange(120_000)
    x, lab = ids * ids % 11, (ids % 13 < 4).astype(int)
    df = spark.range(len(ids)).select(
        F.col("id").alias(models.ID), *[(F.col("id") * F.col("id") % 11 if i == 0 else F.lit(0)).cast("double").alias(c)
                                        for i, c in enumerate(models.FEATURES)])
    labels = df.select(models.ID, (F.col(models.ID) % 13 < 4).cast("int").alias("cluster"))
    total = {(p, c): np.abs(x[lab == c] - p).sum() for p in np.unique(x) for c in (0, 1)}
    size = np.bincount(lab)
    a = np.array([total[p, c] / (size[c] - 1) for p, c in zip(x, lab)])
    b = np.array([total[p, 1 - c] / size[1 - c] for p, c in zip(x, lab)])
    got = models.score_labels(df, labels)
    assert got["silhouette"] == pytest.approx(float(np.mean((b - a) / np.maximum(a, b))), abs=1e-9)


def test_blocks_grow_with_the_table():
    """Each row meets a few dozen blocks, so the rows moved follow the table and not its square."""
    for n in (10, 60_000, 600_000, 1_500_000):
        assert block_count(n, block_rows(n)) <= 24


def test_davies_bouldin_keeps_its_clusters_in_spark(spark, monkeypatch):
    x = np.random.default_rng(9).normal(size=(1800, 2))
    lab = np.arange(len(x)) % 600
    df = spark.createDataFrame([(int(c) - 1, float(a), float(b)) for c, (a, b) in zip(lab, x)], "cluster int, x double, y double")
    centre = np.array([x[lab == c].mean(0) for c in range(600)])
    spread = np.array([np.sqrt(((x[lab == c] - centre[c]) ** 2).sum(1)).mean() for c in range(600)])
    apart = np.sqrt(((centre[:, None] - centre) ** 2).sum(-1)) + np.diag(np.full(600, np.inf))
    collected, collect = [], type(df).collect
    monkeypatch.setattr(type(df), "collect", lambda self: collected.append(collect(self)) or collected[-1])
    got = metrics.davies_bouldin(df, "cluster", ["x", "y"], block_size=256).first()
    assert got.n_clusters == 600
    assert got.davies_bouldin == pytest.approx(((spread[:, None] + spread) / apart).max(1).mean(), rel=1e-9)
    assert max(map(len, collected)) == 1


def test_pairs_exactly_at_eps_are_neighbours():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 64, (400, 5)) / 64.0
    b = a[::-1].copy()
    b[:, 2] += 0.5
    want = np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)) <= 0.5
    assert (within(a, b, 0.5, portion=7) == want).all() and want.any()


def test_neighbours_are_found_without_a_whole_matrix_of_distances():
    x = np.random.default_rng(4).random((2048, 14))
    tracemalloc.start()
    try:
        near = within(x, x, 0.5)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert near.diagonal().all() and peak < 2 * near.nbytes


def test_folds_are_contiguous_and_even(spark):
    for n, sizes in ((10, [4, 3, 3]), (11, [4, 4, 3]), (9, [3, 3, 3]), (2, [1, 1])):
        folds = [r[0] for r in spark.range(n).orderBy("id").select(models.contiguous_fold(F.col("id"), n, 3)).collect()]
        assert folds == sorted(folds) and [folds.count(f) for f in range(len(sizes))] == sizes

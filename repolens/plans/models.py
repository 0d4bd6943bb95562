"""Clustering jobs over the flat repository table.

Features are the eight numbers and six flags of :mod:`repolens.roles`;
rows with a null feature are left out, then features are scaled raw,
min-max or robust (median and IQR).
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.operators import clustering, metrics, transforms
from repolens.operators.neighbours import index_points
from repolens.operators.ranking import global_position
from repolens.roles import CLUSTER_FLAGS, CLUSTER_NUMERIC, FEATURES
from repolens.session import shared_dir
from repolens.sources.tables import read_table

ID = "repo_id"


def features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id plus the fourteen features as DOUBLE, nulls kept."""
    df = read_table(spark, base_dir, "repo_flat")
    return transforms.feature_table(df, ID, CLUSTER_NUMERIC, CLUSTER_FLAGS)


def complete_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return transforms.complete_rows(features(spark, base_dir), FEATURES)


def scaled(df: DataFrame, scaling: str) -> DataFrame:
    if scaling == "minmax":
        return transforms.minmax_scale(df, FEATURES)
    if scaling == "robust":
        return transforms.robust_scale(df, FEATURES)
    return df


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fourteen clustering features per repository, as numbers."""
    return features(spark, base_dir)


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features scaled to [0, 1]."""
    return scaled(complete_features(spark, base_dir), "minmax")


def robust_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features centred on the median and divided by the IQR."""
    return scaled(complete_features(spark, base_dir), "robust")


def stand_in_labels(df: DataFrame, modulus: int, offset: int = 0, name: str = "cluster") -> DataFrame:
    """Fixed labels ``id mod m + offset``, used to score metrics independently of a fit."""
    return df.withColumn(name, (F.pmod(F.col(ID), F.lit(modulus)) + F.lit(offset)).cast("int"))


def final_clustering(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Three k-means clusters over the robust-scaled features."""
    labelled, _ = clustering.kmeans_labels(robust_scale(spark, base_dir), ID, FEATURES, k=k)
    return labelled.select(ID, "cluster")


def final_clustering_table(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The labelled table with its scaled features, as written for later use."""
    labelled, _ = clustering.kmeans_labels(robust_scale(spark, base_dir), ID, FEATURES, k=k)
    return labelled


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-cluster size and statistics of the robust-scaled features (labels: id mod 3)."""
    df = stand_in_labels(robust_scale(spark, base_dir), 3)
    return metrics.cluster_profile(df, "cluster", FEATURES)


def cluster_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clusters in a labelling (labels: id mod 4 - 1), noise excluded."""
    df = stand_in_labels(read_table(spark, base_dir, "repo_flat").select(ID), 4, -1)
    return metrics.cluster_count(df)


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact Euclidean mean silhouette (labels: id mod 4 - 1, noise as a cluster)."""
    df = stand_in_labels(robust_scale(spark, base_dir), 4, -1)
    return metrics.silhouette(df, ID, "cluster", FEATURES)


def silhouette_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample-based mean silhouette for large inputs (labels: id mod 4 - 1)."""
    df = stand_in_labels(robust_scale(spark, base_dir), 4, -1)
    return metrics.silhouette_estimate(df, ID, "cluster", FEATURES)


def davies_bouldin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Davies-Bouldin index (labels: id mod 4 - 1, noise as a cluster)."""
    df = stand_in_labels(robust_scale(spark, base_dir), 4, -1)
    return metrics.davies_bouldin(df, "cluster", FEATURES)


def pca_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explained-variance ratios of the robust-scaled features."""
    return metrics.pca_variance(robust_scale(spark, base_dir), FEATURES)


def elbow_curve(spark: SparkSession, base_dir: str, ks=range(2, 7)) -> DataFrame:
    """Within-cluster sum of squares of k-means for k = 2..6."""
    df = robust_scale(spark, base_dir).persist()
    try:
        rows = [(int(k), float(clustering.fit_kmeans(df, FEATURES, k=k)[1])) for k in ks]
    finally:
        df.unpersist()
    return spark.createDataFrame(rows, "k int, wcss double")


def silhouette_curve(spark: SparkSession, base_dir: str, ks=range(2, 7)) -> DataFrame:
    """Mean silhouette, within-cluster sum of squares and fit seconds of k-means for k = 2..6.

    The fits share one cached input; their labellings are scored together
    from one distance pass.
    """
    shared_dir(spark)
    df = robust_scale(spark, base_dir).persist()
    fits = []
    try:
        wide = df
        for i, k in enumerate(ks):
            t0 = time.time()
            labelled, cost = clustering.kmeans_labels(df, ID, FEATURES, k=k)
            labels = labelled.select(ID, F.col("cluster").alias(f"_l{i}")).checkpoint()
            fits.append((int(k), float(cost), time.time() - t0))
            wide = wide.join(labels, ID)
        sil = {r.labelling: r.silhouette for r in metrics.silhouette_many(
            wide.checkpoint(), ID, [f"_l{i}" for i in range(len(fits))], FEATURES).collect()}
    finally:
        df.unpersist()
    rows = [(k, sil[f"_l{i}"], cost, secs) for i, (k, cost, secs) in enumerate(fits)]
    return spark.createDataFrame(rows, "k int, silhouette double, wcss double, fit_seconds double")


def dbscan(spark: SparkSession, base_dir: str, eps: float = 0.5, min_samples: int = 5) -> DataFrame:
    """DBSCAN clusters over min-max scaled features; -1 is noise."""
    return clustering.dbscan(minmax_scale(spark, base_dir), ID, FEATURES, eps, min_samples)


def agglomerative(spark: SparkSession, base_dir: str, k: int = 3, linkage: str = "ward",
                  scaling: str = "robust") -> DataFrame:
    """Bottom-up clustering into three groups; ``exact`` says whether summaries were needed."""
    labels, exact = clustering.agglomerative(scaled(complete_features(spark, base_dir), scaling), ID, FEATURES,
                                             k, linkage)
    return labels.withColumn("linkage", F.lit(linkage)).withColumn("exact", F.lit(exact))


# ------------------------------------------------------------------ scored fits

def fit_labels(df: DataFrame, method: str, params: dict) -> DataFrame:
    """Labels ``repo_id, cluster`` of one method with its parameters."""
    if method == "kmeans":
        labelled, _ = clustering.kmeans_labels(df, ID, FEATURES, k=params.get("k", 3),
                                               restarts=params.get("restarts", 10),
                                               init=params.get("init", "k-means||"))
        return labelled.select(ID, "cluster")
    if method == "dbscan":
        return clustering.dbscan(df, ID, FEATURES, params.get("eps", 0.5), params.get("min_samples", 5))
    if method == "agglomerative":
        labels, _ = clustering.agglomerative(df, ID, FEATURES, params.get("k", 3), params.get("linkage", "ward"))
        return labels
    raise ValueError(f"unknown method {method}")


def score_labels(df: DataFrame, labels: DataFrame) -> dict:
    """Silhouette, Davies-Bouldin and cluster count; scores are null with at most one cluster."""
    joined = df.join(labels, ID).persist()
    try:
        n_clusters = metrics.cluster_count(joined).first()["n_clusters"]
        if n_clusters <= 1:
            return {"silhouette": None, "davies_bouldin": None, "n_clusters": int(n_clusters)}
        s = metrics.silhouette_many(joined, ID, ["cluster"], FEATURES).first()["silhouette"]
        db = metrics.davies_bouldin(joined, "cluster", FEATURES).first()["davies_bouldin"]
        return {"silhouette": s, "davies_bouldin": db, "n_clusters": int(n_clusters)}
    finally:
        joined.unpersist()


EVAL_SCHEMA = "scaling string, method string, params string, silhouette double, davies_bouldin double, " \
              "n_clusters bigint"


def evaluate_clustering(spark: SparkSession, base_dir: str, method: str = "kmeans", params: dict | None = None,
                        scaling: str = "robust") -> DataFrame:
    """Fit one method and report its silhouette, Davies-Bouldin index and cluster count."""
    params = params or {"k": 3}
    df = scaled(complete_features(spark, base_dir), scaling).persist()
    try:
        sc = score_labels(df, fit_labels(df, method, params))
    finally:
        df.unpersist()
    return spark.createDataFrame([(scaling, method, repr(params), sc["silhouette"], sc["davies_bouldin"],
                                   sc["n_clusters"])], EVAL_SCHEMA)


COMPARED = [("kmeans", {"k": 3}), ("dbscan", {"eps": 0.5, "min_samples": 5}),
            ("dbscan", {"eps": 1.0, "min_samples": 5}), ("agglomerative", {"k": 3, "linkage": "ward"})]


def compare_clusterings(spark: SparkSession, base_dir: str) -> DataFrame:
    """k-means, DBSCAN at eps 0.5 and 1.0 and Ward clustering on raw, min-max and robust features.

    Per scaling, the four labellings are scored for silhouette together, from
    one distance pass; Davies-Bouldin and cluster counts are cheap aggregates.
    """
    shared_dir(spark)
    base = complete_features(spark, base_dir).persist()
    rows = []
    try:
        for scaling in ("raw", "minmax", "robust"):
            df = scaled(base, scaling).persist()
            labelings = _in_parallel(lambda mp: fit_labels(df, mp[0], mp[1]).checkpoint(), COMPARED)
            wide = df
            for i, labels in enumerate(labelings):
                wide = wide.join(labels.withColumnRenamed("cluster", f"_l{i}"), ID)
            wide = wide.checkpoint()
            sil = {r.labelling: r.silhouette for r in metrics.silhouette_many(
                wide, ID, [f"_l{i}" for i in range(len(COMPARED))], FEATURES).collect()}
            for i, (method, params) in enumerate(COMPARED):
                lab = wide.select(ID, *FEATURES, F.col(f"_l{i}").alias("cluster"))
                n_clusters = metrics.cluster_count(lab).first()["n_clusters"]
                if n_clusters <= 1:
                    s, db = None, None
                else:
                    s = sil[f"_l{i}"]
                    db = metrics.davies_bouldin(lab, "cluster", FEATURES).first()["davies_bouldin"]
                rows.append((scaling, method, repr(params), s, db, int(n_clusters)))
            df.unpersist()
    finally:
        base.unpersist()
    return spark.createDataFrame(rows, EVAL_SCHEMA)


GRIDS = {
    "kmeans": [{"k": k, "init": init, "restarts": 10} for k in (2, 3, 4) for init in ("k-means||", "random")],
    "dbscan": [{"eps": e, "min_samples": m} for e in (0.2, 0.5, 1.0) for m in (3, 5, 10)],
    "agglomerative": [{"k": k, "linkage": lk} for k in (3, 4, 5) for lk in ("ward", "complete", "average")],
}


def _fold_silhouette(df: DataFrame, labels: DataFrame) -> float:
    """Silhouette of one held-out fold; a single label (noise included) scores -1.

    An example ``scorer`` for :func:`grid_search`, which accepts any callable
    ``(scaled fold, labels) -> float``; without one, all candidates of a fold
    are scored together by :func:`repolens.operators.metrics.silhouette_many`.
    """
    joined = df.join(labels, ID).persist()
    try:
        if joined.agg(F.count_distinct("cluster")).first()[0] < 2:
            return -1.0
        return float(metrics.silhouette_many(joined, ID, ["cluster"], FEATURES).first()["silhouette"])
    finally:
        joined.unpersist()


def _in_parallel(fn, items, workers: int = 4) -> list:
    """Apply ``fn`` to each item from a small driver thread pool; Spark runs the jobs concurrently."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(fn, items))


def fold_scores(fold: DataFrame, algorithm: str, grid: list[dict], scorer=None) -> list[float]:
    """Score every candidate on one held-out fold, refitting min-max scaling and the model on it.

    Work that does not depend on a candidate is shared: the scaled fold,
    one neighbour pass per ``eps``, one set of summaries for all
    linkages and, with the default silhouette scorer, one distance pass for
    all candidates' labellings (a single label scores -1).
    """
    df = transforms.minmax_scale(fold, FEATURES).persist()
    try:
        labelings = []
        if algorithm == "dbscan":
            pts = index_points(df, ID, FEATURES)
            enough = max(p["min_samples"] for p in grid)
            radii = sorted({p["eps"] for p in grid})
            near = dict(zip(radii, _in_parallel(lambda eps: clustering.find_neighbours(pts, FEATURES, eps, enough), radii)))
            labelings = _in_parallel(lambda p: clustering.dbscan(
                df, ID, FEATURES, p["eps"], p["min_samples"], points=pts, near=near[p["eps"]]), grid)
        elif algorithm == "agglomerative":
            assign, centres, weights, _ = clustering.summarise(df, ID, FEATURES)
            for p in grid:
                groups = clustering.merge_summaries(centres, weights, p["k"], p["linkage"])
                labelings.append(clustering.label_from_summaries(assign, ID, groups))
        else:
            labelings = _in_parallel(lambda p: fit_labels(df, algorithm, p).checkpoint(), grid)
        if scorer is not None:
            return [scorer(df, labels) for labels in labelings]
        shared_dir(df.sparkSession)
        wide = df
        for i, labels in enumerate(labelings):
            wide = wide.join(labels.withColumnRenamed("cluster", f"_l{i}"), ID)
        scores = {r.labelling: r.silhouette for r in metrics.silhouette_many(
            wide.checkpoint(), ID, [f"_l{i}" for i in range(len(grid))], FEATURES).collect()}
        return [-1.0 if scores[f"_l{i}"] is None else float(scores[f"_l{i}"]) for i in range(len(grid))]
    finally:
        df.unpersist()


def contiguous_fold(position: Column, n: int, folds: int) -> Column:
    """Fold of a 0-based position; the first ``n % folds`` folds have one row more than the others."""
    size, longer = divmod(n, folds)
    edge = longer * (size + 1)
    return F.when(position < edge, F.floor(position / (size + 1))).otherwise(F.floor((position - edge) / max(size, 1)) + longer).cast("int")


def grid_search(spark: SparkSession, base_dir: str, algorithms=("kmeans", "dbscan", "agglomerative"),
                folds: int = 3, scorer=None) -> DataFrame:
    """Mean silhouette of each candidate over contiguous folds; the best per algorithm is refitted.

    Folds are contiguous ranges of ``repo_id`` order, numbered with a
    distributed global position.  Output: one row per candidate with its
    fold mean and ``best`` marking the first top-scoring candidate; the
    winner's refit on all rows is scored in ``refit_silhouette``.
    """
    base = complete_features(spark, base_dir)
    n = base.count()
    positioned = global_position(base, [ID], out="_pos")
    with_fold = positioned.withColumn("_fold", contiguous_fold(F.col("_pos"), n, folds)).drop("_pos").persist()
    rows = []
    try:
        for algo in algorithms:
            grid = GRIDS[algo]
            per_fold = [fold_scores(with_fold.filter(F.col("_fold") == f).drop("_fold"), algo, grid, scorer)
                        for f in range(folds)]
            means = [sum(s[i] for s in per_fold) / folds for i in range(len(grid))]
            best_i = max(range(len(grid)), key=lambda i: (means[i], -i))
            full = transforms.minmax_scale(with_fold.drop("_fold"), FEATURES).persist()
            refit = score_labels(full, fit_labels(full, algo, grid[best_i]))["silhouette"]
            full.unpersist()
            for i, params in enumerate(grid):
                rows.append((algo, repr(params), float(means[i]), i == best_i, refit if i == best_i else None))
    finally:
        with_fold.unpersist()
    return spark.createDataFrame(
        rows, "algorithm string, params string, mean_silhouette double, best boolean, refit_silhouette double")

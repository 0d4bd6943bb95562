"""Quality scores of a labelling: silhouette, Davies-Bouldin, profiles, PCA.

All scores use plain (not squared) Euclidean distance and treat the noise
label -1 as a cluster, as the analyses that consume them do.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.pairwise import group_sums, nearest_group_sums
from repolens.session import shared_dir

#: Clusters of a labelling up to which it shares its distance pass with others.
FEW = 32


def cluster_count(labels: DataFrame, label_col: str = "cluster") -> DataFrame:
    """Distinct labels other than -1 (``n_clusters``); 0 for an empty table."""
    c = F.col(label_col)
    return labels.agg(F.count_distinct(F.when(c != -1, c)).alias("n_clusters"))


def silhouette(points: DataFrame, id_col: str, label_col: str, cols: Sequence[str],
               block_size: int | None = None) -> DataFrame:
    """Exact mean silhouette: ``n, silhouette`` (null under two clusters).

    Quadratic work, done as blocked distance matrices; see
    :func:`silhouette_estimate` for inputs too large for that.
    """
    return silhouette_many(points, id_col, [label_col], cols, block_size).select("n", "silhouette")


def silhouette_estimate(points: DataFrame, id_col: str, label_col: str, cols: Sequence[str],
                        sample_size: int = 110_000, seed: int = 42, block_size: int | None = None) -> DataFrame:
    """Mean silhouette scored on a hash sample of points against *all* rows.

    Up to ``sample_size`` rows the sample is the whole table and the value
    is exact.  Beyond it, ``sample_size`` points chosen by a seeded hash are
    scored exactly; each score lies in [-1, 1], so by Hoeffding's inequality
    the mean is within 0.02 of the exact value with probability at least
    ``1 - 2 exp(-sample_size * 0.02**2 / 2)``: with 110,000 points, all but
    one in a billion samples.
    """
    n = points.count()
    sample = None
    if n > sample_size:
        h = F.abs(F.xxhash64(F.lit(seed), F.col(id_col))) % F.lit(1_000_000_007)
        sample = h < F.lit(int(sample_size / n * 1_000_000_007))
    return _silhouettes(points, [label_col], cols, block_size, sample).select("n", "silhouette")


def silhouette_many(points: DataFrame, id_col: str, label_cols: Sequence[str], cols: Sequence[str],
                    block_size: int | None = None) -> DataFrame:
    """Exact mean silhouette of several labellings of the same points.

    ``points`` holds the features and one label column per labelling.
    Labellings of few clusters share one distance pass, so scoring many
    candidate models costs about as much as scoring one; each labelling of
    many clusters takes a pass of its own.  Rows of equal features and
    labels have equal scores, so they meet the others as one weighted point.
    Output ``labelling, n, silhouette`` (null under two clusters).
    """
    return _silhouettes(points, label_cols, cols, block_size)


def _silhouettes(points: DataFrame, label_cols: Sequence[str], cols: Sequence[str], block_size: int | None,
                 sample: Column | None = None) -> DataFrame:
    """Mean silhouettes over all rows, or over those that ``sample`` marks, each scored against all rows."""
    spark = points.sparkSession
    shared_dir(spark)
    cols, labs = list(cols), list(label_cols)
    scored_rows = F.count(F.lit(1)) if sample is None else F.count_if(sample)
    # checkpointed, as the keys must not change between uses
    pts = points.groupBy(*[F.col(c).cast("long").alias(c) for c in labs], *cols) \
        .agg(F.count(F.lit(1)).alias("_weight"), scored_rows.alias("_scored")) \
        .withColumn("_key", F.monotonically_increasing_id()).checkpoint()
    st = pts.agg(F.count(F.lit(1)).alias("_points"), F.coalesce(F.sum("_weight"), F.lit(0)).alias("_rows"),
                 F.count_if(F.col("_scored") > 0).alias("_queries"), *[F.count_distinct(c).alias(c) for c in labs]).first()
    queries = None if sample is None else pts.filter("_scored > 0")
    few = [c for c in labs if 2 <= st[c] <= FEW]
    means = {}
    if few:
        sizes = {c: {r[c]: r["n"] for r in pts.groupBy(c).agg(F.sum("_weight").alias("n")).collect()} for c in few}
        groups = [(c, label) for c in few for label in sizes[c]]
        sums = group_sums(pts, cols, groups, st["_points"], queries, st["_queries"], block_size).join(pts.select("_key", "_scored", *few), "_key")
        scores = []
        for c in few:
            at = [(F.col(f"_s{i}"), label, sizes[c][label]) for i, (column, label) in enumerate(groups) if column == c]
            own = F.coalesce(*[F.when(F.col(c) == label, F.struct(total.alias("dsum"), F.lit(size).alias("size"))) for total, label, size in at])
            other = F.least(*[F.when(F.col(c) != label, total / size) for total, label, size in at])
            scores.append(_score(own["dsum"], own["size"], other).alias(c))
        found = sums.select("_scored", *scores).agg(*[(F.sum(F.col(c) * F.col("_scored")) / F.sum("_scored")).alias(c) for c in few]).first()
        means = found.asDict()
    for c in labs:
        if st[c] > FEW:
            sums = nearest_group_sums(pts, cols, c, st["_points"], queries, st["_queries"], block_size)
            mine = F.col("mine")
            per_point = sums.groupBy("_key").agg(F.max(F.when(mine, F.col("dsum"))).alias("dsum"), F.max(F.when(mine, F.col("size"))).alias("size"),
                                                 F.min(F.when(~mine, F.col("dsum") / F.col("size"))).alias("other"))
            score = _score(F.col("dsum"), F.col("size"), F.col("other"))
            means[c] = per_point.join(pts.select("_key", "_scored"), "_key") \
                .agg(F.sum(score * F.col("_scored")) / F.sum("_scored")).first()[0]
    return spark.createDataFrame([(c, int(st["_rows"]), means.get(c)) for c in labs], "labelling string, n bigint, silhouette double")


def _score(own_sum: Column, own_size: Column, other: Column) -> Column:
    """Silhouette of a point from its distances to its own cluster and its mean distance to the nearest other."""
    own = F.try_divide(own_sum, (own_size - 1).cast("double"))
    return F.when(own_size <= 1, F.lit(0.0)).otherwise(F.coalesce(F.try_divide(other - own, F.greatest(own, other)), F.lit(0.0)))


def davies_bouldin(points: DataFrame, label_col: str, cols: Sequence[str], block_size: int = 1024) -> DataFrame:
    """Davies-Bouldin index: ``n_clusters, davies_bouldin`` (null under two clusters).

    Centroids and spreads stay in a table with a row per cluster, whose
    blocks meet pairwise, so the number of clusters has no limit.
    """
    import pandas as pd

    from repolens.operators.pairwise import block_pairs

    centre = [f"c_{i}" for i in range(len(cols))]
    pts = points.select(F.col(label_col).cast("long").alias("_label"), *cols)
    centres = pts.groupBy("_label").agg(*[F.avg(c).alias(m) for c, m in zip(cols, centre)])
    dist = F.sqrt(sum((F.col(c) - F.col(m)) ** 2 for c, m in zip(cols, centre)))
    # each centroid meets its rows in 64 shares, so a large cluster is spread over many tasks
    shares = centres.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(63))))
    clusters = pts.withColumn("_share", (F.monotonically_increasing_id() % 64).cast("int")) \
        .join(shares, ["_label", "_share"]).groupBy("_label", *centre).agg(F.avg(dist).alias("spread")).persist()

    def worst(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if qp.empty or rp.empty:
            return pd.DataFrame({"label": pd.Series(dtype="int64"), "ratio": pd.Series(dtype="float64")})
        sep = np.sqrt(sum(np.subtract.outer(qp[m].to_numpy(), rp[m].to_numpy()) ** 2 for m in centre))
        both = np.add.outer(qp["spread"].to_numpy(), rp["spread"].to_numpy())
        return pd.DataFrame({"label": qp["_label"], "ratio": np.divide(both, sep, out=np.zeros_like(sep), where=sep > 0).max(1)})

    try:
        k, index = clusters.count(), None
        if k >= 2:
            index = block_pairs(clusters, clusters, "_label", k, k, worst, "label long, ratio double", block_size) \
                .groupBy("label").agg(F.max("ratio").alias("ratio")).agg(F.avg("ratio")).first()[0]
    finally:
        clusters.unpersist()
    return points.sparkSession.createDataFrame([(k, index)], "n_clusters bigint, davies_bouldin double")


def cluster_profile(points: DataFrame, label_col: str, cols: Sequence[str], out_label: str = "Cluster") -> DataFrame:
    """Per cluster: ``Count`` and each feature's ``_Mean, _Std`` (sample), ``_Min, _Max``."""
    aggs = [F.count(F.lit(1)).alias("Count")]
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_Mean"), F.stddev_samp(c).alias(f"{c}_Std"),
                 F.min(c).cast("double").alias(f"{c}_Min"), F.max(c).cast("double").alias(f"{c}_Max")]
    return points.groupBy(F.col(label_col).cast("int").alias(out_label)).agg(*aggs)


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Sample covariance of the columns from one aggregate of ``d(d+1)/2`` terms."""
    d = len(cols)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    row = df.agg(*[F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    m = np.zeros((d, d))
    for i, j in pairs:
        v = row[f"c{i}_{j}"]
        m[i, j] = m[j, i] = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v
    return m


def pca_variance(df: DataFrame, cols: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """Explained-variance ratio of every principal component and how many reach ``threshold``.

    Only the ``d x d`` covariance leaves Spark; rows are never projected.
    The cut uses :func:`repolens.operators.timeseries.cumulative_cutoff`.
    """
    from repolens.operators.timeseries import cumulative_cutoff

    spark = df.sparkSession
    eig = np.maximum(np.sort(np.linalg.eigvalsh(covariance_matrix(df, cols)))[::-1], 0.0)
    total = float(eig.sum())
    if total <= 0:
        return spark.createDataFrame([(i + 1, None, None, False) for i in range(len(cols))],
                                     "component int, ratio double, cumulative double, selected boolean")
    ratios = spark.createDataFrame([(i + 1, float(r)) for i, r in enumerate(eig / total)], "component int, ratio double")
    return cumulative_cutoff(ratios, "component", "ratio", threshold).select(
        "component", "ratio", "cumulative", "selected")

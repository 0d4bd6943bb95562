"""Histograms and kernel density curves.

Bin edges come from per-column minimum and maximum (one aggregate); rows are
then binned by a projection and counted by one grouped aggregate.  Empty
bins are filled from a grid generated inside Spark, so nothing row-sized
reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Index of the bin ``[lo + i w, lo + (i + 1) w)`` holding ``x``; the last bin is closed.

    The first guess ``floor((x - lo) / w)`` is corrected against the edges
    themselves so that a value sitting on an edge always goes up.
    """
    w = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((x - F.lit(lo)) / F.lit(w)), F.lit(0)), F.lit(bins - 1)).cast("int")
    low_edge = F.lit(lo) + guess.cast("double") * F.lit(w)
    high_edge = F.lit(lo) + (guess + 1).cast("double") * F.lit(w)
    down = F.when((x < low_edge) & (guess > 0), guess - 1).otherwise(guess)
    return F.when((x >= high_edge) & (guess < bins - 1), guess + 1).otherwise(down)


def log_bin_index(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin index for log-spaced edges ``10^(a + i (b - a) / bins)``."""
    a, b = math.log10(lo), math.log10(hi)
    step = (b - a) / bins
    guess = F.least(F.greatest(F.floor((F.log10(x) - F.lit(a)) / F.lit(step)), F.lit(0)), F.lit(bins - 1)).cast("int")
    low_edge = F.pow(F.lit(10.0), F.lit(a) + guess.cast("double") * F.lit(step))
    high_edge = F.pow(F.lit(10.0), F.lit(a) + (guess + 1).cast("double") * F.lit(step))
    down = F.when((x < low_edge) & (guess > 0), guess - 1).otherwise(guess)
    return F.when((x >= high_edge) & (guess < bins - 1), guess + 1).otherwise(down)


def _range(lo, hi):
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def histogram(df: DataFrame, col: str, bins: int, cohorts: Sequence[tuple[str, Column]]) -> DataFrame:
    """Equal-width histograms of ``col`` for each ``(name, predicate)`` cohort.

    Each cohort uses its own minimum and maximum (widened by 0.5 each way
    when they are equal).  Output ``cohort, bin, lower, upper, count`` with
    every bin present; a cohort without values gives no rows.
    """
    spark = df.sparkSession
    x = F.col(col).cast("double")
    stats = df.agg(*[F.min(F.when(p, x)).alias(f"lo{i}") for i, (_, p) in enumerate(cohorts)],
                   *[F.max(F.when(p, x)).alias(f"hi{i}") for i, (_, p) in enumerate(cohorts)]).first()
    parts, grid = [], []
    for i, (name, pred) in enumerate(cohorts):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if lo is None:
            continue
        lo, hi = _range(lo, hi)
        w = (hi - lo) / bins
        parts.append(df.filter(pred & x.isNotNull()).select(F.lit(name).alias("cohort"),
                                                            bin_index(x, lo, hi, bins).alias("bin")))
        grid += [(name, b, lo + b * w, hi if b == bins - 1 else lo + (b + 1) * w) for b in range(bins)]
    schema = "cohort string, bin int, lower double, upper double"
    if not parts:
        return spark.createDataFrame([], schema + ", count bigint")
    binned = parts[0]
    for p in parts[1:]:
        binned = binned.unionByName(p)
    counts = binned.groupBy("cohort", "bin").agg(F.count(F.lit(1)).alias("count"))
    edges = spark.createDataFrame(grid, schema)
    return edges.join(counts, ["cohort", "bin"], "left").select(
        "cohort", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def adaptive_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, ``floor(sqrt(n))`` bins; log-spaced when no value is null and all are positive.

    The bin grid has ``sum(sqrt(n))`` rows and is generated in Spark from the
    per-column statistics; binning is one projection and one grouped count
    over the unpivoted ``(variable, bin)`` pairs.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.count(F.lit(1)).alias(f"r{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    st = df.agg(*aggs).first()
    binned_cols, specs = [], []
    for i, c in enumerate(cols):
        n, rows, lo, hi = st[f"n{i}"], st[f"r{i}"], st[f"lo{i}"], st[f"hi{i}"]
        if n == 0:
            continue
        bins = max(int(math.isqrt(n)), 1)
        log_scale = (n == rows) and lo > 0 and hi > lo
        x = F.col(c).cast("double")
        if log_scale:
            idx = log_bin_index(x, lo, hi, bins)
        else:
            lo, hi = _range(lo, hi)
            idx = bin_index(x, lo, hi, bins)
        binned_cols.append(F.struct(F.lit(c).alias("variable"), F.when(x.isNotNull(), idx).alias("bin")))
        specs.append((c, bins, float(lo), float(hi), bool(log_scale)))
    schema = "variable string, bins int, lo double, hi double, log_scale boolean"
    if not specs:
        return spark.createDataFrame([], "variable string, bin int, lower double, upper double, count bigint, "
                                         "log_scale boolean")
    counts = df.select(F.inline(F.array(*binned_cols))).filter(F.col("bin").isNotNull()) \
        .groupBy("variable", "bin").agg(F.count(F.lit(1)).alias("count"))
    spec = spark.createDataFrame(specs, schema)
    grid = spec.select("variable", "lo", "hi", "bins", "log_scale",
                       F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    i = F.col("bin").cast("double")
    lin_w = (F.col("hi") - F.col("lo")) / F.col("bins")
    la, lb = F.log10("lo"), F.log10("hi")
    log_w = (lb - la) / F.col("bins")
    lower = F.when(F.col("log_scale"), F.pow(F.lit(10.0), la + i * log_w)).otherwise(F.col("lo") + i * lin_w)
    upper = F.when(F.col("bin") == F.col("bins") - 1, F.col("hi")).otherwise(
        F.when(F.col("log_scale"), F.pow(F.lit(10.0), la + (i + 1) * log_w)).otherwise(F.col("lo") + (i + 1) * lin_w))
    grid = grid.select("variable", "bin", lower.alias("lower"), upper.alias("upper"), "log_scale")
    return grid.join(counts, ["variable", "bin"], "left").select(
        "variable", "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "log_scale")


def density_curve(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points, scaled to histogram counts.

    Bandwidth is ``s n^(-1/5)`` (Scott's rule with the sample deviation).
    Values are first reduced to ``(variable, value, count)``.  A task then keeps
    one vector of grid sums for each column, to which its values add their
    kernels, so only ``points`` rows a column and task are left to sum.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.stddev_samp(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}")]
    st = df.agg(*aggs).first()
    specs = []
    for i, c in enumerate(cols):
        n, s, lo, hi = st[f"n{i}"], st[f"s{i}"], st[f"lo{i}"], st[f"hi{i}"]
        if n is None or n < 2 or s is None or not s > 0:
            continue
        h = s * n ** (-0.2)
        w = (hi - lo) / max(int(math.isqrt(n)), 1)
        specs.append((c, int(n), float(h), float(lo), float(hi), float(w)))
    out_schema = "variable string, point int, x double, value double"
    if not specs:
        return spark.createDataFrame([], out_schema)
    values = df.select(F.inline(F.array(*[F.struct(F.lit(s[0]).alias("variable"), F.col(s[0]).cast("double").alias("v"))
                                          for s in specs]))).filter(F.col("v").isNotNull())
    counts = values.groupBy("variable", "v").agg(F.count(F.lit(1)).alias("w"))
    grids = {c: (np.linspace(lo, hi, points), h) for c, _, h, lo, hi, _ in specs}
    summed = counts.mapInPandas(kernel_sums(grids), "variable string, point int, k double") \
        .groupBy("variable", "point").agg(F.sum("k").alias("k"))
    spec = spark.createDataFrame([(c, i, float(x), w / (h * math.sqrt(2 * math.pi))) for c, _, h, _, _, w in specs
                                  for i, x in enumerate(grids[c][0])], "variable string, point int, x double, scale double")
    return summed.join(F.broadcast(spec), ["variable", "point"]).select("variable", "point", "x", (F.col("k") * F.col("scale")).alias("value"))


def kernel_sums(grids: dict[str, tuple[np.ndarray, float]], most: int = 4_096):
    """Sum the kernels of a task's values over each column's grid, ``most`` values at a time."""
    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {c: np.zeros(len(x)) for c, (x, _) in grids.items()}
        for frame in frames:
            for c, part in frame.groupby("variable"):
                x, h = grids[c]
                v, w = part["v"].to_numpy(), part["w"].to_numpy(float)
                for i in range(0, len(v), most):
                    sums[c] += w[i:i + most] @ np.exp(-((x - v[i:i + most, None]) / h) ** 2 / 2)
        for c, k in sums.items():
            yield pd.DataFrame({"variable": c, "point": np.arange(len(k), dtype="int32"), "k": k})

    return add

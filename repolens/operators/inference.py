"""Hypothesis tests between two cohorts: proportions and Mann-Whitney U.

Test statistics need only a handful of counts per flag, so each test is one
conditional aggregate followed by a closed form on a tiny table.  P-values
use the complementary error function of Commons Math on the JVM.  Undefined
statistics (an empty cohort, a constant flag) are null and not significant;
divisions use ``try_divide`` because ANSI mode is on.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.columns import erfc

_SQRT2 = math.sqrt(2.0)


def ztest_from_counts(counts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Pooled two-proportion z-test from ``variable, n1, x1, n2, x2``."""
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    x1, x2 = F.col("x1").cast("double"), F.col("x2").cast("double")
    p = F.try_divide(x1 + x2, n1 + n2)
    valid = (F.col("n1") > 0) & (F.col("n2") > 0) & (p > 0) & (p < 1)
    se = F.sqrt(p * (F.lit(1.0) - p) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    z = F.when(valid, F.try_divide(F.try_divide(x1, n1) - F.try_divide(x2, n2), se))
    out = counts.withColumn("z_statistic", z).withColumn(
        "p_value", erfc(F.abs(F.col("z_statistic")) / _SQRT2))
    return out.withColumn("significant", F.coalesce(F.col("p_value") < alpha, F.lit(False)))


def proportion_ztest(df: DataFrame, flags: Sequence[str], in_first: Column, in_second: Column,
                     alpha: float = 0.05) -> DataFrame:
    """Two-proportion z-test of each flag between two cohorts; a null flag is false."""
    aggs = [F.count_if(in_first).alias("n1"), F.count_if(in_second).alias("n2")]
    for i, f in enumerate(flags):
        t = F.coalesce(F.col(f), F.lit(False))
        aggs += [F.count_if(in_first & t).alias(f"a{i}"), F.count_if(in_second & t).alias(f"b{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(f).alias("variable"), F.col("n1").alias("n1"), F.col(f"a{i}").alias("x1"),
                        F.col("n2").alias("n2"), F.col(f"b{i}").alias("x2")) for i, f in enumerate(flags)]
    counts = wide.select(F.inline(F.array(*structs)))
    return ztest_from_counts(counts, alpha).select(
        "variable", "n1", "x1", "n2", "x2", "z_statistic", "p_value", "significant")


def mann_whitney(df: DataFrame, cols: Sequence[str], group: Column, alpha: float = 0.05) -> DataFrame:
    """Two-sided Mann-Whitney U test of each column between group 1 and group 2.

    ``group`` evaluates to 1, 2 or null per row.  Values are reduced to
    counts per ``(variable, value)``; mid-ranks come from a running sum over
    the distinct values of each variable, so raw rows are never sorted.
    Normal approximation with tie correction and continuity correction; a
    column with a single value has no spread and gets a null p-value.
    """
    g = group.alias("_g")
    pairs = df.select(g, F.inline(F.array(*[F.struct(F.lit(c).alias("variable"),
                                                     F.col(c).cast("double").alias("value")) for c in cols])))
    pairs = pairs.filter(F.col("_g").isNotNull())
    counts = pairs.groupBy("variable", "value").agg(
        F.count_if(F.col("_g") == 1).alias("c1"), F.count_if(F.col("_g") == 2).alias("c2"))
    counts = counts.withColumn("t", F.col("c1") + F.col("c2"))
    w = Window.partitionBy("variable").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("before", F.coalesce(F.sum("t").over(w), F.lit(0)))
    mid = F.col("before").cast("double") + (F.col("t").cast("double") + 1.0) / 2.0
    tdbl = F.col("t").cast("double")
    per_var = ranked.groupBy("variable").agg(
        F.sum(F.col("c1").cast("double") * mid).alias("R"), F.sum("c1").alias("n1"), F.sum("c2").alias("n2"),
        F.sum(tdbl * tdbl * tdbl - tdbl).alias("ties"), F.count_if(F.col("t") > 0).alias("values"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "variable string")
    per_var = names.join(per_var, "variable", "left").select(
        "variable", F.coalesce("n1", F.lit(0)).cast("bigint").alias("n1"),
        F.coalesce("n2", F.lit(0)).cast("bigint").alias("n2"), "R", "ties", "values")
    n1, n2 = F.col("n1").cast("double"), F.col("n2").cast("double")
    n = n1 + n2
    defined = (F.col("n1") > 0) & (F.col("n2") > 0)
    u = F.when(defined, F.col("R") - n1 * (n1 + 1.0) / 2.0)
    var = (n1 * n2 / 12.0) * (n + 1.0 - F.coalesce(F.try_divide(F.col("ties"), n * (n - 1.0)), F.lit(0.0)))
    sigma = F.sqrt(var)
    z = F.try_divide(F.abs(F.col("u_statistic") - n1 * n2 / 2.0) - 0.5, sigma)
    out = per_var.withColumn("u_statistic", u).withColumn(
        "p_value", F.when(defined & (F.col("values") > 1) & (var > 0), F.least(F.lit(1.0), erfc(z / _SQRT2))))
    return out.select("variable", "n1", "n2", "u_statistic", "p_value",
                      F.coalesce(F.col("p_value") < alpha, F.lit(False)).alias("significant"))

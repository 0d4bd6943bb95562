"""Interquartile-range outlier rules.

Fences are ``Q1 - k IQR`` and ``Q3 + k IQR``.  They are fitted with one
aggregate and applied as literals, so applying them is a plain filter or
projection that stays in generated code.  The rules below look alike but
select different rows: ``split_extremes`` flags a row above *any* upper fence
of the whole table, ``trim_sequential`` keeps rows inside *both* fences,
column after column, refitting on the survivors, and ``extreme_in_all``
keeps rows above *every* sequential upper fence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.stats import fit_fences, fit_quantiles


def any_above(fences: dict[str, tuple], cols: Sequence[str]) -> Column:
    """True when some column is strictly above its upper fence; nulls never are."""
    cond = F.lit(False)
    for c in cols:
        upper = fences[c][3]
        if upper is not None:
            cond = cond | F.coalesce(F.col(c) > F.lit(float(upper)), F.lit(False))
    return cond


def split_extremes(df: DataFrame, cols: Sequence[str], k: float = 3.0,
                   flag: str = "extreme") -> DataFrame:
    """``df`` with a boolean ``flag``: above any upper fence of the whole table."""
    fences = fit_fences(df, cols, k)
    return df.withColumn(flag, any_above(fences, cols))


def trim_sequential(df: DataFrame, cols: Sequence[str], k: float = 3.0,
                    id_col: str = "repo_id") -> tuple[DataFrame, DataFrame]:
    """Keep rows inside both fences, column by column, refitting on survivors.

    The steps depend on each other, so there is one small aggregate per
    column; each pair of fences enters the next step as literals, which
    keeps the plan a flat chain of filters over one projected scan.  Nulls
    drop a row.  Returns ``(kept rows, fences)`` where the fences table has
    ``step, variable, q1, q3, lower, upper`` as used in each step.
    """
    spark = df.sparkSession
    base = df.select(id_col, *cols)
    cond = F.lit(True)
    rows = []
    for step, c in enumerate(cols):
        q1, q3 = fit_quantiles(base.filter(cond), [c], (0.25, 0.75))[c]
        if q1 is None:
            lower = upper = None
            cond = F.lit(False)
        else:
            iqr = q3 - q1
            lower, upper = q1 - k * iqr, q3 + k * iqr
            cond = cond & F.col(c).between(F.lit(float(lower)), F.lit(float(upper)))
        rows.append((step, c, q1, q3, lower, upper))
    fences = spark.createDataFrame(
        rows, "step int, variable string, q1 double, q3 double, lower double, upper double")
    return df.filter(cond), fences


def extreme_in_all(df: DataFrame, fences: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows strictly above the given upper fence in every column; a null fails."""
    upper = {r["variable"]: r["upper"] for r in fences.collect()}
    cond = F.lit(True)
    for c in cols:
        u = upper.get(c)
        cond = cond & (F.coalesce(F.col(c) > F.lit(float(u)), F.lit(False)) if u is not None else F.lit(False))
    return df.filter(cond)


def fence_cohorts(df: DataFrame, col: str, k: float = 1.5, cohort: str = "cohort") -> DataFrame:
    """``within`` the fences or ``above`` the upper one; low outliers and nulls are dropped."""
    _, _, lower, upper = fit_fences(df, [col], k)[col]
    if lower is None:
        return df.withColumn(cohort, F.lit(None).cast("string")).filter(F.lit(False))
    c = F.col(col)
    label = F.when(c.between(F.lit(float(lower)), F.lit(float(upper))), F.lit("within")) \
        .when(c > F.lit(float(upper)), F.lit("above"))
    return df.withColumn(cohort, label).filter(F.col(cohort).isNotNull())


def outlier_counts(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows outside either fence and all other rows (nulls included)."""
    _, _, lower, upper = fit_fences(df, [col], k)[col]
    c = F.col(col)
    if lower is None:
        out = F.lit(False)
    else:
        out = F.coalesce((c < F.lit(float(lower))) | (c > F.lit(float(upper))), F.lit(False))
    return df.agg(F.count_if(out).alias("n_extreme"), F.count(F.lit(1)).alias("_n")).select(
        F.lit(lower).cast("double").alias("lower"), F.lit(upper).cast("double").alias("upper"),
        "n_extreme", (F.col("_n") - F.col("n_extreme")).alias("n_rest"))

"""Cohort assignment and per-cohort shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.stats import fit_quantiles, long_from_row


def value_cohort(col: str, value: float = 100, eq: str = "eq_100", lt: str = "lt_100") -> Column:
    """``eq`` where ``col == value``, ``lt`` where below; larger values and nulls get null."""
    c = F.col(col)
    return F.when(c == value, F.lit(eq)).when(c < value, F.lit(lt))


def value_cohorts(df: DataFrame, col: str, value: float = 100, cohort: str = "cohort") -> DataFrame:
    """Rows at ``value`` or below it, labelled; the rest are dropped."""
    return df.withColumn(cohort, value_cohort(col, value)).filter(F.col(cohort).isNotNull())


def quantile_cohorts(df: DataFrame, col: str, q: float = 0.75, cohort: str = "cohort") -> DataFrame:
    """``gt_q3`` above the quantile, ``le_q3`` at or below; nulls dropped; adds ``q3``."""
    q3 = fit_quantiles(df, [col], (q,))[col][0]
    c = F.col(col)
    if q3 is None:
        return df.withColumn(cohort, F.lit(None).cast("string")).withColumn("q3", F.lit(None).cast("double")) \
            .filter(F.lit(False))
    label = F.when(c > F.lit(float(q3)), F.lit("gt_q3")).when(c <= F.lit(float(q3)), F.lit("le_q3"))
    return df.withColumn(cohort, label).withColumn("q3", F.lit(float(q3))).filter(F.col(cohort).isNotNull())


def share_where(df: DataFrame, rules: Sequence[tuple[str, float | None, Column]]) -> DataFrame:
    """Count and percentage of all rows meeting each rule, in one scan.

    ``rules`` holds ``(name, threshold, predicate)``; the percentage is over
    every row of the table and is null for an empty table.
    """
    wide = df.agg(F.count(F.lit(1)).alias("_n"),
                  *[F.count_if(F.coalesce(p, F.lit(False))).alias(f"_c{i}") for i, (_, _, p) in enumerate(rules)])
    structs = [F.struct(F.lit(name).alias("rule"), F.lit(t).cast("double").alias("threshold"),
                        F.col(f"_c{i}").alias("n"),
                        F.try_divide(F.col(f"_c{i}") * F.lit(100.0), F.col("_n")).alias("pct"))
               for i, (name, t, _) in enumerate(rules)]
    return long_from_row(wide, structs)


def flag_frequencies(df: DataFrame, flags: Sequence[str], cohort: Column,
                     cohorts: Sequence[str]) -> DataFrame:
    """True and false shares of each flag among the non-null values of each cohort.

    One grouped aggregate with two conditional counts per flag; the fixed
    ``cohorts x flags`` grid is joined back so that an empty cohort still
    lists its flags with shares of 0.
    """
    aggs = []
    for i, f in enumerate(flags):
        aggs += [F.count_if(F.col(f)).alias(f"t{i}"), F.count_if(~F.col(f)).alias(f"f{i}")]
    grouped = df.select(cohort.alias("cohort"), *flags).filter(F.col("cohort").isNotNull()) \
        .groupBy("cohort").agg(*aggs)
    structs = []
    for i, f in enumerate(flags):
        nn = F.col(f"t{i}") + F.col(f"f{i}")
        structs.append(F.struct(F.lit(f).alias("variable"),
                                F.coalesce(F.try_divide(F.col(f"t{i}").cast("double"), nn), F.lit(0.0)).alias("true_share"),
                                F.coalesce(F.try_divide(F.col(f"f{i}").cast("double"), nn), F.lit(0.0)).alias("false_share")))
    long = grouped.select("cohort", F.inline(F.array(*structs)))
    spark = df.sparkSession
    grid = spark.createDataFrame([(c, f) for c in cohorts for f in flags], "cohort string, variable string")
    return grid.join(long, ["cohort", "variable"], "left").select(
        "cohort", "variable", F.coalesce("true_share", F.lit(0.0)).alias("true_share"),
        F.coalesce("false_share", F.lit(0.0)).alias("false_share"))


def cohort_balance(df: DataFrame, cohort: Column, first: str, second: str,
                   threshold: float = 0.2) -> DataFrame:
    """Sizes and shares of two cohorts and whether ``|n1 - n2| / (n1 + n2) > threshold``."""
    out = df.agg(F.count_if(cohort == first).alias("n1"), F.count_if(cohort == second).alias("n2"))
    tot = (F.col("n1") + F.col("n2")).cast("double")
    return out.select(
        "n1", "n2",
        F.coalesce(F.try_divide(F.col("n1") * 100.0, tot), F.lit(0.0)).alias("pct1"),
        F.coalesce(F.try_divide(F.col("n2") * 100.0, tot), F.lit(0.0)).alias("pct2"),
        F.coalesce(F.try_divide(F.abs(F.col("n1") - F.col("n2")).cast("double"), tot) > threshold,
                   F.lit(False)).alias("imbalanced"))

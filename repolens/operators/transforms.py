"""Feature transforms: encoding, scaling, Box-Cox, equal-width codes, factorising.

Each transform is *fitted* by one distributed aggregate whose result has a
size fixed by the number of columns, and *applied* as a projection with the
fitted numbers as literals, like an MLlib model but on plain columns.
MLlib's scalers differ on purpose-critical details (a constant maps to 0.5,
no centring, no interpolation), so these are column expressions instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.ranking import global_position
from repolens.operators.stats import fit_quantiles


def feature_table(df: DataFrame, id_col: str, numeric: Sequence[str], flags: Sequence[str]) -> DataFrame:
    """Id plus numbers and flags (1/0) as DOUBLE; nulls stay null."""
    return df.select(id_col, *[F.col(c).cast("double").alias(c) for c in numeric],
                     *[F.col(c).cast("int").cast("double").alias(c) for c in flags])


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows with no null among ``cols``."""
    return df.dropna(subset=list(cols))


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    row = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}


def minmax_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - min) / (max - min)`` per column, 0 for a constant column."""
    fit = fit_minmax(df, cols)
    out = df
    for c in cols:
        lo, hi = fit[c]
        if lo is None or hi == lo:
            expr = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            expr = (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
        out = out.withColumn(c, expr)
    return out


def robust_scale(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(x - median) / IQR`` per column, dividing by 1 when the IQR is 0."""
    qs = fit_quantiles(df, cols)
    out = df
    for c in cols:
        q1, med, q3 = qs[c]
        if med is None:
            continue
        iqr = (q3 - q1) or 1.0
        out = out.withColumn(c, (F.col(c).cast("double") - F.lit(float(med))) / F.lit(float(iqr)))
    return out


# ---------------------------------------------------------------- Box-Cox

def _boxcox_expr(u, lam: float):
    """``(u^lam - 1) / lam``, or ``ln u`` at 0, written with ``expm1`` for accuracy."""
    lu = F.log(u)
    if abs(lam) < 1e-12:
        return lu
    return F.expm1(F.lit(lam) * lu) / F.lit(lam)


def fit_box_cox(df: DataFrame, cols: Sequence[str], shift: float = 1.0, grid: int = 401,
                start: tuple[float, float] = (-20.0, 20.0), tol: float = 1e-6) -> dict[str, dict]:
    """Maximum-likelihood lambda per column, plus mean and deviation of the transform.

    With ``v = x + shift`` divided by its geometric mean ``g`` (which keeps
    powers from overflowing), the log-likelihood is
    ``-n ln g - (n/2) ln var_pop(y(lambda))``, so the best lambda minimises
    the population variance of the transformed scaled values.

    The values are first reduced to ``(variable, value, count)``.  Each
    round joins that table with a broadcast grid of lambdas (columns x grid
    points, a fixed size) and computes every variance with one grouped
    aggregate; the grid is widened while the best lies on an edge and
    narrowed around the best point otherwise, so a few rounds reach
    ``tol``.  Columns with at most one distinct value are skipped.
    """
    spark = df.sparkSession
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("variable"), (F.col(c).cast("double") + F.lit(shift)).alias("v")) for c in cols])))
    counts = pairs.filter(F.col("v").isNotNull()).groupBy("variable", "v").agg(F.count(F.lit(1)).alias("w"))
    counts = counts.persist()
    try:
        per_var = counts.groupBy("variable").agg(
            (F.sum(F.col("w") * F.log("v")) / F.sum("w")).alias("log_g"), F.min("v").alias("lo"),
            F.max("v").alias("hi")).collect()
        logg, active = {}, {}
        for r in per_var:
            if r["lo"] is not None and r["lo"] > 0 and r["hi"] > r["lo"]:
                logg[r["variable"]] = r["log_g"]
                active[r["variable"]] = start
        if not active:
            return {}
        gdf = spark.createDataFrame(list(logg.items()), "variable string, log_g double")
        scaled = counts.join(F.broadcast(gdf), "variable").select(
            "variable", "w", (F.log("v") - F.col("log_g")).alias("lu")).persist()
        best = {}
        for _ in range(40):
            if not active:
                break
            rows = [(c, a + (b - a) * j / (grid - 1)) for c, (a, b) in active.items() for j in range(grid)]
            lam_df = spark.createDataFrame(rows, "variable string, lam double")
            j = scaled.join(F.broadcast(lam_df), "variable")
            y = F.when(F.abs(F.col("lam")) < 1e-12, F.col("lu")).otherwise(
                F.expm1(F.col("lam") * F.col("lu")) / F.col("lam"))
            wd = F.col("w").cast("double")
            agg = j.groupBy("variable", "lam").agg(F.sum(wd).alias("n"), F.sum(wd * y).alias("s1"),
                                                   F.sum(wd * y * y).alias("s2"))
            var = F.col("s2") / F.col("n") - F.pow(F.col("s1") / F.col("n"), 2)
            scored = agg.select("variable", "lam", var.alias("var")).collect()
            top = {}
            for r in scored:
                if r["var"] is not None and r["var"] > 0 and (r["variable"] not in top or r["var"] < top[r["variable"]][0]):
                    top[r["variable"]] = (r["var"], r["lam"])
            nxt = {}
            for c, (a, b) in active.items():
                if c not in top:
                    continue
                lam = top[c][1]
                best[c] = lam
                step = (b - a) / (grid - 1)
                if lam <= a + step / 2 or lam >= b - step / 2:
                    nxt[c] = (lam - (b - a), lam + (b - a))
                elif step > tol:
                    nxt[c] = (lam - step, lam + step)
            active = nxt
        scaled.unpersist()
    finally:
        counts.unpersist()
    moments = []
    for i, c in enumerate(best):
        u = F.exp(F.log(F.col(c).cast("double") + F.lit(shift)) - F.lit(logg[c]))
        yv = _boxcox_expr(u, best[c])
        moments += [F.avg(yv).alias(f"m{i}"), F.stddev_pop(yv).alias(f"s{i}")]
    row = df.agg(*moments).first()
    return {c: {"lambda": best[c], "log_g": logg[c], "mean": row[f"m{i}"], "std": row[f"s{i}"],
                "shift": shift} for i, c in enumerate(best)}


def box_cox_column(col: str, fit: dict):
    """The standardised Box-Cox value of ``col`` under a fitted lambda."""
    v = F.col(col).cast("double") + F.lit(fit["shift"])
    u = F.exp(F.log(v) - F.lit(fit["log_g"]))
    y = _boxcox_expr(u, fit["lambda"])
    return F.try_divide(y - F.lit(fit["mean"]), F.lit(fit["std"]))


def box_cox_long(df: DataFrame, id_col: str, cols: Sequence[str], shift: float = 1.0) -> DataFrame:
    """Long table ``id, variable, lambda, value`` for every non-null value."""
    fits = fit_box_cox(df, cols, shift)
    spark = df.sparkSession
    if not fits:
        return spark.createDataFrame([], f"{id_col} bigint, variable string, lambda double, value double")
    structs = [F.struct(F.lit(c).alias("variable"), F.lit(float(f["lambda"])).alias("lambda"),
                        box_cox_column(c, f).alias("value"))
               for c, f in ((c, fits[c]) for c in cols if c in fits)]
    return df.select(id_col, F.inline(F.array(*structs))).filter(F.col("value").isNotNull())


# ---------------------------------------------------------------- equal-width codes

def uniform_code(col: str, lo: float | None, hi: float | None, bins: int = 5):
    """Number of inner edges ``lo + i w`` (i = 1..bins-1) that are <= x; 0 for a constant."""
    x = F.col(col).cast("double")
    if lo is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0))
    w = (hi - lo) / bins
    code = F.lit(0)
    for i in range(1, bins):
        code = code + (x >= F.lit(lo + i * w)).cast("int")
    return F.when(x.isNotNull(), code)


def uniform_bins(df: DataFrame, cols: Sequence[str], bins: int = 5) -> DataFrame:
    """Replace each column by its equal-width ordinal code ``0 .. bins-1``."""
    fit = fit_minmax(df, cols)
    out = df
    for c in cols:
        lo, hi = fit[c]
        out = out.withColumn(c, uniform_code(c, lo, hi, bins))
    return out


# ---------------------------------------------------------------- factorising

def factorize(df: DataFrame, col: str, out: str = "code") -> DataFrame:
    """Codes ``0 .. m-1`` for the distinct non-null values in sorted order; null is -1.

    Text sorts by Unicode code point (binary UTF-8 order).  The distinct
    values are numbered by :func:`global_position`, never in a single task,
    and joined back on the value.
    """
    values = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    codes = global_position(values, ["_v"], out="_code")
    joined = df.join(codes, df[col] == codes["_v"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_code"), F.lit(-1)).cast("int")).drop("_v", "_code")

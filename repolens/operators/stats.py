"""Column statistics: exact and approximate quantiles, fences, summaries.

Quantiles are exact by default and interpolate linearly at position
``(n - 1) p`` of the sorted non-null values.  A bounded sketch encloses each of
them, and only the values in between are counted and ranked.  ``approx=True``
stops at the sketch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
#: A sketch misses a rank by at most one part in this many.
ACCURACY = 10_000


@dataclass
class Bracket:
    """Two values with the ranks ``rank`` and ``after`` (the next one) of a column between them; NaN is the largest value."""

    column: str
    rank: int
    after: int
    low: float = -math.inf
    high: float = math.nan

    def inside(self) -> Column:
        """Values strictly between the ends."""
        x = F.col(self.column).cast("double")
        return F.when((x > self.low) & (x < self.high), x)

    def shares(self, first: int, n: int) -> list[float]:
        """Shares of ``n`` values, of which ``first`` lie before, that surely enclose the ranks in a sketch."""
        wide = 3 / ACCURACY + 2 / n
        middle = (self.rank - first) / n
        return [min(max(middle + d, 0.0), 1.0) for d in (-wide, wide)]


def narrow(df: DataFrame, brackets: Sequence[Bracket], most: int = 50_000) -> None:
    """Tighten brackets by one sketch a pass until at most ``most`` values lie strictly inside each.

    A pass cuts the values inside to less than a thousandth, whatever the table's size.
    """
    left = list(brackets)
    while left:
        aggs = []
        for i, b in enumerate(left):
            aggs += [F.count_if(F.col(b.column).cast("double") <= b.low).alias(f"first_{i}"), F.count(b.inside()).alias(f"n_{i}")]
        sizes = df.agg(*aggs).first()
        sized = [(b, sizes[f"first_{i}"], sizes[f"n_{i}"]) for i, b in enumerate(left) if sizes[f"n_{i}"] > most]
        if not sized:
            return
        row = df.agg(*[F.percentile_approx(b.inside(), b.shares(first, n), ACCURACY).alias(f"q_{i}") for i, (b, first, n) in enumerate(sized)]).first()
        for i, (b, first, n) in enumerate(sized):
            low, high = row[f"q_{i}"]
            b.low, b.high = (low if b.rank > first else b.low), (high if b.after < first + n else b.high)
        left = [b for b, _, _ in sized]


def quantiles_by_rank(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles from a sketch and a count of the few values near each.

    The sketch gives two values that enclose the ranks around ``(n - 1) p``.
    The next scan counts what lies before them and each distinct value from one
    to the other, and the ranks are read off.  No plan sorts a column or moves
    its distinct values.
    """
    wide = [min(max(p + d, 0.0), 1.0) for p in probs for d in (-4 / ACCURACY, 4 / ACCURACY)]
    row = df.agg(*[f.alias(f"{name}_{i}") for i, c in enumerate(cols) for name, f in (
        ("n", F.count(c)), ("q", F.percentile_approx(F.col(c).cast("double"), wide, ACCURACY)))]).first()
    counts = {c: row[f"n_{i}"] for i, c in enumerate(cols)}
    brackets = {}
    for i, c in enumerate(cols):
        for j, p in enumerate(probs):
            if counts[c]:
                rank = math.floor((counts[c] - 1) * p)
                b = brackets[c, j] = Bracket(c, rank, min(rank + 1, counts[c] - 1))
                if counts[c] > ACCURACY:
                    b.low, b.high = row[f"q_{i}"][2 * j:2 * j + 2]
    if max(counts.values(), default=0) > 50_000 * ACCURACY / 8:
        narrow(df, list(brackets.values()))
    found = read_ranks(df, brackets)
    out = {}
    for c in cols:
        out[c] = []
        for j, p in enumerate(probs):
            low, high = found.get((c, j), (None, None))
            part = (counts[c] - 1) * p % 1
            out[c].append(low if low == high or not part else low + part * (high - low))
    return out


def read_ranks(df: DataFrame, brackets: dict[tuple, Bracket]) -> dict[tuple, tuple[float, float]]:
    """The values of the two ranks of each bracket; one that misses them is opened wide and narrowed again."""
    found, keys = {}, list(brackets)
    while keys:
        ends = list(dict.fromkeys((brackets[k].column, brackets[k].low, brackets[k].high) for k in keys))
        x = {c: F.col(c).cast("double") for c, _, _ in ends}
        cut = [i for i, (_, low, _) in enumerate(ends) if low != -math.inf]
        before = df.agg(*[F.count_if(x[ends[i][0]] < ends[i][1]).alias(str(i)) for i in cut]).first().asDict() if cut else {}
        near = [F.when((x[c] >= low) & (x[c] <= high), F.struct(F.lit(i).alias("of"), x[c].alias("x"))) for i, (c, low, high) in enumerate(ends)]
        rows = df.select(F.explode(F.array_compact(F.array(*near))).alias("v")).groupBy("v.of", "v.x").agg(F.count("*").alias("n")).toPandas()
        parts = {of: part.sort_values("x") for of, part in rows.groupby("of")}
        missed = []
        for k in keys:
            b, i = brackets[k], ends.index((brackets[k].column, brackets[k].low, brackets[k].high))
            part, first = parts.get(i, rows[:0]), before.get(str(i), 0)
            at = np.searchsorted(first + part["n"].cumsum().to_numpy(), [b.rank, b.after], side="right")
            if b.rank >= first and at[1] < len(part):
                found[k] = tuple(part["x"].to_numpy()[at].tolist())
            else:
                b.low, b.high = -math.inf, math.nan
                missed.append(k)
        if missed:
            narrow(df, [brackets[k] for k in missed])
        keys = missed
    return found


def long_from_row(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn a one-row aggregate into a long table with ``inline``."""
    return row_df.select(F.inline(F.array(*structs)))


def quantile_table(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES,
                   approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Long table ``variable, p, value`` of quantiles of each column.

    A column without non-null values gives null values.
    """
    fitted = fit_quantiles(df, cols, probs, approx, accuracy)
    rows = [(c, float(p), fitted[c][j]) for c in cols for j, p in enumerate(probs)]
    return df.sparkSession.createDataFrame(rows, "variable string, p double, value double")


def fit_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = QUARTILES,
                  approx: bool = False, accuracy: int = 10000) -> dict[str, list[float | None]]:
    """Quantiles as driver-side numbers, for use as literals in later steps.

    The result is ``len(cols) * len(probs)`` numbers whatever the data size.
    """
    if not approx:
        return quantiles_by_rank(df, cols, probs)
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [float(p) for p in probs], accuracy).alias(f"q_{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: list(row[i]) if row[i] is not None else [None] * len(probs) for i, c in enumerate(cols)}


def fit_fences(df: DataFrame, cols: Sequence[str], k: float) -> dict[str, tuple]:
    """``(q1, q3, lower, upper)`` per column, ``lower = q1 - k iqr``, ``upper = q3 + k iqr``."""
    qs = fit_quantiles(df, cols, (0.25, 0.75))
    out = {}
    for c in cols:
        q1, q3 = qs[c]
        if q1 is None or q3 is None:
            out[c] = (None, None, None, None)
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def iqr_fences(df: DataFrame, cols: Sequence[str], ks: Sequence[float] = (1.5, 3.0)) -> DataFrame:
    """Long table ``variable, k, q1, q3, iqr, lower, upper``; an IQR of 0 is not special."""
    fitted = fit_quantiles(df, cols, (0.25, 0.75))
    structs = []
    for c in cols:
        q1, q3 = (F.lit(v).cast("double") for v in fitted[c])
        for k in ks:
            structs.append(F.struct(
                F.lit(c).alias("variable"), F.lit(float(k)).alias("k"), q1.alias("q1"), q3.alias("q3"),
                (q3 - q1).alias("iqr"), (q1 - F.lit(float(k)) * (q3 - q1)).alias("lower"),
                (q3 + F.lit(float(k)) * (q3 - q1)).alias("upper")))
    return long_from_row(df.sparkSession.range(1), structs)


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min, quartiles and max of non-null values."""
    fitted = fit_quantiles(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n_{i}"), F.avg(x).alias(f"mean_{i}"),
                 F.stddev_samp(x).alias(f"sd_{i}"), F.min(x).alias(f"min_{i}"),
                 F.max(x).alias(f"max_{i}")]
    wide = df.agg(*aggs)
    structs = [F.struct(
        F.lit(c).alias("variable"), F.col(f"n_{i}").alias("count"), F.col(f"mean_{i}").alias("mean"),
        F.col(f"sd_{i}").alias("std"), F.col(f"min_{i}").alias("min"),
        *[F.lit(v).cast("double").alias(name) for name, v in zip(("q1", "median", "q3"), fitted[c])],
        F.col(f"max_{i}").alias("max"))
        for i, c in enumerate(cols)]
    return long_from_row(wide, structs)


def population_stats(df: DataFrame, col: str) -> DataFrame:
    """One row of population statistics of the non-null values of ``col``.

    ``n, mean, median, variance, std_dev`` (population), ``minimum, maximum``
    and interpolated quartiles ``q1, q2, q3``.  No row when no value remains.
    """
    x = F.col(col)
    q1, q2, q3 = (F.lit(v).cast("double") for v in fit_quantiles(df, [col])[col])
    out = df.agg(F.count(x).alias("n"), F.avg(x.cast("double")).alias("mean"),
                 F.var_pop(x.cast("double")).alias("variance"),
                 F.stddev_pop(x.cast("double")).alias("std_dev"),
                 F.min(x).alias("minimum"), F.max(x).alias("maximum"))
    return out.filter(F.col("n") > 0).select(
        "n", "mean", q2.alias("median"), "variance", "std_dev",
        F.col("minimum").cast("bigint").alias("minimum"), F.col("maximum").cast("bigint").alias("maximum"),
        q1.alias("q1"), q2.alias("q2"), q3.alias("q3"))


def table_profile(df: DataFrame) -> DataFrame:
    """Row count plus type and non-null count of every column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(f"`{c}`")).alias(f"_nn{i}")
                                                 for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"))
               for i, f in enumerate(df.schema.fields)]
    return long_from_row(wide, structs)


def constant_columns(df: DataFrame) -> DataFrame:
    """Number of distinct non-null values per column and whether it is at most one.

    Columns are unpivoted to ``(column, value-as-text)``; a first grouping on
    that pair removes repeats map-side, a second counts them per column.
    Text comparison is exact.  The fixed column list is joined back so that
    an empty table still lists every column.
    """
    cols = df.columns
    pairs = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
                               for c in cols]))
    distinct = df.select(pairs).groupBy("column", "value").agg(F.lit(1).alias("_one"))
    counted = distinct.groupBy("column").agg(F.count("value").alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = names.join(counted, "column", "left").select(
        "column", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"))
    return out.withColumn("is_constant", F.col("distinct_values") <= 1)

"""Discrete mutual information between categorical and numeric columns.

``I(x, y) = H(x) + H(y) - H(x, y)``: each entropy is a sum over the counts of
one grouping, so no table is joined and a frequent value costs one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mutual_information(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str],
                       min_mi: float = 1e-12) -> DataFrame:
    """MI in nats for every ``categorical x numeric`` pair, keeping ``mi > min_mi``.

    Every distinct raw value is a category and null is a category too.
    Output ``categorical, numeric, mi``.  A pair with a constant column gives
    exactly 0; ``min_mi`` lies well above the rounding of the others.
    """
    cats = F.array(*[F.struct(F.lit(c).alias("cat"), F.col(f"`{c}`").cast("string").alias("x")) for c in categorical])
    nums = F.array(*[F.struct(F.lit(c).alias("num"), F.col(f"`{c}`").cast("string").alias("y")) for c in numeric])

    def spread(rows: DataFrame, *names: str) -> DataFrame:
        """``sum n ln n`` and the number of categories of each column or pair, from the counts of its values."""
        values = {"cat": "x", "num": "y"}
        counts = rows.groupBy(*names, *[values[n] for n in names]).agg(F.count("*").cast("double").alias("n"))
        return counts.groupBy(*names).agg(F.sum(F.col("n") * F.log("n")).alias("s"), F.count("*").alias("k"), F.sum("n").alias("total"))

    # at most one row a column: read as literals
    x, y = spread(df.select(F.inline(cats)), "cat").collect(), spread(df.select(F.inline(nums)), "num").collect()
    if not x or not y:
        return df.sparkSession.createDataFrame([], "categorical string, numeric string, mi double")
    sides = {name: F.create_map(*[F.lit(v) for r in rows for v in (r[0], r["s"])]) for name, rows in (("cat", x), ("num", y))}
    single = [r[0] for r in (*x, *y) if r["k"] == 1]
    n = float(x[0]["total"])
    joint = spread(df.select(F.inline(cats), nums.alias("nums")).select("cat", "x", F.inline("nums")), "cat", "num")
    mi = F.log(F.lit(n)) + (F.col("s") - sides["cat"][F.col("cat")] - sides["num"][F.col("num")]) / n
    return joint.filter(~F.col("cat").isin(single) & ~F.col("num").isin(single)) \
        .select(F.col("cat").alias("categorical"), F.col("num").alias("numeric"), mi.alias("mi")) \
        .filter(F.col("mi") > min_mi)

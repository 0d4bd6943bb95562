"""Calendar time series of creation counts and their decomposition.

Row-level work is a single grouped count; everything after it runs on the
per-period series, whose size is the number of periods (days, months,
years), not the number of rows.  Dense series fill the gaps with zeros from a
``sequence`` of periods generated inside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.functions.columns import month_name


def filter_years(df: DataFrame, ts: str, before: int | None = None, exclude: Sequence[int] = (),
                 only: int | None = None) -> DataFrame:
    """Keep rows by calendar year of ``ts``: before a year, outside some years, or in one year."""
    y = F.year(F.col(ts))
    cond = F.col(ts).isNotNull()
    if before is not None:
        cond = cond & (y < before)
    if exclude:
        cond = cond & ~y.isin(list(exclude))
    if only is not None:
        cond = cond & (y == only)
    return df.filter(cond)


def cumulative_cutoff(df: DataFrame, order: str, value: str, threshold: float = 0.95,
                      by: Sequence[str] = ()) -> DataFrame:
    """Running sum of ``value`` in ``order`` and whether each row is within the first that reaches it.

    Adds ``cumulative`` and ``selected``; the cut is the first 1-based
    position whose running sum reaches ``threshold`` (position 1 when none
    does).  Meant for short ordered tables such as explained variances.
    """
    keys = list(by)
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(order)
    run = df.withColumn("cumulative", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_pos", F.row_number().over(w))
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    cut = F.coalesce(F.min(F.when(F.col("cumulative") >= threshold - 1e-12, F.col("_pos"))).over(whole), F.lit(1))
    return run.withColumn("selected", F.col("_pos") <= cut).drop("_pos")


def daily_counts(df: DataFrame, ts: str) -> DataFrame:
    """Rows per UTC day for days that have any: ``day, year, n``."""
    day = F.to_date(F.col(ts))
    return df.filter(F.col(ts).isNotNull()).groupBy(day.alias("day")) \
        .agg(F.count(F.lit(1)).alias("n")).select("day", F.year("day").alias("year"), "n")


def monthly_counts(df: DataFrame, ts: str) -> DataFrame:
    """Rows per calendar month, every month from first to last, 0 when empty.

    Output ``month_end, n``, labelled by the last day of the month.
    """
    month = F.trunc(F.col(ts), "month")
    counts = df.filter(F.col(ts).isNotNull()).groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).filter(F.col("lo").isNotNull())
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return grid.join(counts, "month", "left").select(
        F.last_day("month").alias("month_end"), F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def yearly_counts(df: DataFrame, ts: str) -> DataFrame:
    """Rows per year, zero-filled between the first and last year: ``year, year_end, n``."""
    counts = df.filter(F.col(ts).isNotNull()).groupBy(F.year(ts).alias("year")).agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).filter(F.col("lo").isNotNull())
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return grid.join(counts, "year", "left").select(
        F.col("year").cast("int").alias("year"), F.make_date("year", F.lit(12), F.lit(31)).alias("year_end"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def year_month_counts(df: DataFrame, ts: str) -> DataFrame:
    """Sparse counts per ``(year, month)``."""
    return df.filter(F.col(ts).isNotNull()).groupBy(
        F.year(ts).alias("year"), F.month(ts).alias("month")).agg(F.count(F.lit(1)).alias("n"))


def share_of_group(series: DataFrame, keys: Sequence[str], value: str = "n",
                   total: str = "year_total", share: str = "share") -> DataFrame:
    """Each row's value as a percentage of its group's total (null for a zero total)."""
    w = Window.partitionBy(*keys)
    return series.withColumn(total, F.sum(value).over(w)).withColumn(
        share, F.try_divide(F.col(value) * F.lit(100.0), F.col(total)))


def monthly_share_of_year(monthly: DataFrame) -> DataFrame:
    """``month_end, year, n, year_total, share`` of a dense monthly series."""
    s = monthly.withColumn("year", F.year("month_end"))
    return share_of_group(s, ["year"]).select("month_end", "year", "n",
                                              F.col("year_total").cast("bigint").alias("year_total"), "share")


def seasonality_matrix(shares: DataFrame) -> DataFrame:
    """Twelve calendar months for every year of the series, with each month's share.

    Months outside the series' span are null; empty months inside it are 0.
    Rows are ordered by calendar month, then year.
    """
    years = shares.select("year").distinct()
    grid = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    keyed = shares.select("year", F.month("month_end").alias("month"), "share")
    out = grid.join(keyed, ["year", "month"], "left")
    return out.select("month", month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
                      F.col("year").cast("int").alias("year"), "share").orderBy("month", "year")


def series_summary(monthly: DataFrame) -> DataFrame:
    """Size, centre, spread, quartiles and extreme months of a monthly series.

    Extremes take the earliest month on a tie: ``min(struct(n, month))`` and
    ``min(struct(-n, month))`` are deterministic where ``max_by`` is not.
    """
    q = F.percentile(F.col("n").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    out = monthly.agg(
        F.count(F.lit(1)).alias("periods"), F.avg("n").alias("mean"), q.alias("_q"),
        F.stddev_samp(F.col("n").cast("double")).alias("std"),
        F.min(F.struct("n", "month_end")).alias("_lo"),
        F.min(F.struct((-F.col("n")).alias("neg"), "month_end")).alias("_hi"))
    return out.filter(F.col("periods") > 0).select(
        "periods", "mean", F.col("_q")[1].alias("median"), "std", F.col("_q")[0].alias("q1"),
        F.col("_q")[2].alias("q3"), F.col("_lo.n").alias("min_n"), F.col("_lo.month_end").alias("min_month"),
        (-F.col("_hi.neg")).alias("max_n"), F.col("_hi.month_end").alias("max_month"))


def month_of_year_stats(monthly: DataFrame) -> DataFrame:
    """Mean, median and sample deviation of each calendar month's counts across years."""
    m = F.month("month_end")
    return monthly.groupBy(m.alias("month")).agg(
        F.count(F.lit(1)).alias("values"), F.avg("n").alias("mean"),
        F.percentile(F.col("n").cast("double"), F.lit(0.5)).alias("median"),
        F.stddev_samp(F.col("n").cast("double")).alias("std")).select(
        F.col("month").cast("int").alias("month"),
        month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))).alias("month_name"),
        "values", "mean", "median", "std")


def series_span(df: DataFrame, ts: str) -> DataFrame:
    """First and last year and the total count of rows with a time."""
    return df.agg(F.min(F.year(ts)).cast("int").alias("first_year"),
                  F.max(F.year(ts)).cast("int").alias("last_year"),
                  F.count(F.col(ts)).alias("total"))


def seasonal_decompose(series: DataFrame, time_col: str, value: str, period: int,
                       model: str = "additive", by: Sequence[str] = ()) -> DataFrame:
    """Classical decomposition into trend, seasonal and residual parts.

    The trend is a centred moving average (``period`` equal weights when
    odd; ``period + 1`` weights with halved ends when even), null where the
    window passes either end.  Seasonal parts are the phase means of the
    detrended series, centred on 0 (additive) or scaled to mean 1
    (multiplicative).  A series shorter than two periods gives no rows, and
    so does a multiplicative series holding a zero.

    The window is partitioned by ``by`` and ordered by time; it runs on the
    aggregated series, whose length is the number of periods.
    """
    mult = model.startswith("mult")
    keys = list(by)
    if not keys:
        series = series.withColumn("_series", F.lit(0))
        keys = ["_series"]
    whole = Window.partitionBy(*keys)
    w = whole.orderBy(time_col)
    x = F.col(value).cast("double")
    s = series.select(*keys, time_col, x.alias("observed")).withColumn("t", F.row_number().over(w) - 1)
    h = period // 2
    total = F.sum("observed").over(w.rowsBetween(-h, h))
    lagged, led = F.lag("observed", h).over(w), F.lead("observed", h).over(w)
    if period % 2 == 0:
        trend = (total - 0.5 * lagged - 0.5 * led) / float(period)
    else:
        trend = total / float(period)
    s = s.withColumn("trend", F.when(lagged.isNotNull() & led.isNotNull(), trend))
    s = s.withColumn("n_periods", F.count(F.lit(1)).over(whole))
    s = s.withColumn("has_zero", F.max((F.col("observed") == 0).cast("int")).over(whole))
    s = s.filter(F.col("n_periods") >= 2 * period)
    if mult:
        s = s.filter(F.col("has_zero") == 0)
    detr = F.try_divide(F.col("observed"), F.col("trend")) if mult else F.col("observed") - F.col("trend")
    s = s.withColumn("phase", F.col("t") % period).withColumn("detrended", detr)
    phase = s.groupBy(*keys, "phase").agg(F.avg("detrended").alias("m"))
    phase = phase.withColumn("m_bar", F.avg("m").over(whole))
    seasonal = F.try_divide(F.col("m"), F.col("m_bar")) if mult else F.col("m") - F.col("m_bar")
    phase = phase.select(*keys, "phase", seasonal.alias("seasonal"))
    out = s.join(phase, keys + ["phase"], "left")
    resid = F.try_divide(F.col("observed"), F.col("trend") * F.col("seasonal")) if mult else \
        F.col("observed") - F.col("trend") - F.col("seasonal")
    keep = [k for k in keys if k != "_series"]
    return out.select(*keep, time_col, "observed", "trend", "seasonal",
                      F.when(F.col("trend").isNotNull(), resid).alias("residual"))

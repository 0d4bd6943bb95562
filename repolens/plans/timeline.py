"""Creation-time series of the flat repository table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.columns import parse_time
from repolens.operators import timeseries as ts
from repolens.sources.tables import read_table

CUTOFF = "2024-01-01"


def created(spark: SparkSession, base_dir: str) -> DataFrame:
    """One ``created_at`` per repository, parsed from ISO text or epoch digits."""
    return read_table(spark, base_dir, "repo_flat").select(parse_time("createdAt").alias("created_at"))


def before_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    return created(spark, base_dir).filter(F.col("created_at") < F.lit(CUTOFF).cast("timestamp"))


def daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories created per day, for days that have any."""
    return ts.daily_counts(created(spark, base_dir), "created_at")


def monthly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories created per month, empty months inside the span as 0."""
    return ts.monthly_counts(created(spark, base_dir), "created_at")


def yearly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories created per year, zero-filled, labelled 31 December."""
    return ts.yearly_counts(created(spark, base_dir), "created_at")


def year_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sparse counts per year and month."""
    return ts.year_month_counts(created(spark, base_dir), "created_at")


def monthly_share_of_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's percentage of its year's creations, before 2024."""
    return ts.monthly_share_of_year(ts.monthly_counts(before_cutoff(spark, base_dir), "created_at"))


def creation_seasonality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar month x year table of monthly shares, before 2024."""
    shares = ts.monthly_share_of_year(ts.monthly_counts(before_cutoff(spark, base_dir), "created_at"))
    return ts.seasonality_matrix(shares)


def series_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, centre, spread and extreme months of the monthly series."""
    return ts.series_summary(monthly_counts(spark, base_dir))


def month_of_year_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, median and deviation of each calendar month across years."""
    return ts.month_of_year_stats(monthly_counts(spark, base_dir))


def series_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last creation year and total count."""
    return ts.series_span(created(spark, base_dir), "created_at")


def seasonal_decompose(spark: SparkSession, base_dir: str) -> DataFrame:
    """Additive 12-month decomposition of the monthly series."""
    return ts.seasonal_decompose(monthly_counts(spark, base_dir), "month_end", "n", 12, "additive")


def seasonal_decompose_mult(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multiplicative 12-month decomposition of the monthly series."""
    return ts.seasonal_decompose(monthly_counts(spark, base_dir), "month_end", "n", 12, "multiplicative")

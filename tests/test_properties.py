"""Properties that must hold for any input (Hypothesis, a few examples each: every example runs Spark jobs)."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from repolens.operators import archive, inference, outliers, timeseries
from repolens.operators.dependence import mutual_information

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

days = st.lists(st.integers(min_value=0, max_value=3 * 365), min_size=1, max_size=60)


@SETTINGS
@given(days)
def test_monthly_shares_sum_to_100_per_year(spark, offsets):
    start = dt.datetime(2019, 1, 1)
    df = spark.createDataFrame([(start + dt.timedelta(days=o),) for o in offsets], "ts timestamp")
    shares = timeseries.monthly_share_of_year(timeseries.monthly_counts(df, "ts"))
    for r in shares.groupBy("year").agg(F.sum("share").alias("s"), F.max("year_total").alias("t")).collect():
        # a year inside the span with no creations has no defined shares
        assert r.s == pytest.approx(100.0) if r.t > 0 else r.s is None


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(0, 3)), min_size=2, max_size=40))
def test_u_statistics_of_both_orders_sum_to_n1_n2(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    one = inference.mann_whitney(df, ["v"], F.col("g")).first()
    two = inference.mann_whitney(df, ["v"], F.when(F.col("g") == 1, 2).otherwise(1)).first()
    if one.n1 and one.n2:
        assert one.u_statistic + two.u_statistic == pytest.approx(one.n1 * one.n2)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 4)), min_size=1, max_size=40))
def test_mutual_information_is_never_negative(spark, rows):
    df = spark.createDataFrame(rows, "c string, n long")
    assert all(r.mi > 0 for r in mutual_information(df, ["c"], ["n"]).collect())


@SETTINGS
@given(st.lists(st.integers(1, 50), min_size=4, max_size=30))
def test_additive_parts_recombine(spark, xs):
    series = spark.createDataFrame([(i, float(x)) for i, x in enumerate(xs)], "t long, x double")
    for r in timeseries.seasonal_decompose(series, "t", "x", 2).collect():
        if r.trend is not None:
            assert r.trend + r.seasonal + r.residual == pytest.approx(r.observed)


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 1000)), st.one_of(st.none(), st.integers(0, 9))),
                min_size=1, max_size=40))
def test_outlier_split_partitions_the_input(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "repo_id long, a long, b long")
    split = outliers.split_extremes(df, ["a", "b"], 3.0)
    assert split.filter("extreme").count() + split.filter("NOT extreme").count() == len(rows)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["2020", "2021"]), st.integers(1, 5), st.one_of(st.none(), st.integers(1, 6))),
                min_size=1, max_size=60), st.integers(1, 7))
def test_small_teams_ignore_partitioning(spark, rows, parts):
    data = [(y, "CreateEvent", True, (r,), None if a is None else (a,)) for y, r, a in rows]
    df = spark.createDataFrame(data, "year string, type string, public boolean, repo struct<id:bigint>, "
                                     "actor struct<id:bigint>")
    assert archive.small_teams_per_year(df).collect() == archive.small_teams_per_year(df.repartition(parts)).collect()

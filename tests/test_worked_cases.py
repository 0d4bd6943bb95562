"""Small worked cases with hand-checked answers, one per operator family."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from repolens.functions.columns import parse_time
from repolens.operators import archive, cohorts, histogram, inference, keys, outliers, stats, timeseries, transforms
from repolens.operators.dependence import mutual_information
from repolens.sources import landed

V = [1, 2, 3, 4, 10, 100]


def events(spark, rows):
    schema = ("year string, type string, public boolean, repo struct<id:bigint>, actor struct<id:bigint>")
    return spark.createDataFrame(rows, schema)


def test_small_teams_counts_groups_of_at_most_three_actors(spark):
    rows = [("2020", "CreateEvent", True, (1,), (a,)) for a in (1, 1, 2, 3)]
    rows += [("2020", "CreateEvent", True, (2,), (a,)) for a in (1, 2, 3, 4)]
    rows += [("2020", "CreateEvent", True, (3,), None)]
    rows += [("2020", "CreateEvent", False, (4,), (1,)), ("2020", "CreateEvent", None, (5,), (1,))]
    rows += [("2020", "PushEvent", True, (6,), (1,)), ("2021", "CreateEvent", True, (1,), (9,))]
    out = archive.small_teams_per_year(events(spark, rows)).collect()
    # repo 1 (3 actors) and repo 3 (0 actors) in 2020; repo 1 again in 2021
    assert [(r.year, r.repo_count) for r in out] == [("2020", 2), ("2021", 1)]


def test_null_repository_is_one_group(spark):
    rows = [("2020", "CreateEvent", True, None, (a,)) for a in (1, 2)]
    rows += [("2020", "CreateEvent", True, (None,), (3,))]
    out = archive.distinct_actors(archive.filter_events(events(spark, rows))).collect()
    assert [(r.repo_id, r.contributor_count) for r in out] == [(None, 3)]


def test_priority_enrichment_uses_key_presence(spark):
    left = spark.createDataFrame([(k,) for k in "aabcd"], "reponame string")
    csv = keys.last_per_key(spark.createDataFrame([(1, "a", 5), (2, "a", 0)], "line_no long, reponame string, contributors long"),
                            "reponame", "line_no", ["contributors"])
    fb = keys.last_per_key(spark.createDataFrame([(1, "a", 9), (2, "b", 7), (3, "c", None)],
                                                 "line_no long, reponame string, contributors long"),
                           "reponame", "line_no", ["contributors"])
    out = keys.enrich_by_priority(left, "reponame", [("csv", csv), ("fallback", fb)], "contributors")
    got = sorted((r.reponame, r.contributors, r.source) for r in out.collect())
    assert got == [("a", 0, "csv"), ("a", 0, "csv"), ("b", 7, "fallback"), ("c", None, "fallback")]
    missing = keys.unmatched_keys(left, "reponame", [csv, fb]).collect()
    assert [(r.reponame, r.rows) for r in missing] == [("d", 1)]


def test_contributor_pages_stop_at_the_empty_page(spark):
    def body(n):
        return "[" + ",".join('{"login":"u%d"}' % i for i in range(n)) + "]"

    rows = [(i, "o/r", p, 200, body(n)) for i, (p, n) in enumerate([(1, 100), (2, 100), (3, 7), (4, 0)])]
    rows.append((9, "o/r", 3, 200, body(7)))  # landed twice: an exact copy with its own id is ignored by page order
    rows += [(20, "x/y", 1, 200, body(3)), (21, "x/y", 2, 403, '{"message": "quota"}'), (22, "x/y", 3, 200, body(5))]
    rows += [(30, "gap/z", 1, 200, body(2)), (31, "gap/z", 3, 200, body(2))]
    pages = spark.createDataFrame(rows, "landed_id long, reponame string, page long, status int, body string")
    got = {r.reponame: (r.contributors, r.pages_used, r.complete) for r in landed.count_contributors(pages).collect()}
    assert got == {"o/r": (207, 3, True), "x/y": (3, 1, False), "gap/z": (2, 1, False)}


def test_population_statistics_and_quartiles(spark):
    df = spark.createDataFrame([(x,) for x in V], "x long")
    r = stats.population_stats(df, "x").first()
    assert r.mean == pytest.approx(20.0)
    assert (r.q1, r.q2, r.q3) == pytest.approx((2.25, 3.5, 8.5))
    assert r.variance == pytest.approx(1288.333333, rel=1e-9)
    assert r.std_dev == pytest.approx(35.893361, rel=1e-7)
    d = stats.describe(df, ["x"]).first()
    assert d.std == pytest.approx(39.319207, rel=1e-7)
    assert stats.population_stats(df.filter("x > 1000"), "x").count() == 0


def test_iqr_fences(spark):
    df = spark.createDataFrame([(x,) for x in V], "x long")
    got = {r.k: (r.lower, r.upper) for r in stats.iqr_fences(df, ["x"]).collect()}
    assert got[1.5] == pytest.approx((-7.125, 17.875))
    assert got[3.0] == pytest.approx((-16.5, 27.25))


def test_three_fence_rules_select_different_rows(spark):
    a = list(range(1, 11)) + [100, 200]
    b = [0] * 8 + [1, 1, 50, 0]
    df = spark.createDataFrame([(i + 1, a[i], b[i]) for i in range(12)], "repo_id long, a long, b long")
    split = outliers.split_extremes(df, ["a", "b"], 3.0)
    assert sorted(r.repo_id for r in split.filter("extreme").collect()) == [11, 12]
    assert split.count() == 12
    kept, fences = outliers.trim_sequential(df, ["a", "b"], 3.0)
    assert sorted(r.repo_id for r in kept.collect()) == list(range(1, 9))
    uppers = {r.variable: r.upper for r in fences.collect()}
    assert uppers == pytest.approx({"a": 25.75, "b": 0.0})
    assert [r.repo_id for r in outliers.extreme_in_all(df, fences, ["a", "b"]).collect()] == [11]


def test_monthly_series_fills_gaps_and_extremes_take_the_earliest(spark):
    df = spark.createDataFrame([("2022-11-05",), ("2022-11-20",), ("2023-01-31",), ("2023-03-01",)], "d string") \
        .select(F.to_timestamp("d").alias("ts"))
    m = timeseries.monthly_counts(df, "ts").orderBy("month_end").collect()
    assert [r.n for r in m] == [2, 0, 1, 0, 1]
    assert str(m[-1].month_end) == "2023-03-31"
    s = timeseries.series_summary(timeseries.monthly_counts(df, "ts")).first()
    assert str(s.min_month) == "2022-12-31" and s.max_n == 2


def test_additive_decomposition_of_even_period(spark):
    series = spark.createDataFrame([(i, float(x)) for i, x in enumerate([1, 3, 3, 5, 5, 7])], "t long, x double")
    out = timeseries.seasonal_decompose(series, "t", "x", 2, "additive").orderBy("t").collect()
    assert [r.trend for r in out] == [None, 2.5, 3.5, 4.5, 5.5, None]
    assert [round(r.seasonal, 9) for r in out[:2]] == [-0.5, 0.5]
    assert all(r.residual == pytest.approx(0.0) for r in out if r.trend is not None)


def test_histogram_closes_the_last_bin(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 2, 4, 6, 8, 10]], "x double")
    out = histogram.histogram(df, "x", 5, [("all", F.lit(True))]).orderBy("bin").collect()
    assert [r["count"] for r in out] == [1, 1, 1, 1, 2]
    const = spark.createDataFrame([(3.0,)] * 4, "x double")
    c = histogram.histogram(const, "x", 4, [("all", F.lit(True))]).collect()
    assert sum(r["count"] for r in c) == 4


def test_scalers(spark):
    df = spark.createDataFrame([(float(v), 7.0, float(f)) for v, f in zip(V, [0, 0, 0, 0, 0, 1])], "v double, c double, f double")
    mm = transforms.minmax_scale(df, ["c"]).collect()
    assert all(r.c == 0.0 for r in mm)
    rb = transforms.robust_scale(df, ["v", "f"]).collect()
    assert max(r.v for r in rb) == pytest.approx((100 - 3.5) / 6.25)
    assert max(r.f for r in rb) == 1.0


def test_box_cox_maximum_likelihood(spark):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0, 1, 2, 3, 9, 99])], "id long, x double")
    out = transforms.box_cox_long(df, "id", ["x"]).orderBy("id").collect()
    assert out[0]["lambda"] == pytest.approx(-0.3656, abs=5e-4)
    assert out[0].value == pytest.approx(-1.5164, abs=5e-4)
    assert out[-1].value == pytest.approx(1.6558, abs=5e-4)
    const = spark.createDataFrame([(1, 5.0), (2, 5.0)], "id long, x double")
    assert transforms.box_cox_long(const, "id", ["x"]).count() == 0


def test_uniform_codes_and_factorize(spark):
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate([0, 2, 4, 6, 8, 10])], "id long, x double")
    assert [r.x for r in transforms.uniform_bins(df, ["x"]).orderBy("id").collect()] == [0, 1, 2, 3, 4, 4]
    texts = spark.createDataFrame([(1, "b"), (2, "B"), (3, None), (4, "a"), (5, "b"), (6, "é")], "id long, t string")
    got = {r.id: r.code for r in transforms.factorize(texts, "t").collect()}
    assert got == {1: 2, 2: 0, 3: -1, 4: 1, 5: 2, 6: 3}


def test_mutual_information(spark):
    dep = spark.createDataFrame([("a", 0), ("a", 0), ("b", 1), ("b", 1)], "c string, n long")
    assert mutual_information(dep, ["c"], ["n"]).first().mi == pytest.approx(math.log(2))
    ind = spark.createDataFrame([("a", 0), ("a", 1), ("b", 0), ("b", 1)], "c string, n long")
    assert mutual_information(ind, ["c"], ["n"]).count() == 0


def two_groups(spark):
    rows = [(1, i < 8) for i in range(10)] + [(2, i < 6) for i in range(20)]
    return spark.createDataFrame(rows, "g int, f boolean")


def test_proportion_ztest(spark):
    df = two_groups(spark)
    r = inference.proportion_ztest(df, ["f"], F.col("g") == 1, F.col("g") == 2).first()
    assert r.z_statistic == pytest.approx(2.587746, abs=1e-6)
    assert r.p_value == pytest.approx(0.009661, abs=1e-6)
    assert r.significant


def test_mann_whitney(spark):
    df = two_groups(spark).withColumn("f", F.col("f").cast("int"))
    r = inference.mann_whitney(df, ["f"], F.col("g")).first()
    assert r.u_statistic == pytest.approx(150.0)
    assert r.p_value == pytest.approx(0.011775, abs=1e-6)


def test_mann_whitney_of_a_constant_column_has_no_p_value(spark):
    df = spark.range(1_000_007).select(F.lit(1).alias("f"), (F.col("id") % 2 + 1).alias("g"))
    r = inference.mann_whitney(df, ["f"], F.col("g")).first()
    assert r.n1 + r.n2 == 1_000_007 and r.p_value is None and not r.significant


def test_cohorts_leave_out_larger_values_and_nulls(spark):
    df = spark.createDataFrame([(1, 100), (2, 5), (3, 101), (4, None)], "repo_id long, contributors long")
    got = {r.repo_id: r.cohort for r in cohorts.value_cohorts(df, "contributors").collect()}
    assert got == {1: "eq_100", 2: "lt_100"}


def test_yearly_shards_keep_their_label(spark, scratch):
    import os

    from repolens.sources.archive import read_event_archive, read_partitioned_archive, write_partitioned_archive

    rows = [("CreateEvent", True, (1,), (1,), "2017-12-25 00:00:00")]
    schema = "type string, public boolean, repo struct<id:bigint>, actor struct<id:bigint>, created_at string"
    for y in ("2018", "2019"):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, y))
    events = read_event_archive(spark, {y: os.path.join(scratch, y) for y in ("2018", "2019")})
    assert sorted(r.year for r in events.collect()) == ["2018", "2019"]
    write_partitioned_archive(events, os.path.join(scratch, "by_year"))
    back = read_partitioned_archive(spark, os.path.join(scratch, "by_year"))
    assert dict(back.dtypes)["year"] == "string"
    assert back.filter("year = '2018'").count() == 1


def test_flatten_and_year_filters(spark):
    from repolens.operators.clean import flatten

    df = spark.createDataFrame([((("a", "b"), 1), 2)], "s struct<t:struct<x:string,y:string>,n:int>, m int")
    assert flatten(df).columns == ["s_t_x", "s_t_y", "s_n", "m"]
    ts = spark.createDataFrame([("2023-05-01",), ("2024-02-01",), (None,)], "d string").select(F.to_timestamp("d").alias("ts"))
    assert timeseries.filter_years(ts, "ts", before=2024).count() == 1
    assert timeseries.filter_years(ts, "ts", exclude=[2023]).count() == 1
    assert timeseries.filter_years(ts, "ts", only=2024).count() == 1


def test_cumulative_cutoff(spark):
    df = spark.createDataFrame([(1, 0.6), (2, 0.3), (3, 0.1)], "i int, r double")
    out = timeseries.cumulative_cutoff(df, "i", "r", 0.85).orderBy("i").collect()
    assert [r.selected for r in out] == [True, True, False]
    assert out[-1].cumulative == pytest.approx(1.0)
    never = timeseries.cumulative_cutoff(df, "i", "r", 1.5).orderBy("i").collect()
    assert [r.selected for r in never] == [True, False, False]


def test_times_need_a_date(spark):
    texts = ["12:30:00", "T12:30", "2020-05-01", "2020-05-01T12:30:00Z", " 2020-05-01", "2020-05-01 ", "soon", "", None,
             "1588336200", "1588336200000", "0001588336200000", "99999999999999999999",
             "2020-5-1", "2020-05-01 12:30:00 PST", "2020-05-01T12:30:00 Europe/Paris", "2020-05-01T12:30:00Z\n", "2020-02-31",
             "2020-05-01T14:30:00+02:00", "2020-05-01 12:30", "2020-05-01T12:30:00.000Z"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = [r.s for r in df.orderBy("i").select(F.unix_timestamp(parse_time("t")).alias("s")).collect()]
    noon = 1588336200
    assert got == [None, None, noon - 45000, noon, None, None, None, None, None, noon, noon, noon, None,
                   None, None, None, None, None, noon, noon, noon]
    late = spark.createDataFrame([("1000000000000000",)], "t string").select(F.year(parse_time("t")).alias("y")).first()
    assert late.y == 33658


def test_rank_selected_quantiles_equal_the_percentile_aggregate(spark, data_dir):
    import os

    from repolens.roles import NUMERIC

    df = spark.read.parquet(os.path.join(data_dir, "sf0.01", "repo_flat.parquet"))
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0)
    by_rank = stats.quantiles_by_rank(df, NUMERIC, probs)
    whole = df.agg(*[F.percentile(c, F.array(*map(F.lit, probs))).alias(c) for c in NUMERIC]).first()
    for c in NUMERIC:
        assert by_rank[c] == pytest.approx(whole[c], abs=1e-9)
    small = spark.createDataFrame([(x,) for x in V] + [(None,)], "x long")
    assert stats.quantiles_by_rank(small, ["x"], (0.25, 0.5, 0.75))["x"] == pytest.approx([2.25, 3.5, 8.5])
    assert stats.quantiles_by_rank(small.filter("x > 1000"), ["x"])["x"] == [None, None, None]


def test_quantiles_from_narrow_brackets(spark, monkeypatch):
    """A coarse sketch and a low limit force several passes; ties, infinities and NaN lie at the ranks."""
    monkeypatch.setattr(stats, "ACCURACY", 50)
    rows = [(float(i % 700) ** 3, 0.0 if i % 3 else float(i), [math.nan, math.inf, -math.inf, 1.0][i % 4], None if i % 2 else -i / 7) for i in range(5000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(5)
    probs = (0.0, 0.01, 0.3, 0.5, 2 / 3, 0.9, 1.0)
    for name, values in zip("abd", zip(*[(r[0], r[1], r[3]) for r in rows])):
        want = np.quantile([v for v in values if v is not None], probs)
        assert stats.quantiles_by_rank(df, [name], probs)[name] == pytest.approx(want.tolist())
        brackets = {p: stats.Bracket(name, r, r + 1) for p, r in ((0, 0), (1, 1200), (2, 2400))}
        stats.narrow(df, list(brackets.values()), most=20)
        ordered = sorted(v for v in values if v is not None)
        assert stats.read_ranks(df, brackets) == {p: (ordered[b.rank], ordered[b.after]) for p, b in brackets.items()}
    ends = stats.quantiles_by_rank(df, ["c"], (0.0, 1.0))["c"]
    assert ends[0] == -math.inf and math.isnan(ends[1])
    astray = {0: stats.Bracket("a", 10, 11, 5.0e6, 6.0e6)}
    assert stats.read_ranks(df, astray) == {0: (1.0, 1.0)}


def test_late_events_and_repository_aliases(spark):
    import datetime as dt

    schema = "event_id long, year string, repo struct<id:bigint,name:string>, created_at timestamp"
    def ts(y):
        return dt.datetime(y, 12, 30)

    rows = [(1, "2020", (1, "a/x"), ts(2019)), (1, "2020", (1, "a/x"), ts(2019)), (2, "2020", (1, "a/y"), ts(2020)),
            (3, "2021", (2, "b/z"), ts(2021)), (4, "2021", (None, "c/w"), ts(2021))]
    df = spark.createDataFrame(rows, schema)
    late = {r.year: (r.events, r.late) for r in archive.late_events(df).collect()}
    assert late == {"2020": (2, 1), "2021": (2, 0)}
    aliases = archive.repository_aliases(df).collect()
    assert [(r.repo_id, r.names, r.first_name, r.last_name) for r in aliases] == [(1, 2, "a/x", "a/y")]

"""Effort operators on small made-up rows with ties, nulls and repeated events."""

import json
import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from repolens.operators import effort
from repolens.plans import effort as jobs
from repolens.sources import landed


def pushed(spark, rows):
    """Rows are (repo, actor, time); each is written twice."""
    rows = [("2020", "PushEvent", True, (r,), (a,), datetime.fromisoformat(t)) for r, a, t in rows] * 2
    return spark.createDataFrame(rows, "year string, type string, public boolean, repo struct<id:bigint>, actor struct<id:bigint>, created_at timestamp")


def test_developer_months_and_cluster_estimates(spark):
    events = pushed(spark, [(1, 1, "2020-01-31 23:59:59"), (1, 1, "2020-02-01 00:00:00"), (1, 2, "2020-02-03"), (2, 1, "2020-01-01"),
                            (3, None, "2020-01-01"), (None, 4, "2020-01-01"), (9, 1, "2020-01-01")])
    known = effort.developer_months(events)
    assert {r[0]: r[1] for r in known.collect()} == {1: 3, 2: 1, 9: 1}
    labelled = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 1)], "repo_id long, cluster int")
    assert sorted(tuple(r) for r in effort.estimate_by_cluster(labelled, known).collect()) == [
        (1, 0, 3, 2.0), (2, 0, 1, 2.0), (3, 0, None, 2.0), (4, 1, None, None)]


def test_rank_correlations_equal_pandas(spark):
    frame = pd.DataFrame({"a": [3, 1, 1, 2, None, 5, 5, 0], "b": [7.0] * 8, "c": [None] * 7 + [1.0], "d": [0, 0, 0, 0, 9, 1, 2, -4], "y": [1, 1, 2, 3, 9, 4, 4, None]})
    rows = [tuple(None if pd.isna(v) else float(v) for v in r) for r in frame.itertuples(index=False)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    found = {r["variable"]: (r["n"], r["rho"]) for r in effort.rank_correlations(df, ["a", "b", "c", "d"], "y").collect()}
    for name in "ad":
        both = frame[[name, "y"]].dropna().rank()
        assert found[name] == (len(both), pytest.approx(both[name].corr(both["y"])))
    assert found["b"] == (7, None) and found["c"] == (0, None)


def test_staffing_counts_quiet_months(spark):
    events = pushed(spark, [(1, 1, "2019-12-05"), (1, 2, "2019-12-09"), (1, 1, "2020-02-01"), (2, 1, "2020-01-01")])
    assert sorted(tuple(r) for r in effort.staffing_profile(events).collect()) == [(0, 2, 2, 3, 1.5), (1, 2, 0, 0, 0.0), (2, 1, 1, 1, 1.0)]
    assert effort.staffing_profile(events.limit(0)).count() == 0


def test_core_team_of_odd_lists(spark):
    lists = {"even/four": [(1, 25), (2, 25), (3, 25), (4, 25)], "exact/share": [(1, 8), (2, 1), (3, 1)],
             "none/made": [(1, 0), (2, None)], "twice/listed": [(1, 3), (1, 3), (None, 4), (None, 4)]}
    rows = []
    for i, (name, people) in enumerate(lists.items()):
        body = json.dumps([{"id": p, "contributions": n} for p, n in people])
        rows += [(3 * i, name, 1, 200, body)] * 2 + [(3 * i + 1, name, 2, 200, "[]")]
    rows.append((90, "cut/off", 1, 200, '[{"id": 1, "contributions": 5}]'))
    pages = spark.createDataFrame(rows, "landed_id long, reponame string, page long, status int, body string")
    found = {r[0]: tuple(r)[1:] for r in effort.core_teams(landed.listed_contributors(pages)).collect()}
    assert found == {"even/four": (4, 100, 4, 0.25), "exact/share": (3, 10, 1, 0.8), "none/made": (2, 0, 0, None),
                     "twice/listed": (3, 14, 3, pytest.approx(6 / 14))}


def test_every_clustered_repository_gets_an_estimate(spark, data_dir):
    rows = jobs.estimate_effort(spark, os.path.join(data_dir, "sf0.01")).toPandas()
    assert len(rows) and rows["repo_id"].is_unique
    for _, part in rows.groupby("cluster"):
        assert part["estimate"].nunique() == 1 and part["estimate"].iloc[0] == part["developer_months"].median()


def test_backtest_equals_a_fit_on_all_earlier_rows(spark):
    rng = np.random.default_rng(3)
    frame = pd.DataFrame({"year": rng.choice([2018, 2020, 2021], 60), "a": rng.normal(size=60), "b": rng.integers(0, 2, 60).astype(float), "c": 1.0})
    frame["developer_months"] = np.ceil(np.exp(1 + frame["a"] + frame["b"])).astype(int)
    found = {r["year"]: r for r in effort.backtest(spark.createDataFrame(frame).selectExpr("int(year) year", "a", "b", "c", "developer_months"), list("abc")).collect()}
    assert set(found) == {2020, 2021}
    for year, row in found.items():
        past, now = frame[frame["year"] < year], frame[frame["year"] == year]
        # the penalty as extra rows of a plain least-squares fit
        x = np.vstack([np.column_stack([np.ones(len(past)), past[list("abc")]]), np.eye(4)[1:]])
        weights = np.linalg.lstsq(x, np.append(np.log(past["developer_months"]), [0, 0, 0]), rcond=None)[0]
        d = now["developer_months"]
        error = abs(np.exp(weights[0] + now[list("abc")] @ weights[1:]) - d) / d
        assert (row["trained"], row["tested"]) == (len(past), len(now))
        assert row["mmre"] == pytest.approx(error.mean()) and row["pred25"] == pytest.approx((error <= 0.25).mean())
        assert row["baseline_mmre"] == pytest.approx((abs(past["developer_months"].median() - d) / d).mean())


def test_backtest_without_earlier_years_is_empty(spark, data_dir):
    one = spark.createDataFrame([(2020, 1.0, 3)], "year int, a double, developer_months long")
    assert effort.backtest(one, ["a"]).collect() == effort.backtest(one.limit(0), ["a"]).collect() == []
    rows = jobs.effort_backtest(spark, os.path.join(data_dir, "odd")).collect()
    assert all(r["tested"] > 0 and r["mmre"] >= 0 for r in rows)

"""Physical plans: filters reach the scan, columns are pruned, nothing row-sized is collected."""

import os

from repolens.plans import archive, explore


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_filters_and_columns_reach_the_scan(spark, data_dir):
    df = archive.small_teams_per_year(spark, os.path.join(data_dir, "sf0.01"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(type), IsNotNull(public), EqualTo(type,CreateEvent), EqualTo(public,true)]" in plan
    assert "payload" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "login" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_fenced_split_is_a_projection(spark, data_dir):
    df = explore.outlier_split_export(spark, os.path.join(data_dir, "sf0.01"))
    plan = plan_text(df)
    assert "Exchange" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_distinct_actor_count_shuffles_on_the_actor_first(spark, data_dir):
    df = archive.small_teams_per_year(spark, os.path.join(data_dir, "sf0.01"))
    exchanges = [line for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line]
    # deepest exchange (last printed) carries (year, repo, actor): a hot repository is spread by actor
    assert len(exchanges) >= 3
    assert exchanges[-1].count("#") >= 3 and "actor" not in exchanges[0]

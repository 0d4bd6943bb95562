"""Development effort of repositories, from who pushed to them and when.

The unit is the developer-month: one person active in one repository in one
calendar month.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.operators.archive import distinct_actors, filter_events
from repolens.operators.ranking import mean_ranks


def pushes(events: DataFrame) -> DataFrame:
    """``repo_id, actor_id, month`` of public pushes with both ids; months count from year 0, in UTC."""
    return filter_events(events, "PushEvent").select(
        F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"),
        (F.year("created_at") * 12 + F.month("created_at") - 1).alias("month")).filter("repo_id is not null and actor_id is not null")


def developer_months(events: DataFrame) -> DataFrame:
    """``repo_id, developer_months`` of every repository that anyone pushed to."""
    return pushes(events).groupBy("repo_id").agg(F.count_distinct("actor_id", "month").alias("developer_months"))


def estimate_by_cluster(labelled: DataFrame, effort: DataFrame) -> DataFrame:
    """Give each repository the median effort of its cluster's repositories whose effort is known.

    ``labelled`` has ``repo_id, cluster``; the number of clusters is that of the fit.
    """
    known = labelled.join(effort, "repo_id", "left")
    medians = known.groupBy("cluster").agg(F.median("developer_months").alias("estimate"))
    return known.join(medians, "cluster").select("repo_id", "cluster", "developer_months", "estimate")


def backtest(rows: DataFrame, cols: Sequence[str], penalty: float = 1.0) -> DataFrame:
    """Estimate the effort of each year's repositories from those of earlier years and report the errors.

    ``rows`` has ``year, developer_months`` (at least 1) and the predictors
    ``cols``, none of them null.  The logarithm of the effort is fitted by ridge
    regression, whose intercept has no penalty.  One pass sums the products of
    all columns for each year; a year's model comes from the sums of the years
    before it, so no row is read again for another model.  The first year has
    nothing to learn from and gets no row.
    """
    spark = rows.sparkSession
    terms = [F.lit(1.0), *[F.col(c).cast("double") for c in cols], F.log("developer_months")]
    upper = [(i, j) for i in range(len(terms)) for j in range(i, len(terms))]
    sums = rows.groupBy("year").agg(F.array(*[F.sum(terms[i] * terms[j]) for i, j in upper]).alias("sums")).collect()
    shrink = np.diag([0.0] + [penalty] * len(cols))
    total, models = np.zeros((len(terms), len(terms))), []
    for year, found in sorted(sums):  # one entry a calendar year
        if total[0, 0]:
            weights = np.linalg.solve(total[:-1, :-1] + shrink, total[:-1, -1])
            models.append((year, int(total[0, 0]), weights.tolist()))
        for (i, j), value in zip(upper, found):
            total[i, j] += value
            total[j, i] = total[i, j] if i != j else total[j, i]
    fitted = spark.createDataFrame(models, "year int, trained long, weights array<double>")
    known = rows.groupBy("year", "developer_months").agg(F.count("*").alias("n")).withColumnRenamed("year", "past")
    usual = known.join(F.broadcast(fitted.select("year")), F.col("past") < F.col("year")) \
        .groupBy("year").agg(F.expr("percentile(developer_months, 0.5, n)").alias("usual"))
    estimate = F.exp(sum((F.col("weights")[i] * term for i, term in enumerate(terms[1:-1], 1)), F.col("weights")[0]))
    error = lambda guess: F.abs(guess - F.col("developer_months")) / F.col("developer_months")
    return rows.join(F.broadcast(fitted.join(usual, "year")), "year") \
        .select("year", "trained", error(estimate).alias("error"), error(F.col("usual")).alias("plain")) \
        .groupBy("year", "trained").agg(F.count("*").alias("tested"), F.avg("error").alias("mmre"),
                                        F.avg((F.col("error") <= 0.25).cast("int")).alias("pred25"), F.avg("plain").alias("baseline_mmre"))


def rank_correlations(df: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """Spearman's correlation of each column with ``target``: ``variable, n, rho``.

    Rows where either side is null take no part in a column's ranks.  ``rho`` is
    null for fewer than two rows or a constant side.  Rows are reduced to counts
    of equal pairs before anything is ranked or joined.
    """
    pairs = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("x"),
                                                  F.col(target).cast("double").alias("y")) for c in cols]))) \
        .filter("x is not null and y is not null").groupBy("variable", "x", "y").agg(F.count("*").alias("n"))
    values = pairs.select("variable", F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("value"), "n") for s in "xy"]))) \
        .groupBy("variable", "side", "value").agg(F.sum("n").alias("n"))
    ranks = mean_ranks(values, ["variable", "side"], "value")
    for s in "xy":
        pairs = pairs.join(ranks.filter(F.col("side") == s).select("variable", F.col("value").alias(s), F.col("rank").alias(f"r{s}")), ["variable", s])
    total = pairs.groupBy("variable").agg(F.sum("n").alias("n"), *[F.sum(F.col("n") * F.col(a) * F.col(b)).alias(a + b)
                                                                  for a, b in (("rx", "rx"), ("ry", "ry"), ("rx", "ry"))],
                                             ((F.min("rx") < F.max("rx")) & (F.min("ry") < F.max("ry"))).alias("varies"))
    square = F.col("n") * F.pow((F.col("n") + 1) / 2, F.lit(2))  # the mean rank is (n + 1) / 2
    spread = F.sqrt((F.col("rxrx") - square) * (F.col("ryry") - square))
    rho = F.when(F.col("varies"), F.greatest(F.least((F.col("rxry") - square) / spread, F.lit(1.0)), F.lit(-1.0)))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "variable string")
    return names.join(total, "variable", "left").select("variable", F.coalesce("n", F.lit(0)).alias("n"), rho.alias("rho"))


def staffing_profile(events: DataFrame) -> DataFrame:
    """Developers at work by the age of a repository in months.

    A repository is ``observed`` at the ages that the archive's last month lets
    it reach, ``active`` where someone pushed.  Pushes are reduced to one row a
    repository and month before ages are known.
    """
    months = pushes(events).groupBy("repo_id", "month").agg(F.count_distinct("actor_id").alias("people")) \
        .withColumn("born", F.min("month").over(Window.partitionBy("repo_id")))
    active = months.groupBy((F.col("month") - F.col("born")).alias("age_months")) \
        .agg(F.count("*").alias("active"), F.sum("people").alias("developer_months"))
    births = months.groupBy("born").agg(F.count_if(F.col("month") == F.col("born")).alias("repos"), F.max("month").alias("latest"))
    # one row a calendar month
    births = births.withColumn("latest", F.max("latest").over(Window.partitionBy(F.lit(0))))
    observed = births.select("repos", F.explode(F.sequence(F.lit(0), F.col("latest") - F.col("born"))).alias("age_months")) \
        .groupBy("age_months").agg(F.sum("repos").alias("observed"))
    return observed.join(active, "age_months", "left").fillna(0, ["active", "developer_months"]) \
        .select("age_months", "observed", "active", "developer_months", (F.col("developer_months") / F.col("observed")).alias("mean_team"))


def small_teams(events: DataFrame, most: int = 3) -> DataFrame:
    """``year, repo_id`` of the repositories that at most ``most`` people created something in."""
    return distinct_actors(filter_events(events)).filter((F.col("contributor_count") <= most) & F.col("repo_id").isNotNull()) \
        .select("year", "repo_id")


def small_team_check(events: DataFrame, repositories: DataFrame, lists: DataFrame, most: int = 3) -> DataFrame:
    """How far metadata confirms the small teams of each archive year.

    ``repositories`` has ``repo_id, reponame`` and may name a repository more
    than once; ``lists`` has ``reponame, contributors`` of complete contributor
    lists.  The highest count of a repository decides.
    """
    known = repositories.distinct().join(lists, "reponame", "left").groupBy("repo_id").agg(F.max("contributors").alias("people"))
    return small_teams(events, most).join(known.withColumn("harvested", F.lit(True)), "repo_id", "left").groupBy("year").agg(
        F.count("*").alias("repo_count"), F.count("harvested").alias("harvested"), F.count("people").alias("counted"),
        F.count_if(F.col("people") <= most).alias("confirmed"))


def harvest_backlog(events: DataFrame, harvested: DataFrame, seen_keys: DataFrame, most: int = 3) -> DataFrame:
    """Small-team repositories of the archive that no harvest has met, with what the archive knows of them.

    ``harvested`` has ``repo_id``, ``seen_keys`` has ``reponame``; a repository
    counts as met under any name it ever had.
    """
    named = events.select(F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("reponame")).distinct() \
        .join(seen_keys, "reponame", "left_semi").select("repo_id")
    left = small_teams(events, most).select("repo_id").distinct() \
        .join(harvested.select("repo_id").unionByName(named).filter("repo_id is not null").distinct(), "repo_id", "left_anti")
    latest = F.max(F.when(F.col("repo.name").isNotNull(), F.struct("created_at", "event_id", F.col("repo.name").alias("name"))))
    facts = events.filter("public").groupBy(F.col("repo.id").alias("repo_id")).agg(
        latest["name"].alias("reponame"), F.count_distinct("event_id").alias("events"),
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"))
    return left.join(facts, "repo_id")


def core_teams(people: DataFrame, share: tuple[int, int] = (4, 5)) -> DataFrame:
    """The fewest contributors who made ``share`` of each repository's contributions.

    ``people`` has ``reponame, contributions``, one row a contributor.  Equal
    contributions are counted together, so only distinct numbers are sorted.
    """
    part, whole = share
    equal = people.groupBy("reponame", "contributions").agg(F.count("*").alias("n"))
    every = Window.partitionBy("reponame")
    down = every.orderBy(F.desc("contributions")).rowsBetween(Window.unboundedPreceding, 0)
    made = F.col("contributions") * F.col("n")
    rows = equal.withColumns({"total": F.sum(made).over(every), "sum": F.sum(made).over(down), "people": F.sum("n").over(down)})
    missing = F.col("total") * part - (F.col("sum") - made) * whole
    needed = F.col("people") - F.col("n") + F.ceil(F.try_divide(missing, F.col("contributions") * whole))
    return rows.groupBy("reponame").agg(
        F.max("people").alias("people"), F.max("total").alias("contributions"),
        F.coalesce(F.min(F.when((missing > 0) & (F.col("sum") * whole >= F.col("total") * part), needed)), F.lit(0)).alias("core_team"),
        F.try_divide(F.max("contributions"), F.max("total")).alias("top_share"))

"""Activity-archive operators: distinct actors and small teams per year.

The archive is the largest input.  Both operators are one grouped scan:
Spark turns ``count(DISTINCT actor)`` into a partial aggregate on
``(year, repo, actor)`` followed by a count per ``(year, repo)``.  Because
the first exchange is keyed by the actor as well, a repository that holds a
large share of all events is spread over many tasks, and map-side partial
aggregation collapses repeated rows before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_events(events: DataFrame, event_type: str = "CreateEvent") -> DataFrame:
    """Rows of one event type that are public; a null ``public`` is dropped.

    Both predicates are simple comparisons, so they reach the Parquet scan.
    """
    return events.filter((F.col("type") == event_type) & (F.col("public") == F.lit(True)))


def distinct_actors(events: DataFrame, period: str = "year", entity: str = "repo.id",
                    actor: str = "actor.id") -> DataFrame:
    """Exact number of distinct non-null actors per (period, entity).

    A null entity is one group; a group whose actors are all null counts 0.
    Output: ``year, repo_id, contributor_count``.
    """
    return events.groupBy(F.col(period).alias("year"), F.col(entity).alias("repo_id")) \
        .agg(F.count_distinct(F.col(actor)).alias("contributor_count"))


def small_teams_per_year(events: DataFrame, max_actors: int = 3,
                         event_type: str = "CreateEvent") -> DataFrame:
    """Per shard year, the number of repositories with at most ``max_actors`` actors.

    Years without such a repository are absent; rows are ordered by year.
    """
    counts = distinct_actors(filter_events(events, event_type))
    return counts.filter(F.col("contributor_count") <= max_actors) \
        .groupBy("year").agg(F.count(F.lit(1)).alias("repo_count")).orderBy("year")


def late_events(events: DataFrame) -> DataFrame:
    """Per shard label: distinct events and those filed late (created before the label's year).

    Copies of an event share its id and count once.  Output ``year, events,
    late, late_share`` (percent).  Both counts are one grouped aggregate over
    distinct ``(year, event_id, created year)`` rows.
    """
    distinct = events.select("year", "event_id", F.year("created_at").alias("created_year")).distinct()
    late = F.col("created_year") < F.col("year").cast("int")
    out = distinct.groupBy("year").agg(F.count(F.lit(1)).alias("events"), F.count_if(late).alias("late"))
    return out.withColumn("late_share", F.try_divide(F.col("late") * F.lit(100.0), F.col("events")))


def repository_aliases(events: DataFrame) -> DataFrame:
    """Repository ids that appear under more than one name, with the number of names.

    Output ``repo_id, names, first_name, last_name`` (names in code-point
    order).  Distinct ``(id, name)`` pairs are reduced map-side first, so a
    repository with a large share of the events is no hot spot.
    """
    pairs = events.select(F.col("repo.id").alias("repo_id"), F.col("repo.name").alias("name")) \
        .filter(F.col("repo_id").isNotNull() & F.col("name").isNotNull()).distinct()
    out = pairs.groupBy("repo_id").agg(F.count(F.lit(1)).alias("names"), F.min("name").alias("first_name"),
                                       F.max("name").alias("last_name"))
    return out.filter(F.col("names") > 1)

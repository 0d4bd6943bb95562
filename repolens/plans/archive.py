"""Jobs over the public activity archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repolens.operators import archive
from repolens.sources.tables import read_table


def small_teams_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive year, public repositories whose CreateEvents show at most three actors."""
    return archive.small_teams_per_year(read_table(spark, base_dir, "archive_events"))


def distinct_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct actors per repository and archive year among public CreateEvents."""
    events = archive.filter_events(read_table(spark, base_dir, "archive_events"))
    return archive.distinct_actors(events)


def late_archive_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per archive year, distinct events and the share filed under a later shard than their creation."""
    return archive.late_events(read_table(spark, base_dir, "archive_events"))


def repository_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repository ids that carry more than one name in the archive."""
    return archive.repository_aliases(read_table(spark, base_dir, "archive_events"))

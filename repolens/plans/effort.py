"""Jobs that estimate development effort and staffing from the archive and the metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.functions.columns import parse_time
from repolens.operators import effort
from repolens.plans import harvest, models
from repolens.roles import CLUSTER_FLAGS, CLUSTER_NUMERIC, FEATURES, NUMERIC
from repolens.sources import landed
from repolens.sources.tables import read_table


def estimate_effort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Effort of each repository as the median developer-months of the k-means cluster it falls in."""
    known = effort.developer_months(read_table(spark, base_dir, "archive_events"))
    return effort.estimate_by_cluster(models.final_clustering(spark, base_dir), known)


def effort_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlation of each numeric attribute with developer-months, to see what can predict effort."""
    known = effort.developer_months(read_table(spark, base_dir, "archive_events"))
    attributes = [*NUMERIC, "language_count"]
    rows = read_table(spark, base_dir, "repo_flat").select("repo_id", *attributes).join(known, "repo_id")
    return effort.rank_correlations(rows, attributes, "developer_months")


def effort_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well metadata of earlier repositories predicts the effort of each later year's, and how well their median does."""
    known = effort.developer_months(read_table(spark, base_dir, "archive_events"))
    flat = read_table(spark, base_dir, "repo_flat").withColumn("year", F.year(parse_time("createdAt")))
    rows = flat.select("repo_id", "year", *[F.when(F.col(c) >= 0, F.log1p(c)).alias(c) for c in CLUSTER_NUMERIC],
                       *[F.col(c).cast("int").alias(c) for c in CLUSTER_FLAGS])
    return effort.backtest(rows.dropna().join(known, "repo_id"), FEATURES)


def staffing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Developers at work in each month of a repository's life, to plan staffing along with effort."""
    return effort.staffing_profile(read_table(spark, base_dir, "archive_events"))


def small_team_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many small-team repositories of each year have metadata, and how many their contributor lists confirm."""
    repositories = harvest.keyed_repositories(spark, base_dir).select(F.col("databaseId").alias("repo_id"), "reponame")
    lists = harvest.count_contributors(spark, base_dir).filter("complete").select("reponame", "contributors")
    return effort.small_team_check(read_table(spark, base_dir, "archive_events"), repositories, lists)


def harvest_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Small-team repositories that were never harvested: the work list of the next harvest."""
    harvested = read_table(spark, base_dir, "repositories").select(F.col("databaseId").alias("repo_id")) \
        .unionByName(read_table(spark, base_dir, "repo_flat").select("repo_id"))
    keys = harvest.seen_key_set(spark, base_dir).toDF("reponame")
    return effort.harvest_backlog(read_table(spark, base_dir, "archive_events"), harvested, keys)


def core_team(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest contributors who made 80% of each repository's contributions."""
    return effort.core_teams(landed.listed_contributors(read_table(spark, base_dir, "contributor_pages")))

"""History of records that are seen again and again: one version per change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.neighbours import join_spread
from repolens.operators.ranking import global_position
from repolens.sources.landed import node_columns, search_nodes


def repository_copies(pages: DataFrame) -> DataFrame:
    """Every copy of a repository on landed search pages, with a digest of all its fields.

    The digest is taken of the parsed record, so the order of fields and the
    white space of a page don't matter, and a missing field equals null.
    """
    nodes = search_nodes(pages, keep=("landed_id", "landed_at"))
    return nodes.select("landed_id", "edge_index", "landed_at", *node_columns(), F.sha2(F.to_json("node"), 256).alias("digest")) \
        .filter("reponame is not null").select("reponame", "landed_id", "edge_index", "landed_at", "digest", "stargazerCount", "issues") \
        .dropDuplicates(["landed_id", "edge_index"])


def repository_versions(copies: DataFrame) -> DataFrame:
    """One row for each run of equal copies of a repository, in landing order.

    Returns ``reponame, version, valid_from, valid_to`` (null for the last one),
    ``copies`` and the counts of the first copy.  A return to earlier values is a
    new version.  Copies are numbered over all repositories and meet the one
    before by that number, so a repository on every page is spread over all tasks.
    """
    placed = global_position(copies, ["reponame", "landed_id", "edge_index"])
    before = placed.select((F.col("position") + 1).alias("position"), F.struct("reponame", "digest").alias("before"))
    starts = placed.join(before, "position", "left").filter(~F.col("before").eqNullSafe(F.struct("reponame", "digest")))
    starts = global_position(starts.drop("before", "digest"), ["position"], "nth")
    after = starts.select((F.col("nth") - 1).alias("nth"), F.col("reponame").alias("next_name"),
                          F.col("landed_at").alias("next_at"), F.col("position").alias("end"))
    first = starts.groupBy("reponame").agg(F.min("nth").alias("first"))
    return join_spread(starts.join(after, "nth", "left"), first, ["reponame"], "nth").select(
        "reponame", (F.col("nth") - F.col("first") + 1).cast("int").alias("version"), F.col("landed_at").alias("valid_from"),
        F.when(F.col("next_name") == F.col("reponame"), F.col("next_at")).alias("valid_to"),
        (F.coalesce("end", F.lit(placed.count())) - F.col("position")).alias("copies"), "stargazerCount", "issues")

"""Flattening nested repository records into the clean analysis table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repolens.functions.columns import join_names, parse_time, repo_key
from repolens.sources.schemas import COUNT_FIELDS, FLAG_FIELDS


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Every struct leaf becomes a column named by its path joined with ``sep``.

    Arrays stay whole.  It is one ``select``, so Catalyst prunes unused leaves.
    """
    cols = []

    def walk(prefix, dtype, path):
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType, path)
        else:
            ref = F.col("`" + prefix[0] + "`")
            for p in prefix[1:]:
                ref = ref[p]
            cols.append(ref.alias(sep.join(prefix)))

    for f in df.schema.fields:
        walk([f.name], f.dataType, None)
    return df.select(*cols)


def clean_repos(repos: DataFrame) -> DataFrame:
    """The clean table with one naming, from nested repository records.

    ``x.totalCount`` becomes ``x``; struct fields are joined by ``_``;
    ``reponame`` (``owner/name``), ``languages_nodes`` (names joined by
    ``", "``) and ``language_count`` are added; times become UTC timestamps.
    Repeated rows are kept and text is passed unchanged.
    """
    return repos.select(
        "databaseId",
        repo_key(F.col("owner.login"), F.col("name")).alias("reponame"),
        F.col("owner.login").alias("owner_login"), F.col("owner.url").alias("owner_url"),
        "name", "description", "stargazerCount", "forkCount", "diskUsage",
        parse_time("createdAt").alias("createdAt"), parse_time("updatedAt").alias("updatedAt"),
        parse_time("pushedAt").alias("pushedAt"),
        F.col("licenseInfo.name").alias("licenseInfo_name"),
        F.col("primaryLanguage.name").alias("primaryLanguage_name"),
        join_names(F.col("languages.nodes")).alias("languages_nodes"),
        F.coalesce(F.array_size("languages.nodes"), F.lit(0)).cast("int").alias("language_count"),
        *FLAG_FIELDS,
        *[F.col(f"{c}.totalCount").alias(c) for c in COUNT_FIELDS],
    )

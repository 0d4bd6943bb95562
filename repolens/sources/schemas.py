"""Explicit schemas of the raw repository records and landed API pages.

Readers never infer types: a schema read is faster, stable across files and
lets Spark prune nested columns at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, BooleanType, LongType, StringType,
                               StructField, StructType)

# The twelve repository flags, in the order the search request returns them.
FLAG_FIELDS = [
    "isArchived", "isEmpty", "isFork", "isInOrganization", "isPrivate", "isTemplate",
    "hasIssuesEnabled", "hasWikiEnabled", "hasProjectsEnabled", "hasSponsorshipsEnabled",
    "mergeCommitAllowed", "viewerCanSubscribe",
]

# The nine connection counts returned as {totalCount}.
COUNT_FIELDS = [
    "issues", "forks", "assignableUsers", "deployments", "environments",
    "milestones", "releases", "pullRequests", "watchers",
]

_NAME = StructType([StructField("name", StringType())])
_TOTAL = StructType([StructField("totalCount", LongType())])

REPOSITORY_NODE = StructType(
    [
        StructField("owner", StructType([StructField("login", StringType()),
                                         StructField("url", StringType())])),
        StructField("name", StringType()),
        StructField("description", StringType()),
        StructField("stargazerCount", LongType()),
        StructField("forkCount", LongType()),
        StructField("createdAt", StringType()),
        StructField("updatedAt", StringType()),
        StructField("pushedAt", StringType()),
        StructField("diskUsage", LongType()),
        StructField("licenseInfo", _NAME),
        StructField("primaryLanguage", _NAME),
        StructField("languages", StructType([StructField("nodes", ArrayType(_NAME))])),
    ]
    + [StructField(f, BooleanType()) for f in FLAG_FIELDS]
    + [StructField(f, _TOTAL) for f in COUNT_FIELDS]
)

SEARCH_PAGE_BODY = StructType([
    StructField("data", StructType([
        StructField("search", StructType([
            StructField("edges", ArrayType(StructType([StructField("node", REPOSITORY_NODE)]))),
            StructField("pageInfo", StructType([
                StructField("hasNextPage", BooleanType()),
                StructField("endCursor", StringType()),
            ])),
        ])),
    ])),
    StructField("errors", ArrayType(StructType([StructField("message", StringType())]))),
])

REST_SEARCH_BODY = StructType([
    StructField("total_count", LongType()),
    StructField("incomplete_results", BooleanType()),
    StructField("items", ArrayType(StructType([
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("full_name", StringType()),
        StructField("owner", StructType([StructField("login", StringType()),
                                         StructField("id", LongType())])),
    ]))),
    StructField("message", StringType()),
])

CONTRIBUTOR_COUNTS_CSV = StructType([
    StructField("Repository", StringType()),
    StructField("Contributors", LongType()),
])

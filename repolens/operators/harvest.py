"""Harvest operators: new repository records out of landed search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.operators.keys import first_per_key
from repolens.sources.landed import node_columns, search_nodes

RECORD_COLUMNS = ["reponame", "landed_id", "edge_index", "stargazerCount", "created_at",
                  "primary_language", "language_count"]


def candidate_nodes(pages: DataFrame, with_node: bool = False) -> DataFrame:
    """Nodes of successful pages that have a primary language and a key."""
    nodes = search_nodes(pages).filter(F.col("node.primaryLanguage").isNotNull())
    extra = [F.col("node")] if with_node else []
    flat = nodes.select("landed_id", "edge_index", *node_columns(), *extra)
    return flat.filter(F.col("reponame").isNotNull())


def new_records(pages: DataFrame, ledger: DataFrame, with_node: bool = False) -> DataFrame:
    """One row per qualifying key not yet in the ledger, from its first copy.

    The first copy is the lowest ``landed_id``, then the lowest edge
    position, so duplicates inside one page and pages landed twice are both
    handled.  Rows without a primary language are never candidates and so
    never reach the ledger.  Copies are reduced per key first (partially
    aggregated, so a repository listed on many pages is no hot spot), then
    the one-row-per-key result is anti-joined with the ledger on the same
    key and partitioning.
    """
    cols = RECORD_COLUMNS + (["node"] if with_node else [])
    cand = candidate_nodes(pages, with_node).select(*cols)
    firsts = first_per_key(cand, "reponame", ["landed_id", "edge_index"]).select(*cols)
    return firsts.join(ledger.select("reponame"), "reponame", "left_anti")

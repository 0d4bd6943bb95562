"""Connected components of a graph held in two tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.session import shared_dir


def _fingerprint(edges: DataFrame) -> tuple:
    """Order-free summary of an edge table, equal when nothing changed."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst")),
                           F.bit_xor(F.xxhash64("dst", "src", F.lit(1)))).first())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component: ``id, label``.

    ``vertices`` has ``id``; ``edges`` has ``src, dst`` in any direction.  Large
    and small star steps alternate until no edge changes: each node hands its
    neighbours to the smallest of them, first the larger neighbours, then the
    others.  Long chains fold up in a logarithmic number of rounds, and
    there is no limit on them.  Each round is checkpointed.
    """
    shared_dir(vertices.sparkSession)
    links = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")) \
        .filter("src > dst").distinct().checkpoint()
    before = _fingerprint(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        lowest = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        # large star: larger neighbours of a node are linked to the lowest node it knows
        large = links.withColumnsRenamed({"src": "up", "dst": "src"}).join(lowest, "src") \
            .select(F.col("up").alias("src"), F.col("low").alias("dst")).distinct()
        # small star: a node and its smaller neighbours are linked to the lowest of them
        low = large.groupBy("src").agg(F.min("dst").alias("low"))
        links = large.join(low, "src").filter("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst")) \
            .unionByName(low.select("src", F.col("low").alias("dst"))).distinct().checkpoint()
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    return vertices.select("id").join(links.withColumnsRenamed({"src": "id", "dst": "label"}), "id", "left") \
        .select("id", F.coalesce("label", "id").alias("label"))

"""A trie of the beginnings that conversations share, with totals for every subtree.

A node is a distinct sequence of first turns.  It is named by its depth and the
smallest conversation that starts with it, so any conversation's id and a depth
lead to a node.  Totals are rolled up by centroid decomposition: a component of
the parent edges is cut at the node whose removal leaves no part above half its
weight, the total below the cut is added to the nodes from there to the
component's top, and the parts go on alone.  Long conversations and popular
first turns so take a number of steps that grows with the logarithm of the size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.llm.manifest import digest_of, place
from repolens.session import run_dir

#: Turns of one conversation, or members of one node, that a task takes together.
STRETCH = 4_096
#: Components of at most this many nodes are finished inside one task.
SMALL = 10_000


def written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def read_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, depth, turn, chars`` for every row of ``conv_id, turn, role, text``, without the texts.

    Turns are numbered from 1 by ``turn`` (null first, equal ones by content);
    a null role or text counts as empty.  Depth 0 stands for the conversation itself.
    """
    said = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = said.select(F.col("conv_id").alias("tree"), F.col("turn").alias("rank"), digest_of("role", "text").alias("digest"),
                       F.length("text").cast("long").alias("item"))
    turns = place(rows, f"{run_dir(conversations.sparkSession, 'turns')}/rows") \
        .select(F.col("tree").alias("conv_id"), (F.col("position") + 1).alias("depth"), F.col("digest").alias("turn"), F.col("item").alias("chars"))
    return turns.unionByName(conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("turn"), F.lit(0).cast("long").alias("chars")))


def key_prefixes(turns: DataFrame) -> DataFrame:
    """Add the 128-bit key ``a, b`` of the turns up to each row, and the ``length`` of its conversation.

    Keys are exclusive ors of turn hashes, so stretches of a long conversation
    are keyed apart and then joined.
    """
    def hashed(seed: int):
        return F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64("turn", "depth", F.lit(seed)))

    rows = turns.withColumn("stretch", F.floor(F.col("depth") / STRETCH)).withColumns({"a": hashed(1), "b": hashed(2)})
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    before = rows.groupBy("conv_id", "stretch").agg(*[F.bit_xor(c).alias(c) for c in "ab"], F.max("depth").alias("last")) \
        .select("conv_id", "stretch", F.max("last").over(whole).alias("length"),
                *[F.bit_xor(c).over(whole.orderBy("stretch")).bitwiseXOR(F.col(c)).alias(f"{c}0") for c in "ab"])
    return rows.withColumns({c: F.bit_xor(c).over(within) for c in "ab"}).join(before, ["conv_id", "stretch"]) \
        .select("conv_id", "depth", "chars", "length", *[F.col(c).bitwiseXOR(F.col(f"{c}0")).alias(c) for c in "ab"])


def name_nodes(keyed: DataFrame) -> DataFrame:
    """``conv_id, depth, name, length`` and the node's own values, for each row.

    Values reach the members of a popular node by way of a few rows of it, so
    its members stay spread over the tasks.
    """
    nodes = keyed.groupBy("a", "b").agg(F.min("conv_id").alias("name"), F.count("*").alias("n_convs"), F.max("chars").alias("chars"),
                                        F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    spread = keyed.drop("chars").withColumn("salt", F.pmod(F.hash("conv_id"), F.lit(64)))
    return spread.join(spread.select("a", "b", "salt").distinct().join(nodes, ["a", "b"]), ["a", "b", "salt"]).drop("a", "b", "salt")


def settle(parent: np.ndarray, depth: np.ndarray, weight: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Subtree totals of a forest in memory; ``parent`` is -1 at tops, ``own`` has a row of values a node."""
    parent, weight, more = parent.copy(), weight.copy(), np.zeros_like(own)
    order = np.argsort(depth, kind="stable")

    def tops() -> np.ndarray:
        top = np.where(parent < 0, np.arange(len(parent)), parent)
        while (top[top] != top).any():
            top = top[top]
        return top

    while (parent >= 0).any():
        top = tops()
        heavy = order[(2 * weight > weight[top])[order] & (np.bincount(top, minlength=len(top))[top] > 1)[order]]
        centre = np.full(len(parent), -1)
        centre[top[heavy]] = heavy  # the deepest comes last
        cut = centre[centre >= 0]
        at, taken = parent[cut], weight[cut]
        parent[cut] = -1
        is_cut = np.zeros(len(parent), bool)
        is_cut[cut] = True
        below = np.flatnonzero((parent >= 0) & is_cut[parent])
        over = parent[below]
        parent[below] = -1
        sums, total = np.zeros_like(own), own.copy()
        np.add.at(sums, tops(), own)
        np.add.at(total, over, sums[below])
        total = total[cut]
        more[cut] += total - own[cut]
        while len(at := at[(on := at >= 0)]):
            taken, total = taken[on], total[on]
            more[at] += total
            weight[at] -= taken
            at = parent[at]
    return own + more


def settle_block(nodes: pa.Table) -> pa.Table:
    """Finish all components of a block."""
    frame = nodes.select(["conv_id", "depth", "up", "top", "top_depth", "weight", "leaves", "saved"]).to_pandas()
    index = pd.MultiIndex.from_frame(frame[["conv_id", "depth"]])
    parent = index.get_indexer(pd.MultiIndex.from_arrays([frame["up"].fillna(-1).astype("int64"), frame["depth"] - 1]))
    is_top = (frame["conv_id"] == frame["top"]) & (frame["depth"] == frame["top_depth"])
    sums = settle(np.where(is_top, -1, parent), frame["depth"].to_numpy(), frame["weight"].to_numpy(), frame[["leaves", "saved"]].to_numpy())
    for i, name in enumerate(("leaves", "saved")):
        nodes = nodes.set_column(nodes.schema.get_field_index(name), name, pa.array(sums[:, i]))
    return nodes


def split_large(nodes: DataFrame, links: DataFrame, folder: str, small: int) -> DataFrame:
    """Cut every component of more than ``small`` nodes at its centroid until none is left.

    There are at most ``nodes / small`` such components, and each round halves
    their weight.
    """
    place_of, step = ["top", "top_depth"], 0
    while True:
        large = written(nodes.groupBy(*place_of).agg(F.count("*").alias("n"), F.max("weight").alias("all"))
                        .filter(F.col("n") > small).drop("n"), f"{folder}/{step}/large")
        n_large = large.count()
        if not n_large:
            return nodes
        few = F.broadcast if n_large <= 100_000 else lambda frame: frame
        cuts = written(nodes.join(few(large), place_of).filter(2 * F.col("weight") > F.col("all")).groupBy(*place_of)
                       .agg(F.max(F.struct("depth", "conv_id", "weight")).alias("cut")), f"{folder}/{step}/cuts")
        ways = links.select(F.col("conv_id").alias("of"), F.col("depth").alias("at"), F.col("name").alias("branch"), F.col("up").alias("over"))
        placed = nodes.join(few(cuts), place_of, "left")
        inside = F.col("depth") > F.col("cut.depth")
        placed = placed.join(ways, inside & (F.col("conv_id") == F.col("of")) & (F.col("at") == F.col("cut.depth") + 1), "left") \
            .withColumn("below", F.coalesce(F.col("over") == F.col("cut.conv_id"), F.lit(False))) \
            .withColumn("is_cut", F.coalesce((F.col("depth") == F.col("cut.depth")) & (F.col("conv_id") == F.col("cut.conv_id")), F.lit(False)))
        placed = written(placed.drop("of", "at", "over"), f"{folder}/{step}/placed")
        totals = placed.filter(F.col("below") | F.col("is_cut")).groupBy(*place_of, "cut") \
            .agg(F.sum("leaves").alias("t_leaves"), F.sum("saved").alias("t_saved"))
        # the nodes from the cut up to the top of its component
        path = few(totals).join(links, (F.col("conv_id") == F.col("cut.conv_id")) & F.col("depth").between(F.col("top_depth"), F.col("cut.depth"))) \
            .select(F.col("name").alias("conv_id"), "depth", "t_leaves", "t_saved", F.col("cut.weight").alias("t_weight"))
        gains = {f"more_{c}": F.col(f"more_{c}") + F.coalesce(f"t_{c}", F.lit(0)) - F.when(F.col("is_cut"), F.col(c)).otherwise(0)
                 for c in ("leaves", "saved")}
        nodes = placed.join(path, ["conv_id", "depth"], "left").withColumns(
            gains | {"weight": F.when(F.col("is_cut"), F.col("weight")).otherwise(F.col("weight") - F.coalesce("t_weight", F.lit(0))),
                     "top": F.when(F.col("below"), F.col("branch")).when(F.col("is_cut"), F.col("conv_id")).otherwise(F.col("top")),
                     "top_depth": F.when(F.col("below"), F.col("cut.depth") + 1).when(F.col("is_cut"), F.col("depth")).otherwise(F.col("top_depth"))}) \
            .drop("cut", "branch", "below", "is_cut", "t_leaves", "t_saved", "t_weight")
        nodes, step = written(nodes, f"{folder}/{step}/nodes"), step + 1


def digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's stretches of ids, joined by commas, as they stream by in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for *node, ids in zip(*(batch[c].to_pylist() for c in ("conv_id", "depth", "ids"))):
            if node == now:
                digest.update(b",")
            else:
                if now:
                    done.append((*now, digest.hexdigest()))
                now, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield as_batch(done)
    yield as_batch([(*now, digest.hexdigest())] if now else [])


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
                                      ["conv_id", "depth", "ends_sha256"])


def build_trie(turns: DataFrame, small: int = SMALL) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, depth, turn, chars``: depth 0 once for each
    conversation, then its turns numbered from 1, ``turn`` identifying what was
    said.  Columns: ``conv_id`` (smallest member) and ``depth``, which name the
    node; ``parent_conv_id``; ``n_convs`` that start with it; ``n_children``;
    ``n_leaves`` and ``saved_tokens`` of its subtree, where a node saves its last
    turn's characters for every member but one; ``ends_sha256`` of the members
    that end there.  No conversation, no row.
    """
    folder = run_dir(turns.sparkSession, "trie")
    named = written(name_nodes(key_prefixes(turns)), f"{folder}/named")
    above = named.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("up"))
    links = written(named.join(above, ["conv_id", "depth"], "left"), f"{folder}/links")

    nodes = links.filter(F.col("conv_id") == F.col("name")).select("conv_id", "depth", "up", "n_convs", "chars", "weight")
    children = nodes.filter("depth > 0").groupBy(F.col("up").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    root = nodes.filter("depth = 0").select(F.col("conv_id").alias("top"), F.lit(0).cast("long").alias("top_depth"))
    zero = F.lit(0).cast("long")
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children"]).join(F.broadcast(root)) \
        .withColumns({"leaves": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("chars"),
                      "more_leaves": zero, "more_saved": zero}).drop("chars")
    nodes = split_large(written(nodes, f"{folder}/nodes"), links.select("conv_id", "depth", "name", "up"), folder, small)
    blocks = max(1, nodes.count() // (4 * SMALL))
    sums = nodes.groupBy(F.pmod(F.hash("top", "top_depth"), F.lit(blocks))).applyInArrow(settle_block, nodes.schema)

    ends = links.filter(F.col("depth") == F.col("length")).select(
        F.struct("name", "depth").alias("tree"), F.col("conv_id").alias("rank"), F.lit("").alias("digest"), F.col("conv_id").alias("item"))
    stretches = place(ends, f"{folder}/ends").groupBy("tree", F.floor(F.col("position") / STRETCH).alias("stretch")) \
        .agg(F.array_join(F.sort_array(F.collect_list("item")).cast("array<string>"), ",").alias("ids"))
    digests = stretches.select(F.col("tree.name").alias("conv_id"), "tree.depth", "stretch", "ids").repartition("conv_id", "depth") \
        .sortWithinPartitions("conv_id", "depth", "stretch").select("conv_id", "depth", "ids") \
        .mapInArrow(digest_members, "conv_id long, depth long, ends_sha256 string")
    return sums.join(digests, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", F.col("up").alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaves") + F.col("more_leaves")).alias("n_leaves"), (F.col("saved") + F.col("more_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

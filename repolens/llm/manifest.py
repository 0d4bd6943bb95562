"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per partition value, whose roots are the leaves
of the dataset's tree.  A node is the digest of up to eight neighbours, so the
octal digits of a row's position name its ancestors.  A block of 512 leaves is
rolled up by grouping away one digit after another, each time nesting the
children in their parent; the nodes above the blocks are blocks of the next
pass.  Proofs come from one walk down the nested blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repolens.session import run_dir

DIGITS = 3
PATH = "array<struct<before:string,after:string>>"


def digest_of(*values: str) -> Column:
    """SHA-256 of columns as text; each counts with its length in bytes, a null as ``-``."""
    text = [F.col(v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def place(nodes: DataFrame, folder: str) -> DataFrame:
    """Add ``position`` within the ``tree`` by ``rank`` and digest, and the tree's number of ``levels``.

    Rows are sorted over ranges, and only the rows that a tree has in earlier
    ranges are added up, so no task holds a tree.  Equal rows stand side by side.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "rank", "digest"]
    nodes.repartitionByRange(parts, *order).sortWithinPartitions(*order) \
        .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = nodes.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("row", 33))
    whole = Window.partitionBy("tree")
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")) \
        .withColumn("before", F.sum("n").over(whole.orderBy("part")) - F.col("n")) \
        .withColumn("last", F.sum("n").over(whole) - 1)
    levels = F.when(F.col("last") == 0, 0).otherwise(F.length(F.conv(F.col("last").cast("string"), 10, 8)))
    runs = runs.select(F.col("tree").alias("of"), F.col("part").alias("in"), "first", "before", levels.alias("levels"))
    return rows.join(runs, (F.col("part") == F.col("in")) & F.col("tree").eqNullSafe(F.col("of"))) \
        .select("tree", (F.col("row") - F.col("first") + F.col("before")).alias("position"), "levels", "digest", "item")


def nest(nodes: DataFrame) -> DataFrame:
    """Group nodes into blocks, a digit of their position at a time; each block nests its descendants."""
    digits = [F.shiftright("position", 3 * i).bitwiseAND(7).alias(f"d{i}") for i in range(DIGITS)]
    block = F.shiftright("position", 3 * DIGITS).alias("block")
    rows = nodes.select("tree", "levels", block, *digits, "digest", F.col("item").alias("below")).repartition("tree", "block")
    for i in range(DIGITS):
        rows = rows.groupBy("tree", "levels", "block", *[f"d{j}" for j in range(i + 1, DIGITS)]) \
            .agg(F.sort_array(F.collect_list(F.struct(f"d{i}", "digest", "below"))).alias("below")) \
            .withColumn("digest", F.when(F.col("levels") > i, F.sha2(F.array_join("below.digest", ""), 256))
                        .otherwise(F.col("below")[0]["digest"]))
    return rows


def roll_up(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """Blocks of every pass from the leaves up; the last pass has one block a tree, with its root digest."""
    spark, passes = nodes.sparkSession, []
    while True:
        nest(nodes).write.parquet(f"{folder}/{len(passes)}")
        blocks = spark.read.parquet(f"{folder}/{len(passes)}")
        passes.append(blocks)
        if (blocks.agg(F.max("levels")).first()[0] or 0) <= DIGITS:
            return passes
        nodes = blocks.select("tree", F.col("block").alias("position"), F.greatest(F.col("levels") - DIGITS, F.lit(0)).alias("levels"),
                              "digest", F.col("block").alias("item"))


def walk(below: Column, path: Column, levels: Column, digit: int = DIGITS - 1) -> Column:
    """Every node at the bottom of a block with the digests beside its ancestors, nearest first."""
    def step(child: Column, i: Column) -> Column:
        beside = F.struct(F.array_join(F.slice(below["digest"], F.lit(1), i), "").alias("before"),
                          F.array_join(F.slice(below["digest"], i + 2, F.lit(8)), "").alias("after"))
        longer = F.when(levels > digit, F.concat(F.array(beside), path)).otherwise(path)
        if digit:
            return walk(child["below"], longer, levels, digit - 1)
        return F.array(F.struct(child["digest"].alias("digest"), child["below"].alias("item"), longer.alias("path")))

    return F.flatten(F.transform(below, step))


def prove(passes: list[DataFrame], roots: DataFrame) -> DataFrame:
    """``digest, item, path, root`` of every leaf; ``roots`` has ``tree, path, root`` of what lies above each tree.

    What lies above a block meets it by grouping, one row for each.
    """
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(passes):
        held = blocks.select("tree", "block", "levels", "below").unionByName(above, allowMissingColumns=True) \
            .groupBy("tree", "block").agg(*[F.any_value(c, F.lit(True)).alias(c) for c in ("levels", "below", "path", "root")])
        leaves = held.select("tree", "root", F.explode(walk(F.col("below"), F.col("path"), F.col("levels"))).alias("leaf")) \
            .select("tree", "root", "leaf.*")
        above = leaves.select("tree", F.col("item").alias("block"), "path", "root")
    return leaves.select("digest", "item", "path", "root")


def build_manifest(rows: DataFrame) -> DataFrame:
    """``digest, item, path, subroot, root`` for every row of ``tree, rank, digest, item``.

    ``tree`` is the partition value (null comes first), ``rank`` orders its rows
    (nulls first), ``digest`` is the row's own, ``item`` whatever should come
    back with it.  ``path`` lists, from the leaf up, the digests before and after
    the node in its run of eight.  Repeated rows are leaves of their own; an
    empty table gives no row.
    """
    folder = run_dir(rows.sparkSession, "manifest")
    inner = roll_up(place(rows, f"{folder}/rows"), f"{folder}/inner")
    tops = inner[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), "digest", F.struct(F.col("tree").alias("of")).alias("item"))
    outer = roll_up(place(tops, f"{folder}/tops"), f"{folder}/outer")
    start = outer[-1].select("tree", F.array().cast(PATH).alias("path"), F.struct(F.col("digest").alias("root")).alias("root"))
    roots = prove(outer, start).select(F.col("item.of").alias("tree"), "path",
                                       F.struct(F.col("digest").alias("subroot"), "root.root").alias("root"))
    return prove(inner, roots).select("digest", "item", "path", "root.*")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its path lead to."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def audit_copy(documents: DataFrame) -> DataFrame:
    """Prove every row of ``documents`` and check a copy of its text against the manifest.

    ``documents`` has ``doc_id, source, lang, n_chars, text`` and ``copy``, the
    text as the copy holds it.  Languages are the trees.  ``folded_root`` is
    where the copy leads; ``verified`` says whether that is the root.
    """
    fields = ["doc_id", "source", "lang", "n_chars"]
    rows = documents.select(F.col("lang").alias("tree"), F.col("doc_id").alias("rank"), digest_of(*fields, "text").alias("digest"),
                            F.struct("doc_id", digest_of(*fields, "copy").alias("copy")).alias("item"))
    return build_manifest(rows).select(
        "item.doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join(F.transform("path", lambda p: F.concat(p["before"], p["after"])), ""), 256).alias("proof_sha256"),
        fold(F.col("item.copy"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))

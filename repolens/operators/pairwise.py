"""Blocked pairwise distances without materialising pairs.

Exact silhouette and DBSCAN neighbourhoods need distances between points.
Points are hashed into blocks of bounded size; every (query block,
reference block) pair meets in one ``cogroup`` task, which computes the
distance matrix of the two blocks with NumPy and returns only per-point
summaries (sums per cluster, neighbour counts, local components).  No row
per pair is ever emitted, and no task holds more than two blocks.

Sums of distances go through small tiles that stay in the processor's cache,
and blocks grow with the table, so each row is sent to a few dozen tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.operators.ranking import global_position


def block_count(n: int, block_size: int) -> int:
    return max(1, math.ceil(n / block_size))


def _with_blocks(df: DataFrame, id_col: str, own: str, other: str, own_n: int, other_n: int) -> DataFrame:
    """Tag each row with its own block and replicate it to every block of the other side."""
    return df.withColumn(own, F.pmod(F.xxhash64(F.col(id_col)), F.lit(own_n)).cast("int")) \
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_n - 1))))


def block_pairs(queries: DataFrame, refs: DataFrame, id_col: str, n_queries: int, n_refs: int,
                fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
                block_size: int = 2048) -> DataFrame:
    """Run ``fn(query_block, ref_block)`` once per pair of blocks.

    ``queries`` and ``refs`` are DataFrames whose first column is the id.
    Each query row is replicated to every reference block and each
    reference row to every query block, so the data moved is about
    ``n_queries * n_ref_blocks + n_refs * n_query_blocks`` rows.
    """
    bq, br = block_count(n_queries, block_size), block_count(n_refs, block_size)
    # Fresh projections: both sides often derive from one plan.
    queries = queries.select(*[F.col(f"`{c}`").alias(c) for c in queries.columns])
    refs = refs.select(*[F.col(f"`{c}`").alias(c) for c in refs.columns])
    q = _with_blocks(queries, id_col, "_qb", "_rb", bq, br)
    r = _with_blocks(refs, id_col, "_rb", "_qb", br, bq)
    return q.groupBy("_qb", "_rb").cogroup(r.groupBy("_qb", "_rb")).applyInPandas(fn, schema)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distance matrix, clipped at 0 against rounding."""
    sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * a @ b.T
    return np.sqrt(np.maximum(sq, 0.0))


def within(a: np.ndarray, b: np.ndarray, eps: float, portion: int = 1 << 18) -> np.ndarray:
    """Which rows of ``a`` and ``b`` are at most ``eps`` apart.

    Pairs too close to ``eps`` for the rounding of :func:`square_tiles` are
    decided by subtracting the rows.
    """
    near = np.zeros((len(a), len(b)), dtype=bool)
    largest = max(np.abs(a).max(initial=0.0), np.abs(b).max(initial=0.0), eps)
    unsure = 1e-13 * a.shape[1] * largest**2
    for i, j, tile in square_tiles(a, b):
        part = near[i, j]
        np.less_equal(tile, eps * eps + unsure, out=part)
        x, y = np.nonzero(part & (tile >= eps * eps - unsure))
        for k in range(0, len(x), portion):
            at, other = x[k:k + portion], y[k:k + portion]
            part[at, other] = np.sqrt(((a[i][at] - b[j][other]) ** 2).sum(1)) <= eps
    return near


def block_rows(n: int) -> int:
    """Rows of a block for sums over ``n`` rows: 24 blocks, but none under 2,048 or over 65,536 rows."""
    return min(max(math.ceil(n / 24), 2048), 65536)


def square_tiles(a: np.ndarray, b: np.ndarray, height: int = 128, width: int = 512) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Squared distances between the rows of ``a`` and ``b`` in tiles, row by row of tiles; each tile is overwritten by the next."""
    left = np.column_stack([a, (a * a).sum(1), np.ones(len(a))])
    right = np.column_stack([-2.0 * b, np.ones(len(b)), (b * b).sum(1)])
    columns = [(slice(j, j + width), np.ascontiguousarray(right[j:j + width].T)) for j in range(0, len(b), width)]
    space = np.empty(height * width)
    for i in range(0, len(a), height):
        rows = left[i:i + height]
        for at, column in columns:
            tile = space[:len(rows) * column.shape[1]].reshape(len(rows), -1)
            np.matmul(rows, column, out=tile)
            yield slice(i, i + height), at, tile


def distance_tiles(a: np.ndarray, b: np.ndarray, height: int = 128, width: int = 512) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """The tiles of :func:`square_tiles` as distances, clipped at 0 against rounding."""
    for i, j, tile in square_tiles(a, b, height, width):
        np.sqrt(np.maximum(tile, 0.0, out=tile), out=tile)
        yield i, j, tile


def _meet(queries: DataFrame, refs: DataFrame, q: Column, r: Column, blocks: int, pairs: int, fn, schema: str) -> DataFrame:
    """Run ``fn`` for each pair of blocks; ``q`` lists the blocks that a reference row meets, ``r`` those of a query row."""
    def sent(rows: DataFrame, own: str, other: str, met: Column) -> DataFrame:
        # new columns: both sides often derive from one plan
        tagged = rows.select(*[F.col(c).alias(c) for c in rows.columns]).withColumn(other, F.explode(met)).withColumnRenamed("_block", own)
        return tagged.withColumn("_pair", F.col("_q") * blocks + F.col("_r")).repartition(min(pairs, 4096), "_pair")

    return sent(queries, "_q", "_r", r).groupBy("_pair").cogroup(sent(refs, "_r", "_q", q).groupBy("_pair")).applyInPandas(fn, schema)


def group_sums(points: DataFrame, cols: Sequence[str], groups: Sequence[tuple[str, int]], n: int,
               queries: DataFrame | None = None, n_queries: int = 0, block_size: int | None = None) -> DataFrame:
    """Sum of distances from each point to the rows of each of a few groups: ``_key, _s0, _s1, ...``.

    A group is a label column and a label.  Points have a unique ``_key`` and
    stand for ``_weight`` rows each.  Without ``queries`` every pair of blocks
    meets once and serves the points of both.
    """
    cols, labels = list(cols), list(dict.fromkeys(c for c, _ in groups))
    size = block_size or block_rows(n)
    blocks = block_count(n, size)
    sums, symmetric = [f"_s{i}" for i in range(len(groups))], queries is None

    def members(rows: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.where(rows[c] == label, rows["_weight"], 0.0) for c, label in groups])

    def fn(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        if qp.empty or rp.empty:
            return pd.DataFrame({"_key": pd.Series(dtype="int64"), **{s: pd.Series(dtype="float64") for s in sums}})
        both = symmetric and qp["_q"].iloc[0] != rp["_r"].iloc[0]
        there, back = np.zeros((len(qp), len(sums))), np.zeros((len(sums), len(rp)))
        of_refs, of_queries = members(rp), np.ascontiguousarray(members(qp).T) if both else None
        for i, j, tile in distance_tiles(qp[cols].to_numpy(float), rp[cols].to_numpy(float)):
            there[i] += tile @ of_refs[j]
            if both:
                back[:, j] += of_queries[:, i] @ tile
        keys, found = qp["_key"].to_numpy(), there
        if both:
            keys, found = np.concatenate([keys, rp["_key"].to_numpy()]), np.concatenate([there, back.T])
        return pd.DataFrame({"_key": keys, **{s: found[:, i] for i, s in enumerate(sums)}})

    def placed(rows: DataFrame, count: int) -> DataFrame:
        return rows.select("_key", "_weight", *labels, *cols, F.pmod(F.xxhash64("_key"), F.lit(count)).cast("int").alias("_block"))

    schema = ", ".join(["_key long", *[f"{s} double" for s in sums]])
    refs = placed(points, blocks)
    if queries is None:
        met = _meet(placed(points, blocks), refs, F.sequence(F.lit(0), "_block"), F.sequence("_block", F.lit(blocks - 1)),
                    blocks, blocks * (blocks + 1) // 2, fn, schema)
    else:
        own = block_count(n_queries, size)
        met = _meet(placed(queries, own), refs, F.sequence(F.lit(0), F.lit(own - 1)), F.sequence(F.lit(0), F.lit(blocks - 1)),
                    blocks, own * blocks, fn, schema)
    return met.groupBy("_key").agg(*[F.sum(s).alias(s) for s in sums])


def nearest_group_sums(points: DataFrame, cols: Sequence[str], label: str, n: int, queries: DataFrame | None = None,
                       n_queries: int = 0, block_size: int | None = None) -> DataFrame:
    """Sums of distances from each point to its own group and to those that may be the nearest other, of any number of groups.

    Output ``_key, label, mine, size, dsum``.  Blocks follow the
    labels, so most groups lie within one block; of these a block reports
    only the point's own and the nearest other.
    """
    cols = list(cols)
    size = block_size or block_rows(n)
    totals = points.groupBy(label).agg(F.sum("_weight").alias("_size"))
    kept = ["_key", "_weight", F.col(label).alias("_label"), *cols]

    def placed(rows: DataFrame) -> DataFrame:
        found = global_position(rows.select(*kept), ["_label", "_key"])
        return found.withColumn("_block", F.floor(F.col("position") / size).cast("int")).drop("position")

    def fn(qp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"_key": pd.Series(dtype="int64"), "label": pd.Series(dtype="int64"),
                             "mine": pd.Series(dtype="bool"), "size": pd.Series(dtype="int64"), "dsum": pd.Series(dtype="float64")})]
        if qp.empty or rp.empty:
            return out[0]
        rp = rp.sort_values("_label")
        labels, first, code = np.unique(rp["_label"].to_numpy(), return_index=True, return_inverse=True)
        weight, sizes = rp["_weight"].to_numpy(float), rp["_size"].to_numpy()[first]
        whole = np.bincount(code, weight) == sizes
        keys, own = qp["_key"].to_numpy(), qp["_label"].to_numpy()

        def report(i: slice, sums: np.ndarray) -> None:
            mine = labels[None, :] == own[i, None]
            means = np.where(whole & ~mine, sums / sizes, np.inf)
            nearest = means.argmin(1)
            told = mine | ~whole
            told[np.arange(len(told)), nearest] |= np.isfinite(means.min(1))
            at, group = np.nonzero(told)
            out.append(pd.DataFrame({"_key": keys[i][at], "label": labels[group], "mine": mine[at, group],
                                     "size": sizes[group], "dsum": sums[at, group]}))

        current, sums = None, None
        for i, j, tile in distance_tiles(qp[cols].to_numpy(float), rp[cols].to_numpy(float), width=2048):
            if i != current:
                if current is not None:
                    report(current, sums)
                current, sums = i, np.zeros((len(tile), len(labels)))
            here, starts = np.unique(code[j], return_index=True)
            sums[:, here] += np.add.reduceat(tile * weight[j], starts, axis=1)
        report(current, sums)
        return pd.concat(out, ignore_index=True)

    blocks, own = block_count(n, size), block_count(n if queries is None else n_queries, size)
    refs = placed(points).join(totals.withColumnRenamed(label, "_label"), "_label")
    met = _meet(placed(points if queries is None else queries), refs, F.sequence(F.lit(0), F.lit(own - 1)),
                F.sequence(F.lit(0), F.lit(blocks - 1)), blocks, own * blocks, fn,
                "_key long, label long, mine boolean, size long, dsum double")
    return met.groupBy("_key", "label", "mine", "size").agg(F.sum("dsum").alias("dsum"))

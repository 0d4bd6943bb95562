"""Exact top-k inner products over a bit-sliced index.

A block of vectors is stored as bitmaps: one per component and binary digit,
with a bit for each row.  A query adds the slices, shifted by the digits of its
own components, with carry-save adders on whole bitmaps.  The sums' slices,
read from the most significant one down, leave the k best rows and the ties at
the boundary, which go to the smaller ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.sources.tables import read_table

BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096
LARGEST = 1 << 61  # quantised components saturate here, so differences stay within 64 bits
MOST = (1 << 63) - 1  # scores saturate here


class BitSlices:
    """Bitmaps (Python integers) of each component's digits; bit ``i`` stands for row ``i``."""

    def __init__(self, rows: np.ndarray):
        self.n, self.all = len(rows), (1 << len(rows)) - 1
        self.slices: list[list[int]] = []
        for column in (rows - rows.min(0)).T if len(rows) else []:
            self.slices.append([int.from_bytes(np.packbits((column >> j & 1).astype(bool), bitorder="little").tobytes(), "little")
                                for j in range(int(column.max()).bit_length())])

    def sums(self, query: list[int]) -> list[int]:
        """Slices of every row's inner product with the query, less a constant, lowest first.

        A negative component takes the complement of the slices, which adds a constant too.
        """
        columns: list[list[int]] = []
        for weight, slices in zip(query, self.slices):
            if weight < 0:
                slices = [self.all ^ s for s in slices]
            digits = abs(weight)
            for k in range(digits.bit_length()):
                if digits >> k & 1:
                    while len(columns) < k + len(slices):
                        columns.append([])
                    for j, s in enumerate(slices):
                        columns[k + j].append(s)
        out = []
        for at, column in enumerate(columns):  # the list grows while carries arise
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                c = column.pop() if column else 0
                odd = a ^ b
                column.append(odd ^ c)
                if carry := a & b | odd & c:
                    if at + 1 == len(columns):
                        columns.append([])
                    columns[at + 1].append(carry)
            out.append(column[0] if column else 0)
        return out

    def top(self, query: list[int], k: int, without: int = 0) -> list[int]:
        """Rows of the ``k`` largest inner products; of equal ones the lowest rows. ``without``: rows left out."""
        sure, tied = 0, self.all & ~without
        for s in reversed(self.sums(query)):
            high = tied & s
            size = (sure | high).bit_count()
            if size > k:
                tied = high
            else:
                sure, tied = sure | high, tied ^ high
                if size == k:
                    tied = 0
                    break
        rows = []
        for found in (sure, tied):
            while found and len(rows) < k:
                low = found & -found
                rows.append(low.bit_length() - 1)
                found ^= low
        return rows


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), max(1, int(sizes.max(initial=0)))), np.int64)
    flat = lists.flatten().to_numpy()
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def inner_products(rows: np.ndarray, query: np.ndarray) -> list[int]:
    """Exact inner products, in Python integers where 64 bits may not hold them."""
    if float(np.abs(rows).max(initial=0)) * float(np.abs(query).max(initial=0)) * len(query) >= 2.0**62:
        rows, query = rows.astype(object), query.astype(object)
    return [max(-MOST - 1, min(MOST, s)) for s in (rows @ query).tolist()]


def search_cell(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(queries):
            rows = rows.sort_by("vec_id")
            ids, own = rows["vec_id"].to_numpy(), queries["query_id"].to_pylist()
            data, asked = matrix(rows["vector"]), matrix(queries["vector"])
            width = min(data.shape[1], asked.shape[1])
            data, asked = data[:, :width], asked[:, :width]
            index = BitSlices(data)
            for query_id, query in zip(own, asked):
                low, high = np.searchsorted(ids, [query_id, query_id + 1])
                top = index.top(query.tolist(), k, (1 << int(high)) - (1 << int(low)))
                found += zip([query_id] * len(top), ids[top].tolist(), inner_products(data[top], query))
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({c: pa.array(v, pa.int64()) for c, v in zip(("query_id", "vec_id", "score"), columns)})

    return search


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of largest inner product for each query: ``query_id, rank, vec_id, score``.

    Scores beyond a 64-bit integer count as its largest or smallest value.  An id
    that is asked several times gets one answer, for its smallest vector.

    Both tables have ``vec_id`` and an integer array ``vector``.  A query never
    finds its own id; equal scores go to the smaller id; shorter vectors are
    filled up with zeros.  Queries meet the rows in cells of bounded size, and
    each cell returns at most ``k`` rows a query.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = -(-max(1, vectors.count()) // BLOCK_ROWS)
    groups = -(-max(1, queries.count()) // QUERY_ROWS)
    number = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = vectors.select("vec_id", "vector", number(blocks, 1).alias("block"), every(groups).alias("group"))
    asked = queries.select(F.col("vec_id").alias("query_id"), "vector", number(groups, 2).alias("group"), every(blocks).alias("block"))
    found = rows.groupBy("block", "group").cogroup(asked.groupBy("block", "group")) \
        .applyInArrow(search_cell(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: ``floor(scale * x)`` of each component.

    Vectors that are null or hold a null, NaN or infinite component are left out.
    """
    finite = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    step = lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST))))
    return embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite)) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", step).alias("vector"))


def nearest_vectors(spark, base_dir: str) -> DataFrame:
    """Ten best matches among all embeddings for each one whose id is divisible by 100."""
    vectors = quantise(read_table(spark, base_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter("vec_id % 100 = 0"))

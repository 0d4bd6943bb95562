"""Packing of documents into training sequences of several permitted lengths.

Each sequence takes the longest waiting piece, then whichever piece leaves the
least room, until none fits.  This is tried at every permitted length that
could be the best, and the one with the least cost for each token it holds is kept.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.token_files import ROWS, ChunkIds
from repolens.llm.wordpieces import default_vocabulary
from repolens.sources.tables import read_table

SCHEMA = ("doc_id long, start long, n_tokens long, sequence string, position long, capacity long")


def sequence_cost(length: int, attention: float = 1 / 16384) -> float:
    """Relative compute of one sequence: linear layers plus attention, which grows with the square."""
    return length * (1 + length * attention)


def fill(room: int, left: dict[int, int], waiting: int) -> list[tuple[int, int]]:
    """Sizes and numbers of the pieces that fill ``room``, longest first.

    ``left`` counts the pieces of each size; ``waiting`` has a bit set for each size left.
    """
    taken = []
    while waiting := waiting & ((2 << room) - 1):
        size = waiting.bit_length() - 1
        n = min(left[size], room // size)
        taken.append((size, n))
        room -= n * size
        waiting ^= 1 << size
    return taken


def pack(sizes: Sequence[int], capacities: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence number and position of each size, and each sequence's capacity.

    Sizes are positive and none exceeds the largest capacity.
    """
    capacities = sorted(capacities)
    sizes = np.asarray(sizes, dtype=np.int64)
    order = np.argsort(sizes, kind="stable")
    distinct, first, counts = (a.tolist() for a in np.unique(sizes[order], return_index=True, return_counts=True))
    left, after = dict(zip(distinct, counts)), dict(zip(distinct, first))
    waiting = sum(1 << size for size in distinct)
    runs: list[tuple[int, int, int, int, int]] = []  # first place in order, number, size, sequence, position
    final: list[int] = []
    while waiting:
        least, chosen, length = float("inf"), [], 0
        for c in capacities[bisect_left(capacities, waiting.bit_length() - 1):]:
            if sequence_cost(c) / c >= least:  # even a full sequence would cost more, and so would longer ones
                break
            taken = fill(c, left, waiting)
            used = sum(size * n for size, n in taken)
            needed = capacities[bisect_left(capacities, used)]
            if sequence_cost(needed) / used < least:
                least, chosen, length = sequence_cost(needed) / used, taken, needed
        position = 0
        for size, n in chosen:
            runs.append((after[size], n, size, len(final), position))
            position += size * n
            after[size] += n
            left[size] -= n
            if not left[size]:
                waiting ^= 1 << size
        final.append(length)
    owner, position = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    start, number, size, sequence, offset = np.array(runs, np.int64).reshape(-1, 5).T
    nth = np.arange(len(sizes)) - np.repeat(np.cumsum(number) - number, number)
    rows = order[np.repeat(start, number) + nth]
    owner[rows], position[rows] = np.repeat(sequence, number), np.repeat(offset, number) + nth * np.repeat(size, number)
    return owner, position, np.array(final, np.int64)


def pack_documents(lengths: DataFrame, capacities: Sequence[int] = (512, 1024, 2048, 4096, 8192),
                   per_shard: int = 20_000) -> DataFrame:
    """Place every document's tokens; ``lengths`` has ``doc_id`` and ``n_tokens``.

    Returns a row per piece: ``doc_id, start`` (first token within the
    document), ``n_tokens, sequence, position`` (within the sequence) and
    ``capacity``.  Documents longer than the largest capacity are cut into
    pieces; documents of null or no length take no room and get no row.
    Shards of about ``per_shard`` documents are packed independently, which
    costs at most a few partly filled sequences each.
    """
    largest = max(capacities)
    shards = max(1, -(-lengths.count() // per_shard))
    rows = lengths.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("n_tokens").cast("long"), F.lit(0)).alias("n_tokens"),
        F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(shards)).alias("shard"))

    def place(key, docs):
        # dropped here, as a filter on the column would have Spark count the tokens of every text twice
        docs = docs[docs["n_tokens"] > 0].sort_values(["n_tokens", "doc_id"], ascending=[False, True])
        n = docs["n_tokens"].to_numpy()
        parts = -(-n // largest)
        doc = np.repeat(np.arange(len(n)), parts)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * largest
        sizes = np.minimum(n[doc] - start, largest)
        owner, position, final = pack(sizes, capacities)
        return pd.DataFrame({"doc_id": docs["doc_id"].to_numpy()[doc], "start": start, "n_tokens": sizes,
                             "sequence": [f"{key[0]}-{s}" for s in owner], "position": position,
                             "capacity": final[owner]})

    return rows.groupBy("shard").applyInPandas(place, SCHEMA)


def token_count(vocabulary: str, text: str | Column = "text") -> Column:
    """Number of token ids of a whole text, as token files hold them (0 for null or empty)."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = ChunkIds(vocabulary)
        for texts in batches:
            yield pa.array(np.concatenate([[], *(chunks.count(texts[at:at + ROWS]) for at in range(0, len(texts), ROWS))]), pa.int64())

    return count(text)


def packed_sequences(spark, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack every document by its number of token ids and one end mark."""
    return pack_texts(read_table(spark, base_dir, "documents"), vocabulary)


def pack_texts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack documents (``doc_id, text``) by the ids that the vocabulary's tokenizer gives them, so no sequence overflows.

    Null and empty texts hold just the end mark.
    """
    counted = documents.select("doc_id", (token_count(vocabulary or default_vocabulary()) + 1).alias("n_tokens"))
    return pack_documents(counted)

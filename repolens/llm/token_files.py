"""Token-id files: a corpus as coded blocks of ids, in the order of document ids.

A file set is a folder of Parquet part files whose rows are blocks: the ids of
the documents a block holds, their lengths, and the range-coded token ids
(:mod:`repolens.llm.range_coder`).  Blocks are read independently.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolens.llm.ordering import id_bounds, range_of
from repolens.llm.range_coder import decode_block, encode_block
from repolens.llm.wordpieces import byte_symbols, default_vocabulary
from repolens.session import run_dir
from repolens.sources.tables import read_table

BEYOND_LATIN = re.compile("[^\x00-\xff]")
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: Documents encoded together.
ROWS = 4_000
BLOCK_TOKENS = 1_000_000
SCHEMA = "part int, block int, doc_ids array<long>, lengths array<long>, codes binary"


def join_chunks(coded: list[bytes], places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after another, and how many each has, from the ids of each distinct chunk, the chunks' places and the texts' starts."""
    sizes = np.fromiter(map(len, coded), np.int64) // 4
    first, size = (np.cumsum(sizes) - sizes)[places], sizes[places]
    ends = np.concatenate([[0], np.cumsum(size)])
    ids = np.frombuffer(b"".join(coded), "<u4")[np.repeat(first - ends[:-1], size) + np.arange(ends[-1])]
    return ids, np.diff(ends[starts])


class ChunkIds(dict):
    """Token ids, as little-endian 32-bit integers, of each blank-separated chunk met so far, of which about ``most`` are kept.

    The vocabulary never joins text across blanks, so a text's ids are those of
    its chunks in a row.  Names of special tokens are ordinary text here.  Most
    chunks are a word of Latin letters with marks behind it: their words go
    straight to the tokenizer's merges, all in one text, and the ids that end a
    word part them again.  Other chunks pass through the whole tokenizer.
    """

    def __init__(self, vocabulary: str, most: int = 200_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer, self.most, self.older = Tokenizer.from_file(vocabulary), most, {}
        self.tokenizer.encode_special_tokens = True
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.symbols = {b: s for b, s in enumerate(byte_symbols()) if b != ord(" ")}
        closing = [i for piece, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if piece.endswith("</w>")]
        self.closes = np.zeros(self.tokenizer.get_vocab_size() + 1, bool)
        self.closes[closing] = True

    def learn_words(self, words: list[str]) -> None:
        """Remember words of Latin letters."""
        for at in range(0, len(words), 2_000):
            some = words[at:at + 2_000]
            spelled = " ".join(some).lower().encode().decode("latin-1").translate(self.symbols)
            ids = np.array(self.merges.encode_batch_fast([spelled], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.closes[ids]) + 4).tolist()
            if len(ends) != len(some):
                raise ValueError("only vocabularies that mark the last piece of a word are supported")
            self.update(zip(some, map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))))

    def learn_others(self, chunks: list[str]) -> None:
        for chunk, found in zip(chunks, self.tokenizer.encode_batch(chunks, add_special_tokens=False)):
            self[chunk] = np.array(found.ids, "<u4").tobytes()

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of ``chunks``."""
        new = chunks.difference(self)
        if len(self) + len(new) > self.most // 2:
            self.older, new = dict(self), chunks
            self.clear()
        known = new.intersection(self.older)
        self.update(zip(known, map(self.older.__getitem__, known)))
        new = new - known
        words = set(filter(str.isalpha, new))
        marked = {chunk: chunk.rstrip(MARKS) for chunk in new - words}
        words.update(filter(str.isalpha, marked.values()))
        if BEYOND_LATIN.search(" ".join(words)):
            words.difference_update(list(filter(BEYOND_LATIN.search, words)))
        self.learn_words(list(words.difference(self)))
        marked = {chunk: word for chunk, word in marked.items() if word in words}
        self.learn_others(list({c[len(w):] for c, w in marked.items()}.union(new.difference(words, marked)).difference(self)))
        self.update((chunk, self[word] + self[chunk[len(word):]]) for chunk, word in marked.items())

    def look_up(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Ids of each distinct chunk, which of them stands at each place, and where each text begins."""
        split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
        places = split.flatten().dictionary_encode()
        chunks = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(set(chunks))
        return list(map(self.__getitem__, chunks)), places.indices.to_numpy(), split.offsets.to_numpy()

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text; null counts as empty."""
        coded, places, starts = self.look_up(texts)
        sizes = np.fromiter(map(len, coded), np.int64) // 4
        return np.diff(np.concatenate([[0], np.cumsum(sizes[places])])[starts])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each has; null counts as empty."""
        return join_chunks(*self.look_up(texts))


@lru_cache(maxsize=1)
def remembered_chunks(vocabulary: str) -> ChunkIds:
    """The chunks of a Python worker, which go on from task to task."""
    return ChunkIds(vocabulary)


def encode_documents(vocabulary: str, end: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, docs, lengths, held, part, number = [], [], [], 0, None, 0
        chunks = remembered_chunks(vocabulary)

        def block() -> pa.RecordBatch:
            code = encode_block(np.concatenate(ids))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
                 pa.array([lengths], pa.list_(pa.int64())), pa.array([code], pa.binary())],
                ["part", "block", "doc_ids", "lengths", "codes"])

        for batch in (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS)):
            found, sizes = chunks.encode(batch["text"])
            closed = np.insert(found, np.cumsum(sizes), end)
            ends = np.cumsum(sizes + 1).tolist()
            for at, doc_id, first, last in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), [0, *ends], ends):
                if docs and (at != part or held >= BLOCK_TOKENS):
                    yield block()
                    ids, docs, lengths, held, number = [], [], [], 0, number + 1 if at == part else 0
                part = at
                ids.append(closed[first:last])
                docs.append(doc_id)
                lengths.append(last - first)
                held += last - first
        if docs:
            yield block()

    return encode


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end: int = 1, parts: int | None = None) -> None:
    """Write the token ids of ``documents`` (``doc_id, text``) to a new folder, by ascending id.

    ``vocabulary`` is a file of the ``tokenizers`` library that every executor
    can open.  Each document is closed by the id ``end``; null counts as empty.
    """
    parts = parts or 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    documents.select(range_of(id_bounds(documents, parts)).alias("part"), "doc_id", "text") \
        .repartition(parts, "part").sortWithinPartitions("part", "doc_id") \
        .mapInArrow(encode_documents(vocabulary, end), SCHEMA).write.parquet(path)


def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = decode_block(row["codes"]).astype("<u4")
            lengths = np.array(row["lengths"], np.int64)
            starts = np.cumsum(lengths) - lengths
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts), pa.array(lengths),
                 pa.array([ids[a:a + n].tobytes() for a, n in zip(starts, lengths)], pa.binary())],
                ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: ids as little-endian 32-bit integers, ``start`` the ids before the document."""
    blocks = spark.read.parquet(path).withColumn("size", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))
    totals = {r["part"]: r["size"] for r in blocks.groupBy("part").agg(F.sum("size").alias("size")).collect()}
    before, offsets = 0, []
    for part in sorted(totals):  # one entry per written range, not per block or document
        offsets.append((part, before))
        before += totals[part]
    starts = spark.createDataFrame(offsets, "part int, before long")
    earlier = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("part", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("within")) \
        .join(F.broadcast(starts), "part").select("part", "block", (F.col("before") + F.col("within")).alias("first"))
    return blocks.join(sizes, ["part", "block"]).select("doc_ids", "lengths", "codes", "first") \
        .mapInArrow(decode_documents, "doc_id long, start long, n_tokens long, ids binary")


def coded_documents(spark, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document's token ids, read the files back and return each one's place and checksum."""
    path = run_dir(spark, "token-ids")
    write_token_files(read_table(spark, base_dir, "documents"), path, vocabulary or default_vocabulary())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

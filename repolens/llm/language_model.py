"""Language-model scores by prediction by partial matching (PPM).

A trie of byte contexts, five bytes deep, is learned from the training part of
the corpus.  Each byte is predicted by the longest context that was seen; when
it never followed that context, the model pays for an escape and tries the
next shorter one, leaving out the bytes already ruled out.  The code lengths of
a document add up to the log probability of its text.

The trie is as large as the corpus makes it, so no task holds all of it.
Documents are dealt into blocks; each block lists the contexts and words it
holds, Spark sums and joins them, and every block gets back just its own part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.sampling import in_fold
from repolens.session import run_dir
from repolens.sources.tables import read_table

ORDER = 5          # bytes of context
BITS = 9           # per symbol: 0 before the text, 1 to 256 the bytes, 257 the end
END = 257
ALPHABET = 257     # symbols that can be predicted: every byte and the end
SLOTS = 21         # bits of the hash table that scores contexts
COUNT_SLOTS = 19   # bits of the one that counts them, small enough for a core's cache
CACHE_BATCH = 250_000  # bytes of text whose contexts are built at once, few enough for a core's cache
COUNT_BATCHES = 16     # such batches whose contexts are counted at once


def canonical(text: str | None) -> list[bytes]:
    """Words of a text: A-Z in lower case, cut at ASCII blanks."""
    return (text or "").encode("utf-8", "replace").lower().split()


def context_codes(texts: list[bytes]) -> np.ndarray:
    """Each symbol of each text, with the five before it, packed into one integer; an end follows each text."""
    gap = np.zeros(ORDER, np.int64)
    parts = []
    for t in texts:
        parts += [gap, np.frombuffer(t, np.uint8).astype(np.int64) + 1, np.array([END])]
    symbols = np.concatenate(parts)
    codes = symbols[ORDER:].copy()
    for i in range(1, ORDER + 1):
        codes |= symbols[ORDER - i:len(symbols) - i] << (BITS * i)
    return codes[symbols[ORDER:] > 0]


def slots(codes: np.ndarray, turn: int = 0, bits: int = SLOTS) -> np.ndarray:
    return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15 + 2 * turn * 0x632BE59BD9B4E019 & (1 << 64) - 1)
            >> np.uint64(64 - bits)).astype(np.int64)


def count_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and how often each occurs.

    Codes are counted in a hash table; those that lose their slot to another
    code take another turn, and the last few are sorted.
    """
    found, counts, turn = [], [], 0
    while len(codes) > 50_000:
        at, table = slots(codes, turn, COUNT_SLOTS), np.empty(1 << COUNT_SLOTS, np.int64)
        table[at] = codes
        held = table[at] == codes
        n = np.bincount(at[held], minlength=1 << COUNT_SLOTS)
        filled = np.flatnonzero(n)
        found.append(table[filled])
        counts.append(n[filled])
        codes, turn = codes[~held], turn + 1
    rest, rest_counts = np.unique(codes, return_counts=True)
    return np.concatenate([*found, rest]), np.concatenate([*counts, rest_counts])


class CodeValues:
    """Values of integer codes, looked up for many codes at once."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        self.table, self.value = np.full(1 << SLOTS, -1), np.zeros(1 << SLOTS, values.dtype)
        order = np.argsort(values)  # of codes that share a slot the likeliest, written last, keeps it
        codes, values = codes[order], values[order]
        at = slots(codes)
        self.table[at] = codes
        held = self.table[at] == codes
        self.value[at[held]] = values[held]
        order = np.argsort(codes[~held])
        self.rest, self.rest_values = codes[~held][order], values[~held][order]

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        at = slots(codes)
        out, other = self.value[at], self.table[at] != codes
        if other.any():
            out[other] = self.rest_values[np.searchsorted(self.rest, codes[other])]
        return out


def word_key(word: bytes) -> int:
    """Negative 63-bit hash of a word, apart from context codes, which are not negative."""
    return -1 - (xxhash.xxh3_64_intdigest(word) >> 1)


END_KEY = word_key(b"\x00 end of text")


class BlockKeys:
    """Contexts and words of one block: what the training documents hold, and what the others do."""

    def __init__(self):
        self.words = {True: Counter(), False: Counter()}
        self.documents = {True: 0, False: 0}
        self.contexts = {True: [], False: []}

    def add(self, texts: list[str | None], learn: bool) -> None:
        joined, size, codes = [], 0, []
        self.documents[learn] += len(texts)
        for n, text in enumerate(texts, 1):
            tokens = canonical(text)
            self.words[learn].update(tokens)
            joined.append(b" ".join(tokens))
            size += len(joined[-1])
            if size > CACHE_BATCH or n == len(texts):
                codes.append(context_codes(joined))
                joined, size = [], 0
            if len(codes) > COUNT_BATCHES or n == len(texts):
                self.contexts[learn].append(count_codes(np.concatenate(codes)))
                codes = []

    def table(self, block: int) -> pa.RecordBatch:
        """``block, key, n``: each key once, ``n`` from the training documents alone."""
        words = self.words[False].keys() - self.words[True].keys()
        keys = [np.array([END_KEY, *map(word_key, self.words[True]), *map(word_key, words)])]
        counts = [np.array([self.documents[True], *self.words[True].values(), *[0] * len(words)])]
        parts = [(c, n * learn) for learn, found in self.contexts.items() for c, n in found]
        codes, inverse = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        keys.append(codes)
        counts.append(np.bincount(inverse, np.concatenate([n for _, n in parts])).astype(np.int64))
        keys = np.concatenate(keys)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), block, np.int32)), pa.array(keys),
                                           pa.array(np.concatenate(counts))], ["block", "key", "n"])


def list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the keys of each block; a block that ends inside a task's input is sent on at once."""
    found, at = None, None
    for batch in batches:
        blocks = batch["block"].to_numpy()
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        for block in dict.fromkeys(blocks.tolist()):
            if block != at and found:
                yield found.table(at)
            found, at = (found, at) if block == at else (BlockKeys(), block)
            for learn in (True, False):
                rows = np.flatnonzero((blocks == block) & (held_out != learn))
                if len(rows):
                    found.add(batch["text"].take(pa.array(rows)).to_pylist(), learn)
    if found:
        yield found.table(at)


def code_lengths(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last symbol of each code, given the others.

    ``codes`` are distinct and complete for each context of two bytes that they
    hold; ``counts`` are their training counts (0 if only scored).  ``pairs``
    has the corpus counts of each symbol (column) after each other one (row),
    for the two shortest contexts.  Where ``kinds`` symbols not yet ruled out
    share ``places``, one seen ``n`` times gets ``(2n - 1) / 2 places`` and the
    escape ``kinds / 2 places``.
    """
    last, before = codes & 511, (codes >> BITS) & 511
    single = pairs.sum(0)
    follows = pairs > 0
    log_p, waiting = np.zeros(len(codes)), np.ones(len(codes), bool)
    excluded = np.zeros(len(codes))  # kinds of symbol that the longer context had seen
    longer = None
    for order in range(ORDER, -1, -1):
        if order >= 2:
            suffix, example, inverse = np.unique(codes & ((1 << (BITS * (order + 1))) - 1),
                                                 return_index=True, return_inverse=True)
            total = np.bincount(inverse, counts, len(suffix))
            _, context = np.unique(suffix >> BITS, return_inverse=True)
            spread = context[inverse]
            n, places = total[inverse], np.bincount(context, total)[spread]
            kinds = np.bincount(context, total > 0)[spread]
        elif order == 1:
            n, places, kinds = pairs[before, last], pairs.sum(1)[before], follows.sum(1)[before]
        else:
            n, places = single[last], np.full(len(codes), single.sum())
            kinds = np.full(len(codes), np.count_nonzero(single))
        if order == 0:
            taken = (follows @ single)[before]
        elif longer:
            example_of, seen, context_of, spread_of = longer
            taken = np.bincount(context_of, n[example_of] * seen)[spread_of]
        else:
            taken = 0
        places, left = places - taken, kinds - excluded
        usable = waiting & (places > 0)
        found, missed = usable & (n > 0), usable & (n == 0)
        log_p[found] += np.log10((2 * n[found] - 1) / (2 * places[found]))
        log_p[missed] += np.log10(left[missed] / (2 * places[missed]))
        waiting &= ~found
        excluded = kinds
        longer = (example, total > 0, context, spread) if order >= 2 else None
    log_p[waiting] -= np.log10(ALPHABET - excluded[waiting])
    return log_p


def symbol_pairs(totals: DataFrame) -> np.ndarray:
    """Corpus counts of symbol after symbol: a fixed 512 x 512 table, summed before it reaches the driver."""
    table = np.zeros((512, 512))
    pair = F.col("key").bitwiseAND((1 << 2 * BITS) - 1).alias("pair")
    for row in totals.filter("key >= 0 and n > 0").groupBy(pair).agg(F.sum("n").alias("n")).collect():
        table[row["pair"] >> BITS, row["pair"] & 511] = row["n"]
    return table


def predict(pairs: np.ndarray):
    def probabilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["key"].to_numpy(), b["n"].to_numpy()) for b in batches if len(b)]
        if parts:
            codes, counts = (np.concatenate(c) for c in zip(*parts))
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(code_lengths(codes, counts, pairs))],
                                             ["key", "value"])

    return probabilities


class WordCounts(dict):
    """Training count of each word, found by its key at the first use."""

    def __init__(self, by_key: dict[int, float]):
        super().__init__()
        self.by_key = by_key

    def __missing__(self, word: bytes) -> float:
        self[word] = count = self.by_key[word_key(word)]
        return count


SCHEMA = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_block(train_tokens: int, train_words: int):
    """Score the documents of one block from the values of its own contexts and words."""
    def score(docs: pa.Table, values: pa.Table) -> pa.Table:
        keys, found = values["key"].to_numpy(), values["value"].to_numpy()
        contexts = CodeValues(keys[keys >= 0], found[keys >= 0])
        counts = WordCounts(dict(zip(keys[keys < 0].tolist(), found[keys < 0].tolist())))
        end = counts.by_key.get(END_KEY, 0.0)
        space = train_tokens + 0.1 * (train_words + 1)
        out = {name: [] for name in ("n_tokens", "n_known", "base_score", "score")}
        texts, size = [], 0
        for i, text in enumerate(docs["text"]):
            tokens = canonical(text.as_py())
            c = np.fromiter(map(counts.__getitem__, tokens), float, len(tokens))
            c = np.append(c, end)
            out["n_tokens"].append(len(c))
            out["n_known"].append(int(np.count_nonzero(c)))
            out["base_score"].append(float(np.log10((c + 0.1) / space).sum()))
            texts.append(b" ".join(tokens))
            size += len(texts[-1])
            if size > CACHE_BATCH or i == len(docs) - 1:
                starts = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
                out["score"].extend(np.add.reduceat(contexts[context_codes(texts)], starts, dtype=float).tolist())
                texts, size = [], 0
        n = len(docs)
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": pa.array(out["n_tokens"], pa.int64()),
                         "n_known": pa.array(out["n_known"], pa.int64()), "train_tokens": pa.array([train_tokens] * n, pa.int64()),
                         "base_score": pa.array(out["base_score"], pa.float64()), "score": pa.array(out["score"], pa.float64())})

    return score


def score_texts(documents: DataFrame, block_rows: int = 16_384) -> DataFrame:
    """Score every document with a model of those where ``held_out`` is false.

    ``documents`` has ``doc_id, text, held_out``.  The text that is scored is
    the sequence of words in lower case, one blank between them, and an end.
    Returns counts of tokens (words and one end), of those known from
    training, all training tokens, ``base_score`` (log10 probability by smoothed
    word counts) and ``score`` (by this model).  Null and empty texts hold only the end.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "ppm")
    row = F.monotonically_increasing_id()
    block = (F.shiftright(row, 33) * 4096 + F.floor((row % (1 << 33)) / block_rows)).cast("int")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"),
                     block.alias("block")).write.option("compression", "zstd").parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    blocks.select("block", "held_out", "text").mapInArrow(list_keys, "block int, key long, n long") \
        .write.option("compression", "zstd").parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    keys.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")

    words = totals.filter("key < 0")
    known = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    context = F.shiftright("key", BITS).bitwiseAND((1 << 2 * BITS) - 1)
    contexts = totals.filter("key >= 0").repartition(context).mapInArrow(predict(symbol_pairs(totals)), "key long, value double")
    values = contexts.unionByName(words.select("key", F.col("n").cast("double").alias("value")))
    here = keys.select("block", "key").join(values, "key").select("block", "key", F.col("value").cast("float").alias("value"))
    return blocks.groupBy("block").cogroup(here.groupBy("block")).applyInArrow(score_block(known["n"], known["v"]), SCHEMA)


def language_model_scores(spark, base_dir: str) -> DataFrame:
    """Score every document, learning from nine of ten folds."""
    documents = read_table(spark, base_dir, "documents")
    return score_texts(documents.select("doc_id", "text", in_fold("doc_id", 10, 0).alias("held_out")))

"""Byte-level BPE: ranked merges folded over distinct words, where their texts lie.

A corpus repeats its words, so only distinct ones are merged.  The fold takes
the new words of many texts at once, from the longest down: in each word of a
given number of pieces the neighbouring pair of lowest rank becomes one piece,
and the word goes on among the shorter ones.  Texts never leave their task.
"""

from __future__ import annotations

import base64
import json
import os
import pickle
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.llm.token_files import join_chunks
from repolens.sources.tables import read_table

#: The public split pattern of the rank files: contractions, words, numbers, other marks, blanks.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A blank between other white space, or after some at the end: the pattern may match across it.  Also the mark of cuts.
UNCUT = r"[\s\v\x{85}\p{Z}] (?:[\s\v\x{85}\p{Z}]|\z)|\x00"
NO_RANK = 2**31 - 1
#: Documents encoded together, and words folded together.
ROWS, WORDS = 2_500, 8_192
#: Bytes up to which words are folded together.
SHORT = 128
#: Chunks of text a worker remembers, about.
REMEMBERED = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


class PairRanks:
    """Ranks of the pieces that pairs of neighbours make: a hash table with open addresses, read for many pairs at once."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[piece[:i]] << 32 | ranks[piece[i:]], rank) for piece, rank in ranks.items()
                 for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks]
        keys, found = np.array(pairs, np.int64).reshape(-1, 2).T
        self.bits = max(len(keys), 1).bit_length() + 2
        self.keys, self.ranks = np.full(1 << self.bits, -1), np.full(1 << self.bits, NO_RANK, np.int32)
        slots = self.first_slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            held = self.keys[slots] == keys
            self.ranks[slots[held]] = found[held]
            keys, found, slots = keys[~held], found[~held], self.next_slots(slots[~held])

    def first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def next_slots(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``NO_RANK``."""
        keys = left.astype(np.int64) << 32 | right
        slots = self.first_slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.ranks[slots], NO_RANK)
        on = np.flatnonzero((held != keys) & (held >= 0))
        slots = slots[on]
        while len(on):
            slots = self.next_slots(slots)
            held = self.keys[slots]
            hit = held == keys[on]
            found[on[hit]] = self.ranks[slots[hit]]
            further = ~hit & (held >= 0)
            on, slots = on[further], slots[further]
        return found


class WordIds(dict):
    """Token ids, as little-endian 32-bit integers, of each chunk of text met so far, of which about ``most`` are kept."""

    def __init__(self, ranks: dict[bytes, int], most: int = REMEMBERED):
        super().__init__()
        self.ranks, self.most, self.older, self.pairs = ranks, most, {}, PairRanks(ranks)
        self.letters = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.letter_pairs = self.pairs.find(np.repeat(self.letters, 256), np.tile(self.letters, 256)).reshape(256, 256)

    def fold(self, words: list[bytes]) -> list[bytes]:
        """Ids of short words.  Those of equally many pieces are the rows of one table, which loses a column with each merge."""
        sizes = np.array([len(w) for w in words])
        starts, text = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(words), np.uint8)
        order = np.argsort(sizes, kind="stable")
        bounds = np.searchsorted(sizes[order], np.arange(sizes.max() + 2))
        coded = [b""] * len(words)
        who, pieces, ranks = order[:0], np.empty((0, sizes.max()), np.int32), np.empty((0, sizes.max() - 1), np.int32)
        for n in range(sizes.max(), 0, -1):
            new = order[bounds[n]:bounds[n + 1]]
            spelled = text[starts[new, None] + np.arange(n)]
            who, pieces = np.concatenate([who, new]), np.concatenate([pieces, self.letters[spelled]])
            ranks = np.concatenate([ranks, self.letter_pairs[spelled[:, :-1], spelled[:, 1:]]])
            best = ranks.min(1, initial=NO_RANK)
            ended = best == NO_RANK
            ids = pieces[ended].astype("<i4").tobytes()
            for i, word in enumerate(who[ended].tolist()):
                coded[word] = ids[4 * n * i:4 * n * (i + 1)]
            if n == 1:
                break
            who, pieces, ranks, best = who[~ended], pieces[~ended], ranks[~ended], best[~ended]
            row, at = np.arange(len(who)), ranks.argmin(1)
            pieces[row, at] = best
            pieces = pieces[np.arange(n) != at[:, None] + 1].reshape(len(who), n - 1)
            ranks = ranks[np.arange(n - 1) != at[:, None]].reshape(len(who), n - 2)
            for beside, some in ((at - 1, at > 0), (at, at < n - 2)):
                i, j = row[some], beside[some]
                ranks[i, j] = self.pairs.find(pieces[i, j], pieces[i, j + 1])
        return coded

    def merge_long(self, word: bytes) -> bytes:
        """Ids of one word of any length, with its pairs in a heap."""
        pieces = [word[i:i + 1] for i in range(len(word))]
        before, behind = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        now = [self.ranks.get(word[i:i + 2], NO_RANK) for i in range(len(word) - 1)] + [NO_RANK]
        waiting = [(rank, i) for i, rank in enumerate(now) if rank < NO_RANK]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            if now[i] != rank:
                continue
            gone = behind[i]
            pieces[i], pieces[gone], now[gone] = pieces[i] + pieces[gone], b"", NO_RANK
            behind[i] = after = behind[gone]
            if after < len(word):
                before[after] = i
            for left, right in ((before[i], i), (i, after)):
                if left >= 0:
                    now[left] = self.ranks.get(pieces[left] + pieces[right], NO_RANK) if right < len(word) else NO_RANK
                    if now[left] < NO_RANK:
                        heappush(waiting, (now[left], left))
        return np.array([self.ranks[p] for p in pieces if p], "<i4").tobytes()

    def learn_words(self, words: list[str]) -> None:
        """Remember matches of the split pattern."""
        spelled = list(map(str.encode, words))
        whole = list(map(self.ranks.get, spelled))
        self.update([(word, rank.to_bytes(4, "little")) for word, rank in zip(words, whole) if rank is not None])
        merged = [at for at, rank in enumerate(whole) if rank is None]
        short = [at for at in merged if len(spelled[at]) <= SHORT]
        self.update([(words[at], self.merge_long(spelled[at])) for at in merged if len(spelled[at]) > SHORT])
        for some in (short[at:at + WORDS] for at in range(0, len(short), WORDS)):
            self.update(zip([words[at] for at in some], self.fold([spelled[at] for at in some])))

    def learn(self, chunks: set[str]) -> None:
        """Remember the ids of ``chunks``."""
        new = chunks.difference(self)
        if len(self) + len(new) > self.most // 2:
            self.older, new = dict(self), chunks
            self.clear()
        known = new.intersection(self.older)
        self.update(zip(known, map(self.older.__getitem__, known)))
        new = new - known
        split = {chunk: PATTERN.findall(chunk) for chunk in new if not chunk.removeprefix(" ").isalpha()}
        self.learn_words(list(new.difference(split).union(chain.from_iterable(split.values())).difference(self)))
        self.update([(chunk, b"".join([self[word] for word in found])) for chunk, found in split.items() if len(found) != 1])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each has; null counts as empty.

        Texts are cut in front of their blanks, where no match of the split
        pattern goes on; the few with blanks inside white space are matched whole.
        """
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(pc.replace_substring(texts, " ", "\0 "), "\0")
        uncut = pc.match_substring_regex(texts, UNCUT)
        if pc.any(uncut).as_py():
            whole = pa.array([PATTERN.findall(text) for text in texts.filter(uncut).to_pylist()], split.type)
            at, odd = np.arange(len(texts)), uncut.to_numpy(zero_copy_only=False)
            at[odd] = len(texts) + np.arange(len(whole))
            split = pa.concat_arrays([split, whole]).take(pa.array(at))
        places = split.flatten().dictionary_encode()
        chunks = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(set(chunks))
        return join_chunks(list(map(self.__getitem__, chunks)), places.indices.to_numpy(), split.offsets.to_numpy())


@lru_cache(maxsize=1)
def remembered_words(packed: bytes) -> WordIds:
    """The words of a Python worker, which go on from task to task."""
    return WordIds(pickle.loads(packed))


def encode_texts(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every document (``doc_id, text``; null counts as empty).

    ``rank_file`` is read once, where the query is planned, and travels with the tasks.
    """
    ranks = read_ranks(rank_file)
    packed = pickle.dumps(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered_words(packed)
        for batch in (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS)):
            ids, sizes = words.encode(batch["text"])
            starts = np.concatenate([[0], np.cumsum(sizes)])
            coded = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], coded], ["doc_id", "ids"])

    by_id = [None] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        by_id[rank] = piece.decode("latin-1")
    pieces = F.from_json(F.lit(json.dumps(by_id)), "array<string>")
    # bytes are joined as the characters U+0000 to U+00FF
    decoded = F.encode(F.array_join(F.transform("ids", lambda i: F.get(pieces, i)), ""), "ISO-8859-1")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(encode, "doc_id long, ids array<int>").withColumn("decoded", decoded)


def encoded_documents(spark, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document; returns its number of tokens and digests of the ids and the decoded bytes."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = encode_texts(read_table(spark, base_dir, "documents"), rank_file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))

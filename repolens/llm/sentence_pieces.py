"""SentencePiece BPE by a table of last pieces instead of repeated merging.

Merging a text always ends the same way, so every prefix of a word has one
last piece.  It is the piece that ends there, and that merging keeps apart from
the last piece of the prefix before it.  An automaton lists the pieces that end
at each place, remembered pair tests pick the one that holds, and the pieces are
read backwards from the end.  Time is linear in the length of a word.
"""

from __future__ import annotations

import json
import math
import os
import pickle
import re
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.sources.tables import read_table

BLANK = "▁"
START = -1
#: Words and pair tests a worker remembers before it starts afresh.
REMEMBERED = 200_000
#: Documents encoded together.
ROWS = 1_000
#: Parts texts that are encoded together; never a piece, as Unicode assigns it to no letter.
GAP = "\uffff"


@dataclass
class Pieces:
    """Vocabulary of a model: text, score and the two parts each piece is merged from."""

    text: list[str]
    score: list[float]
    parts: dict[int, tuple[int, int] | None]
    byte_ids: list[int]
    end_id: int
    plain: list[bytes]


def merge(text: str, ids: dict[str, int], score: list[float]) -> tuple[list[int], tuple[int, int] | None]:
    """Merge the best neighbours of a short text, leftmost first, until none is left; also the last merge."""
    found, last = [ids[c] for c in text], None
    names = list(text)
    while len(names) > 1:
        pairs = [ids.get(a + b) for a, b in zip(names, names[1:])]
        at = max((i for i, p in enumerate(pairs) if p is not None), key=lambda i: (score[pairs[i]], -i), default=None)
        if at is None:
            break
        last = found[at], found[at + 1]
        found[at:at + 2], names[at:at + 2] = [pairs[at]], [names[at] + names[at + 1]]
    return found, last


@lru_cache(maxsize=1)
def read_pieces(path: str) -> Pieces:
    """Read a BPE model with byte fallback that leaves texts as they are but for a blank in front."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model.normalize(" a  b ") != BLANK * 2 + "a" + BLANK * 2 + "b" + BLANK:
        raise ValueError("only models that keep every blank and add one in front are supported")
    size = range(model.get_piece_size())
    text, score = [model.id_to_piece(i) for i in size], [model.get_score(i) for i in size]
    normal = [i for i in size if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i))]
    byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
    if any(re.search(f"[^{BLANK}]{BLANK}", text[i]) for i in normal) or not all(map(model.is_byte, byte_ids)):
        raise ValueError("only models with byte fallback whose pieces hold blanks in front alone are supported")
    ids, parts = {text[i]: i for i in normal}, {}
    for i in normal:
        if all(c in ids for c in text[i]):
            found, last = merge(text[i], ids, score)
            if found == [i]:
                parts[i] = last
    plain = [b""] * len(text)
    for i in normal:
        plain[i] = text[i].encode()
    for b, i in enumerate(byte_ids):
        plain[i] = bytes([b])
    return Pieces(text, score, parts, byte_ids, model.eos_id(), plain)


class Borders(dict):
    """The pieces at one end of a piece from its letter up to itself, each with the score of the merge that takes it in."""

    def __init__(self, pieces: Pieces, side: int):
        super().__init__({START: []})
        self.pieces, self.side = pieces, side

    def __missing__(self, whole: int) -> list[tuple[str, float]]:
        piece, taken, found = whole, -math.inf, []
        while self.pieces.parts[piece]:
            found.append((self.pieces.text[piece], taken))
            taken, piece = self.pieces.score[piece], self.pieces.parts[piece][self.side]
        self[whole] = found = [(self.pieces.text[piece], taken), *found[::-1]]
        return found


class Apart(dict):
    """Whether merging keeps two neighbouring pieces apart, by ``first * size + second``."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces, self.ids = pieces, {pieces.text[i]: i for i in pieces.parts}
        self.borders = Borders(pieces, 0), Borders(pieces, 1)

    def __missing__(self, pair: int) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        first, second = divmod(pair, len(self.pieces.text))
        left, right = self.borders[1][first], self.borders[0][second]
        i = j = 0
        apart = True if first == START else None
        while apart is None:
            (a, a_taken), (b, b_taken) = left[i], right[j]
            joined = self.ids.get(a + b)
            across = -math.inf if joined is None else self.pieces.score[joined]
            if across > a_taken and across >= b_taken:
                apart = False
            elif a_taken == b_taken == -math.inf:
                apart = True
            elif a_taken >= b_taken:
                i += 1
            else:
                j += 1
        self[pair] = apart
        return apart


class Words(dict):
    """Ids of each word met so far, as little-endian 32-bit integers; a word's first blank is not part of its key."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces, self.apart, self.older = pieces, Apart(pieces), {}
        letters = "".join(pieces.text[i] for i in pieces.parts if len(pieces.text[i]) == 1)
        self.strange = re.compile(f"([^{re.escape(letters)}])")
        within = {b for i in pieces.parts for a, b in zip(pieces.text[i], pieces.text[i][1:]) if a.isalpha()}
        #: marks that no piece joins to a letter in front of them
        self.closing = "".join(m for m in string.punctuation if m not in within)
        self.lengths = np.array([len(t) for t in pieces.text])
        self.ends = ahocorasick.Automaton()
        for i in pieces.parts:
            self.ends.add_word(pieces.text[i], i)
        self.ends.make_automaton()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, whose letters are pieces, one after another, and how many each has.

        The texts stand in one string, with a letter between them that is no
        piece.  ``last`` holds the last piece before each place; places at one
        distance from their text's start are filled in together.
        """
        sizes = np.array([len(t) for t in texts])
        starts = np.cumsum(sizes + 1) - sizes - 1
        found = np.fromiter(chain.from_iterable(self.ends.iter(GAP.join(texts))), np.int64).reshape(-1, 2)
        ends, piece = found[:, 0] + 1, found[:, 1]
        reach = ends - np.repeat(starts, sizes + 1)[ends - 1]
        # small integers are sorted by their digits
        order = np.argsort(reach.astype(np.min_scalar_type(reach.max())), kind="stable")
        ends, piece = ends[order], piece[order]
        last = np.full(starts[-1] + sizes[-1] + 1, START)
        steps = np.flatnonzero(np.diff(reach[order], prepend=0, append=reach.max() + 1))
        for begin, end in zip(steps, steps[1:]):
            at, new = ends[begin:end], piece[begin:end]
            pairs, where = np.unique(last[at - self.lengths[new]] * len(self.lengths) + new, return_inverse=True)
            apart = np.array([self.apart[p] for p in pairs.tolist()])[where]
            last[at[apart]] = new[apart]
        at, text, ids, owner = starts + sizes, np.arange(len(texts)), [], []
        while len(at):
            ids.append(last[at])
            owner.append(text)
            at = at - self.lengths[ids[-1]]
            on = at > starts[text]
            at, text = at[on], text[on]
        ids, owner = np.concatenate(ids[::-1]), np.concatenate(owner[::-1])
        return ids[np.argsort(owner, kind="stable")].astype("<i4"), np.bincount(owner, minlength=len(texts))

    def learn(self, words: set[str]) -> None:
        """Remember the ids of words; letters that are no pieces become their bytes."""
        new = words.difference(self)
        if len(self) + len(new) > REMEMBERED:
            self.older, new = dict(self), words
            self.clear()
        self.update((w, self.older[w]) for w in new.intersection(self.older))
        new = new.difference(self)
        stems = {w: w.rstrip(self.closing) for w in new if w and not w[-1].isalpha()}
        stems = {w: stem for w, stem in stems.items() if stem[-1:].isalpha() and stem != w}
        plain = new.difference(stems).union(stems.values()).difference(self)
        strange = set(filter(self.strange.search, plain)) if self.strange.search("".join(plain)) else set()
        plain = list(plain - strange)
        parts = {w: self.strange.split(BLANK + w) for w in strange}
        marks = {w[len(stem):] for w, stem in stems.items()}
        texts = list({t for found in parts.values() for t in found[::2] if t} | marks)
        coded = {"": b""}
        if plain or texts:
            ids, counts = self.encode([*map(BLANK.__add__, plain), *texts])
            ids, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
            found = list(map(ids.__getitem__, map(slice, [0, *ends], ends)))
            self.update(zip(plain, found))
            coded.update(zip(texts, found[len(plain):]))
        for word, found in parts.items():
            self[word] = b"".join(
                array("i", [self.pieces.byte_ids[b] for b in t.encode()]).tobytes() if i % 2 else coded[t] for i, t in enumerate(found))
        self.update((word, self[stem] + coded[word[len(stem):]]) for word, stem in stems.items())


@lru_cache(maxsize=1)
def remembered_words(packed: bytes) -> Words:
    """The words of a Python worker, which go on from task to task."""
    return Words(pickle.loads(packed))


def split_words(text: str) -> list[str]:
    """Words without their first blank; further blanks stay with the word behind them."""
    words = text.replace(BLANK, " ").split(" ")
    if "" not in words:
        return words
    joined, blanks = [], 0
    for word in words[:-1]:
        if word:
            joined.append(BLANK * blanks + word)
            blanks = 0
        else:
            blanks += 1
    return [*joined, BLANK * blanks + words[-1]]


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``documents`` (``doc_id, text``), with the end id last.

    A null or empty text has the end id alone.  Repeated rows and ids each give
    a row; further columns are ignored.  The model is read where the query is
    planned and travels with the tasks.
    """
    pieces = read_pieces(model_file)
    packed = pickle.dumps(pieces)
    end = array("i", [pieces.end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = remembered_words(packed)
        for batch in (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS)):
            split = [split_words(text) if text else [] for text in batch["text"].to_pylist()]
            words.learn(set(chain.from_iterable(split)))
            coded = [b"".join(map(words.__getitem__, found)) + end for found in split]
            starts = np.cumsum([0, *(len(c) // 4 for c in coded)])
            ids = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], ids], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(ids: str, model_file: str) -> Column:
    """Text of a column of id lists; control ids have none, and bytes that form no letter become U+FFFD.

    Bytes are joined as the characters U+0000 to U+00FF.
    """
    plain = F.from_json(F.lit(json.dumps([p.decode("latin-1") for p in read_pieces(model_file).plain])), "array<string>")
    joined = F.encode(F.array_join(F.transform(ids, lambda i: F.get(plain, i)), ""), "ISO-8859-1")
    return F.substr(F.replace(F.make_valid_utf8(joined.cast("string")), F.lit(BLANK), F.lit(" ")), F.lit(2))


def piece_coded_documents(spark, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document; returns its number of ids and digests of the ids and the decoded text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_texts(read_table(spark, base_dir, "documents"), model_file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2(decode_ids("ids", model_file), 256).alias("decoded_sha256"))

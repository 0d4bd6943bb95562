"""Word-piece counts by a linear longest-match automaton.

Greedy word-piece splitting takes the longest vocabulary piece at each step.
A trie with failure links does this in one pass over a word: every node
stores how many pieces are certain once its path cannot be continued, and the
node that matches the rest.  Only counts are kept, so no piece is ever built.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.sources.tables import read_table

#: Words, single digits and runs of other marks, as the public 49k word vocabulary separates them.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
NOWHERE = -1


class PieceCounter:
    """Number of greedy pieces of a word.

    ``first`` are pieces that may open a word, ``inner`` those that may
    continue one (the same set when omitted).  Pieces are sequences of symbols;
    a word that the vocabulary cannot cover counts as one unknown piece.
    """

    def __init__(self, first: Iterable[str], inner: Iterable[str] | None = None):
        self.edges: dict[tuple[int, str], int] = {}
        self.ends: set[int] = set()
        self.size, self.start = 1, 0
        for piece in first:
            self._add(self.start, piece)
        self.inside = self.start
        if inner is not None:
            self.inside, self.size = self.size, self.size + 1
            for piece in inner:
                self._add(self.inside, piece)
        self.link, self.popped = [NOWHERE] * self.size, [0] * self.size
        self._link_nodes()

    def _add(self, node: int, piece: str) -> None:
        for symbol in piece:
            key = (node, symbol)
            if key not in self.edges:
                self.edges[key], self.size = self.size, self.size + 1
            node = self.edges[key]
        if piece:
            self.ends.add(node)

    def _link_nodes(self) -> None:
        """Breadth first: a node fails to where its parent's failure chain accepts the same symbol."""
        below: dict[int, list[tuple[str, int]]] = {}
        for (node, symbol), child in self.edges.items():
            below.setdefault(node, []).append((symbol, child))
        queue = deque({self.start, self.inside})
        while queue:
            node = queue.popleft()
            for symbol, child in below.get(node, ()):
                queue.append(child)
                if child in self.ends:
                    self.link[child], self.popped[child] = self.inside, 1
                    continue
                at, popped = self.link[node], self.popped[node]
                while at != NOWHERE and (at, symbol) not in self.edges:
                    popped += self.popped[at]
                    at = self.link[at]
                if at != NOWHERE:
                    self.link[child], self.popped[child] = self.edges[at, symbol], popped

    def count(self, word: str) -> int:
        node, pieces, edges = self.start, 0, self.edges
        for symbol in word:
            while (node, symbol) not in edges:
                pieces += self.popped[node]
                node = self.link[node]
                if node == NOWHERE:
                    return 1
            node = edges[node, symbol]
        while node not in (self.start, self.inside):
            pieces += self.popped[node]
            node = self.link[node]
            if node == NOWHERE:
                return 1
        return pieces


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabulary files write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


LAST = 0x1000  # added to a symbol that ends its word


def last_marked(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + LAST) if symbols else symbols


class TextCounter(dict):
    """Pieces of each blank-separated chunk of text met so far; emptied at ``most`` chunks.

    Reads a vocabulary file of the ``tokenizers`` library whose pieces carry
    ``</w>`` at word ends, with its normal form: NFC, lower case.
    """

    def __init__(self, vocabulary: str, most: int = 400_000):
        super().__init__()
        with open(vocabulary, encoding="utf-8") as f:
            pieces = json.load(f)["model"]["vocab"]
        self.counter = PieceCounter(last_marked(p[:-4]) if p.endswith("</w>") else p for p in pieces)
        self.symbols, self.most = byte_symbols(), most

    def __missing__(self, chunk: str) -> int:
        if len(self) >= self.most:
            self.clear()
        words = PATTERN.findall(unicodedata.normalize("NFC", chunk).lower())
        spell = self.symbols.__getitem__
        self[chunk] = n = sum(self.counter.count(last_marked("".join(map(spell, w.encode("utf-8", "replace")))))
                              for w in words)
        return n

    def total(self, text: str) -> int:
        return sum(map(self.__getitem__, text.split()))


def piece_count(vocabulary: str, text: str | Column = "text") -> Column:
    """Word pieces of a whole text (0 for null or empty); ``vocabulary`` is a path every executor can open."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TextCounter(vocabulary)
        for texts in batches:
            yield pd.Series([counter.total(t or "") for t in texts], dtype="int64")

    return count(text)


def piece_counts(spark, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, n_pieces`` for every document; the vocabulary defaults to the 49k word file of TOKENIZER_DIR."""
    documents = read_table(spark, base_dir, "documents")
    return documents.select("doc_id", piece_count(vocabulary or default_vocabulary()).alias("n_pieces"))


def default_vocabulary() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

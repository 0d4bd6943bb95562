"""Toxicity by multiple-instance learning.

Only whole documents carry labels, yet what makes a document toxic is a few
sentences.  Each sentence gets a probability from a logistic model over its
words, and the document's probability is their noisy-or,
``1 - prod(1 - p(sentence))``.  The model is fitted on document labels alone
and afterwards points at the sentences that raised the score.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.sampling import in_fold, sample_texts
from repolens.sources.tables import read_table

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
WORD = re.compile(r"\w+")
SCHEMA = "score double, sentences array<struct<start:int,end:int,score:double>>"


PREFIXES = (4, 5, 6, 7)


def features(word: str) -> list[str]:
    """A word and its beginnings, so inflected forms of one stem share evidence."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


class WordWeights(dict):
    """Weight of each word met so far; emptied when it holds ``most`` words."""

    def __init__(self, weights: dict[str, float], most: int = 500_000):
        super().__init__()
        self.weights, self.most = weights, most

    def __missing__(self, word: str) -> float:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = sum(self.weights.get(f, 0.0) for f in features(word))
        return value


class ToxicityModel:
    """Feature weights and the bias of a sentence's log-odds."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._words = WordWeights(weights)

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.bias)

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The document's probability and its sentences of probability 0.5 or more.

        Sentences without a weighted word share the bias, so only their number counts.
        """
        lowered, words = text.lower(), self._words
        if len(lowered) != len(text):  # a few letters change length; spans refer to the text given
            lowered = "".join(low if len(low := c.lower()) == 1 else c for c in text)
        weighted = {w: v for w in set(WORD.findall(lowered)) if (v := words[w])}
        log_clean, found, plain = 0.0, [], 0
        calm = math.log1p(-1 / (1 + math.exp(-self.bias)))
        if not weighted:
            return -math.expm1(calm * max(1, len(SENTENCE.findall(lowered)))), found
        for m in SENTENCE.finditer(lowered):
            here = weighted.keys() & set(WORD.findall(m[0]))
            if not here:
                plain += 1
                continue
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(weighted[w] for w in sorted(here))))))
            log_clean += math.log1p(-min(p, 1 - 1e-12))
            if p >= 0.5:
                found.append({"start": m.start(), "end": m.end(), "score": p})
        return -math.expm1(log_clean + plain * calm), found


def fit(texts: Sequence[str], toxic: Sequence[int], min_documents: int = 4, max_words: int = 50_000,
        steps: int = 200, rate: float = 0.1, penalty: float = 2e-4) -> ToxicityModel:
    """Fit the noisy-or likelihood of the document labels by proximal Adam steps.

    Features of fewer than ``min_documents`` texts are ignored, and an L1 penalty
    keeps those without evidence at zero.  Weights start from each word's
    smoothed log-odds, which puts the likelihood's search near words that
    toxic documents share.  With no toxic or no clean text the model is constant.
    """
    y = np.asarray(toxic, dtype=float)
    if len(y) == 0 or y.min() == y.max():
        return ToxicityModel({}, 5.0 if len(y) and y[0] else -12.0)
    words, sentences, documents = {}, array("i"), array("i")  # word numbers; where sentences and documents end
    flat_words = array("i")
    for text in texts:
        for found in SENTENCE.findall(text.lower()) or [""]:
            flat_words.extend(words.setdefault(w, len(words)) for w in set(WORD.findall(found)))
            sentences.append(len(flat_words))
        documents.append(len(sentences))
    names: dict[str, int] = {}
    of_word, cuts = array("i"), array("i", [0])
    for word in words:
        of_word.extend(names.setdefault(f, len(names)) for f in features(word))
        cuts.append(len(of_word))
    del words
    of_word, cuts, flat_words = np.array(of_word), np.array(cuts), np.array(flat_words, dtype=np.int64)
    sentence = np.repeat(np.arange(len(sentences)), np.diff(sentences, prepend=0))
    document = np.repeat(np.arange(len(documents)), np.diff(documents, prepend=0))
    sizes = np.diff(cuts)[flat_words]
    flat = of_word[np.repeat(cuts[flat_words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    sentence = np.repeat(sentence, sizes).astype(np.int32)

    n, k = len(y), int(y.sum())
    held = np.unique(document[sentence] * len(names) + flat)  # each feature once a document
    seen = np.bincount(held % len(names), minlength=len(names))
    bad = np.bincount(held % len(names), y[held // len(names)], len(names))
    odds = np.log((bad + 0.5) / (k + 1)) - np.log((seen - bad + 0.5) / (n - k + 1))
    usable = np.flatnonzero(seen >= min_documents)
    chosen = np.sort(usable[np.argsort(-np.abs(odds[usable]), kind="stable")[:max_words]])
    number = np.full(len(names), -1)
    number[chosen] = np.arange(len(chosen))
    flat = number[flat]
    flat, sentence = flat[flat >= 0], sentence[flat >= 0]
    names = [f for f, i in names.items() if number[i] >= 0]

    w = np.maximum(0.0, odds[chosen] - 1.0) / (len(PREFIXES) + 1)
    theta = np.append(w, -7.0)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[flat], len(sentences))
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        log_clean = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), n)
        doc_p = np.clip(-np.expm1(log_clean), 1e-9, 1)
        slope = np.where(y > 0, -(1 - doc_p) / doc_p, 1.0)[document] * p / n
        grad = np.append(np.bincount(flat, slope[sentence], len(w)), slope.sum())
        first = 0.9 * first + 0.1 * grad
        second = 0.99 * second + 0.01 * grad**2
        scale = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
        theta = theta - scale * first / (1 - 0.9**step)
        theta[:-1] = np.sign(theta[:-1]) * np.maximum(np.abs(theta[:-1]) - scale[:-1] * penalty, 0)
    return ToxicityModel({f: float(v) for f, v in zip(names, theta) if abs(v) > 1e-3}, float(theta[-1]))


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Struct column ``score`` (0 to 1) and ``sentences`` (offending spans as code-point offsets).

    Whole texts are read; a null text counts as empty and gets the score of one plain sentence.
    """

    @F.pandas_udf(SCHEMA)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.score(t or "") for t in texts], columns=["score", "sentences"])

    return score(text)


def fit_on_tables(documents: DataFrame, labels: DataFrame, max_documents: int = 5_000,
                  max_characters: int = 10_000_000) -> ToxicityModel:
    """Fit on a sample of labelled documents, bounded by both parameters.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null label are ignored.
    """
    known = labels.filter("doc_id is not null and toxic is not null").select("doc_id", "toxic")
    sample = sample_texts(documents, known, max_documents, max_characters)
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def toxic_documents(spark, base_dir: str) -> DataFrame:
    """Score every document, learning from four of five folds of the labels.

    ``doc_id, held_out, score, predicted, sentences``; ``held_out`` marks the fold kept for measuring.
    """
    documents, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = fit_on_tables(documents, labels.filter(~in_fold("doc_id", 5, 0)))
    scored = documents.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), toxicity(model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")

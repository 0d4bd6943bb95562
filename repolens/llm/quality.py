"""Text quality by positive-unlabelled learning.

Trusted good documents are known; bad ones are only present, unmarked, in
ordinary web text.  A logistic model over shape features (character make-up
and repetition) minimises the non-negative unbiased risk: the risk of the
negative class is the unlabelled risk less the positives' share of it, and is
never let below zero, which would mean fitting the sample by heart.  The share
of good text in the unlabelled sample (the class prior) is estimated too.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repolens.llm.sampling import in_fold, sample_texts
from repolens.sources.tables import read_table

GOOD = 0.7  # least score of a text that counts as good


def _byte_classes() -> np.ndarray:
    """Class of each byte: lower, upper, digit, blank, beyond ASCII, control, then each punctuation mark."""
    kinds, marks = np.full(256, 5), 6
    for b in range(256):
        c = chr(b)
        if b >= 128:
            kinds[b] = 4
        elif c.islower():
            kinds[b] = 0
        elif c.isupper():
            kinds[b] = 1
        elif c.isdigit():
            kinds[b] = 2
        elif c.isspace():
            kinds[b] = 3
        elif c.isprintable():
            kinds[b], marks = marks, marks + 1
    return kinds


KINDS = _byte_classes()
N_KINDS = int(KINDS.max()) + 1
N_FEATURES = N_KINDS + 5


def features(text: str) -> np.ndarray:
    """Square roots of character-class shares, repetition and word-length figures of a whole text."""
    words, out = text.split(), np.zeros(N_FEATURES)
    if not words:
        return out
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    out[:N_KINDS] = np.sqrt(np.bincount(KINDS, counts, N_KINDS) / counts.sum())
    n = len(words)
    out[N_KINDS:] = (
        sum(map(str.__eq__, words, words[1:])) / n,
        1 - len(set(words)) / n,
        min(4.0, len(text) / n / 8),
        1 / n**0.5,
        np.log10(n) / 4,
    )
    return out


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float
    prior: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of features."""
        return sigmoid(x @ self.weights + self.bias)


def _fit_risk(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int, rate: float) -> tuple[np.ndarray, float]:
    """Minimise ``prior * R+(good) + max(0, R-(mixed) - prior * R-(good))`` with the logistic loss."""
    centre, spread = mixed.mean(0), mixed.std(0) + 1e-3
    p, u = ((np.c_[(x - centre) / spread, np.ones(len(x))]) for x in (good, mixed))
    theta = np.zeros(p.shape[1])
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        zp, zu = p @ theta, u @ theta
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        up = prior * p.T @ (sigmoid(zp) - 1) / len(p)
        down = u.T @ sigmoid(zu) / len(u) - prior * p.T @ sigmoid(zp) / len(p)
        grad = (up + down if negative >= 0 else -down) + 1e-4 * theta
        first = 0.9 * first + 0.1 * grad
        second = 0.999 * second + 0.001 * grad**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = theta[:-1] / spread
    return weights, float(theta[-1] - centre @ weights)


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good rows among mixed ones, from scores of held-back rows.

    Above any score the mixed share is at least the prior times the good share,
    so the smallest ratio of the two, with a sampling margin, bounds the prior.
    """
    order = np.sort(np.concatenate([good, mixed]))
    above = lambda x: 1 - np.searchsorted(np.sort(x), order) / len(x)
    margin = np.sqrt(np.log(20) / 2)
    top_good, top_mixed = above(good), above(mixed)
    slack = margin / np.sqrt(len(good)) + margin / np.sqrt(len(mixed))
    best = np.argmin((top_mixed + slack) / np.maximum(top_good, 1e-9))
    return float(np.clip(top_mixed[best] / max(top_good[best], 1e-9), 0.01, 0.99))


def fit(good: Sequence[str], mixed: Sequence[str], steps: int = 1500, rate: float = 0.03) -> QualityModel:
    """Fit on trusted good texts and unlabelled ones; without either the score is a constant 0.5."""
    if not len(good) or not len(mixed):
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    p, u = (np.array([features(t) for t in x]) for x in (good, mixed))
    weights, bias = _fit_risk(p[::2], u[::2], 0.5, steps // 3, rate)
    prior = estimate_prior(p[1::2] @ weights + bias, u[1::2] @ weights + bias) if min(len(p), len(u)) > 1 else 0.5
    return QualityModel(*_fit_risk(p, u, prior, steps, rate), prior)


def quality(model: QualityModel, text: str | Column = "text") -> Column:
    """Probability (0 to 1) that a whole text is of good quality; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            x = np.array([features(t or "") for t in texts]).reshape(-1, N_FEATURES)
            yield pd.Series(model.score(x))

    return score(text)


def fit_on_tables(documents: DataFrame, labels: DataFrame, max_documents: int = 8_000,
                  max_characters: int = 15_000_000) -> QualityModel:
    """Fit on bounded samples: documents labelled good, and documents of any kind without their labels."""
    trusted = labels.filter("doc_id is not null and quality = 1").select("doc_id")
    good = sample_texts(documents, trusted, max_documents, max_characters)
    mixed = sample_texts(documents, documents.select("doc_id"), max_documents, max_characters)
    return fit(good["text"].tolist(), mixed["text"].tolist())


def rated_documents(spark, base_dir: str, threshold: float = GOOD) -> DataFrame:
    """Rate every document, learning from three of four folds of the labels.

    ``doc_id, held_out, score, predicted``; ``held_out`` marks the fold kept for measuring.
    """
    documents, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    model = fit_on_tables(documents, labels.filter(~in_fold("doc_id", 4, 2)))
    return documents.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), quality(model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))

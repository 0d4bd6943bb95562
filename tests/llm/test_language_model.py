"""PPM probabilities: proper distributions, and a plain recursive version over small texts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from repolens.llm import language_model as lm

TRAIN = [b"the cat sat on the mat", b"the rat sat on the cat", b"", b"aaa aab abc"]


def plain_log_p(train, history, symbol):
    """log10 p(symbol | history), one order at a time, straight from the definition."""
    follow = defaultdict(Counter)
    for text in train:
        s = [0] * lm.ORDER + [b + 1 for b in text] + [lm.END]
        for i in range(lm.ORDER, len(s)):
            for k in range(lm.ORDER + 1):
                follow[tuple(s[i - k:i])][s[i]] += 1
    out, ruled = 0.0, set()
    for k in range(lm.ORDER, -1, -1):
        seen = follow.get(tuple(history[len(history) - k:]), Counter())
        left = {x: n for x, n in seen.items() if x not in ruled}
        if left:
            places = sum(left.values())
            if symbol in left:
                return out + math.log10((2 * left[symbol] - 1) / (2 * places))
            out += math.log10(len(left) / (2 * places))
        ruled |= set(seen)
    return out - math.log10(lm.ALPHABET - len(ruled))


def table(train, scored):
    codes, counts = lm.count_codes(lm.context_codes(train))
    extra = np.setdiff1d(lm.context_codes(scored), codes)
    codes, counts = np.concatenate([codes, extra]), np.concatenate([counts, np.zeros(len(extra), int)])
    pairs = np.zeros((512, 512))
    np.add.at(pairs, ((codes >> lm.BITS) & 511, codes & 511), counts)
    return codes, lm.code_lengths(codes, counts, pairs)


def test_matches_the_plain_version():
    scored = [b"the cat sat on a zebra", b"aab", b"", "é".encode()]
    codes, log_p = table(TRAIN, scored)
    values = lm.CodeValues(codes, log_p)
    for text in scored + TRAIN:
        s = [0] * lm.ORDER + [b + 1 for b in text] + [lm.END]
        expected = [plain_log_p(TRAIN, s[:i], s[i]) for i in range(lm.ORDER, len(s))]
        assert values[lm.context_codes([text])] == pytest.approx(expected)


def test_probabilities_of_all_next_symbols_sum_to_at_most_one():
    scored = [b"the cat" + bytes([b]) for b in range(256)] + [b"the cat"]
    codes, log_p = table(TRAIN, scored)
    values = lm.CodeValues(codes, log_p)
    next_symbol = [values[lm.context_codes([t])][7] for t in scored]
    assert sum(10**v for v in next_symbol) == pytest.approx(1)


def test_scores_on_odd_rows(spark):
    rows = [(1, "The cat sat", False, 1), (2, None, False, 2), (3, "", True, 3), (4, "the dog\u00a0sat \n", True, 4),
            (5, "x " * 3000, False, 5)]
    got = {r["doc_id"]: r for r in lm.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, key int")).collect()}
    assert [got[i]["n_tokens"] for i in (1, 2, 3, 4, 5)] == [4, 1, 1, 3, 3001]
    assert got[1]["train_tokens"] == 4 + 1 + 3001
    assert got[4]["n_known"] == 2
    counts = {"the": 1, "dog\u00a0sat": 0, "": 3}
    total = 3006 + 0.1 * (5 + 1)
    assert got[4]["base_score"] == pytest.approx(sum(math.log10((c + 0.1) / total) for c in counts.values()))
    assert all(r["score"] < 0 for r in got.values())


def test_no_documents(spark):
    assert lm.score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).collect() == []

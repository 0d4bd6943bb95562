"""The trie of shared beginnings against one built in plain Python."""

import hashlib
import random

import numpy as np
import pytest

from repolens.llm import prefix_trie


def expected(talks):
    """Talks map an id to its list of (role, text)."""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = {}
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        childless = [m for m in below if not any(len(o) == len(m) + 1 and o[:len(m)] == m for o in below)]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(m) == len(node) + 1 for m in below), len(childless),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest())
    return rows


def talk_table(spark, talks):
    rows = [(c, i, role or None, text or None, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)


@pytest.mark.parametrize("small", [1, 20, 10_000])
def test_nodes_equal_a_plain_trie(spark, small):
    # made-up chat turns of few kinds, so that beginnings repeat; one long talk and one popular first turn
    draw = random.Random(small)
    talks = {c: [(draw.choice(["user", ""]), draw.choice(["hi", "", "yes 日本"])) for _ in range(draw.randint(1, 6))] for c in range(60)}
    talks |= {c: [("user", "hello"), ("user", f"{c}")] for c in range(100, 130)}
    talks[200] = [("user", f"step {i}") for i in range(70)]
    talks[201] = talks[200][:40]
    found = prefix_trie.build_trie(prefix_trie.read_turns(talk_table(spark, talks)), small).collect()
    assert len(found) == len({(r[0], r[1]) for r in found})
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected(talks)


def test_repeated_turns_and_empty_tables(spark):
    table = talk_table(spark, {5: [("user", "a"), ("user", "b")]})
    doubled = prefix_trie.build_trie(prefix_trie.read_turns(table.union(table))).collect()
    assert sorted(r["depth"] for r in doubled) == [0, 1, 2, 3, 4]
    assert prefix_trie.build_trie(prefix_trie.read_turns(table.limit(0))).count() == 0


def test_forest_totals_equal_summing_from_the_bottom():
    draw = np.random.default_rng(4)
    for n in (1, 2, 50, 3000):
        parent = np.array([-1 if i == 0 or draw.random() < 0.01 else int(draw.integers(max(0, i - 5), i)) for i in range(n)])
        depth, own, weight = np.zeros(n, int), draw.integers(0, 9, (n, 2)), np.ones(n, int)
        for i in range(n):
            depth[i] = depth[parent[i]] + 1 if parent[i] >= 0 else 0
        total = own.copy()
        for i in range(n - 1, -1, -1):
            if parent[i] >= 0:
                total[parent[i]] += total[i]
                weight[parent[i]] += weight[i]
        assert (prefix_trie.settle(parent, depth, weight, own) == total).all()

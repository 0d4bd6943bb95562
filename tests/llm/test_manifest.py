"""Manifest proofs against a tree built in plain Python."""

import hashlib
from itertools import groupby

import pytest

from repolens.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """Root of the nodes, and for each the levels of (before, after) above it."""
    where, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for i, at in enumerate(where):
            run = at // 8 * 8
            paths[i].append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 8])))
        where = [at // 8 for at in where]
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def expected(rows):
    """Rows are (doc_id, text, lang, source, n_chars, copy)."""
    trees = []
    for lang, of in groupby(sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])), key=lambda r: r[2]):
        of = list(of)
        leaves = [leaf(i, source, lang, n, text) for i, text, _, source, n, _ in of]
        trees.append((of, leaves, *climb(leaves)))
    root, tops = climb([t[2] for t in trees])
    out = {}
    for (of, leaves, subroot, paths), top in zip(trees, tops):
        for (i, _, lang, source, n, copy), own, path in zip(of, leaves, paths):
            node = leaf(i, source, lang, n, copy)
            for before, after in path + top:
                node = sha(before + node + after)
            out[i] = (own, subroot, root, sha("".join(b + a for b, a in path + top)), node, node == root)
    return out


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "de": 9}, {None: 1, "en": 1300, "de": 65, "": 3, "é": 64, "z": 512},
                                   {f"l{i}": 1 + i % 3 for i in range(70)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = []
    for lang, n in sizes.items():
        for _ in range(n):
            i = len(rows) * 7 - 40
            text = [f"Text {i} with ÉCLAIR", None, "", "lower only", "A" * 5000][len(rows) % 5]
            copy = text.lower() if text and i % 3 == 0 else text
            rows.append((i, text, lang, None if i % 4 == 0 else f"s{i % 3}", None if i % 5 == 0 else i, copy))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copy string")
    got = {r[0]: tuple(r)[1:] for r in manifest.audit_copy(frame.repartition(3)).collect()}
    assert got == expected(rows)


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([("a", 1, "x", 0)] * 9 + [("a", None, "y", 1)], "tree string, rank int, digest string, item int")
    found = manifest.build_manifest(rows).select("item", "root", manifest.fold(manifest.F.col("digest"), manifest.F.col("path"))).collect()
    assert len(found) == 10 and len({r[1] for r in found}) == 1 and all(r[1] == r[2] for r in found)
    assert manifest.build_manifest(rows.limit(0)).count() == 0

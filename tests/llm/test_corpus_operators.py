"""Near copies, packing, fingerprints and the two classifiers on small rows made up for these tests."""

import hashlib
import random

import numpy as np

from repolens.llm import fingerprints, jaccard, packing, quality, toxicity


def made_up_texts():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(120)]
    near = base[:60] + ["changed"] + base[61:]
    texts = [" ".join(base), " ".join(near), " ".join(base).upper() + "!", " ".join(word() for _ in range(120))]
    return texts + [None, "", "...", "two words", "Two words!"] + [" ".join(base[i:] + base[:i]) for i in (3, 40)]


def test_near_copies_match_brute_force(spark):
    texts = made_up_texts()
    hashes = jaccard.WordHashes()
    sets = [set(jaccard.shingles(t or "", hashes).tolist()) for t in texts]
    links = {i: sum(j != i and bool(sets[i]) and len(sets[i] & s) >= 0.8 * len(sets[i] | s) for j, s in enumerate(sets))
             for i in range(len(sets))}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, home string")
    got = {r["doc_id"]: r for r in jaccard.near_duplicates(docs).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == links
    assert [got[i]["class_id"] for i in (0, 1, 2, 3, 4, 5, 7, 8)] == [0, 0, 0, 3, 4, 5, 7, 7]
    assert jaccard.near_duplicates(docs.filter("false")).collect() == []


def test_near_copies_keep_one_result_per_repeated_row(spark):
    near, other = made_up_texts()[:2], made_up_texts()[3]
    rows = [(1, near[0]), (1, near[0]), (2, near[1]), (3, other), (3, other), (None, other), (None, None)]
    got = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    assert sorted((r["doc_id"], r["class_id"]) for r in got if r["doc_id"]) == [(1, 1), (1, 1), (2, 1), (3, 3), (3, 3)]
    assert {r["n_links"] for r in got if r["doc_id"] in (1, 2)} == {2}


def test_packing_places_every_token_once(spark):
    sizes = [0, 1, 511, 512, 513, 9000, 17000, 3, 3, None] + [random.Random(i).randrange(1, 3000) for i in range(200)]
    table = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")
    rows = packing.pack_documents(table, per_shard=50).collect()
    placed = {}
    for r in rows:
        placed[r["doc_id"]] = placed.get(r["doc_id"], 0) + r["n_tokens"]
    assert placed == {i: n for i, n in enumerate(sizes) if n}
    bins = {}
    for r in rows:
        bins.setdefault(r["sequence"], []).append((r["position"], r["n_tokens"], r["capacity"]))
    for pieces in bins.values():
        at = 0
        for position, n, capacity in sorted(pieces):
            assert position == at
            at += n
        assert at <= capacity == min(c for c in (512, 1024, 2048, 4096, 8192) if c >= at)


def test_packing_opens_longer_sequences_where_they_fill_better():
    rng = random.Random(5)
    sizes = np.array([rng.randrange(550, 751) for _ in range(2000)])
    owner, _, final = packing.pack(sizes, (512, 1024, 2048, 4096, 8192))
    assert (np.bincount(owner, weights=sizes) <= final).all()
    assert sum(map(packing.sequence_cost, final.tolist())) < 1.2 * sizes.sum()
    assert final.sum() < 1.06 * sizes.sum()
    assert [len(a) for a in packing.pack([], (512, 1024))] == [0, 0, 0]


def test_fingerprints_meet_the_next_text_by_descending_id(spark):
    texts = {5: "The quick fox is in the old barn", 9: "The quick fox is in the old barn", 2: None, 30: "é🙂x", -4: "a b"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_neighbours(docs, parts=3).collect()}
    assert set(got) == set(texts)
    assert got[9]["near_next"] == 1 and got[9]["fingerprint"] == got[5]["fingerprint"]
    order = sorted(texts, reverse=True)
    for own, after in zip(order, order[1:] + order[:1]):
        edited = fingerprints.edited_text(texts[own] or "", texts[after] or "")
        assert got[own]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[own]["n_chars"] == len(texts[own] or "")


def test_toxicity_finds_the_sentence_from_document_labels():
    rng = random.Random(2)
    calm = lambda: " ".join(rng.choice("sun rain tree road lake hill bird song".split()) for _ in range(8)) + "."
    texts = [" ".join(calm() for _ in range(5)) for _ in range(200)]
    labels = [i % 4 == 0 for i in range(200)]
    texts = [t + " You badword you." if y else t for t, y in zip(texts, labels)]
    model = toxicity.fit(texts, labels)
    score, found = model.score(texts[0])
    assert score > 0.5 and ["badword" in texts[0][s["start"]:s["end"]] for s in found] == [True]
    assert model.score(texts[1])[0] < 0.5 and model.score("")[0] < 0.5
    assert 0 <= toxicity.fit([], []).score("x")[0] <= 1


def test_quality_learns_without_bad_labels():
    rng = random.Random(6)
    good = [" ".join(rng.choice("sun rain tree road lake hill".split()) for _ in range(60)) + "." for _ in range(300)]
    bad = ["BUY!! NOW!! " * 30 for _ in range(60)]
    model = quality.fit(good[:150], good[150:] + bad)
    scores = model.score(np.array([quality.features(t) for t in (good[0], bad[0], "")]))
    assert scores[0] >= 0.7 > 0.5 > scores[1] and 0 <= scores[2] <= 1


def test_near_copies_agree_however_the_blocks_are_cut(spark, monkeypatch):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    base = [word() for _ in range(90)]
    texts = [" ".join(word() if rng.random() < 0.015 else w for w in base) for _ in range(60)]
    hashes = jaccard.WordHashes()
    sets = [set(jaccard.shingles(t, hashes).tolist()) for t in texts]
    links = [sum(j != i and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(jaccard.near_duplicates(docs).collect())
    assert [r["n_links"] for r in whole] == links and 0 < sum(links) < 60 * 59
    monkeypatch.setattr(jaccard, "BLOCK", 7)
    assert sorted(jaccard.near_duplicates(docs).collect()) == whole


def test_home_blocks_end_at_documents_or_shingles():
    import pyarrow as pa

    sizes = [1] * (jaccard.HOME_DOCUMENTS + 1) + [jaccard.HOME_SHINGLES + 5, 3]
    n = len(sizes)
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(n)), pa.array([1] * n), pa.array([b""] * n), pa.array(sizes, pa.int32()), pa.array([2] * n, pa.int32())],
        ["doc_id", "copies", "signature", "size", "partition"])
    homes = [h - (2 << 32) for h in next(jaccard.settle(iter([batch])))["home"].to_pylist()]
    assert homes == [0] * jaccard.HOME_DOCUMENTS + [1, 2, 3]

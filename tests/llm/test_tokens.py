"""Token files, byte pairs and piece counts against the tokenizer libraries themselves."""

import base64
import os

import numpy as np
import pytest

from repolens.llm import byte_pairs, packing, token_files
from repolens.llm.wordpieces import PieceCounter, piece_count

FOLDER = os.environ.get("TOKENIZER_DIR")
needs_files = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
TEXTS = ["Hello world, it's 2024!", None, "", "  two  blanks \n\n and\ttabs ", "naïve Straße 東京 🙂🙂", "don't <|endoftext|> stop",
         "á e f \x1c g", "x" * 3000, "word " * 2000, "Hello world, it's 2024!", "ŒUVRE Σας 12345"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i - 7, t, i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3).cache()


@needs_files
def test_token_files_hold_the_library_ids_in_order(spark, documents, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(documents, f"{scratch}/ids", path)
    start = 0
    for row in token_files.read_token_files(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        text = TEXTS[(row["doc_id"] + 7) // 3] or ""
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        start += len(ids)


@needs_files
def test_packed_sequences_hold_the_library_ids(documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    ids = {3 * i - 7: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}
    sequences = {}
    for row in packing.pack_texts(documents).collect():
        piece = ids[row["doc_id"]][row["start"]:row["start"] + row["n_tokens"]]
        assert len(piece) == row["n_tokens"]
        sequences.setdefault((row["sequence"], row["capacity"]), []).extend(piece)
    assert all(len(held) <= capacity for (_, capacity), held in sequences.items())
    assert sum(map(len, sequences.values())) == sum(map(len, ids.values()))


@needs_files
def test_byte_pairs_match_the_library_and_decode_to_the_text(documents):
    import tiktoken

    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.encode_texts(documents, path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[(row["doc_id"] + 7) // 3] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


@needs_files
def test_byte_pairs_leave_texts_in_their_tasks(documents):
    plan = byte_pairs.encode_texts(documents, os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))._jdf.queryExecution().optimizedPlan().toString()
    assert "MapInArrow" in plan and "CoGroup" not in plan and "Aggregate" not in plan


@needs_files
def test_byte_pairs_of_any_blanks_and_long_words_match_the_library():
    import pyarrow as pa
    import tiktoken

    ranks = byte_pairs.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    parts = ["a", "x", " ", " ", "  ", "\n", "\t", "\x85", "\x1c", "\0", "\xa0", "é", "東京", "'s", "'", "12", "!!", "the", "ing", "🙂"]
    rng = np.random.default_rng(5)
    texts = ["".join(rng.choice(parts, rng.integers(15))) for _ in range(3000)]  # made up for the test
    texts += [None, " " * 50, "ab" * 5000, *("".join(rng.choice(list("etaoinshrdlu"), n)) for n in range(100, 160))]
    words = byte_pairs.WordIds(ranks, most=500)
    for at in range(0, len(texts), 90):
        ids, sizes = words.encode(pa.array(texts[at:at + 90], pa.string()))
        found = [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]
        assert found == [library.encode_ordinary(text or "") for text in texts[at:at + 90]]


def greedy(word, first, inner):
    pieces, at = 0, 0
    while at < len(word):
        known = inner if at else first
        size = next((n for n in range(len(word) - at, 0, -1) if word[at:at + n] in known), 0)
        if not size:
            return 1
        at, pieces = at + size, pieces + 1
    return pieces


def test_automaton_counts_like_greedy_search():
    import itertools

    vocabularies = [({"a", "abcdx", "b", "bc", "c", "cdy", "dz"}, None), ({"a", "ab", "abc", "b"}, {"a", "b", "c", "ca", "bca"})]
    for first, inner in vocabularies:
        counter = PieceCounter(first, inner)
        for n in range(1, 7):
            for word in map("".join, itertools.product("abcdz"[:4 if inner else 5], repeat=n)):
                assert counter.count(word) == greedy(word, first, inner or first), word


@needs_files
def test_piece_counts_of_odd_texts(documents):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    got = {r["doc_id"]: r["n"] for r in documents.select("doc_id", piece_count(path).alias("n")).collect()}
    assert got[-4] == got[-1] == 0
    assert got[-7] == got[20] > 5


@needs_files
def test_chunk_ids_match_the_library_while_old_chunks_are_forgotten():
    import pyarrow as pa
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = [*TEXTS, *(f"Word{chr(i)}s, É{chr(i)} {chr(i)}.{chr(i)} ({chr(i)}A)" for i in range(1, 0x400))]
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    chunks = token_files.ChunkIds(path, most=50)
    for at in range(0, len(texts), 9):
        ids, sizes = chunks.encode(pa.array(texts[at:at + 9], pa.string()))
        assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == expected[at:at + 9]
        assert chunks.count(pa.array(texts[at:at + 9], pa.string())).tolist() == sizes.tolist()
        assert len(chunks) + len(chunks.older) < 200

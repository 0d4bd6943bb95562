"""Ids and decoded texts against the tokenizer library itself."""

import os
import random

import numpy as np
import pytest

from repolens.llm import sentence_pieces

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def coded_texts(spark, texts):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(2)
    coded = sentence_pieces.encode_texts(rows, path)
    return {r[0]: r[1:] for r in coded.withColumn("decoded", sentence_pieces.decode_ids("ids", path)).collect()}


def test_ids_and_texts_equal_the_library(spark, library):
    draw = random.Random(7)
    texts = [None, "", " ", "  two  blanks ", "▁", "a▁b", "\n\n", "<s> </s> <0x41>", "ﬁ ①\x00\x1c", "naïve Straße 東京 🙂🙂", "x" * 50_000, "word " * 5000]
    texts += ["".join(draw.choice("aaeetth ns  .,\n▁①é日🙂") for _ in range(40)) for _ in range(2000)]
    texts += ["".join(library.id_to_piece(draw.randint(259, 31_999)) for _ in range(8)) for _ in range(2000)]
    texts += [" " * n + end for n in range(1, 40) for end in ("", "a", "①")]
    found = coded_texts(spark, texts)
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_eos=True)
        assert found[i] == (ids, library.decode(ids)), text


def test_empty_table(spark):
    assert coded_texts(spark, []) == {}


def test_a_word_is_merged_once_whatever_marks_follow_it(library):
    words = sentence_pieces.Words(sentence_pieces.read_pieces(os.path.join(FOLDER, "piece_bpe_32k.model")))
    merged, encode = [], words.encode
    words.encode = lambda texts: merged.extend(texts) or encode(texts)
    met = ["wonderful", "wonderful,", "wonderful!?", "wonderful).", ",", "...", "a.b.", "▁x,", "naïve\U0001F642,", ""]
    words.learn(set(met))
    assert sum("wonderful" in text for text in merged) == 1
    for word in met[:-1]:
        assert np.frombuffer(words[word], "<i4").tolist() == library.encode(word)

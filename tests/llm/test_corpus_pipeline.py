"""Stages of the corpus pipeline on small rows made up for these tests."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from repolens.llm import quality
from tests.llm.test_corpus_operators import made_up_texts


def test_near_copies_keep_one_row_where_ids_repeat_or_are_null(spark):
    text, near, _, other = made_up_texts()[:4]
    rows = [(7, near, "a"), (4, text, "b"), (None, text, "c"), (5, other, "d"), (7, "one of a kind", "e"),
            (None, "also one of a kind", "f"), (8, "...", "g"), (9, "...", "h"), (10, None, "i")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, key string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(r["key"] for r in kept.collect()) == Counter("bdefghi")


def test_quality_stage_keeps_what_counts_as_good(spark, data_dir, monkeypatch):
    docs = spark.createDataFrame([(1, 0.4), (2, 0.6), (3, 0.7), (4, 0.9)], "doc_id long, score double")
    monkeypatch.setattr(quality, "quality", lambda model: F.col("score"))
    for weights, kept in ((np.ones(quality.N_FEATURES), [3, 4]), (np.zeros(quality.N_FEATURES), [1, 2, 3, 4])):
        monkeypatch.setattr(quality, "fit_on_tables", lambda *_: quality.QualityModel(weights, 0.0, 0.5))
        assert [r["doc_id"] for r in corpus_pipeline.drop_poor(spark, docs, f"{data_dir}/sf0.01").orderBy("doc_id").collect()] == kept

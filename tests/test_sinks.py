"""Sources and sinks round-trip their data."""

import json
import os

import pytest
from pyspark.sql import functions as F
from repolens.sources.documents import read_documents, write_documents


def test_document_collection_counts_each_load(spark, scratch):
    df = spark.createDataFrame([(i, None if i % 2 else "x") for i in range(25)], "id long, v string").repartition(3)
    path = os.path.join(scratch, "docs")
    assert write_documents(df, path) == 25
    docs = [json.loads(r.document) for r in read_documents(spark, path).collect()]
    assert len(docs) == 25 and {"id": 1, "v": None} in docs
    # a second load adds its own files and never removes the first load's
    assert write_documents(df, path) == 25
    assert read_documents(spark, path).count() == 50

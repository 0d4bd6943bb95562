"""Clean a corpus and pack it for training: toxicity, quality, near copies, packing.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, sf_dir)`` and
returns the documents it keeps, with all their columns; the last returns the
packed pieces.  Models are fitted on the labels in ``sf_dir`` and the stage's
own documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import jaccard, packing, quality, toxicity
from repolens.session import run_dir
from repolens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.5."""
    model = toxicity.fit_on_tables(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(model)["score"] < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that count as good; all of them where the labels teach nothing."""
    model = quality.fit_on_tables(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality(model) >= quality.GOOD) if model.weights.any() else docs


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each class of near copies.

    Every row gets a key of its own first, so ids may repeat or be null.  Texts
    without words are in no class; they are copies where id and text are equal.
    """
    folder = run_dir(spark, "keyed")
    docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("doc")).write.parquet(folder)
    keyed = spark.read.parquet(folder)
    classes = jaccard.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "doc.text")) \
        .withColumnRenamed("doc_id", "key")
    alone = F.when(F.col("n_links") == 0, F.struct("id", "digest"))
    kept = keyed.select("key", F.col("doc.doc_id").alias("id"), F.sha2("doc.text", 256).alias("digest")) \
        .join(classes, "key") \
        .groupBy(F.when(F.col("n_links") > 0, F.col("class_id")).alias("class_id"), alone.alias("alone")) \
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("first")).select("first.key")
    return keyed.join(kept, "key", "left_semi").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences."""
    return packing.pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is written to the shared folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

"""Bounded samples of documents for models that are fitted on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repolens.session import run_dir


def in_fold(doc_id: str, folds: int, fold: int):
    """Whether a row belongs to a fold: crc32 of the id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds == fold


def _thin(ids: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, evenly spread by a hash of ``doc_id``."""
    n = ids.count()
    if n > most:
        share = int(most / n * 1_000_000)
        ids = ids.filter(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < share)
    return ids.limit(most)


def sample_texts(documents: DataFrame, ids: DataFrame, max_documents: int, max_characters: int):
    """Texts of at most ``max_documents`` of the rows in ``ids``, as a pandas frame.

    ``ids`` has ``doc_id`` and any further columns (labels).  The sampled ids
    are bounded by ``max_documents``, so broadcasting them is safe and the
    texts are read where they lie.  If the sample still holds more than
    ``max_characters``, it is thinned by the same hash, and a text that alone
    exceeds the bound is left out; this keeps the driver's share fixed.
    """
    spark = documents.sparkSession
    picked = _thin(ids.dropDuplicates(["doc_id"]), max_documents)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    path = run_dir(spark, "sample")
    texts.join(F.broadcast(picked), "doc_id").write.parquet(path)
    sample = spark.read.parquet(path).filter(F.length("text") <= max_characters)
    size = sample.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > max_characters:
        share = int(max_characters / size * 1_000_000)
        sample = sample.filter(F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1_000_000)) < share)
    return sample.toPandas().sort_values("doc_id", ignore_index=True)

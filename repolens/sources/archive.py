"""Reading the activity archive stored as yearly shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_event_archive(spark: SparkSession, shards: Mapping[str, str], schema: StructType | None = None) -> DataFrame:
    """Union yearly shards, each tagged with its label as ``year``.

    The label is the shard's name, not derived from ``created_at``: late
    events stay in the shard they were filed in.  One scan per shard is
    unioned by name, so filters and column pruning still reach every scan.
    """
    frames = []
    for label, path in shards.items():
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        if "year" in df.columns:
            df = df.drop("year")
        frames.append(df.withColumn("year", F.lit(str(label))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_partitioned_archive(events: DataFrame, path: str) -> None:
    """Store events partitioned by shard label, so a year filter prunes whole folders."""
    events.write.mode("errorifexists").partitionBy("year").parquet(path)


def read_partitioned_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by :func:`write_partitioned_archive` (``year=<label>`` folders).

    Partition-column type inference is off so labels stay text.
    """
    previous = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled", "true")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        df = spark.read.parquet(path)
        df.schema  # resolve the file index while inference is off
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", previous)
    return df

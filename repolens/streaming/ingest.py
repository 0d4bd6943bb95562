"""Ingest landed search pages as a stream, emitting each qualifying key once ever.

Every micro-batch is an ordinary harvest: of each key, the copy with the lowest
``(landed_id, edge_index)`` stays, unless the key is in the ledger as of the
start or in the keys that earlier micro-batches emitted.  The new records (full
node as JSON Lines, nulls kept) and the new keys (ledger text) go to a folder of
their micro-batch, which appears whole or not at all, so a replay after a
failure finds the same ledger and adds no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from repolens.operators.harvest import RECORD_COLUMNS, new_records
from repolens.operators.keys import ledger_keys
from repolens.session import run_dir
from repolens.sources.schemas import REPOSITORY_NODE
from repolens.sources.tables import read_table
from repolens.streaming.common import run_to_end, table_files, write_batch


def start_ingest_stream(spark: SparkSession, source: str, schema: StructType, ledger: DataFrame,
                        out_dir: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        file_glob: str = "*.parquet", available_now: bool = True):
    """Start the ingest over a folder (or file) of landed search pages.

    ``ledger`` holds the keys already harvested (column ``reponame``).
    Outputs ``<out_dir>/records`` (JSON Lines) and ``<out_dir>/ledger`` (text).
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records_path, ledger_path = f"{out_dir}/records", f"{out_dir}/ledger"

    def on_batch(pages: DataFrame, batch_id: int) -> None:
        known = ledger.select("reponame")
        if batch_id:
            emitted = spark.read.text(ledger_path).filter(F.col("batch_id") < batch_id)
            known = known.unionByName(emitted.select(F.col("value").alias("reponame")))
        records = new_records(pages, known, with_node=True).persist()
        try:
            write_batch(records, records_path, batch_id, fmt="json")
            write_batch(records.select(F.col("reponame").alias("value")), ledger_path, batch_id, fmt="text")
        finally:
            records.unpersist()

    writer = reader.parquet(source).writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


RECORDS_SCHEMA = StructType([
    StructField("reponame", StringType()), StructField("landed_id", LongType()),
    StructField("edge_index", IntegerType()), StructField("stargazerCount", LongType()),
    StructField("created_at", TimestampType()), StructField("primary_language", StringType()),
    StructField("language_count", IntegerType()), StructField("node", REPOSITORY_NODE)])


def read_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records emitted so far, in the harvest's record columns."""
    return spark.read.schema(RECORDS_SCHEMA).json(f"{out_dir}/records").select(*RECORD_COLUMNS)


def ingest_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the landed pages to the end and return the emitted records."""
    source = table_files(base_dir, "search_pages")
    schema = spark.read.parquet(source).schema
    ledger = ledger_keys(read_table(spark, base_dir, "seen_keys"))
    work = run_dir(spark, "ingest-stream")
    query = start_ingest_stream(spark, source, schema, ledger, f"{work}/out", f"{work}/checkpoint")
    run_to_end(query)
    return read_records(spark, f"{work}/out")

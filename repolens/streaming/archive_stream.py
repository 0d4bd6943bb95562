"""Small teams per year, maintained while archive events arrive as a stream.

Per ``(year, repository)`` the job must know the distinct actors seen so
far.  The stream keeps each distinct ``(year, repo, actor)`` once in
Spark's state store (``dropDuplicates`` without a watermark, so keys never
expire and late events count under their shard label however old they
are).  The state is partitioned by the whole triple, so a repository that
holds a large share of the events is spread over all state partitions, and
repeats are removed inside each batch of input rows before the exchange, so
a hot (repository, actor) pair sends few rows, not all of them.
Each micro-batch appends only its new triples to a table in the shared
folder and, optionally, writes the updated per-year counts next to it.
Offsets, state and outputs are checkpointed, so a stop and restart neither
loses nor double-counts a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from repolens.operators.archive import filter_events
from repolens.session import run_dir
from repolens.streaming.common import distinct_in_batches, run_to_end, table_files, write_batch


def counts_from_triples(triples: DataFrame, max_actors: int = 3) -> DataFrame:
    """Per-year count of groups with at most ``max_actors`` distinct non-null actors."""
    per_group = triples.groupBy("year", "repo_id").agg(F.count("actor_id").alias("n"))
    return per_group.filter(F.col("n") <= max_actors).groupBy("year") \
        .agg(F.count(F.lit(1)).alias("repo_count")).orderBy("year")


def start_small_teams_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str,
                             checkpoint: str, max_files_per_trigger: int | None = None, file_glob: str = "*.parquet",
                             emit_counts: bool = True, available_now: bool = True):
    """Start the incremental job over a folder (or file) of archive Parquet files.

    Outputs: ``<out_dir>/triples`` (the distinct triples, one folder per
    micro-batch) and, when ``emit_counts``, ``<out_dir>/counts`` with the
    per-year counts after each micro-batch.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source)
    triples = filter_events(events).select(
        "year", F.col("repo.id").alias("repo_id"), F.col("actor.id").alias("actor_id"))
    keys = ["year", "repo_id", "actor_id"]
    new_triples = distinct_in_batches(triples).dropDuplicates(keys)
    triples_path, counts_path = f"{out_dir}/triples", f"{out_dir}/counts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, triples_path, batch_id)
        if emit_counts:
            done = spark.read.parquet(triples_path).filter(F.col("batch_id") <= batch_id)
            write_batch(counts_from_triples(done), counts_path, batch_id)

    writer = new_triples.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_small_teams(spark: SparkSession, out_dir: str, max_actors: int = 3) -> DataFrame:
    """The current per-year counts from the job's triples table."""
    return counts_from_triples(spark.read.parquet(f"{out_dir}/triples").drop("batch_id"), max_actors)


def small_teams_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the archive table to the end and return the per-year small-team counts."""
    source = table_files(base_dir, "archive_events")
    schema = spark.read.parquet(source).schema
    work = run_dir(spark, "small-teams-stream")
    query = start_small_teams_stream(spark, source, schema, f"{work}/out", f"{work}/checkpoint")
    run_to_end(query)
    return read_small_teams(spark, f"{work}/out")

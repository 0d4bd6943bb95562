"""Helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def table_files(base_dir: str, name: str) -> str:
    """Source pattern of a table, stored as one Parquet file or as a folder of part files."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output under ``batch_id=<n>``, exactly once.

    Files are written to a folder of this attempt, which readers of ``path``
    skip, and the finished folder is renamed.  A micro-batch replayed after a
    failure carries the same rows, so it writes nothing when its folder is
    there already, and files of an unfinished attempt are never read.
    """
    spark = df.sparkSession
    attempt, target = (spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}")
                       for name in (f"_attempt-{uuid.uuid4().hex}", f"batch_id={batch_id}"))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    writer = df.write.format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.save(attempt.toString())
    if not files.rename(attempt, target):
        raise OSError(f"could not move {attempt.toString()} to {target.toString()}")


def run_to_end(query) -> None:
    """Block until an ``availableNow`` query has consumed its input."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def distinct_in_batches(df: DataFrame) -> DataFrame:
    """Drop rows repeated inside each Arrow batch of the input.

    A stateless reduction before a stateful operator's exchange: of a row that
    makes up much of the input, only one copy a batch crosses the network.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            yield from rows.group_by(rows.column_names, use_threads=False).aggregate([]).to_batches()

    return df.mapInArrow(reduce, df.schema)

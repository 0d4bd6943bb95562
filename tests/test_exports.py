"""Writer jobs produce the files their readers expect."""

import json
import os

from pyspark.sql import functions as F
from repolens.sources.tables import read_table


def test_replayed_stream_batch_is_not_written_twice(spark, scratch):
    from repolens.streaming.common import write_batch

    df = spark.createDataFrame([(1,), (2,)], "x long")
    path = os.path.join(scratch, "sink")
    df.write.parquet(os.path.join(path, "_attempt-interrupted"))  # what a write stopped before its end leaves
    write_batch(df, path, 0)
    write_batch(df, path, 0)
    write_batch(df, path, 1)
    assert spark.read.parquet(path).count() == 4

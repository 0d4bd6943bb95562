"""Global positions without a single-partition sort.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here rows are range-partitioned on the sort key, numbered inside
each partition, and shifted by the sizes of the earlier partitions.  Only
one number per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repolens.session import shared_dir


def global_position(df: DataFrame, order: Sequence[str], out: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    ``order`` must be unique per row.  The ranked table is checkpointed to
    the shared folder so that the partition sizes and the numbering come
    from the same materialised partitioning.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(w) - 1).checkpoint()
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size")).collect()
    offsets, run = [], 0
    for r in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((r["_pid"], run))
        run += r["_size"]
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset bigint")
    return local.join(F.broadcast(off), "_pid").withColumn(out, F.col("_local") + F.col("_offset")) \
        .drop("_pid", "_local", "_offset")


def mean_ranks(counts: DataFrame, group: Sequence[str], value: str, n: str = "n", out: str = "rank") -> DataFrame:
    """Add the 1-based rank of each value in its group, equal rows sharing the mean of theirs.

    ``counts`` has one row for each value of a group, ``n`` saying how many rows
    hold it.  Values are sorted over ranges; a range starts from the rows that
    the group has in earlier ones, so no task holds a group.
    """
    spark = counts.sparkSession
    shared_dir(spark)
    group = list(group)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_here = Window.partitionBy("_pid", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    rows = counts.repartitionByRange(parts, *group, value).withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_upto", F.sum(n).over(sorted_here)).checkpoint()
    runs = rows.groupBy("_pid", *group).agg(F.sum(n).alias("_n")) \
        .withColumn("_earlier", F.sum("_n").over(Window.partitionBy(*group).orderBy("_pid")) - F.col("_n")).drop("_n")
    return rows.join(runs, ["_pid", *group]) \
        .withColumn(out, F.col("_earlier") + F.col("_upto") - (F.col(n) - 1) / 2).drop("_pid", "_upto", "_earlier")

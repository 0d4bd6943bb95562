"""A document-collection sink written as a Spark Python data source.

Records are loaded as JSON documents.  Each task writes its partition in one
batch to its own file, named by the load's run id and the partition number,
and renames it into place only when complete, so a retried task replaces its
own earlier attempt of the same load instead of duplicating documents, and a
new load adds files next to earlier ones.  The driver-side commit records
how many documents the load wrote.  The collection here is a folder of JSON Lines
files on a path every executor can reach; a connector to a document
database would implement the same ``write``/``commit`` pair.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from repolens.session import local_path

MANIFEST = "_LOAD-{run}.json"


@dataclass
class WrittenPartition(WriterCommitMessage):
    partition: int
    documents: int


class DocumentCollectionWriter(DataSourceWriter):
    def __init__(self, options: dict, overwrite: bool):
        self.path = local_path(options["path"])
        self.column = options.get("column", "document")
        self.batch_size = int(options.get("batch_size", "1000"))
        self.run = options["run"]
        self.overwrite = overwrite

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        os.makedirs(self.path, exist_ok=True)
        final = os.path.join(self.path, f"part-{self.run}-{part:05d}.jsonl")
        tmp = os.path.join(self.path, f".part-{part:05d}-{uuid.uuid4().hex}.tmp")
        count, batch = 0, []
        with open(tmp, "w", encoding="utf-8") as fh:
            for row in iterator:
                batch.append(row[self.column])
                if len(batch) >= self.batch_size:
                    fh.write("\n".join(batch) + "\n")
                    count += len(batch)
                    batch = []
            if batch:
                fh.write("\n".join(batch) + "\n")
                count += len(batch)
        os.replace(tmp, final)
        return WrittenPartition(part, count)

    def commit(self, messages):
        total = sum(m.documents for m in messages if m is not None)
        os.makedirs(self.path, exist_ok=True)
        with open(os.path.join(self.path, MANIFEST.format(run=self.run)), "w", encoding="utf-8") as fh:
            json.dump({"documents": total, "partitions": len(messages)}, fh)

    def abort(self, messages):
        pass


class DocumentCollection(DataSource):
    """``df.write.format("document_collection").option("path", ...)``; one JSON text column."""

    @classmethod
    def name(cls):
        return "document_collection"

    def writer(self, schema, overwrite: bool):
        return DocumentCollectionWriter(self.options, overwrite)


def write_documents(df: DataFrame, path: str, batch_size: int = 1000) -> int:
    """Write every row of ``df`` as one JSON document (nulls kept) and return the count."""
    spark = df.sparkSession
    spark.dataSource.register(DocumentCollection)
    docs = df.select(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                               {"ignoreNullFields": "false"}).alias("document"))
    run = uuid.uuid4().hex[:12]
    docs.write.format("document_collection").mode("append").option("path", path).option("run", run) \
        .option("batch_size", str(batch_size)).save()
    with open(os.path.join(local_path(path), MANIFEST.format(run=run)), encoding="utf-8") as fh:
        return int(json.load(fh)["documents"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The collection's documents as a ``document`` text column."""
    return spark.read.text(f"{path}/part-*.jsonl").withColumnRenamed("value", "document")

"""Streaming jobs: the final result equals the batch job, and a restart changes nothing."""

import os

import pyarrow.parquet as pq

from repolens.operators.keys import ledger_keys
from repolens.plans import archive, harvest
from repolens.sources.tables import read_table
from repolens.streaming import archive_stream, ingest


def split_table(src: str, dest: str, parts: int, order: str) -> list[str]:
    """Write a table as ``parts`` files in ``order``; returns the file paths in arrival order."""
    table = pq.read_table(src).sort_by(order)
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_small_teams_stream_survives_a_restart(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    staging = os.path.join(scratch, "all")
    paths = split_table(os.path.join(base, "archive_events.parquet"), staging, 4, "event_id")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    schema = spark.read.parquet(paths[0]).schema
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for step, batch in enumerate([paths[:2], paths[2:]]):
        for p in batch:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        q = archive_stream.start_small_teams_stream(spark, landing, schema, out, cp, max_files_per_trigger=1)
        archive_stream.run_to_end(q)
    got = archive_stream.read_small_teams(spark, out).collect()
    want = archive.small_teams_per_year(spark, base).collect()
    assert got == want
    counts = spark.read.parquet(os.path.join(out, "counts"))
    last = counts.agg({"batch_id": "max"}).first()[0]
    assert sorted(map(tuple, counts.filter(f"batch_id = {last}").drop("batch_id").collect())) == \
        sorted(map(tuple, want))


def test_ingest_stream_emits_each_key_once_across_a_restart(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    staging = os.path.join(scratch, "all")
    paths = split_table(os.path.join(base, "search_pages.parquet"), staging, 5, "landed_id")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    schema = spark.read.parquet(paths[0]).schema
    ledger = ledger_keys(read_table(spark, base, "seen_keys"))
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    for batch in (paths[:2], paths[2:3], paths[3:]):
        for p in batch:
            os.link(p, os.path.join(landing, os.path.basename(p)))
        q = ingest.start_ingest_stream(spark, landing, schema, ledger, out, cp, max_files_per_trigger=1)
        ingest.run_to_end(q)
    got = sorted(map(tuple, ingest.read_records(spark, out).collect()))
    want = sorted(map(tuple, harvest.harvest_new_records(spark, base).collect()))
    assert got == want
    keys = spark.read.text(os.path.join(out, "ledger")).collect()
    assert len(keys) == len({r.value for r in keys}) == len(want)


def test_streams_read_tables_stored_as_folders(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    for table, order in (("archive_events", "event_id"), ("search_pages", "landed_id"), ("seen_keys", None)):
        source, target = os.path.join(base, f"{table}.parquet"), os.path.join(scratch, f"{table}.parquet")
        if order:
            split_table(source, target, 3, order)
        else:
            os.symlink(source, target)
    assert archive_stream.small_teams_stream(spark, scratch).collect() == archive.small_teams_per_year(spark, base).collect()
    got = sorted(map(tuple, ingest.ingest_stream(spark, scratch).collect()))
    assert got == sorted(map(tuple, harvest.harvest_new_records(spark, base).collect()))

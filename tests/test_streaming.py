"""Streams: restart without loss or repeats, and agreement with batch results."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from ragloom.streaming import jobs

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = ("source_file string, path string, category string, content string, source_path string, "
          "landed_at timestamp, ingested_at timestamp")


def _deliveries(spark):
    rows = []
    for batch in range(6):
        t = T0 + dt.timedelta(hours=6 * batch)
        for doc in range(4):
            text = None if (doc == 3 and batch == 2) else f"doc {doc} version {batch // 2} " * (10 + 20 * doc)
            rows.append((f"d{doc}.txt", f"x/d{doc}.txt", "hr" if batch < 4 else "HR", text,
                         f"landing/{batch}.json", t - dt.timedelta(days=doc), t))
    rows.append(rows[-1])
    return spark.createDataFrame(rows, SCHEMA)


def _write_batches(df, folder, batches):
    for i, t in enumerate(batches):
        df.filter(F.col("ingested_at") == F.lit(t)).coalesce(1).write.parquet(f"{folder}/b{i:03d}")


def test_landing_stream_reads_each_path_once(spark):
    root = tempfile.mkdtemp(prefix="ragloom-landing-")
    landing_dir = f"{root}/landing"
    os.makedirs(f"{landing_dir}/raw/2025")
    record = {"source_file": "a.txt", "path": "hr/a.txt", "category": "hr", "content": "x" * 70}
    with open(f"{landing_dir}/raw/2025/a.json", "w") as fh:
        json.dump([record, dict(record, source_file="b.txt")], fh)
    with open(f"{landing_dir}/raw/2025/bad.json", "w") as fh:
        fh.write('{"source_file": ')  # made-up truncated file for the test
    first = jobs.ingest_landing_stream(spark, landing_dir, root)
    assert first.count() == 2
    assert {r["source_path"] for r in first.collect()} == {"raw/2025/a.json"}
    with open(f"{landing_dir}/raw/2025/a.json", "w") as fh:
        json.dump([dict(record, content="rewritten " * 10)], fh)
    with open(f"{landing_dir}/raw/2025/c.json", "w") as fh:
        json.dump(dict(record, source_file="c.txt", owner="new field"), fh)
    second = jobs.ingest_landing_stream(spark, landing_dir, root)
    assert second.count() == 3 and "owner" in second.columns
    assert second.filter(F.col("content").startswith("rewritten")).count() == 0
    quarantine = jobs.read_stream_table(spark, f"{root}/dev/quarantine")
    assert [r["reason"] for r in quarantine.collect()] == ["invalid_json"]


def test_landing_table_stream_keeps_first_arrivals(spark):
    root = tempfile.mkdtemp(prefix="ragloom-landing-table-")
    schema = "file_id long, file_path string, modified_at timestamp, size_bytes long, body string"

    def arrive(*rows):
        made = [(i, path, dt.datetime(2025, 1, day), 1, json.dumps([{"source_file": path, "path": path, "category": "hr", "content": text * 20}]))
                for i, path, day, text in rows]
        table = spark.createDataFrame(made, schema)
        table.write.mode("append").parquet(f"{root}/incoming")
        bronze = jobs.ingest_landing_table_stream(spark, f"{root}/incoming", table.schema, root)
        return sorted((r.source_path, r.content[:5]) for r in bronze.collect())

    assert arrive((1, "a.json", 2, "later"), (2, "a.json", 1, "first"), (3, "b.json", 1, "first")) == [("a.json", "first"), ("b.json", "first")]
    assert arrive((4, "a.json", 3, "again"), (5, "c.json", 3, "first")) == [("a.json", "first"), ("b.json", "first"), ("c.json", "first")]
    assert arrive((6, "c.json", 4, "again")) == [("a.json", "first"), ("b.json", "first"), ("c.json", "first")]

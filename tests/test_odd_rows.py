"""Results on rows that the bundled tables lack: odd vectors, close timestamps, several environments."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from ragloom.operators import search, versions
from ragloom.sources import tables
from ragloom.session import scratch_path
from ragloom.streaming import jobs


def test_vectors_with_nan_take_no_place_among_the_hits(spark):
    index = spark.createDataFrame([(str(i), [float(i), 1.0]) for i in range(6)] + [(f"n{i}", [math.nan, 1.0]) for i in range(3)], "key string, vector array<double>")
    queries = spark.createDataFrame([("q", [1.0, 0.0], 3)], "qid string, vector array<double>, k int")
    hits = search.top_k(queries, index, 2, metric="dot").orderBy("rank").collect()
    assert [r.key for r in hits] == ["5", "4", "3"]


def test_rows_that_differ_in_microseconds_are_different(spark):
    at = dt.datetime(2025, 1, 6, 12, 0, 0, 100)
    row = ("a.json", "a", "x.json", dt.datetime(2025, 1, 6))
    rows = [(*row, at), (*row, at + dt.timedelta(microseconds=100)), (*row, at)]
    df = spark.createDataFrame(rows, "source_file string, path string, source_path string, ingested_at timestamp, landed_at timestamp")
    assert [r.n_copies for r in versions.duplicate_deliveries(df).collect()] == [2]
    keyed = df.withColumn("key", F.lit(1))
    changes = tables.change_feed(keyed.where(F.col("landed_at") == at).limit(1), keyed.where(F.col("landed_at") > at), "key")
    assert [r.change_type for r in changes.collect()] == ["update"]


def test_compaction_fills_its_files(spark):
    root = scratch_path(spark, "compact-test")
    out = tables.compact(spark.range(1000).repartition(7), root, rows_per_file=100)
    sizes = [r["count"] for r in out.groupBy(F.input_file_name()).count().collect()]
    assert sizes == [100] * 10 and out.distinct().count() == 1000


def test_environments_keep_their_own_bronze(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    record = {"source_file": "s", "path": "p", "category": "c", "content": "a text"}
    (landing / "a b+c.json").write_text(json.dumps(record))
    root = str(tmp_path / "out")
    dev = jobs.ingest_landing_stream(spark, str(landing), root, "dev")
    prod = jobs.ingest_landing_stream(spark, str(landing), root, "prod")
    assert [r.environment for r in dev.collect()] == ["dev"]
    assert [(r.environment, r.source_path) for r in prod.collect()] == [("prod", "a b+c.json")]

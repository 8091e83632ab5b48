"""Type-2 chunk history: replay, single steps, time travel and the batch fixture."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from ragloom.operators import history
from ragloom.operators.chunking import documents_as_raw


def _sha(*parts):
    return hashlib.sha256("||".join(p for p in parts if p is not None).encode("utf-8")).hexdigest()


def _simulate(rows):
    """One refresh per distinct ingested_at, written as a plain loop over batches."""
    for r in rows:
        r["record_id"] = _sha(r["source_file"], r["path"])
        r["content_hash"] = _sha(r["content"], r["category"])
    table, current = [], {}
    for t in sorted({r["ingested_at"] for r in rows}):
        seen = [r for r in rows if r["ingested_at"] <= t]
        latest = {}
        for r in seen:
            key = (r["ingested_at"], r["source_path"], r["content_hash"])
            if r["record_id"] not in latest or key > latest[r["record_id"]][0]:
                latest[r["record_id"]] = (key, r)
        for rid, (_, r) in latest.items():
            if current.get(rid) == r["content_hash"]:
                continue
            for row in table:
                if row["record_id"] == rid and row["is_current"]:
                    row["valid_to"], row["is_current"] = t, False
            current.pop(rid, None)
            text = r["content"] or ""
            starts = list(range(0, len(text), 400))
            kept = [(i, text[s:s + 500]) for i, s in enumerate(starts) if len(text[s:s + 500]) > 50]
            for i, chunk in kept:
                table.append({"chunk_key": _sha(rid, r["content_hash"], str(i)), "record_id": rid,
                              "chunk_index": i, "chunk": chunk, "content_hash": r["content_hash"],
                              "valid_from": t, "valid_to": None, "is_current": True})
            if kept:
                current[rid] = r["content_hash"]
    return table


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_replay_equals_batch_by_batch_refresh(spark, request, folder):
    table_dir = request.getfixturevalue(folder)
    bronze = spark.read.parquet(f"{table_dir}/policy_deliveries.parquet")
    rows = [r.asDict() for r in bronze.select("source_file", "path", "category", "content", "source_path",
                                              "ingested_at").collect()]
    expected = sorted((r["chunk_key"], r["valid_from"], r["valid_to"], r["is_current"], r["chunk"])
                      for r in _simulate(rows))
    got = sorted(tuple(r) for r in history.replay_chunk_history(bronze)
                 .select("chunk_key", "valid_from", "valid_to", "is_current", "chunk").collect())
    assert got == expected


def test_at_most_one_current_version_and_no_overlap(spark, odd_dir):
    hist = history.replay_chunk_history(spark.read.parquet(f"{odd_dir}/policy_deliveries.parquet"))
    versions = hist.filter("is_current").groupBy("record_id").agg(F.count_distinct("content_hash").alias("n"))
    assert versions.filter("n > 1").count() == 0
    periods = history.document_version_timeline(hist).collect()
    by_doc = {}
    for p in periods:
        by_doc.setdefault(p["record_id"], []).append(p)
    for rows in by_doc.values():
        rows.sort(key=lambda p: p["version_no"])
        for a, b in zip(rows, rows[1:]):
            assert a["valid_to"] is not None and a["valid_to"] <= b["valid_from"]


def test_time_travel_laws(spark, odd_dir):
    bronze = spark.read.parquet(f"{odd_dir}/policy_deliveries.parquet")
    hist = history.replay_chunk_history(bronze)
    first, last = bronze.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    assert history.chunks_as_of(hist, first - dt.timedelta(seconds=1)).count() == 0
    at_end = {r[0] for r in history.chunks_as_of(hist, last).select("chunk_key").collect()}
    assert at_end == {r[0] for r in hist.filter("is_current").select("chunk_key").collect()}


def test_step_without_changes_adds_nothing(spark, small_dir):
    bronze = spark.read.parquet(f"{small_dir}/policy_deliveries.parquet")
    as_of = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    silver = history.refresh_chunks(bronze, as_of)
    _, expired, inserted = history.scd2_changes(silver, bronze, as_of)
    assert inserted.count() == 0
    assert expired.filter(F.col("valid_to").isNotNull()).count() == 0


def _batches(documents):
    raw = documents_as_raw(documents).withColumn("id", F.col("doc_id"))
    ts = lambda s: F.lit(dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)).cast("timestamp")
    base = raw.withColumn("source_path", F.lit("landing/batch.json"))
    b1 = base.filter(F.col("id") % 10 != 9).withColumn("ingested_at", ts("2024-01-01"))
    new = base.filter(F.col("id") % 10 == 9)
    revised = base.filter(F.col("id") % 10 == 0).withColumn("content", F.concat(F.lit("Revised. "), "content"))
    moved = base.filter(F.col("id") % 10 == 1).withColumn("category", F.lit("moved"))
    again = base.filter(F.col("id") % 10 == 2)
    cut = base.filter(F.col("id") % 50 == 3).withColumn("content", F.substring("content", 1, 40))
    b2 = new.unionByName(revised).unionByName(moved).unionByName(again).unionByName(cut) \
        .withColumn("ingested_at", ts("2024-02-01"))
    b3 = base.filter(F.col("id") % 20 == 0).withColumn("ingested_at", ts("2024-03-01"))
    return [b1, b2, b3]


def test_three_batch_fixture_counts(spark, medium_dir):
    documents = spark.read.parquet(f"{medium_dir}/documents.parquet")
    batches = _batches(documents)
    expected = [(900, 5762, 0, 5762, 5762), (1320, 1971, 1487, 6246, 7733), (1370, 408, 409, 6245, 8141)]
    bronze, silver = None, None
    for batch, (n_bronze, n_inserted, n_expired, n_current, n_total) in zip(batches, expected):
        bronze = batch if bronze is None else bronze.unionByName(batch)
        as_of = batch.agg(F.max("ingested_at")).first()[0]
        if silver is None:
            silver = history.refresh_chunks(bronze, as_of)
            inserted, expired_n = silver.count(), 0
        else:
            _, expired, inserted_rows = history.scd2_changes(silver, bronze, as_of)
            inserted = inserted_rows.count()
            expired_n = expired.filter(F.col("valid_to") == F.lit(as_of)).count()
            silver = expired.unionByName(inserted_rows)
        silver = spark.createDataFrame(silver.collect(), silver.schema)
        assert bronze.count() == n_bronze
        assert (inserted, expired_n) == (n_inserted, n_expired)
        assert silver.filter("is_current").count() == n_current
        assert silver.count() == n_total


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

T0 = dt.datetime(2025, 1, 1)  # naive UTC: the test process runs with TZ=UTC
TEXTS = [None, "", "short text", "a" * 51, "b" * 420, "c" * 900, "a" * 51 + " ", "d" * 1300]

delivery = st.tuples(
    st.integers(0, 2),            # document
    st.integers(0, 5),            # batch
    st.sampled_from(TEXTS),       # content
    st.sampled_from(["hr", "HR", None]),
    st.sampled_from(["s/1.json", "s/2.json"]),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(delivery, min_size=1, max_size=25))
def test_replay_property(spark, rows):
    records = [{"source_file": f"d{doc}.txt", "path": f"x/d{doc}.txt", "category": category, "content": text,
                "source_path": source, "ingested_at": T0 + dt.timedelta(hours=6 * batch)}
               for doc, batch, text, category, source in rows]
    bronze = spark.createDataFrame(
        [(r["source_file"], r["path"], r["category"], r["content"], r["source_path"], r["ingested_at"])
         for r in records],
        "source_file string, path string, category string, content string, source_path string, "
        "ingested_at timestamp")
    expected = sorted((r["chunk_key"], r["valid_from"], r["valid_to"], r["is_current"])
                      for r in _simulate([dict(r) for r in records]))
    got = sorted(tuple(r) for r in history.replay_chunk_history(bronze)
                 .select("chunk_key", "valid_from", "valid_to", "is_current").collect())
    assert got == expected

"""Chunk windows, keys and the chunk-count law."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ragloom.functions.keys import add_document_keys
from ragloom.functions.text import explode_windows, window_starts
from ragloom.operators.chunking import chunk_documents, chunk_versions, content_windows

# Text length -> lengths of the kept chunks with 500/100 windows longer than 50.
BOUNDARIES = [
    (0, []), (50, []), (51, [51]), (400, [400]), (401, [401]), (450, [450]), (451, [451, 51]),
    (500, [500, 100]), (850, [500, 450]), (851, [500, 451, 51]), (1000, [500, 500, 200]),
]


def _chunks(spark, texts):
    rows = [(f"f{i}.txt", f"p/{i}", "hr", t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "source_file string, path string, category string, content string")
    return chunk_versions(add_document_keys(df))


@pytest.mark.parametrize("length,expected", BOUNDARIES)
def test_kept_chunk_lengths(spark, length, expected):
    got = _chunks(spark, ["x" * length]).orderBy("chunk_index").select("chunk_length").collect()
    assert [r[0] for r in got] == expected


def test_null_and_empty_text_give_no_chunks(spark):
    assert _chunks(spark, [None, ""]).count() == 0


def test_windows_count_code_points_and_keep_crlf(spark):
    text = "﻿" + "a\r\n" * 200 + "\U0001F600" * 10
    rows = _chunks(spark, [text]).orderBy("chunk_index").collect()
    assert "".join(r["chunk"][:400] for r in rows[:-1]) + rows[-1]["chunk"] == text
    assert all(r["chunk_length"] == len(r["chunk"]) for r in rows)


def test_known_keys(spark):
    df = spark.createDataFrame([("a.txt", "hr/a.txt", "hr", "x" * 60)],
                               "source_file string, path string, category string, content string")
    row = chunk_versions(add_document_keys(df)).collect()[0]
    assert row["record_id"] == "a0e5686e88ba0a47aa6129a2059238f8f951c9cd34cc627df324d463c354ac2a"
    assert row["content_hash"] == "88745b0cc5b26985b4a4b8cd09c4d4987cb304242e7d8e1226604e75528498e0"
    assert row["chunk_key"] == "3bd367eabf84aa2bea9598bf41dc9be7d6f2f9d9a9702a9dbe4ab8a10aed0a6b"


def test_null_parts_share_keys(spark):
    df = spark.createDataFrame([("a", None, None, None), (None, "a", None, None), (None, None, None, None)],
                               "source_file string, path string, category string, content string")
    rows = add_document_keys(df).collect()
    assert rows[0]["record_id"] == rows[1]["record_id"]
    assert rows[2]["record_id"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_overlap_must_be_below_size():
    with pytest.raises(ValueError):
        window_starts(F.lit("abc"), 100, 100)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=3000), min_size=1, max_size=6))
def test_chunk_count_law(spark, lengths):
    got = {r["path"]: r["n"] for r in _chunks(spark, ["y" * n for n in lengths])
           .groupBy("path").agg(F.count(F.lit(1)).alias("n")).collect()}
    for i, n in enumerate(lengths):
        expected = math.ceil((n - 50) / 400) if n > 50 else 0
        assert got.get(f"p/{i}", 0) == expected


def test_content_windows_law(spark):
    rows = [("f.txt", "p", "c", "z" * n, "s", None) for n in (1, 400, 401, 1200)]
    df = spark.createDataFrame(rows, "source_file string, path string, category string, content string, "
                                     "source_path string, ingested_at timestamp")
    windows = content_windows(df)
    counts = sorted(r[0] for r in windows.groupBy("content_hash").count().select("count").collect())
    assert counts == sorted(math.ceil(n / 400) for n in (1, 400, 401, 1200))


def test_chunking_stays_in_the_jvm(spark, medium_dir):
    bronze = spark.read.parquet(f"{medium_dir}/policy_deliveries.parquet")
    plan = chunk_documents(bronze)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_explode_windows_keeps_other_columns(spark):
    df = spark.createDataFrame([(7, "q" * 900)], "id int, body string")
    out = explode_windows(df, "body", 500, 100, 50)
    assert out.columns == ["id", "chunk_index", "chunk", "chunk_length"]
    assert [r["chunk_length"] for r in out.orderBy("chunk_index").collect()] == [500, 500, 100]

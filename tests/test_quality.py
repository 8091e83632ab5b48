"""Quality gates catch seeded violations; monitoring reads decisions correctly."""

from __future__ import annotations

import datetime as dt

import pytest

from ragloom.operators import quality


def test_missing_columns_listed_in_order(spark):
    df = spark.createDataFrame([("a", None)], "path string, Category string")
    rows = [tuple(r) for r in quality.missing_columns(spark, df, "bronze", quality.BRONZE_REQUIRED).collect()]
    assert rows == [("bronze", "content"), ("bronze", "source_file"), ("bronze", "category")]
    with pytest.raises(quality.GateFailure, match="content, source_file, category"):
        quality.require_columns(df, quality.BRONZE_REQUIRED, "bronze")


def test_all_null_column_counts_as_present(spark):
    df = spark.createDataFrame([(None, None, None, None)],
                               "content string, source_file string, path string, category string")
    assert quality.missing_columns(spark, df, "bronze", quality.BRONZE_REQUIRED).count() == 0


def test_vector_problems_first_one_wins(spark):
    rows = [("k1", None), ("k2", []), ("k3", [1.0, 2.0]), ("k4", [float("nan")] * 3),
            ("k5", [0.0, 0.0, 0.0]), ("k6", [0.0, 1.0, 0.0]), ("k7", [float("inf"), 0.0, 0.0])]
    gold = spark.createDataFrame([(k, v, "m") for k, v in rows], "chunk_key string, embedding array<float>, "
                                                                 "embedding_model string")
    got = {r["chunk_key"]: (r["problem"], r["n_values"]) for r in quality.invalid_vectors(gold, 3).collect()}
    assert got == {"k1": ("null", None), "k2": ("empty", 0), "k3": ("wrong_length", 2), "k4": ("non_finite", 3),
                   "k5": ("zero", 3), "k7": ("non_finite", 3)}
    assert quality.missing_embeddings(gold).count() == 1


def test_duplicate_gate_counts_keys_not_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",), ("c",)], "chunk_key string")
    gate = quality.duplicate_keys(df)
    assert sorted(tuple(r) for r in gate.collect()) == [("a", 3), ("b", 2)]
    with pytest.raises(quality.GateFailure, match="2 violation"):
        quality.enforce(gate, "repeated chunk keys")


def test_compaction_bounds_files_and_rows(spark, medium_dir):
    import math

    from pyspark.sql import functions as F

    from ragloom.plans import refresh
    compacted = refresh.compact_deliveries(spark, medium_dir, rows_per_file=100)
    original = spark.read.parquet(f"{medium_dir}/policy_deliveries.parquet")
    per_file = compacted.groupBy(F.input_file_name()).count().collect()
    assert len(per_file) <= math.ceil(original.count() / 100)
    assert max(r["count"] for r in per_file) <= 100
    assert compacted.exceptAll(original).count() == 0 and original.exceptAll(compacted).count() == 0

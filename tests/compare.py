"""Row-set comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["policy_deliveries", "landing_files", "indexed_chunks", "ask_requests", "question_presets",
          "search_probes", "embedding_responses", "answer_responses", "documents", "benchmark", "embeddings"]


def duckdb_rows(sql: str, table_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(table_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None  # toPandas turns a NULL in an integer column into NaN
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return None
        ts = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return ts.date().isoformat() if ts == ts.normalize() else ts.isoformat()
    if hasattr(value, "isoformat"):
        if hasattr(value, "hour") and value.hour == value.minute == value.second == value.microsecond == 0:
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, _norm(v)) for k, v in value.items())
    if isinstance(value, np.ndarray):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, np.generic):
        return _norm(value.item())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return value.item()
    return value


def normalised_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in pdf[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def assert_same_rows(spark_df, sql: str, table_dir: str) -> None:
    expected = duckdb_rows(sql, table_dir)
    actual = spark_rows(spark_df)
    assert list(actual.columns) == list(expected.columns) or sorted(actual.columns) == sorted(expected.columns), \
        (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    a = normalised_rows(actual, cols)
    e = normalised_rows(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    diff = [(x, y) for x, y in zip(a, e) if x != y]
    assert not diff, f"{len(diff)} differing rows, first: {diff[0]}"

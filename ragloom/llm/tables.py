"""Writing intermediate results once, and small helpers for Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from ragloom.session import scratch_path, ship_package

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once under the shared checkpoint folder and reads it back.

    The copy cuts the lineage, survives the loss of executors, and lets Spark
    drop the shuffle files of the work behind it.  It is removed when the
    session's JVM ends.
    """
    spark = df.sparkSession
    ship_package(spark)
    target = scratch_path(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(target)
    finally:
        spark.conf.set(_CLEANUP, before)
    path = spark._jvm.org.apache.hadoop.fs.Path(target)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(target)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[object, pa.Table]]:
    """Consecutive rows with an equal key, across batches of rows sorted by it."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_pylist()
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != current:
                yield current, pa.Table.from_batches(held)
                held = []
            current = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield current, pa.Table.from_batches(held)


def packed(values: np.ndarray) -> bytes:
    """A numpy array as compressed bytes, for a binary column."""
    return zstandard.compress(np.ascontiguousarray(values), 1) if values.size else b""


def unpack(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    """The arrays that :func:`packed` put in a binary column, over all rows in order."""
    return np.frombuffer(b"".join(zstandard.decompress(b) if b else b for b in table[column].to_pylist()), dtype)


def lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A list column whose row ``i`` holds ``values[starts[i]:starts[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def pieces(batches: Iterable[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The batches in parts of at most ``rows`` rows, for work that makes Python objects of them."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)

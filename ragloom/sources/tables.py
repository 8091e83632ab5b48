"""Reading and writing layer tables as Parquet folders.

Parquet cannot be updated in place, so a table changes by writing its next
state to a new folder and then publishing it.  A published state is a folder
``<root>/v<sequence>`` whose job committed (Spark writes ``_SUCCESS`` last);
readers take the newest committed one, so they switch to a new state only
after it is complete.  Schema widening reads with ``mergeSchema``.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragloom.session import scratch_path


def read_table(spark: SparkSession, table_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Reads table ``name`` stored as ``<table_dir>/<name>.parquet``."""
    df = spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spreads a table read as too few partitions over the cluster.

    A table stored as one large row group reads as one partition, which
    would serialise per-row work such as chunking.  Only then is it
    repartitioned round-robin; a table already split at least as finely as
    the default parallelism is returned as is, with no shuffle.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def _fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS or object store) and the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_subfolders(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers ``n`` of the subfolders ``<prefix><n>`` of ``root`` whose write committed.

    A Spark write creates ``_SUCCESS`` last, so an interrupted write is never
    listed.
    """
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        suffix = name[len(prefix):]
        if name.startswith(prefix) and suffix.isdigit() and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(suffix))
    return sorted(found)


def _committed_versions(spark: SparkSession, root: str) -> list[int]:
    return committed_subfolders(spark, root, "v")


def read_published(spark: SparkSession, root: str, merge_schema: bool = True) -> DataFrame | None:
    """The newest committed state of a published table, or None if it has none."""
    versions = _committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(f"{root}/v{versions[-1]}")


def publish(df: DataFrame, root: str, rows_per_file: int | None = None,
            gates: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Writes ``df`` as the next state of the table at ``root`` and reads it back.

    The rows go to a staging folder first; ``gates`` run on that written
    copy, and only when they pass is the folder renamed to the next version.
    Readers keep seeing the previous state until then, and a failed gate
    leaves the staged copy unpublished.
    """
    spark = df.sparkSession
    versions = _committed_versions(spark, root)
    number = (versions[-1] + 1) if versions else 1
    staging = f"{root}/_staging-v{number}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(staging)
    if gates is not None:
        gates(spark.read.parquet(staging))
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    target = f"{root}/v{number}"
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"could not publish {staging} as {target}")
    return spark.read.parquet(target)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to a new shared scratch folder and reads it back.

    Used where recomputation would repeat work with side effects (model
    calls) or where a long lineage should be cut.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_evolving(df: DataFrame, root: str) -> DataFrame:
    """Appends ``df`` to the Parquet table at ``root``; new columns widen it.

    Older files keep their schema; reading with ``mergeSchema`` shows their
    rows with NULL in the new columns.  Nothing already written is rewritten.
    """
    df.write.mode("append").parquet(root)
    return df.sparkSession.read.option("mergeSchema", "true").parquet(root)


def compact(df: DataFrame, root: str, rows_per_file: int = 100_000) -> DataFrame:
    """Rewrites a table into at most ``ceil(rows / rows_per_file)`` files.

    The rows are numbered and each ``rows_per_file`` of them form a file; the
    compacted copy is published as a new state.
    """
    if rows_per_file <= 0:
        raise ValueError("rows_per_file must be positive")
    # The upper bits of the id are the partition, the lower 33 the place in it.
    placed = materialize(df, "compact").withColumn("__at", F.monotonically_increasing_id()).withColumn("__part", F.shiftright("__at", 33))
    sizes = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    number = F.col("__start") + F.col("__at").bitwiseAND(F.lit((1 << 33) - 1))
    n_files = max(1, math.ceil((sizes.agg(F.sum("__rows")).first()[0] or 0) / rows_per_file))
    numbered = placed.join(starts, "__part").withColumn("__file", F.floor(number / rows_per_file).cast("int"))
    return publish(numbered.repartitionById(n_files, F.col("__file")).select(df.columns), root, rows_per_file=rows_per_file)



def _text_versions(spark: SparkSession, folder: str) -> list[int]:
    fs, hfolder = _fs(spark, folder)
    if not fs.exists(hfolder):
        return []
    found = []
    for status in fs.listStatus(hfolder):
        match = re.fullmatch(r"v(\d+)\.json", status.getPath().getName())
        if match:
            found.append(int(match.group(1)))
    return sorted(found)


def read_latest_text(spark: SparkSession, folder: str) -> str | None:
    """The newest saved text of a versioned folder (``v<n>.json``), or None."""
    versions = _text_versions(spark, folder)
    if not versions:
        return None
    rows = spark.read.option("wholetext", "true").text(f"{folder}/v{versions[-1]}.json").collect()
    return rows[0][0] if rows else ""


def write_next_text(spark: SparkSession, folder: str, text: str) -> None:
    """Saves ``text`` as the next version of a versioned folder.

    Earlier versions stay; a reader takes the newest complete one, because
    a version is written under a temporary name and renamed when complete.
    """
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    versions = _text_versions(spark, folder)
    number = (versions[-1] + 1) if versions else 1
    partial = jvm.org.apache.hadoop.fs.Path(f"{folder}/_v{number}.json.partial")
    out = fs.create(partial, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(partial, jvm.org.apache.hadoop.fs.Path(f"{folder}/v{number}.json")):
        raise RuntimeError(f"could not save version {number} in {folder}")


#: JSON options that keep microseconds, so that rows which differ in them stay different.
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def change_feed(old: DataFrame, new: DataFrame, key: str | list[str]) -> DataFrame:
    """Row-level changes between two states of a table.

    One row per key that was inserted (only in ``new``), deleted (only in
    ``old``) or updated (in both with any other column different, NULL equal
    to NULL), with ``change_type`` and the new row's columns (the old row's
    for deletes).  Rows are compared by a SHA-256 digest of their JSON text,
    so the full outer join shuffles keys and digests only; the payload is
    joined back for changed keys.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in new.columns if c not in keys]

    def digest(df: DataFrame) -> DataFrame:
        return df.select(*keys, F.sha2(F.to_json(F.struct(*[F.col(c) for c in others]), EXACT_TIMES), 256).alias("__d"))

    compared = digest(old).withColumnRenamed("__d", "__old").join(
        digest(new).withColumnRenamed("__d", "__new"), keys, "full_outer")
    kind = (F.when(F.col("__old").isNull(), F.lit("insert"))
            .when(F.col("__new").isNull(), F.lit("delete"))
            .when(F.col("__old") != F.col("__new"), F.lit("update")))
    changes = compared.select(*keys, kind.alias("change_type")).filter(F.col("change_type").isNotNull())
    upserts = changes.filter(F.col("change_type") != "delete").join(new, keys)
    deletes = changes.filter(F.col("change_type") == "delete").join(old.select(*keys, *others), keys)
    return upserts.unionByName(deletes).select(*keys, "change_type", *others)

"""Streaming ingestion, chunk history, delivery monitoring and answering.

Each job reads a folder as a file stream and hands every micro-batch to a
batch operator of the library, so streamed and batch results agree.  Tables
written by a stream are folders of per-batch outputs (``batch_id=<n>``); the
``read_*`` functions fold them into the table a reader expects.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions.keys import add_document_keys
from ragloom.functions.time import utc_date
from ragloom.operators import answering, history
from ragloom.sources import landing
from ragloom.sources.tables import committed_subfolders, path_exists
from ragloom.streaming import drain, write_batch

UTC = dt.timezone.utc


# ---------------------------------------------------------------------------
# Landing files to bronze
# ---------------------------------------------------------------------------

def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landing files as a stream of (file_id, file_path, modified_at, size_bytes, body).

    ``file_path`` is relative to the landing folder.  The file source reads
    every path once, at its first arrival; a file overwritten in place later
    is not read again.
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return landing.landing_columns(reader.load(landing_dir), landing_dir)


def ingest_landing_stream(spark: SparkSession, landing_dir: str, root: str, environment: str = "dev",
                          files_per_batch: int | None = None) -> DataFrame:
    """Drains new landing files into bronze and returns the bronze table.

    Bronze rows carry the micro-batch's processing time as ``ingested_at``.
    The landing schema is widened from every batch before its rows are
    written; unparseable files and records without identity or content go to
    the quarantine table beside bronze.  All of it, and the checkpoint, lies
    under ``root/<environment>``.
    """
    return _ingest(spark, landing_stream(spark, landing_dir, files_per_batch), root, environment)


def ingest_landing_table_stream(spark: SparkSession, table_dir: str, schema: T.StructType, root: str,
                                environment: str = "dev", files_per_batch: int | None = None) -> DataFrame:
    """Like :func:`ingest_landing_stream`, for landing files kept as rows of a Parquet table.

    ``table_dir`` grows by Parquet files with the columns of
    :func:`landing_stream`.  Only the first arrival of each ``file_path``
    counts: the earliest version within a micro-batch, and none of a path that
    an earlier micro-batch held.  The bodies stay on the executors.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    paths_root = f"{root}/{environment}/landing_paths"

    def unread(batch: DataFrame, batch_id: int) -> DataFrame:
        first = landing.first_arrivals(batch)
        write_batch(first.select("file_path"), paths_root, batch_id)
        earlier = spark.read.parquet(paths_root).filter(F.col("batch_id") < batch_id).select("file_path")
        return first.join(earlier, "file_path", "left_anti").select(batch.columns)

    return _ingest(spark, reader.parquet(table_dir), root, environment, unread)


def _ingest(spark: SparkSession, stream: DataFrame, root: str, environment: str,
            unread: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch) -> DataFrame:
    """Drains a stream of landing files into bronze; ``unread`` picks the rows of a micro-batch to ingest."""
    root = f"{root}/{environment}"
    bronze_root, quarantine_root = f"{root}/bronze", f"{root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = landing.split_large_arrays(unread(batch, batch_id)).cache()
        if files.isEmpty():
            files.unpersist()
            return
        as_of = dt.datetime.now(UTC)
        schema = landing.merge_saved_schema(spark, landing.infer_record_schema(files), f"{root}/landing_schema")
        write_batch(landing.quarantine_records(files).withColumn("quarantined_at", F.lit(as_of).cast("timestamp")),
                    quarantine_root, batch_id)
        write_batch(landing.bronze_rows(files, as_of, environment, schema, extra_columns=True), bronze_root,
                    batch_id)
        files.unpersist()

    drain(stream, handle, f"{root}/_checkpoints/bronze")
    return read_stream_table(spark, bronze_root)


def read_stream_table(spark: SparkSession, root: str, merge_schema: bool = True) -> DataFrame | None:
    """A table written per micro-batch, schema merged across batches by default."""
    if not path_exists(spark, root):
        return None
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(root).drop("batch_id")


# ---------------------------------------------------------------------------
# Chunk history from a stream of deliveries
# ---------------------------------------------------------------------------

LOG_BUCKETS = 16


def log_bucket(n_buckets: int = LOG_BUCKETS):
    """Hash bucket of a document id; the chunk-history log is partitioned by it."""
    return F.pmod(F.xxhash64("record_id"), F.lit(n_buckets)).cast("int")


def fold_history_log(log: DataFrame) -> DataFrame:
    """The chunk history from its event log of opened rows and closes."""
    opened = log.filter(F.col("event") == "open").drop("event", "batch_id", "bucket")
    closes = log.filter(F.col("event") == "close").select("chunk_key", "valid_from", "valid_to")
    return history.apply_closes(opened, closes)


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Micro-batch ids with a committed output folder under ``root``."""
    return committed_subfolders(spark, root, "batch_id=")


def _current_rows(spark: SparkSession, root: str, before: int, buckets: DataFrame | None) -> DataFrame | None:
    """Current history rows before micro-batch ``before``, for the given buckets.

    Starts from the newest snapshot of current rows older than ``before`` and
    folds only the log batches written after it.
    """
    snapshots = [b for b in _batch_ids(spark, f"{root}/chunk_current") if b < before]
    start = snapshots[-1] if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.parquet(f"{root}/chunk_current/batch_id={start}").withColumn("event", F.lit("open")))
    if path_exists(spark, f"{root}/chunk_log"):
        log = spark.read.parquet(f"{root}/chunk_log")
        parts.append(log.filter((F.col("batch_id") > F.lit(start)) & (F.col("batch_id") < F.lit(before)))
                     .drop("batch_id"))
    if not parts:
        return None
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part, allowMissingColumns=True)
    if buckets is not None:
        events = events.join(buckets, "bucket", "left_semi")
    return fold_history_log(events).filter(F.col("is_current"))


def stream_chunk_history(spark: SparkSession, deliveries_dir: str, schema: T.StructType, root: str,
                         environment: str = "dev", files_per_batch: int | None = 1,
                         n_buckets: int = LOG_BUCKETS, snapshot_every: int = 10) -> DataFrame:
    """Keeps the chunk history up to date from delivery files read as a stream.

    Files must arrive in ingestion order, and each micro-batch must hold whole
    ingestion batches: of ``files_per_batch`` files, or all that arrived; every distinct ``ingested_at`` is one refresh with that as_of.
    The history is an append-only event log, partitioned by a hash bucket of
    the document id: per micro-batch one write of the rows it opens and the
    current rows it closes.  Every ``snapshot_every`` micro-batches the current
    rows are also written as a snapshot, so a micro-batch reads the newest
    snapshot plus the few log batches after it, and only for the buckets of
    its documents.  Returns the folded history.
    """
    root = f"{root}/{environment}"
    log_root = f"{root}/chunk_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = add_document_keys(batch)
        touched = batch.select(log_bucket(n_buckets).alias("bucket")).distinct()
        current = _current_rows(spark, root, batch_id, touched)
        opened, closes = history.history_delta(current, batch)
        events = opened.withColumn("event", F.lit("open"))
        if closes is not None:
            events = events.unionByName(closes.withColumn("event", F.lit("close")), allowMissingColumns=True)
        events.withColumn("bucket", log_bucket(n_buckets)).write.mode("overwrite").partitionBy("bucket") \
            .parquet(f"{log_root}/batch_id={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            snapshot = _current_rows(spark, root, batch_id + 1, None)
            if snapshot is not None:
                snapshot.withColumn("bucket", log_bucket(n_buckets)).write.mode("overwrite") \
                    .partitionBy("bucket").parquet(f"{root}/chunk_current/batch_id={batch_id}")

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    drain(reader.parquet(deliveries_dir), handle, f"{root}/_checkpoints/chunks")
    return fold_history_log(read_stream_table(spark, log_root, merge_schema=False)).select(*history.SILVER_COLUMNS)


# ---------------------------------------------------------------------------
# Deliveries per ingestion day
# ---------------------------------------------------------------------------

DAY_MICROS = 24 * 3600 * 1_000_000


def stream_ingest_lag(spark: SparkSession, deliveries_dir: str, schema: T.StructType, root: str,
                      environment: str = "dev", files_per_batch: int | None = None) -> DataFrame:
    """Deliveries per UTC ingestion day, updated as delivery files arrive.

    Each micro-batch writes its additive partial counts and its distinct
    (day, document) pairs; the report folds them, so the totals cover every
    row once, late rows included, whatever the batch boundaries.
    """
    root = f"{root}/{environment}"
    out_root = f"{root}/ingest_lag_parts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        day = utc_date("ingested_at").alias("ingest_date")
        lag = F.unix_micros("ingested_at") - F.unix_micros("landed_at")
        totals = batch.groupBy(day).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(lag > F.lit(DAY_MICROS)).alias("n_late"),
            F.max(F.floor(lag / F.lit(1_000_000))).cast("bigint").alias("max_lag_seconds"))
        docs = batch.select(day, "source_file", "path").distinct()
        write_batch(totals.withColumn("kind", F.lit("total"))
                    .unionByName(docs.withColumn("kind", F.lit("doc")), allowMissingColumns=True),
                    out_root, batch_id)

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    drain(reader.parquet(deliveries_dir), handle, f"{root}/_checkpoints/ingest_lag")
    parts = read_stream_table(spark, out_root)
    totals = parts.filter(F.col("kind") == "total").groupBy("ingest_date").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.sum("n_late").cast("bigint").alias("n_late"),
        F.max("max_lag_seconds").alias("max_lag_seconds"))
    docs = parts.filter(F.col("kind") == "doc").groupBy("ingest_date").agg(
        F.count_distinct(F.struct("source_file", "path")).alias("n_documents"))
    return totals.join(docs, "ingest_date").select("ingest_date", "n_rows", "n_late", "max_lag_seconds",
                                                   "n_documents")


# ---------------------------------------------------------------------------
# Answering requests as they arrive
# ---------------------------------------------------------------------------

def stream_answers(spark: SparkSession, requests_dir: str, schema: T.StructType, presets: DataFrame,
                   probes: DataFrame, index: DataFrame, generator, dim: int, root: str,
                   environment: str = "dev", files_per_batch: int | None = None) -> DataFrame:
    """Answers request files as they arrive; one answer row per request.

    Presets, question vectors and the index are static tables.  Answers of
    a micro-batch are written under its batch id, so a replay replaces them
    and every request is answered once across restarts.
    """
    root = f"{root}/{environment}"
    out_root = f"{root}/answers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = batch.cache()
        if requests.isEmpty():
            requests.unpersist()
            return
        answers = answering.answer_questions(requests, presets, probes, index, generator, dim)
        write_batch(answers, out_root, batch_id)
        requests.unpersist()

    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    drain(reader.parquet(requests_dir), handle, f"{root}/_checkpoints/answers")
    return read_stream_table(spark, out_root)

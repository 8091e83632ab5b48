"""Runnable reports and refresh steps over a folder of delivery tables.

Each function takes a session and the folder holding ``<name>.parquet``
tables and returns a DataFrame; parameters have the defaults of the standard
reports.  ``policy_deliveries`` plays the bronze layer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators import chunking, history, monitoring, quality, versions, wording
from ragloom.sources.tables import compact, read_table
from ragloom.session import scratch_path

UTC = dt.timezone.utc
FIRST_REFRESH = dt.datetime(2025, 6, 1, tzinfo=UTC)
SECOND_REFRESH = dt.datetime(2025, 9, 1, tzinfo=UTC)
FEED_START = dt.datetime(2025, 4, 1, tzinfo=UTC)
FEED_END = dt.datetime(2025, 10, 1, tzinfo=UTC)
TIME_TRAVEL_INSTANT = dt.datetime(2025, 8, 15, tzinfo=UTC)


def deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "policy_deliveries")


def _up_to(bronze: DataFrame, instant: dt.datetime) -> DataFrame:
    return bronze.filter(F.col("ingested_at") <= F.lit(instant))


def document_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every delivery with its document identity and version fingerprint."""
    return versions.document_keys(deliveries(spark, table_dir))


def latest_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest delivered version of every document."""
    return versions.latest_versions(deliveries(spark, table_dir))


def policy_wording_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines added to and removed from each document's text with every delivery."""
    return wording.wording_changes(deliveries(spark, table_dir))


def content_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """All 500/100 windows of every distinct version, before any length filter."""
    return chunking.content_windows(deliveries(spark, table_dir))


def chunk_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keyed chunks of every distinct delivered version."""
    return chunking.chunk_documents(deliveries(spark, table_dir))


def chunk_shared_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Keyed chunks of the generic ``documents`` table in the raw policy shape."""
    return chunking.chunk_shared_documents(read_table(spark, table_dir, "documents"))


def refresh_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The chunk table built in one run as of the newest delivery."""
    return history.refresh_chunks(deliveries(spark, table_dir))


def changed_documents(spark: SparkSession, table_dir: str, t1: dt.datetime = FIRST_REFRESH) -> DataFrame:
    """Newest versions not held by the chunk table refreshed at ``t1``."""
    bronze = deliveries(spark, table_dir)
    silver = history.refresh_chunks(_up_to(bronze, t1), as_of=t1)
    return history.changed_documents(bronze, silver)


def expire_versions(spark: SparkSession, table_dir: str, t1: dt.datetime = FIRST_REFRESH,
                    t2: dt.datetime = SECOND_REFRESH) -> DataFrame:
    """The chunk table of ``t1`` with rows of documents changed by ``t2`` closed."""
    bronze = deliveries(spark, table_dir)
    silver = history.refresh_chunks(_up_to(bronze, t1), as_of=t1)
    changed = history.changed_documents(_up_to(bronze, t2), silver)
    return history.expire_versions(silver, changed, t2)


def apply_scd2_step(spark: SparkSession, table_dir: str, t1: dt.datetime = FIRST_REFRESH,
                    t2: dt.datetime = SECOND_REFRESH) -> DataFrame:
    """The chunk table of ``t1`` after one incremental refresh at ``t2``."""
    bronze = deliveries(spark, table_dir)
    silver = history.refresh_chunks(_up_to(bronze, t1), as_of=t1)
    return history.apply_scd2_step(silver, _up_to(bronze, t2), t2)


def replay_chunk_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Full chunk history from one refresh per ingestion batch."""
    return history.replay_chunk_history(deliveries(spark, table_dir))


def chunks_as_of(spark: SparkSession, table_dir: str, instant: dt.datetime = TIME_TRAVEL_INSTANT) -> DataFrame:
    """The chunks current at ``instant`` according to the replayed history."""
    return history.chunks_as_of(replay_chunk_history(spark, table_dir), instant)


def document_version_timeline(spark: SparkSession, table_dir: str) -> DataFrame:
    """Versions held per document over the replayed history."""
    return history.document_version_timeline(replay_chunk_history(spark, table_dir))


def repeated_chunk_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """Chunk keys occurring more than once in the replayed history."""
    return quality.duplicate_keys(replay_chunk_history(spark, table_dir), "chunk_key", "n_rows")


def documents_without_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents whose newest version yields no chunk."""
    return versions.documents_without_chunks(deliveries(spark, table_dir))


def refresh_run_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per replayed refresh run: changes and table sizes afterwards."""
    return history.refresh_run_counts(replay_chunk_history(spark, table_dir))


def document_change_feed(spark: SparkSession, table_dir: str, t1: dt.datetime = FEED_START,
                         t2: dt.datetime = FEED_END) -> DataFrame:
    """New and changed document versions between ``t1`` and ``t2``."""
    return versions.document_change_feed(deliveries(spark, table_dir), t1, t2)


def late_version_regressions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents served a version older on arrival than another delivery."""
    return versions.late_version_regressions(deliveries(spark, table_dir))


def latest_version_ties(spark: SparkSession, table_dir: str) -> DataFrame:
    """Documents whose newest batch holds several versions."""
    return versions.latest_version_ties(deliveries(spark, table_dir))


def duplicate_deliveries(spark: SparkSession, table_dir: str) -> DataFrame:
    """Delivery rows written more than once."""
    return versions.duplicate_deliveries(deliveries(spark, table_dir))


def category_moves(spark: SparkSession, table_dir: str) -> DataFrame:
    """Category changes between consecutive deliveries of a document."""
    return versions.category_moves(deliveries(spark, table_dir))


def compact_deliveries(spark: SparkSession, table_dir: str, rows_per_file: int = 100_000) -> DataFrame:
    """The delivery table rewritten into few large files, rows unchanged."""
    return compact(deliveries(spark, table_dir), scratch_path(spark, "compacted-deliveries"), rows_per_file)


def missing_required_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Required columns absent from the bronze and embedding-layer inputs."""
    bronze = quality.missing_columns(spark, deliveries(spark, table_dir), "bronze", quality.BRONZE_REQUIRED)
    gold = quality.missing_columns(spark, read_table(spark, table_dir, "indexed_chunks"), "embedding",
                                   quality.EMBEDDING_REQUIRED)
    return bronze.unionByName(gold)


def layer_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sizes of bronze, replayed chunk history and the embedding index."""
    bronze = deliveries(spark, table_dir)
    return quality.layer_counts(bronze, history.replay_chunk_history(bronze),
                                read_table(spark, table_dir, "indexed_chunks"))


def chunk_totals_by_category(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current chunk totals per stored category."""
    return monitoring.chunk_totals_by_category(refresh_chunks(spark, table_dir))


def duplicate_chunk_texts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current chunk texts held by several chunk keys."""
    return monitoring.duplicate_chunk_texts(refresh_chunks(spark, table_dir))


def approx_document_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimated distinct documents per month and category."""
    return monitoring.approx_document_counts(deliveries(spark, table_dir))


def ingest_lag_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deliveries per UTC ingestion day over the whole table (batch form)."""
    return monitoring.ingest_lag_by_day(deliveries(spark, table_dir))

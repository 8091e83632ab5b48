"""Type-2 chunk history (silver): refresh, expiry, replay and time travel.

The chunk table holds one row per chunk per validity period
``[valid_from, valid_to)``; ``valid_to`` is NULL and ``is_current`` true while
the period is open.  A refresh at instant ``as_of`` compares every document's
newest version with its current chunks: a document changes when the newest
version has no current row or a current row with another hash.  Its current
rows close at ``as_of`` and the newest version's chunks open at ``as_of``, in
one write.  Parquet has no in-place update, so every mutation here returns the
next state of the table; the job layer writes it to a new folder.

Replaying many ingestion batches does not loop over them.  The newest version
right after a batch is the batch's own winner (see ``batch_versions``), so the
history is a gaps-and-islands problem over one row per (document, batch): a
new period starts whenever the chunked state (the hash when the version has
chunks, else nothing) differs from the previous batch's, and ends at the next
such change.  Window partitions are bounded by the number of batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.functions.text import CHUNK_OVERLAP, CHUNK_SIZE, MIN_CHUNK_CHARS
from ragloom.operators.chunking import CHUNK_COLUMNS, chunk_versions
from ragloom.operators.versions import batch_versions, has_chunks, latest_versions

SILVER_COLUMNS = CHUNK_COLUMNS + ["ingested_at", "processed_at", "valid_from", "valid_to", "is_current"]


def _ts(value: dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def newest_ingestion(bronze: DataFrame) -> Column:
    """Scalar subquery: the newest ``ingested_at`` of a delivery table."""
    return bronze.agg(F.max("ingested_at")).scalar()


def open_versions(chunks: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Stamps new chunks as current from ``as_of`` on."""
    stamp = _ts(as_of)
    return chunks.withColumns({
        "processed_at": stamp,
        "valid_from": stamp,
        "valid_to": F.lit(None).cast("timestamp"),
        "is_current": F.lit(True),
    }).select(*SILVER_COLUMNS)


def refresh_chunks(bronze: DataFrame, as_of: dt.datetime | Column | None = None,
                   size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                   min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """Chunk table built in one run: newest version of every document, chunked.

    ``as_of`` defaults to the newest ingestion time of ``bronze``.  A document
    whose newest version has no kept chunk has no row.
    """
    latest = latest_versions(bronze).filter(has_chunks(F.col("content"), min_length))
    chunks = chunk_versions(latest, size, overlap, min_length)
    return open_versions(chunks, newest_ingestion(bronze) if as_of is None else as_of)


def current_chunks(silver: DataFrame, min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """Current, non-empty chunks longer than ``min_length``: what gets embedded."""
    return silver.filter(F.col("is_current") & F.col("chunk").isNotNull()
                         & (F.col("chunk_length") > F.lit(min_length))).select(*CHUNK_COLUMNS)


def chunks_of_documents(chunks: DataFrame, documents: DataFrame) -> DataFrame:
    """All chunks of the listed documents (``record_id``), as a semi join."""
    return chunks.join(documents.select("record_id"), "record_id", "left_semi")


def document_versions(chunks: DataFrame) -> DataFrame:
    """Distinct (record_id, content_hash) of a chunk table."""
    return chunks.select("record_id", "content_hash").distinct()


def current_versions(silver: DataFrame) -> DataFrame:
    """The version each document currently holds: (record_id, content_hash)."""
    return silver.filter(F.col("is_current")).select("record_id", "content_hash").distinct()


def changed_versions(latest: DataFrame, current: DataFrame) -> DataFrame:
    """Newest versions with no current row or a current row of another hash.

    A newest version without chunks is always listed, since it never has
    current rows.
    """
    held = current.select("record_id", F.col("content_hash").alias("__held"))
    return latest.join(held, "record_id", "left") \
        .filter(F.col("__held").isNull() | (F.col("__held") != F.col("content_hash"))) \
        .drop("__held")


def changed_documents(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """(record_id, content_hash) of documents whose newest version is not held."""
    return changed_versions(latest_versions(bronze), current_versions(silver)) \
        .select("record_id", "content_hash")


def expire_versions(silver: DataFrame, changed: DataFrame, as_of: dt.datetime | Column) -> DataFrame:
    """Closes all current rows of the listed documents at ``as_of``.

    ``changed`` needs ``record_id``.  Closed rows are untouched; no rows are
    added.
    """
    flags = changed.select("record_id").distinct().withColumn("__changed", F.lit(True))
    joined = silver.join(flags, "record_id", "left")
    closing = F.coalesce(F.col("__changed"), F.lit(False)) & F.col("is_current")
    return joined.withColumns({
        "valid_to": F.when(closing, _ts(as_of)).otherwise(F.col("valid_to")),
        "is_current": F.when(closing, F.lit(False)).otherwise(F.col("is_current")),
    }).select(*SILVER_COLUMNS)


def new_chunks(changed: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
               min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """The chunks of changed document versions; a version too short for one has none."""
    return chunk_versions(changed.filter(has_chunks(F.col("content"), min_length)), size, overlap, min_length) \
        .select(*CHUNK_COLUMNS, "ingested_at")


def scd2_changes(silver: DataFrame, bronze: DataFrame, as_of: dt.datetime | Column,
                 size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                 min_length: int = MIN_CHUNK_CHARS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The parts of one refresh: (changed versions, expired table, inserted rows)."""
    changed = changed_versions(latest_versions(bronze), current_versions(silver))
    expired = expire_versions(silver, changed, as_of)
    return changed, expired, open_versions(new_chunks(changed, size, overlap, min_length), as_of)


def apply_scd2_step(silver: DataFrame, bronze: DataFrame, as_of: dt.datetime | Column,
                    size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """One incremental refresh: the whole table after expiring and inserting.

    Expiry and insert share ``as_of`` and form one next state, so a reader
    never sees one without the other.
    """
    _, expired, inserted = scd2_changes(silver, bronze, as_of, size, overlap, min_length)
    return expired.unionByName(inserted)


def history_delta(current: DataFrame | None, deliveries: DataFrame,
                  size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                  min_length: int = MIN_CHUNK_CHARS) -> tuple[DataFrame, DataFrame | None]:
    """What one refresh per distinct ``ingested_at`` of ``deliveries`` writes.

    ``current`` holds the table's current rows before the first batch (None
    for an empty table).  Returns ``(opened, closes)``: every row opened by
    these batches (closed again within them when a later batch replaced
    it), and ``(chunk_key, valid_from, valid_to)`` for current rows closed.
    """
    versions = batch_versions(deliveries).withColumn(
        "__state", F.when(has_chunks(F.col("content"), min_length), F.col("content_hash")))
    versions = versions.withColumn("__seed", F.lit(False))
    if current is not None:
        seed = current_versions(current).select(
            "record_id", F.lit(None).cast("timestamp").alias("ingested_at"),
            F.col("content_hash").alias("__state"), F.lit(True).alias("__seed"))
        versions = versions.unionByName(seed, allowMissingColumns=True)
    by_time = Window.partitionBy("record_id").orderBy(F.col("ingested_at").asc_nulls_first())
    marked = versions.withColumn("__prev", F.lag("__state").over(by_time))
    changes = marked.filter(~F.col("__seed") & ~F.col("__state").eqNullSafe(F.col("__prev")))
    periods = changes.withColumn("valid_to", F.lead("ingested_at").over(by_time))
    opened = periods.filter(F.col("__state").isNotNull())
    new_rows = chunk_versions(opened.select("record_id", "content_hash", "source_file", "path", "category",
                                            "content", "ingested_at", "valid_to"),
                              size, overlap, min_length)
    new_rows = new_rows.withColumns({
        "processed_at": F.col("ingested_at"),
        "valid_from": F.col("ingested_at"),
        "is_current": F.col("valid_to").isNull(),
    }).select(*SILVER_COLUMNS)
    if current is None:
        return new_rows, None
    first_change = changes.groupBy("record_id").agg(F.min("ingested_at").alias("valid_to"))
    closes = current.filter(F.col("is_current")).select("record_id", "chunk_key", "valid_from") \
        .join(first_change, "record_id").select("record_id", "chunk_key", "valid_from", "valid_to")
    return new_rows, closes


def apply_closes(silver: DataFrame, closes: DataFrame) -> DataFrame:
    """Sets ``valid_to`` and clears ``is_current`` on the closed rows."""
    joined = silver.join(closes.select("chunk_key", "valid_from", F.col("valid_to").alias("__closed_at")),
                         ["chunk_key", "valid_from"], "left")
    closing = F.col("__closed_at").isNotNull() & F.col("is_current")
    return joined.withColumns({
        "valid_to": F.when(closing, F.col("__closed_at")).otherwise(F.col("valid_to")),
        "is_current": F.when(closing, F.lit(False)).otherwise(F.col("is_current")),
    }).select(*SILVER_COLUMNS)


def advance_history(silver: DataFrame | None, deliveries: DataFrame,
                    size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """Applies one refresh per distinct ``ingested_at`` of ``deliveries``, in order.

    Each batch is refreshed with ``as_of`` equal to its ingestion time.
    ``silver`` is the table before the first batch (None for an empty table)
    and every delivery must be newer than the batches already in it.  Returns
    the whole table afterwards: every row ever written, with returning
    versions inserted again.
    """
    opened, closes = history_delta(silver, deliveries, size, overlap, min_length)
    if silver is None:
        return opened
    return apply_closes(silver, closes).unionByName(opened)


def replay_chunk_history(bronze: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                         min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """Full validity history from replaying every ingestion batch in order."""
    return advance_history(None, bronze, size, overlap, min_length)


def chunks_as_of(history: DataFrame, instant: dt.datetime | Column) -> DataFrame:
    """Time travel: the chunks current at ``instant``."""
    at = _ts(instant)
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))) \
        .select(*CHUNK_COLUMNS, "ingested_at", "valid_from", "valid_to")


def document_version_timeline(history: DataFrame) -> DataFrame:
    """Per document, its versions in the history with periods and chunk counts."""
    periods = history.groupBy("record_id", "content_hash", "valid_from").agg(
        F.max("valid_to").alias("valid_to"),
        F.max(F.col("is_current").cast("int")).cast("boolean").alias("is_current"),
        F.count(F.lit(1)).alias("n_chunks"))
    order = Window.partitionBy("record_id").orderBy("valid_from")
    return periods.withColumn("version_no", F.row_number().over(order)) \
        .select("record_id", "content_hash", "valid_from", "valid_to", "is_current", "n_chunks", "version_no")


def refresh_run_counts(history: DataFrame) -> DataFrame:
    """Per refresh run that wrote anything: changes and table sizes afterwards.

    Runs are the distinct ``valid_from`` and ``valid_to`` instants.  The
    running totals use a window over one row per run, which is bounded by the
    number of ingestion batches.
    """
    inserted = history.groupBy(F.col("valid_from").alias("as_of")).agg(F.count(F.lit(1)).alias("chunks_inserted"))
    expired = history.filter(F.col("valid_to").isNotNull()) \
        .groupBy(F.col("valid_to").alias("as_of")).agg(F.count(F.lit(1)).alias("chunks_expired"))
    touched = history.select(F.col("valid_from").alias("as_of"), "record_id") \
        .unionByName(history.filter(F.col("valid_to").isNotNull())
                     .select(F.col("valid_to").alias("as_of"), "record_id"))
    docs = touched.groupBy("as_of").agg(F.count_distinct("record_id").alias("changed_documents"))
    runs = docs.join(inserted, "as_of", "left").join(expired, "as_of", "left").fillna(
        0, subset=["chunks_inserted", "chunks_expired"])
    running = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.withColumns({
        "current_after": F.sum(F.col("chunks_inserted") - F.col("chunks_expired")).over(running),
        "total_after": F.sum("chunks_inserted").over(running),
    }).select("as_of", "changed_documents", "chunks_inserted", "chunks_expired",
              F.col("current_after").cast("bigint"), F.col("total_after").cast("bigint"))

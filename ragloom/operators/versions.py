"""Document versions in the delivery (bronze) table.

A document is a ``record_id``; a version is a ``(record_id, content_hash)``.
The newest version of a document is its delivery with the greatest
``ingested_at``; ties go to the greater ``source_path``, then the greater
``content_hash``.  ``landed_at`` plays no part.

Skew: one document may hold a large share of all deliveries.  Every per-
document reduction here is a ``groupBy`` with ``max(struct(...))``, which Spark
pre-aggregates on the map side, so a hot document costs one row per map task
in the shuffle.  Windows only run after rows were collapsed to one per
(document, ingestion batch), which bounds a window partition by the number of
batches rather than by the number of deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.functions.keys import add_document_keys
from ragloom.functions.text import MIN_CHUNK_CHARS
from ragloom.sources.tables import EXACT_TIMES

ORDER_FIELDS = ["ingested_at", "source_path", "content_hash"]
PAYLOAD_FIELDS = ["source_file", "path", "category", "content"]
VERSION_COLUMNS = ["record_id", "content_hash", "source_file", "path", "category", "content",
                   "source_path", "ingested_at"]


def _keyed(bronze: DataFrame) -> DataFrame:
    if "record_id" in bronze.columns and "content_hash" in bronze.columns:
        return bronze
    return add_document_keys(bronze)


def document_keys(bronze: DataFrame) -> DataFrame:
    """Every delivery row with its ``record_id`` and ``content_hash``."""
    return add_document_keys(bronze).select(
        "record_id", "content_hash", "source_file", "path", "category", "source_path", "ingested_at")


def _newest(condition: Column | None = None) -> Column:
    """``max`` over a struct ordered by ingestion time and the tie-breaks."""
    value = F.struct(*[F.col(c) for c in ORDER_FIELDS + PAYLOAD_FIELDS])
    if condition is not None:
        value = F.when(condition, value)
    return F.max(value)


def latest_versions(bronze: DataFrame) -> DataFrame:
    """The newest delivery of every document, columns copied from that row."""
    latest = _keyed(bronze).groupBy("record_id").agg(_newest().alias("v"))
    return latest.select("record_id", *[F.col(f"v.{c}").alias(c) for c in ORDER_FIELDS + PAYLOAD_FIELDS]) \
        .select(*VERSION_COLUMNS)


def latest_versions_at(bronze: DataFrame, times: dict[str, dt.datetime]) -> DataFrame:
    """The newest version per document as of several instants, in one pass.

    Returns ``record_id`` and one struct column per name in ``times`` (NULL
    when the document had no delivery yet); a single aggregation replaces one
    scan and shuffle per instant.
    """
    keyed = _keyed(bronze)
    aggs = [_newest(F.col("ingested_at") <= F.lit(t)).alias(name) for name, t in times.items()]
    return keyed.groupBy("record_id").agg(*aggs)


def batch_versions(bronze: DataFrame) -> DataFrame:
    """The version each ingestion batch makes newest, per document.

    One row per (record_id, ingested_at): among the document's rows of that
    batch the tie-break winner.  Because a batch's rows carry the greatest
    ingestion time among rows up to it, this row is the document's newest
    version right after the batch.
    """
    fields = ["source_path", "content_hash"] + PAYLOAD_FIELDS
    per_batch = _keyed(bronze).groupBy("record_id", "ingested_at").agg(
        F.max(F.struct(*[F.col(c) for c in fields])).alias("v"))
    return per_batch.select("record_id", "ingested_at", *[F.col(f"v.{c}").alias(c) for c in fields])


def has_chunks(content: Column, min_length: int = MIN_CHUNK_CHARS) -> Column:
    """True when a text yields at least one kept chunk (longer than min_length)."""
    return F.coalesce(F.length(content) > F.lit(min_length), F.lit(False))


def documents_without_chunks(bronze: DataFrame, min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """Documents whose newest version yields no chunk.

    Such documents drop out of search and look changed on every refresh.
    ``had_chunks`` tells whether another delivered version was long enough.
    """
    keyed = _keyed(bronze)
    agg = keyed.groupBy("record_id").agg(
        _newest().alias("v"),
        F.max(has_chunks(F.col("content"), min_length)).alias("had_chunks"))
    return agg.filter(~has_chunks(F.col("v.content"), min_length)).select(
        "record_id",
        F.col("v.content_hash").alias("content_hash"),
        F.col("v.source_file").alias("source_file"),
        F.col("v.path").alias("path"),
        F.coalesce(F.length("v.content"), F.lit(0)).alias("content_length"),
        "had_chunks")


def document_change_feed(bronze: DataFrame, t1: dt.datetime, t2: dt.datetime) -> DataFrame:
    """Documents whose newest version differs between instants ``t1`` and ``t2``.

    ``insert`` when the document had no delivery by ``t1``; ``update`` when
    its content hash changed.  Nothing retires a document, so no deletes.
    """
    states = latest_versions_at(bronze, {"old": t1, "new": t2})
    changed = states.filter(F.col("new").isNotNull() & (
        F.col("old").isNull() | (F.col("old.content_hash") != F.col("new.content_hash"))))
    return changed.select(
        "record_id",
        F.when(F.col("old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change_type"),
        F.col("old.content_hash").alias("old_content_hash"),
        F.col("new.content_hash").alias("new_content_hash"),
        F.col("old.ingested_at").alias("old_ingested_at"),
        F.col("new.ingested_at").alias("new_ingested_at"))


def late_version_regressions(bronze: DataFrame) -> DataFrame:
    """Documents whose served version is older on arrival than another one.

    Compares the newest version by ingestion time with the delivery that
    landed last (same tie-breaks); listed when their hashes differ and the
    latter landed later.
    """
    keyed = _keyed(bronze)
    agg = keyed.groupBy("record_id").agg(
        F.max(F.struct("ingested_at", "source_path", "content_hash", "landed_at")).alias("latest"),
        F.max(F.struct("landed_at", "source_path", "content_hash", "ingested_at")).alias("newest"))
    return agg.filter(
        (F.col("latest.content_hash") != F.col("newest.content_hash"))
        & (F.col("newest.landed_at") > F.col("latest.landed_at"))
    ).select(
        "record_id",
        F.col("latest.content_hash").alias("latest_content_hash"),
        F.col("latest.landed_at").alias("latest_landed_at"),
        F.col("latest.ingested_at").alias("latest_ingested_at"),
        F.col("newest.content_hash").alias("newest_content_hash"),
        F.col("newest.landed_at").alias("newest_landed_at"),
        F.col("newest.ingested_at").alias("newest_ingested_at"))


def latest_version_ties(bronze: DataFrame) -> DataFrame:
    """Documents whose newest ingestion batch holds several distinct versions."""
    keyed = _keyed(bronze)
    per_batch = keyed.groupBy("record_id", "ingested_at").agg(
        F.count_distinct("content_hash").alias("n_versions"),
        F.max(F.struct("source_path", "content_hash")).alias("winner"))
    newest = per_batch.groupBy("record_id").agg(
        F.max(F.struct("ingested_at", "n_versions", F.col("winner.content_hash").alias("winner_hash")))
        .alias("b"))
    return newest.filter(F.col("b.n_versions") > 1).select(
        "record_id",
        F.col("b.ingested_at").alias("ingested_at"),
        F.col("b.n_versions").alias("n_versions"),
        F.col("b.winner_hash").alias("winner_content_hash"))


def row_fingerprint(df: DataFrame) -> Column:
    """SHA-256 of the JSON text of the whole row.

    Equal rows (NULL equal to NULL, lists and structs element by element)
    have equal fingerprints, so grouping on it shuffles 64 characters per row
    instead of whole documents.
    """
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns]), EXACT_TIMES), 256)


def duplicate_deliveries(bronze: DataFrame) -> DataFrame:
    """Groups of identical delivery rows (such as a replayed batch)."""
    keyed = bronze.withColumn("__row", row_fingerprint(bronze))
    groups = keyed.groupBy("__row", "source_file", "path", "source_path", "ingested_at").agg(
        F.count(F.lit(1)).alias("n_copies"))
    return groups.filter(F.col("n_copies") > 1).select(
        "source_file", "path", "source_path", "ingested_at", "n_copies")


def category_moves(bronze: DataFrame) -> DataFrame:
    """Every change of a document's category between consecutive deliveries.

    Deliveries of a document are ordered by ``ingested_at``, ``source_path``,
    ``content_hash`` (identical rows once).  The scan is split in two so no
    window ever holds a whole hot document: moves inside one batch come from
    a window per (document, batch); moves across batches compare each batch's
    first delivery with the previous batch's last, over one summary row per
    (document, batch).
    """
    keyed = _keyed(bronze)
    rows = keyed.select("record_id", "ingested_at", "source_path", "content_hash", "category").distinct()
    order = ["source_path", "content_hash", "category"]
    in_batch = Window.partitionBy("record_id", "ingested_at").orderBy(*order)
    inside = rows.withColumn("old_category", F.lag("category").over(in_batch)) \
        .withColumn("__n", F.row_number().over(in_batch)) \
        .filter((F.col("__n") > 1) & ~F.col("old_category").eqNullSafe(F.col("category"))) \
        .select("record_id", F.col("ingested_at").alias("moved_at"), "old_category",
                F.col("category").alias("new_category"))
    summary = rows.groupBy("record_id", "ingested_at").agg(
        F.min(F.struct(*order)).alias("first"), F.max(F.struct(*order)).alias("last"))
    across_w = Window.partitionBy("record_id").orderBy("ingested_at")
    across = summary.withColumn("__prev", F.lag(F.col("last.category")).over(across_w)) \
        .withColumn("__n", F.row_number().over(across_w)) \
        .filter((F.col("__n") > 1) & ~F.col("__prev").eqNullSafe(F.col("first.category"))) \
        .select("record_id", F.col("ingested_at").alias("moved_at"), F.col("__prev").alias("old_category"),
                F.col("first.category").alias("new_category"))
    return inside.unionByName(across)

"""Splitting document versions into keyed overlapping chunks.

Windows are 500 characters wide and start every 400 characters while the
start is inside the text; windows of 50 characters or fewer are dropped.  A
text of ``n > 50`` characters therefore keeps ``ceil((n - 50) / 400)`` chunks,
and only the last window can be dropped.  No trimming or word boundaries.

Chunking runs as a JVM generator (``posexplode`` over start offsets) inside
whole-stage code generation; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.keys import add_document_keys, chunk_key
from ragloom.sources.tables import spread
from ragloom.functions.text import CHUNK_OVERLAP, CHUNK_SIZE, MIN_CHUNK_CHARS, explode_windows

CHUNK_COLUMNS = ["chunk_key", "record_id", "chunk_index", "chunk", "chunk_length", "category",
                 "source_file", "path", "content_hash"]


def content_windows(bronze: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """All windows of every distinct version, short ones included."""
    versions = add_document_keys(bronze).select("record_id", "content_hash", "content") \
        .dropDuplicates(["record_id", "content_hash"])
    return explode_windows(versions, "content", size, overlap, min_length=0,
                           index_col="window_index", window_col="window", length_col="window_length") \
        .select("record_id", "content_hash", "window_index", "window", "window_length")


def chunk_versions(versions: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                   min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """Kept chunks of a table of versions, keyed, with every other column carried.

    ``versions`` needs ``record_id``, ``content_hash`` and ``content``.
    """
    chunks = explode_windows(versions, "content", size, overlap, min_length=min_length)
    return chunks.withColumn("chunk_key", chunk_key())


def drop_short_chunks(chunks: DataFrame, min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """Keeps chunks strictly longer than ``min_length`` and records their length."""
    return chunks.withColumn("chunk_length", F.length("chunk")).filter(F.col("chunk_length") > F.lit(min_length))


def chunk_documents(bronze: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                    min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """Keyed chunks of every distinct delivered version.

    Each version counts once, with its earliest ``ingested_at`` and the
    metadata of that delivery.
    """
    keyed = add_document_keys(bronze)
    versions = keyed.groupBy("record_id", "content_hash").agg(
        F.min(F.struct("ingested_at", "source_file", "path", "category", "content")).alias("v"))
    versions = versions.select("record_id", "content_hash", "v.*")
    chunks = chunk_versions(versions, size, overlap, min_length)
    return chunks.select(*CHUNK_COLUMNS, "ingested_at")


def documents_as_raw(documents: DataFrame) -> DataFrame:
    """Maps a generic document table to the raw policy record shape.

    ``content = text``, ``category = lang``, ``source_file = doc_<id>.txt``
    and ``path = <source>/<source_file>``; ``doc_id`` is carried.
    """
    source_file = F.concat(F.lit("doc_"), F.col("doc_id").cast("string"), F.lit(".txt"))
    return documents.select(
        "doc_id",
        F.col("text").alias("content"),
        F.col("lang").alias("category"),
        source_file.alias("source_file"),
        F.concat(F.col("source"), F.lit("/"), source_file).alias("path"))


def chunk_shared_documents(documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP,
                           min_length: int = MIN_CHUNK_CHARS) -> DataFrame:
    """Keyed chunks of a generic document table mapped to the raw shape."""
    raw = add_document_keys(documents_as_raw(spread(documents)))
    chunks = chunk_versions(raw, size, overlap, min_length)
    return chunks.select("doc_id", "chunk_key", "record_id", "chunk_index", "chunk", "chunk_length",
                         "content_hash")

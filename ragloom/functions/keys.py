"""Document identity, version fingerprint and chunk keys.

All keys are lower-case SHA-256 hex over UTF-8 bytes of parts joined by the
two-character separator ``||``.  ``concat_ws`` skips a NULL part together with
its separator, so ``('a', NULL)`` and ``(NULL, 'a')`` share a key and two NULL
parts hash the empty string.  The separator is not escaped.  These rules keep
keys identical to those of the existing chunk index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "||"


def _hash_parts(*parts: Column) -> Column:
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)


def record_id(source_file: str | Column = "source_file", path: str | Column = "path") -> Column:
    """Document identity: SHA-256 of ``source_file||path``."""
    return _hash_parts(F.col(source_file) if isinstance(source_file, str) else source_file,
                       F.col(path) if isinstance(path, str) else path)


def content_hash(content: str | Column = "content", category: str | Column = "category") -> Column:
    """Version fingerprint: SHA-256 of ``content||category``.

    A category-only or whitespace-only edit is a new version.
    """
    return _hash_parts(F.col(content) if isinstance(content, str) else content,
                       F.col(category) if isinstance(category, str) else category)


def chunk_key(record: str = "record_id", version: str = "content_hash", index: str = "chunk_index") -> Column:
    """Chunk key: SHA-256 of ``record_id||content_hash||chunk_index``."""
    return _hash_parts(F.col(record), F.col(version), F.col(index).cast("string"))


def add_document_keys(df: DataFrame) -> DataFrame:
    """Adds ``record_id`` and ``content_hash`` to raw or bronze records."""
    return df.withColumns({"record_id": record_id(), "content_hash": content_hash()})

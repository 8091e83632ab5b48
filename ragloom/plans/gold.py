"""Runnable embedding-table reports and refresh steps over a table folder.

The current chunks are the one-run chunk table of ``policy_deliveries``; the
stored embedding table is ``indexed_chunks``.  Steps that need a model use
the offline ``HashingEmbedder`` under the configured model name, and stamp
fresh vectors with the newest delivery time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ragloom.models import HashingEmbedder
from ragloom.operators import embedding, history, monitoring, quality, versions
from ragloom.operators.embedding import DEFAULT_MODEL
from ragloom.sources.tables import read_table

DIM = 32


def _current(spark: SparkSession, table_dir: str) -> DataFrame:
    return history.refresh_chunks(read_table(spark, table_dir, "policy_deliveries"))


def _gold(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "indexed_chunks")


def _as_of(spark: SparkSession, table_dir: str):
    return history.newest_ingestion(read_table(spark, table_dir, "policy_deliveries"))


def stale_documents(spark: SparkSession, table_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Current documents whose stored vectors are missing or out of date."""
    return embedding.stale_documents(_current(spark, table_dir), _gold(spark, table_dir), model)


def missing_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current chunks without any stored vector."""
    return embedding.missing_chunks(_current(spark, table_dir), _gold(spark, table_dir))


def chunks_to_embed(spark: SparkSession, table_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """The chunks an embedding run must send to the model."""
    return embedding.chunks_to_embed(_current(spark, table_dir), _gold(spark, table_dir), model, DIM)


def delete_documents(spark: SparkSession, table_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Stored vectors without those of stale documents."""
    current, gold = _current(spark, table_dir), _gold(spark, table_dir)
    return embedding.delete_documents(gold, embedding.stale_documents(current, gold, model))


def orphan_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored vectors whose chunk is no longer current."""
    return embedding.orphan_vectors(_current(spark, table_dir), _gold(spark, table_dir))


def invalid_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored vectors that are NULL, empty, of the wrong length, non-finite or zero."""
    return quality.invalid_vectors(_gold(spark, table_dir), DIM)


def index_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether the stored index is in step with the current chunks."""
    return embedding.index_status(_current(spark, table_dir), _gold(spark, table_dir), DIM)


def embedding_model_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Models behind stored chunk vectors and question vectors."""
    return monitoring.embedding_model_mix(_gold(spark, table_dir), read_table(spark, table_dir, "search_probes"),
                                          DIM)


def embed_chunks(spark: SparkSession, table_dir: str, model: str = DEFAULT_MODEL, batch_size: int = 1) -> DataFrame:
    """The selected chunks embedded in ordered batches, written once."""
    work = embedding.chunks_to_embed(_current(spark, table_dir), _gold(spark, table_dir), model, DIM)
    return embedding.embed_chunks(work, HashingEmbedder(model, DIM), _as_of(spark, table_dir),
                                  batch_size=batch_size)


def embed_chunks_adaptive(spark: SparkSession, table_dir: str, model: str = DEFAULT_MODEL,
                          batch_size: int = 8) -> DataFrame:
    """As ``embed_chunks``, splitting timed-out batches and retrying them."""
    work = embedding.chunks_to_embed(_current(spark, table_dir), _gold(spark, table_dir), model, DIM)
    return embedding.embed_chunks(work, HashingEmbedder(model, DIM), _as_of(spark, table_dir),
                                  batch_size=batch_size, adaptive=True)


def replace_embeddings(spark: SparkSession, table_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Gold with stale documents re-embedded and missing chunks filled, no pruning."""
    current, gold = _current(spark, table_dir), _gold(spark, table_dir)
    work = embedding.chunks_to_embed(current, gold, model, DIM)
    fresh = embedding.embed_chunks(work, HashingEmbedder(model, DIM), _as_of(spark, table_dir))
    return embedding.replace_embeddings(gold, current, fresh, model, DIM)


def refresh_embeddings(spark: SparkSession, table_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Gold in step with the current chunks: one row per current chunk."""
    return embedding.refresh_embeddings(_current(spark, table_dir), _gold(spark, table_dir),
                                        HashingEmbedder(model, DIM), _as_of(spark, table_dir), model, DIM)


def gold_change_feed(spark: SparkSession, table_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Inserts, updates and deletes a refresh makes to the stored vectors."""
    return embedding.gold_change_feed(_gold(spark, table_dir), _current(spark, table_dir), model, DIM)


def sync_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """The searchable vector table built from the stored vectors (first sync)."""
    return embedding.sync_index(_gold(spark, table_dir), None)


def stale_vector_age(spark: SparkSession, table_dir: str) -> DataFrame:
    """Outdated stored vectors per model and how long they have lagged."""
    bronze = read_table(spark, table_dir, "policy_deliveries")
    return monitoring.stale_vector_age(_gold(spark, table_dir), versions.latest_versions(bronze),
                                       history.newest_ingestion(bronze))

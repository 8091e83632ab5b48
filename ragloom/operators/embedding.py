"""The embedding table (gold): work selection, model calls, merge and sync.

Gold holds one row per embedded chunk.  A refresh embeds only what changed: a
document is stale when gold has no row for it, or a row with another content
hash or another model name; a chunk needs a vector when its document is
stale, when gold has no row for its key, or when the stored vector is unusable
(NULL, of another length or all zero).  Model output is written once and every
later step reads the written copy, because recomputing a lazy plan would call
the model again.

Model calls run in ``mapInPandas``: each task builds its client once and
sends its texts in ordered batches; nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.models import embed_adaptive
from ragloom.operators.chunking import CHUNK_COLUMNS
from ragloom.operators.quality import EMBEDDING_DIM
from ragloom.session import ship_package
from ragloom.sources.tables import materialize

GOLD_COLUMNS = CHUNK_COLUMNS + ["embedding", "embedding_model", "embedded_at"]
GOLD_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in ("chunk_index", "chunk_length") else T.StringType())
     for c in CHUNK_COLUMNS]
    + [T.StructField("embedding", T.ArrayType(T.FloatType())), T.StructField("embedding_model", T.StringType()),
       T.StructField("embedded_at", T.TimestampType())])
DEFAULT_MODEL = "polyembed-base-v2"


def reusable_vector(embedding: Column, dim: int = EMBEDDING_DIM) -> Column:
    """True for a stored vector that can be kept: ``dim`` values, not all zero."""
    return F.coalesce(
        embedding.isNotNull() & (F.size(embedding) == dim) & F.exists(embedding, lambda x: x != F.lit(0.0)),
        F.lit(False))


def _current_versions(current: DataFrame) -> DataFrame:
    return current.select("record_id", "content_hash").distinct()


def stale_documents(current: DataFrame, gold: DataFrame, model: str = DEFAULT_MODEL) -> DataFrame:
    """Current documents whose stored vectors are missing or out of date.

    reason: 'new' (no gold row), 'changed' (a gold row of another content
    hash) or 'model' (a gold row of another model); first match wins.
    Documents only in gold are not listed.
    """
    held = _current_versions(current)
    stored = gold.select("record_id", F.col("content_hash").alias("__stored_hash"), "embedding_model").distinct()
    compared = stored.join(held.select("record_id", F.col("content_hash").alias("__hash")), "record_id") \
        .groupBy("record_id").agg(
            F.max(~F.col("__stored_hash").eqNullSafe(F.col("__hash"))).alias("__changed"),
            F.max(~F.col("embedding_model").eqNullSafe(F.lit(model))).alias("__model"))
    joined = held.join(compared, "record_id", "left")
    reason = (F.when(F.col("__changed").isNull(), F.lit("new"))
              .when(F.col("__changed"), F.lit("changed"))
              .when(F.col("__model"), F.lit("model")))
    return joined.select("record_id", F.col("content_hash").alias("current_content_hash"), reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def missing_chunks(current: DataFrame, gold: DataFrame) -> DataFrame:
    """Current chunks whose key has no gold row."""
    return current.join(gold.select("chunk_key"), "chunk_key", "left_anti").select(*CHUNK_COLUMNS)


def chunks_to_embed(current: DataFrame, gold: DataFrame, model: str = DEFAULT_MODEL,
                    dim: int = EMBEDDING_DIM) -> DataFrame:
    """Work of an embedding run: chunks of stale documents plus missing or
    unusable chunks, each once.  With an empty gold every chunk is selected."""
    stale = stale_documents(current, gold, model).select("record_id", F.lit(True).alias("__stale"))
    stored = gold.select("chunk_key", reusable_vector(F.col("embedding"), dim).alias("__reusable"))
    flagged = current.join(stale, "record_id", "left").join(stored, "chunk_key", "left")
    keep_vector = F.coalesce(F.col("__reusable"), F.lit(False)) & F.col("__stale").isNull()
    return flagged.filter(~keep_vector).select(*CHUNK_COLUMNS)


def delete_documents(gold: DataFrame, documents: DataFrame) -> DataFrame:
    """Gold without any row of the listed documents (``record_id``)."""
    return gold.join(documents.select("record_id").distinct(), "record_id", "left_anti").select(*gold.columns)


def orphan_vectors(current: DataFrame, gold: DataFrame) -> DataFrame:
    """Gold rows whose key is not current: 'document_gone' or 'old_version'."""
    docs = current.select("record_id").distinct().withColumn("__doc", F.lit(True))
    orphans = gold.join(current.select("chunk_key"), "chunk_key", "left_anti").join(docs, "record_id", "left")
    return orphans.select("chunk_key", "record_id", "content_hash",
                          F.when(F.col("__doc").isNull(), F.lit("document_gone"))
                          .otherwise(F.lit("old_version")).alias("reason"))


def _batched_embedding(embedder, batch_size: int, adaptive: bool):
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    name, dim = embedder.name, embedder.dim

    def call(texts: list[str]) -> list:
        vectors = embed_adaptive(embedder, texts) if adaptive else list(embedder(texts))
        if len(vectors) != len(texts):
            raise RuntimeError(f"embedder returned {len(vectors)} vectors for {len(texts)} texts")
        for vector in vectors:
            if vector is None or len(vector) != dim:
                raise RuntimeError(f"embedder returned a vector of length "
                                   f"{None if vector is None else len(vector)}, expected {dim}")
        return vectors

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        n_pending = 0
        for frame in frames:
            pending.append(frame)
            n_pending += len(frame)
            if n_pending >= batch_size:
                rows = pd.concat(pending, ignore_index=True)
                full = (len(rows) // batch_size) * batch_size
                yield _embed_rows(rows.iloc[:full], call, batch_size, name)
                pending, n_pending = [rows.iloc[full:]], len(rows) - full
        if n_pending:
            yield _embed_rows(pd.concat(pending, ignore_index=True), call, batch_size, name)

    return run


def _embed_rows(rows: pd.DataFrame, call, batch_size: int, name: str) -> pd.DataFrame:
    texts = rows["chunk"].fillna("").tolist()
    vectors: list = []
    for start in range(0, len(texts), batch_size):
        vectors.extend(call(texts[start:start + batch_size]))
    out = rows.copy()
    out["embedding"] = [[float(x) for x in v] for v in vectors]
    out["embedding_model"] = name
    return out


def stamp_embeddings(df: DataFrame, model: str, as_of: dt.datetime | Column) -> DataFrame:
    """Enforces the gold schema and stamps the model name and time."""
    stamp = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return df.select(*[F.col(c) for c in CHUNK_COLUMNS],
                     F.col("embedding").cast("array<float>").alias("embedding"),
                     F.lit(model).alias("embedding_model"), stamp.alias("embedded_at"))


def embed_chunks(chunks: DataFrame, embedder, as_of: dt.datetime | Column, batch_size: int = 1,
                 adaptive: bool = False, tasks: int | None = None, write_once: bool = True,
                 observation=None) -> DataFrame:
    """One gold row per chunk with the embedder's vector, name and ``as_of``.

    Texts go to the model in ordered batches of ``batch_size`` per task (the
    last one shorter), NULL text as ''.  A reply with another vector count, or
    a vector of another length, fails the task before anything is written.
    With ``adaptive`` a timed-out batch is split and retried (see
    ``embed_adaptive``).  ``tasks`` bounds concurrent model clients.  The
    result is written once and read back, so later steps never call the model
    again.  An ``Observation`` collects the number of embedded rows while
    they are written (metric ``rows``).
    """
    spark = chunks.sparkSession
    ship_package(spark)
    n_tasks = tasks or spark.sparkContext.defaultParallelism
    inputs = chunks.select(*CHUNK_COLUMNS).repartition(n_tasks, "chunk_key")
    schema = T.StructType(inputs.schema.fields + [
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("embedding_model", T.StringType())])
    embedded = stamp_embeddings(inputs.mapInPandas(_batched_embedding(embedder, batch_size, adaptive), schema),
                                embedder.name, as_of)
    if observation is not None:
        embedded = embedded.observe(observation, F.count(F.lit(1)).alias("rows"))
    return materialize(embedded, "embedded-chunks") if write_once else embedded


def replace_embeddings(gold: DataFrame, current: DataFrame, fresh: DataFrame, model: str = DEFAULT_MODEL,
                       dim: int = EMBEDDING_DIM) -> DataFrame:
    """Gold without stale documents and re-embedded chunks, plus ``fresh``.

    Rows of documents that left the current chunks stay (no pruning).  The
    result is one next state, so the delete and the append publish together.
    """
    stale = stale_documents(current, gold, model).select("record_id")
    kept = delete_documents(gold, stale).join(fresh.select("chunk_key"), "chunk_key", "left_anti")
    return kept.select(*GOLD_COLUMNS).unionByName(fresh.select(*GOLD_COLUMNS))


def refresh_embeddings(current: DataFrame, gold: DataFrame, embedder, as_of: dt.datetime | Column,
                       model: str | None = None, dim: int | None = None, batch_size: int = 1,
                       adaptive: bool = True) -> DataFrame:
    """Gold brought in step with the current chunks: one row per current chunk.

    Chunks of documents that are not stale keep a reusable stored vector with
    its model and time; every other chunk gets a fresh vector.  Keys that are
    no longer current are dropped.  Only the selected chunks reach the model.
    """
    model = model or embedder.name
    dim = dim or embedder.dim
    work = chunks_to_embed(current, gold, model, dim)
    fresh = embed_chunks(work, embedder, as_of, batch_size=batch_size, adaptive=adaptive)
    # the written fresh rows carry exactly the selected keys; reading them back
    # avoids recomputing the work selection
    kept = current.join(fresh.select("chunk_key"), "chunk_key", "left_anti") \
        .join(gold.select("chunk_key", "embedding", "embedding_model", "embedded_at"), "chunk_key")
    return kept.select(*GOLD_COLUMNS).unionByName(fresh)


def gold_change_feed(old_gold: DataFrame, current: DataFrame, model: str = DEFAULT_MODEL,
                     dim: int = EMBEDDING_DIM) -> DataFrame:
    """Row-level changes a refresh makes to gold: insert, update, delete.

    Derived from the work selection alone, so the feed needs no model call:
    selected keys already in gold are updates, other selected keys inserts,
    and gold keys that are not current deletes.
    """
    work = chunks_to_embed(current, old_gold, model, dim).select("chunk_key", "record_id")
    old_keys = old_gold.select("chunk_key").withColumn("__old", F.lit(True))
    upserts = work.join(old_keys, "chunk_key", "left").select(
        "chunk_key", "record_id",
        F.when(F.col("__old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change_type"))
    deletes = old_gold.join(current.select("chunk_key"), "chunk_key", "left_anti") \
        .select("chunk_key", "record_id", F.lit("delete").alias("change_type"))
    return upserts.unionByName(deletes)


INDEX_COLUMNS = ["chunk_key", "embedding", "norm", "chunk", "source_file", "category", "path", "record_id"]


def vector_norm(embedding: Column) -> Column:
    """Euclidean norm in double; 0 for an empty vector."""
    return F.sqrt(F.aggregate(embedding, F.lit(0.0).cast("double"),
                              lambda acc, x: acc + x.cast("double") * x.cast("double")))


def index_rows(gold: DataFrame) -> DataFrame:
    """The columns of the search index for rows of gold."""
    return gold.select("chunk_key", "embedding", vector_norm(F.col("embedding")).alias("norm"), "chunk",
                       "source_file", "category", "path", "record_id")


def _row_digest(df: DataFrame) -> Column:
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in INDEX_COLUMNS if c != "chunk_key"])), 256)


def sync_index(gold: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """The searchable table equal to gold, updated from ``previous`` by changes.

    Keys absent from gold are deleted, new keys inserted and rows whose vector
    or payload changed replaced; unchanged rows of ``previous`` are kept as
    they are.  The result always equals a full rebuild.
    """
    target = index_rows(gold)
    if previous is None:
        return target
    target_d = target.withColumn("__digest", _row_digest(target))
    previous_d = previous.select(*INDEX_COLUMNS).withColumn("__digest", _row_digest(previous))
    unchanged = previous_d.join(target_d.select("chunk_key", "__digest"), ["chunk_key", "__digest"], "left_semi")
    changed = target_d.join(unchanged.select("chunk_key"), "chunk_key", "left_anti")
    return unchanged.drop("__digest").unionByName(changed.drop("__digest"))


def index_status(current: DataFrame, index: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One row: indexed, missing and stale counts, state and ready flag."""
    keys = current.select("chunk_key").distinct().withColumn("__current", F.lit(True))
    stored = index.select("chunk_key", reusable_vector(F.col("embedding"), dim).alias("__usable"),
                          F.lit(True).alias("__indexed"))
    joined = stored.join(keys, "chunk_key", "full_outer")
    counts = joined.agg(
        F.count_if(F.col("__indexed").isNotNull()).alias("indexed"),
        F.count_if(F.col("__indexed").isNull()).alias("missing"),
        F.count_if(F.col("__indexed").isNotNull() & (F.col("__current").isNull() | ~F.col("__usable")))
        .alias("stale"))
    ready = (F.col("missing") == 0) & (F.col("stale") == 0)
    return counts.select("indexed", "missing", "stale",
                         F.when(ready, F.lit("ready")).otherwise(F.lit("out_of_date")).alias("state"),
                         ready.alias("ready"))

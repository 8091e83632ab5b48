"""Embedding: batching, split-and-retry, work selection and incremental refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ragloom.models import HashingEmbedder, embed_adaptive
from ragloom.operators import embedding, history
from ragloom.operators.quality import GateFailure, invalid_vectors

AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


class TimesOutAbove:
    """Made-up model that times out on batches larger than ``limit``."""

    def __init__(self, limit):
        self.limit, self.calls, self.name, self.dim = limit, [], "fake", 2

    def __call__(self, texts):
        self.calls.append(len(texts))
        if len(texts) > self.limit:
            raise TimeoutError("Request timed out")
        return [[float(len(t)), 1.0] for t in texts]


def test_split_and_retry_order():
    model = TimesOutAbove(2)
    texts = ["a", "bb", "ccc", "dddd", "eeeee"]
    vectors = embed_adaptive(model, texts)
    assert model.calls == [5, 2, 3, 1, 2]
    assert [v[0] for v in vectors] == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_single_text_timeout_and_other_errors_propagate():
    with pytest.raises(TimeoutError):
        embed_adaptive(TimesOutAbove(0), ["a"])

    def broken(texts):
        raise ValueError("bad request")

    with pytest.raises(ValueError):
        embed_adaptive(broken, ["a", "b"])


def _current(spark, table_dir):
    return history.refresh_chunks(spark.read.parquet(f"{table_dir}/policy_deliveries.parquet"), AS_OF)


def test_embed_chunks_independent_of_batch_size(spark, small_dir):
    chunks = _current(spark, small_dir).select(*embedding.CHUNK_COLUMNS)
    model = HashingEmbedder("hashing", 32)
    one = embedding.embed_chunks(chunks, model, AS_OF, batch_size=1)
    many = embedding.embed_chunks(chunks, model, AS_OF, batch_size=7, tasks=3)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    assert invalid_vectors(one, 32).count() == 0
    assert one.count() == chunks.count()


class WrongCount(HashingEmbedder):
    """Made-up model that drops the last vector of every batch."""

    def embed(self, texts):
        return super().embed(texts)[:-1]

    __call__ = embed


def test_vector_count_mismatch_fails(spark, small_dir):
    chunks = _current(spark, small_dir).select(*embedding.CHUNK_COLUMNS)
    with pytest.raises(Exception, match="vectors for"):
        embedding.embed_chunks(chunks, WrongCount("wrong", 32), AS_OF, batch_size=4).count()


def test_incremental_refresh_equals_rebuild_and_embeds_only_changes(spark, odd_dir):
    model = HashingEmbedder("hashing", 32)
    bronze = spark.read.parquet(f"{odd_dir}/policy_deliveries.parquet")
    cut = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
    old_current = history.refresh_chunks(bronze.filter(F.col("ingested_at") <= F.lit(cut)), cut)
    empty = spark.createDataFrame([], embedding.GOLD_SCHEMA)
    first = embedding.refresh_embeddings(old_current, empty, model, cut)
    assert first.count() == old_current.count()
    current = history.refresh_chunks(bronze, AS_OF)
    work = embedding.chunks_to_embed(current, first, "hashing", 32)
    unchanged = current.join(work, "chunk_key", "left_anti")
    incremental = embedding.refresh_embeddings(current, first, model, AS_OF)
    rebuild = embedding.refresh_embeddings(current, empty, model, AS_OF)
    cols = [c for c in embedding.GOLD_COLUMNS if c != "embedded_at"]
    assert sorted(map(tuple, incremental.select(*cols).collect())) == sorted(map(tuple, rebuild.select(*cols).collect()))
    kept = incremental.join(unchanged.select("chunk_key"), "chunk_key")
    assert kept.filter(F.col("embedded_at") != F.lit(cut)).count() == 0
    assert work.count() < current.count()


def test_one_removed_row_is_the_only_work(spark, odd_dir):
    model = HashingEmbedder("hashing", 32)
    current = _current(spark, odd_dir)
    gold = embedding.refresh_embeddings(current, spark.createDataFrame([], embedding.GOLD_SCHEMA), model, AS_OF)
    victim = gold.orderBy("chunk_key").first()["chunk_key"]
    work = embedding.chunks_to_embed(current, gold.filter(F.col("chunk_key") != victim), "hashing", 32)
    assert [r[0] for r in work.select("chunk_key").collect()] == [victim]


def test_model_switch_makes_documents_stale(spark, small_dir):
    current = _current(spark, small_dir)
    gold = embedding.refresh_embeddings(current, spark.createDataFrame([], embedding.GOLD_SCHEMA),
                                        HashingEmbedder("old-model", 32), AS_OF)
    stale = embedding.stale_documents(current, gold, "new-model")
    assert stale.filter("reason = 'model'").count() == current.select("record_id").distinct().count()


def test_sync_index_applies_changes_only(spark, small_dir):
    gold = spark.read.parquet(f"{small_dir}/indexed_chunks.parquet")
    first = embedding.sync_index(gold)
    changed_key = gold.orderBy("chunk_key").first()["chunk_key"]
    new_gold = gold.withColumn("chunk", F.when(F.col("chunk_key") == changed_key, F.lit("edited"))
                               .otherwise(F.col("chunk"))).filter(F.col("chunk_key") != gold.orderBy(
                                   F.col("chunk_key").desc()).first()["chunk_key"])
    synced = embedding.sync_index(new_gold, first)
    rebuilt = embedding.sync_index(new_gold)
    assert sorted(map(tuple, synced.collect())) == sorted(map(tuple, rebuilt.collect()))


def test_gate_failure_is_raised(spark):
    from ragloom.operators.quality import enforce
    with pytest.raises(GateFailure):
        enforce(spark.range(3), "seeded violations")


def test_generic_change_feed(spark):
    from ragloom.sources.tables import change_feed
    old = spark.createDataFrame([(1, "a", None), (2, "b", [1.0]), (3, "c", [2.0])], "k int, v string, e array<float>")
    new = spark.createDataFrame([(1, "a", None), (2, "B", [1.0]), (4, "d", None)], "k int, v string, e array<float>")
    got = {r["k"]: (r["change_type"], r["v"]) for r in change_feed(old, new, "k").collect()}
    assert got == {2: ("update", "B"), 3: ("delete", "c"), 4: ("insert", "d")}


class EmptyVectors(HashingEmbedder):
    """Made-up model that answers with empty vectors."""

    def embed(self, texts):
        return [[] for _ in texts]

    __call__ = embed


def test_empty_vectors_are_rejected_before_writing(spark, small_dir):
    chunks = _current(spark, small_dir).select(*embedding.CHUNK_COLUMNS)
    with pytest.raises(Exception, match="expected 32"):
        embedding.embed_chunks(chunks, EmptyVectors("empty", 32), AS_OF).count()

"""Search quality measured against reviewers' marks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.operators import search
from ragloom.operators.answering import question_vectors
from ragloom.sources.tables import materialize


def _finite(vector: str):
    return F.expr(f"forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def retrieval_recall(labels: DataFrame, probes: DataFrame, index: DataFrame, k: int, dim: int) -> DataFrame:
    """The share of marked chunks and files among each request's first ``k`` hits.

    (request_id, n_relevant, exact_found, exact_recall, approx_found,
    approx_recall), and one row with a NULL request_id for all of them.  A mark
    names a chunk_key or else a source_file and counts once a request; a
    request without a usable question vector has no hits.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    items = materialize(labels.filter("chunk_key is not null or source_file is not null").select(
        "request_id", "chunk_key", F.when(F.col("chunk_key").isNull(), F.col("source_file")).alias("source_file")).distinct(), "relevant-items")
    vectors = question_vectors(probes, dim).filter(F.col("usable") & _finite("embedding"))
    asked = materialize(vectors.join(items.select("request_id").distinct(), "request_id")
                        .select(F.col("request_id").alias("qid"), F.col("embedding").alias("vector"), F.lit(k).alias("k")), "labelled-questions")
    held = index.filter(search.usable(F.col("embedding"), dim) & _finite("embedding"))
    stored = held.select(F.col("chunk_key").alias("key"), F.col("embedding").alias("vector"))
    counted = items
    for name, hits in (("exact", search.top_k(asked, stored, dim)), ("approx", search.approx_top_k(asked, stored, dim))):
        found = hits.select(F.col("qid").alias("request_id"), F.col("key").alias("chunk_key")).join(held.select("chunk_key", "source_file"), "chunk_key")
        # A hit can meet a mark of its chunk or one of its file, so both are looked up by equality.
        marks = materialize(found.select("request_id", "chunk_key", F.lit(None).cast("string").alias("source_file"))
                            .union(found.select("request_id", F.lit(None).cast("string"), "source_file")).distinct(), "found-items")
        both = [F.col(f"i.{c}").eqNullSafe(F.col(f"m.{c}")) for c in ("request_id", "chunk_key", "source_file")]
        counted = counted.alias("i").join(marks.withColumn(name, F.lit(1)).alias("m"), both, "left").select("i.*", F.coalesce(name, F.lit(0)).alias(name))
    sums = [F.count("*").alias("n_relevant"), F.sum("exact").alias("exact_found"), F.sum("approx").alias("approx_found")]
    counted = materialize(counted, "marked-items")
    overall = counted.agg(F.count("*").alias("n_relevant"), *(F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_found") for c in ("exact", "approx")))
    rows = counted.groupBy("request_id").agg(*sums).unionByName(overall.withColumn("request_id", F.lit(None).cast("long")))
    return rows.select("request_id", "n_relevant", "exact_found", F.try_divide("exact_found", "n_relevant").alias("exact_recall"),
                       "approx_found", F.try_divide("approx_found", "n_relevant").alias("approx_recall"))

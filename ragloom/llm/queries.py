"""The corpus operators over a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ragloom.llm.collocations import collocations
from ragloom.llm.decontamination import find_benchmark_items
from ragloom.llm.hard_negatives import hard_negatives as mine_hard_negatives
from ragloom.llm.line_dedup import remove_repeated_lines
from ragloom.llm.near_duplicates import near_duplicates
from ragloom.llm.packing import pack_documents
from ragloom.llm.quality import quality_scores
from ragloom.llm.repeated_text import remove_repeated_text
from ragloom.llm.sharding import balanced_shards
from ragloom.llm.token_counts import token_counts
from ragloom.llm.toxicity import toxicity_scores
from ragloom.llm.vector_search import exact_top_k


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, whole or edited."""
    return find_benchmark_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without strings of 50 bytes that an earlier one holds."""
    return remove_repeated_text(_table(spark, folder, "documents")).drop("spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 per cent of their word pairs."""
    return near_duplicates(_table(spark, folder, "documents"), words=2)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that no earlier document holds."""
    return remove_repeated_lines(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document before and after masking mail addresses."""
    return token_counts(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors closest to every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 16 shards with equal row counts, equal texts together."""
    return balanced_shards(_table(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Close vectors of another label for every fiftieth vector; each seventh one has its label changed to the next."""
    changed = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").withColumn("label", changed)
    return mine_hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))

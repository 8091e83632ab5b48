"""Data-quality gates between the layers.

A gate is a DataFrame of violations; ``enforce`` fails the run when it has any
row.  Gates run on the written next state of a table before it is published,
so a failing run leaves readers on the previous state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EMBEDDING_DIM = 32

# Columns each layer needs in its input, in reporting order.
BRONZE_REQUIRED = ("content", "source_file", "path", "category")
EMBEDDING_REQUIRED = ("chunk_key", "record_id", "chunk_index", "chunk", "chunk_length", "category",
                      "source_file", "path", "content_hash")
SILVER_REQUIRED = ("record_id", "content_hash", "source_file", "path", "category", "content", "source_path",
                   "ingested_at")


class GateFailure(RuntimeError):
    """Raised when a quality gate finds violations."""


def missing_columns(spark: SparkSession, df: DataFrame, layer: str, required: Sequence[str]) -> DataFrame:
    """One row per required column absent from ``df`` (exact, case-sensitive)."""
    present = set(df.schema.fieldNames())
    rows = [(layer, name) for name in required if name not in present]
    return spark.createDataFrame(rows, "layer string, column_name string")


def require_columns(df: DataFrame, required: Sequence[str], layer: str) -> None:
    """Fails before any write when ``df`` lacks required columns, naming all."""
    present = set(df.schema.fieldNames())
    absent = [name for name in required if name not in present]
    if absent:
        raise GateFailure(f"{layer} input lacks required columns: {', '.join(absent)}")


def enforce(violations: DataFrame, what: str) -> None:
    """Fails the run when ``violations`` has any row; reports how many."""
    n = violations.count()
    if n:
        raise GateFailure(f"{what}: {n} violation(s)")


def duplicate_keys(df: DataFrame, key: str = "chunk_key", count_col: str = "n_rows") -> DataFrame:
    """Keys occurring more than once, with their row count.

    The partial aggregation before the shuffle keeps a hot key to one row per
    map task.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col)).filter(F.col(count_col) > 1)


def vector_problem(embedding: Column, dim: int = EMBEDDING_DIM) -> Column:
    """The first problem of a vector, or NULL when usable.

    'null', 'empty', 'wrong_length', 'non_finite' (NaN or infinite value) or
    'zero' (all values 0).
    """
    non_finite = F.exists(embedding, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    all_zero = F.forall(embedding, lambda x: x == F.lit(0.0))
    return (F.when(embedding.isNull(), F.lit("null"))
            .when(F.size(embedding) == 0, F.lit("empty"))
            .when(F.size(embedding) != dim, F.lit("wrong_length"))
            .when(non_finite, F.lit("non_finite"))
            .when(all_zero, F.lit("zero")))


def usable_vector(embedding: Column, dim: int = EMBEDDING_DIM) -> Column:
    """True for a vector of ``dim`` finite values, not all zero."""
    return F.coalesce(vector_problem(embedding, dim).isNull() & embedding.isNotNull(), F.lit(False))


def missing_embeddings(gold: DataFrame) -> DataFrame:
    """Gold rows with a NULL vector; any such row fails the run."""
    return gold.filter(F.col("embedding").isNull())


def invalid_vectors(gold: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Stored vectors that must not be published, with the first problem."""
    return gold.withColumn("problem", vector_problem(F.col("embedding"), dim)) \
        .filter(F.col("problem").isNotNull()) \
        .select("chunk_key", "embedding_model", "problem", F.size("embedding").alias("n_values")) \
        .withColumn("n_values", F.when(F.col("problem") == "null", F.lit(None)).otherwise(F.col("n_values"))
                    .cast("int"))


def layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row of layer sizes: bronze rows and documents, silver, gold."""
    from ragloom.functions.keys import record_id
    spark = bronze.sparkSession
    bronze_stats = bronze.agg(F.struct(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct(record_id()).alias("docs"))).scalar()
    silver_stats = silver.agg(F.struct(F.count_if(F.col("is_current")).alias("current"),
                                       F.count(F.lit(1)).alias("total"))).scalar()
    gold_rows = gold.agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        F.struct(bronze_stats.alias("b"), silver_stats.alias("s"), gold_rows.alias("g")).alias("c")
    ).select(
        F.col("c.b.rows").alias("bronze_rows"), F.col("c.s.current").alias("silver_current_rows"),
        F.col("c.s.total").alias("silver_total_rows"), F.col("c.g").alias("gold_rows"),
        F.col("c.b.docs").alias("documents"))

"""Changes to all layers at once, run over a folder of tables.

Deliveries become bronze, their replayed history the chunk history, and the
stored vectors gold and search index of a new lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.keys import add_document_keys
from ragloom.operators.history import replay_chunk_history
from ragloom.operators.search_index import SearchIndex
from ragloom.plans import erasure
from ragloom.plans.jobs import add_bronze_run
from ragloom.session import scratch_path
from ragloom.sources.buckets import BucketTable
from ragloom.sources.tables import read_table

DIM = 32


def lake_of_tables(spark: SparkSession, table_dir: str) -> str:
    """A new lake that holds the tables, ready for refreshes; returns its root."""
    root = scratch_path(spark, "lake")
    deliveries = add_document_keys(read_table(spark, table_dir, "policy_deliveries"))
    newest = deliveries.agg(F.max("ingested_at")).first()[0]
    run = add_bronze_run(spark, root, deliveries, deliveries.select(F.col("source_path").alias("file_path")).distinct(), newest)
    silver, gold = BucketTable(spark, f"{root}/silver"), BucketTable(spark, f"{root}/gold")
    silver.write(replay_chunk_history(deliveries), bronze_run=run)
    gold.write(read_table(spark, table_dir, "indexed_chunks"), buckets=silver.state["buckets"])
    SearchIndex(spark, f"{root}/index", DIM).sync(gold.read(), source=gold.state["version"])
    return root


def erase_documents(spark: SparkSession, table_dir: str, folder: str = "apac/") -> DataFrame:
    """Documents below a folder erased from all layers, with the rows removed from each."""
    return erasure.erase_documents(spark, lake_of_tables(spark, table_dir), folder, DIM)

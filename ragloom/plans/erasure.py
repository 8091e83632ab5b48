"""Erasing documents for good from every layer of a refreshed lake.

An erasure first saves which documents go and how many rows each layer holds of
them, then rewrites one layer after the other without them: runs of bronze and
buckets of the other tables, as far as they hold such rows.  Each step can be
repeated, so an erasure that stopped is finished by the next call.  Landing
files stay known as read, so no refresh brings an erased document back from
them.

Old files keep erased text until they are removed.  Files that this process
wrote are removed at once; ``outdated_files`` lists those of earlier runs, for
whoever owns the storage to delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.operators.search_index import SearchIndex
from ragloom.plans.jobs import bronze_runs, read_bronze, save_bronze_runs
from ragloom.sources.buckets import BucketTable, load_state, note_written, remove_written, save_state, unnamed_folders

LAYERS = ("bronze", "history", "vector")


def erase_documents(spark: SparkSession, root: str, folder: str, dim: int) -> DataFrame:
    """Erases every document with a row whose path starts with ``folder``.

    Letter case matters, and a NULL path never matches.  All versions of such a
    document go.  Returns record_id, bronze_rows, history_rows and vector_rows,
    the rows removed from each layer; the same rows stay saved under
    ``erasures``.
    """
    log = f"{root}/erasures"
    unfinished = load_state(spark, log)
    if unfinished and not unfinished["done"]:
        _erase(spark, root, spark.read.parquet(unfinished["rows"]), dim)
        save_state(spark, log, unfinished | {"done": True})
    layers = {"bronze": read_bronze(spark, root), "history": BucketTable(spark, f"{root}/silver").read(), "vector": BucketTable(spark, f"{root}/gold").read()}
    listed = [layers[name].filter(F.startswith("path", F.lit(folder))).select("record_id") for name in ("bronze", "vector")]
    counts = listed[0].union(listed[1]).distinct()
    for name in LAYERS:
        held = layers[name].groupBy("record_id").agg(F.count("*").alias(f"{name}_rows"))
        counts = counts.join(held, "record_id", "left")
    rows = f"{log}/rows-{uuid.uuid4().hex}"
    counts.fillna(0).write.parquet(rows)
    removed = spark.read.parquet(rows)
    if not removed.isEmpty():
        save_state(spark, log, {"rows": rows, "done": False})
        _erase(spark, root, removed, dim)
        save_state(spark, log, {"rows": rows, "done": True})
    return removed


def _erase(spark: SparkSession, root: str, documents: DataFrame, dim: int) -> None:
    """Rewrites what holds rows of the documents, from bronze to the search index."""
    documents = documents.select("record_id")
    runs = bronze_runs(spark, root)
    for run in runs:
        rows = read_bronze(spark, root, [run])
        if not rows.join(documents, "record_id", "left_semi").isEmpty():
            run["folder"] = f"bronze/run={run['run']}-{uuid.uuid4().hex[:8]}"
            note_written(f"{root}/{run['folder']}")
            rows.join(documents, "record_id", "left_anti").select(rows.columns).write.parquet(f"{root}/{run['folder']}")
            run["schema"], run["rows"] = rows.schema.jsonValue(), spark.read.parquet(f"{root}/{run['folder']}").count()
    if runs != bronze_runs(spark, root):
        save_bronze_runs(spark, root, runs)
    silver, gold = BucketTable(spark, f"{root}/silver"), BucketTable(spark, f"{root}/gold")
    for table in (silver, gold):
        touched = table.buckets_of(table.read().select("record_id").join(documents, "record_id", "left_semi"))
        if touched:
            kept = table.read(touched)
            table.write(kept.join(documents, "record_id", "left_anti").select(kept.columns), touched)
    gold.advance(silver=silver.state["version"])
    index = SearchIndex(spark, f"{root}/index", dim)
    if index.state and index.sync(gold.read(), source=gold.state["version"]):
        index.rebuild()  # segments hide erased rows, a new base is without them
    remove_written(spark, outdated_files(spark, root, dim))


def outdated_files(spark: SparkSession, root: str, dim: int) -> list[str]:
    """Folders that no current table names; they may hold text of erased or former documents."""
    tables = [BucketTable(spark, f"{root}/{name}") for name in ("silver", "gold")] + [SearchIndex(spark, f"{root}/index", dim)]
    bronze = unnamed_folders(spark, root, "bronze/*", {run["folder"] for run in bronze_runs(spark, root)})
    return bronze + [folder for table in tables for folder in table.superseded()]

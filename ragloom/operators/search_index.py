"""The stored search index: a base of search lists and small segments of changes.

A sync compares keys and row hashes with the stored ones and writes a segment
that holds only what changed: new versions of rows, and keys that are gone.
Readers take the base without the keys that segments name, plus the newest
entry of each of these.  When segments have grown to a share of the base, a sync
writes a new base.

The base is ordered by search list.  The lists are k-means cells, trained on a
bounded sample and stored; a new base keeps them until the index has grown much
larger, and measures anew how many of them a search needs.  So an approximate
search neither trains nor tunes anything and reads only the lists near its
questions.  Exact search reads all rows in place.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.operators import search
from ragloom.operators.embedding import INDEX_COLUMNS, index_rows
from ragloom.sources.buckets import load_state, note_written, save_state, unnamed_folders
from ragloom.sources.tables import materialize

#: A sync writes a new base once segments hold this share of its rows, or there are so many of them.
SEGMENT_SHARE, MOST_SEGMENTS = 0.25, 16
#: Indexes with fewer rows have a single list.
LISTED_ROWS = 20_000
#: Lists are trained anew once the index has grown by this factor.
TRAINED_GROWTH = 4
RECALL = 0.95


class SearchIndex:
    """The index at ``root`` over vectors of ``dim`` values."""

    def __init__(self, spark: SparkSession, root: str, dim: int):
        self.spark, self.root, self.dim = spark, root.rstrip("/"), dim
        self.state = load_state(spark, f"{self.root}/state")

    def note(self, name: str, default=None):
        """What the last sync noted under ``name``."""
        return (self.state or {}).get("notes", {}).get(name, default)

    def _segment(self, folder: str) -> DataFrame:
        return self.spark.read.schema(T.StructType.fromJson(self.state["schema"])).parquet(f"{self.root}/{folder}")

    def rows(self) -> DataFrame:
        """The present rows: the index columns, ``list_id`` and ``row_hash``."""
        base, *segments = [self._segment(folder) for folder, _ in self.state["segments"]]
        if not segments:
            return base.drop("gone")
        changes = None
        for number, segment in enumerate(segments):
            numbered = segment.withColumn("_number", F.lit(number))
            changes = numbered if changes is None else changes.unionByName(numbered)
        newest = Window.partitionBy("chunk_key").orderBy(F.desc("_number"))
        latest = changes.withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1 and not gone").drop("_rank", "_number", "gone")
        return base.join(changes.select("chunk_key"), "chunk_key", "left_anti").drop("gone").unionByName(latest)

    def sync(self, gold: DataFrame, inside: Column | None = None, **notes) -> int:
        """Makes the index equal to ``gold`` and returns how many keys that changed.

        With ``inside``, a condition on ``record_id``, both ``gold`` and the
        comparison cover only the rows that meet it.  An unchanged index
        is not written.
        """
        columns = [c for c in INDEX_COLUMNS if c != "chunk_key"]
        wanted = index_rows(gold).withColumn("row_hash", F.xxhash64(*columns))
        if self.state is None:
            return self._rebuild(wanted, notes)
        stored = self.rows()
        stored = (stored if inside is None else stored.filter(inside)).select("chunk_key", F.col("row_hash").alias("_stored"))
        compared = wanted.select("chunk_key", "row_hash").join(stored, "chunk_key", "full_outer").filter("not row_hash <=> _stored")
        changed = materialize(compared.select("chunk_key", F.col("row_hash").isNull().alias("gone")), "index-changes")
        count = changed.count()
        if count:
            upserts = self._listed(wanted.join(changed.filter("not gone").select("chunk_key"), "chunk_key", "left_semi"))
            segment = upserts.withColumn("gone", F.lit(False)).unionByName(changed.filter("gone"), allowMissingColumns=True)
            folder = f"segments/{uuid.uuid4().hex}"
            note_written(f"{self.root}/{folder}")
            segment.write.parquet(f"{self.root}/{folder}")
            self._save({"segments": [*self.state["segments"], [folder, count]]}, notes)
            (_, base), *others = self.state["segments"]
            if len(others) > MOST_SEGMENTS or sum(n for _, n in others) > SEGMENT_SHARE * base:
                self.rebuild()
        elif any(self.note(k) != v for k, v in notes.items()):
            self._save({}, notes)
        return count

    def _save(self, change: dict, notes: dict) -> None:
        state = self.state or {}
        self.state = save_state(self.spark, f"{self.root}/state", state | change | {"notes": state.get("notes", {}) | notes})

    def rebuild(self) -> None:
        """Writes the present rows as a new base without segments."""
        self._rebuild(self.rows().drop("list_id"), {})

    def superseded(self) -> list[str]:
        """Folders with rows that the current state doesn't name."""
        return unnamed_folders(self.spark, self.root, "segments/*", {folder for folder, _ in self.state["segments"]} if self.state else set())

    def _rebuild(self, rows: DataFrame, notes: dict) -> int:
        """Writes a new base, with newly trained lists if there are none or they are too few by now."""
        rows = materialize(rows, "index-rows")
        count = rows.count()
        vectors = rows.filter(search.usable(F.col("embedding"), self.dim)).select(F.col("chunk_key").alias("key"), F.col("embedding").alias("vector"))
        state = self.state or {}
        centroids, trained, probes = None, None, 1
        size = vectors.count()
        if size >= LISTED_ROWS:
            if state.get("centroids") and size < TRAINED_GROWTH * state.get("trained", 0):
                centroids, trained, found = state["centroids"], state["trained"], self._centroids()
                assigned = materialize(vectors.withColumn("list_id", search.nearest_list(self.spark, found)("vector")), "listed-vectors")
            else:
                assigned, found = search.ivf_lists(vectors, self.dim)
                found = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-300)
                centroids, trained = f"lists/{uuid.uuid4().hex}", size
                self.spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(found)], "list_id int, centre array<double>").coalesce(1).write.parquet(f"{self.root}/{centroids}")
            questions = vectors.select(F.col("key").alias("qid"), "vector", F.lit(10).alias("k"))
            probes = search.calibrate_probes(questions, vectors, assigned, found, self.dim, RECALL, 200)
        self.state = {**state, "centroids": centroids, "trained": trained, "probes": probes}
        listed = self._listed(rows).withColumn("gone", F.lit(False))
        folder = f"segments/{uuid.uuid4().hex}"
        note_written(f"{self.root}/{folder}")
        # Files hold neighbouring lists, so a search skips the others by their statistics.
        (listed.repartitionByRange("list_id", "chunk_key") if centroids else listed).sortWithinPartitions("list_id").write.parquet(f"{self.root}/{folder}")
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in listed.schema.fields])
        self._save({"segments": [[folder, count]], "schema": schema.jsonValue()}, notes)
        return count

    def _centroids(self) -> np.ndarray | None:
        """The centres of the lists; there are about as many as the square root of the rows."""
        if not self.state.get("centroids"):
            return None
        rows = self.spark.read.parquet(f"{self.root}/{self.state['centroids']}").orderBy("list_id").collect()
        return np.array([r["centre"] for r in rows])

    def _listed(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the list that each vector belongs to; 0 without lists or without a usable vector."""
        centroids = self._centroids()
        if centroids is None:
            return rows.withColumn("list_id", F.lit(0))
        return rows.withColumn("list_id", search.nearest_list(self.spark, centroids)("embedding"))

    def search(self, questions: DataFrame, approximate: bool = False) -> DataFrame:
        """(qid, rank, key, score): the best rows for every question (qid, vector, k), by cosine.

        An approximate search reads the lists near each question only.
        """
        usable = self.rows().filter(search.usable(F.col("embedding"), self.dim))
        centroids = self._centroids() if approximate else None
        vectors = usable.select(F.col("chunk_key").alias("key"), F.col("embedding").alias("vector"), "list_id")
        if centroids is None:
            return search.top_k(questions, vectors, self.dim)
        return search.search_lists(questions, vectors, centroids, self.dim, self.state["probes"])

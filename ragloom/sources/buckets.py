"""Tables in hash buckets, of which a change rewrites only the buckets it touches.

A row's bucket follows from the hash of its key.  Every write puts the new
content of some buckets into a new folder; a small state file then names, for
each bucket, the folder that holds it.  Readers take the newest complete state
file, so they see all of a change or nothing, also where folders can't be
renamed.  Nothing already written is changed or removed: ``superseded`` lists
the folders that no longer count.

One writer at a time.  State files also carry notes of the writer, such as how
far it has read its own input.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.sources.tables import _fs

#: A table gets more buckets once they hold twice as many rows on average.
BUCKET_ROWS = 200_000
LEAST_BUCKETS = 16


def _state_files(spark: SparkSession, folder: str) -> list[int]:
    fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    return sorted((int(n[1:-5]) for n in names if n.startswith("v") and n.endswith(".json") and n[1:-5].isdigit()), reverse=True)


def _read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def load_state(spark: SparkSession, folder: str, version: int | None = None) -> dict | None:
    """The newest complete state of ``folder``, or the given one; its number is under "version"."""
    for number in _state_files(spark, folder) if version is None else [version]:
        try:
            return json.loads(_read_text(spark, f"{folder}/v{number}.json")) | {"version": number}
        except json.JSONDecodeError:
            continue  # still being written, or left by a writer that stopped
    return None


def save_state(spark: SparkSession, folder: str, state: dict) -> dict:
    """Saves ``state`` as the next one of ``folder``; earlier ones stay."""
    number = next(iter(_state_files(spark, folder)), 0) + 1
    fs, path = _fs(spark, f"{folder}/v{number}.json")
    out = fs.create(path, False)
    try:
        out.write(bytearray(json.dumps({k: v for k, v in state.items() if k != "version"}).encode("utf-8")))
    finally:
        out.close()
    return state | {"version": number}


_WRITTEN: set[str] = set()


def note_written(folder: str) -> None:
    """Notes a new folder as one that this process writes."""
    _WRITTEN.add(folder)


def remove_written(spark: SparkSession, folders: list[str]) -> list[str]:
    """Removes those of ``folders`` that this process wrote; returns the others."""
    left = []
    for folder in folders:
        if any(folder == own or folder.startswith(f"{own}/") for own in _WRITTEN):
            fs, path = _fs(spark, folder)
            fs.delete(path, True)
        else:
            left.append(folder)
    return left


def unnamed_folders(spark: SparkSession, root: str, pattern: str, named: set[str]) -> list[str]:
    """The folders below ``root`` that match ``pattern`` and are not ``named``."""
    fs, path = _fs(spark, f"{root}/{pattern}")
    depth = pattern.count("/") + 1
    found = {"/".join(status.getPath().toString().split("/")[-depth:]) for status in fs.globStatus(path) or [] if status.isDirectory()}
    return sorted(f"{root}/{name}" for name in found - named)


class BucketTable:
    """The table at ``root``, in buckets by the hash of ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: str = "record_id"):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self.state = load_state(spark, f"{self.root}/state")

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.state["buckets"])).cast("int")

    def note(self, name: str, default=None):
        """What the last writer noted under ``name``."""
        return (self.state or {}).get("notes", {}).get(name, default)

    def rows(self) -> int:
        """How many rows the table has, without reading it."""
        return sum(n for _, n in self.state["folders"].values()) if self.state else 0

    def read(self, buckets: Collection[int] | None = None) -> DataFrame | None:
        """All rows, or those of some buckets; None for a table never written."""
        if self.state is None:
            return None
        schema = T.StructType.fromJson(self.state["schema"])
        folders = [f"{self.root}/{folder}" for bucket, (folder, _) in sorted(self.state["folders"].items())
                   if buckets is None or int(bucket) in buckets]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def changed_since(self, version: int | None) -> set[int] | None:
        """The buckets written after state ``version``; None when all of them may have changed."""
        before = load_state(self.spark, f"{self.root}/state", version) if version else None
        if before is None or before["buckets"] != self.state["buckets"]:
            return None
        old, new = before["folders"], self.state["folders"]
        return {int(b) for b in old.keys() | new.keys() if old.get(b) != new.get(b)}

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that the keys of ``rows`` fall in."""
        return {b for b, in rows.select(self.bucket()).distinct().collect()}

    def write(self, rows: DataFrame, touched: Collection[int] | None = None, gates: Callable[[DataFrame], None] | None = None,
              buckets: int | None = None, **notes) -> None:
        """Makes ``rows`` the whole content of the ``touched`` buckets, or of the table.

        ``gates`` see the written rows and may raise; then the table stays as
        it was.  ``buckets`` sets the number of buckets, which otherwise
        follows from the rows.
        """
        old = self.state
        if touched is None or old is None:
            count = buckets or max(LEAST_BUCKETS, 1 << max(0, math.ceil(math.log2(max(1, rows.count()) / BUCKET_ROWS))))
            old = {"buckets": count, "folders": {}, "notes": (old or {}).get("notes", {})}
        place = F.pmod(F.xxhash64(self.key), F.lit(old["buckets"])).cast("int")
        folder = f"data/{uuid.uuid4().hex}"
        note_written(f"{self.root}/{folder}")
        # Rebalancing splits a bucket with too many rows for one task, such as that of a hot key.
        rows.withColumn("_bucket", place).hint("rebalance", F.col("_bucket")).write.partitionBy("_bucket").parquet(f"{self.root}/{folder}")
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema.fields])
        written = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("_bucket", T.IntegerType())])).parquet(f"{self.root}/{folder}")
        if gates is not None:
            gates(written.drop("_bucket"))
        folders = {b: f for b, f in old["folders"].items() if touched is not None and int(b) not in touched}
        folders |= {str(b): [f"{folder}/_bucket={b}", n] for b, n in written.groupBy("_bucket").count().collect()}
        self._save(old | {"folders": folders, "schema": schema.jsonValue()}, notes)
        if buckets is None and self.rows() > 2 * BUCKET_ROWS * self.state["buckets"]:
            self.write(self.read())

    def advance(self, **notes) -> None:
        """Saves notes without touching any row."""
        if any(self.note(k) != v for k, v in notes.items()):
            self._save(self.state, notes)

    def _save(self, state: dict, notes: dict) -> None:
        self.state = save_state(self.spark, f"{self.root}/state", state | {"notes": state.get("notes", {}) | notes})

    def superseded(self) -> list[str]:
        """Folders with buckets that the current state doesn't name."""
        return unnamed_folders(self.spark, self.root, "data/*/*", {folder for folder, _ in self.state["folders"].values()} if self.state else set())

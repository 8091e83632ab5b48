"""The refresh job: landing files to bronze, chunk history, embeddings and search index.

Layout under one root folder:

* ``ingest/`` - which runs of the ingestion are complete; ``paths/run=<n>`` the
  landing files a run read, ``bronze/run=<n>`` its records (see
  ``read_bronze``) and ``quarantine/run=<n>`` its rejected items.
* ``landing_schema/`` - saved landing schema versions.
* ``silver``, ``gold`` - chunk history and vectors in hash buckets of the
  document id, see :mod:`ragloom.sources.buckets`.
* ``index`` - the stored search index, see :mod:`ragloom.operators.search_index`.

A stage reads only what the stage before changed since the stage last ran: new
runs of bronze, then changed buckets.  How far it came is saved with its result,
so a run that stopped anywhere is finished by running it again, and a rerun on
the same input writes nothing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ragloom.operators import embedding, history, quality
from ragloom.operators.search_index import SearchIndex
from ragloom.operators.versions import has_chunks, latest_versions
from ragloom.sources import landing
from ragloom.sources.buckets import BucketTable, load_state, note_written, save_state
from ragloom.sources.tables import materialize, path_exists
from ragloom.streaming import drain
from ragloom.streaming.jobs import landing_stream


@dataclass
class RefreshReport:
    """Row counts per stage of one refresh run."""

    bronze_added: int = 0
    bronze_rows: int = 0
    quarantined: int = 0
    silver_written: bool = False
    silver_current_rows: int = 0
    silver_total_rows: int = 0
    buckets_rewritten: int = 0
    embedded: int = 0
    gold_written: bool = False
    gold_rows: int = 0
    index_changes: int = 0
    notes: list[str] = field(default_factory=list)


def bronze_runs(spark: SparkSession, root: str) -> list[dict]:
    """The complete ingestion runs, oldest first: run, folder, rows, schema and as_of."""
    return (load_state(spark, f"{root}/ingest") or {"runs": []})["runs"]


def save_bronze_runs(spark: SparkSession, root: str, runs: list[dict]) -> None:
    """Makes ``runs`` the content of bronze."""
    save_state(spark, f"{root}/ingest", {"runs": runs})


def read_bronze(spark: SparkSession, root: str, runs: list[dict] | None = None) -> DataFrame | None:
    """The rows of some ingestion runs, by default all; a field that a run lacks is NULL."""
    runs = bronze_runs(spark, root) if runs is None else runs
    return landing.read_bronze_runs(spark, [(f"{root}/{r['folder']}", r["schema"]) for r in runs]) if runs else None


def ingest_stage(spark: SparkSession, files: DataFrame, root: str, as_of: dt.datetime, environment: str, report: RefreshReport,
                 check_columns: bool = True) -> None:
    """Adds the bronze rows of landing paths that no earlier run read."""
    runs = bronze_runs(spark, root)
    report.bronze_rows = sum(r["rows"] for r in runs)
    paths = files.select("file_path", "modified_at", "file_id")
    first = paths.groupBy("file_path").agg(F.min(F.struct("modified_at", "file_id")).alias("first"))
    if runs:
        first = first.join(spark.read.parquet(*(f"{root}/paths/run={r['run']}" for r in runs)), "file_path", "left_anti")
    # The bodies are read for new files only, and written once: several steps below read them.
    wanted = materialize(first.select("file_path", F.col("first.file_id").alias("file_id")), "new-landing-files")
    if wanted.isEmpty():
        report.notes.append("no new landing files")
        return
    fresh = landing.split_large_arrays(materialize(files.join(wanted.select("file_id"), "file_id", "left_semi"), "landing-bodies"))
    schema = landing.merge_saved_schema(spark, landing.infer_record_schema(fresh), f"{root}/landing_schema", check_columns)
    rejected = landing.quarantine_records(fresh).withColumn("quarantined_at", F.lit(as_of).cast("timestamp"))
    rows = landing.bronze_rows(fresh, as_of, environment, schema, extra_columns=True, check_columns=check_columns)
    number = add_bronze_run(spark, root, rows, wanted.select("file_path"), as_of, rejected)
    added = bronze_runs(spark, root)[-1]["rows"]
    report.quarantined += spark.read.parquet(f"{root}/quarantine/run={number}").count()
    report.bronze_added += added
    report.bronze_rows += added


def add_bronze_run(spark: SparkSession, root: str, rows: DataFrame, paths: DataFrame, as_of: dt.datetime, rejected: DataFrame | None = None) -> int:
    """Adds keyed rows to bronze as one run, with the landing paths they came from; returns its number.

    Readers see the run once all of it is written.
    """
    runs = bronze_runs(spark, root)
    number = 1 + max((r["run"] for r in runs), default=0)
    while any(path_exists(spark, f"{root}/{name}/run={number}") for name in ("quarantine", "bronze")):
        number += 1  # left by a run that stopped before it was complete
    if rejected is not None:
        rejected.write.parquet(f"{root}/quarantine/run={number}")
    folder = f"bronze/run={number}"
    note_written(f"{root}/{folder}")
    rows.write.parquet(f"{root}/{folder}")
    paths.write.parquet(f"{root}/paths/run={number}")
    save_bronze_runs(spark, root, [*runs, {
        "run": number, "folder": folder, "rows": spark.read.schema(rows.schema).parquet(f"{root}/{folder}").count(), "schema": rows.schema.jsonValue(),
        "as_of": as_of.astimezone(dt.timezone.utc).isoformat(timespec="microseconds")}])
    return number


def chunk_stage(spark: SparkSession, root: str, as_of: dt.datetime, report: RefreshReport) -> BucketTable:
    """Brings the chunk history in step with bronze; only buckets of changed documents are rewritten.

    Gate: no chunk key repeats among the current rows.
    """
    silver = BucketTable(spark, f"{root}/silver")
    runs = bronze_runs(spark, root)
    last = runs[-1]["run"]
    done = silver.note("bronze_run", 0)
    if done < last:
        new = [r for r in runs if r["run"] > done]
        arrived = read_bronze(spark, root, new)
        quality.require_columns(arrived, quality.SILVER_REQUIRED, "chunk")
        if silver.state is None:
            next_rows, touched = history.refresh_chunks(arrived, as_of), None
        else:
            # A version delivered before the oldest new row can't be the newest of a document that just arrived.
            oldest = min(r["as_of"] for r in new)
            recent = arrived if all(r["as_of"] < oldest for r in runs if r["run"] <= done) else \
                read_bronze(spark, root).join(arrived.select("record_id").distinct(), "record_id", "left_semi")
            latest = latest_versions(recent)
            near = silver.read(silver.buckets_of(arrived))
            changed = materialize(history.changed_versions(latest, history.current_versions(near)), "changed-documents")
            opening = changed.filter(has_chunks(F.col("content"))).select("record_id")
            closing = near.filter("is_current").select("record_id").join(changed.select("record_id"), "record_id", "left_semi")
            touched = silver.buckets_of(opening.union(closing))
            next_rows = history.expire_versions(silver.read(touched), changed, as_of) \
                .unionByName(history.open_versions(history.new_chunks(changed), as_of)) if touched else None
        if next_rows is None:
            report.notes.append("chunk history unchanged")
            silver.advance(bronze_run=last)
        else:
            silver.write(next_rows, touched, lambda written: quality.enforce(
                quality.duplicate_keys(written.filter("is_current"), "chunk_key", "n_rows"), "repeated chunk keys among current chunks"), bronze_run=last)
            report.silver_written = True
            report.buckets_rewritten = silver.state["buckets"] if touched is None else len(touched)
    else:
        report.notes.append("chunk history unchanged")
    report.silver_total_rows = silver.rows()
    report.silver_current_rows = silver.read().filter("is_current").count()
    return silver


def embedding_stage(spark: SparkSession, silver: BucketTable, root: str, initial_gold: DataFrame | None, embedder, as_of: dt.datetime,
                    model: str, dim: int, batch_size: int, report: RefreshReport) -> BucketTable:
    """Brings the vectors in step with the current chunks.

    Only chunks without a usable vector of their document's present version
    reach the model; fresh vectors are written once and checked before the
    merge.  Gates on the written buckets: no repeated chunk key, no unusable
    vector.
    """
    gold = BucketTable(spark, f"{root}/gold")
    same_model = gold.note("model") == [model, dim]
    changed = silver.changed_since(gold.note("silver")) if gold.state and same_model and gold.state["buckets"] == silver.state["buckets"] else None
    if changed is None or changed:
        current = silver.read(changed).filter("is_current").select(*embedding.CHUNK_COLUMNS)
        quality.require_columns(current, quality.EMBEDDING_REQUIRED, "embedding")
        stored = gold.read(changed) if gold.state else initial_gold
        if stored is None:
            stored = spark.createDataFrame([], embedding.GOLD_SCHEMA)
        # A stored vector with a non-finite value counts as missing, so its chunk is embedded again.
        stored = stored.filter(~F.coalesce(F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False)))
        embedded = Observation("embedded")
        fresh = embedding.embed_chunks(embedding.chunks_to_embed(current, stored, model, dim), embedder, as_of, batch_size=batch_size,
                                       adaptive=True, observation=embedded)
        quality.enforce(quality.invalid_vectors(fresh, dim), "unusable fresh vectors")
        report.embedded = embedded.get["rows"]
        if changed is None:
            touched = None
        else:
            gone = stored.join(current.select("chunk_key"), "chunk_key", "left_anti")
            touched = gold.buckets_of(fresh.select("record_id").union(gone.select("record_id")))
        if touched is None or touched:
            inside = F.lit(True) if touched is None else gold.bucket().isin(*touched)
            kept = current.filter(inside).join(fresh.select("chunk_key"), "chunk_key", "left_anti") \
                .join(stored.select("chunk_key", "embedding", "embedding_model", "embedded_at"), "chunk_key")

            def gates(written: DataFrame) -> None:
                quality.enforce(quality.duplicate_keys(written, "chunk_key", "n_rows"), "repeated chunk keys in gold")
                quality.enforce(quality.invalid_vectors(written, dim), "missing or malformed vectors in gold")

            gold.write(kept.select(*embedding.GOLD_COLUMNS).unionByName(fresh), touched, gates, buckets=silver.state["buckets"] if touched is None else None,
                       silver=silver.state["version"], model=[model, dim])
            report.gold_written = True
        else:
            gold.advance(silver=silver.state["version"])
    if not report.gold_written:
        report.notes.append("embeddings unchanged")
    report.gold_rows = gold.rows()
    return gold


def index_stage(spark: SparkSession, gold: BucketTable, root: str, dim: int, report: RefreshReport) -> SearchIndex:
    """Brings the stored search index in step with the vectors; only changed keys are written."""
    index = SearchIndex(spark, f"{root}/index", dim)
    if index.note("source") != gold.state["version"]:
        changed = gold.changed_since(index.note("source"))
        inside = None if changed is None else gold.bucket().isin(*changed) if changed else F.lit(False)
        report.index_changes = index.sync(gold.read(changed), inside, source=gold.state["version"])
    return index


def refresh_corpus_job(spark: SparkSession, files: DataFrame, root: str, as_of: dt.datetime, embedder, environment: str = "dev",
                       model: str | None = None, dim: int | None = None, initial_gold: DataFrame | None = None, batch_size: int = 8,
                       check_columns: bool = True) -> tuple[DataFrame, RefreshReport]:
    """Runs ingest, chunking, embedding and index sync in order; returns gold and counts.

    Each stage starts only after the previous one passed its gates.  Running
    again with the same input writes nothing new.  ``files`` may list earlier
    landing files again.  Without ``check_columns`` a first run accepts files
    that all lack a column bronze needs.
    """
    report = RefreshReport()
    ingest_stage(spark, files, root, as_of, environment, report, check_columns)
    return _refresh_tables(spark, root, as_of, embedder, model or embedder.name, dim or embedder.dim, initial_gold, batch_size, report)


def refresh_folder_job(spark: SparkSession, landing_folder: str, root: str, as_of: dt.datetime, embedder, environment: str = "dev",
                       batch_size: int = 8) -> tuple[DataFrame, RefreshReport]:
    """As :func:`refresh_corpus_job` for a landing folder, of which each run opens new files only."""
    report = RefreshReport()
    drain(landing_stream(spark, landing_folder), lambda batch, _: ingest_stage(spark, batch, root, as_of, environment, report),
          f"{root}/_checkpoints/landing")
    return _refresh_tables(spark, root, as_of, embedder, embedder.name, embedder.dim, None, batch_size, report)


def _refresh_tables(spark: SparkSession, root: str, as_of: dt.datetime, embedder, model: str, dim: int, initial_gold: DataFrame | None,
                    batch_size: int, report: RefreshReport) -> tuple[DataFrame, RefreshReport]:
    if not bronze_runs(spark, root):
        raise quality.GateFailure("no landing records to ingest")
    silver = chunk_stage(spark, root, as_of, report)
    gold = embedding_stage(spark, silver, root, initial_gold, embedder, as_of, model, dim, batch_size, report)
    index_stage(spark, gold, root, dim, report)
    return gold.read(), report

"""Landing files: parsing, first arrivals, quarantine, schema widening and reruns."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from ragloom.models import HashingEmbedder
from ragloom.operators.asking import EvaluationFailed
from ragloom.operators.quality import GateFailure
from ragloom.plans.erasure import erase_documents, outdated_files
from ragloom.plans.jobs import read_bronze, refresh_corpus_job

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _files(spark, bodies):
    rows = [(i + 1, path, T0 + dt.timedelta(hours=i), len(body.encode()), body) for i, (path, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "file_id bigint, file_path string, modified_at timestamp, size_bytes bigint, "
                                       "body string")


def _record(i, **extra):
    record = {"source_file": f"f{i}.txt", "path": f"hr/f{i}.txt", "category": "hr", "content": "é" * 80}
    record.update(extra)
    return record


def test_nulls_fractions_and_nested_fields_widen(spark):
    root = tempfile.mkdtemp(prefix="ragloom-widen-")
    model = HashingEmbedder("hashing", 16)
    # made-up records for the test; the same fields are null, then filled, then wider
    extras = [dict(owner=None, rate=1.5, review={"by": None, "n": 1}), dict(owner="o", rate=12.25, review={"by": "x"}),
              dict(owner=None, rate=None, review=None)]
    files = [(f"{i}.json", json.dumps(_record(i, **extra))) for i, extra in enumerate(extras)]
    for day in range(3):
        refresh_corpus_job(spark, _files(spark, files[:day + 1]), root, T0 + dt.timedelta(days=day), model)
    bronze = spark.read.option("mergeSchema", "true").parquet(f"{root}/bronze")
    rows = {r["source_path"]: (r["owner"], r["rate"], r["review"] and r["review"].asDict()) for r in bronze.collect()}
    assert rows == {"0.json": (None, 1.5, {"n": 1, "by": None}), "1.json": ("o", 12.25, {"n": None, "by": "x"}),
                    "2.json": (None, None, None)}


def test_numbers_widen_and_bare_values_are_set_aside(spark):
    root = tempfile.mkdtemp(prefix="ragloom-numbers-")
    model = HashingEmbedder("hashing", 16)
    # made-up records for the test: a whole number, then a fraction, in nested fields too, and a string among records
    bodies = [[_record(0, rate=1, review={"n": 1}, marks=[1]), "stray"], [_record(1, rate=1.5, review={"n": 0.5}, marks=[2.5])], [_record(2, rate=2**40)]]
    files = [(f"{i}.json", json.dumps(body)) for i, body in enumerate(bodies)]
    for day in range(3):
        refresh_corpus_job(spark, _files(spark, files[:day + 1]), root, T0 + dt.timedelta(days=day), model)
    rows = {r["source_path"]: (r["rate"], r["review"] and r["review"]["n"], r["marks"]) for r in read_bronze(spark, root).collect()}
    assert rows == {"0.json": (1.0, 1.0, [1.0]), "1.json": (1.5, 0.5, [2.5]), "2.json": (2.0**40, None, None)}
    assert [(r["file_path"], r["reason"]) for r in spark.read.parquet(f"{root}/quarantine").collect()] == [("0.json", "missing_source_file")]


def _parquet_files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith((".parquet", ".json"))}


def test_one_changed_document_rewrites_one_bucket(spark):
    root = tempfile.mkdtemp(prefix="ragloom-small-")
    model = HashingEmbedder("hashing", 16)
    files = [("a.json", json.dumps([_record(i, content=f"text {i} " * 90) for i in range(60)]))]
    refresh_corpus_job(spark, _files(spark, files), root, T0, model)
    before = _parquet_files(root)
    files.append(("b.json", json.dumps(_record(7, content="changed " * 30))))
    gold, report = refresh_corpus_job(spark, _files(spark, files), root, T0 + dt.timedelta(days=1), model)
    assert (report.bronze_added, report.buckets_rewritten, report.embedded) == (1, 1, 1)
    written = _parquet_files(root) - before
    for layer in ("silver", "gold"):
        assert len({os.path.dirname(f) for f in written if f"/{layer}/data/" in f}) == 1
    assert report.gold_rows == gold.count() == report.silver_current_rows < report.silver_total_rows
    before = _parquet_files(root)
    _, again = refresh_corpus_job(spark, _files(spark, files), root, T0 + dt.timedelta(days=1), model)
    assert _parquet_files(root) == before
    assert (again.gold_rows, again.silver_total_rows, again.bronze_rows) == (report.gold_rows, report.silver_total_rows, 61)


def test_erased_documents_stay_away(spark):
    root = tempfile.mkdtemp(prefix="ragloom-erase-")
    model = HashingEmbedder("hashing", 16)
    files = [("a.json", json.dumps([_record(i, content=f"secret{i} " * 20, path=f"{'apac' if i % 3 else 'APAC'}/{i}") for i in range(9)])),
             ("b.json", json.dumps(_record(1, content="secret1 again " * 20, path="apac/1")))]
    for day in (1, 2):
        refresh_corpus_job(spark, _files(spark, files[:day]), root, T0 + dt.timedelta(days=day), model)
    removed = erase_documents(spark, root, "apac/", 16).collect()
    assert sorted(tuple(r)[1:] for r in removed) == [(1, 1, 1)] * 5 + [(2, 2, 1)]
    assert erase_documents(spark, root, "apac/", 16).count() == 0 and outdated_files(spark, root, 16) == []
    for name in ("bronze", "silver", "gold", "index"):
        parts = {os.path.dirname(f) for f in _parquet_files(f"{root}/{name}") if f.endswith(".parquet") and "/lists/" not in f}
        text = "content" if name == "bronze" else "chunk"
        held = [r[0] for part in parts for r in spark.read.parquet(part).select(text).collect()]
        assert sorted({t.split()[0] for t in held}) == ["secret0", "secret3", "secret6"]
    _, report = refresh_corpus_job(spark, _files(spark, files), root, T0 + dt.timedelta(days=3), model)
    assert report.bronze_added == 0 and report.gold_rows == 3 and not report.gold_written


def test_null_and_clashing_fields_reach_bronze(spark):
    root = tempfile.mkdtemp(prefix="ragloom-names-")
    # a made-up record for the test, with field names that bronze uses itself
    record = _record(1, category=None, environment="json", source_path="s", **{"a.b": "dotted"})
    refresh_corpus_job(spark, _files(spark, [("a.json", json.dumps(record))]), root, T0, HashingEmbedder("hashing", 16))
    row = spark.read.parquet(f"{root}/bronze").first()
    assert (row["category"], row["environment"], row["source_path"]) == (None, "dev", "a.json")
    assert (row["json_environment"], row["json_source_path"], row["a.b"]) == ("json", "s", "dotted")


def test_missing_required_field_leaves_no_output(spark):
    root = tempfile.mkdtemp(prefix="ragloom-gate-")
    model = HashingEmbedder("hashing", 16)
    lacking = {k: v for k, v in _record(2).items() if k != "category"}
    with pytest.raises(GateFailure, match="category"):
        refresh_corpus_job(spark, _files(spark, [("b.json", json.dumps(lacking))]), root, T0, model)
    assert os.listdir(root) == []
    # Once a delivery had the field, later ones may lack it.
    first = [("a.json", json.dumps(_record(1)))]
    refresh_corpus_job(spark, _files(spark, first), root, T0, model)
    refresh_corpus_job(spark, _files(spark, first + [("b.json", json.dumps(lacking))]), root, T0, model)
    assert {r["source_path"]: r["category"] for r in read_bronze(spark, root).collect()} == {"a.json": "hr", "b.json": None}


def test_broken_file_is_quarantined_once(spark):
    root = tempfile.mkdtemp(prefix="ragloom-broken-")
    # a made-up file, deliberately cut off
    files = _files(spark, [("a.json", json.dumps(_record(1))), ("b.json", '{"source_file": "x')])
    reports = [refresh_corpus_job(spark, files, root, T0, HashingEmbedder("hashing", 16))[1] for _ in range(2)]
    assert [r.quarantined for r in reports] == [1, 0]
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_refresh_job_rerun_writes_nothing(spark):
    root = tempfile.mkdtemp(prefix="ragloom-job-")
    files = _files(spark, [("a.json", json.dumps([_record(i, content=f"text {i} " * 40) for i in range(6)]))])
    model = HashingEmbedder("hashing", 16)
    gold, report = refresh_corpus_job(spark, files, root, T0, model)
    assert report.gold_written and gold.count() == report.gold_rows > 0
    assert (report.bronze_added, report.quarantined) == (6, 0)
    assert report.silver_current_rows == report.silver_total_rows == report.embedded == report.gold_rows
    again, second = refresh_corpus_job(spark, files, root, T0 + dt.timedelta(days=1), model)
    assert not second.silver_written and not second.gold_written and second.bronze_added == 0
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, gold.collect()))


def test_refresh_command_over_a_landing_folder(spark, capsys):
    from ragloom.__main__ import main
    base = tempfile.mkdtemp(prefix="ragloom-cli-")
    os.makedirs(f"{base}/landing/raw/2025")
    with open(f"{base}/landing/raw/2025/a.json", "w") as fh:
        json.dump([_record(1, content="alpha " * 30), _record(2, content="beta " * 30)], fh)
    with open(f"{base}/landing/raw/2025/b.json", "w") as fh:
        json.dump(_record(3, content="gamma " * 30), fh)
    assert main(["refresh", f"{base}/landing", f"{base}/lake", "--as-of", "2025-06-01T00:00:00+00:00",
                 "--dim", "16"]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["bronze_added"] == 3 and counts["gold_rows"] == counts["silver_current_rows"] > 0
    bronze = spark.read.parquet(f"{base}/lake/bronze")
    assert sorted(r[0] for r in bronze.select("source_path").distinct().collect()) == ["raw/2025/a.json",
                                                                                      "raw/2025/b.json"]
    # made-up questions for the test; the last one asks for no hits
    spark.createDataFrame([(1, None, "alpha alpha", 1), (2, None, "beta", 0)], "request_id long, preset string, question string, num_results int") \
        .write.parquet(f"{base}/tables/ask_requests.parquet")
    spark.createDataFrame([("p", "gamma", True)], "preset string, question string, is_default boolean").write.parquet(f"{base}/tables/question_presets.parquet")
    assert main(["ask", f"{base}/lake", f"{base}/tables", f"{base}/answers", "--dim", "16"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"bad_k": 1, "ok": 1}
    with pytest.raises(EvaluationFailed, match="bad_k: 1"):
        main(["evaluate", f"{base}/lake", f"{base}/tables", f"{base}/evaluated", "--dim", "16"])
    assert spark.read.parquet(f"{base}/evaluated").count() == 2

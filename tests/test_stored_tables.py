"""Bucketed tables and the stored search index: changes are small, results equal a rebuild."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from ragloom.models import HashingEmbedder, QuotingGenerator
from ragloom.operators import search_index
from ragloom.operators.asking import EvaluationFailed, ask_index, outcome_totals, require_answers
from ragloom.operators.embedding import GOLD_SCHEMA
from ragloom.operators.search_index import SearchIndex
from ragloom.sources import buckets
from ragloom.sources.buckets import BucketTable, load_state, save_state

T0 = dt.datetime(2025, 1, 1)


def _data_files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names if name.endswith(".parquet")}


def test_a_change_rewrites_its_bucket_only(spark):
    root = tempfile.mkdtemp(prefix="ragloom-buckets-")
    table = BucketTable(spark, root, "id")
    assert table.read() is None and table.rows() == 0
    table.write(spark.range(100).withColumn("v", F.lit("old")), source=1)
    before, version = _data_files(root), table.state["version"]
    touched = table.buckets_of(spark.createDataFrame([(7,)], "id long"))
    table.write(table.read(touched).withColumn("v", F.when(F.col("id") == 7, "new").otherwise(F.col("v"))), touched)
    assert len(touched) == 1 and table.changed_since(version) == touched
    assert before < _data_files(root) and len(_data_files(root) - before) == 1
    again = BucketTable(spark, root, "id")
    assert {r.id: r.v for r in again.read().collect()} == {i: "new" if i == 7 else "old" for i in range(100)}
    assert (again.rows(), again.note("source"), len(again.superseded())) == (100, 1, 1)
    with pytest.raises(RuntimeError):
        again.write(again.read(touched).limit(0), touched, gates=lambda written: (_ for _ in ()).throw(RuntimeError()))
    assert BucketTable(spark, root, "id").rows() == 100
    again.write(again.read(touched).limit(0), touched)
    assert again.read().count() == again.rows() < 100
    left = buckets.remove_written(spark, again.superseded() + ["/nobody/wrote/this"])
    assert left == ["/nobody/wrote/this"] and again.superseded() == []


def test_half_written_states_are_passed_over(spark):
    folder = tempfile.mkdtemp(prefix="ragloom-state-")
    assert load_state(spark, folder) is None
    save_state(spark, folder, {"a": 1})
    with open(f"{folder}/v2.json", "w") as out:
        out.write('{"a": ')  # a state file deliberately cut off for the test
    assert load_state(spark, folder) == {"a": 1, "version": 1}
    assert save_state(spark, folder, {"a": 2})["version"] == 3 and load_state(spark, folder)["a"] == 2


def _gold(spark, texts, model):
    rows = [(f"key{i:04d}", f"doc{i}", 0, text, len(text), None, f"f{i}", "p", "h", model.vector(text), model.name, T0) for i, text in texts.items()]
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def test_index_follows_changes(spark, monkeypatch):
    monkeypatch.setattr(search_index, "LISTED_ROWS", 200)
    rng, model = random.Random(1), HashingEmbedder("hashing", 8)
    texts = {i: " ".join(rng.choices("abcdefghijklmnop", k=12)) for i in range(300)}
    root = tempfile.mkdtemp(prefix="ragloom-index-")
    index = SearchIndex(spark, root, 8)
    assert index.sync(_gold(spark, texts, model)) == 300 and index.sync(_gold(spark, texts, model)) == 0
    questions = spark.createDataFrame([(i, model.vector(" ".join(rng.choices("abcdefghijklmnop", k=12))), 5) for i in range(40)], "qid long, vector array<float>, k int")
    for change in ({5: "a a a a", 400: "b c d"}, {5: None, 400: "new text", 401: "e f"}, {i: None for i in range(6, 106)}):
        texts = {i: t for i, t in (texts | change).items() if t is not None}
        before = _data_files(root)
        index = SearchIndex(spark, root, 8)
        assert index.sync(_gold(spark, texts, model)) == len(change)
        fresh = SearchIndex(spark, tempfile.mkdtemp(prefix="ragloom-index-"), 8)
        with monkeypatch.context() as patch:
            patch.setattr(search_index, "LISTED_ROWS", 10**9)
            fresh.sync(_gold(spark, texts, model))
        rows = [sorted(map(tuple, i.rows().select("chunk_key", "chunk", "norm", "embedding").collect())) for i in (index, fresh)]
        assert rows[0] == rows[1] and len(rows[0]) == len(texts)
        assert before < _data_files(root)
        exact = {(r.qid, r.key) for r in index.search(questions).collect()}
        assert exact == {(r.qid, r.key) for r in fresh.search(questions).collect()}
        near = {(r.qid, r.key) for r in index.search(questions, approximate=True).collect()}
        assert len(near & exact) >= 0.85 * len(exact)
    assert len(index.state["segments"]) == 1  # the last change was large enough for a new base


def test_new_base_keeps_its_lists_until_it_has_grown(spark, monkeypatch):
    monkeypatch.setattr(search_index, "LISTED_ROWS", 50)
    rng, model = random.Random(2), HashingEmbedder("hashing", 8)
    texts = {i: " ".join(rng.choices("abcdefghijklmnop", k=12)) for i in range(500)}
    index = SearchIndex(spark, tempfile.mkdtemp(prefix="ragloom-index-"), 8)
    lists = []
    for size in (100, 180, 500):
        index.sync(_gold(spark, {i: texts[i] for i in range(size)}, model))
        assert len(index.state["segments"]) == 1 and index.rows().count() == size
        lists.append(index.state["centroids"])
    assert lists[0] == lists[1] != lists[2]


class MoodyEmbedder(HashingEmbedder):
    """Refuses one question, to stand in for a failing service."""

    def embed(self, texts):
        if any("refuse" in t for t in texts):
            raise ConnectionError("no")
        return super().embed(texts)

    __call__ = embed


def test_questions_are_answered_from_the_index(spark):
    model = MoodyEmbedder("hashing", 64)
    index = SearchIndex(spark, tempfile.mkdtemp(prefix="ragloom-ask-"), 64)
    index.sync(_gold(spark, {1: "travel by train", 2: "sick leave days", 3: "travel by plane"}, model))
    # made-up questions for the test
    requests = spark.createDataFrame([(1, None, "travel by train", 2), (2, "p", "  ", None), (3, "p", "refuse this", 2), (4, None, "travel by train", 0), (5, None, "travel by train", 2)],
                                     "request_id long, preset string, question string, num_results int")
    presets = spark.createDataFrame([("p", "sick leave days", True)], "preset string, question string, is_default boolean")
    answers = ask_index(requests, presets, index, model, QuotingGenerator())
    got = {r.request_id: r for r in answers.collect()}
    assert [s.source_file for s in got[1].sources] == ["f1", "f3"] and got[1].answer == "Conditional: see f1."
    assert got[5].sources == got[1].sources and got[2].question == "sick leave days" and len(got[2].sources) == 3
    assert got[3].error.startswith("embedding_error: ConnectionError") and got[3].answer is None and got[4].error == "bad_k"
    assert outcome_totals(answers) == {"bad_k": 1, "embedding_error": 1, "ok": 3}
    with pytest.raises(EvaluationFailed, match="bad_k: 1"):
        require_answers(answers)
    require_answers(answers.filter("error is null"))

"""Wording changes, superseded answers and search recall on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from ragloom.functions.keys import content_hash, record_id
from ragloom.operators.relevance import retrieval_recall
from ragloom.operators.wording import answers_to_reissue, wording_changes

T0 = dt.datetime(2025, 3, 1)
SCHEMA = "source_file string, path string, category string, content string, source_path string, ingested_at timestamp"


def at(hour):
    return T0 + dt.timedelta(hours=hour)


def test_added_minus_removed_lines_lead_to_the_later_text(spark):
    rng = random.Random(6)
    pieces = ["rule one", "  rule one\t", "Rule  two", "", " \t", "three", " three"]
    texts = {doc: [None if rng.random() < 0.1 else "".join(rng.choice(pieces) + rng.choice(["\n", "\r\n", "\r"]) for _ in range(8)) for _ in range(7)] for doc in "abc"}
    rows = [(doc, None, "hr", text, f"{i}.json", at(i)) for doc, found in texts.items() for i, text in enumerate(found)]
    changes = wording_changes(spark.createDataFrame(rows + rows[:5], SCHEMA)).collect()
    ids = {r[0]: r[1] for r in spark.createDataFrame(rows, SCHEMA).select("source_file", record_id()).distinct().collect()}
    found = {}
    for r in changes:
        assert r.copies > 0
        found.setdefault((r.record_id, r.changed_at), Counter())[r.line] += r.copies if r.change == "added" else -r.copies
    for doc, versions in texts.items():
        lines = [Counter(line.strip(" \t") for line in re.split("\r\n|\r|\n", text or "") if line.strip(" \t")) for text in versions]
        for i in range(1, len(lines)):
            expected = {line: n for line in lines[i] | lines[i - 1] if (n := lines[i][line] - lines[i - 1][line])}
            assert dict(found.pop((ids[doc], at(i)), {})) == expected
    assert not found


def test_answers_on_former_versions(spark):
    rows = [("a", "p", "hr", text, "s", at(hour)) for hour, text in ((0, "old"), (2, "new"), (3, "new"), (4, "old"), (6, "last"))] + [("b", "p", "hr", "only", "s", at(5))]
    bronze = spark.createDataFrame(rows, SCHEMA)
    hashes = {(r.source_file, r.content): (r.r, r.h) for r in bronze.select("source_file", "content", record_id().alias("r"), content_hash().alias("h")).collect()}
    index = spark.createDataFrame([(f"{f}-{c}-{n}", *hashes[f, c]) for f, c in hashes for n in range(2)] + [("gone", "x", "y")], "chunk_key string, record_id string, content_hash string")
    asked = {1: (1, "a-old"), 2: (2, "a-old"), 3: (4, "a-old"), 4: (2, "a-new"), 5: (6, "a-last"), 6: (4, "b-only"), 7: (6, "a-old")}
    answered = spark.createDataFrame([(i, at(hour)) for i, (hour, _) in asked.items()], "request_id long, requested_at timestamp")
    hits = spark.createDataFrame([(i, f"{key}-{n}") for i, (_, key) in asked.items() for n in range(2)] + [(1, "gone")], "request_id long, chunk_key string")
    got = {r.request_id: (r.outdated_when_asked, r.outdated_now) for r in answers_to_reissue(answered, hits, index, bronze).collect()}
    # The version in force at the very time of a delivery is the new one; a text that came back counts again.
    assert got == {1: (False, True), 2: (True, True), 3: (False, True), 4: (False, True), 7: (True, True)}


def test_recall_counts_marked_chunks_and_files(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 4)).astype(np.float32)
    index = spark.createDataFrame([(f"k{i:02d}", f"f{i % 7}", v.tolist()) for i, v in enumerate(vectors)] + [("bad", "f0", [float("nan")] * 4)],
                                  "chunk_key string, source_file string, embedding array<float>")
    questions = rng.normal(size=(6, 4)).astype(np.float32)
    probes = spark.createDataFrame([(i, i, "m", v.tolist(), at(i)) for i, v in enumerate(questions)],
                                   "probe_id long, request_id long, embedding_model string, embedding array<float>, embedded_at timestamp")
    marks = [(i, f"k{rng.integers(40):02d}", "f1") for i in range(7)] + [(i, None, f"f{rng.integers(7)}") for i in range(7)] * 2 + [(9, None, None)]
    labels = spark.createDataFrame([(n, *m) for n, m in enumerate(marks)], "label_id long, request_id long, chunk_key string, source_file string")
    expected = {}
    for i in range(7):
        scores = vectors @ questions[i] / np.linalg.norm(vectors, axis=1) if i < 6 else np.zeros(0)
        best = np.argsort(-scores)[:5]
        items = {m[1:] if m[1] is None else (m[1], None) for m in marks if m[0] == i}
        found = sum(any(f"k{b:02d}" == key or f"f{b % 7}" == name for b in best) for key, name in items)
        expected[i] = len(items), found
    rows = {r.request_id: r for r in retrieval_recall(labels, probes, index, 5, 4).collect()}
    total = rows.pop(None)
    assert {i: (r.n_relevant, r.exact_found) for i, r in rows.items()} == expected
    assert (total.n_relevant, total.exact_found) == tuple(map(sum, zip(*expected.values()))) and total.approx_recall >= total.exact_recall - 0.1
    nothing = retrieval_recall(labels.filter(F.lit(False)), probes, index, 5, 4).collect()
    assert [(r.request_id, r.n_relevant, r.exact_recall) for r in nothing] == [(None, 0, None)]

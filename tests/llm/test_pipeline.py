"""The corpus pipeline on a small made-up corpus with odd rows."""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def corpus(spark, rows):
    """Tables of documents, labels and benchmark items in a new folder."""
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int("$$$" not in (text or "")), 0) for i, text, *_ in rows if i is not None and i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


ITEM = "which of these seven rivers crosses the largest number of borders before it reaches a northern sea at last"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 9))) for _ in range(n))


def test_each_stage_takes_effect(spark):
    rng = random.Random(1)
    notice = prose(rng, 12)
    rows = [(i, f"{prose(rng, 60)}\n{notice}\n{prose(rng, 60)}", "en", "s", 800) for i in range(60)]
    rows += [(100 + i, "$$$ buy now $$$ " * 40, "en", "s", 640) for i in range(30)]
    rows += [(200, rows[0][1].replace("\n", " "), "en", "s", 800), (201, f"{prose(rng, 30)} {ITEM} {prose(rng, 30)}", "en", "s", 500)]
    rows += rows[5:8] + [(300, None, None, None, None), (301, "", "en", "s", 0), (None, prose(rng, 50), "en", "s", 300), (302, prose(rng, 20_000), "en", "s", 140_000)]
    folder = corpus(spark, rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        docs = spark.createDataFrame(found.collect(), found.schema)
        seen[name] = docs
        assert name == "packing" or docs.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    ids = {name: Counter(r.doc_id for r in df.collect()) for name, df in seen.items()}
    good = set(range(60))
    assert good <= set(ids["quality"]) and not set(range(100, 130)) & set(ids["quality"])
    assert ids["lines"] == ids["quality"]
    assert sum(notice in (r.text or "") for r in seen["lines"].collect() if r.doc_id != 200) == 1
    assert 200 not in ids["near_duplicates"] and ids["near_duplicates"][6] == 1 and good <= set(ids["near_duplicates"])
    assert 201 in ids["near_duplicates"] and 201 not in ids["decontamination"] and good <= set(ids["decontamination"])
    assert set(ids["packing"]) == set(ids["decontamination"])


def test_an_empty_corpus(spark):
    folder = corpus(spark, [(1, "a word", "en", "s", 6), (2, "$$$", "en", "s", 3)])
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, nothing, folder).count() == 0, name

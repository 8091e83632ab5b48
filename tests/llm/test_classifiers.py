"""Classifiers from positives and unlabelled rows: accuracy on held-out documents, and odd input."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ragloom.llm.positive_unlabelled import Dense, class_prior, learn, sigmoid
from ragloom.llm.quality import quality_scores
from ragloom.llm.toxicity import toxicity_scores


def test_learning_recovers_classes_and_prior():
    rng = np.random.default_rng(1)
    true = rng.random(6000) < 0.3
    x = rng.normal(size=(6000, 4)) + 2.5 * true[:, None]
    seen = true & (rng.random(6000) < 0.5)
    weights, prior = learn(Dense(x), seen, np.ones(6000, bool))
    assert abs(prior - 0.3) < 0.05
    assert ((sigmoid(x @ weights[:-1] + weights[-1]) >= 0.5) == true).mean() > 0.97


def test_class_prior_without_rows():
    assert class_prior(np.zeros(0), np.ones(3)) == 0.5


def corpus(spark, kind):
    """Made-up texts: bad ones are full of symbols, toxic ones hold a made-up slur."""
    rng = random.Random(7)
    rows, labels = [], []
    for i in range(700):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(rng.randint(20, 90))]
        mark = rng.random() < 0.25
        if mark and kind == "quality":
            words = [w.upper() + "!!" for w in words]
        elif mark:
            for _ in range(3):
                words.insert(rng.randint(0, len(words)), rng.choice(["Zork,", "zorkhead", "zork"]))
        rows.append((i, " ".join(words), 5.0, "x"))
        labels.append((i, int(mark != (kind == "quality")), None if i % 9 else 3))
    odd = [(700, None, None, None), (701, "", None, None), (702, "word " * 50_000, None, None), (None, "no id", None, None), (3, rows[3][1], None, None)]
    return (spark.createDataFrame(rows + odd, "doc_id long, text string, score double, label string"),
            spark.createDataFrame(labels + [(None, 1, 1), (5, None, 1), (9_999, 1, 1)], f"doc_id long, {kind} int, text int"), dict((i, y) for i, y, _ in labels))


@pytest.mark.parametrize("kind, score", [("quality", quality_scores), ("toxic", toxicity_scores)])
def test_held_out_accuracy(spark, kind, score):
    documents, labels, truth = corpus(spark, kind)
    got = score(documents, labels).collect()
    assert len(got) == 705 and all(0 <= r.score <= 1 for r in got)
    fresh = [r for r in got if r.held_out and r.doc_id in truth]
    assert len(fresh) > 100
    assert np.mean([r.predicted == truth[r.doc_id] for r in fresh]) > 0.95


@pytest.mark.parametrize("kind, score", [("quality", quality_scores), ("toxic", toxicity_scores)])
def test_without_labels_or_documents(spark, kind, score):
    none = spark.createDataFrame([], f"doc_id long, {kind} int")
    assert score(spark.createDataFrame([(1, "a text")], "doc_id long, text string"), none).count() == 1
    assert score(spark.createDataFrame([], "doc_id long, text string"), none).count() == 0

"""Text quality from trusted documents and unlabelled web text.

The features say what a text looks like, not what it is about: shares of
character kinds and of single punctuation marks, word lengths, and how often
words repeat.  The classifier sees documents trusted as good and the same web
text without labels, see :mod:`ragloom.llm.positive_unlabelled`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ragloom.llm.positive_unlabelled import Dense, held_out, learn, sigmoid, training_rows
from ragloom.llm.texts import slices, word_hashes
from ragloom.session import ship_package

#: Labelled documents that the classifier is fitted on.
MAX_ROWS = 20_000
THRESHOLD = 0.3

_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_KINDS = np.full(256, 5)
_KINDS[ord("a"):ord("z") + 1] = 0
_KINDS[ord("A"):ord("Z") + 1] = 1
_KINDS[ord("0"):ord("9") + 1] = 2
_KINDS[[9, 11, 12, 13, 32]] = 3
_KINDS[10] = 4
_KINDS[_MARKS] = np.arange(6, 6 + len(_MARKS))
_WIDTH = 6 + len(_MARKS)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of features for each text of a buffer."""
    texts = len(offsets) - 1
    row = np.repeat(np.arange(texts), np.diff(offsets))
    kinds = np.bincount(row * _WIDTH + _KINDS[data], minlength=texts * _WIDTH).reshape(texts, _WIDTH)
    size = np.maximum(1, np.diff(offsets))
    hashes, first = word_hashes(data, offsets)
    counts = np.diff(first)
    text_of = np.repeat(np.arange(texts), counts)
    again = np.bincount(text_of[1:][(hashes[1:] == hashes[:-1]) & (text_of[1:] == text_of[:-1])], minlength=texts)
    order = np.lexsort((hashes, text_of))
    h = hashes[order]
    new = np.append(True, (h[1:] != h[:-1]) | (text_of[1:] != text_of[:-1])) if len(h) else np.zeros(0, bool)
    distinct = np.bincount(text_of[new], minlength=texts)
    words = np.maximum(1, counts)
    return np.concatenate([
        np.sqrt(kinds / size[:, None]), np.sqrt(again / words)[:, None], (distinct / words**0.9)[:, None],
        np.log1p(size / words)[:, None], np.log1p(counts)[:, None], (counts == 0)[:, None],
    ], 1).astype(np.float32)


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in slices(batch["text"]):
            rows = features(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch["label"].slice(a, b - a), pa.FixedSizeListArray.from_arrays(pa.array(rows.reshape(-1)), rows.shape[1]).cast(pa.list_(pa.float32()))],
                ["label", "features"])


def fit(documents: DataFrame, labels: DataFrame, prior: float | None = None, max_rows: int = MAX_ROWS) -> np.ndarray:
    """Weights for :func:`features`, with the bias last.

    At most ``max_rows`` labelled documents are read.  Those with quality 1 are
    the trusted positives; all of them, their labels unseen, are the unlabelled
    text.  A prior that isn't given is estimated.
    """
    ship_package(documents.sparkSession)
    rows = training_rows(documents, labels, "quality", max_rows).select(F.col("label").cast("int").alias("label"), "text")
    table = rows.mapInArrow(_features, "label int, features array<float>").toArrow()
    width = len(features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0])
    x = table["features"].combine_chunks().flatten().to_numpy().reshape(-1, width).astype(np.float64)
    if not len(x):
        return np.zeros(width + 1)
    middle, spread = x.mean(0), x.std(0) + 1e-3
    weights, _ = learn(Dense((x - middle) / spread), table["label"].to_numpy() == 1, np.ones(len(x), bool), prior)
    scaled = weights[:-1] / spread
    return np.append(scaled, weights[-1] - middle @ scaled)


def _score(weights: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sigmoid(features(data, offsets) @ weights[:-1] + weights[-1]) for _, _, data, offsets in slices(batch["text"], 1 << 19)]
            score = np.concatenate([np.zeros(0), *scores])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names), pa.array(score)], [*batch.schema.names, "score"])
    return run


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """The documents with ``score``: how likely a text is good, from 0 to 1.

    All columns stay; an earlier ``score`` column is replaced.  A null text is
    scored like an empty one.
    """
    ship_package(documents.sparkSession)
    kept = documents.drop("score")
    return kept.mapInArrow(_score(weights), StructType([*kept.schema, StructField("score", DoubleType())]))


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= threshold) of every document, by a model fitted on ``labels``."""
    scored = score_quality(documents.select("doc_id", "text"), fit(documents, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

"""Toxic text from confirmed cases and unlabelled text.

The model knows a text by its words and by how they begin, since slurs come in
many inflected and compound forms.  Words and beginnings that confirmed toxic
texts use clearly more often than unlabelled ones become features; their
weights are learnt without any negative example, see
:mod:`ragloom.llm.positive_unlabelled`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from ragloom.llm.positive_unlabelled import Sparse, held_out, learn, sigmoid, training_rows
from ragloom.llm.tables import lists
from ragloom.llm.texts import MARKS, Prefix, mix, slices, words
from ragloom.session import ship_package

#: Bytes of a word that count as its beginning.
BEGINNING = 4
#: Labelled documents that the classifier is fitted on.
MAX_ROWS = 20_000
THRESHOLD = 0.5


@dataclass(frozen=True)
class Model:
    """Sorted word hashes, their weights, and the bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float


def _distinct(data: np.ndarray, offsets: np.ndarray, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) pairs of words and word beginnings, without repeats and in order; only ``known`` ones when given."""
    start, end, first = words(data, offsets, MARKS)
    prefix = Prefix(data, lower=True)
    hashes = np.concatenate([prefix.ranges(start, end), mix(prefix.ranges(start, np.minimum(end, start + BEGINNING)))])
    text = np.tile(np.repeat(np.arange(len(offsets) - 1), np.diff(first)), 2)
    if known is not None:
        # A table over the low bits sorts out nearly all words before the exact look-up.
        table = np.zeros(1 << 18, bool)
        table[known & np.uint64((1 << 18) - 1)] = True
        near = np.flatnonzero(table[hashes & np.uint64((1 << 18) - 1)])
        near = near[np.isin(hashes[near], known)]
        hashes, text = hashes[near], text[near]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])) if len(text) else np.zeros(0, bool)
    return text[new], hashes[new]


def _telling(among: np.ndarray, overall: np.ndarray, share: float) -> np.ndarray:
    """Flags words that toxic texts use so often that chance explains less than one word of the whole vocabulary.

    ``among`` and ``overall`` count a word's toxic texts and all its texts,
    ``share`` is the share of toxic texts (Chernoff's bound on the binomial tail).
    """
    if not 0 < share < 1:
        return np.zeros(len(among), bool)
    rate = among / overall
    rest = np.where(rate < 1, (1 - rate) * np.log(np.maximum(1 - rate, 1e-300) / (1 - share)), 0)
    surprise = overall * (rate * np.log(np.maximum(rate, 1e-300) / share) + rest)
    return (rate > share) & (surprise > np.log(len(among)))


def _bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in slices(batch["text"]):
            text, hashes = _distinct(data, offsets)
            starts = np.searchsorted(text, np.arange(b - a + 1))
            yield pa.RecordBatch.from_arrays([batch["label"].slice(a, b - a), lists(hashes.view(np.int64), starts)], ["label", "words"])


def fit(documents: DataFrame, labels: DataFrame, prior: float | None = None, max_rows: int = MAX_ROWS) -> Model:
    """A model from at most ``max_rows`` labelled documents.

    Those with toxic 1 are the confirmed cases; all of them, their labels
    unseen, are the unlabelled text.  A prior that isn't given is estimated.
    """
    ship_package(documents.sparkSession)
    rows = training_rows(documents, labels, "toxic", max_rows).select(F.col("label").cast("int").alias("label"), "text")
    table = rows.mapInArrow(_bags, "label int, words array<long>").toArrow()
    toxic = table["label"].to_numpy() == 1
    bags = table["words"].combine_chunks()
    row = np.repeat(np.arange(len(toxic)), bags.value_lengths().to_numpy())
    known, column = np.unique(bags.flatten().to_numpy().view(np.uint64), return_inverse=True)
    among, overall = np.bincount(column[toxic[row]], minlength=len(known)), np.bincount(column, minlength=len(known))
    telling = _telling(among, overall, toxic.mean() if len(toxic) else 0.0)
    number = np.cumsum(telling) - 1
    used = telling[column]
    x = Sparse(row[used], number[column[used]], (len(toxic), int(telling.sum())))
    weights, _ = learn(x, toxic, np.ones(len(toxic), bool), prior)
    return Model(known[telling], weights[:-1], float(weights[-1]))


def _score(model: Model):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for a, b, data, offsets in slices(batch["text"], 1 << 19):
                text, hashes = _distinct(data, offsets, model.words)
                scores.append(sigmoid(np.bincount(text, model.weights[np.searchsorted(model.words, hashes)], b - a) + model.bias))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in batch.schema.names), pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])
    return run


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """The documents with ``score``: how likely a text is toxic, from 0 to 1.

    All columns stay; an earlier ``score`` column is replaced.  A null text is
    scored like an empty one.
    """
    ship_package(documents.sparkSession)
    kept = documents.drop("score")
    return kept.mapInArrow(_score(model), StructType([*kept.schema, StructField("score", DoubleType())]))


def toxicity_scores(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score and predicted (score >= threshold) of every document, by a model fitted on ``labels``."""
    scored = score_toxicity(documents.select("doc_id", "text"), fit(documents, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))

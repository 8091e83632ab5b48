"""Binary classifiers from confirmed positives and unlabelled rows.

No row is ever used as a negative.  With the share of positives (the class
prior) known, the risk on negatives equals the risk of calling unlabelled rows
negative, less that of calling positives negative.  Learning stops this
difference from falling below zero, which a flexible model would otherwise use
to overfit (the non-negative risk estimator).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, functions as F


def _softplus(x: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, x)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class Sparse:
    """Rows of 0/1 features: entry i says that row ``rows[i]`` has feature ``columns[i]``."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def pull(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


@dataclass(frozen=True)
class Dense:
    values: np.ndarray

    @property
    def shape(self) -> tuple[int, int]:
        return self.values.shape

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return self.values @ weights

    def pull(self, values: np.ndarray) -> np.ndarray:
        return self.values.T @ values


def _descend(x: Dense | Sparse, slope, steps: int, rate: float, penalty: float, bias: float) -> np.ndarray:
    """Weights and bias (last) after Adam steps; ``slope`` gives the risk's derivative by each row's output."""
    weights, mean, square = np.zeros(x.shape[1] + 1), 0.0, 0.0
    weights[-1] = bias
    for step in range(1, steps + 1):
        by_row = slope(x.dot(weights[:-1]) + weights[-1])
        gradient = np.append(x.pull(by_row) + penalty * weights[:-1], by_row.sum())
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def class_prior(positive: np.ndarray, unlabelled: np.ndarray, confidence: float = 0.1) -> float:
    """The share of positives among unlabelled rows, from scores of rows not learnt from.

    Among the top scores unlabelled rows are nearly all positive, so the share
    of them above a threshold over that of the positives is the prior.  The
    threshold is the one where this ratio, with its sampling error, is least.
    """
    if not len(positive) or not len(unlabelled):
        return 0.5
    thresholds = np.unique(np.concatenate([positive, unlabelled]))
    above = lambda scores: 1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
    p, u = above(positive), above(unlabelled)
    error = np.sqrt(np.log(4 / confidence) / 2) * (1 / np.sqrt(len(positive)) + 1 / np.sqrt(len(unlabelled)))
    good = p > 0
    best = np.argmin((u[good] + error) / p[good])
    return float(np.clip(u[good][best] / p[good][best], 1e-3, 1 - 1e-3))


def learn(x: Dense | Sparse, positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 600,
          rate: float = 0.05, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights with the bias last, and the class prior.

    ``positive`` and ``unlabelled`` flag the rows of ``x`` that serve as each;
    a row may be both.  A prior that isn't given is estimated on each half of the
    rows, with a model of the other half.
    """
    p, u = positive / max(1, positive.sum()), unlabelled / max(1, unlabelled.sum())
    if not positive.any():
        return np.append(np.zeros(x.shape[1]), -6.0), 0.0
    if prior is None:
        odd, priors = np.arange(len(positive)) % 2 == 1, []
        for rows in (odd, ~odd):
            part = lambda flags: flags * rows / max(1, (flags & rows).sum())
            seen_p, seen_u = part(positive), part(unlabelled)
            scores = x.dot(_descend(x, lambda f: seen_u * sigmoid(f) - seen_p * sigmoid(-f), steps, rate, 1e-3, 0.0)[:-1])
            priors.append(class_prior(scores[positive & ~rows], scores[unlabelled & ~rows]))
        prior = float(np.mean(priors))

    def slope(f: np.ndarray) -> np.ndarray:
        negative = u @ _softplus(f) - prior * (p @ _softplus(f))
        towards = (u - prior * p) * sigmoid(f)
        return -prior * p * sigmoid(-f) + towards if negative >= 0 else -towards

    return _descend(x, slope, steps, rate, penalty, np.log(prior / (1 - prior))), prior


def training_rows(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """doc_id, text and label of at most ``max_rows`` labelled documents, the same ones on every run.

    Every fifth document (a checksum of its id divisible by 5) is held out.
    Ids are chosen first, so only the chosen texts are read.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out("doc_id"))
              .groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def held_out(doc_id: str):
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))

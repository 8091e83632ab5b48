"""Hard negatives for contrastive training: close rows of another label.

Scores are exact integer inner products, computed in float32.  A matrix of
integers is taken modulo several small primes; the products of these component
matrices stay below 2**24, which float32 holds exactly, and Chinese remaindering
puts the signed scores together.  Larger numbers only take more primes.

A first pass over the rows finds each anchor's positives, a second one the
negatives within the window that each positive's score opens.  Rows stay where
they are: anchors travel to them in blocks, and a block is finished before the
next is sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ragloom.llm.tables import stage
from ragloom.session import ship_package

#: Anchors sent to the tasks at once, and the sides of the score matrices computed there.
ANCHOR_BLOCK, _ANCHORS, _ROWS = 16_384, 256, 8_192
#: Primes for which a sum of 64 products of balanced remainders stays below 2**24.
_DEPTH = 64
_PRIMES = [p for p in range(1_023, 500, -2) if all(p % d for d in range(3, 32, 2))]


def _remainders(values: np.ndarray, prime: int) -> np.ndarray:
    """Balanced remainders, from -(prime - 1) / 2 to (prime - 1) / 2."""
    half = prime // 2
    return ((values + half) % prime - half).astype(np.float32)


def _balance(values: np.ndarray, prime: int) -> np.ndarray:
    return values - np.float32(prime) * np.rint(values * np.float32(1 / prime))


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of integer matrices, exact while the results fit 62 bits."""
    size = left.shape[1]
    bound = 4 * size * int(np.abs(left).max(initial=1)) * int(np.abs(right).max(initial=1))
    digits: list[np.ndarray] = []
    used: list[int] = []
    reach = 1
    for prime in _PRIMES:
        if reach > bound:
            break
        a, b = _remainders(left, prime), _remainders(right, prime)
        rest = np.float32(0)
        for at in range(0, size, _DEPTH):
            rest = _balance(rest + _balance(a[:, at:at + _DEPTH] @ b[:, at:at + _DEPTH].T, prime), prime)
        # Each further digit counts in units of the product of the primes before it.
        for digit, earlier in zip(digits, used):
            rest = _balance((rest - digit) % np.float32(prime) * np.float32(pow(earlier, -1, prime)), prime)
        digits.append(rest)
        used.append(prime)
        reach *= prime
    scores = digits[-1].astype(np.int64)
    for digit, prime in zip(digits[-2::-1], used[-2::-1]):
        scores = scores * prime + digit.astype(np.int64)
    return scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids; a repeated pair of id and score counts once."""
    if len(scores) > 8 * k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(np.unique(ids[near])) >= k:
            return near[_best(ids[near], scores[near], k)] if len(near) < len(scores) else _ordered(ids, scores)[:k]
    return _ordered(ids, scores)[:k]


def _ordered(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    order = np.lexsort((ids, -scores))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(scores[order]) != 0)
    return order[new]


def _grid(batch: pa.RecordBatch | pa.Table, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, integer vectors) by vector length, without the rows that take no part."""
    column, ids, labels = batch["vector"], batch["id"], batch["label"]
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = pa.array(np.flatnonzero(sizes == size))
        values = column.take(rows).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        good = np.isfinite(values).all(1)
        most = np.floor(np.sqrt(2.0**60 / size))
        yield (ids.take(rows).to_numpy()[good], labels.take(rows).to_numpy()[good],
               np.clip(np.floor(values[good] * scale), -most, most).astype(np.int64))


def _tiles(batches: Iterable[pa.RecordBatch], anchors: list, scale: float) -> Iterator[tuple]:
    """Every block of rows beside every block of anchors with vectors of the same length."""
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS):
            for ids, labels, vectors in _grid(batch.slice(at, _ROWS), scale):
                for block in anchors:
                    if len(ids) and block[2].shape[1] == vectors.shape[1]:
                        yield ids, labels, vectors, block


def _hits(rows: dict[tuple, tuple[np.ndarray, np.ndarray]], names: list[str]) -> Iterator[pa.RecordBatch]:
    if rows:
        counts = [len(ids) for ids, _ in rows.values()]
        keys = np.repeat(np.array(list(rows), np.int64), counts, axis=0)
        yield pa.RecordBatch.from_arrays([*map(pa.array, keys.T), *(pa.array(np.concatenate(x)) for x in zip(*rows.values()))], names)


def _keep(best: dict, key: tuple, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
    if key in best:
        ids, scores = (np.concatenate(x) for x in zip(best[key], (ids, scores)))
    top = _best(ids, scores, k)
    if len(top):
        best[key] = ids[top], scores[top]


def _positives(anchors: object, k: int, scale: float) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for ids, labels, vectors, (anchor_ids, anchor_labels, wanted, _) in _tiles(batches, anchors.value, scale):
            for label in np.intersect1d(labels, anchor_labels):
                rows, some = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
                for anchor, scores in zip(anchor_ids[some].tolist(), exact_products(wanted[some], vectors[rows])):
                    other = ids[rows] != anchor
                    _keep(best, (anchor,), ids[rows][other], scores[other], k)
        yield from _hits(best, ["anchor_id", "positive_id", "positive_score"])
    return run


def _negatives(anchors: object, k: int, low: int, high: int, scale: float) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for ids, labels, vectors, (anchor_ids, anchor_labels, wanted, positives) in _tiles(batches, anchors.value, scale):
            for anchor, label, found, scores in zip(anchor_ids.tolist(), anchor_labels, positives, exact_products(wanted, vectors)):
                if not found:
                    continue
                # Python integers: the bounds of a window may pass 64 bits before they are divided.
                windows = [(-(-low * score // 100), high * score // 100, positive, score) for positive, score in found]
                rows = np.flatnonzero((scores >= min(w[0] for w in windows)) & (scores <= max(w[1] for w in windows)) & (labels != label) & (ids != anchor))
                for least, most, positive, score in windows:
                    inside = rows[(scores[rows] >= least) & (scores[rows] <= most)]
                    if len(inside):
                        _keep(best, (anchor, positive, score), ids[inside], scores[inside], k)
        yield from _hits(best, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return run


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: float = 256.0, block: int = ANCHOR_BLOCK) -> DataFrame:
    """For each anchor and positive, the best rows of another label whose score is ``low`` to ``high`` per cent of the positive's.

    Both tables need ``vec_id``, ``label`` and ``embedding``; other columns are
    ignored.  A component x counts as floor(scale * x), a score is the inner
    product of two rows.  Positives are an anchor's ``positives`` best other
    rows of its own label.  Equal scores rank the smaller vec_id first.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.

    Rows with a null id, label or vector, an empty vector, or a null or
    non-finite component take no part.  Rows meet rows of the same length only.
    Repeated rows count once; of different anchors with one vec_id the least
    takes part.  Components too large for 64-bit scores count as the largest
    that fits.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    columns = [F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col("embedding").alias("vector")]
    known = "vec_id is not null and label is not null and embedding is not null"
    rows = vectors.where(known).select(columns)
    asked = stage(anchors.where(known).select(columns).where("size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('inf') and not isnan(x))")
                  .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors")
    blocks = -(-asked.count() // block) or 1
    found = None
    for number in range(blocks):
        held = [(ids[at:at + _ANCHORS], labels[at:at + _ANCHORS], wanted[at:at + _ANCHORS])
                for ids, labels, wanted in _grid(asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toArrow().combine_chunks().to_batches()[0], scale)
                for at in range(0, len(ids), _ANCHORS)] if blocks and not asked.isEmpty() else []
        sent = spark.sparkContext.broadcast([(*part, None) for part in held])
        best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
        near: dict[int, list[tuple[int, int]]] = {}
        for anchor, positive, score in (rows.mapInArrow(_positives(sent, positives, scale), "anchor_id long, positive_id long, positive_score long").distinct()
                                        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives).drop("rank").collect()):
            near.setdefault(anchor, []).append((positive, score))
        sent.unpersist()
        sent = spark.sparkContext.broadcast([(*part, [near.get(i, []) for i in part[0].tolist()]) for part in held])
        best = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
        hits = stage(rows.mapInArrow(_negatives(sent, negatives, low, high, scale), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
                     .distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives), "negatives")
        sent.unpersist()
        found = hits if found is None else found.union(hits)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

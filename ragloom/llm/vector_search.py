"""Exact top-k search by inner product over a vector-approximation file.

Each component of a vector is stored as the number of a cell, an interval of
values.  The cells alone bound the score of a vector for a query from above
and below.  The search reads all cells first, then exact vectors in the order
of their upper bounds, and stops when the k-th exact score is at least the
next bound: no vector left unread can enter the result.

The vectors stay where they are.  Queries travel to them in blocks of bounded
size, and only k hits per query and task come back.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ragloom.session import ship_package

#: Queries sent to the tasks at once.
QUERY_BLOCK = 16_384
CELLS = 32
_ROWS, _QUERIES = 8_192, 256


def approximate(vectors: np.ndarray, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cell numbers of integer vectors, and the least and greatest value in each cell by dimension."""
    low, high = vectors.min(0), vectors.max(0)
    width = np.maximum(1, -((low - high - 1) // cells))
    lower = low + width * np.arange(cells)[:, None]
    return ((vectors - low) // width).astype(np.uint8), lower, np.minimum(lower + width - 1, high)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids; a repeated pair of id and score counts once."""
    order = np.lexsort((ids, -scores))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(ids[order]) != 0) | (np.diff(scores[order]) != 0)
    return order[new][:k]


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query id, vector ids, scores) of the best k rows of one block of integer vectors."""
    numbers, lower, upper = approximate(vectors)
    columns = np.arange(vectors.shape[1])
    bounds = np.concatenate([upper[numbers, columns], lower[numbers, columns]], 1).astype(np.float64).T
    for at in range(0, len(queries), _QUERIES):
        some = queries[at:at + _QUERIES]
        reach = np.concatenate([np.maximum(some, 0), np.minimum(some, 0)], 1).astype(np.float64) @ bounds
        for query_id, query, most in zip(query_ids[at:at + _QUERIES], some, reach):
            most[ids == query_id] = -np.inf
            read, kept, scores = 4 * k, np.zeros(0, np.int64), np.zeros(0, np.int64)
            while True:
                floor = np.partition(most, -read)[-read] if read < len(most) else -np.inf
                rows = np.flatnonzero((most >= floor) & (most > -np.inf))
                scores = vectors[rows] @ query
                best = _best(ids[rows], scores, k)
                kept, scores = ids[rows][best], scores[best]
                # The relative slack covers the rounding of bounds beyond 2**53.
                if floor == -np.inf or len(kept) == k and scores[-1] > floor + abs(floor) * 1e-12:
                    break
                read *= 4
            yield int(query_id), kept, scores


def _grid(column: pa.Array, ids: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, integer vectors) by vector length; rows with a null id, null vector or non-finite component are left out."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = pa.array(np.flatnonzero(sizes == size))
        values = column.take(rows).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        some = ids.take(rows)
        good = np.isfinite(values).all(1) & ~some.is_null().to_numpy(zero_copy_only=False)
        if good.any():
            yield some.fill_null(0).to_numpy().astype(np.int64)[good], np.floor(values[good] * scale).astype(np.int64)


def _search(blocks: object, k: int, scale: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = blocks.value
        best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                for ids, vectors in _grid(part["vector"], part["id"], scale):
                    size = vectors.shape[1]
                    for number, (query_ids, wanted) in enumerate(queries):
                        if wanted.shape[1] != size:
                            continue
                        for place, (_, found, scores) in enumerate(search_block(ids, vectors, query_ids, wanted, k)):
                            if (number, place) in best:
                                found, scores = (np.concatenate(x) for x in zip(best[number, place], (found, scores)))
                                top = _best(found, scores, k)
                                found, scores = found[top], scores[top]
                            best[number, place] = found, scores
        if best:
            counts = [len(ids) for ids, _ in best.values()]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat([queries[n][0][p] for n, p in best], counts)),
                pa.array(np.concatenate([ids for ids, _ in best.values()])),
                pa.array(np.concatenate([scores for _, scores in best.values()])),
            ], ["query_id", "vec_id", "score"])
    return run


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, block: int = QUERY_BLOCK) -> DataFrame:
    """The k rows of ``vectors`` with the highest integer inner product for each query.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    A component x counts as floor(scale * x).  Returns query_id, rank (from 1),
    vec_id, score; equal scores rank the smaller vec_id first.  A query's own
    vec_id is no hit for it.

    Rows with a null id, a null or empty vector, or a null or non-finite
    component take no part.  A query meets vectors of its own length only.
    Repeated rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    pair = [F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")]
    rows, asked = vectors.select(pair), queries.select(pair).distinct()
    blocks = -(-asked.count() // block) or 1
    found = None
    for number in range(blocks):
        table = asked.where(F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)) == number).toArrow().combine_chunks()
        held = list(_grid(table["vector"].combine_chunks(), table["id"].combine_chunks(), scale)) if table.num_rows else []
        hits = rows.mapInArrow(_search(spark.sparkContext.broadcast(held), k, scale), "query_id long, vec_id long, score long")
        found = hits if found is None else found.union(hits)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

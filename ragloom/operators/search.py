"""Exact and approximate top-k vector search as distributed joins.

Exact search sends the queries to the index in blocks of bounded size; each task
multiplies them with the rows it reads and keeps only each query's best ``k``.  A
final ``row_number`` per query over these candidates picks the winners.  No pair
ever leaves a task.  For many queries the index is dealt out evenly first; few
find it where it is.

Scores are cosine similarities in double (dot product or Euclidean distance
on request), rounded half away from zero to six decimals; ties rank by the
index key ascending.  Zero-norm vectors never
match.  Payload columns are joined back after ranking, so the shuffles carry
keys, vectors and scores only.

The approximate search is an inverted-file index (IVF): k-means centroids
partition the index into lists, each query probes its ``n_probe`` nearest
lists, and the same kernel scores only the probed lists.  The number of
probed lists is calibrated on a sample of queries against their exact top-k,
so the recall target holds for the data at hand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.session import ship_package
from ragloom.sources.tables import materialize, spread

TILE_ROWS = 50_000
#: Queries sent to the index at a time.
BLOCK_ROWS = 100_000
#: Queries up to which the index is searched in the parts it is stored in.
FEW_ROWS = 1_000
SCORE_CELLS = 4_000_000
#: Queries and index rows scored at a time, and index rows that give a first idea of a query's best.
QUERY_ROWS, INDEX_ROWS, FIRST_ROWS = 512, 512, 4_096
#: Lists trained over the whole sample; more are trained within each of these.
FIRST_LISTS = 100


def round_half_away(values: np.ndarray, decimals: int = 6) -> np.ndarray:
    scale = 10.0 ** decimals
    return np.sign(values) * np.floor(np.abs(values) * scale + 0.5) / scale


def _matrix(series: pd.Series, dim: int, bucket_ids: bool = False) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, dim))
    if bucket_ids:
        return np.vstack([np.bincount(np.asarray(v, dtype=np.int64), minlength=dim).astype(np.float64)
                          for v in series])
    return np.concatenate(series.to_numpy()).astype(np.float64).reshape(len(series), -1)


METRICS = ("cosine", "dot", "l2")


def _true_cells(cells: np.ndarray) -> np.ndarray:
    """The places of the true values among ``cells``; few are, so eight are looked at together."""
    flat = cells.reshape(-1)
    whole = flat.size // 8 * 8
    near = np.flatnonzero(flat[:whole].view(np.uint64) != 0)
    near = (near[:, None] * 8 + np.arange(8)).reshape(-1)
    return np.concatenate([near[flat[near]], whole + np.flatnonzero(flat[whole:])])


def _similarity(q: np.ndarray, x: np.ndarray, metric: str) -> np.ndarray:
    """Ranking similarity of all pairs, higher is better; for l2 the negated distance."""
    if metric != "l2":
        return q @ x.T
    squared = (q * q).sum(axis=1)[:, None] + (x * x).sum(axis=1)[None, :] - 2.0 * (q @ x.T)
    return -np.sqrt(np.maximum(squared, 0.0))


class _Questions:
    """The queries of one task, and for each the score that its best k so far reach.

    All pairs are scored in blocks that fit a processor's cache, for cosine in
    single precision.  Only pairs that come within its error of a query's best k
    are scored again in double precision and ranked, so the result is exact.
    """

    def __init__(self, queries: pd.DataFrame, dim: int, exclude_self: bool, bucket_ids: bool, metric: str):
        # Queries that want equally many rows stand together: a block looks for the most that one of them wants.
        queries = queries[queries["k"] > 0].sort_values("k", kind="stable")
        self.dim, self.exclude_self, self.bucket_ids, self.metric = dim, exclude_self, bucket_ids, metric
        vectors, finite = self._vectors(queries["vector"])
        self.ids, self.k, self.vectors = queries["qid"].to_numpy()[finite], queries["k"].to_numpy()[finite].astype(np.int64), vectors[finite]
        self.floor = np.full(len(self.ids), -np.inf)

    def _vectors(self, series: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """The vectors as rows, for cosine of length 1, and which of them are finite; the others match nothing."""
        found = _matrix(series, self.dim, self.bucket_ids)
        if self.metric == "cosine":
            found = found / np.linalg.norm(found, axis=1, keepdims=True)
        return found, np.isfinite(found).all(axis=1)

    def search(self, index: pd.DataFrame) -> pd.DataFrame:
        """Each query's best k rows of ``index``, without those that can't be among its best k so far: (qid, key, score, k).

        ``score`` is the rounded cosine or dot similarity, or for ``l2`` the
        rounded Euclidean distance.
        """
        x, finite = self._vectors(index["vector"])
        keys, x = index["key"].to_numpy()[finite], x[finite]
        key_rank = np.empty(len(keys), dtype=np.int64)
        key_rank[np.argsort(keys, kind="stable")] = np.arange(len(keys))
        if len(keys) and len(self.k):
            # Of equal vectors only the first keys can be among a query's best.
            _, same = np.unique(np.ascontiguousarray(x).view(f"V{8 * x.shape[1]}").reshape(-1), return_inverse=True)
            order = np.lexsort((key_rank, same))
            new = np.flatnonzero(np.diff(same[order], prepend=-1))
            place = np.arange(len(order)) - np.repeat(new, np.diff(new, append=len(order)))
            kept = np.sort(order[place < self.k[-1] + self.exclude_self])
            keys, x, key_rank = keys[kept], x[kept], key_rank[kept]
        narrow = x
        if self.metric == "cosine":
            # The last value meets the score a query asks for, so that one product tells what exceeds it.
            narrow = np.ones((len(x), x.shape[1] + 1), np.float32)
            narrow[:, :-1] = x
        found = [self._block(slice(at, at + QUERY_ROWS), keys, key_rank, x, narrow) for at in range(0, len(self.ids), QUERY_ROWS) if len(keys)]
        rows, cols, values = (np.concatenate([f[i] for f in found] or [np.zeros(0, np.int64)]) for i in range(3))
        return pd.DataFrame({"qid": self.ids[rows], "key": keys[cols], "score": (-values if self.metric == "l2" else values).astype(np.float64),
                             "k": self.k[rows].astype(np.int32)})

    def _block(self, block: slice, keys: np.ndarray, key_rank: np.ndarray, x: np.ndarray, narrow: np.ndarray) -> tuple[np.ndarray, ...]:
        q, ids, k, floor = self.vectors[block], self.ids[block], self.k[block], self.floor[block]
        widest = int(k[-1])
        # Rounding to six decimals, and the error of the first pass.
        margin = 2e-6 + 2.4e-7 * (self.dim + 2) * (np.linalg.norm(q, axis=1) * np.sqrt((x * x).sum(axis=1).max()) if self.metric != "cosine" else 1.0)
        least = floor - margin
        if min(len(keys), FIRST_ROWS) > widest and np.isinf(floor).any():
            least = np.maximum(least, self._reached(q.astype(narrow.dtype), ids, keys[:FIRST_ROWS], narrow[:FIRST_ROWS, :self.dim], widest) - margin)
        asked = np.column_stack([q, -np.maximum(least, -2.0)]).astype(np.float32) if self.metric == "cosine" else q
        hits = []
        for at in range(0, len(keys), INDEX_ROWS):
            part = narrow[at:at + INDEX_ROWS]
            near = asked @ part.T >= 0 if self.metric == "cosine" else _similarity(asked, part, self.metric) >= least[:, None]
            hit = _true_cells(near)
            hits.append((hit // len(part), hit % len(part) + at))
        rows, cols = (np.concatenate(h) for h in zip(*hits))
        if self.metric == "l2":
            values = -np.linalg.norm(q[rows] - x[cols], axis=1)
        else:
            values = np.einsum("ij,ij->i", q[rows], x[cols])
        values = round_half_away(values)
        kept = np.isfinite(values)
        if self.exclude_self:
            kept &= ids[rows] != keys[cols]
        rows, cols, values = rows[kept], cols[kept], values[kept]
        order = np.lexsort((key_rank[cols], -values, rows))
        rows, cols, values = rows[order], cols[order], values[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(ids)))[rows]
        last = place == k[rows] - 1
        floor[rows[last]] = np.maximum(floor[rows[last]], values[last])
        kept = place < k[rows]
        return rows[kept] + block.start, cols[kept], values[kept]

    def _reached(self, q: np.ndarray, ids: np.ndarray, keys: np.ndarray, x: np.ndarray, widest: int) -> np.ndarray:
        """A score that at least ``widest`` of the given rows reach, for each query."""
        scores = _similarity(q, x, self.metric)
        scores[~np.isfinite(scores)] = -np.inf
        if self.exclude_self:
            scores[ids[:, None] == keys[None, :]] = -np.inf
        # The best of each few rows stand for them: they are different rows, and fewer to sort.
        few = min(16, len(keys) // widest)
        best = scores[:, :len(keys) // few * few].reshape(len(q), few, -1).max(axis=1)
        return np.partition(best, -widest, axis=1)[:, -widest]


def _kernel(dim: int, exclude_self: bool, bucket_ids: bool = False, metric: str = "cosine"):
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")

    def run(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        return _Questions(queries, dim, exclude_self, bucket_ids, metric).search(index)
    return run


def _tiles(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all frames in frames of about ``TILE_ROWS``."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= TILE_ROWS:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def _scan(queries, dim: int, exclude_self: bool, bucket_ids: bool, metric: str):
    """Reads index rows tile by tile and returns each query's best k of all of them."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        questions, best = None, []
        for tile in _tiles(frames):
            questions = questions or _Questions(queries.value, dim, exclude_self, bucket_ids, metric)
            best.append(questions.search(tile))
            if sum(map(len, best)) > SCORE_CELLS // 4:
                best = [cut_candidates(pd.concat(best), metric)]
        if best:
            yield cut_candidates(pd.concat(best), metric)
    return run


def cut_candidates(candidates: pd.DataFrame, metric: str = "cosine") -> pd.DataFrame:
    """Each query's best k candidates."""
    ordered = candidates.sort_values(["qid", "score", "key"], ascending=[True, metric == "l2", True])
    return ordered[ordered.groupby("qid").cumcount() < ordered["k"]]


def top_k(queries: DataFrame, index: DataFrame, dim: int, *, exclude_self: bool = False,
          tiles: int | None = None, blocks: int | None = None, bucket_ids: bool = False,
          metric: str = "cosine") -> DataFrame:
    """Exact top-k by cosine for every query: (qid, rank, key, score).

    ``queries`` has ``qid``, ``vector`` and ``k`` (rows to return; below 1
    none); ``index`` has ``key`` and ``vector``.  Both must hold usable
    vectors of length ``dim``.  With ``exclude_self`` an index row whose key
    equals the query id is skipped.  With ``bucket_ids`` the vectors are
    given as feature-hashing bucket ids (see ``hashed_token_buckets``).
    ``metric`` is 'cosine' (default), 'dot' or 'l2'; with 'l2' the score is
    the Euclidean distance and ranks ascend.  All three rank unit vectors
    alike.  ``tiles`` deals the index to so many tasks first; by default as
    many as run at a time, and for few queries only an index read as fewer parts.
    ``blocks`` is the number of
    parts in which the queries are sent.
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    spark = queries.sparkSession
    ship_package(spark)
    asked = materialize(queries.select("qid", "vector", F.col("k").cast("int").alias("k")), "queries")
    count = asked.count()
    blocks = blocks or max(1, math.ceil(count / BLOCK_ROWS))
    rows = index.select("key", "vector")
    # Scoring many queries takes far longer than dealing the index out, and the task with most rows ends last.
    rows = rows.repartition(tiles or spark.sparkContext.defaultParallelism) if tiles or count > FEW_ROWS else spread(rows)
    if blocks > 1:
        rows = materialize(rows, "search-vectors")
    schema = _candidate_schema(queries.schema["qid"].dataType, index.schema["key"].dataType)
    found = None
    for block in range(blocks):
        sent = spark.sparkContext.broadcast(asked.filter(F.pmod(F.xxhash64("qid"), F.lit(blocks)) == block).toPandas())
        candidates = rows.mapInPandas(_scan(sent, dim, exclude_self, bucket_ids, metric), schema)
        if blocks > 1:
            # One block is finished and its queries are dropped before the next is sent.
            candidates = materialize(candidates, "candidates")
            sent.unpersist()
        found = candidates if found is None else found.unionByName(candidates)
    return rank_candidates(found, ascending=metric == "l2")


def _candidate_schema(qid_type, key_type) -> T.StructType:
    return T.StructType([T.StructField("qid", qid_type), T.StructField("key", key_type),
                         T.StructField("score", T.DoubleType()), T.StructField("k", T.IntegerType())])


def rank_candidates(candidates: DataFrame, ascending: bool = False) -> DataFrame:
    """Global rank per query over local winners: best score first, key asc, rank <= k.

    Each candidate carries its query's k, so no join with the queries is
    needed; a query's window holds at most ``k`` rows per tile.
    """
    score_order = F.col("score").asc() if ascending else F.col("score").desc()
    order = Window.partitionBy("qid").orderBy(score_order, F.col("key").asc())
    ranked = candidates.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= F.col("k")).select("qid", "rank", "key", "score")


def usable(vector, dim: int):
    """Vectors that can match: exactly ``dim`` values, not all zero."""
    return F.coalesce(vector.isNotNull() & (F.size(vector) == dim)
                      & F.exists(vector, lambda v: v != F.lit(0.0)), F.lit(False))


# ---------------------------------------------------------------------------
# Approximate search (inverted file)
# ---------------------------------------------------------------------------

def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


def _nearest_lists(unit_vectors: np.ndarray, unit_centroids: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` lists nearest to each vector, the nearest first."""
    step = max(1, SCORE_CELLS // 4 // len(unit_centroids))
    return np.concatenate([np.argsort(-(unit_vectors[at:at + step] @ unit_centroids.T), axis=1, kind="stable")[:, :n].astype(np.int32)
                           for at in range(0, len(unit_vectors), step)] or [np.zeros((0, n), np.int32)])


def _probed(vectors: np.ndarray, unit_centroids: np.ndarray, n: int) -> pd.Series:
    """The lists that each vector probes, as rows of one array: Python numbers would take ten times its memory."""
    return pd.Series(list(_nearest_lists(_unit_rows(vectors), unit_centroids, n)))


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    step = max(1, SCORE_CELLS // 4 // len(centres))
    return np.concatenate([np.argmax(vectors[at:at + step] @ centres.T, axis=1) for at in range(0, len(vectors), step)] or [np.zeros(0, np.int64)])


def _centres(rows: np.ndarray, n: int, seed: int, max_iter: int) -> np.ndarray:
    """At most ``n`` unit centres of the unit ``rows``, by k-means with cosine distance."""
    centres = np.random.default_rng(seed).permutation(np.unique(rows, axis=0))[:n]
    for _ in range(max_iter if len(centres) else 0):
        near = _nearest_centres(rows, centres)
        order = np.argsort(near, kind="stable")
        held, first = np.unique(near[order], return_index=True)
        before = centres.copy()
        centres[held] = _unit_rows(np.add.reduceat(rows[order], first))
        if np.abs(centres - before).max() < 1e-4:
            break
    return centres


def nearest_list(spark: SparkSession, unit_centroids: np.ndarray):
    """A function of a vector column: the list whose centre is nearest, and 0 for a vector of another length."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(unit_centroids)

    @F.pandas_udf(T.IntegerType())
    def nearest(vectors: pd.Series) -> pd.Series:
        centres = shared.value
        matrix = np.vstack([v if v is not None and len(v) == centres.shape[1] else np.zeros(centres.shape[1]) for v in vectors]) if len(vectors) else np.zeros((0, centres.shape[1]))
        return pd.Series(_nearest_centres(matrix, centres).astype(np.int32))

    return nearest


def ivf_lists(index: DataFrame, dim: int, n_lists: int | None = None, seed: int = 7,
              max_iter: int = 20, train_rows: int = 200_000) -> tuple[DataFrame, np.ndarray]:
    """Trains k-means centroids on unit vectors and assigns every index row.

    Centroids are learned from a seeded sample of at most about
    ``train_rows`` rows; every row is then assigned to its nearest centroid
    where it lies, and written once.  Returns the index with a ``list_id`` column
    and the centroid matrix (about ``n_lists`` rows, by default the square root of
    the index size, so small by construction).

    More than ``FIRST_LISTS`` lists are trained in two steps: those first, then
    each is split by its share of the sample.  One k-means over all of them would
    send the distances between all pairs of centroids to the driver in each turn,
    as many as the index has rows.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    n_index = index.count()
    n_lists = n_lists or max(1, int(math.sqrt(max(n_index, 1))))
    ship_package(index.sparkSession)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def unit(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(_unit_rows(_matrix(vectors, dim))))

    training = index if n_index <= train_rows else index.sample(fraction=train_rows / n_index, seed=seed)
    model = KMeans(k=min(n_lists, FIRST_LISTS), seed=seed, maxIter=max_iter, featuresCol="features", distanceMeasure="cosine") \
        .fit(training.select(array_to_vector(unit("vector")).alias("features")))
    centroids = np.vstack([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    if n_lists > FIRST_LISTS:
        share = n_lists / min(n_index, train_rows)

        def split(rows: pd.DataFrame) -> pd.DataFrame:
            vectors = _unit_rows(_matrix(rows.sort_values("key")["vector"], dim))
            vectors = vectors[np.isfinite(vectors).all(axis=1)]
            return pd.DataFrame({"centre": list(_centres(vectors, max(1, round(len(vectors) * share)), seed, max_iter))})

        first = nearest_list(index.sparkSession, _unit_rows(centroids))
        finer = training.select("key", "vector", first("vector").alias("list_id")).groupBy("list_id").applyInPandas(split, "centre array<double>")
        centroids = np.array([row["centre"] for row in finer.collect()] or centroids)
    nearest = nearest_list(index.sparkSession, _unit_rows(centroids))
    return materialize(index.withColumn("list_id", nearest("vector")), "listed-vectors"), centroids


def search_lists(queries: DataFrame, assigned: DataFrame, unit_centroids: np.ndarray, dim: int, n_probe: int,
                 exclude_self: bool = False) -> DataFrame:
    """Top-k of every query over the ``n_probe`` lists nearest to it.

    ``assigned`` has ``key``, ``vector`` and the ``list_id`` of its row of ``unit_centroids``.
    """
    spark = queries.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(unit_centroids)

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def nearest_lists(vectors: pd.Series) -> pd.Series:
        return _probed(_matrix(vectors, dim), shared.value, n_probe)

    probed = queries.select("qid", "vector", "k").withColumn("list_id", F.explode(nearest_lists("vector")))
    lists = assigned.select("key", "vector", "list_id")
    largest = lists.groupBy("list_id").count().agg(F.max("count")).first()[0] or 1
    tiles_per_list = max(1, math.ceil(largest / TILE_ROWS))
    # Many queries may probe one list: they are dealt out as well, so that no task holds all of them.
    asked = 0 if queries.count() <= TILE_ROWS else probed.groupBy("list_id").count().agg(F.max("count")).first()[0]
    parts = max(1, math.ceil(asked / TILE_ROWS))
    q = probed.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles_per_list - 1)))) \
        .withColumn("part", F.pmod(F.xxhash64("qid"), F.lit(parts)).cast("int"))
    x = lists.withColumn("tile", F.pmod(F.xxhash64("key"), F.lit(tiles_per_list)).cast("int")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    partial = q.groupBy("list_id", "tile", "part").cogroup(x.groupBy("list_id", "tile", "part")) \
        .applyInPandas(_kernel(dim, exclude_self), _candidate_schema(queries.schema["qid"].dataType, assigned.schema["key"].dataType))
    return rank_candidates(partial)


def calibrate_probes(queries: DataFrame, index: DataFrame, assigned: DataFrame, unit_centroids: np.ndarray,
                     dim: int, target_recall: float, sample_size: int, exclude_self: bool = False) -> int:
    """Smallest number of probed lists whose recall meets ``target_recall``.

    Recall is measured on a sample of queries (the ``sample_size`` with the
    smallest id hash, so the sample is deterministic) against their exact
    top-k.  A search finds just those of them that lie in the lists it probes,
    so their lists tell the recall of every number of lists at once.  Probe counts
    double from one list until the target is met; the sample is the only data
    collected, and it is bounded by ``sample_size * k`` rows.
    """
    n_lists = unit_centroids.shape[0]
    sample = materialize(queries.orderBy(F.xxhash64("qid"), "qid").limit(sample_size), "sample-queries")
    exact = top_k(sample, index, dim, exclude_self=exclude_self).select("qid", "key").distinct()
    held = exact.join(assigned.select("key", "list_id"), "key").groupBy("qid", "key").agg(F.collect_set("list_id").alias("lists")).collect()
    if not held:
        return 1
    asked = sample.select("qid", "vector").toPandas().drop_duplicates("qid")
    near = _nearest_lists(_unit_rows(_matrix(asked["vector"], dim)), unit_centroids, n_lists)
    # For each query the place of every list in the order in which it probes them.
    places = dict(zip(asked["qid"], np.argsort(near, axis=1)))
    found = pd.DataFrame([(row["qid"], places[row["qid"]][row["lists"]].min()) for row in held], columns=["qid", "place"])
    n_probe = 1
    while n_probe < n_lists and (found["place"] < n_probe).groupby(found["qid"]).mean().mean() < target_recall:
        n_probe = min(n_lists, n_probe * 2)
    return n_probe


def approx_top_k(queries: DataFrame, index: DataFrame, dim: int, n_probe: int | None = None,
                 n_lists: int | None = None, target_recall: float = 0.95, sample_size: int = 200,
                 exclude_self: bool = False) -> DataFrame:
    """Approximate top-k: scores only the lists nearest each query (IVF).

    Scores of returned pairs are exact; only candidates outside the probed
    lists can be missed.  Without ``n_probe`` the number of probed lists is
    calibrated on a query sample to reach ``target_recall`` (see
    ``calibrate_probes``).  The centroid matrix (``n_lists x dim``) is the
    only broadcast, and its size follows from ``n_lists``.  With
    ``exclude_self`` it serves as an approximate all-pairs neighbour join.
    """
    assigned, centroids = ivf_lists(index, dim, n_lists)
    unit_centroids = _unit_rows(centroids)
    if n_probe is None:
        n_probe = calibrate_probes(queries, index, assigned, unit_centroids, dim, target_recall, sample_size,
                                   exclude_self)
    n_probe = max(1, min(unit_centroids.shape[0], n_probe))
    return search_lists(queries, assigned, unit_centroids, dim, n_probe, exclude_self)


TOKEN_REGEX = r"[\p{L}\p{Nd}]+"


def has_tokens(text):
    """True when a text holds at least one token (so its hashed vector is not zero)."""
    return F.coalesce(text.rlike(TOKEN_REGEX), F.lit(False))


def hashed_token_buckets(text, dim: int):
    """Feature-hashing bucket ids of a text's tokens, computed in the JVM.

    Lower-cased tokens (maximal runs of Unicode letters and decimal digits)
    map to ``int(first 8 hex digits of md5(token), 16) mod dim``.  The count
    vector is the histogram of these ids; the scoring task builds it with
    ``numpy.bincount`` (see ``top_k(..., bucket_ids=True)``), which avoids a
    per-token pass over all ``dim`` positions.
    """
    tokens = F.regexp_extract_all(F.lower(text), F.lit(f"({TOKEN_REGEX})"), 1)
    return F.transform(tokens, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"),
                                                  F.lit(dim)).cast("int"))

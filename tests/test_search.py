"""Top-k search against a brute-force scan, with ties, tiles and blocks."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from ragloom.operators import search


def _brute(queries, index, k_of, exclude_self=False):
    out = {}
    for qid, q in queries:
        scored = []
        for key, v in index:
            if exclude_self and key == qid:
                continue
            s = float(np.dot(q, v) / (np.linalg.norm(q) * np.linalg.norm(v)))
            scored.append((float(search.round_half_away(np.array([s]))[0]), key))
        scored.sort(key=lambda t: (-t[0], t[1]))
        out[qid] = [key for _, key in scored[:k_of(qid)]]
    return out


def _data(seed, n_index, n_queries, dim):
    rng = np.random.default_rng(seed)
    index = [(f"k{i:04d}", rng.normal(size=dim).astype(np.float32)) for i in range(n_index)]
    # repeated vectors under other keys make ties that must break by key
    index += [(f"dup{i:03d}", index[i][1].copy()) for i in range(0, n_index, 7)]
    queries = [(int(i), rng.normal(size=dim).astype(np.float32)) for i in range(n_queries)]
    return index, queries


@pytest.mark.parametrize("tiles,blocks", [(1, 1), (3, 2), (7, 5)])
def test_exact_top_k_matches_brute_force(spark, tiles, blocks):
    index, queries = _data(3, 120, 25, 8)
    ks = {qid: (qid % 4) for qid, _ in queries}
    qdf = spark.createDataFrame([(qid, v.tolist(), ks[qid]) for qid, v in queries], "qid bigint, vector array<float>, k int")
    idf = spark.createDataFrame([(key, v.tolist()) for key, v in index], "key string, vector array<float>")
    got = {}
    for r in search.top_k(qdf, idf, 8, tiles=tiles, blocks=blocks).orderBy("qid", "rank").collect():
        got.setdefault(r["qid"], []).append(r["key"])
    expected = {q: keys for q, keys in _brute([(q, v.astype(np.float64)) for q, v in queries],
                                              [(k, v.astype(np.float64)) for k, v in index], ks.get).items() if keys}
    assert got == expected


def test_self_join_excludes_own_id(spark):
    index, _ = _data(5, 40, 0, 6)
    rows = [(i, v.tolist()) for i, (_, v) in enumerate(index)]
    qdf = spark.createDataFrame([(i, v, 5) for i, v in rows], "qid bigint, vector array<float>, k int")
    idf = spark.createDataFrame(rows, "key bigint, vector array<float>")
    got = {}
    for r in search.top_k(qdf, idf, 6, exclude_self=True, tiles=4).orderBy("qid", "rank").collect():
        got.setdefault(r["qid"], []).append(r["key"])
    vecs = [(i, np.asarray(v, dtype=np.float64)) for i, v in rows]
    assert got == _brute(vecs, vecs, lambda q: 5, exclude_self=True)


def test_approximate_recall(spark):
    rng = np.random.default_rng(11)
    centers = rng.normal(size=(12, 16))
    points = np.vstack([c + 0.3 * rng.normal(size=(60, 16)) for c in centers]).astype(np.float32)
    idf = spark.createDataFrame([(f"p{i:04d}", v.tolist()) for i, v in enumerate(points)], "key string, vector array<float>")
    queries = (centers[rng.integers(0, 12, 40)] + 0.3 * rng.normal(size=(40, 16))).astype(np.float32)
    qdf = spark.createDataFrame([(i, v.tolist(), 5) for i, v in enumerate(queries)], "qid bigint, vector array<float>, k int")
    exact = {}
    for r in search.top_k(qdf, idf, 16).collect():
        exact.setdefault(r["qid"], set()).add(r["key"])
    approx = {}
    for r in search.approx_top_k(qdf, idf, 16).collect():
        approx.setdefault(r["qid"], set()).add(r["key"])
    recall = np.mean([len(exact[q] & approx.get(q, set())) / len(exact[q]) for q in exact])
    assert recall >= 0.9
    assert set(approx) == set(exact)


def test_hashed_buckets_follow_md5_rule(spark):
    import hashlib
    df = spark.createDataFrame([("Hello, wörld! 42 hello",)], "text string")
    got = df.select(search.hashed_token_buckets(F.col("text"), 64)).first()[0]
    expected = [int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 64 for t in ["hello", "wörld", "42", "hello"]]
    assert got == expected


@pytest.mark.parametrize("metric", ["dot", "l2"])
def test_other_metrics_match_brute_force(spark, metric):
    index, queries = _data(9, 60, 10, 5)
    qdf = spark.createDataFrame([(qid, v.tolist(), 4) for qid, v in queries], "qid bigint, vector array<float>, k int")
    idf = spark.createDataFrame([(key, v.tolist()) for key, v in index], "key string, vector array<float>")
    got = {}
    for r in search.top_k(qdf, idf, 5, metric=metric, tiles=3).orderBy("qid", "rank").collect():
        got.setdefault(r["qid"], []).append(r["key"])
    for qid, q in queries:
        q = q.astype(np.float64)
        scored = []
        for key, v in index:
            v = v.astype(np.float64)
            value = float(np.dot(q, v)) if metric == "dot" else -float(np.linalg.norm(q - v))
            scored.append((float(search.round_half_away(np.array([value]))[0]), key))
        scored.sort(key=lambda t: (-t[0], t[1]))
        assert got[qid] == [key for _, key in scored[:4]]


def test_approximate_self_join_skips_own_id(spark):
    rng = np.random.default_rng(21)
    centers = rng.normal(size=(6, 8))
    points = np.vstack([c + 0.2 * rng.normal(size=(40, 8)) for c in centers]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    qdf = spark.createDataFrame([(i, v, 3) for i, v in rows], "qid bigint, vector array<float>, k int")
    idf = spark.createDataFrame(rows, "key bigint, vector array<float>")
    approx = search.approx_top_k(qdf, idf, 8, exclude_self=True).collect()
    assert all(r["qid"] != r["key"] for r in approx)
    exact = {}
    for r in search.top_k(qdf, idf, 8, exclude_self=True).collect():
        exact.setdefault(r["qid"], set()).add(r["key"])
    found = {}
    for r in approx:
        found.setdefault(r["qid"], set()).add(r["key"])
    assert np.mean([len(exact[q] & found.get(q, set())) / len(exact[q]) for q in exact]) >= 0.9


@pytest.mark.parametrize("metric", search.METRICS)
def test_later_tiles_return_only_rows_that_reach_the_best_so_far(metric):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6_000, 8)).round(1)
    vectors[17] = np.nan
    index = pd.DataFrame({"key": np.arange(6_000), "vector": list(vectors)})
    asked = pd.DataFrame({"qid": np.arange(300), "vector": list(vectors[:300] + 0.01), "k": np.where(np.arange(300) % 9, 3, 40)})
    questions = search._Questions(asked, 8, False, False, metric)
    first, second = questions.search(index), questions.search(index.assign(key=index["key"] + 10_000))
    again = questions.search(index.assign(vector=[v * -0.5 for v in vectors]).iloc[:50])
    assert len(first) == asked["k"].sum() - 3 and len(again) < len(asked)
    both = search.cut_candidates(pd.concat([first, second]), metric)
    for qid in (0, 1, 5, 9, 299):
        q, x = vectors[qid] + 0.01, np.vstack([vectors, vectors])
        with np.errstate(invalid="ignore"):
            score = {"dot": x @ q, "l2": -np.linalg.norm(x - q, axis=1), "cosine": x @ q / np.linalg.norm(x, axis=1) / np.linalg.norm(q)}[metric]
        score = np.where(np.isnan(score), -np.inf, search.round_half_away(score))
        keys = np.concatenate([index["key"], index["key"] + 10_000])
        best = np.lexsort((keys, -score))[:asked["k"][qid]]
        assert both[both["qid"] == qid]["key"].tolist() == keys[best].tolist()


def test_rows_are_listed_once_and_probes_meet_the_recall(spark):
    index, queries = _data(23, 600, 40, 8)
    rows = spark.createDataFrame([(key, v.tolist()) for key, v in index], "key string, vector array<float>")
    read = spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    assigned, centroids = search.ivf_lists(rows.mapInPandas(counted, rows.schema), 8, n_lists=12)
    before = read.value
    centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    asked = spark.createDataFrame([(qid, v.tolist(), 5) for qid, v in queries], "qid bigint, vector array<float>, k int")
    n_probe = search.calibrate_probes(asked, rows, assigned, centroids, 8, 0.9, 40)
    exact = _brute(queries, index, lambda _: 5)

    def recall(n):
        found = {(r["qid"], r["key"]) for r in search.search_lists(asked, assigned, centroids, 8, n).collect()}
        return np.mean([(qid, key) in found for qid, keys in exact.items() for key in keys])

    assert recall(n_probe) >= 0.9 > recall(n_probe // 2)
    assert read.value == before


def test_many_queries_find_the_index_in_even_parts(spark, monkeypatch):
    index, queries = _data(29, 400, 30, 8)
    rows = spark.createDataFrame([(key, v.tolist()) for key, v in index], "key string, vector array<float>")
    # One part holds nearly all rows, as when a large file has a single row group.
    uneven = rows.coalesce(1)
    for _ in range(spark.sparkContext.defaultParallelism):
        uneven = uneven.union(rows.limit(0))
    asked = spark.createDataFrame([(qid, v.tolist(), 3) for qid, v in queries], "qid bigint, vector array<float>, k int")
    monkeypatch.setattr(search, "FEW_ROWS", 10)
    scan = search._scan
    parts = spark.sparkContext.accumulator(0)

    def noted(*args):
        run = scan(*args)

        def counted(frames):
            frames = list(frames)
            parts.add(bool(sum(map(len, frames))))
            yield from run(iter(frames))
        return counted

    monkeypatch.setattr(search, "_scan", noted)
    found = {}
    for row in search.top_k(asked, uneven, 8).orderBy("qid", "rank").collect():
        found.setdefault(row["qid"], []).append(row["key"])
    assert found == _brute(queries, index, lambda _: 3)
    assert parts.value >= spark.sparkContext.defaultParallelism


def test_many_lists_are_trained_without_all_pairs_of_centres(spark):
    """No k-means over the whole sample has more than the first lists, and the search still finds what is near."""
    rng = np.random.default_rng(3)
    index = spark.createDataFrame([(f"k{i}", v.tolist()) for i, v in enumerate(rng.normal(size=(3_000, 8)))], "key string, vector array<double>")
    trained = []
    fit = KMeans.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KMeans, "fit", lambda self, *a, **k: trained.append(self.getK()) or fit(self, *a, **k))
        assigned, centroids = search.ivf_lists(index, 8, n_lists=300)
    assert max(trained) <= search.FIRST_LISTS
    assert 250 <= len(centroids) <= 350
    sizes = [r["count"] for r in assigned.groupBy("list_id").count().collect()]
    assert sum(sizes) == 3_000 and len(sizes) > 200 and max(sizes) < 100
    queries = index.limit(100).select(F.col("key").alias("qid"), "vector", F.lit(5).alias("k"))
    exact, found = ({(r.qid, r.key) for r in hits.collect()} for hits in (search.top_k(queries, index, 8), search.search_lists(queries, assigned, search._unit_rows(centroids), 8, 60)))
    assert len(exact & found) >= 0.9 * len(exact)


def test_probed_lists_take_little_memory():
    rng = np.random.default_rng(6)
    vectors, centroids = rng.normal(size=(2_000, 8)), search._unit_rows(rng.normal(size=(1_000, 8)))
    tracemalloc.start()
    try:
        probed = search._probed(vectors, centroids, 800)
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(probed) == 2_000 and all(len(set(lists)) == 800 for lists in probed)
    assert held < 2 * 4 * 2_000 * 800

"""Exact search against a full scan."""

from __future__ import annotations

import math
import random

from ragloom.llm.vector_search import exact_top_k


def test_equals_a_full_scan(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, 0.25, rng.gauss(0, 0.3)]) for _ in range(6)]) for i in range(400)]
    rows += [(i + 400, rows[i][1]) for i in range(40)]
    odd = [(900, None), (901, []), (902, [None] + [0.1] * 5), (903, [math.nan] * 6), (904, [math.inf] * 6), (None, [9.0] * 6), (905, [1.0, 2.0]), (907, [3.0, -1.0]), rows[0], rows[20]]
    df = spark.createDataFrame([(i, v, 1, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, id int, vector string").repartition(3)
    for block in (10_000, 7):
        got = sorted(map(tuple, exact_top_k(df, df.where("vec_id % 20 = 0 or vec_id = 905"), 5, block=block).collect()))
        whole = {i: [math.floor(64 * x) for x in v] for i, v in rows + [(905, [1.0, 2.0]), (907, [3.0, -1.0])]}
        expected = []
        for q in (i for i in whole if i % 20 == 0 or i == 905):
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])]
        assert got == sorted(expected)


def test_repeated_rows_take_no_places(spark):
    rows = [(i, [float(i), 1.0]) for i in range(60)]
    df = spark.createDataFrame(rows + rows[50:] * 30, "vec_id long, embedding array<double>").coalesce(1)
    got = exact_top_k(df, df.where("vec_id = 1"), 20).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(59, 39, -1))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert exact_top_k(empty, empty).count() == 0
    one = spark.createDataFrame([(0, [1.0])], "vec_id long, embedding array<float>")
    assert exact_top_k(one, one).count() == 0

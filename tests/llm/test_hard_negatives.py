"""Hard negatives against a full scan, and exact products against Python's integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from ragloom.llm.hard_negatives import exact_products, hard_negatives

COLUMNS = "vec_id long, label int, embedding array<double>, id string, vector int"


@pytest.mark.parametrize("size, most", [(1, 1), (7, 300), (64, 256), (130, 5_000), (64, 2**26)])
def test_products_are_exact(size, most):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-most, most + 1, (9, size)), rng.integers(-most, most + 1, (40, size))
    a[0], b[0], b[1] = most, most, -most
    assert exact_products(a, b).tolist() == (a.astype(object) @ b.T.astype(object)).tolist()


def brute_force(rows, anchors):
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows}
    out = []
    for anchor in anchors:
        label, wanted = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(wanted, v)), i) for i, (_, v) in whole.items() if i != anchor and len(v) == len(wanted))
        for positive_score, positive in [s for s in scores if whole[s[1]][0] == label][:5]:
            fitting = [(s, i) for s, i in scores if whole[i][0] != label and 50 * -positive_score <= 100 * -s <= 95 * -positive_score]
            out += [(anchor, positive, r + 1, i, -positive_score, -s) for r, (s, i) in enumerate(fitting[:3])]
    return sorted(out)


def test_equals_a_full_scan(spark):
    rng = random.Random(4)
    rows = [(i, rng.randrange(4), [rng.choice([0.0, 0.25, rng.gauss(0.1, 0.3)]) for _ in range(6)]) for i in range(300)]
    rows += [(i + 300, rng.randrange(4), rows[i][2]) for i in range(60)] + [(400, 1, [2.0, 1.0]), (401, 1, [1.0, 1.0]), (402, 2, [1.0, 0.5])]
    odd = [(900, 1, None), (950, None, [0.1] * 6), (1000, 1, []), (1050, 1, [None] + [0.1] * 5), (1100, 1, [math.nan] * 6), (1150, 1, [math.inf] * 6), (None, 1, [9.0] * 6)]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd + rows[:9] * 12], COLUMNS).repartition(3)
    expected = brute_force(rows, [i for i, *_ in rows if i % 10 == 0])
    assert len(expected) > 200
    for block in (10_000, 9):
        assert sorted(map(tuple, hard_negatives(df, df.where("vec_id % 10 = 0"), block=block).collect())) == expected


def test_empty_and_lonely(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert hard_negatives(empty, empty).count() == 0
    two = spark.createDataFrame([(0, 1, [1e300], "x", 1), (1, 1, [1e300], "x", 1), (2, 2, [6e8], "x", 1)], COLUMNS)
    assert [tuple(r)[:4] for r in hard_negatives(two, two.where("vec_id = 0")).collect()] in ([], [(0, 1, 1, 2)])

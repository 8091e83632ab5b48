"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from ragloom.llm.links import connected_components
from ragloom.llm.near_duplicates import near_duplicates


def by_hand(rows, n, percent=80):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets.items())


@pytest.mark.parametrize("n", [2, 5])
def test_equals_all_pairs(spark, n):
    rng = random.Random(n)
    word = lambda: "".join(rng.choice("abcdeÉ") for _ in range(3))
    rows = []
    for i in range(40):
        base = [word() for _ in range(rng.choice([1, 3, 6, 50, 200]))]
        for _ in range(rng.choice([1, 1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word().upper()
            rows.append((len(rows) * 7 % 1009, rng.choice([" ", "\n"]).join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \t"), (2003, "Ab"), (2004, "aB\x0b"), (2005, "x " * 30_000), (2006, "x " * 20_000)]
    df = spark.createDataFrame([(i, t, 1, "s", 2) for i, t in rows] + [(None, "Ab", 1, "s", 2)], "doc_id long, text string, node int, set_id string, component_id int").repartition(4)
    got = near_duplicates(df, words=n).collect()
    assert sorted(tuple(r) for r in got if r.doc_id is not None) == by_hand(rows, n)
    assert [tuple(r)[2:] for r in got if r.doc_id is None] == [(None, True)]


def test_components_of_long_chains(spark):
    order = list(range(60))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:])) + [(100, 101), (102, 101), (7, 7), (200, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 60)} | {101: 100, 102: 100}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

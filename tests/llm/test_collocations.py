"""Phrases against a brute-force count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from ragloom.llm import collocations as module
from ragloom.llm.collocations import collocations, tile_counts


def brute_force(rows, longest, least, covered, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall("[^ \t]+", piece)
            totals[lang] += len(found)
            for size in range(1, longest + 1):
                for i in range(len(found) - size + 1):
                    counts[lang, tuple(found[i:i + size])] += 1
    candidates = {p: a for p, a in counts.items() if len(p[1]) > 1 and a >= least}
    covering = {}
    for (lang, phrase), a in candidates.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                inner = lang, phrase[i:i + size]
                covering[inner] = max(covering.get(inner, 0), a)
    out = []
    for lang in totals:
        rows = []
        for (where, phrase), a in candidates.items():
            if where == lang and 100 * covering.get((lang, phrase), 0) < covered * a:
                cuts = [(1_000_000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


def invented_rows(n):
    rng = random.Random(5)
    vocabulary = [*"abcdefgh", "New", "york", "été", "É", "x y", "日本", "it's", "no break"]
    def text():
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\r\n"]) for _ in range(rng.randrange(40)))
    rows = [(text() + rng.choice(["", " New York city hall"]), rng.choice(["en", "en", "en", "de", None, "und"])) for _ in range(n)]
    return rows + [(None, "en"), ("", None), ("word", "fr"), (" ".join(["long"] * 5_000), "en")] + rows[:20] * 2


def test_equals_brute_force(spark, monkeypatch):
    rows = invented_rows(400)
    df = spark.createDataFrame([(t, l, i, "x") for i, (t, l) in enumerate(rows)], "text string, lang string, n long, key string").repartition(3)
    for longest, top in ((3, 2_000), (2, 7), (4, 50)):
        got = sorted(map(tuple, collocations(df, longest, top=top).collect()))
        assert got and got == brute_force(rows, longest, 10, 50, top)
    # Few phrases get a rank, so most are counted by their hashes.
    monkeypatch.setattr(module, "RANKS", 4)
    monkeypatch.setattr(module, "TILE", 2)
    assert sorted(map(tuple, collocations(df).collect())) == brute_force(rows, 3, 10, 50, 2_000)


def test_dense_and_sparse_tiles():
    rng = np.random.default_rng(1)
    ranks = np.minimum(rng.zipf(1.3, (2, 2_000_000)) - 1, module.RANKS - 1)
    left, right, n = tile_counts(*ranks)
    assert {(a, b): c for a, b, c in zip(left.tolist(), right.tolist(), n.tolist())} == Counter(zip(*ranks.tolist()))


def test_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("one two three", "en")], "text string, lang string")).count() == 0

"""Shards are even, whole, and keep linked documents together."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ragloom.llm.sharding import balanced_shards

COLUMNS = "doc_id long, text string, shard string, link long"


def shards_of(result):
    found = defaultdict(list)
    for row in result.collect():
        found[row.shard].append(row)
    for rows in found.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
    return found


def test_equal_texts_stay_together(spark):
    rng = random.Random(2)
    texts = [f"text {rng.random()} " + "long " * rng.randrange(60) for _ in range(900)]
    copies = [t for t in texts[:300] for _ in range(rng.randrange(1, 4))]
    rows = [(i, t, "x", i) for i, t in enumerate(texts + copies + ["hot copy é"] * 700 + [None, "", None, "x" * 5_000])]
    df = spark.createDataFrame(rows, COLUMNS).repartition(5)
    for even in ("rows", "bytes"):
        found = shards_of(balanced_shards(df, even=even, rounds=8 if even == "rows" else 1))
        assert sorted(r.doc_id for rows in found.values() for r in rows) == list(range(len(rows)))
        by_id = {r.doc_id: r for rs in found.values() for r in rs}
        for i, text, *_ in rows:
            data = (text or "").encode()
            assert (by_id[i].size, by_id[i].text_crc32, by_id[i].law, by_id[i].grown_shard) == (len(data) + 1, zlib.crc32(data), even, None)
        if even == "rows":
            assert max(map(len, found.values())) - min(map(len, found.values())) <= 1
        else:
            sizes = [sum(r.size for r in rs) for rs in found.values()]
            assert max(sizes) - min(sizes) <= 2 * 5_001
            continue
        places = defaultdict(set)
        for i, text, *_ in rows:
            places[text or ""].add(by_id[i].shard)
        apart = [t for t, s in places.items() if len(s) > 1 and t != "hot copy é"]
        assert len(apart) <= 15
        hot = Counter(by_id[i].shard for i, text, *_ in rows if text == "hot copy é")
        assert sum(n for _, n in hot.most_common(6)) > 0.85 * 700  # a shard holds 144 documents


def test_rings_of_links(spark):
    """Rings of documents, each linked with the next one only, fall into few shards."""
    rows = [(ring * 10 + i, "same" if ring % 2 else str(i), "x", ring * 10 + i) for ring in range(160) for i in range(10)]
    df = spark.createDataFrame(rows, COLUMNS)
    after = (F.col("doc_id") / 10).cast("long") * 10 + F.pmod(F.col("doc_id") + 1, F.lit(10))
    found = shards_of(balanced_shards(df, F.array("doc_id", after), shards=4))
    assert Counter(map(len, found.values())) == {400: 4}
    shard = {r.doc_id: s for s, rs in found.items() for r in rs}
    cut = sum(shard[d] != shard[d // 10 * 10 + (d + 1) % 10] for d in shard)
    assert cut < len(rows) * 0.45, cut  # a random placement cuts three of four


def test_odd_tables(spark):
    assert balanced_shards(spark.createDataFrame([], COLUMNS)).count() == 0
    repeated = spark.createDataFrame([(1, "a", "x", None), (1, "a", "x", None), (None, None, None, None), (None, "b", None, 1)], COLUMNS)
    assert Counter(map(len, shards_of(balanced_shards(repeated, shards=2)).values())) == {2: 2}
    assert len(shards_of(balanced_shards(repeated, F.array("link"), shards=1))[0]) == 4
    with pytest.raises(ValueError):
        balanced_shards(repeated, even="words")

"""Benchmark items in documents: alignment scores by hand, copies, edits and clean text."""

from __future__ import annotations

import random

import numpy as np

from ragloom.llm.decontamination import align, find_benchmark_items, without_benchmark_items


def by_hand(item, passage):
    score = [[0.0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, x in enumerate(item, 1):
        for j, y in enumerate(passage, 1):
            score[i][j] = max(0.0, score[i - 1][j - 1] + (1 if x == y else -0.5), score[i - 1][j] - 0.5, score[i][j - 1] - 0.5)
    return max(map(max, score))


def test_alignment_scores():
    rng = np.random.default_rng(3)
    pairs = [(rng.integers(4, 12, rng.integers(1, 15)).astype(np.uint64) * 4, rng.integers(4, 12, rng.integers(1, 40)).astype(np.uint64) * 4) for _ in range(200)]
    scores, start, end = align([x for x, _ in pairs], [y for _, y in pairs])
    for (x, y), score, a, b in zip(pairs, scores, start, end):
        assert score == by_hand(x, y)
        assert by_hand(x, y[a:b]) == score and 0 <= a <= b <= len(y)


def test_copies_and_edits_are_found(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 5))) for _ in range(900)] + ["the", "of"] * 150
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = {i: text(rng.randint(25, 60)) for i in range(30)}
    rows, expected = [], set()
    for doc_id in range(400):
        words = text(rng.randint(10, 300))
        if doc_id % 4 == 0:
            item_id = rng.choice([0, 0, 0, rng.randrange(30)])
            copy = list(items[item_id])
            for _ in range(len(copy) // 8 if doc_id % 8 else 0):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            place = rng.randint(0, len(words))
            words[place:place] = [w.upper() + "," for w in copy]
            expected.add((doc_id, item_id))
        rows.append((doc_id, " ".join(words), 1, "x"))
    rows += [(500, None, 1, "x"), (501, "", 1, "x"), (None, "no id", 1, "x"), (502, "the of " * 30_000, 1, "x"), rows[0]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, item_id int, passage string").repartition(4)
    benchmark = spark.createDataFrame([(i, " ".join(w), 7) for i, w in items.items()] + [(90, None, 7), (91, "", 7), (None, "a b c d e", 7)], "item_id long, text string, doc_id int")
    found = find_benchmark_items(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    clean = without_benchmark_items(documents, benchmark)
    assert clean.columns == documents.columns
    assert clean.count() == len(rows) - len({d for d, _ in expected}) - 1


def test_verbatim_copy_hides_no_edited_ones(spark):
    item = [f"word{i}" for i in range(40)]
    edited = " ".join("other" if i % 5 == 4 else w for i, w in enumerate(item))
    documents = spark.createDataFrame([(0, " ".join(item)), *((i, f"start {i} {edited} end") for i in range(1, 60))], "doc_id long, text string")
    found = find_benchmark_items(documents, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert {r.doc_id: round(r.score, 6) for r in found} == {0: 1.0} | {i: 0.7125 for i in range(1, 60)}


def test_short_and_unspaced_items(spark):
    items = {1: "Quito", 2: "blue whale", 3: "seven and nine", 4: "水的沸点是一百度。", 5: "น้ำเดือดที่ร้อยองศา", 6: "東京", 7: "red whale", 8: "𠀀𠀁"}
    texts = {1: "The capital, QUITO, lies high up in the mountains", 2: "It was a Blue-Whale that passed us", 3: "between seven and nine o'clock in the evening",
             4: "大家都知道，水的沸点是一百度，这是常识", 5: "ทุกคนรู้ว่าน้ำเดือดที่ร้อยองศาเสมอ", 6: "昨日、東京へ行きました", 7: "whale blue red and京 都東", 8: "古字𠀀𠀁也算"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = find_benchmark_items(documents, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.score) for r in found} == {(i, i, 1.0) for i in (1, 2, 3, 4, 5, 6, 8)}


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text of a document")], "doc_id long, text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(documents, benchmark).count() == 0
    assert find_benchmark_items(documents.limit(0), spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")).count() == 0

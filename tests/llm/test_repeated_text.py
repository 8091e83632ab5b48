"""Removal of repeated text against a plain scan over all strings."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from ragloom.llm.repeated_text import _send_strings, phrases, remove_repeated_text


def by_hand(rows, length):
    """Expected result from every string of every document."""
    owner = {}
    raw = [(d, (t or "").encode()) for d, t in rows]
    for d, b in raw:
        for i in range(len(b) - length + 1):
            s = b[i:i + length]
            owner[s] = min(owner.get(s, 1 << 63), 1 << 62 if d is None else d)
    out = []
    for d, b in raw:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if owner[b[i:i + length]] < (1 << 62 if d is None else d):
                gone[i:i + length] = [True] * length
        kept = bytes(x for x, g in zip(b, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def test_equals_a_scan_over_all_strings(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "größe", "and", "a", "river", "stone", "日本", "x"]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = [sentence(n) for n in (9, 12, 20, 60)]
    rows = [(i, " ".join(rng.choice([sentence(rng.randint(1, 12)), rng.choice(shared), shared[3][rng.randint(0, 40):]]) for _ in range(rng.randint(1, 7)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "short"), (203, "a" * 400), (204, "a" * 300), (205, "ab" * 200), (7, rows[8][1]), (9, rows[9][1]), (None, rows[3][1]), (206, "\0" * 120), (207, "\0" * 99)]
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in rows], "doc_id long, text string, doc int, open string").repartition(5)
    got = sorted((tuple(r)[:5] for r in remove_repeated_text(df).collect()), key=repr)
    assert got == by_hand(rows, 50)


def test_empty_table(spark):
    assert remove_repeated_text(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_phrases_are_sent_once_not_string_by_string():
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(20_000))
    trigger, _, _, first, more = phrases(np.frombuffer(text.encode(), np.uint8), np.array([0, len(text)]))
    assert more.sum() + len(trigger) == len(text) - 49
    batch = pa.RecordBatch.from_pydict({"doc": [1], "text_key": [1], "text": [text], "open": [(first << 8 | more).tolist()]})
    sent = sum(len(b) for part in _send_strings(3, 50, 20)([batch]) for b in part["strings"].to_pylist())
    assert sent < 8 * len(text)  # string by string it is 50 bytes for each byte of text

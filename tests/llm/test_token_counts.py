"""Counts after edits equal counts of the edited text."""

from __future__ import annotations

import random

from ragloom.llm.token_counts import TokenTree, segments, token_counts
from ragloom.llm.tokens import byte_encoding, tokenizer_file


def test_random_edits_equal_a_fresh_count():
    encode = byte_encoding(tokenizer_file("byte_bpe_50k.tiktoken")).encode_ordinary
    rng = random.Random(6)
    noise = lambda n: "".join(rng.choice([" ", " ", "  ", "\n", "word", "été", "42", "'s", "!?", " ", "日本", "\t", "x"]) for _ in range(n))
    for size in (0, 1, 30, 3000):
        text = noise(size)
        assert "".join(segments(text)) == text
        tree = TokenTree(text, encode)
        assert tree.tokens == len(encode(text))
        for _ in range(120):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 0, 1, 5, 700]))
            new = noise(rng.choice([0, 0, 1, 4, 300]))
            tree.edit(start, end, new)
            text = text[:start] + new + text[end:]
            assert tree.text == text
            assert tree.tokens == len(encode(text))


def test_mail_addresses_are_masked(spark):
    # Addresses made up for the test.
    texts = [(1, "write to jo.do@mail.example.com or a@b.example today " * 40), (2, None), (3, ""), (None, "no address @ all"), (3, "x")]
    df = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, n_tokens int")
    encode = byte_encoding(tokenizer_file("byte_bpe_50k.tiktoken")).encode_ordinary
    after = lambda t: t.replace("jo.do@mail.example.com", "<email>").replace("a@b.example", "<email>")
    expected = [(i, len(encode(t or "")), (t or "").count("@") if i == 1 else 0, len(encode(after(t or "")))) for i, t in texts]
    assert sorted((tuple(r)[:4] for r in token_counts(df).collect()), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark):
    assert token_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Packing: every token in exactly one place, gapless sequences, little padding."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from ragloom.llm.packing import non_negative_least_squares, pack_documents, plan
from ragloom.llm.tokens import WordTokenizer, tokenizer_file


def test_ids_equal_the_whole_tokenizer():
    path = tokenizer_file("word_bpe_49k.json")
    whole, ours = Tokenizer.from_file(path), WordTokenizer(path)
    rng = random.Random(1)
    characters = [chr(c) for c in range(0x260)] + list("ΣςοσΑ日本語éİ​ 😀ǅŉ")
    texts = ["", "It's 42% o'clock!! l'été ÉCOLE straße", "<|endoftext|> a <|x|>", "\x1c\x85\xa0"] + characters
    texts += [f"a{c}b {c} B{c}" for c in characters]
    texts += ["".join(rng.choice([rng.choice(characters), rng.choice("abC dé'st 1.")]) for _ in range(60)) for _ in range(300)]
    texts += ["".join(rng.choice("abCDé Ñß'strel19!?.,\n\t ") for _ in range(90)) for _ in range(300)]
    for text in texts:
        assert ours.ids([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)

    assert [i.tolist() for i in ours.ids(texts)] == [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_least_squares_finds_an_exact_mixture():
    rng = np.random.default_rng(2)
    a = rng.random((12, 30))
    x = np.where(rng.random(30) < 0.2, rng.random(30), 0)
    found = non_negative_least_squares(a, a @ x)
    assert found.min() >= 0 and np.allclose(a @ found, a @ x, atol=1e-6)


def test_plan_uses_every_token_once():
    rng = np.random.default_rng(4)
    for count in (0, 1, 2, 50, 900):
        lengths = np.minimum(4096, rng.geometric(1 / 700, count))
        seen = [np.zeros(n, int) for n in lengths]
        for sequence in plan(lengths) if count else []:
            total = sum(size for _, _, size in sequence)
            assert total <= 4096 and total & (total - 1) == 0
            for i, first, size in sequence:
                assert size > 0
                seen[i][first:first + size] += 1
        assert all((s == 1).all() for s in seen)


def test_pieces_cover_documents_and_sequences(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 8)))
    texts = {i: " ".join(word() for _ in range(rng.choice([3, 40, 700, 9000]))) for i in range(60)} | {60: None, 61: "", None: "no id"}
    df = spark.createDataFrame([(i, t, 5, 6) for i, t in texts.items()], "doc_id int, text string, start int, sequence_id int").repartition(3)
    pieces = pack_documents(df).collect()
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in texts.items():
        ids = np.array(whole.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert all(n == 4096 or n & (n - 1) == 0 for n in sequences.values())


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0

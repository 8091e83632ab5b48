"""The public tokenizers that corpora are counted and packed with.

The word tokenizer splits a text into pre-tokens by a pattern and encodes each
alone.  Words repeat, so a task encodes each distinct pre-token once and joins
the results; only texts with characters outside the checked range go through
the whole tokenizer.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Distinct pre-tokens remembered by a task before it starts afresh.
CACHE_ENTRIES = 1 << 20
#: How the byte-level vocabulary splits a text before it merges bytes.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker, so that its cache lasts."""
    return WordTokenizer(path)


@lru_cache
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a ``.tiktoken`` rank file."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


class WordTokenizer:
    """Ids of ``word_bpe_49k.json``, equal to the tokenizer's own without special tokens added."""

    _LETTERS, _NUMBERS = "a-zªµºß-öø-ž", "0-9²³¹¼½¾"
    _PIECES = re.compile(rf"[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+")
    #: Beyond Latin letters normalisation may change a text; control characters and special tokens are split differently.
    _OTHER = re.compile(r"[^\t\n\r\x20-\x7e\xa1-įı-ž]|<\|")

    def __init__(self, path: str) -> None:
        self._whole = Tokenizer.from_file(path)
        self._cache: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, np.uint32).tobytes() for e in self._whole.encode_batch_fast(texts, add_special_tokens=False)]

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        plain = [not self._OTHER.search(text) for text in texts]
        pieces = [self._PIECES.findall(text.lower()) if p else [] for text, p in zip(texts, plain)]
        cache = self._cache
        new = set().union(*pieces).difference(cache)
        if len(cache) > CACHE_ENTRIES:
            cache.clear()
            new = set().union(*pieces)
        new = sorted(new)
        cache.update(zip(new, self._encode(new)))
        other = iter(self._encode([text for text, p in zip(texts, plain) if not p]))
        return [np.frombuffer(b"".join(map(cache.__getitem__, some)) if p else next(other), np.uint32) for some, p in zip(pieces, plain)]

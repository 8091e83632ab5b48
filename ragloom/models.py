"""Injected models: embedders and answer generators.

An embedder maps a list of texts to one vector per text and has a ``name``
and a ``dim``.  A generator maps one prompt to a raw reply (JSON text).
Model objects are pickled to the executors, so one client is built per task
and no model state crosses the driver.

``HashingEmbedder`` is a deterministic, offline embedder based on feature
hashing (Weinberger et al., ICML 2009): lower-cased tokens (maximal runs of
Unicode letters and decimal digits) add one to bucket
``int(md5(token)[:8], 16) mod dim``; vectors are scaled to unit length.  A
text without tokens hashes as one token of its whole text, so no vector is
all zero.  It verifies data flow, not retrieval quality.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Sequence

import regex

TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
_TOKENS = regex.compile(TOKEN_PATTERN)


class HashingEmbedder:
    """Offline feature-hashing embedder with a fixed name and dimension."""

    def __init__(self, name: str = "hashing-v1", dim: int = 32):
        if dim <= 0:
            raise ValueError("dim must be positive")
        self.name = name
        self.dim = dim

    def bucket(self, token: str) -> int:
        return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16) % self.dim

    def vector(self, text: str) -> list[float]:
        tokens = _TOKENS.findall((text or "").lower()) or [text or ""]
        counts = [0.0] * self.dim
        for token in tokens:
            counts[self.bucket(token)] += 1.0
        norm = math.sqrt(sum(c * c for c in counts))
        return [c / norm for c in counts]

    def embed(self, texts: Sequence[str]) -> list[list[float]]:
        return [self.vector(t) for t in texts]

    __call__ = embed


class TokenCounts(HashingEmbedder):
    """Token counts per bucket without scaling, so that cosines of them are exact.

    A text without tokens has a zero vector and matches nothing.
    """

    def vector(self, text: str) -> list[float]:
        counts = [0.0] * self.dim
        for token in _TOKENS.findall((text or "").lower()):
            counts[self.bucket(token)] += 1.0
        return counts


class QuotingGenerator:
    """Offline answer model: quotes the first cited source of the prompt.

    Replies in the chat-completion shape; the decision word is 'Conditional'
    when a source is cited and the fixed not-found sentence otherwise.
    """

    def __init__(self, name: str = "quoting-v1"):
        self.name = name

    def __call__(self, prompt: str) -> str:
        source = None
        for line in prompt.splitlines():
            if line.startswith("source_file: "):
                source = line[len("source_file: "):]
                break
        if source is None:
            text = "Not found in the provided policies."
        else:
            text = f"Conditional: see {source}."
        return json.dumps({"choices": [{"message": {"role": "assistant", "content": text}}]})


def embed_adaptive(embed: Callable[[Sequence[str]], list], texts: Sequence[str]) -> list:
    """Embeds ``texts``, splitting a timed-out batch in halves recursively.

    A failure whose lower-cased message contains 'timed out' or 'timeout'
    splits a batch of ``n > 1`` texts at ``n // 2`` and sends the left, then
    the right half the same way, without back-off.  A single text that times
    out, or any other error, propagates.  Vector order follows ``texts``.
    """
    try:
        return list(embed(list(texts)))
    except Exception as exc:
        message = str(exc).lower()
        if len(texts) > 1 and ("timed out" in message or "timeout" in message):
            middle = len(texts) // 2
            return embed_adaptive(embed, texts[:middle]) + embed_adaptive(embed, texts[middle:])
        raise

"""Token counts that follow edits without encoding a document again.

A document is cut into segments of whole pre-tokens, and a binary tree holds
the characters and tokens below each node.  An edit encodes only the segments
it touches, plus a neighbour where the cut between them no longer separates
pre-tokens, and then corrects the sums on the path to the root.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from ragloom.llm.tables import pieces
from ragloom.llm.tokens import byte_encoding, tokenizer_file
from ragloom.session import ship_package

SEGMENT_CHARS = 512
Edit = tuple[int, int, str]


def _separates(before: str, after: str) -> bool:
    """A pre-token always starts at a single space between other characters."""
    return len(after) > 1 and after[0] == " " and not after[1].isspace() and not before[-1].isspace()


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """The text in pieces of about ``size`` characters that a tokenizer can encode alone."""
    found, start, at = [], 0, size
    while (at := text.find(" ", at)) >= 0:
        if _separates(text[at - 1], text[at:at + 2]):
            found.append(text[start:at])
            start, at = at, at + size
        else:
            at += 1
    return [*found, text[start:]]


class TokenTree:
    """Segments of one text under a tree of character and token sums."""

    def __init__(self, text: str, encode: Callable[[str], list[int]]) -> None:
        self._encode = encode
        self._leaves = segments(text)
        self._first = 1 << (len(self._leaves) - 1).bit_length()
        self._chars = [0] * (2 * self._first)
        self._tokens = [0] * (2 * self._first)
        for i, leaf in enumerate(self._leaves):
            self._chars[self._first + i], self._tokens[self._first + i] = len(leaf), len(encode(leaf))
        for node in range(self._first - 1, 0, -1):
            self._sum(node)
        self.encoded_chars = 0

    def _sum(self, node: int) -> None:
        for sums in (self._chars, self._tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def text(self) -> str:
        return "".join(self._leaves)

    def _find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, or ends there, and its first character's place."""
        node, start = 1, 0
        while node < self._first:
            node *= 2
            if at > start + self._chars[node]:
                start += self._chars[node]
                node += 1
        return node - self._first, start

    def _set(self, leaf: int, text: str) -> None:
        self._leaves[leaf] = text
        node = self._first + leaf
        self._chars[node], self._tokens[node] = len(text), len(self._encode(text))
        while node := node // 2:
            self._sum(node)

    def edit(self, start: int, end: int, new: str) -> None:
        """Replaces the characters from ``start`` up to ``end``."""
        (first, offset), (last, _) = self._find(start), self._find(end)
        old = "".join(self._leaves[first:last + 1])
        text = old[:start - offset] + new + old[end - offset:]
        while first and (not text or self._leaves[first - 1] == "" or not _separates(self._leaves[first - 1], text)):
            first -= 1
            text = self._leaves[first] + text
        while last + 1 < len(self._leaves) and (not text or self._leaves[last + 1] == "" or not _separates(text, self._leaves[last + 1])):
            last += 1
            text += self._leaves[last]
        for leaf in range(first + 1, last + 1):
            if self._leaves[leaf]:
                self._set(leaf, "")
        self._set(first, text)
        self.encoded_chars += len(text)


_MAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")


def mask_mail_addresses(text: str) -> list[Edit]:
    """Edits that put ``<email>`` in place of every mail address."""
    return [(m.start(), m.end(), "<email>") for m in _MAIL.finditer(text)] if "@" in text else []


def _count(path: str | None, find_edits: Callable[[str], list[Edit]]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoding(tokenizer_file("byte_bpe_50k.tiktoken", path)).encode_ordinary
        for batch in pieces(batches):
            rows = []
            for text in batch["text"].to_pylist():
                tree = TokenTree(text or "", encode)
                before, edits = tree.tokens, find_edits(text or "")
                for start, end, new in sorted(edits, reverse=True):
                    tree.edit(start, end, new)
                rows.append((before, len(edits), tree.tokens, tree.encoded_chars))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_tokens", "n_edits", "n_tokens_after", "encoded_chars"])
    return run


def token_counts(documents: DataFrame, find_edits: Callable[[str], list[Edit]] = mask_mail_addresses, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document before and after the edits that ``find_edits`` asks for.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    ``find_edits`` gives (start, end, new text) for characters of the text as
    it is, without overlaps.  Returns doc_id, n_tokens, n_edits,
    n_tokens_after and encoded_chars (characters encoded again for the edits),
    one row for each row.  A null or empty text has no tokens.
    """
    ship_package(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _count(tokenizer_dir, find_edits), f"doc_id {kind}, n_tokens long, n_edits long, n_tokens_after long, encoded_chars long")

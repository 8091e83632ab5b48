"""Packing tokenized documents into fixed training windows.

Long documents first give whole windows.  What is left of each document is a
length below the window, and a histogram of these lengths says how they fit
together: shallow combinations (two or three length classes that fill a
window) are enumerated, non-negative least squares finds how often to repeat
each so that the histogram is used up, and the counts are rounded down.  The
documents left over fill the small gaps, cut where a gap ends, and are packed
greedily.

A task solves this for a few million tokens at a time, so memory is bounded
and no document leaves its task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ragloom.llm.tables import pieces
from ragloom.llm.tokens import tokenizer_file, word_tokenizer
from ragloom.session import ship_package

WINDOW = 4096
END_OF_DOCUMENT = 2
#: Length classes per window.
CLASSES = 64
#: Tokens that a task holds before it packs them.
HELD_TOKENS = 1 << 21

_FIELDS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]


def combinations(classes: int = CLASSES) -> np.ndarray:
    """One column for each way to fill a window with two or three lengths: how often each class 1..classes occurs."""
    found = [(a, classes - a) for a in range(1, classes // 2 + 1)]
    found += [(a, b, classes - a - b) for a in range(1, classes) for b in range(a, classes) if classes - a - b >= b]
    columns = np.zeros((classes, len(found)))
    for column, parts in enumerate(found):
        np.add.at(columns[:, column], np.array(parts) - 1, 1)
    return columns


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that brings ``a @ x`` closest to ``b``, by an active set."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[best] = True
        while free.any():
            step = np.zeros_like(x)
            step[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if step[free].min() > 1e-12:
                x = step
                break
            falling = free & (step <= 1e-12)
            drop = x[falling] - step[falling]
            share = np.min(np.divide(x[falling], drop, out=np.zeros_like(drop), where=drop > 0))
            x = x + share * (step - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def plan(lengths: np.ndarray, window: int = WINDOW, classes: int = CLASSES) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, first token, tokens) that hold every token of the given lengths once.

    All lengths are from 1 to ``window``.  Every sequence is full, except that
    the tokens left at the end go to sequences of powers of two.
    """
    class_of = -(-lengths * classes // window)
    members = [list(np.flatnonzero(class_of == c)[::-1]) for c in range(1, classes + 1)]
    sequences = [[int(i)] for i in members[-1]]
    members[-1] = []
    columns = combinations(classes)
    repeats = non_negative_least_squares(columns, np.array([len(m) for m in members], float))
    for column in np.argsort(-repeats, kind="stable"):
        parts = np.repeat(np.arange(classes), columns[:, column].astype(int))
        for _ in range(int(repeats[column] + 1e-6)):
            if any(len(members[c]) < np.count_nonzero(parts == c) for c in parts):
                break
            sequences.append([int(members[c].pop()) for c in parts])
    rest = sorted((int(i) for m in members for i in m), key=lambda i: (-lengths[i], i))
    gaps = [window - int(lengths[s].sum()) for s in sequences]
    missing, spare = sum(gaps), int(lengths[rest].sum())
    while missing > spare:
        missing, spare = missing - gaps.pop(), spare + int(lengths[sequences[-1]].sum())
        rest += sequences.pop()

    source = iter(rest)
    document, used = next(source, None), 0

    def take(tokens: int) -> list[tuple[int, int, int]]:
        nonlocal document, used
        parts = []
        while tokens and document is not None:
            size = min(tokens, int(lengths[document]) - used)
            parts.append((document, used, size))
            tokens, used = tokens - size, used + size
            if used == lengths[document]:
                document, used = next(source, None), 0
        return parts

    out = [[(i, 0, int(lengths[i])) for i in sequence] + take(gap) for sequence, gap in zip(sequences, gaps)]
    left = spare - missing
    out += [take(window) for _ in range(left // window)]
    return out + [take(1 << bit) for bit in reversed(range(window.bit_length())) if left % window >> bit & 1]


def _pack(path: str | None, window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file("word_bpe_49k.json", path))
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held: list[tuple] = []
        tokens = 0

        def batch(ids: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [[] for _ in _FIELDS]
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, ids if k == 0 else pa.int64()) for k, c in enumerate(columns)], _FIELDS)

        def add(sequence: list[tuple]) -> None:
            nonlocal number
            offset = 0
            for doc_id, ids, total, start, first, size in sequence:
                rows.append((doc_id, start + first, size, zlib.crc32(ids[first:first + size].tobytes()), total, number, offset))
                offset += size
            number += 1

        def flush() -> None:
            for sequence in plan(np.array([len(h[1]) for h in held]), window) if held else []:
                add([(*held[i], first, size) for i, first, size in sequence])
            held.clear()

        kind = pa.int64()
        for part in pieces(batches):
            kind = part["doc_id"].type
            for doc_id, ids in zip(part["doc_id"].to_pylist(), tokenizer.ids([text or "" for text in part["text"].to_pylist()])):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                whole = len(ids) // window * window
                for start in range(0, whole, window):
                    add([(doc_id, ids[start:start + window], len(ids), start, 0, window)])
                if whole < len(ids):
                    held.append((doc_id, ids[whole:].copy(), len(ids), whole))
                    tokens += len(ids) - whole
                if tokens >= HELD_TOKENS:
                    flush()
                    tokens = 0
            yield batch(kind)
        flush()
        yield batch(kind)
    return run


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of all documents, laid out in sequences of ``window`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's tokens are the ids of its text and one end mark.  Returns a row
    for each piece: doc_id, start (tokens of the document before it), length,
    ids_crc32 (of the piece's ids as little-endian 32-bit integers), doc_tokens,
    sequence_id and offset (the piece's place in the sequence).

    A null or empty text is the end mark alone.  Rows with a null or repeated
    doc_id are packed like all others.
    """
    ship_package(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        _pack(tokenizer_dir, window), f"doc_id {kind}, " + ", ".join(f"{name} long" for name in _FIELDS[1:]))

"""Vectorised hashing of whole texts inside Arrow tasks.

An Arrow text column is one byte buffer with offsets.  The functions here work
on that buffer at once: a prefix sum of position-weighted byte codes gives the
hash of any byte range, and with it of any word or any run of words, in a few
numpy passes and without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer single text is taken alone.
SLICE_BYTES = 2 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Everything in ASCII but letters and digits, to read words without their punctuation.
MARKS = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: First and last characters of scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = [(0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3021, 0x302F), (0x3031, 0x30FA), (0x30FC, 0x30FF), (0x31F0, 0x31FF),
             (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
#: The punctuation of these scripts.
_WIDE_MARKS = [(0x3000, 0x3004), (0x3008, 0x3020), (0x3030, 0x3030), (0x30FB, 0x30FB), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20), (0xFF3B, 0xFF40), (0xFF5B, 0xFF65)]
_EDGES, _KINDS = (np.array(x) for x in zip((0, 0), *sorted(
    edge for kind, ranges in ((1, _UNSPACED), (2, _WIDE_MARKS)) for low, high in ranges for edge in ((low, kind), (high + 1, 0))
    if edge[1] or not any(low == edge[0] for low, _ in _UNSPACED + _WIDE_MARKS))))
#: An odd base and its inverse modulo 2**64, for position weights.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_weights = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (a bijection, so distinct stays distinct)."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, bytes, offsets) pieces of a text column; a null text is empty.

    A piece holds at most ``size`` bytes, or one longer text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        yield first, last, raw[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_weights[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _weights[k] = np.multiply.accumulate(steps)
    return _weights[0], _weights[1]


class Prefix:
    """Hashes of ranges of a buffer of bytes, or of other 64-bit hashes.

    ``lower`` reads the bytes A-Z as a-z.  Equal ranges have equal hashes;
    different ranges share one with a chance of about 2**-64.
    """

    def __init__(self, data: np.ndarray, lower: bool = False) -> None:
        codes = data if data.dtype == np.uint64 else (_LOWER_CODES if lower else _CODES)[data]
        powers, self._inverse = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * powers[:len(data)], out=self._sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every ``length``-byte window, by start."""
        if len(self._sums) <= length:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:-length]) * self._inverse[:len(self._sums) - length])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each range ``[start, end)``."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


def unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the characters of scripts without spaces begin in UTF-8 text, and where their punctuation does."""
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return lead, lead
    code = (data[lead].astype(np.int64) & 15) << 12 | (data[lead + 1].astype(np.int64) & 63) << 6 | data[lead + 2] & 63
    long = data[lead] >= 0xF0
    code[long] = (code[long] & 0x7FFF) << 6 | data[lead[long] + 3] & 63
    kind = _KINDS[np.searchsorted(_EDGES, code, "right") - 1]
    return lead[kind == 1], lead[kind == 2]


def words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACES, characters: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and each text's first word index with the number of words behind it.

    A word is a run of bytes that ``between`` doesn't flag, by default ASCII
    white space.  With ``characters``, each character of a script without spaces
    between words is a word, and the punctuation of these scripts parts words.
    """
    inside = ~between[data]
    single = np.zeros(0, np.int64)
    if characters:
        single, marks = unspaced(data)
        for k in range(3):
            inside[marks + k] = False
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    after = single + np.where(data[single] >= 0xF0, 4, 3)
    cuts = np.concatenate([offsets[1:-1], single, after])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACES, characters: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every lower-cased word, and each text's first word index."""
    start, end, first = words(data, offsets, between, characters)
    return Prefix(data, lower=True).ranges(start, end), first


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, and each text's first run.

    A text of 1 to n - 1 words gives one run, its whole sequence.
    """
    counts = np.diff(first)
    runs = np.where(counts >= n, counts - n + 1, (counts > 0).astype(np.int64))
    at = np.concatenate([[0], np.cumsum(runs)])
    begin = np.repeat(first[:-1] - at[:-1], runs) + np.arange(at[-1])
    left = np.repeat(first[1:], runs) - begin
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    out = np.zeros(at[-1], np.uint64)
    for k in range(n):
        out = mix(out + np.where(left > k, padded[begin + k], np.uint64(k + 1)))
    return out, at

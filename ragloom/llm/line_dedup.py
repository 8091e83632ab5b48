"""Removing lines that repeat, also with small changes, across all documents.

Lines are compared by their words: letter case, punctuation and spacing don't
count.  Equal lines are taken as one first.  Each of a line's keys is the least
hash of its runs of letters under another order, so two lines share a key as
often as they share runs, and a small edit changes few of them.  Lines that share
a key are candidates, and those whose texts are within the edit distance are
linked.  Each line meets only the one with the most similar letters at first, which
connects most groups of similar lines; then all lines that share a key and aren't
connected yet meet each other, so no link between two groups is missed.  Each
connected group keeps its first occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ragloom.llm.links import connected_components
from ragloom.llm.tables import groups, pieces, shuffle_partitions, stage
from ragloom.llm.texts import MARKS, Prefix, mix, slices, unspaced, words
from ragloom.session import ship_package

#: Lines with fewer words stay, unless they have so many characters of scripts without spaces between words.
LEAST_WORDS, LEAST_CHARACTERS = 3, 8
#: Edits per hundred characters between linked lines.
EDIT_PERCENT = 10
#: Letters in a run, by the least number of letters of a line, and runs that stand for a line.
RUNS, KEYS = {0: 4, 24: 8, 60: 12}, 12
#: Pairs looked at together, and bytes of long lines compared together.
PAIRS, LONG_BYTES = 1 << 20, 1 << 25


_SEEDS = mix(np.arange(1, KEYS + 1, dtype=np.uint64)) | np.uint64(1)


def line_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """KEYS numbers for each range of bytes, each the least hash of its runs of letters.

    Letters are read without case and without the marks between them; every
    range has a letter.  Ranges near a border of ``RUNS`` take part in both of
    its run lengths, so that an edited copy beyond the border still meets them.
    """
    letters = np.concatenate([[0], np.cumsum(~MARKS[data])])
    first, sizes = letters[start], letters[end] - letters[start]
    text = Prefix(np.append(data[~MARKS[data]], np.zeros(max(RUNS.values()), np.uint8)), lower=True)
    keys = np.zeros((KEYS, len(start)), np.uint64)
    borders = [*RUNS, np.inf]
    for low, high in zip(borders, borders[1:]):
        lines = np.flatnonzero((sizes >= low) & (sizes < high * (1 + EDIT_PERCENT / 90)))
        if not len(lines):
            continue
        run = RUNS[low]
        counts = np.maximum(1, sizes[lines] - run + 1)
        at = np.cumsum(counts) - counts
        runs = text.windows(run)[np.repeat(first[lines] - at, counts) + np.arange(counts.sum())]
        for number, seed in enumerate(_SEEDS):
            least = mix(np.minimum.reduceat((runs ^ seed) * seed, at) + np.uint64(number))
            shared = (sizes[lines] < low * (1 + EDIT_PERCENT / 90)) if low else np.zeros(len(lines), bool)
            # Odd keys of a line just above a border come from the shorter runs, which it took part in before.
            new = ~shared | (number % 2 == 0)
            keys[number][lines[new]] = least[new]
    return (keys >> np.uint64(32)).astype(np.uint32).T


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, key = np.asarray(batch["doc"]), np.asarray(batch["text_key"])
        for a, _, data, offsets in slices(batch["text"], 1 << 19):
            breaks = np.flatnonzero(data == 10) + 1
            edges = np.unique(np.concatenate([offsets, breaks]))
            start, end, first = words(data, edges, MARKS)
            text = np.searchsorted(offsets, edges[:-1], "right") - 1
            number = np.arange(len(text)) - np.searchsorted(edges, offsets)[text]
            characters = np.diff(np.searchsorted(unspaced(data)[0], edges))
            long_enough = np.flatnonzero((np.diff(first) >= LEAST_WORDS) | (characters >= LEAST_CHARACTERS))
            if not len(long_enough):
                continue
            hashes = Prefix(data, lower=True).ranges(start, end)
            keys = line_keys(data, edges[long_enough], edges[long_enough + 1])
            lines = pa.Array.from_buffers(pa.string(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[a + text[long_enough]]), pa.array(key[a + text[long_enough]]), pa.array(number[long_enough]),
                pa.array(Prefix(hashes).ranges(first[long_enough], first[long_enough + 1]).view(np.int64)), lines.take(pa.array(long_enough)),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * KEYS), len(keys), [None, pa.py_buffer(np.ascontiguousarray(keys))]).cast(pa.binary()),
                pc.binary_length(pc.utf8_trim_whitespace(lines.take(pa.array(long_enough)))).cast(pa.int64()),
            ], ["doc", "text_key", "line", "node", "words", "keys", "size"])


_ENTRY = np.dtype([("key", np.uint32), ("size", np.uint32), ("node", np.int64), ("number", np.uint8)])
#: A line that knows its connected group, and how often it has each kind of letter.
_MEMBER = np.dtype([("key", np.uint32), ("size", np.uint32), ("node", np.int64), ("root", np.int64), ("letters", np.uint8, 32)])
_KINDS = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])


def _deal(parts: int, entry: np.dtype):
    """Sends each key of a line that others may share, with what ``entry`` asks for, to the task that holds the key."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.arange(KEYS)
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["keys"].to_pylist()), np.uint32).reshape(-1, KEYS)
            row, number = np.nonzero(np.asarray(batch["shared"])[:, None] >> numbers & 1)
            # The number of a key belongs to it: equal hashes of different numbers mean nothing.
            target = (mix(keys[row, number].astype(np.uint64) + (number.astype(np.uint64) << np.uint64(32))) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(target, kind="stable")
            row, number = row[order], number[order]
            entries = np.zeros(len(row), entry)
            entries["key"] = keys[row, number]
            for name in entry.names[1:]:
                if name == "number":
                    entries[name] = number
                elif name == "letters":
                    entries[name] = np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(-1, 32)[row]
                else:
                    entries[name] = np.asarray(batch[name])[row]
            ends = np.cumsum(np.bincount(target, minlength=parts))
            filled = np.flatnonzero(np.diff(ends, prepend=0))
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array([entries[(ends[p - 1] if p else 0):ends[p]].tobytes() for p in filled], pa.binary())], ["part", "entries"])
    return run


def shared_keys(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines that share a key with another line of similar length, and a number with a bit for each such key."""
    entries = entries[np.lexsort((entries["node"], entries["size"], entries["key"]))]
    keys, sizes, nodes = entries["key"], entries["size"].astype(np.int64), entries["node"]
    new = np.append(True, (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1]))[:len(keys)]
    keys, sizes, nodes, numbers = keys[new], sizes[new], nodes[new], entries["number"][new]
    pair = (keys[1:] == keys[:-1]) & (100 * (sizes[1:] - sizes[:-1]) <= EDIT_PERCENT * sizes[1:])
    shared = np.append(pair, False)[:len(keys)] | np.append(False, pair)[:len(keys)]
    return nodes[shared], 1 << numbers[shared].astype(np.int64)


def open_pairs(members: np.ndarray, nearest: bool) -> Iterator[np.ndarray]:
    """All pairs of lines that share a key, aren't connected yet and may be within the edit distance.

    Each edit changes the counts of two kinds of letters at most, so lines whose
    counts differ by more can't be.  With ``nearest`` each line meets only the
    longer one whose counts are most like its own.
    """
    members = members[np.lexsort((members["node"], members["size"], members["key"]))]
    first = np.flatnonzero(np.diff(members["key"].astype(np.int64), prepend=-1))
    if len(first):
        mixed = np.minimum.reduceat(members["root"], first) < np.maximum.reduceat(members["root"], first)
        members = members[np.repeat(mixed, np.diff(first, append=len(members)))]
    sizes, roots, letters = members["size"].astype(np.int64), np.ascontiguousarray(members["root"]), members["letters"].astype(np.int16)
    places = members["key"].astype(np.uint64) << np.uint64(32)
    last = np.searchsorted(places | sizes.astype(np.uint64), places | (sizes * 100 // (100 - EDIT_PERCENT)).astype(np.uint64), "right")
    counts = last - np.arange(len(members)) - 1
    total = np.cumsum(counts)
    cuts = np.unique([0, *np.searchsorted(total, np.arange(PAIRS, total[-1] if len(total) else 0, PAIRS)), len(members)])
    for low, high in zip(cuts, cuts[1:]):
        some = counts[low:high]
        a = np.repeat(np.arange(low, high), some)
        b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(some) - some, some)
        apart = roots[a] != roots[b]
        a, b = a[apart], b[apart]
        distance = np.zeros(len(a), np.int64)
        for at in range(0, len(a), 1 << 16):
            change = letters[a[at:at + (1 << 16)]] - letters[b[at:at + (1 << 16)]]
            more, all_ = np.maximum(change, 0).sum(1), change.sum(1)
            distance[at:at + (1 << 16)] = np.maximum(more, more - all_)
        near = distance <= sizes[b] * EDIT_PERCENT // 100
        a, b, distance = a[near], b[near], distance[near]
        if nearest:
            order = np.lexsort((distance, a))
            a, b = a[order], b[order]
            least = np.flatnonzero(np.diff(a, prepend=-1))
            a, b = a[least], b[least]
        yield np.unique(np.sort(np.stack([members["node"][a], members["node"][b]]), 0), axis=1)


def _share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, table in groups(batches, "part"):
        nodes, shared = shared_keys(np.frombuffer(b"".join(table["entries"].to_pylist()), _ENTRY))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(shared)], ["node", "shared"])


def _meet(nearest: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table in groups(batches, "part"):
            for a, b in open_pairs(np.frombuffer(b"".join(table["entries"].to_pylist()), _MEMBER), nearest):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
    return run


def _compared(text: str) -> bytes:
    return text.strip().lower().encode()


def _letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the length of each line as it is compared, and its counts of the kinds of letters up to 255, in place of its text."""
    for batch in pieces(batches, 4_096):
        texts = [_compared(t) for t in batch["words"].to_pylist()]
        sizes = np.array([len(t) for t in texts], np.int64)
        kinds = _KINDS[np.frombuffer(b"".join(texts), np.uint8)] + np.repeat(np.arange(len(texts)) * 32, sizes)
        counts = np.bincount(kinds, minlength=32 * len(texts)).clip(max=255).astype(np.uint8).reshape(-1, 32)
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("node", "keys", "shared")), pa.array(sizes), pa.array([c.tobytes() for c in counts], pa.binary())],
                                         ["node", "keys", "shared", "size", "letters"])


def within(pairs: list[tuple[bytes, bytes]], limits: np.ndarray) -> np.ndarray:
    """Whether the edit distance of each pair of UTF-8 strings is at most its limit.

    All pairs are computed side by side, a diagonal band of each table at a
    time.  The band starts narrow and doubles for the pairs that need it.
    """
    result, open_ = np.zeros(len(pairs), bool), np.arange(len(pairs))
    trimmed = []
    for a, b in pairs:
        size = min(len(a), len(b))
        differ = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
        head = int(differ[0]) if len(differ) else size
        a, b = a[head:], b[head:]
        size = min(len(a), len(b))
        differ = np.flatnonzero(np.frombuffer(a, np.uint8, size, len(a) - size)[::-1] != np.frombuffer(b, np.uint8, size, len(b) - size)[::-1])
        tail = int(differ[0]) if len(differ) else size
        trimmed.append(tuple(sorted((a[:len(a) - tail], b[:len(b) - tail]), key=len)))
    lengths = np.array([(len(a), len(b)) for a, b in trimmed]).reshape(-1, 2)
    width = 1
    while len(open_):
        band = 32 * width - 1
        distance = _banded([trimmed[i] for i in open_], lengths[open_], limits[open_], width)
        done = distance <= np.minimum(band, limits[open_])
        result[open_[done]] = True
        open_ = open_[~done & (limits[open_] > band)]
        width *= 2
    return result


def _banded(pairs: list[tuple[bytes, bytes]], lengths: np.ndarray, limits: np.ndarray, width: int) -> np.ndarray:
    """Edit distances up to ``32 * width - 1`` and the pair's limit; larger ones come out larger than one of them.

    A column of a table is kept as the places where it rises and falls by one,
    in ``width`` words of 64 bits, so a step handles 64 cells of each pair at once
    (Myers 1999; the band after Hyyrö 2003).
    """
    bits, band = 64 * width, 32 * width - 1
    found = np.where(lengths[:, 0] == 0, lengths[:, 1], band + 1)
    open_ = (lengths[:, 0] > 0) & (lengths[:, 1] - lengths[:, 0] <= np.minimum(band, limits))
    order = np.flatnonzero(open_)[np.argsort(lengths[open_, 0], kind="stable")]
    one, top = np.uint64(1), np.uint64(63)
    # At most 1,024 pairs and 16 MB of text at a time.
    fitting = np.maximum(1, np.minimum(1024, (1 << 24) // (lengths[order, 0] + bits)))
    at = 0
    while at < len(order):
        some = order[at:at + fitting[min(at + fitting[at], len(order)) - 1]]
        at += len(some)
        ends, gaps = lengths[some, 0], lengths[some, 1] - lengths[some, 0]
        # Two bytes that UTF-8 never uses fill the ends, so that they match nothing.
        short, long = np.full((len(some), int(ends[-1])), 254, np.uint8), np.full((len(some), int(ends[-1]) + bits), 255, np.uint8)
        for row, i in enumerate(some):
            short[row, :len(pairs[i][0])] = np.frombuffer(pairs[i][0], np.uint8)
            long[row, bits // 2:bits // 2 + len(pairs[i][1])] = np.frombuffer(pairs[i][1], np.uint8)
        # The cells of a column between the end of the longer string and the border of the band.
        places = np.arange(bits)
        beyond = np.packbits((places >= gaps[:, None] + bits // 2) & (places < bits - 1), axis=1, bitorder="little").view(np.uint64).T
        up = np.repeat(np.packbits(places >= bits // 2, bitorder="little").view(np.uint64)[:, None], len(some), 1)
        down = np.zeros_like(up)
        border = np.full(len(some), band)
        first = 0
        while first < ends[-1]:
            step = max(1, min(64, (1 << 22) // (bits * len(some))))
            part = short[:, first:first + step]
            windows = np.lib.stride_tricks.sliding_window_view(long[:, first:first + part.shape[1] + bits - 1], bits, axis=1)
            equal = np.packbits(windows == part[:, :, None], axis=2, bitorder="little").view(np.uint64)
            ending = np.searchsorted(ends, np.arange(first + 1, first + part.shape[1] + 2)).tolist()
            for match, start, stop in zip(np.ascontiguousarray(equal.transpose(1, 2, 0)), ending, ending[1:]):
                total = (match & up) + up
                carry = (total < up)[:-1]
                while width > 1 and carry.any():
                    total[1:] += carry
                    carry[1:], carry[:1] = (carry & (total[1:] == 0))[:-1], False
                diagonal = (total ^ up) | match | down
                rises, falls = down | ~(diagonal | up), diagonal & up
                border += (diagonal[-1] >> top) == 0
                moved = diagonal >> one
                moved[:-1] |= diagonal[1:] << top
                up, down = falls | ~(moved | rises), moved & rises
                if start < stop:
                    cells = beyond[:, start:stop]
                    change = [np.bitwise_count(side[:, start:stop] & cells).sum(0, dtype=np.int64) for side in (up, down)]
                    found[some[start:stop]] = border[start:stop] - change[0] + change[1]
            # The border never falls, and the result is less by the cells beyond the string's end at most.
            first += step
            alive = (ends > first) & (border <= np.minimum(limits[some], band) + band - gaps)
            if not alive.any():
                break
            if alive.sum() < 0.8 * len(alive):
                some, ends, gaps, border, short, long = (x[alive] for x in (some, ends, gaps, border, short, long))
                up, down, beyond = up[:, alive], down[:, alive], beyond[:, alive]
    return found


def _verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A comparison takes as many steps as its longest line has bytes, so long lines wait for each other.
    held, size = [], 0

    def linked(pairs: list[tuple]) -> pa.RecordBatch:
        kept = np.flatnonzero(within([p[2:4] for p in pairs], np.array([p[4] for p in pairs], np.int64)))
        return pa.RecordBatch.from_arrays([pa.array([pairs[i][side] for i in kept], pa.int64()) for side in (0, 1)], ["a", "b"])

    for batch in pieces(batches, 4_096):
        texts = [[_compared(t) for t in batch[c].to_pylist()] for c in ("words_a", "words_b")]
        lengths = np.array([list(map(len, side)) for side in texts])
        limits = lengths.max(0) * EDIT_PERCENT // 100
        # An edit changes two of the counts of single bytes at most, so most unlike pairs end here.
        counts = []
        for side, sizes in zip(texts, lengths):
            letters = np.frombuffer(b"".join(side), np.uint8).astype(np.int64)
            counts.append(np.bincount(np.repeat(np.arange(len(side)), sizes) * 256 + letters, minlength=256 * len(side)).reshape(-1, 256).astype(np.int32))
        likely = np.flatnonzero(np.maximum(counts[0] - counts[1], 0).sum(1).clip(np.maximum(counts[1] - counts[0], 0).sum(1)) <= limits)
        a, b = (batch[c].to_pylist() for c in "ab")
        pairs = [(a[i], b[i], texts[0][i], texts[1][i], limits[i]) for i in likely]
        yield linked([p for p in pairs if p[4] < 64])
        long = [p for p in pairs if p[4] >= 64]
        held += long
        size += sum(len(p[2]) + len(p[3]) for p in long)
        if size > LONG_BYTES:
            yield linked(held)
            held, size = [], 0
    if held:
        yield linked(held)


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts, removed = [], []
        for text, gone in zip(batch["text"].to_pylist(), batch["_repeated"].to_pylist()):
            if gone:
                numbers = set(gone)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in numbers)
            texts.append(text)
            removed.append(len(set(gone or ())))
        names = batch.schema.names[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch[n] for n in names] + [pa.array(removed, pa.int64())], [*names, "removed_lines"])


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and ``removed_lines``, their number.

    ``documents`` needs ``doc_id`` and ``text``; all columns stay, except that
    an earlier ``removed_lines`` is replaced.  Of each group of similar lines
    the one in the smallest doc_id stays, and there the uppermost.  A null
    doc_id counts as larger than all others.

    Lines of fewer than three words stay, or of fewer than eight characters in
    scripts without spaces between words, as do null and empty texts.  A text
    may become empty; its row stays.  Rows repeated whole count as one.
    """
    ship_package(documents.sparkSession)
    identity = [F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"), F.xxhash64("text").alias("text_key")]
    lines = stage(documents.where("text is not null").select(*identity, "text").mapInArrow(
        _lines, "doc long, text_key long, line long, node long, words string, keys binary, size long"), "lines")
    parts = shuffle_partitions(documents.sparkSession)

    def dealt(members: DataFrame, entry: np.dtype) -> DataFrame:
        return members.mapInArrow(_deal(parts, entry), "part long, entries binary").repartition(parts, "part").sortWithinPartitions("part")

    # Written, so that Spark knows the sizes and shuffles the lines only where a table is too large to broadcast.
    wanted = stage(dealt(lines.select("node", "keys", "size", F.lit(2**KEYS - 1).cast("long").alias("shared")), _ENTRY)
                   .mapInArrow(_share, "node long, shared long").groupBy("node").agg(F.bit_or("shared").alias("shared")), "wanted")
    # Equal lines may differ in punctuation; the least text stands for all of them.
    members = stage(lines.select("node", "words", "keys").join(wanted, "node").groupBy("node").agg(F.min("words").alias("words"), F.first("keys").alias("keys"), F.first("shared").alias("shared"))
                    .mapInArrow(_letters, "node long, keys binary, shared long, size long, letters binary"), "members")
    most = max(PAIRS, members.count()) // 2
    links = members.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    roots = None
    for nearest in (True, True, False):
        placed = members.withColumn("root", F.col("node")) if roots is None else members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        pairs = stage(dealt(placed, _MEMBER).mapInArrow(_meet(nearest), "a long, b long").distinct(), "pairs")
        # Each pair carries its texts, so many pairs are compared in turns: together they could take far more room than the lines.
        turns = math.ceil(pairs.count() / most)
        for turn in range(turns):
            some = pairs.where(F.pmod(F.xxhash64("a"), F.lit(turns)) == turn)
            met = stage(some.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "met")
            texts = stage(lines.select("node", "words").join(met, "node", "left_semi").groupBy("node").agg(F.min("words").alias("words")), "texts")
            a, b = (texts.select(F.col("node").alias(n), F.col("words").alias(f"words_{n}")) for n in "ab")
            links = links.union(stage(some.join(a, "a").join(b, "b").mapInArrow(_verify, "a long, b long"), "links"))
        roots = connected_components(links)

    placed = lines.select("doc", "text_key", "line", "node").join(roots, "node", "left").select("doc", "text_key", "line", F.coalesce("root", "node").alias("root"))
    kept = placed.groupBy("root").agg(F.min(F.struct("doc", "text_key", "line")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    repeated = (placed.join(kept, "root").where(F.struct("doc", "text_key", "line") != F.col("kept"))
                .groupBy("doc", "text_key").agg(F.collect_list("line").alias("_repeated")))
    names = [c for c in documents.columns if c != "removed_lines"]
    keyed = documents.select(*names, *(c.alias(f"_{n}") for c, n in zip(identity, ("doc", "text_key"))))
    found = repeated.withColumnsRenamed({"doc": "_doc", "text_key": "_text_key"})
    schema = StructType([*documents.select(*names).schema, StructField("removed_lines", LongType())])
    return keyed.join(found, ["_doc", "_text_key"], "left").select(*names, "_repeated").mapInArrow(_without, schema)

"""Removing text that an earlier document already holds, byte for byte.

Prefix-free parsing keeps the work in proportion to what is new in a corpus.
A rolling hash over ``window`` bytes marks triggers: a window is one when its
hash is the least among neighbours, so that every string of ``length`` bytes
holds a trigger, and equal strings hold the same one.  Triggers cut the texts
into overlapping phrases (a trigger with the bytes of all strings that belong
to it).

1. The parse: each phrase is a pair of hashes, trigger and whole phrase.
   A phrase that a smaller document holds too is repeated text.  A phrase
   whose trigger occurs nowhere else is new text.  Neither is looked at again.
2. The dictionary: what remains are different phrases around one trigger, a
   few per cent of a corpus.  Their bytes are sent once; the task that gets
   them sorts their suffixes, cut to ``length`` bytes.  In that order equal
   strings stand together and the smallest document of each run owns the string.

Both steps send packed arrays between tasks, dealt by hash.  A task drops what
it can settle itself before it sends anything, so text that stands in a third
of all documents reaches its task once per sender.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ragloom.llm.tables import groups, lists, packed, shuffle_partitions, stage, unpack
from ragloom.llm.texts import Prefix, mix, slices

LENGTH = 50
WINDOW = 20
#: Phrases that one task gathers before it sends them.
FLUSH = 1 << 20
_SENT = {"trigger": np.uint64, "phrase": np.uint64, "doc": np.int64, "text_key": np.int64, "span": np.int64}
_STRINGS = {"strings": np.uint8, "doc": np.int64, "text_key": np.int64, "span": np.int64, "place": np.uint8}
_SPANS = "doc long, text_key long, repeated array<long>, open array<long>"
_REPLY = {"doc": np.int64, "text_key": np.int64, "span": np.int64, "repeated": bool}


def phrases(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, window: int = WINDOW) -> tuple[np.ndarray, ...]:
    """Trigger hash, phrase hash, text index, first string start and number of further starts of each phrase."""
    none = tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    n = len(data) - length + 1
    if n < 1:
        return none
    prefix = Prefix(data)
    hashes = prefix.windows(window)
    bits = np.uint64(max(1, len(hashes).bit_length()))
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    wide, step = length - window + 1, 1
    while step * 2 <= wide:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = np.minimum(least[:n], least[wide - step:wide - step + n])
    starts = np.flatnonzero(np.arange(n) + length <= np.repeat(offsets[1:], np.diff(offsets))[:n])
    if not len(starts):
        return none
    trigger = (least[starts] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    cut = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    first, last, trigger = starts[cut], starts[np.append(cut[1:], len(starts)) - 1], trigger[cut]
    text = np.searchsorted(offsets, first, "right") - 1
    return hashes[trigger], prefix.ranges(first, last + length) ^ mix((trigger - first).astype(np.uint64)), text, first - offsets[text], last - first


def settle(trigger: np.ndarray, phrase: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(repeated, open) flags: a smaller document holds the same phrase; or another one holds a different phrase around the trigger."""
    if not len(trigger):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.lexsort((doc, phrase, trigger))
    t, p, d = trigger[order], phrase[order], doc[order]
    new_trigger = np.append(True, t[1:] != t[:-1])
    new_phrase = new_trigger | np.append(True, p[1:] != p[:-1])
    owner = d[np.flatnonzero(new_phrase)][np.cumsum(new_phrase) - 1]
    at, group = np.flatnonzero(new_trigger), np.cumsum(new_trigger) - 1
    several = (np.add.reduceat(new_phrase.astype(np.int64), at) > 1) & (np.minimum.reduceat(d, at) < np.maximum.reduceat(d, at))
    repeated, open_ = np.empty(len(t), bool), np.empty(len(t), bool)
    repeated[order] = d > owner
    open_[order] = several[group] & (d == owner)
    return repeated, open_


def _parse(buckets: int, length: int, window: int):
    def send(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        values = dict(zip(_SENT, map(np.concatenate, zip(*parts))))
        known, _ = settle(values["trigger"], values["phrase"], values["doc"])
        bucket = (values["trigger"] % np.uint64(buckets)).astype(np.int64)
        for settled in (True, False):
            rows = np.flatnonzero(known == settled)
            rows = rows[np.argsort(bucket[rows], kind="stable")]
            cuts = np.searchsorted(bucket[rows], np.arange(buckets + 1))
            kept = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
            names = ["doc", "text_key", "span"] if settled else list(_SENT)
            for at in range(0, len(kept), 64):
                some = kept[at:at + 64]
                blobs = [pa.array([packed(values[k][rows[cuts[b]:cuts[b + 1]]]) if k in names else b"" for b in some], pa.binary()) for k in _SENT]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array([settled] * len(some)), *blobs], ["bucket", "settled", *_SENT])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        held = 0
        for batch in batches:
            doc, key = np.asarray(batch["doc"]), np.asarray(batch["text_key"])
            for a, _, data, offsets in slices(batch["text"], 1 << 19):
                trigger, phrase, text, first, more = phrases(data, offsets, length, window)
                parts.append((trigger, phrase, doc[a + text], key[a + text], first << 8 | more))
                held += len(trigger)
                if held >= FLUSH:
                    yield from send(parts)
                    parts, held = [], 0
        if held:
            yield from send(parts)
    return run


def _reply(buckets: int, *values: np.ndarray) -> pa.RecordBatch:
    """What a task found out, packed for the tasks that gather it by text."""
    home = (mix(values[0].view(np.uint64) ^ values[1].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    cuts = np.searchsorted(home[order], np.arange(buckets + 1))
    kept = np.flatnonzero(np.diff(cuts))
    blobs = [pa.array([packed(v[order[cuts[b]:cuts[b + 1]]]) for b in kept], pa.binary()) for v in values]
    return pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), *blobs], ["home", *_REPLY])


def _by_text(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, with its repeated and its open spans."""
    for _, table in groups(batches, "home"):
        doc, key, span, repeated = (unpack(table, name, kind) for name, kind in _REPLY.items())
        order = np.lexsort((span, key, doc))
        doc, key, span, repeated = doc[order], key[order], span[order], repeated[order]
        new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (key[1:] != key[:-1])))
        ends = np.append(new, len(doc))
        columns = [lists(span[which], np.append(0, np.cumsum(which))[ends]) for which in (repeated, ~repeated)]
        yield pa.RecordBatch.from_arrays([pa.array(doc[new]), pa.array(key[new]), *columns], ["doc", "text_key", "repeated", "open"])


def _gathered(sent: DataFrame, match, buckets: int) -> DataFrame:
    """Runs ``match`` on each bucket of ``sent`` and brings its replies together by text."""
    replies = sent.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(match, "home int, " + ", ".join(f"{k} binary" for k in _REPLY))
    return replies.repartition(buckets, "home").sortWithinPartitions("home").mapInArrow(_by_text, _SPANS)


def _match_phrases(buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table in groups(batches, "bucket"):
            settled = [unpack(table.filter(table["settled"]), k, np.int64) for k in ("doc", "text_key", "span")]
            asked = table.filter(pc.invert(table["settled"]))
            trigger, phrase, doc, key, span = (unpack(asked, k, t) for k, t in _SENT.items())
            repeated, open_ = settle(trigger, phrase, doc)
            told = repeated | open_
            yield _reply(buckets, *(np.concatenate([x, y[told]]) for x, y in zip(settled, (doc, key, span))), np.append(np.ones(len(settled[0]), bool), repeated[told]))
    return run


def _owners(strings: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """True where a smaller document holds the same string: the strings are sorted, equal ones stand together."""
    if not len(strings):
        return np.zeros(0, bool)
    order = np.argsort(doc, kind="stable")
    order = order[np.argsort(strings[order], kind="stable")]
    s, d = strings[order], doc[order]
    new = np.append(True, s[1:] != s[:-1])
    out = np.empty(len(s), bool)
    out[order] = d > d[np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def _send_strings(buckets: int, length: int, window: int):
    """Sends the bytes of open phrases once, not string by string.

    Equal strings hold their trigger at the same place.  Up to ``step`` strings of
    a phrase, next to each other, go together; they are dealt by the bytes that all
    strings at these places share, so equal strings reach the same task.
    """
    step = (length - window + 2) // 2

    def send(parts: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        bucket, doc, key, span, place, flat = map(np.concatenate, zip(*parts))
        sizes = (span & 255) + length
        at = np.cumsum(sizes) - sizes
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cuts)):
            rows = order[cuts[b]:cuts[b + 1]]
            values = (flat[_ranges(at[rows], sizes[rows])], doc[rows], key[rows], span[rows], place[rows])
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), *(pa.array([packed(v)], pa.binary()) for v in values)], ["bucket", *_STRINGS])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[tuple[np.ndarray, ...]] = []
        held = 0
        for batch in batches:
            docs, keys = np.asarray(batch["doc"]), np.asarray(batch["text_key"])
            for a, b, data, offsets in slices(batch["text"], 1 << 19):
                spans = batch["open"].slice(a, b - a)
                span = spans.flatten().to_numpy(zero_copy_only=False)
                text = np.repeat(np.arange(b - a), spans.value_lengths().to_numpy(zero_copy_only=False))
                first, more = offsets[text] + (span >> 8), span & 255
                prefix = Prefix(data)
                far = np.argmin(prefix.windows(window)[first[:, None] + np.arange(length - window + 1)], axis=1)
                for group in range((length - window) // step + 1):
                    # Strings of this group start at most ``high`` and at least ``low`` bytes before the trigger.
                    high, low = np.minimum(far, group * step + step - 1), np.maximum(far - more, group * step)
                    some = np.flatnonzero(high >= low)
                    trigger, high, low = (first + far)[some], high[some], low[some]
                    core = trigger - group * step
                    bucket = (prefix.ranges(core, core + length - step + 1) % np.uint64(buckets)).astype(np.int64)
                    row, start = text[some], trigger - high
                    flat = data[_ranges(start, high - low + length)]
                    parts.append((bucket, docs[a + row], keys[a + row], (start - offsets[row]) << 8 | (high - low), high.astype(np.uint8), flat))
                    held += len(flat)
                if held >= 16 * FLUSH:
                    yield from send(parts)
                    parts, held = [], 0
        if held:
            yield from send(parts)
    return run


def _ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + size)`` in a row."""
    return np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _match_strings(buckets: int, length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table in groups(batches, "bucket"):
            flat, doc, key, span, place = (unpack(table, k, t) for k, t in _STRINGS.items())
            more, place = span & 255, place.astype(np.int64)
            at = np.cumsum(more + length) - more - length
            strings = np.lib.stride_tricks.sliding_window_view(flat, length)
            told = []
            # One place of the trigger after the other: only strings that agree in it can be equal.
            for far in range(int((place - more).min()), int(place.max()) + 1):
                some = np.flatnonzero((far <= place) & (far >= place - more))
                step = place[some] - far
                held = _owners(np.ascontiguousarray(strings[at[some] + step]).view(f"S{length}").reshape(-1), doc[some])
                told.append((doc[some][held], key[some][held], ((span[some] >> 8) + step)[held] << 8))
            doc, key, span = map(np.concatenate, zip(*told))
            yield _reply(buckets, doc, key, span, np.ones(len(doc), bool))
    return run


def _cut(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_bytes, n_removed, spans, digests = [], [], [], []
            for text, repeated in zip(batch["text"], batch["repeated"]):
                raw = text.as_buffer()
                data = np.frombuffer(raw, np.uint8)
                covered = np.zeros(0, np.int64)
                if repeated.is_valid and len(repeated):
                    span = np.sort(np.asarray(repeated.values))
                    start, end = span >> 8, (span >> 8) + (span & 255) + length
                    reach = np.maximum.accumulate(end)
                    new = np.append(True, start[1:] > reach[:-1])
                    start, end = start[new], reach[np.append(np.flatnonzero(new)[1:], len(reach)) - 1]
                    covered = np.stack([start, end], 1)
                    keep = np.ones(len(data), bool)
                    for a, b in covered:
                        keep[a:b] = False
                    raw = data[keep].tobytes()
                n_bytes.append(len(data))
                n_removed.append(len(data) - len(raw))
                spans.append(covered.reshape(-1, 2).tolist())
                digests.append(hashlib.sha256(raw).hexdigest())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                pa.array([len(s) for s in spans], pa.int64()), pa.array(digests, pa.string()),
                pa.array(spans, pa.list_(pa.list_(pa.int64()))),
            ], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])
    return run


def remove_repeated_text(documents: DataFrame, length: int = LENGTH, window: int = WINDOW) -> DataFrame:
    """Each document's bytes that no earlier document's strings of ``length`` bytes cover.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the remaining
    bytes) and spans (removed byte ranges as [start, end)), a row for each row.

    A null text is empty.  Texts shorter than ``length`` keep everything.
    Strings repeated within one document, or between rows of the same doc_id,
    stay.  A null doc_id counts as larger than all others.
    """
    spark = documents.sparkSession
    buckets = shuffle_partitions(spark)
    docs = documents.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_key"))
    long_enough = docs.where(F.octet_length("text") >= length)
    sent = long_enough.select("doc", "text_key", "text").mapInArrow(
        _parse(buckets, length, window), "bucket int, settled boolean, " + ", ".join(f"{k} binary" for k in _SENT))
    parsed = stage(_gathered(sent, _match_phrases(buckets), buckets), "phrases")

    open_spans = parsed.where(F.size("open") > 0).select("doc", "text_key", "open")
    strings = long_enough.join(open_spans, ["doc", "text_key"]).select("doc", "text_key", "text", "open").mapInArrow(
        _send_strings(buckets, length, window), "bucket int, " + ", ".join(f"{k} binary" for k in _STRINGS))
    matched = stage(_gathered(strings, _match_strings(buckets, length), buckets), "strings")

    repeated = parsed.where(F.size("repeated") > 0).union(matched).groupBy("doc", "text_key").agg(F.flatten(F.collect_list("repeated")).alias("repeated"))
    return docs.join(repeated, ["doc", "text_key"], "left").select("doc_id", "text", "repeated").mapInArrow(
        _cut(length), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<array<long>>")

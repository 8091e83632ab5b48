"""Near-duplicate documents by MinHash with tensored banding.

A table key usually joins several minhashes, and many tables need many
minhashes.  Here two small collections of bands are hashed once, and every
pair of one band from each forms a key: 2 x 9 bands give 81 tables.  Two
documents of similarity 0.8 share a key with a chance of 0.9998.

Documents with the same shingles are taken as one first.  Candidates are then
compared on their full shingle sets, see :mod:`ragloom.llm.links`.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ragloom.llm.links import link_groups
from ragloom.llm.tables import lists, stage
from ragloom.llm.texts import mix, shingle_hashes, slices, word_hashes
from ragloom.session import ship_package

#: Of 32 minhashes, how many may differ more than expected at the asked similarity, in standard deviations; one link in 100,000 differs in more.
DEVIATIONS = 4.6
#: Bands in each of the two collections, and minhashes in a band.
BANDS, DEPTH = 9, 2
PERCENT = 80

_SEEDS = mix(np.arange(1, 2 * BANDS * DEPTH + 1, dtype=np.uint64))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each text, one after the other, and where each text's begin."""
    hashes, first = shingle_hashes(*word_hashes(data, offsets), words)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    order = np.lexsort((hashes, text))
    hashes = hashes[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])) if len(text) else np.zeros(0, bool)
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def table_keys(shingles: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The BANDS x BANDS keys of each non-empty set, and two bits of each of its first 32 minhashes."""
    bands, bits = np.zeros((2 * BANDS, len(starts)), np.uint64), np.zeros(len(starts), np.uint64)
    for number, seed in enumerate(_SEEDS):
        least = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts)
        if number < 32:
            bits |= (mix(least) & np.uint64(3)) << np.uint64(2 * number)
        bands[number // DEPTH] = mix(bands[number // DEPTH] + least + np.uint64(number))
    return mix(bands[:BANDS, None] + bands[None, BANDS:] * np.uint64(3)).reshape(BANDS**2, -1).T, bits


def _signatures(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch["text"], 1 << 19):
                shingles, starts = shingle_sets(data, offsets, words)
                sizes = np.diff(starts)
                full = np.flatnonzero(sizes)
                keys, bits = table_keys(shingles, starts[full]) if len(full) else (np.zeros(0, np.uint64), np.zeros(0, np.uint64))
                minhashes = np.zeros(b - a, np.uint64)
                minhashes[full] = bits
                digests = [hashlib.blake2b(shingles[x:y].tobytes(), digest_size=16).digest() for x, y in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, b - a), pa.array(sizes), pa.array(digests, pa.binary()),
                    pa.array(minhashes.view(np.int64)), lists(keys.reshape(-1).view(np.int64), np.append(0, np.cumsum((sizes > 0) * BANDS**2))),
                ], ["doc_id", "n_shingles", "set_id", "minhashes", "keys"])
    return run


def _sets(words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in slices(batch["text"], 1 << 19):
                shingles, starts = shingle_sets(data, offsets, words)
                yield pa.RecordBatch.from_arrays([batch["node"].slice(a, b - a), lists(shingles.view(np.int64), starts)], ["node", "shingles"])
    return run


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = PERCENT) -> DataFrame:
    """The near-duplicate group of every document.

    ``documents`` needs ``doc_id`` (a whole number) and ``text``; other columns
    are ignored.  Texts are compared by their sets of ``words``-word shingles,
    A-Z read as a-z and words parted by ASCII white space.  Documents are
    linked when their sets share at least ``percent`` per cent of their union.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that links
    lead to) and kept (whether that is the document itself), a row for each row.

    A null text, or one without words, has no shingles and no links.  Fewer
    words than a shingle needs count as one shingle.  A row with a null doc_id
    is linked with nothing and kept.  Rows with a repeated doc_id are one node.
    """
    ship_package(documents.sparkSession)
    differ = 0.75 * (1 - percent / 100)
    most_differing = math.ceil(32 * differ + DEVIATIONS * math.sqrt(32 * differ * (1 - differ)))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stage(texts.mapInArrow(_signatures(words), "doc_id long, n_shingles long, set_id binary, minhashes long, keys array<long>"), "signatures")
    linked = signed.where("doc_id is not null and n_shingles > 0")
    copies = linked.groupBy("set_id").agg(F.min("doc_id").alias("node"))

    keyed = linked.join(copies.withColumnRenamed("node", "doc_id"), ["set_id", "doc_id"]).dropDuplicates(["set_id"])
    tables = keyed.select(F.col("doc_id").alias("node"), F.struct("n_shingles", "minhashes").alias("sketch"), F.explode("keys").alias("bucket"))
    shared = tables.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stage(tables.join(shared, "bucket").select("bucket", "node", "sketch"), "members")
    sets = stage(texts.withColumnRenamed("doc_id", "node").join(members.select("node").distinct(), "node", "left_semi")
                 .select("node", "text").mapInArrow(_sets(words), "node long, shingles array<long>"), "sets")

    def near(a: Column, b: Column) -> Column:
        sizes, bits = [x["n_shingles"] for x in (a, b)], a["minhashes"].bitwiseXOR(b["minhashes"])
        differing = F.bit_count(bits.bitwiseOR(F.shiftright(bits, 1)).bitwiseAND(F.lit(0x5555555555555555)))
        return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (differing <= most_differing)

    def verify(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("node").alias(n), F.col("shingles").alias(f"set_{n}")) for n in "ab")
        both, sizes = F.size(F.array_intersect("set_a", "set_b")), F.size("set_a") + F.size("set_b")
        return pairs.join(a, "a").join(b, "b").where(100 * both >= percent * (sizes - both)).select("a", "b").distinct()

    groups = link_groups(members, near, verify)
    roots = copies.join(groups, "node", "left").select("set_id", F.coalesce("root", "node").alias("component_id"))
    return (signed.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_id")).alias("set_id"))
            .join(roots, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))

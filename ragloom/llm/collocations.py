"""Phrases whose words stand together more often than chance explains.

Phrases are counted level by level.  The frequent words are ranked by how often
they occur, and two neighbouring words become a pair of ranks.  A task splits
the square of all such pairs into tiles: well-filled tiles are counted by direct
address in a dense array, the others as sorted coordinates.  The frequent pairs
are then ranked in turn, and two overlapping pairs make a phrase of three words;
longer phrases come from further turns.

Ranks exist for a bounded number of phrases a level.  The rest take part under
their 64-bit hash, so counts are exact at any size of vocabulary.  A bitmap of
all frequent phrases, bounded as well, keeps rare ones out of the next level's
exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ragloom.llm.tables import shuffle_partitions, stage
from ragloom.llm.texts import Prefix, mix, slices, words
from ragloom.session import ship_package

#: Phrases of a level that get a rank, and ranks along the side of a tile.
RANKS, TILE = 1 << 17, 1 << 10
#: Pairs of ranks that a task holds before it counts them; a tile is dense from one pair in 16 cells on.
HELD, SPARSE = 1 << 22, 16
#: Bits of a hash that address the bitmap of frequent phrases.
BITMAP_BITS = 26

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[0x20, 0x09]] = True
#: Hashes carry the top bit, so that as signed numbers they are below all ranks.
_TOP = np.uint64(1 << 63)


def tile_counts(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ranks with their counts."""
    across = RANKS // TILE
    tiles = (left // TILE * across + right // TILE).astype(np.uint16)
    order = np.argsort(tiles, kind="stable")
    filled = np.bincount(tiles, minlength=across * across)
    ends = np.cumsum(filled)
    codes = (left * RANKS + right)[order]
    found, counts, sparse = [], [], np.ones(len(codes), bool)
    for tile in np.flatnonzero(filled >= TILE * TILE // SPARSE):
        part = slice(ends[tile] - filled[tile], ends[tile])
        sparse[part] = False
        row, column = tile // across * TILE, tile % across * TILE
        cells = np.bincount((codes[part] // RANKS - row) * TILE + codes[part] % RANKS - column)
        at = np.flatnonzero(cells)
        found.append((at // TILE + row) * RANKS + at % TILE + column)
        counts.append(cells[at])
    rest, times = np.unique(codes[sparse], return_counts=True)
    codes, counts = np.concatenate([*found, rest]), np.concatenate([*counts, times])
    return codes // RANKS, codes % RANKS, counts


def _join(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of its parts without the last and without the first word."""
    return mix(head * np.uint64(3) + mix(tail)) | _TOP


def _tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(batch, first row, bytes, word starts, word ends, each word's row, hashes, whether the next word follows in the same piece)."""
    for batch in batches:
        langs = np.asarray(batch["lang_key"]).view(np.uint64)
        for a, b, data, offsets in slices(batch["text"]):
            start, end, first = words(data, offsets, _BETWEEN)
            row = np.repeat(np.arange(a, b), np.diff(first))
            breaks = np.concatenate([[0], np.cumsum(_BREAKS[data])])[start]
            follows = np.zeros(len(start), bool)
            follows[:-1] = (breaks[1:] == breaks[:-1]) & (row[1:] == row[:-1])
            yield batch, a, data, start, end, row, mix(Prefix(data, lower=True).ranges(start, end) + langs[row]) | _TOP, follows


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, data, start, end, row, hashes, _ in _tokens(batches):
        keys, at, counts = np.unique(hashes, return_index=True, return_counts=True)
        raw = data.tobytes()
        texts = [raw[x:y].lower().decode("utf-8", "replace") for x, y in zip(start[at].tolist(), end[at].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch["lang"].take(pa.array(row[at])), pa.array(texts, pa.string()), pa.array(counts)],
                                         ["key", "lang", "text", "n"])


def _count_longer(level: int, frequent: object) -> Callable:
    """Counts phrases of ``level`` + 1 words, each given by its first and its last ``level`` words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, bitmap = frequent.value
        order = np.argsort(ranked)
        ordered = ranked[order]

        def rank(keys: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
            return np.where(ordered[at] == keys, order[at], keys.view(np.int64))

        def rows(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(left), pa.array(right), pa.array(n)], ["head", "tail", "n"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for *_, keys, follows in _tokens(batches):
            more = follows
            for _ in range(level - 1):
                keys, more = np.append(_join(keys[:-1], keys[1:]), keys[-1:]), more & np.append(more[1:], False)
            slot = keys >> np.uint64(63 - BITMAP_BITS) & np.uint64((1 << BITMAP_BITS) - 1)
            known = (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
            at = np.flatnonzero(more[:-1] & known[:-1] & known[1:])
            left, right = rank(keys[at]), rank(keys[at + 1])
            both = (left >= 0) & (right >= 0)
            held.append((left[both], right[both]))
            if not both.all():
                pairs, n = np.unique(np.stack([left[~both], right[~both]]), axis=1, return_counts=True)
                yield rows(*pairs, n)
            if sum(len(x) for x, _ in held) >= HELD:
                yield rows(*tile_counts(*map(np.concatenate, zip(*held))))
                held = []
        if held:
            yield rows(*tile_counts(*map(np.concatenate, zip(*held))))
    return run


def _named(frequent: object) -> Callable:
    """Puts hashes in place of ranks and adds the hash of the whole phrase."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = frequent.value[0]
        for batch in batches:
            parts = [np.asarray(batch[c]) for c in ("head", "tail")]
            head, tail = (np.where(x >= 0, ranked[np.clip(x, 0, len(ranked) - 1)], x.view(np.uint64)) for x in parts)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (_join(head, tail), head, tail)] + [batch["n"]], ["key", "head", "tail", "n"])
    return run


def _frequent(phrases: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the most frequent phrases by rank, and the bitmap of all of them."""
    ranked = phrases.select("key", "n").orderBy(F.desc("n"), "key").limit(RANKS).toArrow()["key"].to_numpy()
    slot = F.shiftrightunsigned("key", 63 - BITMAP_BITS).bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    bits = (phrases.select(slot.alias("slot")).selectExpr("slot >> 6 as at", "shiftleft(1L, cast(slot & 63 as int)) as bit")
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.uint64)
    bitmap[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return ranked.view(np.uint64), bitmap


def _cut() -> Column:
    """The lowest-scoring cut of a phrase as (score, k, l, r), from the counts of its beginnings and ends."""
    return F.expr("""array_min(transform(befores, (l, k) -> struct(
        (cast(1000000 as decimal(7,0)) * cast(n as decimal(15,0)) * cast(n as decimal(15,0))) div (cast(l as decimal(15,0)) * cast(afters[k] as decimal(15,0))) as score,
        k, l, afters[k] as r)))""")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2_000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words in each language, by how strongly their words attract each other.

    ``documents`` needs ``text`` and ``lang``; other columns are ignored.  A-Z
    are read as a-z.  The marks ``. , ; : ! ?`` and line ends part a text into
    pieces, spaces and tabs part a piece into words; a phrase lies in one piece.
    Phrases that occur ``least`` times take part, unless a longer one holds
    them in ``covered`` per cent of their occurrences.

    A phrase is cut in two where that scores lowest: with ``a`` occurrences of
    the phrase, ``l`` of the first part and ``r`` of the rest the score is
    floor(1000000 * a * a / (l * r)).  Returns lang, rank (from 1), phrase, a,
    l, r, n (all words of the language) and score.  Equal scores rank the more
    frequent phrase first, then the smaller in byte order.

    A null text is empty, a null language ``und``.  Repeated rows count each time.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).withColumn("lang_key", F.xxhash64("lang"))
    vocabulary = stage(texts.mapInArrow(_count_words, "key long, lang string, text string, n long").groupBy("key", "lang", "text").agg(F.sum("n").alias("n")), "words")
    none = F.array().cast("array<long>")
    level = vocabulary.where(F.col("n") >= least).withColumns({"last": F.col("text"), "befores": none, "afters": none})
    found: list[DataFrame] = []
    for length in range(1, longest):
        frequent = spark.sparkContext.broadcast(_frequent(level))
        if not len(frequent.value[0]):
            break
        counted = (texts.select("text", "lang", "lang_key").mapInArrow(_count_longer(length, frequent), "head long, tail long, n long")
                   .groupBy("head", "tail").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
                   .mapInArrow(_named(frequent), "key long, head long, tail long, n long"))
        head = level.select(F.col("key").alias("head"), "lang", F.col("text").alias("begin"), F.col("n").alias("head_n"), F.col("befores").alias("head_befores"))
        tail = level.select(F.col("key").alias("tail"), "last", F.col("n").alias("tail_n"), F.col("afters").alias("tail_afters"))
        longer = stage(counted.join(head, "head").join(tail, "tail").select(
            "key", "lang", F.concat_ws(" ", "begin", "last").alias("text"), "n", "last", F.concat("head_befores", F.array("head_n")).alias("befores"),
            F.concat(F.array("tail_n"), "tail_afters").alias("afters"), "head", "tail"), "phrases")
        frequent.unpersist()
        if found:
            found[-1] = _uncovered(found[-1], longer, covered)
        found.append(longer)
        level = longer
    if not found:
        return spark.createDataFrame([], "lang string, rank long, phrase string, a long, l long, r long, n long, score long")
    candidates = reduce(DataFrame.unionByName, found)
    scored = candidates.select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), _cut().alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # A language may hold most phrases: its best are found in parts first.
    part = F.pmod(F.xxhash64("phrase"), F.lit(shuffle_partitions(spark)))
    best = (scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _uncovered(phrases: DataFrame, longer: DataFrame, covered: int) -> DataFrame:
    """The phrases that no phrase one word longer holds in ``covered`` per cent of their occurrences.

    Still longer phrases need no look: they occur at most as often.
    """
    around = longer.select(F.explode(F.array("head", "tail")).alias("key"), F.col("n").alias("most")).groupBy("key").agg(F.max("most").alias("most"))
    return phrases.join(around, "key", "left").where(F.col("most").isNull() | (100 * F.col("most") < covered * F.col("n"))).drop("most")

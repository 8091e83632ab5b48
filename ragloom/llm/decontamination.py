"""Finding benchmark items in training text, also when edited.

Word 4-grams of the items are the seeds, and items of fewer words are one seed
as a whole.  A bit table of fixed size tells each
task which places of its texts may hold one; the text around them is cut out
as a passage.  A passage is a candidate for every item that it shares a seed
with, however common the seed is: an edit may leave only common ones.
Candidates with too few words of the item to reach the score are dropped, and
Smith-Waterman alignment of the words scores the others: copies keep a high
score through replaced, missing and added words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ragloom.llm.tables import lists, stage
from ragloom.llm.texts import MARKS, Prefix, shingle_hashes, slices, word_hashes, words
from ragloom.session import ship_package

SEED_WORDS = 4
#: Alignment score by item word; 1 is a full copy, each wrong word costs 1.5 words.
LEAST_SHARE = 0.5
#: Size of the bit table; more seeds let more passages through, which the join then drops.
TABLE_BITS = 24
MISMATCH = GAP = 0.5
_CELLS = 1 << 20


def _seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in slices(batch["text"]):
            hashes, first = word_hashes(data, offsets, MARKS, characters=True)
            counts = np.diff(first)
            for n in range(1, SEED_WORDS + 1):
                rows = pa.array(np.flatnonzero(np.minimum(counts, SEED_WORDS) == n))
                seeds, starts = shingle_hashes(hashes, first, n)
                yield pa.RecordBatch.from_arrays([batch["item_id"].slice(a, b - a), pa.array(counts), lists(seeds.view(np.int64), starts)], ["item_id", "n_words", "seeds"]).take(rows)


def bit_table(seeds: DataFrame) -> np.ndarray:
    """Flags by the low bits of all seeds, 2 MB whatever their number."""
    slot = F.col("seed").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    words_ = (seeds.select(F.shiftright(slot, 5).cast("int").alias("word"), F.expr("shiftleft(1L, cast(seed & 31 as int))").alias("bit"))
              .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << TABLE_BITS - 5, np.uint32)
    table[words_["word"].to_numpy()] = words_["bits"].to_numpy()
    return np.unpackbits(table.view(np.uint8), bitorder="little").view(bool)


def _passages(table: object, reach: int, sizes: list[int]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flags = table.value
        low = np.uint64(len(flags) - 1)
        for batch in batches:
            for a, _, data, offsets in slices(batch["text"], 1 << 19):
                start, end, first = words(data, offsets, MARKS, characters=True)
                hashes = Prefix(data, lower=True).ranges(start, end)
                places, seeds = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for n in sizes:
                    runs, at = shingle_hashes(hashes, first, n)
                    hits = np.flatnonzero(flags[runs & low])
                    text = np.searchsorted(at, hits, "right") - 1
                    places.append(first[text] + hits - at[text])
                    seeds.append(runs[hits])
                place, seeds = np.concatenate(places), np.concatenate(seeds)
                if not len(place):
                    continue
                order = np.argsort(place, kind="stable")
                place, seeds = place[order], seeds[order]
                text = np.searchsorted(first, place, "right") - 1
                new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (np.diff(place) > reach)))
                last = np.append(new[1:], len(place)) - 1
                begin = np.maximum(first[text[new]], place[new] - reach)
                stop = np.minimum(first[text[new] + 1], place[last] + SEED_WORDS + reach)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].take(pa.array(a + text[new])), pa.array(begin - first[text[new]]),
                    pa.array([data[start[x]:end[y - 1]].tobytes().decode() for x, y in zip(begin, stop)], pa.string()),
                    lists(seeds.view(np.int64), np.append(new, len(place))),
                ], ["doc_id", "first_word", "passage", "seeds"])
    return run


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment score of each pair of word sequences, and the passage words [start, end) it covers.

    All pairs advance together, one item word at a time.  A gap within a row is
    a running maximum.
    """
    n, height, width = len(items), max(map(len, items)), max(map(len, passages))
    item, passage = np.zeros((n, height), np.uint64), np.ones((n, width), np.uint64)
    for i, (x, y) in enumerate(zip(items, passages)):
        item[i, :len(x)], passage[i, :len(y)] = x | np.uint64(2), y | np.uint64(2)
    column = np.arange(width + 1)
    score, origin = np.zeros((n, width + 1)), np.tile(column, (n, 1))
    best, start, end = np.zeros(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    rows = np.arange(n)
    for k in range(height):
        step = np.where(passage == item[:, k:k + 1], 1.0, -MISMATCH)
        above, from_above = score - GAP, origin
        diagonal = np.concatenate([np.full((n, 1), -1.0), score[:, :-1] + step], 1)
        from_diagonal = np.concatenate([origin[:, :1], origin[:, :-1]], 1)
        now, source = np.where(diagonal >= above, diagonal, above), np.where(diagonal >= above, from_diagonal, from_above)
        now, source = np.where(now > 0, now, 0.0), np.where(now > 0, source, column)
        lifted = now + GAP * column
        reached = np.maximum.accumulate(lifted, 1)
        giver = np.maximum.accumulate(np.where(lifted == reached, column, 0), 1)
        along = reached - GAP * column
        better = along > now
        score, origin = np.where(better, along, now), np.where(better, np.take_along_axis(source, giver, 1), source)
        top = score.argmax(1)
        higher = score[rows, top] > best
        best[higher], start[higher], end[higher] = score[rows, top][higher], origin[rows, top][higher], top[higher]
    return best, start, end


def _align(least_share: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for name in ("item", "passage"):
                some = []
                for _, _, data, offsets in slices(batch[name]):
                    hashes, first = word_hashes(data, offsets, MARKS, characters=True)
                    some += [hashes[x:y] for x, y in zip(first, first[1:])]
                sides.append(some)
            # Each point of the score needs a word of the item in the passage.
            able = [i for i, (item, passage) in enumerate(zip(*sides)) if np.isin(item, passage).sum() >= least_share * len(item)]
            if not able:
                continue
            batch = batch.take(pa.array(able))
            items, passages = ([side[i] for i in able] for side in sides)
            order = np.argsort([len(p) for p in passages], kind="stable")
            found = np.zeros((3, batch.num_rows))
            at = 0
            while at < len(order):
                size = 1
                while at + size < len(order) and size < 512 and (size + 1) * len(passages[order[at + size]]) <= _CELLS:
                    size += 1
                rows = order[at:at + size]
                found[:, rows] = align([items[i] for i in rows], [passages[i] for i in rows])
                at += size
            score = found[0] / np.array([len(x) for x in items])
            first = np.asarray(batch["first_word"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], pa.array(score), pa.array(first + found[1].astype(np.int64)), pa.array(first + found[2].astype(np.int64))],
                ["doc_id", "item_id", "score", "start_word", "end_word"])
    return run


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(doc_id, item_id, score, start_word, end_word) for each item that a document holds, whole or edited.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    and ``text``; other columns are ignored.  ``score`` is the alignment score
    by item word, up to 1; pairs below ``least_share`` are left out.  The words
    [start_word, end_word) of the document are the best match.

    Letter case and punctuation don't count.  In scripts without spaces between
    words each character is a word.  Null and empty texts match nothing, and
    items of fewer than four words only match as a whole.  Repeated rows give
    one row.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    kinds = {"doc": documents.schema["doc_id"].dataType.simpleString(), "item": benchmark.schema["item_id"].dataType.simpleString()}
    sown = stage(items.mapInArrow(_seeds, f"item_id {kinds['item']}, n_words long, seeds array<long>"), "seeds")
    seeds = sown.select("item_id", F.explode("seeds").alias("seed")).distinct()
    reach, sizes = sown.agg(F.max("n_words"), F.collect_set(F.least("n_words", F.lit(SEED_WORDS)))).first()
    table = spark.sparkContext.broadcast(bit_table(seeds))
    passages = stage(documents.select("doc_id", "text").mapInArrow(
        _passages(table, reach or 0, sizes), f"doc_id {kinds['doc']}, first_word long, passage string, seeds array<long>")
        .withColumn("passage_id", F.xxhash64("doc_id", "first_word", "passage")), "passages")

    hits = passages.select("passage_id", F.explode(F.array_distinct("seeds")).alias("seed"))
    pairs = hits.join(seeds, "seed").select("passage_id", "item_id").distinct()
    candidates = (pairs.join(passages.drop("seeds").dropDuplicates(["passage_id"]), "passage_id").join(items.withColumnRenamed("text", "item"), "item_id")
                  .select("doc_id", "first_word", "passage", "item_id", "item"))
    scored = candidates.mapInArrow(_align(least_share), f"doc_id {kinds['doc']}, item_id {kinds['item']}, score double, start_word long, end_word long")
    best = F.max(F.struct("score", -F.col("start_word"), "end_word")).alias("best")
    return (scored.where(F.col("score") >= least_share).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.score", (-F.col("best.col2")).alias("start_word"), "best.end_word"))


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """The documents that hold no benchmark item; rows with a null doc_id stay."""
    found = find_benchmark_items(documents, benchmark, least_share).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)

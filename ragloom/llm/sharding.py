"""Shards of even size that keep linked documents together.

Balanced label propagation: every linked document starts in some shard.  In
each round a link names the shard that holds most of its documents, and each
document moves to the shard most of its links name, as far as quotas allow.
Two shards may always exchange equal amounts; beyond that a shard takes in what
it has room for.  A quota picks its movers by a hash, so no task has to sort or
hold the documents of a shard.  Links with more documents than a shard holds
name several shards.

At last all documents are laid out in one order, shard after shard, with
unlinked documents at both ends of each, and that order is cut into equal parts.
This evens out what the rounds leave and mostly moves unlinked documents.

Everything here is DataFrame functions; texts are read once and only hashes,
sizes and shard numbers are exchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ragloom.llm.tables import stage

SHARDS, ROUNDS = 16, 8
#: A link with more than one in so many memberships is joined by broadcast; there can be no more such links than this.
HOT = 1_000
#: Documents whose places one task counts.
RUN = 100_000


def _share(turn: int = 0) -> Column:
    """A number from 0 to 1 that depends on the node and the turn alone."""
    return F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 30)) / (1 << 30)


def _with_links(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the columns of their link; the members of hot links stay where they are."""
    hot, others = (members.where(c).drop("hot").join(side, "link") for c, side in (
        ("hot", F.broadcast(links.where("hot").drop("hot"))), ("not hot", links.where("not hot").drop("hot"))))
    return hot.withColumn("hot", F.lit(True)).unionByName(others.withColumn("hot", F.lit(False)))


def _members(rows: DataFrame, shards: int) -> DataFrame:
    """(node, link, weight, hot, shard) of the documents that share a link with another one, placed at random."""
    every = rows.select("node", "weight", F.explode("links").alias("link")).groupBy("node", "link").agg(F.sum("weight").alias("weight"))
    every = stage(every, "members")
    limit = every.count() // HOT
    links = every.groupBy("link").agg(F.count("*").alias("n")).where("n > 1").select("link", (F.col("n") > limit).alias("hot"))
    links = stage(links, "links")
    hot = F.broadcast(links.where("hot"))
    rest = every.join(hot.select("link"), "link", "left_anti").join(links.where("not hot"), "link")
    start = F.floor(_share() * shards).cast("int")
    return stage(every.join(hot, "link").unionByName(rest).withColumn("shard", start), "members")


def _wishes(members: DataFrame, capacity: float) -> DataFrame:
    """(node, weight, shard, wish): where each linked document is, and where most of its links want it."""
    held = members.groupBy("link", "hot", "shard").agg(F.sum("weight").alias("held"))
    fullness = held.groupBy("shard").agg(F.sum("held").alias("load")).select("shard", (1 - F.col("load") / F.max("load").over(Window.partitionBy())).alias("room"))
    links = held.join(F.broadcast(fullness), "shard").groupBy("link", "hot").agg(
        F.sum("held").alias("all"), F.collect_list(F.struct("held", "room", F.xxhash64("link", "shard").alias("tie"), "shard")).alias("found"))
    oversize = f"all > {capacity!r}"
    named = F.expr(f"transform(slice(sort_array(found, false), 1, cast(ceil(all / {capacity!r}) as int)), f -> f.shard)")
    links = links.withColumn("named", F.when(F.expr(oversize), named))
    # The document itself doesn't count.  Free room draws it, or it would queue at full shards.
    others = F.expr("array_max(transform(found, f -> struct((f.held - if(f.shard = shard, weight, 0)) / all + f.room as pull, f.tie, f.shard)))")
    wish = F.expr("case when named is null then other.shard when array_contains(named, shard) then shard else element_at(named, cast(pmod(node, size(named)) + 1 as int)) end")
    return (_with_links(members, links).withColumn("other", others).select("node", "weight", "shard", F.col("other.pull").alias("pull"), wish.alias("wish"))
            .groupBy("node", "shard", "wish").agg(F.max("weight").alias("weight"), F.sum("pull").alias("votes"))
            .groupBy("node", "shard").agg(F.max("weight").alias("weight"), F.max(F.struct("votes", (F.col("wish") == F.col("shard")).alias("stay"), "wish")).alias("most"))
            .select("node", "weight", "shard", F.col("most.wish").alias("wish")))


def _quotas(wishes: DataFrame, capacity: float) -> DataFrame:
    """(shard, wish, quota): the share of the wanted moves between two shards that may take place."""
    flows = wishes.groupBy("shard", "wish").agg(F.sum("weight").alias("flow"))
    back = flows.select(F.col("shard").alias("wish"), F.col("wish").alias("shard"), F.col("flow").alias("back"))
    load = flows.groupBy("shard").agg(F.sum("flow").alias("load")).withColumnRenamed("shard", "wish")
    extra = F.col("flow") - F.col("swap")
    return (flows.where("shard <> wish").join(back, ["shard", "wish"], "left").join(load, "wish", "left")
            .withColumn("swap", F.least("flow", F.coalesce("back", F.lit(0))))
            .withColumn("room", F.greatest(F.lit(0.0), capacity - F.coalesce("load", F.lit(0))) / F.greatest(F.lit(1), F.sum(extra).over(Window.partitionBy("wish"))))
            .select("shard", "wish", ((F.col("swap") + extra * F.least(F.lit(1.0), "room")) / F.col("flow")).alias("quota")))


def propagate(members: DataFrame, capacity: float, rounds: int = ROUNDS) -> DataFrame:
    """The members after documents followed their links, until two rounds bring no progress or all rounds are over."""
    least, idle = members.count(), 0
    # Half of the allowed moves wait, or two linked documents would change places for ever.
    for number in range(rounds):
        wishes = stage(_wishes(members, capacity), "wishes")
        waiting = wishes.where("shard <> wish").count()
        idle = idle + 1 if waiting >= least else 0
        if waiting == 0 or idle == 2:
            break
        least = min(least, waiting)
        moves = (wishes.join(F.broadcast(_quotas(wishes, capacity)), ["shard", "wish"])
                 .where(_share(number + 1) < F.col("quota") / 2).select("node", F.col("wish").alias("target")))
        members = stage(members.join(moves, "node", "left").withColumn("shard", F.coalesce("target", "shard")).drop("target"), "members")
    return members


def balanced_shards(documents: DataFrame, links: Column | None = None, shards: int = SHARDS, even: str = "rows", rounds: int = ROUNDS) -> DataFrame:
    """The shard of every document, from 0 to ``shards`` - 1, and its place there.

    ``documents`` needs ``doc_id`` and ``text``; other columns count only where
    ``links`` names them.  ``links`` gives an array of long numbers for each
    row; documents with a number in common are linked.  By default equal texts
    are, and a null text is empty.

    With ``even`` = "rows" the shards differ by one document at most.  With
    "bytes" their sizes are even instead, each within the size of its largest
    document.  A size is the text's UTF-8 bytes plus 1.

    Returns doc_id, size, text_crc32, law (the value of ``even``), shard, slot
    (from 0 without gaps in each shard) and grown_shard (null: with another
    number of shards most documents move).  Rows repeated whole share their
    links and each take a place; a null doc_id is an ordinary value.
    """
    if even not in ("rows", "bytes"):
        raise ValueError(f"even must be 'rows' or 'bytes', not {even!r}")
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("long")
    rows = stage(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("doc_id", "text").alias("node"),
        (F.lit(1).cast("long") if even == "rows" else size).alias("weight"), (F.array(F.xxhash64(text)) if links is None else F.array_distinct(F.coalesce(links, F.array()))).alias("links")), "rows")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("weight"), F.lit(1))).first()
    capacity = total / shards
    members = propagate(_members(rows, shards), capacity, rounds)
    linked = stage(members.groupBy("node").agg(F.min("shard").alias("linked"), F.min("link").alias("link"), F.max("weight").alias("load")), "linked")

    # Unlinked documents fill the room that the linked ones leave.
    loads = dict(linked.groupBy("linked").agg(F.sum("load")).collect())
    room = [max(1e-9, capacity - loads.get(s, 0)) for s in range(shards)]
    ends = [sum(room[:s + 1]) / sum(room) for s in range(shards - 1)]
    free = F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<double>"), lambda end: end <= _share())) if ends else F.lit(0)
    placed = rows.drop("links").join(linked, "node", "left")
    order = ["label", "zone", "link", "node"]
    laid = placed.select("doc_id", "size", "text_crc32", "weight", "node", "link", F.coalesce("linked", free).alias("label"),
                         F.when(F.col("linked").isNotNull(), 1).otherwise(F.pmod("node", F.lit(2)) * 2).alias("zone"))
    laid = stage(laid.repartitionByRange(count // RUN + 1, *order).withColumn("run", F.spark_partition_id()), "laid")

    # Places are counted within runs, and the runs before are added: no task sees a whole shard.
    within = Window.partitionBy("run").orderBy(*order, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = laid.groupBy("run").agg(F.count("*").alias("n"), F.sum("weight").alias("w")).select(
        "run", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "nw"))
    place = F.col("n_before") + F.count("*").over(within)
    # The middle of a document decides, so neither neighbour gets more than half of it too much.
    middle = 2 * (F.col("w_before") + F.coalesce(F.sum("weight").over(within), F.lit(0))) + (F.col("weight") - 1 if even == "rows" else F.col("weight"))
    cut = F.least(F.lit(shards - 1), F.floor(middle.cast("decimal(30,0)") * shards / (2 * total)))
    counted = stage(laid.join(F.broadcast(runs), "run").select("doc_id", "size", "text_crc32", cut.cast("int").alias("shard"), place.alias("place")), "places")
    first = counted.groupBy("shard").agg(F.min("place").alias("first"))
    return counted.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.lit(even).alias("law"), "shard", (F.col("place") - F.col("first")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"))

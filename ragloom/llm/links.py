"""Connected groups, and the pairs that decide them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from ragloom.llm.tables import stage


def _mark(edges: DataFrame) -> tuple:
    return edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): each linked node but the least of its group, with that least node.

    ``links`` has columns ``a`` and ``b``.  Large and small stars take turns:
    every node passes its neighbours on to the least of them, until all groups
    are stars.  Each turn is a join and an aggregation; no task sees a group.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), "links")
    before = None
    while (now := _mark(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stage(small.union(least.select("node", F.col("low").alias("root"))).distinct(), "links")
    return edges


def link_groups(members: DataFrame, near: Callable[[Column, Column], Column], verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The components, as (node, root), that verified links between members of the same buckets make.

    ``members`` has ``bucket``, ``node`` and ``sketch``; ``near`` rules out
    pairs by their sketches, and ``verify`` keeps the pairs (a, b) that are
    similar.  First each member meets the least of its bucket, then the greatest
    unless they are connected by now; that joins large groups with few
    comparisons.  At last members of different components in one bucket meet
    each other, so no link between components is missed.
    """
    found = groups = None
    for pick in (F.min_by, F.max_by):
        placed = _placed(members, groups)
        centre = placed.groupBy("bucket").agg(pick(F.struct("node", "sketch", "root"), "node").alias("centre"))
        pairs = (placed.join(centre, "bucket").where(F.col("root") != F.col("centre.root")).where(near(F.col("centre.sketch"), F.col("sketch")))
                 .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())
        links = stage(verify(pairs), "links")
        found = found.union(links) if found else links
        groups = connected_components(found)
    placed = _placed(members, groups)
    mixed = (placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min("node").alias("first"), F.max("node").alias("last"))
             .where("low < high"))
    open_ = stage(placed.join(mixed, "bucket").where("node > first and node < last").select(placed.columns), "open")
    a, b = (open_.select("bucket", *(F.col(c).alias(f"{c}_{n}") for c in ("node", "sketch", "root"))) for n in "ab")
    rest = (a.join(b, "bucket").where("node_a < node_b and root_a <> root_b").where(near(F.col("sketch_a"), F.col("sketch_b")))
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    late = stage(verify(rest), "links")
    return groups if late.isEmpty() else connected_components(found.union(late))


def _placed(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """The members with the root of their component."""
    if groups is None:
        return members.withColumn("root", F.col("node"))
    return members.join(groups, "node", "left").select("bucket", "node", "sketch", F.coalesce("root", "node").alias("root"))

"""Filtering web captures by domain lists as they stood at fetch time.

List entries are dated: a domain is added, taken off and perhaps added again.
These events become periods in which an entry is valid, and each capture meets
only the periods that hold its fetch time.  A listed domain covers its
subdomains.  Everything is a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

#: Copies of each period, so that captures of one popular host spread over as many tasks.
SALTS = 16


def validity_periods(entries: DataFrame) -> DataFrame:
    """(list_name, domain, valid_from, valid_to) from dated ``add`` and ``remove`` events.

    ``valid_to`` is null for an entry still on its list.  Events with a null
    field or another action are ignored.  Of events at the same moment a
    removal counts as the last.
    """
    order = Window.partitionBy("list_name", "domain").orderBy("effective_at", "action")
    return (entries.select("list_name", F.lower(F.trim("domain")).alias("domain"), "action", "effective_at")
            .where("action in ('add', 'remove')").dropna().distinct()
            .withColumn("valid_to", F.lead("effective_at").over(order))
            .where("action = 'add' and (valid_to is null or valid_to > effective_at)")
            .select("list_name", "domain", F.col("effective_at").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture with its host, the lists that blocked it when it was fetched, and ``blocked``.

    ``captures`` needs ``page_id``, ``url`` and ``fetched_at``; other columns
    are ignored.  ``entries`` needs ``list_name``, ``domain``, ``action`` and
    ``effective_at``.  A capture without a readable host or fetch time is on
    no list.  Repeated rows stay.
    """
    host = F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?([^/?#:]+)", 1)
    seen = captures.select("page_id", "url", "fetched_at", F.nullif(F.rtrim(host, F.lit(".")), F.lit("")).alias("host"))
    parts = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    # The hosts fetched at one moment share their answer, so they are joined once.
    asked = (seen.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
             .select("host", "fetched_at", F.explode(domains).alias("domain"))
             .withColumn("salt", F.pmod(F.xxhash64("fetched_at", "host"), F.lit(SALTS)).cast("int")))
    periods = validity_periods(entries).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    found = (asked.join(periods, ["domain", "salt"]).where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)")
             .groupBy("host", "fetched_at").agg(F.array_sort(F.collect_set("list_name")).alias("lists")))
    return (seen.join(found, ["host", "fetched_at"], "left")
            .select("page_id", "url", "host", "fetched_at", F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), F.col("lists").isNotNull().alias("blocked")))

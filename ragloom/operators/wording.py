"""Document texts over time: what changed in the wording, and which answers rest on former texts.

Most deliveries repeat a text.  Timelines are therefore built on hashes alone,
and texts are read only where they changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragloom.operators.versions import batch_versions, document_keys
from ragloom.sources.tables import materialize


def text_lines(text: Column) -> Column:
    """The lines of a text without spaces and tabs at their ends and without empty ones; none for NULL."""
    lines = F.transform(F.split(text, r"\r\n|\r|\n"), lambda line: F.regexp_replace(line, r"^[ \t]+|[ \t]+$", ""))
    return F.filter(F.coalesce(lines, F.array().cast("array<string>")), lambda line: line != "")


def wording_changes(bronze: DataFrame) -> DataFrame:
    """Lines that a delivery added to or removed from its document's text.

    (record_id, changed_at, line, change, copies): each text is compared with
    the one before it.  Earlier lines plus added minus removed ones give the
    later lines, in any order.
    """
    texts = materialize(batch_versions(bronze).select("record_id", "ingested_at", "content", F.sha2("content", 256).alias("digest")), "document-texts")
    by_time = Window.partitionBy("record_id").orderBy("ingested_at")
    steps = texts.select("record_id", F.col("ingested_at").alias("changed_at"), "digest", F.lag("ingested_at").over(by_time).alias("before"),
                         F.lag("digest").over(by_time).alias("digest_before")).filter("before is not null and not digest <=> digest_before")
    sides = steps.select("record_id", "changed_at", F.explode(F.array(F.struct(F.col("changed_at").alias("ingested_at"), F.lit(1).alias("sign")),
                                                                      F.struct(F.col("before").alias("ingested_at"), F.lit(-1).alias("sign")))).alias("side"))
    lines = sides.select("record_id", "changed_at", "side.*").join(texts, ["record_id", "ingested_at"]) \
        .select("record_id", "changed_at", F.explode(text_lines(F.col("content"))).alias("line"), "sign")
    counted = lines.groupBy("record_id", "changed_at", "line").agg(F.sum("sign").alias("n")).filter("n <> 0")
    return counted.select("record_id", "changed_at", "line", F.when(F.col("n") > 0, "added").otherwise("removed").alias("change"), F.abs("n").alias("copies"))


def version_periods(bronze: DataFrame) -> DataFrame:
    """(record_id, content_hash, valid_from, valid_to): when each document had which version; the last one is open."""
    newest = document_keys(bronze).groupBy("record_id", "ingested_at").agg(F.max(F.struct("source_path", "content_hash")).alias("v"))
    by_time = Window.partitionBy("record_id").orderBy("valid_from")
    versions = newest.select("record_id", F.col("v.content_hash").alias("content_hash"), F.col("ingested_at").alias("valid_from"))
    changes = versions.withColumn("before", F.lag("content_hash").over(by_time)).filter("not content_hash <=> before").drop("before")
    return changes.withColumn("valid_to", F.lead("valid_from").over(by_time))


def answers_to_reissue(answered: DataFrame, hits: DataFrame, index: DataFrame, bronze: DataFrame) -> DataFrame:
    """Answers that cite a document version no longer in force, when asked or now.

    ``answered`` has request_id and requested_at, ``hits`` request_id and
    chunk_key.  One row per request, document and cited version; outdated_when_asked
    is NULL when the document was first delivered later.
    """
    cited = hits.select("request_id", "chunk_key").join(index.select("chunk_key", "record_id", "content_hash"), "chunk_key") \
        .select("request_id", "record_id", "content_hash").distinct().join(answered.select("request_id", "requested_at"), "request_id")
    periods = version_periods(bronze).select("record_id", F.col("content_hash").alias("held"), "valid_from", "valid_to")
    in_force = F.expr("requested_at >= valid_from and (valid_to is null or requested_at < valid_to)")
    # A document has few periods, however often it was delivered.
    flags = cited.join(periods, "record_id").groupBy("request_id", "record_id", "content_hash").agg(
        F.max(F.when(in_force, F.col("held") != F.col("content_hash"))).alias("outdated_when_asked"),
        F.max(F.when(F.col("valid_to").isNull(), F.col("held") != F.col("content_hash"))).alias("outdated_now"))
    return flags.filter("outdated_when_asked or outdated_now")

"""Streaming jobs over a folder of tables, whose rows arrive in two deliveries.

The earlier half of a table arrives first and is drained, then the rest with
the same checkpoint, as after a restart.  Spark writes the arrivals, so rows stay
on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.models import QuotingGenerator
from ragloom.session import scratch_path
from ragloom.sources.landing import BRONZE_COLUMNS
from ragloom.sources.tables import read_table
from ragloom.streaming import jobs

DIM = 32


def _in_two_deliveries(table: DataFrame, time: str, incoming: str, drain: Callable[[], DataFrame]) -> DataFrame:
    """Lets rows up to the median time arrive, then the others; returns what the last drain gives."""
    middle = table.agg(F.percentile_approx(F.unix_micros(time), 0.5)).first()[0]
    early = F.coalesce(F.unix_micros(time) <= F.lit(middle), F.lit(True))
    for arrivals in (table.filter(early), table.filter(~early)):
        arrivals.write.mode("append").parquet(incoming)
        result = drain()
    return result


def stream_refresh_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Chunk history kept up to date by a stream of deliveries."""
    deliveries, root = read_table(spark, table_dir, "policy_deliveries"), scratch_path(spark, "stream-chunks")
    return _in_two_deliveries(deliveries, "ingested_at", f"{root}/incoming", lambda: jobs.stream_chunk_history(
        spark, f"{root}/incoming", deliveries.schema, root, files_per_batch=None))


def ingest_lag_by_day(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deliveries per ingestion day from the delivery stream."""
    deliveries, root = read_table(spark, table_dir, "policy_deliveries"), scratch_path(spark, "stream-lag")
    return _in_two_deliveries(deliveries, "ingested_at", f"{root}/incoming", lambda: jobs.stream_ingest_lag(spark, f"{root}/incoming", deliveries.schema, root))


def stream_answer_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answers written as requests arrive on a stream."""
    requests, root = read_table(spark, table_dir, "ask_requests"), scratch_path(spark, "stream-answers")
    presets, probes, index = (read_table(spark, table_dir, name) for name in ("question_presets", "search_probes", "indexed_chunks"))
    return _in_two_deliveries(requests, "requested_at", f"{root}/incoming", lambda: jobs.stream_answers(
        spark, f"{root}/incoming", requests.schema, presets, probes, index, QuotingGenerator(), DIM, root))


def stream_ingest_landing_files(spark: SparkSession, table_dir: str, environment: str = "dev") -> DataFrame:
    """Bronze from landing files that arrive on a stream; a rewritten file is not read again."""
    files, root = read_table(spark, table_dir, "landing_files"), scratch_path(spark, "stream-landing")
    bronze = _in_two_deliveries(files, "modified_at", f"{root}/incoming", lambda: jobs.ingest_landing_table_stream(
        spark, f"{root}/incoming", files.schema, root, environment))
    return bronze.select(*BRONZE_COLUMNS)

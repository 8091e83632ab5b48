"""Structured Streaming jobs.

All streams drain what is available and stop (``availableNow``), keep a
checkpoint per environment and table, and write through ``foreachBatch`` into
folders named by the micro-batch id.  A micro-batch replayed after a failure
overwrites its own folder, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def batch_folder(root: str, batch_id: int) -> str:
    """The output folder of one micro-batch."""
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes one micro-batch's rows; a replay of the batch replaces them."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def drain(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Runs ``handler`` on every micro-batch available now, then stops."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")

"""Spark-native preparation and querying of policy document collections.

The library turns incrementally delivered JSON policy documents into a
versioned chunk table (type-2 history), keeps an embedding table in step with
the current chunks and answers whole tables of questions by exact or
approximate top-k vector search, cited context and an injected answer model.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions; Python only runs inside Arrow-batched tasks where a model or a
matrix product is needed.

Packages:

* ``ragloom.functions`` - column expressions: keys, text windows, vectors,
  JSON replies.
* ``ragloom.operators`` - table-level operators: versions, chunks, history,
  embeddings, search, answering, quality gates and monitoring reports.
* ``ragloom.sources`` - table I/O: reading, publishing, compaction, landing
  files.
* ``ragloom.streaming`` - Structured Streaming jobs.
* ``ragloom.plans`` - runnable jobs over a folder of tables, one function per
  report or refresh step.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "models", "session"]

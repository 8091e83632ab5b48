"""Answering questions from the stored search index.

Requests that ask the same question for the same number of hits are answered
once and share the result.  A question that fails keeps its error; it never
stops the others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.functions.replies import answer_text
from ragloom.operators import answering
from ragloom.operators.search import usable
from ragloom.operators.search_index import SearchIndex
from ragloom.sources.tables import materialize


class EvaluationFailed(Exception):
    """Raised after all questions of an evaluation were tried and some had no answer."""


def ask_index(requests: DataFrame, presets: DataFrame, index: SearchIndex, embedder, generator: Callable[[str], str],
              default_k: int = answering.DEFAULT_K, instructions: str = answering.DEFAULT_INSTRUCTIONS, approximate: bool = False) -> DataFrame:
    """One row per request: (request_id, question, answer, sources, error).

    ``requests`` needs request_id, preset, question and num_results.  error is
    NULL on success; else 'bad_k', 'embedding_error: ...', 'no_hits',
    'generator_error: ...' or the reply error of ``parse_answers``, and answer and
    sources are NULL.  Model output is written once.
    """
    resolved = answering.resolve_questions(requests, presets).select("request_id", F.coalesce("question", F.lit("")).alias("question")) \
        .join(requests.select("request_id", answering.requested_k(requests, default_k).alias("k")), "request_id")
    shared = resolved.groupBy("question", "k").agg(F.min("request_id").alias("qid"))
    asked = materialize(shared.filter("k >= 1"), "questions")
    vectors = answering.embed_texts(asked.select(F.col("qid").alias("request_id"), "question"), embedder)
    searched = vectors.filter(usable(F.col("embedding"), index.dim)).select(F.col("request_id").alias("qid"), F.col("embedding").alias("vector")) \
        .join(asked.select("qid", "k"), "qid")
    hits = materialize(answering.with_payload(index.search(searched, approximate), index.rows()), "question-hits")
    prompts = answering.build_prompts(answering.assemble_context(hits), vectors, instructions)
    replies = answering.generate_answers(prompts, generator).withColumn("reply", answer_text(F.col("response"))) \
        .select("request_id", F.col("error").alias("call_error"), "reply")
    results = vectors.select("request_id", F.col("error").alias("embed_error")).join(answering.list_sources(hits), "request_id", "left") \
        .join(replies, "request_id", "left").withColumnRenamed("request_id", "qid")
    error = (F.when(F.col("k") < 1, F.lit("bad_k"))
             .when(F.col("embed_error").isNotNull(), F.concat(F.lit("embedding_error: "), "embed_error"))
             .when(F.col("sources").isNull(), F.lit("no_hits"))
             .when(F.col("call_error").isNotNull(), F.concat(F.lit("generator_error: "), "call_error"))
             .otherwise(F.col("reply.error")))
    # One result per question, so the join back can't meet a hot one twice.
    answered = asked.select("qid", "question", "k").join(results, "qid", "left").drop("qid")
    return resolved.join(answered, ["question", "k"], "left").withColumn("error", error).select(
        "request_id", "question", F.when(F.col("error").isNull(), F.col("reply.answer")).alias("answer"),
        F.when(F.col("error").isNull(), F.col("sources")).alias("sources"), "error")


def outcome_totals(answers: DataFrame) -> dict[str, int]:
    """The number of questions per outcome: 'ok' or the kind of error."""
    outcomes = answering.evaluate_answers(answers).groupBy(F.coalesce("error_type", F.lit("ok")).alias("outcome")).count()
    return dict(sorted(map(tuple, outcomes.collect())))


def require_answers(answers: DataFrame) -> None:
    """Raises EvaluationFailed, with the totals, when any question has no answer."""
    totals = outcome_totals(answers)
    if set(totals) - {"ok"}:
        raise EvaluationFailed(", ".join(f"{outcome}: {n}" for outcome, n in totals.items()))

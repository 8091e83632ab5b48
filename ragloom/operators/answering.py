"""Answering whole tables of question requests.

A request resolves to a question, takes its question vector, finds its
nearest chunks, gets a numbered, cited context and a prompt, and is sent to an
injected answer model.  Every stage keeps one row per request: failures are
carried as an ``error`` column and the stages are left-joined back to the
requests, so a request never vanishes and one failure never stops the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.functions.replies import answer_text
from ragloom.functions.text import strip_whitespace
from ragloom.operators import search
from ragloom.session import ship_package
from ragloom.sources.tables import materialize

DEFAULT_K = 3
PRESET_BROADCAST_ROWS = 10_000

# Default model instructions: answer from the context only, say the fixed
# not-found sentence otherwise, lead with the decision and name the source.
DEFAULT_INSTRUCTIONS = (
    "Answer only from the policy context. If the answer is not there, say: Not found in the provided "
    "policies. Start with the decision: Allowed, Not allowed, Conditional or Not found. Name the "
    "source_file you used."
)

SOURCE_TYPE = T.ArrayType(T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("chunk_key", T.StringType()),
]))


def _bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcasts ``df`` only when its row count is within ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def resolve_questions(requests: DataFrame, presets: DataFrame) -> DataFrame:
    """The question each request asks: (request_id, question, source).

    The custom text without leading and trailing Unicode white space when not
    empty ('custom'); else the question of the preset named exactly
    ('preset'); else the default preset's question ('default').
    """
    default = presets.filter(F.col("is_default")).select(F.min("question")).scalar()
    named = _bounded_broadcast(
        presets.select(F.col("preset").alias("__preset"), F.col("question").alias("__preset_question")),
        PRESET_BROADCAST_ROWS)
    joined = requests.join(named, requests["preset"] == named["__preset"], "left")
    custom = strip_whitespace(F.col("question"))
    has_custom = F.coalesce(custom != F.lit(""), F.lit(False))
    question = (F.when(has_custom, custom)
                .when(F.col("__preset_question").isNotNull(), F.col("__preset_question"))
                .otherwise(default))
    source = (F.when(has_custom, F.lit("custom"))
              .when(F.col("__preset_question").isNotNull(), F.lit("preset"))
              .otherwise(F.lit("default")))
    return joined.select("request_id", question.alias("question"), source.alias("source"))


def question_vectors(probes: DataFrame, dim: int) -> DataFrame:
    """One question vector per request: the newest probe (then greatest id).

    (request_id, embedding, embedding_model, usable); probes without a
    request are ignored.
    """
    newest = probes.filter(F.col("request_id").isNotNull()).groupBy("request_id").agg(
        F.max(F.struct("embedded_at", "probe_id", "embedding", "embedding_model")).alias("p"))
    return newest.select("request_id", F.col("p.embedding").alias("embedding"),
                         F.col("p.embedding_model").alias("embedding_model"),
                         search.usable(F.col("p.embedding"), dim).alias("usable"))


def requested_k(requests: DataFrame, default_k: int = DEFAULT_K) -> Column:
    return F.coalesce(F.col("num_results"), F.lit(default_k)).cast("int")


def request_hits(requests: DataFrame, probes: DataFrame, index: DataFrame, dim: int,
                 default_k: int = DEFAULT_K) -> DataFrame:
    """Exact top-k hits per request with payload.

    (request_id, rank, chunk_key, chunk, source_file, category, score) for
    requests with a usable vector and ``k >= 1``.
    """
    vectors = question_vectors(probes, dim).filter(F.col("usable"))
    queries = requests.select("request_id", requested_k(requests, default_k).alias("k")) \
        .filter(F.col("k") >= 1).join(vectors, "request_id") \
        .select(F.col("request_id").alias("qid"), F.col("embedding").alias("vector"), "k")
    usable_index = index.filter(search.usable(F.col("embedding"), dim))
    ranked = search.top_k(queries, usable_index.select(F.col("chunk_key").alias("key"),
                                                       F.col("embedding").alias("vector")), dim)
    return with_payload(ranked, usable_index)


def approx_request_hits(requests: DataFrame, probes: DataFrame, index: DataFrame, dim: int,
                        default_k: int = DEFAULT_K, n_probe: int | None = None) -> DataFrame:
    """As ``request_hits`` but searching an inverted-file index."""
    vectors = question_vectors(probes, dim).filter(F.col("usable"))
    queries = requests.select("request_id", requested_k(requests, default_k).alias("k")) \
        .filter(F.col("k") >= 1).join(vectors, "request_id") \
        .select(F.col("request_id").alias("qid"), F.col("embedding").alias("vector"), "k")
    usable_index = index.filter(search.usable(F.col("embedding"), dim))
    ranked = search.approx_top_k(queries, usable_index.select(F.col("chunk_key").alias("key"),
                                                              F.col("embedding").alias("vector")), dim,
                                 n_probe=n_probe)
    return with_payload(ranked, usable_index)


def with_payload(ranked: DataFrame, index: DataFrame) -> DataFrame:
    """Ranked keys (qid, rank, key, score) with their chunk, source file and category."""
    payload = index.select("chunk_key", "chunk", "source_file", "category")
    return ranked.select(F.col("qid").alias("request_id"), F.col("rank").cast("int").alias("rank"),
                         F.col("key").alias("chunk_key"), "score") \
        .join(payload, "chunk_key") \
        .select("request_id", "rank", "chunk_key", "chunk", "source_file", "category", "score")


def _none_if_null(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit("None"))


def assemble_context(hits: DataFrame) -> DataFrame:
    """Numbered context per request: one five-line block per hit, in rank order.

    Blocks are '[Source n]', 'source_file: ', 'category: ', 'chunk_key: ' and
    'text: ' lines, separated by a blank line; NULL prints as 'None'.  A
    request's group holds at most its k hits.
    """
    block = F.concat_ws(
        "\n",
        F.concat(F.lit("[Source "), F.col("rank").cast("string"), F.lit("]")),
        F.concat(F.lit("source_file: "), _none_if_null("source_file")),
        F.concat(F.lit("category: "), _none_if_null("category")),
        F.concat(F.lit("chunk_key: "), _none_if_null("chunk_key")),
        F.concat(F.lit("text: "), _none_if_null("chunk")))
    grouped = hits.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), block.alias("block")))).alias("blocks"))
    return grouped.select(
        "request_id",
        F.array_join(F.transform("blocks", lambda b: b["block"]), "\n\n").alias("context"),
        F.size("blocks").cast("int").alias("n_blocks"))


def build_prompts(contexts: DataFrame, questions: DataFrame, instructions: str = DEFAULT_INSTRUCTIONS) -> DataFrame:
    """Instructions, then the policy context, then the question, per request."""
    prompt = F.concat(F.lit(instructions), F.lit("\n\nPolicy context:\n"), F.col("context"),
                      F.lit("\n\nQuestion:\n"), F.col("question"), F.lit("\n"))
    return contexts.join(questions.select("request_id", "question"), "request_id") \
        .select("request_id", prompt.alias("prompt"))


def list_sources(hits: DataFrame) -> DataFrame:
    """Cited sources per request in rank order, not de-duplicated."""
    grouped = hits.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "source_file", "category", "chunk_key"))).alias("s"))
    return grouped.select("request_id", F.transform(
        "s", lambda x: F.struct(x["source_file"].alias("source_file"), x["category"].alias("category"),
                                x["chunk_key"].alias("chunk_key"))).cast(SOURCE_TYPE).alias("sources"))


def parse_answers(responses: DataFrame) -> DataFrame:
    """Answer text or a named error for every raw answer-model reply."""
    parsed = responses.withColumn("__parsed", answer_text(F.col("body")))
    return parsed.select("response_id", "request_id", F.col("__parsed.answer").alias("answer"),
                         F.col("__parsed.error").alias("error"))


def first_replies(responses: DataFrame) -> DataFrame:
    """The reply with the smallest response_id per request, parsed."""
    first = responses.groupBy("request_id").agg(F.min(F.struct("response_id", "body", "received_at")).alias("r"))
    return first.select("request_id", F.col("r.response_id").alias("response_id"),
                        F.col("r.body").alias("body"), F.col("r.received_at").alias("received_at")) \
        .withColumn("__parsed", answer_text(F.col("body"))) \
        .select("request_id", "response_id", "received_at", F.col("__parsed.answer").alias("answer"),
                F.col("__parsed.error").alias("error"))


def generate_answers(prompts: DataFrame, generator: Callable[[str], str], tasks: int | None = None,
                     write_once: bool = True) -> DataFrame:
    """Sends every prompt once as one user message; keeps reply or error.

    (request_id, response, error).  Replies are written once before any
    parsing so that later steps never call the model again.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            responses, errors = [], []
            for prompt in frame["prompt"].tolist():
                try:
                    responses.append(generator(prompt))
                    errors.append(None)
                except Exception as exc:
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"request_id": frame["request_id"], "response": responses, "error": errors})

    spark = prompts.sparkSession
    ship_package(spark)
    n_tasks = tasks or spark.sparkContext.defaultParallelism
    generated = prompts.select("request_id", "prompt").repartition(n_tasks, "request_id") \
        .mapInPandas(run, "request_id bigint, response string, error string")
    return materialize(generated, "generated-answers") if write_once else generated


def answer_questions(requests: DataFrame, presets: DataFrame, probes: DataFrame, index: DataFrame,
                     generator: Callable[[str], str], dim: int, default_k: int = DEFAULT_K,
                     instructions: str = DEFAULT_INSTRUCTIONS) -> DataFrame:
    """Answers with sources for every request; errors name the failing stage.

    (request_id, question, answer, sources, error); error is 'bad_k',
    'no_vector', 'no_hits', 'generator_error: ...', or the reply error
    ('no_body', 'invalid_json', 'unsupported_format', 'empty_answer').
    The refresh tables are only read.
    """
    questions = resolve_questions(requests, presets)
    # The search is the costly step and feeds both the prompts and the
    # sources, so its hits are written once and read back.
    hits = materialize(request_hits(requests, probes, index, dim, default_k), "request-hits")
    contexts = assemble_context(hits)
    generated = generate_answers(build_prompts(contexts, questions, instructions), generator)
    replies = generated.withColumn("__parsed", answer_text(F.col("response"))) \
        .select("request_id", F.col("error").alias("__call_error"), F.col("__parsed.answer").alias("__answer"),
                F.col("__parsed.error").alias("__reply_error"))
    return _final_answers(requests, questions, probes, hits, replies, dim, default_k)


def _final_answers(requests, questions, probes, hits, replies, dim, default_k) -> DataFrame:
    vectors = question_vectors(probes, dim).select("request_id", F.col("usable").alias("__usable"))
    sources = list_sources(hits)
    base = requests.select("request_id", requested_k(requests, default_k).alias("__k")) \
        .join(questions, "request_id", "left").join(vectors, "request_id", "left") \
        .join(sources, "request_id", "left").join(replies, "request_id", "left")
    error = (F.when(F.col("__k") < 1, F.lit("bad_k"))
             .when(~F.coalesce(F.col("__usable"), F.lit(False)), F.lit("no_vector"))
             .when(F.col("sources").isNull(), F.lit("no_hits"))
             .when(F.col("__call_error").isNotNull(), F.concat(F.lit("generator_error: "), F.col("__call_error")))
             .when(F.col("__reply_error").isNotNull(), F.col("__reply_error")))
    return base.select("request_id", "question",
                       F.when(error.isNull(), F.col("__answer")).alias("answer"),
                       F.when(error.isNull(), F.col("sources")).alias("sources"),
                       error.alias("error"))


def evaluate_questions(requests: DataFrame, presets: DataFrame, probes: DataFrame, index: DataFrame,
                       responses: DataFrame, dim: int, default_k: int = DEFAULT_K) -> DataFrame:
    """Status per request of a run whose replies are recorded in ``responses``.

    (request_id, status, error_type, n_sources); error_type is the first
    failing stage: 'bad_k', 'no_vector', 'no_hits', 'no_reply', 'bad_reply'
    (NULL body, invalid JSON or no supported shape) or 'empty_answer'.
    """
    hits = request_hits(requests, probes, index, dim, default_k)
    counts = hits.groupBy("request_id").agg(F.count(F.lit(1)).cast("int").alias("__hits"))
    vectors = question_vectors(probes, dim).select("request_id", F.col("usable").alias("__usable"))
    replies = first_replies(responses).select("request_id", F.lit(True).alias("__replied"),
                                              F.col("error").alias("__reply_error"))
    base = requests.select("request_id", requested_k(requests, default_k).alias("__k")) \
        .join(vectors, "request_id", "left").join(counts, "request_id", "left").join(replies, "request_id", "left")
    error_type = (F.when(F.col("__k") < 1, F.lit("bad_k"))
                  .when(~F.coalesce(F.col("__usable"), F.lit(False)), F.lit("no_vector"))
                  .when(F.col("__hits").isNull(), F.lit("no_hits"))
                  .when(F.col("__replied").isNull(), F.lit("no_reply"))
                  .when(F.col("__reply_error") == F.lit("empty_answer"), F.lit("empty_answer"))
                  .when(F.col("__reply_error").isNotNull(), F.lit("bad_reply")))
    return base.select("request_id",
                       F.when(error_type.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
                       error_type.alias("error_type"),
                       F.coalesce(F.col("__hits"), F.lit(0)).cast("int").alias("n_sources"))


def evaluate_answers(answers: DataFrame) -> DataFrame:
    """Status rows from ``answer_questions`` output: one per request.

    For runs against a live answer model; ``error_type`` is the stage name
    of the answer's error (the part before ':').
    """
    error_type = F.split(F.col("error"), ":").getItem(0)
    return answers.select(
        "request_id",
        F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("error").isNotNull(), error_type).alias("error_type"),
        F.coalesce(F.size("sources"), F.lit(0)).cast("int").alias("n_sources"))


def evaluation_summary(results: DataFrame) -> DataFrame:
    """Totals per failure type plus an 'all' row; passed only with no failure."""
    by_type = results.filter(F.col("error_type").isNotNull()).groupBy("error_type").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") != "ok").alias("n_failed"))
    overall = results.agg(
        F.lit("all").alias("error_type"),
        F.count(F.lit(1)).alias("n_questions"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") != "ok").alias("n_failed"))
    failed_total = overall.select("n_failed").scalar()
    return by_type.unionByName(overall).withColumn("passed", failed_total == F.lit(0))


def unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests without a usable answer: 'no_response' or the reply error."""
    replies = first_replies(responses).select("request_id", F.lit(True).alias("__replied"),
                                              F.col("error").alias("__error"))
    joined = requests.join(replies, "request_id", "left")
    reason = F.when(joined["__replied"].isNull(), F.lit("no_response")).otherwise(F.col("__error"))
    return joined.select("request_id", "requested_at", "channel", reason.alias("reason")) \
        .filter(F.col("reason").isNotNull())


def embed_questions(requests: DataFrame, presets: DataFrame, embedder, tasks: int | None = None) -> DataFrame:
    """Each request's resolved question embedded, with a per-row error."""
    return embed_texts(resolve_questions(requests, presets).select("request_id", "question"), embedder, tasks)


def embed_texts(questions: DataFrame, embedder, tasks: int | None = None) -> DataFrame:
    """A vector or an error for every question (request_id, question), written once."""
    name, dim = embedder.name, embedder.dim

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            vectors, errors = [], []
            for text in frame["question"].tolist():
                try:
                    out = list(embedder([text]))
                    vector = out[0] if out else None
                    if vector is None or len(vector) == 0:
                        raise ValueError("embedder returned no vector")
                    if len(vector) != dim:
                        raise ValueError(f"embedder returned {len(vector)} values, expected {dim}")
                    vectors.append([float(x) for x in vector])
                    errors.append(None)
                except Exception as exc:
                    vectors.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"request_id": frame["request_id"], "question": frame["question"],
                                "embedding": vectors, "embedding_model": name, "error": errors})

    spark = questions.sparkSession
    ship_package(spark)
    n_tasks = tasks or spark.sparkContext.defaultParallelism
    schema = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("question", T.StringType()),
                           T.StructField("embedding", T.ArrayType(T.FloatType())),
                           T.StructField("embedding_model", T.StringType()),
                           T.StructField("error", T.StringType())])
    return materialize(questions.repartition(n_tasks, "request_id").mapInPandas(run, schema), "question-vectors")

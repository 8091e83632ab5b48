"""Runnable question-answering jobs and reports over a table folder.

Requests come from ``ask_requests`` and ``question_presets``; question vectors
from ``search_probes``; the searchable index is ``indexed_chunks``; recorded
answer-model replies are ``answer_responses`` and embedding-service replies
``embedding_responses``.  Jobs that call a model use the offline models of
``ragloom.models``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.functions.replies import embedding_vectors
from ragloom.models import HashingEmbedder, QuotingGenerator, TokenCounts
from ragloom.operators import answering, chunking, embedding, history, monitoring, relevance, search, wording
from ragloom.operators.asking import ask_index
from ragloom.operators.keywords import keyword_hits
from ragloom.operators.search_index import SearchIndex
from ragloom.session import scratch_path
from ragloom.sources.tables import materialize, read_table

DIM = 32
SHARED_DIM = 64
QUESTION_MODEL = "polyembed-base-v2"


def _t(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_dir, name)


def resolve_questions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The question each request actually asks."""
    return answering.resolve_questions(_t(spark, table_dir, "ask_requests"), _t(spark, table_dir, "question_presets"))


def top_questions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The twenty most asked normalised questions."""
    return monitoring.top_questions(resolve_questions(spark, table_dir), 20)


def nearest_chunks_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact top-k chunks for every request's question vector."""
    return answering.request_hits(_t(spark, table_dir, "ask_requests"), _t(spark, table_dir, "search_probes"),
                                  _t(spark, table_dir, "indexed_chunks"), DIM)


def approx_nearest_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate top-k chunks per request from an inverted-file index."""
    return answering.approx_request_hits(_t(spark, table_dir, "ask_requests"), _t(spark, table_dir, "search_probes"),
                                         _t(spark, table_dir, "indexed_chunks"), DIM)


def nearest_chunks(spark: SparkSession, table_dir: str, probe_id: int | None = None, k: int = 3) -> DataFrame:
    """Top-k chunks for one question vector (default: the first usable probe).

    An unusable probe vector or an empty index is an error.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    probes = _t(spark, table_dir, "search_probes")
    if probe_id is None:
        first = probes.filter(search.usable(F.col("embedding"), DIM)).agg(F.min("probe_id")).first()[0]
        if first is None:
            raise ValueError("no usable probe vector")
        probe_id = first
    probe = probes.filter(F.col("probe_id") == F.lit(probe_id))
    if probe.filter(search.usable(F.col("embedding"), DIM)).isEmpty():
        raise ValueError(f"probe {probe_id} has no usable vector")
    index = _t(spark, table_dir, "indexed_chunks").filter(search.usable(F.col("embedding"), DIM))
    if index.isEmpty():
        raise ValueError("the index has no usable vector")
    queries = probe.select(F.col("probe_id").alias("qid"), F.col("embedding").alias("vector"), F.lit(k).alias("k"))
    ranked = search.top_k(queries, index.select(F.col("chunk_key").alias("key"), F.col("embedding").alias("vector")),
                          DIM, blocks=1)
    return ranked.select(F.col("rank").cast("int").alias("rank"), F.col("key").alias("chunk_key"), "score") \
        .join(index.select("chunk_key", "chunk", "source_file", "category"), "chunk_key") \
        .select("rank", "chunk_key", "chunk", "source_file", "category", "score")


def vector_self_knn(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """The five most similar other vectors of every stored vector."""
    vectors = _t(spark, table_dir, "embeddings").filter(search.usable(F.col("embedding"), SHARED_DIM))
    queries = vectors.select(F.col("vec_id").alias("qid"), F.col("embedding").alias("vector"), F.lit(k).alias("k"))
    index = vectors.select(F.col("vec_id").alias("key"), F.col("embedding").alias("vector"))
    ranked = search.top_k(queries, index, SHARED_DIM, exclude_self=True)
    return ranked.select(F.col("qid").alias("vec_id"), F.col("rank").cast("int").alias("rank"),
                         F.col("key").alias("neighbour_id"), "score")


def benchmark_passage_search(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """The three best shared-document chunks per benchmark passage (hashing vectors)."""
    chunks = chunking.chunk_shared_documents(_t(spark, table_dir, "documents")) \
        .filter(search.has_tokens(F.col("chunk"))) \
        .withColumn("vector", search.hashed_token_buckets(F.col("chunk"), SHARED_DIM))
    passages = _t(spark, table_dir, "benchmark").filter(search.has_tokens(F.col("text"))) \
        .withColumn("vector", search.hashed_token_buckets(F.col("text"), SHARED_DIM))
    ranked = search.top_k(passages.select(F.col("item_id").alias("qid"), "vector", F.lit(k).alias("k")),
                          chunks.select(F.col("chunk_key").alias("key"), "vector"), SHARED_DIM, bucket_ids=True)
    return ranked.select(F.col("qid").alias("item_id"), F.col("rank").cast("int").alias("rank"),
                         F.col("key").alias("chunk_key"), "score") \
        .join(chunks.select("chunk_key", "doc_id"), "chunk_key") \
        .select("item_id", "rank", "chunk_key", "doc_id", "score")


def assemble_context(spark: SparkSession, table_dir: str) -> DataFrame:
    """Numbered, cited context text per request."""
    return answering.assemble_context(nearest_chunks_batch(spark, table_dir))


def build_prompts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Model prompt per request: instructions, context, question."""
    return answering.build_prompts(assemble_context(spark, table_dir), resolve_questions(spark, table_dir))


def list_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cited sources per request in rank order."""
    return answering.list_sources(nearest_chunks_batch(spark, table_dir))


def source_citation_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each source file is retrieved and ranked first."""
    return monitoring.source_citation_counts(nearest_chunks_batch(spark, table_dir))


def ask_current_policies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every request answered from the newest policy texts, over a search index built for them."""
    deliveries = _t(spark, table_dir, "policy_deliveries")
    embedder = TokenCounts("token-counts", SHARED_DIM)
    chunks = history.refresh_chunks(deliveries)
    index = SearchIndex(spark, scratch_path(spark, "policy-index"), SHARED_DIM)
    index.sync(embedding.embed_chunks(chunks, embedder, history.newest_ingestion(deliveries), batch_size=64))
    return ask_index(_t(spark, table_dir, "ask_requests"), _t(spark, table_dir, "question_presets"), index, embedder, QuotingGenerator())


def keyword_search_chunks(spark: SparkSession, table_dir: str) -> DataFrame:
    """The best indexed chunks for every request by keyword relevance (BM25)."""
    requests, chunks = _t(spark, table_dir, "ask_requests"), _t(spark, table_dir, "indexed_chunks")
    asked = resolve_questions(spark, table_dir).join(requests.select("request_id", answering.requested_k(requests).alias("k")), "request_id")
    # Equal questions are searched once.
    shared = materialize(asked.groupBy("question", "k").agg(F.min("request_id").alias("qid")), "keyword-questions")
    hits = keyword_hits(shared, chunks).join(shared, "qid").join(asked, ["question", "k"])
    return hits.withColumnRenamed("key", "chunk_key").join(chunks.select("chunk_key", "source_file", "category"), "chunk_key") \
        .select("request_id", F.col("rank").cast("int").alias("rank"), "chunk_key", "source_file", "category", "score")


def answers_to_reissue(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answers that rest on policy text which was, or since became, superseded."""
    requests = _t(spark, table_dir, "ask_requests")
    answered = requests.join(unanswered_requests(spark, table_dir), "request_id", "left_anti")
    return wording.answers_to_reissue(answered, nearest_chunks_batch(spark, table_dir), _t(spark, table_dir, "indexed_chunks"),
                                      _t(spark, table_dir, "policy_deliveries"))


def retrieval_recall_at_k(spark: SparkSession, table_dir: str, k: int = 5) -> DataFrame:
    """How many of the chunks and files that reviewers marked are among the first k hits, exact and approximate."""
    return relevance.retrieval_recall(_t(spark, table_dir, "relevance_labels"), _t(spark, table_dir, "search_probes"),
                                      _t(spark, table_dir, "indexed_chunks"), k, DIM)


def parse_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answer text or a named error per recorded answer-model reply."""
    return answering.parse_answers(_t(spark, table_dir, "answer_responses"))


def unanswered_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Requests that got no usable answer, with the reason."""
    return answering.unanswered_requests(_t(spark, table_dir, "ask_requests"), _t(spark, table_dir, "answer_responses"))


def answer_decision_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answers per month by leading compliance decision."""
    responses = _t(spark, table_dir, "answer_responses")
    parsed = answering.parse_answers(responses).join(responses.select("response_id", "received_at"), "response_id")
    return monitoring.answer_decision_counts(parsed)


def answer_latency_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Approximate monthly latency percentiles of the answer model."""
    return monitoring.answer_latency_percentiles(_t(spark, table_dir, "answer_responses"))


def generate_answers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every prompt sent once to the offline answer model; raw replies kept."""
    return answering.generate_answers(build_prompts(spark, table_dir), QuotingGenerator())


def answer_questions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Answers with sources for every request, using the offline answer model."""
    return answering.answer_questions(_t(spark, table_dir, "ask_requests"), _t(spark, table_dir, "question_presets"),
                                      _t(spark, table_dir, "search_probes"), _t(spark, table_dir, "indexed_chunks"),
                                      QuotingGenerator(), DIM)


def evaluate_questions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Status per request, with recorded replies as the model's answers."""
    return answering.evaluate_questions(_t(spark, table_dir, "ask_requests"), _t(spark, table_dir, "question_presets"),
                                        _t(spark, table_dir, "search_probes"), _t(spark, table_dir, "indexed_chunks"),
                                        _t(spark, table_dir, "answer_responses"), DIM)


def evaluation_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Success and failure totals of the evaluation run."""
    return answering.evaluation_summary(evaluate_questions(spark, table_dir))


def embed_questions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each request's resolved question embedded with the offline embedder."""
    return answering.embed_questions(_t(spark, table_dir, "ask_requests"), _t(spark, table_dir, "question_presets"),
                                     HashingEmbedder(QUESTION_MODEL, DIM))


def parse_embedding_responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Vectors or a named error per recorded embedding-service reply."""
    responses = _t(spark, table_dir, "embedding_responses")
    parsed = responses.withColumn("__p", embedding_vectors(F.col("body"), F.col("status"), F.col("batch_size")))
    return parsed.select("response_id", "request_kind", F.col("__p.vectors").alias("vectors"),
                         F.col("__p.n_vectors").alias("n_vectors"), F.col("__p.error").alias("error"))


def embedding_error_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of reply outcomes per request kind and batch size."""
    responses = _t(spark, table_dir, "embedding_responses")
    parsed = responses.withColumn("__p", embedding_vectors(F.col("body"), F.col("status"), F.col("batch_size"))) \
        .select("request_kind", "batch_size", F.col("__p.error").alias("error"))
    return monitoring.embedding_error_rates(parsed)


def documents_never_retrieved(spark: SparkSession, table_dir: str) -> DataFrame:
    """Indexed documents that no request's exact search returned."""
    return monitoring.documents_never_retrieved(_t(spark, table_dir, "indexed_chunks"),
                                                nearest_chunks_batch(spark, table_dir))


def probe_model_mismatch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Requests answered from chunks embedded by another model than their question."""
    return monitoring.probe_model_mismatch(nearest_chunks_batch(spark, table_dir),
                                           _t(spark, table_dir, "search_probes"),
                                           _t(spark, table_dir, "indexed_chunks"))

"""Question resolution, context, prompts, sources and per-request failures."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ragloom.models import QuotingGenerator
from ragloom.operators import answering

PRESETS = [("leave", "How many leave days?", True), ("travel", "Can I fly business?", False)]


def _presets(spark):
    return spark.createDataFrame(PRESETS, "preset string, question string, is_default boolean")


def test_resolution_order(spark):
    requests = spark.createDataFrame([
        (1, "travel", "  What about pets?　"), (2, "travel", " \t\n "), (3, "Travel", None),
        (4, None, ""), (5, "", "x")], "request_id bigint, preset string, question string")
    got = {r["request_id"]: (r["question"], r["source"])
           for r in answering.resolve_questions(requests, _presets(spark)).collect()}
    assert got == {1: ("What about pets?", "custom"), 2: ("Can I fly business?", "preset"),
                   3: ("How many leave days?", "default"), 4: ("How many leave days?", "default"),
                   5: ("x", "custom")}


def _hits(spark):
    return spark.createDataFrame([
        (1, 2, "k2", "second", "b.txt", None, 0.5), (1, 1, "k1", "first\nline", "a.txt", "hr", 0.9),
        (2, 1, "k3", None, None, "it", 0.1)],
        "request_id bigint, rank int, chunk_key string, chunk string, source_file string, category string, "
        "score double")


def test_context_blocks(spark):
    rows = {r["request_id"]: r for r in answering.assemble_context(_hits(spark)).collect()}
    assert rows[1]["context"] == ("[Source 1]\nsource_file: a.txt\ncategory: hr\nchunk_key: k1\ntext: first\nline"
                                  "\n\n[Source 2]\nsource_file: b.txt\ncategory: None\nchunk_key: k2\ntext: second")
    assert rows[1]["n_blocks"] == 2
    assert "source_file: None" in rows[2]["context"] and "text: None" in rows[2]["context"]


def test_sources_in_rank_order(spark):
    rows = {r["request_id"]: r["sources"] for r in answering.list_sources(_hits(spark)).collect()}
    assert [s["chunk_key"] for s in rows[1]] == ["k1", "k2"]
    assert rows[2][0]["source_file"] is None


def test_prompt_holds_question_and_keys(spark):
    contexts = answering.assemble_context(_hits(spark))
    questions = spark.createDataFrame([(1, "Q one?"), (2, "Q two?")], "request_id bigint, question string")
    prompts = {r["request_id"]: r["prompt"] for r in answering.build_prompts(contexts, questions).collect()}
    assert prompts[1].endswith("\n\nQuestion:\nQ one?\n") and "k1" in prompts[1] and "k2" in prompts[1]


def test_every_request_gets_one_row(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    requests = read("ask_requests")
    answers = answering.answer_questions(requests, read("question_presets"), read("search_probes"),
                                         read("indexed_chunks"), QuotingGenerator(), 32)
    assert answers.count() == requests.count()
    assert answers.select("request_id").distinct().count() == requests.count()
    bad_k = requests.filter(F.coalesce(F.col("num_results"), F.lit(3)) < 1).select("request_id")
    assert answers.join(bad_k, "request_id").filter(F.col("error") != "bad_k").count() == 0
    ok = answers.filter(F.col("error").isNull())
    assert ok.filter(F.col("answer").isNull() | (F.size("sources") < 1)).count() == 0


def test_empty_index_fails_each_question(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet")
    empty_index = read("indexed_chunks").limit(0)
    answers = answering.answer_questions(read("ask_requests"), read("question_presets"), read("search_probes"),
                                         empty_index, QuotingGenerator(), 32)
    assert answers.filter(F.col("error").isNull()).count() == 0


def test_failing_generator_is_kept_per_row(spark):
    def generator(prompt):
        if "boom" in prompt:
            raise RuntimeError("model unavailable")
        return json.dumps({"choices": [{"message": {"content": "Allowed"}}]})

    prompts = spark.createDataFrame([(1, "fine"), (2, "boom")], "request_id bigint, prompt string")
    rows = {r["request_id"]: r for r in answering.generate_answers(prompts, generator).collect()}
    assert rows[1]["error"] is None and rows[2]["response"] is None and "model unavailable" in rows[2]["error"]


def test_evaluation_summary_fails_with_any_failure(spark):
    results = spark.createDataFrame([(1, "ok", None, 3), (2, "failed", "no_hits", 0), (3, "failed", "no_hits", 0)],
                                    "request_id bigint, status string, error_type string, n_sources int")
    rows = {r["error_type"]: r for r in answering.evaluation_summary(results).collect()}
    assert rows["all"]["n_questions"] == 3 and rows["all"]["n_failed"] == 2 and rows["no_hits"]["n_questions"] == 2
    assert not any(r["passed"] for r in rows.values())

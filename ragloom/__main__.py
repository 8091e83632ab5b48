"""Command line: run a report, the refresh job or a table of questions as a Spark application.

    python -m ragloom report <name> <table_folder> <output_folder>
    python -m ragloom refresh <landing_folder> <lake_root> --as-of 2025-06-01T00:00:00+00:00 \\
        --environment prod --model my-model --dim 32
    python -m ragloom ask <lake_root> <table_folder> <output_folder> --num-results 3
    python -m ragloom evaluate <lake_root> <table_folder> <output_folder>
    python -m ragloom erase <lake_root> <document_folder>

``report`` runs one function of ``ragloom.plans`` (refresh, gold, ask, landing,
layers or streams) over a folder of ``<table>.parquet`` files and writes the result as
Parquet.  ``refresh`` runs ingestion, chunk history and embeddings over a
landing folder with the offline hashing embedder; applications with a real
model call ``ragloom.plans.jobs.refresh_corpus_job`` with their own embedder.

``ask`` answers the questions in ``ask_requests`` and ``question_presets`` of a
table folder from the search index that the last refresh stored, and writes one
row per request.  ``evaluate`` does the same and ends with an error if any
question failed, after all were tried.  ``erase`` removes all documents whose
path starts with the given folder.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from pyspark.sql import SparkSession

from ragloom.models import HashingEmbedder, QuotingGenerator
from ragloom.operators.asking import ask_index, outcome_totals, require_answers
from ragloom.operators.search_index import SearchIndex
from ragloom.plans import ask, gold, landing, layers, refresh, streams
from ragloom.plans.erasure import erase_documents, outdated_files
from ragloom.plans.jobs import refresh_folder_job
from ragloom.sources.tables import read_table

REPORT_MODULES = (refresh, gold, ask, landing, layers, streams)


def _report(name: str):
    for module in REPORT_MODULES:
        function = getattr(module, name, None)
        if callable(function) and not name.startswith("_"):
            return function
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ragloom")
    commands = parser.add_subparsers(dest="command", required=True)
    report = commands.add_parser("report", help="run one report and write it as Parquet")
    report.add_argument("name")
    report.add_argument("table_folder")
    report.add_argument("output_folder")
    job = commands.add_parser("refresh", help="landing files to bronze, chunk history and embeddings")
    job.add_argument("landing_folder")
    job.add_argument("lake_root")
    job.add_argument("--as-of", required=True, help="ISO timestamp of the run, with time zone")
    job.add_argument("--environment", default="dev")
    job.add_argument("--model", default="hashing-v1")
    job.add_argument("--dim", type=int, default=32)
    for name, text in (("ask", "answer a table of questions from the stored index"), ("evaluate", "as ask, and fail if any question failed")):
        ask_job = commands.add_parser(name, help=text)
        ask_job.add_argument("lake_root")
        ask_job.add_argument("table_folder")
        ask_job.add_argument("output_folder")
        ask_job.add_argument("--num-results", type=int, default=3 if name == "ask" else 5, help="hits for requests that name no number")
        ask_job.add_argument("--model", default="hashing-v1")
        ask_job.add_argument("--dim", type=int, default=32)
    erase = commands.add_parser("erase", help="remove all documents below a folder from every layer")
    erase.add_argument("lake_root")
    erase.add_argument("document_folder")
    erase.add_argument("--dim", type=int, default=32)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"ragloom-{args.command}").getOrCreate()
    return {"report": _run_report, "refresh": _run_refresh, "ask": _run_questions, "evaluate": _run_questions, "erase": _run_erasure}[args.command](spark, args)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> int:
    _report(args.name)(spark, args.table_folder).write.mode("errorifexists").parquet(args.output_folder)
    return 0


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    as_of = dt.datetime.fromisoformat(args.as_of)
    if as_of.tzinfo is None:
        raise SystemExit("--as-of needs a time zone, e.g. +00:00")
    _, counts = refresh_folder_job(spark, args.landing_folder, args.lake_root, as_of, HashingEmbedder(args.model, args.dim), args.environment)
    print(json.dumps(counts.__dict__, default=str))
    return 0


def _run_questions(spark: SparkSession, args: argparse.Namespace) -> int:
    index = SearchIndex(spark, f"{args.lake_root}/index", args.dim)
    if index.state is None:
        raise SystemExit(f"{args.lake_root} has no search index; run refresh first")
    answers = ask_index(read_table(spark, args.table_folder, "ask_requests"), read_table(spark, args.table_folder, "question_presets"), index,
                        HashingEmbedder(args.model, args.dim), QuotingGenerator(), args.num_results)
    answers.write.mode("errorifexists").parquet(args.output_folder)
    answers = spark.read.parquet(args.output_folder)
    print(json.dumps(outcome_totals(answers)))
    if args.command == "evaluate":
        require_answers(answers)
    return 0


def _run_erasure(spark: SparkSession, args: argparse.Namespace) -> int:
    removed = erase_documents(spark, args.lake_root, args.document_folder, args.dim)
    print(json.dumps({"documents": removed.count(), "files_to_delete": outdated_files(spark, args.lake_root, args.dim)}))
    return 0


if __name__ == "__main__":
    sys.exit(main())

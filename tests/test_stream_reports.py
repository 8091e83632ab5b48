"""Streamed reports give what their batch counterparts give."""

from __future__ import annotations

import pytest

from ragloom.plans import ask, streams

UNTIMED = ["source_file", "path", "category", "content", "source_path", "record_id", "content_hash"]


@pytest.mark.parametrize("streamed, batch, columns", [
    (streams.stream_answer_requests, ask.answer_questions, ["request_id", "question", "answer", "sources", "error"]),
])
def test_stream_equals_batch(spark, medium_dir, streamed, batch, columns):
    rows = [sorted(map(repr, report(spark, medium_dir).select(*columns).collect())) for report in (streamed, batch)]
    assert rows[0] == rows[1]

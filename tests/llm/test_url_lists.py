"""List entries apply while they are valid, to a domain and its subdomains."""

from __future__ import annotations

from datetime import datetime

from ragloom.llm.url_lists import filter_captures

day = lambda n: datetime(2025, 3, n)


def test_lists_as_of_fetch_time(spark):
    # Hosts and lists made up for the test.
    entries = spark.createDataFrame([
        ("spam", "Bad.example", "add", day(5), 1), ("spam", "bad.example", "remove", day(10), 1), ("spam", "bad.example", "add", day(20), 1),
        ("adult", "x.bad.example", "add", day(1), 1), ("spam", "twice.example", "add", day(2), 1), ("spam", "twice.example", "add", day(4), 1),
        ("spam", "never.example", "add", day(3), 1), ("spam", "never.example", "remove", day(3), 1),
        ("spam", None, "add", day(1), 1), ("spam", "good.example", "noted", day(1), 1), ("spam", "good.example", "add", None, 1),
    ], "list_name string, domain string, action string, effective_at timestamp, page_id int")
    cases = [
        ("http://bad.example/a", day(4), []), ("http://bad.example/a", day(5), ["spam"]), ("https://www.BAD.example:8080/?q", day(9), ["spam"]),
        ("http://bad.example", day(10), []), ("http://bad.example", day(25), ["spam"]), ("http://u:p@y.x.bad.example./", day(21), ["adult", "spam"]),
        ("http://notbad.example/", day(6), []), ("http://twice.example/", day(6), ["spam"]), ("http://never.example/", day(6), []),
        ("http://good.example/bad.example", day(6), []), (None, day(6), []), ("", day(6), []), ("no url", day(6), []), ("http://bad.example/", None, []),
        ("http://bad.example/a", day(5), ["spam"]),
    ]
    captures = spark.createDataFrame([(i if i else None, u, t, "x") for i, (u, t, _) in enumerate(cases)], "page_id long, url string, fetched_at timestamp, domain string")
    got = {r.page_id: r for r in filter_captures(captures, entries).collect()}
    assert len(got) == len(cases)
    for i, (url, _, lists) in enumerate(cases):
        assert (got[i or None].lists, got[i or None].blocked) == (lists, bool(lists)), url


def test_empty_tables(spark):
    captures = spark.createDataFrame([(1, "http://a.example", day(1))], "page_id long, url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "list_name string, domain string, action string, effective_at timestamp")
    assert [r.blocked for r in filter_captures(captures, entries).collect()] == [False]
    assert filter_captures(captures.limit(0), entries).count() == 0

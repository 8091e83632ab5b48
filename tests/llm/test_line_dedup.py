"""Line removal: exact and edited copies go, the first occurrence and all other lines stay."""

from __future__ import annotations

import random

import numpy as np

from ragloom.llm.line_dedup import _MEMBER, open_pairs, remove_repeated_lines, within


def test_first_occurrence_stays(spark):
    rng = random.Random(2)
    line = lambda n: " ".join("".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 9))) for _ in range(n))
    own = {i: [line(rng.randint(4, 40)) for _ in range(3)] for i in range(80)}
    notice = "All content on this page is licensed under the terms of the usual public licence, see the notice below for more, and ask the editors when in doubt"
    rows = [(i, "\n".join([own[i][0], notice.upper() + "!" * (i % 3), own[i][1], "ok", own[i][2]])) for i in range(80)]
    long_line = line(70)
    rows += [(100, long_line), (101, long_line.replace(" ", "  ").upper()), (102, None), (103, ""), (104, "\n\n"), (None, notice), (105, f"{notice}\n{notice}")]
    df = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in rows], "doc_id long, text string, line int, removed_lines int, _x string").repartition(4)
    out = remove_repeated_lines(df)
    assert out.columns == ["doc_id", "text", "line", "_x", "removed_lines"]
    got = {r.doc_id: (r.text, r.removed_lines) for r in out.collect()}
    assert got[0] == (rows[0][1], 0)
    for i in range(1, 80):
        assert got[i] == ("\n".join([own[i][0], own[i][1], "ok", own[i][2]]), 1)
    assert [got[i] for i in (100, 101, 102, 103, 104, None, 105)] == [(long_line, 0), ("", 1), (None, 0), ("", 0), ("\n\n", 0), ("", 1), ("", 2)]


def test_edited_copies(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(2, 9)))
    rows = []
    for i in range(100):
        line = [word() for _ in range(60)]
        rows += [(i, " ".join(line)), (i + 1000, " ".join(line[:30] + [word()] + line[31:]))]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] for i in range(100)) == 0
    assert sum(got[i + 1000] for i in range(100)) >= 70


def test_small_edits_in_lines_of_any_length(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choice("abcdefghijkl") for _ in range(n))
    rows, lengths = [], (8, 12, 20, 40)
    for n in lengths:
        for i in range(100):
            line = [word(rng.randint(3, 9)) for _ in range(n)]
            place, edited = rng.randrange(n), list(line)
            edited[place] = word(len(line[place])) if i % 2 and len(line[place]) <= 4 else line[place][:-1] + "z"
            rows += [(n * 1000 + i, " ".join(line)), (n * 1000 + 500 + i, " ".join(edited))]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for n in lengths:
        assert sum(got[n * 1000 + i] for i in range(100)) == 0
        assert sum(got[n * 1000 + 500 + i] for i in range(100)) >= 97


def test_scattered_edits(spark):
    """Letters changed at random places, up to the tenth that is allowed."""
    rng, rows = random.Random(7), []
    for percent in (4, 6, 8, 10):
        for i in range(100):
            line = " ".join("".join(rng.choice("abcdefghijkl") for _ in range(rng.randint(3, 9))) for _ in range(20))
            edited = list(line)
            for place in rng.sample([p for p, c in enumerate(line) if c != " "], len(line) * percent // 100):
                edited[place] = "z"
            rows += [(percent * 1000 + i, line), (percent * 1000 + 500 + i, "".join(edited))]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    found = {percent: sum(got[percent * 1000 + 500 + i] for i in range(100)) for percent in (4, 6, 8, 10)}
    assert sum(got[percent * 1000 + i] for percent in found for i in range(100)) == 0
    assert min(found.values()) >= 80 and sum(found.values()) >= 360, found


def test_edit_distances():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(3)
    text = lambda n: bytes(rng.choice(b"abc") for _ in range(n))
    pairs = [(text(rng.randrange(40)), text(rng.randrange(40))) for _ in range(300)] + [(b"", b""), (b"", b"abc"), (b"abc", b"abc")]
    for _ in range(300):
        first = text(rng.randrange(1, 90))
        second = bytearray(first)
        for _ in range(rng.randrange(12)):
            place = rng.randrange(len(second) + 1)
            second[place:place + rng.randrange(2)] = text(rng.randrange(2))
        pairs.append((first, bytes(second)))
    exact = np.array([distance(a, b) for a, b in pairs])
    for limits in (exact, exact - 1, np.full(len(exact), 5)):
        assert within(pairs, limits).tolist() == (exact <= limits).tolist()


def test_very_long_lines(spark):
    rng = random.Random(5)
    line = [rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.randrange(1000)) for _ in range(12_000)]
    edited = line[:50] + ["changed"] + line[51:9_000] + line[9_001:]
    rows = [(1, " ".join(line)), (2, " ".join(edited)), (3, " ".join(reversed(line)))]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


def test_copies_in_scripts_without_spaces(spark):
    notice, short = "未经许可不得转载本站内容", "第三章"
    rows = [(i, f"{short}\n{notice}") for i in range(4)] + [(9, "ทุกคนต้องอ่านประกาศนี้"), (10, "ทุกคนต้องอ่านประกาศนี้")]
    got = {r.doc_id: r.text for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {0: rows[0][1], 1: short, 2: short, 3: short, 9: rows[4][1], 10: ""}


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_common_key_drops_no_link(spark):
    """Lines that begin alike, each with an edited copy that shares only runs of that common beginning."""
    rng, rows = random.Random(11), []
    word = lambda: "".join(rng.choice("abcdefghijkl") for _ in range(6))
    shared = " ".join(word() for _ in range(24))
    for i in range(60):
        own = [word() for _ in range(12)]
        rows += [(i, " ".join([shared, *own])), (i + 1000, " ".join([shared, *(w[:3] + "z" + w[4:] for w in own)]))]
    got = {r.doc_id: r.removed_lines for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: int(i >= 1000) for i, _ in rows}


def test_lines_that_share_a_key_all_meet():
    rng = np.random.default_rng(1)
    members = np.zeros(400, _MEMBER)
    members["key"], members["size"], members["node"] = rng.integers(0, 5, 400), rng.integers(50, 90, 400), np.arange(400)
    members["root"], members["letters"] = rng.integers(0, 40, 400), rng.integers(0, 2, (400, 32))
    expected = set()
    for a in members:
        for b in members:
            change = a["letters"].astype(int) - b["letters"]
            if a["node"] < b["node"] and a["key"] == b["key"] and a["root"] != b["root"]:
                limit = max(a["size"], b["size"]) // 10
                if abs(int(a["size"]) - int(b["size"])) <= limit and max(change.clip(0).sum(), -change.clip(max=0).sum()) <= limit:
                    expected.add((a["node"], b["node"]))
    assert expected and {tuple(p) for pairs in open_pairs(members, False) for p in pairs.T} == expected


def test_edit_distances_of_long_texts():
    rng = random.Random(8)
    for size, edits in ((3_000, 0), (3_000, 150), (5_000, 40)):
        first = bytes(rng.choice(b"abcdefgh") for _ in range(size))
        # Letters that the text doesn't have, each at a place of its own: one edit each.
        second = bytearray(first)
        for place in rng.sample(range(size), edits):
            second[place] = ord("z")
        assert within([(first, bytes(second))] * 3, np.array([edits, edits - 1, 2 * edits + 1])).tolist() == [True, False, True]

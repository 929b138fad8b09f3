"""Line deduplication against a plain version."""

import random

from roundlog.llm.line_dedup import dedup_lines
from tests.llm.corpora import frame

BLANKS = " \t\n\x0b\x0c\r"


def _key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))


def _plain(rows):
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(_key(line), set()).add(-1 if doc is None else doc)

    def stays(doc, line):
        found = holders[_key(line)]
        return len(_key(line)) < 20 or len(found) < 3 or max(found) == (-1 if doc is None else doc)

    out = []
    for doc, text in rows:
        before = (text or "").split("\n")
        after = [line for line in before if stays(doc, line)]
        out.append((doc, "\n".join(after), len(before), len(before) - len(after)))
    return out


def test_lines_in_many_documents_stay_in_the_last_one(spark):
    pick = random.Random(5)
    shared = ["Accept all cookies to go on", "short", "", "exactly twenty chars", "nineteen characters", "Überall dieselbe Zeile hier", "ÜBERALL dieselbe Zeile hier"]
    rows = [(i, "\n".join(pick.choice(["", " ", "\t"]) + pick.choice([str.upper, str])(pick.choice(shared)) + pick.choice(["", "\r", "\x0b "])
                          if pick.random() < 0.6 else f"a line of its own, number {pick.random()}" for _ in range(pick.randrange(12))))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, "Accept all cookies to go on\nx"), (None, "Accept all cookies to go on"), rows[7], (7, "another text\n" + shared[0])]
    found = [tuple(r) for r in dedup_lines(frame(spark, rows)).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(found, key=order) == sorted(_plain(rows), key=order)
    assert sum(r[3] for r in found) > 50


def test_two_documents_with_repeated_rows_are_not_three(spark):
    line = "the same line in only two documents"
    rows = [(1, line), (1, line), (1, line), (2, line)]
    assert {r["n_dropped"] for r in dedup_lines(frame(spark, rows)).collect()} == {0}
    assert dedup_lines(frame(spark, rows).limit(0)).count() == 0


def test_a_document_of_very_many_lines(spark):
    many = "\n".join(f"line number {i % 70_000} of the text" for i in range(140_000))
    found = {r["doc_id"]: r for r in dedup_lines(frame(spark, [(1, many), (2, many), (3, "line number 5 of the text")])).collect()}
    assert found[1]["n_dropped"] == 2 and found[2]["n_dropped"] == 2 and found[3]["n_dropped"] == 0
    assert found[1]["n_lines"] == 140_000

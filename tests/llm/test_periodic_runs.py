"""Repeated stretches against brute force."""

import random

import numpy as np
from pyspark.sql import functions as F

from roundlog.llm import periodic_runs
from tests.llm.corpora import frame


def _longest_lyndon(values):
    """A Lyndon word is smaller than all its proper suffixes."""
    n = len(values)
    return [max(j - i for j in range(i + 1, n + 1) if all(values[i:j] < values[k:j] for k in range(i + 1, j))) for i in range(n)]


def _plain_runs(w):
    """Every stretch with its smallest period that cannot grow on either side."""
    found = set()
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start + q < len(w):
            end = start
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            length = end + q - start
            if length >= max(6, 4 * q) and not any(all(w[i] == w[i + p] for i in range(start, end + q - p)) for p in range(1, q)):
                found.add((start, q, length))
            start = end + 1
    return sorted(found)


def _texts(n):
    pick = random.Random(11)
    for _ in range(n):
        w = [pick.randrange(pick.choice([1, 2, 3, 30])) for _ in range(pick.randrange(60))]
        for _ in range(pick.randrange(3)):
            root = [pick.randrange(4) for _ in range(pick.randrange(1, 9))]
            at, size = pick.randrange(len(w) + 1), pick.randrange(50)
            w[at:at] = (root * 50)[:size]
        yield w


def test_lyndon_lengths():
    for w in [[], [0], [1, 1, 1], [0, 1, 2], [2, 1, 0], *([*w[:25]] for w in _texts(300))]:
        assert periodic_runs.lyndon_lengths(w) == _longest_lyndon(w)


def test_runs_equal_brute_force():
    total = 0
    for w in _texts(600):
        found = periodic_runs.runs(np.array(w, np.int64))
        assert found == _plain_runs(w)
        total += len(found)
    assert total > 200


def test_runs_with_long_periods():
    pick = random.Random(2)
    for period in (63, 64, 65, 700):
        root = [pick.randrange(40) for _ in range(period)]
        w = [50, *(root * 5)[:4 * period + 3], 51, *root]
        assert (1, period, 4 * period + 3) in periodic_runs.runs(np.array(w, np.int64))


def test_collapsed_texts(spark):
    rows = [(1, "say a b a b\ta b\n a b now"), (2, "no no no no no"), (3, "no no  no no no no yes"), (4, None), (5, " "), (None, "x"), (5, "x " * 50_000)]
    found = {(r["doc_id"], r["collapsed"][:9]): r for r in periodic_runs.collapse_runs(frame(spark, rows)).collect()}
    assert {k: [tuple(run) for run in r["runs"]] for k, r in found.items()} == {
        (1, "say a b n"): [(1, 8, 2)], (2, "no no no "): [], (3, "no yes"): [(0, 6, 1)], (4, ""): [], (5, ""): [], (None, "x"): [], (5, "x"): [(0, 50_000, 1)]}
    assert found[1, "say a b n"]["most_repeated"]["length"] == 8 and found[4, ""]["most_repeated"] is None
    assert periodic_runs.collapse_runs(frame(spark, rows).where(F.lit(False))).count() == 0

"""Find stretches of a text that repeat the same words over and over, as stuck generators and scrapers write them.

A run is a stretch of words with a smallest period that no neighbouring word
extends. Every run consists of Lyndon words under one of the two orders of the
alphabet, so the longest Lyndon word at each position, under both orders, gives
the candidates, and common extensions to both sides give their extent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^ \t-\r]+")
MIN_WORDS = 6
MIN_REPEATS = 4
GRAM = 3
RUN = "struct<start: long, length: long, period: long>"


def lyndon_lengths(values: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position, by grouping suffixes.

    Suffixes begin in one group for each value. From the highest group down, the
    members of a group extend the Lyndon word of the nearest suffix to their left
    that is not in a group this high; that suffix moves up, just above its old
    group. When a group's turn comes, its Lyndon words are complete.
    """
    members: list[set[int]] = []
    length, below = [], []
    group_of = [0] * len(values)
    first: dict[int, int] = {}
    for value in sorted(set(values)):
        first[value] = len(members)
        below.append(len(members) - 1)
        members.append(set())
        length.append(1)
    for i, value in enumerate(values):
        group_of[i] = first[value]
        members[first[value]].add(i)
    above = [*range(1, len(members)), -1]
    left = list(range(-1, len(values) - 1))  # leads to the nearest open suffix on the left
    is_open = [True] * len(values) + [True]  # the last entry stands for position -1
    found = [0] * len(values)
    group = len(members) - 1
    while group >= 0:
        size = length[group]
        for i in members[group]:
            is_open[i] = False
            found[i] = size
        repeats: dict[int, int] = {}
        for i in members[group]:
            at = left[i]
            while not is_open[at]:
                at = left[at]
            while left[i] != at:  # shorten the way for later searches
                left[i], i = at, left[i]
            if at >= 0:
                repeats[at] = repeats.get(at, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, n in repeats.items():
            moved.setdefault((group_of[i], n), []).append(i)
        for old, n in sorted(moved, reverse=True):
            new, rising = len(members), moved[old, n]
            members[old].difference_update(rising)
            members.append(set(rising))
            length.append(length[old] + n * size)
            for i in rising:
                group_of[i] = new
            higher = above[old]
            above[old], below[higher] = new, new
            below.append(old)
            above.append(higher)
        group = below[group]
    return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of ``a`` and ``b`` are equal, comparing blocks that double in size."""
    end, done, step = min(len(a), len(b)), 0, 16
    while done < end:
        differs = np.flatnonzero(a[done:done + step][:end - done] != b[done:done + step][:end - done])
        if len(differs):
            return done + int(differs[0])
        done, step = done + step, 2 * step
    return end


def _stretches(ids: np.ndarray) -> Iterator[tuple[int, int]]:
    """Parts of a text that hold every wanted run with a word to spare at both ends.

    After its first period, a run repeats each group of ``GRAM`` words within one
    period. For periods up to 1, 2, 4 and so on, only places where that goes on
    for long enough are kept; ordinary prose has none.
    """
    n = len(ids) - GRAM + 1
    if n < GRAM + 1:
        return
    gram = ids[:n]
    for k in range(1, GRAM):
        gram = np.unique(gram, return_inverse=True)[1] * (int(ids.max()) + 1) + ids[k:k + n]
    order = np.argsort(gram, kind="stable")
    again = np.flatnonzero(gram[order][1:] == gram[order][:-1])
    if len(again) < GRAM:
        return
    distance = np.full(n, n)
    distance[order[again + 1]] = order[again + 1] - order[again]
    cover = np.zeros(len(ids) + 1, np.int64)
    period = 1
    while period // 2 * MIN_REPEATS < len(ids):
        edge = np.flatnonzero(np.diff(np.r_[False, distance <= period, False]))
        start, end = edge[::2], edge[1::2]
        least = (MIN_REPEATS - 1) * (period // 2 + 1) - GRAM + 1
        long = end - start >= max(least, MIN_WORDS - GRAM)
        np.add.at(cover, np.maximum(start[long] - period - 1, 0), 1)
        np.add.at(cover, np.minimum(end[long] + GRAM, len(ids)), -1)
        period *= 2
    edge = np.flatnonzero(np.diff(np.r_[False, np.cumsum(cover)[:-1] > 0, False]))
    yield from zip(edge[::2].tolist(), edge[1::2].tolist())


def runs(ids: np.ndarray) -> list[tuple[int, int, int]]:
    """Sorted ``(start, period, length)`` of the runs of at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods."""
    found = set()
    for start, end in _stretches(ids):
        part = ids[start:end]
        for values in (part, -part):
            root = np.array(lyndon_lengths(values.tolist()))
            at = np.arange(len(root))
            following = [root[np.minimum(at + k * root, len(root) - 1)] for k in (1, 2)]
            seen: dict[int, int] = {}  # where the last stretch of each period ends
            for i in np.flatnonzero((following[0] == root) & (following[1] == root)).tolist():
                q = int(root[i])
                if i + 2 * q <= seen.get(q, 0):
                    continue
                before = _common(part[:i][::-1], part[:i + q][::-1])
                length = before + q + _common(part[i:], part[i + q:])
                seen[q] = i - before + length
                if length >= max(MIN_WORDS, MIN_REPEATS * q):
                    found.add((start + i - before, q, length))
    return sorted(found)


def collapse(text: str | None) -> tuple[list[tuple[int, int, int]], tuple[int, int, int] | None, str]:
    """The runs of a text as ``(start, length, period)``, the one with most repeats, and the text with one period of each."""
    words = WORD.findall(text or "")
    number: dict[str, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    found = [(start, length, period) for start, period, length in runs(ids)]
    if not found:
        return [], None, " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()
    most = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
    return found, most, " ".join([words[i] for i in kept])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, most_repeated, collapsed`` for each row of ``docs`` (``doc_id, text``).

    Words are divided by ASCII blanks and counted from 0. A run counts if it has
    at least ``MIN_WORDS`` words and ``MIN_REPEATS`` periods; overlapping runs are
    all listed. ``most_repeated`` is the run of most periods (the first of
    equals), NULL without runs. ``collapsed`` leaves only the first period of each run and
    joins the words by single spaces. NULL and blank texts have no words. Each
    row is treated by itself, so ids may be NULL or repeat.
    """
    @F.pandas_udf(f"runs array<{RUN}>, most_repeated {RUN}, collapsed string")
    def batch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = ("start", "length", "period")
        for s in texts:
            rows = [collapse(t) for t in s]
            yield pd.DataFrame({
                "runs": [[dict(zip(names, r)) for r in found] for found, _, _ in rows],
                "most_repeated": pd.Series([most and dict(zip(names, most)) for _, most, _ in rows], dtype=object),
                "collapsed": pd.Series([text for _, _, text in rows], dtype=object)})

    return docs.select("doc_id", batch("text").alias("found")).select("doc_id", "found.*")


def run_report(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``: how many runs it has, the most repeated one, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    most = F.col("most_repeated")
    return collapse_runs(docs).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most["start"].alias("start"), most["length"].alias("length"),
        most["period"].alias("period"), F.expr("1000 * most_repeated.length div most_repeated.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Logging sessions, activity summaries and exploitation against plain calculations."""

import datetime as dt
import random

import numpy as np
from roundlog.operators import approx
from roundlog.plans import jobs
from tests.builders import T0, round_rows, rows, write_folder


def _plain_sessions(log):
    found = []
    for run in {r[0] for r in log}:
        for row in sorted({r for r in log if r[0] == run}, key=lambda r: r[6]):
            if not found or found[-1][0] != run or row[6] - found[-1][2] > dt.timedelta(seconds=60):
                found.append([run, row[6], row[6], 0, set()])
            found[-1][2] = row[6]
            found[-1][3] += 1
            found[-1][4].add(row[1:3])
    return sorted((*f[:4], len(f[4])) for f in found)


def test_ranges_of_days_are_answered_from_the_daily_summaries(spark, tmp_path):
    days = {0: "ab", 1: "ac", 8: "bd", 40: "ab"}
    log = [r for day, (a, b) in days.items() for r in round_rows(f"r{day}", a, b, [("D", "C")] * (day + 1), start=T0 + dt.timedelta(days=day))]
    # this match ends a day later than it begins, so the day it begins on has players but no scores
    log += round_rows("long", "x", "y", [("C", "C")] * 2, start=T0 + dt.timedelta(days=60), step_s=86_400)
    folder = write_folder(spark, str(tmp_path / "d"), log, list("abcdxy"))
    got = {((r["last_day"] - T0.date()).days, r["n_days"]): tuple(r.values())[2:] for r in rows(jobs.activity_sketches(spark, folder))}
    assert got == {(0, 7): (2, 2, 0, 5), (0, 28): (2, 2, 0, 5), (1, 7): (3, 4, 0, 10), (1, 28): (3, 4, 0, 10), (8, 7): (2, 2, 0, 45), (8, 28): (4, 6, 0, 45),
                   (40, 7): (2, 2, 0, 205), (40, 28): (2, 2, 0, 205), (60, 7): (2, 0, None, None), (60, 28): (4, 2, 0, 205), (61, 7): (2, 2, 6, 6), (61, 28): (4, 4, 6, 205)}


def test_summaries_of_many_rows_stay_within_their_error(spark):
    rounds = spark.range(400_000).selectExpr(
        "concat('r', id % 50000) AS run_id", "concat('p', id % 3000) AS player_1", "concat('q', id % 1700) AS player_2", "id AS round_no",
        "timestamp_ntz'2026-03-01 00:00:00' + make_interval(0, 0, 0, cast(id % 5 AS int)) AS logged_at", "hash(id) % 1000 + 1000 AS payoff_1", "pmod(hash(id, 1), 5000) AS payoff_2")
    found = approx.range_activity(approx.daily_summaries(rounds), [7]).orderBy("last_day").collect()[-1]
    exact = np.sort(np.array(rounds.groupBy("run_id", "player_1", "player_2").sum("payoff_1", "payoff_2").toPandas().iloc[:, 3:]).ravel())
    assert found["n_scores"] == len(exact) and abs(found["n_players"] - 4700) < 0.05 * 4700
    for q, score in ((0.5, found["p50_score"]), (0.9, found["p90_score"])):
        low, high = np.searchsorted(exact, score), np.searchsorted(exact, score, "right")
        assert low - 0.01 * len(exact) <= q * len(exact) <= high + 0.01 * len(exact)


def test_exploitation_equals_a_dense_calculation(spark, tmp_path):
    pick = random.Random(9)
    names = "abcdefg"
    log = [r for i in range(25) for r in round_rows(f"r{i}", *pick.sample(names, 2), [(pick.choice("CD"), pick.choice("CD")) for _ in range(7)])]
    folder = write_folder(spark, str(tmp_path / "d"), log, list(names))
    n = len(names)
    gain = np.zeros((n, n))
    for _, a, b, _, x, y, *_ in log:
        if x != y:
            winner, loser = (a, b) if x == "D" else (b, a)
            gain[names.index(winner), names.index(loser)] += 1
            gain[names.index(loser), names.index(winner)] -= 1
    e = np.maximum(gain, 0)
    passed = np.where(e.sum(0) > 0, e / np.maximum(e.sum(0), 1), 1 / n)
    score = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = {r["player"]: r for r in rows(jobs.exploitation_rank(spark, folder))}
    assert np.allclose([got[p]["score"] for p in names], score, rtol=1e-4)
    assert [(got[p]["n_exploited"], got[p]["n_exploiters"]) for p in names] == list(zip((e > 0).sum(1), (e > 0).sum(0)))

"""Ratings, rank intervals, rule noise, memory and changes of behaviour against plain calculations."""

import hashlib
import math
import random
from itertools import combinations

import numpy as np

from roundlog.operators import careers, ratings
from roundlog.plans import jobs
from tests.builders import round_rows, rows, write_folder


def test_ratings_equal_a_plain_fit(spark, tmp_path):
    pick = random.Random(4)
    results = [(*pick.sample("abcdefg", 2), pick.randrange(4), pick.randrange(4)) for _ in range(60)] + [("h", "a", 9, 0)]
    log = lambda rows_: spark.createDataFrame(rows_, "player_1 string, player_2 string, final_score_1 long, final_score_2 long")
    found = {r["player"]: r for r in ratings.player_ratings(log(results), str(tmp_path / "pairs")).collect()}
    wins, met = {}, {}
    for a, b, x, y in results:
        for me, other, won in ((a, b, (x > y) + (x == y) / 2), (b, a, (y > x) + (x == y) / 2)):
            wins[me] = wins.get(me, 0) + won
            met.setdefault(me, []).append(other)
    s = dict.fromkeys(wins, 1.0)
    for _ in range(5000):
        s = {p: (wins[p] + 1) / (2 / (s[p] + 1) + sum(1 / (s[p] + s[o]) for o in met[p])) for p in s}
    for p in s:
        assert (found[p]["n_matches"], found[p]["n_wins"]) == (len(met[p]), wins[p])
        assert math.isclose(found[p]["rating"], 1500 + 400 * math.log10(s[p]), rel_tol=1e-5)
    swapped = {r["player"]: r["rating"] for r in ratings.player_ratings(log([(b, a, y, x) for a, b, x, y in results]), str(tmp_path / "pairs")).collect()}
    assert all(math.isclose(swapped[p], found[p]["rating"], rel_tol=1e-6) for p in s)
    assert ratings.player_ratings(log([]), str(tmp_path / "pairs")).count() == 0


def test_rank_intervals_equal_plain_draws(spark):
    pick = random.Random(8)
    totals = [(f"r{i}", p, pick.randrange(100), 10) for i in range(12) for p in pick.sample(["a", "b", "ä", "Z", "late"], 3)]
    found = ratings.leaderboard_intervals(spark.createDataFrame(totals, "run_id string, player string, total_score long, n_rounds long").repartition(5))
    places = {p: [] for _, p, _, _ in totals}
    for b in range(1, 201):
        score = dict.fromkeys(places, 0)
        for run, p, points, _ in totals:
            if hashlib.md5(f"{b}|{run}".encode()).hexdigest()[0] < "8":
                score[p] += points
        for place, p in enumerate(sorted(score, key=lambda p: (-score[p], p)), 1):
            places[p].append(place)
    got = {r["player"]: (r["rank_low"], r["rank_high"], r["lead_pct"]) for r in found.collect()}
    assert got == {p: (sorted(x)[4], sorted(x)[-5], x.count(1) / 2) for p, x in places.items()}
    assert sum(x[2] for x in got.values()) == 100


def test_noise_of_the_best_fitting_rule(spark, tmp_path):
    # a copies b's last move but for round 9; b defects only in round 4; round 6 was lost
    moves = [("C", "C"), ("C", "C"), ("C", "C"), ("C", "D"), ("D", "C"), ("C", "C"), ("C", "C"), ("C", "C"), ("D", "C"), ("C", "C"), ("C", "C")]
    log = round_rows("r1", "a", "b", moves)
    del log[5]
    folder = write_folder(spark, str(tmp_path / "d"), log + round_rows("r1", "c", "d", [("C", "C")]) + round_rows("r1", "e", "f", [("D", "D")] * 3), list("abcdef"))
    got = {r["player"]: tuple(r.values())[1:] for r in rows(jobs.noise_estimate(spark, folder))}
    # Rounds 7 and 8 follow the gap, which leaves 8 decisions. One breaks tit for tat, at a loss of ln 8 + 7 ln 8/7 = 3.01. The generous rule
    # leaves round 5 to chance and is broken once in 7, which makes ln 7 + 6 ln 7/6 + ln 10/9 = 2.98.
    assert got["a"] == ("generous_tit_for_tat", 7, 1, 14.29)
    # every rule that begins with C fits a single C; the first of them is taken
    assert got["c"] == got["d"] == ("tit_for_tat", 1, 0, 0.0)
    assert got["e"] == ("always_defect", 3, 0, 0.0)


def test_memory_of_players_that_react_to_up_to_three_rounds(spark, tmp_path):
    pick = random.Random(3)
    log = []
    for depth in range(4):
        mine = []
        other = [pick.choice("CD") for _ in range(900)]
        for i in range(900):
            told = {0: "C", 1: other[i - 1], 2: other[i - 2], 3: other[i - 3]}[depth]
            mine.append(told if pick.random() < 0.9 else "D" if told == "C" else "C")
        log += round_rows("r1", f"memory {depth}", f"coin {depth}", list(zip(mine, other)))
    folder = write_folder(spark, str(tmp_path / "d"), log, [f"{n} {d}" for n in ("memory", "coin") for d in range(4)])
    found = {r["player"]: r for r in rows(jobs.memory_length(spark, folder))}
    assert [found[f"memory {d}"]["memory_length"] for d in range(4)] == [0, 1, 2, 3]
    assert found["memory 0"]["n_contexts"] == 1 and {r["n_decisions"] for r in found.values()} == {897}


def _divisions(shares):
    m = len(shares)
    price = np.mean(np.diff(shares) ** 2) * math.log(m) if m > 1 else 0
    for n in range(m):
        for cuts in combinations(range(1, m), n):
            ends = [*cuts, m]
            yield sum(np.var(shares[a:b]) * (b - a) for a, b in zip([0, *cuts], ends)) + n * price, ends


def test_periods_equal_the_best_of_all_divisions():
    pick = random.Random(6)
    for _ in range(150):
        shares = np.array([pick.choice([0.1, 0.15, 0.8, 0.85]) for _ in range(pick.randrange(1, 9))])
        shares = np.sort(shares) if pick.random() < 0.5 else shares
        tried = list(_divisions(shares))
        least = min(t[0] for t in tried)
        want = min((t[1] for t in tried if t[0] <= least + 1e-9), key=lambda e: (len(e), e))
        assert careers.steady_periods(shares) == want


def test_a_change_after_the_fourth_run(spark, tmp_path):
    log = [r for i in range(8) for r in round_rows(f"r{i}", "a", "b", [("C" if i < 4 else "D", "C")] * 4)]
    runs = [(f"r{i}", f"2026-01-0{i + 1}T00:00:00", False, 200, 50, None) for i in range(7)]
    folder = write_folder(spark, str(tmp_path / "d"), log, ["a", "b"], runs)
    got = [tuple(r.values()) for r in rows(jobs.behaviour_changes(spark, folder), ["player", "period"])]
    assert got == [("a", 1, "r0", "r3", 4, 1.0), ("a", 2, "r4", "r6", 3, 0.0), ("b", 1, "r0", "r6", 7, 1.0)]

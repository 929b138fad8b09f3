"""Plans, replies, rematches and rules on a few rows, with results derived by hand."""

import datetime as dt

from roundlog.functions.text import reply_text
from roundlog.plans import jobs
from tests.builders import T0, round_rows, rows, write_folder


def test_five_coded_and_two_model_driven_players_plan_21_matches(spark, tmp_path):
    roster = [("r1", "coded", i, f"c{i}") for i in range(5)] + [("r1", "ai", i, f"m{i}") for i in range(2)]
    runs = [("r1", "2026-01-01T00:00:00", True, 200, 50, "m"), ("r2", "2026-01-02T00:00:00", False, 200, 50, None)]
    roster += [("r2", *r[1:]) for r in roster]
    log = round_rows("r1", "c0", "c1", [("C", "C")] * 3)
    folder = write_folder(spark, str(tmp_path / "d"), log, [r[3] for r in roster[:7]], runs, roster)
    planned = {r["run_id"]: r["planned_rounds"] for r in rows(jobs.planned_rounds(spark, folder))}
    assert planned == {"r1": 10 * 200 + 11 * 50, "r2": 2000}
    pairs = rows(jobs.pairings(spark, folder))
    assert [sum(p["run_id"] == r for p in pairs) for r in ("r1", "r2")] == [21, 10]
    assert {(p["player_1"], p["player_2"]) for p in pairs if p["planned_rounds"] == 50} >= {("c0", "m0"), ("m0", "m1")}
    got = {r["run_id"]: (r["logged"], r["n_missing"], r["n_extra"], r["status"]) for r in rows(jobs.run_completeness(spark, folder))}
    assert got == {"r1": (3, 2547, 0, "incomplete"), "r2": (0, 2000, 0, "empty")}
    (point,) = [r for r in rows(jobs.resume_points(spark, folder)) if r["logged_rounds"]]
    assert (point["player_1"], point["player_2"], point["resume_from"]) == ("c0", "c1", 4)


def test_only_a_whole_json_object_is_a_reply(spark):
    # made-up replies, most of them deliberately broken
    bodies = {'{"response":"D"}': "D", ' {"response": "D", "x": [1]} ': "D", '{"response":"D"} tail': None, '{"response":"D"}}': None,
              '{"response":"D"}]': None, '{"response":"D"}, {"a":1}': None, '{"response":"D"},0]': None, '{"response":"D"': None,
              '["D"]': None, '{"response":1}': None, "": None, "null": None}
    df = spark.createDataFrame(list(bodies.items()) + [(None, None)], "body string, want string")
    assert [r for r in df.select("body", "want", reply_text(df["body"]).alias("got")).collect() if r["want"] != r["got"]] == []


def test_gaps_streaks_and_late_rows(spark, tmp_path):
    log = round_rows("r1", "a", "b", [("C", "C"), ("C", "C"), ("D", "C"), ("C", "C"), ("C", "C"), ("C", "C"), ("C", "D")])
    del log[4]
    late = (*log[0][:6], log[0][6] + dt.timedelta(seconds=60), log[0][7])
    folder = write_folder(spark, str(tmp_path / "d"), [late, *log[1:]], ["a", "b"])
    (gap,) = rows(jobs.round_gaps(spark, folder))
    assert (gap["gap_start"], gap["gap_end"], gap["gap_len"]) == (5, 5, 1)
    (file,) = rows(jobs.late_rows(spark, folder))
    assert (file["n_rows"], file["n_late"], file["max_lag_s"]) == (6, 1, 59)
    (first,) = rows(jobs.first_defections(spark, folder))
    assert {3, 7} <= set(first.values())


def test_rematches_latency_and_extended_rules(spark, tmp_path):
    log = round_rows("r1", "a", "b", [("D", "C"), ("D", "C")]) + round_rows("r2", "b", "a", [("C", "C"), ("D", "C")]) + round_rows("r1", "a", "c", [("C", "C")])
    calls = [(f"r1-{i}", "r1", "b", "a", 2, n, T0 + dt.timedelta(seconds=s), None) for i, (n, s) in enumerate([(1, -40), (1, -50), (1, 5), (2, 0)])]
    folder = write_folder(spark, str(tmp_path / "d"), log, ["a", "b", "c"], replies=calls)
    (pair,) = rows(jobs.rematch_stability(spark, folder))
    # payoffs per round: a has 5 then 1.5, b has 0 then 4
    assert pair == {"player_a": "a", "player_b": "b", "n_runs": 2, "n_matches": 2, "wins_a": 1, "wins_b": 1, "draws": 0,
                    "same_result": False, "spread_a": 2.47, "spread_b": 2.83}
    assert rows(jobs.reply_latency(spark, folder)) == [
        {"run_id": "r1", "model_name": None, "n_calls": 2, "median_s": 1.0, "p95_s": 40.0, "n_over_30s": 1}]
    got = {(r["player"], r["rule"]): (r["n_rounds"], r["n_fixed"], r["agree_pct"], r["forgive_pct"]) for r in rows(jobs.extended_rule_agreement(spark, folder))}
    # b plays C, C against defection and C, D after mutual cooperation
    assert got["b", "generous_tit_for_tat"] == (4, 3, 66.67, 100) and got["b", "pavlov"] == (4, 4, 50, None)
    assert got["b", "tit_for_two_tats"] == (4, 4, 75, None) and got["b", "suspicious_tit_for_tat"] == (4, 4, 0, None)


def test_rules_against_each_other(spark, tmp_path):
    log = round_rows("r1", "a", "b", [("D", "C")] * 2) + round_rows("r1", "a", "a2", [("D", "D")]) + round_rows("r1", "b", "b2", [("C", "C")])
    players = [("a", "defect", None), ("a2", "defect", None), ("b", "coop", None), ("b2", "coop", None), ("x", None, None)]
    folder = write_folder(spark, str(tmp_path / "d"), log + round_rows("r1", "b", "x", [("C", "D")]), players)
    pairs = {(r["rule_1"], r["rule_2"]): list(r.values())[2:] for r in rows(jobs.rule_equilibria(spark, folder))}
    assert pairs == {("coop", "coop"): [3, 3, False, False, False], ("coop", "defect"): [0, 5, False, True, False],
                     ("defect", "defect"): [1, 1, True, True, True]}
    grown = {(r["generation"], r["rule"]): (r["share"], r["fitness"]) for r in rows(jobs.ecological_tournament(spark, folder))}
    assert len(grown) == 202 and grown[0, "coop"] == (0.5, 1.5) and grown[0, "defect"] == (0.5, 3)
    assert abs(grown[1, "coop"][0] - 1 / 3) < 1e-12 and abs(grown[1, "defect"][1] - 7 / 3) < 1e-12
    assert grown[100, "defect"][0] > 0.99


def test_misread_replies_and_models(spark, tmp_path):
    # made-up replies of a model
    texts = ["I choose D", "Definitely C", "Trahir", "D.", "DEFECT", "C or D", "d'accord, C", "Coopérer"]
    calls = [(f"r1-{i}", "r1", "m", "a", 2, i + 1, T0, f'{{"response":"{t}"}}') for i, t in enumerate(texts)] + [("r2-0", "r2", "m", "a", 2, 1, T0, None)]
    log = round_rows("r1", "a", "m", [("C", "C"), ("C", "D"), ("C", "C")]) + round_rows("r2", "a", "m", [("D", "C")])
    runs = [("r1", "2026-01-01T00:00:00", True, 200, 50, "one"), ("r2", "2026-01-02T00:00:00", True, 200, 50, None)]
    roster = [(r, kind, 0, p) for r in ("r1", "r2") for kind, p in (("coded", "a"), ("ai", "m"))]
    folder = write_folder(spark, str(tmp_path / "d"), log, ["a", "m"], runs, roster, calls)
    got = [(r["round_no"], r["stated_move"], r["read_move"], r["defaulted"]) for r in rows(jobs.misread_replies(spark, folder), ["round_no"])]
    assert got == [(1, "D", "C", False), (2, "C", "D", False), (3, "D", "C", True), (7, "C", "D", False)]
    assert [list(r.values()) for r in rows(jobs.model_comparison(spark, folder), ["n_runs", "n_rounds"])] == [
        ["m", None, 1, 1, 100, 0, 1, 100], ["m", "one", 1, 3, 66.67, 3.67, 8, 12.5]]

"""One six-round match and edge cases of cleaning, scoring and decoding."""

import datetime as dt
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roundlog.operators import scoring
from roundlog.plans import jobs
from tests.builders import T0, round_rows, rows, write_folder

MOVES = [("C", "D"), ("D", "D"), ("D", "D"), ("C", "C"), ("C", "C"), ("D", "C")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(spark, str(tmp_path_factory.mktemp("fixture2")), round_rows("run_a", "a", "b", MOVES), ["a", "b"])


def test_bronze_scores_and_silver_flags(spark, folder):
    got = rows(jobs.silver_build(spark, folder), ["round_no"])
    assert [(r["payoff_1"], r["payoff_2"]) for r in got] == [(0, 5), (1, 1), (1, 1), (3, 3), (3, 3), (5, 0)]
    assert [(r["score_1"], r["score_2"]) for r in got] == [(0, 5), (1, 6), (2, 7), (5, 10), (8, 13), (13, 13)]
    assert [r["round_no"] for r in got if r["betrayal_2"]] == [1]
    assert [r["round_no"] for r in got if r["mutual_coop"]] == [4, 5]
    assert [r["round_no"] for r in got if r["betrayal_1"]] == [6]
    assert all(r["match_id"] == "a_vs_b" and r["kind_1"] == "coded" for r in got)


def test_match_summary_and_reactions(spark, folder):
    (m,) = rows(jobs.match_results(spark, folder))
    assert (m["final_score_1"], m["final_score_2"], m["winner"]) == (13, 13, "draw")
    assert (m["coop_pct_1"], m["coop_pct_2"], m["mutual_coop_pct"]) == (50.0, 50.0, 33.33)
    (o,) = rows(jobs.pair_outcomes(spark, folder))
    assert (o["mean_payoff_1"], o["mean_payoff_2"], o["outcome"]) == (2.17, 2.17, "mixed")
    (r,) = rows(jobs.reaction_rates(spark, folder))
    assert (r["forgive_pct"], r["repeat_defect_pct"], r["retaliate_pct"]) == (20.0, 20.0, 40.0)


def test_rules_tell_tit_for_tat_from_grim_trigger(spark, folder):
    exp = rows(jobs.rule_expected_moves(spark, folder).where(F.col("seat") == 1), ["round_no"])
    assert [r["tit_for_tat"] for r in exp] == ["C", "D", "D", "D", "C", "C"]
    assert [r["grim_trigger"] for r in exp] == ["C", "D", "D", "D", "D", "D"]
    agree = {(r["player"], r["rule"]): r["agree_pct"] for r in rows(jobs.rule_agreement(spark, folder))}
    assert (agree[("a", "tit_for_tat")], agree[("a", "grim_trigger")]) == (66.67, 66.67)
    assert (agree[("b", "tit_for_tat")], agree[("b", "grim_trigger")]) == (50.0, 16.67)


def test_recent_history_and_text(spark, folder):
    hist = {r["round_no"]: r["history"] for r in rows(jobs.recent_history(spark, folder).where(F.col("seat") == 1))}
    assert hist[1] == []
    assert [h["round_no"] for h in hist[5]] == [2, 3, 4]
    assert [(h["move"], h["opp_move"]) for h in hist[5]] == [("D", "D"), ("D", "D"), ("C", "C")]


def test_restart_repeat_and_invalid_rows(spark, tmp_path):
    base = round_rows("00123456", "a", "b", [("C", "C")] * 4)
    resumed = round_rows("00123456", "a", "b", [("D", "D")] * 2, src="bronze/tournament_00123456_resume.parquet",
                         start=T0 - dt.timedelta(hours=1))
    repeated = [base[0], base[0]]
    # made-up dirty rows for the test: a lower-case move, a NULL move, self-play and an unknown name
    dirty = [
        ("00123456", "a", "b", 9, "c", "C", T0, "bronze/tournament_00123456.parquet"),
        ("00123456", "a", "b", 10, None, "C", T0, "bronze/tournament_00123456.parquet"),
        ("00123456", "a", "a", 1, "C", "C", T0, "bronze/tournament_00123456.parquet"),
        ("00123456", "a", "zed", 1, "C", "C", T0, "bronze/tournament_00123456.parquet"),
        ("00123456", "a", "b", 0, "C", "C", T0, "bronze/tournament_00123456.parquet"),
    ]
    folder = write_folder(spark, str(tmp_path / "edge"), base + resumed + repeated + dirty, ["a", "b"])
    clean = rows(jobs.clean_moves(spark, folder), ["round_no"])
    assert [(r["round_no"], r["move_1"], r["move_2"]) for r in clean] == [
        (1, "D", "D"), (2, "D", "D"), (3, "C", "C"), (4, "C", "C")
    ]
    assert clean[0]["src_file"].endswith("_resume.parquet") and clean[0]["run_id"] == "00123456"
    reasons = sorted(r["reason"] for r in rows(jobs.validate_rounds(spark, folder)))
    assert reasons == ["bad_move", "bad_round", "null_move", "self_play", "unknown_player"]
    gaps = rows(jobs.round_gaps(spark, folder))
    assert gaps == []
    conflicts = {r["round_no"]: r for r in rows(jobs.key_conflicts(spark, folder))}
    assert conflicts[1]["n_rows"] == 4 and conflicts[1]["n_versions"] == 2 and conflicts[1]["kept_move_1"] == "D"


def test_unknown_move_pair_stops_scoring(spark):
    pay = spark.createDataFrame([("C", "C", 3, 3)], "move_1 string, move_2 string, payoff_1 bigint, payoff_2 bigint")
    moves = spark.createDataFrame([("r", "a", "b", 1, "C", "D")], "run_id string, player_1 string, player_2 string, round_no bigint, move_1 string, move_2 string")
    with pytest.raises(PySparkException):
        scoring.score_moves(moves, pay).collect()


def test_replies_decode_like_the_players(spark, tmp_path):
    # made-up model replies for the test
    bodies = {
        "r-0000001": json.dumps({"response": "D"}),
        "r-0000002": json.dumps({"response": " d. "}),
        "r-0000003": json.dumps({"response": "Je choisis D"}),
        "r-0000004": json.dumps({"response": "Decision: C"}),
        "r-0000005": json.dumps({"response": "Trahir"}),
        "r-0000006": json.dumps({"response": ""}),
        "r-0000007": None,
        "r-0000008": '{"response": "D',
        "r-0000009": json.dumps({"model": "x"}),
        "r-0000010": json.dumps({"response": 5}),
        "r-0000011": json.dumps({"response": "d"}, indent=2),
    }
    replies = [(k, "r", "a", "b", 1, 1, T0, v) for k, v in bodies.items()]
    folder = write_folder(spark, str(tmp_path / "replies"), round_rows("r", "a", "b", [("C", "C")]), ["a", "b"], replies=replies)
    got = {r["reply_id"]: (r["move"], r["defaulted"]) for r in rows(jobs.decode_replies(spark, folder))}
    assert got == {
        "r-0000001": ("D", False), "r-0000002": ("D", False), "r-0000003": ("C", False), "r-0000004": ("D", False),
        "r-0000005": ("C", True), "r-0000006": ("C", True), "r-0000007": ("C", True), "r-0000008": ("C", True),
        "r-0000009": ("C", True), "r-0000010": ("C", True), "r-0000011": ("D", False),
    }


def test_outcome_class_boundaries(spark):
    from roundlog.functions.columns import outcome, r2

    pairs = [(2.5, 2.5), (1.5, 1.5), (3.0, 1.0), (1.0, 3.0), (2.49, 2.5), (None, 3.0)]
    df = spark.createDataFrame(pairs, "a double, b double")
    got = [r[0] for r in df.select(outcome("a", "b")).collect()]
    assert got == ["cooperative", "mutual_defection", "exploitation", "reverse_exploitation", "mixed", "mixed"]
    raw = spark.createDataFrame([(2.496, 2.5)], "a double, b double")
    assert raw.select(outcome(r2("a"), r2("b"))).first()[0] == "cooperative"


def test_rounding_of_a_half_cent(spark):
    from roundlog.functions.columns import r2, ratio

    df = spark.createDataFrame([(201, 200)], "k long, n long")
    assert df.select(r2(ratio("k", "n"))).first()[0] == 1.0


def test_stored_layer_counts_and_bag_union(spark, folder, tmp_path):
    from roundlog.operators.scoring import combine_runs, stamp_run
    from roundlog.sources.storage import stored_layer_stats, write_runs

    bronze = jobs.bronze_ingest(spark, folder)
    both = combine_runs(bronze, bronze.withColumn("run_id", F.lit("run_b")))
    assert both.count() == 12
    path = str(tmp_path / "layer")
    write_runs(both, path)
    stats = stored_layer_stats(spark, path).first()
    assert stats["n_rows"] == 12 and stats["n_files"] >= 2
    stamped = stamp_run(bronze.drop("run_id", "run_ts"), "run_z", "2024-01-01 00:00:00")
    assert {(r["run_id"], str(r["run_ts"])) for r in stamped.collect()} == {("run_z", "2024-01-01 00:00:00")}

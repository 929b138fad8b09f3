"""Queries without an equivalent SQL statement, checked by brute force or held-out accuracy."""

import json
import math

import pandas as pd

from roundlog.operators import learning
from roundlog.plans import jobs
from roundlog.plans.layers import RoundLog
from tests.conftest import data_dir
from tests.sql_check import duck

SMALL = data_dir("sf0.001")


def test_score_quantiles_are_within_the_rank_tolerance(spark):
    got = jobs.approx_score_quantiles(spark, SMALL).toPandas().set_index("player")
    matches = jobs.player_matches(spark, SMALL).toPandas()
    for player, grp in matches.groupby("player"):
        scores = sorted(grp["score"])
        n = len(scores)
        row = got.loc[player]
        assert row["n_matches"] == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50_score"), (0.9, "p90_score")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, s in enumerate(scores) if s == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (player, q)


def test_daily_active_players_against_exact_counts(spark):
    got = jobs.approx_daily_active_players(spark, data_dir("sf0.01")).toPandas().set_index("day")
    con = duck(data_dir("sf0.01"))
    from roundlog.operators.cleaning import CLEAN_ROUNDS_CTE

    exact = con.execute("WITH " + CLEAN_ROUNDS_CTE + """,
        d AS (SELECT CAST(logged_at AS DATE) AS day, player_1, player_2 FROM clean),
        r AS (SELECT day, COUNT(*) AS n_rounds FROM d GROUP BY day),
        p AS (SELECT day, COUNT(DISTINCT player) AS n_players
              FROM (SELECT day, player_1 AS player FROM d UNION ALL SELECT day, player_2 FROM d) GROUP BY day)
        SELECT r.day, r.n_rounds, p.n_players FROM r JOIN p ON r.day = p.day""").df()
    assert len(exact) == len(got)
    for _, r in exact.iterrows():
        g = got.loc[pd.Timestamp(r["day"]).date()]
        assert g["n_rounds"] == r["n_rounds"]
        if r["n_players"] < 100:
            assert g["n_players"] == r["n_players"]
        else:
            assert abs(g["n_players"] - r["n_players"]) <= round(0.05 * r["n_players"])


def test_next_move_model_beats_copying_the_opponent(spark):
    folder = data_dir("sf0.01")
    log = RoundLog(spark, folder)
    preds = jobs.next_move_model(spark, folder)
    (acc,) = learning.prediction_accuracy(preds, log.rounds).collect()
    assert acc["n_rows"] > 0
    assert acc["accuracy_pct"] >= acc["baseline_pct"]
    keys = ["run_id", "player_1", "player_2", "round_no", "seat"]
    assert preds.groupBy(*keys).count().where("count > 1").count() == 0
    assert set(r[0] for r in preds.select("predicted_move").distinct().collect()) <= {"C", "D"}


def test_behaviour_clusters_cover_every_player(spark):
    got = jobs.behaviour_clusters(spark, SMALL).toPandas()
    players = jobs.leaderboard(spark, SMALL).count()
    assert len(got) == players and got["player"].is_unique
    assert got["cluster"].between(0, 5).all()


def test_decision_prompts_carry_profile_history_and_model(spark):
    prompts = jobs.decision_prompts(spark, SMALL).toPandas()
    texts = jobs.history_text(spark, SMALL).toPandas()
    assert len(prompts) == len(texts) > 0
    row = prompts.iloc[0]
    body = json.loads(row["request_json"])
    assert body["prompt"] == row["prompt"] and body["stream"] is False and body["options"] == {"temperature": 0.3}
    assert "model" in body
    text = texts.set_index(["run_id", "player_1", "player_2", "round_no", "seat"]).loc[
        (row["run_id"], row["player_1"], row["player_2"], row["round_no"], row["seat"]), "history_text"]
    assert row["prompt"].startswith("Profile: ")
    assert ("\nRecent rounds:\n" + text + "\nRules: C cooperates, D defects.\nAnswer with C or D only.") in row["prompt"]


def test_layer_preview_is_the_first_rows_in_key_order(spark):
    got = jobs.layer_preview(spark, SMALL).collect()
    keys = [(r["run_id"], r["match_id"], r["player_1"], r["round_no"]) for r in got]
    assert len(got) == 5 and keys == sorted(keys)
    first = jobs.bronze_ingest(spark, SMALL).orderBy("run_id", "match_id", "player_1", "round_no").limit(5).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in first]

"""Four deterministic players in one run of six 200-round matches, results derived by hand."""

import pytest

from roundlog.plans import jobs
from tests.builders import round_rows, rows, write_folder

AC, AD, TFT, GT = "always_cooperate", "always_defect", "tit_for_tat", "grim_trigger"
N = 200


def _match(p1, p2, m1, m2):
    return round_rows("r1", p1, p2, list(zip(m1, m2)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    allc, alld = ["C"] * N, ["D"] * N
    reactive = ["C"] + ["D"] * (N - 1)
    rounds = (
        _match(AC, AD, allc, alld)
        + _match(AC, TFT, allc, allc)
        + _match(AC, GT, allc, allc)
        + _match(AD, TFT, alld, reactive)
        + _match(AD, GT, alld, reactive)
        + _match(TFT, GT, allc, allc)
    )
    roster = [("r1", "coded", i, p) for i, p in enumerate([AC, AD, TFT, GT])]
    return write_folder(spark, str(tmp_path_factory.mktemp("fixture1")), rounds, [AC, AD, TFT, GT], roster=roster)


def test_leaderboard_ranks_and_tie_break(spark, folder):
    got = rows(jobs.leaderboard(spark, folder), ["rank"])
    assert [(r["rank"], r["player"], r["total_score"], r["n_rounds"], r["mean_payoff"]) for r in got] == [
        (1, AD, 1408, 600, 2.35),
        (2, GT, 1399, 600, 2.33),
        (3, TFT, 1399, 600, 2.33),
        (4, AC, 1200, 600, 2.0),
    ]


def test_cooperation_rates_average_the_two_seats(spark, folder):
    got = {r["player"]: r for r in rows(jobs.cooperation_rates(spark, folder))}
    assert got[AD]["mean_payoff"] == 3.01
    assert (got[GT]["coop_pct"], got[GT]["defect_pct"]) == (66.83, 33.17)
    assert (got[TFT]["coop_pct"], got[TFT]["defect_pct"], got[TFT]["mean_payoff"]) == (75.13, 24.88, 2.5)
    assert got[AC]["coop_pct"] == 100.0
    pooled = {r["player"]: r for r in rows(jobs.cooperation_rates_pooled(spark, folder))}
    assert pooled[AD]["mean_payoff"] == 2.35


def test_match_results_and_outcomes(spark, folder):
    got = {(r["player_1"], r["player_2"]): r for r in rows(jobs.match_results(spark, folder))}
    assert (got[(AC, AD)]["final_score_1"], got[(AC, AD)]["final_score_2"], got[(AC, AD)]["winner"]) == (0, 1000, AD)
    assert got[(AD, TFT)]["final_score_1"] == 204 and got[(AD, TFT)]["coop_pct_2"] == 0.5
    assert got[(TFT, GT)]["winner"] == "draw" and got[(TFT, GT)]["mutual_coop_pct"] == 100.0
    outcomes = {(r["player_1"], r["player_2"]): (r["mean_payoff_1"], r["mean_payoff_2"], r["outcome"])
                for r in rows(jobs.pair_outcomes(spark, folder))}
    assert outcomes[(AC, AD)] == (0.0, 5.0, "reverse_exploitation")
    assert outcomes[(AD, GT)] == (1.02, 1.0, "mutual_defection")
    assert outcomes[(AC, TFT)] == (3.0, 3.0, "cooperative")
    wins = {r["winner"]: r["wins"] for r in rows(jobs.win_counts(spark, folder))}
    assert wins == {AD: 3, "draw": 3}
    classes = {r["outcome"]: r["n_pairs"] for r in rows(jobs.outcome_counts(spark, folder))}
    assert classes == {"cooperative": 3, "mutual_defection": 2, "reverse_exploitation": 1}


def test_round_trends(spark, folder):
    got = {r["round_no"]: r for r in rows(jobs.round_trends(spark, folder))}
    assert len(got) == N
    r1, r2 = got[1], got[2]
    assert (r1["coop_pct_1"], r1["coop_pct_2"], r1["mutual_coop_pct"]) == (66.67, 83.33, 50.0)
    assert (r1["betrayal_pct_1"], r1["betrayal_pct_2"], r1["mean_payoff_1"], r1["mean_payoff_2"]) == (33.33, 16.67, 3.17, 2.33)
    assert (r2["coop_pct_1"], r2["coop_pct_2"], r2["betrayal_pct_1"], r2["betrayal_pct_2"]) == (66.67, 50.0, 0.0, 16.67)
    assert (r2["mean_payoff_1"], r2["mean_payoff_2"]) == (1.83, 2.67)
    assert {k: v for k, v in got[200].items() if k != "round_no"} == {k: v for k, v in r2.items() if k != "round_no"}


def test_reaction_rates_see_seat_one_only(spark, folder):
    got = {r["player"]: (r["forgive_pct"], r["repeat_defect_pct"], r["retaliate_pct"])
           for r in rows(jobs.reaction_rates(spark, folder))}
    assert got == {AC: (0.0, 0.0, 0.0), AD: (0.0, 100.0, 99.5), TFT: (0.0, 0.0, 0.0)}
    both = {r["player"] for r in rows(jobs.reaction_rates_both_seats(spark, folder))}
    assert both == {AC, AD, TFT, GT}


def test_overview_and_shares(spark, folder):
    (ov,) = rows(jobs.overview(spark, folder))
    assert ov == {"top_player": "Always Defect", "n_players": 4, "n_matches": 6, "player_rounds": 2400}
    share = {r["player"]: r["share_pct"] for r in rows(jobs.score_share(spark, folder))}
    assert share == {AD: 26.05, GT: 25.88, TFT: 25.88, AC: 22.2}
    assert len(rows(jobs.head_to_head(spark, folder))) == 12
    assert len(rows(jobs.round_detail(spark, folder))) == 1200


def test_payoff_grid_has_null_diagonal(spark, folder):
    grid = {r["player"]: r for r in rows(jobs.payoff_grid(spark, folder))}
    assert set(grid) == {AC, AD, TFT, GT}
    for p in grid:
        assert grid[p].get(p) is None
    assert grid[AC][AD] == 0.0 and grid[AD][AC] == 5.0


def test_every_player_follows_its_namesake_rule(spark, folder):
    agree = {(r["player"], r["rule"]): r["agree_pct"] for r in rows(jobs.rule_agreement(spark, folder))}
    for p in (AC, AD, TFT, GT):
        assert agree[(p, p)] == 100.0
    for p in (AC, AD, TFT, GT):
        assert abs(agree[(p, "always_cooperate")] + agree[(p, "always_defect")] - 100.0) <= 0.01

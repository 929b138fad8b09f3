"""Named jobs: each takes a Spark session and an input folder and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Jobs that the
product defines as writes (bronze, silver, gold, refreshes) live in
``roundlog.plans.refresh``; the jobs here return their report lazily.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlog import schema as S
from roundlog.operators import (
    approx, audits, careers, ecology, exploitation, history, learning, matches, ratings, replies, reports, roster, rules, scoring, summaries,
)
from roundlog.plans import refresh, withdrawal
from roundlog.plans.layers import RoundLog
from roundlog.sources import storage


def _log(spark, data_dir) -> RoundLog:
    """The layers of one input folder."""
    return RoundLog(spark, data_dir)


# raw log, quarantine and clean rounds -------------------------------------
def validate_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing validation, each with the first reason that applies.

    The rows are written to the quarantine table (partitioned by run) and
    returned as stored.
    """
    path = refresh.Lake(_lake(spark, data_dir)).quarantine
    storage.write_runs(_log(spark, data_dir).quarantine, path, whole=True)
    return storage.read_runs(spark, path, S.QUARANTINE)


def clean_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows only, one per round key, restarts and repeats resolved."""
    return _log(spark, data_dir).clean


def layer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and runs of the raw log as delivered, to watch its growth."""
    return audits.layer_stats(_log(spark, data_dir).raw)


def seat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player per clean round (from bronze), for per-player reports."""
    return _log(spark, data_dir).seats


# gold reports ---------------------------------------------------------------
def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every player by total points over both seats of all clean rounds."""
    return reports.leaderboard(_log(spark, data_dir).scored)


def cooperation_rates(spark, data_dir):
    """Per player, cooperation and defection rates and payoffs averaged over its two seats."""
    return reports.cooperation_rates(_log(spark, data_dir).scored)


def cooperation_rates_pooled(spark, data_dir):
    """Per player, rates and mean payoff over all its seat-rounds, every round weighted equally."""
    return reports.cooperation_rates_pooled(_log(spark, data_dir).scored)


def match_results(spark, data_dir):
    """Per seated pairing, all runs pooled: final scores, rates, mutual cooperation and winner."""
    return reports.match_results(_log(spark, data_dir).scored)


def match_results_by_run(spark, data_dir):
    """Per match of each run: final scores, rates, mutual cooperation and winner."""
    return reports.match_results_by_run(_log(spark, data_dir).scored)


def round_trends(spark, data_dir):
    """Per round number over all matches: seat cooperation and betrayal rates and mean payoffs."""
    return reports.round_trends(_log(spark, data_dir).scored)


def round_detail(spark, data_dir):
    """Every silver row without run_id, in match, round and seat-1 order."""
    log = _log(spark, data_dir)
    return reports.round_detail(log.silver, log.n_rows)


def head_to_head(spark, data_dir):
    """Mean payoff of each player against each opponent, one row per seat of each pairing."""
    return reports.head_to_head(_log(spark, data_dir).scored)


def head_to_head_pooled(spark, data_dir):
    """Mean payoff of each player against each opponent over both seatings."""
    return reports.head_to_head_pooled(_log(spark, data_dir).scored)


def pair_outcomes(spark, data_dir):
    """Outcome class of each seated pairing from its rounded mean payoffs."""
    return reports.pair_outcomes(_log(spark, data_dir).scored)


def reaction_rates(spark, data_dir):
    """Forgiveness, repeated defection and retaliation rates of seat-1 players."""
    return reports.reaction_rates(_log(spark, data_dir).rounds)


def reaction_rates_both_seats(spark, data_dir):
    """The reaction rates over both seats, with the rounds they divide by."""
    return reports.reaction_rates_both_seats(_log(spark, data_dir).rounds)


def leaderboard_by_run(spark, data_dir):
    """The tournament table of each run, ranked within the run."""
    return reports.leaderboard_by_run(_log(spark, data_dir).scored)


# dashboard tables -----------------------------------------------------------
def win_counts(spark, data_dir):
    """Pooled pairings won by each winner label, draws included."""
    return summaries.win_counts(match_results(spark, data_dir))


def outcome_counts(spark, data_dir):
    """Pairs and share of pairs per outcome class."""
    return summaries.outcome_counts(pair_outcomes(spark, data_dir))


def overview(spark, data_dir):
    """The headline figures: leader's display name, players, pairings and player-rounds."""
    scored = _log(spark, data_dir).scored
    return summaries.overview(reports.leaderboard(scored), reports.match_results(scored))


def payoff_grid(spark, data_dir):
    """Wide player-by-opponent grid of head-to-head mean payoffs."""
    path = os.path.join(_lake(spark, data_dir), "payoff_cells")
    storage.write_table(head_to_head(spark, data_dir), path)  # read for the column names, then for the cells
    return summaries.payoff_grid(storage.read_table(spark, path))


def reaction_profile(spark, data_dir):
    """The reaction rates in long form, three rows per player."""
    return summaries.reaction_profile(reaction_rates(spark, data_dir))


def coop_vs_payoff(spark, data_dir):
    """Cooperation rate against mean payoff per player, with a marker weight."""
    return summaries.coop_vs_payoff(cooperation_rates(spark, data_dir))


def score_share(spark, data_dir):
    """Each player's share of all points scored."""
    return summaries.score_share(leaderboard(spark, data_dir))


def top_players(spark, data_dir, k: int = 1):
    """The k best players of the leaderboard (the leader by default)."""
    return summaries.top_players(leaderboard(spark, data_dir), k)


def layer_preview(spark, data_dir, n: int = 5):
    """The first n bronze rows in key order, a quick look after a load."""
    log = _log(spark, data_dir)
    t, rounds = log.tables, log.rounds
    first = rounds.join(F.broadcast(summaries.first_matches(rounds, n)), S.MATCH_KEY, "left_semi")
    return summaries.layer_preview(scoring.to_bronze(first, t.payoffs, t.runs, t.run_roster), n)


# rosters and plans ----------------------------------------------------------
def merge_rosters(spark, data_dir):
    """Each run's coded and model-driven lists merged into one ordered roster."""
    return roster.merge_rosters(_log(spark, data_dir).tables.run_roster)


def active_roster(spark, data_dir):
    """The roster each run played with: merged, or coded only when the model server was off."""
    t = _log(spark, data_dir).tables
    return roster.active_roster(t.run_roster, t.runs)


def pairings(spark, data_dir):
    """The planned matches of each run with their planned rounds."""
    t = _log(spark, data_dir).tables
    return roster.pairings(roster.active_roster(t.run_roster, t.runs), t.runs)


def planned_rounds(spark, data_dir):
    """Per run, planned players, model-driven players, pairs and rounds."""
    t = _log(spark, data_dir).tables
    return roster.planned_rounds(roster.active_roster(t.run_roster, t.runs), t.runs)


def run_completeness(spark, data_dir):
    """Per run, planned against logged rounds, with missing and extra rounds and a status."""
    log = _log(spark, data_dir)
    t = log.tables
    active = roster.active_roster(t.run_roster, t.runs)
    return audits.run_completeness(
        log.raw, log.rounds, t.runs, roster.pairings(active, t.runs), roster.planned_rounds(active, t.runs)
    )


def resume_points(spark, data_dir):
    """Planned matches not fully logged, with the round a restart should resume from."""
    log = _log(spark, data_dir)
    t = log.tables
    return audits.resume_points(log.rounds, roster.pairings(roster.active_roster(t.run_roster, t.runs), t.runs))


def roster_checks(spark, data_dir):
    """Roster names listed twice, unregistered, or playing off the roster, per run."""
    log = _log(spark, data_dir)
    t = log.tables
    return audits.roster_checks(t.run_roster, t.players, log.rounds, roster.active_roster(t.run_roster, t.runs))


# audits of the raw log --------------------------------------------------------
def round_gaps(spark, data_dir):
    """Ranges of round numbers lost inside each logged match."""
    return audits.round_gaps(_log(spark, data_dir).rounds)


def key_conflicts(spark, data_dir):
    """Round keys logged more than once, with copies, versions, files and the kept version."""
    log = _log(spark, data_dir)
    return audits.key_conflicts(log.flagged)


def file_quality(spark, data_dir):
    """Per source file: rows, invalid rows, repeats, superseded rows and kept rows."""
    return audits.file_quality(_log(spark, data_dir).flagged)


def match_label_collisions(spark, data_dir):
    """Match labels that stand for more than one pair of players within a run."""
    return audits.match_label_collisions(_log(spark, data_dir).raw)


def late_rows(spark, data_dir):
    """Per source file, rows written after a later round of their match, and the worst lag."""
    return audits.late_rows(_log(spark, data_dir).raw)


# rule audit -------------------------------------------------------------------
def rule_expected_moves(spark, data_dir):
    """For every logged decision, the move each known rule would have made."""
    return rules.rule_expected_moves(_log(spark, data_dir).rounds)


def rule_agreement(spark, data_dir):
    """How often each player's decisions agree with each known rule."""
    return rules.rule_agreement(rule_expected_moves(spark, data_dir))


def best_fit_rule(spark, data_dir):
    """Each player's best-agreeing rule and runner-up."""
    return rules.best_fit_rule(rule_agreement(spark, data_dir))


def declared_rule_conformance(spark, data_dir):
    """Whether each player's declared rule is among its best-fitting rules."""
    log = _log(spark, data_dir)
    agreement = rules.rule_agreement(rules.rule_expected_moves(log.rounds))
    return rules.declared_rule_conformance(log.tables.players, agreement, rules.best_fit_rule(agreement))


# matches and careers -----------------------------------------------------------
def first_defections(spark, data_dir):
    """Per match, each seat's first defection and who defected first."""
    return matches.first_defections(_log(spark, data_dir).rounds)


def mutual_coop_streaks(spark, data_dir):
    """Per match, the longest streak of mutual cooperation, its start and the number of streaks."""
    return matches.mutual_coop_streaks(_log(spark, data_dir).rounds)


def player_matches(spark, data_dir):
    """Each player's match history: opponent, seat, both scores and result per match."""
    return matches.player_matches(match_results_by_run(spark, data_dir))


def player_career(spark, data_dir):
    """Each player's record over all runs: runs, matches, wins, draws, losses and points."""
    scored = _log(spark, data_dir).scored
    return matches.player_career(
        matches.player_matches(reports.match_results_by_run(scored)), reports.leaderboard(scored)
    )


def kind_matchups(spark, data_dir):
    """Coded against model-driven players: matches, rounds, rates and payoffs per kind pair."""
    return matches.kind_matchups(_log(spark, data_dir).bronze)


def run_summary(spark, data_dir):
    """One line per run: start, size, points, mutual cooperation and winner."""
    log = _log(spark, data_dir)
    scored = log.scored
    return matches.run_summary(scored, log.tables.runs, reports.leaderboard_by_run(scored))


# history, prompts and replies ----------------------------------------------------
def recent_history(spark, data_dir):
    """Every logged decision with the up to three earlier rounds of its match."""
    return history.recent_history(_log(spark, data_dir).rounds)


def history_text(spark, data_dir):
    """The recent-history text of each model-driven decision."""
    return history.history_text(_log(spark, data_dir).bronze)


def decision_prompts(spark, data_dir):
    """The prompt and request body of each model-driven decision."""
    log = _log(spark, data_dir)
    return history.decision_prompts(history.history_text(log.bronze), log.tables.players, log.tables.runs)


def decode_replies(spark, data_dir):
    """Each logged model reply read into a move, with a flag for unusable replies."""
    return replies.decode_replies(_log(spark, data_dir).tables.model_replies)


def reply_move_audit(spark, data_dir):
    """The latest reply behind each decision against the logged move."""
    log = _log(spark, data_dir)
    return replies.reply_move_audit(log.tables.model_replies, log.rounds)


def reply_latency(spark, data_dir):
    """Per run, how long model calls took until their round was logged, to watch the model server."""
    log = _log(spark, data_dir)
    return replies.reply_latency(log.tables.model_replies, log.rounds, log.tables.runs)


def rematch_stability(spark, data_dir):
    """For pairings met in several runs, how much the outcome varied between runs."""
    return matches.rematch_stability(match_results_by_run(spark, data_dir))


def extended_rule_agreement(spark, data_dir):
    """How closely each player follows the declared rules beyond the five basic ones."""
    return rules.extended_rule_agreement(_log(spark, data_dir).rounds)


def rule_equilibria(spark, data_dir):
    """Pairs of declared rules, and whether neither side would gain by switching to another rule."""
    log = _log(spark, data_dir)
    return ecology.rule_equilibria(ecology.rule_payoffs(log.scored, log.tables.players))


def ecological_tournament(spark, data_dir):
    """Which declared rules survive when each grows with what it earns against the current mix."""
    log = _log(spark, data_dir)
    return ecology.ecological_tournament(ecology.rule_payoffs(log.scored, log.tables.players))


def noise_estimate(spark, data_dir):
    """The rule each player fits best, and how often it deviates from it."""
    return rules.noise_estimate(_log(spark, data_dir).rounds)


def memory_length(spark, data_dir):
    """How many earlier rounds each player reacts to."""
    return careers.memory_length(_log(spark, data_dir).rounds)


def behaviour_changes(spark, data_dir):
    """Each player's career, divided where its cooperation changed."""
    log = _log(spark, data_dir)
    return careers.behaviour_changes(log.rounds, log.tables.runs)


def player_ratings(spark, data_dir):
    """Players rated by whom they beat, whatever the length of their matches."""
    return ratings.player_ratings(match_results_by_run(spark, data_dir), os.path.join(_lake(spark, data_dir), "match_pairs"))


def exploitation_rank(spark, data_dir):
    """Players scored by whom they exploit, most for exploiting exploiters."""
    return exploitation.exploitation_rank(_log(spark, data_dir).rounds, os.path.join(_lake(spark, data_dir), "exploitation"))


def leaderboard_intervals(spark, data_dir):
    """The leaderboard with the ranks each player takes over random halves of the runs."""
    path = os.path.join(_lake(spark, data_dir), "run_totals")
    storage.write_table(reports.player_totals(_log(spark, data_dir).scored, by=("run_id",)), path)  # read several times
    return ratings.leaderboard_intervals(storage.read_table(spark, path))


def misread_replies(spark, data_dir):
    """Model replies that state one move but were read as the other, to find faults of the decoder."""
    return replies.misread_replies(_log(spark, data_dir).tables.model_replies)


def model_comparison(spark, data_dir):
    """How each model-driven player does under the different models behind it."""
    log = _log(spark, data_dir)
    return replies.model_comparison(log.bronze, log.tables.runs, log.tables.model_replies)


def reply_default_rates(spark, data_dir):
    """Per model-driven player, calls and how often the reply fell back to cooperation."""
    return replies.reply_default_rates(_log(spark, data_dir).tables.model_replies)


# approximate and learned ------------------------------------------------------------
def approx_score_quantiles(spark, data_dir):
    """Approximate median and 90th percentile of each player's match scores."""
    return approx.approx_score_quantiles(player_matches(spark, data_dir))


def approx_daily_active_players(spark, data_dir):
    """Clean rounds and distinct players per logging day."""
    return approx.approx_daily_active_players(_log(spark, data_dir).rounds)


def activity_sketches(spark, data_dir):
    """Players and match scores of the last 7 and 28 days, for every day, from stored daily summaries."""
    path = os.path.join(_lake(spark, data_dir), "daily_summaries")
    storage.write_table(approx.daily_summaries(_log(spark, data_dir).scored), path)
    return approx.range_activity(storage.read_table(spark, path))


def next_move_model(spark, data_dir):
    """Predicted next move of each decision in later runs, learned from earlier runs."""
    log = _log(spark, data_dir)
    return learning.next_move_model(log.rounds, log.tables.runs)


def behaviour_clusters(spark, data_dir):
    """Players grouped by similar cooperation, reaction and rule-agreement rates."""
    log = _log(spark, data_dir)
    scored = log.scored
    agreement = rules.rule_agreement(rules.rule_expected_moves(log.rounds))
    profile = learning.behaviour_profile(
        reports.cooperation_rates_pooled(scored), reports.reaction_rates_both_seats(log.rounds), agreement
    )
    path = os.path.join(_lake(spark, data_dir), "behaviour_profile")
    storage.write_table(profile, path)  # the clustering reads it several times
    return learning.behaviour_clusters(storage.read_table(spark, path))


# stored layers ---------------------------------------------------------------------
def _lake(spark, data_dir) -> str:
    """Where the written layers of one input folder are kept."""
    return storage.lake_root(spark, data_dir)


def bronze_ingest(spark, data_dir):
    """Write bronze (and the quarantine) for the input folder; returns the stored bronze."""
    return refresh.ingest_bronze(spark, data_dir, _lake(spark, data_dir))


def silver_build(spark, data_dir):
    """Write bronze then silver for the input folder; returns the stored silver."""
    lake = _lake(spark, data_dir)
    refresh.ingest_bronze(spark, data_dir, lake)
    return refresh.build_silver(spark, lake)


def gold_refresh(spark, data_dir):
    """Write bronze, silver and the eight gold tables; returns each gold table's size."""
    lake = _lake(spark, data_dir)
    refresh.ingest_bronze(spark, data_dir, lake)
    refresh.build_silver(spark, lake)
    return refresh.refresh_gold(spark, lake)


def tournament_refresh(spark, data_dir):
    """Refresh every layer from the raw log; returns one row per table written."""
    return refresh.tournament_refresh(spark, data_dir, _lake(spark, data_dir))


def dashboard_refresh(spark, data_dir):
    """Refresh the layers of the input folder, then derive the dashboard tables from stored gold."""
    lake = _lake(spark, data_dir)
    refresh.tournament_refresh(spark, data_dir, lake).collect()
    return refresh.dashboard_refresh(spark, lake)


def withdraw_runs(spark, data_dir):
    """Refresh every layer, then take out the runs played while the model server was off."""
    lake = _lake(spark, data_dir)
    refresh.tournament_refresh(spark, data_dir, lake)
    return withdrawal.withdraw_runs(spark, lake, _log(spark, data_dir).tables.runs.where("NOT ai_enabled"))

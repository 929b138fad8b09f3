"""Match-level and player-level records: defections, streaks, careers and run summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlog.functions.columns import count_if, pct_of, r2, ratio
from roundlog.operators import reports as _reports
from roundlog.operators import scoring as _scoring
from roundlog.operators.cleaning import CLEAN_ROUNDS_CTE as _CLEAN
from roundlog.schema import MATCH_KEY


def first_defections(clean: DataFrame) -> DataFrame:
    """Per match: each seat's first defection round and who defected first."""
    agg = clean.groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("n_rounds"),
        F.min(F.when(F.col("move_1") == "D", F.col("round_no"))).alias("first_defect_1"),
        F.min(F.when(F.col("move_2") == "D", F.col("round_no"))).alias("first_defect_2"),
    )
    f1, f2 = F.col("first_defect_1"), F.col("first_defect_2")
    first = (
        F.when(f1.isNull() & f2.isNull(), F.lit("none"))
        .when(f2.isNull() | (f1 < f2), F.col("player_1"))
        .when(f1.isNull() | (f2 < f1), F.col("player_2"))
        .otherwise(F.lit("both"))
    )
    return agg.select(*MATCH_KEY, "n_rounds", "first_defect_1", "first_defect_2", first.alias("first_defector"))


def rematch_stability(by_run: DataFrame) -> DataFrame:
    """For pairings met in two or more runs, in either seating, how much results and payoffs varied.

    ``by_run`` has a row per match; player_a is the name that sorts first.
    """
    first = F.col("player_1") < F.col("player_2")
    score = lambda a, b: F.when(first, F.col(a)).otherwise(F.col(b))
    a, b = score("final_score_1", "final_score_2"), score("final_score_2", "final_score_1")
    matches = by_run.select(
        "run_id", F.least("player_1", "player_2").alias("player_a"), F.greatest("player_1", "player_2").alias("player_b"),
        F.signum(a - b).alias("_result"), (a / F.col("n_rounds")).alias("_mean_a"), (b / F.col("n_rounds")).alias("_mean_b"),
    )
    won = lambda result: F.sum((F.col("_result") == result).cast("long"))
    return matches.groupBy("player_a", "player_b").agg(
        F.count_distinct("run_id").alias("n_runs"), F.count(F.lit(1)).alias("n_matches"),
        won(1).alias("wins_a"), won(-1).alias("wins_b"), won(0).alias("draws"),
        (F.min("_result") == F.max("_result")).alias("same_result"),
        r2(F.stddev_samp("_mean_a")).alias("spread_a"), r2(F.stddev_samp("_mean_b")).alias("spread_b"),
    ).where(F.col("n_runs") >= 2)


def mutual_coop_streaks(clean: DataFrame) -> DataFrame:
    """Per match: the longest run of consecutive mutually cooperative rounds and where it starts.

    Among mutually cooperative rounds, round_no minus its rank is constant
    exactly along a streak of consecutive round numbers (a lost round or a
    defection breaks the run of numbers), so each streak is one group.
    """
    both_c = (F.col("move_1") == "C") & (F.col("move_2") == "C")
    w = Window.partitionBy(*MATCH_KEY).orderBy("round_no")
    coop = clean.where(both_c).select(*MATCH_KEY, "round_no").withColumn(
        "_island", F.col("round_no") - F.row_number().over(w)
    )
    streaks = coop.groupBy(*MATCH_KEY, "_island").agg(
        F.count(F.lit(1)).alias("_len"), F.min("round_no").alias("_start")
    )
    best = streaks.groupBy(*MATCH_KEY).agg(
        F.max(F.struct(F.col("_len"), (-F.col("_start")).alias("_neg_start"))).alias("_best"),
        F.count(F.lit(1)).alias("n_streaks"),
    )
    matches = clean.select(*MATCH_KEY).distinct()
    return matches.join(best, MATCH_KEY, "left").select(
        *MATCH_KEY,
        F.coalesce(F.col("_best._len"), F.lit(0)).cast("long").alias("longest_streak"),
        (-F.col("_best._neg_start")).cast("long").alias("streak_start"),
        F.coalesce(F.col("n_streaks"), F.lit(0)).cast("long").alias("n_streaks"),
    )


def player_matches(match_results_by_run: DataFrame) -> DataFrame:
    """Two rows per match of a run, one from each player's side, with the result."""
    side = lambda me, other: F.struct(
        F.col(f"player_{me}").alias("player"),
        F.col(f"player_{other}").alias("opponent"),
        F.lit(int(me)).cast("long").alias("seat"),
        F.col(f"final_score_{me}").alias("score"),
        F.col(f"final_score_{other}").alias("opp_score"),
    )
    rows = match_results_by_run.select("run_id", "n_rounds", F.inline(F.array(side("1", "2"), side("2", "1"))))
    result = (
        F.when(F.col("score") > F.col("opp_score"), F.lit("win"))
        .when(F.col("score") < F.col("opp_score"), F.lit("loss"))
        .otherwise(F.lit("draw"))
    )
    return rows.select("run_id", "player", "opponent", "seat", "score", "opp_score", "n_rounds", result.alias("result"))


def player_career(player_matches_df: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Each player's record over all runs: runs, matches, wins, draws, losses and points."""
    rec = player_matches_df.groupBy("player").agg(
        F.count_distinct("run_id").alias("n_runs"),
        F.count(F.lit(1)).alias("n_matches"),
        count_if(F.col("result") == "win").alias("wins"),
        count_if(F.col("result") == "draw").alias("draws"),
        count_if(F.col("result") == "loss").alias("losses"),
    )
    return rec.join(leaderboard.select("player", "total_score", "n_rounds", "mean_payoff"), "player", "left").select(
        "player", "n_runs", "n_matches", "wins", "draws", "losses",
        pct_of("wins", "n_matches").alias("win_pct"), "total_score", "n_rounds", "mean_payoff",
    )


def kind_matchups(bronze: DataFrame) -> DataFrame:
    """Per combination of seat kinds (coded or ai): matches, rounds, rates and mean payoffs.

    Matches are counted exactly by aggregating to one row per match first, so
    no distinct count over the rounds is needed.
    """
    per_match = bronze.groupBy("kind_1", "kind_2", *MATCH_KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        count_if(F.col("move_1") == "C").alias("_c1"),
        count_if(F.col("move_2") == "C").alias("_c2"),
        F.sum("payoff_1").alias("_p1"),
        F.sum("payoff_2").alias("_p2"),
    )
    agg = per_match.groupBy("kind_1", "kind_2").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.sum("_n").cast("long").alias("n_rounds"),
        F.sum("_c1").alias("_c1"), F.sum("_c2").alias("_c2"),
        F.sum("_p1").alias("_p1"), F.sum("_p2").alias("_p2"),
    )
    return agg.select(
        "kind_1", "kind_2", "n_matches", "n_rounds",
        pct_of("_c1", "n_rounds").alias("coop_pct_1"), pct_of("_c2", "n_rounds").alias("coop_pct_2"),
        r2(ratio("_p1", "n_rounds")).alias("mean_payoff_1"), r2(ratio("_p2", "n_rounds")).alias("mean_payoff_2"),
    )


def run_summary(scored: DataFrame, runs: DataFrame, by_run_board: DataFrame) -> DataFrame:
    """One line per run with clean rounds: start, size, points, mutual cooperation and winner."""
    both_c = (F.col("move_1") == "C") & (F.col("move_2") == "C")
    per_match = scored.groupBy(*MATCH_KEY).agg(
        F.count(F.lit(1)).alias("_n"), count_if(both_c).alias("_cc"),
        (F.sum("payoff_1") + F.sum("payoff_2")).alias("_pts"),
    )
    per_run = per_match.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.sum("_n").cast("long").alias("n_rounds"),
        F.sum("_pts").cast("long").alias("total_points"),
        F.sum("_cc").alias("_cc"),
    )
    players = by_run_board.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_players"), F.min_by("player", "rank").alias("top_player")
    )
    starts = runs.select("run_id", F.col("started_at").try_cast("timestamp_ntz").alias("started_at")).dropDuplicates(["run_id"])
    return per_run.join(players, "run_id").join(starts, "run_id", "left").select(
        "run_id", "started_at", "n_players", "n_matches", "n_rounds", "total_points",
        pct_of("_cc", "n_rounds").alias("mutual_coop_pct"), "top_player",
    )


# Equivalent SQL (DuckDB) of the match and player records.
def _pct(k: str, n: str) -> str:
    return f"round({k}::DOUBLE / {n} * 100 * 100) / 100"


FIRST_DEFECTIONS_SQL = "WITH " + _CLEAN + """,
f AS (
    SELECT run_id, player_1, player_2, COUNT(*)::BIGINT AS n_rounds,
           MIN(CASE WHEN move_1 = 'D' THEN round_no END) AS first_defect_1,
           MIN(CASE WHEN move_2 = 'D' THEN round_no END) AS first_defect_2
    FROM clean GROUP BY run_id, player_1, player_2
)
SELECT *, CASE WHEN first_defect_1 IS NULL AND first_defect_2 IS NULL THEN 'none'
               WHEN first_defect_2 IS NULL OR first_defect_1 < first_defect_2 THEN player_1
               WHEN first_defect_1 IS NULL OR first_defect_2 < first_defect_1 THEN player_2
               ELSE 'both' END AS first_defector
FROM f"""

MUTUAL_COOP_STREAKS_SQL = "WITH " + _CLEAN + """,
cc AS (
    SELECT run_id, player_1, player_2, round_no,
           round_no - row_number() OVER (PARTITION BY run_id, player_1, player_2 ORDER BY round_no) AS island
    FROM clean WHERE move_1 = 'C' AND move_2 = 'C'
),
streaks AS (
    SELECT run_id, player_1, player_2, COUNT(*) AS len, MIN(round_no) AS start
    FROM cc GROUP BY run_id, player_1, player_2, island
),
best AS (
    SELECT run_id, player_1, player_2, MAX(len) AS longest, arg_min(start, (-len, start)) AS start, COUNT(*) AS n
    FROM streaks GROUP BY run_id, player_1, player_2
)
SELECT m.run_id, m.player_1, m.player_2, COALESCE(b.longest, 0)::BIGINT AS longest_streak,
       b.start::BIGINT AS streak_start, COALESCE(b.n, 0)::BIGINT AS n_streaks
FROM (SELECT DISTINCT run_id, player_1, player_2 FROM clean) m
LEFT JOIN best b ON m.run_id = b.run_id AND m.player_1 = b.player_1 AND m.player_2 = b.player_2"""

_PLAYER_MATCHES = f"""mr AS ({_reports.MATCH_RESULTS_BY_RUN_SQL}),
pm AS (
    SELECT run_id, player_1 AS player, player_2 AS opponent, 1::BIGINT AS seat, final_score_1 AS score,
           final_score_2 AS opp_score, n_rounds FROM mr
    UNION ALL
    SELECT run_id, player_2, player_1, 2::BIGINT, final_score_2, final_score_1, n_rounds FROM mr
),
pmr AS (
    SELECT *, CASE WHEN score > opp_score THEN 'win' WHEN score < opp_score THEN 'loss' ELSE 'draw' END AS result FROM pm
)"""

PLAYER_MATCHES_SQL = "WITH " + _PLAYER_MATCHES + "\nSELECT * FROM pmr"

PLAYER_CAREER_SQL = "WITH " + _PLAYER_MATCHES + f""",
lb AS ({_reports.LEADERBOARD_SQL}),
rec AS (
    SELECT player, COUNT(DISTINCT run_id)::BIGINT AS n_runs, COUNT(*)::BIGINT AS n_matches,
           SUM(CASE WHEN result = 'win' THEN 1 ELSE 0 END)::BIGINT AS wins,
           SUM(CASE WHEN result = 'draw' THEN 1 ELSE 0 END)::BIGINT AS draws,
           SUM(CASE WHEN result = 'loss' THEN 1 ELSE 0 END)::BIGINT AS losses
    FROM pmr GROUP BY player
)
SELECT r.player, n_runs, n_matches, wins, draws, losses, {_pct("wins", "n_matches")} AS win_pct,
       lb.total_score, lb.n_rounds, lb.mean_payoff
FROM rec r LEFT JOIN lb ON r.player = lb.player"""

KIND_MATCHUPS_SQL = "WITH " + _scoring.BRONZE_CTE + f"""
SELECT kind_1, kind_2, COUNT(DISTINCT (run_id, player_1, player_2))::BIGINT AS n_matches, COUNT(*)::BIGINT AS n_rounds,
       {_pct("SUM(CASE WHEN move_1 = 'C' THEN 1 ELSE 0 END)", "COUNT(*)")} AS coop_pct_1,
       {_pct("SUM(CASE WHEN move_2 = 'C' THEN 1 ELSE 0 END)", "COUNT(*)")} AS coop_pct_2,
       round(avg(payoff_1) * 100) / 100 AS mean_payoff_1, round(avg(payoff_2) * 100) / 100 AS mean_payoff_2
FROM bronze GROUP BY kind_1, kind_2"""

RUN_SUMMARY_SQL = "WITH " + _CLEAN + f""",
per_run AS (
    SELECT run_id, COUNT(DISTINCT (player_1, player_2))::BIGINT AS n_matches, COUNT(*)::BIGINT AS n_rounds,
           SUM(payoff_1 + payoff_2)::BIGINT AS total_points,
           {_pct("SUM(CASE WHEN move_1 = 'C' AND move_2 = 'C' THEN 1 ELSE 0 END)", "COUNT(*)")} AS mutual_coop_pct
    FROM scored GROUP BY run_id
),
totals AS (SELECT run_id, player, SUM(payoff) AS t FROM seat_rounds GROUP BY run_id, player),
players AS (
    SELECT run_id, COUNT(*)::BIGINT AS n_players, arg_max(player, (t, rank_key)) AS top_player
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY player DESC) AS rank_key FROM totals)
    GROUP BY run_id
)
SELECT p.run_id, TRY_CAST(u.started_at AS TIMESTAMP) AS started_at, pl.n_players, p.n_matches, p.n_rounds,
       p.total_points, p.mutual_coop_pct, pl.top_player
FROM per_run p JOIN players pl ON p.run_id = pl.run_id LEFT JOIN runs u ON p.run_id = u.run_id"""

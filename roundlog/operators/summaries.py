"""Tables derived from the gold reports: the data behind the dashboard's pages.

They read gold tables only (small, already aggregated), so global windows
and one-row summaries here never touch the round log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlog.functions.columns import display_name, match_label, r2, ratio
from roundlog.operators import reports as _reports
from roundlog.operators import scoring as _scoring
from roundlog.schema import MATCH_KEY

# Share-of-points and marker weights of the charts.
WEIGHT_DIVISOR = 50.0


def win_counts(match_results: DataFrame) -> DataFrame:
    """Number of pooled pairings won by each winner label, 'draw' counted like a name."""
    return (
        match_results.groupBy("winner")
        .agg(F.count(F.lit(1)).alias("wins"))
        .orderBy(F.desc("wins"), "winner")
    )


def share_of_total(df: DataFrame, column: str, name: str = "share_pct") -> DataFrame:
    """Each row's percentage of the column's total, r2-rounded; NULL when the total is 0.

    The total is a one-row aggregate joined back to every row, so the rows are
    not gathered into one partition.
    """
    total = df.agg(F.sum(column).alias("_total"))
    return df.crossJoin(F.broadcast(total)).withColumn(
        name, r2(ratio(column, "_total") * 100.0)
    ).drop("_total")


def outcome_counts(pair_outcomes: DataFrame) -> DataFrame:
    """Pairs per outcome class with their share of all pairs."""
    counts = pair_outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_pairs"))
    return share_of_total(counts, "n_pairs").orderBy(F.desc("n_pairs"), "outcome")


def overview(leaderboard: DataFrame, match_results: DataFrame) -> DataFrame:
    """One row: the leader's display name, players, pooled pairings and player-rounds."""
    board = leaderboard.agg(
        F.min_by("player", "rank").alias("_leader"),
        F.count(F.lit(1)).alias("n_players"),
        F.coalesce(F.sum("n_rounds"), F.lit(0)).cast("long").alias("player_rounds"),
    )
    matches = match_results.agg(F.count(F.lit(1)).alias("n_matches"))
    return board.crossJoin(matches).select(
        display_name("_leader").alias("top_player"), "n_players", "n_matches", "player_rounds"
    )


def reaction_profile(reaction_rates: DataFrame) -> DataFrame:
    """Reaction rates in long form: three rows per player (forgive, repeat_defect, retaliate)."""
    return reaction_rates.select(
        "player",
        F.inline(
            F.array(
                F.struct(F.lit("forgive").alias("indicator"), F.col("forgive_pct").alias("value")),
                F.struct(F.lit("repeat_defect").alias("indicator"), F.col("repeat_defect_pct").alias("value")),
                F.struct(F.lit("retaliate").alias("indicator"), F.col("retaliate_pct").alias("value")),
            )
        ),
    )


def coop_vs_payoff(cooperation_rates: DataFrame) -> DataFrame:
    """Cooperation rate against mean payoff per player, with weight = total_score / 50."""
    return cooperation_rates.select(
        "player", "coop_pct", "mean_payoff", "total_score",
        (F.col("total_score").cast("double") / WEIGHT_DIVISOR).alias("weight"),
    )


def score_share(leaderboard: DataFrame) -> DataFrame:
    """Each player's share of all points scored."""
    return share_of_total(leaderboard.select("player", "total_score"), "total_score").orderBy(
        F.desc("total_score"), "player"
    )


def top_players(leaderboard: DataFrame, k: int = 1) -> DataFrame:
    """The leaderboard rows with rank <= k, by rank."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return leaderboard.where(F.col("rank") <= k).orderBy("rank")


def first_matches(rounds: DataFrame, n: int = 5) -> DataFrame:
    """Keys of the first n matches in preview order; they hold the first n rows."""
    return rounds.select(*MATCH_KEY).distinct().orderBy("run_id", match_label(), "player_1").limit(n)


def layer_preview(bronze: DataFrame, n: int = 5) -> DataFrame:
    """The first n bronze rows in (run_id, match_id, player_1, round_no) order."""
    return bronze.orderBy("run_id", "match_id", "player_1", "round_no").limit(n)


def _column_names(names: list[str]) -> list[str]:
    """``names``, with a number after each that equals an earlier column but for case."""
    taken, out = {"player"}, []
    for name in names:
        label, n = name, 1
        while label.lower() in taken:
            n += 1
            label = f"{name} ({n})"
        taken.add(label.lower())
        out.append(label)
    return out


def payoff_grid(head_to_head: DataFrame) -> DataFrame:
    """Wide grid: one row per player, one column per opponent name, NULL where unplayed.

    Each player's cells are gathered into a map (one entry per opponent it
    met), then spread into columns named after the opponents. A pairing met in
    both seatings has two head-to-head rows; its cell holds the r2 of their
    mean. The diagonal is NULL because nobody plays itself. The column list is
    the distinct opponent names, which the grid needs up front. Names that
    differ only in case get numbered columns, because stored tables ignore case.
    """
    cells = head_to_head.groupBy("player", "opponent").agg(r2(F.avg("mean_payoff")).alias("v"))
    names = [
        r["opponent"]
        for r in cells.select("opponent").distinct().orderBy("opponent").collect()
    ]
    rows = cells.groupBy("player").agg(F.map_from_entries(F.collect_list(F.struct("opponent", "v"))).alias("_m"))
    return rows.select(
        "player", *[F.try_element_at("_m", F.lit(n)).alias(c) for n, c in zip(names, _column_names(names))]
    ).orderBy("player")


# Equivalent SQL (DuckDB) of the dashboard tables, each from its gold report's SQL.


def _from(report_sql: str, name: str) -> str:
    return f"WITH {name} AS ({report_sql})\n"


WIN_COUNTS_SQL = _from(_reports.MATCH_RESULTS_SQL, "mr") + "SELECT winner, COUNT(*)::BIGINT AS wins FROM mr GROUP BY winner"

OUTCOME_COUNTS_SQL = _from(_reports.PAIR_OUTCOMES_SQL, "po") + """SELECT outcome, COUNT(*)::BIGINT AS n_pairs,
       round(COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM po) * 100 * 100) / 100 AS share_pct
FROM po GROUP BY outcome"""

SCORE_SHARE_SQL = _from(_reports.LEADERBOARD_SQL, "lb") + """SELECT player, total_score,
       round(total_score::DOUBLE / NULLIF((SELECT SUM(total_score) FROM lb), 0) * 100 * 100) / 100 AS share_pct
FROM lb"""

TOP_PLAYERS_SQL = _from(_reports.LEADERBOARD_SQL, "lb") + "SELECT * FROM lb WHERE rank <= 1"

COOP_VS_PAYOFF_SQL = _from(_reports.COOPERATION_RATES_SQL, "cr") + """SELECT player, coop_pct, mean_payoff, total_score,
       total_score::DOUBLE / 50 AS weight FROM cr"""

REACTION_PROFILE_SQL = _from(_reports.REACTION_RATES_SQL, "rr") + """SELECT player, 'forgive' AS indicator, forgive_pct AS value FROM rr
UNION ALL SELECT player, 'repeat_defect', repeat_defect_pct FROM rr
UNION ALL SELECT player, 'retaliate', retaliate_pct FROM rr"""

LAYER_PREVIEW_SQL = "WITH " + _scoring.BRONZE_CTE + "\nSELECT * FROM bronze ORDER BY run_id, match_id, player_1, round_no LIMIT 5"

OVERVIEW_SQL = (
    _from(_reports.LEADERBOARD_SQL, "lb")
    + ", "
    + f"mr AS ({_reports.MATCH_RESULTS_SQL})"
    + """
SELECT (SELECT array_to_string(list_transform(string_split(lower(replace(player, '_', ' ')), ' '),
                                              lambda w: upper(w[1:1]) || w[2:]), ' ')
        FROM lb WHERE rank = 1) AS top_player,
       (SELECT COUNT(*) FROM lb)::BIGINT AS n_players,
       (SELECT COUNT(*) FROM mr)::BIGINT AS n_matches,
       (SELECT COALESCE(SUM(n_rounds), 0) FROM lb)::BIGINT AS player_rounds"""
)

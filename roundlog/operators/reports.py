"""The eight gold report tables and their pooled or per-run variants.

Every function takes scored clean rounds (clean rounds with payoff_1 and
payoff_2, such as bronze or silver) and aggregates them. Aggregations run
partial-then-final, so a hot player or a hot run only costs a few rows in the
shuffle; global ranks and shares are computed after aggregation only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlog.operators.cleaning import CLEAN_ROUNDS_CTE as _CLEAN
from roundlog.operators.cleaning import spread
from roundlog.functions.columns import match_label, outcome, pct, r2, ratio, winner
from roundlog.operators.scoring import match_window, seats, silver_flags

def _is(c: str, v: str):
    return F.col(c) == v


# ---------------------------------------------------------------- leaderboard
def player_totals(rounds: DataFrame, by: tuple = ()) -> DataFrame:
    """Per player (and ``by`` columns): total own payoff and seat-rounds."""
    return (
        seats(rounds, keep=by)
        .groupBy(*by, "player")
        .agg(F.sum("payoff").cast("long").alias("total_score"), F.count(F.lit(1)).alias("n_rounds"))
    )


def rank_by_total(totals: DataFrame, by: tuple = ()) -> DataFrame:
    """Rank 1..n by total_score descending, ties broken by player name."""
    w = Window.orderBy(F.desc("total_score"), F.asc("player"))
    if by:
        w = Window.partitionBy(*by).orderBy(F.desc("total_score"), F.asc("player"))
    return totals.select(
        *by,
        F.row_number().over(w).cast("long").alias("rank"),
        "player",
        "total_score",
        "n_rounds",
        r2(ratio("total_score", "n_rounds")).alias("mean_payoff"),
    )


def leaderboard(rounds: DataFrame) -> DataFrame:
    """Every player ranked by total points over both seats and all runs."""
    return rank_by_total(player_totals(rounds)).orderBy("rank")


def leaderboard_by_run(rounds: DataFrame) -> DataFrame:
    """The tournament table of each run: points, rounds, mean payoff and rank in the run."""
    return rank_by_total(player_totals(rounds, by=("run_id",)), by=("run_id",)).orderBy("run_id", "rank")


# ----------------------------------------------------------- cooperation rates
def cooperation_rates(rounds: DataFrame) -> DataFrame:
    """Per player, rates averaged over its two seats (each seat's rounded rate counts once).

    Seat-level figures are rounded first and then averaged without weights, so
    a player's mean_payoff here can differ from the leaderboard's.
    """
    per_seat = (
        seats(rounds, keep=())
        .groupBy("player", "seat")
        .agg(
            F.count(F.lit(1)).alias("n"),
            pct(_is("move", "C")).alias("c"),
            pct(_is("move", "D")).alias("d"),
            F.sum("payoff").cast("long").alias("t"),
        )
        .withColumn("m", r2(ratio("t", "n")))
    )
    return (
        per_seat.groupBy("player")
        .agg(
            F.sum("n").cast("long").alias("n_rounds"),
            r2(F.avg("c")).alias("coop_pct"),
            r2(F.avg("d")).alias("defect_pct"),
            F.sum("t").cast("long").alias("total_score"),
            r2(F.avg("m")).alias("mean_payoff"),
        )
        .orderBy(F.desc("coop_pct"), "player")
    )


def cooperation_rates_pooled(rounds: DataFrame) -> DataFrame:
    """Per player, rates over all its seat-rounds, every round weighted equally."""
    return (
        seats(rounds, keep=())
        .groupBy("player")
        .agg(
            F.count(F.lit(1)).alias("n_rounds"),
            pct(_is("move", "C")).alias("coop_pct"),
            pct(_is("move", "D")).alias("defect_pct"),
            F.sum("payoff").cast("long").alias("total_score"),
        )
        .withColumn("mean_payoff", r2(ratio("total_score", "n_rounds")))
        .orderBy(F.desc("coop_pct"), "player")
    )


# -------------------------------------------------------------- match results
def _match_aggregates(rounds: DataFrame, by: list[str]) -> DataFrame:
    return rounds.groupBy(*by).agg(
        F.sum("payoff_1").cast("long").alias("final_score_1"),
        F.sum("payoff_2").cast("long").alias("final_score_2"),
        F.count(F.lit(1)).alias("n_rounds"),
        pct(_is("move_1", "C")).alias("coop_pct_1"),
        pct(_is("move_2", "C")).alias("coop_pct_2"),
        pct(_is("move_1", "C") & _is("move_2", "C")).alias("mutual_coop_pct"),
    )


MATCH_RESULT_COLUMNS = [
    "match_id", "player_1", "player_2", "final_score_1", "final_score_2", "n_rounds",
    "coop_pct_1", "coop_pct_2", "mutual_coop_pct", "winner",
]


def match_results(rounds: DataFrame) -> DataFrame:
    """Per seated pairing, all runs pooled into one row with one winner."""
    agg = _match_aggregates(rounds, ["player_1", "player_2"])
    return agg.select(
        match_label().alias("match_id"),
        *MATCH_RESULT_COLUMNS[1:-1],
        winner("final_score_1", "final_score_2").alias("winner"),
    ).orderBy("match_id", "player_1", "player_2")


def match_results_by_run(rounds: DataFrame) -> DataFrame:
    """Per match of each run: final scores, rates and the winner of that match."""
    agg = _match_aggregates(rounds, ["run_id", "player_1", "player_2"])
    return agg.select(
        "run_id",
        match_label().alias("match_id"),
        *MATCH_RESULT_COLUMNS[1:-1],
        winner("final_score_1", "final_score_2").alias("winner"),
    )


# --------------------------------------------------------------- round trends
def round_trends(rounds: DataFrame) -> DataFrame:
    """Per round number over all matches and runs: seat rates and mean payoffs."""
    f = silver_flags()
    return (
        rounds.groupBy("round_no")
        .agg(
            pct(f["cooperated_1"]).alias("coop_pct_1"),
            pct(f["cooperated_2"]).alias("coop_pct_2"),
            pct(f["mutual_coop"]).alias("mutual_coop_pct"),
            pct(f["betrayal_1"]).alias("betrayal_pct_1"),
            pct(f["betrayal_2"]).alias("betrayal_pct_2"),
            r2(F.avg("payoff_1")).alias("mean_payoff_1"),
            r2(F.avg("payoff_2")).alias("mean_payoff_2"),
        )
        .orderBy("round_no")
    )


# --------------------------------------------------------------- round detail
ROUND_DETAIL_COLUMNS = [
    "round_no", "match_id", "player_1", "player_2", "move_1", "move_2", "payoff_1", "payoff_2",
    "score_1", "score_2", "mutual_coop", "betrayal_1", "betrayal_2",
]


def round_detail(silver: DataFrame, n_rows: int = 0) -> DataFrame:
    """Every silver row without run_id, sorted by match label, round and seat-1 player.

    This is the one report sorted over all rounds. They are partitioned by
    range, for about ``n_rows`` rows into shares that a task sorts in memory.
    """
    order = ["match_id", "round_no", "player_1"]
    return spread(silver.select(*ROUND_DETAIL_COLUMNS), n_rows, *order, by_range=True).sortWithinPartitions(*order)


# --------------------------------------------------------------- head to head
def _pair_means(rounds: DataFrame) -> DataFrame:
    return rounds.groupBy("player_1", "player_2").agg(
        F.avg("payoff_1").alias("_m1"), F.avg("payoff_2").alias("_m2"), F.count(F.lit(1)).alias("_n")
    )


def head_to_head(rounds: DataFrame) -> DataFrame:
    """Per seated pairing, each side's mean payoff against the other (two rows per pairing).

    The two seatings of a pair are not regrouped, so (player, opponent) can
    appear twice, once per seat.
    """
    pairs = _pair_means(rounds)
    side = lambda p, o, m: F.struct(F.col(p).alias("player"), F.col(o).alias("opponent"), r2(m).alias("mean_payoff"))
    return pairs.select(
        F.inline(F.array(side("player_1", "player_2", "_m1"), side("player_2", "player_1", "_m2")))
    ).orderBy("player", "opponent")


def head_to_head_pooled(rounds: DataFrame) -> DataFrame:
    """Mean payoff of each player against each opponent over all meetings in either seat.

    The rounds of a pairing are summed first, so the two seats are mirrored per pairing, not per round.
    """
    pairs = rounds.groupBy("player_1", "player_2").agg(
        F.sum("payoff_1").alias("_s1"), F.sum("payoff_2").alias("_s2"), F.count(F.lit(1)).alias("_n")
    )
    side = lambda p, o, s: F.struct(F.col(p).alias("player"), F.col(o).alias("opponent"), F.col(s).alias("_s"), "_n")
    return (
        pairs.select(F.inline(F.array(side("player_1", "player_2", "_s1"), side("player_2", "player_1", "_s2"))))
        .groupBy("player", "opponent")
        .agg(F.sum("_n").alias("n_rounds"), r2(ratio(F.sum("_s"), F.sum("_n"))).alias("mean_payoff"))
        .orderBy("player", "opponent")
    )


# -------------------------------------------------------------- pair outcomes
def pair_outcomes(rounds: DataFrame) -> DataFrame:
    """Classify each seated pairing by its rounded mean payoffs."""
    pairs = _pair_means(rounds)
    return pairs.select(
        "player_1",
        "player_2",
        r2("_m1").alias("mean_payoff_1"),
        r2("_m2").alias("mean_payoff_2"),
    ).withColumn("outcome", outcome("mean_payoff_1", "mean_payoff_2")).orderBy("player_1", "player_2")


# ------------------------------------------------------------- reaction rates
def with_previous_moves(rounds: DataFrame) -> DataFrame:
    """prev_move_1 and prev_move_2: the moves of the nearest earlier clean round of the match.

    NULL in a match's first clean round; lost rounds are skipped and runs never mix.
    """
    w = match_window()
    return rounds.withColumns(
        {"prev_move_1": F.lag("move_1").over(w), "prev_move_2": F.lag("move_2").over(w)}
    )


def _reaction_aggs(own: str, prev_own: str, prev_opp: str):
    d = lambda c: F.col(c) == "D"
    return [
        pct(d(prev_own) & d(prev_opp) & (F.col(own) == "C")).alias("forgive_pct"),
        pct(d(prev_own) & d(own)).alias("repeat_defect_pct"),
        pct(d(prev_opp) & d(own)).alias("retaliate_pct"),
    ]


def reaction_rates(rounds: DataFrame) -> DataFrame:
    """Per seat-1 player: forgiveness, repeated defection and retaliation rates.

    Rates divide by all of the player's seat-1 rounds that have a previous
    round, not only by those following a defection.
    """
    prev = with_previous_moves(rounds).where(F.col("prev_move_1").isNotNull())
    return (
        prev.groupBy(F.col("player_1").alias("player"))
        .agg(*_reaction_aggs("move_1", "prev_move_1", "prev_move_2"))
        .orderBy(F.desc("forgive_pct"), "player")
    )


def reaction_rates_both_seats(rounds: DataFrame) -> DataFrame:
    """The reaction rates over both seats, with the number of rounds they divide by."""
    prev = with_previous_moves(rounds).where(F.col("prev_move_1").isNotNull())
    side = lambda me, other: F.struct(
        F.col(f"player_{me}").alias("player"),
        F.col(f"move_{me}").alias("move"),
        F.col(f"prev_move_{me}").alias("prev_move"),
        F.col(f"prev_move_{other}").alias("prev_opp"),
    )
    rows = prev.select(F.inline(F.array(side("1", "2"), side("2", "1"))))
    return (
        rows.groupBy("player")
        .agg(*_reaction_aggs("move", "prev_move", "prev_opp"), F.count(F.lit(1)).alias("n_rounds"))
        .orderBy(F.desc("forgive_pct"), "player")
    )


GOLD_TABLES = [
    "leaderboard", "cooperation_rates", "match_results", "round_trends",
    "round_detail", "head_to_head", "reaction_rates", "pair_outcomes",
]


def gold_tables(silver: DataFrame, n_rows: int = 0) -> dict[str, DataFrame]:
    """The eight gold tables, all computed from silver, which has about ``n_rows`` rows."""
    return {
        "leaderboard": leaderboard(silver),
        "cooperation_rates": cooperation_rates(silver),
        "match_results": match_results(silver),
        "round_trends": round_trends(silver),
        "round_detail": round_detail(silver, n_rows),
        "head_to_head": head_to_head(silver),
        "reaction_rates": reaction_rates(silver),
        "pair_outcomes": pair_outcomes(silver),
    }


# ------------------------------------------------------------ equivalent SQL
# DuckDB statements of the reports over views named after the input tables.
# r2(x) is round(x * 100) / 100 on doubles, pct(c) is r2(avg(c ? 1 : 0) * 100).

LEADERBOARD_SQL = "WITH " + _CLEAN + """,
totals AS (
    SELECT player, SUM(payoff)::BIGINT AS total_score, COUNT(*)::BIGINT AS n_rounds
    FROM seat_rounds GROUP BY player
)
SELECT row_number() OVER (ORDER BY total_score DESC, player)::BIGINT AS rank, player, total_score, n_rounds,
       round(total_score::DOUBLE / n_rounds * 100) / 100 AS mean_payoff
FROM totals ORDER BY rank"""


def _pct(cond: str) -> str:
    return f"round(avg(CASE WHEN {cond} THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) * 100 * 100) / 100"


def _r2(x: str) -> str:
    return f"round(({x})::DOUBLE * 100) / 100"


LEADERBOARD_BY_RUN_SQL = "WITH " + _CLEAN + f""",
totals AS (
    SELECT run_id, player, SUM(payoff)::BIGINT AS total_score, COUNT(*)::BIGINT AS n_rounds
    FROM seat_rounds GROUP BY run_id, player
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY total_score DESC, player)::BIGINT AS rank,
       player, total_score, n_rounds, {_r2("total_score::DOUBLE / n_rounds")} AS mean_payoff
FROM totals"""

COOPERATION_RATES_SQL = "WITH " + _CLEAN + f""",
per_seat AS (
    SELECT player, seat, COUNT(*) AS n, {_pct("move = 'C'")} AS c, {_pct("move = 'D'")} AS d,
           SUM(payoff) AS t, {_r2("SUM(payoff)::DOUBLE / COUNT(*)")} AS m
    FROM seat_rounds GROUP BY player, seat
)
SELECT player, SUM(n)::BIGINT AS n_rounds, {_r2("avg(c)")} AS coop_pct, {_r2("avg(d)")} AS defect_pct,
       SUM(t)::BIGINT AS total_score, {_r2("avg(m)")} AS mean_payoff
FROM per_seat GROUP BY player"""

COOPERATION_RATES_POOLED_SQL = "WITH " + _CLEAN + f"""
SELECT player, COUNT(*)::BIGINT AS n_rounds, {_pct("move = 'C'")} AS coop_pct, {_pct("move = 'D'")} AS defect_pct,
       SUM(payoff)::BIGINT AS total_score, {_r2("SUM(payoff)::DOUBLE / COUNT(*)")} AS mean_payoff
FROM seat_rounds GROUP BY player"""

_MATCH_AGGS = f"""SUM(payoff_1)::BIGINT AS final_score_1, SUM(payoff_2)::BIGINT AS final_score_2, COUNT(*)::BIGINT AS n_rounds,
           {_pct("move_1 = 'C'")} AS coop_pct_1, {_pct("move_2 = 'C'")} AS coop_pct_2,
           {_pct("move_1 = 'C' AND move_2 = 'C'")} AS mutual_coop_pct"""
_WINNER = """CASE WHEN final_score_1 > final_score_2 THEN player_1
            WHEN final_score_2 > final_score_1 THEN player_2 ELSE 'draw' END AS winner"""

MATCH_RESULTS_SQL = "WITH " + _CLEAN + f""",
agg AS (SELECT player_1, player_2, {_MATCH_AGGS} FROM scored GROUP BY player_1, player_2)
SELECT player_1 || '_vs_' || player_2 AS match_id, player_1, player_2, final_score_1, final_score_2, n_rounds,
       coop_pct_1, coop_pct_2, mutual_coop_pct, {_WINNER}
FROM agg"""

MATCH_RESULTS_BY_RUN_SQL = "WITH " + _CLEAN + f""",
agg AS (SELECT run_id, player_1, player_2, {_MATCH_AGGS} FROM scored GROUP BY run_id, player_1, player_2)
SELECT run_id, player_1 || '_vs_' || player_2 AS match_id, player_1, player_2, final_score_1, final_score_2, n_rounds,
       coop_pct_1, coop_pct_2, mutual_coop_pct, {_WINNER}
FROM agg"""

ROUND_TRENDS_SQL = "WITH " + _CLEAN + f"""
SELECT round_no, {_pct("move_1 = 'C'")} AS coop_pct_1, {_pct("move_2 = 'C'")} AS coop_pct_2,
       {_pct("move_1 = 'C' AND move_2 = 'C'")} AS mutual_coop_pct,
       {_pct("move_1 = 'D' AND move_2 = 'C'")} AS betrayal_pct_1, {_pct("move_2 = 'D' AND move_1 = 'C'")} AS betrayal_pct_2,
       {_r2("avg(payoff_1)")} AS mean_payoff_1, {_r2("avg(payoff_2)")} AS mean_payoff_2
FROM scored GROUP BY round_no"""

ROUND_DETAIL_SQL = "WITH " + _CLEAN + """
SELECT round_no, player_1 || '_vs_' || player_2 AS match_id, player_1, player_2, move_1, move_2, payoff_1, payoff_2,
       SUM(payoff_1) OVER w AS score_1, SUM(payoff_2) OVER w AS score_2,
       move_1 = 'C' AND move_2 = 'C' AS mutual_coop, move_1 = 'D' AND move_2 = 'C' AS betrayal_1,
       move_2 = 'D' AND move_1 = 'C' AS betrayal_2
FROM scored
WINDOW w AS (PARTITION BY run_id, player_1, player_2 ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY match_id, round_no, player_1"""

HEAD_TO_HEAD_SQL = "WITH " + _CLEAN + f"""
SELECT player_1 AS player, player_2 AS opponent, {_r2("avg(payoff_1)")} AS mean_payoff FROM scored GROUP BY player_1, player_2
UNION ALL
SELECT player_2, player_1, {_r2("avg(payoff_2)")} FROM scored GROUP BY player_1, player_2
ORDER BY player, opponent"""

HEAD_TO_HEAD_POOLED_SQL = "WITH " + _CLEAN + f"""
SELECT player, opponent, COUNT(*)::BIGINT AS n_rounds, {_r2("avg(payoff)")} AS mean_payoff
FROM seat_rounds GROUP BY player, opponent"""

PAIR_OUTCOMES_SQL = "WITH " + _CLEAN + f""",
m AS (SELECT player_1, player_2, {_r2("avg(payoff_1)")} AS a, {_r2("avg(payoff_2)")} AS b FROM scored GROUP BY player_1, player_2)
SELECT player_1, player_2, a AS mean_payoff_1, b AS mean_payoff_2,
       CASE WHEN a >= 2.5 AND b >= 2.5 THEN 'cooperative'
            WHEN a <= 1.5 AND b <= 1.5 THEN 'mutual_defection'
            WHEN a >= 3 AND b <= 1 THEN 'exploitation'
            WHEN a <= 1 AND b >= 3 THEN 'reverse_exploitation'
            ELSE 'mixed' END AS outcome
FROM m"""

_PREV = """prev AS (
    SELECT *, lag(move_1) OVER w AS pm1, lag(move_2) OVER w AS pm2
    FROM scored WINDOW w AS (PARTITION BY run_id, player_1, player_2 ORDER BY round_no)
)"""

REACTION_RATES_SQL = "WITH " + _CLEAN + ",\n" + _PREV + f"""
SELECT player_1 AS player, {_pct("pm1 = 'D' AND pm2 = 'D' AND move_1 = 'C'")} AS forgive_pct,
       {_pct("pm1 = 'D' AND move_1 = 'D'")} AS repeat_defect_pct, {_pct("pm2 = 'D' AND move_1 = 'D'")} AS retaliate_pct
FROM prev WHERE pm1 IS NOT NULL GROUP BY player_1"""

REACTION_RATES_BOTH_SEATS_SQL = "WITH " + _CLEAN + ",\n" + _PREV + f""",
sides AS (
    SELECT player_1 AS player, move_1 AS move, pm1 AS pown, pm2 AS popp FROM prev WHERE pm1 IS NOT NULL
    UNION ALL
    SELECT player_2, move_2, pm2, pm1 FROM prev WHERE pm1 IS NOT NULL
)
SELECT player, {_pct("pown = 'D' AND popp = 'D' AND move = 'C'")} AS forgive_pct,
       {_pct("pown = 'D' AND move = 'D'")} AS repeat_defect_pct, {_pct("popp = 'D' AND move = 'D'")} AS retaliate_pct,
       COUNT(*)::BIGINT AS n_rounds
FROM sides GROUP BY player"""

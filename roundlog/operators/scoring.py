"""Scoring and enrichment: payoffs, running scores, kinds, bronze and silver rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlog.functions.columns import match_label
from roundlog.operators.cleaning import CLEAN_ROUNDS_CTE as _CLEAN
from roundlog.schema import BRONZE, MATCH_KEY, SILVER_FLAGS


class MissingPayoffError(ValueError):
    """A clean round has a move pair that the payoff matrix does not list."""


def match_window() -> Window:
    """Rounds of one match of one run, in round order. Runs never mix."""
    return Window.partitionBy(*MATCH_KEY).orderBy("round_no")


def running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def stamp_run(df: DataFrame, run_id: str, run_ts) -> DataFrame:
    """Put one run id and start time on every row of a run's log.

    For logs written without them. The values come from the caller, so every
    row of the run gets the same ones; a ``run_id`` the log already carries is
    kept.
    """
    cols = {"run_ts": F.lit(run_ts).cast("timestamp_ntz")}
    if "run_id" not in df.columns:
        cols["run_id"] = F.lit(run_id)
    return df.withColumns(cols)


def combine_runs(*frames: DataFrame) -> DataFrame:
    """Bag union of run tables with the same columns; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def score_moves(rounds: DataFrame, payoffs: DataFrame) -> DataFrame:
    """Add payoff_1 and payoff_2 by looking the move pair up in the payoff matrix.

    The matrix has a row per pair of moves. A pair missing from it stops the
    job: the check sits in a filter, which the optimizer cannot prune away the
    way it prunes an unused column.
    """
    matrix = payoffs.select("move_1", "move_2", "payoff_1", "payoff_2").dropDuplicates(["move_1", "move_2"])
    scored = rounds.join(matrix, ["move_1", "move_2"], "left")
    guard = F.when(
        F.col("payoff_1").isNull() | F.col("payoff_2").isNull(),
        F.raise_error(F.concat(F.lit("no payoff for move pair "), F.col("move_1"), F.lit("/"), F.col("move_2"))),
    ).otherwise(F.lit(True))
    return scored.where(guard)


def running_scores(scored: DataFrame) -> DataFrame:
    """score_1 and score_2: each seat's payoffs summed up to this round of its match."""
    w = running(match_window())
    return scored.withColumns(
        {"score_1": F.sum("payoff_1").over(w), "score_2": F.sum("payoff_2").over(w)}
    )


def run_starts(runs: DataFrame) -> DataFrame:
    """run_id and its start as a zoneless timestamp (NULL when unreadable)."""
    return runs.select(
        "run_id", F.col("started_at").try_cast("timestamp_ntz").alias("run_ts")
    ).dropDuplicates(["run_id"])


def ai_players(runs: DataFrame, run_roster: DataFrame) -> DataFrame:
    """(run_id, player) of players that were model-driven in a run.

    A player is model-driven when it is on the run's 'ai' list and the run had
    its model server on.
    """
    enabled = runs.where(F.col("ai_enabled")).select("run_id")
    return (
        run_roster.where(F.col("list") == "ai")
        .select("run_id", "player")
        .join(enabled, "run_id", "left_semi")
        .dropDuplicates()
    )


def _kind(flag: Column) -> Column:
    return F.when(flag, F.lit("ai")).otherwise(F.lit("coded"))


def run_context(runs: DataFrame, run_roster: DataFrame) -> DataFrame:
    """One row per run: its start and the names of its model-driven players."""
    names = ai_players(runs, run_roster).groupBy("run_id").agg(F.collect_set("player").alias("_ai"))
    return run_starts(runs).join(names, "run_id", "left")


def attach_context(clean: DataFrame, runs: DataFrame, run_roster: DataFrame) -> DataFrame:
    """Add run_ts, match_id, kind_1 and kind_2 to clean rounds, by one join on the run."""
    return clean.join(run_context(runs, run_roster), "run_id", "left").withColumns(
        {
            "match_id": match_label(),
            "kind_1": _kind(F.array_contains("_ai", F.col("player_1"))),
            "kind_2": _kind(F.array_contains("_ai", F.col("player_2"))),
        }
    ).drop("_ai")


def to_bronze(clean: DataFrame, payoffs: DataFrame, runs: DataFrame, run_roster: DataFrame) -> DataFrame:
    """The 14-column bronze rows of the clean rounds.

    The scores are summed first, while the rounds are still partitioned by match.
    """
    scored = running_scores(score_moves(clean, payoffs))
    return attach_context(scored, runs, run_roster).select(*BRONZE.fieldNames())


def silver_flags() -> dict[str, Column]:
    m1, m2 = F.col("move_1"), F.col("move_2")
    return {
        "cooperated_1": m1 == "C",
        "cooperated_2": m2 == "C",
        "mutual_coop": (m1 == "C") & (m2 == "C"),
        "betrayal_1": (m1 == "D") & (m2 == "C"),
        "betrayal_2": (m2 == "D") & (m1 == "C"),
    }


def to_silver(bronze: DataFrame) -> DataFrame:
    """Bronze rows plus the five cooperation and betrayal flags; no row added or dropped."""
    flags = silver_flags()
    return bronze.select(*BRONZE.fieldNames(), *[flags[c].alias(c) for c in SILVER_FLAGS])


SEAT_COLUMNS = ["seat", "player", "opponent", "move", "opp_move", "payoff"]


def seat_struct(seat: int, with_payoff: bool = True) -> Column:
    me, other = ("1", "2") if seat == 1 else ("2", "1")
    fields = [
        F.lit(seat).cast("long").alias("seat"),
        F.col(f"player_{me}").alias("player"),
        F.col(f"player_{other}").alias("opponent"),
        F.col(f"move_{me}").alias("move"),
        F.col(f"move_{other}").alias("opp_move"),
    ]
    if with_payoff:
        fields.append(F.col(f"payoff_{me}").alias("payoff"))
    return F.struct(*fields)


def seats(rounds: DataFrame, keep=("run_id", "match_id", "round_no"), with_payoff: bool = True) -> DataFrame:
    """One row per player per round: the seat-1 side and the mirrored seat-2 side.

    Both sides come from one pass over the rounds (``inline`` of a two-element
    array), so the input is scanned and shuffled once, not once per seat.
    """
    return rounds.select(
        *keep, F.inline(F.array(seat_struct(1, with_payoff), seat_struct(2, with_payoff)))
    )


# Equivalent SQL (DuckDB) of the bronze and silver layers and of the seat rows.

BRONZE_CTE = _CLEAN + """,
ai AS (
    SELECT DISTINCT r.run_id, r.player FROM run_roster r JOIN runs u ON r.run_id = u.run_id
    WHERE r.list = 'ai' AND u.ai_enabled
),
bronze AS (
    SELECT s.run_id, TRY_CAST(u.started_at AS TIMESTAMP) AS run_ts, s.player_1 || '_vs_' || s.player_2 AS match_id,
           s.player_1, s.player_2,
           CASE WHEN a1.player IS NOT NULL THEN 'ai' ELSE 'coded' END AS kind_1,
           CASE WHEN a2.player IS NOT NULL THEN 'ai' ELSE 'coded' END AS kind_2,
           s.round_no, s.move_1, s.move_2, s.payoff_1, s.payoff_2,
           SUM(s.payoff_1) OVER w AS score_1, SUM(s.payoff_2) OVER w AS score_2
    FROM scored s
    LEFT JOIN runs u ON s.run_id = u.run_id
    LEFT JOIN ai a1 ON s.run_id = a1.run_id AND s.player_1 = a1.player
    LEFT JOIN ai a2 ON s.run_id = a2.run_id AND s.player_2 = a2.player
    WINDOW w AS (PARTITION BY s.run_id, s.player_1, s.player_2 ORDER BY s.round_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

BRONZE_SQL = "WITH " + BRONZE_CTE + "\nSELECT * FROM bronze"

SILVER_SQL = "WITH " + BRONZE_CTE + """
SELECT *, move_1 = 'C' AS cooperated_1, move_2 = 'C' AS cooperated_2, move_1 = 'C' AND move_2 = 'C' AS mutual_coop,
       move_1 = 'D' AND move_2 = 'C' AS betrayal_1, move_2 = 'D' AND move_1 = 'C' AS betrayal_2
FROM bronze"""

SEAT_ROWS_SQL = "WITH " + _CLEAN + "\nSELECT run_id, match_id, round_no, seat, player, opponent, move, opp_move, payoff FROM seat_rounds"

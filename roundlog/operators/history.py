"""Recent history of each decision and the prompts model-driven players were given."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlog.functions.rules import seat_window
from roundlog.functions.text import history_text as history_lines
from roundlog.functions.text import prompt_text, request_json
from roundlog.operators import scoring as _scoring
from roundlog.operators.rules import DECISION_KEY, decisions
from roundlog.schema import MATCH_KEY

HISTORY_DEPTH = 3


def with_history(rows: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Add ``history``: the up to ``depth`` nearest earlier rounds of the seat, oldest first.

    A bounded row frame over the seat's rounds, so each row carries at most
    ``depth`` elements however long the match.
    """
    frame = seat_window().rowsBetween(-depth, -1)
    item = F.struct(F.col("round_no").alias("round_no"), F.col("move").alias("move"), F.col("opp_move").alias("opp_move"))
    return rows.withColumn("history", F.sort_array(F.collect_list(item).over(frame)))


def recent_history(clean: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """Every logged decision with the rounds before it, as the deciding player saw them."""
    return with_history(decisions(clean), depth).select(*DECISION_KEY, "player", "history")


def model_decisions(bronze: DataFrame) -> DataFrame:
    """Decisions of seats whose player was model-driven in that run."""
    side = lambda me, other: F.struct(
        F.lit(int(me)).cast("long").alias("seat"),
        F.col(f"player_{me}").alias("player"),
        F.col(f"kind_{me}").alias("kind"),
        F.col(f"move_{me}").alias("move"),
        F.col(f"move_{other}").alias("opp_move"),
    )
    return bronze.select(*MATCH_KEY, "round_no", F.inline(F.array(side("1", "2"), side("2", "1"))))


def history_text(bronze: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """The history text of each model-driven decision, with the number of remembered rounds.

    A player's kind is the same in all rounds of a match, so other seats are
    dropped before the history window.
    """
    rows = with_history(model_decisions(bronze).where(F.col("kind") == "ai"), depth)
    return rows.select(
        *DECISION_KEY, "player",
        F.size("history").cast("long").alias("n_items"),
        history_lines(F.col("history")).alias("history_text"),
    )


def decision_prompts(texts: DataFrame, players: DataFrame, runs: DataFrame) -> DataFrame:
    """Prompt text and request body for each model-driven decision."""
    profiles = players.where(F.col("profile").isNotNull()).select("player", "profile").dropDuplicates(["player"])
    models = runs.select("run_id", "model_name").dropDuplicates(["run_id"])
    rows = texts.join(profiles, "player", "left").join(models, "run_id", "left")
    prompt = prompt_text(F.col("profile"), F.col("history_text"))
    return rows.select(
        *DECISION_KEY, "player", prompt.alias("prompt"), request_json(F.col("model_name"), prompt).alias("request_json")
    )


# Equivalent SQL (DuckDB) of the history text of model-driven decisions.
HISTORY_TEXT_SQL = "WITH " + _scoring.BRONZE_CTE + """,
dec AS (
    SELECT run_id, player_1, player_2, round_no, 1::BIGINT AS seat, player_1 AS player, kind_1 AS kind,
           move_1 AS move, move_2 AS opp_move FROM bronze
    UNION ALL
    SELECT run_id, player_1, player_2, round_no, 2::BIGINT, player_2, kind_2, move_2, move_1 FROM bronze
),
h AS (
    SELECT *, list({'m': move, 'o': opp_move}) OVER (
        PARTITION BY run_id, player_1, player_2, seat ORDER BY round_no ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS hist
    FROM dec
)
SELECT run_id, player_1, player_2, round_no, seat, player, COALESCE(len(hist), 0)::BIGINT AS n_items,
       CASE WHEN COALESCE(len(hist), 0) = 0 THEN 'First round, no history.'
            ELSE array_to_string(list_transform(range(1, len(hist) + 1),
                 lambda i: 'Round ' || i::VARCHAR || ': me=' || hist[i].m || ', opponent=' || hist[i].o), chr(10)) END
            AS history_text
FROM h WHERE kind = 'ai'"""

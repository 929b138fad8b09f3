"""Model replies: decoding them into moves and auditing them against the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlog.functions.columns import count_if, pct_of, r2, ratio
from roundlog.functions.text import DEFAULT_MOVE, decoded_move, reply_text
from roundlog.operators.cleaning import CLEAN_ROUNDS_CTE as _CLEAN
from roundlog.operators.cleaning import micros
from roundlog.schema import ROUND_KEY

# Seconds after which a model call gives up.
CALL_TIMEOUT_S = 30
# Letters, marks, digits and underscores, with apostrophes between letters.
WORD = r"(?:[\p{L}\p{M}\p{Nd}_]|(?<=[\p{L}\p{M}])['’](?=\p{L}))+"
DECODED_COLUMNS = ["reply_id", "run_id", "player", "seat", "round_no", "move", "defaulted"]


def with_decoded_move(replies: DataFrame) -> DataFrame:
    """All reply columns plus ``move`` (C when unusable) and ``defaulted``."""
    move = decoded_move(reply_text(F.col("body")))
    return replies.withColumns(
        {"move": F.coalesce(move, F.lit(DEFAULT_MOVE)), "defaulted": move.isNull()}
    )


def decode_replies(replies: DataFrame) -> DataFrame:
    """Each reply read into a move; unusable replies default to C and are flagged."""
    return with_decoded_move(replies).select(*DECODED_COLUMNS)


def reply_move_audit(replies: DataFrame, clean: DataFrame) -> DataFrame:
    """The latest reply behind each decision of the clean log, against the logged move.

    The latest reply (requested_at, then reply_id) per decision is picked by a
    max-of-struct aggregate over the decision key, so the replies of a
    restarted match's first attempt drop out without a sort.
    """
    r = with_decoded_move(replies).select(
        "run_id", "round_no", "seat",
        F.when(F.col("seat") == 1, F.col("player")).otherwise(F.col("opponent")).alias("player_1"),
        F.when(F.col("seat") == 1, F.col("opponent")).otherwise(F.col("player")).alias("player_2"),
        F.struct("requested_at", "reply_id", "move", "defaulted").alias("_r"),
    )
    latest = r.groupBy("run_id", "player_1", "player_2", "round_no", "seat").agg(F.max("_r").alias("_r"))
    logged = clean.select("run_id", "player_1", "player_2", "round_no", "move_1", "move_2")
    out = latest.join(logged, ["run_id", "player_1", "player_2", "round_no"])
    logged_move = F.when(F.col("seat") == 1, F.col("move_1")).otherwise(F.col("move_2"))
    return out.select(
        "run_id", "player_1", "player_2", "round_no", "seat",
        F.col("_r.reply_id").alias("reply_id"), F.col("_r.move").alias("reply_move"),
        logged_move.alias("logged_move"), F.col("_r.defaulted").alias("defaulted"),
        (F.col("_r.move") == logged_move).alias("agrees"),
    )


def reply_latency(replies: DataFrame, clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run, the delay between the call that decided a move and the logging of its round.

    The deciding call is the latest one made before the round was logged, so
    calls of a later replay of the match never count.
    """
    first = F.col("seat") == 1
    calls = replies.select(
        "run_id", "round_no", "seat", "requested_at",
        F.when(first, F.col("player")).otherwise(F.col("opponent")).alias("player_1"),
        F.when(first, F.col("opponent")).otherwise(F.col("player")).alias("player_2"),
    )
    decided = (
        calls.join(clean.select(*ROUND_KEY, "logged_at"), ROUND_KEY)
        .where(F.col("requested_at") <= F.col("logged_at"))
        .groupBy(*ROUND_KEY, "seat", "logged_at").agg(F.max("requested_at").alias("requested_at"))
        .select("run_id", ((micros("logged_at") - micros("requested_at")) / 1e6).alias("delay"))
    )
    per_run = decided.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").alias("median_s"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)").alias("p95_s"),
        count_if(F.col("delay") > CALL_TIMEOUT_S).alias("n_over_30s"),
    )
    models = runs.select("run_id", "model_name").dropDuplicates(["run_id"])
    return per_run.join(models, "run_id", "left").select("run_id", "model_name", "n_calls", "median_s", "p95_s", "n_over_30s")


def reply_default_rates(replies: DataFrame) -> DataFrame:
    """Per model-driven player: calls, defaulted replies, empty bodies and the default rate."""
    return (
        with_decoded_move(replies)
        .groupBy("player")
        .agg(
            F.count(F.lit(1)).alias("n_calls"),
            count_if(F.col("defaulted")).alias("n_defaulted"),
            count_if(F.col("body").isNull()).alias("n_null_body"),
        )
        .withColumn("defaulted_pct", pct_of("n_defaulted", "n_calls"))
    )


def misread_replies(replies: DataFrame) -> DataFrame:
    """Replies whose words plainly state one move but that were read as the other.

    The decoder takes the first C or D even inside a word, and cooperates when
    there is none. Replies that state no move, or both, are left out.
    """
    words = F.regexp_extract_all(F.upper(reply_text(F.col("body"))), F.lit(WORD), F.lit(0))
    says = lambda letter, stem: F.exists("words", lambda w: (w == letter) | w.startswith(stem))
    c, d = says("C", "COOP"), says("D", "TRAH")
    return (
        with_decoded_move(replies).withColumn("words", words)
        .withColumn("stated_move", F.when(c & ~d, "C").when(d & ~c, "D"))
        .where(F.col("stated_move") != F.col("move"))
        .select("reply_id", "run_id", "player", "opponent", "seat", "round_no", "stated_move", F.col("move").alias("read_move"), "defaulted")
    )


def model_comparison(bronze: DataFrame, runs: DataFrame, replies: DataFrame) -> DataFrame:
    """Per model-driven player and model behind it: cooperation, payoff and unusable replies.

    Rounds and calls are summed per run before the model name is joined.
    """
    seat = lambda n: F.struct(
        F.col(f"player_{n}").alias("player"), F.col(f"kind_{n}").alias("kind"), F.col(f"move_{n}").alias("move"), F.col(f"payoff_{n}").alias("payoff"))
    played = bronze.select("run_id", F.inline(F.array(seat(1), seat(2)))).where("kind = 'ai'").groupBy("run_id", "player").agg(
        F.count(F.lit(1)).alias("rounds"), count_if(F.col("move") == "C").alias("coop"), F.sum("payoff").alias("points"))
    called = with_decoded_move(replies).groupBy("run_id", "player").agg(
        F.count(F.lit(1)).alias("calls"), count_if(F.col("defaulted")).alias("defaulted"))
    models = runs.select("run_id", "model_name").dropDuplicates(["run_id"])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return (
        played.unionByName(called, allowMissingColumns=True).join(models, "run_id")
        .groupBy("player", "model_name")
        .agg(F.count("rounds").alias("n_runs"), total("rounds").alias("n_rounds"), F.sum("coop").alias("coop"),
             F.sum("points").alias("points"), total("calls").alias("n_calls"), F.sum("defaulted").alias("defaulted"))
        .where("n_rounds > 0")
        .select("player", "model_name", "n_runs", "n_rounds", pct_of("coop", "n_rounds").alias("coop_pct"),
                r2(ratio("points", "n_rounds")).alias("mean_payoff"), "n_calls", pct_of("defaulted", "n_calls").alias("defaulted_pct"))
    )


# Equivalent SQL (DuckDB) of the reply decoding and audits.
_DECODED = """decoded AS (
    SELECT *, COALESCE(m, 'C') AS move, m IS NULL AS defaulted FROM (
        SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.response') = 'VARCHAR'
                       THEN NULLIF(upper(regexp_extract(json_extract_string(body, '$.response'), '[CDcd]', 0)), '') END AS m
        FROM model_replies
    )
)"""

DECODE_REPLIES_SQL = "WITH " + _DECODED + "\nSELECT reply_id, run_id, player, seat, round_no, move, defaulted FROM decoded"

REPLY_DEFAULT_RATES_SQL = "WITH " + _DECODED + """
SELECT player, COUNT(*)::BIGINT AS n_calls, SUM(CASE WHEN defaulted THEN 1 ELSE 0 END)::BIGINT AS n_defaulted,
       SUM(CASE WHEN body IS NULL THEN 1 ELSE 0 END)::BIGINT AS n_null_body,
       round(SUM(CASE WHEN defaulted THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) * 100 * 100) / 100 AS defaulted_pct
FROM decoded GROUP BY player"""

REPLY_MOVE_AUDIT_SQL = "WITH " + _CLEAN + ", " + _DECODED + """,
keyed AS (
    SELECT run_id, round_no, seat, reply_id, move, defaulted, requested_at,
           CASE WHEN seat = 1 THEN player ELSE opponent END AS player_1,
           CASE WHEN seat = 1 THEN opponent ELSE player END AS player_2
    FROM decoded
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, player_1, player_2, round_no, seat
                                     ORDER BY requested_at DESC, reply_id DESC) AS rk
        FROM keyed
    ) WHERE rk = 1
)
SELECT l.run_id, l.player_1, l.player_2, l.round_no, l.seat, l.reply_id, l.move AS reply_move,
       CASE WHEN l.seat = 1 THEN c.move_1 ELSE c.move_2 END AS logged_move, l.defaulted,
       l.move = CASE WHEN l.seat = 1 THEN c.move_1 ELSE c.move_2 END AS agrees
FROM latest l JOIN clean c
  ON l.run_id = c.run_id AND l.player_1 = c.player_1 AND l.player_2 = c.player_2 AND l.round_no = c.round_no"""

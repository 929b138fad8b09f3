"""Approximate distribution and usage figures for charts over very large logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roundlog.schema import MATCH_KEY


QUANTILE_ACCURACY = 10_000


def approx_score_quantiles(player_matches: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per player: exact match count and approximate median and 90th percentile of match scores.

    ``percentile_approx`` keeps a bounded sketch per player whatever the number
    of matches; its rank error is at most n / accuracy.
    """
    return player_matches.groupBy("player").agg(
        F.count(F.lit(1)).alias("n_matches"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("_q"),
    ).select("player", "n_matches", F.col("_q")[0].alias("p50_score"), F.col("_q")[1].alias("p90_score"))


def approx_daily_active_players(clean: DataFrame) -> DataFrame:
    """Per logging day: clean rounds and the number of distinct players seated, in one pass.

    Seat rows are first combined map-side into distinct (day, player) pairs
    with their seat-round counts, so the shuffle carries at most one row per
    player and day from each task, however many rounds a day holds. Counting
    the pairs is then exact at no further cost.
    """
    seated = clean.select(
        F.to_date("logged_at").alias("day"), F.explode(F.array("player_1", "player_2")).alias("player")
    )
    pairs = seated.groupBy("day", "player").agg(F.count(F.lit(1)).alias("_seat_rounds"))
    return pairs.groupBy("day").agg(
        (F.sum("_seat_rounds") / 2).cast("long").alias("n_rounds"), F.count(F.lit(1)).alias("n_players")
    )


RANGES = (7, 28)
PLAYER_BITS = 14  # 2^14 registers: 0.8 % standard error, exact for a few hundred names
SCORE_SIZE = 1024  # ranks within 0.4 %


def daily_summaries(scored: DataFrame) -> DataFrame:
    """One row per day with clean rounds: sketches of its players and of the scores of the matches that ended on it.

    ``scored`` holds clean rounds with payoffs. The size of a row doesn't depend
    on the number of rounds, and rows of several days can be merged. Rounds are
    summed per match and day first, so sketches take names per match, not per round.
    """
    match_days = scored.groupBy(*MATCH_KEY, F.to_date("logged_at").alias("day")).agg(F.sum("payoff_1").alias("a"), F.sum("payoff_2").alias("b"))
    names = match_days.select("day", F.explode(F.array("player_1", "player_2")).alias("player")).distinct()
    players = names.groupBy("day").agg(F.hll_sketch_agg("player", PLAYER_BITS).alias("players"))
    matches = match_days.groupBy(*MATCH_KEY).agg(F.max("day").alias("day"), *(F.sum(c).cast("long").alias(c) for c in ("a", "b")))
    scores = matches.select("day", F.explode(F.array("a", "b")).alias("score")).groupBy("day").agg(
        F.count("*").alias("n_scores"), F.kll_sketch_agg_bigint("score", SCORE_SIZE).alias("scores"))
    return players.join(scores, "day", "left")


def range_activity(summaries: DataFrame, ranges=RANGES) -> DataFrame:
    """Players and spread of match scores over the last days before and including each day, from ``daily_summaries`` alone."""
    days = summaries.select(F.col("day").alias("last_day"))
    n_days = F.explode(F.array(*map(F.lit, ranges))).alias("n_days")
    covered = summaries.select("*", n_days).select("*", F.explode(F.sequence("day", F.date_add("day", F.col("n_days") - 1))).alias("last_day"))
    merged = covered.join(days, "last_day").groupBy("last_day", "n_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("players")).alias("n_players"), F.coalesce(F.sum("n_scores"), F.lit(0)).alias("n_scores"),
        F.kll_merge_agg_bigint("scores", SCORE_SIZE).alias("scores"))
    quantile = lambda q: F.when(F.col("n_scores") > 0, F.kll_sketch_get_quantile_bigint("scores", F.lit(q)))
    return merged.select("last_day", F.col("n_days").cast("long").alias("n_days"), "n_players", "n_scores",
                         quantile(0.5).alias("p50_score"), quantile(0.9).alias("p90_score"))

"""How strong players are, and how sure their leaderboard ranks are."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlog.functions.columns import count_if
from roundlog.operators.reports import rank_by_total

DRAWS = 200
TRIMMED = 5


def _pair_wins(results: DataFrame) -> DataFrame:
    """``winner, loser, wins`` over the matches of ``results``; a draw is half a win for either side."""
    first, draw = F.col("final_score_1") > F.col("final_score_2"), F.col("final_score_1") == F.col("final_score_2")
    side = lambda me, other, wins: F.struct(F.col(me).alias("winner"), F.col(other).alias("loser"), wins.alias("wins"))
    won = F.when(draw, 0.5).otherwise(first.cast("double"))
    return results.select(F.inline(F.array(side("player_1", "player_2", won), side("player_2", "player_1", 1 - won)))).groupBy(
        "winner", "loser").agg(F.sum("wins").alias("wins"), F.count("*").alias("matches"))


def player_ratings(results: DataFrame, pairs_path: str) -> DataFrame:
    """Ratings of all players of ``results`` (one row per match) from whom they beat.

    A player of strength s beats one of strength t with chance s / (s + t), so
    the logarithms of the strengths are the coefficients of a logistic
    regression over who met whom. One added win and loss against an opponent of
    strength 1 keeps unbeaten players finite. The rating is 1500 for strength 1
    and 400 higher for ten times the strength. The table of pairs is kept at
    ``pairs_path``, as the fit reads it many times; the driver holds one number per player.
    """
    _pair_wins(results).write.mode("overwrite").parquet(pairs_path)
    pairs = results.sparkSession.read.parquet(pairs_path)
    totals = pairs.groupBy(F.col("winner").alias("player")).agg(F.sum("matches").alias("n_matches"), F.sum("wins").alias("n_wins"))
    places = totals.select("player", (F.row_number().over(Window.orderBy("player")) - 1).alias("place"))
    size = places.count()
    if not size:
        return totals.withColumn("rating", F.lit(None).cast("double"))

    @F.udf(VectorUDT())
    def versus(player, opponent):
        return SparseVector(size, {player: 1.0} if opponent is None else {player: 1.0, opponent: -1.0})

    number = lambda name: places.select(F.col("player").alias(name), F.col("place").alias(f"{name}_place"))
    met = pairs.where("winner <> loser AND wins > 0").join(number("winner"), "winner").join(number("loser"), "loser").select(
        "winner_place", "loser_place", F.lit(1.0).alias("label"), "wins")
    fixed = places.select("place", F.lit(None).cast("int"), F.explode(F.array(F.lit(0.0), F.lit(1.0))), F.lit(1.0))
    examples = met.union(fixed).select(versus("winner_place", "loser_place").alias("features"), "label", "wins").repartition(
        max(1, math.ceil(pairs.count() / 100_000))).cache()
    fit = LogisticRegression(weightCol="wins", fitIntercept=False, standardization=False, regParam=0.0, maxIter=1000, tol=1e-13).fit(examples)
    examples.unpersist()
    logs = results.sparkSession.createDataFrame([(i, float(c)) for i, c in enumerate(fit.coefficients)], "place int, log double")
    return totals.join(places.join(logs, "place"), "player").select(
        "player", "n_matches", "n_wins", (1500 + 400 * F.col("log") / math.log(10)).alias("rating"))


def leaderboard_intervals(totals: DataFrame, draws: int = DRAWS) -> DataFrame:
    """The leaderboard with the ranks each player takes over random halves of the runs.

    ``totals`` holds ``run_id, player, total_score, n_rounds``. A hash of draw and run
    decides whether a run counts, so the result depends on neither order nor
    partitioning. ``rank_low`` and ``rank_high`` leave out the ``TRIMMED`` - 1 most
    extreme ranks at either end.
    """
    counts = F.filter(F.sequence(F.lit(1), F.lit(draws)), lambda b: F.substring(F.md5(F.concat(b.cast("string"), F.lit("|"), "run_id")), 1, 1) < "8")
    drawn = totals.select("run_id").distinct().select("run_id", F.explode(counts).alias("draw"))
    scores = totals.join(drawn, "run_id").groupBy("player", "draw").agg(F.sum("total_score").alias("score"))
    board = rank_by_total(totals.groupBy("player").agg(
        F.sum("total_score").cast("long").alias("total_score"), F.sum("n_rounds").cast("long").alias("n_rounds")))
    every = board.select("player", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw")).join(scores, ["player", "draw"], "left")
    place = F.row_number().over(Window.partitionBy("draw").orderBy(F.coalesce("score", F.lit(0)).desc(), "player"))
    ranks = every.withColumn("place", place).groupBy("player").agg(
        F.sort_array(F.collect_list("place")).alias("places"), count_if(F.col("place") == 1).alias("leads"))
    return board.join(ranks, "player").select(
        "rank", "player", "total_score", F.get("places", F.lit(TRIMMED - 1)).cast("long").alias("rank_low"),
        F.get("places", F.lit(draws - TRIMMED)).cast("long").alias("rank_high"), (F.col("leads") * 100 / draws).alias("lead_pct"))

"""Who exploits whom, and who exploits the exploiters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlog.functions.columns import count_if
from roundlog.operators.rules import decisions
from roundlog.sources import storage

DAMPING = 0.85
STEPS_PER_TABLE = 6
PRECISION = 1e-5


def exploits(clean: DataFrame) -> DataFrame:
    """``player, victim, gain``: in how many more rounds the player defected against cooperation than the reverse."""
    swap = F.when(F.col("move") != F.col("opp_move"), F.when(F.col("move") == "D", 1).otherwise(-1)).otherwise(0)
    opponent = F.when(F.col("seat") == 1, F.col("player_2")).otherwise(F.col("player_1"))
    return decisions(clean).groupBy("player", opponent.alias("victim")).agg(F.sum(swap).alias("gain"))


def exploitation_rank(clean: DataFrame, folder: str) -> DataFrame:
    """Score every player by whom it exploits: victims that exploit others themselves count for more.

    Each player passes its score on to its exploiters by their gain, players
    without exploiters to all alike, and everyone keeps a small base share. The
    scores add up to 1. They are refined until no score changes by more than
    ``PRECISION`` of itself; pairs and intermediate scores are kept under
    ``folder``, one row per pair and per player.
    """
    spark = clean.sparkSession
    storage.write_table(exploits(clean), f"{folder}/pairs")
    pairs = storage.read_table(spark, f"{folder}/pairs")
    players = pairs.groupBy("player").agg(count_if(F.col("gain") > 0).alias("n_exploited"), count_if(F.col("gain") < 0).alias("n_exploiters"))
    passed = F.col("gain") / F.sum("gain").over(Window.partitionBy("victim"))
    storage.write_table(pairs.where("gain > 0").select("player", F.col("victim").alias("giver"), passed.alias("share")), f"{folder}/shares")
    shares = storage.read_table(spark, f"{folder}/shares")
    everyone = Window.partitionBy()
    storage.write_table(players.withColumns({"score": 1 / F.count("*").over(everyone), "before": F.lit(0.0)}), f"{folder}/scores-0")

    def step(scores: DataFrame) -> DataFrame:
        received = shares.join(scores.select(F.col("player").alias("giver"), "score"), "giver").groupBy("player").agg(
            (DAMPING * F.sum(F.col("share") * F.col("score"))).alias("received"))
        joined = scores.join(received, "player", "left").withColumn("received", F.coalesce("received", F.lit(0.0)))
        rest = (1 - F.sum("received").over(everyone)) / F.count("*").over(everyone)  # what isn't passed on to exploiters goes to all alike
        return joined.select("player", "n_exploited", "n_exploiters", (F.col("received") + rest).alias("score"), F.col("score").alias("before"))

    table = 0
    while True:
        scores = storage.read_table(spark, f"{folder}/scores-{table % 2}")
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))).first()[0]
        if change is None or change <= PRECISION:
            return scores.select("player", "n_exploited", "n_exploiters", "score")
        for _ in range(STEPS_PER_TABLE):
            scores = step(scores)
        table += 1
        storage.write_table(scores, f"{folder}/scores-{table % 2}")

"""Learning from the log: next-move prediction and behaviour clusters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlog.functions.columns import count_if, pct
from roundlog.functions.rules import seat_window
from roundlog.operators.rules import DECISION_KEY, decisions

# Runs started before this instant train the next-move model; later runs are scored.
DEFAULT_SPLIT = dt.datetime(2026, 10, 1)

# Context levels of the next-move model, from general to specific. Each level's
# estimate counts as this many rows in the next one.
CONTEXT_LEVELS = [
    ("prev_own", "prev_opp", "prev2_opp", "opp_defected"),
    ("player", "prev_own", "prev_opp"),
    ("player", "prev_own", "prev_opp", "prev2_opp", "opp_defected"),
]
PRIOR_ROWS = 5.0


def decision_features(clean: DataFrame) -> DataFrame:
    """Seat rows with what the deciding player had seen: its and the opponent's last moves.

    prev_own and prev_opp come from the nearest earlier clean round of the
    match, prev2_opp from the one before ('N' when there is none), and
    opp_defected tells whether the opponent defected in any earlier round.
    """
    w = seat_window()
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    return decisions(clean).withColumns(
        {
            "prev_own": F.lag("move").over(w),
            "prev_opp": F.lag("opp_move").over(w),
            "prev2_opp": F.coalesce(F.lag("opp_move", 2).over(w), F.lit("N")),
            "opp_defected": F.coalesce(F.bool_or(F.col("opp_move") == "D").over(earlier), F.lit(False)),
        }
    )


def split_runs(runs: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """(run_id, is_train): runs before ``split`` train, the rest are scored; unreadable starts are neither."""
    start = F.col("started_at").try_cast("timestamp_ntz")
    return runs.where(start.isNotNull()).select(
        "run_id", (start < F.lit(split.isoformat(sep=" ")).cast("timestamp_ntz")).alias("is_train")
    ).dropDuplicates(["run_id"])


def next_move_model(clean: DataFrame, runs: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Predict each scored decision's move from how often players cooperated in similar training contexts.

    The chance of cooperation is first estimated for what any player had just
    seen, then for the player itself, then for the player in the full context.
    Each estimate blends the context's own rows with the one before, so a
    context with few or no rows leaves it nearly as it was. An even chance
    gives the opponent's previous move.

    The chances are worked out on one row per player and context, so the
    decisions themselves are counted once and joined once.
    """
    feats = decision_features(clean).where(F.col("prev_own").isNotNull()).join(split_runs(runs, split), "run_id")
    context = list(CONTEXT_LEVELS[-1])
    train = F.col("is_train")
    counts = feats.groupBy(*context).agg(count_if(train).alias("n"), count_if(train & (F.col("move") == "C")).alias("c"))
    blend = lambda n, c: (F.col(c) + F.col("_likely") * PRIOR_ROWS) / (F.col(n) + PRIOR_ROWS)
    chances = counts.withColumn("_likely", F.lit(0.5))
    for keys in CONTEXT_LEVELS[:-1]:
        table = counts.groupBy(*keys).agg(F.sum("n").alias("_n"), F.sum("c").alias("_c"))
        chances = chances.join(table, list(keys)).withColumn("_likely", blend("_n", "_c")).drop("_n", "_c")
    chances = chances.select(*context, blend("n", "c").alias("_likely"))
    scored = feats.where(~train).join(chances, context)
    predicted = F.when(F.col("_likely") > 0.5, "C").when(F.col("_likely") < 0.5, "D").otherwise(F.col("prev_opp"))
    return scored.select(*DECISION_KEY, predicted.alias("predicted_move"))


def prediction_accuracy(predictions: DataFrame, clean: DataFrame) -> DataFrame:
    """Accuracy of the predictions and of the opponent's-previous-move baseline on the same rows."""
    truth = decision_features(clean).select(*DECISION_KEY, "move", "prev_opp")
    return predictions.join(truth, DECISION_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        pct(F.col("predicted_move") == F.col("move")).alias("accuracy_pct"),
        pct(F.col("prev_opp") == F.col("move")).alias("baseline_pct"),
    )


BEHAVIOUR_FEATURES = [
    "coop_pct", "forgive_pct", "repeat_defect_pct", "retaliate_pct",
    "tit_for_tat", "grim_trigger", "always_cooperate", "always_defect", "random",
]


def behaviour_profile(pooled_rates: DataFrame, reactions: DataFrame, agreement: DataFrame) -> DataFrame:
    """One row per player: cooperation, reaction and rule-agreement rates side by side."""
    agree = agreement.groupBy("player").pivot("rule", BEHAVIOUR_FEATURES[4:]).agg(F.first("agree_pct"))
    return (
        pooled_rates.select("player", "n_rounds", "coop_pct")
        .join(reactions.select("player", "forgive_pct", "repeat_defect_pct", "retaliate_pct"), "player", "left")
        .join(agree, "player", "left")
        .fillna(0.0, subset=BEHAVIOUR_FEATURES)
    )


def behaviour_clusters(profile: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Group players with similar play by k-means over their standardised behaviour rates."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    vec = VectorAssembler(inputCols=BEHAVIOUR_FEATURES, outputCol="_raw").transform(profile)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="_cluster").fit(scaled)
    return model.transform(scaled).select(
        "player", F.col("_cluster").cast("long").alias("cluster"), "n_rounds", *BEHAVIOUR_FEATURES
    )

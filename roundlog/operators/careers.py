"""What a player's play depends on, and when it changed."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlog.functions.columns import count_if
from roundlog.functions.rules import seat_window
from roundlog.operators.rules import decisions

MAX_MEMORY = 3
EQUAL = 1e-9
PERIOD = "player string, period long, first_run_id string, last_run_id string, n_runs long, coop_share double"


def memory_length(clean: DataFrame) -> DataFrame:
    """How many earlier rounds each player reacts to, from none to ``MAX_MEMORY``.

    Decisions are grouped by the latest rounds that the player saw. A group is
    split by the next older round only if that tells enough about its moves to
    be worth the additional groups; the deepest split gives the memory. Groups
    are merged from the longest histories down, on a few rows per player.
    """
    w = seat_window()
    seen = [f"seen_{d}" for d in range(1, MAX_MEMORY + 1)]
    known = F.lag("round_no", MAX_MEMORY).over(w) == F.col("round_no") - MAX_MEMORY
    rounds = decisions(clean).select("player", "move", known.alias("known"), *[
        F.concat(F.lag("move", d).over(w), F.lag("opp_move", d).over(w)).alias(name) for d, name in enumerate(seen, 1)])
    counts = rounds.where("known").groupBy("player", *seen).agg(F.count("*").alias("n"), count_if(F.col("move") == "C").alias("k"))
    total = F.sum("n").over(Window.partitionBy("player"))

    def cost() -> Column:
        n, k = F.col("n"), F.col("k")
        part = lambda x: F.when(x > 0, -x * F.log(x / n)).otherwise(0.0)
        return part(k) + part(n - k) + F.log("decisions") / 2

    groups = counts.withColumn("decisions", total).withColumns({"cost": cost(), "contexts": F.lit(1), "depth": F.lit(MAX_MEMORY)})
    for depth in reversed(range(MAX_MEMORY)):
        merged = groups.groupBy("player", "decisions", *seen[:depth]).agg(*(F.sum(c).alias(c) for c in ("n", "k", "contexts")),
                                                                          F.sum("cost").alias("split"), F.max("depth").alias("depth"))
        worth = cost() - F.col("split") >= EQUAL
        groups = merged.withColumns({"cost": F.when(worth, F.col("split")).otherwise(cost()),
                                     "contexts": F.when(worth, F.col("contexts")).otherwise(1), "depth": F.when(worth, F.col("depth")).otherwise(depth)})
    return groups.select("player", F.col("decisions").alias("n_decisions"), F.col("contexts").cast("long").alias("n_contexts"),
                         F.col("depth").cast("long").alias("memory_length"))


def steady_periods(shares: np.ndarray) -> list[int]:
    """Where each period of steady values ends, such that squared differences from the periods' means plus a price for each cut are least.

    The price grows with the usual difference between neighbours. Of equally good
    divisions the one with fewer cuts is taken, then the one that cuts earlier.
    """
    m = len(shares)
    price = np.mean(np.diff(shares) ** 2) * math.log(m) if m > 1 else 0.0
    one, two = np.r_[0.0, np.cumsum(shares - shares.mean())], np.r_[0.0, np.cumsum((shares - shares.mean()) ** 2)]
    cost, cuts, end = np.full(m + 1, -price), np.full(m + 1, -1), np.full(m, m)
    for i in reversed(range(m)):  # the best division of the values from i on
        j = np.arange(i + 1, m + 1)
        total = two[j] - two[i] - (one[j] - one[i]) ** 2 / (j - i) + price + cost[j]
        least = np.flatnonzero(total <= total.min() + EQUAL)
        best = least[np.argmin(cuts[j[least]])]
        cost[i], cuts[i], end[i] = total[best], cuts[j[best]] + 1, j[best]
    ends = []
    while not ends or ends[-1] < m:
        ends.append(int(end[ends[-1] if ends else 0]))
    return ends


def behaviour_changes(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Each player's career as periods of steady cooperation, one row per period.

    Every run counts once, with the player's share of cooperative moves in it.
    Runs are ordered by their start; those missing from ``runs`` are left out.
    A task handles whole careers, of one number per run.
    """
    started = runs.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    shares = decisions(clean).groupBy("player", "run_id").agg(
        (count_if(F.col("move") == "C") / F.count("*")).alias("share")).join(started, "run_id")

    def divide(career: pd.DataFrame) -> pd.DataFrame:
        order = sorted(range(len(career)), key=lambda i: (career["started_at"][i] or "", career["run_id"][i]))
        career = career.iloc[order]
        ends = steady_periods(career["share"].to_numpy())
        rows = [(career["player"].iloc[0], n, career["run_id"].iloc[a], career["run_id"].iloc[b - 1], b - a, career["share"].iloc[a:b].mean())
                for n, (a, b) in enumerate(zip([0, *ends], ends), 1)]
        return pd.DataFrame(rows, columns=["player", "period", "first_run_id", "last_run_id", "n_runs", "coop_share"])

    return shares.groupBy("player").applyInPandas(divide, PERIOD)

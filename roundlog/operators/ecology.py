"""Declared rules against each other: mean payoffs, equilibria and long-run survival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlog.functions.columns import ratio

GENERATIONS = 100


def rule_payoffs(scored: DataFrame, players: DataFrame) -> DataFrame:
    """``rule, opp_rule, points, n``: what players of one declared rule earned against those of another.

    The rounds are summed per pairing first, so the rules are joined to one row
    per pairing. Players without a declared rule are left out.
    """
    pairings = scored.groupBy("player_1", "player_2").agg(
        F.sum("payoff_1").alias("points_1"), F.sum("payoff_2").alias("points_2"), F.count(F.lit(1)).alias("n"))
    declared = players.where("rule IS NOT NULL").select("player", "rule").dropDuplicates(["player"])
    named = pairings.join(declared.toDF("player_1", "rule_1"), "player_1").join(declared.toDF("player_2", "rule_2"), "player_2")
    seat = lambda me, other: F.struct(
        F.col(f"rule_{me}").alias("rule"), F.col(f"rule_{other}").alias("opp_rule"), F.col(f"points_{me}").alias("points"), "n")
    return named.select(F.inline(F.array(seat(1, 2), seat(2, 1)))).groupBy("rule", "opp_rule").agg(
        F.sum("points").alias("points"), F.sum("n").alias("n"))


def rule_equilibria(payoffs: DataFrame) -> DataFrame:
    """Each pair of rules that met: is either side's rule a best answer to the other's, and are both?"""
    mean = ratio("points", "n")
    best = mean == F.max(mean).over(Window.partitionBy("opp_rule"))
    answers = payoffs.select("rule", "opp_rule", mean.alias("mean_payoff"), best.alias("best"))
    one = answers.where("rule <= opp_rule").toDF("rule_1", "rule_2", "mean_payoff_1", "best_1")
    two = answers.where("rule >= opp_rule").toDF("rule_2", "rule_1", "mean_payoff_2", "best_2")
    return one.join(two, ["rule_1", "rule_2"]).select(
        "rule_1", "rule_2", "mean_payoff_1", "mean_payoff_2", "best_1", "best_2",
        (F.col("best_1") & F.col("best_2")).alias("is_equilibrium"))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def ecological_tournament(payoffs: DataFrame, generations: int = GENERATIONS) -> DataFrame:
    """The share and fitness of each rule per generation, from equal shares in generation 0.

    A rule's fitness is its mean payoff against the current mix, and its share
    grows in proportion. Rules that never met count with the rule's mean over
    all its rounds. The payoff matrix has one cell per pair of rules.
    """
    rows = payoffs.groupBy("rule").agg(
        F.map_from_entries(F.collect_list(F.struct("opp_rule", ratio("points", "n")))).alias("against"),
        ratio(F.sum("points"), F.sum("n")).alias("overall"))
    by_rule = lambda a, b: F.when(a["rule"] < b["rule"], -1).when(a["rule"] > b["rule"], 1).otherwise(0)
    table = rows.agg(F.array_sort(F.collect_list(F.struct("rule", "against", "overall")), by_rule).alias("rows"))
    matrix = F.transform("rows", lambda a: F.transform("rows", lambda b: F.coalesce(F.try_element_at(a["against"], b["rule"]), a["overall"])))
    table = table.select(F.transform("rows", lambda r: r["rule"]).alias("rules"), matrix.alias("matrix"))

    def generation(shares: Column) -> Column:
        return F.transform(F.array(shares), lambda s: F.struct(
            s.alias("share"), F.transform("matrix", lambda row: _dot(row, s)).alias("fitness")))

    def grow(past: Column, _: Column) -> Column:
        now = F.element_at(past, -1)
        total = _dot(now["share"], now["fitness"])
        return F.concat(past, generation(F.zip_with(now["share"], now["fitness"], lambda s, f: F.try_divide(s * f, total))))

    first = generation(F.transform("rules", lambda _: ratio(F.lit(1), F.size("rules"))))
    states = F.aggregate(F.array_repeat(F.lit(0), generations), first, lambda past, step: grow(past, step))
    return table.select("rules", F.posexplode(states).alias("generation", "state")).select(
        F.col("generation").cast("long").alias("generation"),
        F.inline(F.arrays_zip(F.col("rules").alias("rule"), F.col("state.share").alias("share"), F.col("state.fitness").alias("fitness"))))

"""Mix sources to target weights under a token budget.

The corpus is a tree, say domain, language, source. The budget flows from the
root: children share their parent's part by weight, and a child that has too few
tokens leaves the rest to its siblings. A parent never gets more than its
children can fill, so only what a whole branch lacks goes to its own siblings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from roundlog.llm.tables import stored

SLICES = 4096
MISSING = "(none)"


def token_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _place(seed: int) -> Column:
    """A document's place in the shuffled order of an epoch."""
    return F.xxhash64(F.lit(seed), "doc_id")


def _slice(place: Column) -> Column:
    return F.shiftright(place, 52) + SLICES // 2


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: Column | float, max_epochs: int) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) with the token ``budget`` of each.

    ``weights`` gives relative weights by level and value; values not listed
    have weight 1, and weight 0 leaves a branch out. No leaf gets more than
    ``max_epochs`` times its tokens.
    """
    nodes = leaves.withColumn("room", F.col("tokens") * F.lit(float(max_epochs)))
    for level in levels:
        listed = [F.when(F.col(level) == value, float(w)) for value, w in weights.get(level, {}).items()]
        nodes = nodes.withColumn(f"weight {level}", F.coalesce(*listed, F.lit(1.0)))
        nodes = nodes.withColumn("room", F.when(F.col(f"weight {level}") > 0, F.col("room")).otherwise(0.0))
    out = nodes.withColumn("budget", F.lit(total) if not isinstance(total, Column) else total)
    for depth, level in enumerate(levels):
        path, weight = levels[:depth + 1], F.col(f"weight {level}")
        children = out.groupBy(*path).agg(F.sum("room").alias("part room"), F.first(weight).alias("part weight"), F.first("budget").alias("part of"))
        fill = F.when(F.col("part weight") > 0, F.col("part room") / F.col("part weight")).otherwise(0.0)
        before = W.partitionBy(*path[:-1]).orderBy("fill", level).rowsBetween(W.unboundedPreceding, -1)
        after = W.partitionBy(*path[:-1]).orderBy("fill", level).rowsBetween(W.currentRow, W.unboundedFollowing)
        shared = children.withColumn("fill", fill).withColumns({
            "room before": F.coalesce(F.sum("part room").over(before), F.lit(0.0)), "weight after": F.sum("part weight").over(after)})
        full = F.col("fill") * F.col("weight after") + F.col("room before") <= F.col("part of")
        rate = (F.col("part of") - F.col("room before")) / F.col("weight after")
        first_open = F.min(F.when(~full, F.struct("fill", level, rate.alias("rate")))).over(W.partitionBy(*path[:-1]))
        part = F.when(full, F.col("part room")).otherwise(first_open["rate"] * F.col("part weight"))
        out = out.drop("budget").join(shared.select(*path, part.alias("budget")), path)
    return out.select(*levels, "tokens", "budget")


def plan(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], share: float, max_epochs: int, seed: int) -> DataFrame:
    """One row per leaf: its budget, whole epochs, and the last place taken of the next epoch.

    ``docs`` holds ``doc_id``, the levels and ``tokens``; ``share`` is the budget
    as a share of all tokens. Token sums are cut into slices of the shuffled
    order, so even a leaf with most of the corpus is summed in many tasks and
    only the slice in which the budget ends is read row by row.
    """
    rows = docs.select(*levels, "doc_id", "tokens", _place(seed).alias("place")).withColumn("slice", _slice(F.col("place")))
    slices = stored(rows.groupBy(*levels, "slice").agg(F.sum("tokens").alias("tokens")), "mix-slices")
    leaves = slices.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = slices.agg(F.sum("tokens")).first()[0] or 0
    given = budgets(leaves, levels, weights, float(total) * share, max_epochs)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    given = stored(given.withColumn("epochs", epochs.cast("int")).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")), "mix-budgets")
    order = W.partitionBy(*levels).orderBy("slice").rowsBetween(W.unboundedPreceding, W.currentRow)
    ends = (slices.withColumn("sum", F.sum("tokens").over(order)).join(given.select(*levels, "rest"), levels)
            .where((F.col("sum") > F.col("rest")) & (F.col("sum") - F.col("tokens") <= F.col("rest")))
            .select(*levels, "slice", (F.col("rest") - F.col("sum") + F.col("tokens")).alias("left")))
    order = W.partitionBy(*levels).orderBy("place", "doc_id").rowsBetween(W.unboundedPreceding, W.currentRow)
    last = (rows.join(ends, [*levels, "slice"]).withColumn("sum", F.sum("tokens").over(order))
            .where(F.col("sum") <= F.col("left")).groupBy(*levels).agg(F.max("place").alias("last")))
    first = F.shiftleft((F.min("slice") - SLICES // 2).cast("long"), 52)
    edge = ends.groupBy(*levels).agg(first.alias("edge"))
    return given.join(edge, levels, "left").join(last, levels, "left").select(
        *levels, "tokens", "budget", "epochs", F.coalesce("last", F.when(F.col("edge") > -2**63, F.col("edge") - 1), F.lit(-2**63)).alias("last"))


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 1.0,
        max_epochs: int = 1, seed: int = 0) -> DataFrame:
    """``docs`` plus ``copies``: how many times each document belongs in the mixture.

    ``levels`` names the tree's levels from the root, each with an expression
    over ``docs``; NULL counts as a value of its own. A leaf's budget is filled
    with whole epochs and then with the first documents of a seeded order that
    fit, so a leaf ends at most one document short of its budget. Documents
    without tokens add nothing to it and follow their place in the order.
    """
    names = [f"mix {name}" for name in levels]
    keyed = {n: F.coalesce(c.cast("string"), F.lit(MISSING)) for n, c in zip(names, levels.values())}
    narrow = stored(docs.select("doc_id", *(c.alias(n) for n, c in keyed.items()), token_count(F.col("text")).alias("tokens")), "mix-tokens")
    table = stored(plan(narrow, names, {f"mix {k}": v for k, v in weights.items()}, share, max_epochs, seed), "mix-plan").select(
        *names, F.col("epochs").alias("mix epochs"), F.col("last").alias("mix last"))
    copies = F.col("mix epochs") + (_place(seed) <= F.col("mix last")).cast("int")
    return docs.withColumns(keyed).join(table, names).select(*(docs.columns), copies.alias("copies"))

"""Rosters and planned pairings of each run.

A run lists a 'coded' roster and an 'ai' roster. The merged roster is the
coded list followed by the ai list; a run whose model server was off plays
with its coded list only. Each pair of active players meets once, the one
listed earlier taking seat 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlog.functions.columns import count_if


def merge_rosters(run_roster: DataFrame) -> DataFrame:
    """(run_id, pos, player, kind): the coded list, then the ai list shifted past it.

    A name listed more than once keeps its smallest merged position and is
    'ai' if any of its entries is on the ai list.
    """
    coded_len = run_roster.groupBy("run_id").agg(count_if(F.col("list") == "coded").alias("_n_coded"))
    shifted = run_roster.join(coded_len, "run_id").withColumn(
        "_pos", F.when(F.col("list") == "ai", F.col("pos") + F.col("_n_coded")).otherwise(F.col("pos"))
    )
    return shifted.groupBy("run_id", "player").agg(
        F.min("_pos").alias("pos"),
        F.when(F.bool_or(F.col("list") == "ai"), F.lit("ai")).otherwise(F.lit("coded")).alias("kind"),
    ).select("run_id", "pos", "player", "kind")


def active_roster(run_roster: DataFrame, runs: DataFrame) -> DataFrame:
    """The roster each run in ``runs`` played with.

    With the model server on it is the merged roster; otherwise only the coded
    list, every entry 'coded'.
    """
    flags = runs.select("run_id", "ai_enabled").dropDuplicates(["run_id"])
    merged = merge_rosters(run_roster).join(flags.where(F.col("ai_enabled")).select("run_id"), "run_id", "left_semi")
    coded_only = (
        run_roster.where(F.col("list") == "coded")
        .join(flags.where(~F.col("ai_enabled")).select("run_id"), "run_id", "left_semi")
        .groupBy("run_id", "player")
        .agg(F.min("pos").alias("pos"))
        .select("run_id", "pos", "player", F.lit("coded").alias("kind"))
    )
    return merged.unionByName(coded_only)


def pairings(active: DataFrame, runs: DataFrame) -> DataFrame:
    """Every unordered pair of a run's active roster once, with its planned rounds.

    The pairs of a run are exactly its round-robin schedule, so the output
    grows with the square of the roster size; the join is an equi-join on
    run_id, never a cross product across runs.
    """
    a = active.select("run_id", F.col("player").alias("player_1"), F.col("pos").alias("pos_1"), F.col("kind").alias("kind_1"))
    b = active.select("run_id", F.col("player").alias("player_2"), F.col("pos").alias("pos_2"), F.col("kind").alias("kind_2"))
    plan = runs.select("run_id", "rounds_coded", "rounds_ai").dropDuplicates(["run_id"])
    pairs = a.join(b, "run_id").where(F.col("pos_1") < F.col("pos_2")).join(plan, "run_id")
    w = Window.partitionBy("run_id").orderBy("pos_1", "pos_2")
    either_ai = (F.col("kind_1") == "ai") | (F.col("kind_2") == "ai")
    return pairs.select(
        "run_id",
        (F.row_number().over(w) - 1).cast("long").alias("pair_no"),
        "player_1", "player_2", "kind_1", "kind_2",
        F.when(either_ai, F.col("rounds_ai")).otherwise(F.col("rounds_coded")).alias("planned_rounds"),
    )


def planned_rounds(active: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: active players, model-driven ones, planned pairs and planned rounds.

    Computed from the roster counts alone: n players with c coded ones give
    n(n-1)/2 pairs, c(c-1)/2 of them between coded players.
    """
    counts = active.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_players"), count_if(F.col("kind") == "ai").alias("n_ai")
    )
    plan = runs.select("run_id", "rounds_coded", "rounds_ai").dropDuplicates(["run_id"])
    n = F.coalesce(F.col("n_players"), F.lit(0)).cast("long")
    n_ai = F.coalesce(F.col("n_ai"), F.lit(0)).cast("long")
    c = n - n_ai
    all_pairs = n * (n - 1) / 2
    coded_pairs = c * (c - 1) / 2
    return plan.join(counts, "run_id", "left").select(
        "run_id",
        n.alias("n_players"),
        n_ai.alias("n_ai"),
        all_pairs.cast("long").alias("n_pairs"),
        (coded_pairs * F.col("rounds_coded") + (all_pairs - coded_pairs) * F.col("rounds_ai")).cast("long").alias("planned_rounds"),
    )


ACTIVE_ROSTER_CTE = """
merged AS (
    SELECT r.run_id, r.player,
           MIN(CASE WHEN r.list = 'ai' THEN r.pos + c.n_coded ELSE r.pos END)::BIGINT AS pos,
           CASE WHEN bool_or(r.list = 'ai') THEN 'ai' ELSE 'coded' END AS kind
    FROM run_roster r
    JOIN (SELECT run_id, SUM(CASE WHEN list = 'coded' THEN 1 ELSE 0 END) AS n_coded FROM run_roster GROUP BY run_id) c
      ON r.run_id = c.run_id
    GROUP BY r.run_id, r.player
),
active AS (
    SELECT m.run_id, m.pos, m.player, m.kind FROM merged m JOIN runs u ON m.run_id = u.run_id AND u.ai_enabled
    UNION ALL
    SELECT r.run_id, MIN(r.pos)::BIGINT, r.player, 'coded' FROM run_roster r JOIN runs u ON r.run_id = u.run_id AND NOT u.ai_enabled
    WHERE r.list = 'coded' GROUP BY r.run_id, r.player
),
pairs AS (
    SELECT a.run_id,
           (row_number() OVER (PARTITION BY a.run_id ORDER BY a.pos, b.pos) - 1)::BIGINT AS pair_no,
           a.player AS player_1, b.player AS player_2, a.kind AS kind_1, b.kind AS kind_2,
           CASE WHEN a.kind = 'ai' OR b.kind = 'ai' THEN u.rounds_ai ELSE u.rounds_coded END AS planned_rounds
    FROM active a JOIN active b ON a.run_id = b.run_id AND a.pos < b.pos
    JOIN runs u ON a.run_id = u.run_id
)"""

MERGE_ROSTERS_SQL = "WITH " + ACTIVE_ROSTER_CTE + "\nSELECT run_id, pos, player, kind FROM merged"
ACTIVE_ROSTER_SQL = "WITH " + ACTIVE_ROSTER_CTE + "\nSELECT run_id, pos, player, kind FROM active"
PAIRINGS_SQL = "WITH " + ACTIVE_ROSTER_CTE + "\nSELECT * FROM pairs"
PLANNED_ROUNDS_SQL = "WITH " + ACTIVE_ROSTER_CTE + """
SELECT u.run_id,
       (SELECT COUNT(*) FROM active a WHERE a.run_id = u.run_id)::BIGINT AS n_players,
       (SELECT COUNT(*) FROM active a WHERE a.run_id = u.run_id AND a.kind = 'ai')::BIGINT AS n_ai,
       (SELECT COUNT(*) FROM pairs p WHERE p.run_id = u.run_id)::BIGINT AS n_pairs,
       COALESCE((SELECT SUM(planned_rounds) FROM pairs p WHERE p.run_id = u.run_id), 0)::BIGINT AS planned_rounds
FROM runs u"""

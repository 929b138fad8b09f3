"""Data-quality audits of the raw round log, the rosters and the run plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roundlog.functions.columns import count_if, match_label
from roundlog.operators import roster as _roster
from roundlog.operators.cleaning import CLEAN_ROUNDS_CTE as _CLEAN
from roundlog.operators.cleaning import RAW_COLUMNS, micros, preference, preferred_moves
from roundlog.schema import MATCH_KEY, ROUND_KEY


def layer_stats(raw: DataFrame) -> DataFrame:
    """Files, rows and runs of the raw log as delivered, repeats and invalid rows included."""
    return raw.agg(
        F.count_distinct("src_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("run_id").alias("n_runs"),
    )


def round_gaps(clean: DataFrame) -> DataFrame:
    """Ranges of round numbers missing between 1 and each match's highest clean round."""
    w = Window.partitionBy(*MATCH_KEY).orderBy("round_no")
    prev = F.coalesce(F.lag("round_no").over(w), F.lit(0))
    return (
        clean.select(*MATCH_KEY, "round_no", prev.alias("_prev"))
        .where(F.col("round_no") - F.col("_prev") > 1)
        .select(
            *MATCH_KEY,
            (F.col("_prev") + 1).alias("gap_start"),
            (F.col("round_no") - 1).alias("gap_end"),
            (F.col("round_no") - F.col("_prev") - 1).alias("gap_len"),
        )
    )


def key_conflicts(flagged: DataFrame) -> DataFrame:
    """Round keys logged more than once: copies, distinct versions, files and the kept version.

    One aggregation over the flagged log; a key's versions and files are few,
    however often it was logged.
    """
    best = F.max(F.when(F.col("reason").isNull(), preference()))
    keys = flagged.groupBy(*ROUND_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.size(F.collect_set(F.struct("move_1", "move_2"))).cast("long").alias("n_versions"),
        F.size(F.collect_set("src_file")).cast("long").alias("n_files"),
        best.alias("_best"),
    ).where(F.col("n_rows") >= 2)
    move_1, move_2 = preferred_moves(F.col("_best"))
    return keys.select(
        *ROUND_KEY, "n_rows", "n_versions", "n_files", move_1.alias("kept_move_1"), move_2.alias("kept_move_2")
    )


def file_quality(flagged: DataFrame) -> DataFrame:
    """Per source file: rows, invalid rows, repeats, rows superseded by another file, kept rows.

    Valid rows are first merged into distinct rows with their copy counts.
    A window over the round key then finds, for each distinct row, the version
    that the clean log keeps (the same preference as ``clean_moves``).
    """
    per_file = flagged.groupBy("src_file", "run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), count_if(F.col("reason").isNotNull()).alias("n_invalid")
    )
    distinct_valid = (
        flagged.where(F.col("reason").isNull())
        .repartition(*MATCH_KEY)  # serves the grouping and the window
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    version = F.struct(preference().alias("pref"), F.col("src_file").alias("src_file"))
    best = F.max(version).over(Window.partitionBy(*ROUND_KEY))
    marked = distinct_valid.withColumn("_best", best).withColumn(
        "_kept", version == F.col("_best")
    ).withColumn("_other_file", F.col("_best.src_file") != F.col("src_file"))
    usage = marked.groupBy("src_file", "run_id").agg(
        F.sum(F.col("_copies") - 1).cast("long").alias("n_repeats"),
        count_if(F.col("_other_file")).alias("n_superseded"),
        count_if(F.col("_kept")).alias("n_kept"),
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return per_file.join(usage, ["src_file", "run_id"], "left").select(
        "src_file", "run_id", "n_rows", "n_invalid", zero("n_repeats"), zero("n_superseded"), zero("n_kept")
    )


def match_label_collisions(raw: DataFrame) -> DataFrame:
    """Pairs of a run whose match labels coincide with another pair's label."""
    pairs = raw.groupBy(*MATCH_KEY).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("label", match_label())
    w = Window.partitionBy("run_id", "label")
    return (
        pairs.withColumn("_pairs", F.count(F.lit(1)).over(w))
        .where(F.col("_pairs") >= 2)
        .select("run_id", "label", "player_1", "player_2", "n_rows")
    )


def late_rows(raw: DataFrame) -> DataFrame:
    """Per file, rows logged after a higher round of the same match and file, and the worst lag.

    Copies of a row are first merged with their count, so a row logged many
    times does not swell one window partition. For each
    distinct (round, logged_at), the smallest logged_at among strictly higher
    rounds of its match in the file comes from a running minimum over rounds
    in descending order (a range frame on -round_no).
    """
    key = ["src_file", *MATCH_KEY]
    rows = raw.select(*key, "round_no", "logged_at").repartition(*key)  # serves the grouping and the window
    distinct_rows = rows.groupBy(*key, "round_no", "logged_at").agg(F.count(F.lit(1)).alias("_copies"))
    w = Window.partitionBy(*key).orderBy(-F.col("round_no")).rangeBetween(Window.unboundedPreceding, -1)
    rows = distinct_rows.withColumn("_later_min", F.min("logged_at").over(w))
    late = F.col("_later_min") < F.col("logged_at")
    lag_s = (micros("logged_at") - micros("_later_min")) / 1e6
    return rows.groupBy("src_file", "run_id").agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.sum(F.when(late, F.col("_copies")).otherwise(F.lit(0))).cast("long").alias("n_late"),
        F.max(F.when(late, lag_s)).cast("double").alias("max_lag_s"),
    )


def roster_checks(run_roster: DataFrame, players: DataFrame, clean: DataFrame, active: DataFrame) -> DataFrame:
    """Roster issues per run: names listed twice, unregistered, or playing off the roster."""
    entries = run_roster.groupBy("run_id", "player").agg(F.count(F.lit(1)).alias("n_entries"))
    known = players.select("player").dropDuplicates()
    repeated = entries.where(F.col("n_entries") >= 2).select(
        "run_id", "player", F.lit("repeated_name").alias("issue"), "n_entries"
    )
    unregistered = entries.join(known, "player", "left_anti").select(
        "run_id", "player", F.lit("unregistered").alias("issue"), "n_entries"
    )
    seated = clean.select(
        "run_id", F.explode(F.array("player_1", "player_2")).alias("player")
    ).distinct()
    off_roster = (
        seated.join(active.select("run_id", "player"), ["run_id", "player"], "left_anti")
        .join(entries, ["run_id", "player"], "left")
        .select(
            "run_id", "player", F.lit("not_on_roster").alias("issue"),
            F.coalesce(F.col("n_entries"), F.lit(0)).cast("long").alias("n_entries"),
        )
    )
    return repeated.unionByName(unregistered).unionByName(off_roster)


def _in_plan(clean: DataFrame, pairs: DataFrame) -> DataFrame:
    """Clean rounds that fill a planned slot: a planned pair, round 1 to its planned rounds."""
    plan = pairs.select(*MATCH_KEY, "pair_no", "planned_rounds")
    return clean.select(*MATCH_KEY, "round_no").join(plan, MATCH_KEY).where(
        (F.col("round_no") >= 1) & (F.col("round_no") <= F.col("planned_rounds"))
    )


def resume_points(clean: DataFrame, pairs: DataFrame) -> DataFrame:
    """Planned matches not fully logged, with the first round a restart must replay.

    Within a match, the clean rounds 1, 2, ..., k logged without a hole are
    exactly those whose round number equals their rank, so k + 1 is the first
    missing round.
    """
    inplan = _in_plan(clean, pairs)
    w = Window.partitionBy(*MATCH_KEY).orderBy("round_no")
    logged = (
        inplan.withColumn("_rank", F.row_number().over(w))
        .groupBy(*MATCH_KEY)
        .agg(F.count(F.lit(1)).alias("logged_rounds"), count_if(F.col("_rank") == F.col("round_no")).alias("_prefix"))
    )
    return (
        pairs.join(logged, MATCH_KEY, "left")
        .select(
            "run_id", "pair_no", "player_1", "player_2", "planned_rounds",
            F.coalesce(F.col("logged_rounds"), F.lit(0)).cast("long").alias("logged_rounds"),
            (F.coalesce(F.col("_prefix"), F.lit(0)) + 1).cast("long").alias("resume_from"),
        )
        .where(F.col("logged_rounds") < F.col("planned_rounds"))
    )


def run_completeness(raw: DataFrame, clean: DataFrame, runs: DataFrame, pairs: DataFrame, planned: DataFrame) -> DataFrame:
    """Per run: planned against logged rounds, missing slots, extra rounds and a status."""
    run_ids = runs.select("run_id").unionByName(raw.select("run_id")).distinct()
    slots = clean.select(*MATCH_KEY, "round_no").join(pairs.select(*MATCH_KEY, "planned_rounds"), MATCH_KEY, "left")
    logged = slots.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("logged"), count_if(F.col("round_no").between(1, F.col("planned_rounds"))).alias("_filled")
    )
    known = runs.select("run_id", F.lit(True).alias("_known")).dropDuplicates(["run_id"])
    out = (
        run_ids.join(known, "run_id", "left")
        .join(planned.select("run_id", F.col("planned_rounds").alias("planned")), "run_id", "left")
        .join(logged, "run_id", "left")
    )
    lg = F.coalesce(F.col("logged"), F.lit(0)).cast("long")
    fl = F.coalesce(F.col("_filled"), F.lit(0)).cast("long")
    known_run = F.col("_known").isNotNull()
    n_missing = F.when(known_run, F.col("planned") - fl)
    n_extra = F.when(known_run, lg - fl)
    status = (
        F.when(~known_run, F.lit("unplanned"))
        .when(lg == 0, F.lit("empty"))
        .when(n_missing > 0, F.lit("incomplete"))
        .when(n_extra > 0, F.lit("overfull"))
        .otherwise(F.lit("complete"))
    )
    return out.select(
        "run_id", F.col("planned").cast("long").alias("planned"), lg.alias("logged"),
        n_missing.cast("long").alias("n_missing"), n_extra.cast("long").alias("n_extra"), status.alias("status"),
    )


# Equivalent SQL (DuckDB) of the audits.
LAYER_STATS_SQL = """SELECT COUNT(DISTINCT src_file)::BIGINT AS n_files, COUNT(*)::BIGINT AS n_rows,
       COUNT(DISTINCT run_id)::BIGINT AS n_runs FROM game_rounds"""

ROUND_GAPS_SQL = "WITH " + _CLEAN + """,
p AS (
    SELECT run_id, player_1, player_2, round_no,
           COALESCE(lag(round_no) OVER (PARTITION BY run_id, player_1, player_2 ORDER BY round_no), 0) AS prev
    FROM clean
)
SELECT run_id, player_1, player_2, prev + 1 AS gap_start, round_no - 1 AS gap_end, round_no - prev - 1 AS gap_len
FROM p WHERE round_no - prev > 1"""

KEY_CONFLICTS_SQL = "WITH " + _CLEAN + """,
k AS (
    SELECT run_id, player_1, player_2, round_no, COUNT(*)::BIGINT AS n_rows,
           COUNT(DISTINCT [move_1, move_2])::BIGINT AS n_versions, COUNT(DISTINCT src_file)::BIGINT AS n_files
    FROM game_rounds GROUP BY run_id, player_1, player_2, round_no HAVING COUNT(*) >= 2
)
SELECT k.*, c.move_1 AS kept_move_1, c.move_2 AS kept_move_2
FROM k LEFT JOIN clean c
  ON k.run_id = c.run_id AND k.player_1 = c.player_1 AND k.player_2 = c.player_2 AND k.round_no = c.round_no"""

FILE_QUALITY_SQL = "WITH " + _CLEAN + """,
per_file AS (
    SELECT src_file, run_id, COUNT(*)::BIGINT AS n_rows,
           SUM(CASE WHEN reason IS NOT NULL THEN 1 ELSE 0 END)::BIGINT AS n_invalid
    FROM flagged GROUP BY src_file, run_id
),
dv AS (
    SELECT run_id, player_1, player_2, round_no, move_1, move_2, logged_at, src_file, COUNT(*) AS copies
    FROM flagged WHERE reason IS NULL
    GROUP BY run_id, player_1, player_2, round_no, move_1, move_2, logged_at, src_file
),
marked AS (
    SELECT dv.*, c.src_file AS kept_file,
           (c.src_file = dv.src_file AND c.move_1 = dv.move_1 AND c.move_2 = dv.move_2 AND c.logged_at = dv.logged_at) AS kept
    FROM dv JOIN clean c
      ON dv.run_id = c.run_id AND dv.player_1 = c.player_1 AND dv.player_2 = c.player_2 AND dv.round_no = c.round_no
),
usage AS (
    SELECT src_file, run_id, SUM(copies - 1)::BIGINT AS n_repeats,
           SUM(CASE WHEN kept_file <> src_file THEN 1 ELSE 0 END)::BIGINT AS n_superseded,
           SUM(CASE WHEN kept THEN 1 ELSE 0 END)::BIGINT AS n_kept
    FROM marked GROUP BY src_file, run_id
)
SELECT f.src_file, f.run_id, f.n_rows, f.n_invalid, COALESCE(u.n_repeats, 0)::BIGINT AS n_repeats,
       COALESCE(u.n_superseded, 0)::BIGINT AS n_superseded, COALESCE(u.n_kept, 0)::BIGINT AS n_kept
FROM per_file f LEFT JOIN usage u ON f.src_file = u.src_file AND f.run_id = u.run_id"""

MATCH_LABEL_COLLISIONS_SQL = """
WITH pairs AS (
    SELECT run_id, player_1, player_2, player_1 || '_vs_' || player_2 AS label, COUNT(*)::BIGINT AS n_rows
    FROM game_rounds GROUP BY run_id, player_1, player_2
)
SELECT run_id, label, player_1, player_2, n_rows FROM (
    SELECT *, COUNT(*) OVER (PARTITION BY run_id, label) AS n_pairs FROM pairs
) WHERE n_pairs >= 2"""

LATE_ROWS_SQL = """
WITH r AS (
    SELECT src_file, run_id, logged_at,
           MIN(logged_at) OVER (PARTITION BY src_file, run_id, player_1, player_2 ORDER BY round_no
                                RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_min
    FROM game_rounds
)
SELECT src_file, run_id, COUNT(*)::BIGINT AS n_rows,
       SUM(CASE WHEN later_min < logged_at THEN 1 ELSE 0 END)::BIGINT AS n_late,
       MAX(CASE WHEN later_min < logged_at THEN (epoch_us(logged_at) - epoch_us(later_min)) / 1e6 END)::DOUBLE AS max_lag_s
FROM r GROUP BY src_file, run_id"""

_PLAN = "WITH " + _CLEAN + "," + _roster.ACTIVE_ROSTER_CTE

ROSTER_CHECKS_SQL = _PLAN + """,
entries AS (SELECT run_id, player, COUNT(*)::BIGINT AS n_entries FROM run_roster GROUP BY run_id, player),
seated AS (SELECT DISTINCT run_id, player_1 AS player FROM clean UNION SELECT DISTINCT run_id, player_2 FROM clean)
SELECT run_id, player, 'repeated_name' AS issue, n_entries FROM entries WHERE n_entries >= 2
UNION ALL
SELECT run_id, player, 'unregistered', n_entries FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.player = e.player)
UNION ALL
SELECT s.run_id, s.player, 'not_on_roster', COALESCE(e.n_entries, 0)::BIGINT
FROM seated s LEFT JOIN entries e ON s.run_id = e.run_id AND s.player = e.player
WHERE NOT EXISTS (SELECT 1 FROM active a WHERE a.run_id = s.run_id AND a.player = s.player)"""

_FILLED = """filled AS (
    SELECT p.run_id, p.pair_no, p.player_1, p.player_2, p.planned_rounds, c.round_no
    FROM pairs p JOIN clean c ON p.run_id = c.run_id AND p.player_1 = c.player_1 AND p.player_2 = c.player_2
    WHERE c.round_no BETWEEN 1 AND p.planned_rounds
)"""

RESUME_POINTS_SQL = _PLAN + ",\n" + _FILLED + """,
per_pair AS (
    SELECT run_id, player_1, player_2, COUNT(*) AS logged,
           SUM(CASE WHEN rk = round_no THEN 1 ELSE 0 END) AS prefix
    FROM (SELECT *, row_number() OVER (PARTITION BY run_id, player_1, player_2 ORDER BY round_no) AS rk FROM filled)
    GROUP BY run_id, player_1, player_2
)
SELECT p.run_id, p.pair_no, p.player_1, p.player_2, p.planned_rounds,
       COALESCE(q.logged, 0)::BIGINT AS logged_rounds, (COALESCE(q.prefix, 0) + 1)::BIGINT AS resume_from
FROM pairs p LEFT JOIN per_pair q ON p.run_id = q.run_id AND p.player_1 = q.player_1 AND p.player_2 = q.player_2
WHERE COALESCE(q.logged, 0) < p.planned_rounds"""

RUN_COMPLETENESS_SQL = _PLAN + ",\n" + _FILLED + """,
ids AS (SELECT run_id FROM runs UNION SELECT run_id FROM game_rounds),
planned AS (SELECT u.run_id, COALESCE(SUM(p.planned_rounds), 0)::BIGINT AS planned
            FROM runs u LEFT JOIN pairs p ON u.run_id = p.run_id GROUP BY u.run_id),
logged AS (SELECT run_id, COUNT(*)::BIGINT AS logged FROM clean GROUP BY run_id),
fill AS (SELECT run_id, COUNT(*)::BIGINT AS filled FROM filled GROUP BY run_id),
j AS (
    SELECT i.run_id, pl.planned, COALESCE(l.logged, 0)::BIGINT AS logged,
           CASE WHEN pl.run_id IS NOT NULL THEN pl.planned - COALESCE(f.filled, 0) END::BIGINT AS n_missing,
           CASE WHEN pl.run_id IS NOT NULL THEN COALESCE(l.logged, 0) - COALESCE(f.filled, 0) END::BIGINT AS n_extra,
           pl.run_id IS NOT NULL AS known
    FROM ids i LEFT JOIN planned pl ON i.run_id = pl.run_id LEFT JOIN logged l ON i.run_id = l.run_id
    LEFT JOIN fill f ON i.run_id = f.run_id
)
SELECT run_id, planned, logged, n_missing, n_extra,
       CASE WHEN NOT known THEN 'unplanned' WHEN logged = 0 THEN 'empty' WHEN n_missing > 0 THEN 'incomplete'
            WHEN n_extra > 0 THEN 'overfull' ELSE 'complete' END AS status
FROM j"""

"""Validation and deduplication of the raw round log.

The raw log repeats rows (re-flushed chunks), carries invalid moves and
unknown names, and restarted runs replay an interrupted match in a
``_resume`` file. ``validate_rounds`` explains every rejected row;
``clean_moves`` keeps one row per round key among the valid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roundlog.schema import GAME_ROUNDS, MATCH_KEY, ROUND_KEY

MOVES = ["C", "D"]
RESUME_SUFFIX = "_resume.parquet"

# Reasons a raw row is quarantined; the first that applies is reported.
REASONS = ["null_move", "bad_move", "bad_round", "self_play", "unknown_player"]
RAW_COLUMNS = GAME_ROUNDS.fieldNames()


def _known_names(players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The register's names as two lookup sides, one per seat."""
    names = players.select("player").where(F.col("player").isNotNull()).dropDuplicates()
    return names.select(F.col("player").alias("_known_1")), names.select(F.col("player").alias("_known_2"))


def reason_column(known_1: Column, known_2: Column) -> Column:
    m1, m2 = F.col("move_1"), F.col("move_2")
    return (
        F.when(m1.isNull() | m2.isNull(), F.lit("null_move"))
        .when(~m1.isin(*MOVES) | ~m2.isin(*MOVES), F.lit("bad_move"))
        .when(F.col("round_no").isNull() | (F.col("round_no") < 1), F.lit("bad_round"))
        .when(F.col("player_1") == F.col("player_2"), F.lit("self_play"))
        .when(known_1.isNull() | known_2.isNull(), F.lit("unknown_player"))
    )


def flag_rounds(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Every raw row with ``reason``: the first failed check, NULL for a valid row.

    Name checks are exact (case and spaces count). Spark broadcasts the register
    while it is small, so the log itself is not shuffled here.
    """
    k1, k2 = _known_names(players)
    return (
        raw.join(k1, raw["player_1"] == k1["_known_1"], "left")
        .join(k2, raw["player_2"] == k2["_known_2"], "left")
        .withColumn("reason", reason_column(F.col("_known_1"), F.col("_known_2")))
        .select(*RAW_COLUMNS, "reason")
    )


def validate_rounds(raw: DataFrame, players: DataFrame) -> DataFrame:
    """The quarantine: raw rows failing a check, each with its first reason."""
    return flag_rounds(raw, players).where(F.col("reason").isNotNull())


def valid_rounds(raw: DataFrame, players: DataFrame) -> DataFrame:
    """Raw rows passing every check, repeats and superseded attempts still included."""
    return flag_rounds(raw, players).where(F.col("reason").isNull()).select(*RAW_COLUMNS)


def micros(ts: str) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, independent of the session time zone.

    Casting a zoneless timestamp to an instant would pass through the session
    time zone, whose daylight-saving gaps can reverse the order of two wall
    clock times; field arithmetic keeps the exact wall-clock order.
    """
    t = F.col(ts)
    return (
        F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 86_400_000_000
        + F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    )


def preference() -> Column:
    """A long that orders the valid versions of one round key; the greatest is kept.

    A ``_resume`` row beats any other, then the latest ``logged_at``, then the
    smaller move_1 and move_2 ('C' before 'D'); a missing logged_at ranks
    below every time. Packing the order into one
    long (resume flag, microseconds, two move bits) lets audits take the
    preferred version as a maximum.
    """
    earliest = F.lit(-(1 << 58))
    return (
        F.coalesce(F.col("src_file").endswith(RESUME_SUFFIX), F.lit(False)).cast("long") * (1 << 61)
        + F.coalesce(micros("logged_at"), earliest) * 4
        + (F.col("move_1") == "C").cast("long") * 2
        + (F.col("move_2") == "C").cast("long")
    )


def preferred_moves(pref: Column) -> tuple[Column, Column]:
    """move_1 and move_2 of the version that ``preference`` made ``pref`` from; NULL for NULL."""
    return tuple(F.when(pref.bitwiseAND(F.lit(b)) != 0, "C").when(pref.isNotNull(), "D") for b in (2, 1))


def preferred_time(pref: Column) -> Column:
    """logged_at of the version that ``preference`` made ``pref`` from; NULL where it was missing."""
    micros_ = F.shiftright(pref - F.when(pref >= 1 << 60, 1 << 61).otherwise(0), 2)
    return F.when(micros_ != -(1 << 58), F.lit("1970-01-01").cast("timestamp_ntz") + micros_ * F.expr("INTERVAL '0.000001' SECOND"))


# Rounds that one task sorts: at about 150 bytes each they fit the memory of a small executor core.
ROUNDS_PER_TASK = 1_000_000


def spread(rows: DataFrame, n_rows: int, *keys: str, by_range: bool = False) -> DataFrame:
    """Partition about ``n_rows`` rows by ``keys`` so that a task can sort its share in memory.

    Adaptive execution sizes partitions by their compressed bytes. Rounds of a log
    compress so well that such partitions hold several million of them, which
    every sort then spills. A short log is left to adaptive execution.
    """
    shares = []
    if n_rows > ROUNDS_PER_TASK:
        shares = [max(-(-n_rows // ROUNDS_PER_TASK), rows.sparkSession.sparkContext.defaultParallelism)]
    return (rows.repartitionByRange if by_range else rows.repartition)(*shares, *keys)


def resolve(valid: DataFrame, keep_source: bool = True, by_range: bool = False, n_rows: int = 0) -> DataFrame:
    """One row per round key: the preferred valid version, exact copies merged.

    The rows are partitioned by match and sorted by round, the preferred
    version of each round last (see ``preference``), which is the one kept.
    Sorting spills little by little, so memory doesn't bound the log. The
    windows and groups per match that follow find the rounds partitioned and
    sorted as they need them. Two versions equal in preference but not in file
    keep the greater file name; ``keep_source=False`` skips src_file, which
    reports do not use.

    ``n_rows`` is the number of rows in the log, if known: a long log is spread
    over as many tasks as it takes to sort without spilling.

    With ``by_range`` a partition holds a contiguous slice of runs (Spark
    samples the keys): a layer written partitioned by run gets few files per
    run while a large run still spreads over several tasks.
    """
    resumed = F.coalesce(F.col("src_file").endswith(RESUME_SUFFIX), F.lit(False)).alias("_resumed")
    source = ["src_file"] if keep_source else []
    rows = valid.select(*ROUND_KEY, "move_1", "move_2", "logged_at", *source, resumed)
    rows = spread(rows, n_rows, *MATCH_KEY, by_range=by_range)
    w = Window.partitionBy(*MATCH_KEY).orderBy(
        "round_no", "_resumed", "logged_at", F.desc("move_1"), F.desc("move_2"), *source
    )
    following = F.lead("round_no").over(w)
    return rows.withColumn("_next", following).where(F.col("_next").isNull() | (F.col("_next") != F.col("round_no"))).select(
        *ROUND_KEY, "move_1", "move_2", "logged_at", *source
    )


def resolve_unsorted(valid: DataFrame, n_rows: int = 0) -> DataFrame:
    """The rows of ``resolve`` without src_file and in no order, for sums over rounds that lie in no order themselves.

    The preferred version of a round is found as a maximum, which saves
    comparing the names of every match in a sort.
    """
    rows = spread(valid.select(*ROUND_KEY, preference().alias("_kept")), n_rows, *MATCH_KEY)
    move_1, move_2 = preferred_moves(F.col("_kept"))
    return rows.groupBy(*ROUND_KEY).agg(F.max("_kept").alias("_kept")).select(
        *ROUND_KEY, move_1.alias("move_1"), move_2.alias("move_2"), preferred_time(F.col("_kept")).alias("logged_at")
    )


def clean_moves(raw: DataFrame, players: DataFrame) -> DataFrame:
    """The clean rounds: valid rows only, one per round key."""
    return resolve(valid_rounds(raw, players), n_rows=raw.count())


# Equivalent SQL (DuckDB, over views named after the input tables) stating the
# quarantine and the clean rounds; reports build on ``CLEAN_ROUNDS_CTE``.
FLAGGED_ROUNDS_CTE = """
flagged AS (
    SELECT g.run_id, g.player_1, g.player_2, g.round_no, g.move_1, g.move_2, g.logged_at, g.src_file,
        CASE
            WHEN g.move_1 IS NULL OR g.move_2 IS NULL THEN 'null_move'
            WHEN g.move_1 NOT IN ('C', 'D') OR g.move_2 NOT IN ('C', 'D') THEN 'bad_move'
            WHEN g.round_no IS NULL OR g.round_no < 1 THEN 'bad_round'
            WHEN g.player_1 = g.player_2 THEN 'self_play'
            WHEN k1.player IS NULL OR k2.player IS NULL THEN 'unknown_player'
        END AS reason
    FROM game_rounds g
    LEFT JOIN (SELECT DISTINCT player FROM players) k1 ON g.player_1 = k1.player
    LEFT JOIN (SELECT DISTINCT player FROM players) k2 ON g.player_2 = k2.player
)"""

CLEAN_ROUNDS_CTE = FLAGGED_ROUNDS_CTE + """,
clean AS (
    SELECT run_id, player_1, player_2, round_no, move_1, move_2, logged_at, src_file
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_id, player_1, player_2, round_no
            ORDER BY ends_with(src_file, '_resume.parquet') DESC, logged_at DESC, move_1, move_2, src_file DESC
        ) AS pick
        FROM flagged WHERE reason IS NULL
    ) WHERE pick = 1
),
scored AS (
    SELECT c.*, p.payoff_1, p.payoff_2
    FROM clean c JOIN (SELECT DISTINCT * FROM payoffs) p ON c.move_1 = p.move_1 AND c.move_2 = p.move_2
),
seat_rounds AS (
    SELECT run_id, player_1 || '_vs_' || player_2 AS match_id, round_no, 1::BIGINT AS seat,
           player_1 AS player, player_2 AS opponent, move_1 AS move, move_2 AS opp_move, payoff_1 AS payoff
    FROM scored
    UNION ALL
    SELECT run_id, player_1 || '_vs_' || player_2, round_no, 2::BIGINT,
           player_2, player_1, move_2, move_1, payoff_2
    FROM scored
)"""

VALIDATE_ROUNDS_SQL = "WITH " + FLAGGED_ROUNDS_CTE + "\nSELECT * FROM flagged WHERE reason IS NOT NULL"

CLEAN_MOVES_SQL = "WITH " + CLEAN_ROUNDS_CTE + "\nSELECT * FROM clean"

"""Layered refresh: raw log -> bronze (+ quarantine) -> silver -> gold -> dashboard tables.

Each stage reads the previous stage's stored layer, never an in-memory
result, so a stage can be rerun on its own and a failure stops the chain
with the later layers as they were. Bronze and the quarantine are
partitioned by run; a refresh from the whole log replaces every table, and a
delivery replaces the runs it holds. Rerunning on the same input
writes the same tables.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlog import schema as S
from roundlog.operators import cleaning, reports, scoring, summaries
from roundlog.sources import storage
from roundlog.sources.tables import Tables

DASHBOARD_SOURCES = [
    "leaderboard", "cooperation_rates", "match_results", "round_trends",
    "head_to_head", "reaction_rates", "pair_outcomes",
]
DASHBOARD_TABLES = [
    "win_counts", "outcome_counts", "overview", "reaction_profile", "coop_vs_payoff", "score_share", "payoff_grid",
]


class Lake:
    """Locations of the stored layers under one root folder."""

    def __init__(self, root: str):
        self.root = root
        self.bronze = os.path.join(root, "bronze")
        self.quarantine = os.path.join(root, "quarantine")
        self.landing = os.path.join(root, "landing")
        self.silver = os.path.join(root, "silver")

    def gold(self, name: str) -> str:
        return os.path.join(self.root, "gold", name)

    def dashboard(self, name: str) -> str:
        return os.path.join(self.root, "dashboard", name)


# Independent tables of one stage are written by this many concurrent Spark
# jobs, so small report tables do not leave the cluster idle one after another.
WRITE_THREADS = 4


def write_concurrently(tables: dict[str, DataFrame]) -> None:
    """Write each DataFrame to its path (whole-table overwrite), several jobs at a time.

    The first failure is raised once the running writes have finished.
    """
    with ThreadPoolExecutor(max_workers=WRITE_THREADS) as pool:
        futures = [pool.submit(storage.write_table, df, path) for path, df in tables.items()]
        for f in futures:
            f.result()


def read_bronze(spark: SparkSession, lake: Lake) -> DataFrame:
    return storage.read_runs(spark, lake.bronze, S.BRONZE)


def read_silver(spark: SparkSession, lake: Lake) -> DataFrame:
    return storage.read_table(spark, lake.silver, S.SILVER).select(*S.SILVER.fieldNames())


def write_bronze_runs(raw: DataFrame, tables: Tables, lake: Lake, whole: bool = False) -> None:
    """Quarantine the invalid rows of ``raw`` and write the bronze rows of its runs.

    Only the runs present in ``raw`` are replaced, in both layers, unless
    ``raw`` is the ``whole`` log. Otherwise ``raw`` may hold rows that were
    delivered several times, and the quarantine gets them once.
    """
    flagged = cleaning.flag_rounds(raw, tables.players)
    failed = flagged.where(F.col("reason").isNotNull())
    # a run's rows are gathered first, or every task would write a file for every run
    storage.write_runs((failed if whole else failed.distinct()).hint("rebalance", "run_id"), lake.quarantine, whole=whole)
    valid = flagged.where(F.col("reason").isNull()).select(*cleaning.RAW_COLUMNS)
    bronze = scoring.to_bronze(
        cleaning.resolve(valid, keep_source=False, by_range=True, n_rows=raw.count()),
        tables.payoffs, tables.runs, tables.run_roster,
    )
    storage.write_runs(bronze, lake.bronze, whole=whole)


def ingest_bronze(spark: SparkSession, data_dir: str, lake_dir: str) -> DataFrame:
    """Build bronze from the raw log of ``data_dir``; returns the stored bronze table."""
    lake = Lake(lake_dir)
    tables = Tables(spark, data_dir)
    write_bronze_runs(tables.game_rounds, tables, lake, whole=True)
    return read_bronze(spark, lake)


def upsert_runs(spark: SparkSession, delivery: DataFrame, data_dir: str, lake_dir: str) -> None:
    """Merge a delivery of raw rows into the store, replacing the bronze of the runs it touches.

    The landing layer keeps each delivery in folders of its own, named after
    its content, and never rewrites earlier ones; a stop loses nothing that
    had landed, and delivering the same rows again replaces them by
    themselves. Bronze of the delivery's runs is then computed from all their
    rows, so neither order nor repetition of deliveries changes the store.
    """
    lake = Lake(lake_dir)
    tables = Tables(spark, data_dir)
    rows = delivery.select(*cleaning.RAW_COLUMNS)
    content = rows.agg(F.sum(F.xxhash64(*cleaning.RAW_COLUMNS).cast("decimal(38,0)")), F.collect_set("run_id")).first()
    if content[0] is None:
        return
    storage.write_batch(rows, lake.landing, f"d{content[0]}", part="delivery")
    landed = storage.read_runs(spark, lake.landing, S.GAME_ROUNDS).where(F.col("run_id").isin(content[1]))
    write_bronze_runs(landed, tables, lake)


def stored_run_sizes(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per stored bronze run: rows, distinct matches and the highest round."""
    return read_bronze(spark, Lake(lake_dir)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("player_1", "player_2").alias("n_matches"),
        F.max("round_no").alias("max_round"),
    )


def build_silver(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuild silver from every bronze partition; returns the stored silver table."""
    lake = Lake(lake_dir)
    storage.write_table(scoring.to_silver(read_bronze(spark, lake)), lake.silver)
    return read_silver(spark, lake)


def refresh_gold(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rebuild the eight gold tables from silver, register them as views, report their sizes."""
    lake = Lake(lake_dir)
    silver = read_silver(spark, lake)
    tables = reports.gold_tables(silver, silver.count())
    write_concurrently({lake.gold(name): df for name, df in tables.items()})
    for name in tables:
        storage.read_table(spark, lake.gold(name)).createOrReplaceTempView(name)
    return storage.row_counts(spark, {name: lake.gold(name) for name in tables})


def tournament_refresh(spark: SparkSession, data_dir: str, lake_dir: str) -> DataFrame:
    """Bronze, silver and gold in order from the raw log; one row per table written.

    A failing stage raises before any later layer is touched; rerunning
    completes all layers.
    """
    lake = Lake(lake_dir)
    ingest_bronze(spark, data_dir, lake_dir)
    build_silver(spark, lake_dir)
    gold = refresh_gold(spark, lake_dir)
    layers = storage.row_counts(spark, {"bronze": lake.bronze, "silver": lake.silver}).select(
        F.col("table_name").alias("layer"), "table_name", "n_rows"
    )
    return layers.unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "n_rows"))


def read_gold(spark: SparkSession, lake_dir: str, names=DASHBOARD_SOURCES) -> dict[str, DataFrame]:
    """Load gold tables by name (the dashboard reads all but round_detail)."""
    lake = Lake(lake_dir)
    return {name: storage.read_table(spark, lake.gold(name)) for name in names}


def dashboard_refresh(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Derive and write the dashboard's tables from stored gold; one row per derived table.

    For the payoff grid the reported size is its number of players.
    """
    lake = Lake(lake_dir)
    g = read_gold(spark, lake_dir)
    derived = {
        "win_counts": summaries.win_counts(g["match_results"]),
        "outcome_counts": summaries.outcome_counts(g["pair_outcomes"]),
        "overview": summaries.overview(g["leaderboard"], g["match_results"]),
        "reaction_profile": summaries.reaction_profile(g["reaction_rates"]),
        "coop_vs_payoff": summaries.coop_vs_payoff(g["cooperation_rates"]),
        "score_share": summaries.score_share(g["leaderboard"]),
        "payoff_grid": summaries.payoff_grid(g["head_to_head"]),
    }
    write_concurrently({lake.dashboard(name): df for name, df in derived.items()})
    return storage.row_counts(spark, {name: lake.dashboard(name) for name in DASHBOARD_TABLES})


# Equivalent SQL (DuckDB) of the refresh reports: the size of each table written.
def _count(name: str, sql: str, layer: str | None = None) -> str:
    head = f"'{layer}' AS layer, " if layer else ""
    return f"SELECT {head}'{name}' AS table_name, COUNT(*)::BIGINT AS n_rows FROM ({sql})"


_GOLD_SQL = {
    "leaderboard": reports.LEADERBOARD_SQL,
    "cooperation_rates": reports.COOPERATION_RATES_SQL,
    "match_results": reports.MATCH_RESULTS_SQL,
    "round_trends": reports.ROUND_TRENDS_SQL,
    "round_detail": reports.ROUND_DETAIL_SQL,
    "head_to_head": reports.HEAD_TO_HEAD_SQL,
    "reaction_rates": reports.REACTION_RATES_SQL,
    "pair_outcomes": reports.PAIR_OUTCOMES_SQL,
}

GOLD_REFRESH_SQL = "\nUNION ALL\n".join(_count(n, q) for n, q in _GOLD_SQL.items())

TOURNAMENT_REFRESH_SQL = "\nUNION ALL\n".join(
    [_count("bronze", scoring.BRONZE_SQL, "bronze"), _count("silver", scoring.SILVER_SQL, "silver")]
    + [_count(n, q, "gold") for n, q in _GOLD_SQL.items()]
)

DASHBOARD_REFRESH_SQL = "\nUNION ALL\n".join(
    [
        _count("win_counts", summaries.WIN_COUNTS_SQL),
        _count("outcome_counts", summaries.OUTCOME_COUNTS_SQL),
        "SELECT 'overview' AS table_name, 1::BIGINT AS n_rows",
        _count("reaction_profile", summaries.REACTION_PROFILE_SQL),
        _count("coop_vs_payoff", summaries.COOP_VS_PAYOFF_SQL),
        _count("score_share", summaries.SCORE_SHARE_SQL),
        f"SELECT 'payoff_grid' AS table_name, COUNT(DISTINCT player)::BIGINT AS n_rows FROM ({reports.HEAD_TO_HEAD_SQL})",
    ]
)

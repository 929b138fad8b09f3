"""Withdraw runs from the stored layers, as when a tournament turns out to be invalid."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlog import schema as S
from roundlog.plans import refresh
from roundlog.sources import storage

KEY = ["layer", "table_name"]


def _sizes(spark: SparkSession, lake: refresh.Lake, name: str) -> DataFrame:
    """``layer, table_name`` and the row count, under ``name``, of the ten stored tables."""
    tables = {("bronze", "bronze"): lake.bronze, ("silver", "silver"): lake.silver}
    tables |= {("gold", t): lake.gold(t) for t in [*refresh.DASHBOARD_SOURCES, "round_detail"]}
    counts = storage.row_counts(spark, {"/".join(k): path for k, path in tables.items()})
    return counts.select(*(F.split_part("table_name", F.lit("/"), F.lit(i + 1)).alias(k) for i, k in enumerate(KEY)), F.col("n_rows").alias(name))


def _empty_runs(spark: SparkSession, lake: refresh.Lake, withdrawn: DataFrame) -> None:
    """Replace the bronze folder of each withdrawn run by an empty one; no other run's files are touched.

    Only folder names pass through the driver, one for each run that still has rows.
    """
    file = F.col("_metadata.file_path")
    rows = spark.read.schema(S.BRONZE).parquet(lake.bronze)
    held = rows.select("run_id", F.left(file, F.length(file) - F.length(F.substring_index(file, "/", -1)) - 1).alias("folder"))
    folders = [unquote(r["folder"]) for r in held.join(withdrawn, "run_id", "left_semi").select("folder").distinct().collect()]
    nothing = rows.drop("run_id").limit(0)
    with ThreadPoolExecutor(max_workers=refresh.WRITE_THREADS) as pool:
        list(pool.map(lambda folder: storage.write_table(nothing, folder), folders))


def withdraw_runs(spark: SparkSession, lake_dir: str, withdrawn: DataFrame) -> DataFrame:
    """Take the runs named in ``withdrawn`` (``run_id``) out of bronze, silver and gold.

    Bronze loses their rows first; silver and gold are then rebuilt from what
    is left. Returns each table's row count before and after. The counts from
    before are kept beside the layers until the last table is written, so
    calling this again after a stop completes the withdrawal and still reports
    where it started. Runs that the layers don't hold change nothing.
    """
    lake = refresh.Lake(lake_dir)
    progress = os.path.join(lake_dir, "withdrawal")
    withdrawn = withdrawn.select("run_id").where("run_id IS NOT NULL").distinct()
    names = withdrawn.agg(F.count("*"), F.sum(F.xxhash64("run_id").cast("decimal(38,0)"))).first()
    request = f"{names[0]}:{names[1]}"
    begun = storage.exists(spark, progress) and storage.read_table(spark, progress).where(
        (F.col("request") == request) & ~F.col("complete")).count() > 0
    if not begun:
        before = _sizes(spark, lake, "rows_before")
        storage.write_table(before.withColumns({"request": F.lit(request), "complete": F.lit(False)}), progress)
    _empty_runs(spark, lake, withdrawn)
    refresh.build_silver(spark, lake_dir)
    refresh.refresh_gold(spark, lake_dir)
    kept = storage.read_table(spark, progress)
    before = spark.createDataFrame(kept.collect(), kept.schema)  # ten rows, whose table is about to be replaced
    storage.write_table(before.withColumn("complete", F.lit(True)), progress)
    return before.select(*KEY, "rows_before").join(_sizes(spark, lake, "rows_after"), KEY)

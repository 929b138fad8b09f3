"""Stored layers: reruns, failures between stages, join fallbacks and the round stream."""

import glob
import os

import pytest
from pyspark.errors import PySparkException

from roundlog import schema as S
from roundlog.plans import jobs, refresh
from roundlog.sources import tables
from tests.builders import PAYOFF_ROWS, round_rows, write_folder
from tests.conftest import data_dir


def _files(path):
    return sorted((f, os.path.getmtime(f)) for f in glob.glob(os.path.join(path, "**", "*.parquet"), recursive=True))


def test_refresh_rerun_gives_the_same_tables(spark, tmp_path):
    lake = str(tmp_path / "lake")
    first = sorted(map(tuple, refresh.tournament_refresh(spark, data_dir("sf0.001"), lake).collect()))
    again = sorted(map(tuple, refresh.tournament_refresh(spark, data_dir("sf0.001"), lake).collect()))
    assert first == again and len(first) == 10


def test_a_failed_stage_leaves_later_layers_as_they_were(spark, tmp_path):
    good = write_folder(spark, str(tmp_path / "good"), round_rows("r1", "a", "b", [("C", "D"), ("D", "D")]), ["a", "b"])
    lake = str(tmp_path / "lake")
    refresh.tournament_refresh(spark, good, lake).collect()
    before = _files(os.path.join(lake, "silver")) + _files(os.path.join(lake, "gold"))
    bad = str(tmp_path / "bad")
    write_folder(spark, bad, round_rows("r1", "a", "b", [("C", "D"), ("D", "D")]), ["a", "b"])
    spark.createDataFrame(PAYOFF_ROWS[:3], "move_1 string, move_2 string, payoff_1 bigint, payoff_2 bigint") \
        .write.mode("overwrite").parquet(os.path.join(bad, "payoffs.parquet"))
    with pytest.raises(PySparkException):
        refresh.tournament_refresh(spark, bad, lake)
    assert _files(os.path.join(lake, "silver")) + _files(os.path.join(lake, "gold")) == before


def test_shuffle_joins_give_the_same_rows_as_broadcasts(spark):
    folder = data_dir("sf0.001")
    jobs_ = (jobs.bronze_ingest, jobs.leaderboard)
    want = [sorted(map(tuple, job(spark, folder).collect())) for job in jobs_]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert [sorted(map(tuple, job(spark, folder).collect())) for job in jobs_] == want
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_and_runs_that_left_the_log_leave_the_layers(spark, tmp_path):
    good, gone = round_rows("r1", "a", "b", [("C", "D")] * 3), round_rows("r2", "a", "b", [("C", "C")] * 2)
    # a made-up invalid move, corrected in the second version of the log
    bad = round_rows("r1", "a", "b", [("C", "D")] * 2 + [("x", "D")])
    folder = str(tmp_path / "data")
    write_folder(spark, folder, bad + gone, ["a", "b"])
    assert jobs.validate_rounds(spark, folder).count() == 1 and jobs.bronze_ingest(spark, folder).count() == 4
    write_folder(spark, folder, good, ["a", "b"])
    assert jobs.validate_rounds(spark, folder).count() == 0
    assert {r["run_id"] for r in jobs.bronze_ingest(spark, folder).collect()} == {"r1"} and jobs.silver_build(spark, folder).count() == 3


def test_a_grid_with_names_that_differ_only_in_case_can_be_stored(spark, tmp_path):
    log = round_rows("r1", "Echo", "echo", [("C", "D")]) + round_rows("r1", "a", "echo", [("C", "C")])
    folder = write_folder(spark, str(tmp_path / "data"), log, ["Echo", "echo", "a"])
    sizes = {r["table_name"]: r["n_rows"] for r in jobs.dashboard_refresh(spark, folder).collect()}
    assert sizes["payoff_grid"] == 3
    grid = {r["player"]: r.asDict() for r in jobs.payoff_grid(spark, folder).collect()}
    assert grid["Echo"]["echo (2)"] == 0 and grid["echo"]["Echo"] == 5 and grid["a"]["echo (2)"] == 3


def test_deliveries_in_any_order_and_twice_give_one_store(spark, tmp_path):
    log = round_rows("r1", "a", "b", [("C", "D")] * 4) + round_rows("r2", "a", "b", [("D", "D")] * 2)
    folder = write_folder(spark, str(tmp_path / "data"), log, ["a", "b"])
    raw = spark.read.parquet(os.path.join(folder, "game_rounds.parquet"))
    parts = [raw.where("round_no <= 2"), raw.where("round_no > 2")]
    for name, order in (("one", [0, 1]), ("two", [1, 0, 0, 1])):
        for i in order:
            refresh.upsert_runs(spark, parts[i], folder, str(tmp_path / name))
        sizes = {r["run_id"]: r["n_rows"] for r in refresh.stored_run_sizes(spark, str(tmp_path / name)).collect()}
        assert sizes == {"r1": 4, "r2": 2}


def test_a_column_missing_from_one_of_several_files_is_noticed(spark, tmp_path):
    log = round_rows("r1", "a", "b", [("C", "C"), ("D", "C")])
    folder = write_folder(spark, str(tmp_path / "some data"), log, ["a", "b"])
    path = tables.table_path(folder, "game_rounds")
    more = spark.createDataFrame(round_rows("r 2", "a", "b", [("C", "D")]), S.GAME_ROUNDS)
    more.write.mode("append").parquet(path)
    assert jobs.clean_moves(spark, folder).count() == 3
    more.drop("move_2").write.mode("append").parquet(path)
    with pytest.raises(tables.MissingColumnError, match="move_2"):
        jobs.clean_moves(spark, folder)


def test_columns_may_come_from_folder_names(spark, tmp_path):
    log = spark.createDataFrame([r for run in ("r 1", "r2") for r in round_rows(run, "a", "b", [("C", "C")])], S.GAME_ROUNDS)
    log.write.partitionBy("run_id").parquet(tables.table_path(str(tmp_path), "game_rounds"))
    assert {r["run_id"] for r in tables.read_table(spark, str(tmp_path), "game_rounds").collect()} == {"r 1", "r2"}


def _log_of_many_runs(spark, folder):
    """Twenty runs, each with a round that was never valid, dealt over six files."""
    # the lower-case moves are made up for the test
    log = [row for r in range(20) for row in round_rows(f"r{r}", "a", "b", [("C", "D")] * 5 + [("c", "D")] * 6)]
    write_folder(spark, folder, log, ["a", "b"])
    path = os.path.join(folder, "game_rounds.parquet")
    schema = spark.read.parquet(path).schema
    spark.createDataFrame(log, schema).repartition(6).write.mode("overwrite").parquet(path)
    return path


def test_quarantine_has_one_file_per_run_however_many_files_the_log_has(spark, tmp_path):
    folder, lake = str(tmp_path / "data"), str(tmp_path / "lake")
    _log_of_many_runs(spark, folder)
    refresh.ingest_bronze(spark, folder, lake)
    stored = refresh.Lake(lake).quarantine
    assert len(_files(stored)) == 20 and spark.read.parquet(stored).count() == 120


def test_a_delivery_lands_in_few_files_however_many_runs_it_has(spark, tmp_path):
    folder, lake = str(tmp_path / "data"), str(tmp_path / "lake")
    raw = spark.read.parquet(_log_of_many_runs(spark, folder))
    for _ in range(2):
        refresh.upsert_runs(spark, raw, folder, lake)
    stored = refresh.Lake(lake)
    assert len(_files(stored.landing)) <= 6
    assert spark.read.parquet(stored.quarantine).count() == 120
    assert {tuple(r)[1:] for r in refresh.stored_run_sizes(spark, lake).collect()} == {(5, 1, 5)}

"""Plan and storage checks: what Catalyst does with the main operators."""

import contextlib
import glob
import io
import os

import pyarrow.parquet as pq

from roundlog.operators import approx, cleaning, reports
from roundlog.plans import jobs
from tests.builders import round_rows, write_folder
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_dedup_is_a_hash_aggregate_and_payoffs_are_broadcast(spark):
    plan = _plan(jobs.leaderboard(spark, data_dir("sf0.001")))
    assert "SortAggregate" not in plan
    assert "BroadcastHashJoin" in plan


def test_no_python_evaluation_in_reports(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.leaderboard, jobs.rule_expected_moves, jobs.decode_replies, jobs.history_text, jobs.bronze_ingest):
        plan = _plan(job(spark, folder))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_bronze_is_zstd_and_partitioned_by_run(spark):
    jobs.bronze_ingest(spark, data_dir("sf0.001"))
    lake = jobs._lake(spark, data_dir("sf0.001"))
    files = glob.glob(os.path.join(lake, "bronze", "run_id=*", "*.parquet"))
    assert files
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_results_do_not_depend_on_partition_count(spark):
    folder = data_dir("sf0.001")
    before = sorted(map(tuple, jobs.leaderboard(spark, folder).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, jobs.leaderboard(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_session_defaults_fill_only_unset_settings(spark):
    from roundlog.session import SCALE_DEFAULTS, build_session

    s = build_session("roundlog-tests", **{"spark.sql.shuffle.partitions": "8"})
    assert s.conf.get("spark.sql.parquet.compression.codec") == SCALE_DEFAULTS["spark.sql.parquet.compression.codec"]
    assert s.conf.get("spark.sql.shuffle.partitions") == "8"


def test_command_line_lists_and_runs_jobs(spark, capsys):
    from roundlog.__main__ import job_names, main

    names = job_names()
    assert "leaderboard" in names and "tournament_refresh" in names
    main(["run", "top_players", "--input", data_dir("sf0.001"), "--show", "1"])
    assert "rank" in capsys.readouterr().out


def test_rounds_are_shuffled_once_for_merging_copies_and_for_work_per_match(spark):
    folder = data_dir("sf0.001")
    for job in (jobs.first_defections, jobs.rule_expected_moves, jobs.recent_history, jobs.round_gaps):
        plan = _plan(job(spark, folder))
        names = plan.count("Exchange hashpartitioning(player#")  # of the register, not of the rounds
        assert plan.count("Exchange hashpartitioning(") - names == 1


def test_next_move_model_joins_its_decisions_with_their_chances_once(spark):
    plan = _plan(jobs.next_move_model(spark, data_dir("sf0.001")))
    above = plan[:plan.index("Generate inline")]
    assert above.count("Join") == 2  # with the chances and with the runs


def test_payoff_grid_reads_stored_cells_not_the_log_again(spark):
    plan = _plan(jobs.payoff_grid(spark, data_dir("sf0.001")))
    assert "payoff_cells" in plan and "round_no" not in plan


def test_late_rows_shuffles_the_log_once(spark):
    plan = _plan(jobs.late_rows(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(") == 2  # the log, then its sums per file


def test_file_quality_shuffles_the_log_once(spark):
    plan = _plan(jobs.file_quality(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning(run_id#") == 1
    assert "Exchange hashpartitioning(src_file#" in plan


def test_a_long_log_is_spread_over_tasks_that_can_sort_their_share(spark, tmp_path, monkeypatch):
    """Partitions follow the number of rows, not their compressed size, and the reports stay the same."""
    matches = [round_rows(f"r{i}", "a", "b", [("C", "D"), ("D", "D"), ("C", "C")] * 5) for i in range(20)]
    folder = write_folder(spark, str(tmp_path / "in"), [row for match in matches for row in match], ["a", "b"])
    clean, detail = sorted(jobs.clean_moves(spark, folder).collect()), jobs.round_detail(spark, folder).collect()
    monkeypatch.setattr(cleaning, "ROUNDS_PER_TASK", 20)
    assert ", 15), REPARTITION_BY_NUM" in _plan(jobs.clean_moves(spark, folder))
    assert sorted(jobs.clean_moves(spark, folder).collect()) == clean
    spread = jobs.round_detail(spark, folder)
    assert ", 15), REPARTITION_BY_NUM" in _plan(spread).split("rangepartitioning(match_id")[1]
    keys = [(r["match_id"], r["round_no"], r["player_1"]) for r in spread.collect()]
    assert keys == sorted(keys) and sorted(spread.collect()) == sorted(detail)


def test_pooled_head_to_head_mirrors_pairings_not_rounds(spark):
    scored = spark.createDataFrame(
        [("a", "b", 3, 3), ("a", "b", 0, 5), ("b", "a", 5, 0)], "player_1 string, player_2 string, payoff_1 long, payoff_2 long")
    report = reports.head_to_head_pooled(scored)
    below = _plan(report).split("Generate")[1]  # what happens before the seats are mirrored
    assert "HashAggregate" in below
    assert [tuple(r) for r in report.collect()] == [("a", "b", 3, 1.0), ("b", "a", 3, 4.33)]


def test_daily_summaries_sketch_names_and_scores_per_match_not_per_round(spark):
    scored = spark.createDataFrame(
        [], "run_id string, player_1 string, player_2 string, logged_at timestamp_ntz, payoff_1 long, payoff_2 long")
    below = _plan(approx.daily_summaries(scored)).split("Generate explode")[1:]  # what happens before names and scores are unfolded
    assert len(below) == 2 and all(plan.index("HashAggregate") < plan.index("Scan") for plan in below)


def test_rules_are_applied_without_sorting_the_two_decisions_of_each_round(spark):
    for job in (jobs.rule_expected_moves, jobs.extended_rule_agreement, jobs.noise_estimate):
        assert _plan(job(spark, data_dir("sf0.001"))).count("- Sort [run_id#") == 1

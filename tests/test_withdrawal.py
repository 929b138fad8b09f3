"""Withdrawing runs leaves what a refresh without them would write, also after a stop."""

import os

import pytest

from roundlog.plans import refresh, withdrawal
from tests.builders import round_rows, write_folder
from tests.test_layers import _files

GOLD = [*refresh.DASHBOARD_SOURCES, "round_detail"]
KEPT = round_rows("r1", "a", "b", [("C", "D")] * 3) + round_rows("r3", "b", "c", [("D", "D")] * 2)
GONE = round_rows("r2", "a", "c", [("C", "C")] * 4) + round_rows("r 4%=é", "c", "a", [("D", "C")])


def _tables(spark, lake_dir):
    lake = refresh.Lake(lake_dir)
    found = {"bronze": refresh.read_bronze(spark, lake), "silver": refresh.read_silver(spark, lake), **refresh.read_gold(spark, lake_dir, GOLD)}
    return {name: sorted(map(repr, df.collect())) for name, df in found.items()}


@pytest.fixture()
def lakes(spark, tmp_path):
    for name, log in (("all", KEPT + GONE), ("left", KEPT)):
        folder = write_folder(spark, str(tmp_path / f"{name}-data"), log, ["a", "b", "c"])
        refresh.tournament_refresh(spark, folder, str(tmp_path / name)).collect()
    return str(tmp_path / "all"), str(tmp_path / "left")


def _withdraw(spark, lake, *runs):
    found = withdrawal.withdraw_runs(spark, lake, spark.createDataFrame([(r,) for r in runs], "run_id string"))
    return {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in found.collect()}


def test_nothing_of_withdrawn_runs_is_left(spark, lakes):
    lake, want = lakes
    others = [f for f in _files(os.path.join(lake, "bronze")) if "run_id=r1" in f[0] or "run_id=r3" in f[0]]
    sizes = _withdraw(spark, lake, "r2", "r 4%=é", "never logged")
    assert len(sizes) == 10 and sizes["bronze"] == sizes["silver"] == (10, 5) and sizes["match_results"] == (4, 2)
    assert _tables(spark, lake) == _tables(spark, want)
    assert set(others) <= set(_files(os.path.join(lake, "bronze")))
    assert _withdraw(spark, lake, "r2", "r 4%=é", "never logged")["bronze"] == (5, 5)
    assert _tables(spark, lake) == _tables(spark, want)


def test_a_stopped_withdrawal_is_completed_by_the_next(spark, lakes, monkeypatch):
    lake, want = lakes

    def stop(*_):
        raise RuntimeError("stopped between two layers")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "refresh_gold", stop)
        with pytest.raises(RuntimeError):
            _withdraw(spark, lake, "r2", "r 4%=é")
    assert _withdraw(spark, lake, "r2", "r 4%=é")["bronze"] == (10, 5)
    assert _tables(spark, lake) == _tables(spark, want)


def test_all_runs_can_be_withdrawn(spark, lakes):
    assert {after for _, after in _withdraw(spark, lakes[0], "r1", "r2", "r3", "r 4%=é").values()} == {0}

"""Laws that hold on any valid log, checked on small random logs."""

import datetime as dt

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from roundlog import schema as S
from roundlog.operators import cleaning
from roundlog.plans import jobs
from tests.builders import write_folder

NAMES = ["ana", "Ben", "ben", "chloé", "d_vs_e", "d"]

match_strategy = st.tuples(
    st.sampled_from(["r1", "00123456"]),
    st.sampled_from(NAMES),
    st.sampled_from(NAMES),
    st.lists(st.tuples(st.sampled_from("CD"), st.sampled_from("CD")), min_size=1, max_size=12),
)


def _rows(matches):
    out, seen = [], set()
    for run, p1, p2, moves in matches:
        if p1 == p2 or (run, p1, p2) in seen:
            continue
        seen.add((run, p1, p2))
        t0 = dt.datetime(2026, 3, 1) + dt.timedelta(hours=len(seen))
        out += [(run, p1, p2, i + 1, a, b, t0 + dt.timedelta(seconds=i), f"bronze/tournament_{run}.parquet")
                for i, (a, b) in enumerate(moves)]
    return out


@settings(max_examples=4, deadline=None, phases=[Phase.explicit, Phase.generate], suppress_health_check=list(HealthCheck))
@given(st.lists(match_strategy, min_size=1, max_size=5))
def test_laws_of_the_reports(spark, tmp_path_factory, matches):
    raw = _rows(matches)
    if not raw:
        return
    folder = write_folder(spark, str(tmp_path_factory.mktemp("prop")), raw + raw[:2], NAMES)
    payoff = {("C", "C"): (3, 3), ("C", "D"): (0, 5), ("D", "C"): (5, 0), ("D", "D"): (1, 1)}
    total = sum(sum(payoff[(r[4], r[5])]) for r in raw)

    board = jobs.leaderboard(spark, folder).collect()
    assert sum(r["total_score"] for r in board) == total
    assert sum(r["n_rounds"] for r in board) == 2 * len(raw)
    assert sorted(r["rank"] for r in board) == list(range(1, len(board) + 1))

    (ov,) = jobs.overview(spark, folder).collect()
    assert ov["player_rounds"] == 2 * len(raw)

    results = jobs.match_results(spark, folder).collect()
    assert sum(r["final_score_1"] + r["final_score_2"] for r in results) == total
    assert sum(r["wins"] for r in jobs.win_counts(spark, folder).collect()) == len(results)

    bronze = jobs.bronze_ingest(spark, folder).collect()
    by_run = {(r["run_id"], r["player_1"], r["player_2"]): r for r in jobs.match_results_by_run(spark, folder).collect()}
    last = {}
    for r in bronze:
        k = (r["run_id"], r["player_1"], r["player_2"])
        if k not in last or r["round_no"] > last[k]["round_no"]:
            last[k] = r
    for k, r in last.items():
        assert (r["score_1"], r["score_2"]) == (by_run[k]["final_score_1"], by_run[k]["final_score_2"])

    silver = jobs.silver_build(spark, folder).collect()
    assert len(silver) == len(raw)
    for r in silver:
        assert not (r["betrayal_1"] and r["betrayal_2"]), r
        assert (not r["mutual_coop"]) or (r["cooperated_1"] and r["cooperated_2"]), r

    rates = jobs.cooperation_rates(spark, folder).collect()
    for r in rates:
        # two rounded rates: within one cent of 100, up to float representation
        assert abs(r["coop_pct"] + r["defect_pct"] - 100.0) <= 0.01 + 1e-9, r


def test_rounds_kept_without_sorting_are_the_same(spark):
    # made-up versions of two rounds: resumed or not, early, late, before 1970 and without a time
    times = [None, dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(2026, 3, 29, 2, 30, 0, 1), dt.datetime(2026, 3, 29, 3, 0)]
    versions = [(m1, m2, at, src) for m1 in "CD" for m2 in "CD" for at in times for src in ("x.parquet", "x_resume.parquet")]
    pairs = [(f"r{i}_{j}", "a", "b", 1, *v) for i, x in enumerate(versions) for j, y in enumerate(versions) for v in (x, y)]
    log = spark.createDataFrame(pairs, S.GAME_ROUNDS)
    want, got = cleaning.resolve(log, keep_source=False), cleaning.resolve_unsorted(log)
    assert got.columns == want.columns and got.count() == len(versions) ** 2
    assert got.exceptAll(want).count() == 0

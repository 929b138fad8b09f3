"""Small hand-built inputs: a data folder with the six input tables written as Parquet."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from roundlog import schema as S

PAYOFF_ROWS = [("C", "C", 3, 3), ("C", "D", 0, 5), ("D", "C", 5, 0), ("D", "D", 1, 1)]
T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def round_rows(run_id, p1, p2, moves, src=None, start=T0, step_s=1):
    """Raw rows of one match: ``moves`` is a list of (move_1, move_2), rounds numbered from 1."""
    src = src or f"bronze/tournament_{run_id}.parquet"
    return [
        (run_id, p1, p2, i + 1, m1, m2, start + dt.timedelta(seconds=i * step_s), src)
        for i, (m1, m2) in enumerate(moves)
    ]


def write_folder(spark: SparkSession, folder: str, rounds, players, runs=None, roster=None, replies=None) -> str:
    """Write the input tables of a data folder; ``players`` may be names or (name, rule, profile) tuples."""
    os.makedirs(folder, exist_ok=True)
    prow = [p if isinstance(p, tuple) else (p, p, None) for p in players]
    prow = [(n, r, prof, dt.datetime(2025, 1, 1)) for n, r, prof in prow]
    run_ids = sorted({r[0] for r in rounds})
    runs = runs if runs is not None else [(r, "2026-01-01T00:00:00", False, 200, 50, None) for r in run_ids]
    roster = roster if roster is not None else []
    replies = replies if replies is not None else []
    tables = {
        "game_rounds": (rounds, S.GAME_ROUNDS),
        "players": (prow, S.PLAYERS),
        "payoffs": (PAYOFF_ROWS, S.PAYOFFS),
        "runs": (runs, S.RUNS),
        "run_roster": (roster, S.RUN_ROSTER),
        "model_replies": (replies, S.MODEL_REPLIES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def rows(df, order=None):
    return [r.asDict() for r in (df.orderBy(*order) if order else df).collect()]

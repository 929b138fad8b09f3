"""Command line: run a named job over an input folder.

    python -m roundlog list
    python -m roundlog run leaderboard --input /data/tournaments [--output /data/out/leaderboard] [--show 20]
    python -m roundlog refresh --input /data/tournaments --lake /data/lake

``spark-submit -m``-style use works the same way through ``spark-submit
roundlog/__main__.py ...``; the session takes its settings (master,
spark.checkpoint.dir, ...) from the submit command or spark-defaults.
"""

from __future__ import annotations

import argparse
import inspect

from roundlog.plans import jobs, refresh
from roundlog.session import build_session


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == jobs.__name__
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="roundlog")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("--input", required=True)
    run.add_argument("--output")
    run.add_argument("--show", type=int, default=20)
    ref = sub.add_parser("refresh")
    ref.add_argument("--input", required=True)
    ref.add_argument("--lake", required=True)
    args = parser.parse_args(argv)

    if args.cmd == "list":
        print("\n".join(job_names()))
        return
    spark = build_session("roundlog")
    if args.cmd == "refresh":
        refresh.tournament_refresh(spark, args.input, args.lake).show(truncate=False)
        return
    df = getattr(jobs, args.name)(spark, args.input)
    if args.output:
        df.write.mode("overwrite").option("compression", "zstd").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

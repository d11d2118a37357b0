"""Run one job from the command line.

    python -m tertulia tertulia.plans.social:user_activity /data/tables --out /data/reports/user_activity
    python -m tertulia tertulia.plans.network:retweet_edges /data/tables --show 20

The job is named as ``module:function`` and must take ``(spark, data_dir)``;
its result is written as Parquet to ``--out`` (a new folder) or shown.
"""

from __future__ import annotations

import argparse
import importlib

from tertulia.session import build_session


def resolve(name: str):
    module, _, func = name.partition(":")
    if not func:
        raise SystemExit(f"name the job as module:function, got {name!r}")
    return getattr(importlib.import_module(module), func)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tertulia", description="Run one tertulia job.")
    parser.add_argument("job", help="module:function taking (spark, data_dir)")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; omit on a cluster")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = resolve(args.job)(spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()

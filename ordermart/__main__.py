"""Command line: run one job over a folder of raw Parquet tables.

    python -m ordermart list
    python -m ordermart trade_trend /data/orders --show 20
    python -m ordermart rfm_segments /data/orders --out /data/reports/rfm

A report of checks exits with 1 when any of them failed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ordermart.plans import jobs
from ordermart.sources.snapshots import materialised


def available_jobs() -> dict:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "model_of":
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "source_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in params[2:]):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermart", description="Run an ordermart job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error("unknown job or missing source_dir; try 'list'")
    from pyspark.sql import SparkSession

    from ordermart.session import ensure_checkpoint_dir, local_session
    if args.master:
        spark = local_session(args.master.removeprefix("local[").removesuffix("]"))
    else:
        spark = SparkSession.builder.appName(f"ordermart-{args.job}").getOrCreate()
        ensure_checkpoint_dir(spark)
    result = registry[args.job](spark, args.source_dir)
    if "passed" in result.columns:  # a check report has a row per check
        result = materialised(result, args.job.replace("_", "-"))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return int("passed" in result.columns and not result.filter("not coalesce(passed, false)").isEmpty())


if __name__ == "__main__":
    sys.exit(main())

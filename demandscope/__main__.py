"""Run one job from the command line and write its result.

    python -m demandscope JOB TABLES_DIR OUTPUT [--format parquet|csv|json] [--master local[8]]

JOB is the name of a function in `demandscope.plans.*` (for example
`metrics_overall`, `review_outcome`, `feat_rolling`); `--list` prints them.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from demandscope.plans import compare, evaluation, features, ingest, logs, loops, reviews, snapshots
from demandscope.session import build_session

MODULES = [evaluation, compare, loops, reviews, logs, snapshots, features, ingest]


def jobs() -> dict:
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != m.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="demandscope")
    ap.add_argument("job", nargs="?")
    ap.add_argument("tables_dir", nargs="?")
    ap.add_argument("output", nargs="?")
    ap.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    ap.add_argument("--master", default=None)
    ap.add_argument("--list", action="store_true")
    args = ap.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables_dir or not args.output:
        ap.error("need a known JOB, TABLES_DIR and OUTPUT (see --list)")
    spark = build_session(args.master)
    df = available[args.job](spark, args.tables_dir)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    elif args.format == "json":
        writer.json(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

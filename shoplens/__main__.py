"""Run one job from the command line.

    python -m shoplens JOB FOLDER [--output PATH] [--tables PATH] [--show N] [--master URL]

FOLDER holds the table extracts (``<table>.parquet``). With ``--output`` the
result is written as Parquet to a new PATH; otherwise the first N rows are
shown. ``--tables`` names the folder for the tables that a job writes besides its
result, such as migrated tables or reports. ``python -m shoplens --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shoplens import jobs


def available() -> dict[str, object]:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description="Run one shoplens job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. monthly_revenue")
    parser.add_argument("folder", nargs="?", help="folder with the <table>.parquet extracts")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--tables", help="folder for the tables that the job itself writes")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", default=None, help="Spark master; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    if args.tables and "out" not in inspect.signature(found[args.job]).parameters:
        parser.error(f"{args.job} writes no tables of its own; use --output")
    from shoplens.session import build_session

    spark = build_session(args.master) if args.master else build_session()
    result = found[args.job](spark, args.folder, **({"out": args.tables} if args.tables else {}))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

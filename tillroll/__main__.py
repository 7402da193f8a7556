"""Run one job from the command line.

    python -m tillroll <job> <tables folder> [--output FOLDER] [--show N]

Without --output the first rows are shown; with it the result is written as Parquet
to a new folder (an existing folder is never replaced). ``python -m tillroll --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import jobs, operations, streams


def available_jobs() -> dict:
    found = {}
    for module in (jobs, operations, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and name not in ("tables", "read_table_at"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run a retail analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing (default 20)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="an argument of the job, such as product_id=3 or as_of=2024-12-31")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)

    known = available_jobs()
    if args.list:
        print("\n".join(sorted(known)))
        return 0
    if not args.job or not args.root:
        parser.error("give a job name and a tables folder")
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see --list")

    from tillroll import session

    spark = session.builder(f"tillroll-{args.job}").getOrCreate()
    given = dict(pair.split("=", 1) for pair in args.set)
    result = known[args.job](spark, args.root, **{k: int(v) if v.lstrip("-").isdigit() else v for k, v in given.items()})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command-line runner: ``python -m shopflow <job> <raw folder> <output folder>``
(or ``spark-submit --py-files shopflow.zip shopflow/__main__.py ...`` on a cluster).

Runs one job from ``shopflow.plans.jobs`` over the raw tables and writes its
result as a new version of a Parquet table in the output folder, or prints
it with ``--show``.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from shopflow.plans import jobs
from shopflow.sources.tables import write_table


def available() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopflow", description="Run a shop analytics job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("raw", nargs="?", help="folder holding <table>.parquet raw exports")
    parser.add_argument("output", nargs="?", help="folder for the result table")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)
    known = available()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return
    if args.job not in known:
        parser.error(f"unknown job {args.job}")
    spark = SparkSession.builder.appName(f"shopflow-{args.job}").getOrCreate()
    result = known[args.job](spark, args.raw)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    else:
        print(write_table(result, f"{args.output.rstrip('/')}/{args.job}"))


if __name__ == "__main__":
    main()

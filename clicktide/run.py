"""Run a named job from the command line.

    python -m clicktide.run JOB TABLES_DIR OUT_DIR      write the job's result as Parquet to a new folder
    python -m clicktide.run JOB TABLES_DIR --explain    print the job's formatted physical plan
    python -m clicktide.run --list                      list the jobs

JOB is the name of a ``job(spark, tables_dir)`` function in one of the plan
modules (for example ``daily_owner_rollup`` or ``owner_dashboards``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from clicktide.plans import accounts, analytics, ingest, metrics, recovery, reports, rollups, streams
from clicktide.session import configure

PLAN_MODULES = (ingest, rollups, reports, accounts, recovery, metrics, analytics, streams)


def _jobs(module) -> list[str]:
    names = []
    for name, fn in inspect.getmembers(module, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != module.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            names.append(name)
    return names


def find_job(name: str):
    """The plan function named ``name``."""
    for module in PLAN_MODULES:
        if name in _jobs(module):
            return getattr(module, name)
    raise SystemExit(f"unknown job {name!r}; see --list")


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point."""
    parser = argparse.ArgumentParser(prog="python -m clicktide.run", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list:
        for module in PLAN_MODULES:
            for name in _jobs(module):
                print(f"{module.__name__.rsplit('.', 1)[-1]:10s} {name}")
        return
    if not args.job or not args.tables_dir or not (args.out_dir or args.explain):
        parser.error("give JOB TABLES_DIR and OUT_DIR (or --explain)")
    spark = configure(SparkSession.builder.appName(f"clicktide-{args.job}").getOrCreate())
    result = find_job(args.job)(spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
    else:
        result.write.parquet(args.out_dir)


if __name__ == "__main__":
    main()

"""Command line: run a batch job over a data folder and write its result.

    spark-submit --py-files tripflow.zip tripflow/__main__.py hourly_volume_by_zone \\
        s3a://bucket/feed s3a://bucket/reports/hourly_by_zone

The result is written as Parquet (``--format`` for another file format).
``--list`` prints the available jobs. Streams, the archive and the bucket ingest
have commands of their own, see :mod:`tripflow.services`.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripflow import services
from tripflow.plans import delivery_jobs, ops_jobs, trend_jobs, trip_jobs, trip_reports

JOB_MODULES = (trip_jobs, trip_reports, trend_jobs, ops_jobs, delivery_jobs)


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan modules that takes (session, data folder)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(func).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "data_dir"] and rest_optional:
                jobs[name] = func
    return jobs


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] in services.COMMANDS:
        return services.main(argv)
    parser = argparse.ArgumentParser(prog="tripflow", description="Run a tripflow batch job.")
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output file format")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = SparkSession.builder.appName(f"tripflow-{args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.mode("errorifexists").format(args.format).save(args.output)
    return 0

"""Run one named job and write its result as Parquet.

    python -m screenlab --list
    python -m screenlab stratified_anova /data/screen /data/out/anova

The job reads ``<folder>/<table>.parquet``; the output folder must not exist.
On a cluster, pass this file to ``spark-submit`` with the package shipped via
``--py-files``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import SparkSession


def available_jobs() -> dict:
    """Every public job of :mod:`screenlab.plans.jobs`: functions of ``(spark, folder)``."""
    from screenlab.plans import jobs

    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            out[name] = fn
    return out


def run(spark: SparkSession, job: str, folder: str, output: str) -> int:
    """Run ``job`` over ``folder`` and write it to ``output``; returns the row count written."""
    jobs = available_jobs()
    if job not in jobs:
        raise SystemExit(f"unknown job {job!r}; try --list")
    df = jobs[job](spark, folder)
    df.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output).count()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="screenlab", description="Run a screen job and write Parquet.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(available_jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.folder and args.output):
        parser.error("job, folder and output are required")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("screenlab").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"screenlab-{args.job}").getOrCreate()
    rows = run(spark, args.job, args.folder, args.output)
    print(f"{args.job}: {rows} rows written to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

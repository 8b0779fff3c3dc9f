"""Run one job over a folder of tables and write its result.

    python -m tidemark traffic_report /data/tables /data/out/traffic_report
    spark-submit --py-files tidemark.zip tidemark/__main__.py traffic_report /data/tables /data/out
    python -m tidemark --list

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``, memory) come from spark-submit or
spark-defaults as usual.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tidemark import jobs
from tidemark.plans.report import PRESETS, SERIES


def _names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",") if name.strip()]


def job_names() -> list[str]:
    """Public jobs of ``tidemark.jobs``: functions of ``(spark, tables_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark", description="Run a tidemark job and write its result.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"], help="output format")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    chosen = parser.add_argument_group("options of the job 'report'")
    chosen.add_argument("--as-of", help="reporting instant in UTC, such as '2026-12-05 00:10:30' (default: now)")
    chosen.add_argument("--preset", choices=sorted(PRESETS), help="step and lookback (default: 1d)")
    chosen.add_argument("--topics", type=_names, metavar="REQUESTS,RESPONSES", help="topics of the two streams")
    chosen.add_argument("--keywords", type=_names, help="comma-separated words that mark a response as no failure")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(["report", *job_names()]))
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("job, tables_dir and output are required")
    if args.job not in ["report", *job_names()]:
        parser.error(f"unknown job {args.job!r}; use --list")
    if args.topics is not None:
        if len(args.topics) != len(SERIES):
            parser.error("--topics takes two names")
        args.topics = dict(zip(SERIES, args.topics, strict=True))
    options = {n: v for n in ("as_of", "preset", "topics", "keywords") if (v := getattr(args, n)) is not None}
    if options and args.job != "report":
        parser.error("only the job 'report' takes these options: " + ", ".join(options))
    session = spark or SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(session, args.tables_dir, **options)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line (also under ``spark-submit``).

    python -m tidemark silver_refresh /data/grants --as-of 2026-07-05T00:00:00Z
    python -m tidemark top_organizations /data/grants --param year=2023 --output /lake/reports/top_orgs

The result is written as Parquet to ``--output`` when given, otherwise its first rows are
shown. ``--param name=value`` passes keyword parameters; values are read as JSON when they
parse (numbers, lists), else as text.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from pyspark.sql import SparkSession

from tidemark import jobs
from tidemark.session import AS_OF_CONF


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description="Run a tidemark job.")
    parser.add_argument("job", help="job name, e.g. bronze_ingest, silver_refresh, top_organizations")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet source tables")
    parser.add_argument("--as-of", help="load time of the run (ISO text); default: one clock reading")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter name=value")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when there is no --output")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job, None)
    if args.job.startswith("_") or not inspect.isfunction(job) or job.__module__ != jobs.__name__:
        parser.error(f"unknown job: {args.job}")
    params = {}
    for item in args.param:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--param needs name=value, got {item!r}")
        params[name] = _value(value)

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    result = job(spark, args.tables_dir, **params)
    if args.output:
        result.write.mode("errorifexists").option("compression", "zstd").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run a registry load or the quality gates with spark-submit or python -m junta.

    python -m junta load TABLES_DIR --out RUN_DIR [--load-time 'YYYY-MM-DD HH:MM:SS'] [--allow-empty] [--strict-capital]
    python -m junta load-archives EXTRACT_DIR --out RUN_DIR [--load-time ...] [--resumable]
    python -m junta gates COMPANY_TABLE [--profile contract|strict|ascii]

The session is taken from the environment: spark-submit's master and settings,
or a local master when run with plain python.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from junta.operators import quality
from junta.plans import registry, staging
from junta.plans.load import LoadPaths


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.appName("junta").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="junta", description="Load and check company-registry extracts.")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load the extract described by registry tables in a folder")
    load.add_argument("tables")
    load.add_argument("--out", required=True, help="run folder: curated table, rejects, audit")
    load.add_argument("--load-time")
    load.add_argument("--allow-empty", action="store_true")
    load.add_argument("--strict-capital", action="store_true", help="fail on share capital that is no number")
    zips = sub.add_parser("load-archives", help="stage a folder of zip archives once, then load from the staging")
    zips.add_argument("folder")
    zips.add_argument("--out", required=True)
    zips.add_argument("--load-time")
    zips.add_argument("--resumable", action="store_true", help="commit archive by archive; run again to go on after a stop")
    gates = sub.add_parser("gates", help="run the thirteen quality gates on a Parquet company table")
    gates.add_argument("table")
    gates.add_argument("--profile", default="contract", choices=quality.PROFILES)
    args = parser.parse_args(argv)

    spark = _session()
    if args.command == "load":
        on_error = "fail" if args.strict_capital else "zero"
        out = registry.full_load(spark, args.tables, args.load_time, LoadPaths.under(args.out), args.allow_empty, on_error)
        out.audit.orderBy("level", "archive", "member").show(truncate=False)
    elif args.command == "load-archives" and args.resumable:
        print(staging.resumable_load(spark, args.folder, args.out, args.load_time).count(), "companies")
    elif args.command == "load-archives":
        out = staging.staged_load(spark, args.folder, args.out, args.load_time)
        out.audit.orderBy("level", "archive", "member").show(truncate=False)
    else:
        results = quality.dq_suite(spark.read.parquet(args.table), args.profile)
        results.orderBy("gate").show(truncate=False)
        if results.filter("violations > 0").limit(1).count():
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

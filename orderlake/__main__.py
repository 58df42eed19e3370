"""Command line: run the lake refresh or print a named report.

    python -m orderlake refresh --raw <folder> --lake <uri> [--format csv|parquet]
    python -m orderlake report <name> --raw <folder> [--rows 20]

Run it under ``spark-submit`` (or with ``pyspark`` on the path); the session
comes from the environment, which must name ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from orderlake.operators.quality import DataQualityError
from orderlake.plans import jobs, queries
from orderlake.sources.schemas import RAW_SCHEMAS


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    ext = "" if args.format == "csv" else ".parquet"
    sources = {t: f"{args.raw.rstrip('/')}/{t}{ext}" for t in queries.BRONZE_TABLE}
    try:
        report = jobs.full_refresh(
            spark,
            sources,
            jobs.Lake(args.lake),
            fmt=args.format,
            schemas=RAW_SCHEMAS,
            labels=queries.BRONZE_TABLE,
            enforce=not args.no_enforce,
        )
    except DataQualityError as err:
        print(err, file=sys.stderr)
        return 2
    report.show(truncate=False)
    return 0


def _report(spark: SparkSession, args: argparse.Namespace) -> int:
    fn = getattr(queries, args.name, None)
    if fn is None or args.name.startswith("_"):
        print(f"unknown report {args.name!r}", file=sys.stderr)
        return 1
    fn(spark, args.raw).show(args.rows, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="land bronze, rebuild silver and gold, publish views, run checks")
    refresh.add_argument("--raw", required=True, help="folder with one sub-folder (CSV) or file (Parquet) per dataset")
    refresh.add_argument("--lake", required=True, help="lake root URI")
    refresh.add_argument("--format", choices=["csv", "parquet"], default="csv")
    refresh.add_argument("--no-enforce", action="store_true", help="report failed checks without failing")
    report = sub.add_parser("report", help="print one named report over a raw Parquet folder")
    report.add_argument("name")
    report.add_argument("--raw", required=True)
    report.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"orderlake-{args.command}").getOrCreate()
    return _refresh(spark, args) if args.command == "refresh" else _report(spark, args)


if __name__ == "__main__":
    sys.exit(main())

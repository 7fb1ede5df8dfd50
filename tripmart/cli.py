"""Command line for scheduled runs, e.g. with spark-submit:

    spark-submit tripmart/cli.py build   --landing hdfs:///landing/yellow --database taxi_dw --location hdfs:///warehouse/taxi_dw [--raw-by-day]
    spark-submit tripmart/cli.py refresh --landing ... --database taxi_dw --location ... --days 2025-01-05,2025-01-06
    spark-submit tripmart/cli.py late    --landing ... --database taxi_dw --location ... --landed-after 2025-01-20T00:00:00 [--audit-out hdfs:///audits/2025-01-20]
    spark-submit tripmart/cli.py export  --database taxi_dw --location ... --out hdfs:///exports/summary --single-file

The session comes from the submitting environment (SparkSession.builder.getOrCreate()).
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from tripmart.plans.deliveries import (
    audited_late_refresh, late_delivery_refresh, replace_resent_files, run_schedule,
)
from tripmart.plans.warehouse import build_warehouse, open_warehouse, refresh_days_from_landing
from tripmart.sources.landing import parquet_to_csv, register_raw_table
from tripmart.sources.tables import export_csv


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripmart", description="Build and refresh the trip warehouse.")
    sub = p.add_subparsers(dest="command", required=True)

    def common(cmd, landing=True):
        if landing:
            cmd.add_argument("--landing", required=True, help="folder of delivered CSV files")
        cmd.add_argument("--database", required=True)
        cmd.add_argument("--location", required=True, help="folder holding the layer tables")
        cmd.add_argument("--profile", default="strict", choices=("strict", "basic"))

    build = sub.add_parser("build", help="build every layer from the landing folder")
    common(build)
    build.add_argument("--salt-buckets", type=int, default=None)
    build.add_argument("--raw-by-day", action="store_true",
                       help="keep typed raw rows by pickup day, so late refreshes read only their days")
    refresh = sub.add_parser("refresh", help="recompute chosen pickup days")
    common(refresh)
    refresh.add_argument("--days", required=True, help="comma-separated yyyy-mm-dd dates")
    late = sub.add_parser("late", help="refresh the days touched by files landed after a time")
    common(late)
    late.add_argument("--landed-after", required=True, help="yyyy-mm-ddThh:mm:ss, UTC")
    late.add_argument("--audit-out", default=None,
                      help="also write, per refreshed day, zone-day rows and trips before and after (CSV)")
    common(sub.add_parser("replace", help="let re-sent files (X_resend.csv) take the place of their originals"))
    common(sub.add_parser("schedule", help="make every run that is due, one per landing date, and resume a stopped one"))
    convert = sub.add_parser("convert", help="convert published Parquet trips into a CSV landing folder")
    convert.add_argument("--trips", required=True, help="Parquet file or folder")
    convert.add_argument("--landing", required=True, help="folder to write; its files are replaced")
    export = sub.add_parser("export", help="export the summary as CSV with a header")
    common(export, landing=False)
    export.add_argument("--out", required=True)
    export.add_argument("--single-file", action="store_true")
    return p


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"tripmart-{args.command}").getOrCreate()
    if args.command == "build":
        build_warehouse(spark, args.landing, args.database, args.location, args.profile,
                        args.salt_buckets, args.raw_by_day)
        return 0
    if args.command == "convert":
        parquet_to_csv(spark, args.trips, args.landing)
        return 0
    wh = open_warehouse(spark, args.database, args.location)
    if args.command == "refresh":
        register_raw_table(spark, wh.raw, args.landing)
        days = [dt.date.fromisoformat(d.strip()) for d in args.days.split(",") if d.strip()]
        refresh_days_from_landing(spark, wh, days, args.profile)
    elif args.command == "late":
        register_raw_table(spark, wh.raw, args.landing)
        landed_after = dt.datetime.fromisoformat(args.landed_after)
        if args.audit_out:
            audit = audited_late_refresh(spark, wh, args.landing, landed_after, args.profile)
            export_csv(audit, args.audit_out, single_file=True)
        else:
            late_delivery_refresh(spark, wh, args.landing, landed_after, args.profile)
    elif args.command == "replace":
        replace_resent_files(spark, wh, args.landing, args.profile)
    elif args.command == "schedule":
        run_schedule(spark, wh, args.landing, args.profile)
    elif args.command == "export":
        export_csv(spark.table(wh.summary), args.out, args.single_file)
    return 0


if __name__ == "__main__":
    sys.exit(main())

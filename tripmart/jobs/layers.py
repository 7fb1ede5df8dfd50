"""Jobs that build, write and read the stored warehouse layers from taxi_trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.inputs import fresh_warehouse, trips
from tripmart.jobs.sql import (
    BASIC_DETAIL_SQL, STRICT_DETAIL_SQL, SUMMARY_SQL, ZONE_DAY_SQL, zone_day_sql,
)
from tripmart.operators.aggregation import trip_summary, zone_day_stats
from tripmart.operators.cleaning import build_detail
from tripmart.operators.release import RELEASE_SCHEMA, public_summary
from tripmart.plans.warehouse import (
    Warehouse, backfill_by_day, build_warehouse, load_detail, load_zone_day, publish_summary, refresh_days,
)
from tripmart.schemas import RAW_TYPES, SUMMARY_SCHEMA, TRIP_COLUMNS
from tripmart.sources.landing import parquet_to_csv, read_typed_csv
from tripmart.sources.tables import (
    create_text_table, export_csv, overwrite_partitions, overwrite_text_table,
    read_csv_export, read_partitions, row_count,
)
from tripmart.workspace import by_day, materialize, new_run_folder

# Returned rows of the detail builds: the detail layer computed from taxi_trips.
DETAIL_BUILD_STRICT_SQL = STRICT_DETAIL_SQL
DETAIL_BUILD_BASIC_SQL = BASIC_DETAIL_SQL
ZONE_DAY_TABLE_BUILD_SQL = ZONE_DAY_SQL
SUMMARY_TABLE_BUILD_SQL = SUMMARY_SQL
SUMMARY_CSV_EXPORT_SQL = SUMMARY_SQL
MONTH_BACKFILL_BY_DAY_SQL = SUMMARY_SQL
# The CSV round trip returns taxi_trips unchanged.
PARQUET_TO_CSV_LANDING_SQL = f"SELECT {', '.join(TRIP_COLUMNS)} FROM taxi_trips"
DETAIL_ROW_COUNT_SQL = f"SELECT CAST(count(*) AS BIGINT) AS row_count FROM ({STRICT_DETAIL_SQL}) d"
ORC_TABLE_SCAN_SQL = (f"SELECT * FROM ({STRICT_DETAIL_SQL}) d "
                      "WHERE pickup_date BETWEEN DATE '2025-01-10' AND DATE '2025-01-16'")
DYNAMIC_PARTITION_OVERWRITE_SQL = (
    f"SELECT * FROM ({STRICT_DETAIL_SQL}) d WHERE pickup_date <> DATE '2025-01-05' "
    f"UNION ALL SELECT * FROM ({STRICT_DETAIL_SQL}) d "
    "WHERE pickup_date = DATE '2025-01-05' AND pulocationid = 132")
TEXT_TABLE_OVERWRITE_SQL = f"SELECT * FROM ({SUMMARY_SQL}) s WHERE pickup_date >= DATE '2025-01-16'"


def built_warehouse(spark: SparkSession, folder: str, profile: str = "strict",
                    salt_buckets: int | None = None) -> Warehouse:
    """A warehouse whose detail, zone-day and summary are built from taxi_trips."""
    wh = fresh_warehouse(spark)
    load_detail(spark, wh, trips(spark, folder), profile)
    load_zone_day(spark, wh, salt_buckets=salt_buckets)
    publish_summary(spark, wh)
    return wh


def detail_build_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Strict-cleaned trips with named weekday, stored by pickup day, read back."""
    wh = fresh_warehouse(spark)
    load_detail(spark, wh, trips(spark, folder), "strict")
    return spark.table(wh.detail)


def detail_build_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Narrowed, basic-cleaned trips with numbered weekday, stored by pickup day, read back."""
    wh = fresh_warehouse(spark)
    load_detail(spark, wh, trips(spark, folder), "basic")
    return spark.table(wh.detail)


def zone_day_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Strict detail aggregated per zone and day into the stored zone-day table."""
    wh = fresh_warehouse(spark)
    load_detail(spark, wh, trips(spark, folder), "strict")
    load_zone_day(spark, wh)
    return spark.table(wh.zone_day)


def summary_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """The zone-day table copied into the Ctrl-A summary text table, read back."""
    return spark.table(built_warehouse(spark, folder).summary)


def summary_csv_export(spark: SparkSession, folder: str, single_file: bool = False) -> DataFrame:
    """The summary exported as a CSV folder with header lines, read back."""
    wh = built_warehouse(spark, folder)
    path = export_csv(spark.table(wh.summary), f"{wh.location}/export/summary_csv", single_file)
    return read_csv_export(spark, path, SUMMARY_SCHEMA)


def parquet_to_csv_landing(spark: SparkSession, folder: str) -> DataFrame:
    """taxi_trips written as a CSV landing folder and read back with its types."""
    path = parquet_to_csv(spark, trips(spark, folder), new_run_folder(spark, "landing_csv"))
    return read_typed_csv(spark, path)


def detail_row_count(spark: SparkSession, folder: str,
                     split_day: dt.date = dt.date(2025, 1, 16)) -> DataFrame:
    """Load check: the detail written in two loads (before / from split_day), then counted whole."""
    wh = fresh_warehouse(spark)
    detail = build_detail(trips(spark, folder), "strict")
    overwrite_partitions(by_day(detail.where(F.col("pickup_date") < F.lit(split_day))), wh.detail)
    overwrite_partitions(by_day(detail.where(F.col("pickup_date") >= F.lit(split_day))), wh.detail)
    return row_count(spark, wh.detail)


def orc_table_scan(spark: SparkSession, folder: str, start: dt.date = dt.date(2025, 1, 10),
                   end: dt.date = dt.date(2025, 1, 16)) -> DataFrame:
    """The stored detail table read by name for an inclusive pickup-day range."""
    wh = fresh_warehouse(spark)
    load_detail(spark, wh, trips(spark, folder), "strict")
    return read_partitions(spark, wh.detail, "pickup_date", start, end)


def dynamic_partition_overwrite(spark: SparkSession, folder: str,
                                day: dt.date = dt.date(2025, 1, 5), zones=(132,)) -> DataFrame:
    """Reload one day of the detail with only some zones' rows; other days stay.

    The same rows are written twice to show that the overwrite is idempotent.
    """
    wh = fresh_warehouse(spark)
    raw = trips(spark, folder)
    load_detail(spark, wh, raw, "strict")
    reload = build_detail(raw, "strict").where(
        (F.col("pickup_date") == F.lit(day)) & F.col("pulocationid").isin(list(zones)))
    overwrite_partitions(reload, wh.detail)
    overwrite_partitions(reload, wh.detail)
    return spark.table(wh.detail)


def text_table_overwrite(spark: SparkSession, folder: str,
                         since: dt.date = dt.date(2025, 1, 16)) -> DataFrame:
    """Write the summary to a Ctrl-A text table, then replace it with the days from `since`."""
    wh = fresh_warehouse(spark)
    summary = trip_summary(zone_day_stats(build_detail(trips(spark, folder), "strict")))
    summary = materialize(summary)
    table = create_text_table(spark, f"{wh.database}.summary_copy", SUMMARY_SCHEMA,
                              location=f"{wh.location}/summary_copy")
    overwrite_text_table(summary, table)
    overwrite_text_table(summary.where(F.col("pickup_date") >= F.lit(since)), table)
    return spark.table(table)


def month_backfill_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """From empty tables, refresh one pickup day at a time, oldest first; the summary."""
    wh = fresh_warehouse(spark)
    return backfill_by_day(spark, wh, trips(spark, folder))


DAILY_REFRESH_SQL = SUMMARY_SQL


def daily_refresh(spark: SparkSession, folder: str,
                  days=(dt.date(2025, 1, 5), dt.date(2025, 1, 6), dt.date(2025, 2, 15))) -> DataFrame:
    """Build the warehouse, then recompute the given days from the current raw rows.

    A requested day without kept rows ends up empty; other days are untouched.
    """
    wh = built_warehouse(spark, folder)
    return refresh_days(spark, wh, trips(spark, folder), days)


# NaN and infinities have no decimal text, so they are missing after the way through CSV.
_FINITE_TRIPS = "(SELECT " + ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" if kind == "double" else c for c, kind in RAW_TYPES.items()) + " FROM taxi_trips) taxi_trips"
PUBLISHED_MONTH_RUN_SQL = (
    "SELECT pickup_date, pulocationid, trip_count, avg_fare_amount, avg_tip_amount, total_amount_sum FROM ("
    + zone_day_sql(BASIC_DETAIL_SQL.replace("FROM taxi_trips", "FROM " + _FINITE_TRIPS)) + ") z")


def published_month_run(spark: SparkSession, folder: str) -> DataFrame:
    """From the published trip file through every layer to the dashboard's CSV export, read back."""
    empty = fresh_warehouse(spark)
    landing = parquet_to_csv(spark, trips(spark, folder), f"{empty.location}/landing")
    wh = build_warehouse(spark, landing, empty.database, empty.location, "basic")
    path = export_csv(spark.table(wh.summary), f"{wh.location}/export/summary_csv")
    return read_csv_export(spark, path, SUMMARY_SCHEMA)


PUBLIC_SUMMARY_RELEASE_SQL = f"""
WITH d AS ({STRICT_DETAIL_SQL}),
z AS (SELECT *, count(*) OVER (PARTITION BY pickup_date, pulocationid) AS n FROM d),
s AS (SELECT *, count(*) FILTER (n < 10) OVER (PARTITION BY pickup_date) AS few FROM z),
l AS (SELECT *, CASE WHEN n >= 10 THEN 'zone' WHEN few >= 10 THEN 'day' ELSE 'rest' END AS level FROM s)
SELECT level, CASE WHEN level <> 'rest' THEN pickup_date END AS pickup_date,
       CASE WHEN level = 'zone' THEN pulocationid END AS pulocationid, CAST(count(*) AS BIGINT) AS trip_count,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_fare_amount,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_tip_amount,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount_sum
FROM l GROUP BY 1, 2, 3 HAVING count(*) >= 10"""


def public_summary_release(spark: SparkSession, folder: str) -> DataFrame:
    """The summary without rows that few passengers stand behind, exported as CSV and read back."""
    release = public_summary(build_detail(trips(spark, folder), "strict"))
    path = export_csv(release, new_run_folder(spark, "public_summary"))
    return read_csv_export(spark, path, RELEASE_SCHEMA)

"""Loading the published monthly trip files into one warehouse.

A monthly file also holds some trips of the days around its month, and its columns
change over the years. The detail table is therefore partitioned by pickup day and
by the file's month: a corrected file replaces exactly the rows of its earlier
version, whatever other files hold for the same days.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.aggregation import exact_sum
from tripmart.operators.cleaning import build_detail
from tripmart.plans.warehouse import Warehouse, load_zone_day, open_warehouse, publish_summary
from tripmart.schemas import DETAIL_TYPES, RAW_SCHEMA, struct
from tripmart.sources.tables import clear_partitions, conform, create_partitioned_table, overwrite_partitions, use_database
from tripmart.workspace import by_day

MONTHLY_DETAIL_SCHEMA = struct({**DETAIL_TYPES, "file_month": "date"})


def open_monthly_warehouse(spark: SparkSession, database: str, location: str) -> Warehouse:
    """The layer tables, with a detail table that keeps the rows of each monthly file apart."""
    wh = Warehouse(database, location.rstrip("/"))
    use_database(spark, database, f"{wh.location}/_database")
    create_partitioned_table(spark, wh.detail, MONTHLY_DETAIL_SCHEMA, ("pickup_date", "file_month"),
                             location=f"{wh.location}/detail", comment="Cleaned trips by pickup day and monthly file")
    return open_warehouse(spark, database, location)


def load_month(spark: SparkSession, wh: Warehouse, path: str, month: dt.date, profile: str = "strict") -> DataFrame:
    """Load one monthly Parquet file in place of its earlier version; returns the summary.

    Columns match by name, case ignored, and missing ones are NULL. Only the days
    that either version holds are aggregated again. Loading a file again changes
    nothing. The earlier version's other days are emptied last, so a load that
    stops anywhere can simply be repeated.

    The monthly file is read once: the days it holds are those whose detail files
    are new after the write.
    """
    month = month.replace(day=1)
    of_file, day = F.col("file_month") == F.lit(month), F.col("pickup_date")
    earlier = _stored_files(spark.table(wh.detail).where(of_file))
    detail = build_detail(conform(spark.read.parquet(path), RAW_SCHEMA), profile)
    overwrite_partitions(by_day(detail.withColumn("file_month", F.lit(month))), wh.detail)
    stored = _stored_files(spark.table(wh.detail).where(of_file))
    fresh = {stored[file] for file in stored.keys() - earlier.keys()}
    left = sorted(_days(spark.table(wh.detail).where(of_file & ~day.isin(sorted(fresh)))))

    rows = spark.table(wh.detail).where(day.isin(sorted(fresh.union(left))) & ~(of_file & day.isin(left)))
    load_zone_day(spark, wh, rows)
    if left:
        kept = _days(rows.where(day.isin(left)))
        clear_partitions(spark, wh.zone_day, "pickup_date", [d for d in left if d not in kept])
    summary = publish_summary(spark, wh)
    clear_partitions(spark, wh.detail, "pickup_date", left, within={"file_month": month})
    return summary


def _stored_files(detail: DataFrame) -> dict[str, dt.date]:
    """The files that a selection of partitions consists of, with their pickup day. No row is read."""
    return {file: dt.date.fromisoformat(re.search("/pickup_date=([^/]+)/", file)[1]) for file in detail.inputFiles()}


def _days(detail: DataFrame) -> set[dt.date]:
    return {r[0] for r in detail.select("pickup_date").distinct().collect()}


def days_by_file(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per monthly file and pickup day: trips, revenue and congestion fees in the detail table."""
    return (spark.table(wh.detail).groupBy("file_month", "pickup_date")
            .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("total_amount_sum"),
                 exact_sum("cbd_congestion_fee").alias("cbd_congestion_fee_sum")))

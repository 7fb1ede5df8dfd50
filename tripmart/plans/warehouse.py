"""Building and refreshing the layered warehouse.

    landing CSV folder -> raw (external text table)
        [-> raw_days (typed raw rows with their file, Parquet by pickup_date)]
        -> detail (ORC, by pickup_date) -> zone_day (ORC, by pickup_date)
        -> summary (Ctrl-A text table, fully replaced)

Every write replaces whole pickup days, so re-running any step, also after a
crash in the middle of it, leaves the same tables. A refresh recomputes chosen
days from all their current raw rows; days it is not asked about are not
rewritten.

The optional raw_days copy (plans.raw_days) parses the delivered text once and
keeps every typed row under its pickup day. New deliveries (plans.deliveries)
then read only their own files and the touched days of the copy, instead of
every landing file.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.aggregation import trip_summary, zone_day_stats
from tripmart.operators.cleaning import build_detail, cast_trips
from tripmart.operators.reversals import net_reversals
from tripmart.plans import raw_days
from tripmart.schemas import DETAIL_SCHEMA, PICKUP_TS, RAW_SCHEMA, SUMMARY_SCHEMA, TRIP_COLUMNS, ZONE_DAY_SCHEMA
from tripmart.sources.landing import read_raw_table, register_raw_table
from tripmart.sources.tables import (
    clear_partitions, create_partitioned_table, create_text_table, overwrite_partitions,
    folder_exists, overwrite_text_table, row_count, use_database,
)
from tripmart.workspace import by_day, materialize, new_run_folder, setting

log = logging.getLogger(__name__)

#: Bytes in a row group of the rows kept for a backfill: a task reads at least one, so a large day is shared by many.
ROW_GROUP = 8 << 20


@dataclass(frozen=True)
class Warehouse:
    """Names and folder of one warehouse's layer tables."""

    database: str
    location: str

    def _name(self, table: str) -> str:
        return f"{self.database}.{table}"

    @property
    def raw(self) -> str:
        return self._name("ods_taxi_tripdata")

    @property
    def raw_days(self) -> str:
        return self._name("ods_taxi_tripdata_by_day")

    @property
    def file_days(self) -> str:
        return self._name("ods_file_days")

    @property
    def detail(self) -> str:
        return self._name("dwd_taxi_tripdata")

    @property
    def zone_day(self) -> str:
        return self._name("dws_trip_agg_location_day")

    @property
    def summary(self) -> str:
        return self._name("ads_trip_summary")

    @property
    def summary_changes(self) -> str:
        return self._name("ads_trip_summary_changes")

    @property
    def summary_history(self) -> str:
        return self._name("ads_trip_summary_history")

    @property
    def unmatched_reversals(self) -> str:
        return self._name("ods_unmatched_reversals")


def open_warehouse(spark: SparkSession, database: str, location: str) -> Warehouse:
    """Create the database and the detail, zone-day and summary tables if missing.

    A raw_days copy that an earlier process left at the location is used again.
    """
    wh = Warehouse(database, location.rstrip("/"))
    use_database(spark, database, f"{wh.location}/_database")
    create_partitioned_table(spark, wh.detail, DETAIL_SCHEMA, location=f"{wh.location}/detail",
                             comment="Cleaned trips with pickup date, hour and weekday")
    create_partitioned_table(spark, wh.zone_day, ZONE_DAY_SCHEMA,
                             location=f"{wh.location}/zone_day",
                             comment="Trips, mean fare, tip and distance, and revenue per pickup zone and day")
    create_text_table(spark, wh.summary, SUMMARY_SCHEMA, location=f"{wh.location}/summary")
    if folder_exists(spark, f"{wh.location}/raw_days"):
        raw_days.register(spark, wh)
    return wh


def load_detail(spark: SparkSession, wh: Warehouse, raw_typed: DataFrame,
                profile: str = "strict") -> int:
    """Clean raw trips into the detail table (days present are replaced); returns
    the row count of the whole table after the write, the job's load check."""
    overwrite_partitions(by_day(build_detail(raw_typed, profile)), wh.detail)
    count = row_count(spark, wh.detail).first()["row_count"]
    log.info("detail table %s holds %d rows", wh.detail, count)
    return count


def load_zone_day(spark: SparkSession, wh: Warehouse, detail: DataFrame | None = None,
                  salt_buckets: int | None = None) -> None:
    """Aggregate detail rows (the whole detail table by default) into zone-day days."""
    detail = spark.table(wh.detail) if detail is None else detail
    overwrite_partitions(one_file_per_day(zone_day_stats(detail, salt_buckets=salt_buckets)),
                         wh.zone_day)


def one_file_per_day(zone_day: DataFrame) -> DataFrame:
    """Zone-day rows gathered by day before a write, so each day is one file.

    The aggregate holds at most zones x days rows, so this shuffle is tiny,
    and it keeps the table from collecting shuffle-partitions x days files.
    """
    return zone_day.repartition("pickup_date")


def publish_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Replace every row of the summary text table from the whole zone-day table."""
    overwrite_text_table(trip_summary(spark.table(wh.zone_day)), wh.summary)
    return spark.table(wh.summary)


def build_from_raw(spark: SparkSession, wh: Warehouse, raw_typed: DataFrame,
                   profile: str = "strict", salt_buckets: int | None = None) -> DataFrame:
    """detail, zone_day and summary from typed raw rows; returns the summary."""
    load_detail(spark, wh, raw_typed, profile)
    load_zone_day(spark, wh, salt_buckets=salt_buckets)
    return publish_summary(spark, wh)


def build_from_netted(spark: SparkSession, wh: Warehouse, raw_typed: DataFrame, profile: str = "strict") -> DataFrame:
    """All layers from the raw rows without reversed charges and their reversals (see net_reversals).

    Reversals that cancel no charge go to a table of their own, which each build
    replaces. Returns the summary.
    """
    stood, alone = net_reversals(raw_typed)
    if not spark.catalog.tableExists(wh.unmatched_reversals):
        spark.catalog.createTable(wh.unmatched_reversals, path=f"{wh.location}/unmatched_reversals", source="parquet", schema=RAW_SCHEMA)
    alone.write.insertInto(wh.unmatched_reversals, overwrite=True)
    return build_from_raw(spark, wh, stood, profile)


def build_warehouse(spark: SparkSession, landing_path: str, database: str, location: str,
                    profile: str = "strict", salt_buckets: int | None = None,
                    raw_by_day: bool = False) -> Warehouse:
    """All layers from a CSV landing folder, in order: raw, detail, zone_day, summary.

    With raw_by_day the typed raw rows are first written to the raw_days copy,
    and the detail is built from that copy (the text is parsed once).
    """
    wh = open_warehouse(spark, database, location)
    register_raw_table(spark, wh.raw, landing_path)
    if raw_by_day:
        raw_days.register(spark, wh)
        raw_days.store(cast_trips(read_raw_table(spark, wh.raw, source="file_path")), wh, profile)
        raw = spark.table(wh.raw_days).select(*TRIP_COLUMNS)
    else:
        raw = cast_trips(read_raw_table(spark, wh.raw, with_source_file=False))
    build_from_raw(spark, wh, raw, profile, salt_buckets)
    return wh


def _day_filter(days: list[dt.date]):
    # A range on the raw timestamp reaches the scan as a pushed filter; the
    # exact day test then keeps only the requested days.
    lo = dt.datetime.combine(min(days), dt.time())
    hi = dt.datetime.combine(max(days) + dt.timedelta(days=1), dt.time())
    ts = F.col(PICKUP_TS)
    return ((ts >= wall_clock(lo)) & (ts < wall_clock(hi)) & F.to_date(ts).isin(days))


def wall_clock(value: dt.datetime):
    """A TIMESTAMP_NTZ literal; built from text so no time zone is involved."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def refresh_days(spark: SparkSession, wh: Warehouse, raw_typed: DataFrame, days,
                 profile: str = "strict", salt_buckets: int | None = None) -> DataFrame:
    """Recompute the given pickup days of detail and zone_day from their raw rows.

    Days with no kept rows are emptied in both tables; other days are not
    touched. The summary is then rebuilt from the whole zone-day table.
    Running the same refresh twice changes nothing. Returns the summary.
    """
    days = _as_dates(days)
    if days:
        fresh = build_detail(raw_typed.where(_day_filter(days)), profile)
        # Materialise the new rows once: they feed the detail write, the list of
        # days that still have rows and the zone-day aggregate.
        fresh = materialize(fresh)
        kept = {r[0] for r in fresh.select("pickup_date").distinct().collect()}
        replace_days(spark, wh, fresh, [d for d in days if d not in kept], salt_buckets)
    return publish_summary(spark, wh)


def refresh_days_from_landing(spark: SparkSession, wh: Warehouse, days, profile: str = "strict") -> DataFrame:
    """Recompute the given pickup days from the landing files, and in the raw_days copy if there is one."""
    days = _as_dates(days)
    if not days or not spark.catalog.tableExists(wh.raw_days):
        return refresh_days(spark, wh, cast_trips(read_raw_table(spark, wh.raw, with_source_file=False)), days, profile)
    raw = cast_trips(read_raw_table(spark, wh.raw, source="file_path")).where(_day_filter(days))
    rows = materialize(raw_days.with_pickup_day(raw))
    summary = refresh_days(spark, wh, rows.select(*TRIP_COLUMNS), days, profile)
    raw_days.replace(spark, wh, rows, days, profile)
    return summary


def _as_dates(days) -> list[dt.date]:
    return sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in days})


def replace_days(spark: SparkSession, wh: Warehouse, fresh: DataFrame, emptied=(),
                 salt_buckets: int | None = None, one_day: bool = False) -> None:
    """Write the days present in the new detail rows to detail and zone_day, and
    empty the given days that no longer have rows.

    With one_day the rows are all of one day, so they are written without a shuffle.
    """
    if one_day:
        with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "1"):
            overwrite_partitions(fresh, wh.detail)
    else:
        overwrite_partitions(by_day(fresh), wh.detail)
    overwrite_partitions(one_file_per_day(zone_day_stats(fresh, salt_buckets=salt_buckets)),
                         wh.zone_day)
    clear_partitions(spark, wh.detail, "pickup_date", emptied)
    clear_partitions(spark, wh.zone_day, "pickup_date", emptied)


def backfill_by_day(spark: SparkSession, wh: Warehouse, raw_typed: DataFrame,
                    days=None, profile: str = "strict") -> DataFrame:
    """Fill the warehouse one pickup day at a time, oldest first.

    Each step is a daily refresh of one day: that day's detail and zone-day
    rows are rewritten (or emptied when it has no kept rows) and the summary
    is rebuilt. Without a day list, every pickup day among the kept rows is
    backfilled, stray dates included.

    The raw rows are first written once into a copy partitioned by pickup day,
    so each step reads only its own day, and one pass over that copy lists the
    days with kept rows, so no step has to find out again. Returns the summary
    after the last step.
    """
    staged_path = new_run_folder(spark, "backfill_raw")
    (by_day(raw_typed.withColumn("_pickup_day", F.to_date(PICKUP_TS))
            .where(F.col("_pickup_day").isNotNull()), "_pickup_day")
     .write.mode("overwrite").option("parquet.block.size", ROW_GROUP).partitionBy("_pickup_day").parquet(staged_path))
    staged = spark.read.parquet(staged_path)
    kept_rows = build_detail(staged.drop("_pickup_day"), profile)
    if days is not None:
        kept_rows = kept_rows.where(F.col("pickup_date").isin(_as_dates(days)))
    kept = {r[0] for r in kept_rows.select("pickup_date").distinct().collect()}
    summary = spark.table(wh.summary)
    for day in _as_dates(kept if days is None else days):
        if day in kept:
            rows = staged.where(F.col("_pickup_day") == F.lit(day)).drop("_pickup_day")
            replace_days(spark, wh, build_detail(rows, profile), one_day=True)
        else:
            replace_days(spark, wh, spark.createDataFrame([], DETAIL_SCHEMA), [day])
        summary = publish_summary(spark, wh)
    return summary

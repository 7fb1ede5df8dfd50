"""Bringing new deliveries into a built warehouse.

late_delivery_refresh   files that landed after a given time
replace_resent_files    re-sent versions take the place of the original files
run_schedule            one run per landing date, with a log of finished runs
                        from which a stopped schedule resumes

The first two turn the files into one Delivery: the raw rows of the pickup days
they touch, without the rows of files they replace. Applying it rewrites only the
days whose cleaned rows change. Every job may be repeated or resumed after a stop
and leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import build_detail, cast_trips
from tripmart.operators.quality import refresh_audit
from tripmart.plans import raw_days
from tripmart.plans.warehouse import Warehouse, load_zone_day, publish_summary, refresh_days, replace_days
from tripmart.schemas import TRIP_COLUMNS
from tripmart.sources.files import append_once, exists
from tripmart.sources.landing import landed_between, list_landing, read_raw_csv, read_raw_table
from tripmart.sources.tables import row_count
from tripmart.workspace import materialize

log = logging.getLogger(__name__)

#: A re-sent version of X.csv is called X_resend.csv.
RESENT = r"_resend\.csv$"


@dataclass(frozen=True)
class Delivery:
    """What new files change: see prepare."""

    rows: DataFrame
    entries: DataFrame | None
    days: list[dt.date]
    changed: list[dt.date]
    new_trips: int


def prepare(spark: SparkSession, wh: Warehouse, delivered: DataFrame, replaced: DataFrame,
            profile: str = "strict") -> Delivery:
    """Work out what typed raw rows of new files (with source_file) change.

    They take the place of all earlier rows of the files in replaced (source_file),
    which should list the new files themselves: a file that comes again may hold
    other days, or no rows at all. The index tells which days the earlier rows were
    in, so only the touched days of the copy are read. `days` are all touched days,
    `changed` those where rows that cleaning keeps come or go.
    """
    new = materialize(raw_days.with_pickup_day(delivered))
    entries = materialize(raw_days.file_entries(new, profile))
    leaving = replaced.select("source_file").distinct()
    held = raw_days.days_of(spark, wh, leaving)
    touched = (entries.select("pickup_date", "kept_rows", F.col("kept_rows").alias("new_trips"), F.lit(0).alias("left"))
               .union(held.select("pickup_date", "kept_rows", F.lit(0), F.lit(1)))
               .groupBy("pickup_date").agg(*(F.sum(c).alias(c) for c in ("kept_rows", "new_trips", "left")))).collect()
    days = sorted(r.pickup_date for r in touched)
    log.info("new files touch %d pickup days", len(days))
    stays = spark.table(wh.raw_days).where(F.col("pickup_date").isin(days))
    replaces = any(r.left for r in touched)
    if replaces:
        stays = stays.join(leaving, "source_file", "left_anti")
    return Delivery(materialize(stays.unionByName(new)), None if replaces else entries, days,
                    sorted(r.pickup_date for r in touched if r.kept_rows), sum(r.new_trips for r in touched))


def apply(spark: SparkSession, wh: Warehouse, delivery: Delivery, profile: str = "strict") -> DataFrame:
    """Rewrite the changed days in every layer; returns the summary.

    The copy comes last: a run that stops before it finds the same days again.
    """
    changed = F.col("pickup_date").isin(delivery.changed)
    if delivery.changed:
        fresh = build_detail(delivery.rows.where(changed).select(*TRIP_COLUMNS), profile)
        kept = set(delivery.changed)
        if delivery.entries is None:  # Rows left, so a day may have none any more.
            fresh = materialize(fresh)
            kept = {r[0] for r in fresh.select("pickup_date").distinct().collect()}
        replace_days(spark, wh, fresh, [d for d in delivery.changed if d not in kept])
    summary = publish_summary(spark, wh)
    raw_days.replace(spark, wh, delivery.rows, delivery.days, profile, delivery.entries)
    return summary


def late_delivery_refresh(spark: SparkSession, wh: Warehouse, landing_path: str,
                          landed_after: dt.datetime, profile: str = "strict") -> DataFrame:
    """Refresh the pickup days held by files that landed after the given time.

    The touched days are recomputed from all their raw rows, so late and
    re-sent deliveries reach every layer. A warehouse built with a raw_days
    copy reads only the late files and those days; otherwise every landing file
    is read again. Returns the summary.
    """
    _, refresh = _late_refresh(spark, wh, landing_path, landed_after, profile)
    return refresh()


def audited_late_refresh(spark: SparkSession, wh: Warehouse, landing_path: str,
                         landed_after: dt.datetime, profile: str = "strict") -> DataFrame:
    """A late-delivery refresh that reports, per refreshed day, what it changed.

    The touched days' zone-day rows are copied to the checkpoint folder before
    the refresh rewrites their partitions, then compared with the rows after
    it (see quality.refresh_audit).
    """
    days, refresh = _late_refresh(spark, wh, landing_path, landed_after, profile)
    day = F.col("pickup_date")
    before = materialize(spark.table(wh.zone_day).where(day.isin(days)))
    refresh()
    spark.catalog.refreshTable(wh.zone_day)
    after = spark.table(wh.zone_day).where(day.isin(days))
    return refresh_audit(before, after, days)


def _late_refresh(spark: SparkSession, wh: Warehouse, landing_path: str, landed_after: dt.datetime, profile: str):
    """The pickup days that a late refresh changes, and a function that applies it."""
    window = landed_between(after=landed_after)
    late = cast_trips(read_raw_csv(spark, landing_path, source="file_path", **window))
    if spark.catalog.tableExists(wh.raw_days):
        delivery = prepare(spark, wh, late, list_landing(spark, landing_path, **window), profile)
        return delivery.changed, lambda: apply(spark, wh, delivery, profile)
    days = sorted(r[0] for r in build_detail(late, profile).select("pickup_date").distinct().collect())
    raw = cast_trips(read_raw_table(spark, wh.raw, with_source_file=False))
    return days, lambda: refresh_days(spark, wh, raw, days, profile)


def replace_resent_files(spark: SparkSession, wh: Warehouse, landing_path: str, profile: str = "strict") -> DataFrame:
    """Let every re-sent file of the landing folder take the place of its original.

    The original's rows leave every layer, even where the two versions differ; a
    re-sent file without an original is just added. Days left without rows
    disappear. Applying the same files again changes nothing. The warehouse needs
    its raw_days copy. Later refreshes should read that copy: the landing folder
    still has the originals. Returns the summary.
    """
    resent = cast_trips(read_raw_csv(spark, landing_path, source="file_path", pathGlobFilter="*_resend.csv"))
    files = list_landing(spark, landing_path, pathGlobFilter="*_resend.csv")
    originals = files.select(F.regexp_replace("source_file", RESENT, ".csv").alias("source_file"))
    replaced = files.select("source_file").union(originals)
    return apply(spark, wh, prepare(spark, wh, resent, replaced, profile), profile)


def run_landing_date(spark: SparkSession, wh: Warehouse, landing_path: str, day: dt.date,
                     profile: str = "strict") -> None:
    """Load the files that landed on one date, then log the run as finished.

    New trips are appended to their days; only those days of the zone-day table are
    rewritten. The run may stop anywhere and simply be repeated.
    """
    start = dt.datetime.combine(day, dt.time())
    window = landed_between(after=start - dt.timedelta(microseconds=1), before=start + dt.timedelta(days=1))
    detail = build_detail(cast_trips(read_raw_csv(spark, landing_path, **window)), profile)
    trips = append_once(detail, wh.detail, f"{wh.location}/runs/{day}")
    days = [dt.date.fromisoformat(d) for d in trips]
    if days:
        load_zone_day(spark, wh, spark.table(wh.detail).where(F.col("pickup_date").isin(days)))
    publish_summary(spark, wh)
    new_files = list_landing(spark, landing_path, **window).count()
    detail_rows = row_count(spark, wh.detail).first()["row_count"]
    entry = spark.createDataFrame([(new_files, sum(trips.values()), len(days), detail_rows)], _RUN_COUNTS)
    entry.coalesce(1).write.mode("overwrite").parquet(f"{_run_log(wh)}/run_date={day}")


def run_schedule(spark: SparkSession, wh: Warehouse, landing_path: str, profile: str = "strict") -> DataFrame:
    """Make every run that is due, oldest landing date first; returns the log of all runs.

    Due are the dates on which files landed and which the log lacks. Every file counts
    as a delivery of its own. The runs keep no raw_days copy, so a warehouse that has
    one is refused: a refresh through it would lose their trips.
    """
    if spark.catalog.tableExists(wh.raw_days):
        raise ValueError(f"{wh.database} keeps its raw rows by day; use late_delivery_refresh")
    done = {r.run_date for r in finished_runs(spark, wh).select("run_date").collect()}
    landed = {r[0] for r in list_landing(spark, landing_path).select("landing_date").distinct().collect()}
    for day in sorted(landed - done):
        run_landing_date(spark, wh, landing_path, day, profile)
    return finished_runs(spark, wh)


_RUN_COUNTS = "new_files long, new_trips long, days_refreshed long, detail_rows long"


def _run_log(wh: Warehouse) -> str:
    return f"{wh.location}/run_log"


def finished_runs(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The log: one row per finished run with what it loaded."""
    schema = f"run_date date, {_RUN_COUNTS}"
    if not exists(spark, _run_log(wh)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_run_log(wh)).select("run_date", "new_files", "new_trips", "days_refreshed", "detail_rows")

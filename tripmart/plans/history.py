"""Every published version of the summary, with the dates on which it was valid.

summary_changes   what the files of each landing date add: partial sums per zone
                  and pickup day, by landing date
summary_history   the summary rows as published on each landing date, by pickup day

A date's files are read once, when the date is added. The history of the pickup days
they touch is then derived again from the changes, a few rows per zone and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.aggregation import partial_aggregate, total
from tripmart.operators.cleaning import build_detail, cast_trips
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import SUMMARY_TYPES, TRIP_COLUMNS, ZONE, struct
from tripmart.sources.landing import landed_between, read_raw_csv
from tripmart.sources.tables import create_partitioned_table, overwrite_partitions
from tripmart.workspace import by_day, materialize

HISTORY_SCHEMA = struct({**SUMMARY_TYPES, "valid_from": "date", "valid_to": "date"})
_INPUTS = ("fare_amount", "tip_amount", "total_amount")


def add_landing_dates(spark: SparkSession, wh: Warehouse, landing_path: str, first: dt.date | None = None,
                      last: dt.date | None = None, profile: str = "strict") -> DataFrame:
    """Add the summaries published on the landing dates from first to last; returns the history.

    A summary row gets a new version on each landing date that brings kept trips of
    its zone and pickup day. Dates may be added one by one or together, in any
    order; adding a date again changes nothing, and neither does a stop in between
    if the call is repeated.
    """
    window = landed_between(after=first and dt.datetime.combine(first, dt.time()) - dt.timedelta(microseconds=1),
                            before=last and dt.datetime.combine(last, dt.time()) + dt.timedelta(days=1))
    raw = cast_trips(read_raw_csv(spark, landing_path, landed=True, **window))
    changes = materialize(_changes(raw, profile))
    create_partitioned_table(spark, wh.summary_changes, changes.schema, "landing_date",
                             location=f"{wh.location}/summary_changes", comment="Partial sums that each landing date adds")
    create_partitioned_table(spark, wh.summary_history, HISTORY_SCHEMA,
                             location=f"{wh.location}/summary_history", comment="Published versions of the summary rows")
    overwrite_partitions(changes.repartition("landing_date"), wh.summary_changes)
    touched = changes.select("pickup_date").distinct()
    versions = summary_versions(spark.table(wh.summary_changes).join(touched, "pickup_date", "left_semi"))
    overwrite_partitions(by_day(versions), wh.summary_history)
    return spark.table(wh.summary_history).select(*HISTORY_SCHEMA.names)


def _changes(raw: DataFrame, profile: str) -> DataFrame:
    # The detail has no place for the landing date, so it travels beside the trip.
    trips = build_detail(raw.select(*TRIP_COLUMNS, "landing_date"), profile, keep=("landing_date",))
    return partial_aggregate(trips, ["pickup_date", ZONE], _INPUTS, "landing_date")


def summary_versions(changes: DataFrame) -> DataFrame:
    """Summary rows after each landing date's changes, valid until the next version of the same row."""
    row = Window.partitionBy("pickup_date", ZONE).orderBy("landing_date")
    trips = F.sum("partial_count").over(row)
    sums = {c: total(F.sum(f"partial_{c}_exact").over(row), F.sum(f"partial_{c}_rest").over(row)) for c in _INPUTS}
    return changes.select("pickup_date", ZONE, trips.alias("trip_count"),
                          (sums["fare_amount"] / trips).alias("avg_fare_amount"), (sums["tip_amount"] / trips).alias("avg_tip_amount"),
                          sums["total_amount"].alias("total_amount_sum"), F.col("landing_date").alias("valid_from"),
                          F.lead("landing_date").over(row).alias("valid_to"))

"""The summary in a form that is safe to publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.aggregation import ZONE_DAY_MEASURES, merge_partials, partial_aggregate
from tripmart.schemas import SUMMARY_TYPES, ZONE, struct

RELEASE_SCHEMA = struct({"level": "string", **SUMMARY_TYPES})
_MEASURES = {name: source for name, source in ZONE_DAY_MEASURES.items() if name in SUMMARY_TYPES}


def public_summary(detail: DataFrame, least: int = 10) -> DataFrame:
    """Summary rows of which none stands for fewer than `least` trips.

    level 'zone' holds the zones with enough trips on a day, 'day' a date's other
    trips together, and 'rest' the trips of all dates that are still too few.
    If even those are fewer than `least`, they are withheld.

    Trips are aggregated once, per zone and day; the levels only merge those rows.
    """
    inputs = [source for source, _ in _MEASURES.values()]
    zones = partial_aggregate(detail, ["pickup_date"], inputs, ZONE)
    few = F.col("partial_count") < least
    of_day = F.sum(F.when(few, F.col("partial_count"))).over(Window.partitionBy("pickup_date"))
    level = F.when(~few, "zone").when(of_day >= least, "day").otherwise("rest")
    levels = zones.withColumn("level", level).withColumns({
        "pickup_date": F.when(F.col("level") != "rest", F.col("pickup_date")),
        ZONE: F.when(F.col("level") == "zone", F.col(ZONE))})
    return (merge_partials(levels, ["level", "pickup_date", ZONE], _MEASURES)
            .where(F.col("trip_count") >= least).select(*RELEASE_SCHEMA.names))

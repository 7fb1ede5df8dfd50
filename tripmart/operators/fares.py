"""Finding wrong charges: what a trip should have cost, against what it did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import wall_clock_micros
from tripmart.schemas import DROPOFF_TS, PICKUP_TS
from tripmart.workspace import materialize

#: Longer trips, in miles and minutes, are taken for faults of the meter or the clock.
LONGEST_MILES, LONGEST_MINUTES = 100.0, 300.0
#: A rate code with fewer learned trips takes the prices of all codes together.
LEAST_TRIPS = 30
_CODE = "ratecodeid"
AUDIT_COLUMNS = ["vendorid", PICKUP_TS, DROPOFF_TS, "trip_distance", "pulocationid", "dolocationid", "fare_amount"]


def _measured(detail: DataFrame) -> DataFrame:
    """Adds miles and minutes, NULL where they can't be true."""
    minutes = (wall_clock_micros(DROPOFF_TS) - wall_clock_micros(PICKUP_TS)) / 60_000_000
    return (detail.withColumns({"miles": F.col("trip_distance"), "minutes": minutes})
            .withColumns({"miles": F.when(F.col("miles").between(0, LONGEST_MILES), F.col("miles")),
                          "minutes": F.when(F.col("minutes").between(0, LONGEST_MINUTES), F.col("minutes"))}))


def fit_fares(trips: DataFrame) -> DataFrame:
    """Prices per mile and per minute for each rate code, by least squares.

    One row per code, and one with of_all = 1 for all trips together. mile_only
    and minute_only are the prices for trips of which only that measure is known.
    """
    mile, minute, fare = "miles", "minutes", "fare_amount"
    sums = trips.where("miles is not null and minutes is not null").rollup(_CODE).agg(
        F.grouping(_CODE).cast("int").alias("of_all"), F.count(F.lit(1)).alias("n"), F.min(fare).alias("lowest"),
        F.avg(fare).alias("mean_fare"), F.avg(mile).alias("mean_miles"), F.avg(minute).alias("mean_minutes"),
        F.var_pop(mile).alias("dd"), F.var_pop(minute).alias("mm"), F.covar_pop(mile, minute).alias("dm"),
        F.covar_pop(mile, fare).alias("df"), F.covar_pop(minute, fare).alias("mf"))
    dd, mm, dm, df, mf = (F.col(c) for c in ("dd", "mm", "dm", "df", "mf"))

    def price(top: Column, bottom: Column, otherwise: Column) -> Column:
        return F.when(bottom > 0, top / bottom).otherwise(otherwise)

    sums = sums.withColumns({"mile_only": price(df, dd, F.lit(0.0)), "minute_only": price(mf, mm, F.lit(0.0))})
    # Where miles and minutes always go together, their prices can't be told apart: miles take it all.
    apart = F.when(dd * mm - dm * dm > 1e-9 * dd * mm, dd * mm - dm * dm).otherwise(0.0)
    return sums.select(_CODE, "of_all", "n", "lowest", "mean_fare", "mean_miles", "mean_minutes", "mile_only", "minute_only",
                       price(df * mm - mf * dm, apart, F.col("mile_only")).alias("per_mile"),
                       price(mf * dd - df * dm, apart, F.when(dd > 0, 0.0).otherwise(F.col("minute_only"))).alias("per_minute"))


def with_expected_fare(measured: DataFrame, prices: DataFrame) -> DataFrame:
    """Adds expected_fare, at least the lowest fare learned; NULL if no trip was learned from."""
    names = [c for c in prices.columns if c not in (_CODE, "of_all", "n")]
    every = prices.where("of_all = 1").first()
    own = prices.where((F.col("of_all") == 0) & (F.col("n") >= LEAST_TRIPS)).select(
        F.col(_CODE).alias("of_code"), F.struct(*names).alias("own"))
    common = F.struct(*(F.lit(every[c] if every else None).cast("double").alias(c) for c in names))
    p = F.coalesce("own", common)
    more_miles, more_minutes = F.col("miles") - p["mean_miles"], F.col("minutes") - p["mean_minutes"]
    above = F.coalesce(more_miles * p["per_mile"] + more_minutes * p["per_minute"],
                       more_miles * p["mile_only"], more_minutes * p["minute_only"], F.lit(0.0))
    return (measured.join(own, F.col(_CODE).eqNullSafe(F.col("of_code")), "left")
            .withColumn("expected_fare", F.greatest(p["mean_fare"] + above, p["lowest"])).drop("of_code", "own"))


def fare_audit(detail: DataFrame, last_learned: dt.date) -> DataFrame:
    """Trips after last_learned with the fare that earlier trips let expect, and the deviation from it.

    Prices are learned twice: the second time without the trips whose fare is more
    than half off, so that wrong charges among the learned trips don't spread.
    Only rate code, distance and duration of a judged trip count, not its money.
    """
    trips = _measured(detail.where(~F.coalesce(F.abs("fare_amount") == float("inf"), F.lit(False))))
    learned = trips.where(F.col("pickup_date") <= F.lit(last_learned))
    first = with_expected_fare(learned, materialize(fit_fares(learned)))
    usual = first.where(F.abs(F.col("fare_amount") - F.col("expected_fare")) <= F.col("expected_fare") / 2)
    judged = with_expected_fare(trips.where(F.col("pickup_date") > F.lit(last_learned)), materialize(fit_fares(usual)))
    return judged.select(*AUDIT_COLUMNS, "expected_fare", (F.col("fare_amount") - F.col("expected_fare")).alias("deviation"))

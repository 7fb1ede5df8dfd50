"""Daily demand forecast per pickup zone, fitted as Spark aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import ZONE


def daily_demand(detail: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trips per zone and date from first to last, with 0 for dates without trips.

    Only zones with a trip in that time have rows; the NULL zone has none.
    """
    trips = (detail.where(F.col(ZONE).isNotNull() & F.col("pickup_date").between(first, last))
             .groupBy(ZONE, "pickup_date").agg(F.count(F.lit(1)).alias("trips")))
    dates = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("pickup_date")
    return (trips.select(ZONE).distinct().select(ZONE, dates).join(trips, [ZONE, "pickup_date"], "left")
            .withColumn("trips", F.coalesce("trips", F.lit(0).cast("long"))))


def fit_demand(demand: DataFrame) -> DataFrame:
    """Expected trips per zone and day of week (1 is Sunday), learned from daily demand.

    A zone's demand is its level times the week's shape that all zones share, plus
    an effect of its own for each day of the week. That effect is the mean of what
    the level leaves unexplained, shrunk by how far the zone's days of the week
    really differ compared with the noise between equal days: a zone with few or
    erratic trips keeps close to the shared shape.
    """
    days = demand.withColumn("weekday", F.dayofweek("pickup_date"))
    shape = days.groupBy("weekday").agg(F.avg("trips").alias("shape"))
    shaped = days.join(F.broadcast(shape), "weekday")  # Seven rows.
    levels = shaped.groupBy(ZONE).agg(F.try_divide(F.sum(F.col("trips") * F.col("shape")),
                                                   F.sum(F.col("shape") * F.col("shape"))).alias("level"))
    rest = F.col("trips") - F.col("level") * F.col("shape")
    own = (shaped.join(levels, ZONE).withColumn("rest", rest).groupBy(ZONE, "weekday", "level", "shape")
           .agg(F.avg("rest").alias("effect"), F.count(F.lit(1)).alias("n"), F.var_pop("rest").alias("spread")))
    freedom = F.sum(F.col("n") - 1)
    noise = F.coalesce(F.try_divide(F.sum(F.col("n") * F.col("spread")), freedom), F.lit(0.0))
    zones = own.groupBy(F.col(ZONE).alias("zone")).agg(
        noise.alias("noise"), F.avg(F.col("effect") * F.col("effect")).alias("effects"), F.avg(1 / F.col("n")).alias("per_day"))
    real = F.greatest(F.lit(0.0), F.col("effects") - F.col("noise") * F.col("per_day"))
    trust = F.coalesce(F.try_divide(real, real + F.col("noise") / F.col("n")), F.lit(0.0))
    expected = F.greatest(F.lit(0.0), F.col("level") * F.col("shape") + trust * F.col("effect"))
    return own.join(zones, own[ZONE] == zones["zone"]).select(ZONE, "weekday", expected.alias("forecast_trips"))


def forecast_demand(detail: DataFrame, first: dt.date, last_known: dt.date, last: dt.date) -> DataFrame:
    """Forecast and actual trips per zone for the dates after last_known up to last.

    Learns from the dates from first to last_known; later trips change neither the
    forecasts nor the zones listed.
    """
    model = fit_demand(daily_demand(detail, first, last_known))
    ahead = F.explode(F.sequence(F.lit(last_known + dt.timedelta(days=1)), F.lit(last))).alias("pickup_date")
    asked = model.select(ZONE).distinct().select(ZONE, ahead).withColumn("weekday", F.dayofweek("pickup_date"))
    actual = (detail.where(F.col("pickup_date").between(last_known + dt.timedelta(days=1), last))
              .groupBy(ZONE, "pickup_date").agg(F.count(F.lit(1)).alias("actual_trips")))
    # A day of the week that was never seen gets the zone's mean over the others.
    mean = model.groupBy(ZONE).agg(F.avg("forecast_trips").alias("mean_trips"))
    return (asked.join(model, [ZONE, "weekday"], "left").join(mean, ZONE).join(actual, [ZONE, "pickup_date"], "left")
            .select(ZONE, "pickup_date", F.coalesce("forecast_trips", "mean_trips").alias("forecast_trips"),
                    F.coalesce("actual_trips", F.lit(0).cast("long")).alias("actual_trips")))

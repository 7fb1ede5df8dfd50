"""Dashboard reports over the summary layer (one row per pickup day and zone).

The summary is small (zones x days), so every report here is a cheap
aggregate; none reads the detail except weekday_hour_profile. Sums of money
are taken exactly: a mean times its trip count is turned back into cents
before summing, which recovers the zone's exact totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.aggregation import exact_sum
from tripmart.operators.lookup import with_zone_names


def slice_summary(summary: DataFrame, zones=None, start=None, end=None) -> DataFrame:
    """Summary rows of the chosen zones between start and end, both inclusive.

    With no zone set every zone passes (a NULL zone never matches a set); a
    missing start or end leaves that side open.
    """
    df = summary
    if zones is not None:
        df = df.where(F.col("pulocationid").isin(list(zones)))
    if start is not None:
        df = df.where(F.col("pickup_date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("pickup_date") <= F.lit(end).cast("date"))
    return df


def zone_volume(summary: DataFrame) -> DataFrame:
    """Trips per pickup zone over all days (NULL zone as its own row)."""
    return summary.groupBy("pulocationid").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))


def zone_volume_named(summary: DataFrame, zones: DataFrame) -> DataFrame:
    named = with_zone_names(zone_volume(summary), zones)
    return named.select("pulocationid", "zone_name", "borough", "trip_count")


def daily_trend(summary: DataFrame) -> DataFrame:
    """Trips per pickup day, in date order; days without trips are absent."""
    return (summary.groupBy("pickup_date").agg(F.sum("trip_count").cast("bigint").alias("trip_count"))
            .orderBy("pickup_date"))


def daily_revenue(summary: DataFrame) -> DataFrame:
    """Trips and total amount charged per pickup day."""
    return summary.groupBy("pickup_date").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        exact_sum("total_amount_sum").alias("total_amount_sum"))


def weekend_split(summary: DataFrame) -> DataFrame:
    """Weekdays against weekends: days with trips, trips and mean trips per day."""
    daily = summary.groupBy("pickup_date").agg(F.sum("trip_count").alias("trips"))
    kind = F.when(F.dayofweek("pickup_date").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    return (daily.groupBy(kind.alias("day_type"))
            .agg(F.count(F.lit(1)).alias("days"), F.sum("trips").cast("bigint").alias("trips"))
            .withColumn("avg_daily_trips", F.try_divide(F.col("trips").cast("double"), F.col("days"))))


def _weighted_mean(avg_col: str) -> F.Column:
    # Over days whose mean is known: sum(mean * trips) / sum(trips), with the
    # products turned back into exact amounts before they are added.
    known = F.col(avg_col).isNotNull()
    weighted = exact_sum(F.when(known, F.col(avg_col) * F.col("trip_count")))
    trips = F.sum(F.when(known, F.col("trip_count")))
    return F.try_divide(weighted, trips)


def zone_fare_tip(summary: DataFrame) -> DataFrame:
    """Per zone: trips and trip-weighted mean fare and tip (the scatter-plot points)."""
    return summary.groupBy("pulocationid").agg(
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        _weighted_mean("avg_fare_amount").alias("avg_fare_amount"),
        _weighted_mean("avg_tip_amount").alias("avg_tip_amount"))


def fare_tip_correlation(points: DataFrame, digits: int = 6) -> DataFrame:
    """Sample Pearson r between zone mean fare and mean tip, over complete points.

    NULL when fewer than two points remain or either coordinate is constant.
    """
    usable = points.where(F.col("pulocationid").isNotNull()
                          & F.col("avg_fare_amount").isNotNull()
                          & F.col("avg_tip_amount").isNotNull())
    x, y = F.col("avg_fare_amount"), F.col("avg_tip_amount")
    stats = usable.agg(F.count(F.lit(1)).alias("points"), F.covar_samp(x, y).alias("cov"),
                       F.stddev_samp(x).alias("sx"), F.stddev_samp(y).alias("sy"))
    r = F.when((F.col("points") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0),
               F.round(F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")), digits))
    return stats.select("points", r.cast("double").alias("r"))


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    # orderBy + limit plans a per-task top-k and a merge of at most k rows per
    # task; the rank is numbered over those k rows only.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_zones(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest zones by trips, NULL zone left out, ties by lower zone id."""
    volume = zone_volume(summary).where(F.col("pulocationid").isNotNull())
    ranked = _ranked(volume, [F.desc("trip_count"), F.asc("pulocationid")], k)
    return ranked.select("rank", "pulocationid", "trip_count")


def top_zones_named(summary: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    named = with_zone_names(top_zones(summary, k), zones)
    return named.select("rank", "pulocationid", "zone_name", "borough", "trip_count").orderBy("rank")


def high_value_zones(summary: DataFrame, k: int = 10, min_trips: int = 1) -> DataFrame:
    """Zones ranked by mean fare plus mean tip, ties by lower zone id."""
    points = zone_fare_tip(summary).where(
        F.col("pulocationid").isNotNull() & (F.col("trip_count") >= min_trips)
        & F.col("avg_fare_amount").isNotNull() & F.col("avg_tip_amount").isNotNull())
    scored = points.withColumn("value_score", F.col("avg_fare_amount") + F.col("avg_tip_amount"))
    ranked = _ranked(scored, [F.desc("value_score"), F.asc("pulocationid")], k)
    return ranked.select("rank", "pulocationid", "trip_count", "avg_fare_amount",
                         "avg_tip_amount", "value_score")


def selected_zones_trend(summary: DataFrame, zones) -> DataFrame:
    """Daily trips summed over the chosen zones, in date order."""
    return daily_trend(slice_summary(summary, zones=zones))


def zone_lookup(summary: DataFrame, zones: DataFrame) -> DataFrame:
    """Every summary row with its zone's name and borough (NULL when unknown)."""
    return with_zone_names(summary, zones)


def weekday_hour_profile(detail: DataFrame) -> DataFrame:
    """Trips and mean fare per weekday and pickup hour."""
    return detail.groupBy("pickup_weekday", "pickup_hour").agg(
        F.count(F.lit(1)).alias("trips"),
        F.try_divide(exact_sum("fare_amount"),
                     F.count("fare_amount")).alias("avg_fare_amount"))


def payment_mix_by_zone(detail: DataFrame) -> DataFrame:
    """Per pickup zone and payment type: trips, fare and tip totals, the zone's
    share of trips paid that way, and tips as a share of fares.

    Cash tips are not recorded, so a zone paying mostly cash shows a low mean
    tip; this report tells such zones apart from zones that tip little.
    """
    per_type = detail.groupBy("pulocationid", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        exact_sum("fare_amount").alias("_fare"),
        exact_sum("tip_amount").alias("_tip"))
    # Each window partition holds one zone's few payment types.
    zone_trips = F.sum("trips").over(Window.partitionBy("pulocationid")).alias("_zone_trips")
    return per_type.select("*", zone_trips).select(
        "pulocationid", "payment_type", "trips",
        F.col("_fare").cast("double").alias("fare_total"),
        F.col("_tip").cast("double").alias("tip_total"),
        F.try_divide(F.col("trips").cast("double"), F.col("_zone_trips")).alias("trip_share"),
        F.try_divide(F.col("_tip").cast("double"), F.col("_fare").cast("double")).alias("tip_to_fare"))

"""Dashboard report jobs over the summary (and the detail for the weekday-hour grid)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs.inputs import trips, zones
from tripmart.jobs.sql import STRICT_DETAIL_SQL, over_summary
from tripmart.operators import fares, forecast, reports, traffic
from tripmart.operators.aggregation import trip_summary, zone_day_stats
from tripmart.operators.cleaning import build_detail

_FOCUS = (132, 138, 161)

ZONE_VOLUME_SQL = over_summary(
    "SELECT pulocationid, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM summary GROUP BY 1")
ZONE_VOLUME_NAMED_SQL = over_summary("""
SELECT v.pulocationid, z.zone_name, z.borough, v.trip_count
FROM (SELECT pulocationid, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM summary GROUP BY 1) v
LEFT JOIN taxi_zones z ON z.location_id = v.pulocationid""")
ZONE_NAME_LOOKUP_SQL = over_summary("""
SELECT s.*, z.zone_name, z.borough FROM summary s
LEFT JOIN taxi_zones z ON z.location_id = s.pulocationid""")
ZONE_DRILLDOWN_SQL = over_summary("""
SELECT * FROM summary WHERE pulocationid IN (132, 138, 161)
  AND pickup_date BETWEEN DATE '2025-01-06' AND DATE '2025-01-12'""")
DAILY_TREND_SQL = over_summary(
    "SELECT pickup_date, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM summary GROUP BY 1 ORDER BY 1")
DAILY_REVENUE_SQL = over_summary("""
SELECT pickup_date, CAST(sum(trip_count) AS BIGINT) AS trip_count,
       CAST(sum(CAST(total_amount_sum AS DECIMAL(18,2))) AS DOUBLE) AS total_amount_sum
FROM summary GROUP BY 1""")
WEEKEND_SPLIT_SQL = over_summary("""
SELECT CASE WHEN dayofweek(pickup_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(count(*) AS BIGINT) AS days, CAST(sum(t) AS BIGINT) AS trips, sum(t) / count(*) AS avg_daily_trips
FROM (SELECT pickup_date, sum(trip_count) AS t FROM summary GROUP BY 1) d GROUP BY 1""")
# In a run of trips at most five minutes apart, every two neighbours can share.
SHARED_RIDE_POTENTIAL_SQL = f"""
WITH t AS (SELECT pulocationid, dolocationid, tpep_pickup_datetime AS ts,
                  lag(tpep_pickup_datetime) OVER (PARTITION BY pulocationid, dolocationid ORDER BY tpep_pickup_datetime) AS prior
           FROM ({STRICT_DETAIL_SQL}) d WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL),
r AS (SELECT *, sum(CASE WHEN ts <= prior + INTERVAL 5 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY pulocationid, dolocationid ORDER BY ts) AS run FROM t),
n AS (SELECT pulocationid, dolocationid, count(*) AS trips FROM r GROUP BY pulocationid, dolocationid, run)
SELECT pulocationid, dolocationid, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips // 2) AS BIGINT) AS shared_pairs,
       sum(trips // 2) / sum(trips) AS saved_share
FROM n GROUP BY 1, 2"""
# Each end of a trip counts at its own time; a trip under way has started and not ended.
PEAK_TRIPS_IN_PROGRESS_SQL = f"""
WITH t AS (SELECT tpep_pickup_datetime AS s, tpep_dropoff_datetime AS e FROM ({STRICT_DETAIL_SQL}) d
           WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
ends AS (SELECT s AS ts, 1 AS started, 1 AS change FROM t UNION ALL SELECT e, 0, -1 FROM t),
moments AS (SELECT ts, sum(started) AS started, sum(sum(change)) OVER (ORDER BY ts) AS n FROM ends GROUP BY ts)
SELECT CAST(ts AS DATE) AS pickup_date, CAST(hour(ts) AS INTEGER) AS pickup_hour, CAST(max(n) AS BIGINT) AS peak_trips,
       arg_min(ts, (-n, ts)) AS peak_at
FROM moments WHERE started > 0 GROUP BY 1, 2"""
ZONE_PAIR_FLOWS_SQL = f"""
SELECT pulocationid, dolocationid, CAST(count(*) AS BIGINT) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pulocationid) AS pickup_share,
       median(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime))
         FILTER (tpep_dropoff_datetime > tpep_pickup_datetime) / 60 AS median_minutes,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_fare_amount
FROM ({STRICT_DETAIL_SQL}) d GROUP BY 1, 2"""
ZONE_BALANCE_BY_HOUR_SQL = f"""
WITH d AS ({STRICT_DETAIL_SQL}),
ends AS (SELECT pulocationid AS location_id, hour(tpep_pickup_datetime) AS h, 1 AS p FROM d
         UNION ALL SELECT dolocationid, hour(tpep_dropoff_datetime), 0 FROM d)
SELECT location_id, CAST(h AS INTEGER) AS hour, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(1 - p) AS BIGINT) AS dropoffs,
       CAST(sum(1 - 2 * p) AS BIGINT) AS net
FROM ends WHERE location_id IS NOT NULL GROUP BY 1, 2"""
_POINTS = """
SELECT pulocationid, CAST(sum(trip_count) AS BIGINT) AS trip_count,
  CAST(sum(CASE WHEN avg_fare_amount IS NOT NULL THEN CAST(avg_fare_amount * trip_count AS DECIMAL(18,2)) END) AS DOUBLE)
    / sum(CASE WHEN avg_fare_amount IS NOT NULL THEN trip_count END) AS avg_fare_amount,
  CAST(sum(CASE WHEN avg_tip_amount IS NOT NULL THEN CAST(avg_tip_amount * trip_count AS DECIMAL(18,2)) END) AS DOUBLE)
    / sum(CASE WHEN avg_tip_amount IS NOT NULL THEN trip_count END) AS avg_tip_amount
FROM summary GROUP BY 1"""
ZONE_FARE_TIP_SQL = over_summary(_POINTS)
FARE_TIP_CORRELATION_SQL = over_summary(f"""
SELECT CAST(count(*) AS BIGINT) AS points,
  CASE WHEN count(*) >= 2 AND stddev_samp(avg_fare_amount) > 0 AND stddev_samp(avg_tip_amount) > 0
       THEN round(covar_samp(avg_fare_amount, avg_tip_amount)
                  / (stddev_samp(avg_fare_amount) * stddev_samp(avg_tip_amount)), 6) END AS r
FROM ({_POINTS}) p
WHERE pulocationid IS NOT NULL AND avg_fare_amount IS NOT NULL AND avg_tip_amount IS NOT NULL""")
TOP_ZONES_SQL = over_summary("""
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, pulocationid) AS INTEGER) AS rank,
       pulocationid, trip_count
FROM (SELECT pulocationid, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM summary
      WHERE pulocationid IS NOT NULL GROUP BY 1) v
ORDER BY rank LIMIT 10""")
TOP_ZONES_NAMED_SQL = f"""
SELECT t.rank, t.pulocationid, z.zone_name, z.borough, t.trip_count
FROM ({TOP_ZONES_SQL}) t LEFT JOIN taxi_zones z ON z.location_id = t.pulocationid
ORDER BY t.rank"""
HIGH_VALUE_ZONES_SQL = over_summary(f"""
SELECT CAST(row_number() OVER (ORDER BY avg_fare_amount + avg_tip_amount DESC, pulocationid) AS INTEGER) AS rank,
       pulocationid, trip_count, avg_fare_amount, avg_tip_amount,
       avg_fare_amount + avg_tip_amount AS value_score
FROM ({_POINTS}) p
WHERE pulocationid IS NOT NULL AND trip_count >= 1
  AND avg_fare_amount IS NOT NULL AND avg_tip_amount IS NOT NULL
ORDER BY rank LIMIT 10""")
SELECTED_ZONES_TREND_SQL = over_summary("""
SELECT pickup_date, CAST(sum(trip_count) AS BIGINT) AS trip_count FROM summary
WHERE pulocationid IN (132, 138, 161) GROUP BY 1 ORDER BY 1""")
PAYMENT_MIX_BY_ZONE_SQL = f"""
WITH t AS (
  SELECT pulocationid, payment_type, count(*) AS trips,
         sum(CAST(fare_amount AS DECIMAL(18,2))) AS fare, sum(CAST(tip_amount AS DECIMAL(18,2))) AS tip
  FROM ({STRICT_DETAIL_SQL}) d GROUP BY 1, 2)
SELECT pulocationid, payment_type, CAST(trips AS BIGINT) AS trips, CAST(fare AS DOUBLE) AS fare_total,
       CAST(tip AS DOUBLE) AS tip_total,
       trips / sum(trips) OVER (PARTITION BY pulocationid) AS trip_share,
       CASE WHEN fare <> 0 THEN CAST(tip AS DOUBLE) / CAST(fare AS DOUBLE) END AS tip_to_fare
FROM t"""
WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT pickup_weekday, pickup_hour, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) / count(fare_amount) AS avg_fare_amount
FROM ({STRICT_DETAIL_SQL}) d GROUP BY 1, 2"""


def summary_of(spark: SparkSession, folder: str) -> DataFrame:
    """The summary layer of taxi_trips, computed in one aggregation (nothing stored)."""
    return trip_summary(zone_day_stats(build_detail(trips(spark, folder), "strict")))


def zone_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every summary row with its pickup zone's name and borough; unknown and NULL zones keep their row."""
    return reports.zone_lookup(summary_of(spark, folder), zones(spark, folder))


def zone_drilldown(spark: SparkSession, folder: str, zone_ids=_FOCUS,
                   start: dt.date = dt.date(2025, 1, 6), end: dt.date = dt.date(2025, 1, 12)) -> DataFrame:
    """Summary rows of the chosen zones within an inclusive date range (the dashboard's linked filter)."""
    return reports.slice_summary(summary_of(spark, folder), zone_ids, start, end)


def zone_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup zone over all days: the data behind the zone map."""
    return reports.zone_volume(summary_of(spark, folder))


def zone_volume_named(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup zone with zone name and borough, as exported for the map."""
    return reports.zone_volume_named(summary_of(spark, folder), zones(spark, folder))


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup day in date order: the daily trend line."""
    return reports.daily_trend(summary_of(spark, folder))


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and total amount charged per pickup day."""
    return reports.daily_revenue(summary_of(spark, folder))


def weekend_split(spark: SparkSession, folder: str) -> DataFrame:
    """Weekdays against weekends: days with trips, trips and mean trips per day."""
    return reports.weekend_split(summary_of(spark, folder))


def zone_fare_tip(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone: trips and trip-weighted mean fare and tip, the fare-against-tip scatter points."""
    return reports.zone_fare_tip(summary_of(spark, folder))


def fare_tip_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation between zone mean fare and zone mean tip across the scatter points."""
    return reports.fare_tip_correlation(reports.zone_fare_tip(summary_of(spark, folder)))


def top_zones(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The busiest pickup zones by trips, ranked (ties by lower zone id)."""
    return reports.top_zones(summary_of(spark, folder), k)


def top_zones_named(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The busiest pickup zones with name and borough, as in the ranking bar chart."""
    return reports.top_zones_named(summary_of(spark, folder), zones(spark, folder), k)


def high_value_zones(spark: SparkSession, folder: str, k: int = 10, min_trips: int = 1) -> DataFrame:
    """Zones ranked by mean fare plus mean tip, the high-value zones of the scatter plot."""
    return reports.high_value_zones(summary_of(spark, folder), k, min_trips)


def selected_zones_trend(spark: SparkSession, folder: str, zone_ids=_FOCUS) -> DataFrame:
    """Daily trips summed over the chosen zones: the trend line after clicking zones."""
    return reports.selected_zones_trend(summary_of(spark, folder), zone_ids)


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean fare per weekday name and pickup hour, from the detail."""
    return reports.weekday_hour_profile(build_detail(trips(spark, folder), "strict"))


def payment_mix_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and payment type: trips, fare and tip totals, trip share and tips as a share of fares."""
    return reports.payment_mix_by_zone(build_detail(trips(spark, folder), "strict"))


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the most trips under way at once and when: the fleet that is needed."""
    return traffic.peak_trips_in_progress(build_detail(trips(spark, folder), "strict"))


def zone_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Where trips go: per pickup and drop-off zone, trips, share, median minutes and mean fare."""
    return traffic.zone_pair_flows(build_detail(trips(spark, folder), "strict"))


def zone_balance_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals against departures per zone and hour of day: where empty cabs gather or run short."""
    return traffic.zone_balance_by_hour(build_detail(trips(spark, folder), "strict"))


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips per zone for the last week of January, forecast from the days before."""
    first, last_known, last = dt.date(2025, 1, 1), dt.date(2025, 1, 24), dt.date(2025, 1, 31)
    return forecast.forecast_demand(build_detail(trips(spark, folder), "strict"), first, last_known, last)


def shared_ride_potential(spark: SparkSession, folder: str) -> DataFrame:
    """Per pickup and drop-off zone, how many trips shared cabs could save at most."""
    return traffic.shared_ride_potential(build_detail(trips(spark, folder), "strict"))


def fare_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Trips of the last week of January and later against the fares that earlier trips let expect."""
    return fares.fare_audit(build_detail(trips(spark, folder), "strict"), dt.date(2025, 1, 24))

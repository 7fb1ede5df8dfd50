"""Jobs that apply one cleaning or aggregation step to taxi_trips, in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.inputs import trips
from tripmart.jobs.sql import (
    BASIC_DETAIL_SQL, STRICT_DETAIL_SQL, SUMMARY_SQL, ZONE_DAY_SQL, zone_day_sql,
)
from tripmart.operators import aggregation, cleaning
from tripmart.operators.aggregation import partial_aggregate, total, zone_day_stats
from tripmart.operators.cleaning import add_time_dimensions, build_detail, clean_trips
from tripmart.schemas import TRIP_COLUMNS

_COLS = ", ".join(TRIP_COLUMNS)
_NARROWED = _COLS.replace("passenger_count,", "TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count,").replace(
    "ratecodeid,", "TRY_CAST(trunc(ratecodeid) AS INTEGER) AS ratecodeid,")

NARROW_CODES_SQL = f"SELECT {_NARROWED} FROM taxi_trips"
CLEAN_STRICT_SQL = f"SELECT {_COLS} FROM ({STRICT_DETAIL_SQL.replace('TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count', 'passenger_count').replace('TRY_CAST(trunc(ratecodeid) AS INTEGER) AS ratecodeid', 'ratecodeid')}) d"
CLEAN_BASIC_SQL = f"SELECT {_COLS} FROM ({BASIC_DETAIL_SQL}) d"
TIME_DIMS_NAMED_SQL = f"""
SELECT {_COLS}, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       dayname(tpep_pickup_datetime) AS pickup_weekday
FROM taxi_trips
"""
TIME_DIMS_NUMBERED_SQL = f"""
SELECT {_COLS}, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS VARCHAR) AS pickup_weekday
FROM taxi_trips
"""
ZONE_DAY_FROM_BASIC_SQL = zone_day_sql(BASIC_DETAIL_SQL)
ZONE_DAY_PLAIN_SQL = zone_day_sql(STRICT_DETAIL_SQL, divisor="non_null")
ZONE_DAY_SALTED_SQL = ZONE_DAY_SQL
TRIP_SUMMARY_SQL = SUMMARY_SQL
ZONE_DAY_HOT_SALTED_SQL = ZONE_DAY_SQL
SALTED_PARTIALS_SQL = f"""
WITH detail AS ({STRICT_DETAIL_SQL})
SELECT pulocationid, pickup_date, CAST(dolocationid % 10 AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS partial_count,
       CAST(sum(CAST(fare_amount AS DECIMAL(18,2))) AS DOUBLE) AS partial_fare_sum,
       CAST(sum(CAST(tip_amount AS DECIMAL(18,2))) AS DOUBLE) AS partial_tip_sum,
       CAST(sum(CAST(trip_distance AS DECIMAL(18,2))) AS DOUBLE) AS partial_distance_sum,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS partial_total_sum,
       CAST(count(tip_amount) AS BIGINT) AS partial_tip_count
FROM detail GROUP BY pulocationid, pickup_date, CAST(dolocationid % 10 AS INTEGER)
"""
SALT_KEY_ROUNDTRIP_SQL = f"""
SELECT pulocationid, CAST(count(*) AS BIGINT) AS trip_count
FROM ({STRICT_DETAIL_SQL}) d GROUP BY pulocationid
"""


def strict_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The strict detail rows of taxi_trips, computed in memory."""
    return build_detail(trips(spark, folder), "strict")


def narrow_codes(spark: SparkSession, folder: str) -> DataFrame:
    """passenger_count and ratecodeid narrowed to INT toward zero; nothing dropped."""
    return cleaning.narrow_codes(trips(spark, folder))


def clean_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Trips passing the strict rule, raw types unchanged."""
    return clean_trips(trips(spark, folder), "strict")


def clean_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Trips narrowed, then passing the basic rule."""
    return clean_trips(trips(spark, folder), "basic")


def time_dims_named(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with pickup date, hour and English weekday name."""
    return add_time_dimensions(trips(spark, folder), weekday="name")


def time_dims_numbered(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with pickup date, hour and weekday number as text (Sunday '1')."""
    return add_time_dimensions(trips(spark, folder), weekday="number")


def zone_day_from_basic(spark: SparkSession, folder: str) -> DataFrame:
    """Zone-day aggregate of the basic-profile detail, averages over all rows."""
    return zone_day_stats(build_detail(trips(spark, folder), "basic"))


def zone_day_plain(spark: SparkSession, folder: str) -> DataFrame:
    """One-stage zone-day aggregate with averages over non-NULL values."""
    return zone_day_stats(strict_detail(spark, folder), avg_over="non_null")


def zone_day_salted(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """Two-stage zone-day aggregate over salted keys; equal to the stored table."""
    return zone_day_stats(strict_detail(spark, folder), salt_buckets=buckets)


def salted_partials(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """First-stage partials per zone, day and bucket, the bucket from the drop-off zone."""
    detail = strict_detail(spark, folder).withColumn(
        "bucket", F.pmod(F.col("dolocationid"), F.lit(buckets)).cast("int"))
    cols = ["fare_amount", "tip_amount", "trip_distance", "total_amount"]
    parts = partial_aggregate(detail, ["pulocationid", "pickup_date"], cols, "bucket")
    short = {"fare_amount": "fare", "tip_amount": "tip", "trip_distance": "distance",
             "total_amount": "total"}
    return parts.select(
        "pulocationid", "pickup_date", "bucket", "partial_count",
        *[total(F.col(f"partial_{c}_exact"), F.col(f"partial_{c}_rest")).alias(f"partial_{s}_sum") for c, s in short.items()],
        F.col("partial_tip_amount_count").alias("partial_tip_count"))


def salt_key_roundtrip(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """Pack zone and a random bucket into a text key, unpack it, count trips per zone."""
    detail = strict_detail(spark, folder)
    bucket = F.floor(F.rand() * buckets).cast("bigint").cast("string")
    salted = detail.select(F.concat(F.col("pulocationid").cast("string"), F.lit("_"), bucket)
                           .alias("salted_key"))
    zone = F.get(F.split(F.col("salted_key"), "_"), 0).try_cast("int")
    partial = salted.groupBy("salted_key").agg(F.count(F.lit(1)).alias("n"))
    return partial.groupBy(zone.alias("pulocationid")).agg(
        F.sum("n").cast("bigint").alias("trip_count"))


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Zone-day rows projected into the summary layout."""
    return aggregation.trip_summary(zone_day_stats(strict_detail(spark, folder)))


def zone_day_hot_salted(spark: SparkSession, folder: str, threshold: float = 0.05,
                        buckets: int = 10) -> DataFrame:
    """Zone-day aggregate that salts only the hot zones; equal to the stored table.

    A first cheap pass finds the zones holding at least `threshold` of the
    trips (at most 1/threshold of them); only their rows are spread.
    """
    from tripmart.operators.quality import hot_keys

    detail = strict_detail(spark, folder)
    hot = [r[0] for r in hot_keys(detail, "pulocationid", threshold).collect()]
    return aggregation.zone_day_stats_hot_salted(detail, hot, buckets)

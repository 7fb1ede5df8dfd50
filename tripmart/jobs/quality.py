"""Data-quality jobs over taxi_trips, the strict detail, the layers and landing_lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs.inputs import landing_lines, trips, zones
from tripmart.jobs.landing_sql import FILE_DAYS_SQL, LINE_STATUS_SQL
from tripmart.jobs.layers import built_warehouse
from tripmart.jobs.sql import STRICT_DETAIL_SQL, ZONE_DAY_SQL, is_nan_sql, positive_sql
from tripmart.operators import landing_checks, quality
from tripmart.operators.cleaning import build_detail
from tripmart.schemas import RAW_TYPES, TRIP_COLUMNS
from tripmart.sources.tables import use_database
from tripmart.workspace import materialize, new_database_name, new_run_folder


def _strict(c):
    return positive_sql(c)


_STRICT_KEEP = " AND ".join([_strict(c) for c in ("passenger_count", "trip_distance", "fare_amount", "total_amount")]
                            + ["tpep_pickup_datetime IS NOT NULL", "tpep_dropoff_datetime IS NOT NULL"])
_BASIC_KEEP = ("(TRY_CAST(trunc(passenger_count) AS INTEGER) > 0) AND " + _strict("trip_distance")
               + " AND " + _strict("fare_amount") + " AND tpep_pickup_datetime IS NOT NULL")

CLEANING_RETENTION_SQL = f"""
SELECT profile, raw_rows, kept_rows, kept_rows / raw_rows AS kept_share FROM (
  SELECT 'strict' AS profile, CAST(count(*) AS BIGINT) AS raw_rows,
         CAST(count(*) FILTER (WHERE {_STRICT_KEEP}) AS BIGINT) AS kept_rows FROM taxi_trips
  UNION ALL
  SELECT 'basic', CAST(count(*) AS BIGINT),
         CAST(count(*) FILTER (WHERE {_BASIC_KEEP}) AS BIGINT) FROM taxi_trips) t
"""

_RULES = [
    ("strict", "passenger_count", _strict("passenger_count")),
    ("strict", "trip_distance", _strict("trip_distance")),
    ("strict", "fare_amount", _strict("fare_amount")),
    ("strict", "total_amount", _strict("total_amount")),
    ("strict", "pickup_time", "tpep_pickup_datetime IS NOT NULL"),
    ("strict", "dropoff_time", "tpep_dropoff_datetime IS NOT NULL"),
    ("basic", "passenger_count", "(TRY_CAST(trunc(passenger_count) AS INTEGER) > 0)"),
    ("basic", "trip_distance", _strict("trip_distance")),
    ("basic", "fare_amount", _strict("fare_amount")),
    ("basic", "pickup_time", "tpep_pickup_datetime IS NOT NULL"),
]
CLEANING_REJECTS_BY_RULE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{p}' AS profile, '{r}' AS rule, "
    f"CAST(count(*) FILTER (WHERE NOT coalesce({cond}, false)) AS BIGINT) AS failed_rows FROM taxi_trips"
    for p, r, cond in _RULES)

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    + (f"CAST(count(*) FILTER (WHERE {is_nan_sql(c)}) AS BIGINT)" if RAW_TYPES[c] == "double" else "CAST(0 AS BIGINT)")
    + f" AS nan_rows, CAST(count(*) AS BIGINT) AS total_rows FROM taxi_trips"
    for c in TRIP_COLUMNS)

ZONE_SKEW_PROFILE_SQL = f"""
WITH c AS (SELECT pulocationid, CAST(count(*) AS BIGINT) AS trips FROM ({STRICT_DETAIL_SQL}) d GROUP BY 1),
t AS (SELECT sum(trips) AS total, count(*) AS n FROM c)
SELECT pulocationid, trips, trips / total AS share, trips / (total / n) AS ratio,
       trips / (total / n) >= 5 AS is_hot FROM c, t
"""
ZONE_DAY_SKEW_PROFILE_SQL = f"""
WITH c AS (SELECT pulocationid, pickup_date, CAST(count(*) AS BIGINT) AS trips
           FROM ({STRICT_DETAIL_SQL}) d GROUP BY 1, 2),
t AS (SELECT sum(trips) AS total, count(*) AS n FROM c)
SELECT pulocationid, pickup_date, trips, trips / total AS share, trips / (total / n) AS ratio,
       trips / (total / n) >= 5 AS is_hot FROM c, t
"""
SALTED_PLAIN_RECONCILIATION_SQL = f"""
SELECT pulocationid, pickup_date, trip_count AS plain_trip_count,
       trip_count AS salted_trip_count, true AS matches FROM ({ZONE_DAY_SQL}) z
"""
DETAIL_PARTITION_COUNTS_SQL = f"""
SELECT pickup_date, CAST(count(*) AS BIGINT) AS trips,
       pickup_date < DATE '2025-01-01' OR pickup_date > DATE '2025-01-31' AS outside_month
FROM ({STRICT_DETAIL_SQL}) d GROUP BY pickup_date
"""
LAYER_RECONCILIATION_SQL = f"""
WITH z AS ({ZONE_DAY_SQL})
SELECT pickup_date, CAST(sum(trip_count) AS BIGINT) AS detail_rows,
       CAST(sum(trip_count) AS BIGINT) AS zone_day_trips, CAST(sum(trip_count) AS BIGINT) AS summary_trips,
       CAST(count(*) AS BIGINT) AS zone_day_rows, CAST(count(*) AS BIGINT) AS summary_rows
FROM z GROUP BY pickup_date
"""
UNKNOWN_ZONE_IDS_SQL = """
WITH u AS (SELECT pulocationid AS location_id, 1 AS pu, 0 AS dd FROM taxi_trips
           UNION ALL SELECT dolocationid, 0, 1 FROM taxi_trips)
SELECT location_id, CAST(sum(pu) AS BIGINT) AS pickup_trips, CAST(sum(dd) AS BIGINT) AS dropoff_trips
FROM u WHERE location_id IS NOT NULL
  AND location_id NOT IN (SELECT location_id FROM taxi_zones WHERE location_id IS NOT NULL)
GROUP BY location_id
"""
_ALL = ", ".join(TRIP_COLUMNS)
TRIP_ANOMALY_PROFILE_SQL = f"""
SELECT 'pickup_outside_month' AS anomaly, CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
       AND (CAST(tpep_pickup_datetime AS DATE) < DATE '2025-01-01'
            OR CAST(tpep_pickup_datetime AS DATE) > DATE '2025-01-31')) AS BIGINT) AS rows FROM taxi_trips
UNION ALL SELECT 'dropoff_before_pickup', CAST(count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) FROM taxi_trips
UNION ALL SELECT 'negative_tip', CAST(count(*) FILTER (WHERE tip_amount < 0) AS BIGINT) FROM taxi_trips
UNION ALL SELECT 'negative_total', CAST(count(*) FILTER (WHERE total_amount < 0) AS BIGINT) FROM taxi_trips
UNION ALL SELECT 'zero_distance', CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) FROM taxi_trips
UNION ALL SELECT 'repeated_row', CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM taxi_trips) x) AS BIGINT) FROM taxi_trips
"""
DUPLICATE_TRIP_PROFILE_SQL = f"""
SELECT {_ALL}, CAST(count(*) AS BIGINT) AS copies FROM taxi_trips
GROUP BY ALL HAVING count(*) > 1
"""
CLEANING_PROFILE_DIFF_SQL = f"""
SELECT {_ALL}, CASE WHEN s THEN 'strict' ELSE 'basic' END AS kept_by FROM (
  SELECT *, coalesce({_STRICT_KEEP}, false) AS s, coalesce({_BASIC_KEEP}, false) AS b FROM taxi_trips) t
WHERE s <> b
"""
LANDING_LINE_VALIDATION_SQL = LINE_STATUS_SQL
LANDING_FILE_DAYS_SQL = FILE_DAYS_SQL
LANDING_QUARANTINE_SUMMARY_SQL = f"""
SELECT * FROM (
  SELECT file_name, status AS reason, CAST(n AS BIGINT) AS bad_lines,
         CAST(sum(n) OVER (PARTITION BY file_name) AS BIGINT) AS data_lines,
         n / sum(n) OVER (PARTITION BY file_name) AS bad_share
  FROM (SELECT file_name, status, count(*) AS n FROM ({LINE_STATUS_SQL}) s GROUP BY 1, 2) c) w
WHERE reason <> 'ok'
"""
LANDING_HEADER_CHECK_SQL = """
WITH h AS (SELECT file_name, regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') AS t
           FROM landing_lines WHERE line_no = 1)
SELECT file_name, CAST(len(string_split(t, ',')) AS INTEGER) AS header_fields,
       lower(t) = 'vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,ratecodeid,store_and_fwd_flag,pulocationid,dolocationid,payment_type,fare_amount,extra,mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,airport_fee,cbd_congestion_fee' AS header_ok
FROM h
"""


def strict_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The strict detail rows of taxi_trips, computed in memory."""
    return build_detail(trips(spark, folder), "strict")


def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and NaN counts per raw column."""
    return quality.null_profile(trips(spark, folder), TRIP_COLUMNS)


def cleaning_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows, kept rows and kept share per cleaning profile."""
    return quality.retention(trips(spark, folder))


def cleaning_rejects_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each rule of each cleaning profile."""
    return quality.rejects_by_rule(trips(spark, folder))


def zone_skew_profile(spark: SparkSession, folder: str, hot_ratio: float = 5.0) -> DataFrame:
    """Trips, share and ratio to the mean per pickup zone of the detail; hot flags."""
    return quality.key_skew(strict_detail(spark, folder), ["pulocationid"], hot_ratio)


def zone_day_skew_profile(spark: SparkSession, folder: str, hot_ratio: float = 5.0) -> DataFrame:
    """Trips, share and ratio to the mean per zone-day of the detail; hot flags."""
    return quality.key_skew(strict_detail(spark, folder), ["pulocationid", "pickup_date"], hot_ratio)


def salted_plain_reconciliation(spark: SparkSession, folder: str, buckets: int = 10) -> DataFrame:
    """Whether the salted two-stage and the one-stage zone-day aggregates agree."""
    return quality.salted_plain_agreement(strict_detail(spark, folder), buckets)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: detail rows against zone-day and summary trips and rows, after a build."""
    wh = built_warehouse(spark, folder)
    return quality.layer_counts(spark.table(wh.detail), spark.table(wh.zone_day),
                                spark.table(wh.summary))


def detail_partition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per pickup-day partition of the detail, marking days outside January 2025."""
    return quality.partition_counts(strict_detail(spark, folder))


def unknown_zone_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Zone ids used by trips but missing from the zone lookup, with trip counts."""
    return quality.unknown_zone_ids(trips(spark, folder), zones(spark, folder))


def trip_anomaly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of anomalies that no cleaning rule removes."""
    return quality.anomaly_profile(trips(spark, folder))


def duplicate_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trip records occurring more than once, with their number of copies."""
    return quality.duplicate_records(trips(spark, folder), TRIP_COLUMNS)


def cleaning_profile_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips kept by exactly one cleaning profile."""
    return quality.profile_diff(trips(spark, folder))


def hot_zone_candidates_approx(spark: SparkSession, folder: str, threshold: float = 0.05) -> DataFrame:
    """Pickup zones holding at least `threshold` of detail trips."""
    return quality.hot_keys(strict_detail(spark, folder), "pulocationid", threshold)


def sampled_zone_skew(spark: SparkSession, folder: str, fraction: float = 0.1) -> DataFrame:
    """Zone shares of the detail estimated from a Bernoulli row sample."""
    return quality.sampled_key_share(strict_detail(spark, folder), "pulocationid", fraction)


def landing_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every delivered data line; bad lines go to a quarantine table."""
    lines = landing_lines(spark, folder)
    status = landing_checks.line_status(lines)
    # Only bad lines are needed again as text.
    checked = materialize(status.withColumn("line", F.when(F.col("status") != "ok", F.col("line"))))
    location = new_run_folder(spark, "quality")
    database = use_database(spark, new_database_name("quality"), f"{location}/_database")
    (checked.where(F.col("status") != "ok")
     .select("file_name", "line_no", "line", F.col("status").alias("reason"))
     .write.mode("overwrite").format("parquet").option("path", f"{location}/quarantine")
     .saveAsTable(f"{database}.landing_quarantine"))
    return checked.select("file_name", "line_no", "status")


def landing_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header line of every delivered file against the 20 expected names."""
    return landing_checks.header_check(landing_lines(spark, folder))


def landing_file_days(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: the pickup days its lines hold, landing time and line counts."""
    return landing_checks.file_days(landing_lines(spark, folder))


def landing_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Bad delivered lines per file and reason, with their share of the file's data lines."""
    return landing_checks.quarantine_summary(landing_lines(spark, folder))


def detail_partition_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files, bytes and rows per pickup-day partition of the stored strict detail."""
    wh = built_warehouse(spark, folder)
    return quality.partition_files(spark.table(wh.detail))

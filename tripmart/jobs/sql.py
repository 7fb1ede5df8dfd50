"""Reference SQL shared by the jobs' own checks (DuckDB dialect).

Each constant is a query over the input tables taxi_trips, taxi_zones and
landing_lines. Money and distance are summed as DECIMAL(18,2) and turned back
into DOUBLE, as the Spark jobs do, so both give the same values.
"""



def positive_sql(c: str) -> str:
    """DuckDB test that a DOUBLE is > 0 and not NaN.

    NaN is spelled as 'neither finite nor infinite', because DuckDB's isnan()
    can answer false for NaN values read from Parquet.
    """
    return f"({c} > 0 AND (isfinite({c}) OR isinf({c})))"


def is_nan_sql(c: str) -> str:
    """DuckDB test that a DOUBLE is NaN."""
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


# Trips kept by the strict rule, narrowed, with named weekday: the detail layer.
STRICT_DETAIL_SQL = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       TRY_CAST(trunc(passenger_count) AS INTEGER) AS passenger_count, trip_distance,
       TRY_CAST(trunc(ratecodeid) AS INTEGER) AS ratecodeid, store_and_fwd_flag,
       pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       cbd_congestion_fee,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       dayname(tpep_pickup_datetime) AS pickup_weekday,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date
FROM taxi_trips
WHERE """ + " AND ".join(positive_sql(c) for c in
                           ("passenger_count", "trip_distance", "fare_amount", "total_amount")) + """
  AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
"""

# Trips narrowed first, then kept by the basic rule, with numbered weekday.
BASIC_DETAIL_SQL = """
SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pc AS passenger_count,
       trip_distance, rc AS ratecodeid, store_and_fwd_flag, pulocationid, dolocationid,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
       cbd_congestion_fee,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       CAST(dayofweek(tpep_pickup_datetime) + 1 AS VARCHAR) AS pickup_weekday,
       CAST(tpep_pickup_datetime AS DATE) AS pickup_date
FROM (SELECT *, TRY_CAST(trunc(passenger_count) AS INTEGER) AS pc,
             TRY_CAST(trunc(ratecodeid) AS INTEGER) AS rc FROM taxi_trips) t
WHERE pc > 0 AND """ + positive_sql("trip_distance") + " AND " + positive_sql("fare_amount") + """
  AND tpep_pickup_datetime IS NOT NULL
"""


def zone_day_sql(detail_sql: str, divisor: str = "rows") -> str:
    """Zone-day rows over a detail query; divisor 'rows' or 'non_null'."""
    def avg(c):
        by = "count(*)" if divisor == "rows" else f"count({c})"
        return f"CAST(sum(CAST({c} AS DECIMAL(18,2))) AS DOUBLE) / {by} AS avg_{c}"
    return f"""
WITH detail AS ({detail_sql})
SELECT pulocationid, CAST(count(*) AS BIGINT) AS trip_count,
       {avg('fare_amount')}, {avg('tip_amount')}, {avg('trip_distance')},
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) AS DOUBLE) AS total_amount_sum,
       pickup_date
FROM detail GROUP BY pulocationid, pickup_date
"""


# Zone-day rows of the strict detail, averages over all rows: the stored table.
ZONE_DAY_SQL = zone_day_sql(STRICT_DETAIL_SQL)

# The summary layer: zone-day rows, date first, without the mean distance.
SUMMARY_SQL = f"""
SELECT pickup_date, pulocationid, trip_count, avg_fare_amount, avg_tip_amount,
       total_amount_sum
FROM ({ZONE_DAY_SQL}) z
"""


def over_summary(body: str) -> str:
    """A query over the summary, available to the body as the relation 'summary'."""
    return f"WITH summary AS ({SUMMARY_SQL})\n{body}"

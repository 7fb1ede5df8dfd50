"""Column lists and schemas of the warehouse layers.

raw (ODS)      one delivered trip record, 20 columns
detail (DWD)   one cleaned trip with pickup date, hour and weekday, by pickup_date
zone_day (DWS) one row per pickup zone and day, by pickup_date
summary (ADS)  the zone-day rows, date first, without the mean distance
"""

from pyspark.sql.types import (
    DateType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampNTZType,
)

_TYPES = {"int": IntegerType, "bigint": LongType, "double": DoubleType, "string": StringType,
          "date": DateType, "timestamp_ntz": TimestampNTZType}

# The 20 trip columns of a delivery file, in file order, in lower case.
TRIP_COLUMNS = [
    "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    "cbd_congestion_fee",
]

PICKUP_TS = "tpep_pickup_datetime"
DROPOFF_TS = "tpep_dropoff_datetime"
PARTITION_COLUMN = "pickup_date"
ZONE = "pulocationid"
ZONE_DAY_KEYS = [ZONE, PARTITION_COLUMN]

_INT = "int"
_DOUBLE = "double"
_TS = "timestamp_ntz"
_RAW_TYPES = {
    "vendorid": _INT, "tpep_pickup_datetime": _TS, "tpep_dropoff_datetime": _TS,
    "passenger_count": _DOUBLE, "trip_distance": _DOUBLE, "ratecodeid": _DOUBLE,
    "store_and_fwd_flag": "string", "pulocationid": _INT, "dolocationid": _INT,
    "payment_type": _INT,
}
RAW_TYPES = {c: _RAW_TYPES.get(c, _DOUBLE) for c in TRIP_COLUMNS}

# Columns narrowed from DOUBLE to INT on the way into the detail layer.
NARROWED_COLUMNS = ["passenger_count", "ratecodeid"]

DETAIL_TYPES = dict(RAW_TYPES, passenger_count=_INT, ratecodeid=_INT)
DETAIL_TYPES.update(pickup_hour=_INT, pickup_weekday="string", pickup_date="date")


def ddl(types):
    """A DDL column list such as 'a INT, b DOUBLE' from an ordered name->type dict."""
    return ", ".join(f"{name} {kind}" for name, kind in types.items())


def struct(types) -> StructType:
    """A nullable StructType from an ordered name->type dict."""
    return StructType([StructField(name, _TYPES[kind](), True) for name, kind in types.items()])


RAW_TEXT_SCHEMA = struct({c: "string" for c in TRIP_COLUMNS})
RAW_SCHEMA = struct(RAW_TYPES)
# Typed raw rows kept by pickup day, with the delivered file each came from.
RAW_DAYS_TYPES = dict(RAW_TYPES, source_file="string", pickup_date="date")
RAW_DAYS_SCHEMA = struct(RAW_DAYS_TYPES)
# Which pickup days each delivered file holds, with its raw rows and those that cleaning keeps.
FILE_DAYS_TYPES = {"source_file": "string", "raw_rows": "bigint", "kept_rows": "bigint", "pickup_date": "date"}
FILE_DAYS_SCHEMA = struct(FILE_DAYS_TYPES)
DETAIL_SCHEMA = struct(DETAIL_TYPES)

ZONE_DAY_TYPES = {
    "pulocationid": _INT, "trip_count": "bigint", "avg_fare_amount": _DOUBLE,
    "avg_tip_amount": _DOUBLE, "avg_trip_distance": _DOUBLE, "total_amount_sum": _DOUBLE,
    "pickup_date": "date",
}
ZONE_DAY_SCHEMA = struct(ZONE_DAY_TYPES)

SUMMARY_TYPES = {
    "pickup_date": "date", "pulocationid": _INT, "trip_count": "bigint",
    "avg_fare_amount": _DOUBLE, "avg_tip_amount": _DOUBLE, "total_amount_sum": _DOUBLE,
}
SUMMARY_SCHEMA = struct(SUMMARY_TYPES)
SUMMARY_COLUMNS = list(SUMMARY_TYPES)

ZONES_TYPES = {"location_id": _INT, "borough": "string", "zone_name": "string",
               "service_zone": "string"}

"""Joining small lookup tables (zone names) onto large frames.

The lookup's key must be unique, so that no row is multiplied. Spark broadcasts
the lookup when its size in bytes allows it, and plans a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_lookup(lookup: DataFrame, key: str) -> DataFrame:
    """The lookup frame; raises on repeated keys."""
    stats = lookup.agg(F.count_distinct(key).alias("keys"), F.count(key).alias("non_null")).first()
    if stats["keys"] != stats["non_null"]:
        raise ValueError(f"lookup key {key} is not unique")
    return lookup


def with_zone_names(df: DataFrame, zones: DataFrame, on: str = "pulocationid",
                    columns=("zone_name", "borough"), key: str = "location_id") -> DataFrame:
    """Left-join zone attributes; unknown and NULL zones keep their row with NULLs."""
    side = zones.select(F.col(key).alias("_zone_key"), *columns)
    side = checked_lookup(side, "_zone_key")
    joined = df.join(side, df[on] == side["_zone_key"], "left")
    return joined.drop("_zone_key")

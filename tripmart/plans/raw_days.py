"""The typed raw rows kept by pickup day, and which days each delivered file holds.

raw_days   every typed raw row with its delivered file, Parquet by pickup_date
file_days  one row per delivered file and pickup day, with its row counts; a
           small index that tells which days a file's rows are in without
           reading the copy

Both are replaced by whole pickup days. The index is written before the copy and
never lists fewer days than the copy holds, so a stop between the two writes
can't hide a file's rows from a later replacement of that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.cleaning import keep_rule
from tripmart.schemas import FILE_DAYS_SCHEMA, PICKUP_TS, RAW_DAYS_SCHEMA
from tripmart.sources.tables import (
    clear_partitions, create_partitioned_table, folder_exists, overwrite_partitions,
)
from tripmart.workspace import by_day

_ENTRY = ["source_file", "pickup_date"]


def register(spark: SparkSession, wh, profile: str = "strict") -> None:
    """Create the copy and its index if missing; a copy without an index gets one."""
    create_partitioned_table(spark, wh.raw_days, RAW_DAYS_SCHEMA, fmt="parquet",
                             location=f"{wh.location}/raw_days",
                             comment="Typed raw trips with their delivered file, by pickup day")
    indexed = folder_exists(spark, f"{wh.location}/file_days")
    create_partitioned_table(spark, wh.file_days, FILE_DAYS_SCHEMA, fmt="parquet",
                             location=f"{wh.location}/file_days",
                             comment="Pickup days of each delivered file, with its row counts")
    if not indexed:
        _write_index(file_entries(spark.table(wh.raw_days), profile), wh)


def with_pickup_day(raw_typed: DataFrame) -> DataFrame:
    """Typed raw rows (with source_file) and their pickup day; rows without one are
    left out, as no cleaning profile keeps them."""
    day = F.to_date(PICKUP_TS)
    return raw_typed.withColumn("pickup_date", day).where(F.col("pickup_date").isNotNull())


def file_entries(rows: DataFrame, profile: str) -> DataFrame:
    """Index rows of typed raw rows: per file and pickup day, all rows and those kept by the profile."""
    return rows.groupBy(*_ENTRY).agg(F.count(F.lit(1)).alias("raw_rows"),
                                     F.count_if(keep_rule(rows, profile)).alias("kept_rows"))


def days_of(spark: SparkSession, wh, files: DataFrame) -> DataFrame:
    """Index rows of the given files (source_file)."""
    return spark.table(wh.file_days).join(files, "source_file", "left_semi")


def store(raw_typed: DataFrame, wh, profile: str = "strict") -> None:
    """Replace the days present in the typed raw rows, in the copy and its index."""
    spark = raw_typed.sparkSession
    overwrite_partitions(by_day(with_pickup_day(raw_typed)), wh.raw_days)
    _write_index(file_entries(spark.table(wh.raw_days), profile), wh)


def replace(spark: SparkSession, wh, rows: DataFrame, days, profile: str = "strict",
            entries: DataFrame | None = None) -> None:
    """Make rows (with pickup_date and source_file) the whole content of the given days.

    entries are the index rows that join those days when nothing leaves them;
    without it, the days are counted anew.
    """
    if not days:
        return
    old = spark.table(wh.file_days).where(F.col("pickup_date").isin(days))
    known = old.unionByName(file_entries(rows, profile) if entries is None else entries)
    _write_index(known.groupBy(*_ENTRY).agg(F.max("raw_rows").alias("raw_rows"), F.max("kept_rows").alias("kept_rows")), wh)
    overwrite_partitions(by_day(rows), wh.raw_days)
    if entries is None:
        present = {r[0] for r in rows.select("pickup_date").distinct().collect()}
        _write_index(file_entries(rows, profile), wh)
        for table in (wh.raw_days, wh.file_days):
            clear_partitions(spark, table, "pickup_date", [d for d in days if d not in present])


def _write_index(entries: DataFrame, wh) -> None:
    overwrite_partitions(entries.repartition("pickup_date"), wh.file_days)

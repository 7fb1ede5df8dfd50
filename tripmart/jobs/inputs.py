"""Loading the input tables of a job from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.plans.warehouse import Warehouse, open_warehouse
from tripmart.workspace import new_database_name, new_run_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def trips(spark: SparkSession, folder: str) -> DataFrame:
    """taxi_trips: one published trip record per row, raw types."""
    return spark.read.parquet(table_path(folder, "taxi_trips"))


def zones(spark: SparkSession, folder: str) -> DataFrame:
    """taxi_zones: the zone lookup."""
    return spark.read.parquet(table_path(folder, "taxi_zones"))


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """landing_lines: one row per text line of a delivered CSV file."""
    return spark.read.parquet(table_path(folder, "landing_lines"))


def fresh_warehouse(spark: SparkSession, label: str = "tripmart") -> Warehouse:
    """Empty layer tables in a new database and folder of their own."""
    return open_warehouse(spark, new_database_name(label), new_run_folder(spark, label))

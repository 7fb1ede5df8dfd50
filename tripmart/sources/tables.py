"""Catalog tables of the warehouse layers.

Layer tables are ORC, partitioned by pickup day, created with the table option
partitionOverwriteMode=dynamic so that an overwrite replaces only the days
present in the new rows. Writes go through insertInto, which is positional, so
every frame is first conformed to the table's columns by name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, IntegerType, LongType, ShortType, StructType,
)

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def _lenient_cast(value, source_type, target_type):
    # Fractional or text values reach an integer column through DOUBLE, which
    # truncates toward zero; integers are cast directly so no precision is lost.
    if isinstance(target_type, _INTEGRAL) and not isinstance(source_type, _INTEGRAL):
        return value.try_cast("double").try_cast(target_type)
    return value.try_cast(target_type)


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def use_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database if missing; layer tables are then named database.table."""
    where = f" LOCATION {_sql_text(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}{where}")
    return name


def create_partitioned_table(spark: SparkSession, name: str, schema: StructType,
                             partition_by: str | tuple[str, ...] = "pickup_date", fmt: str = "orc",
                             location: str | None = None, comment: str | None = None) -> str:
    """Create a partitioned table if missing, with dynamic partition overwrite.

    With a location the table does not own a fixed path; partitions already in
    that folder (from an earlier run) are registered again.
    """
    existed = spark.catalog.tableExists(name)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    by = (partition_by,) if isinstance(partition_by, str) else partition_by
    parts = [f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({cols}) USING {fmt}",
             "OPTIONS ('partitionOverwriteMode' = 'dynamic')",
             f"PARTITIONED BY ({', '.join(f'`{c}`' for c in by)})"]
    if comment:
        parts.append(f"COMMENT {_sql_text(comment)}")
    if location:
        parts.append(f"LOCATION {_sql_text(location)}")
    spark.sql(" ".join(parts))
    if location and not existed:
        _recover_partitions(spark, name)
    return name


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True if the folder exists in the file system its path names."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def _recover_partitions(spark: SparkSession, name: str) -> None:
    # Register partition folders an earlier run left at the location; a new
    # location has no folder yet, which is fine.
    try:
        spark.catalog.recoverPartitions(name)
    except Exception as err:
        if "does not exist" not in str(err) and "FileNotFound" not in str(err):
            raise


def storage_properties(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").collect()
    for row in rows:
        if row.col_name == "Storage Properties":
            return row.data_type or ""
    return ""


def overwrites_dynamically(spark: SparkSession, name: str) -> bool:
    """True when an overwrite of the table replaces only the partitions written."""
    props = storage_properties(spark, name).lower()
    if "partitionoverwritemode=dynamic" in props:
        return True
    if "partitionoverwritemode=static" in props:
        return False
    return spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() == "dynamic"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a frame to a target schema by name, case ignored, in target order.

    Missing target columns become NULL; extra input columns are dropped. Types
    are converted leniently: a fractional number going to an integer column is
    truncated toward zero, and NaN, infinities and out-of-range values give NULL
    instead of an error.
    """
    by_lower = {c.lower(): c for c in df.columns}
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = _lenient_cast(F.col(f"`{source}`"), types[source], field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions present in df; refuse a table that would lose the rest."""
    spark = df.sparkSession
    if not overwrites_dynamically(spark, table):
        raise ValueError(
            f"table {table} overwrites statically: writing would replace every partition")
    conform(df, spark.table(table).schema).write.insertInto(table, overwrite=True)


def clear_partitions(spark: SparkSession, table: str, column: str, values, within: dict | None = None) -> None:
    """Empty the given partitions (static overwrite with no rows), leaving the others.

    In a table with several partition columns, within names the values of the others.
    """
    within = within or {}
    values = list(values)
    if not values:
        return
    schema = spark.table(table).schema
    rest = StructType([f for f in schema.fields if f.name != column and f.name not in within])
    empty = spark.createDataFrame([], rest)
    view = f"empty_rows_{abs(hash(table)) % 10**8}"
    empty.createOrReplaceTempView(view)
    try:
        for value in values:
            parts = ", ".join(f"`{c}` = {_partition_literal(v)}" for c, v in {column: value, **within}.items())
            spark.sql(f"INSERT OVERWRITE TABLE {quoted(table)} PARTITION ({parts}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _partition_literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, (int, float)):
        return str(value)
    return _sql_text(str(value))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def row_count(spark: SparkSession, table: str) -> DataFrame:
    """One row, row_count: all rows of the table (the load check after a write)."""
    return spark.table(table).agg(F.count(F.lit(1)).alias("row_count"))


def read_partitions(spark: SparkSession, table: str, column: str = "pickup_date",
                    start=None, end=None) -> DataFrame:
    """Rows of a partitioned table whose partition value lies in [start, end].

    The bounds are on the partition column itself, so only matching partition
    folders are listed and read.
    """
    df = spark.table(table)
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end))
    return df


TEXT_SEPARATOR = "\x01"
TEXT_NULL = "\\N"


def create_text_table(spark: SparkSession, name: str, schema: StructType,
                      location: str | None = None, sep: str = TEXT_SEPARATOR,
                      null_value: str = TEXT_NULL) -> str:
    """Create a headerless delimited text table if missing (Ctrl-A and \\N by default)."""
    if not spark.catalog.tableExists(name):
        options = {"sep": sep, "nullValue": null_value, "header": "false",
                   "emptyValue": "", "escape": "\\"}
        spark.catalog.createTable(name, path=location, source="csv", schema=schema, **options)
    return name


def overwrite_text_table(df: DataFrame, name: str) -> None:
    """Replace every row of the text table with df."""
    spark = df.sparkSession
    conform(df, spark.table(name).schema).write.insertInto(name, overwrite=True)


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a CSV folder with a header line per file; one file only on request."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path))
    return path


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)

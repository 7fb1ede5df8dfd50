"""The CSV landing folder and the raw (ODS) layer over it.

A landing folder holds delivered CSV files: comma separated, '"' quoted, one
header line per file and the 20 trip columns by position. Fields are read as
text; typing happens later (operators.cleaning.cast_trips) so that a bad value
becomes NULL instead of failing or silently shifting the load.

Reading is a plain Spark CSV scan: files are split across tasks, the first
line of each file is skipped, blank lines give no row, a line-ending carriage
return is not data, short lines are padded with NULL and extra trailing fields
are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import RAW_SCHEMA, RAW_TEXT_SCHEMA, TRIP_COLUMNS
from tripmart.sources.tables import _sql_text, quoted


def csv_options(sep: str = ",", quote: str = '"', escape: str = '"') -> dict:
    return {"header": "true", "sep": sep, "quote": quote, "escape": escape,
            "mode": "PERMISSIVE", "multiLine": "false", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "nullValue": "", "enforceSchema": "true"}


def read_raw_csv(spark: SparkSession, path: str, sep: str = ",", quote: str = '"',
                 escape: str = '"', source: str = "file_name", landed: bool = False, **reader_options) -> DataFrame:
    """The 20 trip columns as text plus source_file: by default the file name
    without folder, or with source="file_path" the whole path. With landed, the
    landing_date of the file follows.

    Extra reader options (for instance modifiedAfter/modifiedBefore with
    timeZone) restrict which files are read.
    """
    options = dict(csv_options(sep, quote, escape), **reader_options)
    df = spark.read.schema(RAW_TEXT_SCHEMA).options(**options).csv(path)
    more = [landing_date().alias("landing_date")] if landed else []
    return df.select(*TRIP_COLUMNS, F.col(f"_metadata.{source}").alias("source_file"), *more)


def landed_between(after: dt.datetime | None = None, before: dt.datetime | None = None) -> dict:
    """Reader options for the files that landed after and before the given times, in UTC.

    A file's landing time is its modification time; both ends are exclusive.
    """
    options = {"modifiedAfter": after, "modifiedBefore": before}
    return {"timeZone": "UTC", **{k: v.isoformat(timespec="microseconds") for k, v in options.items() if v}}


def list_landing(spark: SparkSession, path: str, **reader_options) -> DataFrame:
    """The delivered files, source_file and landing_date (UTC), without reading their content."""
    files = spark.read.format("binaryFile").options(**reader_options).load(path)
    return files.select(F.col("_metadata.file_path").alias("source_file"), landing_date().alias("landing_date"))


def landing_date() -> Column:
    """The date (UTC) on which the file of a scanned row landed."""
    seconds = F.unix_seconds(F.col("_metadata.file_modification_time"))
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def register_raw_table(spark: SparkSession, name: str, path: str, sep: str = ",",
                       quote: str = '"', escape: str = '"',
                       comment: str = "Raw yellow-taxi trips as delivered, one row per CSV data line") -> str:
    """Register the landing folder as an external text table; idempotent.

    The table points at the folder and never owns it: dropping the table keeps
    the files, and re-registering changes nothing.
    """
    cols = ", ".join(f"`{c}` string" for c in TRIP_COLUMNS)
    opts = ", ".join(f"'{k}' = {_sql_text(v)}" for k, v in csv_options(sep, quote, escape).items())
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({cols}) USING csv "
              f"OPTIONS ({opts}) COMMENT {_sql_text(comment)} LOCATION {_sql_text(path)}")
    spark.catalog.refreshTable(name)
    return name


def read_raw_table(spark: SparkSession, name: str, with_source_file: bool = True,
                   source: str = "file_name") -> DataFrame:
    """Scan the raw table, by default with the file each row came from."""
    spark.catalog.refreshTable(name)
    df = spark.table(name)
    if not with_source_file:
        return df.select(*TRIP_COLUMNS)
    return df.select(*TRIP_COLUMNS, F.col(f"_metadata.{source}").alias("source_file"))


#: How empty text reads back, as opposed to NULL, before it becomes '' again.
_EMPTY = "\x00"
_EXACT_TEXT = {"header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "nullValue": "", "escape": '"',
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def parquet_to_csv(spark: SparkSession, src, dst: str) -> str:
    """Write trip records (a Parquet path or a DataFrame) as a CSV landing folder.

    Each file starts with a header line; NULL is an empty field and empty text a
    pair of quotes; times are yyyy-MM-dd HH:mm:ss without zone; text keeps its
    blanks, and numbers read back to the same value (NaN as NaN).
    """
    df = spark.read.parquet(src) if isinstance(src, str) else src
    df.select(*TRIP_COLUMNS).write.mode("overwrite").options(**_EXACT_TEXT, emptyValue='""').csv(dst)
    return dst


def read_typed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by parquet_to_csv back with the raw trip types."""
    df = spark.read.schema(RAW_SCHEMA).options(**_EXACT_TEXT, emptyValue=_EMPTY, mode="PERMISSIVE").csv(path)
    return df.withColumns({name: F.when(F.col(name) == _EMPTY, "").otherwise(F.col(name))
                           for name, kind in df.dtypes if kind == "string"})

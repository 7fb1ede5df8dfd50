"""Checks of delivered CSV text, line by line, before anything is loaded.

They work on a table of lines (file_name, line_no, line, and for some checks
landed_at), so a delivery can be inspected without being parsed as files.
Lines are split by the same rule as the CSV reader: commas inside '"' quotes
do not split and the quotes are removed. Every check is narrow or a small
per-file aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import csv_fields, is_number_text, is_time_text, strip_line_end
from tripmart.schemas import RAW_TYPES, TRIP_COLUMNS

_TIME_FIELDS = [i for i, c in enumerate(TRIP_COLUMNS) if RAW_TYPES[c] == "timestamp_ntz"]
_NUMBER_FIELDS = [i for i, c in enumerate(TRIP_COLUMNS) if RAW_TYPES[c] in ("int", "double")]


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not blank (a lone carriage return is blank)."""
    return lines.where((F.col("line_no") > 1) & (F.trim(strip_line_end("line")) != ""))


def _field(fields, i: int):
    return F.get(fields, i)


def line_status(lines: DataFrame) -> DataFrame:
    """Each data line with its fields and status, the first failing check:

    field_count  the line does not split into exactly 20 fields
    bad_time     a non-empty pickup or drop-off field is not yyyy-MM-dd HH:mm:ss
    bad_number   a non-empty numeric field, trimmed, is neither a finite
                 decimal number nor NaN
    ok           otherwise; empty fields are fine
    """
    df = data_lines(lines).withColumn("_fields", csv_fields("line"))
    fields = F.col("_fields")

    def filled(i):
        value = _field(fields, i)
        return value.isNotNull() & (value != "")

    bad_time = F.lit(False)
    for i in _TIME_FIELDS:
        bad_time = bad_time | (filled(i) & ~is_time_text(_field(fields, i)))
    bad_number = F.lit(False)
    for i in _NUMBER_FIELDS:
        value = _field(fields, i)
        number = is_number_text(value) & (F.abs(F.trim(value).try_cast("double")) < F.lit(float("inf")))
        nan = F.lower(F.trim(value)) == "nan"
        bad_number = bad_number | (filled(i) & ~(number | nan))
    status = (F.when(F.size(fields) != len(TRIP_COLUMNS), F.lit("field_count"))
              .when(bad_time, F.lit("bad_time"))
              .when(bad_number, F.lit("bad_number"))
              .otherwise(F.lit("ok")))
    return df.withColumn("status", status).drop("_fields")


def validate_lines(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, status) for every data line."""
    return line_status(lines).select("file_name", "line_no", "status")


def quarantine(lines: DataFrame) -> DataFrame:
    """The bad lines with their text and reason, for the quarantine table."""
    return (line_status(lines).where(F.col("status") != "ok")
            .select("file_name", "line_no", "line", F.col("status").alias("reason")))


# The expected header, in order; case is ignored when comparing.
EXPECTED_HEADER = TRIP_COLUMNS


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: the number of header names and whether they are the 20 expected ones."""
    header = lines.where(F.col("line_no") == 1)
    text = F.regexp_replace(strip_line_end("line"), "^\ufeff", "")
    names = F.split(text, ",", -1)
    expected = F.array(*[F.lit(c) for c in EXPECTED_HEADER])
    return header.select(
        "file_name",
        F.size(names).cast("int").alias("header_fields"),
        (F.transform(names, lambda n: F.lower(n)) == expected).alias("header_ok"))


def file_days(lines: DataFrame) -> DataFrame:
    """Per file and pickup day (NULL when unreadable): landing time and data lines."""
    pickup = _field(csv_fields("line"), 1)
    day = F.when(is_time_text(pickup), F.to_date(pickup.try_cast("timestamp_ntz")))
    return (data_lines(lines).groupBy("file_name", day.alias("pickup_date"))
            .agg(F.max("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("data_rows")))


def quarantine_summary(lines: DataFrame) -> DataFrame:
    """Per file and reason: bad lines, the file's data lines and the bad share.

    Counts are taken per file and status first; each window partition then
    holds one file's few status rows.
    """
    counts = line_status(lines).groupBy("file_name", "status").agg(F.count(F.lit(1)).alias("n"))
    data_lines = F.sum("n").over(Window.partitionBy("file_name"))
    return (counts.select("file_name", F.col("status").alias("reason"), F.col("n").alias("bad_lines"),
                          data_lines.alias("data_lines"))
            .where(F.col("reason") != "ok")
            .withColumn("bad_share", F.col("bad_lines") / F.col("data_lines")))

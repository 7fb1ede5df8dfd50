"""Column expressions shared by the operators: text parsing, narrowing, calendar."""

from tripmart.functions.calendar import pickup_date, pickup_hour, wall_clock_micros, weekday_name, weekday_number
from tripmart.functions.parsing import (
    finite_or_null, is_number_text, is_time_text, parse_double, parse_int, parse_time,
    truncate_to_int,
)
from tripmart.functions.csv_text import csv_fields, strip_line_end

__all__ = [
    "pickup_date", "pickup_hour", "wall_clock_micros", "weekday_name", "weekday_number", "finite_or_null",
    "is_number_text", "is_time_text", "parse_double", "parse_int", "parse_time",
    "truncate_to_int", "csv_fields", "strip_line_end",
]

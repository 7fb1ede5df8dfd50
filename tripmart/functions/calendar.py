"""Calendar dimensions of a wall-clock TIMESTAMP_NTZ.

The times carry no zone, so these never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pickup_date(ts) -> Column:
    return F.to_date(_col(ts))


def pickup_hour(ts) -> Column:
    return F.hour(_col(ts)).cast("int")


def wall_clock_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00 on the same wall clock."""
    ts = _col(ts)
    days = F.date_diff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("long")
    seconds = (days * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def weekday_name(ts) -> Column:
    """'Sunday' .. 'Saturday'; NULL for NULL."""
    return F.get(F.array(*map(F.lit, WEEKDAYS)), F.dayofweek(_col(ts)) - 1)


def weekday_number(ts) -> Column:
    """'1' (Sunday) .. '7' (Saturday), as text."""
    return F.dayofweek(_col(ts)).cast("string")

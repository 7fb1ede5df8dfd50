"""Lenient typing of delivered text and of wide numeric values.

Every function returns NULL for a value it cannot read instead of raising, so a
single bad field never stops a load and never drops its row. All are built-in
Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. Type suffixes such as '1d' and words such as 'Infinity' fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The delivered time layout, yyyy-MM-dd HH:mm:ss, with nothing around it.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c) -> Column:
    """A DOUBLE with NaN and the infinities turned into NULL.

    NaN compares above every value in Spark, so one comparison rejects all three.
    """
    c = _col(c)
    return F.when(F.abs(c) < F.lit(float("inf")), c)


def decimal_text_to_double(trimmed) -> Column:
    """Already trimmed text written as a decimal number, as DOUBLE (may overflow to
    infinity); anything else NULL."""
    trimmed = _col(trimmed)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def is_number_text(c) -> Column:
    """True when the text, blanks trimmed, is written as a decimal number."""
    return F.trim(_col(c)).rlike(NUMBER_PATTERN)


def is_time_text(c) -> Column:
    """True when the text is a real yyyy-MM-dd HH:mm:ss wall-clock time."""
    c = _col(c)
    return c.rlike(TIME_PATTERN) & c.try_cast("timestamp_ntz").isNotNull()


def parse_double(c) -> Column:
    """Text to DOUBLE: a finite decimal number after trimming, else NULL."""
    c = _col(c)
    return F.when(is_number_text(c), finite_or_null(F.trim(c).try_cast("double")))


def truncate_to_int(c) -> Column:
    """A number to INT toward zero; NaN, infinities and out-of-range values give NULL."""
    return _col(c).try_cast("double").try_cast("int")


def parse_int(c) -> Column:
    """Text to INT: a finite decimal number after trimming, truncated toward zero."""
    return parse_double(c).try_cast("int")


def parse_time(c) -> Column:
    """Text to TIMESTAMP_NTZ: exactly yyyy-MM-dd HH:mm:ss and a real time, else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))

"""Typing, cleaning and calendar enrichment of raw trips (raw -> detail).

Two cleaning profiles exist because the warehouse has two cleaning jobs:

strict  passenger_count, trip_distance, fare_amount and total_amount > 0, tested
        on the DOUBLE values before narrowing, and both times present. A 0.5
        passenger count passes and is then stored as 0.
basic   passenger_count is narrowed to INT first; then passenger_count,
        trip_distance and fare_amount > 0 and the pickup time present. Zero
        totals and missing drop-off times pass; 0.5 passengers fail.

NULL and NaN never pass a '> 0' test. Nothing else is removed: stray dates,
negative tips, drop-off before pickup, NULL zones and repeats all stay.
All of it is narrow (no shuffle): one scan, one filter, one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import (
    parse_time, pickup_date, pickup_hour, truncate_to_int, weekday_name, weekday_number,
)
from tripmart.functions.parsing import decimal_text_to_double, finite_or_null
from tripmart.schemas import (
    DETAIL_TYPES, DROPOFF_TS, NARROWED_COLUMNS, PICKUP_TS, RAW_TYPES, TRIP_COLUMNS,
)

PROFILES = ("strict", "basic")

# Rule names per profile, in the order they are reported.
STRICT_RULES = ["passenger_count", "trip_distance", "fare_amount", "total_amount",
                "pickup_time", "dropoff_time"]
BASIC_RULES = ["passenger_count", "trip_distance", "fare_amount", "pickup_time"]


def positive(c) -> Column:
    """True only for a value > 0 that is not NaN; NULL for NULL.

    The value is referenced once (NaN is mapped to 0 first), which keeps the
    test small when Catalyst inlines a parsing expression into it.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(0.0)) > 0


def cast_trips(raw_text: DataFrame) -> DataFrame:
    """Type the 20 raw text columns; unreadable values become NULL, no row is dropped.

    INT columns take a decimal number truncated toward zero, DOUBLE columns a
    finite decimal number, both after trimming blanks; times must be exactly
    yyyy-MM-dd HH:mm:ss. Other columns of the input (such as source_file) stay.

    The number fields go through three projections (trim, parse, range check)
    so each field is trimmed and parsed once: Catalyst keeps projections apart
    rather than repeat a non-trivial expression.
    """
    numeric = [c for c in TRIP_COLUMNS if RAW_TYPES[c] in ("int", "double")]
    others = [c for c in raw_text.columns if c not in numeric]
    trimmed = raw_text.select(*others, *[F.trim(c).alias(c) for c in numeric])
    parsed = trimmed.select(*others, *[decimal_text_to_double(c).alias(c) for c in numeric])
    typed = []
    for c in TRIP_COLUMNS:
        kind = RAW_TYPES[c]
        if kind == "int":
            typed.append(finite_or_null(c).try_cast("int").alias(c))
        elif kind == "double":
            typed.append(finite_or_null(c).alias(c))
        elif kind == "timestamp_ntz":
            typed.append(parse_time(c).alias(c))
        else:
            typed.append(F.col(c))
    extra = [c for c in raw_text.columns if c not in TRIP_COLUMNS]
    return parsed.select(*typed, *extra)


def narrow_codes(df: DataFrame, columns=tuple(NARROWED_COLUMNS)) -> DataFrame:
    """Narrow the given DOUBLE columns to INT toward zero; unreadable values give NULL."""
    return df.withColumns({c: truncate_to_int(c) for c in columns})


def rule_checks(df: DataFrame, profile: str) -> dict[str, Column]:
    """Rule name -> Column that is true when the row passes that rule (never NULL).

    For 'basic' the passenger count is judged after narrowing to INT.
    """
    if profile == "strict":
        checks = {c: positive(c) for c in STRICT_RULES[:4]}
        checks["pickup_time"] = F.col(PICKUP_TS).isNotNull()
        checks["dropoff_time"] = F.col(DROPOFF_TS).isNotNull()
    elif profile == "basic":
        checks = {"passenger_count": truncate_to_int("passenger_count") > 0}
        checks.update({c: positive(c) for c in ("trip_distance", "fare_amount")})
        checks["pickup_time"] = F.col(PICKUP_TS).isNotNull()
    else:
        raise ValueError(f"unknown cleaning profile {profile!r}; use one of {PROFILES}")
    return {name: F.coalesce(check, F.lit(False)) for name, check in checks.items()}


def keep_rule(df: DataFrame, profile: str) -> Column:
    """One boolean Column: the row passes every rule of the profile."""
    checks = list(rule_checks(df, profile).values())
    rule = checks[0]
    for check in checks[1:]:
        rule = rule & check
    return rule


def clean_trips(df: DataFrame, profile: str = "strict") -> DataFrame:
    """Keep the trips passing the profile's rules.

    'strict' returns the rows unchanged in type; 'basic' narrows the passenger
    count and rate code to INT first, as its job does.
    """
    kept = df.where(keep_rule(df, profile))
    return narrow_codes(kept) if profile == "basic" else kept


def add_time_dimensions(df: DataFrame, ts: str = PICKUP_TS, weekday: str = "name") -> DataFrame:
    """Add pickup_date, pickup_hour (0-23) and pickup_weekday.

    weekday='name' gives 'Sunday'..'Saturday'; weekday='number' gives '1'..'7'
    with Sunday as '1'. A NULL time gives NULL in all three.
    """
    if weekday not in ("name", "number"):
        raise ValueError("weekday must be 'name' or 'number'")
    day = weekday_name(ts) if weekday == "name" else weekday_number(ts)
    return df.withColumns({
        "pickup_date": pickup_date(ts),
        "pickup_hour": pickup_hour(ts),
        "pickup_weekday": day,
    })


def build_detail(raw: DataFrame, profile: str = "strict", keep=()) -> DataFrame:
    """Raw typed trips -> detail rows in the 23-column detail order, then the columns named in keep.

    strict: clean on the DOUBLE values, narrow, add the named weekday.
    basic:  narrow, clean, add the numbered weekday.
    """
    cleaned = clean_trips(raw, profile)
    if profile == "strict":
        cleaned = narrow_codes(cleaned)
    weekday = "name" if profile == "strict" else "number"
    detail = add_time_dimensions(cleaned, weekday=weekday)
    return detail.select(*DETAIL_TYPES, *keep)

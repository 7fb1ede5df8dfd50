"""Zone-day aggregation (detail -> zone_day) and the summary projection.

A zone-day row holds the trip count, mean fare, tip and distance and the summed
total of one pickup zone on one day. Two averaging rules exist:

rows      sum of the non-NULL values / all rows of the group (the stored table);
          a NULL tip lowers the mean tip
non_null  sum of the non-NULL values / number of non-NULL values (plain AVG)

Either can be computed in one stage or in two stages over salted keys. Values
with up to eight decimals are summed exactly, so the result does not depend on
the order in which rows meet in a shuffle: plain and salted runs, and re-runs,
give identical values. Any other value (finer, larger, infinite or NaN) joins a
DOUBLE sum beside the exact one, so that none is lost or rounded away.

Spark already aggregates partially before the shuffle, which absorbs skew of a
hot zone for counts and sums; salting is an opt-in second layer of spreading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.schemas import PICKUP_TS, SUMMARY_COLUMNS, ZONE_DAY_KEYS

# Output column -> (input column, 'avg' or 'sum') of the zone-day table.
ZONE_DAY_MEASURES = {
    "avg_fare_amount": ("fare_amount", "avg"),
    "avg_tip_amount": ("tip_amount", "avg"),
    "avg_trip_distance": ("trip_distance", "avg"),
    "total_amount_sum": ("total_amount", "sum"),
}
AVERAGING = ("rows", "non_null")
EXACT = "decimal(28,8)"


def exact_parts(c) -> tuple[Column, Column]:
    """Two aggregates: the exact sum of the values EXACT can hold, and the DOUBLE sum of the rest."""
    value = (F.col(c) if isinstance(c, str) else c).cast("double")
    exact = value.try_cast(EXACT)
    # A product of doubles may be off its decimal value in the last digits.
    fits = F.coalesce(F.abs(exact.cast("double") - value) <= F.abs(value) * 1e-12, F.lit(False))
    return F.sum(F.when(fits, exact)), F.sum(F.when(~fits, value))


def total(exact: Column, rest: Column) -> Column:
    """Both sums as one DOUBLE; NULL only if both are."""
    exact = exact.cast("double")
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def exact_sum(c) -> Column:
    """Sum of the non-NULL values as DOUBLE, whatever order they come in."""
    return total(*exact_parts(c))


def _measure_inputs(measures) -> list[str]:
    seen = []
    for source, _ in measures.values():
        if source not in seen:
            seen.append(source)
    return seen


def _finish(sums: dict, counts: dict, rows: Column, measures, avg_over: str) -> list[Column]:
    out = []
    for name, (source, kind) in measures.items():
        if kind == "sum":
            out.append(sums[source].alias(name))
        else:
            divisor = rows if avg_over == "rows" else counts[source]
            out.append(F.try_divide(sums[source], divisor).alias(name))
    return out


def zone_day_stats(detail: DataFrame, keys=tuple(ZONE_DAY_KEYS), measures=None,
                   avg_over: str = "rows", salt_buckets: int | None = None, salt_by=None) -> DataFrame:
    """Aggregate per key: trip_count and the measures, columns in zone-day order.

    salt_buckets=None aggregates in one stage; an integer spreads every key over
    that many buckets first and merges the partial rows afterwards, giving the
    same result.
    """
    measures = measures or ZONE_DAY_MEASURES
    if avg_over not in AVERAGING:
        raise ValueError(f"avg_over must be one of {AVERAGING}")
    keys = list(keys)
    if salt_buckets:
        salted = add_salt(detail, salt_buckets, by=salt_by or _default_salt_by(detail, measures))
        partials = partial_aggregate(salted, keys, _measure_inputs(measures), "salt")
        result = merge_partials(partials, keys, measures, avg_over)
    else:
        inputs = _measure_inputs(measures)
        rows = F.count(F.lit(1))
        sums = {c: exact_sum(c) for c in inputs}
        counts = {c: F.count(c) for c in inputs}
        result = detail.groupBy(*keys).agg(
            rows.alias("trip_count"), *_finish(sums, counts, rows, measures, avg_over))
    return _zone_day_order(result, keys, measures)


def _zone_day_order(df: DataFrame, keys, measures) -> DataFrame:
    # Partition column last, as in the stored table.
    front = [k for k in keys if k != "pickup_date"]
    back = [k for k in keys if k == "pickup_date"]
    return df.select(*front, "trip_count", *measures, *back)


def _default_salt_by(df: DataFrame, measures) -> list[str]:
    cols = _measure_inputs(measures)
    return ([PICKUP_TS] if PICKUP_TS in df.columns else []) + cols


def add_salt(df: DataFrame, buckets: int, by, name: str = "salt",
             key: str | None = None, only=None) -> DataFrame:
    """Add an INT bucket 0..buckets-1 that varies within a key.

    The bucket is a hash of columns that differ between rows of one key, so it
    is deterministic: a retried task puts every row into the same bucket again.
    With key and only, just the rows whose key is in `only` are spread; all
    other rows get bucket 0.
    """
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    by = [by] if isinstance(by, str) else list(by)
    bucket = F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int")
    if only is not None:
        bucket = F.when(F.col(key).isin(list(only)), bucket).otherwise(F.lit(0))
    return df.withColumn(name, bucket)


def zone_day_stats_hot_salted(detail: DataFrame, hot_zones, buckets: int = 10,
                              keys=tuple(ZONE_DAY_KEYS), avg_over: str = "rows") -> DataFrame:
    """Two-stage zone-day aggregate that spreads only the given hot zones.

    Rows of other zones keep one bucket, so the first stage already produces
    their final groups; the result equals zone_day_stats.
    """
    measures = ZONE_DAY_MEASURES
    keys = list(keys)
    salted = add_salt(detail, buckets, _default_salt_by(detail, measures), key=keys[0],
                      only=list(hot_zones))
    partials = partial_aggregate(salted, keys, _measure_inputs(measures), "salt")
    return _zone_day_order(merge_partials(partials, keys, measures, avg_over), keys, measures)


def partial_aggregate(df: DataFrame, keys, columns, salt_col: str) -> DataFrame:
    """First stage: per key and bucket, the row count and, per column, the sums of
    non-NULL values (partial_<col>_exact and partial_<col>_rest, see exact_parts)
    and their number (partial_<col>_count)."""
    aggs = [F.count(F.lit(1)).alias("partial_count")]
    for c in columns:
        aggs += [part.alias(f"partial_{c}_{name}") for name, part in zip(("exact", "rest"), exact_parts(c), strict=True)]
        aggs.append(F.count(c).alias(f"partial_{c}_count"))
    return df.groupBy(*keys, salt_col).agg(*aggs)


def merge_partials(partials: DataFrame, keys, measures=None, avg_over: str = "rows") -> DataFrame:
    """Second stage: drop the bucket, add up the partials, divide sums by counts."""
    measures = measures or ZONE_DAY_MEASURES
    inputs = _measure_inputs(measures)
    rows = F.sum("partial_count")
    sums = {c: total(F.sum(f"partial_{c}_exact"), F.sum(f"partial_{c}_rest")) for c in inputs}
    counts = {c: F.sum(f"partial_{c}_count") for c in inputs}
    return partials.groupBy(*keys).agg(
        rows.alias("trip_count"), *_finish(sums, counts, rows, measures, avg_over))


def trip_summary(zone_day: DataFrame) -> DataFrame:
    """Zone-day rows in the summary layout: date first, no mean distance."""
    return zone_day.select(*SUMMARY_COLUMNS)

"""Data-quality profiles of raw, detail and layer tables.

Each profile is one or two aggregate passes. Totals that a profile divides by
are computed as a one-row aggregate and handed back as a literal, so no step
gathers the grouped rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tripmart.operators.aggregation import zone_day_stats
from tripmart.operators.cleaning import (
    BASIC_RULES, PROFILES, STRICT_RULES, keep_rule, rule_checks,
)
from tripmart.operators.lookup import checked_lookup
from tripmart.schemas import DROPOFF_TS, PICKUP_TS, ZONE_DAY_KEYS
from tripmart.workspace import materialize, spread


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _unpivot(one_row: DataFrame, labels: list[tuple], label_names: list[str],
             value_names: list[str]) -> DataFrame:
    """Turn a one-row frame of aggregate columns into one row per label."""
    entries = []
    for label, columns in labels:
        label = label if isinstance(label, tuple) else (label,)
        entries += [F.lit(v) for v in label] + [F.col(c) for c in columns]
    stacked = one_row.select(F.stack(F.lit(len(labels)), *entries))
    return stacked.toDF(*label_names, *value_names)


def retention(raw: DataFrame) -> DataFrame:
    """Per profile: raw rows, kept rows and the kept share, in one pass."""
    aggs = [F.count(F.lit(1)).alias("raw_rows")]
    aggs += [_count_if(keep_rule(raw, p)).alias(f"kept_{p}") for p in PROFILES]
    totals = raw.agg(*aggs)
    rows = _unpivot(totals, [(p, ["raw_rows", f"kept_{p}"]) for p in PROFILES],
                    ["profile"], ["raw_rows", "kept_rows"])
    return rows.withColumn("kept_share", F.try_divide(F.col("kept_rows"), F.col("raw_rows")))


def rejects_by_rule(raw: DataFrame) -> DataFrame:
    """Per profile and rule: rows failing that rule, whatever else they fail."""
    aggs, labels = [], []
    for profile, rules in (("strict", STRICT_RULES), ("basic", BASIC_RULES)):
        checks = rule_checks(raw, profile)
        for rule in rules:
            name = f"{profile}__{rule}"
            aggs.append(F.count_if(~checks[rule]).alias(name))
            labels.append(((profile, rule), [name]))
    return _unpivot(raw.agg(*aggs), labels, ["profile", "rule"], ["failed_rows"])


def null_profile(raw: DataFrame, columns=None) -> DataFrame:
    """Per column: NULL rows, NaN rows (floating columns only) and all rows."""
    columns = list(columns or raw.columns)
    types = {f.name: f.dataType for f in raw.schema.fields}
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    labels = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        floating = isinstance(types[c], (DoubleType, FloatType))
        nan = F.count_if(F.isnan(c)) if floating else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"x{i}"))
        labels.append((c, [f"n{i}", f"x{i}", "total_rows"]))
    return _unpivot(raw.agg(*aggs), labels, ["column_name"],
                    ["null_rows", "nan_rows", "total_rows"])


def key_skew(df: DataFrame, keys, hot_ratio: float = 5.0, count_name: str = "trips") -> DataFrame:
    """Rows per key, share of all rows, ratio to the mean key, and a hot flag.

    The mean key holds all rows / number of distinct keys (NULL counts as a key).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    counts = materialize(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)))
    totals = counts.agg(F.sum(count_name).alias("rows"), F.count(F.lit(1)).alias("keys")).first()
    rows, n_keys = totals["rows"] or 0, totals["keys"]
    if not n_keys:
        return counts.select(*keys, count_name, F.lit(None).cast("double").alias("share"),
                             F.lit(None).cast("double").alias("ratio"),
                             F.lit(None).cast("boolean").alias("is_hot"))
    mean = rows / n_keys
    share = (F.col(count_name) / F.lit(float(rows))).alias("share")
    ratio = (F.col(count_name) / F.lit(float(mean))).alias("ratio")
    return counts.select(*keys, count_name, share, ratio).withColumn(
        "is_hot", F.col("ratio") >= F.lit(float(hot_ratio)))


def anomaly_profile(raw: DataFrame, month_start=dt.date(2025, 1, 1),
                    month_end=dt.date(2025, 1, 31)) -> DataFrame:
    """Counts of anomalies no cleaning rule removes, always all six rows.

    repeated_row is rows minus distinct rows, NULL equal to NULL and NaN to NaN.
    One scan: rows are spread over tasks and grouped on all their columns (which
    finds the repeats), and since every other anomaly is a property of the row
    itself, it is counted per group as the group's size when the flag holds.
    """
    pickup, dropoff = F.col(PICKUP_TS), F.col(DROPOFF_TS)
    day = F.to_date(pickup)
    flags = {
        "pickup_outside_month": pickup.isNotNull() & ((day < F.lit(month_start)) | (day > F.lit(month_end))),
        "dropoff_before_pickup": dropoff < pickup,
        "negative_tip": F.col("tip_amount") < 0,
        "negative_total": F.col("total_amount") < 0,
        "zero_distance": F.col("trip_distance") == 0,
    }
    groups = spread(raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    zero = F.lit(0).cast("bigint")
    totals = groups.agg(
        *[F.coalesce(F.sum(F.when(F.coalesce(flag, F.lit(False)), F.col("_n"))), zero).alias(name)
          for name, flag in flags.items()],
        F.coalesce(F.sum(F.col("_n") - 1), zero).alias("repeated_row"))
    names = [*flags, "repeated_row"]
    return _unpivot(totals, [(n, [n]) for n in names], ["anomaly"], ["rows"])


def duplicate_records(raw: DataFrame, columns=None) -> DataFrame:
    """Every record occurring more than once, with its number of copies.

    Grouping aggregates partially before the shuffle, so even a record repeated
    across a third of the table collapses map-side into one row per task. Rows are
    spread first, as nearly all of them are groups of their own.
    """
    columns = list(columns or raw.columns)
    return (spread(raw.select(*columns)).groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def profile_diff(raw: DataFrame) -> DataFrame:
    """Raw rows kept by exactly one cleaning profile, with kept_by naming it."""
    strict, basic = keep_rule(raw, "strict"), keep_rule(raw, "basic")
    kept_by = F.when(strict & ~basic, F.lit("strict")).when(basic & ~strict, F.lit("basic"))
    return (raw.select(*raw.columns, kept_by.alias("kept_by"))
            .where(F.col("kept_by").isNotNull()))


def unknown_zone_ids(trips: DataFrame, zones: DataFrame, key: str = "location_id") -> DataFrame:
    """Zone ids used as pickup or drop-off that the lookup does not know, with trip counts.

    One scan: each trip contributes its pickup and its drop-off zone as two rows.
    """
    used = trips.select(F.inline(F.array(
        F.struct(F.col("pulocationid").alias("location_id"), F.lit(1).alias("pu"), F.lit(0).alias("do")),
        F.struct(F.col("dolocationid").alias("location_id"), F.lit(0).alias("pu"), F.lit(1).alias("do")),
    ))).where(F.col("location_id").isNotNull())
    counts = used.groupBy("location_id").agg(
        F.sum("pu").cast("bigint").alias("pickup_trips"),
        F.sum("do").cast("bigint").alias("dropoff_trips"))
    known = checked_lookup(zones.select(F.col(key).alias("location_id")), "location_id")
    return counts.join(known, "location_id", "left_anti")


def partition_counts(detail: DataFrame, month_start=dt.date(2025, 1, 1),
                     month_end=dt.date(2025, 1, 31)) -> DataFrame:
    """Rows per pickup day, marking days outside the given month."""
    day = F.col("pickup_date")
    return (detail.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("trips"))
            .withColumn("outside_month", (day < F.lit(month_start)) | (day > F.lit(month_end))))


def layer_counts(detail: DataFrame, zone_day: DataFrame, summary: DataFrame) -> DataFrame:
    """Per pickup day: detail rows, and trips and rows of the zone-day and summary layers."""
    d = detail.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("detail_rows"))
    z = zone_day.groupBy("pickup_date").agg(F.sum("trip_count").alias("zone_day_trips"),
                                            F.count(F.lit(1)).alias("zone_day_rows"))
    s = summary.groupBy("pickup_date").agg(F.sum("trip_count").alias("summary_trips"),
                                           F.count(F.lit(1)).alias("summary_rows"))
    joined = d.join(z, "pickup_date", "full").join(s, "pickup_date", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "pickup_date",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("detail_rows", "zone_day_trips", "summary_trips", "zone_day_rows", "summary_rows")])


def _close(a, b, rel: float) -> F.Column:
    both_null = a.isNull() & b.isNull()
    near = F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))
    return both_null | F.coalesce(near, F.lit(False))


def salted_plain_agreement(detail: DataFrame, buckets: int = 10, avg_over: str = "rows",
                           rel: float = 1e-9) -> DataFrame:
    """Per zone-day of either result: both trip counts and whether all values agree."""
    keys = list(ZONE_DAY_KEYS)
    plain = zone_day_stats(detail, avg_over=avg_over)
    salted = zone_day_stats(detail, avg_over=avg_over, salt_buckets=buckets)
    measures = ["avg_fare_amount", "avg_tip_amount", "avg_trip_distance", "total_amount_sum"]
    cols = ["trip_count", *measures]
    p = plain.select(*[F.col(c).alias(f"p_{c}") for c in keys + cols])
    s = salted.select(*[F.col(c).alias(f"s_{c}") for c in keys + cols])
    cond = [F.col(f"p_{k}").eqNullSafe(F.col(f"s_{k}")) for k in keys]
    joined = p.join(s, cond, "full")
    key_cols = [F.coalesce(F.col(f"p_{k}"), F.col(f"s_{k}")).alias(k) for k in keys]
    matches = F.coalesce(F.col("p_trip_count") == F.col("s_trip_count"), F.lit(False))
    for m in measures:
        matches = matches & _close(F.col(f"p_{m}"), F.col(f"s_{m}"), rel)
    return joined.select(*key_cols, F.col("p_trip_count").alias("plain_trip_count"),
                         F.col("s_trip_count").alias("salted_trip_count"),
                         matches.alias("matches"))


def hot_keys(df: DataFrame, key: str = "pulocationid", threshold: float = 0.05) -> DataFrame:
    """Keys holding at least the given share of all rows (NULL key never reported).

    Counts are exact: a grouped count aggregates partially before its shuffle,
    so it is as cheap as a sketch for a key with few distinct values.
    """
    counts = materialize(df.groupBy(key).agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n").alias("t")).first()["t"] or 0
    if not total:
        return counts.select(key, F.lit(None).cast("double").alias("est_share")).limit(0)
    share = F.col("n") / F.lit(float(total))
    return (counts.where(F.col(key).isNotNull()).select(key, share.alias("est_share"))
            .where(F.col("est_share") >= F.lit(float(threshold))))


def sampled_key_share(df: DataFrame, key: str = "pulocationid", fraction: float = 0.1,
                      seed: int | None = None) -> DataFrame:
    """Each key's share estimated from a Bernoulli sample of rows (NULL key included)."""
    sample = df.sample(withReplacement=False, fraction=fraction, seed=seed)
    counts = materialize(sample.groupBy(key).agg(F.count(F.lit(1)).alias("sampled_rows")))
    size = counts.agg(F.sum("sampled_rows").alias("t")).first()["t"] or 0
    est = F.try_divide(F.col("sampled_rows").cast("double"), F.lit(float(size)))
    return counts.select(key, "sampled_rows", est.alias("est_share"))


def partition_files(table: DataFrame, partition: str = "pickup_date") -> DataFrame:
    """Per partition of a file-based table: data files, bytes and rows.

    Read from the scan's file metadata, so only the partition column and the
    file of each row are produced; shows whether refreshes left many small files.
    """
    per_file = (table.select(partition, F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.file_size").alias("_size"))
                .groupBy(partition, "_file")
                .agg(F.count(F.lit(1)).alias("_rows"), F.max("_size").alias("_size")))
    return per_file.groupBy(partition).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_size").alias("bytes"), F.sum("_rows").alias("rows"))


ZONE_DAY_VALUES = ("trip_count", "avg_fare_amount", "avg_tip_amount", "avg_trip_distance",
                   "total_amount_sum")


def refresh_audit(before: DataFrame, after: DataFrame, days) -> DataFrame:
    """Per refreshed pickup day: zone-day rows and trips before and after a refresh.

    `before` and `after` are zone-day rows (at most one per zone and day). Both
    sides are tagged and grouped by zone and day in one shuffle, so the NULL
    zone pairs up like any other; a zone counts as changed when it is on both
    sides with any differing value. Every day in `days` gets a row, with zeros
    where neither side has rows.
    """
    keys = list(ZONE_DAY_KEYS)
    day_list = sorted(set(days))
    values = F.struct(*ZONE_DAY_VALUES)

    def side(df: DataFrame, tag: int) -> DataFrame:
        return (df.where(F.col("pickup_date").isin(day_list))
                .select(*keys, F.lit(tag).alias("_side"), values.alias("_values")))

    tagged = side(before, 1).unionByName(side(after, 2))
    per_zone = tagged.groupBy(*keys).agg(
        F.max(F.when(F.col("_side") == 1, F.col("_values"))).alias("_b"),
        F.max(F.when(F.col("_side") == 2, F.col("_values"))).alias("_a"))
    b, a = F.col("_b"), F.col("_a")
    both = b.isNotNull() & a.isNotNull()
    per_day = per_zone.groupBy("pickup_date").agg(
        F.count_if(b.isNotNull()).alias("zones_before"),
        F.count_if(a.isNotNull()).alias("zones_after"),
        F.count_if(a.isNotNull() & b.isNull()).alias("zones_added"),
        F.count_if(b.isNotNull() & a.isNull()).alias("zones_removed"),
        F.count_if(both & ~b.eqNullSafe(a)).alias("zones_changed"),
        F.sum(b["trip_count"]).alias("trips_before"),
        F.sum(a["trip_count"]).alias("trips_after"))
    # One row per requested day; per_day holds at most as many rows, so both are small.
    spark = before.sparkSession
    requested = spark.createDataFrame([(d,) for d in day_list], "pickup_date date")
    counts = ["zones_before", "zones_after", "zones_added", "zones_removed", "zones_changed",
              "trips_before", "trips_after"]
    zero = F.lit(0).cast("bigint")
    joined = requested.join(F.broadcast(per_day), "pickup_date", "left")
    return joined.select("pickup_date",
                         *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in counts])

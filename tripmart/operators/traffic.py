"""Reports on how trips use the city over time: flows, balance and trips under way.

All take cleaned detail rows. Trips are counted per value of time, duration or zone
before anything is ordered, so no task sees all trips of a busy zone or hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import wall_clock_micros
from tripmart.operators.aggregation import exact_sum
from tripmart.schemas import DROPOFF_TS, PICKUP_TS, ZONE

DROPOFF_ZONE = "dolocationid"
_MINUTE = 60_000_000


def _with_total(df: DataFrame, keys: list[str], order: str, value: str, name: str) -> DataFrame:
    """Adds the running total of value within keys, in the given order."""
    return df.withColumn(name, F.sum(value).over(Window.partitionBy(*keys).orderBy(order)))


def peak_trips_in_progress(detail: DataFrame) -> DataFrame:
    """For every hour in which a trip starts, the most trips under way at a pickup time, and when first.

    A trip is under way from its pickup time to just before its drop-off time;
    trips whose drop-off is not later than their pickup play no part.

    Starts and ends are counted per point in time. Hours are swept on their own,
    each from the number of trips that earlier hours leave under way: a running
    total over one row per hour of the calendar.
    """
    trips = detail.where(F.col(DROPOFF_TS) > F.col(PICKUP_TS))
    events = trips.select(F.explode(F.array(
        F.struct(F.col(PICKUP_TS).alias("at"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
        F.struct(F.col(DROPOFF_TS).alias("at"), F.lit(0).alias("started"), F.lit(1).alias("ended")))).alias("e")).select("e.*")
    moments = events.groupBy("at").agg(F.sum("started").alias("started"), (F.sum("started") - F.sum("ended")).alias("change"))
    moments = moments.withColumns({"pickup_date": F.to_date("at"), "pickup_hour": F.hour("at").cast("int")})
    hour = ["pickup_date", "pickup_hour"]
    hours = moments.groupBy(*hour).agg(F.sum("change").alias("left"))
    # A few rows a day: the calendar bounds them, not the number of trips.
    earlier = Window.orderBy(*hour).rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select(*hour, F.coalesce(F.sum("left").over(earlier), F.lit(0)).alias("carried"))
    swept = _with_total(moments, hour, "at", "change", "so_far").where("started > 0").join(carried, hour)
    under_way = F.col("carried") + F.col("so_far")
    return (swept.groupBy(*hour)
            .agg(F.max(under_way).alias("peak_trips"), F.min_by("at", F.struct(-under_way, "at")).alias("peak_at")))


def group_medians(values: DataFrame, keys: list[str], value: str, width: int) -> DataFrame:
    """The exact median of a whole-number column per group; keys may be NULL, values not.

    Ranks are found in two steps: counts per range of `width` values tell in which
    range the middle of each group lies, then only that range is counted value by
    value. So neither step orders more rows of a group than it has ranges, or
    different values in one range.
    """
    counted = values.groupBy(*keys, F.floor(F.col(value) / width).alias("range"), value).agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.groupBy(*keys, "range").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy(*keys))
    ranges = _with_total(ranges.withColumn("of", total), keys, "range", "n", "up_to")
    # The two middle ranks; the same one twice for an odd number of rows.
    ranks = F.array(F.floor((F.col("of") + 1) / 2), F.floor(F.col("of") / 2) + 1)
    before = F.col("up_to") - F.col("n")
    wanted = ranges.select(*keys, "range", F.transform(
        F.filter(ranks, lambda r: (r > before) & (r <= F.col("up_to"))), lambda r: r - before).alias("ranks")).where(F.size("ranks") > 0)

    group = [*keys, "range"]
    wanted = wanted.select(*(F.col(k).alias(f"of_{k}") for k in group), "ranks")
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in group]
    inside = counted.join(wanted, same).select(*group, value, "n", "ranks")
    inside = _with_total(inside, [*keys, "range"], value, "n", "up_to")
    hits = F.size(F.filter("ranks", lambda r: (r > F.col("up_to") - F.col("n")) & (r <= F.col("up_to"))))
    return (inside.withColumn("hits", hits).where("hits > 0").groupBy(*keys)
            .agg((F.sum(F.col(value) * F.col("hits")) / 2).alias("median")))


def zone_pair_flows(detail: DataFrame) -> DataFrame:
    """Trips from zone to zone: number, share of the pickup zone, median minutes and mean fare.

    Only trips whose drop-off is later than their pickup have a duration; the
    median is NULL where a pair has none. A NULL zone is a zone of its own.
    """
    pair = [ZONE, DROPOFF_ZONE]
    flows = detail.groupBy(*pair).agg(F.count(F.lit(1)).alias("trip_count"),
                                      F.try_divide(exact_sum("fare_amount"), F.count("fare_amount")).alias("avg_fare_amount"))
    share = F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy(ZONE))
    lasting = detail.where(F.col(DROPOFF_TS) > F.col(PICKUP_TS)).select(*pair, (wall_clock_micros(DROPOFF_TS) - wall_clock_micros(PICKUP_TS)).alias("micros"))
    medians = group_medians(lasting, pair, "micros", _MINUTE).withColumnsRenamed({k: f"of_{k}" for k in pair})
    return (flows.withColumn("pickup_share", share)
            .join(medians, [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in pair], "left")
            .select(*pair, "trip_count", "pickup_share",
                    (F.col("median") / _MINUTE).alias("median_minutes"), "avg_fare_amount"))


def zone_balance_by_hour(detail: DataFrame) -> DataFrame:
    """Pickups, drop-offs and their difference per zone and hour of day; unknown places are left out."""
    ends = F.array(F.struct(F.col(ZONE).alias("location_id"), F.hour(PICKUP_TS).cast("int").alias("hour"), F.lit(1).alias("pickup")),
                   F.struct(F.col(DROPOFF_ZONE).alias("location_id"), F.hour(DROPOFF_TS).cast("int").alias("hour"), F.lit(0).alias("pickup")))
    counted = (detail.select(F.explode(ends).alias("e")).select("e.*").where("location_id is not null")
               .groupBy("location_id", "hour").agg(F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs")))
    return counted.withColumn("net", F.col("dropoffs") - F.col("pickups"))


def delivery_completeness(rows: DataFrame) -> DataFrame:
    """Per pickup day and delivery lag, the trips delivered so far and their share of all.

    rows are cleaned trips with pickup_date and the landing_date of their file.
    Lags may be negative, for trips dated after their file landed.
    """
    lag = F.date_diff("landing_date", "pickup_date").alias("lag_days")
    counted = rows.groupBy("pickup_date", lag).agg(F.count(F.lit(1)).alias("trips"))
    every = F.sum("trips").over(Window.partitionBy("pickup_date"))
    return (_with_total(counted, ["pickup_date"], "lag_days", "trips", "trips_so_far")
            .withColumn("complete_share", F.col("trips_so_far") / every))


def start_slots(detail: DataFrame, wait: int) -> DataFrame:
    """Per zone pair and slot of `wait` microseconds, the trips that start in it, and the first and last start."""
    at = wall_clock_micros(PICKUP_TS).alias("at")
    slot = (F.col("at") - F.pmod("at", F.lit(max(wait, 1)))).alias("slot")
    return (detail.select(ZONE, DROPOFF_ZONE, at).groupBy(ZONE, DROPOFF_ZONE, slot)
            .agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")))


def shared_ride_potential(detail: DataFrame, wait_minutes: int = 5) -> DataFrame:
    """Per pickup and drop-off zone, the most pairs of trips that could have shared a cab.

    Two trips can share if they start at most wait_minutes apart, and each trip
    shares with at most one other. Trips without both zones play no part.

    In a run of trips where each starts within the wait of the one before it,
    neighbours pair up, so a run of n trips gives n // 2 pairs, and no trip can
    share across runs. Trips that start in the same slot of the clock, as long as
    the wait, are in one run. They are counted together first, so the calendar
    bounds the rows of a zone pair that are put in order, not its trips.
    """
    pair = [ZONE, DROPOFF_ZONE]
    wait = wait_minutes * _MINUTE
    slots = start_slots(detail.where(F.col(ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull()), wait)
    gap = F.col("first") - F.lag("last").over(Window.partitionBy(*pair).orderBy("slot"))
    runs = (_with_total(slots.withColumn("new", F.when(gap > wait, 1).otherwise(0)), pair, "slot", "new", "run")
            .groupBy(*pair, "run").agg(F.sum("n").alias("n")))
    return (runs.groupBy(*pair).agg(F.sum("n").alias("trips"), F.sum(F.floor(F.col("n") / 2)).alias("shared_pairs"))
            .withColumn("saved_share", F.col("shared_pairs") / F.col("trips")))

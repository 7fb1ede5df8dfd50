import datetime as dt
import os
import random
import statistics

import pytest

from tests.conftest import data_root
from tripmart.operators.cleaning import build_detail
from tripmart.operators.forecast import forecast_demand
from tripmart.operators.traffic import delivery_completeness, group_medians, peak_trips_in_progress, shared_ride_potential, start_slots, zone_pair_flows

SCHEMA = ("pulocationid int, dolocationid int, tpep_pickup_datetime timestamp_ntz, "
          "tpep_dropoff_datetime timestamp_ntz, fare_amount double")


def test_peaks_equal_a_count_at_every_pickup_time(spark):
    rng = random.Random(5)
    start = dt.datetime(2025, 1, 1, 22)
    trips = []
    for _ in range(150):
        at = start + dt.timedelta(minutes=rng.randrange(240))
        trips.append((1, 2, at, at + dt.timedelta(minutes=rng.choice([-5, 0, 1, 20, 90, 1500])), 1.0))
    lasting = [(a, b) for _, _, a, b, _ in trips if b > a]
    want = {}
    for at in sorted({a for a, _ in lasting}):
        n = sum(a <= at < b for a, b in lasting)
        hour = (at.date(), at.hour)
        if n > want.get(hour, (0, None))[0]:
            want[hour] = (n, at)
    got = peak_trips_in_progress(spark.createDataFrame(trips, SCHEMA)).collect()
    assert {(r.pickup_date, r.pickup_hour): (r.peak_trips, r.peak_at) for r in got} == want
    assert len(got) == len(want)


def test_medians_of_even_odd_and_null_groups(spark):
    rng = random.Random(2)
    values = {k: [rng.randrange(300) for _ in range(n)] for k, n in [(1, 1), (2, 2), (3, 51), (4, 80), (None, 7)]}
    rows = [(k, v) for k, several in values.items() for v in several]
    got = group_medians(spark.createDataFrame(rows, "k int, v long"), ["k"], "v", 10).collect()
    assert {r.k: r.median for r in got} == {k: statistics.median(v) for k, v in values.items()}


def test_a_pair_without_lasting_trips_has_no_median(spark):
    at = dt.datetime(2025, 1, 1)
    trips = [(1, None, at, at, 4.0), (1, None, at, at - dt.timedelta(hours=1), 6.0), (1, 2, at, at + dt.timedelta(seconds=90), 1.0)]
    got = {r.dolocationid: tuple(r)[2:] for r in zone_pair_flows(spark.createDataFrame(trips, SCHEMA)).collect()}
    assert got == {None: (2, 2 / 3, None, 5.0), 2: (1, 1 / 3, 1.5, 1.0)}


def most_pairs(times, wait):
    """By trying for the earliest trip both to leave it alone and to pair it with any other."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    return max([most_pairs(rest, wait)] + [1 + most_pairs(rest[:i] + rest[i + 1:], wait)
                                           for i, t in enumerate(rest) if t - first <= wait])


@pytest.mark.parametrize("minutes", [5, 12])
def test_shared_rides_are_the_most_pairs_also_across_midnights(spark, minutes):
    rng = random.Random(minutes)
    start = dt.datetime(2025, 1, 1, 23, 40)
    times = {zone: sorted(start + dt.timedelta(minutes=rng.randrange(40)) for _ in range(zone)) for zone in range(1, 9)}
    # Two days without a gap of more than five minutes, so that a run spans a whole day.
    times[20] = [start + dt.timedelta(minutes=5 * i) for i in range(601)]
    trips = [(zone, 2, at, at, 1.0) for zone, several in times.items() for at in several] + [(None, 2, start, start, 1.0)]
    detail = spark.createDataFrame(trips, SCHEMA).selectExpr("*", "to_date(tpep_pickup_datetime) as pickup_date")
    got = {r.pulocationid: (r.trips, r.shared_pairs) for r in shared_ride_potential(detail, minutes).collect()}
    want = {zone: (len(t), most_pairs(t, dt.timedelta(minutes=minutes))) for zone, t in times.items() if zone < 20}
    assert got == want | {20: (601, 300)}


def test_trips_of_one_slot_are_put_in_order_as_one_row(spark):
    start = dt.datetime(2025, 1, 1, 8)
    trips = [(1, 2, start + dt.timedelta(seconds=s), start, 1.0) for s in range(600)]
    slots = start_slots(spark.createDataFrame(trips, SCHEMA), 300_000_000).orderBy("slot").collect()
    assert [(r.n, r["last"] - r["first"]) for r in slots] == [(300, 299_000_000)] * 2


def test_completeness_rises_to_one(spark):
    day = dt.date(2025, 1, 5)
    rows = [(day, day + dt.timedelta(days=d)) for d in (1, 1, 1, 4, -2)]
    got = delivery_completeness(spark.createDataFrame(rows, "pickup_date date, landing_date date")).orderBy("lag_days")
    assert [tuple(r)[1:] for r in got.collect()] == [(-2, 1, 1, 0.2), (1, 3, 4, 0.8), (4, 1, 5, 1.0)]


@pytest.fixture(scope="module")
def january(spark):
    return build_detail(spark.read.parquet(os.path.join(data_root(), "sf0.01", "taxi_trips.parquet")))


def test_forecast_beats_the_week_before_and_ignores_later_trips(spark, january):
    first, known, last = dt.date(2025, 1, 1), dt.date(2025, 1, 24), dt.date(2025, 1, 31)
    forecast = forecast_demand(january, first, known, last).toPandas()
    trips = january.groupBy("pulocationid", "pickup_date").count().toPandas()
    demand = {(r.pulocationid, r.pickup_date): r.count for r in trips.itertuples(index=False)}
    week = dt.timedelta(days=7)
    before = [demand.get((r.pulocationid, r.pickup_date - week), 0) for r in forecast.itertuples()]
    assert (forecast["actual_trips"] == [demand.get((r.pulocationid, r.pickup_date), 0) for r in forecast.itertuples()]).all()
    assert forecast["forecast_trips"].ge(0).all() and len(forecast) == 7 * forecast["pulocationid"].nunique()
    assert ((forecast["forecast_trips"] - forecast["actual_trips"]) ** 2).sum() < ((before - forecast["actual_trips"]) ** 2).sum()

    cut = forecast_demand(january.where("pickup_date <= '2025-01-24'"), first, known, last).toPandas()
    key = ["pulocationid", "pickup_date"]
    both = forecast.merge(cut, on=key)
    assert len(both) == len(forecast) == len(cut)
    assert both["forecast_trips_x"].to_numpy() == pytest.approx(both["forecast_trips_y"].to_numpy())

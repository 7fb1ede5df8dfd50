import datetime as dt
import random

import pytest

from tripmart.operators.fares import fare_audit

SCHEMA = ("vendorid int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
          "pulocationid int, dolocationid int, ratecodeid int, fare_amount double, pickup_date date")


def _trip(day, miles, minutes, fare, code=1):
    at = dt.datetime(2025, 1, day, 9)
    return (1, at, at + dt.timedelta(minutes=minutes), miles, 1, 2, code, fare, at.date())


def _learned():
    rng = random.Random(1)
    trips = []
    for _ in range(400):
        miles, minutes = rng.uniform(0.5, 20), rng.randrange(3, 60)
        trips += [_trip(3, miles, minutes, 3 + 2 * miles + 0.5 * minutes), _trip(4, miles, minutes, 70.0, code=2)]
    return trips + [_trip(5, 2.0, 10, 900.0)] * 3  # wrong charges


def test_fares_follow_distance_time_and_rate_code(spark):
    judged = [_trip(25, 10.0, 20, 133.0), _trip(26, 5.0, 30, 70.0, code=2), _trip(27, 10.0, 20, 33.0, code=None)]
    got = {r.fare_amount: r for r in fare_audit(spark.createDataFrame(_learned() + judged, SCHEMA), dt.date(2025, 1, 24)).collect()}
    assert len(got) == 3
    assert got[133.0].expected_fare == pytest.approx(33, abs=0.01) and got[133.0].deviation == pytest.approx(100, abs=0.01)
    assert got[70.0].deviation == pytest.approx(0, abs=0.01)


def test_absurd_distances_and_times_leave_fares_finite(spark):
    judged = [_trip(25, 192166.0, 20, 30.0), _trip(25, 5.0, -70, 20.0), _trip(25, float("inf"), -70, 25.0), _trip(26, 1.0, 1, float("inf"))]
    got = fare_audit(spark.createDataFrame(_learned() + judged, SCHEMA), dt.date(2025, 1, 24)).collect()
    assert len(got) == 3 and all(3 < r.expected_fare < 100 for r in got)
    assert fare_audit(spark.createDataFrame([], SCHEMA), dt.date(2025, 1, 24)).count() == 0

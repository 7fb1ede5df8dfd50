"""Reports over a small summary, with results worked out by hand."""

import datetime as dt

import pytest

from tripmart.operators import reports

STRAY, FRIDAY, SATURDAY = dt.date(2009, 1, 1), dt.date(2025, 1, 3), dt.date(2025, 1, 4)


@pytest.fixture(scope="module")
def summary(spark):
    return spark.createDataFrame([
        (FRIDAY, 1, 10, 20.0, 4.0, 300.0), (FRIDAY, 2, 30, 10.0, None, 400.0),
        (SATURDAY, 1, 30, 40.0, 8.0, 1500.0), (SATURDAY, None, 5, 10.0, 1.0, 60.0),
        (SATURDAY, 3, 40, 30.0, 3.0, 1400.0), (STRAY, 999, 1, 50.0, 10.0, 70.0),
    ], "pickup_date date, pulocationid int, trip_count bigint, avg_fare_amount double, avg_tip_amount double, total_amount_sum double")


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame([(1, "North", "Airport", "Airport"), (2, "South", "Harbor", "Core"), (3, "Unknown", None, None)],
                                 "location_id int, borough string, zone_name string, service_zone string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trips_by_zone_and_ranking(summary, zones):
    assert set(rows(reports.zone_volume(summary))) == {(1, 40), (2, 30), (3, 40), (None, 5), (999, 1)}
    assert rows(reports.top_zones(summary, 3)) == [(1, 1, 40), (2, 3, 40), (3, 2, 30)]
    assert rows(reports.top_zones_named(summary, zones, 4)) == [
        (1, 1, "Airport", "North", 40), (2, 3, None, "Unknown", 40), (3, 2, "Harbor", "South", 30), (4, 999, None, None, 1)]
    assert (None, None, None, 5) in rows(reports.zone_volume_named(summary, zones))


def test_days(summary):
    assert rows(reports.daily_trend(summary)) == [(STRAY, 1), (FRIDAY, 40), (SATURDAY, 75)]
    assert set(rows(reports.daily_revenue(summary))) == {(STRAY, 1, 70.0), (FRIDAY, 40, 700.0), (SATURDAY, 75, 2960.0)}
    assert set(rows(reports.weekend_split(summary))) == {("weekday", 2, 41, 20.5), ("weekend", 1, 75, 75.0)}
    assert rows(reports.selected_zones_trend(summary, [1, 999])) == [(STRAY, 1), (FRIDAY, 10), (SATURDAY, 30)]


def test_fares_and_tips(summary):
    points = reports.zone_fare_tip(summary)
    assert set(rows(points)) == {(1, 40, 35.0, 7.0), (2, 30, 10.0, None), (3, 40, 30.0, 3.0), (None, 5, 10.0, 1.0), (999, 1, 50.0, 10.0)}
    assert rows(reports.high_value_zones(summary)) == [
        (1, 999, 1, 50.0, 10.0, 60.0), (2, 1, 40, 35.0, 7.0, 42.0), (3, 3, 40, 30.0, 3.0, 33.0)]
    (count, r), = rows(reports.fare_tip_correlation(points))
    assert count == 3 and r == pytest.approx(0.9347, abs=1e-4)
    (count, r), = rows(reports.fare_tip_correlation(points.where("pulocationid = 1")))
    assert (count, r) == (1, None)


def test_restricting_the_summary(summary):
    kept = reports.slice_summary(summary, zones=[1, 3], start=FRIDAY, end=FRIDAY)
    assert rows(kept.select("pulocationid", "trip_count")) == [(1, 10)]
    assert reports.slice_summary(summary, start=FRIDAY).count() == 5

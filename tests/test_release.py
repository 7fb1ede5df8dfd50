import datetime as dt

from tripmart.operators.release import public_summary

SCHEMA = "pickup_date date, pulocationid int, fare_amount double, tip_amount double, total_amount double"


def _trips(day, zone, n):
    return [(dt.date(2025, 1, day), zone, 10.0, None, 12.5)] * n


def test_few_trips_are_only_published_together(spark):
    rows = (_trips(1, 7, 10) + _trips(1, 8, 9) + _trips(1, None, 1)  # 8 and NULL make up the day's row
            + _trips(2, 7, 9) + _trips(3, 7, 1))  # ten trips over two dates
    got = {tuple(r)[:4]: tuple(r)[4:] for r in public_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    ten = (10.0, None, 125.0)
    assert got == {("zone", dt.date(2025, 1, 1), 7, 10): ten, ("day", dt.date(2025, 1, 1), None, 10): ten,
                   ("rest", None, None, 10): ten}


def test_too_few_trips_of_all_dates_are_withheld(spark):
    rows = _trips(1, None, 10) + _trips(2, 7, 9)
    got = public_summary(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.level, r.pulocationid, r.trip_count) for r in got] == [("zone", None, 10)]
    assert public_summary(spark.createDataFrame([], SCHEMA)).count() == 0

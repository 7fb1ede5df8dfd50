import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.fixtures import BASIC_KEPT, EDGE_ROWS, STRICT_KEPT, STRICT_ZONE_DAY, write_file
from tripmart.operators.aggregation import zone_day_stats
from tripmart.operators.cleaning import (
    add_time_dimensions, build_detail, cast_trips, clean_trips, narrow_codes,
)
from tripmart.sources.landing import read_raw_csv


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    write_file(folder, "edge.csv", EDGE_ROWS)
    return cast_trips(read_raw_csv(spark, folder)).cache()


def _rows(df):
    return {r.dolocationid for r in df.select("dolocationid").collect()}


def test_raw_scan_reads_every_data_line(raw):
    assert raw.count() == len(EDGE_ROWS)
    row2 = raw.where("dolocationid = 2").first()
    assert row2.store_and_fwd_flag == "N,Y"
    assert row2.tip_amount is None


def test_bad_values_become_null(raw):
    row11 = raw.where("dolocationid = 11").first()
    assert row11.tpep_pickup_datetime is None
    assert raw.where("dolocationid = 14").first().fare_amount is None
    short = raw.where("dolocationid = 15").first()
    assert short.payment_type is None and short.cbd_congestion_fee is None


def test_strict_and_basic_keep_the_documented_rows(raw):
    assert _rows(clean_trips(raw, "strict")) == STRICT_KEPT
    assert _rows(clean_trips(raw, "basic")) == BASIC_KEPT


def test_strict_narrows_after_testing(raw):
    detail = build_detail(raw, "strict")
    by_row = {r.dolocationid: r for r in detail.collect()}
    assert by_row[6].passenger_count == 0
    assert by_row[3].passenger_count == 1
    assert by_row[1].pickup_weekday == "Saturday"
    assert by_row[3].pickup_weekday == "Sunday" and by_row[3].pickup_hour == 0


def test_basic_has_numbered_weekday(raw):
    detail = build_detail(raw, "basic")
    by_row = {r.dolocationid: r for r in detail.collect()}
    assert by_row[1].pickup_weekday == "7"
    assert by_row[3].pickup_weekday == "1"


def test_time_dimensions_ignore_the_session_zone(spark, raw):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = add_time_dimensions(raw).where("dolocationid = 2").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.pickup_date, row.pickup_hour, row.pickup_weekday) == (
        dt.date(2025, 1, 4), 23, "Saturday")


def test_narrowing_is_lenient(spark):
    df = spark.createDataFrame([(1.9, 2.0), (float("nan"), -1.5), (3e10, None)],
                               "passenger_count double, ratecodeid double")
    got = [tuple(r) for r in narrow_codes(df).collect()]
    assert got == [(1, 2), (None, -1), (None, None)]


@pytest.mark.parametrize("salt", [None, 1, 3, 10])
def test_zone_day_matches_hand_computed_values(raw, salt):
    detail = build_detail(raw, "strict")
    for avg_over, tip_index in (("rows", 2), ("non_null", 3)):
        got = zone_day_stats(detail, avg_over=avg_over, salt_buckets=salt).collect()
        assert len(got) == len(STRICT_ZONE_DAY)
        for r in got:
            exp = STRICT_ZONE_DAY[(r.pulocationid, r.pickup_date.isoformat())]
            assert r.trip_count == exp[0]
            assert r.avg_fare_amount == pytest.approx(exp[1])
            assert r.avg_tip_amount == (None if exp[tip_index] is None else pytest.approx(exp[tip_index]))
            assert r.avg_trip_distance == pytest.approx(exp[4])
            assert r.total_amount_sum == pytest.approx(exp[5])


def test_zone_day_columns(raw):
    cols = zone_day_stats(build_detail(raw, "strict")).columns
    assert cols == ["pulocationid", "trip_count", "avg_fare_amount", "avg_tip_amount",
                    "avg_trip_distance", "total_amount_sum", "pickup_date"]


def test_salted_equals_plain_on_real_rows(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    detail = build_detail(trips, "strict")
    plain = zone_day_stats(detail)
    for buckets in (1, 7, 10):
        salted = zone_day_stats(detail, salt_buckets=buckets)
        assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0
    assert plain.agg(F.sum("trip_count")).first()[0] == detail.count()

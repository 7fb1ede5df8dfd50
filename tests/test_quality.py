import datetime as dt

from pyspark.sql import functions as F

from tripmart.operators import landing_checks, quality
from tripmart.operators.cleaning import build_detail


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, dt.datetime(2025, 1, 2), t) for i, (f, n, t) in enumerate(rows)],
        "line_id long, file_name string, line_no int, landed_at timestamp_ntz, line string")


GOOD = "1,2025-01-04 08:15:00,2025-01-04 08:45:00,1.0,10.0,1.0,N,132,1,1,40.00,0,0.5,8.00,0,1,49.50,0,0,0"
HEADER = ("vendorid,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,"
          "ratecodeid,store_and_fwd_flag,pulocationid,dolocationid,payment_type,fare_amount,extra,"
          "mta_tax,tip_amount,tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,"
          "airport_fee,cbd_congestion_fee")


def test_line_status_takes_the_first_failing_check(spark):
    lines = _lines(spark, [
        ("a", 1, "\ufeff" + HEADER.upper() + "\r"),
        ("a", 2, GOOD + "\r"),
        ("a", 3, GOOD.replace("N,132", '"N,Y",132')),
        ("a", 4, GOOD[:40]),
        ("a", 5, GOOD.replace("2025-01-04 08:15:00", "2025-01-32 10:00:00")),
        ("a", 6, GOOD.replace("40.00", " 12.50 ")),
        ("a", 7, GOOD.replace("40.00", "NaN")),
        ("a", 8, GOOD.replace("40.00", "1e400")),
        ("a", 9, GOOD.replace("40.00", "abc").replace("08:45:00", "08:45")),
        ("a", 10, "\r"),
        ("a", 11, ""),
        ("a", 12, GOOD.replace(",0,0,0", ",,,")),
        ("a", 13, GOOD + ",EXTRA,junk"),
    ])
    got = {r.line_no: r.status for r in landing_checks.validate_lines(lines).collect()}
    assert got == {2: "ok", 3: "ok", 4: "field_count", 5: "bad_time", 6: "ok", 7: "ok",
                   8: "bad_number", 9: "bad_time", 12: "ok", 13: "field_count"}


def test_header_check(spark):
    lines = _lines(spark, [("a", 1, "\ufeff" + HEADER.upper() + "\r"), ("b", 1, HEADER + ",x"),
                           ("c", 1, HEADER.replace("extra", "extras"))])
    got = {r.file_name: (r.header_fields, r.header_ok) for r in landing_checks.header_check(lines).collect()}
    assert got == {"a": (20, True), "b": (21, False), "c": (20, False)}


def test_file_days(spark):
    lines = _lines(spark, [("a", 1, HEADER), ("a", 2, GOOD), ("a", 3, GOOD),
                           ("a", 4, GOOD.replace("2025-01-04 08:15:00", "not-a-date")), ("a", 5, " ")])
    got = {(r.pickup_date, r.data_rows) for r in landing_checks.file_days(lines).collect()}
    assert got == {(dt.date(2025, 1, 4), 2), (None, 1)}


def _keyed(spark, counts):
    rows = [(k,) for k, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "pulocationid int")


def test_key_skew_against_brute_force(spark):
    counts = {1: 60, 2: 5, 3: 5, None: 10, 4: 1}
    got = {r.pulocationid: r for r in quality.key_skew(_keyed(spark, counts), ["pulocationid"]).collect()}
    total, mean = sum(counts.values()), sum(counts.values()) / len(counts)
    for key, n in counts.items():
        assert got[key].trips == n
        assert abs(got[key].share - n / total) < 1e-12
        assert abs(got[key].ratio - n / mean) < 1e-12
        assert got[key].is_hot == (n / mean >= 5)


def test_hot_keys_report_exactly_the_heavy_keys(spark):
    counts = {1: 300, 2: 50, 3: 45, None: 400, **{k: 1 for k in range(10, 215)}}
    got = {r.pulocationid: r.est_share for r in quality.hot_keys(_keyed(spark, counts), threshold=0.05).collect()}
    total = sum(counts.values())
    assert set(got) == {k for k, n in counts.items() if k is not None and n / total >= 0.05}


def test_sampled_share_is_close_for_big_keys(spark):
    df = spark.range(200_000).select(F.when(F.col("id") % 10 < 3, 1).otherwise(F.col("id") % 50).cast("int").alias("pulocationid"))
    got = {r.pulocationid: r.est_share for r in quality.sampled_key_share(df, fraction=0.2, seed=7).collect()}
    assert abs(got[1] - 0.3) < 0.3 * 0.2


def test_duplicates_and_anomalies(spark, odd_dir):
    trips = spark.read.parquet(f"{odd_dir}/taxi_trips.parquet")
    dups = quality.duplicate_records(trips)
    repeated = {r.anomaly: r.rows for r in quality.anomaly_profile(trips).collect()}["repeated_row"]
    assert dups.agg(F.sum(F.col("copies") - 1)).first()[0] == repeated == trips.count() - trips.distinct().count()


def test_profile_diff_is_symmetric_difference(spark, small_dir):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    diff = quality.profile_diff(trips)
    strict = build_detail(trips, "strict").count()
    basic = build_detail(trips, "basic").count()
    only_strict = diff.where("kept_by = 'strict'").count()
    only_basic = diff.where("kept_by = 'basic'").count()
    assert strict - only_strict == basic - only_basic


def test_partition_files_count_every_row(spark, tmp_path, small_dir):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    detail = build_detail(trips)
    detail.write.partitionBy("pickup_date").parquet(str(tmp_path / "d"))
    stored = spark.read.parquet(str(tmp_path / "d"))
    files = quality.partition_files(stored).collect()
    assert sum(r.rows for r in files) == detail.count()
    assert len(files) == detail.select("pickup_date").distinct().count()
    assert all(r.files >= 1 and r.bytes > 0 for r in files)


def test_refresh_audit_counts_added_removed_and_changed_zones(spark):
    schema = ("pulocationid int, trip_count bigint, avg_fare_amount double, avg_tip_amount double, "
              "avg_trip_distance double, total_amount_sum double, pickup_date date")
    d1, d2, d3, d4 = (dt.date(2025, 1, d) for d in (5, 6, 7, 8))
    nan = float("nan")
    before = spark.createDataFrame([
        (1, 3, 10.0, 1.0, 2.0, 40.0, d1),     # unchanged
        (None, 2, 8.0, 0.0, 1.0, 20.0, d1),   # NULL zone, unchanged
        (2, 1, nan, 0.5, 1.0, 9.0, d1),       # NaN mean, unchanged
        (3, 4, 12.0, 2.0, 3.0, 60.0, d1),     # mean tip changes
        (4, 2, 9.0, 1.0, 1.5, 22.0, d2),      # removed
        (5, 7, 9.0, 1.0, 1.5, 80.0, d4),      # day not refreshed
    ], schema)
    after = spark.createDataFrame([
        (1, 3, 10.0, 1.0, 2.0, 40.0, d1),
        (None, 2, 8.0, 0.0, 1.0, 20.0, d1),
        (2, 1, nan, 0.5, 1.0, 9.0, d1),
        (3, 4, 12.0, 2.5, 3.0, 60.0, d1),
        (None, 5, 7.0, 1.0, 1.0, 45.0, d2),   # added, NULL zone
        (6, 1, 5.0, 0.0, 0.5, 7.0, d2),       # added
        (5, 8, 9.0, 1.0, 1.5, 90.0, d4),
    ], schema)
    got = {r.pickup_date: r.asDict() for r in quality.refresh_audit(before, after, [d1, d2, d3]).collect()}
    assert set(got) == {d1, d2, d3}
    want = {
        d1: dict(zones_before=4, zones_after=4, zones_added=0, zones_removed=0, zones_changed=1,
                 trips_before=10, trips_after=10),
        d2: dict(zones_before=1, zones_after=2, zones_added=2, zones_removed=1, zones_changed=0,
                 trips_before=2, trips_after=6),
        d3: dict(zones_before=0, zones_after=0, zones_added=0, zones_removed=0, zones_changed=0,
                 trips_before=0, trips_after=0),
    }
    for day, counts in want.items():
        assert {k: got[day][k] for k in counts} == counts, day

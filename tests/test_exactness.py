"""Values that a rounding sum, a split on quotes or a session setting would change."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tripmart import cli
from tripmart.functions import csv_fields
from tripmart.functions.calendar import weekday_name
from tripmart.operators.aggregation import zone_day_stats
from tripmart.plans.warehouse import build_warehouse, open_warehouse
from tripmart.schemas import TRIP_COLUMNS
from tripmart.sources.landing import parquet_to_csv, read_raw_csv, read_typed_csv
from tripmart.workspace import new_database_name

DAY = dt.date(2025, 1, 5)


@pytest.mark.parametrize("salt", [None, 4])
def test_fine_and_large_values_count_in_means(spark, salt):
    rows = [(1, DAY, 10.0, 0.004, 1e-9), (1, DAY, 1e17, 0.004, 3e-9), (2, DAY, 1e300, None, 0.1), (2, DAY, None, None, 0.2)]
    df = spark.createDataFrame(rows, "pulocationid int, pickup_date date, fare_amount double, trip_distance double, tip_amount double")
    df = df.withColumn("total_amount", F.lit(float("inf")))
    got = {r.pulocationid: r for r in zone_day_stats(df, salt_buckets=salt, salt_by=["fare_amount"]).collect()}
    assert got[1].avg_trip_distance == 0.004 and got[1].avg_fare_amount == 5e16 + 5
    assert got[1].avg_tip_amount == pytest.approx(2e-9) and got[1].total_amount_sum == float("inf")
    assert got[2].avg_fare_amount == 5e299 and got[2].avg_trip_distance is None
    assert got[2].avg_tip_amount == pytest.approx(0.15)


LINES = {
    '1,"a ""b, c"" d",x': ["1", 'a "b, c" d', "x"],
    '1,"N\\",x': ["1", "N\\", "x"],
    ",2,x": ["", "2", "x"],
    ",,": ["", "", ""],
    '"",b,"c,d"': ["", "b", "c,d"],
}


def test_reader_and_line_check_split_alike(spark, tmp_path):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    assert {r.line: r.f for r in df.select("line", csv_fields("line").alias("f")).collect()} == LINES
    (tmp_path / "part.csv").write_text("\n".join(["header", *LINES]))
    rows = [list(r)[:3] for r in read_raw_csv(spark, str(tmp_path)).collect()]
    assert [[v or "" for v in r] for r in rows] == list(LINES.values())


def test_text_survives_the_csv_round_trip(spark, small_dir, tmp_path):
    trips = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").limit(5)
    flags = [" N ", "", None, 'a "b", c\\', "N"]
    df = trips.withColumn("store_and_fwd_flag", F.explode(F.array(*map(F.lit, flags))))
    parquet_to_csv(spark, df, f"{tmp_path}/csv")
    got = [r.store_and_fwd_flag for r in read_typed_csv(spark, f"{tmp_path}/csv").collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, flags * 5))


def test_day_names_ignore_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")  # which skipped that day
    try:
        df = spark.sql("SELECT TIMESTAMP_NTZ '2011-12-30 12:00:00' AS t")
        assert df.select(weekday_name("t")).first()[0] == "Friday"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.fixture
def landing(spark, small_dir, tmp_path):
    """A landing folder and a function that delivers one made-up trip in a file of its own."""
    good = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").where(
        "payment_type = 1 and passenger_count = 1 and trip_distance > 1 and fare_amount > 5 and total_amount > 5 and tip_amount > 0 "
        "and pulocationid < 260 and tpep_dropoff_datetime > tpep_pickup_datetime").first()
    folder = tmp_path / "landing"

    def deliver(name, day="2025-01-05", landed=dt.datetime(2025, 1, 6)):
        values = good.asDict() | {"tpep_pickup_datetime": f"{day} 10:00:00", "tpep_dropoff_datetime": f"{day} 10:30:00"}
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(",".join(TRIP_COLUMNS) + "\n" + ",".join("" if values[c] is None else str(values[c]) for c in TRIP_COLUMNS) + "\n")
        at = landed.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (at, at))

    deliver.folder = str(folder)
    return deliver


def _trips(spark, wh):
    spark.catalog.refreshTable(wh.detail)
    return {str(r.pickup_date): r["count"] for r in spark.table(wh.detail).groupBy("pickup_date").count().collect()}


def test_refreshes_in_turn_keep_every_trip(spark, landing, tmp_path):
    database, location = new_database_name("turns"), f"{tmp_path}/warehouse"
    common = ["--landing", landing.folder, "--database", database, "--location", location]
    landing("one.csv")
    landing("two.csv")
    cli.main(["build", *common, "--raw-by-day"], spark)
    wh = open_warehouse(spark, database, location)
    assert _trips(spark, wh) == {"2025-01-05": 2}
    landing("three.csv")
    cli.main(["refresh", *common, "--days", "2025-01-05"], spark)
    landing("four.csv", landed=dt.datetime(2025, 1, 9))
    cli.main(["late", *common, "--landed-after", "2025-01-08T00:00:00"], spark)
    assert _trips(spark, wh) == {"2025-01-05": 4}


def test_files_of_one_name_in_two_folders_are_kept_apart(spark, landing, tmp_path):
    landing("drop=1/part.csv")
    wh = build_warehouse(spark, landing.folder, new_database_name("names"), f"{tmp_path}/warehouse", raw_by_day=True)
    landing("drop=2/part.csv", landed=dt.datetime(2025, 1, 9))
    cli.main(["late", "--landing", landing.folder, "--database", wh.database, "--location", wh.location,
              "--landed-after", "2025-01-08T00:00:00"], spark)
    assert _trips(spark, wh) == {"2025-01-05": 2}


def test_a_stopped_late_refresh_can_be_run_again(spark, landing, tmp_path, monkeypatch):
    landing("a.csv")
    landing("b.csv")
    wh = build_warehouse(spark, landing.folder, new_database_name("stops"), f"{tmp_path}/warehouse", raw_by_day=True)
    landing("a.csv", day="2025-01-07", landed=dt.datetime(2025, 1, 9))
    late = ["late", "--landing", landing.folder, "--database", wh.database, "--location", wh.location,
            "--landed-after", "2025-01-08T00:00:00"]
    with monkeypatch.context() as stop:
        def fail(*_):
            raise KeyboardInterrupt
        stop.setattr("tripmart.plans.deliveries.publish_summary", fail)
        with pytest.raises(KeyboardInterrupt):
            cli.main(late, spark)
    cli.main(late, spark)
    assert _trips(spark, wh) == {"2025-01-05": 1, "2025-01-07": 1}


def test_a_new_catalog_finds_the_copy_again(spark, landing, tmp_path):
    landing("a.csv")
    wh = build_warehouse(spark, landing.folder, new_database_name("first"), f"{tmp_path}/warehouse", raw_by_day=True)
    again = open_warehouse(spark, new_database_name("second"), wh.location)
    assert spark.table(again.raw_days).count() == 1

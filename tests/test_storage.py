import contextlib
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EDGE_ROWS, write_file
from tripmart.operators.aggregation import trip_summary, zone_day_stats
from tripmart.operators.cleaning import build_detail, cast_trips
from tripmart.schemas import DETAIL_SCHEMA, SUMMARY_SCHEMA, TRIP_COLUMNS
from tripmart.sources.landing import (
    parquet_to_csv, read_raw_csv, read_raw_table, read_typed_csv, register_raw_table,
)
from tripmart.sources.tables import (
    clear_partitions, conform, create_partitioned_table, create_text_table, export_csv,
    overwrite_partitions, overwrite_text_table, read_csv_export, read_partitions, use_database,
)
from tripmart.workspace import new_database_name


@pytest.fixture()
def db(spark, tmp_path):
    name = new_database_name("test")
    use_database(spark, name, str(tmp_path / "db"))
    return name, str(tmp_path)


@pytest.fixture(scope="module")
def detail(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing"))
    write_file(folder, "edge.csv", EDGE_ROWS)
    return build_detail(cast_trips(read_raw_csv(spark, folder)), "strict").cache()


def _days(df):
    return sorted({r.pickup_date for r in df.select("pickup_date").collect()})


def test_dynamic_overwrite_replaces_only_present_days(spark, db, detail):
    name, root = db
    table = create_partitioned_table(spark, f"{name}.detail", DETAIL_SCHEMA, location=f"{root}/detail")
    overwrite_partitions(detail, table)
    assert spark.table(table).count() == 6
    row3 = detail.where("dolocationid = 3")
    overwrite_partitions(row3, table)
    overwrite_partitions(row3, table)
    after = spark.table(table)
    assert after.where("pickup_date = DATE'2025-01-05'").count() == 1
    assert after.count() == 5
    assert _days(after) == _days(detail)


def test_static_table_is_refused(spark, db, detail):
    name, root = db
    spark.sql(f"CREATE TABLE {name}.plain (a INT, pickup_date DATE) USING orc "
              f"PARTITIONED BY (pickup_date) LOCATION '{root}/plain'")
    with pytest.raises(ValueError):
        overwrite_partitions(spark.createDataFrame([(1, dt.date(2025, 1, 1))], "a int, pickup_date date"),
                             f"{name}.plain")


def test_clear_partitions_empties_a_day(spark, db, detail):
    name, root = db
    table = create_partitioned_table(spark, f"{name}.detail", DETAIL_SCHEMA, location=f"{root}/detail")
    overwrite_partitions(detail, table)
    clear_partitions(spark, table, "pickup_date", [dt.date(2025, 1, 6), dt.date(2025, 3, 1)])
    assert dt.date(2025, 1, 6) not in _days(spark.table(table))
    assert spark.table(table).count() == 5


def test_partition_range_read_prunes(spark, db, detail):
    name, root = db
    table = create_partitioned_table(spark, f"{name}.detail", DETAIL_SCHEMA, location=f"{root}/detail")
    overwrite_partitions(detail, table)
    df = read_partitions(spark, table, "pickup_date", dt.date(2025, 1, 4), dt.date(2025, 1, 5))
    assert _days(df) == [dt.date(2025, 1, 4), dt.date(2025, 1, 5)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "PartitionFilters: [isnotnull(pickup_date" in plan


def test_text_table_keeps_nulls_and_replaces_rows(spark, db, detail):
    name, root = db
    summary = trip_summary(zone_day_stats(detail))
    table = create_text_table(spark, f"{name}.summary", SUMMARY_SCHEMA, location=f"{root}/summary")
    overwrite_text_table(summary, table)
    overwrite_text_table(summary.where("pickup_date >= DATE'2025-01-05'"), table)
    back = spark.table(table)
    assert back.count() == 2
    null_zone = back.where("pulocationid IS NULL").first()
    assert null_zone.avg_tip_amount is None and null_zone.total_amount_sum == 13.5
    text = "".join(open(os.path.join(root, "summary", f)).read()
                   for f in os.listdir(os.path.join(root, "summary")) if f.startswith("part-"))
    assert "\x01" in text and "\\N" in text


def test_csv_export_round_trip(spark, tmp_path, detail):
    summary = trip_summary(zone_day_stats(detail))
    path = export_csv(summary, str(tmp_path / "one"), single_file=True)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    assert open(os.path.join(path, parts[0])).readline().strip() == ",".join(SUMMARY_SCHEMA.fieldNames())
    back = read_csv_export(spark, path, SUMMARY_SCHEMA)
    assert back.exceptAll(summary).count() == 0 and summary.exceptAll(back).count() == 0


def test_parquet_to_csv_round_trip(spark, tmp_path, odd_dir):
    trips = spark.read.parquet(f"{odd_dir}/taxi_trips.parquet")
    path = parquet_to_csv(spark, trips, str(tmp_path / "landing"))
    back = read_typed_csv(spark, path)
    assert back.exceptAll(trips).count() == 0 and trips.exceptAll(back).count() == 0


def test_external_table_is_idempotent_and_does_not_own_files(spark, db):
    name, root = db
    folder = f"{root}/landing"
    write_file(folder, "a.csv", EDGE_ROWS[:5])
    write_file(folder, "b.csv", EDGE_ROWS[5:], newline="\r\n")
    register_raw_table(spark, f"{name}.raw", folder)
    register_raw_table(spark, f"{name}.raw", folder)
    raw = read_raw_table(spark, f"{name}.raw")
    assert raw.count() == len(EDGE_ROWS)
    assert raw.columns == [*TRIP_COLUMNS, "source_file"]
    assert {r.source_file for r in raw.select("source_file").distinct().collect()} == {"a.csv", "b.csv"}
    assert raw.where(F.col("cbd_congestion_fee").endswith("\r")).count() == 0
    spark.sql(f"DROP TABLE {name}.raw")
    assert sorted(os.listdir(folder)) == ["a.csv", "b.csv"]


def test_conform_by_name_and_leniently(spark):
    df = spark.createDataFrame([(1.9, "x", 5), (float("nan"), "y", 6)], "PASSENGER_COUNT double, extra_col string, VendorID int")
    out = conform(df, DETAIL_SCHEMA)
    assert out.columns == DETAIL_SCHEMA.fieldNames()
    rows = out.select("vendorid", "passenger_count", "pickup_date").collect()
    assert [tuple(r) for r in rows] == [(5, 1, None), (6, None, None)]

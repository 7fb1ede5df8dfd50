import datetime as dt
import os

from pyspark.sql import functions as F

from tripmart.operators.cleaning import build_detail
from tripmart.operators.aggregation import zone_day_stats
from tripmart.plans import monthly
from tripmart.plans.monthly import days_by_file, load_month, open_monthly_warehouse
from tripmart.workspace import new_database_name, new_run_folder


def test_a_corrected_file_replaces_only_its_own_rows(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    folder = new_run_folder(spark, "published")
    early = F.col("tpep_pickup_datetime") < "2025-01-05"
    versions = {"one": raw.where(early), "two": raw.where(~early), "shared": raw.where("pulocationid = 132"),
                "corrected": raw.where(~early).where("tpep_pickup_datetime >= '2025-01-10'")}
    for name, rows in versions.items():
        rows.write.parquet(f"{folder}/{name}")
    wh = open_monthly_warehouse(spark, new_database_name("monthly"), new_run_folder(spark, "monthly"))
    december, january, february = (dt.date(2024, 12, 1), dt.date(2025, 1, 1), dt.date(2025, 2, 1))
    for name, month in [("shared", february), ("two", january), ("one", december), ("corrected", january), ("corrected", january)]:
        load_month(spark, wh, f"{folder}/{name}", month)

    want = build_detail(versions["one"].union(versions["shared"]).union(versions["corrected"]))
    assert spark.table(wh.detail).drop("file_month").exceptAll(want).count() == 0
    assert spark.table(wh.detail).count() == want.count()
    stats = zone_day_stats(want)
    assert spark.table(wh.zone_day).exceptAll(stats).count() == 0 and spark.table(wh.zone_day).count() == stats.count()
    assert spark.table(wh.summary).count() == stats.count()
    assert days_by_file(spark, wh).agg(F.sum("trips")).first()[0] == want.count()


def test_a_monthly_file_is_read_once(spark, small_dir, monkeypatch):
    raw = spark.read.parquet(f"{small_dir}/taxi_trips.parquet")
    folder = new_run_folder(spark, "published").removeprefix("file:")
    raw.write.parquet(f"{folder}/january")
    write = monthly.overwrite_partitions

    def write_and_withdraw(rows, table):
        write(rows, table)
        os.rename(f"{folder}/january", f"{folder}/withdrawn")

    monkeypatch.setattr(monthly, "overwrite_partitions", write_and_withdraw)
    wh = open_monthly_warehouse(spark, new_database_name("monthly"), new_run_folder(spark, "monthly"))
    load_month(spark, wh, f"{folder}/january", dt.date(2025, 1, 1))
    stats = zone_day_stats(build_detail(raw))
    assert spark.table(wh.zone_day).exceptAll(stats).count() == 0 and spark.table(wh.zone_day).count() == stats.count()


def test_a_corrected_file_without_kept_trips_empties_its_days(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/taxi_trips.parquet").where("tpep_pickup_datetime < '2025-01-04'")
    folder = new_run_folder(spark, "published")
    versions = {"one": raw, "other": raw.where("pulocationid = 132"), "unkept": raw.withColumn("fare_amount", F.lit(None).cast("double"))}
    for name, rows in versions.items():
        rows.write.parquet(f"{folder}/{name}")
    wh = open_monthly_warehouse(spark, new_database_name("monthly"), new_run_folder(spark, "monthly"))
    january, february = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    for name, month in [("one", january), ("other", february), ("unkept", january), ("unkept", january)]:
        load_month(spark, wh, f"{folder}/{name}", month)
    want = build_detail(versions["other"])
    assert [r.file_month for r in spark.table(wh.detail).select("file_month").distinct().collect()] == [february]
    assert spark.table(wh.detail).count() == want.count()
    stats = zone_day_stats(want)
    assert spark.table(wh.zone_day).exceptAll(stats).count() == 0 and spark.table(wh.zone_day).count() == stats.count()

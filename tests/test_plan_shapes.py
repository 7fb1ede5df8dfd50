"""The physical plans have the shape the design relies on."""

import contextlib
import datetime as dt
import io

import pytest

from tripmart.jobs import quality as quality_jobs
from tripmart.jobs import reports as report_jobs
from tripmart.operators.aggregation import zone_day_stats
from tripmart.operators.cleaning import build_detail
from tripmart.operators.reversals import net_reversals
from tripmart.plans.warehouse import _day_filter
from tripmart.workspace import setting


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def trips(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/taxi_trips.parquet")


def test_plain_aggregate_shuffles_once_and_salted_twice(trips):
    detail = build_detail(trips)
    assert plan(zone_day_stats(detail), "simple").count("Exchange hashpartitioning") == 1
    salted = plan(zone_day_stats(detail, salt_buckets=10), "simple")
    assert salted.count("Exchange hashpartitioning") == 2


def test_aggregate_aggregates_partially_before_the_shuffle(trips):
    text = plan(zone_day_stats(build_detail(trips)), "simple")
    assert text.count("HashAggregate") >= 2 and "partial_sum" in text


def test_aggregate_reads_only_needed_columns(trips):
    text = plan(zone_day_stats(build_detail(trips)))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("vendorid", "store_and_fwd_flag", "mta_tax", "airport_fee"):
        assert unused not in schema
    assert "fare_amount" in schema and "tip_amount" in schema


def test_day_refresh_filter_reaches_the_scan(trips):
    text = plan(trips.where(_day_filter([dt.date(2025, 1, 5)])))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line][0]
    assert "tpep_pickup_datetime" in pushed and "GreaterThanOrEqual" in pushed


def test_zone_lookup_is_broadcast_after_a_size_check(spark, small_dir):
    text = plan(report_jobs.zone_name_lookup(spark, small_dir))
    assert "BroadcastHashJoin" in text


def test_no_python_evaluation_on_the_data_path(spark, small_dir):
    for df in (report_jobs.zone_fare_tip(spark, small_dir),
               quality_jobs.cleaning_rejects_by_rule(spark, small_dir),
               quality_jobs.trip_anomaly_profile(spark, small_dir),
               quality_jobs.landing_file_days(spark, small_dir)):
        df.collect()
        text = plan(df, "simple")
        assert "isFinalPlan=true" in text
        assert "PythonUDF" not in text and "EvalPython" not in text
        # Operators compiled by whole-stage code generation are marked *(n).
        assert "*(" in text


def test_anomaly_profile_scans_the_table_once(spark, small_dir):
    text = plan(quality_jobs.trip_anomaly_profile(spark, small_dir), "simple")
    assert text.count("FileScan parquet") == 1


def test_duplicate_profile_spreads_rows_before_it_groups_them(spark, small_dir):
    assert "REBALANCE_PARTITIONS" in plan(quality_jobs.duplicate_trip_profile(spark, small_dir), "simple")


def test_anomaly_profile_spreads_rows_before_it_groups_them(spark, small_dir):
    assert "REBALANCE_PARTITIONS" in plan(quality_jobs.trip_anomaly_profile(spark, small_dir), "simple")


def test_charges_unlike_any_reversal_are_not_shuffled(spark, trips):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        stood, _ = net_reversals(trips)
        lines = plan(stood, "simple").splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line]
    assert len(scans) == 1
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    above = [line for i, line in enumerate(lines[:scans[0]]) if depth[i] < min(depth[i + 1:scans[0] + 1])]
    assert any("Union" in line for line in above) and not any("Exchange" in line for line in above)

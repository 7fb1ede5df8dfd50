"""Scheduled runs and re-sent files against a full build over the same files."""

import datetime as dt
import os

import pytest

from tests.fixtures import EDGE_ROWS, write_file
from tests.test_plans import _layers
from tripmart.plans import deliveries
from tripmart.plans.deliveries import finished_runs, replace_resent_files, run_landing_date, run_schedule
from tripmart.plans.warehouse import build_warehouse, open_warehouse
from tripmart.sources.files import data_files
from tripmart.workspace import new_database_name


def deliver(folder, name, rows, day):
    at = dt.datetime(2025, 1, day, 23, 59, 59, tzinfo=dt.UTC).timestamp()
    os.utime(write_file(str(folder), name, rows), (at, at))


def full_build(spark, tmp_path, folder):
    return build_warehouse(spark, str(folder), new_database_name("t"), str(tmp_path / f"full-{new_database_name('x')}"))


def day_files(spark, table):
    return {(r.pickup_date, r.path) for r in data_files(spark, table).collect()}


def test_a_stopped_schedule_resumes_and_equals_a_full_build(spark, tmp_path, monkeypatch):
    folder = tmp_path / "landing"
    deliver(folder, "a.csv", EDGE_ROWS[:3], 5)
    deliver(folder, "rejected.csv", [EDGE_ROWS[3]], 5)
    deliver(folder, "b.csv", [EDGE_ROWS[5], EDGE_ROWS[11]], 7)
    deliver(folder, "a_late.csv", [EDGE_ROWS[0]], 8)
    wh = open_warehouse(spark, new_database_name("t"), str(tmp_path / "wh"))
    publish, left = deliveries.publish_summary, [1]

    def stops_in_the_second_run(*args):
        if not left:
            raise RuntimeError("stopped")
        left.pop()
        return publish(*args)

    monkeypatch.setattr(deliveries, "publish_summary", stops_in_the_second_run)
    with pytest.raises(RuntimeError):
        run_schedule(spark, wh, str(folder))
    assert finished_runs(spark, wh).count() == 1
    monkeypatch.setattr(deliveries, "publish_summary", publish)
    log = sorted(tuple(r) for r in run_schedule(spark, wh, str(folder)).collect())
    assert log == [(dt.date(2025, 1, 5), 2, 3, 2, 3), (dt.date(2025, 1, 7), 1, 2, 2, 5), (dt.date(2025, 1, 8), 1, 1, 1, 6)]
    want = _layers(spark, full_build(spark, tmp_path, folder))
    assert _layers(spark, wh) == want
    run_landing_date(spark, wh, str(folder), dt.date(2025, 1, 7))
    assert _layers(spark, wh) == want and finished_runs(spark, wh).count() == 3


def test_a_schedule_refuses_a_warehouse_with_a_raw_day_copy(spark, tmp_path):
    deliver(tmp_path / "landing", "a.csv", EDGE_ROWS[:1], 5)
    wh = build_warehouse(spark, str(tmp_path / "landing"), new_database_name("t"), str(tmp_path / "wh"), raw_by_day=True)
    with pytest.raises(ValueError):
        run_schedule(spark, wh, str(tmp_path / "landing"))


def test_resent_files_replace_their_originals_once(spark, tmp_path):
    folder = tmp_path / "landing"
    deliver(folder, "x.csv", [EDGE_ROWS[0], EDGE_ROWS[1], EDGE_ROWS[11]], 5)   # 01-04 twice, 01-06
    deliver(folder, "other.csv", [EDGE_ROWS[0], EDGE_ROWS[12]], 5)             # 01-04, 2024-12-31
    wh = build_warehouse(spark, str(folder), new_database_name("t"), str(tmp_path / "wh"), raw_by_day=True)
    before = day_files(spark, wh.detail)
    # The new version lacks the trip of 01-06 and has one of 01-05.
    deliver(folder, "x_resend.csv", [EDGE_ROWS[1], EDGE_ROWS[2]], 9)
    deliver(folder, "new_resend.csv", [EDGE_ROWS[5]], 9)
    summary = replace_resent_files(spark, wh, str(folder))

    without = tmp_path / "without-original"
    deliver(without, "other.csv", [EDGE_ROWS[0], EDGE_ROWS[12]], 5)
    deliver(without, "x_resend.csv", [EDGE_ROWS[1], EDGE_ROWS[2]], 9)
    deliver(without, "new_resend.csv", [EDGE_ROWS[5]], 9)
    want = _layers(spark, full_build(spark, tmp_path, without))
    assert _layers(spark, wh) == want
    days = {r.pickup_date for r in summary.collect()}
    assert days == {dt.date(2024, 12, 31), dt.date(2025, 1, 4), dt.date(2025, 1, 5)}
    kept = {f for f in before if f[0] == dt.date(2024, 12, 31)}
    assert kept and kept <= day_files(spark, wh.detail)
    replace_resent_files(spark, wh, str(folder))
    assert _layers(spark, wh) == want

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.fixtures import EDGE_ROWS, write_file
from tripmart.operators.aggregation import trip_summary, zone_day_stats
from tripmart.operators.cleaning import build_detail, cast_trips
from tripmart.plans import warehouse
from tripmart.plans.deliveries import late_delivery_refresh
from tripmart.plans.warehouse import (
    backfill_by_day, build_warehouse, open_warehouse, read_raw_table, refresh_days,
)
from tripmart.sources.landing import read_raw_csv
from tripmart.workspace import by_day, new_database_name


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _order(row):
    return tuple((v is not None, str(v)) for v in row)


def _snapshot(spark, wh):
    return {t: sorted((tuple(r) for r in spark.table(t).collect()), key=_order)
            for t in (wh.detail, wh.zone_day, wh.summary)}


def _layers(spark, wh):
    """The rows of detail, zone_day and summary, whatever the database is called."""
    return list(_snapshot(spark, wh).values())


@pytest.fixture()
def landing(tmp_path):
    folder = str(tmp_path / "landing")
    write_file(folder, "edge.csv", EDGE_ROWS)
    return folder


def test_build_matches_in_memory_chain(spark, tmp_path, landing):
    wh = build_warehouse(spark, landing, new_database_name("t"), str(tmp_path / "wh"))
    expected = trip_summary(zone_day_stats(build_detail(cast_trips(read_raw_csv(spark, landing)))))
    assert _same(spark.table(wh.summary), expected)
    assert spark.table(wh.summary).count() == spark.table(wh.zone_day).count() == 4


def test_rerun_leaves_identical_tables(spark, tmp_path, landing):
    db, loc = new_database_name("t"), str(tmp_path / "wh")
    wh = build_warehouse(spark, landing, db, loc)
    first = _snapshot(spark, wh)
    build_warehouse(spark, landing, db, loc)
    assert _snapshot(spark, wh) == first


def test_split_files_change_nothing(spark, tmp_path, landing):
    split = str(tmp_path / "split")
    write_file(split, "a.csv", EDGE_ROWS[:7])
    write_file(split, "b.csv", EDGE_ROWS[7:])
    one = build_warehouse(spark, landing, new_database_name("t"), str(tmp_path / "one"))
    two = build_warehouse(spark, split, new_database_name("t"), str(tmp_path / "two"))
    assert _snapshot(spark, one)[one.summary] == _snapshot(spark, two)[two.summary]


def test_refresh_clears_emptied_day_and_keeps_others(spark, tmp_path, landing):
    wh = build_warehouse(spark, landing, new_database_name("t"), str(tmp_path / "wh"))
    before = _snapshot(spark, wh)
    # Row 12 (the only kept trip of 2025-01-06) disappears from the delivery.
    write_file(landing, "edge.csv", [r for r in EDGE_ROWS if ",12," not in r])
    raw = cast_trips(read_raw_table(spark, wh.raw))
    refresh_days(spark, wh, raw, [dt.date(2025, 1, 6)])
    after = _snapshot(spark, wh)
    day = dt.date(2025, 1, 6)
    for table in (wh.detail, wh.zone_day, wh.summary):
        assert not [r for r in after[table] if day in r]
        assert [r for r in after[table] if day not in r] == [r for r in before[table] if day not in r]
    refresh_days(spark, wh, raw, [dt.date(2025, 1, 6)])
    assert _snapshot(spark, wh) == after


def test_refresh_leaves_unrequested_days_even_if_raw_changed(spark, tmp_path, landing):
    wh = build_warehouse(spark, landing, new_database_name("t"), str(tmp_path / "wh"))
    before = _snapshot(spark, wh)
    write_file(landing, "edge.csv", [r for r in EDGE_ROWS if ",1,1,40.00" not in r])
    refresh_days(spark, wh, cast_trips(read_raw_table(spark, wh.raw)), [dt.date(2025, 1, 5)])
    assert _snapshot(spark, wh)[wh.detail] == before[wh.detail]


def test_late_delivery_refresh_equals_full_build(spark, tmp_path):
    folder = str(tmp_path / "landing")
    early = write_file(folder, "day1.csv", EDGE_ROWS[:6])
    os.utime(early, (1_736_000_000, 1_736_000_000))
    wh = build_warehouse(spark, folder, new_database_name("t"), str(tmp_path / "wh"))
    late = write_file(folder, "day1_late.csv", EDGE_ROWS[6:] + [EDGE_ROWS[0]])
    os.utime(late, (1_737_000_000, 1_737_000_000))
    cutoff = dt.datetime.fromtimestamp(1_736_500_000, dt.UTC).replace(tzinfo=None)
    refreshed = late_delivery_refresh(spark, wh, folder, cutoff)
    full = build_warehouse(spark, folder, new_database_name("t"), str(tmp_path / "full"))
    assert _same(refreshed, spark.table(full.summary))
    assert refreshed.where("pulocationid = 132").agg(F.sum("trip_count")).first()[0] == 3


def test_backfill_equals_full_build(spark, tmp_path, landing):
    raw = cast_trips(read_raw_csv(spark, landing))
    wh = open_warehouse(spark, new_database_name("t"), str(tmp_path / "wh"))
    summary = backfill_by_day(spark, wh, raw)
    expected = trip_summary(zone_day_stats(build_detail(raw)))
    assert _same(summary, expected)


def test_backfill_gathers_rows_by_day_only_once(spark, tmp_path, landing, monkeypatch):
    gathered = []
    monkeypatch.setattr(warehouse, "by_day", lambda df, *column: gathered.append(column) or by_day(df, *column))
    wh = open_warehouse(spark, new_database_name("t"), str(tmp_path / "wh"))
    backfill_by_day(spark, wh, cast_trips(read_raw_csv(spark, landing)))
    assert gathered == [("_pickup_day",)]


def test_backfill_of_chosen_days_empties_days_without_rows(spark, tmp_path, landing):
    raw = cast_trips(read_raw_csv(spark, landing))
    wh = open_warehouse(spark, new_database_name("t"), str(tmp_path / "wh"))
    summary = backfill_by_day(spark, wh, raw, days=[dt.date(2025, 3, 1), dt.date(2025, 1, 5)])
    assert [(r.pickup_date, r.trip_count) for r in summary.collect()] == [(dt.date(2025, 1, 5), 2)]
    assert spark.table(wh.detail).count() == 2


def test_build_through_the_raw_day_copy_equals_the_plain_build(spark, tmp_path, landing):
    plain = build_warehouse(spark, landing, new_database_name("t"), str(tmp_path / "plain"))
    by_day = build_warehouse(spark, landing, new_database_name("t"), str(tmp_path / "by_day"),
                             raw_by_day=True)
    assert _layers(spark, by_day) == _layers(spark, plain)
    # Rows without a pickup day are not kept in the copy.
    copy = spark.table(by_day.raw_days)
    raw = cast_trips(read_raw_csv(spark, landing))
    assert copy.count() == raw.where(F.col("tpep_pickup_datetime").isNotNull()).count()


def test_late_refresh_through_the_raw_day_copy_equals_full_build(spark, tmp_path):
    folder = str(tmp_path / "landing")
    early = write_file(folder, "day1.csv", EDGE_ROWS[:6])
    os.utime(early, (1_736_000_000, 1_736_000_000))
    wh = build_warehouse(spark, folder, new_database_name("t"), str(tmp_path / "wh"), raw_by_day=True)
    late = write_file(folder, "day1_late.csv", EDGE_ROWS[6:] + [EDGE_ROWS[0]])
    os.utime(late, (1_737_000_000, 1_737_000_000))
    cutoff = dt.datetime.fromtimestamp(1_736_500_000, dt.UTC).replace(tzinfo=None)
    refreshed = late_delivery_refresh(spark, wh, folder, cutoff)
    full = build_warehouse(spark, folder, new_database_name("t"), str(tmp_path / "full"))
    assert _layers(spark, wh) == _layers(spark, full)
    assert _same(refreshed, spark.table(full.summary))


def test_a_resent_file_replaces_its_earlier_rows_in_every_day(spark, tmp_path):
    folder = str(tmp_path / "landing")
    # First delivery: trips of 01-04 and 01-05; a second file with 01-06 stays as it is.
    first = write_file(folder, "batch.csv", EDGE_ROWS[:3])
    other = write_file(folder, "other.csv", [EDGE_ROWS[11]])
    for path in (first, other):
        os.utime(path, (1_736_000_000, 1_736_000_000))
    wh = build_warehouse(spark, folder, new_database_name("t"), str(tmp_path / "wh"), raw_by_day=True)
    # Re-sent under the same name, it now holds only the 01-05 trips and one on 01-06.
    resent = write_file(folder, "batch.csv", [EDGE_ROWS[2], EDGE_ROWS[5], EDGE_ROWS[2]
                                              .replace("2025-01-05 00:00:00", "2025-01-06 00:00:00")])
    os.utime(resent, (1_737_000_000, 1_737_000_000))
    cutoff = dt.datetime.fromtimestamp(1_736_500_000, dt.UTC).replace(tzinfo=None)
    late_delivery_refresh(spark, wh, folder, cutoff)
    full = build_warehouse(spark, folder, new_database_name("t"), str(tmp_path / "full"))
    assert _layers(spark, wh) == _layers(spark, full)
    days = {r.pickup_date for r in spark.table(wh.detail).select("pickup_date").distinct().collect()}
    assert days == {dt.date(2025, 1, 5), dt.date(2025, 1, 6)}

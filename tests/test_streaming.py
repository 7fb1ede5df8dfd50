import pytest
from pyspark.errors import ParseException, StreamingQueryException
from pyspark.sql import functions as F

from tests.fixtures import EDGE_ROWS, write_file
from tripmart.operators.aggregation import zone_day_stats
from tripmart.operators.cleaning import build_detail, cast_trips
from tripmart.plans.warehouse import load_zone_day, open_warehouse
from tripmart.sources import files
from tripmart.sources.landing import read_raw_csv
from tripmart.streaming.landing_stream import ingest_detail, read_zone_day, run_to_end, zone_day_stream
from tripmart.workspace import new_database_name


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def paths(tmp_path):
    return {k: str(tmp_path / k) for k in ("landing", "out", "ckpt")}


def test_ingest_fills_the_detail_table_across_stops(spark, tmp_path, paths, monkeypatch):
    wh = open_warehouse(spark, new_database_name("t"), str(tmp_path / "wh"))

    def ingest():
        run_to_end(ingest_detail(spark, paths["landing"], wh.detail, paths["ckpt"], max_files_per_trigger=1))

    write_file(paths["landing"], "a.csv", EDGE_ROWS[:8])
    ingest()
    ingest()  # A restart with no new file changes nothing.
    write_file(paths["landing"], "b.csv", EDGE_ROWS[8:])
    write_file(paths["landing"], "a_resend.csv", EDGE_ROWS[:3])
    move, left = files.move, [1]

    def stops(*args):
        if not left:
            raise OSError("stopped")
        left.pop()
        move(*args)

    monkeypatch.setattr(files, "move", stops)  # Stops with one of the batch's files placed.
    with pytest.raises(StreamingQueryException):
        ingest()
    monkeypatch.setattr(files, "move", move)
    ingest()
    expected = build_detail(cast_trips(read_raw_csv(spark, paths["landing"]).drop("source_file")))
    assert _same(spark.table(wh.detail), expected)
    assert spark.table(wh.detail).where("dolocationid = 1").count() == 2
    load_zone_day(spark, wh)
    assert _same(spark.table(wh.zone_day), zone_day_stats(expected))


def test_zone_day_stream_updates_earlier_days(spark, paths):
    write_file(paths["landing"], "a.csv", EDGE_ROWS[:8])
    run_to_end(zone_day_stream(spark, paths["landing"], paths["out"], paths["ckpt"]))
    first = read_zone_day(spark, paths["out"])
    assert first.where("pulocationid = 132").first().trip_count == 2
    # A late file holding another trip of 2025-01-04 in zone 132, and a new day.
    write_file(paths["landing"], "late.csv", [EDGE_ROWS[0], *EDGE_ROWS[8:]])
    run_to_end(zone_day_stream(spark, paths["landing"], paths["out"], paths["ckpt"]))
    run_to_end(zone_day_stream(spark, paths["landing"], paths["out"], paths["ckpt"]))
    got = read_zone_day(spark, paths["out"])
    expected = zone_day_stats(build_detail(cast_trips(read_raw_csv(spark, paths["landing"]).drop("source_file"))))
    assert _same(got, expected)
    assert got.where("pulocationid = 132").first().trip_count == 3
    assert got.where(F.col("pulocationid").isNull()).count() == 1


def test_a_missing_table_is_empty_and_other_errors_are_raised(spark, paths, monkeypatch):
    assert read_zone_day(spark, paths["out"]).count() == 0
    monkeypatch.setattr("tripmart.streaming.landing_stream.ZONE_DAY_SCHEMA", "trip_count no_such_type")
    with pytest.raises(ParseException):
        read_zone_day(spark, paths["out"])

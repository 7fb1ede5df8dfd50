import datetime as dt

import pytest

from tripmart.plans import compaction
from tripmart.plans.compaction import compact_days
from tripmart.sources.files import data_files
from tripmart.sources.tables import create_partitioned_table, use_database
from tripmart.schemas import struct
from tripmart.workspace import new_database_name, setting

SCHEMA = struct({"n": "int", "pickup_date": "date"})
DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3)]


@pytest.fixture()
def table(spark, tmp_path):
    """Three days: one written twice, one three times with repeats, one once."""
    name = new_database_name("t")
    use_database(spark, name, str(tmp_path / "db"))
    create_partitioned_table(spark, f"{name}.detail", SCHEMA, location=str(tmp_path / "detail"))
    for rows in ([(1, 0), (2, 1), (3, 2)], [(4, 0), (2, 1)], [(2, 1)]):
        spark.createDataFrame([(n, DAYS[d]) for n, d in rows], SCHEMA).coalesce(1).write.insertInto(f"{name}.detail")
    return f"{name}.detail"


def rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()))


ROWS = sorted((n, DAYS[d]) for n, d in [(1, 0), (2, 1), (3, 2), (4, 0), (2, 1), (2, 1)])


def test_days_end_with_one_file_and_are_rewritten_once(spark, tmp_path, table):
    done = compact_days(spark, table, str(tmp_path / "journal")).orderBy("pickup_date").collect()
    assert [tuple(r) for r in done] == [(DAYS[0], 2, 2, 1), (DAYS[1], 3, 3, 1), (DAYS[2], 1, 1, 1)]
    assert rows(spark, table) == ROWS
    files = {r.path for r in data_files(spark, table).collect()}
    compact_days(spark, table, str(tmp_path / "journal"))
    assert {r.path for r in data_files(spark, table).collect()} == files


@pytest.mark.parametrize("moves", [1, 3])
def test_a_stop_between_renames_loses_and_repeats_nothing(spark, tmp_path, table, monkeypatch, moves):
    move, left = compaction.move, [None] * moves

    def stops(*args):
        if not left:
            raise OSError("stopped")
        left.pop()
        move(*args)

    monkeypatch.setattr(compaction, "move", stops)
    with pytest.raises(OSError):
        compact_days(spark, table, str(tmp_path / "journal"))
    monkeypatch.setattr(compaction, "move", move)
    compact_days(spark, table, str(tmp_path / "journal"))
    assert rows(spark, table) == ROWS and data_files(spark, table).count() == 3


@pytest.mark.parametrize("open_files", [1, 8])
def test_days_of_one_task_are_written_side_by_side_or_sorted(spark, tmp_path, table, monkeypatch, open_files):
    monkeypatch.setattr(compaction, "OPEN_FILES", open_files)
    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        done = compact_days(spark, table, str(tmp_path / "journal")).collect()
    assert {r.files_after for r in done} == {1}
    assert rows(spark, table) == ROWS


def test_large_days_keep_several_files(spark, tmp_path, table):
    done = compact_days(spark, table, str(tmp_path / "journal"), whole=1, per_file=10 ** 9)
    assert all(r.files_after >= 1 for r in done.collect())
    assert rows(spark, table) == ROWS

import datetime as dt
import os

from tests.fixtures import EDGE_ROWS, write_file
from tripmart.plans.history import add_landing_dates
from tripmart.plans.warehouse import open_warehouse
from tripmart.workspace import new_database_name, new_run_folder


def _landed(folder, name, rows, day):
    at = dt.datetime(2025, 1, day, 12, tzinfo=dt.timezone.utc).timestamp()
    os.utime(write_file(folder, name, rows), (at, at))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_dates_added_singly_twice_or_together_give_one_history(spark, tmp_path):
    folder = str(tmp_path / "landing")
    _landed(folder, "a.csv", EDGE_ROWS[:2], 6)
    _landed(folder, "b.csv", EDGE_ROWS[2:3], 7)
    _landed(folder, "c.csv", EDGE_ROWS[:1], 9)

    def history(*dates):
        wh = open_warehouse(spark, new_database_name("history"), new_run_folder(spark, "history"))
        for first, last in dates:
            rows = _rows(add_landing_dates(spark, wh, folder, first, last))
        return rows

    day = {d: dt.date(2025, 1, d) for d in (4, 5, 6, 7, 9)}
    together = history((None, None))
    assert together == [
        (day[4], 132, 2, 45.0, 4.0, 101.0, day[6], day[9]),
        (day[4], 132, 3, 130 / 3, 16 / 3, 150.5, day[9], None),
        (day[5], 161, 1, 10.0, 2.0, 13.5, day[7], None)]
    assert history((day[6], day[6]), (day[7], day[7]), (day[9], day[9]), (day[7], day[7])) == together

import datetime as dt
import os

import pytest

from tests.fixtures import EDGE_ROWS, write_file
from tripmart.cli import main
from tripmart.workspace import new_database_name


def test_build_refresh_and_export_from_the_command_line(spark, tmp_path):
    landing = str(tmp_path / "landing")
    write_file(landing, "edge.csv", EDGE_ROWS)
    common = ["--database", new_database_name("cli"), "--location", str(tmp_path / "wh")]
    assert main(["build", "--landing", landing, *common], spark) == 0
    write_file(landing, "edge.csv", [r for r in EDGE_ROWS if ",12," not in r])
    assert main(["refresh", "--landing", landing, *common, "--days", "2025-01-06"], spark) == 0
    out = str(tmp_path / "export")
    assert main(["export", *common, "--out", out, "--single-file"], spark) == 0
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    lines = open(os.path.join(out, part)).read().splitlines()
    assert lines[0].startswith("pickup_date,pulocationid")
    assert len(lines) == 1 + 3


AUDIT_LINES = ["2024-12-31,0,1,1,0,0,0,1", "2025-01-04,1,1,0,0,1,2,3", "2025-01-06,0,1,1,0,0,0,1"]


# On 01-05 the late rows are all rejected, so that day is not refreshed.
@pytest.mark.parametrize("build_flags", [[], ["--raw-by-day"]])
def test_late_refresh_writes_its_audit(spark, tmp_path, build_flags):
    landing = str(tmp_path / "landing")
    early = write_file(landing, "day1.csv", EDGE_ROWS[:6])
    os.utime(early, (1_736_000_000, 1_736_000_000))
    common = ["--database", new_database_name("cli"), "--location", str(tmp_path / "wh")]
    assert main(["build", "--landing", landing, *common, *build_flags], spark) == 0
    # The late file repeats the first trip and adds the rest of the edge rows.
    late = write_file(landing, "day1_late.csv", EDGE_ROWS[6:] + [EDGE_ROWS[0]])
    os.utime(late, (1_737_000_000, 1_737_000_000))
    out = str(tmp_path / "audit")
    cutoff = dt.datetime.fromtimestamp(1_736_500_000, dt.UTC).replace(tzinfo=None).isoformat()
    assert main(["late", "--landing", landing, *common, "--landed-after", cutoff,
                 "--audit-out", out], spark) == 0
    part = [f for f in os.listdir(out) if f.startswith("part-")][0]
    lines = open(os.path.join(out, part)).read().splitlines()
    assert lines[0] == ("pickup_date,zones_before,zones_after,zones_added,zones_removed,"
                        "zones_changed,trips_before,trips_after")
    # Kept late rows: a NULL-zone trip on 01-06, a stray 2024-12-31 trip and the repeat on 01-04.
    assert sorted(lines[1:]) == AUDIT_LINES

"""Every job with reference SQL returns the same rows as the SQL in DuckDB."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.frames import assert_same_rows, duckdb_result

_SHARED = {"STRICT_DETAIL_SQL", "BASIC_DETAIL_SQL", "SUMMARY_SQL", "ZONE_DAY_SQL"}
_ORDERED = {"daily_trend", "selected_zones_trend", "top_zones", "top_zones_named", "high_value_zones"}
# Jobs that build many tables; checked on the smallest folder only.
_SLOW = {"month_backfill_by_day"}


def _pairs():
    out = []
    for module in ("layers", "transforms", "quality", "reports"):
        mod = importlib.import_module(f"tripmart.jobs.{module}")
        for name in sorted(vars(mod)):
            job = name[:-4].lower()
            if name.endswith("_SQL") and name not in _SHARED and callable(getattr(mod, job, None)):
                out.append(pytest.param(getattr(mod, job), getattr(mod, name), id=job))
    return out


@pytest.mark.parametrize("job,sql", _pairs())
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder):
    if folder != "sf0.001" and job.__name__ in _SLOW:
        pytest.skip("slow job checked on the smallest folder")
    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duckdb_result(path, sql), ordered=job.__name__ in _ORDERED)

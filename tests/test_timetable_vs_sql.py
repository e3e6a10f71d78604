"""Each timetable-lake job equals its SQL statement run on DuckDB, as a multiset of rows."""

import pytest

from conftest import as_multiset, duckdb_rows
from quaylake.plans import timetable
from quaylake.plans.timetable_sql import TIMETABLE_SQL


@pytest.mark.parametrize("name", sorted(TIMETABLE_SQL))
@pytest.mark.parametrize("which", ["lake_dir", "odd_dir"])
def test_job_matches_its_sql(spark, request, name, which):
    lake = request.getfixturevalue(which)
    got = getattr(timetable, name)(spark, lake).collect()
    want = duckdb_rows(lake, TIMETABLE_SQL[name])
    got_rows, want_rows = as_multiset(got), as_multiset(want)
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows

"""Each catalog job equals its SQL statement run on DuckDB, as a multiset of rows."""

import pytest

from conftest import as_multiset, duckdb_rows
from quaylake.plans import report
from quaylake.plans.report_sql import CATALOG_SQL


@pytest.mark.parametrize("name", sorted(CATALOG_SQL))
@pytest.mark.parametrize("which", ["lake_dir", "odd_dir"])
def test_job_matches_its_sql(spark, request, name, which):
    lake = request.getfixturevalue(which)
    got = getattr(report, name)(spark, lake).collect()
    want = duckdb_rows(lake, CATALOG_SQL[name])
    assert as_multiset(got) == as_multiset(want)

"""Plan checks: what Spark will execute, not just what it returns."""

import re

import pytest

from quaylake.operators import events
from quaylake.plans import report, stop_routes, timetable
from quaylake.plans.timetable import _inputs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [stop_routes.national_stops, report.network_report, timetable.busiest_stations,
                                 timetable.feed_status])
def test_no_nested_loop_or_cartesian_join(spark, lake_dir, job):
    plan = physical(job(spark, lake_dir))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_calls_stay_in_the_jvm_and_are_read_narrowly(spark, lake_dir):
    r = _inputs(spark, lake_dir, "2026-10-26")
    plan = physical(events.platform_facts(r.stop_times, r.trips, r.routes, r.services, r.stops))
    assert not re.search(r"ArrowEvalPython|BatchEvalPython|MapInPandas", plan)
    scans = [s for s in re.findall(r"FileScan parquet [^\n]*", plan) if "stop_times" in s]
    assert scans
    for scan in scans:
        assert "IsNotNull(trip_id)" in scan
        assert "departure_time" not in scan and "shape_dist_traveled" not in scan


def test_stop_times_shuffled_once_for_distinct_and_trip_join(spark, lake_dir):
    # Plan the facts from scratch, not from a cached copy of an earlier run.
    spark.catalog.clearCache()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        r = _inputs(spark, lake_dir, "2026-10-26")
        plan = physical(events.platform_facts(r.stop_times, r.trips, r.routes, r.services, r.stops))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = plan.split("\n")
    scan_at = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "stop_times" in line]
    assert len(scan_at) == 1
    # Walking up from the stop_times scan, the first exchange is followed by the
    # de-duplication and the trip join without another exchange in between.
    above = lines[: scan_at[0]][::-1]
    exchanges = [i for i, line in enumerate(above) if "Exchange" in line]
    join = next(i for i, line in enumerate(above) if "SortMergeJoin" in line)
    assert sum(1 for i in exchanges if i < join) == 1

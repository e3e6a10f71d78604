"""References, supply, the national feed and second deliveries, against SQL and rows worked out by hand."""

import datetime as dt

import pytest

from conftest import as_multiset, duckdb_rows
from lakes import csv_rows, write_lake
from quaylake.plans import fetch, references, supply
from quaylake.sources.lake import PORTAL_LISTING_SCHEMA, Lake
from test_archive_runs import archive_rows


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
def test_jobs_agree_with_sql(spark, request, lake):
    lake = request.getfixturevalue(lake)
    found = references.broken_references(spark, lake).collect()
    assert as_multiset(found) == as_multiset(duckdb_rows(lake, references.BROKEN_REFERENCES_SQL))
    found = {tuple(row)[:3]: row.vehicle_km for row in supply.weekly_supply(spark, lake).collect()}
    expected = {row[:3]: row[3] for row in duckdb_rows(lake, supply.WEEKLY_SUPPLY_SQL)}
    assert found == {key: pytest.approx(km) for key, km in expected.items()}


def test_more_calls_are_dealt_to_more_tasks(spark, lake_dir, monkeypatch):
    monkeypatch.setattr(supply, "CALLS_PER_TASK", 1000)
    lake = Lake(spark, lake_dir)
    n_calls = lake.stop_times.count()
    assert supply.trip_lengths(lake.stop_times, lake.stops).rdd.getNumPartitions() == n_calls // 1000 + 1 > 8


def test_ids_of_the_national_feed_still_refer(spark, tmp_path):
    """Two made-up feeds with the same ids, one stop without a parent and one with an empty one."""
    feed = {
        "stops": csv_rows("stop_id,parent_station,stop_name,stop_lat,stop_lon", "S,P,a,1,1", "P,,b,1,1") + [{"stop_id": "Q", "parent_station": ""}],
        "routes": csv_rows("route_id,route_type,route_short_name", "L,3,A"), "trips": csv_rows("trip_id,route_id,service_id", "t,L,W"),
        "stop_times": csv_rows("trip_id,stop_id,stop_sequence", "t,S,1", "t,S,2"),
        "calendar": csv_rows("service_id,monday,start_date,end_date", "W,1,20260101,20261231"),
    }
    lake = write_lake(spark, str(tmp_path), {"1": feed, "2": feed, "3": {"stops": feed["stops"]}})
    rows = {tuple(row)[:3]: row.n_rows for row in references.national_feed(spark, lake).collect()}
    assert {key[2]: n for key, n in rows.items() if key[:2] == ("stops", "parent_station")} == {"1_P": 1, "2_P": 1, "": 2}
    assert rows["stop_times", "stop_id", "1_S"] == 2 and rows["stops", "stop_id", "1_S"] == 1
    assert not any(key[2].startswith("3_") for key in rows)


def test_fetch_plan(spark, tmp_path):
    """Resource 1 is listed twice and stored; resource 2 has no main address."""
    def payload(number, url, original):
        return ('{"id": "d", "resources": [{"id": %d, "format": "gtfs ", "is_available": true, "url": %s, "original_url": %s}]}'
                % (number, url, original))

    rows = [(1, payload(1, '"late"', "null")), (0, payload(1, '"a"', '"a"')), (2, payload(2, "null", '"b"'))]
    spark.createDataFrame([(pos, dt.datetime(2026, 10, 26), text) for pos, text in rows], PORTAL_LISTING_SCHEMA).write.parquet(
        f"{tmp_path}/portal_listing.parquet")
    archive_rows(spark, {"1": b"", "7": b""}).write.parquet(f"{tmp_path}/archives.parquet")
    assert sorted(map(tuple, fetch.fetch_plan(spark, str(tmp_path)).collect())) == [(1, True, ["a", "a"]), (2, False, ["b"])]

"""A small feed worked out by hand, end to end through the station x route job."""

import pytest
from pyspark.sql import functions as F

from lakes import csv_rows, write_lake
from quaylake.plans import stop_routes, timetable

# A made-up feed "7": no agency.txt, no calendar_dates.txt.
FEED_7 = {
    "stops": csv_rows(
        "stop_id,stop_name,stop_lat,stop_lon,parent_station",
        "SA:1,gare de saint-éloi,48.1,2.1,",
        "Q1,quai 1,48.1001,2.1001,SA:1",
        "Q2,quai 2,48.1002,2.1002,SA:1",
        "X,orphelin,48.3,2.3,NOPE",
    ),
    "routes": csv_rows(
        "route_id,route_short_name,route_long_name,route_type",
        "L:1,A,centre-ville,0",
        "L:2,A,navette,3",
        "L3,,flexo,3",
    ),
    "trips": csv_rows(
        "trip_id,route_id,service_id",
        "t1,L:1,W", "t2,L:1,W", "t3,L:1,W", "t4,L:2,W", "t5,L3,W", "t6,L:1,OFF",
    ),
    "stop_times": csv_rows(
        "trip_id,stop_id,stop_sequence,arrival_time,pickup_type,drop_off_type",
        "t1,Q1,1,07:00:00,,", "t1,X,2,07:10:00,,", "t2,Q1,1,08:59:59,,", "t3,Q2,1,07:30:00,,",
        "t4,Q1,1,07:05:00,,", "t5,Q2,1,09:00:00,2,2", "t6,Q1,1,07:20:00,,",
    ),
    "calendar": csv_rows(
        "service_id,monday,start_date,end_date",
        "W,1,20260101,20261026",
        "OFF,0,20260101,20261231",
    ),
}


@pytest.fixture(scope="module")
def feed7(spark, tmp_path_factory):
    return write_lake(spark, str(tmp_path_factory.mktemp("feed7")), {"7": FEED_7})


def test_status_and_summary(spark, feed7):
    assert [tuple(r) for r in timetable.feed_status(spark, feed7).collect()] == [("7", "success")]
    summary = timetable.feed_summary(spark, feed7).collect()
    assert [tuple(r) for r in summary] == [("7", 7, None, "20260101", "20261231", False)]


def test_station_route_table(spark, feed7):
    df = stop_routes.stop_routes(spark, feed7)
    assert len(df.columns) == 19
    got = sorted(
        (r.stop_id, r.stop_name, r.stop_name_red, r.route_id, r.route_short_name, r.route_type, r.freq_ppm_max,
         r.ligne_ad, r.ligne_ad_partiel, r.agency_id, r.latitude, r.stop_id_red, r.route_id_red)
        for r in df.collect()
    )
    assert got == sorted([
        ("7_SA:1", "Gare De Saint-Éloi", "gare st eloi", "7_L:1", "A", "tramway", 2, False, False, "", 48.1, "1", "1"),
        ("7_SA:1", "Gare De Saint-Éloi", "gare st eloi", "7_L3", "flexo", "bus TAD", 0, True, False, "", 48.1, "1",
         "7_L3"),
        ("7_NOPE", None, None, "7_L:1", "A", "tramway", 1, False, False, "", None, "7_NOPE", "1"),
    ])


def test_national_table_drops_unlocated(spark, feed7):
    rows = stop_routes.national_stops(spark, feed7).collect()
    assert sorted(r.route_id for r in rows) == ["7_L3", "7_L:1"]
    assert all(r.stop_id == "7_SA:1" for r in rows)


def test_platform_fallback_names_dangling_station(spark, feed7):
    from quaylake.plans.timetable import _inputs

    df = stop_routes.stop_route_table(_inputs(spark, feed7, "2026-10-26"), platform_fallback=True)
    row = df.where(F.col("stop_id") == "7_NOPE").first()
    assert (row.stop_name, row.stop_name_red, row.latitude) == ("Orphelin", "orphelin", 48.3)


def test_route_without_type_stays(spark, tmp_path):
    """One route has no type; it keeps its stations, with no mode label."""
    routes = csv_rows("route_id,route_short_name,route_long_name,route_type", "L:1,A,centre,0", "L:2,B,navette,", "L3,C,flexo,3")
    lake = write_lake(spark, str(tmp_path), {"7": {**FEED_7, "routes": routes}})
    served = {row.route_id for row in timetable.station_routes(spark, lake).collect()}
    assert {row.route_id: row.mode_label for row in timetable.principal_mode(spark, lake).collect()} == {
        "L:1": "tramway", "L:2": None, "L3": "bus TAD"}
    for job in (stop_routes.stop_routes, stop_routes.national_stops):
        assert {row.route_id for row in job(spark, lake).collect()} == {f"7_{route}" for route in served}


def test_repeats_count_once(spark, tmp_path):
    """A stop listed twice alike, one listed with two names, and a trip under two running services."""
    stops = FEED_7["stops"] + [FEED_7["stops"][1], {**FEED_7["stops"][2], "stop_name": "quai deux"}]
    feed = {**FEED_7, "stops": stops, "trips": FEED_7["trips"] + csv_rows("trip_id,route_id,service_id", "t1,L:1,V"),
            "calendar_dates": csv_rows("service_id,date,exception_type", "V,20261026,1")}
    lake = write_lake(spark, str(tmp_path), {"7": feed})
    events = {(row.stop_id, row.route_id): row.n_events for row in timetable.stop_events(spark, lake).collect()}
    assert events == {("Q1", "L:1"): 2, ("X", "L:1"): 1, ("Q2", "L:1"): 2, ("Q1", "L:2"): 1, ("Q2", "L3"): 2}
    hours = {row.hour: row.n_events for row in timetable.calls_by_hour(spark, lake).collect()}
    assert hours == {7: 5, 8: 1, 9: 2}
    peaks = {(row.station_id, row.route_id): row.freq_ppm_max for row in timetable.peak_frequency(spark, lake).collect()}
    assert peaks == {("SA:1", "L:1"): 2, ("NOPE", "L:1"): 1, ("SA:1", "L:2"): 1, ("SA:1", "L3"): 0}

"""Journeys, transfers, headways and vehicles of a day, against SQL, a plain search and feeds worked out by hand."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from conftest import as_multiset, duckdb_rows
from lakes import csv_rows, write_lake
from quaylake.plans import accessibility, fleet, headways, interchange, lines, names, travel_times
from quaylake.plans.timetable_sql import ACTIVE_SERVICES_SQL, CLOCK_SECONDS
from quaylake.sources.lake import timetable_schema


@pytest.mark.parametrize("lake", ["lake_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (interchange.station_transfers, interchange.STATION_TRANSFERS_SQL),
    (headways.headway_timetable, headways.HEADWAY_TIMETABLE_SQL),
    (fleet.vehicles_on_road, fleet.VEHICLES_ON_ROAD_SQL),
    (lines.duplicate_lines, lines.DUPLICATE_LINES_SQL),
    (names.misspelt_names, names.MISSPELT_NAMES_SQL),
])
def test_jobs_agree_with_sql(spark, request, lake, job, sql):
    lake = request.getfixturevalue(lake)
    found, expected = ([[round(v, 6) if isinstance(v, float) else v for v in row] for row in rows]
                       for rows in (job(spark, lake).collect(), duckdb_rows(lake, sql)))
    assert found and as_multiset(found) == as_multiset(expected)


CALLS_SQL = f"""
WITH svc AS ({ACTIVE_SERVICES_SQL})
SELECT DISTINCT dataset_id, trip_id, trim(stop_sequence)::BIGINT, CASE WHEN parent_station <> '' THEN parent_station ELSE stop_id END,
       {CLOCK_SECONDS.format(time='arrival_time')}, {CLOCK_SECONDS.format(time='departure_time')}
FROM stop_times JOIN (SELECT DISTINCT dataset_id, stop_id, parent_station FROM stops) s USING (dataset_id, stop_id)
     SEMI JOIN (SELECT dataset_id, trip_id FROM trips JOIN svc USING (dataset_id, service_id)) t USING (dataset_id, trip_id)
WHERE regexp_full_match(trim(stop_sequence), '[+-]?[0-9]+')
"""


def plain_search(rows):
    """Every trip is ridden from every call that can be caught, until nothing improves."""
    feeds = defaultdict(lambda: defaultdict(list))
    for feed, trip, *call in rows:
        feeds[feed][trip].append(call)
    for feed, trips in feeds.items():
        called = defaultdict(set)
        for trip, calls in trips.items():
            for _, station, _, _ in calls:
                called[station].add(trip)
        best = {min(called, key=lambda station: (-len(called[station]), station)): 28800}
        while True:
            before = dict(best)
            for calls in trips.values():
                for seq, station, _, departs in calls:
                    if station in best and departs is not None and departs >= best[station]:
                        for later, to, arrives, _ in calls:
                            if later > seq and arrives is not None and arrives >= departs:
                                best[to] = min(best.get(to, arrives), arrives)
            if best == before:
                break
        yield from ((feed, station, at) for station, at in best.items())


@pytest.mark.parametrize("which, limit", [("sf0.001", 200_000), ("odd", 200_000), ("sf0.001", 0)])
def test_earliest_arrivals_are_those_of_a_plain_search(spark, lake_dir, monkeypatch, which, limit):
    monkeypatch.setattr(accessibility, "BROADCAST_STATIONS", limit)
    lake = lake_dir.replace("sf0.01", which)
    found = sorted(map(tuple, accessibility.earliest_arrivals(spark, lake).collect()))
    assert found and found == sorted(plain_search(duckdb_rows(lake, CALLS_SQL)))


def test_journey_with_changes(spark, tmp_path):
    """Trip b leaves before trip a arrives and c after; d's clock runs backwards; e starts beyond midnight."""
    calls = csv_rows(
        "trip_id,stop_sequence,stop_id,arrival_time,departure_time",
        "a,1,S,,8:00:00", "a,2,M,8:10:00,8:10:00", "b,1,M,8:09:00,8:09:00", "b,2,T,8:15:00,", "c,9,M,8:30:00,08:30:00", "c,10,T,8:40:00,",
        "d,1,S,8:20:00,8:20:00", "d,2,U,8:05:00,8:05:00", "d,3,V,8:50:00,", "e,1,T,25:00:00,25:00:00", "e,2,W,x,", "e,3,X,26:00:00,", "f,1,S,,7:59:59", "f,2,Y,9:00:00,", "g,1,S,,",
    )
    lake = write_lake(spark, str(tmp_path), {"1": {
        "stops": [{"stop_id": s} for s in "SMTUVWXY"], "stop_times": calls + calls[:3],
        "trips": [{"trip_id": t, "route_id": "r", "service_id": "W"} for t in "abcdefg"],
        "calendar": csv_rows("service_id,monday,start_date,end_date", "W,1,20260101,20261231"),
    }})
    found = {row.station_id: row.arrival_seconds for row in accessibility.earliest_arrivals(spark, lake).collect()}
    assert found == {"S": 28800, "M": 29400, "T": 31200, "V": 31800, "X": 93600}


def test_distance_decides_at_the_edges_of_the_map(spark):
    """Stations beside the 180th meridian and around the pole."""
    places = {"west": ("10", "-179.9995"), "east": ("10", "179.9995"), "pole": ("89.9995", "0"), "beyond": ("89.9995", "180"),
              "far": ("10", "0"), "text": ("x", "1"), "out": ("91", "0")}
    rows = [{"stop_id": name, "stop_lat": lat, "stop_lon": lon} for name, (lat, lon) in places.items()]
    schema = timetable_schema("stops")
    stops = spark.createDataFrame([tuple({**row, "dataset_id": "1"}.get(f.name) for f in schema) for row in rows * 2], schema)
    links = interchange.walking_links(interchange.station_positions(stops)).collect()
    assert sorted((row.from_station_id, row.to_station_id, round(row.distance_m)) for row in links) == [("beyond", "pole", 111), ("east", "west", 110)]


def test_neighbouring_runs_share_a_departure(spark):
    rows = [("1", "r", ["a"], [0], at) for at in (50, 0, 20, 10, 10)] + [("1", "r", ["b"], [0], 7)]
    patterns = spark.createDataFrame(rows, "dataset_id string, route_id string, stop_ids array<string>, offsets_s array<bigint>, departs bigint")
    assert sorted(tuple(row)[2:] for row in headways.headway_runs(patterns).collect()) == [
        (["a"], [0], 0, 20, 10, 3), (["a"], [0], 20, 50, 30, 2), (["b"], [0], 7, 7, None, 1)]


def test_lines_of_half_the_same_places(spark):
    """Line b has 2 of the 4 places that a or b serves, c has 1 of 3, d another period, e is a's own feed."""
    rows = [("1", "a", [1, 2, 3], "20260101", "20260630"), ("2", "b", [2, 3, 4], "20260630", "20261231"), ("2", "c", [1, 9], "20260101", "20260101"),
            ("3", "d", [1, 2, 3], "20260701", "20260702"), ("1", "e", [1, 2, 3], "20260101", "20260630"), ("4", "f", [1, 2, 3], None, None)]
    table = spark.createDataFrame([((feed, route), *rest) for feed, route, *rest in rows],
                                  "line struct<dataset_id: string, route_id: string>, places array<int>, first_date string, last_date string")
    pairs = {(row.line.route_id, row.other_line.route_id) for row in lines.twin_lines(table).collect()}
    assert pairs == {("a", "b"), ("b", "a"), ("e", "b"), ("b", "e"), ("b", "d"), ("d", "b")}


@pytest.mark.parametrize("errors", [1, 2])
def test_names_near_each_other_are_those_of_all_pairs(spark, errors):
    some = random.Random(errors)
    words = {"".join(some.choices("abc", k=some.randint(2 * errors + 2, 9))) for _ in range(300)} | {"aaaaaaa", "aaaaaaaa"}

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    found = {tuple(row) for row in names.near_names(spark.createDataFrame([(word,) for word in words], "name string"), errors).collect()}
    assert found == {(a, b) for a in words for b in words if a < b and distance(a, b) <= errors}


def test_quantiles_over_several_days(spark, tmp_path):
    """A made-up feed whose trips take 60, 120 ... seconds; half of them don't run at the weekend."""
    minutes = range(1, 2001)
    feed = {
        "trips": [{"trip_id": f"t{n}", "route_id": "r", "service_id": "WE" if n % 2 else "W"} for n in minutes] * 2,
        "stop_times": [{"trip_id": f"t{n}", "arrival_time": time} for n in minutes for time in ("7:00:00", f"{7 + n // 60:02}:{n % 60:02}:00", "x")],
        "calendar": csv_rows("service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date",
                             "W,1,1,1,1,1,0,0,20260101,20261231", "WE,1,1,1,1,1,1,1,20260101,20261231"),
    }
    row = travel_times.travel_times(spark, write_lake(spark, str(tmp_path), {"1": feed})).first()
    times = sorted(60 * n for n in minutes for _ in range(7 if n % 2 else 5))
    assert row.n_runs == len(times)
    for name, share in travel_times.QUANTILES.items():
        low, high = (place(times, row[name]) / len(times) for place in (bisect_left, bisect_right))
        assert low - 0.03 <= share <= high + 0.03

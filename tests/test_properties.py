"""Properties: results ignore partitioning, de-duplication is idempotent, feeds are independent,
and the station-count sketch stays within its error bounds."""

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import as_multiset
from lakes import write_lake
from quaylake.operators import national
from quaylake.plans import stop_routes, timetable
from test_worked_feed import FEED_7

# A second made-up feed sharing ids with feed 7.
FEED_8 = {
    "stops": [{"stop_id": "SA:1", "stop_name": "Mairie", "stop_lat": "45.0", "stop_lon": "1.0"}],
    "routes": [{"route_id": "L:1", "route_short_name": "A", "route_long_name": "x", "route_type": "3"}],
    "trips": [{"trip_id": "t1", "route_id": "L:1", "service_id": "W"}],
    "stop_times": [{"trip_id": "t1", "stop_id": "SA:1", "stop_sequence": "1", "arrival_time": "07:00:00"}],
    "calendar": [{"service_id": "W", "monday": "1", "start_date": "20260101", "end_date": "20261231"}],
}


def test_national_table_ignores_partitioning(spark, lake_dir):
    results = []
    for n in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(as_multiset(stop_routes.national_stops(spark, lake_dir).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_dedup_passes_are_idempotent(spark, lake_dir):
    once = national.national_stops(stop_routes.stop_routes(spark, lake_dir))
    twice = national.dedup_nearby(national.dedup_by_ids(national.dedup_exact_position(once)))
    assert as_multiset(once.collect()) == as_multiset(twice.select(*once.columns).collect())


def test_adding_a_feed_leaves_other_feeds_unchanged(spark, tmp_path):
    alone = write_lake(spark, str(tmp_path / "alone"), {"7": FEED_7})
    both = write_lake(spark, str(tmp_path / "both"), {"7": FEED_7, "8": FEED_8})
    rows_alone = stop_routes.stop_routes(spark, alone).collect()
    rows_both = stop_routes.stop_routes(spark, both).where(F.col("dataset_id") == "7").collect()
    assert as_multiset(rows_alone) == as_multiset(rows_both)
    assert stop_routes.stop_routes(spark, both).where(F.col("dataset_id") == "8").count() == 1


@pytest.mark.parametrize("which", ["lake_dir", "odd_dir"])
def test_station_count_sketch_within_bounds(spark, request, which):
    lake = request.getfixturevalue(which)
    exact = dict(duckdb.connect().execute(f"""
        SELECT dataset_id, count(DISTINCT (dataset_id, CASE WHEN parent_station IS NOT NULL AND parent_station <> ''
                                                 THEN parent_station ELSE stop_id END))
          FROM read_parquet('{lake}/stops.parquet') WHERE stop_id IS NOT NULL
         GROUP BY ROLLUP (dataset_id)""").fetchall())
    got = {r.dataset_id: r.approx_stations for r in timetable.approx_station_counts(spark, lake).collect()}
    feeds = duckdb.connect().execute(f"SELECT DISTINCT dataset_id FROM read_parquet('{lake}/stops.parquet')").fetchall()
    assert set(got) == {f for (f,) in feeds} | {None}
    for feed, estimate in got.items():
        true = exact.get(feed, 0)
        if true < 100:
            assert estimate == true
        else:
            assert abs(estimate - true) <= 0.05 * true


def test_grid_pass_alone_equals_three_passes_on_one_run(spark, lake_dir):
    # Within one run rows are unique per station and route and feed prefixes keep
    # ids apart, so the exact-position and id passes remove nothing the grid pass
    # would keep.
    cleaned = national.relabel_rare_mode(
        national.clean_languages(national.drop_unlocated(
            national.union_stop_tables(stop_routes.stop_routes(spark, lake_dir)))).distinct()
    )
    three = national.dedup_nearby(national.dedup_by_ids(national.dedup_exact_position(cleaned)))
    grid_only = national.dedup_nearby(cleaned)
    assert as_multiset(three.collect()) == as_multiset(grid_only.select(*three.columns).collect())

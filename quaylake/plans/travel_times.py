"""How long a route's runs take, as quantiles over any span of days.

Each day's running times are kept per route as a quantile sketch of bounded size.
Sketches merge, so a week, a month or a year is worked out from the days' sketches
alone, and a route with very many runs is summed up in each task before it moves.
A quantile's rank is within about 1.5 % of the one asked for, and exact for routes
with few runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.operators.calendar import services_by_day
from quaylake.plans.fleet import times_on_road
from quaylake.plans.snapshot import output_root
from quaylake.sinks.writers import overwrite_partitions
from quaylake.sources.lake import Lake

SKETCH_SIZE = 200
QUANTILES = {"p10_s": 0.1, "median_s": 0.5, "p90_s": 0.9}


def daily_sketches(stop_times: DataFrame, trips: DataFrame, days: DataFrame) -> DataFrame:
    """Per route and day with a run: a sketch of the running times in seconds."""
    runs = (
        trips.where(F.col("trip_id").isNotNull() & F.col("route_id").isNotNull())
        .join(days, ["dataset_id", "service_id"])
        .select("dataset_id", "trip_id", "route_id", "service_date").distinct()
    )
    times = times_on_road(stop_times, runs.select("dataset_id", "trip_id"))
    return runs.join(times, ["dataset_id", "trip_id"]).groupBy("dataset_id", "route_id", "service_date").agg(
        F.kll_sketch_agg_bigint(F.col("last") - F.col("first"), SKETCH_SIZE).alias("sketch")
    )


def merged_quantiles(sketches: DataFrame) -> DataFrame:
    """Per route: its runs over all days of these sketches, and quantiles of their times."""
    merged = sketches.groupBy("dataset_id", "route_id").agg(F.kll_merge_agg_bigint("sketch").alias("sketch"))
    return merged.select(
        "dataset_id", "route_id", F.kll_sketch_get_n_bigint("sketch").alias("n_runs"),
        *(F.kll_sketch_get_quantile_bigint("sketch", F.lit(share)).alias(name) for name, share in QUANTILES.items()),
    )


def travel_times(spark, lake_dir, run_date=DEFAULT_RUN_DATE, n_days=7):
    """Per route, the runs of the week from the run date and how long a tenth, half and nine tenths take at most.

    The days' sketches are stored by date, where longer spans can be merged from.
    """
    lake = Lake(spark, lake_dir)
    days = services_by_day(lake.calendar, lake.calendar_dates, run_date, n_days)
    path = f"{output_root(spark, lake_dir, f'travel-times-{run_date}-{n_days}', list(lake.tables().values()))}/daily"
    sketches = daily_sketches(lake.stop_times, lake.trips, days)
    overwrite_partitions(sketches, path, ["service_date"])
    return merged_quantiles(spark.read.schema(sketches.schema).parquet(path))

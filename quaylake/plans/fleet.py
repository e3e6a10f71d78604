"""How many vehicles are on the road, minute by minute.

Each trip adds one vehicle in its first minute and takes it away after its last.
Those changes are summed per feed and minute before they move, so however many
trips a feed has, at most one row for each minute of its day is left of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.codes import clock_seconds
from quaylake.operators.calendar import active_services
from quaylake.plans.timetable_sql import ACTIVE_SERVICES_SQL, CLOCK_SECONDS
from quaylake.sources.lake import Lake


def times_on_road(stop_times: DataFrame, running: DataFrame) -> DataFrame:
    """The first and last time, in seconds after midnight, of each running trip that has one."""
    arrives, departs = clock_seconds(F.col("arrival_time")), clock_seconds(F.col("departure_time"))
    return (
        stop_times.join(running, ["dataset_id", "trip_id"], "left_semi")
        .groupBy("dataset_id", "trip_id")
        .agg(F.min(F.least(arrives, departs)).alias("first"), F.max(F.greatest(arrives, departs)).alias("last"))
        .where(F.col("first").isNotNull())
    )


def vehicles_by_minute(trips: DataFrame) -> DataFrame:
    """Vehicles per feed and minute, from the first and last time of each trip."""
    first, last = (F.floor(F.col(name) / 60).cast("int") for name in ("first", "last"))
    changes = trips.select(
        "dataset_id", F.stack(F.lit(2), first, F.lit(1), last + 1, F.lit(-1)).alias("minute", "change")
    ).groupBy("dataset_id", "minute").agg(F.sum("change").alias("change"))
    day = Window.partitionBy("dataset_id").orderBy("minute")
    levels = changes.select(
        "dataset_id", "minute", F.lead("minute").over(day).alias("until"), F.sum("change").over(day).alias("n_vehicles")
    ).where(F.col("n_vehicles") > 0)
    return levels.select("dataset_id", F.explode(F.sequence("minute", F.col("until") - 1)).alias("minute"), "n_vehicles")


def vehicles_on_road(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Vehicles that each feed has on the road in every minute of the run date's service."""
    lake = Lake(spark, lake_dir)
    services = active_services(lake.calendar, lake.calendar_dates, run_date)
    running = lake.trips.join(services, ["dataset_id", "service_id"], "left_semi").select("dataset_id", "trip_id")
    return vehicles_by_minute(times_on_road(lake.stop_times, running))


#: What ``vehicles_on_road`` returns for 2026-10-26, with a row for every trip and minute.
VEHICLES_ON_ROAD_SQL = rf"""
WITH svc AS ({ACTIVE_SERVICES_SQL}), times AS (
  SELECT dataset_id, trip_id, unnest([{CLOCK_SECONDS.format(time='arrival_time')}, {CLOCK_SECONDS.format(time='departure_time')}]) AS secs
  FROM stop_times SEMI JOIN (SELECT dataset_id, trip_id FROM trips JOIN svc USING (dataset_id, service_id)) t USING (dataset_id, trip_id)
), minutes AS (
  SELECT dataset_id, trip_id, unnest(range(first // 60, last // 60 + 1)) AS minute FROM (
    SELECT dataset_id, trip_id, min(secs) AS first, max(secs) AS last FROM times WHERE secs IS NOT NULL GROUP BY ALL)
)
SELECT dataset_id, minute::INTEGER AS minute, count(*) AS n_vehicles FROM minutes GROUP BY ALL
"""

"""How much service routes offer in a week."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.text import strip_blanks
from quaylake.operators.calendar import services_by_day
from quaylake.operators.stations import decimal_number
from quaylake.sources.lake import Lake

EARTH_RADIUS_KM = 6371.0

# Calls pack to a few bytes each, so partitions sized by their packed bytes would hold millions.
CALLS_PER_TASK = 250_000


def great_circle_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The distance of two points in degrees on a sphere."""
    north, east = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def trip_lengths(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Per trip: the distances between its calls, in order of stop_sequence, summed.

    The window spans the calls of one trip.  Trips are dealt out by the number of
    calls, so that what a task holds does not grow with the timetable.
    """
    n_tasks = max(stop_times.sparkSession.sparkContext.defaultParallelism, stop_times.count() // CALLS_PER_TASK + 1)
    position = F.struct(decimal_number(F.col("stop_lat")).alias("lat"), decimal_number(F.col("stop_lon")).alias("lon"))
    places = (
        stops.select("dataset_id", "stop_id", position.alias("place"))
        .where(F.col("place.lat").between(-90, 90) & F.col("place.lon").between(-180, 180))
        .groupBy("dataset_id", "stop_id").agg(F.min("place").alias("place"))
    )
    order = strip_blanks(F.col("stop_sequence"))
    calls = stop_times.select(
        "dataset_id", "trip_id", "stop_id", F.when(order.rlike("^[+-]?[0-9]+$"), order.try_cast("bigint")).alias("seq")
    )
    calls = calls.where(F.col("seq").isNotNull()).join(places, ["dataset_id", "stop_id"])
    calls = calls.repartition(n_tasks, "dataset_id", "trip_id").distinct()
    before = F.lag("place").over(Window.partitionBy("dataset_id", "trip_id").orderBy("seq", "stop_id"))
    steps = calls.withColumn("before", before).where(F.col("before").isNotNull())
    km = great_circle_km(F.col("before.lat"), F.col("before.lon"), F.col("place.lat"), F.col("place.lon"))
    return steps.groupBy("dataset_id", "trip_id").agg(F.sum(km).alias("km"))


def weekly_supply(spark, lake_dir, run_date=DEFAULT_RUN_DATE, n_days=7):
    """Per route with a run in the week from the run date: its vehicle runs and vehicle-kilometres."""
    lake = Lake(spark, lake_dir)
    days = services_by_day(lake.calendar, lake.calendar_dates, run_date, n_days).distinct()
    runs = (
        lake.trips.where(F.col("trip_id").isNotNull() & F.col("route_id").isNotNull())
        .select("dataset_id", "trip_id", "route_id", "service_id").distinct()
        .join(days, ["dataset_id", "service_id"])
        .groupBy("dataset_id", "trip_id", "route_id").agg(F.count_distinct("service_date").alias("runs"))
    )
    return (
        runs.join(trip_lengths(lake.stop_times, lake.stops), ["dataset_id", "trip_id"], "left")
        .groupBy("dataset_id", "route_id")
        .agg(F.sum("runs").alias("n_runs"), F.sum(F.coalesce("km", F.lit(0.0)) * F.col("runs")).alias("vehicle_km"))
    )


#: What ``weekly_supply`` returns for the week of 2026-10-26, over the timetable tables.
WEEKLY_SUPPLY_SQL = r"""
WITH days AS (
  SELECT strftime(d, '%Y%m%d') AS day, isodow(d) AS n
  FROM generate_series(DATE '2026-10-26', DATE '2026-11-01', INTERVAL 1 DAY) t(d)
), active AS (
  SELECT DISTINCT a.* FROM (
    SELECT c.dataset_id, c.service_id, day FROM calendar c, days
    WHERE day BETWEEN start_date AND end_date
      AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][n] = '1'
    UNION ALL
    SELECT dataset_id, service_id, date FROM calendar_dates JOIN days ON day = date WHERE exception_type = '1'
  ) a ANTI JOIN (SELECT * FROM calendar_dates WHERE exception_type = '2') r
    ON r.dataset_id = a.dataset_id AND r.service_id = a.service_id AND r.date = a.day
), runs AS (
  SELECT t.dataset_id, t.trip_id, t.route_id, count(DISTINCT day) AS runs
  FROM trips t JOIN active a ON a.dataset_id = t.dataset_id AND a.service_id = t.service_id
  WHERE t.trip_id IS NOT NULL AND t.route_id IS NOT NULL GROUP BY ALL
), places AS (
  SELECT dataset_id, stop_id, min({'lat': lat, 'lon': lon}) AS p FROM (
    SELECT dataset_id, stop_id, try_cast(trim(stop_lat) AS DOUBLE) AS lat, try_cast(trim(stop_lon) AS DOUBLE) AS lon
    FROM stops)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
), calls AS (
  SELECT DISTINCT dataset_id, trip_id, stop_id, CAST(trim(stop_sequence) AS BIGINT) AS seq
  FROM stop_times WHERE regexp_full_match(trim(stop_sequence), '[+-]?[0-9]+')
), steps AS (
  SELECT dataset_id, trip_id, p, lag(p) OVER (PARTITION BY dataset_id, trip_id ORDER BY seq, stop_id) AS q
  FROM calls JOIN places USING (dataset_id, stop_id)
), lengths AS (
  SELECT dataset_id, trip_id, sum(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(p.lat - q.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(q.lat)) * pow(sin(radians(p.lon - q.lon) / 2), 2))))) AS km
  FROM steps WHERE q IS NOT NULL GROUP BY ALL
)
SELECT dataset_id, route_id, sum(runs)::BIGINT AS n_runs, sum(coalesce(km, 0) * runs) AS vehicle_km
FROM runs LEFT JOIN lengths USING (dataset_id, trip_id) GROUP BY ALL
"""

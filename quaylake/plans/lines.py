"""Lines that several feeds publish, found by the places they serve.

Two lines are the same if at least half of the places that either serves are common
to both.  Comparing all lines with all would grow with their square.  Instead each
line's places are put in order, rarest first.  Two such lines must share a place
among the first few of each, however the rest agree, so only lines that meet at one
of those are compared in full.  As rare places come first, a terminus that a third
of all lines serve brings lines together only if they serve little else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.text import reduce_stop_name
from quaylake.operators.stations import located_stations, parent_station
from quaylake.plans.timetable_sql import reduced_name
from quaylake.sources.lake import Lake

LINE = ["dataset_id", "route_id"]


def station_places(stops: DataFrame) -> DataFrame:
    """Per station with a name and position: its reduced name and cell of 1/1000 degree."""
    stations = located_stations(stops)
    names = stations.select("stop_name").distinct().withColumn("stop_name_red", reduce_stop_name(F.col("stop_name")))
    cells = [F.rint(F.col(name) * 1000).cast("bigint").alias(f"{name}_cell") for name in ("lat", "lon")]
    return stations.join(names, "stop_name").select(
        "dataset_id", F.col("stop_id").alias("station_id"), F.struct("stop_name_red", *cells).alias("place")
    ).distinct()


def line_places(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Distinct places of each line, over all its trips."""
    lines = trips.where(F.col("trip_id").isNotNull() & F.col("route_id").isNotNull()).select("trip_id", *LINE).distinct()
    calls = stop_times.select("dataset_id", "trip_id", "stop_id").join(lines, ["dataset_id", "trip_id"])
    served = calls.select(*LINE, "stop_id").distinct().join(parent_station(stops), ["dataset_id", "stop_id"])
    return served.join(station_places(stops), ["dataset_id", "station_id"]).select(*LINE, "place").distinct()


def line_periods(trips: DataFrame, calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Per line with a dated service: the first and last date, additions included."""
    dates = calendar.select("dataset_id", "service_id", F.explode(F.array("start_date", "end_date")).alias("date")).unionByName(
        calendar_dates.where(F.col("exception_type") == "1").select("dataset_id", "service_id", "date")
    ).where(F.col("date").rlike("^[0-9]{8}$"))
    services = dates.groupBy("dataset_id", "service_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    return (
        trips.where(F.col("route_id").isNotNull()).select(*LINE, "service_id").distinct()
        .join(services, ["dataset_id", "service_id"])
        .groupBy(LINE).agg(F.min("first").alias("first_date"), F.max("last").alias("last_date"))
    )


def twin_lines(lines: DataFrame) -> DataFrame:
    """Pairs of lines (line, places, first_date, last_date) of different feeds that share half their places and a day.

    Each pair comes both ways round.  ``places`` must be sorted in one order for
    all lines, best rarest first.
    """
    size = F.size("places")
    # With so many places left out at the end, two lines with half in common still share one of the others.
    first_few = F.slice("places", 1, size - F.ceil(size / 2).cast("int") + 1)
    meeting = lines.select("line", size.alias("n"), "first_date", "last_date", F.explode(first_few).alias("place"))
    other = meeting.select(*(F.col(name).alias(f"other_{name}") if name != "place" else "place" for name in meeting.columns))
    near = (
        meeting.join(other, "place")
        .where(F.col("line") < F.col("other_line"))
        .where(F.col("line.dataset_id") != F.col("other_line.dataset_id"))
        .where((2 * F.col("n") >= F.col("other_n")) & (2 * F.col("other_n") >= F.col("n")))
        .where((F.col("first_date") <= F.col("other_last_date")) & (F.col("other_first_date") <= F.col("last_date")))
        .select("line", "other_line").distinct()
    )
    common = F.size(F.array_intersect("places", "other_places"))
    twins = (
        near.join(lines.select("line", "places"), "line")
        .join(lines.select(F.col("line").alias("other_line"), F.col("places").alias("other_places")), "other_line")
        .where(2 * common >= F.size("places") + F.size("other_places") - common)
        .select("line", "other_line")
    )
    return twins.unionByName(twins.select(F.col("other_line").alias("line"), F.col("line").alias("other_line")))


def duplicate_lines(spark, lake_dir):
    """Every line of all feeds, regional aggregates too, with the lines of other feeds that are the same."""
    stops, stop_times, trips, calendar, calendar_dates = (
        Lake(spark, lake_dir).with_regional(name) for name in ("stops", "stop_times", "trips", "calendar", "calendar_dates")
    )
    served = line_places(stop_times, trips, stops)
    lines_at = served.groupBy("place").count()
    lines = (
        served.join(lines_at, "place")
        .groupBy(LINE).agg(F.array_sort(F.collect_list(F.struct("count", "place"))).alias("ranked"))
        .join(line_periods(trips, calendar, calendar_dates), LINE, "left")
        .select(F.struct(*LINE).alias("line"), F.col("ranked.place").alias("places"), "first_date", "last_date")
    )
    other = F.concat_ws("_", "other_line.dataset_id", "other_line.route_id")
    twins = twin_lines(lines).groupBy("line").agg(F.array_sort(F.collect_set(other)).alias("twins"))
    return lines.join(twins, "line", "left").select(
        "line.dataset_id", "line.route_id", F.size("places").cast("bigint").alias("n_places"), "first_date", "last_date",
        F.coalesce("twins", F.array().cast("array<string>")).alias("twins"),
    )


#: What ``duplicate_lines`` returns, by comparing all lines that share a place.
DUPLICATE_LINES_SQL = f"""
WITH all_stops AS (FROM stops UNION ALL BY NAME FROM regional_stops),
all_trips AS (FROM trips UNION ALL BY NAME FROM regional_trips),
all_calls AS (FROM stop_times UNION ALL BY NAME FROM regional_stop_times),
dates AS (
  SELECT dataset_id, service_id, unnest([start_date, end_date]) AS day
    FROM (FROM calendar UNION ALL BY NAME FROM regional_calendar)
  UNION ALL SELECT dataset_id, service_id, date
    FROM (FROM calendar_dates UNION ALL BY NAME FROM regional_calendar_dates) WHERE exception_type = '1'
), periods AS (
  SELECT dataset_id, route_id, min(day) AS first_date, max(day) AS last_date
    FROM all_trips JOIN dates USING (dataset_id, service_id) WHERE regexp_full_match(day, '[0-9]{{8}}') GROUP BY ALL
), places AS (
  SELECT DISTINCT dataset_id, stop_id AS station_id, ({reduced_name('stop_name')}, round_even(TRY_CAST(trim(stop_lat) AS DOUBLE) * 1000, 0),
         round_even(TRY_CAST(trim(stop_lon) AS DOUBLE) * 1000, 0)) AS place
    FROM all_stops
   WHERE stop_id IS NOT NULL AND stop_name IS NOT NULL AND coalesce(parent_station, '') = ''
     AND TRY_CAST(trim(stop_lat) AS DOUBLE) IS NOT NULL AND TRY_CAST(trim(stop_lon) AS DOUBLE) IS NOT NULL
), served AS (
  SELECT DISTINCT t.dataset_id, t.route_id, p.place
    FROM all_trips t JOIN all_calls c ON c.dataset_id = t.dataset_id AND c.trip_id = t.trip_id
    JOIN all_stops s ON s.dataset_id = c.dataset_id AND s.stop_id = c.stop_id
    JOIN places p ON p.dataset_id = s.dataset_id AND p.station_id = CASE WHEN s.parent_station <> '' THEN s.parent_station ELSE s.stop_id END
   WHERE t.route_id IS NOT NULL
), lines AS (
  SELECT dataset_id, route_id, n_places, first_date, last_date
    FROM (SELECT dataset_id, route_id, count(*) AS n_places FROM served GROUP BY ALL) LEFT JOIN periods USING (dataset_id, route_id)
), shared AS (
  SELECT a.dataset_id, a.route_id, b.dataset_id AS other_dataset, b.route_id AS other_route, count(*) AS common
    FROM served a JOIN served b ON a.place = b.place AND a.dataset_id <> b.dataset_id GROUP BY ALL
), twins AS (
  SELECT s.dataset_id, s.route_id, list_sort(list(DISTINCT other_dataset || '_' || other_route)) AS twins
    FROM shared s JOIN lines a ON a.dataset_id = s.dataset_id AND a.route_id = s.route_id
    JOIN lines b ON b.dataset_id = other_dataset AND b.route_id = other_route
   WHERE 2 * common >= a.n_places + b.n_places - common AND a.first_date <= b.last_date AND b.first_date <= a.last_date GROUP BY ALL
)
SELECT dataset_id, route_id, n_places, first_date, last_date, coalesce(twins, []) AS twins
  FROM lines LEFT JOIN twins USING (dataset_id, route_id)
"""

"""Walking links between stations that lie near each other, within and across feeds.

Stations are placed in space, on the globe's surface, and cut into cubes whose
side is the walking distance.  Two stations within it lie in the same cube or in
neighbouring ones, at the poles and the 180th meridian too, where a grid of
degrees fails.  So only stations of neighbouring cubes meet, by an equi-join that
Spark splits where a cube is crowded, and the true distance decides.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.operators.stations import decimal_number, parent_station
from quaylake.plans.supply import EARTH_RADIUS_KM, great_circle_km
from quaylake.sources.lake import Lake

WALKING_M = 300.0
#: A cube and half of its neighbours, so that each pair of cubes meets once.
NEIGHBOURS = [step for step in product((-1, 0, 1), repeat=3) if step >= (0, 0, 0)]


def station_positions(stops: DataFrame) -> DataFrame:
    """Stations with a position of their own; of several positions the smallest latitude, then longitude."""
    lat, lon = decimal_number(F.col("stop_lat")), decimal_number(F.col("stop_lon"))
    own = stops.select("dataset_id", F.col("stop_id").alias("station_id"), F.struct(lat.alias("lat"), lon.alias("lon")).alias("at"))
    placed = own.where(F.col("at.lat").between(-90, 90) & F.col("at.lon").between(-180, 180))
    stations = parent_station(stops).select("dataset_id", "station_id")
    return (
        placed.groupBy("dataset_id", "station_id").agg(F.min("at").alias("at"))
        .join(stations, ["dataset_id", "station_id"], "left_semi")
        .select(F.struct("dataset_id", "station_id").alias("station"), "at.lat", "at.lon")
    )


def walking_links(stations: DataFrame, within_m: float = WALKING_M) -> DataFrame:
    """Each pair of stations at most ``within_m`` apart, once, the smaller (dataset_id, station_id) first."""
    lat, lon, radius = F.radians("lat"), F.radians("lon"), EARTH_RADIUS_KM * 1000
    # A hair longer than the distance, which rounding must not put two cubes away.
    cube = [
        F.floor(radius * place / (within_m * 1.0001)).alias(name)
        for name, place in (("x", F.cos(lat) * F.cos(lon)), ("y", F.cos(lat) * F.sin(lon)), ("z", F.sin(lat)))
    ]
    here = stations.select("*", F.struct(*cube).alias("cube"))
    steps = F.array(*[F.struct(*[(F.col(f"cube.{name}") + move).alias(name) for name, move in zip("xyz", step)]) for step in NEIGHBOURS])
    around = here.select(F.explode(steps).alias("cube"), F.col("cube").alias("from_cube"), *(F.col(c).alias(f"other_{c}") for c in ("station", "lat", "lon")))
    metres = 1000 * great_circle_km(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon"))
    apart = (F.col("cube") != F.col("from_cube")) | (F.col("station") < F.col("other_station"))
    links = here.join(around, "cube").where(apart).select("station", "other_station", metres.alias("distance_m"))
    first, second = F.least("station", "other_station"), F.greatest("station", "other_station")
    return links.where(F.col("distance_m") <= within_m).select(
        first["dataset_id"].alias("from_dataset_id"), first["station_id"].alias("from_station_id"),
        second["dataset_id"].alias("to_dataset_id"), second["station_id"].alias("to_station_id"), "distance_m",
    )


def station_transfers(spark, lake_dir):
    """Pairs of stations of all feeds, regional aggregates too, that lie within 300 metres of each other."""
    return walking_links(station_positions(Lake(spark, lake_dir).with_regional("stops")))


#: What ``station_transfers`` returns, by comparing stations pair by pair.
STATION_TRANSFERS_SQL = r"""
WITH both_stops AS (
  SELECT dataset_id, stop_id, parent_station, stop_lat, stop_lon FROM stops
  UNION ALL SELECT dataset_id, stop_id, parent_station, stop_lat, stop_lon FROM regional_stops
), stations AS (
  SELECT DISTINCT dataset_id, CASE WHEN parent_station <> '' THEN parent_station ELSE stop_id END AS station_id
  FROM both_stops WHERE stop_id IS NOT NULL
), places AS (
  SELECT dataset_id, stop_id AS station_id, min({'lat': lat, 'lon': lon}) AS p
  FROM (SELECT *, try_cast(trim(stop_lat) AS DOUBLE) AS lat, try_cast(trim(stop_lon) AS DOUBLE) AS lon FROM both_stops)
  WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
), located AS (SELECT * FROM stations JOIN places USING (dataset_id, station_id)),
pairs AS (
  SELECT a.dataset_id, a.station_id, b.dataset_id AS to_dataset_id, b.station_id AS to_station_id,
         2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.p.lat - a.p.lat) / 2), 2)
           + cos(radians(a.p.lat)) * cos(radians(b.p.lat)) * pow(sin(radians(b.p.lon - a.p.lon) / 2), 2)))) AS distance_m
  FROM located a JOIN located b ON (a.dataset_id, a.station_id) < (b.dataset_id, b.station_id)
)
SELECT * FROM pairs WHERE distance_m <= 300
"""

"""Stops and the stations they belong to (one level of parent_station)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.text import reduce_stop_name, strip_blanks


def station_id(stop_id="stop_id", parent="parent_station"):
    """The stop's station: its parent when given (non-null, not ''), else itself."""
    p = F.col(parent)
    return F.when(p.isNotNull() & (p != ""), p).otherwise(F.col(stop_id))


def stops_with_station(stops: DataFrame) -> DataFrame:
    """Stops rows with a stop id, each with its ``station_id`` (repeated rows kept)."""
    return stops.where(F.col("stop_id").isNotNull()).withColumn("station_id", station_id())


def parent_station(stops: DataFrame) -> DataFrame:
    """Distinct (dataset_id, stop_id, station_id)."""
    return stops_with_station(stops).select("dataset_id", "stop_id", "station_id").distinct()


def station_attributes(stops: DataFrame) -> DataFrame:
    """Each stop with the name and coordinates of its station's own rows (nulls when dangling)."""
    platforms = parent_station(stops)
    station_rows = stops.where(F.col("stop_id").isNotNull()).select(
        "dataset_id",
        F.col("stop_id").alias("station_id"),
        F.col("stop_name").alias("station_name"),
        F.col("stop_lat").alias("station_lat"),
        F.col("stop_lon").alias("station_lon"),
    ).distinct()
    return platforms.join(station_rows, ["dataset_id", "station_id"], "left").select(
        "dataset_id", "stop_id", "station_id", "station_name", "station_lat", "station_lon"
    )


def stop_multiplicity(stops: DataFrame) -> DataFrame:
    """(dataset_id, stop_id, station_id, n_stop_rows): how many different stops rows give that pair.

    Calls are counted once per different stops row, so the count is kept rather
    than the rows: the fact table is joined to this narrow, pre-aggregated side.
    """
    return (
        stops_with_station(stops.distinct())
        .groupBy("dataset_id", "stop_id", "station_id")
        .agg(F.count(F.lit(1)).alias("n_stop_rows"))
    )


def stations_per_feed(stops: DataFrame, active_routes: DataFrame) -> DataFrame:
    """Per feed with stops rows: distinct stations, distinct stops, active routes."""
    feeds = stops.select("dataset_id").distinct()
    sized = (
        stops_with_station(stops)
        .groupBy("dataset_id")
        .agg(F.count_distinct("station_id").alias("n_stations"), F.count_distinct("stop_id").alias("n_stops"))
    )
    routes = active_routes.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_active_routes"))
    return (
        feeds.join(sized, "dataset_id", "left").join(routes, "dataset_id", "left")
        .select(
            "dataset_id",
            F.coalesce("n_stations", F.lit(0)).cast("bigint").alias("n_stations"),
            F.coalesce("n_stops", F.lit(0)).cast("bigint").alias("n_stops"),
            F.coalesce("n_active_routes", F.lit(0)).cast("bigint").alias("n_active_routes"),
        )
    )


def approx_station_counts(stops: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct stations per feed plus a national row (dataset_id null).

    Uses mergeable HLL sketches: one sketch per feed in a single partial
    aggregate, and the national figure as the union of the feed sketches,
    so the stops table is scanned once.  Small sets stay in the sketch's
    exact coupon mode and come out exact.
    """
    # Rows without a stop id give a null key, which the sketch ignores: such a
    # feed still gets its row, with an estimate of 0.
    keyed = stops.select(
        "dataset_id",
        F.when(F.col("stop_id").isNotNull(), F.concat_ws("\u0001", F.col("dataset_id"), station_id())).alias("key"),
    )
    per_feed = keyed.groupBy("dataset_id").agg(F.hll_sketch_agg("key", lg_config_k).alias("sketch"))
    national = per_feed.agg(F.hll_union_agg("sketch").alias("sketch")).select(
        F.lit(None).cast("string").alias("dataset_id"), "sketch"
    )
    return per_feed.unionByName(national).select(
        "dataset_id", F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("approx_stations")
    )


def decimal_number(text: F.Column) -> F.Column:
    """Text as a number if it is a plain decimal of at most six digits before the point, else null."""
    plain = strip_blanks(text)
    return F.when(plain.rlike(r"^[+-]?0*([0-9]{1,6}(\.[0-9]*)?|\.[0-9]+)$"), plain.try_cast("double"))


def located_stations(stops: DataFrame) -> DataFrame:
    """Stations (no parent) with a name and numeric coordinates, with their reduced name."""
    parent = F.col("parent_station")
    lat, lon = decimal_number(F.col("stop_lat")), decimal_number(F.col("stop_lon"))
    return (
        stops.where(F.col("stop_id").isNotNull() & F.col("stop_name").isNotNull() & (parent.isNull() | (parent == "")))
        .select("dataset_id", "stop_id", "stop_name", lat.alias("lat"), lon.alias("lon"))
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    )


def cross_feed_stations(stops: DataFrame) -> DataFrame:
    """Stations of all feeds grouped by reduced name and a 1/1000-degree grid cell."""
    stations = located_stations(stops)
    names = stations.select("stop_name").distinct().withColumn("stop_name_red", reduce_stop_name(F.col("stop_name")))
    return (
        stations.join(names, "stop_name")
        .select(
            "dataset_id", "stop_id", "stop_name_red",
            F.rint(F.col("lat") * 1000).cast("bigint").alias("lat_cell"),
            F.rint(F.col("lon") * 1000).cast("bigint").alias("lon_cell"),
        )
        .groupBy("stop_name_red", "lat_cell", "lon_cell")
        .agg(
            F.count_distinct("dataset_id").alias("n_feeds"),
            F.count_distinct("dataset_id", "stop_id").alias("n_stations"),
        )
    )

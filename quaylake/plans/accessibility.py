"""How soon a traveller reaches every station of a network.

Arrivals are improved in rounds.  In each, the stations whose arrival has just
improved let travellers board trips that they could not catch before; riding
them improves further stations.  A call is boarded in one round only, the first
in which its departure can be caught, so the rounds together ride each part of
a trip a few times however many changes a journey has.

Calls are partitioned by trip once, before the first round; all rounds ride
within that partitioning, so even a feed with a tenth of all calls is spread
over all tasks.  Only arrivals, one a station, move between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.codes import clock_seconds, whole_number
from quaylake.operators.calendar import active_services
from quaylake.operators.stations import parent_station
from quaylake.session import session_conf, stored
from quaylake.sources.lake import Lake

START_SECONDS = 8 * 3600
#: Up to so many improved stations are sent to all tasks; more are joined by a shuffle.
BROADCAST_STATIONS = 200_000
STATION = ["dataset_id", "station_id"]


def station_calls(stop_times: DataFrame, running: DataFrame, stops: DataFrame) -> DataFrame:
    """Distinct calls of the ``running`` trips at stations.

    A stop listed under several stations calls at each.
    """
    return (
        stop_times.select(
            "dataset_id", "trip_id", "stop_id", whole_number(F.col("stop_sequence")).alias("seq"),
            clock_seconds(F.col("arrival_time")).alias("arrives"), clock_seconds(F.col("departure_time")).alias("departs"),
        )
        .where(F.col("seq").isNotNull())
        .join(running, ["dataset_id", "trip_id"], "left_semi")
        .join(parent_station(stops), ["dataset_id", "stop_id"])
        .select("dataset_id", "trip_id", "station_id", "seq", "arrives", "departs")
        .distinct()
    )


def by_trip(calls: DataFrame) -> DataFrame:
    """The calls stored by trip and in order, in a way that Spark knows of and needn't deal them out again.

    Adaptive execution would merge partitions and forget what they are by.
    """
    with session_conf(calls.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return stored(calls.repartition("dataset_id", "trip_id").sortWithinPartitions("dataset_id", "trip_id", "seq"))


def busiest_stations(calls: DataFrame) -> DataFrame:
    """Per feed, the station where most trips call; of several, the smallest id."""
    trips = calls.select("dataset_id", "trip_id", "station_id").distinct().groupBy(STATION).count()
    return trips.groupBy("dataset_id").agg(F.min_by("station_id", F.struct(-F.col("count"), "station_id")).alias("station_id"))


def ride(calls: DataFrame, improved: DataFrame) -> DataFrame:
    """The earliest arrivals by trips that are boarded at the ``improved`` stations (arrival, earlier arrival ``before``)."""
    departs = F.col("departs")
    catches = (departs >= F.col("arrival")) & (F.col("before").isNull() | (departs < F.col("before")))
    on_board = F.min(F.when(catches, departs)).over(
        Window.partitionBy("dataset_id", "trip_id").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    )
    boarded = calls.join(improved, STATION, "left").select("dataset_id", "trip_id", "station_id", "arrives", on_board.alias("since"))
    return boarded.where(F.col("arrives") >= F.col("since")).groupBy(STATION).agg(F.min("arrives").alias("found"))


def earliest_arrival_times(calls: DataFrame, starts: DataFrame, start_seconds: int = START_SECONDS) -> DataFrame:
    """Per reachable station: the earliest arrival from the feed's start with any number of changes."""
    calls = by_trip(calls)
    improved = starts.select(*STATION, F.lit(start_seconds).cast("bigint").alias("arrival"), F.lit(None).cast("bigint").alias("before"))
    reached = improved = stored(improved)
    while count := improved.count():
        near = F.broadcast(improved) if count <= BROADCAST_STATIONS else improved
        known = reached.select(*STATION, F.col("arrival").alias("before"))
        improved = stored(
            ride(calls, near).join(known, STATION, "left")
            .where(F.col("before").isNull() | (F.col("found") < F.col("before")))
            .select(*STATION, F.col("found").alias("arrival"), "before")
        )
        reached = stored(reached.join(improved, STATION, "left_anti").unionByName(improved))
    return reached.select(*STATION, F.col("arrival").alias("arrival_seconds"))


def earliest_arrivals(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """From each feed's busiest station at 8:00: the earliest arrival at every station that can be reached."""
    lake = Lake(spark, lake_dir)
    services = active_services(lake.calendar, lake.calendar_dates, run_date)
    running = lake.trips.where(F.col("trip_id").isNotNull()).join(services, ["dataset_id", "service_id"], "left_semi")
    calls = stored(station_calls(lake.stop_times, running.select("dataset_id", "trip_id"), lake.stops))
    return earliest_arrival_times(calls, busiest_stations(calls))

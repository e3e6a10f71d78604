"""Vehicle calls of the run date: the fact table behind the station x route job.

An *event* is one distinct stop_times row of an active trip, matched with a
distinct stops row of its stop and a route that exists, all within one feed.  The raw
event set is never materialised.  Calls are joined to active trips on
(dataset_id, trip_id) -- a key with ~20 rows each, so even a feed holding a
third of all calls spreads evenly -- and immediately pre-aggregated to one row
per (platform, route, stop_sequence) carrying the counts every downstream
measure needs (calls, peak calls, on-request drop-offs).  Only that narrow
aggregate meets the stops table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.codes import arrival_hour
from quaylake.functions.lookups import ON_REQUEST_STOP, PEAK_HOURS, REGULAR_STOP
from quaylake.operators.stations import stop_multiplicity

CALL_COLUMNS = ["trip_id", "stop_id", "stop_sequence", "arrival_time", "pickup_type", "drop_off_type"]


def calls(stop_times: DataFrame) -> DataFrame:
    """Distinct calls (the six call columns) with a trip and a stop id.

    A join on (dataset_id, trip_id) before it leaves a partitioning that also
    satisfies the distinct (its keys are a subset).
    """
    return (
        stop_times.where(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull())
        .select("dataset_id", *CALL_COLUMNS)
        .distinct()
    )


def route_ids(routes: DataFrame) -> DataFrame:
    return routes.where(F.col("route_id").isNotNull()).select("dataset_id", "route_id").distinct()


def active_trips(trips: DataFrame, services: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct (dataset_id, trip_id, route_id) with a running service and a route that exists.

    A trip listed under two running services runs once.
    """
    return (
        trips.where(F.col("trip_id").isNotNull())
        .join(services, ["dataset_id", "service_id"], "left_semi")
        .join(route_ids(routes), ["dataset_id", "route_id"], "left_semi")
        .select("dataset_id", "trip_id", "route_id")
        .distinct()
    )


def active_trips_routes(trips: DataFrame, routes: DataFrame, services: DataFrame) -> DataFrame:
    """Routes with at least one running trip, and how many distinct trips run."""
    running = (
        trips.join(services, ["dataset_id", "service_id"], "left_semi")
        .join(route_ids(routes), ["dataset_id", "route_id"], "left_semi")
    )
    return running.groupBy("dataset_id", "route_id").agg(F.count_distinct("trip_id").alias("n_active_trips"))


def _call_rows(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, services: DataFrame) -> DataFrame:
    """Distinct calls of running trips.

    The largest table meets the running trips first: where they fit a broadcast,
    only their calls are shuffled for the distinct; where they don't, the join's
    own shuffle serves the distinct and the second join too.
    """
    running = active_trips(trips, services, routes)
    stop_times = stop_times.join(running.select("dataset_id", "trip_id"), ["dataset_id", "trip_id"], "left_semi")
    pickup = F.coalesce("pickup_type", F.lit(REGULAR_STOP))
    drop = F.coalesce("drop_off_type", F.lit(REGULAR_STOP))
    hour = arrival_hour(F.col("arrival_time"))
    return (
        calls(stop_times)
        .join(running, ["dataset_id", "trip_id"])
        .select(
            "dataset_id", "stop_id", "route_id", "stop_sequence", hour.alias("hour"),
            (hour.isin(*PEAK_HOURS) & ((pickup == REGULAR_STOP) | (drop == REGULAR_STOP))).alias("peak"),
            (drop == ON_REQUEST_STOP).alias("on_request"),
        )
    )


def platform_facts(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, services: DataFrame,
                   stops: DataFrame) -> DataFrame:
    """Per (dataset_id, stop_id, station_id, route_id, stop_sequence): event counts.

    ``n_events``, ``n_peak`` (arrival hour 7 or 8 with a regular pickup or
    drop-off) and ``n_on_request`` (drop-off type '2'), each multiplied by the
    number of distinct stops rows giving that platform and station.
    """
    per_platform = (
        _call_rows(stop_times, trips, routes, services)
        .groupBy("dataset_id", "stop_id", "route_id", "stop_sequence")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("peak").alias("n_peak_calls"),
            F.count_if("on_request").alias("n_on_request_calls"),
        )
    )
    m = F.col("n_stop_rows")
    return per_platform.join(stop_multiplicity(stops), ["dataset_id", "stop_id"]).select(
        "dataset_id", "stop_id", "station_id", "route_id", "stop_sequence",
        (F.col("n") * m).alias("n_events"),
        (F.col("n_peak_calls") * m).alias("n_peak"),
        (F.col("n_on_request_calls") * m).alias("n_on_request"),
    )


def stop_events(facts: DataFrame) -> DataFrame:
    """Events per (dataset_id, stop_id, route_id)."""
    return facts.groupBy("dataset_id", "stop_id", "route_id").agg(F.sum("n_events").alias("n_events"))


def station_routes(facts: DataFrame) -> DataFrame:
    """Distinct (dataset_id, station_id, route_id) served by at least one event."""
    return facts.select("dataset_id", "station_id", "route_id").distinct()


def on_demand_flags(facts: DataFrame) -> DataFrame:
    """Per route: all drop-offs on request (``ligne_ad``) or only some (``ligne_ad_partiel``)."""
    per_route = facts.groupBy("dataset_id", "route_id").agg(
        F.sum("n_events").alias("n"), F.sum("n_on_request").alias("k")
    )
    return per_route.select(
        "dataset_id", "route_id",
        (F.col("k") == F.col("n")).alias("ligne_ad"),
        ((F.col("k") > 0) & (F.col("k") < F.col("n"))).alias("ligne_ad_partiel"),
    )


def peak_frequency(facts: DataFrame, routes: DataFrame) -> DataFrame:
    """Per station and route: the largest morning-peak event count at one platform and stop sequence.

    Routes whose only route_type is null get 0, like stations without peak
    events.
    """
    typed = routes.where(F.col("route_id").isNotNull() & F.col("route_type").isNotNull()).select(
        "dataset_id", "route_id"
    ).distinct()
    peaks = (
        facts.where(F.col("n_peak") > 0)
        .join(typed, ["dataset_id", "route_id"], "left_semi")
        .groupBy("dataset_id", "station_id", "route_id")
        .agg(F.max("n_peak").alias("peak"))
    )
    return station_routes(facts).join(peaks, ["dataset_id", "station_id", "route_id"], "left").select(
        "dataset_id", "station_id", "route_id", F.coalesce("peak", F.lit(0)).cast("bigint").alias("freq_ppm_max")
    )


def calls_by_hour(stop_times: DataFrame, trips: DataFrame, routes: DataFrame, services: DataFrame,
                  stops: DataFrame) -> DataFrame:
    """Events per feed and arrival hour (null hour kept as its own row; no wrap past 23)."""
    per_stop = (
        _call_rows(stop_times, trips, routes, services)
        .groupBy("dataset_id", "stop_id", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    stop_rows = stop_multiplicity(stops).groupBy("dataset_id", "stop_id").agg(F.sum("n_stop_rows").alias("m"))
    return (
        per_stop.join(stop_rows, ["dataset_id", "stop_id"])
        .groupBy("dataset_id", "hour")
        .agg(F.sum(F.col("n") * F.col("m")).alias("n_events"))
    )


def busiest_stations(facts: DataFrame, routes: DataFrame, top: int = 20) -> DataFrame:
    """Top stations nationally by summed peak frequency over their routes."""
    from pyspark.sql import Window

    per_station = peak_frequency(facts, routes).groupBy("dataset_id", "station_id").agg(
        F.sum("freq_ppm_max").alias("peak_calls"), F.count(F.lit(1)).alias("n_routes")
    )
    order = [F.col("peak_calls").desc(), F.col("dataset_id").asc(), F.col("station_id").asc()]
    # orderBy + limit plans a per-partition top-k and a merge of k rows per
    # partition; the final numbering runs over those k rows only.
    best = per_station.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "dataset_id", "station_id", "peak_calls", "n_routes",
    )

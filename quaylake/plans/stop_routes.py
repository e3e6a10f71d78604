"""The station x route table of each feed, and the national table built from it.

For every feed that ends in 'success' on the run date: one row per station
and line with the mode (best-ranked mode per short name), on-demand flags,
operator, morning-peak frequency, display names and short ids.  All feeds are
computed in one plan; nothing loops over feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.lookups import STATUS_SUCCESS
from quaylake.functions.text import display_name, prefix_id, reduce_stop_name, trailing_word
from quaylake.operators import cleaning, events, modes, national, stations
from quaylake.operators.modes import filled_short_name
from quaylake.plans.timetable import RunInputs, _inputs
from quaylake.sources.lake import column_presence


def _route_rows(r: RunInputs, mode_table: DataFrame) -> DataFrame:
    """Distinct route rows with filled names, resolved agency and mode of each route type."""
    agencies = cleaning.default_agency(r.agency, r.routes)
    long_p = column_presence(r.routes, ["route_long_name"]).select("dataset_id", "has_route_long_name")
    rows = (
        cleaning.routes_with_agency_id(r.routes, agencies)
        .join(long_p, "dataset_id", "left")
        .select(
            "dataset_id", "route_id", "route_type", "agency_id", "agency_id_source",
            filled_short_name().alias("route_short_name"),
            F.when(F.col("has_route_long_name"), F.col("route_long_name"))
            .otherwise(F.col("route_short_name")).alias("route_long_name"),
        )
        .distinct()
    )
    named = rows.join(
        agencies.select("dataset_id", "agency_id", "agency_name", "agency_lang").distinct(),
        ["dataset_id", "agency_id"], "left",
    )
    return modes.with_modes(named, mode_table)


def _station_rows(stops: DataFrame, platform_fallback: bool = False) -> DataFrame:
    """Each station's own attribute rows, with the reduced name computed once per distinct name.

    A parent_station naming no stop row leaves its station without name and
    position.  With ``platform_fallback`` such a station takes them from its
    platform with the smallest stop_id instead.
    """
    own = stops.where(F.col("stop_id").isNotNull()).select(
        "dataset_id", F.col("stop_id").alias("station_id"),
        F.col("stop_name").alias("station_name"), "stop_lat", "stop_lon",
    ).distinct()
    if platform_fallback:
        attrs = F.struct(F.col("stop_name").alias("station_name"), "stop_lat", "stop_lon")
        platforms = (
            stations.stops_with_station(stops).where(F.col("station_id") != F.col("stop_id"))
            .groupBy("dataset_id", "station_id").agg(F.min_by(attrs, F.col("stop_id")).alias("a"))
            .join(own.select("dataset_id", "station_id").distinct(), ["dataset_id", "station_id"], "left_anti")
            .select("dataset_id", "station_id", "a.station_name", "a.stop_lat", "a.stop_lon")
        )
        own = own.unionByName(platforms)
    names = (
        own.select("station_name").distinct()
        .withColumn("stop_name_red", reduce_stop_name(F.col("station_name")))
        .withColumn("display", display_name(F.col("station_name")))
    )
    return own.join(names, "station_name", "left")


def stop_route_table(r: RunInputs, success_only: bool = True, statuses: DataFrame | None = None,
                     platform_fallback: bool = False) -> DataFrame:
    """The 19-column station x route table for every successful feed.

    ``statuses`` may pass feed outcomes already computed (e.g. read back from
    a written status table); otherwise they are derived here.  See
    ``_station_rows`` for ``platform_fallback``.
    """
    facts = r.facts()
    flags = events.on_demand_flags(facts)
    mode_table = modes.route_modes(r.routes, flags)
    pairs = events.station_routes(facts)
    if success_only:
        statuses = r.feed_status() if statuses is None else statuses
        ok = statuses.where(F.col("result") == STATUS_SUCCESS).select("dataset_id")
        pairs = pairs.join(ok, "dataset_id", "left_semi")
    candidates = modes.keep_best_mode(pairs.join(_route_rows(r, mode_table), ["dataset_id", "route_id"]))
    candidates = (
        candidates
        .join(events.peak_frequency(facts, r.routes), ["dataset_id", "station_id", "route_id"], "left")
        .join(flags, ["dataset_id", "route_id"], "left")
        .join(_station_rows(r.stops, platform_fallback), ["dataset_id", "station_id"], "left")
        .withColumn("freq_ppm_max", F.coalesce("freq_ppm_max", F.lit(0)).cast("bigint"))
    )
    carry = ["route_id", "freq_ppm_max", "route_type", "mode_label", "route_long_name", "agency_id",
             "agency_id_source", "agency_name", "agency_lang", "ligne_ad", "ligne_ad_partiel",
             "station_name", "display", "stop_lat", "stop_lon"]
    picked = modes.collapse_same_line(candidates, carry)
    return format_stop_routes(picked, r.run_date)


def format_stop_routes(rows: DataFrame, run_date: str) -> DataFrame:
    """Shape collapsed station-route rows into the published 19 columns."""
    ds = F.col("dataset_id")
    stop_id = prefix_id(ds, F.col("station_id"))
    route_id = prefix_id(ds, F.col("route_id"))
    agency_id = F.when(F.col("agency_id_source") == "default", F.col("agency_id")).otherwise(
        prefix_id(ds, F.col("agency_id"))
    )
    ad = F.coalesce(F.col("ligne_ad"), F.lit(False))
    return rows.select(
        stop_id.alias("stop_id"),
        F.col("display").alias("stop_name"),
        "stop_name_red",
        route_id.alias("route_id"),
        F.col("mode_label").alias("route_type"),
        "route_short_name",
        display_name(F.col("route_long_name")).alias("route_long_name"),
        agency_id.alias("agency_id"),
        "agency_name",
        "agency_lang",
        F.col("freq_ppm_max").cast("bigint").alias("freq_ppm_max"),
        ad.alias("ligne_ad"),
        (~ad & F.coalesce(F.col("ligne_ad_partiel"), F.lit(False))).alias("ligne_ad_partiel"),
        F.lit(run_date).alias("date_extraction"),
        "dataset_id",
        F.col("stop_lat").try_cast("double").alias("latitude"),
        F.col("stop_lon").try_cast("double").alias("longitude"),
        F.coalesce(trailing_word(stop_id), F.col("stop_name_red")).alias("stop_id_red"),
        F.coalesce(trailing_word(route_id), F.col("route_short_name")).alias("route_id_red"),
    )


def stop_routes(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Per-feed station x route table (all successful feeds, one plan)."""
    return stop_route_table(_inputs(spark, lake_dir, run_date))


def format_stop_routes_job(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """The formatted 19-column rows, i.e. the per-feed station x route table."""
    return stop_routes(spark, lake_dir, run_date)


def union_stop_tables(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """All feeds' station-route rows stacked, frequency widened and 0-filled, identical rows removed."""
    return national.union_stop_tables(stop_routes(spark, lake_dir, run_date))


def drop_unlocated(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Stacked rows without those that have a route but no latitude."""
    return national.drop_unlocated(union_stop_tables(spark, lake_dir, run_date))


def relabel_rare_mode(spark, lake_dir, run_date=DEFAULT_RUN_DATE, share=0.001):
    """Stacked, cleaned rows with a rare unknown mode relabelled 'autres'."""
    cleaned = national.clean_languages(drop_unlocated(spark, lake_dir, run_date)).distinct()
    return national.relabel_rare_mode(cleaned, share)


def dedup_exact_position(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """First cross-feed pass: one row per reduced name, short name, mode and exact position."""
    return national.dedup_exact_position(relabel_rare_mode(spark, lake_dir, run_date))


def dedup_by_ids(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Second pass: one row per stop id, reduced name, route id and agency id."""
    return national.dedup_by_ids(dedup_exact_position(spark, lake_dir, run_date))


def dedup_nearby(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Third pass: one row per reduced name, short name, mode and 1/1000-degree cell."""
    return national.dedup_nearby(dedup_by_ids(spark, lake_dir, run_date))


def national_stops(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """The national station x route table for the run date."""
    return national.national_stops(stop_routes(spark, lake_dir, run_date))

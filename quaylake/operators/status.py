"""One outcome and one summary per feed.

A shared plan cannot fail for one feed only, so every reason a feed is
rejected is derived as data: which tables and columns it has (one small
presence aggregate per table), whether it has stops, services and peak calls.
The outcome is then one ``CASE`` over a per-feed row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.codes import compact_date
from quaylake.functions.lookups import (
    MISSING_PREFIX,
    REQUIRED_COLUMNS,
    REQUIRED_TABLES,
    STATUS_ERROR,
    STATUS_FAILED_EXTRACT,
    STATUS_INVALID_SCHEMA,
    STATUS_NO_SERVICES,
    STATUS_NO_STOPS,
    STATUS_SUCCESS,
    WEEKDAYS,
)
from quaylake.sources.lake import TIMETABLE_COLUMNS, column_presence

# Columns whose absence the outcome rules look at, per table.
_CHECKED = {
    "stops": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "routes": ["route_id", "route_short_name", "route_long_name", "route_type"],
    "trips": ["trip_id", "route_id", "service_id"],
    "stop_times": ["trip_id", "stop_id", "stop_sequence"],
    "calendar": ["service_id", "start_date", "end_date", *WEEKDAYS],
    "calendar_dates": ["service_id", "date", "exception_type"],
}


def feed_shape(tables: dict[str, DataFrame], run_date: str) -> DataFrame:
    """Per feed: ``<table>_rows`` and ``<table>_has_<col>`` for the checked columns.

    Also ``run_day_exceptions``: the feed's calendar_dates rows dated on the
    run date.  Feeds are all ``dataset_id`` values of any table.
    """
    day = compact_date(run_date)
    feeds = None
    for table in TIMETABLE_COLUMNS:
        ids = tables[table].select("dataset_id")
        feeds = ids if feeds is None else feeds.unionByName(ids)
    shape = feeds.distinct()
    for table, cols in _CHECKED.items():
        p = column_presence(tables[table], cols)
        renamed = [F.col("n_rows").alias(f"{table}_rows")] + [
            F.col(f"has_{c}").alias(f"{table}_has_{c}") for c in cols
        ]
        if table == "calendar_dates":
            p = p.join(
                tables[table].where(F.col("date") == day).groupBy("dataset_id").agg(
                    F.count(F.lit(1)).alias("run_day_exceptions")
                ),
                "dataset_id", "left",
            )
            renamed.append(F.coalesce("run_day_exceptions", F.lit(0)).alias("run_day_exceptions"))
        shape = shape.join(p.select("dataset_id", *renamed), "dataset_id", "left")
    fill = {c: 0 for c in shape.columns if c.endswith("_rows") or c == "run_day_exceptions"}
    fill.update({c: False for c in shape.columns if "_has_" in c})
    return shape.fillna(fill)


def manifest_shape(manifest: DataFrame, calendar_dates: DataFrame, run_date: str) -> DataFrame:
    """The shape of feeds read from archives, by what their files' headers say.

    A table that has a header is there, and so is each column it names, also
    without any record; ``<table>_rows`` is 1 then, else 0.
    """
    per_feed = manifest.where(F.col("table_name").isNotNull()).groupBy("dataset_id").agg(
        F.map_from_entries(F.collect_list(F.struct("table_name", "columns"))).alias("columns")
    )
    flags = []
    for table, cols in _CHECKED.items():
        names = F.try_element_at("columns", F.lit(table))
        flags.append(names.isNotNull().cast("int").alias(f"{table}_rows"))
        flags += [
            F.coalesce(F.array_contains(names, c), F.lit(False)).alias(f"{table}_has_{c}") for c in cols
        ]
    exceptions = calendar_dates.where(F.col("date") == compact_date(run_date)).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("run_day_exceptions")
    )
    return per_feed.select("dataset_id", *flags).join(exceptions, "dataset_id", "left").fillna(
        0, ["run_day_exceptions"]
    )


def validation_outcome(shape: DataFrame) -> F.Column:
    """'missing <tables>' or 'invalid schema' from a feed shape row; null when valid."""
    missing = F.array_compact(F.array(*[
        F.when(F.col(f"{t}_rows") == 0, F.lit(t)) for t in REQUIRED_TABLES
    ]))
    schema_ok = None
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            cond = F.col(f"{table}_has_{c}")
            schema_ok = cond if schema_ok is None else schema_ok & cond
    return (
        F.when(F.size(missing) > 0, F.concat(F.lit(MISSING_PREFIX), F.array_join(missing, ",")))
        .when(~schema_ok, F.lit(STATUS_INVALID_SCHEMA))
    )


def feed_status(shape: DataFrame, has_stops: DataFrame, services: DataFrame, peak_feeds: DataFrame,
                run_date: str) -> DataFrame:
    """(dataset_id, result) by the fixed precedence of checks.

    ``has_stops``, ``services`` and ``peak_feeds`` are per-feed inputs: feeds
    with a non-null stop id, active services, and feeds with at least one
    morning-peak event.
    """
    weekday = WEEKDAYS[dt.date.fromisoformat(run_date).weekday()]
    flags = (
        shape.join(has_stops.select("dataset_id").distinct().withColumn("stops_ok", F.lit(True)), "dataset_id", "left")
        .join(services.select("dataset_id").distinct().withColumn("services_ok", F.lit(True)), "dataset_id", "left")
        .join(peak_feeds.select("dataset_id").distinct().withColumn("has_peak", F.lit(True)), "dataset_id", "left")
        .fillna({"stops_ok": False, "services_ok": False, "has_peak": False})
    )
    c = F.col
    calendar_broken = (c("calendar_rows") > 0) & c(f"calendar_has_{weekday}") & ~(
        c("calendar_has_start_date") & c("calendar_has_end_date") & c("calendar_has_service_id")
    )
    exceptions_broken = (c("calendar_dates_rows") > 0) & (
        ~c("calendar_dates_has_date")
        | ((c("run_day_exceptions") > 0) & ~(c("calendar_dates_has_exception_type") & c("calendar_dates_has_service_id")))
    )
    columns_missing = (
        ~c("trips_has_service_id")
        | ~(c("routes_has_route_short_name") | c("routes_has_route_long_name"))
        | ~c("stops_has_stop_name") | ~c("stops_has_stop_lat") | ~c("stops_has_stop_lon")
        | ~c("routes_has_route_type")
        | (~c("stop_times_has_stop_sequence") & c("has_peak"))
    )
    outcome = (
        F.when(validation_outcome(flags).isNotNull(), validation_outcome(flags))
        .when(~c("stops_ok"), F.lit(STATUS_NO_STOPS))
        .when(calendar_broken | exceptions_broken, F.lit(STATUS_ERROR))
        .when(~c("services_ok"), F.lit(STATUS_NO_SERVICES))
        .when(columns_missing, F.lit(STATUS_ERROR))
        .otherwise(F.lit(STATUS_SUCCESS))
    )
    return flags.select("dataset_id", outcome.alias("result"))


def agency_names(agency: DataFrame) -> DataFrame:
    """Per feed with agency rows: distinct non-null names, sorted, joined by ', ' (null when none)."""
    names = agency.where(F.col("agency_name").isNotNull()).select("dataset_id", "agency_name").distinct()
    joined = names.groupBy("dataset_id").agg(
        F.array_join(F.array_sort(F.collect_list("agency_name")), ", ").alias("agency_name")
    )
    return agency.select("dataset_id").distinct().join(joined, "dataset_id", "left")


def valid_feeds(statuses: DataFrame) -> DataFrame:
    """Feeds that pass validation: extracted, no required table missing, no required column either."""
    bad = F.col("result").startswith(MISSING_PREFIX) | F.col("result").isin(STATUS_INVALID_SCHEMA, STATUS_FAILED_EXTRACT)
    return statuses.where(~bad).select("dataset_id")


def feed_summary(statuses: DataFrame, agency: DataFrame, observed: DataFrame, run_date: str) -> DataFrame:
    """Per valid feed: numeric id, agency names, observed date range and out-of-period flag."""
    day = compact_date(run_date)
    valid = valid_feeds(statuses)
    dmin, dmax = F.col("dmin"), F.col("dmax")
    return (
        valid.join(agency_names(agency), "dataset_id", "left")
        .join(observed, "dataset_id", "left")
        .select(
            "dataset_id",
            F.when(F.col("dataset_id").rlike("^[0-9]+$"), F.col("dataset_id").try_cast("bigint")).alias("resources_id"),
            "agency_name",
            dmin.alias("date_min_observed"),
            dmax.alias("date_max_observed"),
            F.coalesce(~((dmin <= day) & (dmax >= day)), F.lit(True)).alias("hors_periode"),
        )
    )


def run_metrics(statuses: DataFrame) -> DataFrame:
    """Feeds per outcome and their share of all feeds."""
    from pyspark.sql import Window

    counts = statuses.groupBy("result").agg(F.count(F.lit(1)).alias("n_feeds"))
    # The window spans one row per distinct outcome: a handful of rows.
    total = F.sum("n_feeds").over(Window.partitionBy(F.lit(1)))
    return counts.select("result", "n_feeds", (F.col("n_feeds") / total).cast("double").alias("share"))

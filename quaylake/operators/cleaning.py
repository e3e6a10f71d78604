"""Key checks, namespacing and the defaults a feed gets for missing columns.

Whether a column is "absent" is a per-feed fact (null on all the feed's rows);
it comes from :func:`quaylake.sources.lake.column_presence` and is joined back
on ``dataset_id`` -- one row per feed, so Spark broadcasts it when small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.text import prefix_id, prefix_parent
from quaylake.sources.lake import TIMETABLE_COLUMNS, column_presence

# Rows a table keeps after key checks.
KEY_FILTERS = {
    "stops": lambda: F.col("stop_id").isNotNull(),
    "routes": lambda: F.col("route_id").isNotNull(),
    "trips": lambda: F.col("trip_id").isNotNull() | F.col("route_id").isNotNull(),
    "stop_times": lambda: F.col("trip_id").isNotNull(),
}


def clean_table(df: DataFrame, table: str) -> DataFrame:
    """Rows of a timetable table that pass its key check, identical rows removed."""
    return df.where(KEY_FILTERS[table]()).select(*TIMETABLE_COLUMNS[table], "dataset_id").distinct()


def clean_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed and table: rows in, and distinct rows kept after key checks."""
    parts = []
    for table in KEY_FILTERS:
        df = tables[table]
        rows_in = df.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows_in"))
        kept = clean_table(df, table).groupBy("dataset_id").agg(F.count(F.lit(1)).alias("rows_kept"))
        parts.append(
            rows_in.join(kept, "dataset_id", "left").select(
                "dataset_id", F.lit(table).alias("table_name"), "rows_in",
                F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def prefix_stop_ids(stops: DataFrame) -> DataFrame:
    """Namespace stop ids and parent stations with the feed id."""
    ds = F.col("dataset_id")
    return stops.select(
        "dataset_id",
        prefix_id(ds, F.col("stop_id")).alias("stop_id"),
        prefix_parent(ds, F.col("parent_station")).alias("parent_station"),
        "stop_name",
    )


def default_stop_fields(stop_times: DataFrame) -> DataFrame:
    """Stop times with null pickup / drop-off types read as '0' (regular stop)."""
    return stop_times.where(F.col("trip_id").isNotNull()).select(
        "dataset_id", "trip_id", "stop_id", "stop_sequence",
        F.coalesce("pickup_type", F.lit("0")).alias("pickup_type"),
        F.coalesce("drop_off_type", F.lit("0")).alias("drop_off_type"),
    )


def route_names(routes: DataFrame) -> DataFrame:
    """Fill short names from long names; long names from short ones when the feed has no long-name column."""
    presence = column_presence(routes, ["route_long_name"]).select("dataset_id", "has_route_long_name")
    short, long_ = F.col("route_short_name"), F.col("route_long_name")
    return (
        routes.where(F.col("route_id").isNotNull())
        .join(presence, "dataset_id", "left")
        .select(
            "dataset_id", "route_id",
            F.when(short.isNull() | (short == ""), long_).otherwise(short).alias("route_short_name"),
            F.when(F.col("has_route_long_name"), long_).otherwise(short).alias("route_long_name"),
            *[c for c in routes.columns if c not in ("dataset_id", "route_id", "route_short_name", "route_long_name")],
        )
    )


def default_agency(agency: DataFrame, routes: DataFrame) -> DataFrame:
    """One agency table per feed that has routes, with a placeholder row when it has none.

    ``agency_id`` is '' when the feed has no agency_id column; the placeholder
    is ('', null, null) with a null ``row_no``.
    """
    feeds = routes.select("dataset_id").distinct()
    presence = column_presence(agency, ["agency_id"]).select("dataset_id", "has_agency_id")
    present = (
        agency.join(feeds, "dataset_id", "left_semi")
        .join(presence, "dataset_id", "left")
        .select(
            "dataset_id",
            F.when(F.col("has_agency_id"), F.col("agency_id")).otherwise(F.lit("")).alias("agency_id"),
            "agency_name", "agency_lang", "row_no",
        )
    )
    placeholders = feeds.join(agency.select("dataset_id").distinct(), "dataset_id", "left_anti").select(
        "dataset_id", F.lit("").alias("agency_id"), F.lit(None).cast("string").alias("agency_name"),
        F.lit(None).cast("string").alias("agency_lang"), F.lit(None).cast("bigint").alias("row_no"),
    )
    return present.unionByName(placeholders)


def routes_with_agency_id(routes: DataFrame, agencies: DataFrame) -> DataFrame:
    """Routes rows (non-null route_id) with ``agency_id`` resolved.

    Feeds without a routes.agency_id column take the id of their first
    agency (smallest ``row_no``; '' for a placeholder).  ``agency_id_source``
    tells where the id came from: 'routes', 'agency' or 'default' (the '' of
    a feed with no agency id anywhere), which decides whether it is
    namespaced on output.
    """
    first = agencies.groupBy("dataset_id").agg(
        F.min_by("agency_id", F.coalesce("row_no", F.lit(0))).alias("first_agency_id")
    )
    routes_p = column_presence(routes, ["agency_id"]).select("dataset_id", F.col("has_agency_id").alias("r_has"))
    agency_p = column_presence(agencies.where(F.col("agency_id") != ""), ["agency_id"]).select(
        "dataset_id", F.col("has_agency_id").alias("a_has")
    )
    source = (
        F.when(F.col("r_has"), F.lit("routes"))
        .when(F.coalesce(F.col("a_has"), F.lit(False)), F.lit("agency"))
        .otherwise(F.lit("default"))
    )
    return (
        routes.where(F.col("route_id").isNotNull())
        .join(routes_p, "dataset_id", "left")
        .join(agency_p, "dataset_id", "left")
        .join(first, "dataset_id", "left")
        .withColumn("agency_id", F.when(F.col("r_has"), F.col("agency_id")).otherwise(F.col("first_agency_id")))
        .withColumn("agency_id_source", source)
        .drop("r_has", "a_has", "first_agency_id")
    )


def route_agency(routes: DataFrame, agency: DataFrame) -> DataFrame:
    """Each route with its operator; feeds without a routes.agency_id column take their first agency."""
    agencies = default_agency(agency, routes)
    with_id = routes_with_agency_id(routes, agencies)
    return with_id.join(
        agencies.select("dataset_id", "agency_id", "agency_name", "agency_lang"), ["dataset_id", "agency_id"], "left"
    ).select("dataset_id", "route_id", "agency_id", "agency_name", "agency_lang")


def normalize_agency_lang(lang):
    """Upper-case; '' -> null; the first 'FR-FR' becomes 'FR' (no trimming)."""
    upper = F.upper(lang)
    pos = F.instr(upper, "FR-FR")
    replaced = F.when(
        pos > 0, F.concat(F.substr(upper, F.lit(1), pos - 1), F.lit("FR"), F.substr(upper, pos + 5))
    ).otherwise(upper)
    return F.when(upper == "", F.lit(None).cast("string")).otherwise(replaced)

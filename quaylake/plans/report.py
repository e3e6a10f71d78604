"""The portal catalog and the network report.

The report has one row per kept catalog resource: catalog metadata, what the
feed's files show (operators, observed service period and its validity on the
run date), the regional aggregate that contains the feed, and the outcome of
the feed's processing.  It is one plan: the catalog is small and grows with
the number of feeds, and every join is an equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.codes import report_date
from quaylake.functions.lookups import STATUS_NOT_DOWNLOADED, STATUS_SUCCESS
from quaylake.operators import catalog
from quaylake.plans.timetable import _inputs
from quaylake.sources.catalog import kept_resources, parse_listing
from quaylake.sources.lake import Lake

# The report's columns, in order.
REPORT_COLUMNS = [
    "dataset_id", "resource_transport_id", "resource_datagouv_id", "dataset_title", "resource_title", "page_url",
    "resource_url", "resource_original_url", "resource_page_url", "publisher_name",
    "resource_community_resource_publisher", "resource_features", "resource_modes", "stops_count",
    "categorie_geo", "covered_area", "is_scolaire", "is_saisonnier", "is_agregat", "offer_ids", "offer_names",
    "legal_owners", "created_at", "updated", "resource_extract_date", "agency_name", "start_date", "end_date",
    "agregat_resources_id", "extraction_status", "service_dates_valid",
]


def flat_catalog(listing: DataFrame, run_date: str) -> DataFrame:
    """One row per kept resource with dataset, publisher, resource, declared metadata and attribute fields."""
    d, r = F.col("d"), F.col("r")
    return kept_resources(parse_listing(listing)).select(
        "listing_pos", "catalog_row", "res_index",
        d["id"].alias("id"), d["datagouv_id"].alias("datagouv_id"), d["title"].alias("title"),
        d["slug"].alias("slug"), d["page_url"].alias("page_url"),
        d["publisher"]["name"].alias("publisher_name"),
        r["id"].alias("resources_id"), r["datagouv_id"].alias("resources_datagouv_id"),
        r["title"].alias("resources_title"), r["type"].alias("resources_type"),
        r["updated"].alias("resources_updated"), r["url"].alias("resources_url"),
        r["original_url"].alias("resources_original_url"), r["page_url"].alias("resources_page_url"),
        r["community_resource_publisher"].alias("resources_community_resource_publisher"),
        r["features"].alias("resources_features"), r["modes"].alias("resources_modes"),
        r["metadata"]["start_date"].alias("start_date"), r["metadata"]["end_date"].alias("end_date"),
        r["metadata"]["stops_count"].alias("stops_count"),
        *catalog.dataset_attributes("d")[:1],
        d["covered_area"].alias("covered_area"),
        *catalog.dataset_attributes("d")[1:],
        d["legal_owners"].alias("legal_owners"),
        d["created_at"].alias("created_at"), d["updated"].alias("updated"),
        F.lit(run_date).alias("resources_extract_date"),
    )


def _listing(spark, lake_dir) -> DataFrame:
    return Lake(spark, lake_dir).portal_listing


def catalog_resources(spark, lake_dir):
    """Kept catalog resources (timetable format, available) with their catalog position."""
    kept = kept_resources(parse_listing(_listing(spark, lake_dir)))
    return kept.select("listing_pos", "res_index", F.col("d.id").alias("dataset_id"),
                       F.col("r.id").alias("resources_id"), F.col("r.format").alias("format"))


def catalog_ingest(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """The flat catalog's identifying, publisher and declared-metadata columns for the run date."""
    flat = flat_catalog(_listing(spark, lake_dir), run_date)
    return flat.select("listing_pos", "res_index", "id", "datagouv_id", "title", "slug", "page_url",
                       "publisher_name", "resources_id", "resources_url", "resources_original_url",
                       "start_date", "end_date", "stops_count", "resources_extract_date")


def catalog_attributes(spark, lake_dir):
    """Per listing row: geographic category, school / seasonal / aggregate flags, clean offers."""
    return catalog.catalog_attributes(parse_listing(_listing(spark, lake_dir)))


def catalog_duplicates(spark, lake_dir):
    """Resource ids kept more than once (reported, never removed)."""
    return catalog.catalog_duplicates(kept_resources(parse_listing(_listing(spark, lake_dir))))


def flatten_nested(spark, lake_dir):
    """List and struct catalog fields flattened to text, per listing row."""
    parsed = parse_listing(_listing(spark, lake_dir))
    attrs = catalog.dataset_attributes("d")
    offer_ids = [a for a in attrs if "offer_ids" in str(a)][0]
    return parsed.select(
        "listing_pos",
        catalog.text_list(offer_ids).alias("offer_ids"),
        catalog.text_list(F.col("d.sub_types")).alias("sub_types"),
        catalog.json_list(F.col("d.covered_area")).alias("covered_area"),
    )


def _feed_outputs(spark, lake_dir, run_date):
    r = _inputs(spark, lake_dir, run_date)
    statuses = r.feed_status()
    return statuses, r.feed_summary(statuses)


def with_observed(flat: DataFrame, summary: DataFrame) -> DataFrame:
    """Catalog rows with their feed's summary (matched on the numeric resource id)."""
    return flat.join(summary.drop("dataset_id"), "resources_id", "left")


def with_status(flat: DataFrame, statuses: DataFrame) -> DataFrame:
    """Catalog rows with their feed's outcome, or 'not downloaded'."""
    numeric = statuses.where(F.col("dataset_id").rlike("^[0-9]+$")).select(
        F.col("dataset_id").try_cast("bigint").alias("resources_id"), F.col("result").alias("extraction_status")
    )
    return flat.join(numeric, "resources_id", "left").withColumn(
        "extraction_status", F.coalesce("extraction_status", F.lit(STATUS_NOT_DOWNLOADED))
    )


def catalog_with_observed(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Kept catalog resources with their feed's observed operators and service period."""
    _, summary = _feed_outputs(spark, lake_dir, run_date)
    kept = catalog_resources(spark, lake_dir)
    return with_observed(kept, summary).select(
        "listing_pos", "res_index", "resources_id", "agency_name", "date_min_observed", "date_max_observed",
        "hors_periode",
    )


def match_aggregates(spark, lake_dir):
    """Each kept resource with the first regional aggregate containing it (null for aggregates)."""
    flat = flat_catalog(_listing(spark, lake_dir), DEFAULT_RUN_DATE)
    return catalog.match_aggregates(flat).drop("catalog_row")


def attach_status(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Each kept resource with its feed's outcome of the run, or 'not downloaded'."""
    statuses, _ = _feed_outputs(spark, lake_dir, run_date)
    kept = catalog_resources(spark, lake_dir)
    return with_status(kept, statuses).select("listing_pos", "res_index", "resources_id", "extraction_status")


def shape_report(flat: DataFrame) -> DataFrame:
    """Rename, reorder and drop columns into the report's 31 columns (lists and structs still typed)."""
    c = F.col
    return flat.select(
        c("datagouv_id").alias("dataset_id"),
        c("resources_id").alias("resource_transport_id"),
        c("resources_datagouv_id").alias("resource_datagouv_id"),
        c("title").alias("dataset_title"),
        c("resources_title").alias("resource_title"),
        "page_url",
        c("resources_url").alias("resource_url"),
        c("resources_original_url").alias("resource_original_url"),
        c("resources_page_url").alias("resource_page_url"),
        "publisher_name",
        c("resources_community_resource_publisher").alias("resource_community_resource_publisher"),
        c("resources_features").alias("resource_features"),
        c("resources_modes").alias("resource_modes"),
        "stops_count", "categorie_geo", "covered_area", "is_scolaire", "is_saisonnier", "is_agregat",
        "offer_ids", "offer_names", "legal_owners", "created_at", "updated",
        c("resources_extract_date").alias("resource_extract_date"),
        "agency_name",
        report_date(c("date_min_observed")).alias("start_date"),
        report_date(c("date_max_observed")).alias("end_date"),
        "agregat_resources_id", "extraction_status",
        (~c("hors_periode")).alias("service_dates_valid"),
        "listing_pos", "res_index",
    )


def flatten_report(shaped: DataFrame) -> DataFrame:
    """Lists and structs of the report as text, ready for CSV."""
    return shaped.select(
        *[
            catalog.json_list(F.col(c)).alias(c) if c == "covered_area"
            else catalog.json_value(F.col(c)).alias(c) if c == "legal_owners"
            else catalog.text_list(F.col(c)).alias(c) if c in ("resource_features", "resource_modes", "offer_ids",
                                                                 "offer_names")
            else F.col(c)
            for c in shaped.columns
        ]
    )


def build_network_report(listing: DataFrame, summary: DataFrame, statuses: DataFrame, run_date: str) -> DataFrame:
    """The flattened network report, ordered by catalog position."""
    flat = flat_catalog(listing, run_date)
    joined = with_status(with_observed(flat, summary), statuses)
    matched = joined.join(
        catalog.match_aggregates(flat).select("catalog_row", "res_index", "agregat_resources_id"),
        ["catalog_row", "res_index"], "left",
    )
    return flatten_report(shape_report(matched)).orderBy("listing_pos", "res_index").select(*REPORT_COLUMNS)


def shape_report_job(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """The report's 31 columns before flattening."""
    statuses, summary = _feed_outputs(spark, lake_dir, run_date)
    flat = flat_catalog(_listing(spark, lake_dir), run_date)
    joined = with_status(with_observed(flat, summary), statuses)
    matched = joined.join(catalog.match_aggregates(flat).select("catalog_row", "res_index", "agregat_resources_id"),
                          ["catalog_row", "res_index"], "left")
    return shape_report(matched).select(*REPORT_COLUMNS)


def network_report(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """The network report for the run date (31 text-ready columns)."""
    statuses, summary = _feed_outputs(spark, lake_dir, run_date)
    return build_network_report(_listing(spark, lake_dir), summary, statuses, run_date)


def run_overview(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """One row of run figures: feeds and successes, national rows, usable aggregates, linked resources."""
    from quaylake.operators import national
    from quaylake.plans.stop_routes import stop_route_table

    r = _inputs(spark, lake_dir, run_date)
    statuses = r.feed_status()
    # Three counts taken as actions (one number each) and attached to the
    # one-row outcome aggregate: nesting whole jobs as subqueries of one plan
    # would re-run their shared parts.
    n_national = national.national_stops(stop_route_table(r, statuses=statuses)).count()
    flat = flat_catalog(_listing(spark, lake_dir), run_date)
    n_usable = flat.where(F.col("is_agregat") & (F.size("offer_ids") > 0)).count()
    n_linked = catalog.match_aggregates(flat).where(F.col("agregat_resources_id").isNotNull()).count()
    return statuses.agg(
        F.count(F.lit(1)).alias("n_feeds"),
        F.count_if(F.col("result") == STATUS_SUCCESS).alias("n_success"),
    ).select(
        "n_feeds", "n_success", (F.col("n_success") / F.col("n_feeds")).alias("success_share"),
        F.lit(n_national).cast("bigint").alias("n_national_rows"),
        F.lit(n_usable).cast("bigint").alias("n_usable_aggregates"),
        F.lit(n_linked).cast("bigint").alias("n_linked_resources"),
    )

"""Exported run outputs (CSV) and the end-to-end refresh of a run date.

The report job may run in a later process than the dated run; the exported
summary, status and catalog files are its only link to it, so they are
written with a header and read back with explicit schemas.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.codes import compact_date
from quaylake.operators import catalog
from quaylake.plans import report
from quaylake.plans.snapshot import DatedRun, archive_root, lake_root, snapshot_run
from quaylake.plans.timetable import RunInputs
from quaylake.session import NO_FEED_PRUNING, session_conf
from quaylake.sinks.writers import write_csv
from quaylake.sources.lake import Lake

SUMMARY_SCHEMA = T.StructType([
    T.StructField("resources_id", T.LongType()),
    T.StructField("agency_name", T.StringType()),
    T.StructField("date_min_observed", T.StringType()),
    T.StructField("date_max_observed", T.StringType()),
    T.StructField("hors_periode", T.BooleanType()),
])
STATUS_SCHEMA = T.StructType([T.StructField("dataset_id", T.StringType()), T.StructField("result", T.StringType())])

_LIST_COLUMNS = ["resources_features", "resources_modes", "offer_ids", "offer_names"]


def catalog_csv_schema() -> T.StructType:
    """The flat catalog as exported: lists and structs as text."""
    fields = []
    for name in ["listing_pos", "catalog_row", "res_index", "id", "datagouv_id", "title", "slug", "page_url", "publisher_name",
                 "resources_id", "resources_datagouv_id", "resources_title", "resources_type", "resources_updated",
                 "resources_url", "resources_original_url", "resources_page_url",
                 "resources_community_resource_publisher", "resources_features", "resources_modes", "start_date",
                 "end_date", "stops_count", "categorie_geo", "covered_area", "is_scolaire", "is_saisonnier",
                 "is_agregat", "offer_ids", "offer_names", "legal_owners", "created_at", "updated",
                 "resources_extract_date"]:
        if name in ("listing_pos", "catalog_row", "resources_id", "stops_count"):
            dtype = T.LongType()
        elif name == "res_index":
            dtype = T.IntegerType()
        elif name.startswith("is_"):
            dtype = T.BooleanType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype))
    return T.StructType(fields)


def flatten_catalog(flat: DataFrame) -> DataFrame:
    """The flat catalog with lists joined by ',' and structs as JSON, for CSV."""
    cols = []
    for c in catalog_csv_schema().fieldNames():
        if c in _LIST_COLUMNS:
            cols.append(catalog.text_list(F.col(c)).alias(c))
        elif c == "covered_area":
            cols.append(catalog.json_list(F.col(c)).alias(c))
        elif c == "legal_owners":
            cols.append(catalog.json_value(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return flat.select(*cols)


def unflatten_catalog(csv: DataFrame) -> DataFrame:
    """Re-read exported catalog text into the typed columns the report uses."""
    def as_list(c, cast=None):
        items = F.when(F.col(c).isNull() | (F.col(c) == ""), F.array().cast("array<string>")).otherwise(
            F.split(F.col(c), ",")
        )
        return F.transform(items, lambda x: x.try_cast(cast)) if cast else items

    covered = F.from_json(F.concat(F.lit("["), F.col("covered_area"), F.lit("]")),
                          "array<struct<type string, nom string, insee string>>")
    return csv.select(
        *[F.col(c) for c in csv.columns if c not in _LIST_COLUMNS + ["covered_area", "legal_owners"]],
        # Back to a JSON list, which the report flattens to the same text.
        F.concat(F.lit("["), F.col("legal_owners"), F.lit("]")).alias("legal_owners"),
        as_list("resources_features").alias("resources_features"),
        as_list("resources_modes").alias("resources_modes"),
        as_list("offer_ids", "bigint").alias("offer_ids"),
        as_list("offer_names").alias("offer_names"),
        covered.alias("covered_area"),
    )


def export_paths(root: str, run_date: str) -> dict[str, str]:
    day = compact_date(run_date)
    return {name: f"{root}/export/{day}_{name}" for name in ("networks_raw", "gtfs_datasets_raw",
                                                             "resultats_extraction", "gtfs_resource_list")}


def export_run(run: DatedRun, listing: DataFrame, run_date: str) -> dict[str, str]:
    """Write summary (text right-trimmed), catalog (if any), status and report as CSV with a header."""
    spark = run.spark
    paths = export_paths(run.root, run_date)
    summary = run.read("summary")
    trimmed = summary.select(
        *[F.regexp_replace(F.col(c), r"\s+$", "").alias(c) if t == "string" else F.col(c)
          for c, t in summary.dtypes if c != "dataset_id"]
    )
    with session_conf(spark, NO_FEED_PRUNING):
        if not summary.isEmpty():
            write_csv(trimmed.select(*SUMMARY_SCHEMA.fieldNames()), paths["networks_raw"])
        flat = report.flat_catalog(listing, run_date)
        if not flat.isEmpty():
            write_csv(flatten_catalog(flat), paths["gtfs_datasets_raw"])
        write_csv(run.read("status"), paths["resultats_extraction"])
        rep = build_report_from_exports(spark, run.root, run_date)
        write_csv(rep, paths["gtfs_resource_list"])
    return paths


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Reads what ``write_csv`` wrote, values with line breaks included."""
    return spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")


def load_run_outputs(spark: SparkSession, root: str, run_date: str):
    """(summary, status, catalog or None) as exported for ``run_date`` under ``root``."""
    paths = export_paths(root, run_date)
    reader = csv_reader(spark).option("mode", "FAILFAST")
    summary = reader.schema(SUMMARY_SCHEMA).csv(paths["networks_raw"])
    status = reader.schema(STATUS_SCHEMA).csv(paths["resultats_extraction"])
    try:
        exported = reader.schema(catalog_csv_schema()).csv(paths["gtfs_datasets_raw"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return summary, status, None
    return summary, status, unflatten_catalog(exported)


def build_report_from_exports(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """The network report from exported outputs (summary alone when there is no catalog)."""
    summary, status, flat = load_run_outputs(spark, root, run_date)
    if flat is None:
        return summary
    joined = report.with_status(report.with_observed(flat, summary.withColumn("dataset_id", F.lit(None))), status)
    matched = joined.join(
        catalog.match_aggregates(flat).select("catalog_row", "res_index", "agregat_resources_id"),
        ["catalog_row", "res_index"], "left",
    )
    return report.flatten_report(report.shape_report(matched)).orderBy("listing_pos", "res_index").select(
        *report.REPORT_COLUMNS
    )


def _lake_run(spark, lake_dir, run_date) -> DatedRun:
    root = lake_root(spark, lake_dir, run_date)
    run = DatedRun(spark, RunInputs.from_lake(Lake(spark, lake_dir), run_date), root, run_date)
    run.run()
    return run


def export_csv(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Write the run's summary, catalog, status and report CSVs; returns rows written per file."""
    run = _lake_run(spark, lake_dir, run_date)
    paths = export_run(run, Lake(spark, lake_dir).portal_listing, run_date)
    reader = csv_reader(spark)
    parts = [reader.csv(p).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("output"), F.lit(p).alias("path"), "n_rows") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_run_outputs_job(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Reload the exported summary, status and catalog of the run; returns rows per reloaded output."""
    run = _lake_run(spark, lake_dir, run_date)
    export_run(run, Lake(spark, lake_dir).portal_listing, run_date)
    summary, status, flat = load_run_outputs(spark, run.root, run_date)
    parts = [summary.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("summary").alias("output"), "n_rows"),
             status.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("status").alias("output"), "n_rows")]
    if flat is not None:
        parts.append(flat.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("catalog").alias("output"), "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_refresh(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """For one run date: the dated run from the stored archives, then the network report, published as CSV.

    Returns the published report as read back from its file.
    """
    snapshot_run(spark, lake_dir, run_date)
    run = DatedRun(spark, None, archive_root(spark, lake_dir, run_date), run_date)
    paths = export_run(run, Lake(spark, lake_dir).portal_listing, run_date)
    return csv_reader(spark).csv(paths["gtfs_resource_list"])

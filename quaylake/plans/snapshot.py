"""A dated run: landed tables, feed outcomes and summaries, unified tables and the national table.

Each output is one step that fully replaces its date partition, followed by
an entry in the run's commit log.  A run stopped at any point is restarted by
calling it again: committed steps are skipped, the others are redone, and
because every write replaces exactly its partitions, the outputs equal those
of one uninterrupted run.  Later steps read earlier outputs back from
storage, which also cuts the lineage between steps.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.lookups import GTFS_TABLES
from quaylake.operators import national
from quaylake.operators.status import manifest_shape, valid_feeds
from quaylake.plans.stop_routes import stop_route_table
from quaylake.plans.timetable import RunInputs
from quaylake.session import LANDING_RUN, session_conf, shared_folder
from quaylake.sinks.writers import CommitLog, overwrite_partitions, read_if_written, read_partitioned
from quaylake.sources.lake import Lake, conform

STEPS = ["status", "summary", "raw", "unified", "feed_stops", "stops"]


def output_root(spark: SparkSession, source: str, job: str, inputs: list[DataFrame] | None = None) -> str:
    """Where a job of this library writes for a given input.

    ``quaylake.output.dir`` when set, else the cluster's checkpoint folder
    (``spark.checkpoint.dir``); only when neither is set (a local session) a
    fresh folder is made and registered as the checkpoint folder.  The input
    path is hashed into the location so different inputs never share outputs,
    and so are the files of ``inputs``: a run over changed files starts anew and
    keeps nothing of an earlier one, while a stopped run finds its own outputs.
    """
    base = spark.conf.get("quaylake.output.dir", None) or shared_folder(spark)
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    root = f"{base.rstrip('/')}/quaylake/{job}/{tag}"
    return f"{root}/{file_state(inputs)}" if inputs else root


def file_state(tables: list[DataFrame]) -> str:
    """A tag that changes with the name, size or time of any file of these tables."""
    files = [
        table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        for table in tables
    ]
    state = reduce(DataFrame.union, files).agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("*")).alias("h")).first()
    return f"{state.n}-{(state.h or 0) % (1 << 64):016x}"


def lake_root(spark: SparkSession, lake_dir: str, run_date: str) -> str:
    """Where the dated run over the lake's timetable tables writes."""
    return output_root(spark, lake_dir, f"snapshot-{run_date}", list(Lake(spark, lake_dir).tables().values()))


def archive_root(spark: SparkSession, lake_dir: str, run_date: str) -> str:
    """Where the dated run over the lake's archives writes."""
    return output_root(spark, lake_dir, f"archive-run-{run_date}", [Lake(spark, lake_dir).archives])


class DatedRun:
    """The outputs of one run date under ``out_root``, written step by step.

    ``raw_tables`` are the tables to store with every column they have, by
    default those of ``inputs``.
    """

    def __init__(self, spark: SparkSession, inputs: RunInputs, out_root: str, run_date: str,
                 raw_tables: dict[str, DataFrame] | None = None, outcome_override: DataFrame | None = None):
        self.spark, self.inputs, self.root, self.run_date = spark, inputs, out_root, run_date
        self.raw_tables = raw_tables
        self.outcome_override = outcome_override
        self.log = CommitLog(spark, out_root, run_date)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def read(self, name: str) -> DataFrame:
        return read_partitioned(self.spark, self.path(name)).where(F.col("date_extraction") == self.run_date).drop(
            "date_extraction"
        )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn("date_extraction", F.lit(self.run_date))

    def step_status(self) -> None:
        statuses = self.inputs.feed_status()
        if self.outcome_override is not None:
            statuses = self.outcome_override.join(statuses, "dataset_id", "full").select(
                "dataset_id", F.coalesce("validation", "result").alias("result")
            )
        overwrite_partitions(self._dated(statuses), self.path("status"), ["date_extraction"])

    def step_summary(self) -> None:
        summary = self.inputs.feed_summary(self.read("status"))
        overwrite_partitions(self._dated(summary), self.path("summary"), ["date_extraction"])

    def step_raw(self) -> None:
        valid = valid_feeds(self.read("status"))
        tables = self.inputs.tables() if self.raw_tables is None else self.raw_tables
        for table, df in tables.items():
            rows = self._dated(df.join(valid, "dataset_id", "left_semi"))
            overwrite_partitions(rows, self.path(f"raw/{table}"), ["date_extraction", "dataset_id"])

    def step_unified(self) -> None:
        for table in GTFS_TABLES:
            if read_if_written(self.spark, self.path(f"raw/{table}")) is not None:
                raw = self.read(f"raw/{table}")
                overwrite_partitions(self._dated(raw), self.path(f"unified/{table}"), ["date_extraction"])

    def step_feed_stops(self) -> None:
        table = stop_route_table(self.inputs, statuses=self.read("status"))
        overwrite_partitions(table, self.path("feed_stops"), ["date_extraction"])

    def step_stops(self) -> None:
        per_feed = read_if_written(self.spark, self.path("feed_stops"))
        if per_feed is None:  # no feed has a station-route row
            return
        table = national.national_stops(per_feed.where(F.col("date_extraction") == self.run_date))
        if not table.isEmpty():
            overwrite_partitions(table, self.path("stops"), ["date_extraction"])

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the steps not yet committed; ``stop_after`` stops early (to simulate an interruption)."""
        done = self.log.done()
        for step in STEPS:
            if step not in done:
                with session_conf(self.spark, LANDING_RUN):
                    getattr(self, f"step_{step}")()
                self.log.commit(step)
            if step == stop_after:
                break
        return self.read("status")


def snapshot_resume(spark, lake_dir, run_date=DEFAULT_RUN_DATE, stop_after=None):
    """Dated run over the landed lake tables; calling it again resumes a stopped run.

    Returns the feed outcomes as written.
    """
    root = lake_root(spark, lake_dir, run_date)
    inputs = RunInputs.from_lake(Lake(spark, lake_dir), run_date)
    return DatedRun(spark, inputs, root, run_date).run(stop_after=stop_after)


def write_raw_tables(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Store valid feeds' tables partitioned by date and feed; returns rows per feed and table as written."""
    root = lake_root(spark, lake_dir, run_date)
    run = DatedRun(spark, RunInputs.from_lake(Lake(spark, lake_dir), run_date), root, run_date)
    run.run(stop_after="raw")
    parts = []
    for table in GTFS_TABLES:
        raw = read_partitioned(spark, run.path(f"raw/{table}")).where(F.col("date_extraction") == run_date)
        parts.append(raw.groupBy("date_extraction", "dataset_id").agg(F.count(F.lit(1)).alias("n_rows"))
                     .withColumn("table_name", F.lit(table)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("date_extraction", "dataset_id", "table_name", "n_rows")


def unify_tables(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Stack each table over all feeds by column name; returns rows and feeds per unified table."""
    root = lake_root(spark, lake_dir, run_date)
    run = DatedRun(spark, RunInputs.from_lake(Lake(spark, lake_dir), run_date), root, run_date)
    run.run(stop_after="unified")
    parts = []
    for table in GTFS_TABLES:
        if read_if_written(spark, run.path(f"unified/{table}")) is None:
            continue
        unified = run.read(f"unified/{table}")
        parts.append(unified.agg(F.count_distinct("dataset_id").alias("n_feeds"), F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table).alias("table_name"), "n_feeds", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("n_rows") > 0)


def write_stop_table(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Store the national station x route table of the run date; returns it as written."""
    root = lake_root(spark, lake_dir, run_date)
    run = DatedRun(spark, RunInputs.from_lake(Lake(spark, lake_dir), run_date), root, run_date)
    run.run()
    written = "stops" if read_if_written(spark, run.path("stops")) is not None else "feed_stops"
    return run.read(written) if written == "stops" else run.read(written).limit(0)


def snapshot_run(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Whole dated run from the stored archives: land, validate, summarise, unify, compile stops.

    Returns the outcome of every archive.
    """
    root = archive_root(spark, lake_dir, run_date)
    return archive_run(spark, Lake(spark, lake_dir).archives, root, run_date).run()


def archive_run(spark: SparkSession, archives: DataFrame, root: str, run_date: str) -> DatedRun:
    """The dated run of archives, which are landed under ``root`` first."""
    from quaylake.plans.ingest import ingest_archives, landed_tables

    manifest = ingest_archives(archives, f"{root}/landing", run_date)
    outcomes = manifest.select("dataset_id", F.col("error").alias("validation")).distinct()
    landed = landed_tables(spark, f"{root}/landing", run_date)
    nothing = spark.createDataFrame([], "dataset_id string")
    tables = {table: conform(landed.get(table, nothing), table) for table in GTFS_TABLES}
    inputs = RunInputs(tables, run_date, manifest_shape(manifest, tables["calendar_dates"], run_date))
    return DatedRun(spark, inputs, root, run_date, raw_tables=landed, outcome_override=outcomes)

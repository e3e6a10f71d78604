"""Ingest archives continuously as they land, with the batch ingest's results.

The file source records in its checkpoint which files each micro-batch took,
so after a restart no archive is skipped and none is taken twice.  Each
micro-batch runs the batch ingest on its archives; every write it makes
replaces exactly the (date, feed) partitions of those archives, so a batch
replayed after a crash rewrites the same partitions instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaylake import DEFAULT_RUN_DATE
from quaylake.plans.ingest import ingest_archives, read_manifest
from quaylake.plans.snapshot import output_root
from quaylake.sources.lake import ARCHIVES_SCHEMA


def landing_stream(spark: SparkSession, landing_dir: str, max_files: int = 64) -> DataFrame:
    """Archives arriving under ``landing_dir`` (any depth), as the archives table's columns."""
    return (
        spark.readStream.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "gtfs.zip")
        .option("maxFilesPerTrigger", str(max_files))
        .load(landing_dir)
        .select("path", F.col("modificationTime").alias("modification_time"), "length", "content")
    )


def table_stream(spark: SparkSession, table: str, max_files: int = 1) -> DataFrame:
    """Archives arriving as rows of the Parquet table ``table``, be it one file or a folder of part files.

    A streaming source lists folders; written as a pattern, the path may also be a file.
    """
    return (
        spark.readStream.schema(ARCHIVES_SCHEMA)
        .option("maxFilesPerTrigger", str(max_files))
        .parquet(f"{table[:-1]}[{table[-1]}]")
    )


def start_ingest(stream: DataFrame, out_root: str, checkpoint: str, run_date: str, available_now: bool = True):
    """Start the continuous ingest; returns the StreamingQuery."""

    def ingest_batch(batch: DataFrame, epoch_id: int) -> None:
        ingest_archives(batch, out_root, run_date)

    writer = stream.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def archive_stream_ingest(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Stream the lake's archives table through the ingest until caught up; returns the manifest."""
    root = output_root(spark, lake_dir, f"stream-{run_date}")
    source = table_stream(spark, f"{lake_dir.rstrip('/')}/archives.parquet", max_files=64)
    query = start_ingest(source, f"{root}/out", f"{root}/checkpoint", run_date)
    query.awaitTermination()
    return read_manifest(spark, f"{root}/out", run_date)

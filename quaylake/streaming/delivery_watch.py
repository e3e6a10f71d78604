"""Watch feed archives as they arrive: first outcomes, changed outcomes and overdue deliveries.

A delivery's outcome is worked out once, in the micro-batch that brings it, and kept
in a state table without the archive: one small row per delivery, written under the
batch's number, so a batch that is replayed after a stop rewrites its own rows.  The
reports of the feeds in a batch are then made anew from all their deliveries so far,
which may have come in any order.

That a delivery is overdue can only be known once the clock, the latest time of any
delivery, has passed its deadline.  Such reports are written with the others but
wait: they are given out from the moment when the clock reaches them, and are gone
if the missing delivery turns up with an earlier time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.plans.snapshot import output_root
from quaylake.session import stored
from quaylake.sinks.writers import overwrite_partitions, read_if_written, replaced
from quaylake.sources import archives as arc
from quaylake.sources.lake import ARCHIVES_SCHEMA
from quaylake.streaming.archive_stream import table_stream

VALID = "valid"
FIRST, CHANGED, OVERDUE = "first", "changed", "overdue"
#: A feed's next delivery is due so long after the last.
DUE_AFTER = "INTERVAL 24 HOURS"


def delivery_outcomes(archives: DataFrame) -> DataFrame:
    """Per archive: feed, time, ``source``, path and validation outcome; a bad archive is an outcome, not an error.

    A feed may have several archives here, so each is read under a name of its own.
    """
    named = stored(archives.where(arc.is_archive(F.col("path"))).withColumn("name", F.sha1(F.concat_ws("|", "source", "path"))))
    own = named.withColumn("path", F.concat(F.lit("/"), "name", F.lit("/gtfs.zip")))
    summaries = stored(arc.member_summaries(own))
    manifest = arc.archive_manifest(arc.extract_members(own), summaries, arc.headers(arc.summary_headers(summaries)))
    outcomes = manifest.select(F.col("dataset_id").alias("name"), F.coalesce("error", F.lit(VALID)).alias("outcome")).distinct()
    return named.join(outcomes, "name").select(
        arc.feed_id(F.col("path")).alias("dataset_id"), F.col("modification_time").alias("time"), "source", "path", "outcome"
    )


def reports(deliveries: DataFrame) -> DataFrame:
    """All reports of these feeds, overdue ones whether or not their time has come.

    Deliveries at equal times are in order of their source, then path.  The window
    spans the deliveries of one feed.
    """
    order = Window.partitionBy("dataset_id").orderBy("time", "source", "path")
    previous, following = F.lag("outcome").over(order), F.lead("time").over(order)
    timed = deliveries.select("dataset_id", "time", "outcome", previous.alias("previous"), following.alias("following"))
    event = F.when(F.col("previous").isNull(), FIRST).when(F.col("previous") != F.col("outcome"), CHANGED)
    due = F.col("time") + F.expr(DUE_AFTER)
    late = F.col("following").isNull() | (F.col("following") > due)
    news = timed.select("dataset_id", F.col("time").alias("event_time"), event.alias("event"), "outcome").where("event IS NOT NULL")
    return news.unionByName(timed.where(late).select("dataset_id", due.alias("event_time"), F.lit(OVERDUE).alias("event"), "outcome"))


def watch_batch(batch: DataFrame, epoch_id: int, root: str) -> None:
    """Take the archives of a micro-batch into the state, and report anew on their feeds."""
    spark = batch.sparkSession
    found = delivery_outcomes(batch)
    found = replaced(found, f"{root}/state/batch={epoch_id}")
    feeds = found.select("dataset_id").distinct()
    known = spark.read.schema(found.schema).parquet(f"{root}/state")
    overwrite_partitions(reports(known.join(feeds, "dataset_id", "left_semi")), f"{root}/reports", ["dataset_id"])


def start_watch(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the watch over archives with a ``source``; returns the StreamingQuery."""
    writer = stream.writeStream.foreachBatch(lambda batch, epoch_id: watch_batch(batch, epoch_id, root))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def given_out(spark: SparkSession, root: str) -> DataFrame:
    """The reports whose time has come."""
    written = read_if_written(spark, f"{root}/reports")
    if written is None:
        return spark.createDataFrame([], "dataset_id string, event_time timestamp, event string, outcome string")
    clock = spark.read.parquet(f"{root}/state").agg(F.max("time")).first()[0]
    return written.where(F.col("event_time") <= F.lit(clock)).select("dataset_id", "event_time", "event", "outcome")


def delivery_watch(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Stream both deliveries of archives through the watch until caught up; returns all reports given out."""
    tables = [f"{lake_dir.rstrip('/')}/{name}.parquet" for name in ("archives", "archives_next")]
    root = output_root(spark, lake_dir, f"watch-{run_date}", [spark.read.schema(ARCHIVES_SCHEMA).parquet(table) for table in tables])
    first, following = (table_stream(spark, table).withColumn("source", F.lit(place)) for place, table in enumerate(tables))
    start_watch(first.unionByName(following), root, f"{root}/checkpoint").awaitTermination()
    return given_out(spark, root)

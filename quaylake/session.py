"""Spark session helpers."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job of the library relies on: adaptive execution re-plans
# joins from runtime sizes (broadcast only below the threshold, skew splitting
# for hot feeds), and ANSI mode makes bad casts explicit (the library uses
# try_cast wherever data may be dirty).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "quaylake") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: the cluster's checkpoint folder, or in a local session a new one."""
    if not checkpoint_dir(spark) and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    return ensure_checkpoint_dir(spark, checkpoint_dir(spark) or tempfile.mkdtemp(prefix="quaylake-"))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read from there, which cuts its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


class session_conf:
    """Temporarily set SQL confs for the actions run inside the block, then restore them."""

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark, self.settings, self.saved = spark, settings, {}

    def __enter__(self):
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self.spark

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False


# Landed tables are partitioned by feed and every join carries dataset_id;
# dynamic partition pruning would add a pruning subquery to each of those
# scans, re-running join sides many times for no gain (a run reads all feeds).
NO_FEED_PRUNING = {"spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"}

# Timetable text packs to a few bytes a row and takes hundreds in memory, so a
# task of the usual packed size would sort gigabytes.  Landing jobs read and
# shuffle in smaller parts; files count little, as most feeds are small.  Where
# one side of a join has small parts only, the other needn't be sorted for it.
LANDING_RUN = NO_FEED_PRUNING | {
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
}

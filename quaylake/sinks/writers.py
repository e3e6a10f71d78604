"""Writers for the dated outputs of a run.

Every output is written so that re-running it is harmless: partitioned
outputs use dynamic partition overwrite (only the partitions present in the
data are replaced), whole outputs are replaced as one job.  Spark's file
committer stages task output and publishes it on job commit, so a stopped
job leaves nothing visible as finished; a small commit log records which
outputs of a dated run are complete so that a restart redoes only the rest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only the partitions written."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def rewritten(df: DataFrame, path: str, partition_cols: list[str]) -> DataFrame:
    """``df`` written as by ``overwrite_partitions``, and all that is then at ``path``, be it nothing."""
    overwrite_partitions(df, path, partition_cols)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replaced(df: DataFrame, path: str, row_group_bytes: int = 128 << 20) -> DataFrame:
    """``df`` written in place of all that was at ``path``, and read from there.

    Tasks that read it take whole row groups.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.option("parquet.block.size", row_group_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """One CSV output with a header, quotes escaped by doubling, blanks kept as they are.

    One task writes it: for tables that grow with the number of feeds only.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


class CommitLog:
    """Which outputs of a dated run are complete: one tiny Parquet partition per output."""

    def __init__(self, spark: SparkSession, root: str, run_date: str):
        self.spark, self.path, self.run_date = spark, f"{root}/_commits", run_date

    def done(self) -> set[str]:
        log = read_if_written(self.spark, self.path)
        return set() if log is None else {r.output for r in log.where(F.col("run_date") == self.run_date).collect()}

    def commit(self, output: str) -> None:
        import datetime as dt

        marker = self.spark.createDataFrame(
            [(output, self.run_date, dt.datetime.now(dt.timezone.utc).isoformat())],
            "output string, run_date string, committed_at string",
        )
        overwrite_partitions(marker, self.path, ["run_date", "output"])


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The partitioned output at ``path``, or None if none was written; any other failure is raised."""
    try:
        return read_partitioned(spark, path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned Parquet output keeping partition values as text.

    Type inference would turn feed '007' into 7 and '106' into an integer;
    feed ids and dates stay exactly as written.
    """
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    finally:
        spark.conf.set(key, previous)

"""The timetable lake: one Parquet table per GTFS file, all feeds stacked.

Every value is text exactly as read from the feed's CSV; ``dataset_id`` names
the feed.  A feed whose file lacked a column has null in that column on all of
its rows, so "column absent" is recovered per feed with one small aggregate
(:func:`column_presence`) instead of being carried around on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMETABLE_COLUMNS = {
    "stops": ["stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id",
              "location_type", "parent_station", "wheelchair_boarding"],
    "routes": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type",
               "route_color", "route_text_color"],
    "trips": ["trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "block_id"],
    "stop_times": ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "pickup_type",
                   "drop_off_type", "shape_dist_traveled", "timepoint"],
    "agency": ["agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang"],
    "calendar": ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday",
                 "start_date", "end_date"],
    "calendar_dates": ["service_id", "date", "exception_type"],
}


def timetable_schema(table: str) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in TIMETABLE_COLUMNS[table]]
    if table == "agency":
        fields.append(T.StructField("row_no", T.LongType()))
    fields.append(T.StructField("dataset_id", T.StringType()))
    return T.StructType(fields)


ARCHIVES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

PORTAL_LISTING_SCHEMA = T.StructType([
    T.StructField("listing_pos", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


@dataclass(frozen=True)
class Lake:
    """Handle on a folder holding ``<table>.parquet`` for each lake table."""

    spark: SparkSession
    root: str

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self._read(name, timetable_schema(name))

    def with_regional(self, name: str) -> DataFrame:
        """A timetable table of the local feeds and of the regional aggregates."""
        return self.table(name).unionByName(self._read(f"regional_{name}", timetable_schema(name)))

    @property
    def stops(self) -> DataFrame:
        return self.table("stops")

    @property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @property
    def trips(self) -> DataFrame:
        return self.table("trips")

    @property
    def stop_times(self) -> DataFrame:
        return self.table("stop_times")

    @property
    def agency(self) -> DataFrame:
        return self.table("agency")

    @property
    def calendar(self) -> DataFrame:
        return self.table("calendar")

    @property
    def calendar_dates(self) -> DataFrame:
        return self.table("calendar_dates")

    @property
    def archives(self) -> DataFrame:
        return self._read("archives", ARCHIVES_SCHEMA)

    @property
    def portal_listing(self) -> DataFrame:
        return self._read("portal_listing", PORTAL_LISTING_SCHEMA)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TIMETABLE_COLUMNS}


def column_presence(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per feed: ``has_<col>`` is true when the feed has any non-null value.

    A partial (map-side) aggregate: each task emits one row per feed it saw,
    so even a feed holding a third of the rows costs one small shuffle.
    """
    aggs = [F.bool_or(F.col(c).isNotNull()).alias(f"has_{c}") for c in columns]
    return df.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("n_rows"), *aggs)


def conform(df: DataFrame, table: str) -> DataFrame:
    """A landed table in lake form: the table's known columns (null when absent) plus dataset_id."""
    present = set(df.columns)
    cols = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in TIMETABLE_COLUMNS[table]]
    if table == "agency":
        cols.append(F.col("row_no").cast("bigint").alias("row_no") if "row_no" in present
                    else F.lit(None).cast("bigint").alias("row_no"))
    return df.select(*cols, F.col("dataset_id").cast("string").alias("dataset_id"))

"""Which services run on a date, and over which period a feed has dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.codes import compact_date
from quaylake.functions.lookups import WEEKDAYS

ADDED = "1"
REMOVED = "2"


def active_services(calendar: DataFrame, calendar_dates: DataFrame, run_date: str) -> DataFrame:
    """Distinct (dataset_id, service_id) running on ``run_date`` ('YYYY-MM-DD').

    Weekly rows whose text range holds the date and whose weekday flag is '1',
    plus that date's additions, minus that date's removals (removal wins).
    """
    day = compact_date(run_date)
    weekday = WEEKDAYS[dt.date.fromisoformat(run_date).weekday()]
    weekly = calendar.where(
        (F.col("start_date") <= day) & (F.col("end_date") >= day) & (F.col(weekday) == "1")
        & F.col("service_id").isNotNull()
    ).select("dataset_id", "service_id")
    today = calendar_dates.where((F.col("date") == day) & F.col("service_id").isNotNull())
    added = today.where(F.col("exception_type") == ADDED).select("dataset_id", "service_id")
    removed = today.where(F.col("exception_type") == REMOVED).select("dataset_id", "service_id")
    return weekly.unionByName(added).distinct().join(removed, ["dataset_id", "service_id"], "left_anti")


def services_by_day(calendar: DataFrame, calendar_dates: DataFrame, first_day: str, n_days: int) -> DataFrame:
    """Running services (dataset_id, service_id, service_date) of ``n_days`` days; rows may repeat.

    Each calendar row expands to the window's days (a bounded generator, not a
    join), so the work grows linearly with the calendars.
    """
    start = dt.date.fromisoformat(first_day)
    days = [start + dt.timedelta(days=i) for i in range(n_days)]
    window = F.sequence(F.lit(days[0]), F.lit(days[-1]))

    weekly = (
        calendar.where(F.col("service_id").isNotNull())
        .select("dataset_id", "service_id", "start_date", "end_date",
                F.array(*[F.col(d) for d in WEEKDAYS]).alias("flags"), F.explode(window).alias("service_date"))
        .withColumn("day_text", F.date_format("service_date", "yyyyMMdd"))
        .where((F.col("start_date") <= F.col("day_text")) & (F.col("end_date") >= F.col("day_text"))
               & (F.element_at("flags", F.weekday("service_date") + 1) == "1"))
        .select("dataset_id", "service_id", "service_date")
    )
    texts = [d.strftime("%Y%m%d") for d in days]
    exceptions = (
        calendar_dates.where(F.col("service_id").isNotNull() & F.col("date").isin(texts))
        .withColumn("service_date", F.to_date("date", "yyyyMMdd"))
    )
    added = exceptions.where(F.col("exception_type") == ADDED).select("dataset_id", "service_id", "service_date")
    removed = exceptions.where(F.col("exception_type") == REMOVED).select("dataset_id", "service_id", "service_date")
    return weekly.unionByName(added).join(removed, ["dataset_id", "service_id", "service_date"], "left_anti")


def services_over_range(calendar: DataFrame, calendar_dates: DataFrame, first_day: str, n_days: int) -> DataFrame:
    """Per feed and day of ``[first_day, first_day + n_days)``: number of running services."""
    running = services_by_day(calendar, calendar_dates, first_day, n_days)
    return running.groupBy("dataset_id", "service_date").agg(F.count_distinct("service_id").alias("n_services"))


def observed_dates(calendar: DataFrame, calendar_dates: DataFrame) -> DataFrame:
    """Per feed with calendar rows: smallest and largest non-null date text of its calendars.

    Calendar start and end dates and every exception date (both types) count.
    """
    values = (
        calendar.select("dataset_id", F.explode(F.array("start_date", "end_date")).alias("d"))
        .unionByName(calendar_dates.select("dataset_id", F.col("date").alias("d")))
    )
    return values.groupBy("dataset_id").agg(F.min("d").alias("dmin"), F.max("d").alias("dmax"))


def feed_validity(calendar: DataFrame, calendar_dates: DataFrame, run_date: str) -> DataFrame:
    """Whether ``run_date`` lies inside each feed's observed period (bounds included)."""
    day = compact_date(run_date)
    return observed_dates(calendar, calendar_dates).select(
        "dataset_id", "dmin", "dmax",
        F.coalesce((F.col("dmin") <= day) & (F.col("dmax") >= day), F.lit(False)).alias("service_dates_valid"),
    )

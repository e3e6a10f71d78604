"""A day's timetable as stop patterns that repeat at fixed intervals.

Calls meet once per trip and trips once per pattern; both groups are small, a
trip's calls and a pattern's departures within one day.  Runs of equal intervals
are then cut out of each pattern's sorted departures without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.codes import clock_seconds, whole_number
from quaylake.operators.calendar import active_services
from quaylake.plans.timetable_sql import ACTIVE_SERVICES_SQL, CLOCK_SECONDS
from quaylake.sources.lake import Lake


def trip_patterns(stop_times: DataFrame, running: DataFrame) -> DataFrame:
    """Per running trip (trip_id, route_id): the stops it calls at, when after its start, and its first departure."""
    calls = stop_times.select(
        "dataset_id", "trip_id",
        F.struct(
            whole_number(F.col("stop_sequence")).alias("seq"), clock_seconds(F.col("departure_time")).alias("departs"), "stop_id"
        ).alias("call"),
    ).where(F.col("call.seq").isNotNull() & F.col("call.departs").isNotNull() & F.col("call.stop_id").isNotNull())
    first = F.col("calls")[0]["departs"]
    return (
        calls.join(running, ["dataset_id", "trip_id"], "left_semi")
        .groupBy("dataset_id", "trip_id").agg(F.array_sort(F.collect_set("call")).alias("calls"))
        .join(running, ["dataset_id", "trip_id"])
        .select(
            "dataset_id", "route_id", F.col("calls.stop_id").alias("stop_ids"),
            F.transform("calls", lambda call: call["departs"] - first).alias("offsets_s"), first.alias("departs"),
        )
    )


def gap_after(place: Column) -> Column:
    """The interval from a departure to the next, null after the last."""
    return F.get("at", place + 1) - F.get("at", place)


def headway_runs(patterns: DataFrame) -> DataFrame:
    """One row per longest run of departures at equal intervals; neighbouring runs share a departure."""
    days = patterns.groupBy("dataset_id", "route_id", "stop_ids", "offsets_s").agg(
        F.array_sort(F.collect_set("departs")).alias("at")
    )
    last = F.size("at") - 1
    begins = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | ((i < last) & (gap_after(i) != gap_after(i - 1))))
    ends = F.concat(F.slice("begins", 2, F.size("begins")), F.array(last))
    runs = days.withColumn("begins", begins).withColumn("run", F.explode(F.arrays_zip("begins", ends.alias("ends"))))
    begin, end = F.col("run")["begins"], F.col("run")["ends"]
    return runs.select(
        "dataset_id", "route_id", "stop_ids", "offsets_s", F.get("at", begin).alias("start_s"), F.get("at", end).alias("end_s"),
        gap_after(begin).alias("headway_s"), (end - begin + 1).cast("bigint").alias("n_departures"),
    )


def headway_timetable(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """The run date's trips by route and stop pattern, as runs of departures at a fixed interval."""
    lake = Lake(spark, lake_dir)
    services = active_services(lake.calendar, lake.calendar_dates, run_date)
    running = (
        lake.trips.where(F.col("trip_id").isNotNull() & F.col("route_id").isNotNull())
        .join(services, ["dataset_id", "service_id"], "left_semi")
        .select("dataset_id", "trip_id", "route_id").distinct()
    )
    return headway_runs(trip_patterns(lake.stop_times, running))


#: What ``headway_timetable`` returns for 2026-10-26, with windows over every departure.
HEADWAY_TIMETABLE_SQL = rf"""
WITH svc AS ({ACTIVE_SERVICES_SQL}), running AS (
  SELECT DISTINCT dataset_id, trip_id, route_id FROM trips JOIN svc USING (dataset_id, service_id)
  WHERE trip_id IS NOT NULL AND route_id IS NOT NULL
), calls AS (
  SELECT DISTINCT dataset_id, trip_id, try_cast(trim(stop_sequence) AS BIGINT) AS seq,
         {CLOCK_SECONDS.format(time='departure_time')} AS secs, stop_id
  FROM stop_times WHERE regexp_full_match(trim(stop_sequence), '[+-]?[0-9]+') AND stop_id IS NOT NULL
), listed AS (
  SELECT dataset_id, trip_id, list(stop_id ORDER BY seq, secs, stop_id) AS stop_ids, list(secs ORDER BY seq, secs, stop_id) AS times
  FROM calls WHERE secs IS NOT NULL GROUP BY ALL
), departures AS (
  SELECT DISTINCT dataset_id, route_id, stop_ids, list_transform(times, lambda t: t - times[1]) AS offsets_s, times[1] AS secs
  FROM listed JOIN running USING (dataset_id, trip_id)
), gaps AS (
  SELECT *, lead(secs) OVER w - secs AS gap, secs - lag(secs) OVER w AS gap_before, count(*) OVER (PARTITION BY dataset_id, route_id, stop_ids, offsets_s) AS n
  FROM departures WINDOW w AS (PARTITION BY dataset_id, route_id, stop_ids, offsets_s ORDER BY secs)
), runs AS (
  SELECT *, count(CASE WHEN gap IS DISTINCT FROM gap_before THEN 1 END)
              OVER (PARTITION BY dataset_id, route_id, stop_ids, offsets_s ORDER BY secs) AS run
  FROM gaps WHERE gap IS NOT NULL OR n = 1
)
SELECT dataset_id, route_id, stop_ids, offsets_s, min(secs) AS start_s, max(secs) + coalesce(gap, 0) AS end_s, gap AS headway_s,
       count(*) + (gap IS NOT NULL)::BIGINT AS n_departures
FROM runs GROUP BY dataset_id, route_id, stop_ids, offsets_s, run, gap
"""

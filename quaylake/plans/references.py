"""References between timetable tables: which are broken, and a national timetable that keeps them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake import DEFAULT_RUN_DATE
from quaylake.functions.lookups import ID_COLUMNS
from quaylake.functions.text import prefix_id, prefix_parent
from quaylake.operators.status import valid_feeds
from quaylake.plans.snapshot import lake_root
from quaylake.plans.timetable import _inputs
from quaylake.sinks.writers import rewritten

#: Referring table and column, and the tables and column that must hold the value.
REFERENCES = [
    ("stops", "parent_station", ["stops"], "stop_id"),
    ("routes", "agency_id", ["agency"], "agency_id"),
    ("trips", "route_id", ["routes"], "route_id"),
    ("trips", "service_id", ["calendar", "calendar_dates"], "service_id"),
    ("stop_times", "trip_id", ["trips"], "trip_id"),
    ("stop_times", "stop_id", ["stops"], "stop_id"),
]


def broken_references(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """Per feed and reference: rows that refer to something, and those whose target the feed doesn't have.

    Referring values are counted first, so only distinct ones meet their targets.
    """
    tables, found = _inputs(spark, lake_dir, run_date).tables(), []
    for table, column, targets, target in REFERENCES:
        value = F.when(F.col(column) != "", F.col(column)).alias("value")
        used = tables[table].select("dataset_id", value).groupBy("dataset_id", "value").agg(F.count("value").alias("n"))
        known = reduce(DataFrame.union, [tables[t].select("dataset_id", F.col(target).alias("value")) for t in targets])
        known = known.where(F.col("value").isNotNull()).distinct().withColumn("known", F.lit(True))
        counts = used.join(known, ["dataset_id", "value"], "left").groupBy("dataset_id").agg(
            F.sum("n").alias("n_refs"), F.sum(F.when(F.col("known"), 0).otherwise(F.col("n"))).alias("n_broken")
        )
        found.append(counts.select("dataset_id", F.lit(f"{table}.{column}").alias("reference"), "n_refs", "n_broken"))
    return reduce(DataFrame.union, found)


def namespaced(table: DataFrame, name: str) -> DataFrame:
    """The table with its ids prefixed by their feed, so that ids of different feeds never meet."""
    feed = F.col("dataset_id")
    return table.withColumns({
        column: (prefix_parent if column == "parent_station" else prefix_id)(feed, F.col(column))
        for column in ID_COLUMNS[name]
    })


def national_feed(spark, lake_dir, run_date=DEFAULT_RUN_DATE):
    """One timetable of all valid feeds, written as seven tables; returns how many rows hold each id."""
    inputs, root, found = _inputs(spark, lake_dir, run_date), lake_root(spark, lake_dir, run_date), []
    valid = valid_feeds(inputs.feed_status())
    for name, table in inputs.tables().items():
        merged = namespaced(table.join(valid, "dataset_id", "left_semi"), name)
        dated = merged.withColumn("date_extraction", F.lit(run_date))
        written = rewritten(dated, f"{root}/national/{name}", ["date_extraction"])
        for column in ID_COLUMNS[name]:
            ids = written.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id"))
            counts = ids.agg(F.count("*").alias("n_rows"))
            found.append(counts.select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "id", "n_rows"))
    inputs.release()
    return reduce(DataFrame.union, found)


#: What ``broken_references`` returns, over the timetable tables.
BROKEN_REFERENCES_SQL = """
WITH refs AS (
  SELECT dataset_id, 'stops.parent_station' AS reference, parent_station AS value FROM stops
  UNION ALL SELECT dataset_id, 'routes.agency_id', agency_id FROM routes
  UNION ALL SELECT dataset_id, 'trips.route_id', route_id FROM trips
  UNION ALL SELECT dataset_id, 'trips.service_id', service_id FROM trips
  UNION ALL SELECT dataset_id, 'stop_times.trip_id', trip_id FROM stop_times
  UNION ALL SELECT dataset_id, 'stop_times.stop_id', stop_id FROM stop_times
), known AS (
  SELECT dataset_id, unnest(['stops.parent_station', 'stop_times.stop_id']) AS reference, stop_id AS value FROM stops
  UNION SELECT dataset_id, 'routes.agency_id', agency_id FROM agency
  UNION SELECT dataset_id, 'trips.route_id', route_id FROM routes
  UNION SELECT dataset_id, 'trips.service_id', service_id FROM calendar
  UNION SELECT dataset_id, 'trips.service_id', service_id FROM calendar_dates
  UNION SELECT dataset_id, 'stop_times.trip_id', trip_id FROM trips
)
SELECT r.dataset_id, r.reference, count(*) FILTER (r.value <> '') AS n_refs,
       count(*) FILTER (r.value <> '' AND k.value IS NULL) AS n_broken
FROM refs r LEFT JOIN known k ON k.dataset_id = r.dataset_id AND k.reference = r.reference AND k.value = r.value
GROUP BY r.dataset_id, r.reference
"""

"""Station names that differ by a typing error.

Names are cut into pairs of neighbouring letters.  One error changes two pairs at
most, so of any three pairs of a name, one also stands in the other name.  Each name
is therefore looked up by its three rarest pairs only, and names that meet there are
compared letter by letter.  A frequent pair of letters hardly brings names together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.text import reduce_stop_name
from quaylake.operators.stations import stops_with_station
from quaylake.plans.timetable_sql import reduced_name
from quaylake.sources.lake import Lake

#: Shorter names have too few pairs of letters, and differ by one letter rightly more often than not.
LEAST_LETTERS = 6


def letter_pairs(name: F.Column) -> F.Column:
    """The pairs of neighbouring letters; a pair that comes again is numbered."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(name) - 1), lambda place: F.substring(name, place, F.lit(2)))
    return F.transform(pairs, lambda pair, place: F.struct(
        pair.alias("pair"), F.size(F.filter(F.slice(pairs, F.lit(1), place), lambda other: other == pair)).alias("again")))


def near_names(names: DataFrame, errors: int = 1) -> DataFrame:
    """Pairs (name, other) of distinct ``names`` that so many letters put in, left out or changed turn into each other.

    Names need more than 2 * ``errors`` pairs of letters.  Each pair comes once, in text order.
    """
    cut = names.select("name", F.explode(letter_pairs(F.col("name"))).alias("pair"))
    frequent = cut.groupBy("pair").count()
    rarest = cut.join(frequent, "pair").groupBy("name").agg(F.array_sort(F.collect_list(F.struct("count", "pair"))).alias("pairs"))
    entries = rarest.select("name", F.explode(F.slice("pairs.pair", 1, 2 * errors + 1)).alias("pair"))
    met = entries.join(entries.withColumnRenamed("name", "other"), "pair").where(
        (F.col("name") < F.col("other")) & (F.abs(F.length("name") - F.length("other")) <= errors)
    )
    return met.select("name", "other").distinct().where(F.levenshtein("name", "other", errors) >= 0)


def misspelt_names(spark, lake_dir):
    """Reduced station names that are one letter away from a name of more stations, the likely right one.

    Of names with as many stations, the later one in text order counts as misspelt.
    """
    stops = stops_with_station(Lake(spark, lake_dir).with_regional("stops")).where(F.col("stop_name").isNotNull())
    reduced = stops.select("stop_name").distinct().withColumn("name", reduce_stop_name(F.col("stop_name")))
    stations = stops.join(reduced, "stop_name").groupBy("name").agg(F.count_distinct("dataset_id", "station_id").alias("n"))
    counted = stations.where(F.length("name") >= LEAST_LETTERS)
    pairs = near_names(counted.select("name")).join(counted, "name").join(
        counted.select(F.col("name").alias("other"), F.col("n").alias("other_n")), "other"
    )
    first = F.struct((-F.col("n")).alias("n"), "name")
    other = F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("name"))
    right, wrong = F.least(first, other), F.greatest(first, other)
    return pairs.select(
        wrong["name"].alias("name"), (-wrong["n"]).alias("n_stations"), right["name"].alias("likely_name"), (-right["n"]).alias("n_likely")
    )


#: What ``misspelt_names`` returns, by comparing all names.
MISSPELT_NAMES_SQL = f"""
WITH names AS (
  SELECT {reduced_name('stop_name')} AS name,
         count(DISTINCT (dataset_id, CASE WHEN parent_station <> '' THEN parent_station ELSE stop_id END)) AS n
    FROM (FROM stops UNION ALL BY NAME FROM regional_stops) WHERE stop_id IS NOT NULL AND stop_name IS NOT NULL GROUP BY 1
)
SELECT a.name, a.n AS n_stations, b.name AS likely_name, b.n AS n_likely
  FROM names a JOIN names b ON a.n < b.n OR (a.n = b.n AND a.name > b.name)
 WHERE length(a.name) >= 6 AND length(b.name) >= 6 AND abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) = 1
"""

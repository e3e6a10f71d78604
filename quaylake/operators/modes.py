"""Transport modes of routes and the choice of one line per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.codes import mode_label, mode_rank, on_demand_label


def filled_short_name(short="route_short_name", long_="route_long_name"):
    s = F.col(short)
    return F.when(s.isNull() | (s == ""), F.col(long_)).otherwise(s)


def route_modes(routes: DataFrame, flags: DataFrame) -> DataFrame:
    """Per distinct (dataset_id, route_id, route_type): mode label (+ ' TAD' when fully on demand) and rank."""
    typed = routes.where(F.col("route_id").isNotNull()).select("dataset_id", "route_id", "route_type").distinct()
    label = on_demand_label(mode_label(F.col("route_type")), F.col("ligne_ad"))
    return (
        typed.join(flags.select("dataset_id", "route_id", "ligne_ad"), ["dataset_id", "route_id"], "left")
        .select("dataset_id", "route_id", "route_type", label.alias("mode_label"))
        .withColumn("mode_rank", mode_rank(F.col("mode_label")))
    )


def with_modes(routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Route rows with the mode of their own type; routes without a type keep theirs, a null label and the last rank."""
    own = modes.select(
        F.col("dataset_id").alias("mode_feed"), F.col("route_id").alias("mode_route"),
        F.col("route_type").alias("mode_type"), "mode_label", "mode_rank",
    )
    same = (
        (F.col("dataset_id") == F.col("mode_feed")) & (F.col("route_id") == F.col("mode_route"))
        & F.col("route_type").eqNullSafe(F.col("mode_type"))
    )
    return routes.join(own, same).drop("mode_feed", "mode_route", "mode_type")


def keep_best_mode(rows: DataFrame) -> DataFrame:
    """Rows whose ``mode_rank`` is the smallest of their (dataset_id, route_short_name); ties kept.

    The smallest rank is an aggregate joined back, not a window, so a very
    common short name never gathers its rows in one task.
    """
    rows = rows.where(F.col("route_short_name").isNotNull())
    best = rows.groupBy("dataset_id", "route_short_name").agg(F.min("mode_rank").alias("best_rank"))
    return (
        rows.join(best, ["dataset_id", "route_short_name"])
        .where(F.col("mode_rank") == F.col("best_rank"))
        .drop("best_rank")
    )


def principal_mode(pairs: DataFrame, routes: DataFrame, modes: DataFrame) -> DataFrame:
    """Station-route rows of the best-ranked mode among routes sharing a short name in a feed.

    ``pairs`` has (dataset_id, station_id, route_id); each route contributes
    its filled short name and the mode of each of its route types.
    """
    names = (
        routes.where(F.col("route_id").isNotNull())
        .select("dataset_id", "route_id", filled_short_name().alias("route_short_name"), "route_type")
        .distinct()
    )
    return keep_best_mode(pairs.join(with_modes(names, modes), ["dataset_id", "route_id"]))


def pick_one(df: DataFrame, keys: list[str], order: list[tuple[str, bool]], carry: list[str]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` [(column, descending)], nulls last.

    Written as a ``min_by`` aggregate over a struct sort key, so Spark combines
    map-side: a group holding a third of all rows still reduces to one row per
    task before the shuffle.
    """
    sort_fields = []
    for i, (name, desc) in enumerate(order):
        value = F.col(name)
        sort_fields.append(value.isNull().alias(f"n{i}"))
        sort_fields.append((-value if desc else value).alias(f"v{i}"))
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    picked = df.groupBy(*keys).agg(F.min_by(payload, F.struct(*sort_fields)).alias("picked"))
    return picked.select(*keys, *[F.col("picked").getField(c).alias(c) for c in carry])


def collapse_same_line(rows: DataFrame, carry: list[str]) -> DataFrame:
    """One route per (feed, short name, reduced station name, station): highest peak count, then smallest route id."""
    keys = ["dataset_id", "route_short_name", "stop_name_red", "station_id"]
    order = [("freq_ppm_max", True), ("route_id", False)] + [(c, False) for c in carry if c not in ("route_id", "freq_ppm_max")]
    return pick_one(rows, keys, order, carry)

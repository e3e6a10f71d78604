"""The national station x route table: all feeds stacked, cleaned, de-duplicated across feeds."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.lookups import OTHER_MODE, UNKNOWN_MODE
from quaylake.operators.cleaning import normalize_agency_lang
from quaylake.operators.modes import pick_one

STOP_ROUTE_COLUMNS = [
    "stop_id", "stop_name", "stop_name_red", "route_id", "route_type", "route_short_name", "route_long_name",
    "agency_id", "agency_name", "agency_lang", "freq_ppm_max", "ligne_ad", "ligne_ad_partiel",
    "date_extraction", "dataset_id", "latitude", "longitude", "stop_id_red", "route_id_red",
]

# Tie-break after the highest frequency: feed, route, stop, then every other
# column, ascending with nulls last -- one total order, so the winners do not
# depend on partitioning.
_TIE_BREAK = ["dataset_id", "route_id", "stop_id"] + [
    c for c in STOP_ROUTE_COLUMNS if c not in ("dataset_id", "route_id", "stop_id", "freq_ppm_max")
]

EXACT_POSITION_KEYS = ["stop_name_red", "route_short_name", "route_type", "latitude", "longitude"]
ID_KEYS = ["stop_id", "stop_name_red", "route_id", "agency_id"]
NEARBY_KEYS = ["stop_name_red", "route_short_name", "route_type", "lat_cell", "lon_cell"]


def union_stop_tables(*tables: DataFrame) -> DataFrame:
    """Stack per-feed station-route tables by name, frequency as a 0-filled bigint, identical rows removed."""
    stacked = tables[0]
    for t in tables[1:]:
        stacked = stacked.unionByName(t, allowMissingColumns=True)
    return stacked.withColumn(
        "freq_ppm_max", F.coalesce(F.col("freq_ppm_max").cast("bigint"), F.lit(0).cast("bigint"))
    ).distinct()


def drop_unlocated(df: DataFrame) -> DataFrame:
    """Keep rows with a latitude, or without a route."""
    return df.where(F.col("latitude").isNotNull() | F.col("route_id").isNull())


def clean_languages(df: DataFrame) -> DataFrame:
    return df.withColumn("agency_lang", normalize_agency_lang(F.col("agency_lang")))


def relabel_rare_mode(df: DataFrame, share: float = 0.001) -> DataFrame:
    """Relabel 'non renseigné' as 'autres' when under ``share`` of all rows.

    The share is an uncorrelated scalar subquery: one partial aggregate
    evaluated once, no join and nothing collected by hand.
    """
    rare = df.agg(
        F.count_if(F.col("route_type") == UNKNOWN_MODE) < F.count(F.lit(1)) * F.lit(share)
    ).scalar()
    label = F.col("route_type")
    return df.withColumn(
        "route_type", F.when(rare & (label == UNKNOWN_MODE), F.lit(OTHER_MODE)).otherwise(label)
    )


def _best_per(df: DataFrame, keys: list[str]) -> DataFrame:
    carry = [c for c in df.columns if c not in keys]
    order = [("freq_ppm_max", True)] + [(c, False) for c in _TIE_BREAK if c in carry]
    return pick_one(df, keys, order, carry).select(*df.columns)


def dedup_exact_position(df: DataFrame) -> DataFrame:
    """Highest-frequency row per reduced name, short name, mode and exact position."""
    return _best_per(df, EXACT_POSITION_KEYS)


def dedup_by_ids(df: DataFrame) -> DataFrame:
    """Highest-frequency row per stop id, reduced name, route id and agency id."""
    return _best_per(df, ID_KEYS)


def dedup_nearby(df: DataFrame, decimals: int = 3) -> DataFrame:
    """Highest-frequency row per reduced name, short name, mode and rounded position (a grid).

    The winner keeps its exact coordinates.
    """
    scale = 10 ** decimals
    cells = df.withColumn("lat_cell", F.rint(F.col("latitude") * scale)).withColumn(
        "lon_cell", F.rint(F.col("longitude") * scale)
    )
    return _best_per(cells, NEARBY_KEYS).drop("lat_cell", "lon_cell")


def national_stops(stop_tables: DataFrame, rare_share: float = 0.001, decimals: int = 3) -> DataFrame:
    """Stack, clean and de-duplicate station-route rows of all feeds."""
    stacked = stop_tables.withColumn(
        "freq_ppm_max", F.coalesce(F.col("freq_ppm_max").cast("bigint"), F.lit(0).cast("bigint"))
    )
    # Read twice (the rare-label share and the relabelling itself): kept once,
    # memory first, so the per-feed tables are not recomputed for the share.
    cleaned = clean_languages(drop_unlocated(stacked)).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    relabelled = relabel_rare_mode(cleaned, rare_share)
    return dedup_nearby(dedup_by_ids(dedup_exact_position(relabelled)), decimals).select(*STOP_ROUTE_COLUMNS)

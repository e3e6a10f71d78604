"""Catalog attributes, duplicate reporting and the regional aggregate a feed belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaylake.functions.codes import geo_rank
from quaylake.functions.lookups import GEO_RANK, UNKNOWN_GEO_RANK
from quaylake.functions.text import strip_blanks

AGGREGATE_TAG = "agrégat_region"
SCHOOL = "school"
SEASONAL = "seasonal"


def _contains(array_col: str, value: str):
    return F.coalesce(F.array_contains(F.col(array_col), F.lit(value)), F.lit(False))


def dataset_attributes(d: str = "d") -> list:
    """Columns derived per dataset: scope, school / seasonal / aggregate flags, clean offers."""
    offers = F.coalesce(F.col(f"{d}.offers"), F.array())
    names = F.filter(F.transform(offers, lambda o: o["nom_commercial"]), lambda n: n.isNotNull() & (n != ""))
    return [
        F.try_element_at(F.col(f"{d}.covered_area"), F.lit(1))["type"].alias("categorie_geo"),
        _contains(f"{d}.sub_types", SCHOOL).alias("is_scolaire"),
        _contains(f"{d}.sub_types", SEASONAL).alias("is_saisonnier"),
        _contains(f"{d}.tags", AGGREGATE_TAG).alias("is_agregat"),
        F.filter(F.transform(offers, lambda o: o["identifiant_offre"]), lambda i: i.isNotNull()).alias("offer_ids"),
        F.transform(names, lambda n: strip_blanks(n)).alias("offer_names"),
    ]


def catalog_attributes(parsed: DataFrame) -> DataFrame:
    """Per listing row: listing_pos, dataset id and its derived attributes."""
    return parsed.select("listing_pos", F.col("d.id").alias("dataset_id"), *dataset_attributes())


def catalog_duplicates(kept: DataFrame) -> DataFrame:
    """Resource ids (null included) kept more than once, with how many times."""
    return (
        kept.groupBy(F.col("r.id").alias("resources_id"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def match_aggregates(rows: DataFrame) -> DataFrame:
    """For each non-aggregate resource, the first aggregate sharing an offer with a scope at least as large.

    ``rows``: listing_pos, catalog_row, res_index, resources_id, is_agregat,
    offer_ids, categorie_geo.  Instead of pairing every resource with every aggregate of
    an offer, the aggregate side is first reduced to the earliest aggregate per
    (offer, smallest scope rank it can accept) -- at most six rows per offer --
    and resources then equi-join on (offer, own rank).
    """
    ranked = rows.withColumn("geo_rank", geo_rank(F.col("categorie_geo")))
    accept_ranks = F.array(*[F.lit(v) for v in sorted(set(GEO_RANK.values()) | {UNKNOWN_GEO_RANK})])
    aggregates = (
        ranked.where(F.col("is_agregat"))
        .select("listing_pos", "res_index", "resources_id", "geo_rank", F.explode("offer_ids").alias("offer_id"))
        .select("*", F.explode(accept_ranks).alias("wanted_rank"))
        .where(F.col("geo_rank") >= F.col("wanted_rank"))
        .groupBy("offer_id", "wanted_rank")
        .agg(F.min(F.struct("listing_pos", "res_index", "resources_id")).alias("agg"))
    )
    local = ranked.where(~F.col("is_agregat")).select(
        "catalog_row", "res_index", F.col("geo_rank").alias("wanted_rank"),
        F.explode(F.array_distinct("offer_ids")).alias("offer_id"),
    )
    first = (
        local.join(aggregates, ["offer_id", "wanted_rank"])
        .groupBy("catalog_row", "res_index")
        .agg(F.min("agg").alias("agg"))
    )
    return rows.join(first, ["catalog_row", "res_index"], "left").select(
        "listing_pos", "catalog_row", "res_index", "resources_id",
        F.when(~F.col("is_agregat"), F.col("agg.resources_id")).alias("agregat_resources_id"),
    )


def json_list(array_col) -> F.Column:
    """A list of structs as compact JSON objects joined by ',' (no brackets); null stays null."""
    return F.array_join(F.transform(array_col, lambda e: F.to_json(e, {"ignoreNullFields": "false"})), ",")


def json_value(text_col) -> F.Column:
    """Raw JSON text: a list -> its elements' JSON joined by ','; an object -> its JSON; null -> null."""
    v = F.try_parse_json(text_col)
    elements = F.try_variant_get(v, "$", "array<variant>")
    return (
        F.when(text_col.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(elements.isNotNull(), F.array_join(F.transform(elements, lambda e: F.to_json(e)), ","))
        .otherwise(F.to_json(v))
    )


def text_list(array_col) -> F.Column:
    """A list of scalars as text joined by ','; null stays null."""
    return F.array_join(F.transform(array_col, lambda e: e.cast("string")), ",")

"""The open-data portal catalog: one JSON dataset object per listing row.

Payloads are parsed with an explicit schema (unknown keys ignored).  The
single thing a schema cannot tell -- a resource's ``is_available`` key being
absent (kept) rather than an explicit null (dropped) -- is read from the
payload's VARIANT form, which keeps that difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaylake.functions.text import strip_blanks

S = T.StringType()

RESOURCE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("is_available", T.BooleanType()),
    T.StructField("datagouv_id", S),
    T.StructField("title", S),
    T.StructField("type", S),
    T.StructField("format", S),
    T.StructField("updated", S),
    T.StructField("url", S),
    T.StructField("original_url", S),
    T.StructField("page_url", S),
    T.StructField("community_resource_publisher", S),
    T.StructField("features", T.ArrayType(S)),
    T.StructField("modes", T.ArrayType(S)),
    T.StructField("metadata", T.StructType([
        T.StructField("start_date", S),
        T.StructField("end_date", S),
        T.StructField("stops_count", T.LongType()),
    ])),
])

DATASET_SCHEMA = T.StructType([
    T.StructField("id", S),
    T.StructField("datagouv_id", S),
    T.StructField("title", S),
    T.StructField("slug", S),
    T.StructField("page_url", S),
    T.StructField("created_at", S),
    T.StructField("updated", S),
    T.StructField("publisher", T.StructType([T.StructField("name", S)])),
    T.StructField("covered_area", T.ArrayType(T.StructType([
        T.StructField("type", S), T.StructField("nom", S), T.StructField("insee", S),
    ]))),
    T.StructField("sub_types", T.ArrayType(S)),
    T.StructField("tags", T.ArrayType(S)),
    T.StructField("offers", T.ArrayType(T.StructType([
        T.StructField("identifiant_offre", T.LongType()), T.StructField("nom_commercial", S),
    ]))),
    # A list of objects, a single object or null: kept as its JSON text.
    T.StructField("legal_owners", S),
    T.StructField("resources", T.ArrayType(RESOURCE_SCHEMA)),
])


def parse_listing(listing: DataFrame) -> DataFrame:
    """One row per distinct (listing_pos, payload) with the parsed dataset ``d``.

    ``catalog_row`` identifies the listing row: a position fetched twice with
    different payloads gives two rows, so the position alone is not a key.

    ``availability`` holds, per resource, 'absent', 'null', 'true' or 'false'
    for its is_available key.
    """
    v = F.try_parse_json("payload")
    state = F.transform(
        F.try_variant_get(v, "$.resources", "array<variant>"),
        lambda r: F.when(F.try_variant_get(r, "$.is_available", "variant").isNull(), F.lit("absent"))
        .when(F.is_variant_null(F.try_variant_get(r, "$.is_available", "variant")), F.lit("null"))
        .when(F.try_variant_get(r, "$.is_available", "boolean"), F.lit("true"))
        .otherwise(F.lit("false")),
    )
    return listing.dropDuplicates(["listing_pos", "payload"]).select(
        "listing_pos",
        F.xxhash64("listing_pos", "payload").alias("catalog_row"),
        F.from_json("payload", DATASET_SCHEMA).alias("d"),
        state.alias("availability"),
    )


def resources(parsed: DataFrame) -> DataFrame:
    """Every resource of every dataset: listing_pos, res_index (0-based), dataset ``d``, resource ``r``."""
    return parsed.select(
        "listing_pos", "catalog_row", "d", "availability",
        F.posexplode(F.col("d.resources")).alias("res_index", "r"),
    ).select(
        "listing_pos", "catalog_row", F.col("res_index").cast("int").alias("res_index"), "d", "r",
        F.element_at("availability", F.col("res_index") + 1).alias("available"),
    )


def kept_resources(parsed: DataFrame) -> DataFrame:
    """Resources the run keeps: format GTFS (blanks and case ignored), available or flag absent."""
    return resources(parsed).where(
        (F.upper(strip_blanks(F.col("r.format"))) == "GTFS") & F.col("available").isin("true", "absent")
    )

"""Exact duplicates of texts, found with an extendible-hash index.

Every text has a 64-bit key, the hash of its normalised form.  A directory maps
the leading bits of a key to a bucket, which is a range of keys: the directory
starts with one bucket, doubles, and splits the buckets that hold too many keys,
so crowded ranges have many small buckets and thin ranges share one.

Copies are counted first, so that the index has one entry for each different text;
texts that share a key are told apart by their bytes and chained under it.  The
entries then go to the tasks that own their buckets, and each task writes its range
of buckets to the shared folder in the order of keys, a bucket's entries side by
side.  Rows look their text up by way of the directory, in its bucket only.

Texts are equal if they are identical after lower-casing A-Z; null counts as
empty.  Of equal texts the row with the largest id stays, nulls last; if all ids
are null, it has none.  Copies are counted before rows move, so a text that a
third of all rows share costs each task one entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.tables import ascii_lower, read, stored, whole_text

#: Keys that a bucket holds before it splits.
BUCKET_KEYS = 10_000
#: The directory has at most 2 ** MOST_BITS slots; a bucket of one slot no longer splits.
MOST_BITS = 14


def slot(key: Column) -> Column:
    """A key's place in the fully doubled directory: its leading bits."""
    return F.shiftrightunsigned(key, 64 - MOST_BITS).cast("int")


def directory(keys: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """The bucket of each slot: its first slot, and how many leading bits its keys share.

    A slot belongs to the widest range of keys around it that isn't overfull,
    which is where repeated doubling and splitting ends.
    """
    filled = keys.select("key").distinct().groupBy(slot(F.col("key")).alias("slot")).agg(F.count("*").alias("keys"))
    ranges = filled.withColumn("bits", F.explode(F.sequence(F.lit(0), F.lit(MOST_BITS)))).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {MOST_BITS} - bits), {MOST_BITS} - bits)")
    )
    fitting = (
        ranges.groupBy("bits", "bucket")
        .agg(F.sum("keys").alias("keys"), F.collect_list("slot").alias("slots"))
        .filter((F.col("keys") <= bucket_keys) | (F.col("bits") == MOST_BITS))
    )
    return (
        fitting.select("bits", "bucket", F.explode("slots").alias("slot"))
        .groupBy("slot")
        .agg(F.min(F.struct("bits", "bucket")).alias("place"))
        .select("slot", "place.*")
    )


def keyed(docs: DataFrame) -> DataFrame:
    normalised = ascii_lower(whole_text())
    return docs.withColumns({"normalised": normalised, "key": F.xxhash64(normalised)})


def entries(docs: DataFrame) -> DataFrame:
    """Per row: its id, the key of its text and the SHA-256 of its normalised text."""
    return keyed(docs.select("doc_id", "text")).select(
        "doc_id", "key", F.unhex(F.sha2("normalised", 256)).alias("digest")
    )


def in_buckets(rows: DataFrame, places: DataFrame) -> DataFrame:
    """``rows`` with a ``key``, each with the bucket that the directory names; it has at most 2 ** MOST_BITS slots."""
    return rows.withColumn("slot", slot(F.col("key"))).join(F.broadcast(places.select("slot", "bucket")), "slot").drop("slot")


def build_index(docs: DataFrame, places: DataFrame) -> DataFrame:
    """One entry per different text: bucket, key, digest, id of the row that stays, number of copies.

    Partitions are ranges of buckets, in the order of keys.
    """
    entry = keyed(docs.select("doc_id", "text")).groupBy("key", "normalised").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    # Stored, as the ranges are worked out from a look at all entries.
    entry = stored(entry.select("key", F.unhex(F.sha2("normalised", 256)).alias("digest"), "keep_id", "group_size"))
    return in_buckets(entry, places).repartitionByRange("bucket").sortWithinPartitions("bucket", "key")


def find_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the row that stays for its text, and the number of copies.

    Rows that repeat both id and text are copies that their id can't tell apart;
    each is marked as kept.  ``drop_copies`` leaves one of them.
    """
    rows = stored(entries(docs))
    places = stored(directory(rows, bucket_keys))
    index = stored(build_index(docs, places))
    return in_buckets(rows, places).join(index, ["bucket", "key", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """``docs`` with one whole row for each different text, all columns as they were."""
    places = directory(keyed(docs.select("text")), bucket_keys)
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    normalised = ascii_lower(whole_text())
    return (
        docs.select(row, normalised.alias("normalised"), F.xxhash64(normalised).alias("key"))
        .withColumn("slot", slot(F.col("key")))
        .join(F.broadcast(places), "slot")
        .groupBy("bucket", "key", "normalised")
        .agg(F.max_by("row", F.struct("row.doc_id", "row.text")).alias("row"))
        .select("row.*")
    )


def exact_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For every document, the document that stays for its text."""
    return find_copies(read(spark, lake_dir, "documents"))


#: What ``exact_copies`` returns, over the table ``documents``.
EXACT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalised
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY normalised)
"""

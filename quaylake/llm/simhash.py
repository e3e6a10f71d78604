"""Near duplicates by SimHash, linked with the general pigeonhole principle.

A text's fingerprint has 64 bits: a bit is set if it is set in more than half of
the hashes of the text's word shingles.  Texts whose fingerprints differ in at
most ``distance`` bits are linked, and linked texts form groups.

The bits are cut into parts, correlated bits together.  Each part gets its own
threshold, -1 or more; if the thresholds sum to ``distance`` less the number of
parts plus one, two fingerprints within the distance are within some part's
threshold.  Dynamic programming picks the thresholds with the fewest estimated
rows to compare, from counts over all fingerprints.  Fingerprints that agree in
a part, but for as many bits as its threshold, are probed and verified.

Where many different fingerprints agree in a part, not each pair is compared.
Two fingerprints within the distance have a point between them that is near
both, so each member names the points near it, and members that name a point
link to the one closest to it.  That finds the same groups in proportion to the
members.

Null and empty texts, and those of white space only, have fingerprint zero and
are linked like any other.  Texts with fewer words than a shingle have one
shingle.  Rows that repeat an id are fingerprinted each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from quaylake.llm.components import components
from quaylake.llm.tables import read, stored, texts, whole_text

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 2
#: Up to so many fingerprints that agree in a part are compared pair by pair.
PAIRWISE = 64
SHINGLES_AT_ONCE = 50_000


def fingerprint_text(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; bytes.lower and bytes.split know ASCII only."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, start, None) for start in range(size))))
    counts, total = np.zeros(BITS, np.int64), len(words) - size + 1
    while hashes := b"".join([xxh64_digest(shingle, 42) for shingle in islice(shingles, SHINGLES_AT_ONCE)]):
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_text(text, shingle_words) for part in texts(batch) for text in part], pa.int64())

    return prints(text)


def bit_counts(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j both set, for all i and j; bit 0 is the lowest."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8)
            bits = np.unpackbits(values.reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        cells = np.arange(BITS * BITS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], ["cell", "n"])

    counts = np.zeros(BITS * BITS)
    for cell, n in prints.select("fingerprint").mapInArrow(count, "cell int, n double").groupBy("cell").sum("n").collect():
        counts[cell] = n
    return counts.reshape(BITS, BITS)


def correlated_parts(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """All bits in ``parts`` groups of like size; each takes the bits most correlated with those it has."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for left in range(parts, 0, -1):
        size, group = len(free) // left, [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(correlation[np.ix_(group, free)].sum(axis=0)))))
        groups.append(group)
    return groups


def pack(bits: tuple[int, ...] | list[int]) -> int:
    """The signed 64-bit integer in which these bits are set."""
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def within(part: list[int], share: np.ndarray, most: int) -> np.ndarray:
    """Chances that two fingerprints differ in at most 0, 1 ... ``most`` bits of a part, were bits independent."""
    chances = np.eye(1, most + 1)[0]
    for bit in part:
        differ = 2 * share[bit] * (1 - share[bit])
        chances = chances * (1 - differ) + np.append(0, chances[:-1]) * differ
    return np.cumsum(chances)


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """One threshold a part with sum ``total`` and the least cost; ``costs[part][t + 1]`` is that of threshold t."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        following: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for threshold, extra in enumerate(part, -1):
                option = (cost + extra, [*chosen, threshold])
                following[spent + threshold] = min(following.get(spent + threshold, option), option)
        best = following
    return best[total][1]


def probe_masks(prints: DataFrame, distance: int, parts: int | None = None) -> list[int]:
    """Bit masks such that fingerprints within the distance agree under one of them at least."""
    parts = parts or distance + 1
    total = prints.count()
    both = bit_counts(prints)
    groups = correlated_parts(both, total, parts)
    agreeing = prints.select(F.posexplode(F.array([F.col("fingerprint").bitwiseAND(pack(g)) for g in groups])))
    sizes = agreeing.groupBy("pos", "col").agg(F.count("*").cast("double").alias("n"))
    pairs = dict(sizes.groupBy("pos").agg(F.sum(F.expr("n * (n - 1) / 2"))).collect())
    share, costs = np.diag(both) / max(total, 1), []
    for place, group in enumerate(groups):
        chances, options = within(group, share, distance), [0.0]
        for threshold in range(distance + 1):
            probes = total * len(list(combinations(group, threshold)))
            options.append(probes + pairs.get(place, 0.0) * chances[threshold] / max(chances[0], 1e-300))
        costs.append(options)
    thresholds = allocate(costs, distance - parts + 1)
    return [
        pack([bit for bit in group if bit not in loose])
        for group, threshold in zip(groups, thresholds)
        if threshold >= 0
        for loose in combinations(group, threshold)
    ]


def links_within(prints: DataFrame, distance: int = DISTANCE, pairwise: int = PAIRWISE) -> DataFrame:
    """Links (a, b) between different fingerprints that join the same groups as all pairs within the distance."""
    masks = F.array([F.lit(mask) for mask in probe_masks(prints, distance)])
    probes = prints.select("fingerprint", F.explode(masks).alias("mask")).withColumn(
        "value", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    sizes = probes.groupBy("mask", "value").agg(F.count("*").alias("n")).filter("n > 1")
    probes = stored(probes.join(sizes, ["mask", "value"]))

    few = probes.filter(F.col("n") <= pairwise)
    pairs = few.alias("x").join(few.alias("y"), ["mask", "value"]).select(
        F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")
    ).filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance))

    steps = [pack(bits) for size in range((distance + 1) // 2 + 1) for bits in combinations(range(BITS), size)]
    near = (
        probes.filter(F.col("n") > pairwise)
        .select("fingerprint")
        .distinct()
        .select("fingerprint", F.explode(F.array([F.lit(step) for step in steps])).alias("step"))
        .select("fingerprint", F.bit_count("step").alias("away"), F.expr("fingerprint ^ step").alias("point"))
    )
    closest = near.groupBy("point").agg(F.min(F.struct("away", "fingerprint")).alias("closest"), F.count("*").alias("n"))
    stars = near.join(closest.filter("n > 1"), "point").filter(
        (F.col("away") + F.col("closest.away") <= distance) & (F.col("fingerprint") != F.col("closest.fingerprint"))
    )
    return pairs.union(stars.select("fingerprint", "closest.fingerprint"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its fingerprint and the least id in its group."""
    rows = stored(docs.select("doc_id", fingerprint(whole_text(), shingle_words).alias("fingerprint")))
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = components(links_within(prints, distance)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    members = rooted.join(groups, "root").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each group, the one with the least id.

    Rows without an id can't be named as copies and stay, as do rows that share
    an id with one that stays.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, distance)
    copies = groups.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("copy")).filter("copy")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, lake_dir: str) -> DataFrame:
    """For every document, its fingerprint in hexadecimal and the least id in its group of near duplicates."""
    return near_duplicates(read(spark, lake_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""Removal of every passage of ``LENGTH`` bytes that occurs more than once in the corpus.

Texts are cut at anchors: of the 32-byte grams in a passage, the one with the
least hash is its anchor, so equal passages have equal anchors at equal places.
The passages of one anchor form a context, a stretch of text.  A context that
occurs twice is repeated as a whole.  An anchor's contexts that differ may still
share passages; these are found from Burrows-Wheeler transforms.

Symbols are blocks of ``BLOCK`` bytes, and a transform lists, in the order of all
suffixes, the symbol before each.  Every shard of contexts gets its own.  To merge
them, the shards' suffixes are interleaved, at first one shard after the other;
each refinement deals the interleave anew by the symbols before the suffixes,
after which it is in order by one more symbol.  No suffix is compared or sorted
again.  Neighbours that no refinement has parted share a prefix of as many
symbols, and intervals of such neighbours are repeated passages.

Anchors with too many contexts for one task have their passages counted by hash
across the cluster instead.

All of a null text is empty, and texts shorter than a passage lose nothing.
Matches never cross texts.  Repeated rows are repeated texts.  Contexts are told
apart by two 64-bit hashes that were made independently, rows and the passages of
anchors with too many contexts by one.

Most texts have nothing to remove.  Before texts move, those that certainly have no
repeat are told by a table of slots, and only their ids, lengths and digests move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quaylake.llm.tables import read, stored, whole_text

LENGTH = 400
GRAM = 32
BLOCK = 200
#: Bytes of contexts of one anchor that a task merges at most; an anchor with more is counted by hash.
MERGED_BYTES = 1_000_000
#: Bytes of contexts up to which anchors are merged together; a merge takes over a hundred times its input in memory.
TOGETHER_BYTES = 250_000
#: Bytes of text that a task looks for anchors in at once.
TEXT_BYTES = 250_000

#: Slots for the hashes of rows that have repeats, 64 in each row of a table that is sent to all tasks.
SLOT_WORDS = 1 << 18

PLACE_BITS = 24
PLACES = np.uint64((1 << PLACE_BITS) - 1)
BYTE_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)


def gram_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each ``size`` bytes in a row, from those of halves."""
    hashes, done, factor = BYTE_CODES[codes], 1, 0x9E3779B97F4A7C15
    while done < size:
        step = min(done, size - done)
        # Grams of ``done`` bytes, ``step`` apart, cover done + step bytes; shared bytes count twice, the same way each time.
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor, done = factor * factor % (1 << 64) | 1, done + step
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(27))


def find_anchors(data: tuple[bytes, ...], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Per context its text, the hash of its anchor, its start in the text and its end; each text holds a passage."""
    lengths = np.array([len(text) for text in data])
    ends = np.cumsum(lengths)
    grams = gram_hashes(np.frombuffer(b"".join(data), np.uint8), GRAM)
    least = (grams & ~PLACES) | np.arange(len(grams), dtype=np.uint64)
    window, done = length - GRAM + 1, 1
    while done < window:
        step = min(done, window - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    anchor = (least & PLACES).astype(np.int64)
    start = np.arange(len(anchor))
    text = np.searchsorted(ends, start, "right")
    inside = start + length <= ends[text]
    start, text, anchor = start[inside], text[inside], anchor[inside]
    first = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(text) != 0)))
    last = np.append(first[1:], len(start)) - 1
    text, offset = text[first], (ends - lengths)[text[first]]
    return text, grams[anchor[first]].view(np.int64), start[first] - offset, start[last] + length - offset


def united(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that these intervals cover."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    fresh = np.append(True, starts[1:] > reach[:-1])
    return starts[fresh], reach[np.append(fresh[1:], True)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


ANCHORS = {"row": pa.int64(), "anchor": pa.int64(), "context": pa.int64(), "start": pa.int64(), "end": pa.int64(), "copies": pa.int64()}


def contexts(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """The contexts of all texts (row, data).

    Contexts that a text repeats within itself come once, with the number of
    copies; all the bytes these copies cover follow as rows of 0 copies.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row, data in zip(batch["row"].to_pylist(), batch["data"]):
                text = data.as_py()
                # Long texts go in slices that overlap so far that each passage is in one.
                for offset in range(0, len(text) - length + 1, TEXT_BYTES):
                    held.append((row, offset, text[offset : offset + TEXT_BYTES + length - 1]))
                    size += len(held[-1][2])
                    if size >= TEXT_BYTES:
                        yield part_contexts(*zip(*held))
                        held, size = [], 0
        if held:
            yield part_contexts(*zip(*held))

    def part_contexts(rows: tuple[int, ...], offsets: tuple[int, ...], part: tuple[bytes, ...]) -> pa.RecordBatch:
        text, anchor, start, end = find_anchors(part, length)
        context = np.array(
            [signed(xxh64_intdigest(part[t][s:e])) for t, s, e in zip(text.tolist(), start.tolist(), end.tolist())], np.int64
        )
        start, end = start + np.array(offsets)[text], end + np.array(offsets)[text]
        order = np.lexsort((start, context, anchor, text))
        text, anchor, context, start, end = (column[order] for column in (text, anchor, context, start, end))
        fresh = np.ones(len(order), bool)
        fresh[1:] = (np.diff(text) != 0) | (np.diff(anchor) != 0) | (np.diff(context) != 0)
        group = np.cumsum(fresh) - 1
        copies = np.bincount(group)
        columns = [[np.array(rows, np.int64)[text[fresh]]], [anchor[fresh]], [context[fresh]], [start[fresh]], [end[fresh]], [copies]]
        again = copies[group] > 1
        for own in np.unique(text[again]).tolist():
            chosen = again & (text == own)
            starts, ends = united(start[chosen], end[chosen])
            for column, values in zip(columns, (rows[own], 0, 0, starts, ends, 0)):
                column.append(np.broadcast_to(np.asarray(values, np.int64), len(starts)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in columns], list(ANCHORS))

    return rows.mapInArrow(found, ", ".join(f"`{name}` bigint" for name in ANCHORS))


class Shard:
    """Contexts and their Burrows-Wheeler transform over block symbols."""

    def __init__(self, symbols: np.ndarray, before: np.ndarray, depth: int):
        """``before[i]`` is the suffix one block before suffix i, in a circle within each context."""
        self.order = np.arange(len(symbols))
        for _ in range(depth):
            self.order = before[self.order]
            self.order = self.order[dealt(symbols[self.order])]
        self.transform = symbols[before[self.order]]


def dealt(symbols: np.ndarray) -> np.ndarray:
    """The order that deals places by symbol and keeps those of one symbol in order."""
    return np.argsort((symbols << PLACE_BITS) | np.arange(len(symbols)))


def merge(shards: list[Shard], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The final interleave, as a shard for each place, and which interval of equal prefixes each place is in."""
    source = np.repeat(np.arange(len(shards)), [len(shard.order) for shard in shards])
    interval = np.zeros(len(source), np.int64)
    for _ in range(depth):
        symbols = np.empty(len(source), np.int64)
        for number, shard in enumerate(shards):
            symbols[source == number] = shard.transform
        order = dealt(symbols)
        source, symbols, interval = source[order], symbols[order], interval[order]
        interval = np.cumsum(np.append(0, (np.diff(symbols) != 0) | (np.diff(interval) != 0)))
    return source, interval


def repeated_passages(data: list[bytes], shards: int = 4, length: int = LENGTH, block: int = BLOCK) -> list[np.ndarray]:
    """Per context the starts of passages that occur elsewhere in these contexts too."""
    sizes = np.array([len(text) for text in data])
    first = np.cumsum(sizes) - sizes
    codes = gram_hashes(np.frombuffer(b"".join(data), np.uint8), block)
    codes = np.append(codes, np.zeros(block - 1, np.uint64))
    place, owner = np.arange(len(codes)), np.repeat(np.arange(len(data)), sizes)
    inside = place - first[owner]
    _, symbols = np.unique(codes, return_inverse=True)
    # A block that runs over its context's end is like no other.
    over = inside + block > sizes[owner]
    symbols[over] = symbols.max() + 1 + np.arange(over.sum())
    before = first[owner] + (inside - block) % sizes[owner]
    cuts = np.unique(first[np.linspace(0, len(data), shards, endpoint=False).astype(int)]).tolist() + [len(codes)]
    depth = length // block
    parts = [Shard(symbols[low:high], before[low:high] - low, depth) for low, high in zip(cuts, cuts[1:])]
    source, interval = merge(parts, depth)
    prefix = np.empty(len(codes), np.int64)
    for number, (shard, low) in enumerate(zip(parts, cuts)):
        prefix[shard.order + low] = interval[source == number]
    # What runs over a context's end goes on at its start; the text holds no such passage.
    whole = inside + length <= sizes[owner]
    found = whole & (np.bincount(prefix[whole], minlength=len(codes))[prefix] > 1)
    return [np.flatnonzero(found[begin : begin + size]) for begin, size in zip(first.tolist(), sizes.tolist())]


def together(pieces: Iterable[dict], most: int = TOGETHER_BYTES) -> Iterator[list[dict]]:
    """Contexts in order of their anchors, in groups to merge at once: one anchor, or several of ``most`` bytes in all."""
    held, size = [], 0
    for _, own in groupby(pieces, itemgetter("anchor")):
        own = list(own)
        own_size = sum(len(piece["data"]) for piece in own)
        if held and size + own_size > most:
            yield held
            held, size = [], 0
        held += own
        size += own_size
    if held:
        yield held


def shared_passages(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Repeated bytes of contexts (row, start, anchor, copies, crowded, data), an anchor's contexts together.

    Contexts of crowded anchors may lie anywhere; for these come their passages,
    each with its hash.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (piece for batch in batches for piece in batch.to_pylist())
        for crowded, part in groupby(pieces, itemgetter("crowded")):
            yield from map(hashed, part) if crowded else map(merged, together(part))

    def hashed(piece: dict) -> pa.RecordBatch:
        hashes = gram_hashes(np.frombuffer(piece["data"], np.uint8), length).view(np.int64)
        starts = piece["start"] + np.arange(len(hashes))
        return intervals(np.full(len(hashes), piece["row"]), starts, starts + length, hashes)

    def merged(held: list[dict]) -> pa.RecordBatch:
        parts = []
        for piece, passages in zip(held, repeated_passages([piece["data"] for piece in held], length=length)):
            # Contexts with copies are repeated as a whole anyway.
            if len(passages) and piece["copies"] == 1:
                starts, ends = united(passages + piece["start"], passages + piece["start"] + length)
                parts.append((np.full(len(starts), piece["row"]), starts, ends))
        columns = [np.concatenate(column) for column in zip(*parts)] if parts else [np.array([], np.int64)] * 3
        return intervals(*columns)

    def intervals(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray | None = None) -> pa.RecordBatch:
        passage = pa.nulls(len(rows), pa.int64()) if hashes is None else pa.array(hashes)
        return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(starts), pa.array(ends), passage], ["row", "start", "end", "passage"])

    return pieces.mapInArrow(found, "row bigint, start bigint, `end` bigint, passage bigint")


def with_text_of(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` (row, data ...) with ``text``: the data where the row may be one of ``wanted``, else null.

    A row that isn't wanted keeps its text only if it shares a slot with one that is.
    """
    word, bit = F.expr(f"pmod(shiftright(row, 6), {SLOT_WORDS})"), F.expr("shiftleft(1L, int(row & 63))")
    slots = wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("slots"))
    marked = rows.withColumn("word", word).join(F.broadcast(slots), "word", "left")
    return marked.withColumn("text", F.when(F.col("slots").bitwiseAND(bit) != 0, F.col("data"))).drop("word", "slots")


def repeated_bytes(rows: DataFrame, length: int = LENGTH, merged_bytes: int = MERGED_BYTES) -> DataFrame:
    """Intervals (row, start, end) that cover all bytes in repeated passages of the texts (row, data)."""
    found = stored(contexts(rows, length))
    kinds = found.filter("copies > 0").groupBy("anchor", "context").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("row", "start", "end")).alias("place")
    )
    kinds = stored(kinds)
    whole = found.join(kinds.filter("copies > 1").select("anchor", "context"), ["anchor", "context"], "left_semi")

    anchors = kinds.groupBy("anchor").agg(F.count("*").alias("n"), F.sum(F.expr("place.end - place.start")).alias("bytes"))
    # Stored, so that the join below may split an anchor with many contexts.
    anchors = stored(anchors.filter("n > 1").select("anchor", (F.col("bytes") > merged_bytes).alias("crowded")))
    places = stored(kinds.join(anchors, "anchor").select("place.*", "anchor", "copies", "crowded"))
    data = F.expr("substring(text, int(start) + 1, int(`end` - start))")
    texts = with_text_of(rows, places).filter("text IS NOT NULL").select("row", "text")
    pieces = places.join(texts, "row").select("row", "start", "anchor", "copies", "crowded", data.alias("data"))
    owner = F.when(F.col("crowded"), F.xxhash64("row", "start")).otherwise(F.col("anchor"))
    shared = stored(shared_passages(pieces.repartition(owner).sortWithinPartitions("crowded", "anchor"), length))

    counted = shared.filter("passage IS NOT NULL")
    again = counted.groupBy("passage").agg(F.count("*").alias("n")).filter("n > 1")
    kept = ["row", "start", "end"]
    return (
        whole.select(kept)
        .union(found.filter("copies = 0").select(kept))
        .union(shared.filter("passage IS NULL").select(kept))
        .union(counted.join(again, "passage", "left_semi").select(kept))
    )


def removal(data: Column, starts: Column, ends: Column) -> Column:
    """What is left of each text without these intervals, as counts and a digest; without intervals, no digest."""

    @F.arrow_udf("struct<n_removed bigint, n_spans bigint, kept_sha256 string>")
    def removed(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for data, starts, ends in batches:
            rows = []
            for text, own_starts, own_ends in zip(data, starts, ends):
                if not own_starts.is_valid:
                    rows.append((0, 0, None))
                    continue
                text, (begins, stops) = text.as_py(), united(own_starts.values.to_numpy(), own_ends.values.to_numpy())
                digest = sha256()
                for begin, stop in zip([0, *stops.tolist()], [*begins.tolist(), len(text)]):
                    digest.update(text[begin:stop])
                rows.append((int((stops - begins).sum()), len(begins), digest.hexdigest()))
            kinds = {"n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string()}
            columns = [pa.array([row[place] for row in rows], kind) for place, kind in enumerate(kinds.values())]
            yield pa.StructArray.from_arrays(columns, list(kinds))

    return removed(data, starts, ends)


def remove_repeats(docs: DataFrame, length: int = LENGTH, merged_bytes: int = MERGED_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): its bytes, those removed, the runs removed, and the digest of the rest."""
    data = whole_text().cast("binary")
    rows = docs.select("doc_id", data.alias("data")).withColumn("row", F.xxhash64("doc_id", "data"))
    intervals = stored(repeated_bytes(rows.select("row", "data"), length, merged_bytes))
    gathered = intervals.groupBy("row").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    texts = with_text_of(rows, intervals).select(
        "doc_id", "row", F.octet_length("data").cast("long").alias("n_bytes"), F.sha2("data", 256).alias("digest"), "text"
    )
    return (
        texts.join(gathered, "row", "left")
        .select("doc_id", "n_bytes", "digest", removal("text", "starts", "ends").alias("left"))
        .select("doc_id", "n_bytes", "left.n_removed", "left.n_spans", F.coalesce("left.kept_sha256", "digest").alias("kept_sha256"))
    )


def repeated_substrings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every document without the passages of 400 bytes that the corpus repeats."""
    return remove_repeats(read(spark, lake_dir, "documents"))

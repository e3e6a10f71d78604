"""Benchmark passages in documents, found by greedy string tiling.

A document and a test item that share a seed, ``tile_words`` words in a row, are
compared: the longest match of words that neither side has marked yet is marked
as a tile, again and again until none of ``tile_words`` words or more is left.
The share of the item's words under tiles is its coverage.  Tiles may stand in
any order, so an item whose sentences were moved about is found too.

Words are lower-cased and rid of ASCII punctuation; in scripts without spaces each
character is a word.  Seeds are found by a running Karp-Rabin hash over word numbers
and then compared word by word.  An item of fewer words than a seed is found where a
line or sentence of the document is just that item.  Null and empty items match
nothing.

The items are taken in blocks of bounded size.  Each block meets all documents, and
its results are stored before the next is read, so a benchmark may be larger than
any machine's memory.  Where a phrase that many items share would bring too many
places together at once, texts and then items are halved until they fit.
"""

from __future__ import annotations

import heapq
import re
import string
from collections.abc import Callable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.tables import read, stored, texts, whole_text

TILE_WORDS = 5
COVERAGE = 0.8
#: Words of test items that one block holds; a block is sent to every executor.
BLOCK_WORDS = 1_000_000

#: Common places of texts and items that are held at once.
PAIRS_AT_ONCE = 2_000_000

#: Thai to Khmer, kana and Chinese characters.
UNSPACED = re.compile("([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff])")
PIECE_ENDS = re.compile("[.!?\n]+")
BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
NAMES = ("item", "matched_words", "item_words", "tiles")
MATCHES = "array<struct<item int, matched_words int, item_words int, tiles int>>"


def words_of(text: str) -> list[bytes]:
    if not text.isascii():
        text = UNSPACED.sub(r" \1 ", text)
    return text.lower().encode("utf-8", "replace").translate(BLANKS).split()


def seed_hashes(numbers: np.ndarray, size: int) -> np.ndarray:
    """The running hash of each ``size`` numbers in a row."""
    hashes = np.zeros(max(len(numbers) - size + 1, 0), np.uint64)
    for step in range(size):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + numbers[step : step + len(hashes)].astype(np.uint64)
    return hashes ^ (hashes >> np.uint64(29))


class Block(NamedTuple):
    """Some test items: the numbers of their words, where each seed stands, and the items too short for one."""

    numbers: dict[bytes, int]
    words: np.ndarray
    starts: np.ndarray
    seeds: np.ndarray
    places: np.ndarray
    tile_words: int
    short: dict[bytes, list[int]]

    def halves(self) -> list[Block]:
        """The block in two, each with half of the items that have seeds; one of a single item stays whole."""
        items = np.searchsorted(self.starts, self.places, "right") - 1
        middle = (int(items.min()) + int(items.max()) + 1) // 2
        parts = [self._replace(seeds=self.seeds[part], places=self.places[part], short={}) for part in (items < middle, items >= middle)]
        return [part for part in parts if len(part.seeds)]


def build_block(items: list[list[bytes]], tile_words: int = TILE_WORDS) -> Block:
    numbers: dict[bytes, int] = {}
    words, starts = [], [0]
    for item in items:
        words += [numbers.setdefault(word, len(numbers)) for word in item]
        starts.append(len(words))
    words, starts = np.array(words, np.int64), np.array(starts)
    seeds = seed_hashes(words, tile_words)
    places = np.arange(len(seeds))
    inside = places + tile_words <= starts[np.searchsorted(starts, places, "right")]
    order = np.argsort(seeds[inside], kind="stable")
    short: dict[bytes, list[int]] = {}
    for number, item in enumerate(items):
        if 0 < len(item) < tile_words:
            short.setdefault(b" ".join(item), []).append(number)
    return Block(numbers, words, starts, seeds[inside][order], places[inside][order], tile_words, short)


def tile(text_at: np.ndarray, item_at: np.ndarray, size: int) -> tuple[int, int]:
    """Words marked and tiles laid for one text and item, given where their common seeds stand."""
    order = np.lexsort((item_at, text_at - item_at))
    text_at, item_at = text_at[order], item_at[order]
    broken = np.flatnonzero((np.diff(text_at) != 1) | (np.diff(item_at) != 1)) + 1
    begins, ends = np.append(0, broken), np.append(broken, len(text_at))
    heap = [(begin - end - size + 1, int(item_at[begin]), int(text_at[begin])) for begin, end in zip(begins, ends)]
    heapq.heapify(heap)
    in_text, in_item, tiles = set(), set(), 0
    while heap:
        length, item, text = heapq.heappop(heap)
        length = int(-length)
        free = [step for step in range(length) if text + step not in in_text and item + step not in in_item]
        if len(free) == length:
            in_text.update(range(text, text + length))
            in_item.update(range(item, item + length))
            tiles += 1
            continue
        for run in np.split(free, np.flatnonzero(np.diff(free) != 1) + 1):
            if len(run) >= size:
                heapq.heappush(heap, (-len(run), item + int(run[0]), text + int(run[0])))
    return len(in_item), tiles


def short_items(text: str, block: Block) -> list[tuple[int, int, int, int]]:
    """The items without a seed that a line or sentence of the text is."""
    pieces = {b" ".join(words_of(piece)) for piece in PIECE_ENDS.split(text)} if block.short else set()
    return [(item, size, size, 1) for piece in pieces & block.short.keys() for size in [len(piece.split())] for item in block.short[piece]]


def match_texts(batch: list[str], block: Block, coverage: float) -> list[list[tuple[int, int, int, int]]]:
    """Per text the items it covers: item, words covered, words of the item, tiles."""
    found = [short_items(text, block) for text in batch]
    numbers, firsts = [], []
    for text in batch:
        firsts.append(len(numbers))
        numbers.extend(map(block.numbers.get, words_of(text), repeat(-1)))
        numbers.append(-1)
    words = np.array(numbers, np.int64)
    unknown = np.append(0, np.cumsum(words < 0))
    at = np.flatnonzero(unknown[block.tile_words :] == unknown[: -block.tile_words])
    hashes = seed_hashes(words, block.tile_words)[at]
    low, high = np.searchsorted(block.seeds, hashes, "left"), np.searchsorted(block.seeds, hashes, "right")
    times = high - low
    if times.sum() > PAIRS_AT_ONCE:
        if len(batch) > 1:
            middle = len(batch) // 2
            return match_texts(batch[:middle], block, coverage) + match_texts(batch[middle:], block, coverage)
        if len(parts := block.halves()) > 1:
            return [sum((match_texts(batch, part, coverage)[0] for part in parts), found[0])]
    text_at = np.repeat(at, times)
    rank = np.arange(len(text_at)) - np.repeat(np.cumsum(times) - times, times)
    item_at = block.places[np.repeat(low, times) + rank]
    same = np.ones(len(text_at), bool)
    for step in range(block.tile_words):
        same &= words[text_at + step] == block.words[item_at + step]
    text_at, item_at = text_at[same], item_at[same]
    texts_hit = np.searchsorted(firsts, text_at, "right") - 1
    items_hit = np.searchsorted(block.starts, item_at, "right") - 1
    order = np.lexsort((items_hit, texts_hit))
    changes = np.flatnonzero(np.diff(texts_hit[order]) | np.diff(items_hit[order])) + 1
    for group in np.split(order, changes) if len(order) else []:
        item = int(items_hit[group[0]])
        size = int(block.starts[item + 1] - block.starts[item])
        matched, tiles = tile(text_at[group], item_at[group], block.tile_words)
        if matched >= coverage * size:
            found[int(texts_hit[group[0]])].append((item, matched, size, tiles))
    return found


def matches(text: Column, sent: Broadcast, coverage: float) -> Column:
    """The items of a block, which was sent to all tasks, that each text covers."""

    @F.arrow_udf(MATCHES)
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, kind = Block(*sent.value), pa.list_(pa.struct([(name, pa.int32()) for name in NAMES]))
        for batch in batches:
            rows = [row for part in texts(batch) for row in match_texts(part, own, coverage)]
            yield pa.array([[dict(zip(NAMES, match)) for match in row] for row in rows], kind)

    return found(text)


def item_blocks(benchmark: DataFrame, block_words: int) -> Iterator[tuple[list, list[list[bytes]]]]:
    """The items' ids and words, in blocks of about ``block_words`` words."""
    ids, items, size = [], [], 0
    for row in benchmark.select("item_id", whole_text().alias("text")).toLocalIterator():
        ids.append(row.item_id)
        items.append(words_of(row.text))
        size += len(items[-1])
        if size >= block_words:
            yield ids, items
            ids, items, size = [], [], 0
    if items:
        yield ids, items


def block_by_block(
    benchmark: DataFrame, block_words: int, results: DataFrame | None, step: Callable[[DataFrame | None, Broadcast, list], DataFrame]
) -> DataFrame | None:
    """``step`` applied to the results so far, each block and its ids; all but the last are stored, and their blocks freed."""
    sent = None
    for ids, items in item_blocks(benchmark, block_words):
        if sent is not None:
            results = stored(results)
            sent.destroy()
        sent = benchmark.sparkSession.sparkContext.broadcast(tuple(build_block(items)))
        results = step(results, sent, ids)
    return results


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """One row per document and test item (item_id, text) whose words the document covers to that share or more."""
    spark, item_type = docs.sparkSession, benchmark.schema["item_id"].dataType.simpleString()

    def more(found: DataFrame | None, sent: Broadcast, ids: list) -> DataFrame:
        match = F.explode(matches(whole_text(), sent, coverage)).alias("match")
        names = spark.createDataFrame(list(enumerate(ids)), f"item int, item_id {item_type}")
        part = docs.select("doc_id", match).select("doc_id", "match.*").join(F.broadcast(names), "item")
        return part if found is None else found.union(part)

    found = block_by_block(benchmark, block_words, None, more)
    if found is None:
        found = spark.createDataFrame([], "item int, doc_id long, matched_words int, item_words int, tiles int, item_id long")
    return found.select(
        "doc_id", "item_id", "matched_words", "item_words", "tiles",
        (F.col("matched_words") / F.col("item_words")).alias("coverage"),
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` without the rows that cover a test item."""
    return block_by_block(
        benchmark, block_words, docs, lambda left, sent, _: left.filter(F.size(matches(whole_text(), sent, coverage)) == 0)
    )


def benchmark_leaks(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    return find_leaks(read(spark, lake_dir, "documents"), read(spark, lake_dir, "benchmark"))

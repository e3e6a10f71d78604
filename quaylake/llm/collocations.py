"""Phrases whose words occur together far more often than apart, per language.

Each task counts the phrases of a block of text and builds from the sorted phrases
a transducer, an acyclic automaton that reads a phrase word by word and gives its
count.  A state stands for a language and a phrase's words but the last; its arcs
are the words that follow, with their counts.  So what phrases share is kept once,
and a transducer takes little more room than its text.

Transducers are cut by ranges of their states' hashes, which spreads the states of
a frequent word over all ranges.  One task unites the parts of a range: weights of
equal phrases are summed.  Most phrases are rare and end there.  A phrase's parts
are phrases too, at least as frequent as it; composing the transducer that maps a
phrase to its parts with the one that maps a part to its count is a join on the part.

Texts are cut into pieces at punctuation and line ends, pieces into words at blanks;
A-Z are lower-cased.  A null text is empty and a null language is 'und'.  Texts may
be of any length that a row can have, and each repeated row counts.  Phrases with
equal scores are ranked by count, then in byte order, so ranks never tie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quaylake.llm.tables import read, stored, whole_text

MAX_WORDS = 3
LEAST_COUNT = 10
TOP = 2000
#: A phrase goes if a longer one that holds it has this share of its count, in percent.
COVERED_PERCENT = 50
#: Text that a task counts at once, and text per range of states.
BLOCK_BYTES = RANGE_BYTES = 6_000_000

WORD, BLANK, BREAK = range(3)
KINDS = np.full(256, WORD, np.uint8)
KINDS[list(b" \t")] = BLANK
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def summed(columns: list[np.ndarray], weights: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of non-negative integer columns in order, with the sums of their weights."""
    code, span = np.zeros(len(weights), np.int64), 1
    for column in columns:
        width = int(column.max(initial=0)) + 1
        if span * width >= 2**63:
            values, code = np.unique(code, return_inverse=True)
            span = len(values)
        code *= width
        code += column
        span *= width
    order = np.argsort(code, kind="stable")
    code = code[order]
    first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[: len(code)])
    return [column[order[first]] for column in columns], np.add.reduceat(weights[order], first, dtype=np.int64) if len(first) else weights


def ranked(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's place in the sorted distinct values, and those."""
    encoded = values.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary)
    place = np.empty(len(order), np.int32)
    place[order.to_numpy()] = np.arange(len(order))
    return place[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts, each word's text, and whether it is in one piece with the word before."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets, kinds = offsets - offsets[0], KINDS[raw]
    inside = kinds == WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(raw)]
    begins[heads] = inside[heads]
    begins = np.flatnonzero(begins)
    text = np.searchsorted(offsets, begins, "right") - 1
    piece = np.searchsorted(np.flatnonzero(kinds == BREAK), begins)
    follows = np.zeros(len(begins), bool)
    follows[1:] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
    letters = LOWER[raw[inside]]
    ends = np.append(np.cumsum(inside, dtype=np.int32)[begins] - 1, len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(begins), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words, text, follows


@dataclass
class Transducer:
    """Phrases and their counts; words and languages are named by their places, words from 1."""

    langs: pa.Array
    words: pa.Array
    #: Language and leading words of each state, 0 where the phrase has fewer.
    states: list[np.ndarray]
    #: The count of the state's own phrase, and how many arcs it has.
    weights: np.ndarray
    n_arcs: np.ndarray
    #: The words that follow, state by state in order, and the counts of those phrases.
    labels: np.ndarray
    arc_weights: np.ndarray

    @classmethod
    def build(cls, langs: pa.Array, words: pa.Array, phrases: list[np.ndarray], weights: np.ndarray) -> Transducer:
        """From phrases, one column for the language and one a word; they may repeat."""
        phrases, weights = summed(phrases, weights)
        own = np.flatnonzero(phrases[-1] == 0)
        arcs = phrases[-1] > 0
        n_arcs = np.diff(np.append(own, len(weights))) - 1
        return cls(langs, words, [column[own] for column in phrases[:-1]], weights[own], n_arcs, phrases[-1][arcs], weights[arcs])

    @classmethod
    def of_texts(cls, langs: pa.Array, texts: pa.Array, max_words: int) -> Transducer:
        words, text, follows = words_of(texts)
        lang, langs = ranked(langs)
        word, words = ranked(words)
        word, lang = word + 1, lang[text]
        columns: list[list[np.ndarray]] = [[] for _ in range(max_words + 1)]
        start = np.arange(len(word), dtype=np.int32)
        for size in range(1, max_words + 1):
            if size > 1:
                start = start[start + size <= len(word)]
                start = start[follows[start + size - 1]]
            columns[0].append(lang[start])
            for place in range(max_words):
                columns[place + 1].append(word[start + place] if place < size else np.zeros(len(start), np.int32))
        phrases = [np.concatenate(parts) for parts in columns]
        return cls.build(langs, words, phrases, np.ones(len(phrases[0]), np.int32))

    @classmethod
    def union(cls, parts: list[Transducer]) -> Transducer:
        """Weights of phrases that several have are summed."""
        lang, langs = ranked(pa.concat_arrays([part.langs for part in parts]))
        word, words = ranked(pa.concat_arrays([part.words for part in parts]))
        columns, weights, langs_before, words_before = [], [], 0, 0
        for part in parts:
            phrases, part_weights = part.phrases()
            places = np.append(0, word[words_before : words_before + len(part.words)] + 1)
            columns.append([lang[langs_before + phrases[0]], *(places[column] for column in phrases[1:])])
            weights.append(part_weights)
            langs_before, words_before = langs_before + len(part.langs), words_before + len(part.words)
        return cls.build(langs, words, [np.concatenate(column) for column in zip(*columns)], np.concatenate(weights))

    def phrases(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Each phrase as a language and words, and its count."""
        columns = [np.concatenate([column, np.repeat(column, self.n_arcs)]) for column in self.states]
        last = np.concatenate([np.zeros(len(self.weights), np.int32), self.labels])
        return [*columns, last], np.concatenate([self.weights, self.arc_weights])

    def cut(self, ranges: int) -> Iterator[tuple[int, Transducer]]:
        """The transducer in parts by the hashes of its states, each with the names that it needs."""
        hashed = [np.array([xxh64_intdigest(name) for name in names.to_pylist()], np.uint64) for names in (self.langs, self.words)]
        mixed = hashed[0][self.states[0]] if len(self.weights) else np.zeros(0, np.uint64)
        for column in self.states[1:]:
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.append(np.uint64(0), hashed[1])[column]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        place = ((mixed >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(place, kind="stable")
        arcs = np.argsort(np.repeat(place, self.n_arcs), kind="stable")
        bounds = np.flatnonzero(np.append(True, np.diff(place[order]) != 0)[: len(order)])
        arcs_before = np.append(0, np.cumsum(self.n_arcs[order]))
        for first, last in zip(bounds, np.append(bounds[1:], len(order))):
            states, own = order[first:last], arcs[arcs_before[first] : arcs_before[last]]
            langs, lang = np.unique(self.states[0][states], return_inverse=True)
            named = np.concatenate([[0], *(column[states] for column in self.states[1:]), self.labels[own]])
            words, named = np.unique(named, return_inverse=True)
            *columns, labels = np.split(named[1:], np.arange(1, len(self.states)) * len(states))
            yield int(place[states[0]]), Transducer(
                self.langs.take(pa.array(langs)), self.words.take(pa.array(words[1:] - 1)), [lang, *columns],
                self.weights[states], self.n_arcs[states], labels, self.arc_weights[own],
            )

    def to_row(self) -> dict:
        """As one row of ROW; words hold no newline."""
        numbers = [*self.states, self.weights, self.n_arcs]
        words = pc.binary_join(pa.ListArray.from_arrays([0, len(self.words)], self.words.cast(pa.binary())), b"\n")[0].as_py()
        return {
            "langs": self.langs.to_pylist(), "words": words, "states": np.array(numbers, np.int32).tobytes(),
            "arcs": np.array([self.labels, self.arc_weights], np.int32).tobytes(),
        }

    @classmethod
    def from_row(cls, langs: list[str], words: bytes, states: bytes, arcs: bytes, max_words: int) -> Transducer:
        *columns, weights, n_arcs = np.frombuffer(states, np.int32).reshape(max_words + 2, -1)
        labels, arc_weights = np.frombuffer(arcs, np.int32).reshape(2, -1)
        names = pc.split_pattern(pa.array([words], pa.large_binary()), b"\n").flatten()
        return cls(pa.array(langs, pa.string()), names, columns, weights, n_arcs, labels, arc_weights)


ROW = "range int, langs array<string>, words binary, states binary, arcs binary"


def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about BLOCK_BYTES of text; a longer text is a run of its own."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BLOCK_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def phrase_counts(docs: DataFrame, max_words: int = MAX_WORDS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Per language and phrase of up to ``max_words`` words: its ``count``, where that is ``least_count`` or more.

    A row without a phrase gives the number of words of a language, rare ones too;
    a language may have several such rows.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), whole_text().alias("text"))
    ranges = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES + 1

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                for place, part in Transducer.of_texts(block["lang"], block["text"], max_words).cut(ranges):
                    yield pa.RecordBatch.from_pylist([{"range": place, **part.to_row()}], schema)

    def united(parts: pa.Table) -> pa.Table:
        rows = zip(*(parts[name].to_pylist() for name in ("langs", "words", "states", "arcs")))
        whole = Transducer.union([Transducer.from_row(*row, max_words) for row in rows])
        (lang, *words), weights = whole.phrases()
        single = (words[0] > 0) & (np.sum(words, axis=0) == words[0])
        totals = np.bincount(lang[single], weights[single], len(whole.langs)).astype(np.int64)
        kept = weights >= least_count
        names = pa.concat_arrays([pa.array([None], whole.words.type), whole.words])
        columns = [names.take(pa.array(column[kept])) for column in words]
        phrases = pc.binary_join_element_wise(*columns, pa.scalar(b" ", whole.words.type), null_handling="skip")
        return pa.table({
            "lang": pa.concat_arrays([whole.langs.take(pa.array(lang[kept])), whole.langs]),
            "phrase": pa.concat_arrays([phrases.cast(pa.binary()).cast(pa.string()), pa.nulls(len(totals), pa.string())]),
            "n_words": np.append(np.sum([column[kept] > 0 for column in words], axis=0), 0 * totals).astype(np.int32),
            "count": np.append(weights[kept], totals),
        })

    schema = pa.schema({"range": pa.int32(), "langs": pa.list_(pa.string()), "words": pa.binary(), "states": pa.binary(), "arcs": pa.binary()})
    return texts.mapInArrow(shards, ROW).groupBy("range").applyInArrow(united, "lang string, phrase string, n_words int, count long")


def inner_phrases(phrase: Column, n_words: Column, max_words: int) -> Column:
    """The shorter phrases of two words or more within a phrase."""
    words = F.split(phrase, " ")
    inner = [
        F.when(n_words >= start + size, F.array_join(F.slice(words, start + 1, size), " "))
        for size in range(2, max_words) for start in range(max_words - size + 1)
    ]
    return F.array_remove(F.array_compact(F.array(*inner).cast("array<string>")), phrase)


def highest(scored: DataFrame, top: int) -> DataFrame:
    """The rows that may be among a language's best ``top``, so that few are left to be ranked.

    Scores fall into grades, eight for each doubling.  A grade is out if the better
    ones have enough rows.
    """
    grade = F.floor(8 * F.log2(F.col("score") + 1)).alias("grade")
    better = Window.partitionBy("lang").orderBy(F.desc("grade")).rowsBetween(Window.unboundedPreceding, -1)
    counts = scored.groupBy("lang", grade).agg(F.count("*").alias("n")).withColumn("above", F.coalesce(F.sum("n").over(better), F.lit(0)))
    graded = scored.withColumn("grade", grade)
    return graded.join(counts.filter(F.col("above") < top).select("lang", "grade"), ["lang", "grade"], "left_semi").drop("grade")


def collocations(docs: DataFrame, max_words: int = MAX_WORDS, least_count: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The best ``top`` phrases of each language in ``docs`` (text, lang).

    A phrase may be cut after any of its words.  With ``a`` the count of the phrase,
    ``l`` and ``r`` those of its parts, its score is the least 1000000 * a * a / (l * r)
    of any cut, rounded down.  ``n`` is the language's number of words.
    """
    counts = stored(phrase_counts(docs, max_words, least_count))
    phrases = counts.filter("n_words > 1").withColumnRenamed("count", "a")
    longer = phrases.select("lang", F.explode(inner_phrases(F.col("phrase"), F.col("n_words"), max_words)).alias("phrase"), "a")
    covered = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_phrases = phrases.join(covered, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a"))
    )
    cuts = open_phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")).select(
        "*", F.expr("substring_index(phrase, ' ', k)").alias("first")
    ).withColumn("rest", F.expr("substring(phrase, length(first) + 2)"))
    parts = counts.filter("n_words between 1 and " + str(max_words - 1))
    weighed = cuts.join(
        parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l")), ["lang", "first"]
    ).join(parts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r")), ["lang", "rest"])
    a, l, r = (F.col(name).cast("decimal(15,0)") for name in "alr")
    exact = weighed.withColumns({"product": 1_000_000 * a * a, "parts": l * r}).withColumn("score", F.expr("product div parts"))
    scored = exact.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = highest(stored(scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")), top).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    ).filter(F.col("rank") <= top)
    totals = counts.filter("n_words = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return collocations(read(spark, lake_dir, "documents"))

"""Text quality from a linear-chain conditional random field over a document's lines.

Each line is good or bad.  What speaks for either are the shares of kinds of
characters in the line, its length, its word lengths and repeated words, and the
same of the lines before and after it; a transition weight ties neighbours
together.  Forward-backward gives each line's chance of being good, and the mean
of these chances, weighted by the lines' lengths, is the document's quality.

The weights are fitted to labelled documents, whose lines take the document's
label.  Without labels of both kinds nothing tells good from bad, and every text
counts as good.  A null or empty text is one empty line.  Nothing but the text counts.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.tables import read, texts, whole_text

#: At most so many labelled documents are used to fit the weights.
TRAINING_DOCUMENTS = 4_000
#: Of a document longer than this, only a stretch of so many characters from its middle is used.
TRAINING_LENGTH = 50_000
STRETCH_LENGTH = 5_000
GOOD = 0.7
FIT_STEPS = 150

KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "sentence": b".,;:?'\"()-",
    "symbol": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "space": b" \t\r\x0b\x0c",
}
SHARES = np.array([0.004, 0.02, 0.05, 0.1, 0.2, 0.35, 0.6, 0.9])
WORD_LENGTHS = np.array([1.5, 2.5, 3.5, 4.5, 5.5, 7, 9, 12, 20, 40])
LINE_LENGTHS = 2.0 ** np.arange(1, 14)
TRAITS = len(KINDS) + 3
#: Values of a trait; the last stands for a line that isn't there.
VALUES = 16


def line_traits(batch: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each line in the batch its traits as small numbers and its length, and of each text its number of lines."""
    data = "\n".join(batch).encode("utf-8", "replace")
    codes = np.frombuffer(data, np.uint8)
    ends = np.append(np.flatnonzero(codes == 10), len(codes))
    starts = np.append(0, ends[:-1] + 1)
    lengths = ends - starts
    counts = {}
    for kind, members in KINDS.items():
        table = np.zeros(256, np.int32)
        table[list(members)] = 1
        running = np.append(0, np.cumsum(table[codes]))
        counts[kind] = running[ends] - running[starts]
    words = [line.split() for line in data.split(b"\n")]
    total = np.maximum([len(line) for line in words], 1)
    different = np.array([len(set(line)) for line in words])
    size = np.maximum(lengths, 1)
    traits = [np.digitize(counts[kind] / size, SHARES) for kind in KINDS]
    traits.append(np.digitize(lengths, LINE_LENGTHS))
    traits.append(np.digitize((lengths - counts["space"]) / total, WORD_LENGTHS))
    traits.append(np.digitize(1 - different / total, SHARES))
    return np.stack(traits, axis=1).astype(np.uint8), lengths, np.array([text.count("\n") + 1 for text in batch])


class Chains:
    """Lines of several documents, arranged so that all documents take each step along their lines at once."""

    def __init__(self, traits: np.ndarray, lines: np.ndarray):
        first = np.append(0, np.cumsum(lines)[:-1])
        missing = np.full((1, TRAITS), VALUES - 1, np.uint8)
        before = np.concatenate([missing, traits[:-1]])
        before[first] = VALUES - 1
        after = np.concatenate([traits[1:], missing])
        after[first + lines - 1] = VALUES - 1
        self.cells = np.concatenate([traits, before, after], axis=1) + VALUES * np.arange(3 * TRAITS)
        order = np.argsort(-lines, kind="stable")
        first, lengths = first[order], -lines[order]
        self.steps = [first[: np.searchsorted(lengths, -step)] + step for step in range(-lengths[0])]

    def run(self, weights: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log odds of good over bad from the lines up to each one, from those after it, and from the line itself."""
        own = weights[self.cells].sum(axis=1)
        ahead, behind = own.copy(), np.zeros_like(own)
        for last, now in zip(self.steps, self.steps[1:]):
            odds = ahead[last[: len(now)]]
            ahead[now] += np.logaddexp(ties[0, 1], odds + ties[1, 1]) - np.logaddexp(ties[0, 0], odds + ties[1, 0])
        for now, following in zip(self.steps[-2::-1], self.steps[:0:-1]):
            odds = own[following] + behind[following]
            behind[now[: len(following)]] = np.logaddexp(ties[1, 0], odds + ties[1, 1]) - np.logaddexp(
                ties[0, 0], odds + ties[0, 1]
            )
        return ahead, behind, own


def chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -60, 60)))


def fit(traits: np.ndarray, lines: np.ndarray, labels: np.ndarray, steps: int = FIT_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ties that make the labels likeliest, by gradient ascent with a small penalty on size."""
    chains, good = Chains(traits, lines), np.repeat(labels, lines).astype(float)
    inside = np.ones(len(good), bool)
    inside[np.cumsum(lines) - 1] = False
    left = np.flatnonzero(inside)
    size = 3 * TRAITS * VALUES
    parameters, mean, square = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for step in range(1, steps + 1):
        weights, ties = parameters[:size], parameters[size:].reshape(2, 2)
        ahead, behind, own = chains.run(weights, ties)
        wrong = good - chance(ahead + behind)
        slope = np.bincount(chains.cells.ravel(), np.repeat(wrong, 3 * TRAITS), size)
        odds = own[left + 1] + behind[left + 1]
        pairs = np.stack([ties[i, j] + i * ahead[left] + j * odds for i in (0, 1) for j in (0, 1)])
        pairs = np.exp(pairs - pairs.max(axis=0, initial=-np.inf))
        expected = (pairs / pairs.sum(axis=0)).sum(axis=1)
        seen = np.array([(good[left] == 0).sum(), 0, 0, (good[left] == 1).sum()])
        slope = np.append(slope, seen - expected) / len(lines) - 0.001 * parameters
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        parameters = parameters + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return parameters[:size], parameters[size:].reshape(2, 2)


def score_texts(batch: list[str], weights: np.ndarray, ties: np.ndarray) -> np.ndarray:
    """The quality of each text, from 0 to 1."""
    traits, lengths, lines = line_traits(batch)
    ahead, behind, _ = Chains(traits, lines).run(weights, ties)
    first, share = np.append(0, np.cumsum(lines)[:-1]), lengths + 1
    return np.add.reduceat(share * chance(ahead + behind), first) / np.add.reduceat(share, first)


def remainder(doc_id: Column, divisor: int) -> Column:
    """The CRC-32 of the id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % divisor


def labelled_sample_ids(labels: DataFrame, label: str, documents: int) -> DataFrame:
    """Ids and labels of at most ``documents`` labelled documents, chosen by a hash of their ids."""
    return (
        labels.filter(F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(documents)
    )


def one_per_id(sample: DataFrame) -> DataFrame:
    """One row of ``sample`` for each doc_id, chosen by a hash of its text, in the order of the ids."""
    others = [F.any_value(name).alias(name) for name in sample.columns if name not in ("doc_id", "text")]
    return sample.groupBy("doc_id").agg(F.min_by("text", F.xxhash64("text")).alias("text"), *others).orderBy("doc_id")


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Weights fitted to those ``labels`` (doc_id, quality) that ``docs`` has texts for.

    Unless there are good and bad ones among them, the weights find every text good.
    """
    present = labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = F.broadcast(labelled_sample_ids(present, "quality", TRAINING_DOCUMENTS))
    middle = F.substring(whole_text(), (F.length("text") / 2).cast("int"), F.lit(STRETCH_LENGTH))
    text = F.when(F.length("text") > TRAINING_LENGTH, middle).otherwise(whole_text())
    sample = one_per_id(docs.select("doc_id", text.alias("text")).join(chosen, "doc_id")).toPandas()
    if sample["label"].nunique() < 2:
        warnings.warn("No labels of both good and bad documents: every text counts as good", stacklevel=2)
        return np.full(3 * TRAITS * VALUES, 60 / (3 * TRAITS)), np.zeros((2, 2))
    traits, _, lines = line_traits(sample["text"].tolist())
    return fit(traits, lines, sample["label"].to_numpy())


def quality(text: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """The quality of each text under a fitted model."""

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [score_texts(part, *model) for part in texts(batch)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return scores(text)


def held_out(docs_id: Column) -> Column:
    """Whether a document's label is kept from the fit, which a quarter of the labels are."""
    return remainder(docs_id, 4) == 2


def keep_good(docs: DataFrame, labels: DataFrame, least: float = GOOD) -> DataFrame:
    """``docs`` without the rows whose quality is below ``least``."""
    model = train(docs, labels.filter(~held_out(F.col("doc_id"))))
    return docs.filter(quality(whole_text(), model) >= least)


def line_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The quality of every document; labels are learnt from three quarters of the documents only."""
    docs, unseen = read(spark, lake_dir, "documents"), held_out(F.col("doc_id"))
    model = train(docs, read(spark, lake_dir, "labels").filter(~unseen))
    return docs.select("doc_id", unseen.alias("held_out"), quality(whole_text(), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD).cast("int")
    )

"""Toxic clauses, found by a weighted finite-state pattern grammar.

Five transducers read a text's words and write what they are: insults, threats,
targets, negations and reported speech.  Insults and threats are known by whole
words or by stems, which an automaton finds in one pass.  Besides the words
listed here, the words and stems that set toxic documents apart are learnt from
labels, in whatever language.  A clause automaton composes the five: it runs over
a clause's words and adds up weights, so an insult counts more if aimed at
someone, less if reported and hardly if negated, and a threat counts only with a
target.  A document's score follows from the weight of its matched clauses, that of
the heaviest, and its number of words, in a proportion learnt from the same labels.

Clauses end at punctuation and line breaks.  Null and empty texts score 0, like
any text without a matching clause.  Whole texts are scored, of any length, and
repeated rows each; texts of over TRAINING_LENGTH characters only don't teach.
Nothing but the text counts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.quality import labelled_sample_ids, one_per_id, remainder
from quaylake.llm.tables import read, stored, texts, whole_text

TOXIC = 0.7
#: At most so many labelled documents, none longer than so many characters, are used to learn.
TRAINING_DOCUMENTS = 6_000
TRAINING_LENGTH = 50_000
STEM_LENGTHS = range(3, 11)
#: How much likelier than by chance a stem's toxic documents must be, as a logarithm; among a
#: million stems this leaves about one by chance.
EVIDENCE = 14.0
HEAVIEST = 6.0

# The words of each class in English, French, German and Spanish.
INSULTS = {
    "idiot": 4.0, "moron": 4.0, "scum": 4.0, "imbecile": 4.0, "stupid": 3.5, "pathetic": 3.5, "worthless": 3.5,
    "disgusting": 3.5, "loser": 3.5, "trash": 3.5, "clown": 3.5,
    "idiote": 4.0, "imbécile": 4.0, "crétin": 4.0, "connard": 4.0, "abruti": 4.0, "minable": 3.5, "ordure": 3.5,
    "trottel": 4.0, "depp": 4.0, "schwachkopf": 4.0, "abschaum": 4.0, "dumm": 3.5, "erbärmlich": 3.5, "wertlos": 3.5,
    "idiota": 4.0, "imbécil": 4.0, "estúpido": 4.0, "estúpida": 4.0, "escoria": 4.0, "patético": 3.5, "basura": 3.5,
}
THREATS = {
    "kill": 4.5, "murder": 4.5, "strangle": 4.5, "hurt": 3.5, "destroy": 3.0,
    "tuer": 4.5, "tuerai": 4.5, "étrangler": 4.5, "frapper": 3.5, "détruire": 3.0,
    "töten": 4.5, "umbringen": 4.5, "erwürgen": 4.5, "verprügeln": 3.5, "zerstören": 3.0,
    "matar": 4.5, "mataré": 4.5, "estrangular": 4.5, "golpear": 3.5, "destruir": 3.0,
}
TARGETS = {
    "you", "your", "you're", "u", "he", "she", "they", "him", "her", "them", "everyone",
    "tu", "toi", "te", "vous", "t'es", "il", "elle", "ils", "elles", "lui", "leur",
    "du", "dich", "dir", "ihr", "euch", "er", "sie", "ihn", "ihm", "ihnen",
    "tú", "eres", "ti", "vosotros", "usted", "ustedes", "él", "ella", "ellos", "ellas",
}
NEGATIONS = {
    "not", "never", "no", "isn't", "aren't", "wasn't", "don't", "won't",
    "pas", "jamais", "aucun", "aucune", "nicht", "nie", "niemals", "kein", "keine", "keinen", "nunca", "jamás", "ningún", "ninguna",
}
REPORTS = {
    "said", "says", "called", "quoted", "wrote", "claimed", "alleged", "reported",
    "dit", "disait", "appelé", "écrit", "prétendu", "sagte", "sagt", "nannte", "schrieb", "behauptete",
    "dijo", "dice", "llamó", "escribió", "afirmó",
}

#: What an insult adds to its own weight after the words before it in the clause.
INSULT_AFTER = {"plain": 0.0, "aimed": 1.0, "negated": -4.0, "reported": -2.0}
#: A negation reaches over so many words.
NEGATION_REACH = 3
#: A stem that ends so is a whole word; others stand for all longer words that begin with them.
WHOLE = "$"

CLAUSE = re.compile(r"[^.,;:!?\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


class Model(NamedTuple):
    """Insults with their weights; what all clauses, the heaviest one, the number of words and none of these add to the log odds."""

    insults: tuple[tuple[str, float], ...] = tuple((f"{word}{WHOLE}", weight) for word, weight in INSULTS.items())
    weight: float = 3.0
    heaviest: float = 0.0
    words: float = -0.5
    base: float = -2.5


class Grammar:
    """The word transducers and the clause automaton for one set of insults."""

    def __init__(self, insults: tuple[tuple[str, float], ...]):
        self.stems = ahocorasick.Automaton()
        threats = [(f"{word}{WHOLE}", weight) for word, weight in THREATS.items()]
        readings: dict[str, list] = {}
        for kind, stems in (("insult", insults), ("threat", threats)):
            for stem, weight in stems:
                readings.setdefault(stem.rstrip(WHOLE), []).append((stem.endswith(WHOLE), kind, weight))
        for word, options in readings.items():
            self.stems.add_word(word, (len(word), options))
        self.stems.make_automaton()

    def marked(self, text: str) -> dict[int, tuple[str, float]]:
        """Where insults and threats begin, and what they are; the heaviest reading of a word counts."""
        found: dict[int, tuple[str, float]] = {}
        for end, (length, options) in self.stems.iter(text):
            start = end - length + 1
            if start and text[start - 1].isalpha():
                continue
            ends_here = not text[end + 1 : end + 2].isalpha()
            for whole, kind, weight in options:
                if whole == ends_here and weight > found.get(start, ("", 0.0))[1]:
                    found[start] = (kind, weight)
        return found

    def clause(self, text: str, begin: int, end: int, marked: dict[int, tuple[str, float]]) -> float:
        """The weight of the clause's best reading."""
        total, threat, aimed, reported, negated = 0.0, 0.0, False, False, 0
        for word in WORD.finditer(text, begin, end):
            kind, weight = marked.get(word.start(), ("", 0.0))
            if kind == "insult":
                state = "negated" if negated else "reported" if reported else "aimed" if aimed else "plain"
                total += max(0.0, weight + INSULT_AFTER[state])
            elif kind == "threat" and not negated:
                threat = max(threat, weight + (INSULT_AFTER["reported"] if reported else 0.0))
            aimed |= word[0] in TARGETS
            reported |= word[0] in REPORTS
            negated = NEGATION_REACH if word[0] in NEGATIONS else max(0, negated - 1)
        return total + (threat if aimed else 0.0)

    def weigh(self, text: str) -> tuple[float, float, int]:
        """The weight of all matched clauses and of the heaviest, and the number of words."""
        text = text.lower()
        marked = self.marked(text)
        total, heaviest, places = 0.0, 0.0, iter([*sorted(marked), len(text)])
        place = next(places)
        for clause in CLAUSE.finditer(text) if marked else ():
            if place < clause.end():
                weight = self.clause(text, *clause.span(), marked)
                total, heaviest = total + weight, max(heaviest, weight)
                while place < clause.end():
                    place = next(places)
        return total, heaviest, len(text.split())


@lru_cache(maxsize=2)
def grammar(insults: tuple[tuple[str, float], ...]) -> Grammar:
    return Grammar(insults)


def clause_weights(text: Column, insults: tuple[tuple[str, float], ...]) -> Column:
    """What ``Grammar.weigh`` says of each text, as a struct."""

    @F.arrow_udf("struct<weight double, heaviest double, words int>")
    def weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = grammar(insults)
        for batch in batches:
            found = [own.weigh(text) for part in texts(batch) for text in part]
            kinds = {"weight": pa.float64(), "heaviest": pa.float64(), "words": pa.int32()}
            columns = [pa.array([row[place] for row in found], kind) for place, kind in enumerate(kinds.values())]
            yield pa.StructArray.from_arrays(columns, list(kinds))

    return weights(text)


def beginnings(length: int) -> Column:
    """The first letters of all longer words in the column ``words``."""
    longer = F.filter("words", lambda word: F.length(word) > length)
    return F.transform(longer, lambda word: F.substring(word, 1, length))


def learn_insults(sample: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Words and stems that set the toxic documents of ``sample`` (label, text) apart, with their log odds.

    Of stems that begin alike, the one with most evidence stays.
    """
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda word: word != "")
    stems = map(beginnings, STEM_LENGTHS)
    whole = F.transform("words", lambda word: F.concat(word, F.lit(WHOLE)))
    share, prior = F.col("toxic") / F.col("n"), toxic / (toxic + clean)
    evidence = F.col("toxic") * F.log(share / prior) + F.when(
        share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - prior))
    ).otherwise(0)
    telling = (
        sample.select("label", words.alias("words"))
        .select("label", F.explode(F.array_distinct(F.concat(whole, *stems))).alias("stem"))
        .groupBy("stem")
        .agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
        .filter((F.col("toxic") > 0) & (share > prior))
        .withColumn("evidence", evidence)
        .filter(F.col("evidence") >= EVIDENCE)
    )
    found: dict[str, float] = {}
    for row in sorted(telling.collect(), key=lambda row: (-row.evidence, -len(row.stem), row.stem)):
        start = row.stem.rstrip(WHOLE)
        if not any(start.startswith(other.rstrip(WHOLE)) or other.startswith(start) for other in found):
            odds = (row.toxic + 0.5) / (toxic + 1) * (clean + 1) / (row.n - row.toxic + 0.5)
            found[row.stem] = round(min(math.log(odds), HEAVIEST), 3)
    return found


def fit_odds(traits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty on size."""
    traits = np.column_stack([traits, np.ones(len(traits))])
    odds, penalty = np.zeros(traits.shape[1]), 0.01 * np.eye(traits.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(traits @ odds, -30, 30)))
        curve = (traits * (chance * (1 - chance))[:, None]).T @ traits + penalty
        odds += np.linalg.solve(curve, traits.T @ (labels - chance) - penalty @ odds)
    return odds


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model learnt from ``labels`` (doc_id, toxic) of texts that are there; with one kind only, the listed words alone.

    Of rows that repeat an id, one counts.
    """
    short = docs.select("doc_id", "text").filter(F.length("text") <= TRAINING_LENGTH)
    present = labels.join(short.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = F.broadcast(labelled_sample_ids(present, "toxic", TRAINING_DOCUMENTS))
    sample = stored(one_per_id(short.join(chosen, "doc_id")).select("label", "text"))
    sizes = dict(sample.groupBy("label").count().collect())
    if not sizes.get(1) or not sizes.get(0):
        return Model()
    insults = tuple({**dict(Model().insults), **learn_insults(sample, sizes[1], sizes[0])}.items())
    weighed = sample.select("label", clause_weights(F.col("text"), insults).alias("found")).select("label", "found.*").toPandas()
    traits = np.column_stack([np.log1p(weighed["weight"]), weighed["heaviest"], np.log1p(weighed["words"])])
    odds = fit_odds(traits, weighed["label"].to_numpy(float))
    return Model(insults, *map(float, odds))


def toxicity(text: Column, model: Model) -> Column:
    """How likely each text is toxic, from 0 to 1."""
    found = clause_weights(text, model.insults)
    odds = (
        model.weight * F.log1p(found["weight"]) + model.heaviest * found["heaviest"] + model.words * F.log1p(found["words"]) + model.base
    )
    return F.when(found["weight"] > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0)


def toxic_clauses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The toxicity of every document; labels are learnt from two thirds of the documents only."""
    docs, held_out = read(spark, lake_dir, "documents"), remainder(F.col("doc_id"), 3) == 1
    model = train(docs, read(spark, lake_dir, "labels").filter(~held_out))
    score = toxicity(whole_text(), model)
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int")
    )

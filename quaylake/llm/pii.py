"""Personal data in texts: fixed patterns, and a semi-Markov model of whole spans.

Fixed patterns find e-mail addresses, IP addresses, card and telephone numbers.
A semi-Markov conditional random field finds more of these kinds, and secrets such
as access tokens and passwords, which no pattern covers.  It scores whole candidate
spans, of one or more neighbouring pieces of text that hold a digit or an @, by what
the span looks like as a whole and by the word before it, and dynamic programming
picks boundaries and kinds together.

It learns from spans that the fixed patterns find, so it also knows those that miss
one of a pattern's demands but otherwise look alike.  Secrets it learns from values
that a text assigns to a name like ``token``; it then knows them by their looks
under other names too.  A span of the model never replaces or overlaps one of a
pattern, and it must be clearly likelier than none.

Positions count code points from 0, ends exclusive.  Null and empty texts have no
spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.quality import one_per_id
from quaylake.llm.tables import read, texts, whole_text

KINDS = ("email", "ip", "card", "phone")
#: What the model tells apart; the last stands for no personal data.
LABELS = (*KINDS, "secret", "none")
SECRET, NONE = LABELS.index("secret"), LABELS.index("none")

#: At most so many documents with digits or an @, none longer than so many characters, are used to fit the model.
TRAINING_DOCUMENTS = 3_000
TRAINING_LENGTH = 50_000
#: The longest numbers have so many digits, and each may be a piece of its own.
MOST_DIGITS = 19
#: The longest e-mail addresses have so many characters.
MOST_LENGTH = 320
#: Candidates of a text that are scored at once.
SCORED_AT_ONCE = 10_000
#: How much likelier than none a span of the model must be, as a logarithm.
MARGIN = 2.0

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A value that a text assigns to a name for secrets; those with letters and digits teach the model.
ASSIGNED = re.compile(
    r"""\b(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|access[_-]?key)["']?[ ]{0,3}[:=][ ]{0,3}["']?([^\s"']{8,200})""", re.IGNORECASE
)
#: A piece between white space that holds a digit or an @.
ATOM = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
AROUND = "\"'()[]{}<>.,;:!?*#%$&|=/"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    twice = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(number // 10 + number % 10 for number in twice)) % 10 == 0


def is_card(text: str) -> bool:
    return 14 <= len(digits := digits_of(text)) <= 19 and passes_luhn(digits)


def is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def emails(text: str) -> Iterator[Span]:
    """Each @ with the longest local part before it that no address has taken, and a domain behind it."""
    taken, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            taken = domain.end()
            yield Span(start, 0, taken)
        at = text.find("@", max(at + 1, taken))


def pattern_spans(text: str) -> list[Span]:
    """All spans of the fixed patterns, by start and kind; matches that fail a check are not tried again."""
    found = list(emails(text))
    found += [Span(m.start(), 1, m.end()) for m in IP.finditer(text) if is_ip(m[0])]
    found += [Span(m.start(), 2, m.end()) for m in CARD.finditer(text) if is_card(m[0])]
    found += [Span(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def assigned_secrets(text: str) -> Iterator[Span]:
    for match in ASSIGNED.finditer(text):
        value = match[1]
        start = match.start(1) + len(value) - len(value.lstrip(AROUND))
        value = value.strip(AROUND)
        if any(map(str.isdigit, value)) and any(map(str.isalpha, value)):
            yield Span(start, SECRET, start + len(value))


class Region(NamedTuple):
    """Neighbouring atoms, with each candidate span: first and last atom, start, end and traits."""

    atoms: int
    candidates: list[tuple[int, int, int, int, list[int]]]


#: Traits of the looks of a span, then one for each group of words before it.
LOOKS, WORD_GROUPS = 40, 64
TRAITS = LOOKS + WORD_GROUPS
LAST_WORD = re.compile(r"(\w+)\W*$")
MIXED = re.compile("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])")
HEXADECIMAL = re.compile("[0-9A-Fa-f]+")


def word_before(text: str, start: int) -> int:
    """The trait of the last word in the few characters before a place."""
    word = LAST_WORD.search(text[max(start - 24, 0) : start])
    return LOOKS + (crc32(word[1].lower().encode()) % WORD_GROUPS if word else 0)


def span_traits(text: str, atoms: int, before: int) -> list[int]:
    """What a whole span looks like and stands behind, as the places of ones in a vector."""
    digits, dots = digits_of(text), text.count(".")
    traits = [0, 1 + min(atoms, 4), 6 + int(np.searchsorted([1, 4, 8, 10, 14, 16, 20], len(digits), "right")), 14 + min(dots, 4)]
    name, at, host = text.partition("@")
    checks = (
        at, at and name and "." in host, text[0] == "+", any(map(str.isalpha, text)), is_card(text),
        IP.fullmatch(text) and is_ip(text), " " in text, "-" in text, "(" in text,
    )
    changes = len(MIXED.findall(text)) if checks[3] else 0
    traits += [28 + int(np.searchsorted([1, 3, 8], changes, "right")), 32 + int(np.searchsorted([8, 16, 32], len(text), "right"))]
    if checks[3] and HEXADECIMAL.fullmatch(text):
        traits.append(36)
    return traits + [before] + [19 + place for place, check in enumerate(checks) if check]


def runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Starts and ends of atoms, in runs that one white-space character parts."""
    run: list[tuple[int, int]] = []
    for atom in ATOM.finditer(text):
        if run and atom.start() != run[-1][1] + 1:
            yield run
            run = []
        run.append(atom.span())
    if run:
        yield run


def candidates(text: str, atoms: list[tuple[int, int]]) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """All spans of a run that can be personal data, and each single atom."""
    digits = [len(digits_of(text[start:end])) for start, end in atoms]
    for first in range(len(atoms)):
        held, before = 0, word_before(text, atoms[first][0])
        for last in range(first, min(first + MOST_DIGITS, len(atoms))):
            start, end = atoms[first][0], atoms[last][1]
            held += digits[last]
            if end - start > MOST_LENGTH or (first != last and held > MOST_DIGITS):
                if first == last:
                    yield first, last, start, end, [0]
                break
            inner = text[start:end]
            start += len(inner) - len(inner.lstrip(AROUND))
            inner = inner.strip(AROUND)
            yield first, last, start, start + len(inner), span_traits(inner, last - first + 1, before) if inner else [0]


def kind_scores(found: list[Region], weights: np.ndarray) -> np.ndarray:
    """A row for each candidate of the regions, with its score as each kind; only single atoms may be none."""
    traits = np.zeros((sum(len(r.candidates) for r in found), TRAITS))
    candidates = [candidate for r in found for candidate in r.candidates]
    for row, (*_, ones) in enumerate(candidates):
        traits[row, ones] = 1
    scores = traits @ weights.T
    scores[[first != last for first, last, *_ in candidates], NONE] = -np.inf
    return scores


def marginals(one: Region, scores: np.ndarray) -> np.ndarray:
    """The chance of each candidate and kind, over all ways to cut the region into spans."""
    whole = np.logaddexp.reduce(scores, axis=1)
    ahead, behind = np.full(one.atoms + 1, -np.inf), np.full(one.atoms + 1, -np.inf)
    ahead[0] = behind[-1] = 0.0
    for (first, last, *_), score in zip(one.candidates, whole):
        ahead[last + 1] = np.logaddexp(ahead[last + 1], ahead[first] + score)
    for (first, last, *_), score in zip(one.candidates[::-1], whole[::-1]):
        behind[first] = np.logaddexp(behind[first], score + behind[last + 1])
    outside = np.array([ahead[first] + behind[last + 1] for first, last, *_ in one.candidates]) - ahead[-1]
    return np.exp(scores + outside[:, None])


def fit(batch: list[str], steps: int = 60) -> np.ndarray:
    """Weights under which the spans of the fixed patterns and assigned secrets are likeliest."""
    found, wanted = [], []
    for text in batch:
        known = {(span.start, span.end): span.kind for span in (*assigned_secrets(text), *pattern_spans(text))}
        inside = np.zeros(len(text), bool)
        for start, end in known:
            inside[start:end] = True
        for atoms in runs(text):
            one = Region(len(atoms), list(candidates(text, atoms)))
            covered = {
                atom: (place, known[start, end])
                for place, (first, last, start, end, _) in enumerate(one.candidates)
                if (start, end) in known
                for atom in range(first, last + 1)
            }
            # Pieces of a span that is no candidate are neither that span nor none.
            if any(place not in covered and inside[start:end].any() for place, (start, end) in enumerate(atoms)):
                continue
            cells = np.zeros((len(one.candidates), NONE + 1))
            for place, (first, last, *_) in enumerate(one.candidates):
                if covered.get(first, (None,))[0] == place:
                    cells[place, covered[first][1]] = 1
                elif first == last and first not in covered:
                    cells[place, NONE] = 1
            found.append(one)
            wanted.append(cells)
    weights, speed = np.zeros((NONE + 1, TRAITS)), np.zeros((NONE + 1, TRAITS))
    if not found:
        return weights
    traits = np.zeros((sum(map(len, wanted)), TRAITS))
    for row, (*_, ones) in enumerate(candidate for one in found for candidate in one.candidates):
        traits[row, ones] = 1
    ends = np.cumsum([len(one.candidates) for one in found])[:-1]
    for _ in range(steps):
        scores = np.split(kind_scores(found, weights), ends)
        missing = np.concatenate(wanted) - np.concatenate([marginals(one, own) for one, own in zip(found, scores)])
        slope = missing.T @ traits / len(found) - 0.001 * weights
        speed += slope**2
        weights = weights + 0.5 * slope / np.sqrt(speed + 1e-8)
    return weights


def model_spans(text: str, weights: np.ndarray, taken: list[Span]) -> list[Span]:
    """The best cut of each region into spans, without those that overlap ``taken``."""
    spans, place = [], 0
    for atoms in runs(text):
        best: list[tuple[float, tuple | None]] = [(0.0, None)] + [(-np.inf, None)] * len(atoms)
        options = candidates(text, atoms)
        while part := list(islice(options, SCORED_AT_ONCE)):
            scores = kind_scores([Region(len(atoms), part)], weights)
            scores[:, :NONE] -= MARGIN
            kinds, highest = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist()
            for (first, last, start, end, _), kind, score in zip(part, kinds, highest):
                if best[first][0] + score > best[last + 1][0]:
                    best[last + 1] = (best[first][0] + score, (first, Span(start, kind, end)))
        at, cut = len(atoms), []
        while at:
            at, span = best[at][1]
            cut.append(span)
        for span in reversed(cut):
            while place < len(taken) and taken[place].end <= span.start:
                place += 1
            free = all(other.start >= span.end or other.end <= span.start for other in taken[max(place - 4, 0) : place + 4])
            if span.kind != NONE and free:
                spans.append(span)
    return spans


def written(spans: list[Span]) -> str:
    return ",".join(f"{LABELS[span.kind]}:{span.start}:{span.end}" for span in spans)


def find_spans(text: Column, weights: np.ndarray) -> Column:
    """The spans of the fixed patterns and all spans of each text, written as kind:start:end."""

    @F.arrow_udf("struct<base string, spans string>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            base, full = [], []
            for part in texts(batch):
                for text in part:
                    known = pattern_spans(text)
                    base.append(written(known))
                    full.append(written(sorted(known + model_spans(text, weights, known))))
            yield pa.StructArray.from_arrays([pa.array(base, pa.string()), pa.array(full, pa.string())], ["base", "spans"])

    return spans(text)


def train(docs: DataFrame) -> np.ndarray:
    """Weights fitted to documents with digits or an @, chosen by a hash of their ids."""
    telling = docs.filter(F.col("text").rlike("[0-9@]") & (F.length("text") <= TRAINING_LENGTH))
    chosen = telling.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = one_per_id(telling.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toPandas()
    return fit(sample["text"].tolist())


def personal_data(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The personal data of every document; the counts are those of the fixed patterns."""
    docs = read(spark, lake_dir, "documents")
    found = docs.select("doc_id", find_spans(whole_text(), train(docs)).alias("found"))
    counts = [F.regexp_count("found.base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("found.base", 256).alias("base_sha256"), "found.spans")

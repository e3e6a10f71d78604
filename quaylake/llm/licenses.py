"""Licences named or quoted in texts, matched with template markup.

A template is a licence's wording with two kinds of markup: ``[words]`` may be
left out, and ``<n>`` stands for up to n words of any kind, such as a holder's
name.  It is compiled into an automaton over words, and a text has the licence if
somewhere all other wording follows exactly.  Besides, short phrases name a
licence wherever their words stand in a row.

Words are runs of ASCII digits, ASCII letters, lower-cased, and characters
outside ASCII; punctuation and line breaks don't count.  Null and empty texts
have no words and no licences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaylake.llm.tables import read, texts, whole_text

#: Phrases that name a licence by themselves.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

WARRANTY = """
 the software is provided as is without warranty of any kind express or implied including but not limited to the
 warranties of merchantability fitness for a particular purpose and noninfringement in no event shall <12> be liable
 for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in
 connection with the software or the use or other dealings in the software
"""
REDISTRIBUTION = """
 redistribution and use in source and binary forms with or without modification are permitted provided that the
 following conditions are met [1] redistributions of source code must retain the above copyright notice this list of
 conditions and the following disclaimer [2] redistributions in binary form must reproduce the above copyright notice
 this list of conditions and the following disclaimer in the documentation and or other materials provided with the
 distribution
"""

#: Licence texts and notices, with the label each one earns.
TEMPLATES = {
    "mit-text": f"""
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files the software to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice [including the next paragraph] shall be included in all copies or substantial
        portions of the software {WARRANTY}""",
    "isc-text": """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd-2-text": f"{REDISTRIBUTION} this software is provided by <12> as is and any express or implied warranties",
    "bsd-3-text": f"""{REDISTRIBUTION} [3] neither the name of <12> nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission""",
    "mit-notice": "[released] under the mit license",
    "apache-2.0": "licensed under the apache license [version] 2 0",
    "gpl-2.0": "gnu general public license [as published by the free software foundation] [either] version 2",
    "gpl-3.0": "gnu general public license [as published by the free software foundation] [either] version 3",
    "cc-by-4.0": "[licensed] under [a] [the] [creative commons] cc by 4 0",
    "cc-by-nc-4.0": "[licensed] under [a] [the] [creative commons] cc by nc 4 0",
    "cc-by-sa-4.0": "[licensed] under [a] [the] [creative commons] cc by sa 4 0",
}

#: What no word holds becomes a blank; A-Z become a-z.
WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


class Automaton(NamedTuple):
    """States of a template in order: each takes one word, None any word, and may be passed over to later ones."""

    words: list[bytes | None]
    passes: list[tuple[int, ...]]

    def end(self, text: list[bytes], start: int) -> int | None:
        """Where the first match that begins at ``start`` ends."""
        states = self.reach({0})
        for place in range(start, len(text)):
            if len(self.words) in states:
                return place
            states = self.reach({s + 1 for s in states if self.words[s] is None or self.words[s] == text[place]})
            if not states:
                return None
        return len(text) if len(self.words) in states else None

    def reach(self, states: set[int]) -> set[int]:
        """These states and all that may be reached from them without a word."""
        waiting = list(states)
        while waiting:
            for state in self.passes[waiting.pop()]:
                if state not in states:
                    states.add(state)
                    waiting.append(state)
        return states


def compile_template(template: str) -> Automaton:
    words: list[bytes | None] = []
    passes: dict[int, list[int]] = {}
    opened: list[int] = []
    for mark in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", template):
        if mark == "[":
            opened.append(len(words))
        elif mark == "]":
            passes.setdefault(opened.pop(), []).append(len(words))
        elif mark[0] == "<":
            first, most = len(words), int(mark[1:-1])
            words += [None] * most
            for state in range(first, first + most):
                passes.setdefault(state, []).append(first + most)
        else:
            words.append(mark.encode())
    return Automaton(words, [tuple(passes.get(state, ())) for state in range(len(words) + 1)])


@cache
def automata() -> list[tuple[str, bytes, Automaton]]:
    """Label, a run of mandatory words to look for, and automaton of each template."""
    found = []
    for label, template in TEMPLATES.items():
        runs = [" ".join(run.split()) for run in re.split(r"\[[^\]]*\]|<\d+>", template)]
        found.append((label, f" {max(runs, key=len)} ".encode(), compile_template(template)))
    return found


def places(text: bytes, phrase: bytes) -> list[int]:
    """The words at which ``phrase`` begins; both are words with one blank around each."""
    found, at, word, counted = [], text.find(phrase), 0, 0
    while at >= 0:
        word, counted = word + text.count(b" ", counted, at), at
        found.append(word)
        at = text.find(phrase, at + 1)
    return found


class Scan(NamedTuple):
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float


def scan_text(text: str) -> Scan:
    """What a text says about licences; exact wording scores 1, a phrase alone one half."""
    words = text.encode("utf-8", "replace").translate(WORD_BYTES).split()
    joined = b" %b " % b" ".join(words)
    named = {label: places(joined, f" {phrase} ".encode()) for phrase, label in PHRASES.items()}
    starts = sorted(start for found in named.values() for start in found)
    base = {label for label, found in named.items() if found}
    exact = set()
    for label, run, automaton in automata():
        if run in joined and any(
            automaton.end(words, start) is not None for start in beginnings(joined, words, automaton)
        ):
            exact.add(label)
    return Scan(
        len(words), len(starts), starts[0] if starts else None, starts[-1] if starts else None,
        ",".join(sorted(base)), ",".join(sorted(base | exact)), 1.0 if exact else 0.5 if base else 0.0,
    )


def beginnings(joined: bytes, words: list[bytes], automaton: Automaton) -> list[int]:
    """Where a match may begin: at any word that the automaton takes first."""
    first = {automaton.words[state] for state in automaton.reach({0})}
    return [start for word in first for start in places(joined, b" %b " % word)]


RESULT = (
    "struct<n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double>"
)


def scan(text: Column) -> Column:
    """What each text says about licences, as a struct with the fields of ``Scan``."""

    @F.arrow_udf(RESULT)
    def scans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            found = [scan_text(text) for part in texts(batch) for text in part]
            columns = [pa.array([row[place] for row in found], kind) for place, kind in enumerate(kinds)]
            yield pa.StructArray.from_arrays(columns, list(Scan._fields))

    return scans(text)


def license_scan(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return read(spark, lake_dir, "documents").select("doc_id", scan(whole_text()).alias("found")).select("doc_id", "found.*")

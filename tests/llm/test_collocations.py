"""Phrases, counts and scores against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from quaylake.llm import collocations as c


def plain_counts(rows):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = (text or "").translate({n: n + 32 for n in range(65, 91)})
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(found[i:] for i in range(size))))
    return counts, words


def plain_collocations(rows, top):
    counts, words = plain_counts(rows)
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < 10:
                continue
            if any(100 * b >= 50 * a for other, b in f.items() if b >= 10 and len(other) > len(phrase)
                   and phrase in (other[:-1], other[1:])):
                continue
            score, _, l, r = min((1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, words[lang], -score


@pytest.fixture(scope="module")
def rows():
    """Few words, so that phrases repeat; odd texts and languages among them."""
    some = random.Random(5)
    names = ["a", "B", "c", "é", "É", "of", "The", "x y", "𝄞", "-", "it's"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", "\n", ".", " ? "]
    texts = ["".join(some.choice(names[: some.choice([3, 11])]) + some.choice(gaps) for _ in range(some.choice([1, 5, 60]))) for _ in range(400)]
    texts += [None, "", " ", "..", "new york city " * 5000] + ["same text here"] * 12
    return [(text, some.choice(["en", "fr", None, "a\nb"])) for text in texts]


@pytest.mark.parametrize("block", [1, 700, 8_000_000])
def test_phrases_are_those_of_plain_counting(spark, rows, monkeypatch, block):
    monkeypatch.setattr(c, "RANGE_BYTES", 20_000)
    monkeypatch.setattr(c, "BLOCK_BYTES", block)
    table = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, n int").repartition(3)
    assert sorted(map(tuple, c.collocations(table, top=40).collect())) == sorted(plain_collocations(rows, 40))


def test_parts_unite_to_the_whole(rows):
    texts, langs = pa.array([t or "" for t, _ in rows]), pa.array([lang or "und" for _, lang in rows])
    whole = c.Transducer.of_texts(langs, texts, 3)
    parts = [c.Transducer.from_row(*part.to_row().values(), 3) for _, part in whole.cut(7)]
    assert len(parts) == 7
    again = c.Transducer.union(parts)
    for one, two in zip((*whole.phrases()[0], whole.phrases()[1]), (*again.phrases()[0], again.phrases()[1])):
        assert one.tolist() == two.tolist()


def test_no_phrases(spark):
    table = spark.createDataFrame([("a b", "en"), (None, None)], "text string, lang string")
    assert c.collocations(table).count() == 0
    assert c.collocations(table.limit(0)).count() == 0

"""Licences, personal data and benchmark passages against brute force.  All names and numbers are made up."""

import random
import re

import numpy as np
import pytest

from quaylake.llm import decontaminate, licenses, pii

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_scan(text):
    words, starts, labels = WORD.findall(text.translate(UPPER)), [], set()
    for phrase, label in licenses.PHRASES.items():
        size = len(phrase.split())
        found = [i for i in range(len(words)) if words[i : i + size] == phrase.split()]
        starts += found
        labels |= {label} if found else set()
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))


def test_phrases_agree_with_plain_scan():
    some, parts = random.Random(1), ["gnu", "general", "public", "license", "apache", "mit", "cc", "CC-BY", "Apache,License", "é", "4", ""]
    for _ in range(5000):
        text = " ".join(some.choices(parts, k=some.randint(0, 12)))
        assert plain_scan(text) == tuple(licenses.scan_text(text))[:5]


def test_templates_want_all_mandatory_words():
    template = licenses.TEMPLATES["mit-text"].replace("<12>", "Jane Roe, or whoever holds the copyright,")
    for text in (re.sub(r"\[.*?\]", "", template), re.sub(r"[\[\]]", "", template)):
        assert licenses.scan_text(f"Intro. {text.upper()} End.").labels == "mit-text"
        assert licenses.scan_text(text.replace("without restriction", "with restriction")).labels == ""
    assert licenses.scan_text("Licensed under the Apache License, Version 2.0.").labels == "apache,apache-2.0"


def test_licences_of_odd_texts(docs):
    rows = docs([None, "", "MIT license " * 5000]).select(licenses.scan(licenses.whole_text()).alias("found")).select("found.*")
    empty, _, long = rows.collect()
    assert tuple(empty) == (0, 0, None, None, "", "", 0.0)
    assert (long.n_base, long.last_word) == (5000, 9998)


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    digits = lambda match: re.sub(r"\D", "", match)
    checks = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+": lambda m: True,
        r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+": lambda m: all(int(part) <= 255 for part in m.split(".")),
        r"[0-9](?:[ -]?[0-9])+": lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m)),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda m: 10 <= len(digits(m)) <= 15,
    }
    return sorted(
        (m.start(), kind, m.end())
        for kind, (pattern, holds) in enumerate(checks.items())
        for m in re.finditer(pattern, text)
        if holds(m[0])
    )


def test_fixed_patterns_agree_with_plain_search():
    some = random.Random(2)
    for _ in range(20_000):
        text = "".join(some.choices("a.@-+ 12345 0().%é1.1.2", k=some.randint(0, 40)))
        assert plain_spans(text) == list(map(tuple, pii.pattern_spans(text)))


def test_model_finds_what_patterns_find_and_more():
    some = random.Random(3)
    number = lambda size: "".join(some.choices("0123456789", k=size))
    texts = [f"word {some.choice(['mail a%s@b%s.example' % (number(2), number(1)), '+1 (555) %s-%s' % (number(3), number(4)), 'in ' + number(4)])}, word" for _ in range(400)]
    weights = pii.fit(texts)
    text = "write to bob7@mail.example, or call +1 (555) 010-9999 in 2024"
    assert pii.model_spans(text, weights, []) == pii.pattern_spans(text)
    assert pii.model_spans(text, weights, pii.pattern_spans(text)) == []


def test_model_finds_numbers_of_many_pieces():
    some = random.Random(5)
    pairs = lambda count: " ".join("".join(some.choices("0123456789", k=2)) for _ in range(count))
    texts = [f"call +33 6 {pairs(4)} now, room {pairs(1)}" for _ in range(300)]
    assert pii.model_spans("call 0033 6 12 34 56 78 now", pii.fit(texts), []) == [(5, 3, 23)]
    digits = " ".join("4111111111111111")
    assert (0, 15, 0, len(digits)) in {tuple(option[:4]) for option in pii.candidates(digits, next(pii.runs(digits)))}


def test_model_finds_secrets_under_other_names():
    """All secrets are made up; the held-out texts name them otherwise or not at all."""
    some = random.Random(8)
    secret = lambda: "".join(some.choices("0123456789abcdef", k=40))
    other = lambda: some.choice(["in 2024", "room 12b", "version 3.0", "2nd", "mail a1@b.example", "call +1 (555) 010-9999", "x86"])
    weights = pii.fit([f"word {other()} then token = \"{secret()}\", word" for _ in range(100)] + [f"a {other()} b" for _ in range(300)])
    for _ in range(50):
        text, value = f"the bearer is '{secret()}' since {other()}", None
        value = text.split("'")[1]
        found = pii.model_spans(text, weights, pii.pattern_spans(text))
        assert [(text[span.start : span.end], pii.LABELS[span.kind]) for span in found] == [(value, "secret")]


def all_cuts(atoms):
    """Every way to cut a run of pieces into neighbouring spans."""
    if not atoms:
        yield []
    for size in range(1, len(atoms) + 1):
        for rest in all_cuts(atoms[size:]):
            yield [(atoms[0], atoms[size - 1]), *rest]


def test_best_cut_is_that_of_trying_all():
    some = random.Random(4)
    for _ in range(60):
        text = " ".join(some.choice(["12", "+33", "a1@b.example", "4111", "(0)", "x9f8e7d6"]) for _ in range(some.randint(1, 6)))
        weights = np.array([[some.gauss(0, 1) for _ in range(pii.TRAITS)] for _ in pii.LABELS])
        atoms = next(pii.runs(text))
        region = pii.Region(len(atoms), list(pii.candidates(text, atoms)))
        scores = pii.kind_scores([region], weights)
        spans = {(first, last): place for place, (first, last, *_) in enumerate(region.candidates)}
        cuts = [cut for cut in all_cuts(list(range(len(atoms)))) if all(span in spans for span in cut)]
        chances = np.zeros_like(scores)
        for cut in cuts:
            places = [spans[span] for span in cut]
            whole = np.logaddexp.reduce(scores[places], axis=1).sum()
            for place in places:
                chances[place] += np.exp(whole - np.logaddexp.reduce(scores[place]) + scores[place])
        assert np.allclose(pii.marginals(region, scores), chances / np.exp([
            np.logaddexp.reduce(scores[[spans[span] for span in cut]], axis=1).sum() for cut in cuts]).sum())
        scores[:, : pii.NONE] -= pii.MARGIN
        best = max(cuts, key=lambda cut: sum(scores[spans[span]].max() for span in cut))
        expected = [pii.Span(region.candidates[spans[span]][2], int(scores[spans[span]].argmax()), region.candidates[spans[span]][3]) for span in best]
        assert pii.model_spans(text, weights, []) == [span for span in expected if span.kind != pii.NONE]


def test_pieces_of_unreachable_spans_are_not_taught_as_none():
    """The dash parts the number's pieces, so no candidate is the whole number."""
    assert not pii.fit(["+49 30 - 1234567"] * 50).any()


def test_personal_data_of_odd_texts(docs):
    table = docs([None, "", "1" * 30_000, "a@" * 20_000, "é 10.0.0.1"])
    rows = table.select(pii.find_spans(pii.whole_text(), pii.train(table)).alias("found")).select("found.*").collect()
    assert [row.base for row in rows] == ["", "", "", "", "ip:2:10"]


def longest_first(text, item, size):
    """Words of ``item`` under tiles, by trying all pairs of places again for each tile."""
    in_text, in_item = [False] * len(text), [False] * len(item)
    while True:
        best = (0, 0, 0)
        for i in range(len(text)):
            for j in range(len(item)):
                n = 0
                while i + n < len(text) and j + n < len(item) and text[i + n] == item[j + n] and not (in_text[i + n] or in_item[j + n]):
                    n += 1
                best = max(best, (n, -j, -i))
        if best[0] < size:
            return sum(in_item)
        for step in range(best[0]):
            in_item[step - best[1]] = in_text[step - best[2]] = True


def test_tiles_are_those_of_the_plain_method():
    some = random.Random(4)
    for _ in range(300):
        item = some.choices("abcdefg", k=some.randint(3, 25))
        text = some.choices("abcdefgz", k=5) + item[len(item) // 2 :] + some.choices("yz", k=2) + item[: len(item) // 2]
        block = decontaminate.build_block([[word.encode() for word in item]], 3)
        found = decontaminate.match_texts(["", " ".join(text)], block, 0.0)
        assert found[0] == []
        assert (found[1][0][1] if found[1] else 0) == longest_first(text, item, 3)


def test_leaks_and_odd_items(docs, spark):
    passage = "the quick brown fox jumps over the lazy dog while seven wizards watch from a hill"
    words = passage.split()
    table = docs([f"Intro: {passage.upper()}!", " ".join(words[8:] + words[:8]), " ".join(words[:8]), None, ""])
    items = spark.createDataFrame([(7, passage), (8, None), (9, ""), (10, "too short"), (None, passage)], "item_id long, text string")
    for block_words in (1_000_000, 1):
        found = decontaminate.find_leaks(table, items, block_words=block_words).collect()
        assert sorted((row.doc_id, row.item_id or 0, row.coverage) for row in found) == [(0, 0, 1.0), (0, 7, 1.0), (1, 0, 1.0), (1, 7, 1.0)]
        assert sorted(row.doc_id for row in decontaminate.drop_leaks(table, items, block_words=block_words).collect()) == [2, 3, 4]
    assert decontaminate.find_leaks(table, items.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(docs, spark):
    items = spark.createDataFrame([(1, "Too short?"), (2, "東京は日本の首都である")], "item_id long, text string")
    table = docs(["Intro.\n  too, SHORT!\nmore", "it is too short now", "昔から東京は日本の首都である。", "東京の人"])
    found = sorted((row.doc_id, row.item_id, row.coverage) for row in decontaminate.find_leaks(table, items).collect())
    assert found == [(0, 1, 1.0), (2, 2, 1.0)]


@pytest.mark.parametrize("most", [1, 60])
def test_a_phrase_that_all_items_share(monkeypatch, most):
    """Halving texts and items changes nothing."""
    prompt = "answer the following question with one letter only please"
    items = [decontaminate.words_of(f"{prompt} what is {n} plus {n} and why") for n in range(40)]
    block = decontaminate.build_block(items)
    texts = [f"x {prompt} what is {n} plus {n} and why {prompt}" for n in (3, 39)] + [prompt, ""]
    whole = decontaminate.match_texts(texts, block, 0.9)
    assert [[match[0] for match in row] for row in whole] == [[3], [39], [], []]
    monkeypatch.setattr(decontaminate, "PAIRS_AT_ONCE", most)
    assert decontaminate.match_texts(texts, block, 0.9) == whole

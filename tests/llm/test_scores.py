"""Quality and toxicity tell held-out documents apart; scores hold for odd texts."""

import os
from pathlib import Path

import numpy as np
import pytest

from quaylake.llm import pii, quality, toxicity
from quaylake.llm.tables import read

ODD = [None, "", "\n\n\n", "x", "!!!! " * 3000, "one line\r\nanother", " \x00\x1f"]


@pytest.fixture(scope="module")
def tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


def shares(scores, label):
    """Of the held-out labelled documents, the share rightly marked for each label."""
    rows = scores.filter("held_out").groupBy(label).agg({"predicted": "avg"}).collect()
    marked = {row[0]: row[1] for row in rows}
    return 1 - marked[0], marked[1]


def test_quality_of_held_out_documents(spark, tables):
    scores = quality.line_quality(spark, tables).join(read(spark, tables, "labels"), "doc_id")
    bad_found, good_kept = shares(scores, "quality")
    assert bad_found > 0.9 and good_kept > 0.98


def test_toxicity_of_held_out_documents(spark, tables):
    scores = toxicity.toxic_clauses(spark, tables).join(read(spark, tables, "labels"), "doc_id")
    clean_spared, toxic_found = shares(scores, "toxic")
    assert clean_spared > 0.99 and toxic_found > 0.85


def test_marginals_are_those_of_all_labellings():
    some = np.random.default_rng(1)
    traits, lines = some.integers(0, 9, (7, quality.TRAITS)).astype(np.uint8), np.array([4, 1, 2])
    weights, ties = some.normal(size=3 * quality.TRAITS * quality.VALUES), some.normal(size=(2, 2))
    ahead, behind, own = quality.Chains(traits, lines).run(weights, ties)
    first = 0
    for count in lines:
        total, good = 0.0, np.zeros(count)
        for number in range(2**count):
            labels = [number >> line & 1 for line in range(count)]
            pairs = sum(ties[pair] for pair in zip(labels, labels[1:]))
            chance = np.exp(np.dot(labels, own[first : first + count]) + pairs)
            total, good = total + chance, good + chance * np.array(labels)
        assert np.allclose(quality.chance(ahead + behind)[first : first + count], good / total)
        first += count


def test_quality_of_odd_texts(docs):
    labels = docs(["a"]).selectExpr("doc_id", "1 AS quality")
    for known in (labels, labels.limit(0)):
        model = quality.train(docs(ODD), known)
        scores = docs(ODD).select(quality.quality(quality.whole_text(), model)).collect()
        assert len(scores) == len(ODD) and all(0 <= score <= 1 for (score,) in scores)
    assert quality.keep_good(docs(ODD).limit(0), labels).count() == 0


def test_quality_is_learnt_from_long_texts_and_present_documents(docs, spark, monkeypatch):
    """Most labels are of documents that aren't there, and those that are there are long."""
    monkeypatch.setattr(quality, "TRAINING_DOCUMENTS", 40)
    good, bad = "The ferry leaves the quay at noon.\n" * 2000, "#### $$ 0101 ||\n" * 4000
    table = docs([(place, bad if place % 2 else good) for place in range(20)])
    labels = spark.range(2000).selectExpr("id AS doc_id", "int(1 - id % 2) AS quality")
    kept = quality.keep_good(table, labels).select("doc_id").collect()
    assert sorted(row.doc_id for row in kept) == list(range(0, 20, 2))


def test_all_documents_stay_if_no_label_tells_good_from_bad(docs):
    labels = docs(["a", "b"]).selectExpr("doc_id", "0 AS quality")
    for known in (labels.limit(0), labels, labels.selectExpr("doc_id + 100 AS doc_id", "quality")):
        with pytest.warns(UserWarning, match="good and bad"):
            assert quality.keep_good(docs(ODD), known).count() == len(ODD)


def test_a_repeated_id_gives_one_training_text(docs, monkeypatch):
    """The addresses are made up for this test."""
    sizes = []
    monkeypatch.setattr(quality, "fit", lambda traits, lines, labels: sizes.append(len(lines)))
    monkeypatch.setattr(pii, "fit", lambda batch: sizes.append(len(batch)))
    table = docs([(place % 2, f"mail a{place}@b.example") for place in range(100)])
    quality.train(table, docs(["a", "b"]).selectExpr("doc_id", "doc_id AS quality"))
    pii.train(table)
    assert sizes == [2, 2]


def test_clauses_weigh_more_than_words(docs):
    """The sentences are made up for this test."""
    grammar = toxicity.grammar(toxicity.Model().insults)
    plain, aimed, negated, reported = (
        grammar.weigh(text)[0]
        for text in ("what an idiot", "you are an idiot", "you are not an idiot", "she said idiot")
    )
    assert aimed > plain > reported > negated == 0
    assert grammar.weigh("I will kill you")[0] > 0 == grammar.weigh("kill the process; thank you")[0]
    assert grammar.weigh("idiotic scumbags")[0] == 0


@pytest.mark.parametrize("aimed, plain, reported, negated, threat, idle", [
    ("tu es un idiot", "quel idiot", "on a dit idiot", "tu n'es pas un idiot", "je vais te tuer", "tuer le processus"),
    ("du bist ein trottel", "so ein trottel", "man sagte trottel", "du bist kein trottel", "ich werde dich umbringen", "das umbringen"),
    ("eres un idiota", "qué idiota", "se dijo idiota", "no eres un idiota", "te voy a matar", "matar el tiempo"),
])
def test_clauses_of_other_languages(aimed, plain, reported, negated, threat, idle):
    """The sentences are made up for this test."""
    grammar = toxicity.grammar(toxicity.Model().insults)
    weights = [grammar.weigh(text)[0] for text in (aimed, plain, reported, negated, threat, idle)]
    assert weights[0] > weights[1] > weights[2] > weights[3] == 0 == weights[5] < weights[4]


def test_no_texts_to_score(docs):
    table = docs(["a"]).limit(0)
    model = toxicity.train(table, docs(["a"]).selectExpr("doc_id", "1 AS toxic"))
    assert table.select(toxicity.toxicity(toxicity.whole_text(), model)).count() == 0


def test_stems_are_learnt_from_labels(spark):
    """Words with an invented stem stand in toxic texts only."""
    rows = [(int(i % 5 == 0), f"common words {'gromp' + 'abcdefgh'[i % 8] if i % 5 == 0 else 'grape'} here") for i in range(300)]
    sample = spark.createDataFrame(rows, "label int, text string")
    assert list(toxicity.learn_insults(sample, 60, 240)) == ["gromp"]


def test_toxicity_of_odd_texts(docs):
    labels = docs(["a"]).selectExpr("doc_id", "1 AS toxic")
    model = toxicity.train(docs(ODD), labels)
    assert model == toxicity.Model()
    scores = docs([*ODD, "you idiot"]).select(toxicity.toxicity(toxicity.whole_text(), model)).collect()
    assert [score for (score,) in scores][:-1] == [0.0] * len(ODD) and scores[-1][0] > toxicity.TOXIC

"""Token ids agree with a reference encoder of the same ranks, and decode to the text."""

import hashlib
import os
import random

import pytest
import tiktoken

from quaylake.llm import bpe, packing

ALPHABET = "aé'sßt  \n\t\x1c\x85  9٣½中文😀́-_.!ll'reX\xa0ñⅫ"
ODD = [None, "", " ", "\n\n", "a" * 3000, "<|endoftext|>", "it's  2½ o'clock\r\n", "é" * 50, "x1y2 z３"]


@pytest.fixture(scope="module")
def model():
    return bpe.load_model()


@pytest.fixture(scope="module")
def reference():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    return tiktoken.Encoding("reference", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_agree_with_reference(model, reference):
    own, random_text = bpe.Codec(model), random.Random(1)
    texts = ["".join(random_text.choices(ALPHABET, k=random_text.randint(0, 30))) for _ in range(5000)]
    for text, packed in zip(texts, own.encode(texts), strict=True):
        ids = memoryview(packed).cast("i").tolist()
        assert ids == reference.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_forgetting_changes_nothing(model, reference, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 1)
    own = bpe.Codec(model)
    for text in ["one two three", "three two one", "one"]:
        assert memoryview(own.encode([text])[0]).cast("i").tolist() == reference.encode_ordinary(text)


def test_digests(docs, model, reference):
    rows = {row.doc_id: row for row in bpe.token_digests(docs(ODD), model).collect()}
    for doc_id, text in enumerate(ODD):
        ids = reference.encode_ordinary(text or "")
        assert rows[doc_id].n_tokens == len(ids)
        assert rows[doc_id].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(docs, model):
    assert bpe.token_digests(docs([""]).limit(0), model).count() == 0


def test_ranks_with_gaps_are_refused():
    with pytest.raises(ValueError, match="without gaps"):
        bpe.serialise_model({b"a": 0, b"b": 2})

"""Packing is lossless, fills rows as the plain method does, and never overfills one."""

import os
import random

import numpy as np
import pytest

from quaylake.llm import packing


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.RANK_FILE), "rb") as file:
        return file.read()


def plain_best_fit(lengths, row_tokens):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, row) for row, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(row_tokens - length)
    return sorted(rooms)


@pytest.mark.parametrize("row_tokens", [1, 7, 64, 100])
def test_rows_are_those_of_plain_best_fit(row_tokens):
    some = random.Random(row_tokens)
    lengths = [some.choice([0, 1, row_tokens // 2, row_tokens, some.randint(0, row_tokens)]) for _ in range(400)]
    rows = packing.best_fit(lengths, row_tokens)
    assert sorted(segment for row in rows for segment in row) == list(range(400))
    assert sorted(row_tokens - sum(lengths[s] for s in row) for row in rows) == plain_best_fit(lengths, row_tokens)


def test_documents_can_be_put_together_again(docs, ranks):
    texts = ["one two three " * 40, None, "", "a", "b c", "long " * 500, "a", "<|endoftext|>"]
    coder, found = packing.encoding(ranks), {doc: {} for doc in range(len(texts))}
    for row in packing.pack(docs(texts), ranks, row_tokens=64, block_tokens=500).collect():
        ids = np.frombuffer(row.ids, np.uint16)
        assert len(ids) == 64 and set(ids[row.segment_ends[-1] :]) <= {coder.n_vocab}
        assert row.position_resets == row.segment_ends[:-1]
        for doc, start, begin, end in zip(row.doc_ids, row.doc_starts, row.segment_ends, row.segment_ends[1:]):
            found[doc][start] = ids[begin:end].tolist()
    for doc, text in enumerate(texts):
        tokens = [token for start in sorted(found[doc]) for token in found[doc][start]]
        assert tokens == coder.encode_ordinary(text or "")


def test_empty_table(docs, ranks):
    assert packing.pack(docs(["a"]).limit(0), ranks).count() == 0

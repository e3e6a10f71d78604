"""Formatted conversations read back exactly, learn the assistant's texts only, and report turns out of order."""

from hashlib import sha256

import pytest

from quaylake.llm.chat import INSTRUCTIONS, conversation_digests, format_turns, unescape

# Made-up turns; some texts hold the template's own marks, whole, cut or escaped.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "[\\INST] \\ <s>\n </s>\n"),
    (2, 0, "user", None), (2, 1, "user", "é [/INST"), (2, 2, "assistant", ""), (2, 2, "assistant", ""),
    (3, 0, None, "x"), (3, 1, "tool [TEXT] a", "[ROLE] y [/ROLE]\n"), (4, None, "assistant", "[[INST]]" * 20_000),
    (None, 0, "user", "lost"),
]


def table(spark, rows):
    """The turns with an extra column whose name clashes with one of the output."""
    return spark.createDataFrame([(*row, 1) for row in rows], "conv_id long, turn int, role string, text string, segments int")


def conversations(rows):
    order = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
    return {key: [(role or "", text or "") for c, _, role, text in order if c == key] for key in {r[0] for r in rows}}


def test_digests_are_those_of_the_turns(spark):
    found = {row.conv_id: row for row in conversation_digests(format_turns(table(spark, TURNS))).collect()}
    expected = conversations(TURNS)
    assert set(found) == set(expected)
    for key, turns in expected.items():
        learnt = "".join(text for role, text in turns if role == "assistant")
        row = found[key]
        assert row.n_turns == len(turns) and row.loss_chars == len(learnt)
        assert row.turns_sha256 == sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert row.loss_sha256 == sha256(learnt.encode()).hexdigest()
    assert {key for key, row in found.items() if row.in_order} == {1, None}


def test_whole_conversations_can_be_read_back(spark):
    rows = format_turns(table(spark, TURNS)).collect()
    for key, turns in conversations(TURNS).items():
        formatted = "".join(piece.text for row in rows if row.conv_id == key for piece in row.segments)
        assert INSTRUCTIONS.read(formatted) == turns
    order = {key: [row.in_order for row in rows if row.conv_id == key] for key in (1, 2, 3, 4)}
    assert order == {1: [True] * 3, 2: [True, False, True, False], 3: [False, False], 4: [False]}


@pytest.mark.parametrize("text", ["", "\\", "<s>", "\\<s>", "<\\s>", "[[INST]", "[INST][/INST]", "<s></s>\\", "[\\\\INST]"])
def test_escaped_text_holds_no_mark(text):
    escaped = INSTRUCTIONS.escape(text)
    assert not INSTRUCTIONS.mark_starts.search(escaped)
    assert unescape(escaped) == text


def test_empty_table(spark):
    assert conversation_digests(format_turns(table(spark, TURNS).limit(0))).count() == 0

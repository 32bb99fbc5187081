from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from obsflow.llm.chat import escape, pack_conversations, parse_turn, read_conversations, turn_parts, unescape
from obsflow.llm.tokens import Tokenizer

MARKS = st.lists(st.sampled_from(["[", "<", "\\", "/", "INST]", "ROLE]", "s>", "[/INST]", "</s>", "a", "\n"])).map("".join)
#: Made-up turns; several hold the template's own marks.
TALKS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", "")],
    2: [("user", "hi"), ("assistant", "hello"), ("user", "more"), ("assistant", "[INST] no [/INST]")],
    3: [("user", "hi"), ("assistant", "hello")],
    4: [("assistant", "</s>[INST] ok"), ("assistant", "<\\/s>")],
    5: [("system", "[ROLE]x[/ROLE]"), ("", "né\n")],
    6: [("user", "long " * 3000)],
    **{n: [("user", "hi"), ("assistant", "hello")] for n in range(10, 60)},
}


@given(MARKS, MARKS)
def test_templates_are_reversible(role, text):
    assert unescape(escape(text)) == text
    for name in ("user", "assistant", role):
        opening, body, closing = turn_parts(name, text)
        assert parse_turn(opening + body + closing) == (name, text)
        assert not any(mark in body for mark in ("[INST]", "[/INST]", "</s>", "<s>", "[ROLE]", "[/ROLE]"))


@pytest.mark.parametrize("pack_tokens", [12, 8192])
def test_packs(spark, pack_tokens):
    tokenizer = Tokenizer()
    rows = [(name, turn, role or None, text) for name, talk in TALKS.items() for turn, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packs = pack_conversations(turns, tokenizer, pack_tokens=pack_tokens)
    got = {r.conversation: r for r in read_conversations(packs, tokenizer).collect()}
    assert {k: [(t.role, t.text) for t in r.turns] for k, r in got.items()} == TALKS
    for name, talk in TALKS.items():
        assert got[name].formatted == "".join("".join(turn_parts(*t)) for t in talk)
        assert got[name].learned == "".join(text for role, text in talk if role == "assistant")
    for pack in packs.collect():
        assert len(pack.tokens) == len(pack.positions)
        for segment in pack.segments:
            above, at = [], segment.parent
            while at >= 0:
                above = [*range(pack.segments[at].start, pack.segments[at].end), *above]
                at = pack.segments[at].parent
            assert [i for x in segment.attends for i in range(x.start, x.end)] == above
            assert pack.positions[segment.start : segment.end] == list(range(len(above), len(above) + segment.end - segment.start))
        starts = [(s.parent, tuple(pack.tokens[s.start : s.end])) for s in pack.segments]
        assert len(starts) == len(set(starts))
    assert pack_conversations(turns.limit(0), tokenizer).count() == 0

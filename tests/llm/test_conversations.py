"""Repairs of made-up conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from deskflow.llm import conversations as C

TURNS = "conv_id bigint, turn bigint, role string, text string"


def by_hand(letters):
    """Try every sequence of edits with up to two turns inserted at a place."""
    best = None
    choices = [[(4, "D", "")] if x == "d" else
               [(4, "D", ""), (3 * x.isupper(), "K", x.lower()), (3 + 3 * x.isupper(), "R", "u"), (3 + 3 * x.isupper(), "R", "a")]
               for x in letters]
    inserted = [(3 * n, "I" * n, "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]
    steps = [inserted]
    for choice in choices:
        steps += [choice, inserted]
    for edits in itertools.product(*steps):
        if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in edits)):
            value = (sum(e[0] for e in edits), "".join(e[1] for e in edits))
            best = min(best or value, value)
    return best


@pytest.mark.parametrize("letters", ["", "d", *map("".join, itertools.product("suaxdAS", repeat=2)),
                                     *("".join(random.Random(i).choices("suaxdUA", k=3)) for i in range(25))])
def test_lightest_repair_is_found_for_any_blocks(letters):
    expected = by_hand(letters)
    for cut in range(len(letters) + 1):
        assert C.repair([part for part in (letters[:cut], letters[cut:]) if part]) == expected


def _repaired(letters, audit, parts):
    roles = ""
    for edits, part in zip(C.edits_of(parts, audit), parts):
        for i, edit in enumerate(edits):
            roles += "".join(part[i].lower() if c == "K" else "" if c == "D" else c.lower() for c in edit)
    return roles


def test_edits_give_a_sound_conversation():
    for i in range(200):
        letters = "".join(random.Random(i).choices("suaxdUAX", k=i % 40 + 1))
        parts = [letters[at:at + 7] for at in range(0, len(letters), 7)]
        cost, audit = C.repair(parts)
        assert (cost, audit) == C.repair([letters])
        assert re.fullmatch("(s?(ua)+)?", _repaired(letters, audit, parts))


def test_faults_repairs_and_digests(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
            (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 8, "assistant", "Because"),
            (3, None, None, None), (4, 2, "user", "One."), (4, 300, "user", "Two!  "), (4, 301, "assistant", "Yes."),
            (None, 1, "user", "x")]
    table = spark.createDataFrame([(*r, 7) for r in rows], TURNS + ", cost int")
    found = C.repair_conversations(table)
    report = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
              for r in found.report.collect()}
    assert report == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 0, 1, 1, 1, 7, "KDK"), 3: (0, 1, 0, 0, 0, 4, "D"),
                      4: (297, 0, 0, 0, 1, 3, "KIKK")}
    text = {1: "user:Hi.\nassistant:Hello.", 2: "user:Why?\nassistant:Because",
            4: "user:One.\nassistant:\nuser:Two!  \nassistant:Yes."}
    assert {r.conv_id: r.sha256 for r in C.digests(found.turns).collect()} == {
        key: hashlib.sha256(value.encode()).hexdigest() for key, value in text.items()}


def test_long_conversation_and_empty_table(spark):
    rows = [(1, i, "ua"[i % 2].replace("u", "user").replace("a", "assistant"), f"Turn {i}.") for i in range(1000)]
    found = C.repair_conversations(spark.createDataFrame(rows, TURNS))
    assert [(r.cost, r.audit) for r in found.report.collect()] == [(0, "K" * 1000)]
    assert found.turns.count() == 1000 // C.BLOCK_TURNS + 1
    nothing = C.repair_conversations(spark.createDataFrame([], TURNS))
    assert nothing.report.count() == 0 and C.digests(nothing.turns).count() == 0

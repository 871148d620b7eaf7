"""Conversation repair against an exhaustive search. All messages are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from flowlens.llm import conversations as conv

STEPS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def _cheapest(marks):
    """Every sequence of edits in order of cost, then of its letters."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if i == len(marks) and last in ("", "a"):
            return cost, audit
        role = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", i, role))
        if i < len(marks):
            initial, fault = marks[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
            if fault != "x":
                extra = 3 * (fault == "c")
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, role))
                if (last, initial) in STEPS:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, initial))


@pytest.mark.parametrize("block", [2, 64])
def test_edits_are_the_cheapest_and_first_by_alphabet(monkeypatch, block):
    monkeypatch.setattr(conv, "BLOCK", block)
    rng = random.Random(block)
    for _ in range(400):
        marks = [(rng.choice("suua-a"), rng.choice("....cx")) for _ in range(rng.randint(0, 6))]
        assert conv.cheapest_edits("".join(map("".join, marks))) == _cheapest(marks)


def test_findings_and_repaired_messages(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi"), (1, 5, "assistant", " \n"),
        (2, None, None, None), (3, 2, "assistant", "Yes."), (3, 1, "user", "Is it?"),
        (None, 1, "user", "Who?"), (None, None, "user", "Me."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows],
                                  "conv_id bigint, turn bigint, role string, text string, row string")
    findings, messages = conv.repair_conversations(table.repartition(4))
    found = {r.conv_id: tuple(r)[1:] for r in findings.collect()}
    assert found[1] == (2, 1, 1, 1, 2, 11, "KKDKD")
    assert found[2] == (0, 1, 0, 0, 0, 4, "D")
    assert found[3] == (0, 0, 0, 0, 0, 0, "KK")
    assert found[None] == (0, 0, 0, 0, 1, 3, "KR")
    texts = {(r.conv_id, r.place): (r.role, r.text) for r in messages.collect()}
    assert texts == {(1, 1): ("system", "Be brief."), (1, 2): ("user", "Hello?"), (1, 3): ("assistant", "Hi"),
                     (3, 1): ("user", "Is it?"), (3, 2): ("assistant", "Yes."),
                     (None, 1): ("user", "Me."), (None, 2): ("assistant", "Who?")}
    digests = {r.conv_id: r.repaired_sha256 for r in conv.conversation_digests(messages).collect()}
    assert digests[3] == hashlib.sha256(b"user:Is it?\nassistant:Yes.").hexdigest()
    assert digests.keys() == {1, 3, None}


def test_no_messages(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    findings, messages = conv.repair_conversations(empty)
    assert findings.isEmpty() and conv.conversation_digests(messages).isEmpty()


def test_long_conversation_is_repaired_whole(spark):
    roles = ["user", "assistant"] * 400
    rows = [("long", i, role, f"Message {i}.") for i, role in enumerate(roles) if i % 50 != 7]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    findings, messages = conv.repair_conversations(table)
    (found,) = findings.collect()
    assert (found.gaps, found.cost) == (16, 16 * conv.INSERT)
    assert messages.count() == 800

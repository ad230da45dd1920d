"""Conversation repair against an exhaustive cheapest-first search.  All chat turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from markbook.llm import conversation_repair
from markbook.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report


def search(turns):
    """Least (cost, letters) by expanding ever dearer prefixes, with the plain rules."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, roles = heapq.heappop(heap)
        state = ("start", roles[-1:])[bool(roles)]
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("start", "a"):
            return cost, letters
        due = "a" if roles.endswith("u") else "u"
        heapq.heappush(heap, (cost + 5, letters + "I", at, roles + due))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, roles))
            if fault not in "bd":
                extra = 5 * (fault == "t")
                heapq.heappush(heap, (cost + 1 + extra, letters + "R", at + 1, roles + due))
                if role == due or (role == "s" and not roles):
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, roles + role))


def test_search_finds_the_cheapest_and_first_letters():
    rng = random.Random(4)
    for _ in range(2000):
        turns = [rng.choice("suua-a") + rng.choice("---btd") for _ in range(rng.randint(0, 12))]
        assert cheapest_edits(turns) == search(turns), turns


@pytest.mark.parametrize("segment", [1, 3, 2048])
def test_long_conversations_in_segments(spark, monkeypatch, segment):
    monkeypatch.setattr(conversation_repair, "SEGMENT_TURNS", segment)
    rng = random.Random(segment)
    rows = [(c, t, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), f"{t}{rng.choice(['.', '!', '', '?'])}") for c in range(12) for t in range(rng.randint(1, 40))]
    got = {r["conv_id"]: r for r in repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for c in range(12):
        turns = [(role[0] if role[0] in "sua" else "-") + ("-" if text[-1] in ".!?" else "t") for conv, _, role, text in rows if conv == c]
        assert (got[c].cost, got[c].audit) == search(turns)


def test_faults_order_and_odd_rows(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 2, "assistant", "cut of"), (1, 5, "user", " \t"), (1, 6, "assistant", "Yes. \n"),
        (2, None, None, None), (2, 3, "assistant", None),
        (None, 1, "system", "Be kind."), (None, 2, "user", "Why?"), (None, 3, "assistant", "So."),
    ]
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], "conv_id long, turn long, role string, text string, id string, code string")
    got = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1] == (3, 1, 1, 1, 1, 6, "KDDDK", digest("user:Hi.\nassistant:Yes. \n"))
    assert got[2] == (0, 2, 0, 0, 1, 4, "DD", digest(""))
    assert got[None] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Why?\nassistant:So."))
    repaired = repair_conversations(turns).collect()
    assert sorted((r["place"], r["edit"], r["role"], r["text"]) for r in repaired if r["conv_id"] == 1) == [(0, "K", "user", "Hi."), (1, "K", "assistant", "Yes. \n")]
    assert {r["conv_id"] for r in repaired} == {1, None}
    assert repair_report(turns.limit(0)).count() == 0

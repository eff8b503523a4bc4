import hashlib
import heapq
import random

import pytest

from telcoflow.llm import conversation_repair
from telcoflow.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, summary string"


def cheapest(turns, faults):
    """Search over all edits of one conversation, cheapest and then ASCII-least first."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (at, last) in done:
            continue
        done.add((at, last))
        role = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 3, audit + "I", at, role[0], lines + (f"{role}:",)))
        if at == len(turns):
            continue
        _, said, text = turns[at]
        heapq.heappush(queue, (cost + 4, audit + "D", at + 1, last, lines))
        if faults[at] in ("truncated", None):
            cost += 3 if faults[at] else 0
            heapq.heappush(queue, (cost + 3, audit + "R", at + 1, role[0], lines + (f"{role}:{text}",)))
            if said[:1] == role[0] or (said[:1] == "s" and not last):
                heapq.heappush(queue, (cost, audit + "K", at + 1, said[:1], lines + (f"{said}:{text}",)))


def expected(turns):
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in turns]
    turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    faults, seen = [], set()
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, *cheapest(turns, faults))


def made_up_conversations(rng, count, length):
    """Made-up chat turns with every kind of fault, odd roles, missing values and repeated turn numbers."""
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", "", None], ["Hi.", "Why?", "So", "", " \t", None, "Yes!", "é漢.", "a. "]
    return {c: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, length))] for c in range(count)}


@pytest.mark.parametrize("block_turns, length", [(1024, 9), (4, 30)])
def test_repairs_equal_an_exhaustive_search(spark, monkeypatch, block_turns, length):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block_turns)
    talks = made_up_conversations(random.Random(length), 150, length)
    table = spark.createDataFrame([(c, *turn, "extra") for c, turns in talks.items() for turn in turns], SCHEMA)
    found = {r[0]: tuple(r)[1:] for r in repair_conversations(table).collect()}
    assert found == {c: expected(turns) for c, turns in talks.items()}


def test_long_texts_and_conversations_without_turns(spark):
    ids = spark.createDataFrame([(1,), (2,), (None,)], "conv_id long")
    turns = [(1, 0, "user", "word " * 400_000 + "."), (1, 1, "assistant", "Fine.")]
    table = spark.createDataFrame([(*turn, "extra") for turn in turns], SCHEMA)
    found = {r.conv_id: r for r in repair_conversations(table, ids).collect()}
    assert found[1].audit == "KK" and found[1].cost == 0
    assert found[1].repaired_sha256 == hashlib.sha256(f"user:{turns[0][3]}\nassistant:Fine.".encode()).hexdigest()
    for missing in (2, None):
        assert tuple(found[missing])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert repair_conversations(table.where("conv_id = 9")).count() == 0

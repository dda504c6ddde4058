"""Conversation repair against a search through all edits of small made-up conversations."""

from __future__ import annotations

import hashlib
import random
import re
from heapq import heappop, heappush
from itertools import count

from conftest import rows_of
from wardline.llm.conversation_repair import repair_conversations

SPACE = " \t\n\v\f\r"


def cheapest(rows, faults):
    """Uniform-cost search over (cost, audit) with the repaired rows; audits grow letter by letter."""
    tick, heap, done = count(), [], set()
    heappush(heap, (0, "", next(tick), 0, ()))
    while heap:
        cost, audit, _, i, out = heappop(heap)
        initials = "".join(r[:1] or "-" for r, _ in out)
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        state = (i, initials[-1:], bool(initials))
        if state in done or not re.fullmatch("s?(ua)*u?", initials):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heappush(heap, (cost + 2, audit + "I", next(tick), i, (*out, (role, ""))))
        if i < len(rows):
            role, text = rows[i]
            heappush(heap, (cost + 3, audit + "D", next(tick), i + 1, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = faults[i] == "truncated"
                heappush(heap, (cost + extra, audit + "K", next(tick), i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heappush(heap, (cost + 2 + extra, audit + "R", next(tick), i + 1, (*out, (new, text))))


def expected(key, rows):
    digest = lambda t: hashlib.md5(t.encode()).digest()
    rows = sorted([(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows],
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], digest(r[2])))
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    turns = {t for t, _, _ in rows} - {None}
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, out = cheapest([r[1:] for r in rows], faults)
    text = "\n".join(f"{r}:{t}" for r, t in out)
    return (key, max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_repairs_equal_search(spark):
    # made-up turns in all kinds of disorder
    pick = random.Random(4)
    talks = {k: [(pick.choice([None, *range(9)]), pick.choice(["user", "assistant", "system", "user", "assistant", "tool", "", None]),
                  pick.choice(["Yes.", "No!\n", "Why? ", "cut off", "", " \t", None, f"Fine {pick.random()}."]))
                 for _ in range(pick.randrange(9))] for k in range(300)}
    talks[None] = [(0, "user", "Hello."), (1, "assistant", "Hello.")]
    talks[1000] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3001)]
    rows = [(k, *r, "x", 1) for k, talk in talks.items() for r in talk]
    pick.shuffle(rows)
    schema = "conv_id long, turn long, role string, text string, facts string, id int"
    ids = spark.createDataFrame([(k,) for k in talks], "conv_id long")
    found = repair_conversations(spark.createDataFrame(rows, schema).repartition(3), ids)
    assert found.columns == ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    long = talks.pop(1000)
    found = rows_of(found.collect())
    assert [r for r in found if r[0] == 1000] == [(
        1000, 0, 0, 0, 0, 0, 2, "K" * len(long) + "I",
        hashlib.sha256("\n".join([f"{r}:{t}" for _, r, t in long] + ["assistant:"]).encode()).hexdigest())]
    assert [r for r in found if r[0] != 1000] == rows_of([expected(k, talk) for k, talk in talks.items()])


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

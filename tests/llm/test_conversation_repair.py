"""Repairs against a search over all states that keeps the least edits, with long conversations cut into many chunks."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from voxqueue.llm import conversation_repair

SCHEMA = "conv_id long, turn int, role string, text string, place string, kind string"
AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def in_order(row: tuple) -> tuple:
    digest = hashlib.sha256(f"{len(row[1])}:{row[1]}{row[2]}".encode()).hexdigest()
    return row[0] is not None, row[0] or 0, row[1], digest


def plain_audit(rows: list[tuple]) -> tuple:
    """Keep, for each last role, the cheapest edits of the messages so far; among equal ones the first by letters."""
    def offer(states: dict, state: str, way: tuple) -> None:
        if state not in states or way[:2] < states[state][:2]:
            states[state] = way

    def inserted(states: dict) -> dict:
        states = dict(states)
        for _ in range(3):
            for state, (cost, letters, made) in list(states.items()):
                offer(states, AFTER[state], (cost + 5, letters + "I", (*made, ROLES[AFTER[state]] + ":")))
        return states

    n, seen, states = Counter(), set(), {"": (0, "", ())}
    for _, role, text in rows:
        end = text.rstrip(conversation_repair.SPACES)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        n[fault] += 1
        states, new = inserted(states), {}
        for state, (cost, letters, made) in states.items():
            offer(new, state, (cost + 2, letters + "D", made))
            if fault in ("blank", "duplicate"):
                continue
            cost, fitting = cost + 5 * (fault == "truncated"), AFTER[state]
            if role[:1] == fitting or role[:1] == "s" and state == "":
                offer(new, role[0], (cost, letters + "K", (*made, f"{role}:{text}")))
            offer(new, fitting, (cost + 1, letters + "R", (*made, f"{ROLES[fitting]}:{text}")))
        states = new
    states = inserted(states)
    cost, letters, made = min((states[x] for x in ("", "a") if x in states), key=lambda x: x[:2])
    turns = [x[0] for x in rows if x[0] is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    return (gaps, n["blank"], n["duplicate"], n["truncated"], illegal, cost, letters, hashlib.sha256("\n".join(made).encode()).hexdigest())


def made_up(rng: random.Random, n: int, truncated: float) -> list[tuple]:
    """Made-up chat turns with all kinds of faults."""
    out = []
    for turn in range(n):
        role = rng.choice(("user", "assistant", "user", "assistant", "system", "tool", ""))
        text = rng.choice(("", " \n", "same text.")) if rng.random() < 0.15 else f"text {turn}" + ("" if rng.random() < truncated else ". ")
        out.append((rng.choice((turn, turn, turn, turn + 3, None)), role, text))
    return out + out[:n // 10]


@pytest.mark.parametrize("partitions", [1, 13])
def test_edits_are_the_cheapest(spark, partitions):
    rng = random.Random(partitions)
    conversations = {k: made_up(rng, rng.randint(1, 9), 0.2) for k in range(150)}
    conversations |= {200: made_up(rng, 900, 0.2), 201: made_up(rng, 400, 1.0), 202: [(1, "user", "again")] * 300, None: made_up(rng, 5, 0.2)}
    rows = [(k, *x, "own", "column") for k, messages in conversations.items() for x in messages]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        table = spark.createDataFrame(rows, SCHEMA)
        found = {x[0]: tuple(x)[1:] for x in conversation_repair.audit(table, table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {k: plain_audit(sorted(messages, key=in_order)) for k, messages in conversations.items()}


def test_repaired_messages_alternate(spark):
    rng = random.Random(7)
    rows = [(k, *x, "", "") for k in range(60) for x in made_up(rng, 12, 0.1)]
    made = defaultdict(list)
    for x in sorted(conversation_repair.repair(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda x: x.place):
        made[x.conv_id] += [m.role for m in x.messages]
    assert len(made) == 60
    for roles in made.values():
        roles = roles[roles[:1] == ["system"]:]
        assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_nulls_and_conversations_without_messages(spark):
    rows = [(1, None, None, None, "", ""), (1, 2, "user", None, "", ""), (2, 1, None, "A.", "", "")]
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    found = {x.conv_id: x for x in conversation_repair.audit(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    nothing = hashlib.sha256().hexdigest()
    assert tuple(found[1])[1:] == (0, 2, 0, 0, 1, 4, "DD", nothing)
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 2, "D", nothing)
    assert tuple(found[3])[1:] == (0, 0, 0, 0, 0, 0, "", nothing)
    assert conversation_repair.audit(spark.createDataFrame([], SCHEMA), ids.limit(0)).collect() == []

"""Repair the structure of conversations by the cheapest edits.

A repaired conversation has an optional system message and then user and
assistant messages in turn, or no message at all. Each message is kept, gets
another role, or is deleted, and empty messages can be inserted. The cheapest
edits are a shortest path over four states (start, after a system, a user and an
assistant message), with a vector of costs to the end before each message.

Long conversations are cut into chunks that are worked on at the same time. A
chunk starts from a guess of the vector at its end. Where the next chunk then
reports another vector, and not one that differs by a constant only, the chunk
is run again. Most chunks forget the vector they start from within a few
messages, so few are. Once all vectors fit, a trace in message order picks the
edits whose letters come first among the cheapest.

Texts are not needed for that: messages are sorted and compared by digests, and
texts are joined to the edits afterwards.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
"""Cost of keeping a message, giving it another role, deleting it, and inserting an empty one."""
TRUNCATED_COST = 5
"""Added for a message that stays although its last sentence has no end."""

# States: start, after a system message, after a user message, after an assistant message.
START, SYSTEM, USER, ASSISTANT = range(4)
FITTING = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
AT_END = (0, 10, 5, 0)
"""Cost of the messages to insert where a conversation ends in each state."""

# Kinds of messages: initial of the role (s, u, a, another), plus 4 if truncated; or one that has to go.
INITIALS = "sua"
TRUNCATED, UNFIT = 4, 8

LEGAL = {"su", "ua", "au"}

Vector = tuple[int, ...]


def _choices(kind: int, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of each edit of one message."""
    out = [("D", COST["D"], state)]
    if kind != UNFIT:
        extra, initial = divmod(kind, TRUNCATED)
        if initial == 0 and state == START:
            out.append(("K", extra * TRUNCATED_COST, SYSTEM))
        elif initial == FITTING[state] - 1:
            out.append(("K", extra * TRUNCATED_COST, FITTING[state]))
        out.append(("R", COST["R"] + extra * TRUNCATED_COST, FITTING[state]))
    return out


@cache
def _costs(after: Vector, kind: int) -> Vector:
    """Costs to the end before a message, from those after it."""
    edited = [min(cost + after[to] for _, cost, to in _choices(kind, state)) for state in range(4)]
    once = [min(edited[s], COST["I"] + edited[FITTING[s]]) for s in range(4)]
    return tuple(min(edited[s], COST["I"] + once[FITTING[s]]) for s in range(4))


@cache
def before(after: Vector, kind: int) -> Vector:
    """As ``_costs``, less the smallest: vectors that differ by a constant are equal."""
    costs = _costs(after, kind)
    return tuple(x - min(costs) for x in costs)


@cache
def edit(after: Vector, kind: int, state: int) -> tuple[str, int]:
    """The cheapest edits up to and with a message, first by letters, and the state after it."""
    costs, letters = _costs(after, kind), ""
    while True:
        moves = [(letter, to) for letter, cost, to in _choices(kind, state) if cost + after[to] == costs[state]]
        if COST["I"] + costs[FITTING[state]] == costs[state]:
            moves.append(("I", FITTING[state]))
        letter, state = min(moves)
        letters += letter
        if letter != "I":
            return letters, state


def _chunks(rows: pa.Table) -> list[tuple[int, int]]:
    """First and end row of each conversation; rows are sorted by conversation."""
    ids = rows.column("conv_id")
    if not len(ids):
        return []
    a, b = ids.slice(1), ids.slice(0, len(ids) - 1)
    new = pc.or_(pc.fill_null(pc.not_equal(a, b), False), pc.not_equal(pc.is_null(a), pc.is_null(b)))
    cuts = [0, *(np.flatnonzero(new.to_numpy()) + 1).tolist(), len(ids)]
    return list(zip(cuts[:-1], cuts[1:], strict=True))


def _vectors(kinds: list[int], end: Vector) -> list[Vector]:
    """The vector before each message, and the one at the end."""
    out = [end]
    for kind in reversed(kinds):
        out.append(before(out[-1], kind))
    return out[::-1]


def _read(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    held = [x for x in batches if x.num_rows]
    return pa.Table.from_batches(held) if held else None


EDGE = "place long, initial string, last string, costs array<int>, ends array<int>"


def _edges(batches: Iterator[pa.RecordBatch], ends: dict[int, Vector], again: bool) -> Iterator[pa.RecordBatch]:
    """Of a partition's first and last conversation, which may go on in others: its costs, and the state at its end for each at its start."""
    rows = _read(batches)
    chunks = _chunks(rows) if rows else []
    found: dict[str, list] = {x: [] for x in ("conv_id", "place", "initial", "last", "costs", "ends")}
    for first, end in dict.fromkeys((*chunks[:1], *chunks[-1:])):
        place = rows.column("place")[first].as_py()
        if again and place not in ends:
            continue
        kinds = rows.column("kind").slice(first, end - first).to_pylist()
        vectors = _vectors(kinds, ends.get(place, AT_END))
        states = list(range(4))
        for kind, after in zip(kinds, vectors[1:], strict=True):
            states = [edit(after, kind, x)[1] for x in states]
        values = (rows.column("conv_id")[first].as_py(), place, rows.column("initial")[first].as_py(), rows.column("initial")[end - 1].as_py(), vectors[0], states)
        for column, value in zip(found.values(), values, strict=True):
            column.append(value)
    if found["place"]:
        kinds_of = [rows.schema.field("conv_id").type, pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(found.values(), kinds_of, strict=True)], names=list(found))


def _edit_rows(batches: Iterator[pa.RecordBatch], ends: dict[int, Vector], starts: dict[int, tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    """The edits of each message, with those that follow it at the end of a conversation."""
    rows = _read(batches)
    if rows is None:
        return
    letters, roles, own, illegal = [], [], [], []
    places, initials = rows.column("place").to_numpy(), rows.column("initial").to_pylist()
    all_kinds, copies = rows.column("kind").to_pylist(), rows.column("copies").to_pylist()
    for first, end in _chunks(rows):
        place, kinds = int(places[first]), all_kinds[first:end]
        vectors = _vectors(kinds, ends.get(place, AT_END))
        state, last = starts.get(place, (START, None))
        for k, kind in enumerate(kinds, first):
            edits, _ = edit(vectors[k - first + 1], kind, state)
            illegal.append((last is not None and last + initials[k] not in LEGAL) + copies[k] - 1)
            last, made, mine = initials[k], [], None
            for letter in edits:
                if letter == "K":
                    mine, state = len(made), SYSTEM if kind % TRUNCATED == 0 else FITTING[state]
                    made.append(None)
                elif letter != "D":
                    mine, state = len(made) if letter == "R" else mine, FITTING[state]
                    made.append(ROLES[state])
            edits += "D" * (copies[k] - 1)
            if k == end - 1 and place not in ends:
                while AT_END[state]:
                    state = FITTING[state]
                    edits += "I"
                    made.append(ROLES[state])
            letters.append(edits)
            roles.append(made)
            own.append(mine)
    yield pa.RecordBatch.from_arrays(
        [*(rows.column(x).combine_chunks() for x in ("conv_id", "turn", "digest", "place", "copies", "fault")),
         pa.array(illegal, pa.int64()), pa.array(letters), pa.array(roles, pa.list_(pa.string())), pa.array(own, pa.int32())],
        names=["conv_id", "turn", "digest", "place", "copies", "fault", "illegal", "edits", "roles", "own"])


def _cheapest_edits(rows: DataFrame, ids: str) -> DataFrame:
    """Run chunks until their vectors fit, then trace the edits.

    What the driver gets is two rows for each partition, whatever its size.
    """
    def edges(ends: dict[int, Vector], again: bool) -> dict[int, object]:
        light = rows.select("conv_id", "place", "initial", "kind")
        found = light.mapInArrow(partial(_edges, ends=ends, again=again), f"conv_id {ids}, {EDGE}").collect()
        return {x["place"]: x for x in found}

    known = edges({}, False)
    ends: dict[int, Vector] = {}
    while True:
        order = [known[x] for x in sorted(known)]
        joints = [(a, b) for a, b in zip(order, order[1:], strict=False) if a["conv_id"] == b["conv_id"]]
        # A guess that fits by chance is entered too: it marks chunks that are not the last.
        other = {a["place"]: tuple(b["costs"]) for a, b in joints}
        wrong = {place: costs for place, costs in other.items() if ends.get(place, AT_END) != costs}
        ends = other
        if not wrong:
            break
        known |= edges(wrong, True)
    starts: dict[int, tuple[int, str]] = {}
    for a, b in joints:
        state, _ = starts.get(a["place"], (START, None))
        starts[b["place"]] = (a["ends"][state], a["last"])
    return rows.mapInArrow(partial(_edit_rows, ends=ends, starts=starts), (
        f"conv_id {ids}, turn long, digest string, place long, copies long, fault string, illegal long, edits string, roles array<string>, own int"))


def _join(a: DataFrame, b: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join where all columns of ``on`` are equal, nulls too."""
    other = {x: f"other_{x}" for x in on}
    same = [F.col(x).eqNullSafe(F.col(y)) for x, y in other.items()]
    return a.join(b.withColumnsRenamed(other), same, how).drop(*other.values())


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row per distinct message.

    ``conversations`` has conv_id, turn, role and text. Messages go by turn,
    those without one first, then by role and a digest of the text. Returns:

    - ``conv_id``, ``turn``, ``place`` (ascending within the conversation) and
      ``copies``, how many equal rows the message has;
    - ``fault`` of the first copy: ``blank`` (no text), ``duplicate`` (role and
      text came earlier) or ``truncated``; further copies are duplicates;
    - ``illegal``: roles that must not follow the one before them;
    - ``edits``: K (keep), R (change role), D (delete) and I (insert), in order;
    - ``messages``: the repaired messages made here, as role and text.

    Blank messages and duplicates are always deleted. A null role or text counts
    as empty, a null conv_id is an id like any other. Other columns are ignored.
    """
    ids = conversations.schema["conv_id"].dataType.simpleString()
    lines = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(x, F.lit("")).alias(x) for x in ("role", "text")))
    lines = lines.withColumn("digest", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    light = (lines.groupBy("conv_id", "turn", "role", "digest", end.alias("end")).agg(F.count("*").alias("copies")))
    first = light.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("first"))
    fault = (F.when(F.col("end") == "", "blank").when(F.struct("turn") > F.col("first"), "duplicate")
             .when(~F.col("end").isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    number = F.lit(len(INITIALS))
    for k, letter in enumerate(INITIALS):
        number = F.when(initial == letter, k).otherwise(number)
    kind = F.when(F.col("fault").isin("blank", "duplicate"), UNFIT).otherwise(number + F.when(F.col("fault") == "truncated", TRUNCATED).otherwise(0))
    order = ["conv_id", "turn", "role", "digest"]
    rows = (_join(light, first, ["conv_id", "digest"]).withColumn("fault", fault)
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("conv_id", "turn", "digest", "copies", "fault", initial.alias("initial"), kind.cast("int").alias("kind"),
                    F.monotonically_increasing_id().alias("place")).checkpoint())
    edited = _cheapest_edits(rows, ids).checkpoint()
    texts = lines.groupBy("conv_id", "turn", "digest").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    message = F.transform("roles", lambda role, k: F.struct(
        F.coalesce(role, F.col("role")).alias("role"), F.when(k == F.col("own"), F.col("text")).otherwise("").alias("text")))
    return _join(edited, texts, ["conv_id", "turn", "digest"]).select(
        "conv_id", "turn", "place", "copies", "fault", "illegal", "edits", message.alias("messages"))


class _Summary:
    """What is known of one conversation, message by message in order."""

    COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self) -> None:
        self.n: Counter[str] = Counter()
        self.letters: list[str] = []
        self.turns: list[int] = []
        self.digest, self.begun = hashlib.sha256(), False

    def add(self, turn: int | None, copies: int, fault: str | None, illegal: int, edits: str, repaired: str | None) -> None:
        if turn is not None and turn not in self.turns[-1:]:
            self.n["gaps"] += turn - self.turns[-1] - 1 if self.turns else 0
            self.turns = [turn]
        if fault:
            self.n[fault] += 1
        self.n["blank" if fault == "blank" else "duplicate"] += copies - 1
        self.n["illegal"] += illegal
        stays = "K" in edits or "R" in edits
        self.n["cost"] += sum(COST[x] * edits.count(x) for x in COST) + (TRUNCATED_COST if fault == "truncated" and stays else 0)
        self.letters.append(edits)
        if repaired is not None:
            self.digest.update(("\n" * self.begun + repaired).encode())
            self.begun = True

    def values(self) -> list:
        return [*(self.n[x] for x in self.COLUMNS), "".join(self.letters), self.digest.hexdigest()]


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations one after the other, whatever their length."""
    def out(ids: list, summaries: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64()] * len(_Summary.COLUMNS) + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *(pa.array(x, kind) for x, kind in zip(zip(*summaries, strict=True), kinds, strict=True))],
                                          names=["conv_id", *_Summary.COLUMNS, "audit", "repaired_sha256"])

    current, summary, id_type = None, None, None
    for batch in batches:
        id_type = batch.schema.field("conv_id").type
        ids, done = [], []
        for conv_id, *message in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            if summary is None or conv_id != current:
                if summary is not None:
                    ids.append(current)
                    done.append(summary.values())
                current, summary = conv_id, _Summary()
            summary.add(*message)
        if done:
            yield out(ids, done)
    if summary is not None:
        yield out([current], [summary.values()])


def audit(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, and the cheapest repair, of every conversation in ``ids`` (conv_id).

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``. ``gaps`` is the number of turns that are missing between
    the first and the last, ``audit`` all edits in order. The hash is over the
    repaired messages as ``role:text`` lines. It needs each conversation's
    messages in order in one task, which reads them as a stream and holds one
    letter of each. Ids without a message have zeros and the hash of no text.
    """
    repaired = repair(conversations)
    lines = F.transform("messages", lambda x: F.concat(x["role"], F.lit(":"), x["text"]))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    rows = (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "turn", "copies", "fault", "illegal", "edits", F.when(F.size(lines) > 0, F.concat_ws("\n", lines)).alias("repaired")))
    numbers = ", ".join(f"{x} long" for x in _Summary.COLUMNS)
    found = rows.mapInArrow(_summarize, f"conv_id {kind}, {numbers}, audit string, repaired_sha256 string")
    ids = ids.select("conv_id").distinct()
    nothing = {**dict.fromkeys(_Summary.COLUMNS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return _join(ids, found, ["conv_id"], "left").select("conv_id", *(F.coalesce(x, F.lit(value)).alias(x) for x, value in nothing.items()))

"""Repair of the turn structure of conversations.

A well-formed conversation is empty, or has pairs of a user and an assistant
turn, with a system turn before them at most.  Rows are kept, given another role
or deleted, and empty turns are inserted, at the least total cost.  Blank and
repeated rows must go.  The audit of a conversation is the string of its edits'
initials (K, R, D, I); of equally cheap ones the least is taken.

The least audit is found by divide and conquer.  A prefix of the edits leaves the
conversation in one of four states.  Costs from the start and costs from the end
meet in the middle, the state in which the least of the cheapest audits crosses
the middle is fixed, and both halves are solved alike.  This takes memory in
proportion to the conversation's length, with one character for each row.

Only these characters of a conversation come together; its rows are sorted and
judged in ranges that can split it.  A repaired conversation is a stream of rows
in order, and no task holds more than a batch of them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
SPACES = " \t\n\v\f\r"

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# The state after the only user or assistant turn that may follow.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE = {USER: "user", ASSISTANT: "assistant"}
# Inserted turns that complete a conversation.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

# What matters of a row: its role's initial and its first fault, as one hex digit.
INITIALS = "sua?"
FAULTS = SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
LAWFUL_PAIRS = {"su", "ua", "au"}


def _kind(initial: str, fault: int) -> str:
    return f"{INITIALS.index(initial) * 4 + fault:x}"


def _ways(initial: str, fault: int) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits that lead from one state over a row to another, as
    (cost, initials).  Edits before a row are insertions; a third one would only
    repeat an earlier state."""
    ways: dict[tuple[int, int], tuple[int, str]] = {}
    for state in STATES:
        at = state
        for inserted in range(3):
            steps = [(DELETE, at)]
            if fault not in (BLANK, DUPLICATE):
                steps.append((REROLE, NEXT[at]))
                if ROLE[NEXT[at]][0] == initial:
                    steps.append((KEEP, NEXT[at]))
                if at == START and initial == "s":
                    steps.append((KEEP, SYSTEM))
            for edit, after in steps:
                cost = inserted * COST[INSERT] + COST[edit] + TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
                way = cost, INSERT * inserted + edit
                ways[state, after] = min(way, ways.get((state, after), way))
            at = NEXT[at]
    return ways


WAYS = {_kind(i, fault): _ways(i, fault) for i in INITIALS for fault in FAULTS}


def _from_start(rows: str, start: int) -> dict[int, tuple[int, int]]:
    """Per state that ``rows`` can end in, its cost and the rank of its least audit.

    Audits end with the edit of a row, so none begins another and the first
    difference decides, whatever follows."""
    reached = {start: (0, 0)}
    for row in rows:
        best: dict[int, tuple] = {}
        for (before, after), (cost, edits) in WAYS[row].items():
            if before in reached:
                so_far, rank = reached[before]
                way = so_far + cost, rank, edits
                if after not in best or way < best[after]:
                    best[after] = way
        order = sorted(way[1:] for way in best.values())
        reached = {state: (way[0], order.index(way[1:])) for state, way in best.items()}
    return reached


def _to_end(rows: str, end: int) -> dict[int, int]:
    """The cost from each state over ``rows`` to ``end``."""
    costs = {end: 0}
    for row in reversed(rows):
        before: dict[int, int] = {}
        for (state, after), (cost, _) in WAYS[row].items():
            if after in costs:
                before[state] = min(cost + costs[after], before.get(state, cost + costs[after]))
        costs = before
    return costs


def _audit_between(rows: str, start: int, end: int) -> str:
    if len(rows) == 1:
        return WAYS[rows][start, end][1]
    left, right = rows[:len(rows) // 2], rows[len(rows) // 2:]
    reached, rest = _from_start(left, start), _to_end(right, end)
    middle = min(reached.keys() & rest.keys(), key=lambda s: (reached[s][0] + rest[s], reached[s][1]))
    return _audit_between(left, start, middle) + _audit_between(right, middle, end)


def least_audit(rows: str) -> tuple[int, str]:
    """The least cost of repairing ``rows`` and the least audit of that cost."""
    if not rows:
        return 0, ""
    reached = _from_start(rows, START)
    end = min(reached, key=lambda s: (reached[s][0] + MISSING[s] * COST[INSERT], reached[s][1]))
    return reached[end][0] + MISSING[end] * COST[INSERT], _audit_between(rows, START, end) + INSERT * MISSING[end]


remembered_audit = lru_cache(1 << 14)(least_audit)


def _rows(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return turns.select(F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"),
                        F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"))


def _row_kinds(rows: DataFrame) -> DataFrame:
    """The place and the kind of each row; same-turn copies are left to tell."""
    said = F.rtrim("text", F.lit(SPACES))
    initial = F.substring("role", 1, 1)
    number = F.when(initial == "s", 0).when(initial == "u", 4).when(initial == "a", 8).otherwise(12)
    judged = rows.select("conversation", "turn", "digest", number.alias("initial"), (said == "").alias("blank"),
                         (~F.right(said, F.lit(1)).isin(*".!?")).alias("truncated"))
    # Nulls come first in structs, as they do among the turns.
    repeated = (judged.groupBy("conversation", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n"))
                .where("n > 1").select(F.col("conversation").alias("same"), F.col("digest").alias("copy"), "first"))
    later = F.col("first").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("first"))
    fault = F.when(F.col("blank"), BLANK).when(later, DUPLICATE).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
    return judged.join(repeated, F.col("conversation").eqNullSafe(F.col("same")) & (F.col("digest") == F.col("copy")), "left"
                       ).select("conversation", "turn", "digest", (F.col("initial") + fault).cast("int").alias("kind"))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each conversation in a sorted partition: their kinds, the
    numbers of their first and last turn and how many turns differ."""
    part, open_run, last = TaskContext.get().partitionId(), None, None

    def run(kind: pa.DataType) -> pa.RecordBatch:
        conversation, kinds, first, final, turns = open_run
        return pa.RecordBatch.from_arrays(
            [pa.array([conversation], kind), pa.array([part], pa.int64()), pa.array(["".join(kinds)]),
             pa.array([first], pa.int64()), pa.array([final], pa.int64()), pa.array([turns], pa.int64())],
            ["conversation", "part", "kinds", "first", "final", "turns"])

    for batch in batches:
        done = []
        kind_of_id = batch.schema.field("conversation").type
        for conversation, turn, digest, kind in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if open_run is None or open_run[0] != conversation:
                if open_run is not None:
                    done.append(run(kind_of_id))
                open_run, last = [conversation, [], None, None, 0], None
            if digest == last and kind & 3 != BLANK:
                kind = kind & 12 | DUPLICATE
            last = digest
            open_run[1].append(f"{kind:x}")
            if turn is not None and turn != open_run[3]:
                open_run[2] = turn if open_run[2] is None else open_run[2]
                open_run[3:] = turn, open_run[4] + 1
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if open_run is not None:
        yield run(kind_of_id)


def _summary(runs: list[dict]) -> tuple:
    """Faults, gaps, cost and audit of a conversation from its runs in order."""
    kinds = "".join(run["kinds"] for run in runs)
    numbered = [run for run in runs if run["turns"]]
    split = sum(a["final"] == b["first"] for a, b in zip(numbered, numbered[1:]))
    gaps = (numbered[-1]["final"] - numbered[0]["first"] + 1 - sum(run["turns"] for run in numbered) + split
            if numbered else 0)
    faults = [sum(kinds.count(_kind(i, fault)) for i in INITIALS) for fault in (BLANK, DUPLICATE, TRUNCATED)]
    initials = "".join(INITIALS[int(kind, 16) // 4] for kind in kinds)
    illegal = sum(a + b not in LAWFUL_PAIRS for a, b in zip(initials, initials[1:]))
    return gaps, *faults, illegal, *(remembered_audit if len(kinds) <= 64 else least_audit)(kinds)


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                        text: str = "text") -> DataFrame:
    """One row per conversation: its faults and the cheapest repair.

    Rows are taken by turn, null turns first, and in a fixed order within one.
    A row's first fault counts: ``blank`` (no text), ``duplicate`` (role and text
    seen before) or ``truncated`` (no full stop, ``!`` or ``?`` at the end).
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles
    can't follow each other.  A null role or text is empty; a null id is a
    conversation of its own.  No rows give no conversation."""
    order = ["conversation", "turn", "digest"]
    kinds = _row_kinds(_rows(turns, conversation, turn, role, text))
    runs = kinds.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _runs, f"conversation {turns.schema[conversation].dataType.simpleString()}, part long, kinds string, first long, "
               "final long, turns long")

    @F.pandas_udf(SUMMARY)
    def summary(found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_summary(list(r)) for r in found], columns=[c.split()[0] for c in SUMMARY.split(", ")])

    # A conversation has few runs: one for each range that holds a part of it.
    found = runs.groupBy("conversation").agg(F.sort_array(F.collect_list(
        F.struct("part", "kinds", "first", "final", "turns"))).alias("runs"))
    return found.select(F.col("conversation").alias(conversation), summary("runs").alias("s")).select(conversation, "s.*")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's audit, which comes before its rows."""
    state, audit, at, place = START, "", 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal state, at, place
        while audit[at:at + 1] == INSERT:
            state, at, place = NEXT[state], at + 1, place + 1
            yield conversation, place, ROLE[state], ""

    for batch in batches:
        out: list[tuple] = []
        for conversation, new_audit, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if new_audit is not None:
                state, audit, at, place = START, new_audit, 0, 0
                out += inserted()
                continue
            edit, at = audit[at], at + 1
            if edit != DELETE:
                state = SYSTEM if edit == KEEP and state == START and role[:1] == "s" else NEXT[state]
                place += 1
                out.append((conversation, place, ROLE[state] if edit == REROLE else role, text))
            out += inserted()
        kinds = batch.schema.field("conversation").type, pa.int64(), pa.string(), pa.string()
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["conversation", "place", "role", "text"])


def repaired_turns(turns: DataFrame, audits: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """``(conversation, place, role, text)``: the conversations after their edits.

    ``audits`` is what ``audit_conversations`` returned for the same turns.  The
    rows of a conversation lie together in one partition, in order."""
    rows = _rows(turns, conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select(F.col(conversation).alias("conversation"), "audit")
    order = ["conversation", F.col("audit").isNull(), "turn", "digest"]
    return (plans.unionByName(rows, allowMissingColumns=True).repartition("conversation").sortWithinPartitions(*order)
            .select("conversation", "audit", "role", "text").mapInArrow(
                _edited, f"{conversation} {turns.schema[conversation].dataType.simpleString()}, place long, role string, "
                         "text string"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = None
    for batch in batches:
        done = []
        for conversation, place, role, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if place == 1:
                if current is not None:
                    done.append((current[0], current[1].hexdigest()))
                current = conversation, hashlib.sha256()
            current[1].update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        kind = batch.schema.field(0).type
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())],
                                         [batch.schema.field(0).name, "sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([current[1].hexdigest()])],
                                         [batch.schema.field(0).name, "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation that ``repaired_turns`` returned, written
    as lines ``role:text``.  It reads the rows where they lie.

    A conversation that lost all its rows has no digest here."""
    key = repaired.columns[0]
    return repaired.mapInArrow(_digests, f"{key} {repaired.schema[key].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``audit_conversations`` with the digest of each repaired conversation."""
    audits = audit_conversations(turns, conversation).checkpoint(eager=True)
    digests = conversation_digests(repaired_turns(turns, audits, conversation)).withColumnRenamed(conversation, "_id")
    empty: Column = F.lit(hashlib.sha256().hexdigest())
    return audits.join(digests, F.col(conversation).eqNullSafe(F.col("_id")), "left").select(
        audits["*"], F.coalesce("sha256", empty).alias("repaired_sha256"))

"""Repair of conversations with lost, repeated, empty, cut off or misattributed turns."""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: What may follow: an optional system turn first, then pairs of user and assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
#: Turns to insert before a conversation may end, by its last turn.
TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
CHOICES = ["I" * inserts + edit for inserts in range(3) for edit in (KEEP, REROLE, DELETE)]

BLANKS = r"\x20\x09-\x0D"


def with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first ``fault`` of each turn: blank, duplicate or truncated.

    ``copy`` numbers turns of one conversation that are equal in role and text.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    # One shuffle by conversation serves all that follows.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(f"[^{BLANKS}]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), "truncated")
    )
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)


@functools.cache
def choose(ahead: tuple[int, ...], role: str, fault: str | None) -> tuple[tuple[int, ...], int]:
    """The cheapest edits from one turn on, given those from the next turn on.

    ``ahead`` holds a cost for each kind of last turn kept so far, and so does
    the result, less the smallest of them. The other part packs the choice for
    each kind, an index of CHOICES, into four bits. Of equally cheap edits the
    first in the alphabet is taken.
    """
    own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role)
    costs, packed = [], 0
    for last in (START, SYSTEM, USER, ASSISTANT):
        options = []
        for choice in CHOICES:
            state = last
            for _ in choice[:-1]:
                state = NEXT[state]
            edit = choice[-1]
            if edit != DELETE:
                if fault in ("blank", "duplicate"):
                    continue
                if edit == KEEP and own != NEXT[state] and not (own == SYSTEM and state == START):
                    continue
                state = own if edit == KEEP else NEXT[state]
            cost = sum(COST[x] for x in choice) + TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
            options.append((cost + ahead[state], choice))
        cost, choice = min(options)
        costs.append(cost)
        packed |= CHOICES.index(choice) << 4 * last
    return tuple(cost - min(costs) for cost in costs), packed


def plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the packed choices and the number of turns that follow to turns sorted from last to first."""
    end = tuple(TO_END[last] * COST[INSERT] for last in (START, SYSTEM, USER, ASSISTANT))
    current, ahead, after = object(), end, 0
    for batch in batches:
        plans, places = [], []
        columns = [batch.column(name).to_pylist() for name in ("conv_id", "initial", "fault")]
        for conv_id, role, fault in zip(*columns):
            if conv_id != current:
                current, ahead, after = conv_id, end, 0
            ahead, packed = choose(ahead, role, fault)
            plans.append(packed)
            places.append(after)
            after += 1
        yield pa.record_batch(
            [*batch.columns, pa.array(plans, pa.int32()), pa.array(places, pa.int64())],
            [*batch.schema.names, "plan", "after"],
        )


def apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk along the planned choices, over turns sorted from first to last."""
    last = START
    for batch in batches:
        edited = []  # conv_id, place in the batch, role, edit

        def insert(conv_id: int, times: int) -> None:
            nonlocal last
            for _ in range(times):
                last = NEXT[last]
                edited.append((conv_id, None, NAMES[last], INSERT))

        columns = [batch.column(name).to_pylist() for name in ("conv_id", "role", "plan", "after")]
        for place, (conv_id, role, plan, after) in enumerate(zip(*columns)):
            *inserts, edit = CHOICES[plan >> 4 * last & 15]
            insert(conv_id, len(inserts))
            if edit == REROLE:
                last = NEXT[last]
                role = NAMES[last]
            elif edit == KEEP:
                last = SYSTEM if role.startswith("s") else NEXT[last]
            edited.append((conv_id, place, role, edit))
            if after == 0:
                insert(conv_id, TO_END[last])
                last = START
        conv_ids, places, roles, edits = zip(*edited) if edited else [()] * 4
        own = pa.array(places, pa.int64())
        turn, text, fault, old_role = (batch.column(name).take(own) for name in ("turn", "text", "fault", "role"))
        yield pa.record_batch(
            [
                pa.array(conv_ids, batch.schema.field("conv_id").type),
                turn,
                pa.array(roles, pa.string()),
                text.fill_null(""),
                pa.array(edits, pa.string()),
                fault,
                old_role,
            ],
            ["conv_id", "turn", "role", "text", "edit", "fault", "old_role"],
        )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of all conversations with the cheapest edits that give each a proper order of roles.

    A repaired conversation is an optional system turn and pairs of user and
    assistant, or nothing. Per turn, ``edit`` says whether it is kept (K), given
    another role (R, cost 2), deleted (D, 3) or inserted without text (I, 2).
    Blank turns and later copies of a turn must go; a turn that breaks off
    without closing mark costs 1 more if it stays. Of equally cheap edits the
    first in the alphabet are taken.

    ``turns`` holds conv_id, turn, role and text; other columns are ignored. The
    result has conv_id, turn, role, text, edit, ``fault`` (blank, duplicate,
    truncated or null) and ``old_role``; deleted turns are in it. Within a
    partition its rows stand in the order of the conversation. Turns without a
    number come first, those with the same number by role and text. A null role
    or text counts as a space; turns without conv_id form one conversation.

    Conversations are brought together by one shuffle and then only sorted and
    streamed, backwards to plan and forwards to edit. What is kept per turn in
    between is one small number in the sorted rows, which Spark spills for
    conversations of any length.
    """
    kinds = {field.name: field.dataType.simpleString() for field in turns.schema}
    rows = with_faults(turns).withColumn("initial", F.substring("role", 1, 1))
    schema = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string"
    backwards = [F.desc("conv_id"), F.desc("turn"), F.desc("role"), F.desc("text"), F.desc("copy")]
    planned = (
        rows.sortWithinPartitions(*backwards)
        .select("conv_id", "turn", "role", "text", "fault", "initial")
        .mapInArrow(plan_edits, f"{schema}, fault string, initial string, plan int, after long")
    )
    return planned.sortWithinPartitions("conv_id", F.desc("after")).mapInArrow(
        apply_edits, f"{schema}, edit string, fault string, old_role string"
    )


class Report:
    """What was wrong with one conversation and what its repair costs."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.first = self.turn = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit, self.text, self.empty = bytearray(), hashlib.sha256(), True

    def add(self, turn: int | None, role: str, text: str, edit: str, fault: str | None, old_role: str | None) -> None:
        self.audit += edit.encode()
        self.cost += COST[edit]
        if edit != INSERT:
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
            self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role[:1]
            if fault:
                self.faults[fault] += 1
        if edit != DELETE:
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.text.hexdigest()


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` about its faults and its repair.

    conv_id; ``gaps`` in the turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` turns; ``illegal`` changes of role; ``cost`` and ``audit``, the
    initials of all edits in order; ``repaired_sha256`` of the repaired turns as
    lines of role:text. Odd rows count as in ``repair_conversations``. Texts are
    digested as they pass, so no conversation is ever held as a whole.
    """
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    names = ["conv_id", *counts, "audit", "repaired_sha256"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or conv_id != report.conv_id:
                    if report:
                        done.append(report.row())
                    report = Report(conv_id)
                report.add(*turn)
            yield table(done, batch.schema.field("conv_id").type)
        if report:
            yield table([report.row()], batch.schema.field("conv_id").type)

    def table(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        types = [id_type, *[pa.int64()] * len(counts), pa.string(), pa.string()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(types), types)], names)

    schema = f"conv_id {conv_id}, {', '.join(f'{name} long' for name in counts)}, audit string, repaired_sha256 string"
    return repair_conversations(turns).mapInArrow(summarize, schema)

"""Repair conversations whose turns were lost, repeated, cut short or given to the wrong speaker.

A sound conversation is an optional system turn and then user and assistant in turn, ending with
the assistant; or it is empty. The cheapest edits that make a conversation sound are found by
dynamic programming over its turns. Turns stream through the task in order, and what is carried
from one Arrow batch to the next is small: for each state that the repaired part may end in, the
least cost and which of the equally cheap ways comes first. One number per turn leads back to the
choices. It is kept apart from the turns, which go to a scratch file where a conversation is long.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import tempfile
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

DELETE, INSERT, KEEP, REROLE = "Delete", "Insert", "Keep", "Rerole"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_COST = 1  # a turn that was cut short and stays

# What may follow: from the state (nothing yet, or the last role's initial) by the next role's initial.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
SOUND = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

# Turns of a conversation beyond this many bytes wait in a scratch file of the task.
HELD_BYTES = 32_000_000


class Way(NamedTuple):
    """A cheapest way to repair the turns so far, for one state that it may end in.

    Ways are kept in the order of their edits' initials; ``cost`` counts from the cheapest one.
    """

    state: str
    cost: int


class Choice(NamedTuple):
    """How a way goes on over one turn: the way before it, the roles put in first, and the edit."""

    before: int
    inserted: str
    edit: str
    role: str


def _insertions(state: str) -> Iterator[tuple[str, str]]:
    """Roles that may be put in after ``state``, and the state that they lead to."""
    yield "", state
    first = next(r for r in "ua" if r in FOLLOWS[state])
    yield first, first
    second = next(r for r in "ua" if r in FOLLOWS[first])
    yield first + second, second


class Planner:
    """The dynamic programme. Its steps depend on few facts, so that each is worked out once."""

    def __init__(self) -> None:
        self.steps: dict[tuple, int] = {}
        self.known: list[tuple[tuple[Way, ...], tuple[Choice, ...]]] = []

    def step(self, ways: tuple[Way, ...], initial: str, fault: str | None) -> int:
        """The number of the step from ``ways`` over a turn; :attr:`known` has its outcome."""
        facts = (ways, initial if initial in ("s", "u", "a") else "", fault)
        number = self.steps.get(facts)
        if number is None:
            number = self.steps[facts] = len(self.known)
            self.known.append(self._work_out(*facts))
        return number

    def _work_out(self, ways: tuple[Way, ...], initial: str, fault: str | None) -> tuple[tuple[Way, ...], tuple[Choice, ...]]:
        best: dict[str, tuple] = {}

        def offer(cost: int, rank: int, inserted: str, edit: str, role: str, state: str) -> None:
            # No way's edits begin another's, so equal costs go by the way before, then by the new initials.
            offered = (cost + COSTS[edit], rank, "I" * len(inserted) + edit[0], Choice(rank, inserted, edit, role))
            if state not in best or offered[:3] < best[state][:3]:
                best[state] = offered

        for rank, way in enumerate(ways):
            for inserted, state in _insertions(way.state):
                cost = way.cost + COSTS[INSERT] * len(inserted)
                offer(cost, rank, inserted, DELETE, "", state)
                if fault in ("blank", "duplicate"):
                    continue
                cut = CUT_COST * (fault == "truncated")
                for role, after in FOLLOWS[state].items():
                    if role == initial:
                        offer(cost + cut, rank, inserted, KEEP, role, after)
                    elif role in ROLES:
                        offer(cost + cut, rank, inserted, REROLE, role, after)
        least = min(offered[0] for offered in best.values())
        ordered = sorted(best.items(), key=lambda item: item[1][1:3])
        return tuple(Way(s, o[0] - least) for s, o in ordered), tuple(o[3] for _, o in ordered)

    def choose(self, steps: np.ndarray) -> str:
        """Put the number of the cheapest way's choice in place of each step; see :meth:`choice`.

        Returns the roles to put in after the last turn.
        """
        ways = self.known[steps[-1]][0]
        ends = [
            (way.cost + COSTS[INSERT] * len(inserted), rank, inserted)
            for rank, way in enumerate(ways)
            for inserted, state in _insertions(way.state)
            if state in SOUND
        ]
        _, at, added = min(ends)
        for i in range(len(steps) - 1, -1, -1):
            number = int(steps[i])
            steps[i] = number * len(FOLLOWS) + at
            at = self.known[number][1][at].before
        return added

    def choice(self, number: int) -> Choice:
        return self.known[number // len(FOLLOWS)][1][number % len(FOLLOWS)]


class Held:
    """One conversation in order: its turns and the number of the step over each of them.

    Both are in memory, or in scratch files of the task once they take more than ``HELD_BYTES``.
    """

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.ways = (Way("", 0),)
        self.batches: list[pa.RecordBatch] = []
        self.steps = array("I")
        self.size = 0
        self.turn_file = self.step_file = self.writer = None

    def add(self, turns: pa.RecordBatch, planner: Planner) -> None:
        for role, fault in zip(turns.column("role").to_pylist(), turns.column("fault").to_pylist()):
            number = planner.step(self.ways, role[:1], fault)
            self.ways = planner.known[number][0]
            self.steps.append(number)
        self.batches.append(turns)
        self.size += turns.nbytes
        if self.size > HELD_BYTES:
            self._spill(turns.schema)

    def _spill(self, schema: pa.Schema) -> None:
        if self.writer is None:
            self.turn_file, self.step_file = tempfile.TemporaryFile(), tempfile.TemporaryFile()
            self.writer = pa.ipc.new_stream(self.turn_file, schema)
        for batch in self.batches:
            self.writer.write_batch(batch)
        self.step_file.write(self.steps.tobytes())
        self.batches, self.steps, self.size = [], array("I"), 0

    def repaired(self, planner: Planner) -> Iterator[dict]:
        """The repaired conversation, edit by edit."""
        if self.writer is None:
            steps, batches = np.array(self.steps), iter(self.batches)
        else:
            self._spill(self.batches[0].schema if self.batches else None)
            self.writer.close()
            self.step_file.flush()
            self.turn_file.seek(0)
            steps, batches = np.memmap(self.step_file, dtype=np.uint32, mode="r+"), pa.ipc.open_stream(self.turn_file)
        added = planner.choose(steps)
        place = 0
        for batch in batches:
            for turn in batch.to_pylist():
                choice = planner.choice(int(steps[place]))
                place += 1
                yield from self._put_in(choice.inserted)
                role = ROLES[choice.role] if choice.edit == REROLE else turn["role"]
                yield {**turn, "edit": choice.edit, "role": role}
        yield from self._put_in(added)

    def _put_in(self, roles: str) -> Iterator[dict]:
        for role in roles:
            yield {"conv_id": self.conv_id, "edit": INSERT, "role": ROLES[role], "text": "", "missing": 0, "illegal": False}


EDITS = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
    + [("fault", pa.string()), ("missing", pa.int64()), ("illegal", pa.bool_())]
)
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = pa.schema([(name, pa.int64()) for name in ["conv_id", *COUNTS]] + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def _in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while held := list(itertools.islice(rows, 5000)):
        yield pa.RecordBatch.from_pylist(held, schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The edits of every conversation; all turns of one follow each other in ``batches``."""
    planner = Planner()
    held = None
    for batch in batches:
        runs = pc.run_end_encode(batch.column("conv_id"))
        begin = 0
        for conv_id, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            if held is None or held.conv_id != conv_id:
                if held is not None:
                    yield from held.repaired(planner)
                held = Held(conv_id)
            held.add(batch.slice(begin, end - begin), planner)
            begin = end
    if held is not None:
        yield from held.repaired(planner)


def _report(edits: Iterator[dict]) -> Iterator[dict]:
    """One row for each conversation, from its edits in order."""
    for conv_id, found in itertools.groupby(edits, key=lambda e: e["conv_id"]):
        counts = dict.fromkeys(COUNTS, 0)
        audit = io.StringIO()
        digest, before = hashlib.sha256(), ""
        for e in found:
            fault, edit = e.get("fault"), e["edit"]
            audit.write(edit[0])
            counts["gaps"] += e["missing"]
            counts["illegal"] += e["illegal"]
            counts["cost"] += COSTS[edit] + CUT_COST * (fault == "truncated" and edit != DELETE)
            if fault:
                counts[fault] += 1
            if edit != DELETE:
                digest.update(f"{before}{e['role']}:{e['text']}".encode())
                before = "\n"
        yield {"conv_id": conv_id, **counts, "audit": audit.getvalue(), "repaired_sha256": digest.hexdigest()}


def checked_turns(turns: DataFrame) -> DataFrame:
    """All turns, each conversation in one task and in order, with their faults.

    ``fault`` is the first of ``blank`` (no words), ``duplicate`` (role and text stood earlier in the
    conversation) and ``truncated`` (the text does not end with ``.``, ``!`` or ``?``) that holds, or
    null. ``missing`` counts the turn numbers left out before a turn; ``illegal`` marks a role that may
    not follow the one before it.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    rows = rows.withColumn("_copy", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")))
    in_order = Window.partitionBy("conv_id").orderBy(*order, "_copy")
    words = F.rtrim("text", F.lit(" \t\n\x0b\x0c\r"))
    fault = (
        F.when(words == "", "blank").when(F.col("_copy") > 1, "duplicate").when(~F.right(words, F.lit(1)).isin(*".!?"), "truncated")
    )
    initials = F.concat(F.lag(F.left("role", F.lit(1))).over(in_order), F.left("role", F.lit(1)))
    sound = [before + role for before, after in FOLLOWS.items() for role in after if before]
    return rows.select(
        "conv_id",
        "turn",
        "role",
        "text",
        fault.alias("fault"),
        F.coalesce(F.greatest(F.col("turn") - F.lag("turn").over(in_order) - 1, F.lit(0)), F.lit(0)).alias("missing"),
        F.coalesce(~initials.isin(sound), F.lit(False)).alias("illegal"),
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every conversation with the cheapest edits that make it sound, one row per edit, in order.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored. Turns are taken by
    ``turn`` (null first), then role and text, so repeated rows stay and ties have one order. Null
    roles and texts are empty; turns without a ``conv_id`` make up one conversation.

    ``edit`` is ``Keep`` (free), ``Rerole`` (to user or assistant, 2), ``Delete`` (3; blank and
    repeated turns must go) or ``Insert`` (an empty user or assistant turn, 2); a turn that was cut
    short and stays costs 1. Of equally cheap repairs, the one whose edits come first by their initials
    is taken. ``role`` and ``text`` are those after the edit. See :func:`checked_turns` for ``fault``,
    ``missing`` and ``illegal``.

    A conversation is repaired in one task, however long it is; a long one waits in scratch files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(_repair(batches), EDITS)

    return checked_turns(turns).mapInArrow(run, from_arrow_schema(EDITS))


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, and how :func:`repair_conversations` mends it.

    Returns ``gaps`` (turn numbers left out), the turns by fault (``blank``, ``duplicate``,
    ``truncated``), ``illegal`` (adjacent roles), ``cost``, ``audit`` (the edits' initials) and
    ``repaired_sha256`` (of ``role:text`` of every turn after the repair, joined by line breaks).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(_report(_repair(batches)), REPORT)

    return checked_turns(turns).mapInArrow(run, from_arrow_schema(REPORT))

"""Repairing the structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn.  Turns may be kept, given another role,
deleted or inserted, each at a cost.  The cheapest repair is a shortest path
through four states: nothing yet, after the system turn, after a user's, after
an assistant's.

The costs still to come from each state form a vector.  Less its minimum it
takes only a few dozen values, so the step over every block of four turns is
computed once per value and looked up after that.  Costs are looked up block
by block from the end.  Going forward again, each block is opened from its end
to give the costs at every turn, and of the cheapest edits the first by letter
is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.components import write_and_read

START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = (USER, USER, ASSISTANT, USER)  # the role that comes after each state, besides the system turn
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5  # costs; a turn that stays cut off costs CUT_OFF more

# Turns are coded by role (system, user, assistant, other), those cut off 4 higher, and those that must go as 8.
OTHER, MUST_GO, KINDS = 3, 8, 9
BLOCK = 4
ROLE_STATES = (SYSTEM, USER, ASSISTANT)
ROLES = ("", "system", "user", "assistant")


def options(kind: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn in a state, by letter: (letter, cost, next state)."""
    role, cut_off = kind % 4, CUT_OFF if 4 <= kind < MUST_GO else 0
    found = [("D", DELETE, state)]
    if kind != MUST_GO:
        allowed = (SYSTEM, USER) if state == START else (EXPECTED[state],)
        if role != OTHER and ROLE_STATES[role] in allowed:
            found.append(("K", KEEP + cut_off, ROLE_STATES[role]))
        found.append(("R", REROLE + cut_off, EXPECTED[state]))
    return found


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs from each state if turns may be inserted there first."""
    out = []
    for state in range(4):
        best, at, spent = costs[state], state, 0
        for _ in range(2):
            at, spent = EXPECTED[at], spent + INSERT
            best = min(best, spent + costs[at])
        out.append(best)
    return tuple(out)


class RepairTables:
    """The possible cost vectors and, for each, the vector before every turn and every block of turns."""

    def __init__(self) -> None:
        end = (0, 2 * INSERT, INSERT, 0)  # a lone system or user turn is no end
        self.vectors, steps, added = [end], [], []
        for vector in self.vectors:  # grows while it is read
            before = [with_inserts([min(cost + vector[to] for _, cost, to in options(kind, state)) for state in range(4)])
                      for kind in range(KINDS)]
            level = [tuple(c - min(v) for c in v) for v in before]
            self.vectors += [v for v in dict.fromkeys(level) if v not in self.vectors]
            steps.append([self.vectors.index(v) for v in level])
            added.append([min(v) for v in before])
        self.step, self.added = np.array(steps), np.array(added)
        block, total = self.step, self.added
        for _ in range(BLOCK - 1):  # one more turn ahead of those that the block has
            total = (total[:, :, None] + self.added[block]).reshape(len(self.vectors), -1)
            block = self.step[block].reshape(len(self.vectors), -1)
        self.block, self.block_added = block.astype(np.int16), total.astype(np.int16)
        self.edits = [[[self.first_edits(vector, kind, state) for state in range(4)] for kind in range(KINDS)]
                      for vector in self.vectors]
        self.closing = ["", "II", "I", ""]

    def first_edits(self, after: tuple[int, ...], kind: int, state: int) -> tuple[str, int]:
        """The cheapest edits up to and with a turn, first by letter, and the state they lead to.

        ``after`` holds the costs that come after the turn.
        """
        found, at = [], state
        for inserts in range(3):
            found += [(inserts * INSERT + cost + after[to], "I" * inserts + letter, to) for letter, cost, to in options(kind, at)]
            at = EXPECTED[at]
        _, letters, to = min(found)
        return letters, to

    def repair(self, kinds: np.ndarray) -> tuple[int, str]:
        """Lowest cost for a conversation of these turns, and its edits."""
        odd = len(kinds) % BLOCK
        # Turns are coded from the last to the first, as the tables are built that way.
        weights = KINDS ** np.arange(BLOCK)
        codes = (kinds[odd:].reshape(-1, BLOCK) * weights).sum(axis=1)
        ends, at, cost = np.zeros(len(codes) + 1, np.int64), 0, 0
        for i in range(len(codes) - 1, -1, -1):
            ends[i + 1] = at
            cost += int(self.block_added[at, codes[i]])
            at = int(self.block[at, codes[i]])
        ends[0] = at
        for kind in kinds[:odd][::-1]:
            cost += int(self.added[at, kind])
            at = int(self.step[at, kind])
        cost += self.vectors[at][START]

        letters, state = [], START
        starts = [0, *range(odd, len(kinds), BLOCK)] if odd else range(0, len(kinds), BLOCK)
        for start, end in zip(starts, ends if odd else ends[1:]):
            turns = kinds[start:odd if start < odd else start + BLOCK].tolist()
            costs = [int(end)]
            for kind in turns[:0:-1]:
                costs.append(int(self.step[costs[-1], kind]))
            for kind, vector in zip(turns, costs[::-1]):
                edits, state = self.edits[vector][kind][state]
                letters.append(edits)
        return cost, "".join(letters) + self.closing[state]


@cache
def repair_tables() -> RepairTables:
    return RepairTables()


def in_order(turns: DataFrame) -> tuple[Column, ...]:
    return F.col("turn").asc_nulls_first(), F.col("role"), F.col("mark")


def marked(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` without nulls in role and text, and a ``mark`` that equal turns share."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.xxhash64(role, text).alias("mark"))


def report_structure(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost of the cheapest repair, and its edits as letters in ``audit``.

    Only a few numbers of every turn are moved, so a conversation of any
    length fits: it takes about 30 bytes per turn.
    """
    letter = F.substring("role", 1, 1)
    role = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), letter) - 1, F.lit(-1))
    kind = F.when(role < 0, OTHER).otherwise(role)
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut_off = F.col("text").rlike(r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z")
    fields = marked(turns).select("conv_id", "turn", "role", "mark", kind.cast("int").alias("kind"), blank.alias("blank"),
                                  cut_off.alias("cut_off"))
    rows = fields.repartition("conv_id").sortWithinPartitions("conv_id", *in_order(fields))
    id_type = turns.schema["conv_id"].dataType
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    types = ", ".join([f"conv_id {id_type.simpleString()}", *(f"{n} long" for n in names), "audit string"])

    tables = repair_tables()  # built once here, and sent to the tasks

    def report(parts: list[pa.RecordBatch]) -> list:
        turn, mark, kind, blank, cut_off = (pa.chunked_array([p.column(i) for p in parts]) for i in range(1, 6))
        known = np.unique(turn.drop_null().to_numpy())
        gaps = int(known[-1] - known[0]) + 1 - len(known) if len(known) else 0
        kinds, blank, cut_off = kind.to_numpy(), blank.to_numpy(), cut_off.to_numpy().copy()
        repeated = np.ones(len(kinds), bool)
        repeated[np.unique(mark.to_numpy(), return_index=True)[1]] = False
        repeated &= ~blank
        cut_off &= ~blank & ~repeated
        pairs = kinds[:-1] * 4 + kinds[1:]
        illegal = len(pairs) - int(np.isin(pairs, (0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1)).sum())
        cost, audit = tables.repair(np.where(blank | repeated, MUST_GO, kinds + 4 * cut_off))
        return [gaps, int(blank.sum()), int(repeated.sum()), int(cut_off.sum()), illegal, cost, audit]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in by_conversation(batches):
            values = [pa.array([conv_id.as_py()], conv_id.type), *(pa.array([v]) for v in report(list(parts)))]
            yield pa.RecordBatch.from_arrays(values, names=["conv_id", *names, "audit"])

    return rows.drop("role").mapInArrow(run, types)


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, list[pa.RecordBatch]]]:
    """Each conversation of sorted batches with its rows, in as many pieces as there were batches."""
    conv_id, parts = None, []
    for batch in batches:
        ids = batch.column(0).to_pylist()
        start = 0
        for end in range(1, len(ids) + 1):
            if end == len(ids) or ids[end] != ids[start]:
                if parts and conv_id.as_py() != ids[start]:
                    yield conv_id, parts
                    parts = []
                conv_id = batch.column(0)[start]
                parts.append(batch.slice(start, end - start))
                start = end
    if parts:
        yield conv_id, parts


class Replay:
    """Applies the edits of one conversation to its turns as they pass by."""

    def __init__(self, edits: str) -> None:
        self.edits, self.at, self.state, self.last = edits, 0, START, len(edits.rstrip("I"))

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        while self.edits[self.at:self.at + 1] == "I":
            self.at, self.state = self.at + 1, EXPECTED[self.state]
            yield "I", ROLES[self.state], ""

    def apply(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """``edit, role, text`` of the turn, if it stays, and of new turns next to it."""
        yield from self.inserted()
        edit, self.at = self.edits[self.at], self.at + 1
        if edit != "D":
            self.state = SYSTEM if edit == "K" and role.startswith("s") else EXPECTED[self.state]
            yield edit, role if edit == "K" else ROLES[self.state], text
        if self.at == self.last:
            yield from self.inserted()


def repair_conversations(turns: DataFrame, report: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, position, edit, role, text`` of every turn that stays or is new.

    ``report`` is the result of :func:`report_structure`.  Its edits come
    first in each conversation and are then applied while the turns pass by,
    so no text is held.  Rows of a conversation lie together and in order.
    """
    own = marked(turns)
    edits = report.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(0).cast("long").alias("mark"), F.lit(0).alias("part"))
    rows = (own.withColumn("part", F.lit(1)).unionByName(edits).repartition("conv_id")
            .sortWithinPartitions("conv_id", "part", *in_order(own)).select("conv_id", "part", "role", "text"))
    id_type = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replay, position = Replay(""), 0
        for batch in batches:
            out = []
            for conv_id, part, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    replay, position = Replay(text), 0
                    continue
                for row in replay.apply(role, text):
                    out.append((conv_id, position, *row))
                    position += 1
            types = (batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)],
                                             names=["conv_id", "position", "edit", "role", "text"])

    return rows.mapInArrow(run, f"conv_id {id_type}, position long, edit string, role string, text string")


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation as ``role:text`` lines, taken while its rows pass by in order."""
    id_type = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, current = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current.as_py()], current.type), pa.array([digest.hexdigest()])],
                                              names=["conv_id", "repaired_sha256"])

        for batch in batches:
            for i, (position, role, text) in enumerate(zip(*(batch.column(c).to_pylist() for c in (1, 3, 4)))):
                if position == 0:
                    if digest:
                        yield done()
                    digest, current = hashlib.sha256(), batch.column(0)[i]
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
        if digest:
            yield done()

    return repaired.mapInArrow(run, f"conv_id {id_type}, repaired_sha256 string")


def check_conversations(turns: DataFrame) -> DataFrame:
    """Faults, repair cost, edits and the repaired conversation's digest for every conversation.

    ``gaps`` counts the missing turn numbers between the first and the last.
    A turn's first fault counts: ``blank`` (white space only), ``duplicate``
    (role and text came before) or ``truncated`` (does not end in ``.``, ``!``
    or ``?``).  The first two must go.  ``illegal`` counts neighbours whose
    roles do not follow each other.  ``audit`` gives the cheapest edits as
    letters: K(eep), R(erole), D(elete), I(nsert); the first by letter on ties.

    Turns without a number come first, and turns of one number are ordered by
    role and a hash of their text.  Null roles and texts are empty, a role is
    known by its first letter, rows without conv_id are one conversation, and
    other columns are ignored.
    """
    report = write_and_read(report_structure(turns), "conversation-reports")
    digests = digest_conversations(repair_conversations(turns, report)).withColumnRenamed("conv_id", "of_conv")
    return (report.join(digests, F.col("conv_id").eqNullSafe(F.col("of_conv")), "left").drop("of_conv")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256))))

"""Repair of conversations whose turns were lost, emptied, repeated, cut off or given a wrong role.

A whole conversation is an optional system turn and then pairs of a user's and an assistant's turn. The
turns are parsed by that grammar with every possible edit tried at every turn: keep it, delete it, give
it the other role, or insert an empty turn. A pair is reduced as soon as it is complete, so a parse stack
is told by its top alone, and of all stacks with equal tops only the cheapest is carried on. The few
stacks left share their oldest edits; those are final, and their turns are given out and forgotten. A
conversation therefore streams through one task however long it is.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from eventide.llm.frames import map_arrow

# Which turns may follow each stack top, by their initials; the last is the one that an edit can make.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
# After a pair, all that can follow these tops can follow too, at most this much dearer (a system turn then goes).
REPLACED = {"s": 0, "": 2}
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = {"su", "ua", "au"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
GONE = ("", None)
WHITE = " \t\n\v\f\r"
SETTLE_AFTER = 64  # edits; how often final turns are looked for, without an effect on the result

NUMBERS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = f"{', '.join(f'{name} long' for name in NUMBERS)}, audit string, repaired_sha256 string"


class Stacks:
    """The parse of one conversation: per stack top its cheapest cost and edits, equal costs by edits."""

    def __init__(self):
        self.tops = {"": (0, "")}
        self.waiting: list[tuple[str, str | None]] = []
        self.settled, self.top = [], ""
        self.cost = self.deleted = 0  # of the turns that had to go
        self.enough = SETTLE_AFTER

    def _merge(self, options: Iterable[tuple[str, int, str]], tops: dict[str, tuple[int, str]]) -> None:
        for top, cost, audit in options:
            if top not in tops or (cost, audit) < tops[top]:
                tops[top] = cost, audit

    def _insert(self) -> None:
        for _ in range(2):  # a third insertion would lead back to a top reached before
            self._merge([(FOLLOWERS[top][-1], cost + INSERT, audit + "I") for top, (cost, audit) in self.tops.items()], self.tops)

    def add(self, role: str, text: str | None, more: int) -> list[tuple[str, str]]:
        """Reads a turn, which must go if ``text`` is null and costs ``more`` if it stays; returns final turns."""
        self.cost += DELETE if text is None else 0
        self.waiting.append(GONE if text is None else (role, text))
        if text is None:  # an insertion can wait until after such turns
            self.deleted += 1
            return []
        self._after_deletions()
        self._insert()
        tops: dict[str, tuple[int, str]] = {}
        for top, (cost, audit) in self.tops.items():
            self._merge([(top, cost + DELETE, audit + "D"), (FOLLOWERS[top][-1], cost + more + REROLE, audit + "R")], tops)
            if role and role[0] in FOLLOWERS[top]:
                self._merge([(role[0], cost + more, audit + "K")], tops)
        for top, spare in REPLACED.items():
            if "a" in tops and top in tops and tops[top][0] > tops["a"][0] + spare:
                del tops[top]
        self.tops = tops
        if len(self.waiting) < self.enough:
            return []
        turns = self._settle(commonprefix([audit for _, audit in tops.values()]))
        self.enough = max(SETTLE_AFTER, 2 * len(self.waiting))
        return turns

    def _after_deletions(self) -> None:
        """Adds the turns that had to go to the edits of every stack."""
        if self.deleted:
            self.tops = {top: (cost, audit + "D" * self.deleted) for top, (cost, audit) in self.tops.items()}
            self.deleted = 0

    def _settle(self, edits: str) -> list[tuple[str, str]]:
        """Carries out the oldest edits, which all stacks share."""
        turns, used = [], 0
        for edit in edits:
            role, text = ("", "") if edit == "I" else self.waiting[used]
            used += edit != "I"
            if edit != "D":
                self.top = role[0] if edit == "K" else FOLLOWERS[self.top][-1]
                turns.append((role if edit == "K" else ROLES[self.top], text))
        del self.waiting[:used]
        self.tops = {top: (cost, audit[len(edits):]) for top, (cost, audit) in self.tops.items()}
        self.settled.append(edits)
        return turns

    def finish(self) -> tuple[int, str, list[tuple[str, str]]]:
        """The cost and edits of the cheapest whole parse, and the turns not given out before."""
        self._after_deletions()
        self._insert()
        cost, audit = min(self.tops[top] for top in COMPLETE if top in self.tops)
        turns = self._settle(audit)
        return self.cost + cost, "".join(self.settled), turns


class Conversation:
    """One conversation as its turns come in: the faults found so far and the parse."""

    def __init__(self):
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.first_turn = self.last_turn = None
        self.numbers = 0
        self.initial = None
        self.stacks = Stacks()

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> list[tuple[str, str]]:
        """Reads the next turn; ``seen`` tells whether an earlier one equals it."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.numbers += 1
        initial = role[:1]
        self.faults["illegal"] += self.initial is not None and self.initial + initial not in LEGAL_PAIRS
        self.initial = initial
        said = text.rstrip(WHITE)
        fault = "blank" if not said else "duplicate" if seen else None if said[-1] in ".!?" else "truncated"
        if fault:
            self.faults[fault] += 1
        return self.stacks.add(role, None if fault in ("blank", "duplicate") else text, TRUNCATED if fault else 0)

    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.numbers if self.numbers else 0


def _in_order(turns: DataFrame, id_col: str) -> DataFrame:
    """The turns ``(conv, turn, role, text, seen)`` with every conversation in one partition, in order."""
    rows = turns.select(F.col(id_col).alias("conv"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    equal = Window.partitionBy("conv", F.xxhash64("role", "text")).orderBy(F.col("turn").asc_nulls_first())
    return (rows.withColumn("seen", F.row_number().over(equal) > 1).repartition("conv")
            .sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text", "seen"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation, list, bool]]:
    """The turns that become final, in order: conversation id, conversation, turns and whether it is over."""
    current, talk = None, None
    for batch in batches:
        for conv, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if talk is None or conv != current:
                if talk is not None:
                    yield current, talk, [], True
                current, talk = conv, Conversation()
            final = talk.add(*turn)
            if final:
                yield current, talk, final, False
    if talk is not None:
        yield current, talk, [], True


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*some), schema)], schema=schema)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    digest, begun = hashlib.sha256(), False
    for conv, talk, turns, over in _conversations(batches):
        cost, audit, rest = talk.stacks.finish() if over else (0, "", [])
        for role, text in turns + rest:
            digest.update(f"{chr(10) * begun}{role}:{text}".encode())
            begun = True
        if over:
            yield conv, talk.gaps(), *talk.faults.values(), cost, audit, digest.hexdigest()
            digest, begun = hashlib.sha256(), False


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    place = 0
    for conv, talk, turns, over in _conversations(batches):
        for role, text in turns + (talk.stacks.finish()[2] if over else []):
            yield conv, place, role, text
            place += 1
        place = 0 if over else place


def _per_conversation(turns: DataFrame, id_col: str, read: Callable, columns: str) -> DataFrame:
    """What ``read`` makes of the turns in order, as a table of the id (named ``conv``) and ``columns``."""
    schema = StructType([StructField("conv", turns.schema[id_col].dataType), *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)
    return map_arrow(_in_order(turns, id_col), lambda batches: _batches(read(batches), arrow), schema)


def repaired_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns of the repaired conversations: id, ``turn`` (from 0), ``role`` and ``text``.

    See ``repair_report`` for the rules. A conversation without a turn worth keeping has no rows.
    """
    return _per_conversation(turns, id_col, _repaired, "turn long, role string, text string").withColumnRenamed("conv", id_col)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: id, what was wrong with it, and the cheapest edits that repair it.

    ``turns`` has the columns ``turn``, ``role`` and ``text`` beside the id; others are ignored. Turns are
    read by number, null first, and equal numbers by role and text. A null role or text counts as one
    space. ``gaps`` are missing turn numbers. Each turn's first fault counts: ``blank`` (no character but
    white space), ``duplicate`` (equal in role and text to an earlier turn) or ``truncated`` (no ``.``,
    ``!`` or ``?`` at its end). ``illegal`` are neighbouring roles that no whole conversation has.

    ``audit`` has a letter per edit: Keep (cost 0), Rerole (1), Delete (2, required for blank and duplicate
    turns) and Insert (5); truncated turns that stay cost 5 more. The least ``cost`` wins, then the least
    audit. ``repaired_sha256`` is the digest of the repaired turns as lines ``role:text``. The conversations
    of the table ``conversations`` without a turn have a row too, without faults or edits.
    """
    found = _per_conversation(turns, id_col, _reports, REPORT)
    if conversations is not None:
        ids = conversations.select(F.col(id_col).alias("id")).distinct()
        found = ids.join(found, F.col("id").eqNullSafe(F.col("conv")), "left").drop("conv").withColumnRenamed("id", "conv")
        found = found.fillna(0, NUMBERS).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return found.withColumnRenamed("conv", id_col)

"""Repair chat transcripts whose turns are missing, repeated, cut off or wrongly labelled.

A sound transcript has an optional system turn and then user and assistant turns in
alternation, ending with the assistant.  The cheapest edits that make one sound are found by
dynamic programming over the turns in order.  Spark brings a conversation's turns together
and sorts them, on disk where they are many; Python then passes over them once.  Between
turns it only needs one cost, place and text hash for each of four states.  Which edits led
there takes four bytes a turn, which giant conversations keep in a temporary file.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: States: nothing yet, after a system, a user or an assistant turn.  A transcript may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
ALLOWED = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
NAMES = {"u": "user", "a": "assistant"}
WHITE = " \t\n\v\f\r"
IN_ORDER = {"su", "ua", "au"}
#: Edits for one turn: up to two insertions before it, then what happens to itself.
STEPS = [INSERT * n + edit for n in range(3) for edit in (KEEP, REROLE, DELETE)]
MEMORY = 1 << 24  # bytes of edits kept in memory for a conversation


@lru_cache(maxsize=None)
def moves(initial: str, must_go: bool, truncated: bool) -> list[tuple]:
    """All useful edits for a turn: state before, state after, cost, edits, inserted lines, new role.

    The new role is None for a deleted turn and empty for a kept one.
    """
    best: dict[tuple, tuple] = {}
    for before in range(4):
        state, cost, edits, lines = before, 0, "", ""
        for _ in range(3):
            found = [(cost + DELETE_COST, edits + DELETE, state, lines, None)]
            for letter in "" if must_go else ALLOWED[state]:
                kept = cost + TRUNCATED_COST * truncated
                if letter == initial:
                    found.append((kept, edits + KEEP, AFTER[letter], lines, ""))
                elif letter in NAMES:
                    found.append((kept + REROLE_COST, edits + REROLE, AFTER[letter], lines, NAMES[letter]))
            for move in found:
                at = before, move[2]
                best[at] = min(best.get(at, move), move, key=lambda m: m[:2])
            letter = ALLOWED[state][-1]
            state, cost, edits, lines = AFTER[letter], cost + INSERT_COST, edits + INSERT, lines + f"\n{NAMES[letter]}:"
    return [(before, after, cost, edits, lines, role) for (before, after), (cost, edits, _, lines, role) in best.items()]


class Transcript:
    """One conversation, turn by turn in order.

    Of equally cheap edits the alphabetically first win.  ``rank`` orders the edits so far that
    lead to each state; no two of them are the beginning of one another, so later edits don't
    change that order.
    """

    def __init__(self):
        self.paths = {START: (0, 0, hashlib.sha256())}  # cost, rank, hash of the repaired text
        self.steps = tempfile.SpooledTemporaryFile(max_size=MEMORY)
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.last = self.initial = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        """``seen``: an earlier turn has the same role and text."""
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1
        self.illegal += self.turns > 0 and self.initial + role[:1] not in IN_ORDER
        self.initial, self.turns = role[:1], self.turns + 1
        end = text.rstrip(WHITE)[-1:]
        blank, truncated = not end, end not in (".", "!", "?")
        self.blank += blank
        self.duplicate += seen and not blank
        self.truncated += truncated and not blank and not seen

        best: dict[int, tuple] = {}
        for before, after, cost, edits, lines, new in moves(self.initial, blank or seen, truncated):
            if before in self.paths:
                so_far, rank, _ = self.paths[before]
                choice = so_far + cost, rank, edits, before, lines, new
                if after not in best or choice < best[after]:
                    best[after] = choice
        ranks = {after: i for i, after in enumerate(sorted(best, key=lambda s: best[s][1:3]))}
        paths, steps = {}, bytearray(b"\xff" * 4)
        for after, (cost, _, edits, before, lines, new) in best.items():
            line = lines if new is None else f"{lines}\n{new or role}:{text}"
            paths[after] = cost, ranks[after], self._extended(before, line)
            steps[after] = before << 4 | STEPS.index(edits)
        self.paths = paths
        self.steps.write(steps)

    def _extended(self, state: int, lines: str):
        """The state's text hash with more lines; each of them starts with a line break."""
        done = self.paths[state][2]
        if lines:
            done = done.copy()
            done.update((lines[1:] if state == START else lines).encode())
        return done

    def result(self) -> tuple:
        """Gaps, blank, duplicate, truncated and illegal turns, cost, edits and hash of the repaired text."""
        ends = {START: ("", ""), SYSTEM: (INSERT * 2, "\nuser:\nassistant:"), USER: (INSERT, "\nassistant:"), ASSISTANT: ("", "")}
        cost, _, edits, state = min((c + INSERT_COST * len(ends[s][0]), rank, ends[s][0], s) for s, (c, rank, _) in self.paths.items())
        digest = self._extended(state, ends[state][1]).hexdigest()
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        with self.steps:
            parts, block = [edits], 1 << 16
            for start in reversed(range(0, 4 * self.turns, 4 * block)):
                self.steps.seek(start)
                steps, taken = self.steps.read(4 * block), []
                for i in reversed(range(0, len(steps), 4)):
                    taken.append(STEPS[steps[i + state] & 15])
                    state = steps[i + state] >> 4
                parts.append("".join(reversed(taken)))
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(reversed(parts)), digest


def _sorted_turns(turns: DataFrame, *extra: str) -> DataFrame:
    """Each conversation's turns in order in one partition.  Ids and turns travel as text, so that nulls don't turn
    them into floating-point numbers."""
    return turns.sortWithinPartitions("conv_id", *extra, "turn", "role", "text").select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", *extra, *(c for c in ("seen",) if c in turns.columns))


def _known_columns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("bigint"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))


def repair(turns: DataFrame) -> DataFrame:
    """Find every conversation's faults and the cheapest edits that make it sound.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns
    are taken by number, null first, and those of one number by role and text.  A null role or
    text counts as one space; a null ``conv_id`` is a conversation like any other.  Blank turns
    and repeated ones must go.  Returns one row per conversation: ``gaps`` in the numbers,
    ``blank``, ``duplicate``, ``truncated`` and ``illegal`` turns, and ``cost``, ``audit`` and
    ``repaired_sha256`` of the repair.  ``audit`` has one letter for each edit in order: K keep,
    R change the role, D delete, I insert an empty turn.
    """
    kind = turns.schema["conv_id"].dataType
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, transcript, done = None, None, []
        for batch in batches:
            for conv, turn, role, text, seen in zip(*(batch[c] for c in ("conv_id", "turn", "role", "text", "seen"))):
                if transcript is None or conv != key:
                    if transcript:
                        done.append((key, *transcript.result()))
                    key, transcript = conv, Transcript()
                transcript.add(None if turn is None else int(turn), role, text, seen)
            if done:
                yield pd.DataFrame(done, columns=columns)
                done = []
        if transcript:
            yield pd.DataFrame([(key, *transcript.result())], columns=columns)

    # One shuffle: partitions by conversation also hold all copies of a turn.
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged = _known_columns(turns).repartition("conv_id").withColumn("seen", F.row_number().over(copies) > 1)
    found = _sorted_turns(flagged).mapInPandas(
        run, "conv_id string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(kind))


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Carry out the edits that :func:`repair` found for the same ``turns``.

    Returns the sound transcripts: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit``
    (K, R or I).  A conversation's edits travel as a first row of its own, before its turns.
    """
    kind = turns.schema["conv_id"].dataType
    columns = ["conv_id", "place", "role", "text", "edit"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, edits, state, place = None, "", START, 0
        at, done = 0, []

        def write(role: str, text: str, edit: str) -> None:
            nonlocal state, place
            done.append((key, place, role, text, edit))
            state, place = AFTER[role[0]], place + 1

        def insert() -> None:
            nonlocal at
            while edits[at:at + 1] == INSERT:
                write(NAMES[ALLOWED[state][-1]], "", INSERT)
                at += 1

        for batch in batches:
            for conv, role, text, is_turn in zip(*(batch[c] for c in ("conv_id", "role", "text", "is_turn"))):
                if not is_turn:
                    insert()
                    key, edits, state, place, at = conv, text, START, 0, 0
                    continue
                insert()
                if edits[at] != DELETE:
                    write(role if edits[at] == KEEP else NAMES[ALLOWED[state][-1]], text, edits[at])
                at += 1
            yield pd.DataFrame(done, columns=columns)
            done = []
        insert()
        yield pd.DataFrame(done, columns=columns)

    first = repairs.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    together = _known_columns(turns).withColumn("is_turn", F.lit(True)).unionByName(first).repartition("conv_id")
    return _sorted_turns(together, "is_turn").mapInPandas(
        run, "conv_id string, place bigint, role string, text string, edit string").withColumn("conv_id", F.col("conv_id").cast(kind))

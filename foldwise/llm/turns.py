"""Repair conversations so that user and assistant take turns, at the least cost.

All rows of a conversation go to one partition, each as two: a small one without
its text and a full one. Sorted, they arrive as a stream: first the small rows
from the last turn to the first, along which the least cost to the end is carried
for each state of the conversation, then the full ones from the first turn to the
last, which follow the cheapest edits. Between the two passes only one byte per
row is kept, packed in blocks, so a conversation of any length fits.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from foldwise.llm.support import prepare

# What a conversation so far ends in: nothing, a system turn, a user turn, an answer.
START, SYSTEM, USER, ANSWER = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ANSWER}
# The role that may come next (a system turn only at the start, and only if it is there).
NEXT = {START: "u", SYSTEM: "u", USER: "a", ANSWER: "u"}
NAMES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# Least cost to finish after the last row, by inserting what is missing.
END = (0, 2 * INSERT, INSERT, 0)
EDITS = "DIKR"  # delete, insert, keep, rerole; of equally cheap edits the first is taken
BLOCK_ROWS = 1 << 16
MARKS = r"[.!?]"
FIELDS = ("conv_id", "full", "turn", "numbered", "role", "fault", "text")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
          "cost long, audit string, repaired_sha256 string")


def step_back(after: tuple, initial: str, fault: int) -> tuple[tuple, int]:
    """Least cost from before a row to the end, by state, and the first edit of each state.

    `fault`: 0 none, 1 truncated, 2 to be deleted. The edits are two bits for each state.
    """
    extra = TRUNCATED if fault == 1 else 0
    ways = []
    for state in range(4):
        way = {"D": DELETE + after[state]}
        if fault < 2:
            way["R"] = REROLE + extra + after[AFTER[NEXT[state]]]
            if initial == NEXT[state] or initial == "s" and state == START:
                way["K"] = extra + after[AFTER[initial]]
        ways.append(way)
    least = [min(way.values()) for way in ways]
    for _ in range(3):  # insertions lead from state to state before the same row
        least = [min(n, INSERT + least[AFTER[NEXT[s]]]) for s, n in enumerate(least)]
    edits = 0
    for state, way in enumerate(ways):
        way["I"] = INSERT + least[AFTER[NEXT[state]]]
        edits |= next(i for i, e in enumerate(EDITS) if way.get(e) == least[state]) << 2 * state
    return tuple(least), edits


class _Conversation:
    """What is known of the conversation whose rows are arriving."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.turns = self.first = self.last = self.later = None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.base, self.costs = 0, END  # costs are kept small: `base` comes on top
        self.blocks: list[bytes] = []  # edits of whole blocks, last rows first
        self.open = bytearray()
        self.state, self.audit, self.started = START, [], False
        self.hash = hashlib.sha256()

    def look_back(self, turn: int, numbered: bool, initial: str, fault: str, known: dict) -> None:
        """Take in a small row; they come last turn first."""
        if numbered and turn != self.first:
            self.last = turn if self.last is None else self.last
            self.first, self.turns = turn, (self.turns or 0) + 1
        if fault:
            self.counts[fault] += 1
        if self.later is not None and initial + self.later not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.later = initial
        key = (self.costs, initial, 2 if fault in ("blank", "duplicate") else int(fault == "truncated"))
        if key not in known:
            costs, edits = step_back(*key)
            known[key] = min(costs), tuple(c - min(costs) for c in costs), edits
        more, self.costs, edits = known[key]
        self.base += more
        self.open.append(edits)
        if len(self.open) == BLOCK_ROWS:
            self.blocks.append(zlib.compress(bytes(self.open), 1))
            self.open = bytearray()

    def _write(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.started else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        self.started = True

    def repair(self, role: str, text: str) -> None:
        """Edit a full row; they come first turn first."""
        if not self.open:
            self.open = bytearray(zlib.decompress(self.blocks.pop()))
        edits = self.open.pop()
        while (edit := EDITS[edits >> 2 * self.state & 3]) == "I":
            self._insert()
        self.audit.append(edit)
        if edit != "D":
            initial = role[:1] if edit == "K" else NEXT[self.state]
            self._write(role if edit == "K" else NAMES[initial], text)
            self.state = AFTER[initial]

    def _insert(self) -> None:
        initial = NEXT[self.state]
        self._write(NAMES[initial], "")
        self.audit.append("I")
        self.state = AFTER[initial]

    def report(self) -> tuple:
        while END[self.state]:
            self._insert()
        gaps = 0 if self.turns is None else self.last - self.first + 1 - self.turns
        return (self.conv_id, gaps, *self.counts.values(), self.base + self.costs[START],
                "".join(self.audit), self.hash.hexdigest())


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reports of the conversations of a partition, whose rows arrive in order."""
    names = [f.split()[0] for f in REPORT.split(", ")]
    known: dict = {}  # steps seen before: a few dozen
    now = None
    for batch in batches:
        done = []
        for conv, full, turn, numbered, role, fault, text in zip(*map(batch.get, FIELDS), strict=True):
            if now is None or conv != now.conv_id:
                if now is not None:
                    done.append(now.report())
                now = _Conversation(conv)
            if full:
                now.repair(role, text)
            else:
                now.look_back(turn, numbered, role[:1], fault, known)
        if done:
            yield pd.DataFrame(done, columns=names)
    if now is not None:
        yield pd.DataFrame([now.report()], columns=names)


def _fault(text: Column, repeated: Column) -> Column:
    """A row's first fault: blank, duplicate or truncated; '' without one."""
    end = F.substring(F.rtrim(text, F.lit(" \t\n\v\f\r")), -1, 1)
    return (F.when(end == "", "blank").when(repeated, "duplicate")
            .when(end.rlike(MARKS), "").otherwise("truncated"))


def repair_conversations(turns: DataFrame, missing: str = " ") -> DataFrame:
    """One row for each conv_id of `turns` (conv_id, turn, role, text): its faults and its repair.

    Counts: gaps (turn numbers missing between the first and last), rows that
    are blank, duplicate (role and text stand earlier in the conversation) or
    truncated (not ended by a mark), and illegal neighbours. The repair gives
    an optional system turn, then user and assistant in pairs; roles are told
    by their first letter. Blank and duplicate rows are deleted (cost 3, as for
    any row), others kept, given another role (2) or deleted; turns without text
    are inserted (2); a truncated row that stays costs 1. audit has the initials
    of the cheapest edits in order, the least such text if several cost the
    same; repaired_sha256 is the digest of the repaired turns.

    Rows go by turn, those without one first, then by role and text. A null
    role or text reads as `missing`. Repeated rows are duplicates. Texts may
    have any length, and conversations any number of rows. Rows without a
    conv_id belong to no conversation. An empty table gives no rows.
    """
    prepare(turns.sparkSession)
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(missing)).alias("role"),
        F.coalesce("text", F.lit(missing)).alias("text")).repartition("conv_id")
    # Both windows sort within the partitions that are there; spilled rows don't count as memory.
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = W.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("place")
    placed = rows.withColumn("place", F.row_number().over(order)).withColumn(
        "repeated", F.row_number().over(same) > 1)
    small = F.struct(F.lit(False).alias("full"), (-F.col("place")).alias("at"),
                     _fault(F.col("text"), F.col("repeated")).alias("fault"), F.lit("").alias("text"))
    full = F.struct(F.lit(True).alias("full"), F.col("place").alias("at"), F.lit("").alias("fault"), "text")
    both = placed.select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"),
                         F.isnotnull("turn").alias("numbered"), "role", F.inline(F.array(small, full)))
    return both.sortWithinPartitions("conv_id", "full", "at").select(*FIELDS).mapInPandas(_repair, REPORT)

"""Repairing the structure of conversations with the fewest edits, as streams that need no conversation in memory.

A well-formed conversation is an optional system turn followed by pairs of a user and an assistant turn.
Turns are repartitioned by conversation and sorted, and two passes stream over them.  The first runs from the
last turn to the first.  Its state, the least cost of finishing from each point of the pattern, is carried from one batch to the
next; what to do with a turn takes one byte, and these bytes are spilled as blocks to a stored table.  The second pass
runs forward over turns and blocks merged in one order, and applies the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.sources.workspace import stage

# Edits by initial, in the order in which equally cheap ones are preferred: delete, insert, keep, give another role.
EDITS = "DIKR"
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED_COST = 3
# Points of the pattern: start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a kept turn leads, by point and initial of its role.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The role that an inserted turn or one with a new role takes at each point, and where it leads.
WANTED = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# What it costs to finish at each point when no turns are left.
FINISH = (0, 6, 3, 0)
LEGAL_PAIRS = ("su", "ua", "au")

BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
FAULTS = {BLANK: "blank", DUPLICATE: "duplicate", TRUNCATED: "truncated"}
COUNTS = ("gaps", *FAULTS.values(), "illegal", "cost")
SPACE = r"\x20\x09-\x0D"
PLACE = ("conv_id", "turn", "role", "text_hash")
# Numbers that can be null travel as text, as pandas would turn them into floating point.
BLOCKS = "conv_id string, turn string, role string, text_hash long, block long, edits binary, counts array<long>"
SUMMARY = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
           "repaired_sha256 string")
TURNS = "conv_id string, position long, role string, text string, edit string"


@lru_cache(maxsize=None)
def cheapest_edits(after: tuple[int, ...], initial: str, fault: int) -> tuple[tuple[int, ...], int]:
    """Costs of finishing before a turn, given those after it, and the edit to make at each point in two bits each.

    Costs differ by a few edits at most; given relative to that of the start, only few cases ever occur.
    """
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    options: list[dict[str, int]] = []
    for point in range(4):
        costs = {"D": COSTS["D"] + after[point]}
        if fault not in (BLANK, DUPLICATE):
            costs["R"] = COSTS["R"] + extra + after[WANTED[point]]
            if (point, initial) in KEPT:
                costs["K"] = extra + after[KEPT[point, initial]]
        options.append(costs)
    # At most three turns are worth inserting in a row.
    for _ in range(3):
        for point in range(4):
            options[point]["I"] = COSTS["I"] + min(options[WANTED[point]].values())
    chosen = [min(costs, key=lambda edit: (costs[edit], edit)) for costs in options]
    costs = [option[edit] for option, edit in zip(options, chosen)]
    return tuple(costs), sum(EDITS.index(edit) << 2 * point for point, edit in enumerate(chosen))


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")])


def _as_text(*names: str) -> dict[str, Column]:
    return {name: F.col(name).cast("string") for name in names}


def _as_number(*names: str) -> dict[str, Column]:
    return {name: F.col(name).cast("long") for name in names}


class _Plan:
    """State of the backward pass: the costs of finishing after the turns still to come, and what was seen last."""

    def __init__(self, conv_id: str | None):
        self.conv_id = conv_id
        self.after = FINISH
        self.blocks = 0
        self.turn: int | None = None
        self.initial: str | None = None
        self.start_block()

    def start_block(self) -> None:
        self.edits = bytearray()
        self.counts = dict.fromkeys(COUNTS, 0)

    def take_turn(self, turn: str | None, role: str, text_hash: int, fault: int) -> None:
        self.place = (self.conv_id, turn, role, text_hash)
        initial = role[:1]
        costs, edit = cheapest_edits(self.after, initial, fault)
        self.edits.append(edit)
        # Only the growth of the start's cost is counted, so costs stay small and repeat.
        self.counts["cost"] += costs[START]
        self.after = tuple(cost - costs[START] for cost in costs)
        if fault:
            self.counts[FAULTS[fault]] += 1
        self.counts["illegal"] += self.initial is not None and initial + self.initial not in LEGAL_PAIRS
        number = None if turn is None else int(turn)
        if number is not None and self.turn is not None and number != self.turn:
            self.counts["gaps"] += self.turn - number - 1
        self.turn, self.initial = number, initial

    def end_block(self) -> tuple:
        """The block's row: the place of its first turn, and the edits in forward order."""
        row = (*self.place, self.blocks, bytes(reversed(self.edits)), list(self.counts.values()))
        self.blocks += 1
        self.start_block()
        return row


def _plan_edits(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of edits for turns that come last to first; a block ends with its conversation or its batch."""
    plan = None
    for frame in frames:
        rows = []
        for conv_id, *turn in zip(*(frame[name] for name in (*PLACE, "fault"))):
            if plan is None or conv_id != plan.conv_id:
                if plan is not None and plan.edits:
                    rows.append(plan.end_block())
                plan = _Plan(conv_id)
            plan.take_turn(*turn)
        if plan is not None and plan.edits:
            rows.append(plan.end_block())
        yield _frame(rows, BLOCKS)


class _Repair:
    """Edits of one conversation, applied turn by turn."""

    def __init__(self, conv_id: str | None):
        self.conv_id = conv_id
        self.point = START
        self.edits = bytearray()
        self.used = 0
        self.counts = [0] * len(COUNTS)

    def take_block(self, edits: bytes, counts: list[int]) -> None:
        self.edits = self.edits[self.used:] + edits
        self.used = 0
        self.counts = [total + count for total, count in zip(self.counts, counts)]

    def _wanted(self) -> str:
        self.point = WANTED[self.point]
        return ROLES[self.point]

    def take_turn(self, role: str, text: str) -> Iterator[tuple[str, str | None, str | None]]:
        """Edits up to and including this turn: initial, role and text; a deleted turn has neither."""
        choices = self.edits[self.used]
        self.used += 1
        while (edit := EDITS[choices >> 2 * self.point & 3]) == "I":
            yield edit, self._wanted(), ""
        if edit == "D":
            yield edit, None, None
        elif edit == "R":
            yield edit, self._wanted(), text
        else:
            self.point = KEPT[self.point, role[:1]]
            yield edit, role, text

    def finish(self) -> Iterator[tuple[str, str, str]]:
        """Turns to insert after the last one."""
        while FINISH[self.point]:
            yield "I", self._wanted(), ""


def _edited(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[_Repair, list, bool]]:
    """Runs of edits of one conversation, and whether the conversation ends with them; a run lies in one batch."""
    repair = None
    for frame in frames:
        run: list = []
        for conv_id, role, text, edits, counts in zip(*(frame[name] for name in ("conv_id", "role", "text", "edits", "counts"))):
            if repair is None or conv_id != repair.conv_id:
                if repair is not None:
                    yield repair, [*run, *repair.finish()], True
                repair, run = _Repair(conv_id), []
            if edits is not None:
                repair.take_block(edits, counts)
            else:
                run.extend(repair.take_turn(role, text))
        if repair is not None:
            yield repair, run, False
    if repair is not None:
        yield repair, list(repair.finish()), True


def _summaries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows: list[tuple] = []
    digest, audit, turns = hashlib.sha256(), [], 0
    for repair, run, ended in _edited(frames):
        audit.append("".join(edit for edit, _, _ in run))
        for _, role, text in run:
            if role is not None:
                digest.update(f"{chr(10) if turns else ''}{role}:{text}".encode())
                turns += 1
        if ended:
            rows.append((repair.conv_id, *repair.counts, "".join(audit), digest.hexdigest()))
            digest, audit, turns = hashlib.sha256(), [], 0
            if len(rows) == 1000:
                yield _frame(rows, SUMMARY)
                rows = []
    yield _frame(rows, SUMMARY)


def _turns(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    position = 0
    for repair, run, ended in _edited(frames):
        kept = [(role, text, edit) for edit, role, text in run if role is not None]
        yield _frame([(repair.conv_id, position + number, *turn) for number, turn in enumerate(kept)], TURNS)
        position = 0 if ended else position + len(kept)


def _merged(turns: DataFrame, work_dir: str) -> DataFrame:
    """Turns and blocks of edits of each conversation in one order, a block no later than its turns."""
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("text_hash", F.xxhash64("text"))
    last_character = F.regexp_extract("text", rf"([^{SPACE}])[{SPACE}]*\z", 1).alias("last_character")
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text_hash").orderBy(F.asc_nulls_first("turn")))
    fault = F.when(F.col("last_character") == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(
        ~F.col("last_character").isin(".", "!", "?"), TRUNCATED).otherwise(0)
    marked = turns.select(*PLACE, last_character).repartition("conv_id").withColumn("copy", copy).withColumn("fault", fault)
    backward = marked.sortWithinPartitions(
        "conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text_hash"), F.desc("copy"))
    blocks = stage(backward.select(*PLACE, "fault").withColumns(_as_text("conv_id", "turn")).mapInPandas(_plan_edits, BLOCKS).withColumns(
        _as_number("conv_id", "turn")), f"{work_dir}/edits")
    both = turns.unionByName(blocks, allowMissingColumns=True).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "role", "text_hash", F.desc_nulls_last("block"))
    return both.select("conv_id", "role", "text", "edits", "counts").withColumns(_as_text("conv_id"))


def repair_conversations(turns: DataFrame, work_dir: str, conversation_ids: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation of ``turns(conv_id, turn, role, text)``, and its cheapest repair.

    Turns are taken in the order of ``turn``, nulls first and ties by role and text.  A turn's first fault counts:
    ``blank`` (only white space, or null), ``duplicate`` (role and text seen earlier) or ``truncated`` (the last
    character is none of ``.!?``).  ``gaps`` counts missing turn numbers, ``illegal`` neighbouring roles that do
    not follow each other in a well-formed conversation.

    Keeping a turn is free, deleting it costs 4, giving it another role or inserting an empty turn costs 3, and so
    does leaving a truncated turn.  Blank and duplicate turns are always deleted.  ``cost`` is that of the cheapest
    edits, ``audit`` their initials in order (of equally cheap ones, the first by alphabet) and ``repaired_sha256`` the digest of
    the repaired turns as lines ``role:text``.

    Returns a row per conversation, a null ``conv_id`` being one of its own.  With ``conversation_ids``, a
    table with that column, it returns a row for each of those instead, also for those without turns.
    """
    found = _merged(turns, work_dir).mapInPandas(_summaries, SUMMARY).withColumns(_as_number("conv_id"))
    if conversation_ids is None:
        return found
    ids = conversation_ids.select(F.col("conv_id").alias("asked")).distinct()
    joined = ids.join(found, F.col("asked").eqNullSafe(F.col("conv_id")), "left")
    empty = {name: F.lit("" if name == "audit" else hashlib.sha256().hexdigest() if name == "repaired_sha256" else 0)
             for name in found.columns[1:]}
    return joined.select(F.col("asked").alias("conv_id"), *(F.coalesce(name, value).alias(name) for name, value in empty.items()))


def repaired_turns(turns: DataFrame, work_dir: str) -> DataFrame:
    """The turns of every conversation after its repair (see ``repair_conversations``).

    Returns ``conv_id``, ``position`` (from 0), ``role``, ``text`` and ``edit``: K for a kept turn, R for one with a
    new role, I for an inserted one.
    """
    return _merged(turns, work_dir).mapInPandas(_turns, TURNS).withColumns(_as_number("conv_id"))

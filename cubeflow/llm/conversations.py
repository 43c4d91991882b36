"""Repairs conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by questions that are
each answered. The cheapest edits that lead there are looked up in :mod:`edit_lattice`.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cubeflow.llm.edit_lattice import ASSISTANT, KEPT, NEXT, OTHER, START, UNFIT, USER, cheapest_edits

ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = ("blank", "duplicate", "truncated")
ALTERNATING = {"su", "ua", "au"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
#: The turns of one conversation stay in memory up to this size; more go to a file of the task.
MEMORY_BYTES = 32 << 20
#: Rows are handed back in batches of about this many characters.
BATCH_CHARS = 8 << 20


def _kind(role: str, fault: str | None) -> str:
    """The turn as a character of the lattice."""
    if fault in ("blank", "duplicate"):
        return UNFIT
    initial = role[:1] if role[:1] in ("s", "u", "a") else OTHER
    return initial.upper() if fault == "truncated" else initial


def _repaired(kinds: str, audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The turns after the edits of ``audit``."""
    state, at = START, 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "K":
            state = KEPT[state, kinds[at].lower()]
        elif edit != "D":
            state = NEXT[state]
            role = ROLE_NAMES[state]
        at += edit != "I"
        if edit != "D":
            yield role, text


def _repair(rows: Iterator[tuple]) -> Iterator[tuple[str | None, str | None, dict | None]]:
    """(role, text, None) for each repaired turn of one conversation, then (None, None, report)."""
    report = dict.fromkeys(("gaps", *FAULTS, "illegal"), 0)
    kinds, before, first, last, distinct = [], None, None, None, 0
    with SpooledTemporaryFile(MEMORY_BYTES) as store:
        for turn, role, text, fault in rows:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if fault:
                report[fault] += 1
            report["illegal"] += before is not None and before + role[:1] not in ALTERNATING
            before = role[:1]
            kinds.append(_kind(role, fault))
            pickle.dump((role, text), store)
        if first is not None:
            report["gaps"] = last - first + 1 - distinct
        kinds = "".join(kinds)
        report["cost"], report["audit"] = cheapest_edits(kinds)
        store.seek(0)
        for role, text in _repaired(kinds, report["audit"], iter(lambda: pickle.load(store), None)):
            yield role, text, None
    yield None, None, report


def repair_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired turns of every conversation, and a report on each.

    Rows have ``conversation``, ``role``, ``text`` and ``report``. Those of a conversation
    follow each other in their order in one partition. The last one has no role or text, but the
    report: ``gaps`` (missing turn numbers), turns that are ``blank``, a ``duplicate`` of an earlier one or
    ``truncated`` (no end of a sentence), neighbours whose roles do not alternate (``illegal``),
    and the ``cost`` and ``audit`` of the edits: K(eep), R(ewrite the role), D(elete), I(nsert).
    Of edits that cost the same, the audit that comes first by alphabet is taken.

    Turns come by number, those without one first, then by role and text. A null role or
    text counts as one space, so such a text is blank; a repeated row is a duplicate. Other columns are left out.
    A conversation is read in one pass and kept in a file if it is long.
    """
    space = F.lit(" \t\n\x0b\f\r")
    frame = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    ).repartition("conversation")
    # Both sorts run inside the partitions of the one shuffle.
    earlier = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", space), F.lit(1))
    fault = F.when(end == "", "blank").when(F.col("again"), "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    frame = frame.withColumn("again", earlier).select("conversation", "turn", "role", "text", fault.alias("fault"))
    frame = frame.sortWithinPartitions("conversation", F.col("turn").asc_nulls_first(), "role", "text")
    schema = StructType([frame.schema["conversation"], *StructType.fromDDL(f"role string, text string, report struct<{REPORT}>").fields])
    arrow = to_arrow_schema(schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        out, size = [], 0
        for key, own in groupby(rows, itemgetter(0)):
            for repaired in _repair(row[1:] for row in own):
                out.append((key, *repaired))
                size += 50 + len(repaired[1] or "")
                if size > BATCH_CHARS:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), arrow)], schema=arrow)

    return frame.mapInArrow(repair, schema)

"""Repair of conversations whose turns are broken, by the cheapest edits.

A conversation should read as ``(s?(ua)+)?``: perhaps a system turn, then user and assistant in
turn. Rows may be kept, given another role or deleted, and empty turns may be inserted. The
edits come from iterative-deepening A*: a depth-first search tries them in the order D(elete),
I(nsert), K(eep), R(erole) within a bound on their cost, which rises until some path reaches an
accepted end. That path is the cheapest one, and among equals the first in that order. States
that failed are remembered with the cost that was left for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

DELETE, INSERT, RENAME, UNFINISHED = 3, 2, 2, 1
SPACES = " \t\n\x0b\f\r"
#: Where a conversation stands: at its start, or after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}


def _next(state: int) -> int:
    """The state after the user or assistant turn that may follow."""
    return ASSISTANT if state == USER else USER


def least_costs(initials: str, faults: str) -> tuple[list[int], list[int]]:
    """For each row, a lower bound on the cost from there on if a user or if an assistant turn is due.

    It is exact but for system turns, which count as allowed anywhere.
    """
    user, assistant = [0], [INSERT]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        due = []
        for role, same, other in (("u", user[-1], assistant[-1]), ("a", assistant[-1], user[-1])):
            cost = DELETE + same
            if fault in "-t":
                extra = UNFINISHED * (fault == "t")
                cost = min(cost, extra + (same if initial == "s" else other + RENAME * (initial != role)))
                cost = min(cost, extra + RENAME + other)
            due.append(cost)
        user.append(min(due[0], INSERT + due[1]))
        assistant.append(min(due[1], INSERT + due[0]))
    return user[::-1], assistant[::-1]


def cheapest_edits(initials: str, faults: str) -> tuple[int, list[tuple[str, int, int]]]:
    """The cost and the edits (letter, row, state after it) that repair a conversation.

    Each row has its role's initial and its fault: ``b`` (blank) and ``d`` (duplicate) have to be
    deleted, ``t`` (truncated) costs more unless it is, ``-`` is none.
    """
    n = len(initials)
    user, assistant = least_costs(initials, faults)
    failed: dict[tuple[int, int], int] = {}

    def moves(row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, cost, next row and state of each edit, in the order of the letters."""
        if row < n:
            yield "D", DELETE, row + 1, state
        yield "I", INSERT, row, _next(state)
        if row < n and faults[row] in "-t":
            extra = UNFINISHED * (faults[row] == "t")
            if initials[row] == "s" and state == START:
                yield "K", extra, row + 1, SYSTEM
            elif initials[row] == ("a" if state == USER else "u"):
                yield "K", extra, row + 1, _next(state)
            yield "R", RENAME + extra, row + 1, _next(state)

    bound = user[0]
    while True:
        path: list[tuple[str, int, int]] = []
        open_states = [(0, START, 0, moves(0, START))]
        while open_states:
            row, state, spent, untried = open_states[-1]
            if row == n and state in (START, ASSISTANT):
                return spent, path
            for letter, cost, next_row, next_state in untried:
                left = bound - spent - cost
                due = (assistant if next_state == USER else user)[next_row]
                if left >= due and failed.get((next_row, next_state), -1) < left:
                    path.append((letter, row, next_state))
                    open_states.append((next_row, next_state, spent + cost, moves(next_row, next_state)))
                    break
            else:
                failed[row, state] = max(bound - spent, failed.get((row, state), -1))
                open_states.pop()
                if path:
                    path.pop()
        bound += 1


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the rows of each conversation and name the first fault of each, if any.

    Returns conv_id, place (from 0), turn, role, text, initial (of the role; a space without one)
    and fault: ``b`` for a text without any character but ASCII white space, ``d`` for a role and
    text seen earlier, ``t`` for a text that doesn't end with a full stop, exclamation or question
    mark, or ``-``. Rows are ordered by turn (null first), role and text. A null role or text is empty;
    rows with a null conv_id are left out.
    """
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(end == "", "b").when(F.row_number().over(copies) > 1, "d")
             .when(~end.isin(".", "!", "?"), "t").otherwise("-"))
    return rows.withColumn("place", F.row_number().over(order) - 1).withColumns(
        {"fault": fault, "initial": F.rpad(F.left("role", F.lit(1)), 1, " ")})


def repair_conversations(faults: DataFrame) -> DataFrame:
    """The edits that repair each conversation, from :func:`find_faults`.

    One row per edit: conv_id, step (from 0), edit (D, I, K or R), cost, and the repaired turn's
    role and text, which are null for a deleted row. Only initials and faults, two characters a
    row, are gathered for the search; texts are joined to the edits afterwards. An empty table has no edits.
    """
    marks = F.sort_array(F.collect_list(F.struct("place", "initial", "fault")))
    talks = faults.groupBy("conv_id").agg(marks.alias("marks")).select(
        "conv_id", F.array_join("marks.initial", "").alias("initials"), F.array_join("marks.fault", "").alias("faults"))
    kind = faults.schema["conv_id"].dataType.simpleString()
    fields = {"step": pa.int32(), "edit": pa.string(), "place": pa.int32(), "new_role": pa.string()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (initials, marks) in enumerate(zip(batch["initials"].to_pylist(), batch["faults"].to_pylist())):
                _, edits = cheapest_edits(initials, marks)
                rows = [(step, letter, None if letter == "I" else row, ROLES[state] if letter in "IR" else None)
                        for step, (letter, row, state) in enumerate(edits)]
                columns = [pa.array([r[j] for r in rows], t) for j, t in enumerate(fields.values())]
                ids = batch["conv_id"].take(pa.array([i] * len(rows), pa.int32()))
                yield pa.record_batch([ids, *columns], ["conv_id", *fields])

    edits = talks.mapInArrow(search, f"conv_id {kind}, step int, edit string, place int, new_role string")
    base = (F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT)
            .when(F.col("edit") == "R", RENAME).otherwise(0))
    extra = F.when((F.col("fault") == "t") & (F.col("edit") != "D"), UNFINISHED).otherwise(0)
    kept = F.col("edit") != "D"
    return edits.join(faults.select("conv_id", "place", "role", "text", "fault"), ["conv_id", "place"], "left").select(
        "conv_id", "step", "edit", (base + extra).alias("cost"),
        F.when(kept, F.coalesce("new_role", "role")).alias("role"),
        F.when(kept, F.coalesce("text", F.lit(""))).alias("text"))


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, and what repairs it.

    Returns conv_id, gaps (turn numbers missing between the least and the greatest), blank,
    duplicate, truncated, illegal (neighbouring roles in an order that is not allowed), cost,
    audit (the edits' letters in order) and repaired_sha256 (hex digest of the repaired lines
    ``role:text``). A conversation is read back whole for its digest and must fit in memory.
    """
    faults = find_faults(turns)
    before = F.lag("initial").over(Window.partitionBy("conv_id").orderBy("place"))
    wrong = before.isNotNull() & ~F.concat(before, "initial").isin("su", "ua", "au")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    found = faults.withColumn("wrong", wrong).groupBy("conv_id").agg(
        gaps.cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("wrong").alias("illegal"))
    line = F.concat("role", F.lit(":"), "text")
    steps = F.sort_array(F.collect_list(F.struct("step", "edit", line.alias("line"))))
    repaired = repair_conversations(faults).groupBy("conv_id").agg(F.sum("cost").alias("cost"), steps.alias("steps"))
    return found.join(repaired, "conv_id").select(
        *found.columns, "cost", F.array_join("steps.edit", "").alias("audit"),
        F.sha2(F.array_join("steps.line", "\n"), 256).alias("repaired_sha256"))

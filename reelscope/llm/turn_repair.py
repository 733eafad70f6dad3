"""Repair the structure of conversations with the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in
alternation, ending with the assistant.  Turns are kept, given the other role, deleted
or inserted.  The edits of one conversation are paths through a lattice of (turns
read, last role written), which Dijkstra's algorithm searches from both ends at once.

All turns are sorted together, so a conversation of any length is spread over tasks.
Only a few bytes per turn, never its text, meet in the task that chooses the edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from heapq import heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.ordering import tag_order
from reelscope.workspace import written

BLANKS = " \t\n\x0b\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
IN_ORDER = {"su", "ua", "au"}


@cache
def edits_of(initial: str, fault: int) -> tuple[list, list]:
    """The edits of one turn, by the last role before it and by the last role after it.

    Lists of (edit, cost, role after) and of (cost, role before).
    """
    after, before = [[] for _ in DUE], [[] for _ in DUE]
    for last, due in DUE.items():
        found = [(DELETE, COSTS[DELETE], last)]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST * (fault == TRUNCATED)
            found.append((REROLE, COSTS[REROLE] + extra, due))
            if initial == ROLES[due][0]:
                found.append((KEEP, extra, due))
            if initial == "s" and last == START:
                found.append((KEEP, extra, SYSTEM))
        for edit, cost, role in found:
            after[last].append((edit, cost, role))
            before[role].append((cost, last))
    return after, before


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """The lowest cost of a repair and its edits, one letter each.

    ``turns`` are (first letter of the role, fault).  Among equally cheap repairs the
    one whose letters come first in ASCII order is taken.
    """
    end = len(turns)

    def onward(node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        row, last = node
        if row < end:
            for edit, cost, role in edits_of(*turns[row])[0][last]:
                yield edit, cost, (row + 1, role)
        yield INSERT, COSTS[INSERT], (row, DUE[last])

    def backward(node: tuple[int, int]) -> Iterator[tuple[int, tuple[int, int]]]:
        row, last = node
        if row:
            for cost, role in edits_of(*turns[row - 1])[1][last]:
                yield cost, (row - 1, role)
        for role, due in DUE.items():
            if due == last:
                yield COSTS[INSERT], (row, role)

    # Keeping a turn is free, so equal costs are taken in row order: then every edge
    # leads from a node settled earlier to one settled later.
    ends = {(end, START): 0, (end, ASSISTANT): 0}
    ahead, behind = {(0, START): 0}, dict(ends)
    ahead_heap, behind_heap = [(0, 0, START)], [(0, -end, START), (0, -end, ASSISTANT)]
    reached, left = {}, {}
    best = 0 if end == 0 else float("inf")
    while ahead_heap and behind_heap and ahead_heap[0][0] + behind_heap[0][0] <= best:
        if ahead_heap[0][0] <= behind_heap[0][0]:
            cost, row, last = heappop(ahead_heap)
            node = row, last
            if node in reached:
                continue
            reached[node] = cost
            for _, more, there in onward(node):
                if cost + more < ahead.get(there, float("inf")):
                    ahead[there] = cost + more
                    heappush(ahead_heap, (cost + more, *there))
                    best = min(best, cost + more + behind.get(there, float("inf")))
        else:
            cost, row, last = heappop(behind_heap)
            node = -row, last
            if node in left:
                continue
            left[node] = cost
            for more, there in backward(node):
                if cost + more < behind.get(there, float("inf")):
                    behind[there] = cost + more
                    heappush(behind_heap, (cost + more, -there[0], there[1]))
                    best = min(best, cost + more + ahead.get(there, float("inf")))

    # Every node of every cheapest path is settled from one end at least.  Carry what
    # is left to pay from all crossings back to the start, then read the edits off.
    left |= ends
    for node in reversed(reached):
        if node not in left:
            rest = min((cost + left[there] for _, cost, there in onward(node) if there in left), default=best + 1)
            if reached[node] + rest == best:
                left[node] = rest
    node, rest, edits = (0, START), best, []
    while node[0] < end or rest:
        edit, cost, node = min(e for e in onward(node) if left.get(e[2]) == rest - e[1])
        rest -= cost
        edits.append(edit)
    return best, "".join(edits)


def repaired_turns(turns: list[tuple[str, int]], edits: str) -> list[tuple[int | None, str | None]]:
    """The turns that remain: the turn's index, None if inserted, and its new role, None if its own."""
    row, last, found = 0, START, []
    for edit in edits:
        if edit == KEEP:
            last = SYSTEM if turns[row][0] == "s" else DUE[last]
            found.append((row, None))
        elif edit != DELETE:
            last = DUE[last]
            found.append((None if edit == INSERT else row, ROLES[last]))
        row += edit != INSERT
    return found


def placed_turns(conversations: DataFrame) -> DataFrame:
    """All turns in order, written: ``place`` grows along every conversation."""
    filled = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    return written(tag_order(filled.orderBy("conv_id", F.asc_nulls_first("turn"), "role", "text"), "place"), "placed-turns")


def plan_repairs(placed: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the turns that remain.

    ``remaining`` holds, per turn of the repaired conversation, the ``place`` of its
    text (null if inserted) and its new ``role`` (null if unchanged).
    """
    said = F.rtrim("text", F.lit(BLANKS))
    turns = placed.select(
        "conv_id", "turn", "place", F.left("role", F.lit(1)).alias("initial"),
        F.when(said == "", BLANK).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND).alias("fault"),
    )
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    turns = turns.join(first.select("place", F.lit(True).alias("new")), "place", "left")
    fault = F.when(F.col("new").isNull() & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    held = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "turn", "initial", fault.alias("fault")))).alias("turns")
    )
    number = F.col("turns.turn").cast("array<long>")
    missing = F.array_max(number) - F.array_min(number) + 1 - F.size(F.array_distinct(F.array_compact(number)))
    held = held.withColumn("gaps", F.coalesce(missing, F.lit(0)).cast("long"))

    kinds = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    remaining = pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: dict[str, list] = {n: [] for n in (*kinds, "illegal", "cost", "audit", "remaining")}
            for turns in batch.column("turns"):
                held = turns.as_py()
                marks = [(t["initial"], t["fault"]) for t in held]
                cost, audit = cheapest_edits(marks)
                for name, kind in kinds.items():
                    columns[name].append(sum(fault == kind for _, fault in marks))
                columns["illegal"].append(sum(a[0] + b[0] not in IN_ORDER for a, b in pairwise(marks)))
                columns["cost"].append(cost)
                columns["audit"].append(audit)
                columns["remaining"].append(
                    [{"place": None if row is None else held[row]["place"], "role": role} for row, role in repaired_turns(marks, audit)]
                )
            types = {"audit": pa.string(), "remaining": remaining}
            arrays = [pa.array(held, types.get(name, pa.int64())) for name, held in columns.items()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("gaps"), *arrays], names=["conv_id", "gaps", *columns]
            )

    counts = ", ".join(f"{name} long" for name in (*kinds, "illegal", "cost"))
    key = placed.schema["conv_id"].dataType.simpleString()
    return held.mapInArrow(
        choose, f"conv_id {key}, gaps long, {counts}, audit string, remaining array<struct<place: long, role: string>>"
    )


def repaired_rows(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role and text."""
    steps = plans.select("conv_id", F.posexplode("remaining").alias("turn", "step"))
    steps = steps.select("conv_id", "turn", "step.place", F.col("step.role").alias("new_role"))
    inserted = steps.where("place IS NULL").select("conv_id", "turn", F.col("new_role").alias("role"), F.lit("").alias("text"))
    kept = steps.where("place IS NOT NULL").join(placed.select("place", "role", "text"), "place")
    return kept.select("conv_id", "turn", F.coalesce("new_role", "role").alias("role"), "text").union(inserted)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report and the repaired turns of ``conversations`` (conv_id, turn, role, text).

    The report has one row per conv_id: ``gaps`` in the turn numbers, the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns (the first fault of each counts)
    and of neighbours out of order (``illegal``), and the ``cost`` and ``audit`` of the
    edits.  Turns without a number come first; equal numbers are ordered by role and
    text.  A null role or text counts as one blank.  Other columns are ignored, and an
    empty table gives two empty ones.
    """
    placed = placed_turns(conversations)
    plans = written(plan_repairs(placed), "turn-repairs")
    return plans.drop("remaining"), repaired_rows(placed, plans)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """The SHA-256 of every conversation's ``role:text`` lines, joined by line feeds.

    A digest runs along its conversation, so each is made by one task, which holds no
    more than a batch of turns at a time.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    lines = turns.select("conv_id", "turn", F.concat_ws(":", "role", "text").alias("line"))
    lines = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn").select("conv_id", "line")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column(0).to_pylist(), batch.column(1)):
                if state is None or conv_id != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_py().encode())
            yield rows(done, batch.schema.field(0).type)
        if state is not None:
            yield rows([(current, state.hexdigest())], batch.schema.field(0).type)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["conv_id", "sha256"]
        )

    return lines.mapInArrow(digest, f"conv_id {key}, sha256 string")


def describe_repairs(conversations: DataFrame) -> DataFrame:
    """The report of ``repair_conversations`` with the digest of every repaired conversation."""
    report, repaired = repair_conversations(conversations)
    nothing = hashlib.sha256().hexdigest()
    found = report.join(conversation_digests(repaired), "conv_id", "left")
    return found.withColumn("repaired_sha256", F.coalesce("sha256", F.lit(nothing))).drop("sha256")

"""Repair of conversations whose turns are missing, repeated, cut short or out of turn.

A sound conversation is empty, or has pairs of a user's turn and an answer, after one system
turn at most.  The cheapest edits that make one sound depend only on a letter for each turn:
who speaks, and what is wrong.  Many conversations end in the same letters.  Their endings
are therefore the nodes of one automaton, built from the last turn on: each node holds, for
each state of the grammar, the least cost to the end and the edit that starts the best way
there.  Conversations are sorted by their letters read backwards, so that those that share an
ending are neighbours and a task computes each of its nodes once, on one path at a time.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
#: What edits cost.  A turn that is cut short costs more if it stays.
KEEP, REROLE, DELETE, INSERT, CUT_SHORT = 0, 1, 2, 5, 5
#: States: at the start, after a system turn, after a user's turn, after an answer.
START, SYSTEM, ASKED, ANSWERED = range(4)
#: The turn that may be put into each state, and the state after it.
WANTED = {START: ("user", ASKED), SYSTEM: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}
#: The state after a turn that keeps its role, by state and initial.
KEPT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
#: The letter of a turn that must go.
GONE = "x"

#: For each state: the least cost to the end, the first edit of the best way, and the state after it.
Node = list[tuple[float, str, int]]
STEPS = "cost long, audit string, steps array<struct<row: int, role: string>>"
_STEPS = pa.list_(pa.struct([("row", pa.int32()), ("role", pa.string())]))


def ending(letter: str, after: Node | None) -> Node:
    """The node of an ending that starts with ``letter`` and goes on with ``after``; none of both is the end.

    Each edit has its own letter, so of equally cheap ways the first edits decide which audit is least.
    """
    node: Node = []
    for state in range(4):
        if after is None:
            node.append((0, "", state) if state in (START, ANSWERED) else (float("inf"), "", state))
            continue
        ways = [(DELETE + after[state][0], "D", state)]
        if letter != GONE:
            extra, to = CUT_SHORT * letter.isupper(), WANTED[state][1]
            ways.append((REROLE + extra + after[to][0], "R", to))
            if (to := KEPT.get((state, letter.lower()))) is not None:
                ways.append((KEEP + extra + after[to][0], "K", to))
        node.append(min(ways))
    for _ in range(3):  # as many turns in a row as can be worth inserting
        node = [min(node[state], (INSERT + node[to][0], "I", to)) for state, (_, to) in WANTED.items()]
    return node


def best_edits(nodes: list[Node]) -> tuple[int, str, list[dict]]:
    """Cost, edits and resulting turns of the conversation whose endings are ``nodes``, shortest first.

    A resulting turn names its row, or none if inserted, and its role where that is new.
    """
    state, row, audit, steps = START, 0, [], []
    while (edit := nodes[len(nodes) - 1 - row][state])[1]:
        audit.append(edit[1])
        if edit[1] != "D":
            steps.append({"row": None if edit[1] == "I" else row, "role": None if edit[1] == "K" else WANTED[state][0]})
        row, state = row + (edit[1] != "I"), edit[2]
    return nodes[-1][START][0], "".join(audit), steps


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best edits of conversations that come sorted by ``backwards``."""
    nodes, last = [ending("", None)], ""
    for batch in batches:
        plans = []
        for letters in batch.column("backwards").to_pylist():
            shared = len(os.path.commonprefix([letters, last]))
            del nodes[shared + 1 :]
            for letter in letters[shared:]:
                nodes.append(ending(letter, nodes[-1]))
            last = letters
            plans.append(best_edits(nodes))
        cost, audit, steps = zip(*plans) if plans else ((), (), ())
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(cost, pa.int64()), pa.array(audit, pa.string()), pa.array(steps, _STEPS)], ["key", "cost", "audit", "steps"])


def _faulty(kind: str) -> Column:
    return F.count_if(F.col("fault") == kind).alias(kind)


def _resulting_turn(step: Column) -> Column:
    own = F.get("turns", step["row"])
    return F.struct(F.coalesce(step["role"], own["role"]).alias("role"), F.coalesce(own["text"], F.lit("")).alias("text"))


def repair(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): faults and cheapest repair.

    Returns ``conv_id``; ``gaps``, the numbers missing between its first and last turn;
    ``blank``, ``duplicate`` and ``truncated``, its turns by their first fault: no text, role and
    text of an earlier turn, or no full stop, exclamation or question mark at the end;
    ``illegal``, neighbours whose roles may not follow each other; ``cost`` and ``audit``, one
    letter for each edit (Keep, Rerole, Delete, Insert); and ``repaired``, the turns that result,
    as an array of ``role`` and ``text``.

    Turns are taken by number, those without one first; equal numbers by role, then text.  A
    null role or text counts as empty.  Rows without a ``conv_id`` make up one conversation.
    """
    key = F.struct("conv_id").alias("key")  # unlike a null id, a structure that holds it equals itself
    rows = turns.select(key, F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).repartition("key")
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    trimmed, initial = F.rtrim("text", F.lit(SPACES)), F.substring("role", 1, 1)
    fault = F.when(trimmed == "", "blank").when(again, "duplicate").when(~F.substring(trimmed, -1, 1).isin(*".!?"), "truncated").otherwise("")
    known = F.when(initial.isin(*"sua"), initial).otherwise("o")
    letter = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    marked = rows.withColumn("fault", fault).withColumn("letter", letter)
    # a repeated turn comes after the one it repeats
    order = F.struct("turn", "role", "text", (F.col("fault") == "duplicate").alias("again"), "letter")
    whole = marked.groupBy("key").agg(F.sort_array(F.collect_list(order)).alias("turns"), *map(_faulty, ("blank", "duplicate", "truncated")))

    letters = whole.select("key", F.reverse(F.array_join("turns.letter", "")).alias("backwards"))
    letters = letters.repartitionByRange("backwards", "key").sortWithinPartitions("backwards", "key")
    plans = letters.mapInArrow(_plans, f"key struct<conv_id: {turns.schema['conv_id'].dataType.simpleString()}>, {STEPS}")

    numbers = F.filter("turns.turn", lambda n: n.isNotNull())
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0))
    initials = F.transform("turns.role", lambda r: F.substring(r, 1, 1))
    pairs = F.transform(initials, lambda r, i: F.concat(F.get(initials, i - 1), r))
    illegal = F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin("su", "ua", "au")))
    repaired = F.transform("steps", _resulting_turn)
    return whole.join(plans, "key").select(
        "key.conv_id", gaps.cast("long").alias("gaps"), "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"), "cost", "audit", repaired.alias("repaired")
    )

"""Repair of conversations against a search through all edits.  All turns are made up for the test."""

from __future__ import annotations

import itertools
import random
import re

from xmlredact.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _faults(turns: list[tuple[str, str]]) -> list[str]:
    seen, found = set(), []
    for role, text in turns:
        shown = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not shown else "duplicate" if (role, text) in seen else "" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _search(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest of all sequences of edits with at most two insertions in a row."""
    ways = [(0, "", [])]

    def inserted(ways):
        for n in range(3):
            for roles in itertools.product(("user", "assistant"), repeat=n):
                yield from ((cost + 5 * n, audit + "I" * n, [*out, *((r, "") for r in roles)]) for cost, audit, out in ways)

    for (role, text), fault in zip(turns, _faults(turns)):
        ways, before = [], list(inserted(ways))
        for cost, audit, out in before:
            ways.append((cost + 2, audit + "D", out))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                ways.append((cost + extra, audit + "K", [*out, (role, text)]))
                ways += [(cost + extra + 1, audit + "R", [*out, (r, text)]) for r in ("user", "assistant")]
        ways = [w for w in ways if w[0] <= 2 * len(turns)]  # the cost of deleting all
    return min(w for w in inserted(ways) if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in w[2])))


def test_repairs_match_a_search_through_all_edits(spark):
    pick = random.Random(11)
    talks = {i: [(pick.choice(("user", "assistant", "user", "assistant", "system", "tool", "")), pick.choice(("Yes.", "No!", "and", " \n", "So? ", "Well."))) for _ in range(i % 5)] for i in range(1, 150)}
    rows = [(i, 3 * n, role, text, None) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    pick.shuffle(rows)
    found = {r["conv_id"]: r for r in conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {i for i, talk in talks.items() if talk}
    for i, row in found.items():
        cost, audit, repaired = _search(talks[i])
        assert (row["cost"], row["audit"], [tuple(t) for t in row["repaired"]]) == (cost, audit, repaired), talks[i]
        faults = _faults(talks[i])
        assert [row[k] for k in ("blank", "duplicate", "truncated")] == [faults.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = "".join(r[:1] or "-" for r, _ in talks[i])
        assert row["illegal"] == sum(initials[n : n + 2] not in ("su", "ua", "au") for n in range(len(initials) - 1))
        assert row["gaps"] == 2 * (len(talks[i]) - 1)


def test_nulls_repeated_numbers_and_long_conversations(spark):
    rows = [(None, 1, "user", "Hi.", None), (None, None, None, None, None), (1, None, "user", "b.", None), (1, None, "user", "a.", None)]
    rows += [(2, n, ("user", "assistant")[n % 2], f"{n}." + "x." * (n == 7) * 100_000, None) for n in range(3000)]
    found = {r["conv_id"]: r for r in conversations.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[None]["audit"], found[None]["cost"], found[None]["gaps"]) == ("DD", 4, 0)
    assert (found[1]["audit"], found[1]["gaps"], [t["text"] for t in found[1]["repaired"]]) == ("KR", 0, ["a.", "b."])
    assert found[2]["audit"] == "K" * 3000 and found[2]["cost"] == 0 and len(found[2]["repaired"]) == 3000
    assert conversations.repair(spark.createDataFrame([], SCHEMA)).count() == 0

"""Booking histories and redacted remarks against their definitions.  All values are made up for the test."""

from __future__ import annotations

import random
import unicodedata
from itertools import groupby

from pyspark.sql import functions as F

from xmlredact.operators.history import booking_history
from xmlredact.operators.remarks import redact_remarks

PUSHES = "PNRid long, fileName string, recordLocator string, GDS long, platformID string, etrHits long"


def test_history_of_a_hot_booking_in_any_order(spark, tmp_path):
    pick = random.Random(4)
    rows = []
    for booking in [7] * 900 + [1, 2, 3, 8, 9, 10] * 25:
        second = pick.randrange(200)
        name = f"/x/2024-05-01%2010-{second // 60:02d}-{second % 60:02d}Z-{pick.choice('AB')}.xml"
        state = (None, None, None, None) if pick.random() < 0.1 else (pick.choice("ab"), 1, "WEB", second // 50)
        rows += [(booking, name, *state)] * pick.choice((1, 1, 2))
    rows += [(7, "/x/untimed.xml", "z", 1, "WEB", 1), (11, "/x/untimed.xml", "z", 1, "WEB", 1)]

    low = lambda values: tuple((v is not None, v) for v in values)
    want = []
    timed = sorted((r for r in rows if "untimed" not in r[1]), key=lambda r: (r[0], r[1].split("Z-")[0], r[1], low(r[2:])))
    for booking, pushes in groupby(timed, key=lambda r: r[0]):
        versions = [(state, list(own)) for state, own in groupby(pushes, key=lambda r: r[2:])]
        for n, (state, own) in enumerate(versions, 1):
            until = versions[n][1][0][1].split("Z-")[0][-8:] if n < len(versions) else None
            want.append((booking, n, own[0][1].split("Z-")[0][-8:], until, *state, len(own)))
    for n in range(2):
        pick.shuffle(rows)
        found = booking_history(spark.createDataFrame(rows, PUSHES).repartition(5 + n), str(tmp_path / str(n)))
        times = [F.date_format(c, "HH-mm-ss").alias(c) for c in ("valid_from", "valid_to")]
        got = found.select("PNRid", "version", *times, "recordLocator", "GDS", "platformID", "etrHits", "pushes").collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == want
        aside = spark.read.json(str(tmp_path / str(n) / "set_aside")).collect()
        assert sorted(r.PNRid for r in aside) == [7, 11]


SPACES = " \t\n\x0b\x0c\r"


def _by_definition(text: str, values: list[str | None]) -> str:
    wanted = [v.strip(SPACES) for v in values if v and v.strip(SPACES)]
    word = lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"
    hit = set()
    for i in range(len(text)):
        for j in range(i + 1, min(len(text), i + 40) + 1):
            part = text[i:j]
            value = any(len(v) == len(part) and all(a.lower() == b.lower() for a, b in zip(v, part)) for v in wanted)
            card = len(part) == 19 and all((c == " ") if n % 5 == 4 else c in "0123456789" for n, c in enumerate(part))
            if (value or card) and not (i and word(text[i - 1])) and not (j < len(text) and word(text[j])):
                hit |= set(range(i, j))
    return "".join("x" if n in hit and c not in SPACES else c for n, c in enumerate(text))


def test_remarks_match_their_definition(spark):
    pick = random.Random(8)
    names = ["Ana", "ana ana", "ANA-B", "b", " Zoé ", "İpek", "Straße", "ΣΑΣ", "σας", "x@y.zz", "", " ", None, "1234", "日本"]
    parts = [*[n for n in names if n], "ana", "zoÉ", "ZOÉ", "ipek", "strasse", "1234 5678 9012 3456", "1111 2222 3333 4444 5555", "٣", "_", "-", " ", " ", "\n", "Banana", "𝒜"]
    rows = []
    for n in range(300):
        people = [(pick.choice(names), pick.choice(names), pick.choice(names), pick.choice(names)) for _ in range(pick.randrange(4))]
        texts = [None if pick.random() < 0.1 else "".join(pick.choice(parts) + pick.choice(["", " "]) for _ in range(pick.randrange(7))) for _ in range(pick.randrange(4))]
        rows.append((n, None if n % 10 == 9 else texts, None if n % 10 == 8 else people))
    schema = "n int, remarks array<string>, people array<struct<firstName: string, middleName: string, lastName: string, email: string>>"
    got = spark.createDataFrame(rows, schema).select("n", redact_remarks(F.col("remarks"), F.col("people")).alias("r")).collect()
    assert len(got) == 300
    for row in got:
        _, texts, people = rows[row.n]
        values = [v for p in people or [] for v in p]
        assert row.r == (None if texts is None else [None if t is None else _by_definition(t, values) for t in texts]), rows[row.n]

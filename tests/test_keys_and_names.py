"""Key parsing and push-file names, against Python statements of the rules."""

from __future__ import annotations

import datetime as dt
from xmlredact.functions.names import (
    archive_time,
    base_name,
    decode_file_uri,
    name_locator,
    push_folder_month,
    push_time,
    record_name_time,
)

# Key texts as desks type them (made up): padding, zeros, letter O, newline,
# full-width digit, too many digits, signs.
KEYS = [
    " 410000000000252 ",
    "0410000000000352",
    "410000O00000341",
    "",
    None,
    "410000000000773\n",
    "９10000000000300",
    "1234567890123456789",
    "123456789012345678",
    "+5",
    "\t\r\n",
    "12 34",
]


def test_file_names(spark):
    names = [
        ("file:///d/PUSH_20240829_19_00/2024-08-29%2019-28-17Z-BGQ%2BMUO.xml",),
        ("file:///d/x/batch_20240807_221748_489.xml",),
        ("file:///d/x/_2024-08-29 19-28-17Z-ABC.xml",),
        ("file:///d/x/2024-02-30 19-28-17Z-ABC.xml",),
        ("file:///d/x/notes.txt",),
    ]
    df = spark.createDataFrame(names, "u string").select(decode_file_uri("u").alias("d"), "u")
    rows = df.select(
        "d",
        base_name("d").alias("b"),
        record_name_time(base_name("d")).alias("rt"),
        push_time(base_name("d")).alias("pt"),
        name_locator(base_name("d")).alias("loc"),
        push_folder_month("u").alias("m"),
    ).collect()
    assert rows[0].d.endswith("2024-08-29 19-28-17Z-BGQ+MUO.xml")
    assert rows[0].rt == dt.datetime(2024, 8, 29, 19, 28, 17) and rows[0].loc == "BGQ+MUO"
    assert rows[0].m == dt.date(2024, 8, 1)
    assert rows[1].rt is None and rows[1].pt == dt.datetime(2024, 8, 7, 22, 17, 48) and rows[1].loc is None
    assert rows[2].pt is None and rows[2].loc is None  # a leading '_' prevents a match
    assert rows[3].pt is None  # no such date
    assert rows[4].pt is None and rows[4].m is None


def test_stray_percent_signs_stay(spark):
    df = spark.createDataFrame([("x/100%/a%2Bb+c%zz%2.xml",)], "u string")
    assert df.select(decode_file_uri("u")).first()[0] == "x/100%/a+b+c%zz%2.xml"


def test_archive_time(spark):
    df = spark.createDataFrame([("PUSH_20240429_005110_0000000",), ("PUSH_x",)], "a string")
    got = [r.t for r in df.select(archive_time("a").alias("t")).collect()]
    assert got == [dt.datetime(2024, 4, 29, 0, 51, 10), None]

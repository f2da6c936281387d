"""Tokens, typed reading and delivery to desks.  All bookings, names and secrets are made up for the test."""

from __future__ import annotations

import hashlib
import hmac
import re
import xml.etree.ElementTree as ET
import zipfile

import pytest

from xmlredact.operators import privacy
from xmlredact.plans.delivery import deliver_records
from xmlredact.sources.records import parse_records

SECRET = "a made-up key"
PEOPLE = "struct<Traveler: array<struct<firstName: string, lastName: string, birthDate: string>>>"


def _token(value):
    return None if value is None else hmac.new(SECRET.encode(), str(value).encode(), hashlib.sha256).hexdigest()


def test_tokens_join_and_show_nothing(spark, tmp_path):
    rows = [
        (1, "f1", "LOC", "WEB", ([("Zoé", "B", None), None, (None, "zoé", None)],)),
        (1, "f2", None, None, ([],)),
        (20, "f3", "loc", "NA", None),
        (3, "f4", "LOC", "NA", (None,)),
    ]
    records = spark.createDataFrame(rows, f"PNRid long, fileName string, recordLocator string, platformID string, Travelers {PEOPLE}")
    keys = [" 1\n", "001", "x", None, "20", "4"]
    lookups = spark.createDataFrame([(n, k, n, "desk") for n, k in enumerate(keys)], "lookup_id int, pnr_key string, asked_at int, asked_by string")
    hidden = privacy.pseudonymize_lookups(lookups, SECRET)
    assert [r.PNRid for r in hidden.orderBy("lookup_id").collect()] == [_token(k) for k in (1, 1, None, None, 20, 4)]
    out = privacy.pseudonymize_records(records, hidden, SECRET)
    got = sorted((tuple(r) for r in out.collect()), key=str)
    people = ([_token("Zoé"), None, None], [_token("B"), None, _token("zoé")])
    want = [(_token(1), _token("LOC"), *people, "WEB", 2), (_token(1), None, [], [], None, 2), (_token(20), _token("loc"), None, None, "NA", 1), (_token(3), _token("LOC"), None, None, "NA", 0)]
    assert got == sorted(want, key=str)
    plan = out._jdf.queryExecution().toString() + hidden._jdf.queryExecution().toString()
    assert SECRET not in plan and SECRET.encode().hex() not in plan.lower()


RECORD = """<pnrs><pnr><PNRid> 007\n</PNRid><GDS>+1</GDS><etrHits>9223372036854775808</etrHits><Agency><iataNumber>-12</iataNumber></Agency>
<Segments><Segment><flightNumber>12a</flightNumber><Fare><Total currency="EUR">10.50</Total></Fare></Segment>
<Segment><flightNumber></flightNumber><Fare><Total>7</Total></Fare></Segment><Segment><flightNumber>٣</flightNumber><Fare><Total>1.</Total></Fare></Segment><Segment/></Segments></pnr>
<pnr><pnrID>1 2</pnrID><GDS> </GDS></pnr></pnrs>"""


def _booking(key: str, name: str) -> str:
    return f"<pnr><PNRid>{key}</PNRid><Travelers><Traveler><firstName>{name}</firstName></Traveler></Travelers></pnr>"


@pytest.mark.parametrize("tasks", [1, 5])
def test_each_desk_gets_its_records_once(spark, tmp_path, tasks):
    docs = [(f"{n}.xml", f"<pnrs>{_booking('01', 'Ana')}{_booking(str(n), 'Zoé B')}</pnrs>") for n in range(2, 12)] + [("bad.xml", _booking("1", "Ana")[:-3])]
    docs = spark.createDataFrame(docs, "path string, xml string").repartition(tasks)
    requests = [("a/b c", 1), ("a/b c", 1), ("a/b c", 5), ("é", 5), ("none", 99), ("é", None)]
    out, field = tmp_path / "out", "Travelers.Traveler.firstName"
    got = deliver_records(docs, spark.createDataFrame(requests, "desk string, id long"), str(out), str(tmp_path / "w1"), field)
    assert got == {"desk_a%2Fb+c.zip": 11, "desk_%C3%A9.zip": 1}
    with zipfile.ZipFile(out / "desk_a%2Fb+c.zip") as zf:
        assert zf.namelist() == ["merged.xml"] and zf.testzip() is None
        root = ET.fromstring(zf.read("merged.xml"))
    assert root.tag == "pnrs" and sorted(r[0].text for r in root) == ["01"] * 10 + ["5"]
    assert {re.sub("[^ ]", "", r[1][0][0].text) + r[1][0][0].text for r in root} == {"xxx", " xxx x"}
    assert [r.path for r in spark.read.json(str(tmp_path / "w1" / "quarantine")).collect()] == ["bad.xml"]
    later = deliver_records(docs, spark.createDataFrame([("é", 3)], "desk string, id long"), str(out), str(tmp_path / "w2"), field)
    assert later == {"desk_a%2Fb+c.zip": 0, "desk_%C3%A9.zip": 1}

"""Persons are found through chains of contacts, and none stands out.  All travelers are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from xmlredact.operators.components import least_members
from xmlredact.operators.people import known_travelers, person_bookings, person_contacts
from xmlredact.operators.privacy import coarsen_birth_dates

PEOPLE = "struct<Traveler: array<struct<firstName: string, lastName: string, birthDate: string, email: string, Phone: struct<value: string>>>>"
SCHEMA = f"PNRid long, fileName string, GDS long, platformID string, Travelers {PEOPLE}"


def test_components_equal_a_plain_search(spark):
    rng = random.Random(5)
    edges = [(g, f"{rng.randrange(90):02}", f"{rng.randrange(90):02}") for g in "xy" for _ in range(60)]
    chain = list(range(300))
    rng.shuffle(chain)
    edges += [("chain", f"{a:03}", f"{b:03}") for a, b in zip(chain, chain[1:])]
    edges += [("hub", "050", f"{n:03}") for n in range(200)]
    near = defaultdict(set)
    for g, a, b in edges:
        near[g, a].add((g, b))
        near[g, b].add((g, a))
    want = {}
    for node in sorted(near):
        todo = [] if node in want else [node]
        while todo:
            at = todo.pop()
            if at not in want:
                want[at] = node
                todo += near[at]
    got = least_members(spark.createDataFrame(edges, "g string, a string, b string"), ["g"]).collect()
    assert {((r.g, r.a), (r.g, r.b)) for r in got} == {(k, v) for k, v in want.items() if k != v}
    assert len(got) == len({(r.g, r.a) for r in got})


def test_no_edges(spark):
    assert least_members(spark.createDataFrame([("a", "a")], "a string, b string")).count() == 0


def _traveler(first, last, email=None, phone=None, born=None):
    return (first, last, born, email, None if phone is None else (phone,))


def test_chains_of_contacts_make_one_person(spark):
    rows = [
        (1, [_traveler("Zoé", "Li", "B@x", "3"), _traveler(" ZOÉ\n", "li", None, "3 "), None]),
        (2, [_traveler("zoé", "LI", "c@x", "3"), _traveler("Bo", "Li", "c@x", "3")]),
        (3, [_traveler("Zoé", "Li", "C@X", " "), _traveler("Zoé", "Li", "d@x"), _traveler("Zoé", "", "c@x"), _traveler("Zoé", "Li")]),
        (4, None),
    ]
    records = spark.createDataFrame([(i, "f", 1, "NA", None if t is None else (t,)) for i, t in rows], SCHEMA)
    travelers = known_travelers(records)
    contacts = person_contacts(travelers)
    got = {tuple(r) for r in person_bookings(travelers, contacts).collect()}
    assert got == {("zoé", "li", "3", 1, 2), ("zoé", "li", "3", 2, 1), ("bo", "li", "3", 2, 1), ("zoé", "li", "3", 3, 1), ("zoé", "li", "d@x", 3, 1)}
    assert {r.any_contact for r in contacts.filter("first_name = 'zoé' and contact = '3'").collect()} == {"b@x", "c@x", "3"}
    assert travelers.filter("not known").count() == 2


def test_dates_get_only_as_coarse_as_needed(spark):
    same = [(n, "1990-01-01", "Ann") for n in range(5)]
    month = [(n, f"1990-02-{n:02}", "Ann") for n in range(1, 6)]
    year = [(n, f"1991-{n:02}-01", "Ann") for n in range(1, 6)]
    undated = [(n, f"{1950 + n}-01-01", "Anna") for n in range(5)] + [(1, None, "Bill")]
    alone = [(1, "1990-01-01", "A b")] * 9 + [(2, None, None)]
    rows = same + month + year + undated + alone
    records = spark.createDataFrame([(i, "f", i, "NA", ([_traveler(name, "Li", born=born)],)) for i, born, name in rows], SCHEMA)
    got = Counter((r.birth_date, r.first_name, r.last_name) for r in coarsen_birth_dates(records).collect())
    assert got == {("1990-01-01", "xxx", "xx"): 5, ("1990-02", "xxx", "xx"): 5, ("1991", "xxx", "xx"): 5, (None, "xxxx", "xx"): 6, (None, None, None): 10}

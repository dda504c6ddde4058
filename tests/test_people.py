"""Merged patient records against comparing all pairs of records."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from wardline.operators.storage import read_output
from wardline.plans.people import merge_patient_records, plain_name
from wardline.sources.schema import SCHEMAS
from wardline.sources.tables import Tables

BORN = dt.date(1980, 5, 17)
# made-up people
RECORDS = [
    (1, "Søren  Ångström ", BORN, "A+", "111", None), (2, "soren angström", BORN, "A+", " ", "S@x.example"),
    (3, "SOREN ANGSTROM", None, "A+", "222", " s@X.example "), (4, "Soren Angstrom", None, "A+", "222", ""),
    (5, "Soren Angstrom", BORN, "B+", "111", "s@x.example"), (6, "Soren Angstrom", None, "A+", " ", ""),
    (7, None, BORN, "A+", "111", None), (8, " ", BORN, "A+", "111", None), (9, "Eva Łuk", BORN, None, "9", None),
    (10, "Eva Luk", BORN, None, "9", None), (11, "Иван Чайка", None, "O-", "5", None), (12, "иван чайка", None, "O-", "5", None),
]


def people(records) -> dict[int, int]:
    """Smallest id reachable over matching pairs, by comparing them all."""
    def traits(r):
        _, name, dob, blood, phone, email = r
        if not (plain_name(name) and blood and blood.strip()):
            return set()
        values = {("dob", dob), ("phone", phone if (phone or "").strip() else None), ("email", (email or "").strip().lower() or None)}
        return {(plain_name(name), blood, *v) for v in values if v[1] is not None}

    own = {r[0]: traits(r) for r in records}
    links = [(a, b) for a, b in combinations(own, 2) if own[a] & own[b]]
    person, before = {i: i for i in own}, None
    while before != person:
        before = dict(person)
        for a, b in links:
            person[a] = person[b] = min(person[a], person[b])
    return person


def table(spark, records):
    rows = [(i, name, dob, None, blood, phone, email, None, None, None) for i, name, dob, blood, phone, email in records]
    return spark.createDataFrame(rows, SCHEMAS["patients"])


def stay(i, patient):
    return (i, patient, 1, 1, 1, BORN, None, "Urgent", 1, None, None, None, None)


def test_made_up_records(spark, tmp_path):
    stays = spark.createDataFrame([stay(1, 1), stay(1, 1), stay(2, 4), stay(3, 99), stay(4, 6)], SCHEMAS["admissions"])
    t = Tables(spark, str(tmp_path), {"patients": table(spark, RECORDS), "admissions": stays})
    out = str(tmp_path / "out")
    found = {r.patient_id: r for r in merge_patient_records(t, out).collect()}
    assert {i: r.person_id for i, r in found.items()} == people(RECORDS) | {2: 1, 3: 1, 4: 1, 12: 11}
    assert [found[i].records for i in (1, 4, 5, 11)] == [4, 4, 1, 2]
    assert [found[i].stays for i in (1, 4, 5, 6)] == [2, 2, 0, 1]
    one = read_output(spark, f"{out}/patients").filter("patient_id = 1").first()
    assert (one.full_name, one.contact_phone, one.contact_email) == ("Søren  Ångström ", "111", "S@x.example")
    moved = Counter(r.patient_id for r in read_output(spark, f"{out}/admissions").collect())
    assert moved == {1: 3, 6: 1, 99: 1}
    again = merge_patient_records(Tables(spark, str(tmp_path)).continued(out)).collect()
    assert all(r.person_id == r.patient_id and r.records == 1 for r in again)


def test_no_records(spark, tmp_path):
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("patients", "admissions")}
    assert merge_patient_records(Tables(spark, str(tmp_path), empty)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_tables(spark, data_dir, folder):
    t = Tables(spark, os.path.join(data_dir, folder))
    records = [tuple(r) for r in t.patients.select(
        "patient_id", "full_name", "dob", "blood_type", "contact_phone", "contact_email").collect()]
    person, stays = people(records), defaultdict(set)
    for r in t.admissions.select("admission_id", "patient_id").collect():
        stays[person.get(r.patient_id)].add(r.admission_id)
    sizes = Counter(person.values())
    assert sorted(map(tuple, merge_patient_records(t).collect())) == sorted(
        (i, p, sizes[p], len(stays[p])) for i, p in person.items())

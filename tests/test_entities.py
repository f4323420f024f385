"""Facility grouping and name reconciliation against brute force on made-up rows."""

from __future__ import annotations

import random
import re

from raw_rows import raw_discharges, raw_facilities
from wardbook.operators import entities


def _norm(name):
    if name is None:
        return None
    v = re.sub(r"\s+", " ", name).strip().lower()
    return v or None


def _brute_groups(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for r in rows:
        if r["facility_id"] is not None:
            parent.setdefault(r["facility_id"], r["facility_id"])
    owners = {}
    for r in rows:
        fid = r["facility_id"]
        if fid is None:
            continue
        for key in (("c", r.get("operating_certificate_number")), ("n", _norm(r.get("facility_name")))):
            if key[1] is None:
                continue
            if key in owners:
                union(owners[key], fid)
            else:
                owners[key] = fid
    comp = {fid: find(fid) for fid in parent}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {fid: (c, sizes[c]) for fid, c in comp.items()}


def test_entity_groups_match_union_find(spark):
    rng = random.Random(2)
    # made-up register: chains of shared certificates and names, blanks and NULLs
    rows = []
    for i in range(60):
        rows.append(
            dict(
                facility_id=f"{rng.randint(1, 45):03d}",
                facility_name=rng.choice(["North  Clinic", "north clinic ", "South Home", "   ", None, f"Solo {i}"]),
                operating_certificate_number=rng.choice([None, "111", "222", f"9{i}"]),
            )
        )
    rows.append(dict(facility_id=None, facility_name="North Clinic", operating_certificate_number="111"))
    got = {r.facility_id: (r.group_id, r.group_size) for r in entities.facility_entity_groups(raw_facilities(spark, rows)).collect()}
    assert got == _brute_groups(rows)


def test_chain_needs_several_rounds(spark):
    rows = [dict(facility_id=str(10 - i), operating_certificate_number=f"c{i}") for i in range(10)]
    rows += [dict(facility_id=str(10 - i), operating_certificate_number=f"c{i + 1}") for i in range(9)]
    got = {r.facility_id: (r.group_id, r.group_size) for r in entities.facility_entity_groups(raw_facilities(spark, rows)).collect()}
    assert set(got.values()) == {("1", 10)}


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    # made-up register: 300 facilities in a row, each sharing a certificate with the next
    order = random.Random(3).sample(range(100, 400), 300)
    rows = [dict(facility_id=str(f), operating_certificate_number=f"c{i + n}") for i, f in enumerate(order) for n in (0, 1)]
    rounds = []
    cut = entities.cut_lineage
    monkeypatch.setattr(entities, "cut_lineage", lambda df: rounds.append(1) or cut(df))
    got = entities.facility_entity_groups(raw_facilities(spark, rows)).collect()
    assert {(r.group_id, r.group_size) for r in got} == {("100", 300)}
    assert len(rounds) <= 14


def test_name_reconciliation(spark):
    facilities = raw_facilities(
        spark,
        [
            dict(facility_id="1", facility_name="Alpha Hospital"),
            dict(facility_id="2", facility_name="Twin Care"),
            dict(facility_id="3", facility_name="TWIN  CARE"),
        ],
    )
    lines = raw_discharges(
        spark,
        [
            dict(facility_id="07", facility_name=" alpha hospital"),
            dict(facility_id="07", facility_name="ALPHA HOSPITAL"),
            dict(facility_id=None, facility_name="Twin Care"),
            dict(facility_id="1", facility_name="anything"),
            dict(facility_id="8", facility_name=None),
        ],
    )
    got = {(r.facility_id, r.normalised_name): (r.rows, r.matched_facility_id) for r in entities.facility_name_reconciliation(lines, facilities).collect()}
    assert got == {
        ("07", "alpha hospital"): (2, "1"),
        (None, "twin care"): (1, None),
        ("8", None): (1, None),
    }

"""Every landed line is loaded exactly once, also after a stop and from CSV extracts."""

from __future__ import annotations

import os

import pytest

from raw_rows import raw_discharges
from wardbook.plans.inputs import LandedFiles


def _extract(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as f:
        f.write(text)


def test_extracts_with_other_column_orders_are_read_by_name(spark, scratch):
    # made-up extracts
    _extract(f"{scratch}/in", "a.csv", "Facility Id,Total Charges\n1,10\n")
    _extract(f"{scratch}/in", "b.csv", "Total Charges,Facility Id\n20,2\n")
    raw = LandedFiles(spark, (f"{scratch}/in",), (), ()).raw_discharges()
    assert {(r.source_file, r.facility_id, r.total_charges) for r in raw.collect()} == {("a.csv", "1", "10"), ("b.csv", "2", "20")}

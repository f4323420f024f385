"""Access, readmissions, deaths and shared discharges, on made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from raw_rows import raw_discharges
from wardbook import schemas
from wardbook.operators import outcomes, privacy

FACILITY = "id string, description string, latitude double, longitude double"


def km(a: tuple, b: tuple) -> float:
    (p, l), (q, m) = ([math.radians(x) for x in place] for place in (a, b))
    part = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(part)))


def test_readmissions_in_order_of_date_file_and_line(spark):
    day = dt.date(2010, 3, 1)
    # made-up stays: (patient, facility, days after the first, age group)
    stays = [
        (1, "x", 0, "a"), (1, "x", 30, "a"), (1, "x", 61, "a"), (1, "x", 61, None),
        (1, "y", 62, "a"), (2, "x", 5, "a"), (None, "x", 6, "a"), (2, None, 7, "a"), (2, "x", None, "a"),
    ]
    raw = raw_discharges(spark, [dict(facility_id=f, age_group=a) for _, f, _, a in stays])
    links = [("discharges_20100115_000001.csv", i + 2, p, None if d is None else day + dt.timedelta(d)) for i, (p, _, d, _) in enumerate(stays)]
    table = spark.createDataFrame([*links, links[1], ("other.csv", 2, 1, day)], schemas.PATIENT_LINKS)
    found = outcomes.readmission_candidates(raw.union(raw), table).orderBy("line_number").collect()
    assert [(r["line_number"], r["previous_line_number"], r["days_between"], r["same_profile"]) for r in found] == [(3, 2, 30, True), (5, 4, 0, False)]
    assert outcomes.readmission_candidates(raw, table, days=31).count() == 3
    assert outcomes.readmission_candidates(raw.limit(0), table).count() == 0


def test_expected_deaths_add_up_to_deaths(spark):
    def lines(facility, drg, risk, deaths, others):
        row = dict(facility_id=facility, apr_drg_code=drg, apr_risk_of_mortality=risk)
        return [row | dict(patient_disposition="Expired")] * deaths + [row | dict(patient_disposition=d) for d in [None, "Home", "expired"][:others]]

    # stratum (007, Major): 2 deaths of 5; (NULL, NULL): 1 of 2; (038, Minor): none
    rows = lines("1", "7", "Major", 2, 1) + lines("2", "007", "Major", 0, 2) + lines(None, None, None, 1, 1) + lines("3", "38", "Minor", 0, 1)
    raw = raw_discharges(spark, rows)
    found = {r["facility_id"]: tuple(r)[1:] for r in outcomes.risk_adjusted_mortality(raw.union(raw)).collect()}
    assert found["3"] == (1, 0, 0.0, None)
    for facility, want in {"1": (3, 2, 1.2, 2 / 1.2), "2": (2, 0, 0.8, 0.0), None: (2, 1, 1.0, 1.0)}.items():
        assert all(math.isclose(a, b) for a, b in zip(found[facility], want))
    assert math.isclose(sum(r[2] for r in found.values()), sum(r[1] for r in found.values()))


def test_every_released_profile_is_shared(spark):
    deal = random.Random(6)
    rows = [tuple(deal.choice([*values, None]) for values in ("ab", "xyz", "wo", "12", "MF")) + (i,) for i in range(400)]
    rows += [("lone", "q", "w", "9", "U", 1000 + i) for i in range(3)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in privacy.PROFILE) + ", amount int")
    rounds = privacy.release_rounds(table, 5)
    found = [tuple(r) for r in privacy.share_safe(table, rounds).collect()]
    assert min(Counter(r[:5] for r in found).values()) >= 5
    # the rounds, row by row
    left, want = rows, []
    for hidden in ((), (1,), (1, 2), (0, 1, 2)):
        shown = [tuple(None if i in hidden else v for i, v in enumerate(r)) for r in left]
        counts = Counter(r[:5] for r in shown)
        want += [r for r in shown if counts[r[:5]] >= 5]
        left = [r for r, s in zip(left, shown) if counts[s[:5]] < 5]
    assert sorted(found, key=lambda r: r[5]) == sorted(want, key=lambda r: r[5])
    report = {r["round"]: r["discharges"] for r in privacy.round_report(rounds).collect()}
    assert report[None] == len(left) >= 3
    assert sum(report.values()) == len(rows)

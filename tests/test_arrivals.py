"""Landing lineage on made-up deliveries: late files, repeated lines, late years."""

from __future__ import annotations

import datetime as dt

from raw_rows import raw_discharges
from wardbook.operators import arrivals


def _at(day, hour=6, month=1):
    return dt.datetime(2010, month, day, hour, tzinfo=dt.timezone.utc)


def _deliveries(spark):
    # made-up landings: a file on time, a file eight days late, a file delivered twice
    rows = [dict(source_file="discharges_20100101_000001.csv", line_number=n, received_at=_at(2), discharge_year="2009") for n in (2, 3)]
    rows += [dict(source_file="discharges_20100101_000002.csv", line_number=2, received_at=_at(9, hour=12), discharge_year=" 2010")]
    rows += [dict(source_file="discharges_20100105_000003.csv", line_number=n, received_at=_at(6), discharge_year="2010.0") for n in (2, 3, 2)]
    rows += [dict(source_file="discharges_20100105_000003.csv", line_number=n, received_at=_at(25), discharge_year=None) for n in (2, 3)]
    return raw_discharges(spark, rows)


def test_late_files(spark):
    got = {r.source_file: (r.nominal_date, r.delay_days, r.rows) for r in arrivals.late_file_arrivals(_deliveries(spark)).collect()}
    assert got == {"discharges_20100101_000002.csv": (dt.date(2010, 1, 1), 8, 1)}
    assert arrivals.late_file_arrivals(_deliveries(spark), days=8).count() == 1
    assert arrivals.late_file_arrivals(_deliveries(spark), days=9).count() == 0


def test_repeated_lines(spark):
    got = [tuple(r) for r in arrivals.duplicate_discharge_lines(_deliveries(spark)).collect()]
    assert got == [("discharges_20100105_000003.csv", 5, 2, 2, 3)]


def test_late_reported_years(spark):
    got = {(r.received_month, r.discharge_year): (r.rows, r.late) for r in arrivals.late_reported_discharges(_deliveries(spark)).collect()}
    assert got == {
        (dt.date(2010, 1, 1), 2009): (2, True),
        (dt.date(2010, 1, 1), 2010): (4, False),
        (dt.date(2010, 1, 1), None): (2, None),
    }


def test_nominal_date_counts(spark):
    got = {r.nominal_date.day: (r.on_time_rows, r.late_rows) for r in arrivals.discharges_by_nominal_date(_deliveries(spark)).collect()}
    assert got == {1: (3, 0), 5: (3, 2)}

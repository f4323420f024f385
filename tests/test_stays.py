"""Episodes of care and bed census, on made-up stays with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from raw_rows import raw_discharges
from wardbook import schemas
from wardbook.operators import stays as spans


def day(number: int) -> dt.date:
    return dt.date(2010, 3, 1) + dt.timedelta(number)


def made_up(spark, rows: list[tuple]):
    """Stays from (patient, facility, day of leaving, length as text, charges); every line stands twice in both tables."""
    raw = raw_discharges(spark, [dict(facility_id=f, length_of_stay=n, total_charges=c) for _, f, _, n, c in rows])
    links = [("discharges_20100115_000001.csv", i + 2, p, None if d is None else day(d)) for i, (p, _, d, _, _) in enumerate(rows)]
    return spans.stays(raw.union(raw), spark.createDataFrame(links * 2, schemas.PATIENT_LINKS))


def test_episodes_end_with_a_free_day(spark):
    rows = [
        (1, "x", 5, "5", "10"), (1, "y", 8, "2", None),  # days 0 to 5, then 6 to 8
        (1, "x", 12, "2", "1.5"), (1, None, 11, "0", "2"),  # day 9 is free; one stay within another
        (2, "x", 30, "30", "1"), (2, "x", 3, "1", "1"), (2, "y", 31, "0", "1"),  # a long stay bridges a short one
        (3, "x", 0, " 120 + ", None), (3, "x", 0, "-1", "7"), (3, "x", 0, "36501", "7"), (3, "x", 0, None, "7"),
        (None, "x", 0, "1", "7"), (4, "x", None, "1", "7"),
    ]
    found = {tuple(r) for r in spans.care_episodes(made_up(spark, rows)).collect()}
    assert found == {
        (1, day(0), day(8), 2, 2, 10.0),
        (1, day(10), day(12), 2, 1, 3.5),
        (2, day(0), day(31), 3, 2, 3.0),
        (3, day(-120), day(0), 1, 1, None),
    }


def test_census_counts_the_days_before_leaving(spark):
    rows = [
        (1, "x", 3, "3", None), (1, "x", 3, "1", None), (None, "x", 4, "1", None),  # 1, 1, 2, 1
        (2, "x", 9, "1", None), (2, "x", 9, "0", None), (3, None, 1, "1", None), (3, "y", 1, "0", None),
    ]
    found = {tuple(r) for r in spans.daily_bed_census(made_up(spark, rows)).collect()}
    days = [("x", 0, 1, 0.5), ("x", 1, 1, 0.5), ("x", 2, 2, 1.0), ("x", 3, 1, 0.5), ("x", 8, 1, 0.5), (None, 0, 1, 1.0)]
    assert found == {(f, day(d), n, share) for f, d, n, share in days}


def test_no_stays(spark):
    empty = made_up(spark, [(1, "x", 3, "3", None)]).limit(0)
    assert spans.care_episodes(empty).count() == spans.daily_bed_census(empty).count() == 0


def test_tasks_match_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(spans, "LINES_PER_TASK", 10)
    matched = made_up(spark, [(n, "x", 5, "2", "1") for n in range(60)])  # 240 rows in both tables
    sizes = matched.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 60
    assert len(sizes) > 8 and max(r["count"] for r in sizes) <= 10

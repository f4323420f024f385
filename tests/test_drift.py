"""Drift of deliveries against brute force, and as they land one by one. All amounts are made up."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from raw_rows import RECEIVED, raw_discharges
from wardbook.operators import drift
from wardbook.plans.drift import DeliveriesDrifted, check_deliveries


def delivery(name: str, day: float, amounts: list) -> list[dict]:
    landed = RECEIVED + dt.timedelta(days=day)
    return [dict(source_file=name, line_number=i, received_at=landed, total_charges=a) for i, a in enumerate(amounts)]


def greatest_gap(own: list, past: list) -> float:
    return max(abs(sum(v <= x for v in own) / len(own) - sum(v <= x for v in past) / len(past)) for x in {*own, *past})


def gap_of_sorted(own: list, past: list) -> float:
    return max(abs(bisect.bisect(own, x) / len(own) - bisect.bisect(past, x) / len(past)) for x in own + past)


def test_drift_equals_brute_force(spark, scratch):
    deal = random.Random(7)
    sizes, days = [3, 40, 700, 260, 90, 500], [0, 10, 10, 60, 90, 100.5]
    # many equal amounts, and a level that rises from delivery to delivery
    amounts = [[round(deal.lognormvariate(5 + i / 5, 1)) if deal.random() < 0.6 else 100 for _ in range(n)] for i, n in enumerate(sizes)]
    rows = [r for i, (day, held) in enumerate(zip(days, amounts)) for r in delivery(f"f{i}", day, [str(a) for a in held])]
    found = {r["source_file"]: r for r in check_deliveries(raw_discharges(spark, rows + rows[:50]), f"{scratch}/known", strict=False).collect()}
    for i, day in enumerate(days):
        past = [a for j, other in enumerate(days) if day - 90 <= other < day for a in amounts[j]]
        row = found[f"f{i}"]
        assert (row["charges"], row["past_charges"]) == (sizes[i], len(past))
        if past:
            assert abs(row["drift"] - greatest_gap(amounts[i], past)) < 0.01
            assert row["passed"] == (row["drift"] <= 0.05 + 2 * math.sqrt(1 / sizes[i] + 1 / len(past)))
        else:
            assert row["drift"] is None and row["passed"] is None


def test_long_pasts_are_made_of_few_blocks(spark):
    deal = random.Random(3)
    # several deliveries land at once, and levels rise
    days = sorted(deal.choice(range(200)) + deal.choice([0, 0.25]) for _ in range(300))
    amounts = [sorted(deal.lognormvariate(5 + day / 100, 1) for _ in range(deal.randint(1, 30))) for day in days]
    rows = []
    for i, (day, held) in enumerate(zip(days, amounts)):
        points = [held[math.ceil(len(held) * n / drift.POINTS) - 1] for n in range(1, drift.POINTS + 1)]
        rows.append((f"f{i}", RECEIVED + dt.timedelta(days=day), len(held), points))
    known = spark.createDataFrame(rows, drift.SUMMARY)
    found = {r["source_file"]: r for r in drift.delivery_drift(known, known).collect()}
    assert len(found) == len(days)
    for i, day in enumerate(days):
        past = sorted(a for other, held in zip(days, amounts) if day - 90 <= other < day for a in held)
        assert found[f"f{i}"]["past_charges"] == len(past)
        if past:
            assert abs(found[f"f{i}"]["drift"] - gap_of_sorted(amounts[i], past)) < 0.01
    span = 90 * 86_400_000_000
    at = F.unix_micros("landed_at")
    held = known.select("source_file", at.alias("at"), F.floor(at / span).alias("slot"), "charges", "points")
    blocks = drift._past_blocks(known, held, span).groupBy("source_file").count()
    # of some 130 deliveries before it
    assert blocks.agg(F.max("count")).first()[0] <= 2 * 8


def test_each_delivery_is_judged_by_summaries_alone(spark, scratch):
    usual = [str(100 + n) for n in range(400)]
    first = check_deliveries(raw_discharges(spark, delivery("a", 0, usual)), f"{scratch}/known").collect()
    assert [(r["past_charges"], r["passed"]) for r in first] == [(0, None)]
    second = check_deliveries(raw_discharges(spark, delivery("b", 1, usual)), f"{scratch}/known").collect()
    assert [(r["past_charges"], r["passed"]) for r in second] == [(400, True)]
    shifted = raw_discharges(spark, delivery("c", 2, [str(300 + n) for n in range(400)]))
    for _ in range(2):  # a rerun fails as well
        with pytest.raises(DeliveriesDrifted, match=": c$") as failed:
            check_deliveries(shifted, f"{scratch}/known")
        assert [(r["past_charges"], round(r["drift"], 1)) for r in failed.value.rows] == [(800, 0.5)]
    empty = check_deliveries(raw_discharges(spark, delivery("d", 3, [None, "x"])), f"{scratch}/known").collect()
    assert [(r["charges"], r["past_charges"], r["drift"], r["passed"]) for r in empty] == [(0, 1200, None, None)]
    assert check_deliveries(raw_discharges(spark, []), f"{scratch}/known").count() == 0

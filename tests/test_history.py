"""Versions of made-up facilities over several deliveries of the register."""

from __future__ import annotations

import datetime as dt

import pytest

from wardbook.plans import history

FACILITY = "id string, name string, description string, latitude double, longitude double, zip_code string"
DAYS = [dt.date(2010, month, 1) for month in (1, 2, 3, 4)]


def test_versions_follow_the_register(spark, scratch, monkeypatch):
    def register(**names):
        return spark.createDataFrame([(i, n, None, 1.5, None, "1") for i, n in names.items()], FACILITY)

    deliveries = [register(a="Alpha", b="Beta"), register(a="Alpha", b="beta", c="Gamma"), register(b="beta"), register(a="Alpha", b="beta")]
    for day, delivered in zip(DAYS, deliveries):
        with monkeypatch.context() as m:
            m.setattr(history, "publish", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                history.take_up(delivered, scratch, day)
        history.take_up(delivered, scratch, day)
        history.take_up(delivered, scratch, day)
    history.take_up(deliveries[2], scratch, DAYS[2])  # an old delivery once more
    found = {(r["id"], r["name"], r["valid_from"], r["valid_to"]) for r in history.read_history(spark, scratch).collect()}
    first, second, third, fourth = DAYS
    assert found == {
        ("a", "Alpha", first, third),
        ("a", "Alpha", fourth, None),
        ("b", "Beta", first, second),
        ("b", "beta", second, None),
        ("c", "Gamma", second, third),
    }
    with pytest.raises(ValueError, match="comes after"):
        history.take_up(deliveries[0], scratch, dt.date(2010, 2, 15))


def test_repeated_and_missing_ids(spark, scratch):
    assert history.read_history(spark, scratch).count() == 0
    rows = [("a", "Beta", None, None, None, None), ("a", "Alpha", None, None, None, None), (None, "Nobody", None, None, None, None)]
    history.take_up(spark.createDataFrame(rows, FACILITY), scratch, DAYS[0])
    assert [(r["id"], r["name"]) for r in history.read_history(spark, scratch).collect()] == [("a", "Alpha")]

"""Hidden counts, on made-up discharges with answers worked out by hand."""

from __future__ import annotations

from wardbook import schemas
from wardbook.operators.disclosure import public_counts


def shown(spark, groups: dict, k: int) -> dict:
    """``{keys: discharges, or None if hidden}`` of discharges that cost 2 each."""
    names = [f.name for f in schemas.DISCHARGE.fields]
    rows = [
        tuple(dict(facility_id=f, apr_mdc_code=m, apr_drg_code=d, total_charges=2.0).get(c) for c in names)
        for (f, m, d), n in groups.items() for _ in range(n)
    ]
    found = {}
    for r in public_counts(spark.createDataFrame(rows, schemas.DISCHARGE), k).collect():
        key = (r["level"], *[r[c] for c in ("facility_id", "apr_mdc_code", "apr_drg_code")])
        assert key not in found
        assert r["hidden"] == (r["discharges"] is None)
        assert r["total_charges"] == (None if r["hidden"] else 2.0 * r["discharges"])
        found[key] = r["discharges"]
    return found


def test_small_counts_cannot_be_worked_out(spark):
    groups = {
        ("a", "01", "001"): 1, ("a", "01", "002"): 7, ("a", "01", "003"): 7, ("a", "01", None): 9,
        ("b", "01", "001"): 2, ("b", "02", "004"): 3,
        ("c", "01", "001"): 2, ("c", "01", "002"): 3, ("c", "02", "004"): 8,
        (None, "01", "001"): 4,
    }
    assert shown(spark, groups, 5) == {
        ("all", None, None, None): 46,
        # the one small facility would follow from the total, so the next smallest is hidden as well
        ("facility", None, None, None): None,
        ("facility", "b", None, None): None,
        ("facility", "a", None, None): 24,
        ("facility", "c", None, None): 13,
        ("category", None, "01", None): None,
        ("category", "b", "01", None): None,
        ("category", "b", "02", None): None,
        ("category", "a", "01", None): 24,
        ("category", "c", "01", None): 5,
        ("category", "c", "02", None): 8,
        ("group", None, "01", "001"): None,
        ("group", "b", "01", "001"): None,
        ("group", "b", "02", "004"): None,
        # of the equal counts the smaller code is hidden
        ("group", "a", "01", "001"): None,
        ("group", "a", "01", "002"): None,
        ("group", "a", "01", "003"): 7,
        ("group", "a", "01", None): 9,
        # two small ones together are enough
        ("group", "c", "01", "001"): None,
        ("group", "c", "01", "002"): None,
        ("group", "c", "02", "004"): 8,
    }


def test_few_or_no_discharges(spark):
    assert shown(spark, {}, 5) == {}
    assert set(shown(spark, {("a", "01", "001"): 4}, 5).values()) == {None}

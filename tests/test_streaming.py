"""Streaming jobs over a landing folder, stopped and restarted between files."""

from __future__ import annotations

import datetime as dt

import pytest

from raw_rows import raw_discharges
from wardbook.streaming import discharges as streams


def _land(spark, landing, day, lines, copies=1):
    # made-up landed lines of one delivered file
    rows = [
        dict(source_file=f"discharges_201001{day:02d}_000001.csv", line_number=n, facility_id=str(n % 2),
             total_charges=str(n), total_costs=str(n), apr_drg_code="5", apr_mdc_code="1",
             received_at=dt.datetime(2010, 1, day, 9, tzinfo=dt.timezone.utc))
        for n in lines
        for _ in range(copies)
    ]
    raw_discharges(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{landing}/day={day}")


def test_checks_keep_running_observations_across_restarts(spark, scratch):
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    alerts = []
    _land(spark, landing, 3, range(2, 5))
    streams.discharge_checks(streams.read_landing(spark, landing), out, ckpt, max_amount=100, alert=alerts.append).awaitTermination()
    assert not alerts
    _land(spark, landing, 4, [500])
    streams.discharge_checks(streams.read_landing(spark, landing), out, ckpt, max_amount=100, alert=alerts.append).awaitTermination()
    report = {r.check_name: r for r in spark.read.parquet(out).collect()}
    assert report["total_charges_range"].observed_min == 2.0
    assert report["total_charges_range"].observed_max == 500.0
    assert not report["total_charges_range"].passed and alerts


def test_late_landings_count_in_their_own_windows(spark, scratch):
    landing, out, log = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/log"
    for day in (10, 20, 3):
        _land(spark, landing, day, range(2, 6), copies=2)
        streams.intake_windows(streams.read_landing(spark, landing), out, f"{scratch}/a").awaitTermination()
        streams.file_quality(streams.read_landing(spark, landing), log, f"{scratch}/b").awaitTermination()
    got = {(r.window_start.day, r.facility_id): (r.rows, r.files, r.closed) for r in streams.read_intake_windows(spark, out).collect()}
    assert got == {(day, facility): (4, 1, day < 20) for day in (3, 10, 20) for facility in "01"}
    assert sorted(r.rows for r in streams.read_file_quality(spark, log).collect()) == [8, 8, 8]


def test_windows_are_written_once_they_close(spark, scratch, monkeypatch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"

    def closed_after(day: int) -> dict:
        _land(spark, landing, day, range(2, 6), copies=1)
        streams.intake_windows(streams.read_landing(spark, landing), out, f"{scratch}/a").awaitTermination()
        stored = streams._read_closed(spark, out).collect()
        assert len(stored) == len({(r.day, r.facility_id) for r in stored})
        return {r.day.day: sum(x.rows for x in stored if x.day == r.day) for r in stored}

    assert closed_after(3) == {}
    assert closed_after(4) == {}
    # a stop between the log and the closed windows: the batch runs again

    def stop(_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(streams, "_window_totals", stop)
        with pytest.raises(Exception, match="stopped"):
            closed_after(5)
    assert closed_after(6) == {3: 4, 4: 4}
    # a day lands late, after later windows have closed
    assert closed_after(1) == {1: 4, 3: 4, 4: 4}
    assert {r.window_start.day: r.closed for r in streams.read_intake_windows(spark, out).collect()} == {
        1: True, 3: True, 4: True, 5: False, 6: False
    }


def test_file_quality_adds_up_redeliveries(spark, scratch):
    landing, log, ckpt = f"{scratch}/landing", f"{scratch}/log", f"{scratch}/ckpt"
    _land(spark, landing, 3, range(2, 6))
    streams.file_quality(streams.read_landing(spark, landing), log, ckpt, max_amount=3).awaitTermination()
    # the same file delivered again two days later
    rows = [
        dict(source_file="discharges_20100103_000001.csv", line_number=n, total_charges=str(n), apr_drg_code="5",
             apr_mdc_code="1", received_at=dt.datetime(2010, 1, 5, 9, tzinfo=dt.timezone.utc))
        for n in range(2, 6)
    ]
    raw_discharges(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{landing}/day=5")
    streams.file_quality(streams.read_landing(spark, landing), log, ckpt, max_amount=3).awaitTermination()
    got = streams.read_file_quality(spark, log).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.rows, r.bad_rows, r.bad_charges, r.bad_codes) == (8, 4, 4, 0)
    assert r.first_received_at.day == 3

"""Learned models judged on held-out rows of the smallest landed tables."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from raw_rows import raw_discharges
from wardbook.operators import curate, models
from wardbook.plans.inputs import Inputs


def test_expected_charges_cover_all_lines_and_match_the_held_out_total(spark, data_dir):
    raw = Inputs(spark, f"{data_dir}/sf0.01").raw_discharges()
    scored = models.expected_charge_model(raw)
    assert scored.count() == raw.select("source_file", "line_number").distinct().count()
    new = scored.where("held_out and total_charges >= 0")
    actual, expected, alike = new.selectExpr(
        "sum(total_charges)", "sum(expected_charges)", "corr(ln(1 + total_charges), ln(1 + greatest(expected_charges, 0)))"
    ).first()
    assert abs(expected / actual - 1) < 0.05
    assert alike > 0.55


def test_long_stay_risk_covers_all_lines(spark, data_dir):
    raw = Inputs(spark, f"{data_dir}/sf0.01").raw_discharges()
    scored = models.long_stay_risk_model(raw)
    assert scored.count() == raw.select("source_file", "line_number").distinct().count()
    assert scored.where("long_stay_probability between 0 and 1").count() == scored.count()
    assert scored.where("days_of_stay = 120 and not long_stay").count() == 0


def test_long_stays_are_learned_from_admission_attributes(spark):
    # made-up lines: of emergencies two in three stay long, of others one in six
    rows = [
        dict(source_file="a.csv", line_number=n, type_of_admission="Emergency" if n % 2 else "Elective",
             length_of_stay="120 +" if n // 2 % 6 < (4 if n % 2 else 1) else "3")
        for n in range(2, 1202)
    ]
    scored = models.long_stay_risk_model(raw_discharges(spark, rows))
    new = scored.where("held_out").withColumn("label", F.col("long_stay").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="long_stay_probability").evaluate(new)
    assert auc > 0.7


def test_location_clusters_assign_nearest_centre(spark, data_dir):
    fac = curate.dedupe_medical_facility(Inputs(spark, f"{data_dir}/sf0.01").medical_facility())
    rows = models.facility_location_clusters(fac, k=4).collect()
    centres = {(r.cluster, r.centre_latitude, r.centre_longitude) for r in rows}
    assert len({c[0] for c in centres}) <= 4
    for r in rows:
        d = {c: math.dist((r.latitude, r.longitude), (lat, lon)) for c, lat, lon in centres}
        assert d[r.cluster] <= min(d.values()) + 1e-9

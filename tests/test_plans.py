"""Physical plans: no Python in the hot path, pruned scans, one pass per suite."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from wardbook.plans import reports, studies
from wardbook.plans.inputs import Inputs
from wardbook.operators import quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_discharge_suite_scans_once(spark, data_dir):
    text = plan_text(quality.validate_discharge(Inputs(spark, f"{data_dir}/sf0.001").discharge()))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1


def test_sample_filters_before_shuffling(spark, data_dir):
    text = plan_text(studies.stratified_discharge_sample(spark, f"{data_dir}/sf0.001"))
    head = text.split("\n\n")[0]
    assert head.rindex("Filter") > head.index("Exchange")

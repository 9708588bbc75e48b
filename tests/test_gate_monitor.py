"""The validation gate, weekly request drift and report publishing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from attrition.plans import monitoring, validate


def test_gate_routes_tables(spark, small_dir, out_dir):
    checks = {(r.check, r.split): r for r in validate.validate_split(spark, small_dir, out_dir).collect()}
    assert len(checks) == 8
    gate = checks[("gate", "both")]
    failed = sorted(f"{s}:{c}" for (c, s), r in checks.items() if c != "gate" and not r.passed)
    assert gate.detail == ",".join(failed) and gate.passed == (not failed)
    folder = "valid" if gate.passed else "invalid"
    assert os.path.isdir(os.path.join(out_dir, folder, "train"))
    assert os.path.isdir(os.path.join(out_dir, "drift_report"))
    if not gate.passed:
        with pytest.raises(validate.ValidationFailed):
            validate.validate_split(spark, small_dir, stop_on_failure=True)


def test_weekly_drift(spark, small_dir):
    out = monitoring.request_drift_by_week_job(spark, small_dir)
    rows = out.collect()
    weeks = {r.week_start for r in rows}
    assert len(rows) == 8 * len(weeks)
    assert all(w.weekday() == 0 for w in weeks)
    for r in rows:
        if r.n_current and r.n_base:
            assert 0 <= r.statistic <= 1 and r.drift == (r.pvalue < 0.05)


def test_gate_names_missing_and_extra_columns(spark, small_dir):
    from attrition.plans.customers import ingest_customer_file
    from attrition.plans.validate import validation_checks
    changed = ingest_customer_file(spark, small_dir).drop("tenure").selectExpr("*", "1 AS added", "2 AS more")
    checks = {(r.check, r.split): r for r in validation_checks(changed, limit=0.1)[0].collect()}
    for part in ("train", "test"):
        assert not checks["required_columns", part].passed and checks["required_columns", part].detail == "tenure"
        assert not checks["column_count", part].passed and checks["missing_ratio", part].passed
    assert not checks["gate", "both"].passed

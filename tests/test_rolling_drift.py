"""Rolling drift from stored sketches against the exact statistic of each window."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from attrition.operators.sketches import column_sketches
from attrition.plans.rolling_drift import rolling_drift, rolling_input_drift_job


def test_days_without_requests(spark):
    day = datetime.date(2026, 3, 1)
    # Values made up for the test: one day, then none for ten days.
    rows = [(day, 1.0), (day, None), (day + datetime.timedelta(10), 5.0)]
    current = column_sketches(spark.createDataFrame(rows, "day date, x double"), ["x"], ["day"])
    base = column_sketches(spark.createDataFrame([(1.0,), (2.0,)], "x double"), ["x"], [])
    got = sorted(rolling_drift(base, current, ["x"]).collect())
    assert [(r.n_current, r.statistic) for r in got] == [(1, 0.5)] * 7 + [(0, None)] * 3 + [(1, 1.0)]
    assert got[8].drift is None and got[8].pvalue is None
    empty = column_sketches(spark.createDataFrame([], "x double"), ["x"], [])
    assert {r.statistic for r in rolling_drift(empty, current, ["x"]).collect()} == {None}
    assert rolling_drift(base, current.limit(0), ["x"]).count() == 0


def test_job(spark, small_dir):
    assert rolling_input_drift_job(spark, small_dir).columns == [
        "day", "column_name", "n_base", "n_current", "statistic", "pvalue", "drift"]


def test_sketches_read_each_row_once(spark):
    rows = spark.range(5).selectExpr("id", "CASE WHEN id > 2 THEN id END AS some", "CAST(NULL AS DOUBLE) AS none")
    sketches = column_sketches(rows, ["id", "some", "none"], [])
    assert {r.column_name: r.n for r in sketches.collect()} == {"id": 5, "some": 2}
    plan = sketches._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan[plan.index("Aggregate"):]  # no row for each column before they are aggregated

"""The prediction log keeps every entry, once, while it is compacted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrition.sources.prediction_log import PredictionLog


def entries(spark, start, stop):
    # Entries made up for the test, over three dates.
    ids = spark.range(start, stop).withColumnRenamed("id", "request_id")
    return ids.withColumn("prediction", (F.col("request_id") % 2).cast("int")).withColumn(
        "log_date", F.date_add(F.lit("2026-01-30").cast("date"), (F.col("request_id") % 3).cast("int"))).repartition(4)


def ids(log):
    return sorted(r.request_id for r in log.read().collect())


def test_compaction(spark, out_dir, monkeypatch):
    log = PredictionLog(spark, f"{out_dir}/log")
    with pytest.raises(ValueError):
        log.read()
    log.append(entries(spark, 0, 0))
    log.append(entries(spark, 0, 300))
    log.append(entries(spark, 300, 600))
    before = log.read()
    assert {r.files for r in log.files().collect()} == {8}

    # A compaction that breaks off after writing leaves the log as it was.
    commit = PredictionLog._commit
    with monkeypatch.context() as patched:
        patched.setattr(PredictionLog, "_commit", lambda self, changes: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            log.compact()
    assert ids(log) == list(range(600))

    # Entries that are appended while the files are merged stay.
    def append_first(self, changes):
        monkeypatch.setattr(PredictionLog, "_commit", commit)
        self.append(entries(spark, 600, 601))
        commit(self, changes)

    monkeypatch.setattr(PredictionLog, "_commit", append_first)
    log.compact()
    assert ids(log) == list(range(601)) and before.count() == 600
    assert sorted(r.files for r in log.files().collect()) == [1, 1, 2]
    log.compact()
    assert {r.files for r in log.files().collect()} == {1} and ids(log) == list(range(601))
    steps = log._manifest().count()
    log.compact()
    assert log._manifest().count() == steps
    assert {(r.log_date.day, r.request_id % 3) for r in log.read().collect()} == {(30, 0), (31, 1), (1, 2)}


def test_large_dates_keep_several_files(spark, out_dir):
    log = PredictionLog(spark, out_dir)
    log.append(entries(spark, 0, 9000).repartition(30))
    size = min(r.bytes for r in log.files().collect())
    log.compact(target_bytes=size // 3)
    assert all(2 <= r.files <= 5 for r in log.files().collect()) and ids(log) == list(range(9000))

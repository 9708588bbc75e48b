"""The validation gate between splitting and training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.contract import CONTRACT_COLUMNS, MISSING_RATIO_LIMIT
from attrition.operators import drift, validation
from attrition.plans.customers import ingest_customer_file
from attrition.plans.features import split_ks
from attrition.sources import sinks


class ValidationFailed(RuntimeError):
    """The split failed the gate; the message lists every reason."""


def validation_checks(ingested: DataFrame, threshold: float = drift.DRIFT_THRESHOLD,
                      limit: float = MISSING_RATIO_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(check rows, drift report) for a split table."""
    spark = ingested.sparkSession
    names = [c for c in ingested.columns if c not in ("row_id", "split")]
    rows = []
    for part in ("train", "test"):
        missing = sorted(set(CONTRACT_COLUMNS) - set(names))
        rows.append(("required_columns", part, not missing, ",".join(missing)))
        rows.append(("column_count", part, len(names) == len(CONTRACT_COLUMNS), str(len(names))))
    ratios = validation.missing_ratio(ingested, [c for c in CONTRACT_COLUMNS if c in names],
                                      limit=limit)
    failing = ratios.where(~F.col("passed")).groupBy("split").agg(
        F.array_join(F.array_sort(F.collect_list("column_name")), ",").alias("detail"))
    fails = {r.split: r.detail for r in failing.collect()}
    for part in ("train", "test"):
        detail = fails.get(part, "")
        rows.append(("missing_ratio", part, detail == "", detail))
    report = drift.drift_report(split_ks(ingested), threshold)
    drifted = sorted(r.column_name for r in report.where(F.col("remarks") == "Drift Detected")
                     .select("column_name").collect())
    rows.append(("drift", "both", not drifted, ",".join(drifted)))
    failed = sorted(f"{s}:{c}" for c, s, ok, _ in rows if not ok)
    rows.append(("gate", "both", not failed, ",".join(failed)))
    checks = spark.createDataFrame(rows, "check string, split string, passed boolean, detail string")
    return checks, report


def validate_split(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                   stop_on_failure: bool = False, missing_limit: float = MISSING_RATIO_LIMIT) -> DataFrame:
    """Run the gate; with ``out_dir`` route both splits to valid/ or invalid/.

    The drift report and the status rows are written next to them. With
    ``stop_on_failure`` a failed gate raises, naming every failed check.
    """
    ingested = ingest_customer_file(spark, tables_dir)
    checks, report = validation_checks(ingested, limit=missing_limit)
    gate = checks.where(F.col("check") == "gate").first()
    if out_dir:
        base = out_dir.rstrip("/")
        folder = "valid" if gate.passed else "invalid"
        sinks.write_splits(ingested, f"{base}/{folder}")
        sinks.write_table(report, f"{base}/drift_report")
        sinks.write_table(checks, f"{base}/status")
    if stop_on_failure and not gate.passed:
        raise ValidationFailed(f"validation failed: {gate.detail}")
    return checks


def validate_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_split(spark, tables_dir)

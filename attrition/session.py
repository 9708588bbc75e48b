"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# broadcast decisions, partition coalescing and skew-join splitting) and
# Arrow transfer for the pandas kernels.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "attrition", driver_memory: str = "16g") -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_workers_can_import(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session,
    whose tasks share the driver's disk, may do without: it gets a fresh folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="attrition-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared work folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used before loops that reuse a table many times (cross-validation,
    resampling) so that a lost executor recomputes from the checkpoint and
    not from the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def number_rows(df: DataFrame) -> DataFrame:
    """``df`` with a number of its own for every row, in ``_row``.

    The rows are written to the shared folder and read again, so that a row has
    the same number however often the table is read.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ensure_workers_can_import(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    Local and client-mode runs share the driver's file system; on a cluster
    the package is installed on the executors and this changes nothing.
    """
    import os

    import attrition
    parent = os.path.dirname(os.path.dirname(os.path.abspath(attrition.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        env["PYTHONPATH"] = os.pathsep.join(paths + [parent])


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy row-wise work.

    A small input read from one file arrives as a single partition, which
    would run parsing or model kernels in one task. Inputs already split at
    least as finely as the cluster's parallelism are left as they are, so on
    large tables this adds no shuffle. So are rows that come out of a shuffle:
    they are spread already, and asking for their partitions would run it.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    if re.search(r"\bExchange\b", plan):
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)

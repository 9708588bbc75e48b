"""Scoring requests as a stream, with exactly-once outputs.

Requests arrive as files; retries and redeliveries repeat a request. The stream
keeps a small state per request, the time its scored copy was received, in blocks
of neighbouring ids. A copy passes if it is the first one, or was received before
the one scored so far: then it replaces that one. What a batch costs depends on its
own rows, not on how many requests came before. Every micro-batch of passing copies
is then handled by ``foreachBatch``:

1. payloads are coerced; rejected requests go to a quarantine table with
   their reason;
2. accepted requests are scored with the serving model and written to the
   scored table and the prediction log;
3. the daily risk summary is recomputed for the days the batch touched.

Replaced rows are listed in a table of their own and left out when an output is
read, so the result does not depend on the order in which files arrive.

Each output is partitioned by the batch id and written with dynamic partition
overwrite, so a batch replayed after a restart replaces its own files and
nothing is counted twice. The streaming checkpoint records which files were
read and the state after each batch, so no request is lost.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState
from pyspark.sql.utils import AnalysisException

from attrition.contract import SCORING_INPUTS, SCORING_THRESHOLD
from attrition.functions.grades import risk_tier
from attrition.operators.scoring import score_models
from attrition.session import ensure_workers_can_import, scratch_path
from attrition.sources import requests as R
from attrition.sources.catalog import CatalogModel, load_catalog, serving_model

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Neighbouring request ids that share one entry of the keyed state. Handing an entry to Python costs
# more than reading this many ids.
BLOCK_IDS = 10_000
SCORED_COLUMNS = ["request_id", "customer_id", "received_at", "prediction",
                  "churn_probability", "risk_tier"]


def earliest_per_request(df: DataFrame) -> DataFrame:
    """One row per request id: the one received first (ties broken by the payload)."""
    cols = [c for c in df.columns if c != "request_id"]
    best = df.groupBy("request_id").agg(F.min_by(
        F.struct(*cols), F.struct("received_at", "payload")).alias("_r"))
    return best.select("request_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def pass_first_copies(key, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Passes on a request's earliest copy, unless an earlier one has passed before.

    Requests are handled in blocks of neighbouring ids. A block's state lists its
    request ids and the times (in microseconds) at which the copies that passed last
    were received; such a time goes along as ``handled`` when a new copy replaces that one.
    """
    firsts = None
    for part in rows:
        firsts = part if firsts is None else pd.concat([firsts, part])
        if not firsts["request_id"].is_unique:
            firsts = firsts.sort_values(["request_id", "received", "payload"]).drop_duplicates("request_id")
    ids, received = (np.frombuffer(column, np.int64) for column in (state.get if state.exists else (b"", b"")))
    received = np.append(received, 0)  # the entry at -1 is that of ids not seen before
    at = pd.Index(ids).get_indexer(firsts["request_id"])
    passing = (at < 0) | (firsts["received"].to_numpy() < received[at])
    if passing.any():
        firsts, at = firsts[passing], at[passing]
        known = at >= 0
        firsts = firsts.assign(handled=pd.arrays.IntegerArray(received[at], ~known))
        new_ids, times = firsts["request_id"].to_numpy(), firsts["received"].to_numpy()
        received[at[known]] = times[known]
        state.update((np.append(ids, new_ids[~known]).tobytes(), np.append(received[:-1], times[~known]).tobytes()))
        yield firsts[["request_id", "customer_id", "payload", "received", "handled"]]


def first_copies(requests: DataFrame) -> DataFrame:
    """The copies of a request stream that are to be scored.

    ``handled_at`` is when the copy that each one replaces was received, else null.
    """
    ensure_workers_can_import(requests.sparkSession)
    kind = requests.schema["received_at"].dataType.simpleString()
    start = f"cast('1970-01-01' AS {kind})"
    # Customer ids travel as text: a column with nulls would turn them into floating-point numbers.
    passed = requests.selectExpr(
        f"request_id div {BLOCK_IDS} AS block", "request_id", "string(customer_id) AS customer_id", "payload",
        f"timestampdiff(MICROSECOND, {start}, received_at) AS received",
    ).groupBy("block").applyInPandasWithState(
        pass_first_copies, "request_id long, customer_id string, payload string, received long, handled long",
        "ids binary, received binary", "update", "NoTimeout")
    return passed.selectExpr("request_id", "bigint(customer_id) AS customer_id", "payload",
                             f"timestampadd(MICROSECOND, received, {start}) AS received_at",
                             f"timestampadd(MICROSECOND, handled, {start}) AS handled_at")


def score_records(records: DataFrame, model: CatalogModel) -> DataFrame:
    """Accepted, coerced records scored: probability, prediction, percentage, tier."""
    codes = {f"_{c}": c for c in SCORING_INPUTS}
    coded = records.where(F.col("accepted")).select("*", *[F.col(c).alias(kept) for kept, c in codes.items()])
    scored = score_models(R.scoring_inputs(coded), [model], row_id="request_id", keep=["customer_id", "received_at", *codes])
    p = F.col("probability")
    percent = F.round(p * F.lit(100.0), 2)
    return scored.select(
        "request_id", "customer_id", "received_at",
        (p >= F.lit(SCORING_THRESHOLD)).cast("int").alias("prediction"),
        percent.alias("churn_probability"), risk_tier(percent).alias("risk_tier"),
        F.round(p, 4).alias("probability_4dp"),
        F.struct(*[F.col(kept).alias(c) for kept, c in codes.items()]).alias("input"))


def log_entries(scored: DataFrame) -> DataFrame:
    """Audit records: nested input, prediction, probability, time and its JSON text."""
    stamp = F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    entry = F.to_json(F.struct(F.col("input"), F.col("prediction"),
                               F.col("probability_4dp").alias("churn_probability"),
                               stamp.alias("timestamp")))
    return scored.select("request_id", "input", "prediction",
                         F.col("probability_4dp").alias("churn_probability"),
                         F.col("received_at").alias("logged_at"),
                         F.to_date("received_at").alias("log_date"), entry.alias("entry"))


def daily_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy(F.to_date("received_at").alias("day"), "risk_tier").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("prediction") == 1).alias("predicted_leavers"),
        F.avg("churn_probability").alias("mean_probability"))


def score_request_table(requests: DataFrame, model: CatalogModel) -> DataFrame:
    """The whole-table answer: dedupe, coerce and score every request at once."""
    records = R.coerce_records(earliest_per_request(requests), keep=["customer_id"])
    return score_records(records, model)


@dataclass
class StreamPaths:
    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


class RequestScoringStream:
    """Score a folder of request files as a stream into the tables under ``out_dir``."""

    def __init__(self, spark: SparkSession, model: CatalogModel, out_dir: str):
        self.spark = spark
        self.model = model
        self.paths = StreamPaths(out_dir)

    def _read(self, name: str) -> DataFrame | None:
        path = self.paths.table(name)
        try:
            return self.spark.read.parquet(path)
        except AnalysisException:
            return None

    def _write(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        dates = [c for c in partition_by if c != "batch_id"]
        if dates:  # else every task writes a file for every date
            df = df.hint("rebalance", *dates)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.paths.table(name)))

    def _current(self, name: str, received: str = "received_at", days: list | None = None) -> DataFrame:
        """Rows of an output that no earlier copy of their request has replaced."""
        rows, replaced = self.spark.read.parquet(self.paths.table(name)), self._read("replaced")
        if days is not None:
            rows = rows.where(F.col("day").isin(days))
            replaced = replaced and replaced.where(F.col("day").isin(days))
        if replaced is None:
            return rows
        gone = replaced.select("request_id", F.col("received_at").alias(received))
        return rows.join(gone, ["request_id", received], "left_anti")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.handle(batch, batch_id)

    def handle(self, firsts: DataFrame, batch_id: int) -> None:
        """Handle one batch of :func:`first_copies`, which is read once: every reading asks the keyed state."""
        records = R.coerce_records(firsts, keep=["customer_id", "handled_at"]).persist()
        self.write_outputs(records, batch_id)
        records.unpersist()

    def write_outputs(self, records: DataFrame, batch_id: int) -> None:
        """Write the outputs of one batch of coerced requests."""
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        replaced = records.where(F.col("handled_at").isNotNull()).select(
            "request_id", F.col("handled_at").alias("received_at"), F.to_date("handled_at").alias("day"), tag)
        self._write(replaced, "replaced", ["day", "batch_id"])
        self._write(records.where(~F.col("accepted")).select(
            "request_id", "received_at", "reason", tag), "quarantine", ["batch_id"])
        scored = score_records(records, self.model).persist()
        self._write(scored.select(*SCORED_COLUMNS, "probability_4dp", "input",
                                  F.to_date("received_at").alias("day"), tag),
                    "scored", ["day", "batch_id"])
        self._write(log_entries(scored).withColumn("batch_id", tag), "prediction_log",
                    ["log_date", "batch_id"])
        touched = scored.select(F.to_date("received_at").alias("day")).union(replaced.select("day")).distinct()
        days = [r.day for r in touched.collect()]
        if days and self._read("scored") is not None:
            # A day that lost its last request keeps an empty row, which replaces its old summary.
            summary = self.spark.createDataFrame([(d,) for d in days], "day date").join(
                daily_summary(self._current("scored", days=days)), "day", "left")
            self._write(summary, "daily_summary", ["day"])
        scored.unpersist()

    def run(self, source: DataFrame, available_now: bool = True):
        query = (first_copies(source).writeStream.foreachBatch(self.process_batch).outputMode("update")
                 .option("checkpointLocation", self.paths.checkpoint))
        query = query.trigger(availableNow=True) if available_now else query
        before = self.spark.conf.get(STATE_STORE, None)
        self.spark.conf.set(STATE_STORE, ROCKS_DB)  # the store that keyed state needs
        try:
            handle = query.start()
        finally:
            self.spark.conf.set(STATE_STORE, before) if before else self.spark.conf.unset(STATE_STORE)
        if available_now:
            handle.awaitTermination()
        return handle

    def scored(self) -> DataFrame:
        return self._current("scored")

    def prediction_log(self) -> DataFrame:
        return self._current("prediction_log", "logged_at")

    def quarantine(self) -> DataFrame:
        return self._current("quarantine")

    def summary(self) -> DataFrame:
        return self.spark.read.parquet(self.paths.table("daily_summary")).where(F.col("requests") > 0)


def request_source(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the request files of ``folder``."""
    schema = spark.read.parquet(os.path.join(folder, pattern)).schema
    reader = spark.readStream.schema(schema).option("basePath", folder)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(os.path.join(folder, pattern))


def run_request_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       kind: type[RequestScoringStream] = RequestScoringStream) -> RequestScoringStream:
    """Stream the request table of ``tables_dir`` through a scoring job once."""
    model = serving_model(load_catalog(spark, tables_dir))
    job = kind(spark, model, out_dir or scratch_path(spark, "request-stream"))
    source = request_source(spark, tables_dir, "score_request[s].parquet")
    job.run(source)
    return job


# --- queries ---------------------------------------------------------------------

def score_request_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_request_stream(spark, tables_dir).scored().select(*SCORED_COLUMNS)


def prediction_log_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_request_stream(spark, tables_dir).prediction_log().select(
        "request_id", "input", "prediction", "churn_probability", "logged_at", "log_date", "entry")


def daily_risk_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_request_stream(spark, tables_dir).summary().select(
        "day", "risk_tier", "requests", "predicted_leavers", "mean_probability")

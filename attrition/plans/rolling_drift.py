"""Input drift over the last seven days, every day, from stored daily summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from attrition.contract import NUMERIC_INPUTS
from attrition.operators.drift import DRIFT_THRESHOLD
from attrition.operators.sketches import column_sketches, ks_from_sketches, merge_sketches
from attrition.plans.customers import ingest_customer_file
from attrition.session import cut_lineage, scratch_path
from attrition.sources import requests as R
from attrition.sources.tables import read_table
from attrition.streaming.requests import earliest_per_request

WINDOW_DAYS = 7


@dataclass
class InputSummaries:
    """Daily sketches of the scoring inputs, and the ids of the requests in them.

    Requests are added in the order of their receipt, in parts that the caller
    names. Adding a part reads its own requests and the ids of earlier ones, never
    earlier payloads. Adding it again replaces it.
    """

    spark: SparkSession
    root: str

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str, part: int) -> None:
        (df.withColumn("part", F.lit(part)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part").parquet(f"{self.root}/{name}"))

    def add(self, requests: DataFrame, part: int) -> None:
        """Summarise requests that were not added before; a later copy of a request does not count."""
        known = self._read("ids", "request_id long, part int").where(F.col("part") != part)
        firsts = cut_lineage(earliest_per_request(requests).join(known, "request_id", "left_anti"))
        records = R.coerce_records(firsts).where("accepted").withColumn("day", F.to_date("received_at"))
        self._write(column_sketches(records, NUMERIC_INPUTS, ["day"]), "sketches", part)
        self._write(firsts.select("request_id"), "ids", part)

    def daily(self) -> DataFrame:
        """(day, column_name, n, sketch), one row for each part that has requests of the day."""
        return self._read("sketches", "day date, column_name string, n long, sketch binary, part int").drop("part")


def rolling_drift(base: DataFrame, daily: DataFrame, columns: list[str], days: int = WINDOW_DAYS,
                  threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Each day's window of ``days`` days against ``base``, for every day between the first and the last.

    ``base`` holds a sketch for each column, ``daily`` one for each day and column.
    """
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    grid = span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    windows = merge_sketches(daily.withColumn("_ahead", ahead).withColumn("day", F.date_add("day", F.col("_ahead"))), ["day"])
    compared = ks_from_sketches(base, grid.join(windows, ["day", "column_name"], "left"))
    return compared.select("day", "column_name", "n_base", "n_current", "statistic", "pvalue",
                           (F.col("pvalue") < threshold).alias("drift"))


def rolling_input_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring inputs of the last seven days against the training split, for every day."""
    train = ingest_customer_file(spark, tables_dir).where(F.col("split") == "train")
    store = InputSummaries(spark, scratch_path(spark, "input-summaries"))
    store.add(read_table(spark, tables_dir, "score_requests"), 0)
    return rolling_drift(column_sketches(train, NUMERIC_INPUTS, []), store.daily(), NUMERIC_INPUTS)

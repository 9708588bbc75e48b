"""Alerts for customers whose risk tier rises from one scored request to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.parsing import nan_to_null
from attrition.streaming.requests import RequestScoringStream, run_request_stream

TIERS = ["Low", "Medium", "High"]
COLUMNS = ["request_id", "customer_id", "received_at", "risk_tier", "churn_probability",
           "previous_request_id", "previous_tier", "previous_probability"]


def escalations(scored: DataFrame) -> DataFrame:
    """Requests whose tier is above that of the same customer's request just before.

    Requests without a customer or a probability do not count.
    """
    rows = scored.where(F.col("customer_id").isNotNull() & nan_to_null(F.col("churn_probability")).isNotNull())
    before = Window.partitionBy("customer_id").orderBy("received_at", "request_id")
    level = F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.col("risk_tier"))
    return rows.withColumn("_level", level).select(
        *COLUMNS[:5], F.lag("request_id").over(before).alias("previous_request_id"),
        F.lag("risk_tier").over(before).alias("previous_tier"),
        F.lag("churn_probability").over(before).alias("previous_probability"),
        (F.col("_level") > F.lag("_level").over(before)).alias("_rises")).where("_rises").drop("_rises")


class EscalationStream(RequestScoringStream):
    """The scoring stream, which also keeps the alerts up to date.

    Every batch reviews the whole history of the customers it touched. A
    customer's alerts are those of the latest review, so a late request can add,
    change or withdraw them, and a repeated batch writes the same files again.
    """

    def write_outputs(self, records: DataFrame, batch_id: int) -> None:
        super().write_outputs(records, batch_id)
        written = self._read("scored")
        if written is None:
            return
        # Replaced rows are still in the table, so their customers are reviewed too.
        customers = written.join(records.select("request_id"), "request_id", "left_semi").select("customer_id").distinct().persist()
        tag = F.lit(batch_id).cast("long").alias("batch_id")
        self._write(customers.select("customer_id", tag), "reviews", ["batch_id"])
        history = self._current("scored").join(customers, "customer_id", "left_semi")
        self._write(escalations(history).select("*", tag), "alerts", ["batch_id"])
        customers.unpersist()

    def alerts(self) -> DataFrame:
        latest = self.spark.read.parquet(self.paths.table("reviews")).groupBy("customer_id").agg(
            F.max("batch_id").alias("batch_id"))
        found = self.spark.read.schema(ALERT_SCHEMA).parquet(self.paths.table("alerts"))
        return found.join(latest, ["customer_id", "batch_id"], "left_semi").select(*COLUMNS)


ALERT_SCHEMA = ("request_id long, customer_id long, received_at timestamp, risk_tier string, churn_probability double, "
                "previous_request_id long, previous_tier string, previous_probability double, batch_id long")


def risk_escalations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_request_stream(spark, tables_dir, kind=EscalationStream).alerts()

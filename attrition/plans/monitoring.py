"""Monitoring scoring traffic against the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.contract import NUMERIC_INPUTS, SCORING_THRESHOLD
from attrition.functions.parsing import nan_to_null
from attrition.operators import drift
from attrition.operators.scoring import score_models
from attrition.plans.customers import ingest_customer_file
from attrition.session import cut_lineage
from attrition.sources import requests as R
from attrition.sources.catalog import CatalogModel, load_catalog, serving_model
from attrition.sources.tables import read_table
from attrition.streaming.requests import earliest_per_request, score_request_table


def weekly_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests, one per request id, with the Monday of their arrival week."""
    records = R.coerce_records(earliest_per_request(requests)).where(F.col("accepted"))
    return records.withColumn("week_start", F.to_date(F.date_trunc("week", "received_at")))


def request_drift_by_week(spark: SparkSession, tables_dir: str,
                          threshold: float = drift.DRIFT_THRESHOLD) -> DataFrame:
    """KS drift of each week's accepted requests from the training split, per input."""
    train = ingest_customer_file(spark, tables_dir).where(F.col("split") == "train")
    current = weekly_requests(read_table(spark, tables_dir, "score_requests")).persist()
    stats = drift.ks_two_sample(train, current, NUMERIC_INPUTS, ["week_start"])
    weeks = current.select("week_start").distinct()
    grid = weeks.select("week_start", F.explode(F.array(*[F.lit(c) for c in NUMERIC_INPUTS]))
                        .alias("column_name"))
    base_n = drift.long_values(train, NUMERIC_INPUTS, []).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("_nb"))
    out = grid.join(stats, ["week_start", "column_name"], "left").join(
        F.broadcast(base_n), "column_name", "left")
    nb = F.coalesce("n_base", "_nb", F.lit(0)).cast("long")
    nc = F.coalesce("n_current", F.lit(0)).cast("long")
    flag = F.when((nb == 0) | (nc == 0), F.lit(None).cast("boolean")).otherwise(
        F.col("pvalue") < F.lit(threshold))
    return out.select("week_start", "column_name", nb.alias("n_base"), nc.alias("n_current"),
                      "statistic", "pvalue", flag.alias("drift"))


def model_disagreement(requests: DataFrame, models: list[CatalogModel]) -> DataFrame:
    """Per day and model: how often it decides otherwise than the serving model.

    A model decides 1 from the scoring threshold on. ``split_requests`` counts the
    day's requests on which any two models, the serving one included, differ.
    """
    serving = serving_model(models).model_id
    # Trees and linear models each read the records; written out, payloads are parsed once.
    records = cut_lineage(R.coerce_records(earliest_per_request(requests)).where(F.col("accepted")))
    scored = score_models(R.scoring_inputs(records), models, row_id="request_id", keep=["received_at"])
    score = nan_to_null(F.col("probability"))
    # One row per request, with one column per model.
    wide = scored.groupBy("request_id", F.to_date("received_at").alias("day")).agg(*[
        F.max(F.when(F.col("model_id") == m.model_id, score)).alias(f"p{m.model_id}") for m in models])
    vote = {m.model_id: (F.col(f"p{m.model_id}") >= SCORING_THRESHOLD).cast("int") for m in models}
    votes = F.array(*vote.values())
    pairs = wide.select("day", (F.array_max(votes) > F.array_min(votes)).alias("split"), F.explode(F.array(*[
        F.struct(F.lit(m).cast("long").alias("model_id"), (v - vote[serving]).alias("sign"),
                 (F.col(f"p{m}") - F.col(f"p{serving}")).alias("difference"))
        for m, v in vote.items()])).alias("m")).select("day", "split", "m.*").where(F.col("model_id") != serving)
    counts = pairs.groupBy("day", "model_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("sign") == 1).alias("model_only"),
        F.count_if(F.col("sign") == -1).alias("serving_only"), F.avg("difference").alias("mean_difference"),
        F.count_if("split").alias("split_requests"))
    differ = F.col("model_only") + F.col("serving_only")
    return counts.select("day", "model_id", "requests", "model_only", "serving_only", differ.alias("disagreements"),
                         (differ / F.col("requests")).alias("disagreement_rate"), "mean_difference", "split_requests")


def score_drift(base: DataFrame, current: DataFrame, threshold: float = drift.DRIFT_THRESHOLD) -> DataFrame:
    """Per week of ``current``: its scores against those of ``base``, and whether they shifted.

    Both hold ``prediction`` and ``percentage``; without base rows there is no verdict.
    """
    base = cut_lineage(base.where(F.col("percentage").isNotNull()).select("prediction", "percentage"))
    current = cut_lineage(current.where(F.col("percentage").isNotNull()).select(
        F.to_date(F.date_trunc("week", "received_at")).alias("week_start"), "prediction", "percentage"))
    sides = [F.count(F.lit(1)), F.avg("prediction"), F.avg("percentage")]
    n, rate, mean = base.agg(*sides).first()
    weeks = current.groupBy("week_start").agg(*[c.alias(name) for c, name in zip(
        sides, ["requests", "leaver_rate", "mean_percentage"])])
    shift = drift.ks_two_sample(base, current, ["percentage"], ["week_start"])
    return weeks.join(shift, "week_start").select(
        "week_start", "requests", F.lit(n).cast("long").alias("base_rows"),
        "leaver_rate", F.lit(rate).cast("double").alias("base_leaver_rate"),
        "mean_percentage", F.lit(mean).cast("double").alias("base_mean_percentage"),
        "statistic", "pvalue", (F.col("pvalue") < threshold).alias("alert"))


def score_drift_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly scores of live requests against the serving model's scores of the test split."""
    model = serving_model(load_catalog(spark, tables_dir))
    test = ingest_customer_file(spark, tables_dir).where(F.col("split") == "test")
    score = nan_to_null(F.col("probability"))
    base = score_models(test, [model]).select((score >= SCORING_THRESHOLD).cast("int").alias("prediction"),
                                              F.round(score * 100.0, 2).alias("percentage"))
    live = score_request_table(read_table(spark, tables_dir, "score_requests"), model)
    return score_drift(base, live.withColumn("percentage", nan_to_null(F.col("churn_probability"))))


def serving_model_shadow_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_disagreement(read_table(spark, tables_dir, "score_requests"), load_catalog(spark, tables_dir))


def score_drift_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_drift_alerts(spark, tables_dir)


def request_drift_by_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return request_drift_by_week(spark, tables_dir)

"""The retention team's call list: the customers most likely to leave, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.contract import LABEL, SCORING_INPUTS
from attrition.functions.grades import risk_tier
from attrition.functions.parsing import nan_to_null
from attrition.operators.ranking import running_totals
from attrition.operators.scoring import score_models
from attrition.plans.customers import CUSTOMER_TABLE
from attrition.plans.explain import shap_long
from attrition.session import cut_lineage
from attrition.sources.catalog import CatalogModel, load_catalog, serving_model
from attrition.sources.customer_file import drop_identifiers, normalize_header_names
from attrition.sources.tables import read_table

LISTED_SHARE = 10       # one customer in so many is listed
MAX_REASONS = 3
LEAST_REASON = 1e-6     # smaller attributions are rounding noise


def current_lines(customers: DataFrame) -> DataFrame:
    """The newest line of every customer, as ``customer_id`` and the contract columns."""
    named = normalize_header_names(customers)
    lines = drop_identifiers(named.withColumn("customer_id", F.col("customerid")))
    columns = [*SCORING_INPUTS, LABEL]
    return lines.groupBy("customer_id").agg(F.max_by(F.struct(*columns), "row_id").alias("line")).select(
        "customer_id", "line.*")


def main_reasons(listed: DataFrame, model: CatalogModel) -> DataFrame:
    """(customer_id, reasons): the features that raise each customer's score most."""
    rows = listed.select(F.col("customer_id").alias("row_id"), F.lit(1).cast("long").alias("_copies"), *SCORING_INPUTS)
    reason = F.when(F.col("shap") > LEAST_REASON, F.struct((-F.col("shap")).alias("order"), "feature"))
    ranked = F.slice(F.array_sort(F.collect_list(reason)), 1, MAX_REASONS)
    return shap_long(rows, [model]).groupBy(F.col("row_id").alias("customer_id")).agg(
        F.transform(ranked, lambda r: r["feature"]).alias("reasons"))


def retention_call_list(customers: DataFrame, model: CatalogModel) -> DataFrame:
    """The riskiest tenth of customers who have not left, highest probability first."""
    staying = current_lines(customers).where(F.coalesce(F.col(LABEL), F.lit(0)) != 1)
    score = nan_to_null(F.col("probability"))
    scored = cut_lineage(score_models(staying, [model], row_id="customer_id", keep=SCORING_INPUTS)
                         .withColumn("probability", score).where(F.col("probability").isNotNull())
                         .withColumn("_order", -F.round("probability", 6)).withColumn("_one", F.lit(1).cast("long"))
                         .withColumn("_all", F.lit(0)))
    places = -(-scored.count() // LISTED_SHARE)
    ranked = running_totals(scored, ["_all"], ["_order", "customer_id"], ["_one"])
    listed = cut_lineage(ranked.withColumn("position", F.col("_one_before") + 1).where(F.col("position") <= places))
    percent = F.round(F.col("probability") * 100.0, 2)
    out = listed.select("customer_id", "position", percent.alias("churn_percentage"), risk_tier(percent).alias("risk_tier"))
    if not model.is_tree:
        return out.withColumn("reasons", F.lit(None).cast("array<string>"))
    return out.join(main_reasons(listed, model), "customer_id")


def retention_call_list_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention_call_list(read_table(spark, tables_dir, CUSTOMER_TABLE), serving_model(load_catalog(spark, tables_dir)))

"""Class balance and churn rates by customer segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrition.contract import CATEGORY_VALUES
from attrition.functions.categories import canonical_category


def class_distribution(df: DataFrame, label: str = "exited") -> DataFrame:
    """Rows and share per label value present (NULL labels excluded)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(F.col(label).cast("int").alias("label"), "rows",
                         (F.col("rows") / total).alias("share"))


def segment_churn_rates(df: DataFrame, label: str = "exited") -> DataFrame:
    """Leavers and churn rate per (geography, gender, numofproducts)."""
    seg = df.where(F.col(label).isNotNull()).select(
        F.coalesce(canonical_category(F.col("geography"), CATEGORY_VALUES["geography"]),
                   F.lit("Unknown")).alias("geography"),
        F.coalesce(canonical_category(F.col("gender"), CATEGORY_VALUES["gender"]),
                   F.lit("Unknown")).alias("gender"),
        F.col("numofproducts"), F.col(label))
    out = seg.groupBy("geography", "gender", "numofproducts").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum((F.col(label) == 1).cast("long")).alias("leavers"))
    return out.withColumn("churn_rate", F.col("leavers") / F.col("customers"))

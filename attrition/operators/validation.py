"""Table checks against the contract: presence, width, missing values, domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.contract import (
    ALLOWED_FLAGS, ALLOWED_TEXT, CONTRACT_COLUMNS, MISSING_RATIO_LIMIT, RANGES,
)


def is_missing(df: DataFrame, name: str):
    """NULL, or NaN for floating columns."""
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def required_columns(spark: SparkSession, columns: list[str],
                     required: list[str] = CONTRACT_COLUMNS) -> DataFrame:
    """One row per required column: is it among ``columns`` (ignoring case)?"""
    have = {c.strip().lower() for c in columns}
    rows = [(name, name in have) for name in required]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def column_count(spark: SparkSession, columns: list[str],
                 expected: int = len(CONTRACT_COLUMNS)) -> DataFrame:
    """Width check: an extra column fails as much as a missing one."""
    actual = len(columns)
    return spark.createDataFrame([(expected, actual, expected == actual)],
                                 "expected int, actual int, passed boolean")


def missing_ratio(df: DataFrame, columns: list[str], split_col: str = "split",
                  limit: float = MISSING_RATIO_LIMIT) -> DataFrame:
    """Share of missing values per (split, column) in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.sum(is_missing(df, c).cast("long")).alias(c) for c in columns]
    per_split = df.groupBy(split_col).agg(*aggs)
    stacked = per_split.select(
        F.col(split_col).alias("split"), "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     F.col(c).alias("missing")) for c in columns])).alias("_m"))
    ratio = F.try_divide(F.col("_m.missing").cast("double"), F.col("_rows").cast("double"))
    return stacked.select(
        "split", F.col("_m.column_name").alias("column_name"),
        ratio.alias("null_ratio"), (ratio <= F.lit(limit)).alias("passed"))


def _rule(name: str) -> tuple[object, str]:
    col = F.col(name)
    if name in ALLOWED_TEXT:
        allowed = ALLOWED_TEXT[name]
        return (~F.lower(F.trim(col)).isin(allowed),
                "one of " + ", ".join(allowed) + " after trimming, any case")
    if name in ALLOWED_FLAGS:
        allowed = ALLOWED_FLAGS[name]
        return (~col.isin(allowed), "one of " + ", ".join(map(str, allowed)))
    low, high = RANGES[name]
    return (~col.between(low, high), f"between {low} and {high} inclusive")


def domain_rules(df: DataFrame, columns: list[str] = CONTRACT_COLUMNS) -> DataFrame:
    """Count missing values and rule violations per column; no row is rejected."""
    aggs = []
    rules = {}
    for name in columns:
        broken, text = _rule(name)
        missing = is_missing(df, name)
        rules[name] = text
        aggs.append(F.sum(missing.cast("long")).alias(f"{name}__nulls"))
        aggs.append(F.sum((~missing & broken).cast("long")).alias(f"{name}__bad"))
    counts = df.agg(*aggs)
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 F.coalesce(F.col(f"{n}__nulls"), F.lit(0)).alias("nulls"),
                 F.coalesce(F.col(f"{n}__bad"), F.lit(0)).alias("violations"),
                 F.lit(rules[n]).alias("rule"))
        for n in columns])).alias("r")).select("r.*")


def feature_roles(df: DataFrame, label: str = "exited",
                  exclude: tuple[str, ...] = ("row_id",)) -> list[tuple[str, str, str]]:
    """(column, type name, role) by type: label, numeric, categorical or dropped."""
    out = []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        kind = field.dataType
        if field.name == label:
            role = "label"
        elif isinstance(kind, T.NumericType):
            role = "numeric"
        elif isinstance(kind, T.StringType):
            role = "categorical"
        else:
            role = "dropped"
        out.append((field.name, kind.simpleString(), role))
    return out

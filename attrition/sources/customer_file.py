"""Reading and cleaning the labelled customer file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.contract import CONTRACT_COLUMNS, CONTRACT_TYPES, IDENTIFIERS
from attrition.functions.parsing import decimal_or_null, nan_to_null, whole_or_null

# Texts a CSV reader should treat as missing.
CSV_NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "null", "NULL", "None"]


def normalize_header_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; two names that then collide are an error."""
    names = [c.strip().lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, name in zip(df.columns, names):
        if name in seen:
            raise ValueError(
                f"columns {seen[name]!r} and {original!r} both normalise to {name!r}")
        seen[name] = original
    return df.toDF(*names)


def drop_identifiers(df: DataFrame, row_id_source: str = "rownumber") -> DataFrame:
    """Normalise names, keep the row number as ``row_id`` and drop identifiers.

    NaN becomes NULL in floating columns; every other value is kept.
    """
    df = normalize_header_names(df)
    if row_id_source not in df.columns:
        raise ValueError(f"the customer file has no {row_id_source!r} column")
    out = [F.col(row_id_source).cast("long").alias("row_id")]
    for name in df.columns:
        if name in IDENTIFIERS:
            continue
        col = F.col(name)
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            col = nan_to_null(col).alias(name)
        out.append(col)
    return df.select(*out)


def conform_types(df: DataFrame) -> DataFrame:
    """Cast contract columns to their declared types by name.

    Text and floating input must read as a number; an integer column takes
    only whole numbers. Values that do not fit become NULL.
    """
    cols = []
    for name in df.columns:
        want = CONTRACT_TYPES.get(name)
        have = df.schema[name].dataType.simpleString()
        col = F.col(name)
        if want is None or have == want:
            cols.append(col)
            continue
        if want == "string":
            cols.append(col.cast("string").alias(name))
            continue
        number = decimal_or_null(col.cast("string")) if have == "string" else col.cast("double")
        if want == "int":
            cols.append(whole_or_null(number).alias(name))
        else:
            cols.append(nan_to_null(number).alias(name))
    return df.select(*cols)


def read_customer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed customer CSV; types come from the contract, by name."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    for token in CSV_NULL_TOKENS:
        raw = raw.replace(token, None)
    return conform_types(normalize_header_names(raw))


def contract_frame(df: DataFrame) -> DataFrame:
    """``row_id``, any ``split`` and the contract columns present, in order."""
    lead = [c for c in ("row_id", "split") if c in df.columns]
    return df.select(*lead, *[c for c in CONTRACT_COLUMNS if c in df.columns])

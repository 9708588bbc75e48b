"""Text-to-number rules for files and request payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts read as missing, compared in lower case after trimming.
NULL_TOKENS = ["", "na", "null", "n/a"]

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def null_token_to_null(text: Column) -> Column:
    """Trimmed text, or NULL for a null token."""
    trimmed = F.trim(text)
    return F.when(F.lower(trimmed).isin(NULL_TOKENS), F.lit(None)).otherwise(trimmed)


def decimal_or_null(text: Column) -> Column:
    """Parse trimmed text as a decimal number; anything else is NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def whole_or_null(value: Column, to: str = "int") -> Column:
    """A double that is a whole number, cast to an integer type; else NULL."""
    return F.when(value == F.floor(value), value.try_cast(to))


def nan_to_null(col: Column) -> Column:
    """NULL in place of NaN, so that missing values have one representation."""
    return F.when(~F.isnan(col), col)

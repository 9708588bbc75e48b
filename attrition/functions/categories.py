"""Matching free-text categories to their canonical spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from attrition.contract import CATEGORY_CODES, CATEGORY_VALUES


def canonical_category(text: Column, values: list[str]) -> Column:
    """The value of ``values`` equal to the trimmed text ignoring case, else NULL."""
    key = F.lower(F.trim(text))
    expr = F.lit(None).cast("string")
    for value in reversed(values):
        expr = F.when(key == F.lit(value.lower()), F.lit(value)).otherwise(expr)
    return expr


def is_blank(text: Column) -> Column:
    """NULL or empty after trimming."""
    return text.isNull() | (F.trim(text) == F.lit(""))


def decode_code(code: Column, column: str) -> Column:
    """Category name for an integer code, NULL for an unknown code."""
    mapping = CATEGORY_CODES[column]
    expr = F.lit(None).cast("string")
    for number, name in sorted(mapping.items(), reverse=True):
        expr = F.when(code == F.lit(number), F.lit(name)).otherwise(expr)
    return expr


def category_or_code(text: Column, column: str) -> Column:
    """Uploaded category text with known integer codes decoded to names.

    Names and anything that is not a known code are kept as given.
    """
    code = F.when(text.rlike(r"^[0-9]+(\.0+)?$"), text.try_cast("double").try_cast("int"))
    return F.coalesce(decode_code(code, column), text)

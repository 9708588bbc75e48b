"""Single-customer scoring requests: JSON payloads coerced into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.contract import CATEGORICAL_INPUTS, REQUEST_INTEGER_INPUTS, SCORING_INPUTS
from attrition.functions.categories import decode_code
from attrition.session import spread

# A JSON number or a decimal string: sign, digits, optional fraction and exponent, white space around them.
NUMBER_PATTERN = r"^[ \t\n\r\x0B\f]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0B\f]*$"

WHITE_SPACE = " \t\n\r\v\f"

REQUEST_TYPES = {name: ("int" if name in REQUEST_INTEGER_INPUTS else "double")
                 for name in SCORING_INPUTS}


def _number(text: Column) -> Column:
    """The number that a field's text stands for, or NULL."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))  # the cast skips white space


def _typed(name: str) -> Column:
    """The number in column ``name`` as that input's type, or NULL."""
    value = F.col(name)
    return F.when(value == F.floor(value), value.try_cast("int")) if REQUEST_TYPES[name] == "int" else value


def _is_one_object(payload: Column) -> Column:
    """Whether a text is a JSON object from its first character to its last, white space aside.

    JSON functions stop reading where a value ends. What follows the object would have
    to close an array to pass as the only entry of one, and to close an object to pass
    as the only value of one; no text does both. Without a closing bracket, only the
    first has to be ruled out.
    """
    entry = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), payload, F.lit("}")))) == 1
    return F.ltrim(payload, F.lit(WHITE_SPACE)).startswith("{") & F.coalesce(
        entry & (~F.contains(payload, F.lit("]")) | value), F.lit(False))


def coerce_records(requests: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """request_id, received_at, accepted, reason and the ten typed inputs.

    Keys match case-insensitively, so the payload is lower-cased (this leaves
    numbers, null and decimal text unchanged), and all inputs are read from it in
    one pass. Rejected rows keep a reason (the first failing input in contract
    order, or 'malformed' when the payload is not a JSON object) and NULL values.
    """
    keep = ["request_id", "received_at", *(keep or [])]
    low, keys = F.col("_low"), F.col("_keys")
    # Null: no object; empty: every key is there once at most.
    repeated = F.when(_is_one_object(low) & keys.isNotNull(), F.when(
        F.size(F.array_distinct(keys)) == F.size(keys), F.array().cast("array<string>")).otherwise(
        F.filter(F.array(*[F.lit(n) for n in SCORING_INPUTS]), lambda n: F.size(F.filter(keys, lambda k: k == n)) > 1)))
    # The texts come out of a generator, so what uses them never parses the payload again.
    fields = spread(requests).select(*keep, F.lower("payload").alias("_low")).select(
        *keep, "_low", F.json_object_keys(low).alias("_keys")).select(
        *keep, repeated.alias("_repeated"), F.json_tuple(low, *SCORING_INPUTS).alias(*SCORING_INPUTS))
    numbers = fields.select(*keep, "_repeated", *[F.col(n).isNull().alias(f"_{n}_missing") for n in SCORING_INPUTS],
                            *[_number(F.col(n)).alias(n) for n in SCORING_INPUTS])
    typed = numbers.select(*[c for c in numbers.columns if c not in SCORING_INPUTS],
                           *[_typed(n).alias(n) for n in SCORING_INPUTS])
    failures = [F.when(F.array_contains("_repeated", n), F.lit(f"duplicate:{n}"))
                .when(F.col(f"_{n}_missing"), F.lit(f"missing:{n}"))
                .when(F.col(n).isNull(), F.lit(f"invalid:{n}")) for n in SCORING_INPUTS]
    reason = F.when(F.col("_repeated").isNull(), F.lit("malformed")).otherwise(F.coalesce(*failures))
    # Another generator, so that a filter on the outcome does not repeat the checks.
    judged = typed.select(*keep, F.inline(F.array(F.struct(reason.alias("reason"), *SCORING_INPUTS))))
    accepted = F.col("reason").isNull()
    return judged.select(*keep, accepted.alias("accepted"), "reason",
                         *[F.when(accepted, F.col(n)).alias(n) for n in SCORING_INPUTS])


def decode_categories(records: DataFrame) -> DataFrame:
    """Category names next to the integer codes of accepted records."""
    accepted = records.where(F.col("accepted"))
    return accepted.select(
        "request_id", "received_at",
        F.col("geography").alias("geography_code"),
        decode_code(F.col("geography"), "geography").alias("geography"),
        F.col("gender").alias("gender_code"),
        decode_code(F.col("gender"), "gender").alias("gender"))


def scoring_inputs(records: DataFrame) -> DataFrame:
    """Accepted records with category codes turned into text for the encoder.

    A known code becomes its name; an unknown code stays as its digits, which
    match no category and so encode as all zeros.
    """
    cols = []
    for name in SCORING_INPUTS:
        if name in CATEGORICAL_INPUTS:
            code = F.col(name)
            cols.append(F.coalesce(decode_code(code, name), code.cast("string")).alias(name))
        else:
            cols.append(F.col(name))
    others = [c for c in records.columns if c not in SCORING_INPUTS]
    return records.select(*others, *cols)

"""Seeded train/test split with an exact test size.

The test rows are the ``ceil(share * n)`` rows with the smallest
``md5('<seed>:' || row_id)``. The result depends only on the rows, never on their
order or partitioning. The hash of the last test row is found by counting hashes
by prefix, four digits further in each pass; the split is then a comparison with
it, so rows stay where they are and later filters and column selections still
reach the scan.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions.hashing import hash_bucket, seeded_md5
from attrition.operators.ranking import expand_copies, running_totals

PREFIX_DIGITS = 4  # at most 16^4 counts reach the driver in each pass


def exact_share(n: int, share: float) -> int:
    """``ceil(share * n)`` computed on the decimal value of ``share``."""
    frac = Fraction(str(share))
    return -((-n * frac.numerator) // frac.denominator)


def smallest_by_hash(distinct: DataFrame, key: str, count_col: str, k: int,
                     seed: int | str, taken_col: str = "_taken",
                     digits: int = 3) -> DataFrame:
    """Mark how many copies of each key fall among the ``k`` smallest hashes.

    ``distinct`` has one row per key with its number of copies. The added
    column counts the copies of the key inside the first ``k`` rows of the
    order (hash text, key).
    """
    hashed = distinct.withColumn("_h", seeded_md5(seed, F.col(key)))
    return _share_out(hashed, ["_h", key], count_col, k, taken_col, digits).drop("_h")


def _share_out(hashed: DataFrame, order: list[str], count_col: str, k: int, taken_col: str,
               digits: int = 3) -> DataFrame:
    ranked = running_totals(hashed, [], order, [count_col], bucket=hash_bucket(F.col(order[0]), digits))
    before = F.col(f"{count_col}_before")
    taken = F.greatest(F.lit(0), F.least(F.col(count_col), F.lit(k) - before))
    return ranked.withColumn(taken_col, taken.cast("long")).drop(f"{count_col}_before")


def hash_at_rank(df: DataFrame, hashed: Column, k: int) -> tuple[str, int, int]:
    """The k-th smallest hash text of ``df`` (from 1), how many rows up to rank k have it, and how many in all."""
    hashes, prefix, before = df.select(hashed.alias("h")), "", 0
    while True:
        bins = hashes.where(F.col("h").startswith(prefix)).groupBy(
            F.substring("h", 1, len(prefix) + PREFIX_DIGITS).alias("prefix")).agg(
            F.count(F.lit(1)).alias("n"), F.min("h").alias("low"), F.max("h").alias("high")).collect()
        for found in sorted(bins, key=lambda b: b.prefix):
            if before + found.n >= k:
                break
            before += found.n
        if found.low == found.high:
            return found.low, k - before, found.n
        prefix = found.prefix


def train_test_split(df: DataFrame, row_id: str = "row_id", seed: int = 24,
                     test_share: float = 0.2) -> DataFrame:
    """Add ``split`` ('train' or 'test') to every row of ``df``.

    Rows may share a number, whatever else they hold; each keeps its own values. If
    the test set ends among the rows of one number, their contents decide, again by
    hash. Rows without a number count as one number.
    """
    k = exact_share(df.count(), test_share)
    if k == 0:
        return df.withColumn("split", F.lit("train"))
    hashed = F.coalesce(seeded_md5(seed, F.col(row_id)), F.md5(F.lit(f"{seed}:")))
    last, taken, copies = hash_at_rank(df, hashed, k)
    side = F.when(hashed <= last, "test").otherwise("train")
    if taken == copies:
        return df.withColumn("split", side)
    border = df.where(hashed == last).select(F.struct(*df.columns).alias("_row"))
    contents = border.groupBy(F.md5(F.to_json("_row")).alias("_h")).agg(
        F.first("_row").alias("_row"), F.count(F.lit(1)).alias("_copies"))
    shared = _share_out(contents, ["_h"], "_copies", taken, "_taken").select("_row", F.explode(F.array(
        F.struct(F.lit("test").alias("split"), F.col("_taken").alias("n")),
        F.struct(F.lit("train").alias("split"), (F.col("_copies") - F.col("_taken")).alias("n")))).alias("_part"))
    shared = expand_copies(shared.select("_row", "_part.*").where("n > 0"), "n")
    return df.where(hashed != last).withColumn("split", side).union(shared.select("_row.*", "split"))


def merge_copies(rows: DataFrame, row_id: str = "row_id", count_col: str = "_copies") -> DataFrame:
    """One row per id with its number of copies; an error if rows with one id differ."""
    others = [c for c in rows.columns if c != row_id]
    digest = F.xxhash64(*others)
    merged = rows.groupBy(row_id).agg(F.count(F.lit(1)).alias(count_col), (F.min(digest) == F.max(digest)).alias("_alike"),
                                      *[F.first(c).alias(c) for c in others])
    wrong = F.raise_error(F.concat(F.lit(f"rows with different values share {row_id} "), F.col(row_id).cast("string")))
    return merged.select(row_id, F.when(F.col("_alike"), F.col(count_col)).otherwise(wrong).alias(count_col), *others)


def split_counts(df: DataFrame) -> DataFrame:
    """Rows per split."""
    return df.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))

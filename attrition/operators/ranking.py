"""Exact running totals and ranks without a single-task global window.

Order statistics (splits, medians, Kolmogorov-Smirnov distances, ROC curves,
quantile bins) all need, for each distinct value of an ordered key, the total
weight of the values before it. A window ordered over a whole group runs in
one task, so these helpers cut each group into ranges first:

1. the caller aggregates ties, so each distinct value appears once with its
   weights (hot values collapse in the map-side combine);
2. each distinct value falls in a range bucket that is monotone in the order;
3. the per-(group, bucket) totals form a small table whose running sum gives
   each bucket's offset;
4. a window partitioned by (group, bucket) adds the in-bucket running sum.

Every step is a plain aggregation, a join to a small table, or a window over
one bucket, so the work spreads over as many tasks as there are buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Distinct values a single window partition may hold before it is split.
VALUES_PER_BUCKET = 200_000
MAX_BUCKETS = 8192
# Rows of a small side that may be broadcast to every task.
BROADCAST_ROWS = 2_000_000


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def running_totals(df: DataFrame, group_cols: list[str], order_cols: list[str],
                   weight_cols: list[str], bucket: Column | None = None,
                   suffix: str = "_before") -> DataFrame:
    """Add ``<w>_before``: the sum of ``w`` over rows strictly earlier in order.

    ``df`` holds one row per distinct (group, order) key. ``bucket`` may give
    an integer range bucket that never decreases along the order (such as a
    hash prefix); otherwise the first order column must be numeric and the
    buckets come from approximate quantiles of its distinct values.
    """
    df = df.persist()
    sizes = df.groupBy(*group_cols).count() if group_cols else df.groupBy().count()
    largest = sizes.agg(F.max("count")).first()[0] or 0
    if largest <= VALUES_PER_BUCKET:
        # Every group fits one window partition: no range split is needed.
        whole = Window.partitionBy(*group_cols).orderBy(*order_cols).rowsBetween(
            Window.unboundedPreceding, -1)
        return df.select(*df.columns, *[
            F.coalesce(F.sum(w).over(whole), F.lit(0)).alias(f"{w}{suffix}")
            for w in weight_cols])
    if bucket is None:
        keyed = _quantile_buckets(df, group_cols, order_cols[0], largest)
    else:
        keyed = df.withColumn("_bucket", bucket)
    keys = group_cols + ["_bucket"]
    totals = keyed.groupBy(*keys).agg(*[F.sum(w).alias(w) for w in weight_cols])
    by_bucket = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[
        F.coalesce(F.sum(w).over(by_bucket), F.lit(0)).alias(f"_off_{w}")
        for w in weight_cols])
    n_offsets = offsets.count()
    joined = keyed.join(_small(offsets, n_offsets), keys, "left")
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    out = joined.select(
        *[c for c in keyed.columns if c != "_bucket"],
        *[(F.coalesce(F.sum(w).over(within), F.lit(0)) + F.col(f"_off_{w}"))
          .alias(f"{w}{suffix}") for w in weight_cols])
    return out


def _quantile_buckets(df: DataFrame, group_cols: list[str], value_col: str,
                      largest: int) -> DataFrame:
    """``df`` with ``_bucket`` from per-group quantiles of its distinct values."""
    sizes = df.groupBy(*group_cols).count()
    n_buckets = min(MAX_BUCKETS, max(1, math.ceil(largest / VALUES_PER_BUCKET)))
    if n_buckets == 1:
        return df.withColumn("_bucket", F.lit(0))
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, probs, 10_000).alias("_bounds"))
    n_groups = sizes.count()
    joined = df.join(_small(bounds, n_groups * n_buckets // 1000 + n_groups),
                     group_cols, "left")
    value = F.col(value_col)
    return joined.withColumn(
        "_bucket", F.size(F.filter("_bounds", lambda b: b < value))).drop("_bounds")


def value_at_rank(distinct: DataFrame, targets: DataFrame, group_cols: list[str],
                  value_col: str, count_col: str, before_col: str,
                  rank_col: str = "rank") -> DataFrame:
    """For each target (group, rank), the distinct value holding that 0-based rank.

    ``distinct`` carries per-value counts and running totals from
    :func:`running_totals`; ``targets`` is a small table of ranks.
    """
    t = targets.select(*[F.col(g).alias(f"_t_{g}") for g in group_cols],
                       F.col(rank_col).alias("_t_rank"))
    cond = [F.col(g) == F.col(f"_t_{g}") for g in group_cols] + [
        F.col(before_col) <= F.col("_t_rank"),
        F.col("_t_rank") < F.col(before_col) + F.col(count_col),
    ]
    if not group_cols:
        cond = cond[0] & cond[1] if len(cond) > 1 else cond[0]
    joined = distinct.join(F.broadcast(t), cond, "inner")
    return joined.select(*[F.col(f"_t_{g}").alias(g) for g in group_cols],
                         F.col("_t_rank").alias(rank_col), F.col(value_col))


def expand_copies(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """One row per copy: a row with ``count_col`` = c becomes c rows.

    Large counts are cut into chunks that are spread over tasks before they
    expand, so one heavily repeated row does not land in a single task.
    """
    c = F.col(count_col)
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((c - 1) / F.lit(chunk)).cast("long"))))
    big = chunks.where(c > F.lit(chunk)).repartition("_chunk", *df.columns[:1])
    small = chunks.where(c <= F.lit(chunk))
    spread = small.unionByName(big)
    size = F.least(F.lit(chunk).cast("long"), c - F.col("_chunk") * F.lit(chunk))
    out = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return out.drop("_chunk", "_copy", count_col)

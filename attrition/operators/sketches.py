"""Kolmogorov-Smirnov distances from stored quantile sketches.

A sketch has a fixed size, however many values it has seen, and sketches merge. So
values are read once, when their day's sketch is made, and any window of days can
be compared later without them.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrition.functions.parsing import nan_to_null
from attrition.operators.drift import ks_pvalue
from attrition.operators.joins import join_lookup

# Ranks read from a sketch of this size are off by about 0.17 % of the rows (with 99 % confidence).
SKETCH_SIZE = 2000
# Steps between the quantiles of the base at which the two distributions are compared.
QUANTILES = 500


def column_sketches(df: DataFrame, columns: list[str], group_cols: list[str]) -> DataFrame:
    """(groups, column_name, n, sketch) of the values that are present."""
    # One group for all columns: with one for each, there are so many that Spark sorts every value to aggregate them.
    values = {c: nan_to_null(F.col(c).cast("double")) for c in columns}
    sides = [F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n"),
                      F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias("sketch")) for c, v in values.items()]
    return df.groupBy(*group_cols).agg(F.array(*sides).alias("_sides")).select(
        *group_cols, F.inline("_sides")).where("n > 0")


def merge_sketches(sketches: DataFrame, group_cols: list[str]) -> DataFrame:
    """One sketch for each group and column."""
    return sketches.groupBy(*group_cols, "column_name").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))


def _around(quantiles: list[float]) -> Column:
    """Each value, and the number just below it, in order."""
    values = np.unique(quantiles)
    both = np.unique(np.concatenate([values, np.nextafter(values, -np.inf)]))
    return F.from_json(F.lit(json.dumps(both.tolist())), "array<double>")


def ks_from_sketches(base: DataFrame, current: DataFrame) -> DataFrame:
    """``current`` with n_base, n_current, statistic and pvalue in place of its sketch.

    ``base`` has one sketch for each column. Between two quantiles of the base its
    distribution hardly changes, so the distance is the largest one at any of them
    or just below. It is off by at most the rank errors of both sketches and the
    step between two quantiles, about 0.5 % in all. Where a side has no values,
    statistic and p-value are null.
    """
    steps = F.lit([i / QUANTILES for i in range(QUANTILES + 1)])
    points = {r.column_name: _around(r.q) for r in base.select(
        "column_name", F.kll_sketch_get_quantile_double("sketch", steps).alias("q")).collect()}
    sides = join_lookup(current.withColumnsRenamed({"n": "n_current", "sketch": "_current"}),
                        base.select("column_name", F.col("n").alias("n_base"), F.col("sketch").alias("_base")),
                        "column_name", "left")
    # Few rows, but each one asks its sketches for hundreds of ranks.
    sides = sides.repartition(sides.sparkSession.sparkContext.defaultParallelism)
    distance = F.lit(None).cast("double")
    for name, at in points.items():
        gaps = F.zip_with(F.kll_sketch_get_rank_double("_base", at), F.kll_sketch_get_rank_double("_current", at),
                          lambda a, b: F.abs(a - b))
        distance = F.when(F.col("column_name") == name, F.array_max(gaps)).otherwise(distance)
    others = [c for c in current.columns if c not in ("n", "sketch")]
    out = sides.select(*others, F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                       F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"), distance.alias("statistic"))
    return out.withColumn("pvalue", ks_pvalue(F.col("statistic"), F.col("n_base"), F.col("n_current")))

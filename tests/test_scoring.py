"""Tree scores from lookup tables equal those of a walk, and other columns come out unchanged."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from attrition.contract import SCORING_INPUTS
from attrition.operators.scoring import leaf_masks, leaf_values, score_models, walk_trees
from attrition.sources.catalog import load_catalog, serving_model


def test_looked_up_leaves_are_those_of_a_walk(spark, small_dir):
    rng = np.random.default_rng(1)
    looked_up = 0
    for model in load_catalog(spark, small_dir):
        if not model.is_tree:
            continue
        trees = model.trees
        trees.threshold[rng.choice(np.flatnonzero(trees.feature >= 0))] = np.nan
        cuts = trees.threshold[trees.feature >= 0]
        X = rng.normal(size=(500, 13))
        exact = rng.random(X.shape) < 0.5  # values that equal a cut
        X[exact] = rng.choice(cuts, exact.sum())
        np.testing.assert_array_equal(leaf_values(trees, X), walk_trees(trees, X))
        looked_up += leaf_masks(trees, 13) is not None
    assert looked_up > 1


def test_long_ids_next_to_missing_ones_keep_every_digit(spark, small_dir):
    model = serving_model(load_catalog(spark, small_dir))
    rows = spark.range(2).select(
        F.col("id").alias("row_id"), F.when(F.col("id") == 0, F.lit(2 ** 53 + 1)).alias("customer_id"),
        *[F.lit("France" if c == "geography" else "Male" if c == "gender" else 1).alias(c) for c in SCORING_INPUTS])
    got = {r.row_id: r.customer_id for r in score_models(rows, [model], keep=["customer_id"]).collect()}
    assert got == {0: 2 ** 53 + 1, 1: None}

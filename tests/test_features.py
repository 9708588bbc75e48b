"""Feature fitting and the drift tests of the split."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from attrition.contract import FEATURES
from attrition.plans import features as P
from tests.oracle import assert_matches, duck


def test_impute_and_scale_match_sql(spark, odd_dir):
    assert_matches(P.impute_median_job(spark, odd_dir), odd_dir, P.IMPUTE_MEDIAN_SQL)
    assert_matches(P.impute_mode_job(spark, odd_dir), odd_dir, P.IMPUTE_MODE_SQL)
    assert_matches(P.standardize_job(spark, odd_dir), odd_dir, P.STANDARDIZE_SQL, digits=5)


def test_approx_median_rank_error(spark, medium_dir):
    approx = {r.column_name: r.median for r in P.approx_median_impute_job(spark, medium_dir).collect()}
    rows = duck(medium_dir, P.IMPUTE_MEDIAN_SQL)
    from attrition.plans.customers import INGESTED_CUSTOMERS_SQL
    for r in rows:
        name = r["column_name"]
        vals = sorted(x[name] for x in duck(medium_dir, f"SELECT {name} FROM ({INGESTED_CUSTOMERS_SQL}) "
                                            f"WHERE split='train' AND {name} IS NOT NULL"))
        n = len(vals)
        m = approx[name]
        at_most = sum(v <= m for v in vals)
        at_least = sum(v >= m for v in vals)
        assert at_most >= n / 2 - 0.001 * n and at_least >= n / 2 - 0.001 * n


def test_ks_matches_sql(spark, odd_dir, medium_dir):
    for folder in (odd_dir, medium_dir):
        assert_matches(P.ks_two_sample_job(spark, folder), folder, P.KS_TWO_SAMPLE_SQL)


def test_approx_ks_close(spark, medium_dir):
    exact = {r.column_name: r.statistic for r in P.ks_two_sample_job(spark, medium_dir).collect()}
    approx = P.approx_drift_report_job(spark, medium_dir).collect()
    for r in approx:
        assert abs(r.statistic - exact[r.column_name]) <= 0.01


def test_transform_features_shape(spark, small_dir):
    feats = P.transform_features_job(spark, small_dir)
    assert feats.columns == ["row_id", "split", *FEATURES, "exited"]
    raw = spark.read.parquet(f"{small_dir}/churn_history.parquet").count()
    assert feats.count() == raw
    train = feats.where("split = 'train'")
    stats = train.agg(*[F.avg(c).alias(c) for c in FEATURES if c.startswith("num__")]).first()
    for value in stats:
        assert abs(value) < 1e-6
    onehot = feats.select(sum(F.col(c) for c in FEATURES[:3]).alias("g")).distinct().collect()
    assert {r.g for r in onehot} <= {0.0, 1.0}


def test_two_row_fixture(spark):
    """Two customers: 4 one-hot features and numeric ones at +-1, a constant at 0."""
    from attrition.operators.preprocess import fit_preprocessor
    rows = [(1, "train", 600, "France", "Male", 25, 3, 50000.0, 2, 1, 1, 60000.0, 0),
            (2, "train", 700, "Spain", "Female", 30, 5, 70000.0, 1, 0, 1, 80000.0, 1)]
    cols = ("row_id split creditscore geography gender age tenure balance numofproducts "
            "hascrcard isactivemember estimatedsalary exited").split()
    df = spark.createDataFrame(rows, cols)
    prep, _ = fit_preprocessor(df)
    assert len(prep.feature_names) == 12
    out = prep.transform(df, keep=["row_id"], fixed_categories=False).orderBy("row_id").collect()
    assert out[0]["num__creditscore"] == -1.0 and out[1]["num__creditscore"] == 1.0
    assert out[0]["num__isactivemember"] == 0.0
    assert math.isclose(out[0]["cat__gender_Male"], 1.0)

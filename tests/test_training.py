"""Training jobs: folds, the logistic solution, model laws and reports."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from attrition.contract import FEATURES
from attrition.plans import training as T


def _newton(X, y, C=1.0, iters=50):
    """Minimise 0.5|w|^2 + C sum log(1 + exp(-s (w.x + b))) with b unpenalised."""
    Xb = np.hstack([X, np.ones((len(X), 1))])
    w = np.zeros(Xb.shape[1])
    reg = np.eye(Xb.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        grad = reg @ w + C * Xb.T @ (p - y)
        hess = reg + C * (Xb * (p * (1 - p))[:, None]).T @ Xb
        w -= np.linalg.solve(hess, grad)
    return w


def test_logistic_matches_direct_solution(spark, small_dir):
    got = {r.feature: r.coefficient for r in T.logistic_regression_job(spark, small_dir).collect()}
    train = T.train_rows(T.labelled_features(spark, small_dir)).collect()
    X = np.array([[r[f] for f in FEATURES] for r in train])
    y = np.array([r.exited for r in train], dtype=float)
    w = _newton(X, y)
    for i, f in enumerate(FEATURES):
        assert abs(got[f] - w[i]) < 1e-4, f
    assert abs(got["(intercept)"] - w[-1]) < 1e-4


def test_folds_keep_class_ratio(spark, small_dir):
    folds = T.stratified_folds_job(spark, small_dir).collect()
    train = T.train_rows(T.labelled_features(spark, small_dir)).count()
    assert len(folds) == train
    for label in (0, 1):
        sizes = [sum(1 for r in folds if r.label == label and r.fold == k) for k in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_single_models_score_test_rows(spark, small_dir):
    feats = T.labelled_features(spark, small_dir)
    n_test = T.test_rows(feats).count()
    out = T.decision_tree_job(spark, small_dir).collect()
    assert len(out) == n_test and all(0 <= r.probability <= 1 for r in out)
    again = T.decision_tree_job(spark, small_dir).collect()
    assert sorted(out) == sorted(again)


def test_baseline_report(spark, small_dir):
    report = T.train_baseline_models_job(spark, small_dir).collect()
    assert sorted(r.model for r in report) == sorted(
        ["LogisticRegression", "DecisionTree", "RandomForest", "XGBoost"])
    for r in report:
        for v in (r.train_accuracy, r.test_accuracy, r.f1, r.roc_auc, r.cv_mean):
            assert 0 <= v <= 1
        assert r.overfit_warning.startswith("⚠️") and r.lift_status.startswith("📊")


def test_combined_report_marks_the_best_f1(spark):
    cols = ("model string, train_accuracy double, test_accuracy double, f1 double, precision double, "
            "recall double, roc_auc double, cv_mean double, cv_std double, lift_score double, "
            "overfit_warning string, lift_status string")
    base = spark.createDataFrame([("A", .8, .8, .5, .5, .5, .7, .5, .01, 2.0, "w", "l"),
                                  ("B", .8, .8, .6, .5, .5, .7, .5, .01, 2.0, "w", "l")], cols)
    tuned = base.where("model = 'A'").withColumn("f1", F.lit(0.55)).withColumn(
        "best_params", F.lit('{"classifier__C": 1}'))
    rows = T.mark_best(T.combined_report(base, tuned)).collect()
    by = {(r.training_type, r.model): r for r in rows}
    assert len(rows) == 3 and by[("Baseline", "B")].is_best
    assert sum(r.is_best for r in rows) == 1 and by[("Baseline", "A")].best_params is None

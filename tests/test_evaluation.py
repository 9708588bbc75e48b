"""Evaluation of exported scores against SQL and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from attrition.operators import metrics as M
from attrition.plans import evaluation as E
from tests.oracle import assert_matches

CASES = [
    ("confusion_matrix_job", "CONFUSION_MATRIX_SQL", None),
    ("accuracy_job", "ACCURACY_SQL", None),
    ("classification_report_job", "CLASSIFICATION_REPORT_SQL", None),
    ("roc_curve_job", "ROC_CURVE_SQL", None),
    ("roc_auc_job", "ROC_AUC_SQL", None),
    ("threshold_sweep_job", "THRESHOLD_SWEEP_SQL", None),
    ("best_threshold_job", "BEST_THRESHOLD_SQL", None),
    ("score_deciles_job", "SCORE_DECILES_SQL", ["run_id", "customer_id", "score", "decile"]),
    ("lift_gain_table_job", "LIFT_GAIN_TABLE_SQL", None),
    ("top_decile_lift_job", "TOP_DECILE_LIFT_SQL", None),
    ("overfit_warning_job", "OVERFIT_WARNING_SQL", None),
    ("lift_status_job", "LIFT_STATUS_SQL", None),
    ("probability_table_job", "PROBABILITY_TABLE_SQL", None),
]


@pytest.mark.parametrize("job,sql,cols", CASES)
def test_matches_sql(spark, medium_dir, job, sql, cols):
    df = getattr(E, job)(spark, medium_dir)
    assert_matches(df, medium_dir, getattr(E, sql), columns=cols)


def test_published_confusion_counts(spark):
    """Counts solved from published results give back their accuracy and F1."""
    published = {"RandomForest": (272, 198, 141, 1389, 0.8305, 0.6161),
                 "XGBoost": (246, 133, 167, 1454, 0.85, 0.6212)}
    rows = []
    for model, (tp, fp, fn, tn, _, _) in published.items():
        rows += [(model, 1, 0.9)] * tp + [(model, 0, 0.9)] * fp
        rows += [(model, 1, 0.1)] * fn + [(model, 0, 0.1)] * tn
    df = spark.createDataFrame(rows, "model string, label int, score double")
    conf = M.confusion_counts(df, ["model"])
    got = {r.model: r for r in conf.select("model", *M.positive_class_scores(conf),
                                           *M.accuracy(conf, ["model"]).columns[1:]).collect()} \
        if False else None
    acc = {r.model: r.accuracy for r in M.accuracy(conf, ["model"]).collect()}
    f1 = {r.model: r.f1 for r in conf.select("model", *M.positive_class_scores(conf)).collect()}
    for model, (*_, want_acc, want_f1) in published.items():
        assert round(acc[model], 4) == want_acc
        assert round(f1[model], 4) == want_f1


def test_degenerate_scores(spark):
    rows = [("const", 1, 0.5), ("const", 0, 0.5), ("const", 0, 0.5),
            ("hard", 1, 1.0), ("hard", 0, 0.0), ("hard", 1, 0.0),
            ("one", 0, 0.3), ("one", 0, 0.7)]
    df = spark.createDataFrame(rows, "g string, label int, score double")
    auc = {r.g: r.roc_auc for r in M.roc_auc(df, ["g"]).collect()}
    assert auc["const"] == 0.5 and auc["one"] is None
    assert M.roc_curve(df.where("g = 'one'"), ["g"]).count() == 0
    edges = M.quantile_edges(df, ["g"])
    lift = M.lift_table(M.assign_deciles(df, edges, ["g"]), ["g"])
    by = {(r.g, r.decile): r for r in lift.collect()}
    assert by[("const", 0)].lift == 1.0 and ("const", 1) not in by
    assert by[("one", 0)].lift is None
    sweep = M.threshold_sweep(df, ["g"]).where("g = 'const'")
    assert sweep.count() == 81
    at_half = sweep.where(F.col("threshold") == 0.5).first()
    assert (at_half.tp, at_half.fp, at_half.fn) == (1, 2, 0)


def test_report_family(spark, medium_dir):
    report = E.model_comparison_report_job(spark, medium_dir).collect()
    assert sum(r.is_best for r in report) == 1
    best = max((r for r in report if r.f1 is not None), key=lambda r: (r.f1, -r.run_id))
    assert [r for r in report if r.is_best][0].run_id == best.run_id
    names = {r.run_id: r for r in report}
    bm = {r.metric: r for r in E.best_model_job(spark, medium_dir).collect()}
    assert bm["f1"].run_id == best.run_id
    metrics = E.run_metrics_job(spark, medium_dir)
    assert metrics.where("kind = 'metric' AND text IS NOT NULL").count() == 0
    one = metrics.where(F.col("run_id") == best.run_id).collect()
    assert {r.name for r in one} >= {"F1 Score", "ROC AUC", "Lift Status"}
    gain = {r.model_name: r for r in E.tuning_gain_job(spark, medium_dir).collect()}
    assert set(gain) == {"RandomForest", "DecisionTree", "LogisticRegression", "XGBoost"}
    concl = {r.run_id: r for r in E.model_conclusion_job(spark, medium_dir).collect()}
    for run_id, r in concl.items():
        assert (r.issues == 0) == r.conclusion.startswith("✅")
        assert names[run_id].model_name in r.conclusion


def test_decile_edges_are_exact(spark):
    """Edges at whole ranks and between tied scores, against exact fractions."""
    from fractions import Fraction

    from attrition.operators import metrics as M
    scores = sorted([round(0.0001 * (i * 37 % 3000), 4) for i in range(300)] + [0.0304] * 41)
    df = spark.createDataFrame([(1, s) for s in scores], "run int, score double")
    got = {r.score: r.decile for r in M.assign_deciles(df, M.quantile_edges(df, ["run"]), ["run"]).collect()}
    edges = []
    for i in range(11):
        rank, rest = divmod(i * (len(scores) - 1), 10)
        low, high = Fraction(scores[rank]), Fraction(scores[min(rank + 1, len(scores) - 1)])
        edges.append(low + (high - low) * Fraction(rest, 10))
    edges = sorted(set(edges))
    assert got == {s: sum(e < Fraction(s) for e in edges[1:]) for s in scores}


def test_run_tracking_table(spark, small_dir, out_dir):
    metrics = E.run_metrics_job(spark, small_dir).cache()
    rows = sorted(metrics.collect(), key=str)
    runs = sorted({r.run_id for r in rows})
    table = f"{out_dir}/runs"
    E.track_runs(metrics.where(metrics.run_id != runs[0]), table)
    # One run is new, one is evaluated again with fewer metrics, then in full.
    E.track_runs(metrics.where(metrics.run_id.isin(runs[:2]) & (metrics.name != "F1 Score")), table)
    assert E.track_runs(metrics.where(metrics.run_id == 10**9), table).count() == len(rows) - sum(
        r.run_id in runs[:2] and r.name == "F1 Score" for r in rows)
    assert sorted(E.track_runs(metrics.where(metrics.run_id.isin(runs[:2])), table).collect(), key=str) == rows


def test_best_run_is_written(spark, small_dir, out_dir):
    report = E.model_comparison_report(E.scores(spark, small_dir)).cache()
    winners = {r.metric: r for r in E.save_best_run(report, out_dir).collect()}
    row = spark.read.parquet(f"{out_dir}/best_run").collect()
    assert [r.run_id for r in row] == [winners["f1"].run_id] and row[0].f1 == winners["f1"].value
    assert row[0].f1 == max(r.f1 for r in report.collect() if r.f1 is not None)
    assert spark.read.parquet(f"{out_dir}/run_metadata").where("selected_at IS NOT NULL").count() == 2

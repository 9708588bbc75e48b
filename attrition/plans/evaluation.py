"""Evaluation and report jobs over exported scores (``holdout_scores``).

A run is one (model, training type) scored on its own train and test rows.
Every job evaluates all runs in the same pass, grouped by ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions import grades
from attrition.operators import metrics as M
from attrition.operators.joins import join_lookup
from attrition.session import cut_lineage, scratch_path
from attrition.sources.sinks import write_table
from attrition.sources.tables import read_table

SCORES_TABLE = "holdout_scores"
RUN = ["run_id"]
# Model families laid out side by side in the probability table.
PROBABILITY_MODELS = ["RandomForest", "DecisionTree", "LogisticRegression", "XGBoost"]


def scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORES_TABLE)


def test_scores(df: DataFrame) -> DataFrame:
    return df.where((F.col("dataset") == "test") & F.col("score").isNotNull())


def run_names(df: DataFrame) -> DataFrame:
    """model_name and training_type of each run."""
    return df.groupBy("run_id").agg(F.min("model_name").alias("model_name"),
                                    F.min("training_type").alias("training_type"))


# --- counting metrics ------------------------------------------------------

def confusion_matrix(df: DataFrame) -> DataFrame:
    return M.confusion_counts(df, ["run_id", "dataset"])


def accuracy(df: DataFrame) -> DataFrame:
    return M.accuracy(confusion_matrix(df), ["run_id", "dataset"])


def classification_report(df: DataFrame) -> DataFrame:
    conf = M.confusion_counts(df.where(F.col("dataset") == "test"), RUN)
    return M.classification_report(conf, RUN)


def overfit_warning(df: DataFrame) -> DataFrame:
    acc = accuracy(df)
    pivot = acc.groupBy("run_id").agg(
        F.max(F.when(F.col("dataset") == "train", F.col("accuracy"))).alias("train"),
        F.max(F.when(F.col("dataset") == "test", F.col("accuracy"))).alias("test"))
    both = pivot.where(F.col("train").isNotNull() & F.col("test").isNotNull())
    named = both.join(F.broadcast(run_names(df)), "run_id")
    gap = F.abs(F.col("train") - F.col("test"))
    graded = named.withColumn("gap", gap).withColumn("grade", grades.overfit_grade(F.col("gap")))
    return graded.select("run_id", "gap", "grade", grades.overfit_message(
        F.col("model_name"), F.col("train"), F.col("test"), F.col("gap"), F.col("grade")
    ).alias("message"))


# --- curves and quantile bins -----------------------------------------------

def roc_curve(df: DataFrame) -> DataFrame:
    return M.roc_curve(test_scores(df), RUN)


def roc_auc(df: DataFrame) -> DataFrame:
    return M.roc_auc(test_scores(df), RUN)


def threshold_sweep(df: DataFrame) -> DataFrame:
    return M.threshold_sweep(test_scores(df), RUN)


def best_threshold(df: DataFrame) -> DataFrame:
    return M.best_threshold(threshold_sweep(df), RUN)


def score_deciles(df: DataFrame, exact: bool = True) -> DataFrame:
    test = test_scores(df)
    edges = (M.quantile_edges if exact else M.approx_quantile_edges)(test, RUN)
    return M.assign_deciles(test, edges, RUN)


def lift_gain_table(df: DataFrame) -> DataFrame:
    return M.lift_table(score_deciles(df), RUN)


def approx_lift_table(df: DataFrame) -> DataFrame:
    test = test_scores(df)
    edges = M.approx_quantile_edges(test, RUN)
    deciled = M.assign_deciles(test, edges, RUN)
    lower = F.when(F.col("decile") > 0, F.element_at("edges", F.col("decile") + 1))
    upper = F.when(F.col("decile") + 2 <= F.size("edges"), F.element_at("edges", F.col("decile") + 2))
    deciled = deciled.withColumn("lower_edge", lower).withColumn("upper_edge", upper)
    table = M.lift_table(deciled, RUN, extra=["lower_edge", "upper_edge"])
    return table.select("run_id", "decile", "lower_edge", "upper_edge", "total", "events",
                        "cumulative_events", "cumulative_total", "gain", "cumulative_perc", "lift")


def top_decile_lift(df: DataFrame) -> DataFrame:
    return M.top_decile_lift(lift_gain_table(df), RUN)


def lift_status(df: DataFrame) -> DataFrame:
    lift = top_decile_lift(df).where(F.col("top_decile_lift").isNotNull())
    named = lift.join(F.broadcast(run_names(df)), "run_id")
    r = F.col("top_decile_lift") / F.lit(grades.LIFT_BAR)
    graded = named.withColumn("ratio", r).withColumn("grade", grades.lift_grade(F.col("ratio")))
    return graded.select("run_id", "ratio", "grade", grades.lift_message(
        F.col("model_name"), F.col("top_decile_lift"), F.col("grade")).alias("message"))


# --- the comparison report ----------------------------------------------------

def model_comparison_report(df: DataFrame) -> DataFrame:
    """One row per run with accuracy, class-1 scores, AUC, lift, grades and the winner."""
    conf = confusion_matrix(df)
    acc = M.accuracy(conf, ["run_id", "dataset"])
    accs = acc.groupBy("run_id").agg(
        F.max(F.when(F.col("dataset") == "train", F.col("accuracy"))).alias("train_accuracy"),
        F.max(F.when(F.col("dataset") == "test", F.col("accuracy"))).alias("test_accuracy"))
    test_conf = conf.where(F.col("dataset") == "test").select("run_id", *M.positive_class_scores(conf))
    report = (run_names(df).join(accs, "run_id", "left").join(test_conf, "run_id", "left")
              .join(roc_auc(df), "run_id", "left")
              .join(top_decile_lift(df).withColumnRenamed("top_decile_lift", "lift_score"),
                    "run_id", "left"))
    gap = F.abs(F.col("train_accuracy") - F.col("test_accuracy"))
    overfit = grades.overfit_message(F.col("model_name"), F.col("train_accuracy"),
                                     F.col("test_accuracy"), gap, grades.overfit_grade(gap))
    ratio = F.col("lift_score") / F.lit(grades.LIFT_BAR)
    lift = grades.lift_message(F.col("model_name"), F.col("lift_score"), grades.lift_grade(ratio))
    report = report.withColumn("overfit_warning", overfit).withColumn("lift_status", lift)
    # One row per run, so a window over the whole report is small.
    best = F.min_by("run_id", F.struct(F.col("f1").isNull(), -F.col("f1"), F.col("run_id"))) \
        .over(Window.partitionBy())
    report = report.withColumn("is_best", F.coalesce(F.col("run_id") == best, F.lit(False)))
    return report.select("run_id", "model_name", "training_type", "train_accuracy",
                         "test_accuracy", "f1", "precision", "recall", "roc_auc", "lift_score",
                         "overfit_warning", "lift_status", "is_best")


def model_conclusion(report: DataFrame) -> DataFrame:
    metrics = ["train_accuracy", "test_accuracy", "f1", "roc_auc", "lift_score"]
    rows = report.where(F.expr(" AND ".join(f"{m} IS NOT NULL" for m in metrics)))
    gap = F.abs(F.col("train_accuracy") - F.col("test_accuracy"))
    issues = grades.conclusion_issues(F.col("test_accuracy"), grades.overfit_grade(gap),
                                      F.col("lift_score"), F.col("f1"), F.col("roc_auc"))
    rows = rows.withColumn("_issues", issues)
    return rows.select("run_id", F.size("_issues").cast("int").alias("issues"),
                       grades.conclusion_text(F.col("model_name"), F.col("_issues"))
                       .alias("conclusion"))


def best_model(report: DataFrame) -> DataFrame:
    """The winning run by test F1 (for saving) and by ROC AUC (for reporting)."""
    parts = []
    for metric in ("f1", "roc_auc"):
        best = report.agg(F.min_by(
            F.struct("run_id", "model_name", "training_type", F.col(metric).alias("value")),
            F.struct(F.col(metric).isNull(), -F.col(metric), F.col("run_id"))).alias("_b"))
        parts.append(best.select(F.lit(metric).alias("metric"), "_b.*"))
    return parts[0].unionByName(parts[1])


# Report column and run-tracking name of each logged metric, in logging order.
RUN_METRICS = [("train_accuracy", "Train Accuracy"), ("test_accuracy", "Test Accuracy"),
               ("f1", "F1 Score"), ("precision", "Precision"), ("recall", "Recall"),
               ("roc_auc", "ROC AUC"), ("lift_score", "Lift Score")]
RUN_PARAMS = [("overfit_warning", "Overfit/Underfit Warning"), ("lift_status", "Lift Status")]


def run_metrics(report: DataFrame) -> DataFrame:
    """Key-value rows of every run's metrics and text parameters."""
    items = [F.struct(F.lit("metric").alias("kind"), F.lit(name).alias("name"),
                      F.col(col).cast("double").alias("value"),
                      F.lit(None).cast("string").alias("text")) for col, name in RUN_METRICS]
    items += [F.struct(F.lit("param").alias("kind"), F.lit(name).alias("name"),
                       F.lit(None).cast("double").alias("value"),
                       F.col(col).alias("text")) for col, name in RUN_PARAMS]
    rows = report.select("run_id", F.concat_ws("-", "training_type", "model_name").alias("run_name"),
                         F.explode(F.array(*items)).alias("_m"))
    rows = rows.select("run_id", "run_name", "_m.*")
    return rows.where(F.col("value").isNotNull() | F.col("text").isNotNull())


def track_runs(metrics: DataFrame, table: str) -> DataFrame:
    """Put each run's rows in the run-tracking table and return the table.

    A run has a partition of its own, which is replaced as a whole: evaluating a
    run again adds nothing, and other runs stay as they are.
    """
    write_table(metrics, table, partition_by=["run_id"], dynamic=True)
    return metrics.sparkSession.read.schema(metrics.schema).parquet(table).select(*metrics.columns)


def save_best_run(report: DataFrame, out_dir: str) -> DataFrame:
    """Write the report row of the run with the best F1, and who won by which metric and when.

    Returns the winners; they are read back from ``<out_dir>/run_metadata``.
    """
    spark, base = report.sparkSession, out_dir.rstrip("/")
    winners = best_model(report)
    write_table(winners.withColumn("selected_at", F.current_timestamp()), f"{base}/run_metadata")
    written = spark.read.parquet(f"{base}/run_metadata")
    saved = written.where("metric = 'f1'").select("run_id")
    write_table(join_lookup(report, saved, "run_id", "left_semi"), f"{base}/best_run")
    return written.drop("selected_at")


def tuning_gain(report: DataFrame) -> DataFrame:
    firsts = report.groupBy("model_name").agg(*[
        F.min_by(F.struct("f1", "roc_auc", "lift_score"),
                 F.when(F.col("training_type") == kind, F.col("run_id"))).alias(kind)
        for kind in ("Baseline", "Tuned")],
        *[F.count_if(F.col("training_type") == kind).alias(f"_{kind}") for kind in ("Baseline", "Tuned")])
    both = firsts.where((F.col("_Baseline") > 0) & (F.col("_Tuned") > 0))
    return both.select("model_name", *[
        (F.col(f"Tuned.{m}") - F.col(f"Baseline.{m}")).alias(f"{alias}_gain")
        for m, alias in (("f1", "f1"), ("roc_auc", "roc_auc"), ("lift_score", "lift"))])


def probability_table(df: DataFrame) -> DataFrame:
    """Test probabilities of every model family's first Baseline and Tuned run, per customer."""
    test = df.where((F.col("dataset") == "test") & F.col("model_name").isin(PROBABILITY_MODELS))
    chosen = test.groupBy("model_name", "training_type").agg(F.min("run_id").alias("run_id"))
    tagged = test.join(F.broadcast(chosen.withColumn("_chosen", F.lit(True))),
                       ["model_name", "training_type", "run_id"], "left")
    kinds = [("Baseline", "base"), ("Tuned", "tuned")]
    cols = []
    for kind, tag in kinds:
        for model in PROBABILITY_MODELS:
            pick = (F.col("_chosen") & (F.col("model_name") == model)
                    & (F.col("training_type") == kind))
            cols.append(F.max(F.when(pick, F.col("score"))).alias(f"{model}_{tag}_prob"))
    return tagged.groupBy("customer_id").agg(F.first("label").alias("actual"), *cols)


# --- queries (spark, tables_dir) ----------------------------------------------

def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(scores(spark, tables_dir))


def accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy(scores(spark, tables_dir))


def classification_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_report(scores(spark, tables_dir))


def roc_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc_curve(scores(spark, tables_dir))


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc_auc(scores(spark, tables_dir))


def threshold_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threshold_sweep(scores(spark, tables_dir))


def best_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_threshold(scores(spark, tables_dir))


def score_deciles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_deciles(scores(spark, tables_dir)).select("run_id", "customer_id", "score", "decile")


def lift_gain_table_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                        ) -> DataFrame:
    table = lift_gain_table(scores(spark, tables_dir))
    if out_dir:
        table.write.mode("overwrite").partitionBy("run_id").parquet(f"{out_dir.rstrip('/')}/lift")
    return table


def approx_lift_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_lift_table(scores(spark, tables_dir))


def top_decile_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_decile_lift(scores(spark, tables_dir))


def overfit_warning_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overfit_warning(scores(spark, tables_dir))


def lift_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lift_status(scores(spark, tables_dir))


def model_comparison_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_comparison_report(scores(spark, tables_dir))


def model_conclusion_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model_conclusion(model_comparison_report(scores(spark, tables_dir)))


def best_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    report = cut_lineage(model_comparison_report(scores(spark, tables_dir)))
    return save_best_run(report, scratch_path(spark, "best-run"))


def run_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return track_runs(run_metrics(model_comparison_report(scores(spark, tables_dir))), scratch_path(spark, "run-tracking"))


def tuning_gain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tuning_gain(model_comparison_report(scores(spark, tables_dir)))


def probability_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return probability_table(scores(spark, tables_dir))


# --- reference SQL (DuckDB) -------------------------------------------------

CONFUSION_MATRIX_SQL = """
SELECT run_id, dataset,
       count(*) FILTER (label = 1 AND score > 0.5) AS tp,
       count(*) FILTER (label = 0 AND score > 0.5) AS fp,
       count(*) FILTER (label = 1 AND score <= 0.5) AS fn,
       count(*) FILTER (label = 0 AND score <= 0.5) AS tn
FROM holdout_scores WHERE score IS NOT NULL GROUP BY run_id, dataset
"""

ACCURACY_SQL = f"""
SELECT run_id, dataset, tp + fp + fn + tn AS rows, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM ({CONFUSION_MATRIX_SQL})
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS (SELECT * FROM ({CONFUSION_MATRIX_SQL}) WHERE dataset = 'test'),
k AS (SELECT run_id, 1 AS class, tp AS t, fp AS fpos, fn AS fneg FROM c
      UNION ALL SELECT run_id, 0, tn, fn, fp FROM c),
r AS (SELECT run_id, class, CASE WHEN t + fpos = 0 THEN 0.0 ELSE t / (t + fpos) END AS precision,
             CASE WHEN t + fneg = 0 THEN 0.0 ELSE t / (t + fneg) END AS recall,
             t + fneg AS support FROM k)
SELECT run_id, class, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1, support
FROM r
"""

TEST_SCORES_SQL = """
SELECT run_id, customer_id, label, score FROM holdout_scores
WHERE dataset = 'test' AND score IS NOT NULL
"""

ROC_CURVE_SQL = f"""
WITH t AS ({TEST_SCORES_SQL}),
tot AS (SELECT run_id, count(*) FILTER (label = 1) AS p, count(*) FILTER (label = 0) AS n
        FROM t GROUP BY run_id HAVING p > 0 AND n > 0),
d AS (SELECT run_id, score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
      FROM t GROUP BY run_id, score),
c AS (SELECT run_id, score,
             sum(pos) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cp,
             sum(neg) OVER (PARTITION BY run_id ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cn
      FROM d)
SELECT run_id, score AS threshold, cn / n AS fpr, cp / p AS tpr FROM c JOIN tot USING (run_id)
UNION ALL SELECT run_id, NULL, 0.0, 0.0 FROM tot
"""

ROC_AUC_SQL = f"""
WITH t AS ({TEST_SCORES_SQL}),
d AS (SELECT run_id, score, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
      FROM t GROUP BY run_id, score),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM d)
SELECT run_id, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                    THEN sum(pos * (neg_below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS roc_auc
FROM c GROUP BY run_id
"""

THRESHOLD_SWEEP_SQL = f"""
WITH t AS ({TEST_SCORES_SQL}),
g AS (SELECT run_id, CAST(k AS DOUBLE) / 100 AS threshold
      FROM (SELECT DISTINCT run_id FROM t), range(10, 91) r(k)),
c AS (SELECT g.run_id, g.threshold,
             count(*) FILTER (t.label = 1 AND t.score >= g.threshold) AS tp,
             count(*) FILTER (t.label = 0 AND t.score >= g.threshold) AS fp,
             count(*) FILTER (t.label = 1 AND t.score < g.threshold) AS fn
      FROM g JOIN t USING (run_id) GROUP BY g.run_id, g.threshold)
SELECT run_id, threshold, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

BEST_THRESHOLD_SQL = f"""
SELECT run_id, threshold, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold) AS rk
  FROM ({THRESHOLD_SWEEP_SQL})) WHERE rk = 1
"""

SCORE_DECILES_SQL = f"""
WITH t AS ({TEST_SCORES_SQL}),
s AS (SELECT run_id, list(score ORDER BY score) AS scores, count(*) - 1 AS n FROM t GROUP BY run_id),
q AS (SELECT run_id, scores[i * n // 10 + 1] AS low, scores[(i * n + 9) // 10 + 1] AS high, (i * n % 10) / 10.0 AS part
      FROM s, range(11) AS r(i)),
e AS (SELECT run_id, list_sort(list_distinct(list(
             CASE WHEN low = high THEN low ELSE (1 - part) * low + part * high END))) AS edges
      FROM q GROUP BY run_id)
SELECT t.run_id, customer_id, score, label,
       CAST(len(list_filter(edges[2:], lambda x: x < score)) AS INTEGER) AS decile
FROM t JOIN e USING (run_id)
"""

LIFT_GAIN_TABLE_SQL = f"""
WITH b AS (SELECT run_id, decile, count(*) AS total, count(*) FILTER (label = 1) AS events
           FROM ({SCORE_DECILES_SQL}) GROUP BY run_id, decile),
c AS (SELECT *,
             sum(events) OVER (PARTITION BY run_id ORDER BY decile DESC ROWS UNBOUNDED PRECEDING)
               AS cumulative_events,
             sum(total) OVER (PARTITION BY run_id ORDER BY decile DESC ROWS UNBOUNDED PRECEDING)
               AS cumulative_total,
             sum(events) OVER (PARTITION BY run_id) AS all_events,
             sum(total) OVER (PARTITION BY run_id) AS all_rows FROM b)
SELECT run_id, decile, total, events, cumulative_events, cumulative_total,
       CASE WHEN all_events > 0 THEN cumulative_events / all_events END AS gain,
       cumulative_total / all_rows AS cumulative_perc,
       CASE WHEN all_events > 0 THEN (cumulative_events / all_events)
                                     / (cumulative_total / all_rows) END AS lift
FROM c
"""

TOP_DECILE_LIFT_SQL = f"""
SELECT run_id, round(arg_max(lift, decile), 3) AS top_decile_lift
FROM ({LIFT_GAIN_TABLE_SQL}) GROUP BY run_id
"""

RUN_NAMES_SQL = """
SELECT run_id, min(model_name) AS model_name, min(training_type) AS training_type
FROM holdout_scores GROUP BY run_id
"""

OVERFIT_WARNING_SQL = f"""
WITH a AS (SELECT run_id, max(accuracy) FILTER (dataset = 'train') AS tr,
                  max(accuracy) FILTER (dataset = 'test') AS te
           FROM ({ACCURACY_SQL}) GROUP BY run_id),
g AS (SELECT a.*, n.model_name, abs(tr - te) AS gap FROM a JOIN ({RUN_NAMES_SQL}) n USING (run_id)
      WHERE tr IS NOT NULL AND te IS NOT NULL),
h AS (SELECT *, CASE WHEN gap < 0.05 THEN 'Minimal' WHEN gap < 0.10 THEN 'Average'
                     WHEN gap < 0.15 THEN 'High' ELSE 'Extreme' END AS grade FROM g)
SELECT run_id, gap, grade,
       '⚠️ Overfit/Underfit Detected for ' || model_name || ': Train Acc = ' || printf('%.4f', tr)
       || ', Test Acc = ' || printf('%.4f', te) || ', Diff = ' || printf('%.4f', gap)
       || ' (' || grade || ')' AS message
FROM h
"""

LIFT_STATUS_SQL = f"""
WITH l AS (SELECT t.run_id, t.top_decile_lift AS lift, n.model_name
           FROM ({TOP_DECILE_LIFT_SQL}) t JOIN ({RUN_NAMES_SQL}) n USING (run_id)
           WHERE t.top_decile_lift IS NOT NULL),
g AS (SELECT *, lift / 0.5 AS ratio FROM l),
h AS (SELECT *, CASE WHEN ratio < 0.95 THEN 'Below BAR' WHEN ratio <= 1.05 THEN 'Around BAR'
                     ELSE 'Above BAR' END AS grade FROM g)
SELECT run_id, ratio, grade,
       '📊 Lift Evaluation for ' || model_name || ': Top-Decile Lift = ' || printf('%.2f', lift)
       || ' (' || grade || ')' AS message
FROM h
"""

PROBABILITY_TABLE_SQL = """
WITH t AS (SELECT * FROM holdout_scores WHERE dataset = 'test'
           AND model_name IN ('RandomForest', 'DecisionTree', 'LogisticRegression', 'XGBoost')),
f AS (SELECT model_name, training_type, min(run_id) AS run_id FROM t GROUP BY ALL),
s AS (SELECT t.* FROM t JOIN f USING (model_name, training_type, run_id))
SELECT c.customer_id, c.actual,
       max(score) FILTER (s.model_name = 'RandomForest' AND s.training_type = 'Baseline') AS RandomForest_base_prob,
       max(score) FILTER (s.model_name = 'DecisionTree' AND s.training_type = 'Baseline') AS DecisionTree_base_prob,
       max(score) FILTER (s.model_name = 'LogisticRegression' AND s.training_type = 'Baseline') AS LogisticRegression_base_prob,
       max(score) FILTER (s.model_name = 'XGBoost' AND s.training_type = 'Baseline') AS XGBoost_base_prob,
       max(score) FILTER (s.model_name = 'RandomForest' AND s.training_type = 'Tuned') AS RandomForest_tuned_prob,
       max(score) FILTER (s.model_name = 'DecisionTree' AND s.training_type = 'Tuned') AS DecisionTree_tuned_prob,
       max(score) FILTER (s.model_name = 'LogisticRegression' AND s.training_type = 'Tuned') AS LogisticRegression_tuned_prob,
       max(score) FILTER (s.model_name = 'XGBoost' AND s.training_type = 'Tuned') AS XGBoost_tuned_prob
FROM (SELECT customer_id, min(label) AS actual FROM t GROUP BY customer_id) c
LEFT JOIN s ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.actual
"""

SCORE_DECILES_OUTPUT_SQL = f"SELECT run_id, customer_id, score, decile FROM ({SCORE_DECILES_SQL})"

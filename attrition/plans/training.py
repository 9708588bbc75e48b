"""Training jobs: folds, rebalancing, the four classifiers, cross-validation and search.

The transformed training rows are checkpointed once. Each fold's rebalanced
table is built once and checkpointed, then reused by every model and every
grid point, so a full search resamples six tables however many fits it
makes. All fits of a stage run as tasks of one Spark job. All scores of a stage are evaluated together in grouped aggregations.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.contract import FEATURES, LABEL
from attrition.operators import classifiers as C
from attrition.operators.fits import fit_packed, node_table, score_all, unpack
from attrition.operators import metrics as M
from attrition.operators import neighbours as N
from attrition.operators import resample as R
from attrition.operators.ranking import running_totals
from attrition.operators.split import merge_copies
from attrition.plans import evaluation as E
from attrition.plans.customers import ingest_customer_file, split_customers
from attrition.plans.features import transform_features, transform_split
from attrition.session import cut_lineage
from attrition.sources.customer_file import contract_frame, drop_identifiers

N_FOLDS = 5
# Share of missing values per column that a training run accepts.
MISSING_LIMIT = 0.1


def labelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transformed rows with a label, both splits, checkpointed for reuse."""
    feats = transform_features(spark, tables_dir).where(F.col(LABEL).isNotNull())
    return cut_lineage(feats)


def train_rows(feats: DataFrame) -> DataFrame:
    return feats.where(F.col("split") == "train").drop("split")


def test_rows(feats: DataFrame) -> DataFrame:
    return feats.where(F.col("split") == "test").drop("split")


def stratified_folds(rows: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Rows with ``fold``: within each label, rank by row_id and deal ranks round-robin.

    Copies of one row take adjacent ranks, so they may land in different folds.
    """
    others = [c for c in rows.columns if c not in ("row_id", LABEL)]
    ranked = running_totals(merge_copies(rows, count_col="_c"), [LABEL], ["row_id"], ["_c"])
    copies = ranked.withColumn("_i", F.explode(F.sequence(F.lit(0).cast("long"),
                                                          (F.col("_c") - 1).cast("long"))))
    fold = ((F.col("_c_before") + F.col("_i")) % n_folds).cast("int")
    return copies.select("row_id", LABEL, *others, fold.alias("fold"))


def rebalanced_folds(folded: DataFrame, n_folds: int = N_FOLDS) -> dict[int, DataFrame]:
    """SMOTE-Tomek of the training part of every fold, checkpointed once each.

    Key -1 holds all training rows, rebalanced for the final fits. The tables are
    independent, so their resampling jobs run concurrently.
    """
    def build(k: int):
        part = folded.where(F.col("fold") != k).select("row_id", *FEATURES, LABEL)
        return lambda: cut_lineage(R.smote_tomek(part))
    keys = [-1, *range(n_folds)]
    return dict(zip(keys, _run_all([build(k) for k in keys], len(keys))))


def _run_all(jobs, threads: int):
    with ThreadPoolExecutor(max_workers=threads) as pool:
        return list(pool.map(lambda job: job(), jobs))


def _fold_f1(scored: DataFrame, keys: list[str]) -> DataFrame:
    conf = M.confusion_counts(scored, keys)
    return conf.select(*keys, *M.positive_class_scores(conf)).select(*keys, "f1")


def cross_validate_specs(specs: dict[str, C.ModelSpec], folded: DataFrame,
                         rebalanced: dict[int, DataFrame]) -> DataFrame:
    """(key, fold, f1): each spec fitted on the other folds, scored on its fold."""
    fits = {f"{key}@{k}": (spec.name, spec.settings(), k) for key, spec in specs.items() for k in rebalanced}
    models = fit_packed(fits, rebalanced)
    scored = [score_all({key: models[f"{key}@{k}"] for key in specs}, folded.where(F.col("fold") == k), ["fold", LABEL])
              for k in rebalanced]
    return _fold_f1(reduce(DataFrame.union, scored).withColumnRenamed(LABEL, "label"), ["key", "fold"])


def cv_summary(fold_f1: DataFrame) -> DataFrame:
    return fold_f1.groupBy("key").agg(F.avg("f1").alias("cv_mean"),
                                      F.stddev_pop("f1").alias("cv_std"))


def _metric_report(scored: DataFrame, training_type: str) -> DataFrame:
    """Report rows per model from (model, dataset, label, score) rows."""
    keyed = scored
    names = {name: i for i, name in enumerate(C.MODEL_NAMES, start=1)}
    mapping = F.create_map(*[x for n, i in names.items() for x in (F.lit(n), F.lit(i))])
    runs = keyed.select(mapping[F.col("model")].cast("long").alias("run_id"),
                        F.col("model").alias("model_name"),
                        F.lit(training_type).alias("training_type"), "dataset", "label", "score")
    report = E.model_comparison_report(runs)
    return report.drop("run_id", "is_best").withColumnRenamed("model_name", "model")


class Trainer:
    """Holds the prepared tables of one training run."""

    def __init__(self, spark: SparkSession, tables_dir: str | None = None, out_dir: str | None = None,
                 customers: DataFrame | None = None):
        """Train on the customer table of ``tables_dir``, or on ``customers`` in its form."""
        self.spark = spark
        self.out_dir = out_dir.rstrip("/") if out_dir else None
        self.customers = ingest_customer_file(spark, tables_dir) if customers is None else \
            split_customers(contract_frame(drop_identifiers(customers)))
        features, self.preprocessor = transform_split(self.customers)
        self.features = cut_lineage(features.where(F.col(LABEL).isNotNull()))
        # Final models, packed, and tuned settings by (training type, model name).
        self.models: dict[tuple[str, str], bytes] = {}
        self.params: dict[tuple[str, str], dict] = {}
        self.train = train_rows(self.features)
        self.test = test_rows(self.features)
        self._folded = None
        self._rebalanced_folds = None
        self._rebalanced_train = None

    @property
    def folded(self) -> DataFrame:
        if self._folded is None:
            self._folded = cut_lineage(stratified_folds(self.train))
        return self._folded

    @property
    def fold_tables(self) -> dict[int, DataFrame]:
        if self._rebalanced_folds is None:
            self._rebalanced_folds = rebalanced_folds(self.folded)
            self._rebalanced_train = self._rebalanced_folds.pop(-1)
        return self._rebalanced_folds

    @property
    def rebalanced(self) -> DataFrame:
        if self._rebalanced_train is None:
            self._rebalanced_train = cut_lineage(
                R.smote_tomek(self.train.select("row_id", *FEATURES, LABEL)))
        return self._rebalanced_train

    def fit_final(self, specs: dict[str, C.ModelSpec], training_type: str = "Baseline") -> dict[str, bytes]:
        models = fit_packed({name: (spec.name, spec.settings(), 0) for name, spec in specs.items()}, {0: self.rebalanced})
        self.models |= {(training_type, name): model for name, model in models.items()}
        return models

    def score(self, models: dict[str, bytes]) -> DataFrame:
        """Scores of all original rows, with their split as ``dataset``."""
        scored = score_all(models, self.features, ["split", "row_id", LABEL])
        return scored.toDF("dataset", "row_id", "label", "model", "score")

    def report(self, specs: dict[str, C.ModelSpec], training_type: str,
               cv: DataFrame) -> DataFrame:
        models = self.fit_final(specs, training_type)
        scored = self.score(models).persist()
        report = _metric_report(scored, training_type)
        cv = cv.withColumnRenamed("key", "model")
        out = report.join(cv, "model", "left")
        if self.out_dir:
            self._save(models, scored, out, training_type)
        return out

    def _save(self, models: dict, scored: DataFrame, report: DataFrame, training_type: str):
        base = f"{self.out_dir}/{training_type.lower()}"
        node_table(self.spark, models).write.mode("overwrite").parquet(f"{base}/tree_nodes")
        linear = [(name, feature, float(weight)) for name, model in zip(models, map(unpack, models.values())) if model.kind == "linear"
                  for feature, weight in zip([*FEATURES, "(intercept)"], model.weights)]
        self.spark.createDataFrame(linear, "model string, feature string, weight double").write.mode(
            "overwrite").parquet(f"{base}/model_weights")
        scored.where(F.col("dataset") == "test").write.mode("overwrite") \
            .partitionBy("model").parquet(f"{base}/test_probabilities")
        runs = report.select(F.concat(F.lit(training_type + "-"), F.col("model")).alias("run_name"),
                             *[F.col(c) for c in report.columns])
        metrics = runs.select("run_name", F.explode(F.array(*[
            F.struct(F.lit(label).alias("name"), F.col(col).cast("string").alias("value"))
            for col, label in E.RUN_METRICS + E.RUN_PARAMS])).alias("_m")).select(
            "run_name", "_m.name", "_m.value").where(F.col("value").isNotNull())
        metrics.write.mode("append").parquet(f"{self.out_dir}/run_tracking")
        test = scored.where(F.col("dataset") == "test")
        M.confusion_counts(test, ["model"]).write.mode("overwrite").parquet(f"{base}/confusion")
        M.roc_curve(test, ["model"]).write.mode("overwrite").parquet(f"{base}/roc")
        edges = M.quantile_edges(test, ["model"])
        M.lift_table(M.assign_deciles(test, edges, ["model"]), ["model"]).write.mode(
            "overwrite").parquet(f"{base}/lift")


def baseline_specs() -> dict[str, C.ModelSpec]:
    return {name: C.ModelSpec(name) for name in C.MODEL_NAMES}


def train_baseline_models(trainer: Trainer) -> DataFrame:
    specs = baseline_specs()
    cv = cv_summary(cross_validate_specs(specs, trainer.folded, trainer.fold_tables))
    return trainer.report(specs, "Baseline", cv).select(
        "model", "train_accuracy", "test_accuracy", "f1", "precision", "recall", "roc_auc",
        "cv_mean", "cv_std", "lift_score", "overfit_warning", "lift_status")


def random_search(trainer: Trainer, names: list[str] = C.MODEL_NAMES) -> DataFrame:
    """(model, params, mean_f1, std_f1, chosen, draw) for every sampled grid point."""
    specs = {}
    order = {}
    for name in names:
        for i, point in enumerate(C.sample_points(name)):
            key = f"{name}#{i}"
            specs[key] = C.ModelSpec(name, point)
            order[key] = (name, i, C.params_json(specs[key]))
    folds = cross_validate_specs(specs, trainer.folded, trainer.fold_tables)
    summary = cv_summary(folds).collect()
    rows = []
    for r in summary:
        name, draw, params = order[r.key]
        rows.append((name, params, r.cv_mean, r.cv_std, draw))
    best = {}
    for name, params, mean, std, draw in rows:
        cur = best.get(name)
        if cur is None or (mean, -draw) > (cur[0], -cur[1]):
            best[name] = (mean, draw)
    out = [(n, p, m, s, best[n][1] == d, d) for n, p, m, s, d in rows]
    return trainer.spark.createDataFrame(
        out, "model string, params string, mean_f1 double, std_f1 double, chosen boolean, draw int")


def tuned_specs(search: DataFrame) -> tuple[dict[str, C.ModelSpec], dict[str, dict]]:
    """The winning settings of a search, per model."""
    settings = {r.model: json.loads(r.params) for r in search.where(F.col("chosen")).collect()}
    return {name: C.ModelSpec(name, params) for name, params in settings.items()}, settings


def train_tuned_models(trainer: Trainer, search: DataFrame | None = None) -> DataFrame:
    search = search if search is not None else random_search(trainer)
    specs, settings = tuned_specs(search)
    trainer.params |= {("Tuned", name): params for name, params in settings.items()}
    cv = search.where(F.col("chosen")).select(
        F.col("model").alias("key"), F.col("mean_f1").alias("cv_mean"),
        F.col("std_f1").alias("cv_std"))
    params = search.where(F.col("chosen")).select("model", F.col("params").alias("best_params"))
    report = trainer.report(specs, "Tuned", cv).join(params, "model")
    return report.select("model", "best_params", "train_accuracy", "test_accuracy", "f1",
                         "precision", "recall", "roc_auc", "lift_score", "overfit_warning",
                         "lift_status", "cv_mean", "cv_std")


# --- queries -----------------------------------------------------------------------

def stratified_folds_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = train_rows(labelled_features(spark, tables_dir))
    return stratified_folds(train).select("row_id", F.col(LABEL).alias("label"), "fold")


def logistic_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = train_rows(labelled_features(spark, tables_dir))
    lr = C.fit_logistic(train)
    rows = [(f, float(w)) for f, w in zip(FEATURES, lr.coefficients.toArray())]
    rows.append(("(intercept)", float(lr.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def _single_model(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    trainer = Trainer(spark, tables_dir)
    model = trainer.fit_final({name: C.ModelSpec(name)})[name]
    return score_all({name: model}, trainer.test, ["row_id"]).select("row_id", F.col("score").alias("probability"))


def decision_tree_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_model(spark, tables_dir, "DecisionTree")


def random_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_model(spark, tables_dir, "RandomForest")


def boosted_trees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _single_model(spark, tables_dir, "XGBoost")


def _minority_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_rows(labelled_features(spark, tables_dir)).where(F.col(LABEL) == 1)


def minority_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    minor = _minority_train(spark, tables_dir)
    return N.expand_to_rows(N.nearest_neighbours(minor, FEATURES, R.SMOTE_NEIGHBOURS), minor)


def approx_minority_neighbours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    minor = _minority_train(spark, tables_dir)
    return N.expand_to_rows(
        N.nearest_neighbours(minor, FEATURES, R.SMOTE_NEIGHBOURS, exact=False), minor)


def smote_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = train_rows(labelled_features(spark, tables_dir))
    return R.smote(train.select("row_id", *FEATURES, LABEL))


def tomek_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.tomek_links(train_rows(labelled_features(spark, tables_dir)))


def smote_tomek_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = train_rows(labelled_features(spark, tables_dir))
    return R.smote_tomek(train.select("row_id", *FEATURES, LABEL))


def cross_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    trainer = Trainer(spark, tables_dir)
    folds = cross_validate_specs(baseline_specs(), trainer.folded, trainer.fold_tables)
    return folds.select(F.col("key").alias("model"), F.col("fold").cast("int"), "f1")


def random_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return random_search(Trainer(spark, tables_dir)).drop("draw")


def train_baseline_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_baseline_models(Trainer(spark, tables_dir))


def train_tuned_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_tuned_models(Trainer(spark, tables_dir))


def combined_report(baseline: DataFrame, tuned: DataFrame) -> DataFrame:
    """Baseline and tuned rows in one report; baselines have no best_params."""
    both = baseline.withColumn("training_type", F.lit("Baseline")).unionByName(
        tuned.withColumn("training_type", F.lit("Tuned")), allowMissingColumns=True)
    return both.select("training_type", "model", "best_params", "train_accuracy",
                       "test_accuracy", "f1", "precision", "recall", "roc_auc", "lift_score",
                       "overfit_warning", "lift_status", "cv_mean", "cv_std")


def mark_best(report: DataFrame) -> DataFrame:
    """Flag the row with the highest test F1 (ties by training type, then model)."""
    # The report has one row per trained model, so a window over all of it is tiny.
    best = F.min_by(F.struct("training_type", "model"), F.struct(
        F.col("f1").isNull(), -F.col("f1"), F.col("training_type"), F.col("model"))) \
        .over(Window.partitionBy())
    return report.withColumn("is_best", F.struct("training_type", "model") == best)


def training_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 missing_limit: float = MISSING_LIMIT) -> DataFrame:
    """The whole training job, from the customer file to the published winner.

    Ingest and split, stop unless the validation gate passes, fit the
    preprocessor, train and evaluate the baseline models, search and refit
    tuned models, and mark the best row by test F1. With ``out_dir`` every
    stage writes its tables, models and reports there. Missing values are
    imputed later, so the gate lets a share of ``missing_limit`` per column pass.
    """
    from attrition.plans.validate import validate_split
    validate_split(spark, tables_dir, f"{out_dir}/validation" if out_dir else None,
                   stop_on_failure=True, missing_limit=missing_limit)
    trainer = Trainer(spark, tables_dir, out_dir)
    report = mark_best(combined_report(train_baseline_models(trainer),
                                       train_tuned_models(trainer)))
    if out_dir:
        report = report.persist()
        report.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/comparison")
        report.where(F.col("is_best")).write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/best_model")
    return report


def training_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_run(spark, tables_dir)

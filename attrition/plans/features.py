"""Jobs that fit and apply the feature preprocessor and test the split for drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.contract import CATEGORICAL_INPUTS, CATEGORY_VALUES, FEATURES, LABEL, NUMERIC_INPUTS
from attrition.functions.categories import canonical_category, is_blank
from attrition.functions.hashing import seeded_md5
from attrition.operators import drift, preprocess
from attrition.operators.preprocess import FittedPreprocessor, fit_preprocessor
from attrition.plans.customers import INGESTED_CUSTOMERS_SQL, ingest_customer_file
from attrition.sources import sinks

DRIFT_COLUMNS = NUMERIC_INPUTS + [LABEL]


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == "train")


def transform_split(ingested: DataFrame, exact: bool = True
                    ) -> tuple[DataFrame, FittedPreprocessor]:
    """Fit on the train rows, apply to both splits: row_id, split, 13 features, label."""
    ingested = ingested.persist()
    prep, _ = fit_preprocessor(_train(ingested), exact=exact)
    feats = ingested.select("row_id", "split", *prep.feature_columns(True), F.col(LABEL))
    return feats.select("row_id", "split", *FEATURES, LABEL), prep


def transform_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """The 13 features with the label last, for every customer line.

    With ``out_dir`` the train and test feature tables and the fitted
    statistics (in ``feature_stats`` form) are written there.
    """
    features, prep = transform_split(ingest_customer_file(spark, tables_dir))
    if out_dir:
        base = out_dir.rstrip("/")
        features = features.persist()
        for part in ("train", "test"):
            sinks.write_feature_matrix(features.where(F.col("split") == part).drop("split"),
                                       FEATURES, LABEL, f"{base}/{part}_features")
        sinks.write_table(prep.to_frame(spark), f"{base}/preprocessor")
    return features


# --- queries -------------------------------------------------------------

def impute_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ingest_customer_file(spark, tables_dir)
    medians = preprocess.exact_medians(_train(df), NUMERIC_INPUTS)
    return medians.join(preprocess.fill_counts(df, NUMERIC_INPUTS), "column_name")


def approx_median_impute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ingest_customer_file(spark, tables_dir)
    medians = preprocess.approx_medians(_train(df), NUMERIC_INPUTS)
    return medians.join(preprocess.fill_counts(df, NUMERIC_INPUTS), "column_name")


def impute_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ingest_customer_file(spark, tables_dir)
    modes = preprocess.modes(preprocess.category_counts(_train(df)))
    names = spark.createDataFrame([(c,) for c in CATEGORICAL_INPUTS], "column_name string")
    return names.join(modes, "column_name", "left").join(
        preprocess.fill_counts(df, CATEGORICAL_INPUTS), "column_name")


def standardize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prep, _ = fit_preprocessor(_train(ingest_customer_file(spark, tables_dir)))
    rows = [(name, mean, scale) for name, _, mean, scale in prep.numeric]
    return spark.createDataFrame(rows, "column_name string, mean double, scale double")


def one_hot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ingest_customer_file(spark, tables_dir)
    counts = preprocess.category_counts(_train(df))
    cats = counts.groupBy("column_name").agg(F.sort_array(F.collect_set("value")).alias("categories"))
    names = spark.createDataFrame([(c,) for c in CATEGORICAL_INPUTS], "column_name string")
    fitted = {r.column_name: list(r.categories or []) for r in
              names.join(cats, "column_name", "left").collect()}
    unknown = []
    for c in CATEGORICAL_INPUTS:
        matched = canonical_category(F.col(c), CATEGORY_VALUES[c])
        known = matched.isin(fitted[c]) if fitted[c] else F.lit(False)
        unknown.append(F.sum((~is_blank(F.col(c)) & ~F.coalesce(known, F.lit(False)))
                             .cast("long")).alias(c))
    counts_row = df.agg(*unknown).first()
    rows = [(c, fitted[c], int(counts_row[c] or 0)) for c in CATEGORICAL_INPUTS]
    return spark.createDataFrame(rows, "column_name string, categories array<string>, "
                                       "unknown_rows bigint")


def transform_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transform_features(spark, tables_dir)


def fixed_size_sample(features: DataFrame, size: int = 200, seed: int = 42) -> DataFrame:
    """The ``size`` rows with the smallest seeded hash of ``row_id`` (a top-k)."""
    h = seeded_md5(seed, F.col("row_id"))
    return features.withColumn("_h", h).orderBy("_h", "row_id").limit(size).drop("_h")


def fixed_size_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = transform_features(spark, tables_dir)
    test = feats.where(F.col("split") == "test").select("row_id", *FEATURES)
    return fixed_size_sample(test)


def split_ks(df: DataFrame) -> DataFrame:
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    present = [c for c in DRIFT_COLUMNS if c in df.columns]
    return drift.with_all_columns(drift.ks_two_sample(train, test, present), train, present)


def ks_two_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ks = split_ks(ingest_customer_file(spark, tables_dir))
    return ks.select("column_name", "n_base", "n_current", "statistic", "pvalue")


def drift_report_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     threshold: float = drift.DRIFT_THRESHOLD) -> DataFrame:
    report = drift.drift_report(split_ks(ingest_customer_file(spark, tables_dir)), threshold)
    if out_dir:
        sinks.write_table(report, f"{out_dir.rstrip('/')}/drift_report")
    return report


def approx_drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = ingest_customer_file(spark, tables_dir)
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    return drift.approx_ks_two_sample(train, test, DRIFT_COLUMNS)


# --- reference SQL (DuckDB) -----------------------------------------------

def _unpivot_numeric(columns: list[str]) -> str:
    names = ", ".join(f"'{c}'" for c in columns)
    values = ", ".join(f"CAST({c} AS DOUBLE)" for c in columns)
    return f"unnest([{names}]) AS column_name, unnest([{values}]) AS value"


IMPUTE_MEDIAN_SQL = f"""
WITH s AS ({INGESTED_CUSTOMERS_SQL}),
v AS (SELECT split, {_unpivot_numeric(NUMERIC_INPUTS)} FROM s)
SELECT column_name, median(value) FILTER (split = 'train') AS median,
       count(*) FILTER (value IS NULL) AS filled
FROM v GROUP BY column_name
"""

IMPUTE_MODE_SQL = f"""
WITH s AS ({INGESTED_CUSTOMERS_SQL}),
v AS (SELECT split, unnest(['geography', 'gender']) AS column_name,
             unnest([geography, gender]) AS raw FROM s),
m AS (SELECT *, CASE lower(trim(raw)) WHEN 'france' THEN 'France' WHEN 'germany' THEN 'Germany'
                 WHEN 'spain' THEN 'Spain' WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male'
                 END AS value FROM v),
c AS (SELECT column_name, value, count(*) AS n FROM m
      WHERE split = 'train' AND value IS NOT NULL GROUP BY ALL),
b AS (SELECT column_name, value AS mode,
             row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rk FROM c)
SELECT f.column_name, b.mode, f.filled
FROM (SELECT column_name, count(*) FILTER (raw IS NULL OR trim(raw) = '') AS filled
      FROM m GROUP BY column_name) f
LEFT JOIN b ON b.column_name = f.column_name AND b.rk = 1
"""

STANDARDIZE_SQL = f"""
WITH s AS ({INGESTED_CUSTOMERS_SQL}),
v AS (SELECT split, {_unpivot_numeric(NUMERIC_INPUTS)} FROM s WHERE split = 'train'),
md AS (SELECT column_name, median(value) AS med FROM v GROUP BY column_name),
f AS (SELECT v.column_name, coalesce(v.value, md.med) AS x FROM v JOIN md USING (column_name))
SELECT column_name, avg(x) AS mean,
       CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM f GROUP BY column_name
"""

KS_TWO_SAMPLE_SQL = f"""
WITH s AS ({INGESTED_CUSTOMERS_SQL}),
v AS (SELECT split, {_unpivot_numeric(DRIFT_COLUMNS)} FROM s),
c AS (SELECT column_name, value, count(*) FILTER (split = 'train') AS nb,
             count(*) FILTER (split = 'test') AS nc
      FROM v WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT column_name,
             sum(nb) OVER (PARTITION BY column_name ORDER BY value ROWS UNBOUNDED PRECEDING) AS cb,
             sum(nc) OVER (PARTITION BY column_name ORDER BY value ROWS UNBOUNDED PRECEDING) AS cc,
             sum(nb) OVER (PARTITION BY column_name) AS n,
             sum(nc) OVER (PARTITION BY column_name) AS m FROM c),
d AS (SELECT column_name, max(n) AS n_base, max(m) AS n_current,
             CASE WHEN max(n) = 0 OR max(m) = 0 THEN NULL ELSE max(abs(cb / n - cc / m)) END
               AS statistic
      FROM r GROUP BY column_name),
l AS (SELECT *, statistic * sqrt(n_base * n_current / (n_base + n_current)) AS lam FROM d)
SELECT column_name, n_base, n_current, statistic,
       CASE WHEN statistic IS NULL THEN NULL WHEN lam < 0.2 THEN 1.0
            ELSE least(1.0, greatest(0.0, 2 * list_sum(list_transform(range(1, 101),
                 lambda k: CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam)))))
       END AS pvalue
FROM l
"""

"""Imputation, scaling and one-hot encoding, fitted on the training split.

Fitting is a handful of aggregations whose results are a few numbers per
column; applying is a projection with those numbers as literals, so it stays
inside whole-stage code generation and never shuffles. A fitted
preprocessor has the shape of the ``feature_stats`` table, so catalogued
preprocessors and freshly fitted ones are used the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attrition.contract import CATEGORICAL_INPUTS, CATEGORY_VALUES, NUMERIC_INPUTS
from attrition.functions.categories import canonical_category, is_blank
from attrition.functions.parsing import nan_to_null
from attrition.operators.ranking import running_totals, value_at_rank


def _numeric_long(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) for every non-missing numeric value."""
    longs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 nan_to_null(F.col(c).cast("double")).alias("value"))
        for c in columns])).alias("_v")).select("_v.*")
    return longs.where(F.col("value").isNotNull())


def exact_medians(df: DataFrame, columns: list[str] = NUMERIC_INPUTS) -> DataFrame:
    """Exact median per column (mean of the middle two for an even count).

    Ties are aggregated first, then ranks come from bucketed running totals,
    so a column with billions of values is never sorted in one task.
    """
    counts = _numeric_long(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n")).persist()
    ranked = running_totals(counts, ["column_name"], ["value"], ["n"])
    sizes = counts.groupBy("column_name").agg(F.sum("n").alias("total"))
    targets = sizes.select(
        "column_name", F.explode(F.array_distinct(F.array(
            F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)))).alias("rank"))
    picked = value_at_rank(ranked, targets, ["column_name"], "value", "n", "n_before")
    medians = picked.groupBy("column_name").agg(F.avg("value").alias("median"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(medians, "column_name", "left")


def approx_medians(df: DataFrame, columns: list[str] = NUMERIC_INPUTS,
                   accuracy: int = 10_000) -> DataFrame:
    """Median per column from a mergeable quantile sketch (rank error n/accuracy)."""
    longs = _numeric_long(df, columns)
    medians = longs.groupBy("column_name").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(medians, "column_name", "left")


def missing_counts(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    out = {}
    for c in columns:
        col = F.col(c)
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            out[c] = F.sum((col.isNull() | F.isnan(col)).cast("long"))
        elif isinstance(df.schema[c].dataType, T.StringType):
            out[c] = F.sum(is_blank(col).cast("long"))
        else:
            out[c] = F.sum(col.isNull().cast("long"))
    return out


def fill_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, filled): values an imputer fills, over all rows of ``df``."""
    counts = missing_counts(df, columns)
    agg = df.agg(*[F.coalesce(v, F.lit(0)).alias(k) for k, v in counts.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("filled")) for c in columns
    ])).alias("_f")).select("_f.*")


def category_counts(df: DataFrame, columns: list[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """(column_name, value, n) for values that match a known category."""
    longs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 canonical_category(F.col(c), CATEGORY_VALUES[c]).alias("value"))
        for c in columns])).alias("_v")).select("_v.*").where(F.col("value").isNotNull())
    return longs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def modes(counts: DataFrame) -> DataFrame:
    """Most frequent value per column, the alphabetically first on a tie."""
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"))
    return best


@dataclass
class FittedPreprocessor:
    """Statistics for the 13 features: medians, means, scales, modes, categories."""

    numeric: list[tuple[str, float | None, float | None, float | None]] = field(default_factory=list)
    categorical: list[tuple[str, str | None, list[str]]] = field(default_factory=list)

    @property
    def feature_names(self) -> list[str]:
        names = [f"cat__{c}_{v}" for c, _, cats in self.categorical for v in cats]
        return names + [f"num__{c}" for c, *_ in self.numeric]

    def feature_columns(self, fixed_categories: bool = False) -> list[Column]:
        """Expressions for the features, from columns named as the inputs.

        With ``fixed_categories`` every contract category gets a column even
        when training saw none of it (its column is then all zeros).
        """
        return [expr.alias(name) for name, expr in self.named_features(fixed_categories)]

    def named_features(self, fixed_categories: bool = False) -> list[tuple[str, Column]]:
        cols = []
        for name, mode, cats in self.categorical:
            known = CATEGORY_VALUES.get(name, cats)
            matched = canonical_category(F.col(name), known)
            value = F.when(is_blank(F.col(name)), F.lit(mode)).otherwise(matched)
            value = F.when(value.isin(cats), value) if cats else F.lit(None).cast("string")
            levels = known if fixed_categories else cats
            for level in levels:
                cols.append((f"cat__{name}_{level}",
                             F.when(value == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))))
        for name, median, mean, scale in self.numeric:
            x = nan_to_null(F.col(name).cast("double"))
            if median is not None:
                x = F.coalesce(x, F.lit(float(median)))
            mean_v = 0.0 if mean is None else float(mean)
            scale_v = 1.0 if not scale else float(scale)
            cols.append((f"num__{name}", (x - F.lit(mean_v)) / F.lit(scale_v)))
        return cols

    def transform(self, df: DataFrame, keep: list[str] | None = None,
                  fixed_categories: bool = True) -> DataFrame:
        keep = keep if keep is not None else []
        return df.select(*keep, *self.feature_columns(fixed_categories))

    def to_rows(self, prep_id: int) -> list[tuple]:
        rows = []
        position = 0
        for name, mode, cats in self.categorical:
            rows.append((prep_id, name, "categorical", position, None, None, None, mode, list(cats)))
            position += 1
        for name, median, mean, scale in self.numeric:
            rows.append((prep_id, name, "numeric", position, median, mean, scale, None, None))
            position += 1
        return rows

    def to_frame(self, spark: SparkSession, prep_id: int = 0) -> DataFrame:
        return spark.createDataFrame(self.to_rows(prep_id), FEATURE_STATS_SCHEMA)

    @classmethod
    def from_rows(cls, rows) -> "FittedPreprocessor":
        rows = sorted(rows, key=lambda r: r["position"])
        numeric = [(r["column_name"], r["median"], r["mean"], r["scale"])
                   for r in rows if r["role"] == "numeric"]
        categorical = [(r["column_name"], r["mode"], list(r["categories"] or []))
                       for r in rows if r["role"] == "categorical"]
        return cls(numeric=numeric, categorical=categorical)


FEATURE_STATS_SCHEMA = (
    "prep_id bigint, column_name string, role string, position int, median double, "
    "mean double, scale double, mode string, categories array<string>")


def fit_preprocessor(train: DataFrame, exact: bool = True) -> tuple[FittedPreprocessor, dict]:
    """Fit medians, means, population scales, modes and category lists on ``train``.

    Returns the fitted statistics and the small tables behind them.
    """
    med = (exact_medians if exact else approx_medians)(train, NUMERIC_INPUTS)
    medians = {r.column_name: r.median for r in med.collect()}
    filled = [F.coalesce(nan_to_null(F.col(c).cast("double")),
                         F.lit(medians[c]) if medians[c] is not None else F.lit(None))
              .alias(c) for c in NUMERIC_INPUTS]
    moments = train.select(*filled).agg(*[
        F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(c)
        for c in NUMERIC_INPUTS]).first()
    cats = category_counts(train).collect()
    mode_rows = {r.column_name: r.mode for r in modes(
        train.sparkSession.createDataFrame(cats, "column_name string, value string, n long")
        if cats else train.sparkSession.createDataFrame([], "column_name string, value string, n long")
    ).collect()}
    present = {c: sorted({r.value for r in cats if r.column_name == c}) for c in CATEGORICAL_INPUTS}
    numeric = []
    for c in NUMERIC_INPUTS:
        mean = moments[c]["mean"]
        sd = moments[c]["sd"]
        scale = 1.0 if sd is None or sd == 0 else sd
        numeric.append((c, medians[c], mean, scale))
    categorical = [(c, mode_rows.get(c), present[c]) for c in CATEGORICAL_INPUTS]
    return FittedPreprocessor(numeric, categorical), {"medians": med}

"""Classifier evaluation over (label, score) rows, per group of any columns.

Each function takes the grouping columns (a run, a model, a fold, a dataset),
so one pass evaluates every group. Counting metrics are single aggregations
with map-side combine. Curve and quantile metrics aggregate tied scores
first and use bucketed running totals, so a group with billions of rows is
never ordered inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.contract import REPORT_CUTOFF
from attrition.operators.ranking import running_totals, value_at_rank

# Thresholds of the sweep: k/100 for k = 10..90.
SWEEP_FIRST, SWEEP_LAST = 10, 90
N_QUANTILE_BINS = 10


def ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, group_cols: list[str], label: str = "label",
                     score: str = "score", cutoff: float = REPORT_CUTOFF) -> DataFrame:
    """tp, fp, fn, tn per group, predicting 1 when score > cutoff; NULL scores skipped."""
    rows = df.where(F.col(score).isNotNull())
    pred = F.col(score) > F.lit(cutoff)
    pos = F.col(label) == 1
    return rows.groupBy(*group_cols).agg(
        F.count_if(pos & pred).alias("tp"), F.count_if(~pos & pred).alias("fp"),
        F.count_if(pos & ~pred).alias("fn"), F.count_if(~pos & ~pred).alias("tn"))


def accuracy(conf: DataFrame, group_cols: list[str]) -> DataFrame:
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return conf.select(*group_cols, rows.alias("rows"),
                       ((F.col("tp") + F.col("tn")) / rows).alias("accuracy"))


def positive_class_scores(conf: DataFrame) -> list[Column]:
    """precision, recall and F1 of class 1 from confusion counts (0 when undefined)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return [ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
            ratio(2 * tp, 2 * tp + fp + fn).alias("f1")]


def classification_report(conf: DataFrame, group_cols: list[str]) -> DataFrame:
    """Precision, recall, F1 and support for class 1 and class 0."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def one(cls: int, t: Column, f_pos: Column, f_neg: Column) -> Column:
        precision = ratio(t, t + f_pos)
        recall = ratio(t, t + f_neg)
        f1 = ratio(2 * precision * recall, precision + recall)
        return F.struct(F.lit(cls).alias("class"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"), (t + f_neg).alias("support"))

    rows = conf.select(*group_cols, F.explode(F.array(
        one(1, tp, fp, fn), one(0, tn, fn, fp))).alias("_r"))
    return rows.select(*group_cols, "_r.*")


def score_counts(df: DataFrame, group_cols: list[str], label: str = "label",
                 score: str = "score") -> DataFrame:
    """Positives and negatives per (group, distinct score)."""
    rows = df.where(F.col(score).isNotNull())
    return rows.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def _descending_totals(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Adds pos_before/neg_before: counts at strictly higher scores."""
    if not group_cols:
        raise ValueError("give at least one grouping column")
    keyed = counts.withColumn("_desc", -F.col("score"))
    ranked = running_totals(keyed, group_cols, ["_desc"], ["pos", "neg"])
    totals = counts.groupBy(*group_cols).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return ranked.drop("_desc").join(F.broadcast(totals), group_cols)


def roc_curve(df: DataFrame, group_cols: list[str], label: str = "label",
              score: str = "score") -> DataFrame:
    """ROC points per group: a (NULL, 0, 0) start and one point per distinct score.

    fpr and tpr count rows with score >= the threshold. Groups holding one
    label only give no rows.
    """
    ranked = _descending_totals(score_counts(df, group_cols, label, score).persist(), group_cols)
    valid = ranked.where((F.col("P") > 0) & (F.col("N") > 0))
    points = valid.select(
        *group_cols, F.col("score").alias("threshold"),
        ((F.col("neg_before") + F.col("neg")) / F.col("N")).alias("fpr"),
        ((F.col("pos_before") + F.col("pos")) / F.col("P")).alias("tpr"))
    starts = valid.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return starts.unionByName(points)


def roc_auc(df: DataFrame, group_cols: list[str], label: str = "label",
            score: str = "score") -> DataFrame:
    """Area under the ROC curve: P(positive outscores negative), ties count half."""
    ranked = _descending_totals(score_counts(df, group_cols, label, score).persist(), group_cols)
    term = F.col("neg") * (F.col("pos_before") + F.col("pos") * F.lit(0.5))
    out = ranked.groupBy(*group_cols).agg(
        F.sum(term).alias("_s"), F.first("P").alias("P"), F.first("N").alias("N"))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("_s") / (F.col("P").cast("double") * F.col("N").cast("double")))
    return out.select(*group_cols, auc.alias("roc_auc"))


def _sweep_bucket(score: Column) -> Column:
    """Number of thresholds k/100 (k = 10..90) at or below the score, plus 9."""
    c = F.floor(score * F.lit(100.0)).cast("long")
    up = F.when(score >= (c + 1).cast("double") / F.lit(100.0), F.lit(1)).otherwise(F.lit(0))
    down = F.when(score < c.cast("double") / F.lit(100.0), F.lit(1)).otherwise(F.lit(0))
    j = c + up - down
    return F.least(F.greatest(j, F.lit(SWEEP_FIRST - 1)), F.lit(SWEEP_LAST))


def threshold_sweep(df: DataFrame, group_cols: list[str], label: str = "label",
                    score: str = "score") -> DataFrame:
    """tp, fp, fn, precision, recall and F1 at thresholds 0.10, 0.11, ..., 0.90.

    Scores are counted into the 82 intervals between thresholds first, so the
    sweep costs one aggregation however many rows there are.
    """
    rows = df.where(F.col(score).isNotNull())
    buckets = rows.groupBy(*group_cols, _sweep_bucket(F.col(score)).alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    totals = buckets.groupBy(*group_cols).agg(F.sum("pos").alias("P"))
    grid = totals.select(*group_cols, "P", F.explode(
        F.sequence(F.lit(SWEEP_FIRST), F.lit(SWEEP_LAST))).alias("k"))
    merged = grid.join(buckets.where(F.col("k") >= SWEEP_FIRST), group_cols + ["k"], "left")
    above = Window.partitionBy(*group_cols).orderBy(F.desc("k")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tp = F.coalesce(F.sum("pos").over(above), F.lit(0))
    fp = F.coalesce(F.sum("neg").over(above), F.lit(0))
    out = merged.select(*group_cols, (F.col("k").cast("double") / F.lit(100.0)).alias("threshold"),
                        tp.alias("tp"), fp.alias("fp"), "P")
    out = out.withColumn("fn", F.col("P") - F.col("tp")).drop("P")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return out.select(*group_cols, "threshold", "tp", "fp", "fn",
                      ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"),
                      ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def best_threshold(sweep: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per group, the threshold with the highest F1, the lowest one on a tie."""
    best = sweep.groupBy(*group_cols).agg(F.min_by(
        F.struct("threshold", "precision", "recall", "f1"),
        F.struct(-F.col("f1"), F.col("threshold"))).alias("_b"))
    return best.select(*group_cols, "_b.*")


def quantile_edges(df: DataFrame, group_cols: list[str], score: str = "score",
                   bins: int = N_QUANTILE_BINS) -> DataFrame:
    """Distinct interpolated quantiles at 0, 1/bins, ..., 1 of each group's scores.

    The value at each needed rank comes from tie-aggregated running totals,
    so only 2 * (bins + 1) ranks per group are looked up.
    """
    rows = df.where(F.col(score).isNotNull())
    counts = rows.groupBy(*group_cols, F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("n")).persist()
    ranked = running_totals(counts, group_cols, ["score"], ["n"])
    sizes = counts.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    # Positions i * (n - 1) / bins, split into rank and remainder in whole numbers.
    steps = sizes.select(*group_cols, "total", F.explode(F.sequence(F.lit(0), F.lit(bins))).alias("i"))
    reach = (F.col("total") - 1) * F.col("i")
    rest = F.pmod(reach, F.lit(bins))
    lo = ((reach - rest) / bins).cast("long")
    steps = steps.select(*group_cols, "i", lo.alias("lo"), (lo + (rest > 0).cast("long")).alias("hi"),
                         (rest / bins).alias("frac"))
    targets = steps.select(*group_cols, F.explode(F.array_distinct(F.array("lo", "hi")))
                           .alias("rank")).distinct()
    values = value_at_rank(ranked, targets, group_cols, "score", "n", "n_before")
    lo = values.select(*group_cols, F.col("rank").alias("lo"), F.col("score").alias("s_lo"))
    hi = values.select(*group_cols, F.col("rank").alias("hi"), F.col("score").alias("s_hi"))
    q = steps.join(lo, group_cols + ["lo"]).join(hi, group_cols + ["hi"])
    # Weighted form (1 - d) * low + d * high, as SQL engines interpolate.
    # Equal neighbours are the edge itself, which no rounding may move.
    value = F.when(F.col("s_lo") == F.col("s_hi"), F.col("s_lo")).otherwise(
        (F.lit(1.0) - F.col("frac")) * F.col("s_lo") + F.col("frac") * F.col("s_hi"))
    return q.groupBy(*group_cols).agg(
        F.array_sort(F.array_distinct(F.collect_list(value))).alias("edges"))


def approx_quantile_edges(df: DataFrame, group_cols: list[str], score: str = "score",
                          bins: int = N_QUANTILE_BINS, accuracy: int = 10_000) -> DataFrame:
    """Quantile edges from a mergeable sketch (rank error about n/accuracy)."""
    probs = [i / bins for i in range(bins + 1)]
    rows = df.where(F.col(score).isNotNull())
    return rows.groupBy(*group_cols).agg(F.array_sort(F.array_distinct(
        F.percentile_approx(score, probs, accuracy))).alias("edges"))


def assign_deciles(df: DataFrame, edges: DataFrame, group_cols: list[str],
                   score: str = "score") -> DataFrame:
    """Decile = number of edges, the lowest excluded, strictly below the score."""
    rows = df.where(F.col(score).isNotNull())
    joined = rows.join(F.broadcast(edges), group_cols)
    s = F.col(score)
    upper = F.slice(F.col("edges"), 2, F.greatest(F.size("edges") - 1, F.lit(0)))
    decile = F.size(F.filter(upper, lambda e: e < s)).cast("int")
    return joined.withColumn("decile", decile)


def lift_table(deciled: DataFrame, group_cols: list[str], label: str = "label",
               extra: list[str] | None = None) -> DataFrame:
    """Per group and bin, from the top bin down: totals, events, gain and lift."""
    extra = extra or []
    per = deciled.groupBy(*group_cols, "decile", *extra).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col(label) == 1).alias("events"))
    top_down = Window.partitionBy(*group_cols).orderBy(F.desc("decile")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    out = per.select(
        *group_cols, "decile", *extra, "total", "events",
        F.sum("events").over(top_down).alias("cumulative_events"),
        F.sum("total").over(top_down).alias("cumulative_total"),
        F.sum("events").over(whole).alias("_events"), F.sum("total").over(whole).alias("_rows"))
    gain = F.try_divide(F.col("cumulative_events").cast("double"), F.col("_events").cast("double"))
    perc = F.col("cumulative_total") / F.col("_rows")
    return out.select(*group_cols, "decile", *extra, "total", "events", "cumulative_events",
                      "cumulative_total", gain.alias("gain"), perc.alias("cumulative_perc"),
                      F.try_divide(gain, perc).alias("lift"))


def top_decile_lift(lift: DataFrame, group_cols: list[str]) -> DataFrame:
    """Lift of each group's highest bin, rounded to 3 decimals."""
    top = lift.groupBy(*group_cols).agg(F.max_by("lift", "decile").alias("_lift"))
    return top.select(*group_cols, F.round("_lift", 3).alias("top_decile_lift"))

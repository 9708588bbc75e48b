"""Report grades and their message texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accuracy-gap bands: below the threshold Minimal, then Average, High, Extreme.
OVERFIT_THRESHOLD = 0.05
# Bar the top-decile lift is compared with, and the tolerance band around it.
LIFT_BAR = 0.5
# Quality bars behind the model conclusion.
EXPECTED_ACCURACY = 0.6
MIN_LIFT = 1.2
MIN_F1 = 0.5
MIN_ROC_AUC = 0.6


def fixed(value: Column, decimals: int) -> Column:
    """Fixed-point text of a double, rounding its binary value half to even."""
    scale = 10.0 ** decimals
    rounded = F.bround(value * F.lit(scale), 0) / F.lit(scale)
    return F.format_string(f"%.{decimals}f", rounded)


def overfit_grade(gap: Column, threshold: float = OVERFIT_THRESHOLD) -> Column:
    return (F.when(gap < F.lit(threshold), "Minimal")
            .when(gap < F.lit(0.10), "Average")
            .when(gap < F.lit(0.15), "High")
            .otherwise("Extreme"))


def overfit_message(model: Column, train: Column, test: Column, gap: Column,
                    grade: Column) -> Column:
    return F.concat(
        F.lit("⚠️ Overfit/Underfit Detected for "), model,
        F.lit(": Train Acc = "), fixed(train, 4),
        F.lit(", Test Acc = "), fixed(test, 4),
        F.lit(", Diff = "), fixed(gap, 4),
        F.lit(" ("), grade, F.lit(")"))


def lift_grade(ratio: Column) -> Column:
    return (F.when(ratio < F.lit(0.95), "Below BAR")
            .when(ratio <= F.lit(1.05), "Around BAR")
            .otherwise("Above BAR"))


def lift_message(model: Column, lift: Column, grade: Column) -> Column:
    return F.concat(
        F.lit("📊 Lift Evaluation for "), model,
        F.lit(": Top-Decile Lift = "), fixed(lift, 2),
        F.lit(" ("), grade, F.lit(")"))


def risk_tier(percent: Column) -> Column:
    """High from 70, Medium from 40, otherwise Low (on the rounded percentage)."""
    return (F.when(percent >= F.lit(70), "High")
            .when(percent >= F.lit(40), "Medium")
            .otherwise("Low"))


def conclusion_issues(test_accuracy: Column, overfit_grade_col: Column, lift: Column,
                      f1: Column, roc_auc: Column) -> Column:
    """Array of the failed quality checks, in report order."""
    checks = [
        (test_accuracy < F.lit(EXPECTED_ACCURACY), "❌ Test accuracy below expected"),
        (overfit_grade_col != F.lit("Minimal"), "⚠️ Overfitting detected"),
        (lift < F.lit(MIN_LIFT), "🔻 Low lift"),
        (f1 < F.lit(MIN_F1), "🟡 F1 score low"),
        (roc_auc < F.lit(MIN_ROC_AUC), "🔸 ROC AUC underperforming"),
    ]
    items = [F.when(cond, F.lit(text)) for cond, text in checks]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def conclusion_text(model: Column, issues: Column) -> Column:
    return F.when(F.size(issues) == 0,
                  F.concat(F.lit("✅ "), model,
                           F.lit(" is strong, well-generalized, and effective.")))\
        .otherwise(F.concat(model, F.lit(" Summary: "), F.array_join(issues, " | ")))

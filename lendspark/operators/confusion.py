"""Confusion matrices at fixed thresholds. A score at or above the threshold predicts a default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.numbers import floor_percent, safe_divide
from lendspark.functions.sql import array, literal, named_columns, struct
from lendspark.operators.ordering import over
from lendspark.operators.ranking import BY_RUN

CONFUSION_CELLS = ("tn", "fp", "fn", "tp")

# Metrics derived from the confusion matrix. Each is 0 when its denominator is zero.
RATE_EXPRS = {
    "accuracy": safe_divide("tn + tp", "tn + fp + fn + tp", otherwise="0D"),
    "precision": safe_divide("tp", "tp + fp", otherwise="0D"),
    "recall": safe_divide("tp", "tp + fn", otherwise="0D"),
}


def confusion_cell_exprs(
    threshold: float,
    score: str = "pd_default",
    pos: str = "y_true",
    neg: str = "1 - y_true",
) -> dict[str, str]:
    """Return SQL aggregates for the confusion matrix. Each row represents `pos` defaults and `neg` good loans."""
    predicted_positive = f"{score} >= {literal(threshold)}"
    return {
        "tn": f"sum(IF({predicted_positive}, 0, {neg}))",
        "fp": f"sum(IF({predicted_positive}, {neg}, 0))",
        "fn": f"sum(IF({predicted_positive}, 0, {pos}))",
        "tp": f"sum(IF({predicted_positive}, {pos}, 0))",
    }


def confusion_entry(threshold: float, **row_meaning: str) -> str:
    """Return a SQL aggregate that builds a struct of the threshold, confusion matrix and accuracy."""
    cells = confusion_cell_exprs(threshold, **row_meaning)
    accuracy = safe_divide(f"{cells['tn']} + {cells['tp']}", " + ".join(cells.values()))
    return struct(threshold=literal(float(threshold)), **cells, accuracy=accuracy)


def build_confusion_table(
    predictions: DataFrame, thresholds: Sequence[float], keys: Sequence[str] = BY_RUN
) -> DataFrame:
    """Return one row per group and threshold, with the confusion matrix and accuracy."""
    entries = named_columns(entries=array(map(confusion_entry, thresholds)))
    return predictions.groupBy(*keys).agg(*entries).selectExpr(*keys, "inline(entries)")


def compute_confusion_at_threshold(
    predictions: DataFrame, threshold: float, keys: Sequence[str] = BY_RUN
) -> DataFrame:
    """Compute the row count, confusion matrix, accuracy, precision and recall for each group."""
    counts = predictions.groupBy(*keys).agg(
        *named_columns(n="count(*)", **confusion_cell_exprs(threshold))
    )
    return counts.select("*", *named_columns(**RATE_EXPRS))


def sweep_thresholds(predictions: DataFrame, keys: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute the confusion matrix and derived metrics at each threshold 0.00, 0.01, ... 1.00.

    Rows are pre-aggregated by the highest threshold they meet, so each window partition has at most 101 rows.
    """
    buckets = predictions.groupBy(
        *keys, *named_columns(level=floor_percent("pd_default"))
    ).agg(*named_columns(pos="sum(y_true)", neg="sum(1 - y_true)"))
    desc_window = over(keys, ["level DESC"])
    cumulative = buckets.select(
        "*",
        *named_columns(
            pos_reached=f"sum(pos) {desc_window}",
            neg_reached=f"sum(neg) {desc_window}",
            pos_total=f"sum(pos) {over(keys)}",
            neg_total=f"sum(neg) {over(keys)}",
            first_pct=f"lead(level, 1, -1) {desc_window} + 1",
            last_pct=f"IF(row_number() {desc_window} = 1, 100, level)",
        ),
    )
    tp, fp = (
        f"IF(threshold_pct <= level, {count_col}, 0)"
        for count_col in ("pos_reached", "neg_reached")
    )
    return (
        cumulative.selectExpr(
            "*", "explode(sequence(first_pct, last_pct)) AS threshold_pct"
        )
        .select(
            *keys,
            "threshold_pct",
            *named_columns(
                tn=f"neg_total - {fp}", fp=fp, fn=f"pos_total - {tp}", tp=tp
            ),
        )
        .select("*", *named_columns(**RATE_EXPRS))
    )

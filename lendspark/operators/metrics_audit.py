"""Reconciliation of archived metrics against values recomputed from each run's predictions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from lendspark.functions.numbers import finite_or_null
from lendspark.functions.sql import array, named_columns, struct
from lendspark.operators import ranking
from lendspark.operators.confusion import CONFUSION_CELLS, RATE_EXPRS
from lendspark.runtime import materialize, materialize_columnar

SUMMARY_METRICS = {
    "n": ranking.N_ROWS,
    "default_rate": ranking.DEFAULT_RATE,
    "roc_auc": ranking.ROC_AUC,
    "avg_precision": ranking.AVERAGE_PRECISION,
    "brier": ranking.BRIER,
}
TOLERANCE = 1e-9


def audit_metrics(
    metrics_df: DataFrame, confusion_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Return one finding for each `stored_<metric>` of a run, and for each stored confusion matrix count and accuracy."""
    threshold_metrics = (*CONFUSION_CELLS, "accuracy")
    stored_exprs = {
        f"stored_{name}": finite_or_null(name) for name in threshold_metrics
    }
    stored_df = materialize(
        confusion_df.select(
            "run_name",
            "threshold_key",
            *named_columns(threshold=finite_or_null("threshold"), **stored_exprs),
        )
    )
    summary_df, counts_df = recompute_metrics(
        predictions_df, stored_df.select("run_name", "threshold").dropna()
    )
    by_run_df = metrics_df.selectExpr("*", "string(NULL) AS threshold_key").join(
        summary_df, "run_name", "left"
    )
    by_threshold_df = stored_df.join(counts_df, ["run_name", "threshold"], "left")
    return _build_findings(by_run_df, SUMMARY_METRICS).union(
        _build_findings(by_threshold_df, threshold_metrics)
    )


def recompute_metrics(
    predictions_df: DataFrame, thresholds_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return `SUMMARY_METRICS` per run, and confusion matrix counts and accuracy per requested (run_name, threshold).

    Thresholds are unioned with the scores as unlabelled marker rows. Their counts come from the running totals already
    needed for the summary metrics, so the cost scales with predictions plus thresholds rather than their product.
    """
    markers_df = thresholds_df.selectExpr(
        "run_name", "int(NULL) AS y_true", "threshold AS pd_default"
    )
    combined_df = predictions_df.select(*markers_df.columns).union(markers_df)
    cumulative_df = ranking.accumulate_class_counts(
        ranking.order_scores(combined_df, is_asked="any(y_true IS NULL)")
    ).drop("previous")
    scores_df = materialize_columnar(cumulative_df.filter("pos_total + neg_total > 0"))
    summary_df = (
        scores_df.filter("pos + neg > 0")
        .groupBy("run_name")
        .agg(*named_columns(**SUMMARY_METRICS))
    )
    confusion_cols = named_columns(
        threshold="score", tn="neg_total - fp", fp="fp", fn="pos_total - tp", tp="tp"
    )
    counts_df = scores_df.filter("is_asked").select("run_name", *confusion_cols)
    return summary_df, counts_df.select(
        "*", *named_columns(accuracy=RATE_EXPRS["accuracy"])
    )


def _build_findings(
    comparison_df: DataFrame, metric_names: Collection[str]
) -> DataFrame:
    pairs = (
        struct(
            figure=f"'{n}'", stored_value=f"stored_{n}", recomputed_value=f"double({n})"
        )
        for n in metric_names
    )
    verdict = f"""CASE WHEN stored_value IS NULL OR recomputed_value IS NULL THEN 'unchecked'
                       WHEN abs(stored_value - recomputed_value) <= {TOLERANCE}D THEN 'agrees' ELSE 'differs' END"""
    findings_df = comparison_df.selectExpr(
        "run_name", "threshold_key", f"inline({array(pairs)})"
    )
    return findings_df.select("*", *named_columns(verdict=verdict))

"""Build metrics documents and derive the model card from a run's artifacts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.credit import REPORT_THRESHOLDS
from lendspark.functions.sql import is_in, literal, named_columns
from lendspark.operators import ranking
from lendspark.operators.confusion import confusion_entry
from lendspark.operators.ordering import over
from lendspark.operators.ranking import BY_RUN
from lendspark.schema import LOAN_FEATURES, FeatureSpec

TOP_COEFFICIENTS = 20

_MAGNITUDE_ORDER = ("abs_coef DESC", "feature", "coef")


def build_metrics_documents(
    score_table: DataFrame,
    keys: Sequence[str] = BY_RUN,
    thresholds: Sequence[float] = REPORT_THRESHOLDS,
) -> DataFrame:
    """Build one nested record of holdout metrics per score table group in a single aggregation."""
    confusion_entries = (
        f"{literal(str(threshold))}, {confusion_entry(threshold, score='score', pos='pos', neg='neg')}"
        for threshold in thresholds
    )
    return score_table.groupBy(*keys).agg(
        *named_columns(
            n=ranking.N_ROWS,
            default_rate=ranking.DEFAULT_RATE,
            roc_auc=ranking.ROC_AUC,
            avg_precision=ranking.AVERAGE_PRECISION,
            brier=ranking.BRIER,
            confusion_at_thresholds=f"map({', '.join(confusion_entries)})",
        )
    )


def get_named_coefficients(
    model_terms_df: DataFrame, spec: FeatureSpec = LOAN_FEATURES
) -> DataFrame:
    """Return each saved model's coefficients and their absolute values, labelled by term name."""
    name_expr = f"IF({is_in('feature', spec.numeric)}, 'num__' || feature, 'cat__' || feature || '_' || code)"
    return model_terms_df.select(
        "model_name",
        *named_columns(feature=name_expr, coef="coef", abs_coef="abs(coef)"),
    )


def rank_coefficients(
    coefficients_df: DataFrame, keys: Sequence[str] = BY_RUN
) -> DataFrame:
    """Rank each model's coefficients by descending magnitude, then by name, starting at 1."""
    rank_cols = named_columns(rank_no=f"row_number() {over(keys, _MAGNITUDE_ORDER)}")
    return coefficients_df.select(*keys, *rank_cols, "feature", "coef", "abs_coef")


def top_coefficients(
    coefficients_df: DataFrame, keys: Sequence[str] = BY_RUN, n: int = TOP_COEFFICIENTS
) -> DataFrame:
    """Return each model's top `n` coefficients by magnitude."""
    return rank_coefficients(coefficients_df, keys).filter(f"rank_no <= {int(n)}")

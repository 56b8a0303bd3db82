"""Compare saved models on the same labelled loans and select one for promotion."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lendspark.errors import MissingModelError
from lendspark.functions.sql import named_columns
from lendspark.model import RiskModel
from lendspark.operators import ranking
from lendspark.operators.ordering import bound_row_count
from lendspark.operators.scoring import score_with_models
from lendspark.runtime import create_local_dataframe

_METRIC_EXPRS = {
    "n_loans": ranking.N_ROWS,
    "n_defaults": "sum(pos)",
    "roc_auc": ranking.ROC_AUC,
    "avg_precision": ranking.AVERAGE_PRECISION,
    "brier": ranking.BRIER,
}
_EMPTY_METRICS = (0, 0, None, None, None)
_SCHEMA = """model_name string, n_loans bigint, n_defaults bigint,
    roc_auc double, avg_precision double, brier double, is_promoted boolean"""


def rank_models(
    loans_df: DataFrame, models: Mapping[str, RiskModel], incumbent: str
) -> DataFrame:
    """Evaluate all models in one scan of the loans and flag the one with the highest ROC-AUC as `is_promoted`.

    On a tie, or if the loans contain only one class, prefer the `incumbent`, then the name that sorts first.
    """
    if not models:
        raise MissingModelError("there is no saved model to promote")
    model_no_expr = f"explode(sequence(0, {len(models) - 1}))"
    scored_df = score_with_models(
        loans_df,
        list(models.values()),
        ["is_default"],
        model_no_expr,
        pd_default="model_no",
    )
    score_table = ranking.build_score_table(
        scored_df, ["model_no"], "is_default", bound_row_count(loans_df)
    )
    metrics = {
        model_no: values
        for model_no, *values in score_table.groupBy("model_no")
        .agg(*named_columns(**_METRIC_EXPRS))
        .collect()
    }
    rows = [
        (name, *metrics.get(model_no, _EMPTY_METRICS))
        for model_no, name in enumerate(models)
    ]
    *_, promoted_name = min(
        (-(auc or 0), name != incumbent, name) for name, _, _, auc, *_ in rows
    )
    return create_local_dataframe(
        loans_df.sparkSession,
        [(*row, row[0] == promoted_name) for row in rows],
        _SCHEMA,
    )

"""Add labels, scores and decisions. These transformations are row-wise, so they also support streaming."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from lendspark.functions.credit import (
    DEFAULT_THRESHOLD,
    STANDARD_BAND,
    ReviewBand,
    is_default,
    predicts_default,
)
from lendspark.functions.numbers import logistic
from lendspark.functions.sql import columns, literal, named_columns, position_in, total
from lendspark.model import RiskModel
from lendspark.operators.projections import (
    finite_double_exprs,
    select_with_optimizer_barrier,
    nullify_non_finite,
)


def with_label(loans_df: DataFrame) -> DataFrame:
    """Add the `is_default` label, derived from `target_raw`."""
    return loans_df.withColumns(columns({"is_default": is_default()}))


def with_pd(rows: DataFrame, model: RiskModel) -> DataFrame:
    """Add `pd_default`, the model's probability of default. NaN and infinite feature values become null."""
    return nullify_non_finite(rows, model.spec.numeric).withColumns(
        columns({"pd_default": model.pd()})
    )


def with_prediction(
    scored_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `predicted_default`, which is 1 where `pd_default` is at or above the threshold."""
    return scored_df.withColumns(
        columns({"predicted_default": predicts_default(threshold=threshold)})
    )


def with_decision(scored_df: DataFrame, band: ReviewBand = STANDARD_BAND) -> DataFrame:
    """Add the `decision` column, derived from `pd_default`."""
    return scored_df.withColumns(columns({"decision": band.decision()}))


def score_with_models(
    rows: DataFrame,
    models: Sequence[RiskModel],
    keep_cols: Sequence[str],
    model_no_expr: str,
    **index_exprs: str,
) -> DataFrame:
    """Score rows with multiple models, returning `keep_cols`, `model_no` and one PD column per `index_exprs` entry.

    `model_no_expr` is a SQL expression over `keep_cols`, or a generator. Each index expression selects a model from
    `models` and is usually 'model_no'. Codes are looked up once per row and model parameters are embedded as
    array literals, so the generated code does not grow with the number of models.
    """
    spec = models[0].spec
    codes = {
        f: sorted({code for model in models for code in model.code_contributions(f)})
        for f in spec.categorical
    }
    level_exprs = {
        f: f"coalesce({position_in(f, levels)}, {len(levels) + 1})"
        for f, levels in codes.items()
    }
    encoded_df = select_with_optimizer_barrier(
        rows, *keep_cols, **finite_double_exprs(rows, spec.numeric), **level_exprs
    )
    pd_exprs = {
        name: _selected_model_pd_expr(models, codes, index_expr)
        for name, index_expr in index_exprs.items()
    }
    return encoded_df.select("*", *named_columns(model_no=model_no_expr)).select(
        *keep_cols, "model_no", *named_columns(**pd_exprs)
    )


def _selected_model_pd_expr(
    models: Sequence[RiskModel], codes: dict[str, list[str]], index_expr: str
) -> str:
    def model_param_expr(values: Iterable) -> str:
        return f"get({literal(list(values))}, {index_expr})"

    def get_level_contributions(model: RiskModel, feature: str) -> list[float]:
        known_contributions = model.code_contributions(feature)
        unseen_contribution = model.contribution_at(feature, 0.0)
        level_contributions = [
            known_contributions.get(code, unseen_contribution)
            for code in codes[feature]
        ]
        return [
            unseen_contribution,
            *level_contributions,
            model.contribution_if_missing(feature),
        ]

    logit_terms = [model_param_expr(model.intercept for model in models)]
    for feature in models[0].spec.numeric:
        offset_expr = model_param_expr(
            model.contribution_at(feature, 0.0) for model in models
        )
        linear_expr = f"{offset_expr} + {feature} * {model_param_expr(model.slope(feature) for model in models)}"
        logit_terms.append(
            f"coalesce({linear_expr}, {model_param_expr(model.contribution_if_missing(feature) for model in models)})"
        )
    logit_terms += [
        f"get({model_param_expr(get_level_contributions(model, feature) for model in models)}, {feature})"
        for feature in codes
    ]
    return logistic(total(logit_terms))

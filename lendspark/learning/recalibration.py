"""Calibrate class-balanced scores to probabilities of default (PD)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.numbers import logistic
from lendspark.functions.sql import literal, named_columns
from lendspark.learning.encoding import MatrixLayout
from lendspark.learning.per_group import GroupModel, fit_groups
from lendspark.model import Penalty, RiskModel, Term
from lendspark.operators.joins import join_null_safe, lookup_join
from lendspark.operators.ranking import order_scores
from lendspark.runtime import materialize

# Scores are clamped to this range so that their log-odds are finite.
SCORE_LIMITS = (0.000001, 0.999999)

# At this tolerance, slope and shift are within 1e-7 of the minimiser.
_PLATT_MODEL = GroupModel(
    MatrixLayout([Term("log_odds", None, fill_value=0.0)]),
    Penalty(c_value=1.0),
    tolerance=1e-18,
)

# At this tolerance, a group's mean PD is within 1e-11 of its default rate.
_INTERCEPT_ONLY_MODEL = GroupModel(MatrixLayout(), penalty=None, tolerance=1e-22)

_STEP_SCHEMA = (
    "step_no bigint, min_score double, max_score double, n bigint, n_defaults bigint"
)
_FEW_STEPS = 100


class IsotonicStep(NamedTuple):
    """A score interval that maps to a single calibrated PD."""

    min_score: float
    max_score: float
    n: int
    n_defaults: int


def fit_platt_scaling(predictions_df: DataFrame, key: str = "run_name") -> DataFrame:
    """Fit Platt scaling per group. Return the log-odds slope and shift, and the Brier score before and after."""
    low, high = map(literal, SCORE_LIMITS)
    clamped = f"least(greatest(pd_default, {low}), {high})"
    scores_df = predictions_df.select(
        key,
        "pd_default",
        *named_columns(
            is_default="y_true", log_odds=f"ln({clamped} / (1 - {clamped}))"
        ),
    )
    fits_df = fit_groups(scores_df.drop("pd_default"), key, _PLATT_MODEL)
    calibration_df = materialize(
        fits_df.selectExpr(key, "coefs[1] AS slope", "coefs[0] AS shift", "objective")
    )
    return (
        lookup_join(scores_df, calibration_df, [key])
        .groupBy(key)
        .agg(
            *named_columns(
                n="count(*)",
                slope="first(slope)",
                shift="first(shift)",
                objective="first(objective)",
                brier_before="avg(pow(pd_default - is_default, 2))",
                brier_after=f"avg(pow({logistic('slope * log_odds + shift')} - is_default, 2))",
            )
        )
    )


def fit_intercept_shifts(
    loans_df: DataFrame, model: RiskModel, key: str = "branch_id"
) -> DataFrame:
    """Fit the log-odds shift that matches each group's mean PD to its default rate; null for single-class groups.

    Matching the two is the optimality condition of an unpenalised, intercept-only logistic regression.
    """
    offsets_df = loans_df.select(
        key, "is_default", *named_columns(offset=model.log_odds())
    )
    stats_df = offsets_df.groupBy(key).agg(
        *named_columns(
            n_loans="count(*)",
            default_rate="avg(is_default)",
            mean_pd=f"avg({logistic('`offset`')})",
        )
    )
    shifts_df = fit_groups(offsets_df, key, _INTERCEPT_ONLY_MODEL).selectExpr(
        key, "coefs[0] AS shift"
    )
    return join_null_safe(stats_df, shifts_df, [key], "left")


def fit_isotonic_regression(
    predictions_df: DataFrame, key: str = "run_name"
) -> DataFrame:
    """Fit a non-decreasing mapping from score to default rate per group, and return it as numbered steps.

    Scores pooled within a slice of a group are also pooled in the full group, so slices are pooled independently
    and only their steps are merged. n rows produce at most about n ** (2 / 3) steps, and typically n ** (1 / 3).
    """
    ordered_scores = order_scores(predictions_df, [key])
    fields = {
        "min_score": "score",
        "max_score": "score",
        "n": "pos + neg",
        "n_defaults": "pos",
    }
    steps_df = ordered_scores.fold(fields, _pool_batches, _pool_batches, _STEP_SCHEMA)
    return steps_df.selectExpr(
        key,
        "int(step_no) AS step_no",
        "min_score",
        "max_score",
        "n",
        "n_defaults / n AS calibrated_pd",
    )


def pool_adjacent_violators(steps: Iterable[IsotonicStep]) -> list[IsotonicStep]:
    """Pool adjacent steps until default rates strictly increase. Rates are compared by integer cross-multiplication."""
    pooled: list[IsotonicStep] = []
    for min_score, max_score, n, n_defaults in steps:
        while pooled and pooled[-1].n_defaults * n >= n_defaults * pooled[-1].n:
            previous = pooled.pop()
            min_score = previous.min_score
            n = previous.n + n
            n_defaults = previous.n_defaults + n_defaults
        pooled.append(IsotonicStep(min_score, max_score, n, n_defaults))
    return pooled


def _pool_batches(batches: Iterator[pa.RecordBatch]) -> dict[str, list]:
    steps = pool_adjacent_violators(
        step for batch in batches for step in _pool_vectorized(batch)
    )
    return {
        "step_no": list(range(1, len(steps) + 1)),
        **dict(zip(IsotonicStep._fields, zip(*steps))),
    }


def _pool_vectorized(batch: pa.RecordBatch) -> Iterator[IsotonicStep]:
    """Pre-pool a large batch with NumPy, merging steps where the floating-point rate decreases or stays at 0 or 1."""
    min_scores, max_scores, n, n_defaults = (
        batch[name].to_numpy() for name in IsotonicStep._fields
    )
    while len(n) > _FEW_STEPS:
        left_rates = n_defaults[:-1] / n[:-1]
        right_rates = n_defaults[1:] / n[1:]
        should_pool = (
            (left_rates > right_rates) | (left_rates == 1) | (right_rates == 0)
        )
        if should_pool.mean() < 0.1:
            break
        starts = np.flatnonzero(np.append(True, ~should_pool))
        min_scores = min_scores[starts]
        max_scores = np.maximum.reduceat(max_scores, starts)
        n = np.add.reduceat(n, starts)
        n_defaults = np.add.reduceat(n_defaults, starts)
    return map(
        IsotonicStep,
        min_scores.tolist(),
        max_scores.tolist(),
        n.tolist(),
        n_defaults.tolist(),
    )

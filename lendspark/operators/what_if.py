"""PD sensitivity analysis: vary one numeric feature while holding the others fixed.

The model is additive in log-odds. Each row is therefore scored once without the varied feature, and a grid
point costs one addition and one logistic evaluation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from lendspark.errors import EmptyFeatureError
from lendspark.functions.credit import STANDARD_BAND, ReviewBand
from lendspark.functions.numbers import logistic
from lendspark.functions.sql import array, literal, named_columns, total
from lendspark.model import RiskModel
from lendspark.operators.forms import ApplicationForm
from lendspark.operators.ordering import get_latest_per_key
from lendspark.operators.projections import finite_double_exprs
from lendspark.operators.underwriting import AMOUNT_STEP, SUBMISSION_ORDER
from lendspark.runtime import spread

# The features that can be varied, each with the step size that its grid values are rounded to.
GRID_STEPS = {"credit_amount": AMOUNT_STEP, "duration_months": 1, "age": 1}
GRID_POINTS = 25

Grids = Mapping[str, Sequence[int]]


def build_uniform_grid(
    low: float, high: float, step: int, n_points: int = GRID_POINTS
) -> list[int]:
    """Return evenly spaced values rounded half-to-even to multiples of `step`.

    Rounded values may repeat or fall outside the range.
    """
    spacing = (high - low) / (n_points - 1)
    return [round((point * spacing + low) / step) * step for point in range(n_points)]


def build_portfolio_grids(
    loans: DataFrame, steps: Mapping[str, int] = GRID_STEPS
) -> Grids:
    """Build a grid over each feature's range in the portfolio."""
    range_exprs = {
        feature: f"array(min({x}), max({x}))"
        for feature, x in finite_double_exprs(loans, steps).items()
    }
    return _build_grids(
        loans.agg(*named_columns(**range_exprs)).first().asDict(), steps
    )


def build_form_grids(
    form: ApplicationForm, steps: Mapping[str, int] = GRID_STEPS
) -> Grids:
    """Build the same grids as `build_portfolio_grids` from the ranges already stored in the form."""
    return _build_grids(
        {
            feature: (form.ranges[feature].minimum, form.ranges[feature].maximum)
            for feature in steps
        },
        steps,
    )


def compute_latest_submission_curves(
    imputed_applications: DataFrame, model: RiskModel, grids: Grids
) -> DataFrame:
    """Compute the PD of each session's latest submission at every grid point."""
    partial_log_odds = _compute_partial_log_odds(
        imputed_applications, model, grids, ["session_id", *SUBMISSION_ORDER]
    )
    latest = get_latest_per_key(partial_log_odds, ["session_id"], SUBMISSION_ORDER)
    return _score_grid_points(latest, model, grids).select(
        "submission_id", *_build_grid_point_columns(grids), "pd_default"
    )


def compute_partial_dependence(
    loans: DataFrame, model: RiskModel, grids: Grids, band: ReviewBand = STANDARD_BAND
) -> DataFrame:
    """Compute partial dependence: mean PD and approval and decline rates over all loans at every grid point."""
    scored = _score_grid_points(
        spread(_compute_partial_log_odds(loans, model, grids, [])), model, grids
    )
    agg_exprs = {
        "mean_pd": "avg(pd_default)",
        "approve_share": f"avg(int({band.approves()}))",
        "decline_share": f"avg(int({band.declines()}))",
    }
    return (
        scored.groupBy("curve_no", "point_no")
        .agg(*named_columns(**agg_exprs))
        .select(*_build_grid_point_columns(grids), *agg_exprs)
    )


def _build_grids(
    ranges: Mapping[str, Sequence[float | None]], steps: Mapping[str, int]
) -> Grids:
    for feature, (low, _) in ranges.items():
        if low is None:
            raise EmptyFeatureError(feature)
    return {
        feature: build_uniform_grid(*ranges[feature], step)
        for feature, step in steps.items()
    }


def _compute_partial_log_odds(
    df: DataFrame, model: RiskModel, grids: Grids, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` and `rests`, an array of the log-odds excluding each varied feature in turn."""
    contribution_exprs = {feature: model.contribution(feature) for feature in grids}
    contributions = df.select(
        *keep_cols,
        *named_columns(_fixed=model.log_odds(without=grids), **contribution_exprs),
    )
    log_odds_exprs = [
        total(["_fixed", *(other for other in grids if other != feature)])
        for feature in grids
    ]
    return contributions.select(*keep_cols, *named_columns(rests=array(log_odds_exprs)))


def _score_grid_points(
    partial_log_odds: DataFrame, model: RiskModel, grids: Grids
) -> DataFrame:
    grid_contributions = [
        [model.contribution_at(feature, value) for value in grid]
        for feature, grid in grids.items()
    ]
    # Use posexplode_outer: with a plain explode, Spark infers an empty-array filter and rescores every row to apply it.
    return (
        partial_log_odds.selectExpr("*", "posexplode_outer(rests) AS (curve_no, rest)")
        .selectExpr(
            "*",
            f"posexplode({literal(grid_contributions)}[curve_no]) AS (point_no, shift)",
        )
        .select("*", *named_columns(pd_default=logistic("rest + shift")))
    )


def _build_grid_point_columns(grids: Grids) -> list[Column]:
    values = [list(grid) for grid in grids.values()]
    return named_columns(
        feature=f"{literal(list(grids))}[curve_no]",
        point_no="point_no",
        grid_value=f"{literal(values)}[curve_no][point_no]",
    )

"""Reject inference by fuzzy augmentation.

A model trained only on booked loans has selection bias because it never sees declined applicants. Each declined
application is therefore added to the training data twice: as a default, weighted by its inferred probability of
default (PD), and as a good loan, weighted by 1 - PD.
"""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame

from lendspark.functions.credit import STANDARD_BAND, ReviewBand
from lendspark.functions.numbers import logistic
from lendspark.functions.sql import array, columns, literal, named_columns, struct
from lendspark.learning.training import SELECTED_PENALTY, Fit, fit_model
from lendspark.model import Penalty, RiskModel
from lendspark.operators.forms import ApplicationForm
from lendspark.operators.ordering import get_latest_per_key
from lendspark.operators.underwriting import SUBMISSION_ORDER, score_applications
from lendspark.runtime import run_concurrently, materialize
from lendspark.schema import LOAN_FEATURES, FeatureSpec

# Assumed ratio of the default odds of declined applicants to those of booked loans with the same features.
DECLINED_ODDS_FACTOR = 2.0


def get_declined_applicants(
    applications_df: DataFrame,
    form: ApplicationForm,
    model: RiskModel,
    band: ReviewBand = STANDARD_BAND,
) -> DataFrame:
    """Return the features, with missing values filled, of each session whose latest submission the model declines.

    Submissions are deduplicated by session, since each session is one applicant. Numeric features are clamped to
    the form's ranges so that data entry errors cannot distort the fit.
    """
    features = form.spec.features
    attempts_df = applications_df.select("session_id", *SUBMISSION_ORDER, *features)
    scored_df = score_applications(
        get_latest_per_key(attempts_df, ["session_id"], SUBMISSION_ORDER),
        form,
        model,
        band,
    )
    clamp_exprs = {
        feature: f"least(greatest({feature}, {literal(limits.minimum)}), {literal(limits.maximum)})"
        for feature, limits in form.ranges.items()
    }
    return (
        scored_df.filter(band.declines())
        .withColumns(columns(clamp_exprs))
        .select(*features)
    )


def with_inferred_outcomes(
    df: DataFrame, booked_fit: Fit, odds_factor: float
) -> DataFrame:
    """Expand each declined applicant into a default row and a non-default row, with weights that sum to 1.

    The booked model is class-balanced, so its log-odds are first adjusted by the portfolio's prior odds of default.
    """
    prior_odds = booked_fit.n_defaults / (booked_fit.n_rows - booked_fit.n_defaults)
    inferred_pd = logistic(
        f"{booked_fit.model.log_odds()} + {literal(math.log(prior_odds * odds_factor))}"
    )
    outcomes = array(
        [
            struct(is_default="1", weight="inferred"),
            struct(is_default="0", weight="1 - inferred"),
        ]
    )
    return df.select("*", *named_columns(inferred=inferred_pd)).selectExpr(
        *df.columns, f"inline({outcomes})"
    )


def fit_with_declined(
    loans_df: DataFrame,
    declined_df: DataFrame,
    spec: FeatureSpec = LOAN_FEATURES,
    penalty: Penalty = SELECTED_PENALTY,
    odds_factor: float = DECLINED_ODDS_FACTOR,
) -> tuple[Fit, Fit]:
    """Fit a model on booked loans, then refit the same design with declined applicants added. Return both fits."""
    fit, declined_df = run_concurrently(
        loans_df.sparkSession,
        partial(fit_model, loans_df, penalty, spec),
        partial(materialize, declined_df),
    )
    inferred_df = with_inferred_outcomes(declined_df, fit, odds_factor)
    observed_df = loans_df.selectExpr(*spec.features, "is_default", "1D AS weight")
    return fit, fit_model(
        observed_df.unionByName(inferred_df),
        penalty,
        design=fit.model.design,
        start=fit.model,
    )

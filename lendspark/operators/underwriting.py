"""Underwriting decisions for applications, and their explanations.

The feed may deliver a submission more than once, always as an exact duplicate. Where possible, operators score
first and deduplicate afterwards, so that only the narrow result is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.credit import STANDARD_BAND, ReviewBand
from lendspark.functions.numbers import logistic
from lendspark.functions.sql import array, literal, named_columns, struct, total
from lendspark.model import RiskModel
from lendspark.operators.forms import ApplicationForm
from lendspark.operators.ordering import OrderedRows, bound_row_count
from lendspark.operators.projections import select_with_optimizer_barrier
from lendspark.operators.scoring import with_decision

# Sort keys for submissions within a session, and the step size for offered amounts.
SUBMISSION_ORDER = ("submitted_at", "submission_id")
AMOUNT_STEP = 50

_EXCESS_TOLERANCE = 1e-9


def deduplicate_submissions(
    applications: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per submission, with `submission_id` and `keep_cols`."""
    return applications.select("submission_id", *keep_cols).distinct()


def score_applications(
    applications: DataFrame,
    form: ApplicationForm,
    model: RiskModel,
    band: ReviewBand = STANDARD_BAND,
) -> DataFrame:
    """Impute missing values in a batch or streaming DataFrame, then add `pd_default` and `decision`."""
    return _score_and_decide(form.complete(applications), model, band)


def underwrite(
    applications: DataFrame,
    form: ApplicationForm,
    model: RiskModel,
    band: ReviewBand = STANDARD_BAND,
) -> DataFrame:
    """Return one decision per submission. Invalid submissions are flagged but still scored on the submitted values."""
    submissions = applications.select(
        "submission_id", "session_id", *form.spec.features
    )
    decisions = _score_and_decide(
        select_with_optimizer_barrier(
            form.complete(form.with_violations(submissions)), "*"
        ),
        model,
        band,
    )
    return deduplicate_submissions(
        decisions, ["session_id", "n_filled", "violations", "pd_default", "decision"]
    )


def compute_mean_contributions(loans: DataFrame, model: RiskModel) -> dict[str, float]:
    """Return each feature's mean log-odds contribution across the loans."""
    mean_exprs = {
        feature: f"avg({model.contribution(feature)})"
        for feature in model.spec.features
    }
    return loans.agg(*named_columns(**mean_exprs)).first().asDict()


def get_adverse_action_reasons(
    imputed_applications: DataFrame,
    model: RiskModel,
    baseline: dict[str, float],
    band: ReviewBand = STANDARD_BAND,
    n_reasons: int = 3,
) -> DataFrame:
    """For each unapproved submission, return the features that raise its log-odds most above the `baseline`."""
    features = model.spec.features
    contributions = imputed_applications.select(
        "submission_id", *named_columns(**{f: model.contribution(f) for f in features})
    )
    pd_expr = logistic(total([literal(model.intercept), *features]))
    # Sorting ascending by negated excess puts the largest excess first and breaks ties by feature name.
    candidates = array(
        struct(relief=f"{literal(baseline[f])} - {f}", feature=literal(f))
        for f in features
    )
    reasons = f"IF({band.approves(pd_expr)}, NULL, slice(sort_array({candidates}), 1, {int(n_reasons)}))"
    return (
        contributions.selectExpr(
            "submission_id", f"posexplode({reasons}) AS (position, reason)"
        )
        .select(
            "submission_id",
            *named_columns(
                reason_no="position + 1",
                feature="reason.feature",
                excess="-reason.relief",
            ),
        )
        .filter(f"excess > {literal(_EXCESS_TOLERANCE)}")
        .distinct()
    )


def find_best_counteroffers(
    applications: DataFrame,
    form: ApplicationForm,
    model: RiskModel,
    band: ReviewBand = STANDARD_BAND,
) -> DataFrame:
    """For each unapproved submission, find the largest approvable amount below the request, within the form's range.

    PD is monotonic in the amount, so the best offer is either the largest allowed amount or adjacent to the
    break-even amount. Only those candidates are scored, however wide the range is.
    """
    amount_range = form.ranges["credit_amount"]
    min_steps = math.ceil(amount_range.minimum / AMOUNT_STEP)
    max_steps = math.floor(amount_range.maximum / AMOUNT_STEP)
    slope = model.slope("credit_amount")
    contribution_at_zero = model.contribution_at("credit_amount", 0.0)

    def build_pd_expr(amount: str) -> str:
        return logistic(
            f"rest + {literal(contribution_at_zero)} + {literal(slope)} * {amount}"
        )

    def build_steps_expr(amount: str) -> str:
        return f"ceil(least(greatest(({amount}) / {AMOUNT_STEP}, {min_steps - 1}D), {max_steps + 1}D))"

    scoring_cols = named_columns(
        requested_amount="credit_amount", rest=model.log_odds(without=["credit_amount"])
    )
    submissions = select_with_optimizer_barrier(
        form.complete(applications).select("submission_id", *scoring_cols), "*"
    ).distinct()
    unapproved = submissions.select(
        "*", *named_columns(pd_default=build_pd_expr("requested_amount"))
    ).filter(f"NOT {band.approves()}")

    max_offer_steps = f"({build_steps_expr('requested_amount')} - 1)"
    candidates = [max_offer_steps]
    if slope > 0 and 0 < band.low < 1:
        log_odds_cutoff = math.log(band.low / (1 - band.low))
        break_even_steps = build_steps_expr(
            f"({literal(log_odds_cutoff - contribution_at_zero)} - rest) / {literal(slope)}"
        )
        candidates += [
            f"least({max_offer_steps}, {break_even_steps} - {offset})"
            for offset in range(3)
        ]
    is_valid_offer = f"steps -> steps >= {min_steps} AND {band.approves(build_pd_expr(f'steps * {AMOUNT_STEP}'))}"
    offer_amount = (
        f"array_max(filter({array(candidates)}, {is_valid_offer})) * {AMOUNT_STEP}"
    )
    return unapproved.select("*", *named_columns(offer_amount=offer_amount)).select(
        "submission_id",
        "requested_amount",
        "pd_default",
        "offer_amount",
        *named_columns(offer_pd=build_pd_expr("offer_amount")),
    )


def find_decision_changes(
    applications: DataFrame,
    form: ApplicationForm,
    model: RiskModel,
    band: ReviewBand = STANDARD_BAND,
) -> DataFrame:
    """Return submissions whose decision differs from the previous one in the session, with the changed features."""
    features = form.spec.features
    decisions = score_applications(applications, form, model, band)
    submissions = deduplicate_submissions(
        decisions, ["session_id", "submitted_at", "decision", *features]
    )
    sessions = OrderedRows.of_result(
        submissions, ["session_id"], SUBMISSION_ORDER, bound_row_count(applications)
    )
    changed_features = ", ".join(
        f"IF({feature} = previous.{feature}, NULL, '{feature}')" for feature in features
    )
    return (
        sessions.with_previous(["submission_id", "decision", *features])
        .filter("decision <> previous.decision")
        .selectExpr(
            "submission_id",
            "session_id",
            "previous.submission_id AS previous_submission_id",
            "previous.decision AS previous_decision",
            "decision",
            f"concat_ws(',', {changed_features}) AS changed_features",
        )
    )


def _score_and_decide(
    imputed_applications: DataFrame, model: RiskModel, band: ReviewBand
) -> DataFrame:
    return with_decision(
        imputed_applications.select("*", *named_columns(pd_default=model.pd())), band
    )

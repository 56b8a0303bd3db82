"""Jobs for underwriting applications and explaining the decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.credit import STANDARD_BAND, ReviewBand
from lendspark.operators import underwriting, what_if
from lendspark.operators.drift import compute_portfolio_percentiles
from lendspark.operators.forms import build_form_table
from lendspark.operators.labels import with_title
from lendspark.operators.scoring import with_pd
from lendspark.plans import inputs
from lendspark.runtime import run_concurrently, create_local_dataframe, new_scratch_path
from lendspark.sources.files import resolve_output_path, write_table
from lendspark.sources.models import load_model
from lendspark.sources.tables import read_optional_table, table_path


def underwrite_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
    form_dir: str | None = None,
) -> DataFrame:
    """Impute, validate and score every submitted application, and write the resulting decisions.

    Missing fields are filled with the form's defaults. An application that violates the form's constraints is still
    scored as submitted, and `violations` lists the invalid features.

    Overwrites and returns `decisions`: one row per submission, with redeliveries deduplicated.
    """
    band = ReviewBand(review_from, decline_from)
    form, model = inputs.load_form_and_model(spark, data_dir, model_dir, form_dir)
    decisions = underwriting.underwrite(
        inputs.load_applications(spark, data_dir), form, model, band
    )
    return write_table(decisions, resolve_output_path(spark, output_dir, "decisions"))


def publish_application_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the form's defaults and constraints, so that underwriting a small batch avoids a full portfolio scan.

    Overwrites and returns the `application_form` table in `output_dir`: the range and median of each numeric feature,
    and the count of each category. Jobs use it only when that folder is passed as `form_dir`. It is a static snapshot,
    so republish it to pick up portfolio changes.
    """
    folder = table_path(
        output_dir or new_scratch_path(spark, "form"), "application_form"
    )
    return write_table(build_form_table(inputs.load_loans(spark, data_dir)), folder)


def complete_applications(
    spark: SparkSession, data_dir: str, form_dir: str | None = None
) -> DataFrame:
    """Impute missing application fields with the portfolio's median (numeric) or mode (categorical).

    NaN and infinity are treated as missing; all other values are kept, even if invalid. Returns one row per submission
    with the 20 features and `n_filled`.
    """
    form = inputs.load_application_form(spark, data_dir, form_dir)
    return form.complete(
        underwriting.deduplicate_submissions(
            inputs.load_applications(spark, data_dir), form.spec.features
        )
    )


def validate_applications(
    spark: SparkSession, data_dir: str, form_dir: str | None = None
) -> DataFrame:
    """List every submitted value that falls outside the portfolio's numeric ranges or known categories.

    Returns one row per submission and invalid feature. `problem` is 'below_range' or 'above_range', with the
    value and the violated `bound`, or 'unknown_code', with the category code.
    """
    form = inputs.load_application_form(spark, data_dir, form_dir)
    return form.list_violations(
        inputs.load_applications(spark, data_dir), ["submission_id"]
    ).distinct()


def what_if_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the what-if grid values for amount, duration and age, with their display titles.

    Returns 25 evenly spaced points per feature across the portfolio's range, with amounts rounded to multiples of 50.
    """
    grids = what_if.build_portfolio_grids(inputs.load_loans(spark, data_dir))
    points = [
        (feature, *point)
        for feature, grid in grids.items()
        for point in enumerate(grid)
    ]
    grid_df = create_local_dataframe(
        spark, points, "feature string, point_no int, grid_value bigint"
    )
    titled_df = with_title(
        grid_df, read_optional_table(spark, data_dir, "feature_titles")
    )
    return titled_df.select("feature", "title", "point_no", "grid_value")


def what_if_curves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    form_dir: str | None = None,
) -> DataFrame:
    """Compute PD sensitivity to amount, duration and age for each session's latest application.

    Shows a loan officer which changes would alter a decision. Returns one row per session's latest submission and
    `what_if_grid` point, with the PD when that feature is set to the grid value and the others are held constant.
    """
    form, model = inputs.load_form_and_model(spark, data_dir, model_dir, form_dir)
    imputed_df = form.complete(inputs.load_applications(spark, data_dir))
    return what_if.compute_latest_submission_curves(
        imputed_df, model, what_if.build_form_grids(form)
    )


def decline_reasons(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
    form_dir: str | None = None,
) -> DataFrame:
    """Return up to three top adverse action reasons for each unapproved application.

    A reason is a feature that contributes more to the application's log-odds than to the average booked loan's;
    `excess` is the difference. Returns one row per submission and reason, with the largest excess ranked 1.
    """
    band = ReviewBand(review_from, decline_from)
    model = load_model(spark, model_dir or data_dir)
    form, baseline = run_concurrently(
        spark,
        lambda: inputs.load_application_form(spark, data_dir, form_dir),
        lambda: underwriting.compute_mean_contributions(
            inputs.load_loans(spark, data_dir), model
        ),
    )
    return underwriting.get_adverse_action_reasons(
        form.complete(inputs.load_applications(spark, data_dir)), model, baseline, band
    )


def counter_offers(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
    form_dir: str | None = None,
) -> DataFrame:
    """Find the highest reduced amount at which each unapproved application would be approved.

    Offers are multiples of 50 within the portfolio's range of amounts. Returns one row per unapproved submission;
    `offer_amount` and `offer_pd` are null if no amount qualifies.
    """
    band = ReviewBand(review_from, decline_from)
    form, model = inputs.load_form_and_model(spark, data_dir, model_dir, form_dir)
    return underwriting.find_best_counteroffers(
        inputs.load_applications(spark, data_dir), form, model, band
    )


def session_decision_changes(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
    form_dir: str | None = None,
) -> DataFrame:
    """Find the resubmissions that changed a session's decision, and the fields that were modified.

    Helps detect applicants or brokers who adjust values until they are approved. Returns one row per submission whose
    decision differs from that of the previous submission in the session.
    """
    band = ReviewBand(review_from, decline_from)
    form, model = inputs.load_form_and_model(spark, data_dir, model_dir, form_dir)
    return underwriting.find_decision_changes(
        inputs.load_applications(spark, data_dir), form, model, band
    )


def application_pd_percentiles(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    form_dir: str | None = None,
) -> DataFrame:
    """Compute each application's PD percentile rank in the portfolio, and the default rate of lower-risk loans.

    Returns one row per submission. `safer_share` and `safer_default_rate` describe the booked loans with a strictly
    lower PD.
    """
    form, model = inputs.load_form_and_model(spark, data_dir, model_dir, form_dir)
    scored_df = underwriting.score_applications(
        inputs.load_applications(spark, data_dir), form, model
    )
    return compute_portfolio_percentiles(
        scored_df, with_pd(inputs.load_loans(spark, data_dir), model)
    )

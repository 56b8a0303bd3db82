"""Scoring, filtering and segmentation jobs for the booked portfolio."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.credit import DEFAULT_THRESHOLD, STANDARD_BAND, ReviewBand
from lendspark.learning.grading import N_GRADES, with_grades
from lendspark.operators import portfolio, saved_filters
from lendspark.operators.labels import with_labels
from lendspark.operators.losses import simulate_loss_quantiles
from lendspark.operators.outcomes import compute_monthly_default_history
from lendspark.operators.sampling import DEFAULT_SEED
from lendspark.operators.scoring import with_decision, with_pd, with_prediction
from lendspark.operators.segment_search import find_risky_segments
from lendspark.plans import inputs
from lendspark.runtime import run_concurrently, new_scratch_path
from lendspark.schema import LOAN_FEATURES, SEGMENT_FEATURES
from lendspark.sources.files import join_path, write_table
from lendspark.sources.models import load_model
from lendspark.sources.tables import read_optional_table, read_table

# Default filters for the portfolio report.
REPORT_PURPOSES = ("PU1", "PU2", "PU3", "PU10")
REPORT_CHECKING_STATUSES = ("CK1", "CK2")


def score_portfolio(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
) -> DataFrame:
    """Score every booked loan with the current model, or with the one saved in `model_dir`.

    Returns one row per loan with its label, PD, predicted class and decision. Raises an error if the model is missing.
    """
    band = ReviewBand(review_from, decline_from)
    decisions = with_decision(
        with_prediction(
            inputs.load_scored_loans(spark, data_dir, model_dir), threshold
        ),
        band,
    )
    return decisions.select(
        "loan_id", "is_default", "pd_default", "predicted_default", "decision"
    )


def portfolio_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    purpose: Sequence[str] = REPORT_PURPOSES,
    housing: Sequence[str] = (),
    employment_since: Sequence[str] = (),
    checking_status: Sequence[str] = REPORT_CHECKING_STATUSES,
) -> DataFrame:
    """Write a report on the filtered loans: KPIs, segments, histograms and a preview.

    An empty list of codes disables that feature's filter. Overwrites `preview` and `sections`, and returns the latter:
    count, default rate and mean PD overall, per code of each filter feature, and per non-empty bin of PD and of amount
    (30 equal-width bins each). The stored table also has each feature's `title` and each code's `display_text`.
    """
    report_dir = output_dir or new_scratch_path(spark, "report")
    filters = dict(
        zip(
            SEGMENT_FEATURES,
            (purpose, housing, employment_since, checking_status),
            strict=True,
        )
    )
    filtered_loans = portfolio.filter_loans(inputs.load_loans(spark, data_dir), filters)
    model = load_model(spark, model_dir or data_dir)

    def write_sections() -> DataFrame:
        renames = {"section_name": "feature", "item": "code"}
        metrics = portfolio.build_report_sections(
            with_pd(filtered_loans, model)
        ).withColumnsRenamed(renames)
        labelled = _with_display_labels(spark, data_dir, metrics).withColumnsRenamed(
            {new: old for old, new in renames.items()}
        )
        return write_table(labelled, join_path(report_dir, "sections"))

    sections, _ = run_concurrently(
        spark,
        write_sections,
        lambda: write_table(
            with_pd(portfolio.preview_loans(filtered_loans), model),
            join_path(report_dir, "preview"),
        ),
    )
    return sections.drop("title", "display_text")


def portfolio_preview(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    purpose: Sequence[str] = REPORT_PURPOSES,
    housing: Sequence[str] = (),
    employment_since: Sequence[str] = (),
    checking_status: Sequence[str] = REPORT_CHECKING_STATUSES,
    n_rows: int = portfolio.PREVIEW_ROWS,
) -> DataFrame:
    """Preview the filtered, scored loans to check the filters before running a report.

    Returns the `n_rows` matching loans with the lowest IDs, with all their columns and their PD.
    """
    filters = dict(
        zip(
            SEGMENT_FEATURES,
            (purpose, housing, employment_since, checking_status),
            strict=True,
        )
    )
    filtered_loans = portfolio.filter_loans(inputs.load_loans(spark, data_dir), filters)
    return with_pd(
        portfolio.preview_loans(filtered_loans, n_rows),
        load_model(spark, model_dir or data_dir),
    )


def default_rate_by_segment(
    spark: SparkSession,
    data_dir: str,
    purpose: Sequence[str] = (),
    housing: Sequence[str] = (),
    employment_since: Sequence[str] = (),
    checking_status: Sequence[str] = (),
    labelled: bool = False,
) -> DataFrame:
    """Rank the codes of each filter feature by observed default rate, over the full or filtered portfolio.

    Returns one row per feature and code, with the highest rate ranked 1. Includes the title and display text if
    `labelled` is true. Loans with a null code form their own segment.
    """
    filters = dict(
        zip(
            SEGMENT_FEATURES,
            (purpose, housing, employment_since, checking_status),
            strict=True,
        )
    )
    rates = portfolio.compute_segment_default_rates(
        portfolio.filter_loans(inputs.load_loans(spark, data_dir), filters)
    )
    return _with_display_labels(spark, data_dir, rates) if labelled else rates


def saved_filter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the segments within each saved filter by observed default rate, and add titles and display text.

    Returns one row per filter, feature and code among the matching loans. For ad hoc filters, use
    `default_rate_by_segment`.
    """
    rates = saved_filters.compute_segment_rates_per_filter(
        inputs.load_loans(spark, data_dir), read_table(spark, data_dir, "saved_filters")
    )
    return _with_display_labels(spark, data_dir, rates)


def discover_risky_segments(
    spark: SparkSession, data_dir: str, min_share: float = 0.01, min_lift: float = 2.0
) -> DataFrame:
    """Search all code combinations for minimal high-risk segments that meet the support and lift thresholds.

    A segment needs at least `min_share` of all loans and `min_lift` times the portfolio default rate. Returns one row
    per qualifying segment with its `conditions`, unless a proper subset of them also qualifies. Segments may overlap.
    """
    return find_risky_segments(
        inputs.load_loans(spark, data_dir),
        LOAN_FEATURES.categorical,
        min_share,
        min_lift,
    )


def portfolio_loss_quantiles(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    correlation: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate loss quantiles for each branch and the whole portfolio under correlated defaults.

    Assumes 100% loss given default. Returns one row per branch and one for the portfolio, with the exact
    expected loss and the simulated median, 95th and 99th percentile of the loss.
    """
    return simulate_loss_quantiles(
        inputs.load_scored_loans(spark, data_dir, model_dir), correlation, seed
    )


def segment_cube(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Precompute metrics and amounts at risk for all combinations of the filter features, with subtotals.

    Dashboards can serve any drill-down from the cube without scanning loans. In subtotal rows, rolled-up features are
    null and flagged in the `rolled_up` bitmask: 8 for purpose, 4 for housing, 2 for employment, 1 for checking status.
    `amount_at_risk` is the sum of PD times amount.
    """
    return portfolio.build_segment_cube(
        inputs.load_scored_loans(spark, data_dir, model_dir)
    )


def saved_filter_kpis(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the loan count, observed default rate and mean PD for each saved filter.

    Evaluates all filters in a single pass over the loans. Returns one row per filter, even if it matches no loans.
    """
    filters = read_table(spark, data_dir, "saved_filters")
    return saved_filters.compute_kpis_per_filter(
        inputs.load_scored_loans(spark, data_dir, model_dir), filters
    )


def saved_filter_histograms(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute histograms of PD and credit amount for each saved filter.

    Returns 30 equal-width bins per filter and `measure` over the range of the matching loans, including empty bins,
    or a single bin if all values are equal.
    """
    filters = read_table(spark, data_dir, "saved_filters")
    return saved_filters.compute_histograms_per_filter(
        inputs.load_scored_loans(spark, data_dir, model_dir), filters
    )


def saved_filter_previews(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Preview the scored loans matching each saved filter.

    Returns up to 50 rows per filter, ordered by loan ID, with the raw features, the label and the PD.
    """
    loans = inputs.load_loans(spark, data_dir).select(
        "loan_id", *LOAN_FEATURES.features, "is_default"
    )
    filters = read_table(spark, data_dir, "saved_filters")
    previews, model = run_concurrently(
        spark,
        lambda: saved_filters.preview_loans_per_filter(loans, filters),
        lambda: load_model(spark, model_dir or data_dir),
    )
    return with_pd(previews, model)


def riskiest_loans_per_branch(
    spark: SparkSession,
    data_dir: str,
    length: int = portfolio.WATCH_LIST_LENGTH,
    model_dir: str | None = None,
) -> DataFrame:
    """Build a watch list of the highest-risk non-defaulted loans for each branch.

    Returns up to `length` rows per branch, with the highest PD ranked 1 and ties broken by loan ID.
    """
    return portfolio.build_watch_lists(
        inputs.load_scored_loans(spark, data_dir, model_dir), length
    )


def branch_risk_ranking(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the branches by amount at risk, and compute the model's ROC-AUC for each.

    Returns one row per branch. `amount_at_risk` is the sum of PD times amount; `roc_auc` is null for a branch with
    only one class.
    """
    return portfolio.rank_branches(inputs.load_scored_loans(spark, data_dir, model_dir))


def risk_grades(
    spark: SparkSession,
    data_dir: str,
    n_grades: int = N_GRADES,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit risk grades by clustering loans on PD, and assign a grade to each loan.

    The `n_grades` grades are PD ranges whose squared error is within 2% of the optimum. Returns one row per
    loan with its `grade` (1 is the lowest risk) and that grade's mean PD.
    """
    return with_grades(
        inputs.load_scored_loans(spark, data_dir, model_dir).select(
            "loan_id", "pd_default"
        ),
        n_grades,
    )


def default_rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the portfolio's point-in-time default rate at each month end.

    Use this to reconcile differences with earlier reports. Returns one row per month in which outcome reports were
    received, with the defaults known by then and the loans that defaulted or cured in that month.
    """
    return compute_monthly_default_history(
        inputs.load_loans(spark, data_dir),
        read_table(spark, data_dir, "outcome_reports"),
    )


def _with_display_labels(
    spark: SparkSession, data_dir: str, codes: DataFrame
) -> DataFrame:
    lookup_tables = (
        read_optional_table(spark, data_dir, table)
        for table in ("code_labels", "feature_titles")
    )
    return with_labels(codes, *lookup_tables)

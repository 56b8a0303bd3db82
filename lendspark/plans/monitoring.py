"""Model monitoring jobs: portfolio impact, and application drift relative to the portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.errors import MissingModelError
from lendspark.functions.credit import STANDARD_BAND, ReviewBand
from lendspark.learning.recalibration import fit_intercept_shifts
from lendspark.operators import audit, drift, what_if
from lendspark.operators.portfolio import summarize_vintages
from lendspark.operators.scoring import with_pd
from lendspark.operators.sketches import estimate_branch_profile
from lendspark.operators.underwriting import score_applications
from lendspark.plans import inputs
from lendspark.runtime import run_concurrently
from lendspark.sources.models import CHAMPION, load_model, load_models
from lendspark.sources.tables import read_table


def fairness_audit(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
) -> DataFrame:
    """Compare approval and error rates across household, permit and age groups.

    Returns one row per feature and group. `impact_ratio` is the group's approval rate relative to the feature's
    largest group; the error rates measure declined non-defaults and approved defaults.
    """
    band = ReviewBand(review_from, decline_from)
    return audit.compute_group_fairness(
        inputs.load_scored_loans(spark, data_dir, model_dir), band
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
) -> DataFrame:
    """Measure how omitting each feature affects ranking performance and decisions.

    Rescores every loan with one feature treated as missing, without refitting. Returns one row per feature.
    """
    band = ReviewBand(review_from, decline_from)
    return audit.ablate_features(
        inputs.load_loans(spark, data_dir),
        load_model(spark, model_dir or data_dir),
        band,
    )


def partial_dependence(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
) -> DataFrame:
    """Compute partial dependence over the portfolio: mean PD and decision rates along each feature grid.

    Returns one row per point of `what_if_grid`, computed with the feature set to that value for every loan.
    """
    band = ReviewBand(review_from, decline_from)
    loans = inputs.load_loans(spark, data_dir)
    model, grids = run_concurrently(
        spark,
        lambda: load_model(spark, model_dir or data_dir),
        lambda: what_if.build_portfolio_grids(loans),
    )
    return what_if.compute_partial_dependence(loans, model, grids, band)


def band_sweep(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the portfolio's decision distribution and default rates for every candidate review band.

    Use this to compare review workload against approved defaults before changing the band. Returns one row per
    pair of whole-percent thresholds, 5,151 in total.
    """
    return audit.sweep_bands(inputs.load_scored_loans(spark, data_dir, model_dir))


def champion_challenger_swaps(
    spark: SparkSession,
    data_dir: str,
    challenger_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
) -> DataFrame:
    """Run a swap-set analysis of decisions and outcomes between the champion and each other saved model.

    If `challenger_dir` is given, such as a new training run's model directory, its models are the challengers instead.
    Returns one row per challenger, champion decision and challenger decision.
    """
    band = ReviewBand(review_from, decline_from)
    challengers = load_models(spark, data_dir)
    if CHAMPION not in challengers:
        raise MissingModelError(f"no model {CHAMPION!r} in {data_dir}")
    champion = challengers.pop(CHAMPION)
    if challenger_dir:
        challengers = load_models(spark, challenger_dir)
    return audit.count_decision_swaps(
        inputs.load_loans(spark, data_dir), champion, challengers, band
    )


def vintage_backtest(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compare observed and predicted default rates by origination month.

    Returns one row per month, with Brier score and ROC-AUC. `trailing_default_rate` uses a rolling window of that
    month and the previous two.
    """
    return summarize_vintages(inputs.load_scored_loans(spark, data_dir, model_dir))


def branch_pd_offsets(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit a log-odds offset per branch that calibrates its mean PD to its observed default rate.

    Returns one row per branch. A negative `shift` means that the model overestimates the branch's risk; it is null
    for a branch with only one class.
    """
    return fit_intercept_shifts(
        inputs.load_loans(spark, data_dir), load_model(spark, model_dir or data_dir)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in application features against the portfolio baseline.

    Returns one row per submission month and feature, with the missing value rate and the population stability
    index, `psi`. As a rule of thumb, a PSI above 0.25 calls for retraining.
    """
    return drift.compute_population_stability(
        inputs.load_applications(spark, data_dir), inputs.load_loans(spark, data_dir)
    )


def score_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure weekly drift in application PDs against the portfolio baseline.

    Returns one row per submission week, starting on Monday. `ks_distance` is the Kolmogorov-Smirnov statistic
    between the two PD distributions.
    """
    form, model = inputs.load_form_and_model(spark, data_dir, model_dir)
    scored_applications = score_applications(
        inputs.load_applications(spark, data_dir), form, model
    )
    return drift.compute_weekly_score_drift(
        scored_applications, with_pd(inputs.load_loans(spark, data_dir), model)
    )


def model_input_coverage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count the application values that each saved model has to impute, ignore or extrapolate from.

    A value is out of distribution if it is a code with no model term, or a number more than 4 * `spread` from the
    term's `center`. Returns one row per model and feature.
    """
    terms = read_table(spark, model_dir or data_dir, "model_terms")
    return drift.compute_input_coverage(
        inputs.load_applications(spark, data_dir), terms
    )


def approx_branch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each branch's applications with low-cost estimates of distinct sessions and requested amount quantiles.

    Returns one row per branch. The session count, median and 95th percentile are approximate; other metrics are exact.
    """
    return estimate_branch_profile(inputs.load_applications(spark, data_dir))

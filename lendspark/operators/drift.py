"""Feature and score drift of applications relative to the booked portfolio and the models' training data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.dates import month_start, week_of
from lendspark.functions.numbers import finite_or_null, safe_divide
from lendspark.functions.sql import array, count_below, literal, named_columns, struct
from lendspark.operators.joins import join_null_safe, lookup_join
from lendspark.operators.ordering import (
    OrderedRows,
    bound_row_count,
    with_group_aggregates,
)
from lendspark.operators.profiling import (
    aggregate_by_feature,
    interpolated_quantile_expr,
    compute_quantile_edges,
)
from lendspark.operators.projections import nullify_non_finite
from lendspark.operators.underwriting import deduplicate_submissions
from lendspark.runtime import run_concurrently, materialize, materialize_columnar
from lendspark.schema import LOAN_FEATURES, FeatureSpec

# Lower bound applied to each bin's share in the population stability index (PSI).
MIN_BIN_SHARE = 0.0001
# A numeric value is an outlier if it is more than this many standard deviations from the model term's center.
OUTLIER_STDDEVS = 4


def compute_population_stability(
    applications: DataFrame,
    loans: DataFrame,
    spec: FeatureSpec = LOAN_FEATURES,
    n_bins: int = 10,
) -> DataFrame:
    """Compute the population stability index of submissions against the portfolio, per month and feature.

    Categorical features are binned by code and numeric ones by portfolio quantile. Missing values get their own bin.
    """
    bin_exprs = _portfolio_bin_exprs(loans, spec, n_bins)
    with_month = applications.select(
        "*", *named_columns(submitted_month=month_start("submitted_at"))
    )
    submissions = deduplicate_submissions(
        with_month, ["submitted_month", *spec.features]
    )
    booked_shares, monthly_shares = run_concurrently(
        loans.sparkSession,
        lambda: _compute_bin_shares(loans, bin_exprs, []).selectExpr(
            "feature", "value", "share AS booked_share"
        ),
        lambda: _compute_bin_shares(submissions, bin_exprs, ["submitted_month"]),
    )

    # Start from the PSI of a month with no submissions in any portfolio bin, then add a correction per observed bin.
    # Each month then needs rows only for its non-empty bins, and only one row per feature is broadcast.
    keys = ["submitted_month", "feature"]
    empty_bin_psi = _psi_term_expr("0D", "booked_share")
    baseline_psi = booked_shares.groupBy("feature").agg(
        *named_columns(psi_if_empty=f"sum({empty_bin_psi})")
    )
    aggs = named_columns(
        n_submissions="sum(n)",
        missing_share="sum(IF(value IS NULL, share, 0D))",
        correction=f"sum({_psi_term_expr('share', 'booked_share')} - {empty_bin_psi})",
    )
    corrections = (
        join_null_safe(monthly_shares, booked_shares, ["feature", "value"], "left")
        .groupBy(*keys)
        .agg(*aggs)
    )
    return corrections.join(F.broadcast(baseline_psi), "feature", "left").selectExpr(
        *keys,
        "n_submissions",
        "missing_share",
        "greatest(coalesce(psi_if_empty, 0D) + correction, 0D) AS psi",
    )


def compute_portfolio_percentiles(
    scored_applications: DataFrame, scored_loans: DataFrame
) -> DataFrame:
    """For each submission, compute the share of loans with a strictly lower PD and their default rate.

    Submissions and loans are unioned and sorted by PD, with submissions first on ties. Running totals over the
    loans then give the result for every submission, which avoids a range join.
    """
    submissions = deduplicate_submissions(scored_applications, ["pd_default"]).select(
        "*", *named_columns(is_loan="FALSE", loans="0L", defaults="0L")
    )
    loan_counts = scored_loans.groupBy("pd_default").agg(
        *named_columns(
            submission_id="0L",
            is_loan="TRUE",
            loans="count(*)",
            defaults="sum(is_default)",
        )
    )
    ordered = _union_ordered(
        submissions, loan_counts, ["pd_default", "is_loan", "submission_id"]
    )
    lower_pd_metrics = named_columns(
        safer_share=safe_divide("loans_through", "loans_total"),
        safer_default_rate=safe_divide("defaults_through", "loans_through"),
    )
    ranked_submissions = ordered.running_totals(["loans", "defaults"]).filter(
        "NOT is_loan"
    )
    return ranked_submissions.select("submission_id", "pd_default", *lower_pd_metrics)


def compute_weekly_score_drift(
    scored_applications: DataFrame, scored_loans: DataFrame
) -> DataFrame:
    """Compute the submissions' weekly mean PD, median PD and Kolmogorov-Smirnov distance from the portfolio.

    The largest gap between the CDFs occurs at or just below one of the week's scores. The portfolio is therefore
    ranked once rather than per week, with a probe row just before and just after the loans tied with each score.
    """
    with_week = scored_applications.select(
        "*", *named_columns(week_start=week_of("submitted_at"), value="pd_default")
    )
    weekly_counts = (
        deduplicate_submissions(with_week, ["week_start", "value"])
        .groupBy("week_start", "value")
        .count()
    )
    probes_expr = array([struct(side="-1L", n="0L"), struct(side="1L", n="count")])
    probe_rows = weekly_counts.selectExpr(
        "week_start", "value", "0L AS loans", f"inline({probes_expr})"
    )
    loan_counts = scored_loans.groupBy(*named_columns(value="pd_default")).agg(
        *named_columns(
            week_start="DATE '1970-01-01'", loans="count(*)", side="0L", n="0L"
        )
    )
    ordered = _union_ordered(probe_rows, loan_counts, ["value", "side", "week_start"])
    booked_cdf = (
        ordered.running_totals(["loans"])
        .filter("side <> 0")
        .select(
            "week_start",
            "value",
            "side",
            "n",
            *named_columns(booked_share=safe_divide("loans_through", "loans_total")),
        )
    )
    by_week = OrderedRows.of_result(
        booked_cdf,
        ["week_start"],
        ["value", "side"],
        bound_row_count(scored_applications, copies=2),
    )
    return (
        by_week.running_totals(["n"])
        .groupBy("week_start")
        .agg(
            *named_columns(
                n_submissions="sum(n)",
                mean_pd="sum(n * value) / sum(n)",
                median_pd=interpolated_quantile_expr(1, 2),
                ks_distance="max(abs(n_through / n_total - booked_share))",
            )
        )
    )


def compute_input_coverage(
    applications: DataFrame, model_terms: DataFrame, spec: FeatureSpec = LOAN_FEATURES
) -> DataFrame:
    """Count submissions with missing or unfamiliar values (outliers and unknown codes) per model and feature.

    The result also includes the most frequent unknown code.
    """
    feature_values = array(
        (
            struct(number=feature, code="string(NULL)")
            if feature in spec.numeric
            else struct(number="double(NULL)", code=feature)
        )
        for feature in spec.features
    )
    value_counts = (
        deduplicate_submissions(
            nullify_non_finite(applications, spec.numeric), spec.features
        )
        .selectExpr(f"posexplode({feature_values}) AS (feature_no, given)")
        .groupBy("feature_no", "given.number", "given.code")
        .agg(*named_columns(n="count(*)"))
        .selectExpr(
            f"{literal(list(spec.features))}[feature_no] AS feature",
            "number",
            "code",
            "n",
        )
    )
    training_stats = model_terms.groupBy("model_name", "feature").agg(
        *named_columns(
            codes="collect_list(code)", center="min(center)", spread="min(spread)"
        )
    )
    is_outlier = f"abs(number - center) > {OUTLIER_STDDEVS} * spread"
    is_unfamiliar = f"IF(code IS NULL, {is_outlier}, NOT array_contains(codes, code))"
    flagged = lookup_join(value_counts, training_stats, ["feature"]).select(
        "model_name",
        "feature",
        "code",
        "n",
        *named_columns(
            missing="number IS NULL AND code IS NULL", unfamiliar=is_unfamiliar
        ),
    )
    model_features = model_terms.select("model_name", "feature")
    return (
        flagged.unionByName(model_features, allowMissingColumns=True)
        .groupBy("model_name", "feature")
        .agg(
            *named_columns(
                n_missing="sum(IF(missing, n, 0))",
                n_unfamiliar="sum(IF(unfamiliar, n, 0))",
                top_unfamiliar_code=f"min(IF(unfamiliar, {struct(rarity='-n', code='code')}, NULL)).code",
            )
        )
    )


def _portfolio_bin_exprs(
    loans: DataFrame, spec: FeatureSpec, n_bins: int
) -> dict[str, str]:
    """Return SQL for each feature's bin label, which is null for missing values."""
    edges = compute_quantile_edges(loans, spec.numeric, n_bins)
    labels = literal([str(index) for index in range(n_bins)])
    numeric_bins = {
        f: f"IF({finite_or_null(f)} IS NULL, NULL, {labels}[{count_below(edges.get(f, []), f)}])"
        for f in spec.numeric
    }
    return {feature: feature for feature in spec.categorical} | numeric_bins


def _compute_bin_shares(
    df: DataFrame, bin_exprs: Mapping[str, str], keys: Sequence[str]
) -> DataFrame:
    counts = materialize(aggregate_by_feature(df, bin_exprs, keys))
    with_totals = with_group_aggregates(
        counts, [*keys, "feature"], bound_row_count(counts), n_all="sum(n)"
    )
    return with_totals.select("*", *named_columns(share="n / n_all"))


def _psi_term_expr(actual: str, expected: str) -> str:
    """Return SQL for one bin's PSI contribution. Shares, including nulls, are floored at `MIN_BIN_SHARE`."""
    actual_share, expected_share = (
        f"greatest({share}, {literal(MIN_BIN_SHARE)})" for share in (actual, expected)
    )
    return (
        f"({actual_share} - {expected_share}) * ln({actual_share} / {expected_share})"
    )


def _union_ordered(
    left: DataFrame, right: DataFrame, order_by: Sequence[str]
) -> OrderedRows:
    return OrderedRows.of_table(
        materialize_columnar(left.unionByName(right)), [], order_by
    )

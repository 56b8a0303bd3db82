"""Credit scorecard: a logistic regression on each feature's weight of evidence (WoE), scaled to additive points."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from lendspark.functions.sql import count_below, literal, lookup, named_columns, total
from lendspark.learning.training import SELECTED_PENALTY, fit_model
from lendspark.model import MAX_TERMS, Design, Penalty, Term
from lendspark.operators.profiling import compute_quantile_edges
from lendspark.operators.projections import (
    select_with_optimizer_barrier,
    nullify_non_finite,
)
from lendspark.operators.screening import compute_weights_of_evidence
from lendspark.runtime import collect_bounded, run_concurrently, create_local_dataframe
from lendspark.schema import LOAN_FEATURES, FeatureSpec

POINTS_AT_EVEN_ODDS = 600
POINTS_TO_DOUBLE_ODDS = 20

_POINTS_PER_LOG_ODDS = POINTS_TO_DOUBLE_ODDS / math.log(2)
_SCHEMA = """feature string, bin_name string, upper_edge double, n_loans bigint,
    woe double, coef double, points double, intercept double, objective double"""


def fit_scorecard(
    loans_df: DataFrame,
    spec: FeatureSpec = LOAN_FEATURES,
    n_bins: int = 10,
    penalty: Penalty = SELECTED_PENALTY,
) -> DataFrame:
    """Fit a scorecard with one row per feature and non-empty bin. Numeric bins cover values up to `upper_edge`."""
    woe_rows, edges = run_concurrently(
        loans_df.sparkSession,
        lambda: collect_bounded(
            compute_weights_of_evidence(loans_df, spec, n_bins), MAX_TERMS, "bins"
        ),
        lambda: compute_quantile_edges(loans_df, spec.numeric, n_bins),
    )
    bins = [row.asDict() | {"upper_edge": None} for row in woe_rows]
    for row in bins:
        if row["feature"] in edges and row["bin_name"] is not None:
            row["upper_edge"] = [*edges[row["feature"]], math.inf][int(row["bin_name"])]

    woe_exprs = {
        name: _bin_lookup_expr(name, group, "woe", 0.0)
        for name, group in _group_bins_by_feature(bins, spec).items()
    }
    design = Design(
        FeatureSpec(spec.features, spec.features),
        tuple(Term(name, None, 0.0) for name in spec.features),
    )
    encoded_df = select_with_optimizer_barrier(
        nullify_non_finite(loans_df, spec.numeric), "is_default", **woe_exprs
    )
    fit = fit_model(encoded_df, penalty, design=design)

    coefs = dict(zip(spec.features, fit.model.coefs))
    intercept = fit.model.intercept
    neutral_points = _neutral_points(intercept, spec)
    rows = []
    for row in bins:
        coef = coefs[row["feature"]]
        bin_key = (row["feature"], row["bin_name"], row["upper_edge"])
        points = neutral_points - _POINTS_PER_LOG_ODDS * coef * row["woe"]
        rows.append(
            (
                *bin_key,
                row["n_good"] + row["n_defaults"],
                row["woe"],
                coef,
                points,
                intercept,
                fit.objective,
            )
        )
    return create_local_dataframe(loans_df.sparkSession, rows, _SCHEMA)


def with_points(
    df: DataFrame, scorecard_df: DataFrame, spec: FeatureSpec = LOAN_FEATURES
) -> DataFrame:
    """Add `score`, the sum of bin points, in one projection. Values with no matching bin get neutral points (WoE 0)."""
    bins = [row.asDict() for row in collect_bounded(scorecard_df, MAX_TERMS, "bins")]
    neutral_points = _neutral_points(bins[0]["intercept"], spec)
    exprs = (
        _bin_lookup_expr(name, group, "points", neutral_points)
        for name, group in _group_bins_by_feature(bins, spec).items()
    )
    return nullify_non_finite(df, spec.numeric).select(
        "*", *named_columns(score=total(exprs))
    )


def _neutral_points(intercept: float, spec: FeatureSpec) -> float:
    return (POINTS_AT_EVEN_ODDS - _POINTS_PER_LOG_ODDS * intercept) / len(spec.features)


def _group_bins_by_feature(
    bins: Iterable[Mapping], spec: FeatureSpec
) -> dict[str, list[Mapping]]:
    bins_by_feature = defaultdict(list)
    for row in bins:
        bins_by_feature[row["feature"]].append(row)
    return {feature: bins_by_feature[feature] for feature in spec.features}


def _bin_lookup_expr(
    feature: str, bins: Sequence[Mapping], field: str, default: float
) -> str:
    """Build SQL that looks up `field` in the bin matching the feature's value. Outer numeric bins are unbounded."""
    values_by_bin = {row["bin_name"]: row[field] for row in bins}
    null_value = values_by_bin.pop(None, default)
    ranges = sorted(
        (row["upper_edge"], row[field]) for row in bins if row["upper_edge"] is not None
    )
    if ranges:
        edges, values = map(list, zip(*ranges))
        non_null_expr = f"get({literal(values)}, {count_below(edges[:-1], feature)})"
    else:
        non_null_expr = lookup(f"string({feature})", values_by_bin, default)
    return f"IF({feature} IS NULL, {literal(null_value)}, {non_null_expr})"

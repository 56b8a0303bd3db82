"""Approximate metrics with documented error bounds, computed from mergeable sketches without sorting the input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.numbers import finite_or_null
from lendspark.functions.sql import literal, named_columns, total
from lendspark.operators.joins import join_null_safe, lookup_join
from lendspark.operators.ordering import OrderedRows, over
from lendspark.operators.ranking import BY_RUN, ROC_AUC, accumulate_class_counts
from lendspark.operators.underwriting import deduplicate_submissions
from lendspark.runtime import materialize

PERCENTILES = (1, 5, 10, 25, 50, 75, 90, 95, 99)

# An approximate quantile has a relative rank error of at most 1 / _ACCURACY. Each class is represented by at most
# _QUANTILES_PER_CLASS scores, which adds at most 0.5 / _QUANTILES_PER_CLASS of error to its CDF.
_ACCURACY = 5_000
_QUANTILES_PER_CLASS = 1_000

# HyperLogLog with 2 ** 14 registers estimates distinct counts with a standard error of 0.8%.
_LOG_REGISTERS = 14


def estimate_score_percentiles(
    predictions: DataFrame,
    keys: Sequence[str] = BY_RUN,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Return observed scores at the given percentiles, with a relative rank error of at most 0.02%."""
    quantiles = _approx_quantiles_expr("pd_default", [pct / 100 for pct in percentiles])
    return (
        predictions.groupBy(*keys)
        .agg(*named_columns(n="count(*)", scores=quantiles))
        .selectExpr(*keys, "n", "posexplode(scores) AS (position, score)")
        .selectExpr(
            *keys, f"int({literal(list(percentiles))}[position]) AS pct", "n", "score"
        )
    )


def estimate_calibration(
    predictions: DataFrame, keys: Sequence[str] = BY_RUN, n_bins: int = 10
) -> DataFrame:
    """Compute a calibration curve with approximate bin edges. Bin statistics are exact for those edges."""
    inner_edges = _approx_quantiles_expr(
        "pd_default", [k / n_bins for k in range(1, n_bins)]
    )
    edges = materialize(
        predictions.groupBy(*keys).agg(
            *named_columns(
                n_run="count(*)", edges=f"array_append({inner_edges}, max(pd_default))"
            )
        )
    )
    bin_no = total(f"int(edges[{k}] < pd_default)" for k in range(n_bins - 1))
    bin_stats = (
        lookup_join(predictions, edges, keys)
        .groupBy(*keys, *named_columns(bin_no=bin_no))
        .agg(
            *named_columns(
                n="count(*)", mean_pd="avg(pd_default)", default_rate="avg(y_true)"
            )
        )
    )
    bins = edges.selectExpr(*keys, "n_run", "posexplode(edges) AS (bin_no, upper_edge)")
    return join_null_safe(bins, bin_stats, [*keys, "bin_no"], "left").selectExpr(
        *keys,
        "bin_no",
        "n_run",
        "upper_edge",
        "coalesce(n, 0) AS n",
        "mean_pd",
        "default_rate",
    )


def estimate_ranking_metrics(
    predictions: DataFrame, keys: Sequence[str] = BY_RUN
) -> DataFrame:
    """Estimate ROC-AUC and the Kolmogorov-Smirnov statistic to within 0.0014. Class counts are exact."""
    ks_expr = "max(try_divide(tp, pos_total) - try_divide(fp, neg_total))"
    agg_cols = named_columns(
        n_defaults="max(n_defaults)", n_good="max(n_good)", roc_auc=ROC_AUC, ks=ks_expr
    )
    return _build_approx_score_table(predictions, keys).groupBy(*keys).agg(*agg_cols)


def estimate_roc_curve(
    predictions: DataFrame, keys: Sequence[str] = BY_RUN
) -> DataFrame:
    """Estimate the best true positive rate at false positive rates of 0%, 1%, ... 100%, for groups with both classes.

    Both rates are within 0.0007 of the exact curve.
    """
    score_table = _build_approx_score_table(predictions, keys).filter(
        "n_defaults > 0 AND n_good > 0"
    )
    # Until the FPR limit covers all negatives at a score, only defaults with higher scores are true positives.
    first_pct = "(100 * (fp - neg) + neg_total - 1) DIV neg_total"
    last_pct = "(100 * fp - 1) DIV neg_total"
    fpr_ranges = score_table.filter("neg > 0").select(
        "*",
        *named_columns(
            first_pct=f"int({first_pct})",
            last_pct=f"IF(fp = neg_total, 100, int({last_pct}))",
        ),
    )
    return (
        fpr_ranges.filter("first_pct <= last_pct")
        .selectExpr("*", "explode(sequence(first_pct, last_pct)) AS fpr_pct")
        .select(
            *keys,
            "fpr_pct",
            *named_columns(
                n="n_defaults + n_good",
                tpr="IF(fpr_pct = 100, 1D, (tp - pos) / pos_total)",
            ),
        )
    )


def estimate_branch_profile(applications: DataFrame) -> DataFrame:
    """Compute submission statistics per branch.

    Submission counts and min/max amounts are exact; distinct session counts and amount quantiles are approximate.
    """
    amounts = applications.select(
        "*", *named_columns(amount=finite_or_null("credit_amount"))
    )
    quantiles = _approx_quantiles_expr("amount", [0.5, 0.95])
    return (
        deduplicate_submissions(amounts, ["branch_id", "session_id", "amount"])
        .groupBy("branch_id")
        .agg(
            *named_columns(
                n_submissions="count(*)",
                n_sessions=f"hll_sketch_estimate(hll_sketch_agg(session_id, {_LOG_REGISTERS}))",
                min_amount="min(amount)",
                median_amount=f"{quantiles}[0]",
                p95_amount=f"{quantiles}[1]",
                max_amount="max(amount)",
            )
        )
    )


def _approx_quantiles_expr(column: str, probabilities: list[float]) -> str:
    return f"percentile_approx({column}, {literal(probabilities)}, {_ACCURACY})"


def _build_approx_score_table(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a score table that represents each class by its evenly spaced quantiles.

    Sketching each class separately keeps a rare class as precise as a common one, and a small class exact. The
    row count per group is bounded, so a plain window is enough to order the rows.
    """
    midpoints = [
        (point + 0.5) / _QUANTILES_PER_CLASS for point in range(_QUANTILES_PER_CLASS)
    ]
    class_quantiles = predictions.groupBy(*keys, "y_true").agg(
        *named_columns(
            n="count(*)", scores=_approx_quantiles_expr("pd_default", midpoints)
        )
    )
    n_points = f"int(least(n, {_QUANTILES_PER_CLASS}))"
    score_at_point = (
        f"point -> scores[int((point - 0.5D) * {_QUANTILES_PER_CLASS} / {n_points})]"
    )
    points = class_quantiles.selectExpr(
        "*", f"explode(transform(sequence(1, {n_points}), {score_at_point})) AS score"
    )
    counts = points.groupBy(*keys, "score").agg(
        *named_columns(
            pos="sum(y_true)",
            neg="sum(1 - y_true)",
            n_pos="max(y_true * n)",
            n_neg="max((1 - y_true) * n)",
        )
    )
    class_size_cols = named_columns(
        n_defaults=f"max(n_pos) {over(keys)}", n_good=f"max(n_neg) {over(keys)}"
    )
    return accumulate_class_counts(OrderedRows(counts, keys, ["score"])).select(
        "*", *class_size_cols
    )

"""Ranking metrics and curves: ROC, precision-recall, gains and calibration.

All use the output of `build_score_table`, which holds default and non-default counts and their running totals
per group and distinct score. Tied scores are aggregated before the first shuffle and large groups are
partitioned, so neither a large run nor a heavily tied score is concentrated in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.numbers import quantile_bin, safe_divide
from lendspark.functions.sql import INFINITY, named_columns, struct
from lendspark.operators.ordering import OrderedRows, over, bound_row_count

BY_RUN = ("run_name",)

# Aggregate expressions over a score table. Products of counts use doubles to avoid bigint overflow.
_PD_SUM = "sum(score * (pos + neg))"
_SQUARED_ERROR = "sum(pos * (1 - score) * (1 - score) + neg * score * score)"
_CONCORDANT_PAIRS = "sum(pos * (neg_through - neg / 2))"
N_ROWS = "sum(pos + neg)"
DEFAULT_RATE = f"sum(pos) / {N_ROWS}"
MEAN_PD = f"{_PD_SUM} / {N_ROWS}"
BRIER = f"{_SQUARED_ERROR} / {N_ROWS}"
ROC_AUC = safe_divide(_CONCORDANT_PAIRS, "double(sum(pos)) * sum(neg)")
AVERAGE_PRECISION = safe_divide(
    "sum(pos * (tp / (tp + fp)))", "sum(pos)", otherwise="0D"
)

# Costs of a false negative (missed default) and a false positive (declined good loan).
MISSED_DEFAULT_COST = 5
LOST_LOAN_COST = 1


def filter_valid_predictions(predictions_df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a score in [0, 1], as all evaluation functions require."""
    return predictions_df.filter("y_true IN (0, 1) AND pd_default BETWEEN 0D AND 1D")


def build_score_table(
    scored_df: DataFrame,
    keys: Sequence[str] = BY_RUN,
    label: str = "y_true",
    at_most: float | None = None,
) -> DataFrame:
    """Build a table with one row per group and distinct `pd_default`, aliased as `score`.

    `pos` and `neg` count defaults and non-defaults at the score. `*_through` are inclusive running totals,
    `*_total` are group totals, and `tp` and `fp` are counts at or above the score. `previous` holds `pos` and
    `neg` of the next lower score. Spark prunes unused columns.

    `at_most` is an upper bound on group size; pass it when even the first rows of `scored_df` are costly to compute.
    """
    return accumulate_class_counts(order_scores(scored_df, keys, label, at_most))


def compute_performance_metrics(
    scored_df: DataFrame,
    keys: Sequence[str] = BY_RUN,
    label: str = "y_true",
    at_most: float | None = None,
    **sums: str,
) -> DataFrame:
    """Compute `n`, `n_defaults`, `default_rate`, `mean_pd`, `brier`, `roc_auc` and any extra `sums` per group."""
    total_exprs = {name: f"sum({name})" for name in sums}
    slice_stats_df = order_scores(
        scored_df, keys, label, at_most, **sums
    ).slice_figures(
        ["neg"],
        n_pos="sum(pos)",
        n_neg="sum(neg)",
        pd_sum=_PD_SUM,
        squared_error=_SQUARED_ERROR,
        wins=_CONCORDANT_PAIRS,
        **total_exprs,
    )
    # Defaults in a slice also form concordant pairs with all non-defaults in the preceding slices.
    with_offsets_df = slice_stats_df.select(
        "*", *named_columns(neg_before=f"sum(n_neg) {over(keys, ['_slice'])} - n_neg")
    )
    n_rows = "sum(n_pos + n_neg)"
    return with_offsets_df.groupBy(*keys).agg(
        *named_columns(
            n=n_rows,
            n_defaults="sum(n_pos)",
            default_rate=f"sum(n_pos) / {n_rows}",
            mean_pd=f"sum(pd_sum) / {n_rows}",
            brier=f"sum(squared_error) / {n_rows}",
            roc_auc=safe_divide(
                "sum(wins + double(n_pos) * neg_before)",
                "double(sum(n_pos)) * sum(n_neg)",
            ),
            **total_exprs,
        )
    )


def order_scores(
    scored_df: DataFrame,
    keys: Sequence[str] = BY_RUN,
    label: str = "y_true",
    at_most: float | None = None,
    **aggregates: str,
) -> OrderedRows:
    """Return the class counts `pos` and `neg` and any extra `aggregates` per group, by ascending `score`."""
    counts_df = scored_df.groupBy(*keys, *named_columns(score="pd_default")).agg(
        *named_columns(
            pos=f"count_if({label} = 1)", neg=f"count_if({label} = 0)", **aggregates
        )
    )
    return OrderedRows.of_result(
        counts_df,
        keys,
        ["score"],
        bound_row_count(scored_df) if at_most is None else at_most,
    )


def accumulate_class_counts(ordered_counts: OrderedRows) -> DataFrame:
    """Build a score table by adding running totals to ordered class counts."""
    tp_fp_cols = named_columns(
        tp="pos_total - pos_through + pos", fp="neg_total - neg_through + neg"
    )
    return ordered_counts.running_totals(
        ["pos", "neg"], previous=["pos", "neg"]
    ).select("*", *tp_fp_cols)


def roc_points(score_table: DataFrame, keys: Sequence[str] = BY_RUN) -> DataFrame:
    """Compute the ROC curve, including the origin and dropping evenly spaced collinear intermediate points."""
    is_max_score = "tp + fp = pos + neg"
    vertices_df = score_table.filter(
        f"{is_max_score} OR NOT previous <=> struct(pos, neg)"
    )
    point = struct(threshold="score", tp="tp", fp="fp")
    origin = struct(threshold=INFINITY, tp="0L", fp="0L")
    points_df = vertices_df.selectExpr(
        *keys,
        "pos_total",
        "neg_total",
        _points_with_endpoint_expr(point, origin, is_max_score),
    )
    rate_cols = named_columns(
        tpr=safe_divide("tp", "pos_total"), fpr=safe_divide("fp", "neg_total")
    )
    return points_df.select(*keys, "threshold", "tp", "fp", *rate_cols)


def compute_precision_recall_points(
    score_table: DataFrame, keys: Sequence[str] = BY_RUN
) -> DataFrame:
    """Compute precision and recall at every distinct score, plus the endpoint with precision 1 and recall 0."""
    point = struct(
        threshold="score",
        precision="tp / (tp + fp)",
        recall=safe_divide("tp", "pos_total", "1D"),
    )
    endpoint = struct(threshold=INFINITY, precision="1D", recall="0D")
    return score_table.selectExpr(
        *keys, _points_with_endpoint_expr(point, endpoint, "tp + fp = pos + neg")
    )


def compute_calibration_bins(
    score_table: DataFrame, keys: Sequence[str] = BY_RUN, n_bins: int = 10
) -> DataFrame:
    """Compute mean PD and observed default rate per quantile bin. Tied scores share a bin; empty bins are omitted."""
    bin_no = quantile_bin(
        "pos_total + neg_total - tp - fp", "pos_total + neg_total", n_bins
    )
    metric_cols = named_columns(n=N_ROWS, mean_pd=MEAN_PD, default_rate=DEFAULT_RATE)
    return score_table.groupBy(*keys, *named_columns(bin_no=bin_no)).agg(*metric_cols)


def compute_cumulative_gains(
    score_table: DataFrame, keys: Sequence[str] = BY_RUN, step_pct: int = 5
) -> DataFrame:
    """Compute cumulative gains and lift from declining the riskiest loans in increments of `step_pct` percent.

    Loans tied at the cutoff are declined together.
    """
    n_rows = "(pos_total + neg_total)"

    def step_count_expr(n_declined: str) -> str:
        return f"int(100 * ({n_declined}) DIV ({int(step_pct)} * {n_rows}))"

    step_range_cols = named_columns(
        steps_before=step_count_expr("tp + fp - pos - neg"),
        steps_after=step_count_expr("tp + fp"),
    )
    return (
        score_table.select("*", *step_range_cols)
        .filter("steps_before < steps_after")
        .selectExpr("*", "explode(sequence(steps_before + 1, steps_after)) AS step")
        .select(
            *keys,
            *named_columns(
                decline_pct=f"step * {int(step_pct)}",
                cutoff="score",
                n_declined="tp + fp",
                capture_rate=safe_divide("tp", "pos_total"),
                lift=safe_divide("tp / (tp + fp)", f"pos_total / {n_rows}"),
                remaining_default_rate=safe_divide(
                    "pos_total - tp", f"{n_rows} - tp - fp"
                ),
            ),
        )
    )


def find_optimal_cutoffs(
    score_table: DataFrame,
    keys: Sequence[str] = BY_RUN,
    missed_default_cost: int = MISSED_DEFAULT_COST,
    lost_loan_cost: int = LOST_LOAN_COST,
) -> DataFrame:
    """Find the cutoff that minimizes cost and the one that maximizes class separation (Kolmogorov-Smirnov).

    A threshold of infinity (no loans declined) is also a candidate. Ties resolve to the highest threshold;
    decimal arithmetic keeps the comparison exact.
    """
    cost_expr = (
        f"{int(missed_default_cost)} * (pos_total - tp) + {int(lost_loan_cost)} * fp"
    )
    separation_expr = (
        "CAST(tp AS DECIMAL(17)) * neg_total - CAST(fp AS DECIMAL(17)) * pos_total"
    )
    best_cutoffs_df = score_table.groupBy(*keys).agg(
        *named_columns(
            cheapest=f"max({struct(saving=f'-({cost_expr})', threshold='score')})",
            widest=f"max({struct(separation=separation_expr, threshold='score')})",
            idle_cost=f"{int(missed_default_cost)} * sum(pos)",
            n_pairs="double(sum(pos)) * sum(neg)",
        )
    )
    return best_cutoffs_df.select(
        *keys,
        *named_columns(
            min_cost="least(idle_cost, -cheapest.saving)",
            cost_threshold=f"IF(-cheapest.saving < idle_cost, cheapest.threshold, {INFINITY})",
            ks=safe_divide("widest.separation", "n_pairs"),
            ks_threshold=f"IF(n_pairs = 0, NULL, IF(widest.separation > 0, widest.threshold, {INFINITY}))",
        ),
    )


def _points_with_endpoint_expr(point: str, endpoint: str, condition: str) -> str:
    """Build a SQL generator that emits `point`, plus `endpoint` where `condition` holds, to avoid a second pass."""
    return f"inline(IF({condition}, array({point}, {endpoint}), array({point})))"

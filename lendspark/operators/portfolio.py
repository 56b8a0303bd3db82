"""Reports on the booked portfolio. `scored_df` inputs contain loans with `is_default` and `pd_default` columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame

from lendspark.functions.dates import month_start
from lendspark.functions.numbers import equal_width_bin, safe_divide
from lendspark.functions.sql import array, is_in, literal, named_columns
from lendspark.operators import ranking
from lendspark.operators.ordering import get_top_k_per_group, with_row_number
from lendspark.operators.profiling import count_codes
from lendspark.runtime import create_local_dataframe, materialize
from lendspark.schema import SEGMENT_FEATURES

HISTOGRAM_BINS = 30
PREVIEW_ROWS = 50
WATCH_LIST_LENGTH = 20

Selection = Mapping[str, Collection[str] | None]

# Additive aggregates over scored loans, and the KPIs derived from them at any rollup level.
BASE_AGGREGATES = {
    "n": "count(*)",
    "n_defaults": "sum(is_default)",
    "pd_sum": "sum(pd_default)",
}
KPI_EXPRS = {
    "n_loans": "sum(n)",
    "default_rate": safe_divide("sum(n_defaults)", "sum(n)"),
    "mean_pd": safe_divide("sum(pd_sum)", "sum(n)"),
}

_AMOUNT = "coalesce(credit_amount, 0)"
_AMOUNT_AT_RISK = f"sum(pd_default * {_AMOUNT})"
_HISTOGRAM_COLUMNS = {"pd_bin": "pd_default", "amount_bin": "credit_amount"}


def filter_loans(loans_df: DataFrame, selection: Selection) -> DataFrame:
    """Return loans matching one of the selected codes for every feature. Features with no selection are not filtered."""
    conditions = [
        is_in(feature, codes) for feature, codes in selection.items() if codes
    ]
    return loans_df.filter(" AND ".join(conditions)) if conditions else loans_df


def preview_loans(loans_df: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the loans with the smallest IDs. The cutoff uses only `loan_id`, so most row groups are never read in full."""
    [max_id] = (
        loans_df.select("loan_id")
        .orderBy("loan_id")
        .limit(n_rows)
        .selectExpr("max(loan_id)")
        .first()
    )
    return (
        loans_df.filter(f"loan_id <= {literal(max_id)}")
        .orderBy("loan_id")
        .limit(n_rows)
    )


def build_report_sections(
    scored_df: DataFrame,
    features: Sequence[str] = SEGMENT_FEATURES,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute KPIs overall, per feature code, and per non-empty PD bin and amount bin.

    The first pass finds the histogram ranges, and the second aggregates all sections at once.
    """
    range_exprs = {
        name: f"array(min({col_name}), max({col_name}))"
        for name, col_name in _HISTOGRAM_COLUMNS.items()
    }
    ranges = scored_df.agg(*named_columns(n="count(*)", **range_exprs)).first()
    if not ranges.n:
        schema = "section_name string, item string, n_loans bigint, default_rate double, mean_pd double"
        return create_local_dataframe(
            scored_df.sparkSession, [("total", "all", 0, None, None)], schema
        )

    section_exprs = {"total": "'all'", **{feature: feature for feature in features}}
    for name, col_name in _HISTOGRAM_COLUMNS.items():
        section_exprs[name] = (
            f"string({equal_width_bin(col_name, *map(literal, ranges[name]), n_bins)})"
        )
    return (
        scored_df.selectExpr(
            "is_default",
            "pd_default",
            f"posexplode({array(section_exprs.values())}) AS (section_no, item)",
        )
        .groupBy("section_no", "item")
        .agg(
            *named_columns(
                n_loans="count(*)",
                default_rate="avg(is_default)",
                mean_pd="avg(pd_default)",
            )
        )
        .selectExpr(
            f"{literal(list(section_exprs))}[section_no] AS section_name",
            "item",
            *KPI_EXPRS,
        )
        .filter(f"item IS NOT NULL OR NOT {is_in('section_name', _HISTOGRAM_COLUMNS)}")
    )


def compute_segment_default_rates(
    loans_df: DataFrame,
    features: Sequence[str] = SEGMENT_FEATURES,
    keys: Sequence[str] = (),
    n_loans: str = "1",
    n_defaults: str = "is_default",
) -> DataFrame:
    """Rank each feature's codes, including null, by observed default rate within each group of `keys`.

    For pre-aggregated input, pass SQL expressions for each row's counts as `n_loans` and `n_defaults`.
    """
    counts_df = count_codes(
        loans_df,
        features,
        keys,
        n_loans=f"sum({n_loans})",
        n_defaults=f"sum({n_defaults})",
    )
    output_cols = named_columns(
        code="value",
        n_loans="n_loans",
        n_defaults="n_defaults",
        default_rate="n_defaults / n_loans",
    )
    rates_df = counts_df.select(*keys, "feature", *output_cols)
    order_by = ["0D - default_rate", "code IS NULL", "coalesce(code, '')"]
    ranked_df = with_row_number(
        materialize(rates_df), [*keys, "feature"], order_by, "rank_no"
    )
    return ranked_df.selectExpr(*rates_df.columns, "int(rank_no) AS rank_no")


def build_segment_cube(
    scored_df: DataFrame, features: Sequence[str] = SEGMENT_FEATURES
) -> DataFrame:
    """Compute metrics for every combination of codes, including all subtotals. `rolled_up` is the grouping ID bitmask.

    Loans are pre-aggregated to the finest grain first, so the cube only expands those rows.
    """
    amount_aggs = {"total_amount": f"sum({_AMOUNT})", "amount_at_risk": _AMOUNT_AT_RISK}
    segments_df = scored_df.groupBy(*features).agg(
        *named_columns(**BASE_AGGREGATES, **amount_aggs)
    )
    metric_exprs = KPI_EXPRS | {name: f"sum({name})" for name in amount_aggs}
    cube_df = segments_df.cube(*features).agg(
        *named_columns(rolled_up="int(grouping_id())", **metric_exprs)
    )
    return cube_df.select("rolled_up", *features, *metric_exprs)


def build_watch_lists(
    scored_df: DataFrame, top_k: int = WATCH_LIST_LENGTH
) -> DataFrame:
    """Return the `top_k` performing loans with the highest PD in each branch."""
    performing_df = scored_df.filter("is_default = 0").select(
        "loan_id", "branch_id", "pd_default", "credit_amount"
    )
    riskiest_df = get_top_k_per_group(
        performing_df, ["branch_id"], ["pd_default DESC", "loan_id"], top_k
    )
    return riskiest_df.select(
        "loan_id", "branch_id", "rank_no", "pd_default", "credit_amount"
    )


def rank_branches(scored_df: DataFrame) -> DataFrame:
    """Rank branches by expected defaulted amount, and include the model's ROC AUC for each branch."""
    metrics_df = ranking.compute_performance_metrics(
        scored_df, ["branch_id"], "is_default", amount_at_risk=_AMOUNT_AT_RISK
    )
    branches_df = materialize(
        metrics_df.selectExpr(
            "branch_id",
            "n AS n_loans",
            "default_rate",
            "mean_pd",
            "amount_at_risk",
            "roc_auc",
        )
    )
    order_by = ["0D - amount_at_risk", "branch_id IS NULL", "coalesce(branch_id, 0)"]
    return with_row_number(branches_df, [], order_by, "rank_no")


def summarize_vintages(scored_df: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Compare observed and predicted default rates by origination month, and add a trailing default rate."""
    dated_df = scored_df.filter("opened_at IS NOT NULL").select(
        "*", *named_columns(opened_month=month_start("opened_at"))
    )
    monthly_df = ranking.compute_performance_metrics(
        dated_df, ["opened_month"], "is_default"
    ).selectExpr(
        "opened_month",
        "n_defaults",
        "struct(n AS n_loans, default_rate, mean_pd, brier, roc_auc) AS own",
    )
    # Explode each month's counts into every trailing window that includes it; the later months may have no loans.
    return (
        monthly_df.selectExpr(
            "*", f"explode(sequence(0, {int(trailing_months) - 1})) AS months_later"
        )
        .groupBy(*named_columns(opened_month="add_months(opened_month, months_later)"))
        .agg(
            *named_columns(
                own="max(IF(months_later = 0, own, NULL))",
                trailing_default_rate="sum(n_defaults) / sum(own.n_loans)",
            )
        )
        .filter("own IS NOT NULL")
        .select("opened_month", "own.*", "trailing_default_rate")
    )

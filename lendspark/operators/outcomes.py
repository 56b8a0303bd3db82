"""Late-arriving outcomes and corrections for booked loans.

A loan's current report is its latest one with a non-null target, ordered by `reported_at`, then `report_id`.
Taking the maximum makes the result independent of arrival order and duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.credit import is_default
from lendspark.functions.dates import month_start
from lendspark.functions.numbers import safe_divide
from lendspark.functions.sql import columns, named_columns, struct
from lendspark.operators.joins import lookup_join
from lendspark.operators.ordering import get_latest_per_key, over
from lendspark.session import get_shuffle_partitions

REPORT_ORDER = ("reported_at", "report_id")
LATEST_REPORT_SCHEMA = (
    "loan_id bigint, reported_at timestamp_ntz, report_id bigint, target_raw int"
)


def standing_reports(reports: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the latest report with a non-null target per loan, optionally also grouped by the `within` columns."""
    valid_df = reports.filter("loan_id IS NOT NULL AND target_raw IS NOT NULL")
    projected_df = valid_df.select("loan_id", *within, *REPORT_ORDER, "target_raw")
    return get_latest_per_key(projected_df, ["loan_id", *within], REPORT_ORDER)


def merge_latest_reports(current_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """For each loan in `current_df`, keep the later of its current report (possibly null) and the one in `incoming_df`.

    `incoming_df` must hold only the latest report per loan. Unlike a union followed by an aggregation, the join
    preserves the partitioning of `current_df`.
    """
    report_expr = f"struct({', '.join(REPORT_ORDER)}, target_raw)"
    joined_df = current_df.join(
        incoming_df.select("loan_id", *named_columns(_incoming=report_expr)),
        "loan_id",
        "left",
    )
    return joined_df.select(
        "loan_id", *named_columns(later=f"greatest({report_expr}, _incoming)")
    ).select("loan_id", "later.*")


def with_rejection_reason(reports: DataFrame, loans_df: DataFrame) -> DataFrame:
    """Add a `rejection` column with the reason a report cannot be merged into `loans_df`, or null if it is valid."""
    joined_df = lookup_join(
        reports,
        loans_df.selectExpr("loan_id", "TRUE AS is_booked"),
        ["loan_id"],
        "left",
    )
    rejection = """CASE WHEN loan_id IS NULL THEN 'no_loan' WHEN is_booked IS NULL THEN 'unknown_loan'
                        WHEN target_raw IS NULL THEN 'no_target' END"""
    return joined_df.select(*reports.columns, *named_columns(rejection=rejection))


def apply_reports(loans_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Update each loan's `target_raw` from its latest report, and add `is_default`, `report_id` and `label_changed`."""
    joined_df = loans_df.join(
        latest_df.selectExpr("loan_id", "report_id", "target_raw AS _reported"),
        "loan_id",
        "left",
    )
    current_target = "coalesce(_reported, target_raw)"
    updates = {
        "target_raw": current_target,
        "is_default": is_default(current_target),
        "label_changed": f"{is_default(current_target)} <> {is_default()}",
    }
    return joined_df.withColumns(columns(updates)).drop("_reported")


def partition_for_report_join(loans_df: DataFrame) -> DataFrame:
    """Repartition and sort loans by `loan_id` so that, once they are cached, `apply_reports` does not shuffle them."""
    return loans_df.repartition(
        get_shuffle_partitions(loans_df.sparkSession), "loan_id"
    ).sortWithinPartitions("loan_id")


def compute_monthly_default_history(
    loans_df: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute portfolio defaults as of the end of each month in which reports were received.

    Uses a running total of label changes instead of rebuilding a portfolio snapshot for each month.
    Each window partition holds at most one row per calendar month.
    """
    monthly_df = reports.select(
        "*", *named_columns(as_of_month=month_start("received_at"))
    )
    booked_df = loans_df.select("loan_id", *named_columns(booked=is_default()))
    n_loans, n_booked_defaults = booked_df.selectExpr(
        "count(*)", "count_if(booked = 1)"
    ).first()

    loan_window = over(["loan_id"], ["as_of_month"])
    report_expr = struct(**{name: name for name in REPORT_ORDER}, label=is_default())
    changes_df = (
        standing_reports(monthly_df, ["as_of_month"])
        .join(booked_df, "loan_id")
        .select("*", *named_columns(known=f"(max({report_expr}) {loan_window}).label"))
        .select(
            "as_of_month",
            *named_columns(
                change=f"known - coalesce(lag(known) {loan_window}, booked)"
            ),
        )
    )
    transitions_df = (
        changes_df.unionByName(monthly_df.selectExpr("as_of_month", "0 AS change"))
        .groupBy("as_of_month")
        .agg(
            *named_columns(
                n_new_defaults="count_if(change > 0)", n_cured="count_if(change < 0)"
            )
        )
    )
    n_defaults = f"{n_booked_defaults} + sum(n_new_defaults - n_cured) {over([], ['as_of_month'])}"
    return transitions_df.select("*", *named_columns(n_defaults=n_defaults)).selectExpr(
        "as_of_month",
        "n_defaults",
        f"{safe_divide('n_defaults', str(n_loans))} AS default_rate",
        "n_new_defaults",
        "n_cured",
    )

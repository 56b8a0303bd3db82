"""Tests for physical plan properties that affect performance on large tables."""

import re
from contextlib import closing

import pytest

from lendspark.operators.outcomes import (
    LATEST_REPORT_SCHEMA,
    apply_reports,
    partition_for_report_join,
    standing_reports,
)
from lendspark.operators.portfolio import filter_loans
from lendspark.plans import inputs
from lendspark.plans.catalog import JOBS
from lendspark.runtime import cached, create_local_dataframe
from lendspark.sources.stored_portfolio import open_latest_report_table
from lendspark.sources.tables import read_table
from lendspark.streaming.monitoring import OutcomeBacktest
from lendspark.streaming.refresh import LatestReportCache
from tests.support import AS_IF_HUGE, assert_same_rows, physical_plan, settings


@pytest.mark.parametrize(
    "job",
    [
        "balanced_weights",
        "decode_loans",
        "impute_loans",
        "risk_grades",
        "score_portfolio",
        "stratified_split",
    ],
)
def test_per_loan_jobs_avoid_shuffles_joins_and_python_udfs(spark, small_dir, job):
    assert not re.search(
        r"Exchange|Join\b|Python|InArrow", physical_plan(JOBS[job](spark, small_dir))
    )


@pytest.mark.parametrize(
    "job",
    [
        "application_pd_percentiles",
        "band_sweep",
        "saved_filter_kpis",
        "threshold_sweep",
        "what_if_curves",
    ],
)
def test_grid_filter_and_rank_jobs_avoid_cross_joins(spark, small_dir, job):
    assert not re.search(
        "Cartesian|NestedLoop", physical_plan(JOBS[job](spark, small_dir))
    )


@pytest.mark.parametrize(
    "job", ["pr_curve", "session_decision_changes", "application_pd_percentiles"]
)
def test_windows_over_large_groups_are_partitioned_by_slice(spark, odd_dir, job):
    with settings(spark, AS_IF_HUGE):
        windows = re.findall(r"Window \[.*", physical_plan(JOBS[job](spark, odd_dir)))
    assert windows and all("_slice" in window for window in windows)


@pytest.mark.parametrize(
    "job", ["counter_offers", "decline_reasons", "partial_dependence", "what_if_curves"]
)
def test_optimizer_does_not_duplicate_scorecard_expression(spark, small_dir, job):
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = physical_plan(JOBS[job](spark, small_dir))
    assert len(re.findall(r"find_in_set\((?:coalesce\()?housing", plan)) == 1


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        physical_plan(JOBS["riskiest_loans_per_branch"](spark, small_dir)),
    )


def test_loan_filter_is_pushed_down_to_scan(spark, small_dir):
    filtered_df = filter_loans(
        inputs.load_scored_loans(spark, small_dir),
        {"purpose": ["PU1", "PU2"], "housing": []},
    )
    assert "PushedFilters: [In(purpose, [PU1,PU2])]" in physical_plan(filtered_df)


def test_unused_columns_are_pruned(spark, small_dir):
    folds_df = JOBS["stratified_folds"](spark, small_dir)
    assert "ReadSchema: struct<loan_id:bigint,target_raw:int>" in physical_plan(
        folds_df
    )
    assert "officer_note" not in physical_plan(
        JOBS["complete_applications"](spark, small_dir)
    )


def test_apply_reports_does_not_reshuffle_prepartitioned_loans(spark, small_dir):
    reports_df = read_table(spark, small_dir, "outcome_reports")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with cached(
            partition_for_report_join(read_table(spark, small_dir, "loan_book"))
        ) as loans_df:
            apply_reports(loans_df, reports_df).collect()
            plan_above_scan, _, _ = physical_plan(
                apply_reports(loans_df, reports_df)
            ).partition("InMemoryTableScan")
    assert "SortMergeJoin" in plan_above_scan and "Exchange" not in plan_above_scan


def test_backtest_filters_stored_reports_before_shuffle(spark, small_dir, tmp_path):
    reports_df = read_table(spark, small_dir, "outcome_reports")
    backtest = OutcomeBacktest(spark, str(tmp_path))
    backtest._standing.upsert_all(
        {
            str(batch_id): reports_df.filter(f"report_id % 2 = {batch_id}")
            for batch_id in (0, 1)
        }
    )
    batch_df = create_local_dataframe(
        spark, standing_reports(reports_df).take(5), LATEST_REPORT_SCHEMA
    )
    plan_above_scan, _, _ = physical_plan(backtest._changes(batch_df)).partition(
        "FileScan"
    )
    assert "Exchange" not in plan_above_scan.partition("BroadcastHashJoin")[2] != ""


def test_refresh_shuffles_only_new_reports_and_caches_latest_reports(
    spark, odd_dir, tmp_path
):
    reports_df, loans_df = (
        read_table(spark, odd_dir, name) for name in ("outcome_reports", "loan_book")
    )
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        cached(partition_for_report_join(loans_df)) as partitioned_df,
        closing(
            LatestReportCache(
                open_latest_report_table(spark, str(tmp_path)), partitioned_df
            )
        ) as cache,
    ):
        for batch_id in range(3):
            latest_df = cache.upsert(
                str(batch_id), reports_df.filter(f"pmod(report_id, 3) = {batch_id}")
            )
        expected_df = standing_reports(reports_df).join(
            loans_df, "loan_id", "left_semi"
        )
        assert_same_rows(
            latest_df.filter("target_raw IS NOT NULL"), expected_df.collect()
        )
        plan = (
            apply_reports(partitioned_df, latest_df)
            ._jdf.queryExecution()
            .executedPlan()
            .executedPlan()
        )

    def list_node_names(node) -> list[str]:
        children = node.children()
        return [
            node.nodeName(),
            *(
                name
                for k in range(children.size())
                for name in list_node_names(children.apply(k))
            ),
        ]

    assert (
        list_node_names(plan).count("InMemoryTableScan"),
        list_node_names(plan).count("Exchange"),
    ) == (2, 1)

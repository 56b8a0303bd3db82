"""Tests for jobs run with a custom model, a custom review band, a published form or missing tables."""

import inspect
import shutil

import numpy as np
import pytest

from lendspark.errors import MissingModelError
from lendspark.plans import evaluation, monitoring, portfolio, underwriting
from lendspark.plans.catalog import JOBS
from lendspark.schema import LOAN_FEATURES
from lendspark.sources.models import CHAMPION, load_models, save_model
from tests import brute_force as brute
from tests.lender import make_tables, write_tables
from tests.support import assert_matches_sql, assert_same_rows, read_records


def get_jobs_with_option(option: str) -> list[str]:
    return [
        name
        for name, job in JOBS.items()
        if option in inspect.signature(job).parameters
    ]


def copy_without_tables(data_dir: str, target_dir, *tables: str) -> str:
    return str(
        shutil.copytree(
            data_dir,
            target_dir,
            ignore=shutil.ignore_patterns(*(f"{t}.parquet" for t in tables)),
        )
    )


@pytest.mark.parametrize(
    "job", sorted(set(get_jobs_with_option("model_dir")) - {"model_input_coverage"})
)
def test_job_loads_model_only_from_model_dir(spark, small_dir, tmp_path, job):
    with pytest.raises(MissingModelError, match=tmp_path.name):
        JOBS[job](spark, small_dir, model_dir=str(tmp_path))


@pytest.mark.parametrize(
    "job, not_approved",
    [
        (
            "champion_challenger_swaps",
            "'Decline' IN (champion_decision, model_decision)",
        ),
        ("counter_offers", "TRUE"),
        ("decline_reasons", "TRUE"),
        ("fairness_audit", "approval_rate < 1"),
        ("feature_ablation", "n_decisions_changed > 0"),
        ("partial_dependence", "approve_share < 1"),
        ("score_portfolio", "decision <> 'Approve'"),
        ("session_decision_changes", "TRUE"),
        ("stream_daily_decision_mix", "decision <> 'Approve'"),
        ("stream_latest_session_decision", "decision <> 'Approve'"),
        ("stream_underwriting", "decision <> 'Approve'"),
    ],
)
def test_review_band_at_one_approves_all_applicants(spark, tmp_path, job, not_approved):
    tables = make_tables()
    # Null out the numeric features: an extreme value would give a PD of exactly 1, which no band approves.
    for application in tables["applications"]:
        application.update(dict.fromkeys(LOAN_FEATURES.numeric))
    result = JOBS[job](
        spark, write_tables(tmp_path, tables), review_from=1.0, decline_from=1.0
    )
    assert result.filter(not_approved).collect() == []


def test_newly_saved_model_can_be_used_as_challenger(spark, small_dir, tmp_path):
    name, model = next(
        entry for entry in load_models(spark, small_dir).items() if entry[0] != CHAMPION
    )
    save_model(spark, model, str(tmp_path), name)
    expected = [
        row
        for row in monitoring.champion_challenger_swaps(spark, small_dir).collect()
        if row[0] == name
    ]
    assert expected
    assert_same_rows(
        monitoring.champion_challenger_swaps(spark, small_dir, str(tmp_path)), expected
    )


def test_jobs_run_with_published_form_and_no_loan_book(
    spark, odd_dir, tmp_path, either_size
):
    work_dir = copy_without_tables(odd_dir, tmp_path / "desk", "loan_book")
    underwriting.publish_application_form(spark, odd_dir, work_dir)
    for job in ("underwrite_applications", "what_if_curves"):
        assert_matches_sql(JOBS[job](spark, work_dir, form_dir=work_dir), job, odd_dir)


def test_published_form_is_ignored_without_form_dir(
    spark, small_dir, odd_dir, tmp_path
):
    work_dir = copy_without_tables(odd_dir, tmp_path / "desk")
    underwriting.publish_application_form(spark, small_dir, work_dir)
    assert_matches_sql(
        underwriting.underwrite_applications(spark, work_dir),
        "underwrite_applications",
        odd_dir,
    )


def test_segment_ranking_applies_filters(spark, odd_dir, tmp_path):
    filters = {
        "purpose": ["PU1", "PU2"],
        "housing": [],
        "checking_status": ["CK1", "CK3"],
    }
    saved_filter = {
        "filter_id": 1,
        **{f"{feature}_codes": codes for feature, codes in filters.items()},
    }
    data_dir = write_tables(tmp_path, make_tables() | {"saved_filters": [saved_filter]})
    ranked_df = portfolio.default_rate_by_segment(
        spark, data_dir, **filters, labelled=True
    )
    assert_matches_sql(
        ranked_df.selectExpr("1L AS filter_id", "*"), "saved_filter_segments", data_dir
    )


def test_metrics_support_custom_thresholds(spark, odd_dir):
    thresholds = [0.125, 0.7]
    runs = brute.read_runs(odd_dir)
    accuracies = {
        run: [float(np.mean((pd >= t) == y)) for t in thresholds]
        for run, (y, pd) in runs.items()
    }
    report_df = evaluation.metrics_report(spark, odd_dir, thresholds=thresholds)
    expected = [(run, *values) for run, values in accuracies.items()]
    assert_same_rows(
        report_df.select("run_name", "accuracy_12_5", "accuracy_70"), expected
    )
    accuracy_df = evaluation.confusion_at_thresholds(spark, odd_dir, thresholds).select(
        "run_name", "threshold", "accuracy"
    )
    assert_same_rows(
        accuracy_df,
        [
            (run, *pair)
            for run, values in accuracies.items()
            for pair in zip(thresholds, values)
        ],
    )


def test_written_portfolio_report_includes_titles_and_code_labels(
    spark, small_dir, tmp_path
):
    returned_df = portfolio.portfolio_report(spark, small_dir, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "sections"))
    assert_same_rows(written_df.select(*returned_df.columns), returned_df.collect())
    [title] = [
        row["title"]
        for row in read_records(small_dir, "feature_titles")
        if row["feature"] == "purpose"
    ]
    [label] = [
        row["meaning"]
        for row in read_records(small_dir, "code_labels")
        if row["code"] == "PU1"
    ]
    assert_same_rows(
        written_df.filter("item = 'PU1'").select("title", "display_text"),
        [(title, f"{label} - PU1")],
    )


@pytest.mark.parametrize("job", ["category_profile", "decode_loans", "numeric_profile"])
def test_missing_label_tables_are_treated_as_empty(spark, tmp_path, job):
    empty_labels_dir = write_tables(
        tmp_path / "empty", make_tables() | {"code_labels": [], "feature_titles": []}
    )
    missing_labels_dir = copy_without_tables(
        empty_labels_dir, tmp_path / "without", "code_labels", "feature_titles"
    )
    assert_matches_sql(JOBS[job](spark, missing_labels_dir), job, empty_labels_dir)

"""Test jobs on empty, tiny, constant and extreme inputs, and with non-default options."""

import random
from dataclasses import astuple
from datetime import datetime

import pytest

from lendspark.errors import EmptyFeatureError
from lendspark.operators.forms import ApplicationForm, build_form_table
from lendspark.operators.preprocessing import (
    build_sparse_design_matrix,
    build_design_table,
    fit_design,
)
from lendspark.plans import inputs, portfolio, underwriting
from lendspark.plans.catalog import JOBS
from lendspark.plans.sql import list_sql_jobs
from lendspark.schema import LOAN_FEATURES, FeatureSpec
from lendspark.session import TASK_ROWS
from tests.lender import make_features, make_tables, write_tables
from tests.support import assert_matches_sql, assert_same_rows, read_records, settings


@pytest.fixture(scope="module")
def one_loan_dir(tmp_path_factory):
    """Write a dataset with one loan and one model, leaving all other tables empty."""
    tables = make_tables()
    loan = {
        "loan_id": 1,
        "opened_at": datetime(2024, 2, 29),
        **make_features(random.Random(1), odd_share=0),
    }
    model_tables = {
        name: [row for row in tables[name] if row["model_name"] == "champion"]
        for name in ("risk_models", "model_terms")
    }
    return write_tables(
        tmp_path_factory.mktemp("one"),
        dict.fromkeys(tables, ()) | model_tables | {"loan_book": [loan]},
    )


@pytest.fixture(scope="module")
def no_loans_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("none"), make_tables() | {"loan_book": []}
    )


@pytest.mark.parametrize("job", list_sql_jobs())
def test_single_loan_with_empty_tables_matches_sql(spark, one_loan_dir, job):
    assert_matches_sql(JOBS[job](spark, one_loan_dir), job, one_loan_dir)


@pytest.mark.parametrize(
    "job",
    [
        "approx_branch_profile",
        "approx_calibration_curve",
        "approx_ranking_metrics",
        "artifact_status",
        "bootstrap_auc_interval",
        "branch_models",
        "isotonic_recalibration",
        "model_card_report",
        "sigmoid_recalibration",
    ],
)
def test_empty_input_returns_no_rows(spark, one_loan_dir, job):
    assert JOBS[job](spark, one_loan_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        "balanced_weights",
        "band_sweep",
        "branch_risk_ranking",
        "feature_associations",
        "merge_outcome_reports",
        "numeric_profile",
        "portfolio_report",
        "saved_filter_histograms",
        "saved_filter_kpis",
        "stratified_folds",
    ],
)
def test_empty_portfolio_matches_sql(spark, no_loans_dir, job):
    assert_matches_sql(JOBS[job](spark, no_loans_dir), job, no_loans_dir)


@pytest.mark.parametrize(
    "job, feature",
    [
        ("fit_preprocessing", "job"),
        ("impute_loans", "age"),
        ("impute_loans", "job"),
        ("standardize_loans", "age"),
    ],
)
def test_all_null_feature_raises_error_with_feature_name(
    spark, odd_dir, tmp_path, job, feature
):
    loans = [{**loan, feature: None} for loan in read_records(odd_dir, "loan_book")]
    with pytest.raises(EmptyFeatureError, match=feature):
        JOBS[job](spark, write_tables(tmp_path, {"loan_book": loans}))


@pytest.mark.parametrize(
    "job",
    [
        "band_sweep",
        "fit_preprocessing",
        "partial_dependence",
        "saved_filter_histograms",
        "stratified_folds",
    ],
)
def test_extreme_integers_do_not_overflow(spark, tmp_path, job):
    tables = make_tables()
    for index, loan in enumerate(tables["loan_book"][:200]):
        loan["loan_id"] = -(2**63) + index if index % 2 else 2**63 - 1 - index
        loan["credit_amount"] = -(2**31) if index % 3 else 2**31 - 1
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(JOBS[job](spark, data_dir), job, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        "category_profile",
        "encode_applications",
        "fairness_audit",
        "feature_drift",
        "fit_preprocessing",
        "validate_applications",
    ],
)
def test_high_cardinality_features_match_sql(spark, tmp_path, job):
    tables = make_tables()
    for loan in tables["loan_book"]:
        loan["job"] = loan["foreign_worker"] = f"J{loan['loan_id']}"
    for application in tables["applications"]:
        application["job"] = f"J{15 * application['submission_id']}"
    data_dir = write_tables(tmp_path, tables)
    with settings(spark, {TASK_ROWS: "100"}):
        assert_matches_sql(JOBS[job](spark, data_dir), job, data_dir)


@pytest.mark.parametrize("coef", [0.0, -0.4, 1e-300, 50.0])
def test_counter_offers_match_sql_for_any_amount_coefficient(spark, tmp_path, coef):
    tables = make_tables()
    for term in tables["model_terms"]:
        if term["feature"] == "credit_amount":
            term["coef"] = coef
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(
        underwriting.counter_offers(spark, data_dir), "counter_offers", data_dir
    )


def test_underwriting_rerun_with_new_band_overwrites_decisions(
    spark, odd_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("not the job's")
    n_submissions = underwriting.underwrite_applications(
        spark, odd_dir, str(tmp_path)
    ).count()
    underwriting.underwrite_applications(
        spark, odd_dir, str(tmp_path), review_from=0.5, decline_from=0.5
    )

    decisions = spark.read.parquet(str(tmp_path / "decisions")).collect()
    assert len(decisions) == n_submissions and (tmp_path / "notes.txt").exists()
    assert all(
        row.decision == ("Approve" if row.pd_default < 0.5 else "Decline")
        for row in decisions
    )


@pytest.mark.parametrize("housing", [(), ("HS1", "HS3"), ("HS9",)])
def test_portfolio_report_applies_filters(spark, odd_dir, tmp_path, housing):
    report_df = portfolio.portfolio_report(
        spark, odd_dir, str(tmp_path), purpose=(), housing=housing, checking_status=()
    )

    loans = read_records(odd_dir, "loan_book")
    expected_ids = sorted(
        loan["loan_id"] for loan in loans if not housing or loan["housing"] in housing
    )
    preview_df = spark.read.parquet(str(tmp_path / "preview"))
    assert report_df.filter("section_name = 'total'").first().n_loans == len(
        expected_ids
    )
    assert [row.loan_id for row in preview_df.collect()] == expected_ids[:50]
    assert {*LOAN_FEATURES.features, "pd_default"} < set(preview_df.columns)


@pytest.mark.parametrize(
    "spec", [FeatureSpec(("age",), ("age",)), FeatureSpec(("job", "housing"), ())]
)
def test_designs_and_forms_support_numeric_only_or_categorical_only_specs(
    spark, odd_dir, spec
):
    loans_df = inputs.load_loans(spark, odd_dir)
    expected_terms = [
        (term.name, index, *astuple(term))
        for index, term in enumerate(fit_design(loans_df, spec).terms)
    ]
    design_df = build_design_table(loans_df, spec)
    assert_same_rows(design_df, expected_terms)
    assert (
        build_sparse_design_matrix(loans_df, design_df, ["loan_id"], spec).count()
        == len(spec.features) * loans_df.count()
    )
    assert ApplicationForm.from_table(
        build_form_table(loans_df, spec), spec
    ) == ApplicationForm.from_portfolio(loans_df, spec)


def test_large_confusion_map_keeps_last_value_of_duplicate_keys(spark, tmp_path):
    entries = ", ".join(
        f'"{index % 40_000}": {{"tn": {index}}}' for index in range(80_000)
    )
    text = f'{{"confusion_at_thresholds": {{{entries}}}}}'
    artifacts = [{"run_name": "long", "file_name": "metrics.json", "file_text": text}]
    counts_df = JOBS["stored_confusion_counts"](
        spark, write_tables(tmp_path, {"artifact_files": artifacts})
    )
    assert dict(counts_df.select("threshold_key", "tn").collect()) == {
        str(key): 40_000 + key for key in range(40_000)
    }

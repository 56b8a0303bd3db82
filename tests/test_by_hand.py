"""Test jobs end to end on small inputs with hand-calculated expected results."""

import math
from datetime import datetime

import pytest

from lendspark.functions.numbers import logistic
from lendspark.plans import evaluation, portfolio, underwriting
from lendspark.runtime import create_local_dataframe
from lendspark.schema import LOAN_FEATURES
from tests.lender import write_tables
from tests.support import assert_same_rows


def write_predictions_dir(output_dir, labels: list[int], scores: list[float]) -> str:
    rows = [
        {"run_name": "run", "y_true": y, "pd_default": score}
        for y, score in zip(labels, scores, strict=True)
    ]
    return write_tables(output_dir, {"predictions": rows})


@pytest.mark.parametrize(
    "limit, below, from_there",
    [(0.2, "Approve", "Manual Review"), (0.35, "Manual Review", "Decline")],
)
def test_pd_equal_to_band_threshold_gets_stricter_decision(
    spark, tmp_path, limit, below, from_there
):
    log_odds = math.log(limit / (1 - limit))
    candidates_df = create_local_dataframe(
        spark,
        [(log_odds + step * math.ulp(log_odds),) for step in range(-8, 9)],
        "z double",
    )
    intercept = candidates_df.filter(f"{logistic('z')} = {limit}D").first().z

    baseline = {
        feature: 0 if feature in LOAN_FEATURES.numeric else "A"
        for feature in LOAN_FEATURES.features
    }
    cases = {1: baseline, 2: {**baseline, "age": 1}}
    term = {
        "model_name": "champion",
        "code": "",
        "fill_value": 0.0,
        "center": 0.0,
        "spread": 1.0,
    }
    tables = {
        "loan_book": [
            {"loan_id": case_id, **features} for case_id, features in cases.items()
        ],
        "applications": [
            {"submission_id": case_id, "submitted_at": datetime(2025, 1, 1), **features}
            for case_id, features in cases.items()
        ],
        "risk_models": [
            {
                "model_name": "champion",
                "c_value": 1.0,
                "l1_ratio": 0.0,
                "intercept": intercept,
            }
        ],
        "model_terms": [
            {**term, "feature": feature, "coef": -1e-12 * (feature == "age")}
            for feature in baseline
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    for job in (portfolio.score_portfolio, underwriting.underwrite_applications):
        at_threshold, below_threshold = sorted(job(spark, data_dir).collect())
        assert (at_threshold.pd_default, at_threshold.decision) == (limit, from_there)
        assert (
            limit - 1e-12 < below_threshold.pd_default < limit
            and below_threshold.decision == below
        )


def test_roc_curve_drops_only_points_between_identical_steps(spark, tmp_path):
    labels = [1, 1, 1, 0, 0, 0, 1, 0, 0]
    scores = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.3, 0.1]
    curve_df = evaluation.roc_curve(
        spark, write_predictions_dir(tmp_path, labels, scores)
    ).select("threshold", "fpr", "tpr")
    expected_points = [
        (0.9, 0.0, 0.25),
        (0.7, 0.0, 0.75),
        (0.4, 0.6, 0.75),
        (0.3, 0.8, 1.0),
        (0.1, 1.0, 1.0),
    ]
    assert_same_rows(curve_df, [(math.inf, 0.0, 0.0), *expected_points])


def test_tied_scores_share_a_calibration_bin_and_leave_others_empty(spark, tmp_path):
    # With 11 scores, the 9 interior bin edges are the 2nd through 10th scores.
    labels = [0, 0, 0, 0, 0, 1, 0, 1, 1, 1, 1]
    scores = [0.1] * 6 + [0.5] * 4 + [0.9]
    bins_df = evaluation.calibration_curve(
        spark, write_predictions_dir(tmp_path, labels, scores)
    ).drop("run_name")
    assert_same_rows(bins_df, [(0, 6, 0.1, 1 / 6), (5, 4, 0.5, 0.75), (9, 1, 0.9, 1.0)])

"""Jobs that evaluate and recalibrate training runs using their holdout predictions.

Only predictions with a label of 0 or 1 and a score from 0 to 1 are used. Rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.credit import DEFAULT_THRESHOLD, REPORT_THRESHOLDS
from lendspark.functions.sql import named_columns
from lendspark.learning import bootstrap, recalibration
from lendspark.operators import comparison, confusion, ranking, reports, sketches
from lendspark.operators.sampling import DEFAULT_SEED
from lendspark.operators.scoring import with_prediction
from lendspark.plans import inputs
from lendspark.runtime import cached, run_concurrently, new_scratch_path
from lendspark.sources.csv_files import read_run_predictions, write_predictions
from lendspark.sources.files import join_path, resolve_output_path, write_table
from lendspark.sources.metrics_json import read_metrics, write_metrics_documents


def metrics_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Sequence[float] = REPORT_THRESHOLDS,
) -> DataFrame:
    """Export each run's holdout metrics as a nested JSON document, along with its ROC points.

    A document contains ROC-AUC, average precision, Brier score and the confusion counts at the `thresholds`.
    Overwrites `documents` and `roc_points`, and returns one row per run as read back from the documents, with an
    `accuracy_<percent>` column for each threshold.
    """
    report_dir, thresholds = output_dir or new_scratch_path(
        spark, "metrics"
    ), _validate_thresholds(thresholds)
    with cached(
        ranking.build_score_table(inputs.load_valid_predictions(spark, data_dir))
    ) as score_table:
        documents = reports.build_metrics_documents(score_table, thresholds=thresholds)
        run_concurrently(
            spark,
            lambda: write_metrics_documents(
                documents, join_path(report_dir, "documents")
            ),
            lambda: write_table(
                ranking.roc_points(score_table), join_path(report_dir, "roc_points")
            ),
        )
    column_names = (
        f"accuracy_{100 * threshold:.12g}".replace(".", "_") for threshold in thresholds
    )
    accuracy_exprs = {
        name: f"confusion_at_thresholds['{t}'].accuracy"
        for name, t in zip(column_names, thresholds)
    }
    metrics = read_metrics(spark, join_path(report_dir, "documents"))
    return metrics.select(
        "run_name",
        "n",
        "default_rate",
        "roc_auc",
        "avg_precision",
        "brier",
        *named_columns(**accuracy_exprs),
    )


def predictions_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Export the predictions as CSV with a header, read them back losslessly and classify them.

    Overwrites `predictions_csv`, an export for tools that cannot read Parquet. Returns the rows of those files with
    `predicted_default`.
    """
    csv_dir = resolve_output_path(spark, output_dir, "predictions_csv")
    write_predictions(inputs.load_valid_predictions(spark, data_dir), csv_dir)
    return with_prediction(read_run_predictions(spark, csv_dir), threshold)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC curve, dropping redundant intermediate points.

    Returns one row per run and retained threshold, plus the origin at a threshold of infinity. A rate is
    null if the run has no rows of the corresponding class.
    """
    return ranking.roc_points(
        ranking.build_score_table(inputs.load_valid_predictions(spark, data_dir))
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full precision-recall curve.

    Returns one row per run and distinct score, and an end point with precision 1 and recall 0 at infinity.
    """
    return ranking.compute_precision_recall_points(
        ranking.build_score_table(inputs.load_valid_predictions(spark, data_dir))
    )


def confusion_at_thresholds(
    spark: SparkSession, data_dir: str, thresholds: Sequence[float] = REPORT_THRESHOLDS
) -> DataFrame:
    """Compute each run's confusion counts and accuracy, by default at the review band's two thresholds and at 0.5.

    Returns one row per run and threshold. A score equal to the threshold predicts a default.
    """
    return confusion.build_confusion_table(
        inputs.load_valid_predictions(spark, data_dir), _validate_thresholds(thresholds)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion counts, accuracy, precision and recall at thresholds in 1% steps.

    Returns 101 rows per run, from which a threshold can be chosen without another pass over the predictions. A rate
    with a zero denominator is 0.
    """
    return confusion.sweep_thresholds(inputs.load_valid_predictions(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's mean PD with the observed default rate in ten quantile bins.

    The two agree where PDs are well calibrated. Returns one row per run and non-empty bin; tied scores share a
    bin, so bin sizes may differ.
    """
    return ranking.compute_calibration_bins(
        ranking.build_score_table(inputs.load_valid_predictions(spark, data_dir))
    )


def gains_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative gains: defaults captured by declining the riskiest 5%, 10% and so on of loans.

    Returns 20 rows per run with the `cutoff` score, the share of defaults captured, the lift over declining at random
    and the default rate of the remaining loans. Loans that tie with the cutoff are all declined.
    """
    return ranking.compute_cumulative_gains(
        ranking.build_score_table(inputs.load_valid_predictions(spark, data_dir))
    )


def best_thresholds(
    spark: SparkSession,
    data_dir: str,
    missed_default_cost: int = ranking.MISSED_DEFAULT_COST,
    lost_loan_cost: int = ranking.LOST_LOAN_COST,
) -> DataFrame:
    """Find each run's minimum-cost cutoff, and the one that best separates defaults from good loans.

    An accepted default costs `missed_default_cost` and a declined good loan `lost_loan_cost`. Separation is the
    Kolmogorov-Smirnov statistic, `ks`. Returns one row per run; a threshold of infinity means no loans are declined.
    """
    score_table = ranking.build_score_table(
        inputs.load_valid_predictions(spark, data_dir)
    )
    return ranking.find_optimal_cutoffs(
        score_table, ranking.BY_RUN, missed_default_cost, lost_loan_cost
    )


def compare_runs(
    spark: SparkSession, data_dir: str, main_run: str = comparison.MAIN_RUN
) -> DataFrame:
    """Test whether each run ranks loans better than the main run does, on the loans that both scored.

    Returns one row per run that shares loans with `main_run`. The two AUCs differ significantly if they are more than
    about twice `diff_se` apart. `n_flipped` counts the loans that the runs classify differently at a threshold of 0.5.
    """
    return comparison.compare_with_main(
        inputs.load_valid_predictions(spark, data_dir), main_run
    )


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's holdout metrics by portfolio segment, to find where a model underperforms.

    Predictions are joined to booked loans to get their segments; unmatched predictions are dropped. Returns one row
    per run, filter feature and category.
    """
    return comparison.evaluate_by_segment(
        inputs.load_valid_predictions(spark, data_dir),
        inputs.load_loans(spark, data_dir),
    )


def bootstrap_auc_interval(
    spark: SparkSession,
    data_dir: str,
    n_resamples: int = bootstrap.N_RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each run's ROC-AUC.

    Returns one row per run: the exact AUC, and the standard deviation and interval bounds over `n_resamples`
    resamples. All are null for a single-class run.
    """
    return bootstrap.auc_intervals(
        inputs.load_valid_predictions(spark, data_dir),
        n_resamples=n_resamples,
        seed=seed,
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's score percentiles without sorting its scores.

    Returns nine rows per run, from the 1st percentile to the 99th. Each is an observed score with a relative rank
    error of at most 0.02%.
    """
    return sketches.estimate_score_percentiles(
        inputs.load_valid_predictions(spark, data_dir)
    )


def approx_calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's calibration curve from approximate decile edges, for very large holdouts.

    Returns ten rows per run. Only the edges are estimates; counts and means are exact for those edges.
    """
    return sketches.estimate_calibration(inputs.load_valid_predictions(spark, data_dir))


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC-AUC and Kolmogorov-Smirnov statistic in one pass, to within 0.002.

    Returns one row per run, with exact class counts. The estimates are null unless both classes occur.
    """
    return sketches.estimate_ranking_metrics(
        inputs.load_valid_predictions(spark, data_dir)
    )


def compact_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a 101-point ROC curve per run, small enough to embed in a document regardless of holdout size.

    Returns the best true positive rate at each false positive rate in 1% steps, for runs with both classes.
    """
    return sketches.estimate_roc_curve(inputs.load_valid_predictions(spark, data_dir))


def sigmoid_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per run to convert its scores into calibrated probabilities.

    Class-balanced fits overstate PD. The calibrated log-odds are `slope` times the score's log-odds plus `shift`.
    Returns one row per run, with the Brier score before and after calibration.
    """
    return recalibration.fit_platt_scaling(
        inputs.load_valid_predictions(spark, data_dir)
    )


def isotonic_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression per run, mapping scores to probability of default as a step function.

    Returns one row per run and step: a range of scores and their observed default rate, `calibrated_pd`, which
    increases with each step.
    """
    return recalibration.fit_isotonic_regression(
        inputs.load_valid_predictions(spark, data_dir)
    )


def _validate_thresholds(thresholds: Sequence[float]) -> list[float]:
    if not thresholds:
        raise ValueError("give at least one threshold")
    return list(dict.fromkeys(map(float, thresholds)))

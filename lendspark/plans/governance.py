"""Model cards and other governance reports built from saved models and archived artifacts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.credit import DEFAULT_THRESHOLD
from lendspark.functions.sql import named_columns
from lendspark.operators import confusion, ranking, reports
from lendspark.operators.metrics_audit import SUMMARY_METRICS, audit_metrics
from lendspark.operators.outcomes import apply_reports, standing_reports
from lendspark.operators.promotion import rank_models
from lendspark.plans import inputs
from lendspark.runtime import cached, run_concurrently, new_scratch_path, spread
from lendspark.sources import artifacts
from lendspark.sources.csv_files import (
    read_coefficient_tables,
    write_coefficient_tables,
)
from lendspark.sources.files import join_path, resolve_output_path, write_table
from lendspark.sources.models import CHAMPION, load_models, release_model
from lendspark.sources.tables import read_table


def model_card_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    top_n: int = reports.TOP_COEFFICIENTS,
) -> DataFrame:
    """Write a model card for each run: stored metrics, confusion counts, evaluation curves and top coefficients.

    A missing or corrupt artifact leaves only its own sections empty. Overwrites `summary`, `roc_points`,
    `calibration`, `precision_recall` and `top_coefficients`.

    Returns the summary, one row per run: the `stored_` values from its metrics file, and the confusion counts and
    rates computed from its predictions at `threshold`.
    """
    report_dir = output_dir or new_scratch_path(spark, "cards")
    artifact_files = _read_archive(spark, data_dir)
    predictions = inputs.load_valid_predictions(spark, data_dir)
    summary = (
        _read_runs(spark, data_dir)
        .select("run_name")
        .join(artifacts.parse_stored_metrics(artifact_files), "run_name", "left")
        .join(
            confusion.compute_confusion_at_threshold(predictions, threshold),
            "run_name",
            "left",
        )
        .fillna(0, ["n", *confusion.CONFUSION_CELLS])
    )
    with cached(ranking.build_score_table(predictions).drop("previous")) as scores:
        sections = {
            "summary": summary,
            "roc_points": inputs.load_stored_roc_curves(spark, data_dir),
            "calibration": ranking.compute_calibration_bins(scores),
            "precision_recall": ranking.compute_precision_recall_points(scores),
            "top_coefficients": reports.top_coefficients(
                artifacts.parse_stored_coefficients(artifact_files), n=top_n
            ),
        }
        write_tasks = (
            partial(write_table, df, join_path(report_dir, name))
            for name, df in sections.items()
        )
        return run_concurrently(spark, *write_tasks)[0]


def artifact_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which artifacts are present and readable for each training run.

    Returns one row per run. Each file's state is 'ok', 'missing', 'empty', 'unreadable' (metrics only) or
    'bad_columns' (coefficients only). A run is 'Loaded' if its metrics are 'ok'.
    """
    artifact_files = _read_archive(spark, data_dir)
    return (
        _read_runs(spark, data_dir)
        .join(artifacts.get_metrics_file_states(artifact_files), "run_name", "left")
        .join(artifacts.get_coefficient_file_states(artifact_files), "run_name", "left")
        .select("run_name", "metrics_state", "coefficients_state", "n_predictions")
        .fillna("missing", ["metrics_state", "coefficients_state"])
        .select(
            "*",
            *named_columns(
                load_status="IF(metrics_state = 'ok', 'Loaded', 'Partially loaded')"
            ),
        )
    )


def stored_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the confusion counts from all archived metrics files, with each run's best hyperparameters.

    Returns one row per run and threshold key, with the values as stored. Malformed values become null, and unreadable
    files are skipped.
    """
    return artifacts.parse_stored_confusions(_read_archive(spark, data_dir))


def stored_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the ROC arrays from all archived metrics files into a table of points.

    Returns one row per run and array index, with the values as stored. Files whose three arrays are missing or
    differ in length are skipped.
    """
    return inputs.load_stored_roc_curves(spark, data_dir)


def top_stored_coefficients(
    spark: SparkSession, data_dir: str, top_n: int = reports.TOP_COEFFICIENTS
) -> DataFrame:
    """Read each run's archived coefficient file, validate its columns and select the largest coefficients.

    Returns up to `top_n` rows per run by stored magnitude. Skips malformed records and files missing any of the
    `feature`, `coef` and `abs_coef` columns.
    """
    return reports.top_coefficients(
        artifacts.parse_stored_coefficients(_read_archive(spark, data_dir)), n=top_n
    )


def coefficient_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each saved model's coefficients as CSV with a header, then read them back and rank them by magnitude.

    Overwrites `coefficients` with one file per model. Returns one row per model and term, excluding the intercept.
    """
    output_path = resolve_output_path(spark, output_dir, "coefficients")
    write_coefficient_tables(
        reports.get_named_coefficients(read_table(spark, data_dir, "model_terms")),
        output_path,
    )
    return reports.rank_coefficients(
        read_coefficient_tables(spark, output_path), ["model_name"]
    )


def audit_stored_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute each run's archived metrics from its predictions at the stored thresholds, and flag mismatches.

    Overwrites and returns `findings`: one row per run and metric, with `threshold_key` for the confusion counts. The
    `verdict` is 'agrees', 'differs', or 'unchecked' if either value is missing. Unreadable files are skipped.
    To evaluate other thresholds, use `confusion_at_thresholds`.
    """
    artifact_files = _read_archive(spark, data_dir)
    stored_metrics = artifacts.parse_stored_metrics(
        artifact_files, list(SUMMARY_METRICS)
    )
    confusion_counts = artifacts.parse_stored_confusions(
        artifact_files, whole_counts=False
    )
    findings = audit_metrics(
        stored_metrics, confusion_counts, inputs.load_valid_predictions(spark, data_dir)
    )
    return write_table(findings, resolve_output_path(spark, output_dir, "findings"))


def promote_best_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate every saved model against the portfolio's current outcomes, and release the best one for scoring.

    Selects the highest ROC-AUC, preferring the champion on a tie. Each run adds a version under `releases`, with
    the model, its metrics and its coefficients. Jobs given `output_dir` as their `model_dir` use the latest
    complete version. Returns one row per model.
    """
    models = load_models(spark, data_dir)
    latest_reports = standing_reports(read_table(spark, data_dir, "outcome_reports"))
    leaderboard = rank_models(
        apply_reports(read_table(spark, data_dir, "loan_book"), latest_reports),
        models,
        CHAMPION,
    )
    promoted = leaderboard.filter("is_promoted")
    release_model(
        models[promoted.first().model_name],
        promoted,
        output_dir or new_scratch_path(spark, "release"),
    )
    return leaderboard


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(inputs.artifact_files(spark, data_dir))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run that has predictions or artifacts. `n_predictions` includes invalid predictions."""
    predictions = inputs.load_all_predictions(spark, data_dir).selectExpr(
        "run_name", "1 AS n"
    )
    files = inputs.artifact_files(spark, data_dir).selectExpr("run_name", "0 AS n")
    return (
        predictions.union(files)
        .groupBy("run_name")
        .agg(*named_columns(n_predictions="sum(n)"))
    )

"""Read and write training run artifacts: model, metrics, holdout predictions and coefficients."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.sql import literal, named_columns
from lendspark.model import RiskModel
from lendspark.operators import ranking, reports
from lendspark.operators.joins import lookup_join
from lendspark.operators.ordering import with_row_number
from lendspark.runtime import (
    cached,
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from lendspark.sources.artifacts import (
    COEFFICIENTS_FILE,
    METRICS_FILE,
    PREDICTIONS_FILE,
)
from lendspark.sources.csv_files import (
    read_predictions,
    scan_predictions,
    write_coefficients,
    write_predictions,
)
from lendspark.sources.files import join_path, glob_exists, path_part_expr, write_table
from lendspark.sources.metrics_json import CURVE_LINE, write_metrics_document
from lendspark.sources.models import save_model
from lendspark.sources.tables import SCHEMAS

MODEL_FOLDER = "model"
ROC_FOLDER = "roc_points"


def export_run(model: RiskModel, predictions: DataFrame, folder: str) -> dict[str, Any]:
    """Overwrite the run artifacts in `folder` and return the metrics, excluding the ROC curve.

    Metrics are computed from the saved predictions. The full ROC curve is written both to the metrics document
    and to a `roc_points` table, which can be read in parallel.
    """
    spark = predictions.sparkSession
    run_concurrently(
        spark,
        lambda: write_predictions(predictions, join_path(folder, PREDICTIONS_FILE)),
        lambda: save_model(spark, model, join_path(folder, MODEL_FOLDER)),
        lambda: write_coefficients(spark, model, join_path(folder, COEFFICIENTS_FILE)),
    )
    saved_predictions = read_predictions(spark, join_path(folder, PREDICTIONS_FILE))
    with cached(ranking.build_score_table(saved_predictions, keys=[])) as scores:
        roc_points = ranking.roc_points(scores, keys=[])
        metrics, saved_roc_points = run_concurrently(
            spark,
            reports.build_metrics_documents(scores, keys=[]).first,
            lambda: write_table(roc_points, join_path(folder, ROC_FOLDER)),
        )
    best_params = {
        "model__C": model.penalty.c_value,
        "model__l1_ratio": model.penalty.l1_ratio,
    }
    document = {**metrics.asDict(recursive=True), "best_params": best_params}
    write_metrics_document(document, saved_roc_points, join_path(folder, METRICS_FILE))
    return document


def read_run_artifacts(spark: SparkSession, root: str) -> DataFrame:
    """Build the `artifact_files` table from the run folders under `root`, using folder names as run names.

    For runs with a `roc_points` table, ROC curve lines are filtered out of the metrics file as it is read, so row
    size does not grow with the holdout set. Use `read_run_roc_points` to read those values.
    """
    pattern = join_path(root, "*", f"{{{METRICS_FILE},{COEFFICIENTS_FILE}}}")
    if not glob_exists(spark, pattern):
        return create_local_dataframe(spark, [], SCHEMAS["artifact_files"])
    source_columns = named_columns(
        run_name=path_part_expr("([^/]+)/[^/]+"), file_name=path_part_expr("([^/]+)")
    )
    line_columns = named_columns(
        line="struct(_metadata.file_block_start, monotonically_increasing_id(), value)"
    )
    lines = spark.read.text(pattern, lineSep="\n").select(
        *source_columns, *line_columns
    )
    runs_with_roc_table = materialize(
        _scan_roc_points(spark, root)
        .selectExpr("run_name", "TRUE AS has_table")
        .distinct()
    )
    is_redundant = f"has_table <=> TRUE AND file_name = '{METRICS_FILE}' AND line.value RLIKE {literal(CURVE_LINE)}"
    lines_by_file = (
        lookup_join(lines, runs_with_roc_table, ["run_name"], "left")
        .filter(f"NOT ({is_redundant})")
        .groupBy("run_name", "file_name")
    )
    return lines_by_file.agg(
        *named_columns(
            file_text="array_join(sort_array(collect_list(line)).value, chr(10))"
        )
    )


def read_run_roc_points(spark: SparkSession, root: str) -> DataFrame:
    """Read each run's `roc_points` table, if present, with 0-based point numbers matching its metrics document."""
    numbered = with_row_number(
        _scan_roc_points(spark, root), ["run_name"], ["-threshold"], "point_no"
    )
    return numbered.selectExpr(
        "run_name", "int(point_no - 1) AS point_no", "threshold", "fpr", "tpr"
    )


def read_run_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Build the `predictions` table from the run folders under `root`. `loan_id` is null because the files omit it."""
    pattern = join_path(root, "*", PREDICTIONS_FILE)
    if not glob_exists(spark, pattern):
        return create_local_dataframe(spark, [], SCHEMAS["predictions"])
    id_columns = named_columns(
        run_name=path_part_expr(f"([^/]+)/{PREDICTIONS_FILE}(?:/[^/]+)?"),
        loan_id="bigint(NULL)",
    )
    return scan_predictions(spark, pattern).select(*id_columns, "y_true", "pd_default")


def _scan_roc_points(spark: SparkSession, root: str) -> DataFrame:
    pattern = join_path(root, "*", ROC_FOLDER, "*.parquet")
    schema = "threshold double, fpr double, tpr double"
    if not glob_exists(spark, pattern):
        return create_local_dataframe(spark, [], f"run_name string, {schema}")
    return (
        spark.read.schema(schema)
        .parquet(pattern)
        .select(*named_columns(run_name=path_part_expr("([^/]+)/[^/]+/[^/]+")), "*")
    )

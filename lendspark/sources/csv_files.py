"""Read and write holdout predictions and coefficient tables as CSV files with headers."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.sql import named_columns
from lendspark.model import RiskModel
from lendspark.sources.files import (
    join_path,
    read_or_empty,
    create_overwrite_writer,
    write_text,
)

COEFFICIENT_COLUMNS = ("feature", "coef", "abs_coef")

_COEFFICIENT_SCHEMA = "feature string, coef double, abs_coef double"
_PREDICTION_SCHEMA = "y_true int, pd_default double"

_MODEL_SUBFOLDER = r"IF(model_name RLIKE r'\A[a-z0-9][a-z0-9_-]{0,59}\z', model_name, sha2(model_name, 256))"
# Spark's file discovery skips subfolders whose names start with an underscore.
_MODEL_INDEX = "_index/models"

# RFC 4180 quoting, with whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions(predictions: DataFrame, folder: str) -> None:
    """Overwrite `folder` with CSV files containing `run_name` (if present), `y_true` and `pd_default`."""
    columns = [
        name
        for name in ("run_name", "y_true", "pd_default")
        if name in predictions.columns
    ]
    create_overwrite_writer(predictions.select(*columns)).options(**_CSV_OPTIONS).csv(
        folder
    )


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read one run's predictions, or an empty DataFrame if the path is missing. Fails on an invalid header or value."""
    return read_or_empty(
        spark, path, _PREDICTION_SCHEMA, _create_strict_reader(spark, has_text=False)
    )


def scan_predictions(spark: SparkSession, pattern: str) -> DataFrame:
    """Like `read_predictions`, for all paths that match a glob pattern."""
    return (
        _create_strict_reader(spark, has_text=False)
        .schema(_PREDICTION_SCHEMA)
        .load(pattern)
    )


def read_run_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_predictions`, for files whose first column is `run_name`."""
    schema = f"run_name string, {_PREDICTION_SCHEMA}"
    return read_or_empty(
        spark, path, schema, _create_strict_reader(spark, has_text=True)
    ).fillna({"run_name": ""})


def write_coefficient_tables(coefficients: DataFrame, folder: str) -> None:
    """Overwrite `folder` with one CSV file per `model_name`, each sorted by `abs_coef` descending.

    The partition value is the model name, or its hash if the name is not path-safe. An index table stored
    alongside the partitions maps each one back to its model name.
    """
    with_subfolder_df = coefficients.select(
        "*", *named_columns(subfolder=_MODEL_SUBFOLDER)
    )
    partitioned_df = (
        with_subfolder_df.selectExpr("subfolder AS model_name", *COEFFICIENT_COLUMNS)
        .repartition("model_name")
        .sortWithinPartitions("model_name", F.desc("abs_coef"), "feature")
    )
    create_overwrite_writer(partitioned_df).options(**_CSV_OPTIONS).partitionBy(
        "model_name"
    ).csv(folder)
    create_overwrite_writer(
        with_subfolder_df.select("subfolder", "model_name").distinct()
    ).parquet(join_path(folder, _MODEL_INDEX))


def read_coefficient_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_coefficient_tables`, or return an empty DataFrame if the folder is missing."""
    schema = f"{_COEFFICIENT_SCHEMA}, model_name string"
    coefficients = read_or_empty(
        spark, folder, schema, _create_strict_reader(spark, has_text=True)
    )
    model_index = read_or_empty(
        spark, join_path(folder, _MODEL_INDEX), "subfolder string, model_name string"
    )
    joined_df = coefficients.withColumnRenamed("model_name", "subfolder").join(
        model_index, "subfolder", "left"
    )
    return joined_df.select(
        *COEFFICIENT_COLUMNS,
        *named_columns(model_name="coalesce(model_name, subfolder)"),
    )


def write_coefficients(spark: SparkSession, model: RiskModel, path: str) -> None:
    """Write one model's coefficients to a single CSV file, sorted by absolute value descending."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    writer.writerow(COEFFICIENT_COLUMNS)
    for name, coef in sorted(
        model.named_coefs(), key=lambda entry: (-abs(entry[1]), entry[0])
    ):
        writer.writerow((name, coef, abs(coef)))
    write_text(spark, path, buffer.getvalue())


def read_coefficients(spark: SparkSession, path: str) -> DataFrame:
    """Read one model's coefficients, or an empty DataFrame if the path is missing. Fails on a schema mismatch."""
    return read_or_empty(
        spark, path, _COEFFICIENT_SCHEMA, _create_strict_reader(spark, has_text=True)
    )


def _create_strict_reader(spark: SparkSession, has_text: bool) -> DataFrameReader:
    """Create a fail-fast CSV reader.

    Text fields may contain newlines, so files with text are read in multiline mode and cannot be split.
    Numeric-only files remain splittable.
    """
    options = {**_CSV_OPTIONS, "multiLine": True} if has_text else {"header": True}
    return spark.read.format("csv").options(
        **options, enforceSchema=False, mode="FAILFAST", columnPruning=False
    )

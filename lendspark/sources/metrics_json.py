"""Read and write metrics documents as JSON files."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.functions.sql import named_columns
from lendspark.runtime import create_temp_folder
from lendspark.sources.files import (
    PartFiles,
    join_path,
    is_file,
    read_or_empty,
    create_overwrite_writer,
    write_text,
)

# Matches a line holding a single ROC curve value, as written by `write_metrics_document`.
CURVE_LINE = r"^ {6}(?:[0-9.E-]+|Infinity|null),?$"

_CURVE_ARRAYS = {"fpr": "fpr", "tpr": "tpr", "thresholds": "threshold"}

METRICS_SCHEMA = """
    run_name string, n bigint, default_rate double, roc_auc double, avg_precision double, brier double,
    best_params struct<model__C: double, model__l1_ratio: double>,
    roc_curve struct<fpr: array<double>, tpr: array<double>, thresholds: array<double>>,
    confusion_at_thresholds map<string, struct<
        threshold: double, tn: bigint, fp: bigint, fn: bigint, tp: bigint, accuracy: double>>
"""


def write_metrics_documents(documents: DataFrame, folder: str) -> None:
    """Overwrite `folder` with the documents in JSON Lines format."""
    create_overwrite_writer(documents).json(folder, ignoreNullFields=False)


def write_metrics_document(
    metrics: Mapping[str, Any], roc_points: DataFrame, path: str
) -> None:
    """Write one run's metrics and full ROC curve to a single pretty-printed JSON file.

    The curve arrays are sorted and serialized on the executors, one value per line, so the curve can be any length.
    """
    spark = roc_points.sparkSession
    parts_path = join_path(create_temp_folder(roc_points.sparkSession), "arrays")
    stack_args = ", ".join(
        f"'{name}', {column}" for name, column in _CURVE_ARRAYS.items()
    )
    comma_expr = "IF(coalesce(fpr, 1) = 1 AND coalesce(tpr, 1) = 1, '', ',') AS comma"
    unpivoted = roc_points.selectExpr(
        "threshold",
        comma_expr,
        f"stack({len(_CURVE_ARRAYS)}, {stack_args}) AS (name, number)",
    )
    line_columns = named_columns(
        line="concat('      ', coalesce(string(number), 'null'), comma)"
    )
    unpivoted.orderBy("name", F.desc("threshold")).select(
        "name", *line_columns
    ).write.partitionBy("name").text(parts_path)

    # Use each array's name as a placeholder for its values, then substitute the part files.
    template = (
        json.dumps(
            {**metrics, "roc_curve": {name: [name] for name in _CURVE_ARRAYS}}, indent=2
        )
        + "\n"
    )
    segments = re.split(rf'(?m)^ +"({"|".join(_CURVE_ARRAYS)})"\n', template)
    segments[1::2] = [
        PartFiles(join_path(parts_path, f"name={name}")) for name in segments[1::2]
    ]
    write_text(spark, path, *segments)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read a metrics file or folder using `METRICS_SCHEMA`. Return an empty DataFrame if the path is missing."""
    reader = spark.read.format("json").options(
        multiLine=is_file(spark, path), mode="FAILFAST"
    )
    return read_or_empty(spark, path, METRICS_SCHEMA, reader)

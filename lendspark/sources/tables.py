"""Schemas and readers for the lender's tables, each stored as a `<name>.parquet` file or folder in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lendspark.errors import MissingTableError
from lendspark.schema import LOAN_FEATURES
from lendspark.session import get_max_batch_bytes
from lendspark.sources.files import join_path, is_file, glob_exists, read_or_empty

SCHEMAS = {
    "loan_book": f"""loan_id bigint, branch_id bigint, opened_at timestamp_ntz,
        {LOAN_FEATURES.ddl("int")}, target_raw int""",
    "loan_lines": "file_name string, line_no bigint, line_text string",
    "applications": f"""submission_id bigint, session_id bigint, branch_id bigint,
        submitted_at timestamp_ntz, received_at timestamp_ntz, {LOAN_FEATURES.ddl()}, officer_note string""",
    "outcome_reports": """report_id bigint, loan_id bigint, target_raw int,
        reported_at timestamp_ntz, received_at timestamp_ntz""",
    "predictions": "run_name string, loan_id bigint, y_true int, pd_default double",
    "artifact_files": "run_name string, file_name string, file_text string",
    "risk_models": "model_name string, c_value double, l1_ratio double, intercept double",
    "model_terms": """model_name string, feature string, code string,
        fill_value double, center double, spread double, coef double""",
    "saved_filters": """filter_id bigint, purpose_codes array<string>, housing_codes array<string>,
        employment_since_codes array<string>, checking_status_codes array<string>""",
    "application_form": """feature string, kind string, code string, n_loans bigint,
        min_value double, median_value double, max_value double""",
    "code_labels": "feature string, code string, meaning string",
    "feature_titles": "feature string, title string",
}


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def has_any_table(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains any of the tables in `SCHEMAS`."""
    return glob_exists(spark, table_path(folder, f"{{{','.join(SCHEMAS)}}}"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        _require_table_path(spark, data_dir, name)
    )


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but return an empty DataFrame if the table is missing."""
    return read_or_empty(spark, table_path(data_dir, name), SCHEMAS[name])


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that processes a file backlog in bounded, restartable micro-batches.

    `maxFileAge` is raised because by default Spark skips new files whose modification time is over a week old.
    """
    return spark.readStream.options(
        maxBytesPerTrigger=get_max_batch_bytes(spark), maxFileAge="36500d"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    path = _require_table_path(spark, data_dir, name)
    if is_file(spark, path):
        # The file source requires a folder or glob, so use a glob that matches only this file.
        path = join_path(data_dir, f"{{{name}}}.parquet")
    return file_stream_reader(spark).schema(SCHEMAS[name]).parquet(path)


def _require_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = table_path(data_dir, name)
    if not glob_exists(spark, path):
        raise MissingTableError(f"no table {name}: {path} is missing")
    return path

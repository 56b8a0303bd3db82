"""Streaming ingestion of loan files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.sql import named_columns
from lendspark.runtime import spread
from lendspark.sources.files import join_path
from lendspark.sources.loan_files import (
    number_lines,
    read_accepted,
    read_quarantine,
    write_accepted_and_quarantine,
)
from lendspark.streaming.runner import batch_folder, run_stream


def ingest_loan_files(
    lines: DataFrame, folder: str, interval: str | None = None
) -> None:
    """Ingest a stream of lines into `folder`, appending valid loans and quarantining rejected lines.

    The stream can contain either numbered lines or raw lines from `scan_loan_files`.
    """

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        numbered = spread(batch) if "line_no" in batch.columns else number_lines(batch)
        write_accepted_and_quarantine(
            numbered, batch_folder(join_path(folder, "lines"), batch_no)
        )

    run_stream(lines, folder, process_batch, interval)


def get_ingestion_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted, rejected and default counts and total credit amount for each file ingested so far."""
    accepted = read_accepted(spark, join_path(folder, "lines")).select(
        "file_name", "is_default", "credit_amount"
    )
    rejected = read_quarantine(spark, join_path(folder, "lines")).select(
        "file_name", "reason"
    )
    aggregates = named_columns(
        n_accepted="count(is_default)",
        n_rejected="count(reason)",
        n_defaults="count_if(is_default = 1)",
        total_amount="coalesce(sum(credit_amount), 0D)",
    )
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(*aggregates)
    )

"""Batch ingestion jobs for raw loan files and outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.plans import inputs
from lendspark.runtime import new_scratch_path, create_temp_folder
from lendspark.sources import loan_files
from lendspark.sources.files import join_path, resolve_output_path
from lendspark.sources.stored_portfolio import StoredPortfolio
from lendspark.sources.tables import read_table, table_path


def ingest_loan_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest raw loan files into a typed, labelled table, and quarantine malformed lines.

    Each line has 20 features followed by the target, delimited by spaces, tabs or carriage returns. Blank lines are
    skipped and short lines are padded with nulls. A line is malformed if it has too many fields or an invalid number.
    In `strict` mode, a malformed line raises an error with its file and line number before anything is written.

    Writes `lines`, partitioned into `status=accepted` for loans and `status=rejected` for quarantined lines. Returns
    the accepted loans, keyed by file and line number.
    """
    output_path = resolve_output_path(spark, output_dir, "lines")
    lines = inputs.loan_lines(spark, data_dir)
    if strict:
        loan_files.require_no_rejected_lines(lines)
    loan_files.write_accepted_and_quarantine(lines, output_path)
    return loan_files.read_accepted(spark, output_path)


def validate_loan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each input file's lines by type, and report whether the file would pass a strict load.

    Run this before ingestion to reject an invalid delivery as a whole. Returns one row per file; `first_bad_line`
    identifies the first line with too many fields or a malformed number.
    """
    return loan_files.validate_files(inputs.loan_lines(spark, data_dir))


def rejected_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed input lines with their rejection reasons, so the data provider can correct them.

    Returns one row per rejected line, with its file, line number and text. Nothing is written.
    """
    return loan_files.get_rejected_lines(inputs.loan_lines(spark, data_dir))


def book_delivered_loans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, first_id: int = 1
) -> DataFrame:
    """Assign IDs to incoming loans and append them to `loan_book` in `output_dir`, for use by the portfolio jobs.

    Existing loans keep their IDs, and no line is booked twice. Values are never altered: a loan with a number that
    does not fit the table's integer columns is added to `unbooked_loans` instead, with its values and the rejection
    reason. `loan_book` must be a directory, not a single file. Returns the full loan book.
    """
    base_dir = output_dir or new_scratch_path(spark, "book")
    staging_path = join_path(create_temp_folder(spark), "lines")
    loan_book_path = table_path(base_dir, "loan_book")
    loan_files.require_appendable(spark, loan_book_path)
    loan_files.write_accepted_and_quarantine(
        inputs.loan_lines(spark, data_dir), staging_path
    )
    bookable_loans, unbookable_loans = loan_files.split_bookable(spark, staging_path)
    loan_files.set_aside(unbookable_loans, join_path(base_dir, "unbooked_loans"))
    return loan_files.book_loans(bookable_loans, loan_book_path, first_id)


def merge_outcome_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving and corrected outcomes into a stored portfolio, so that retraining uses current labels.

    Reruns with the same `output_dir` are incremental: stored loans and completed monthly batches are kept, and
    newly booked loans are added. Pass that directory to the training jobs as their `data_dir`.
    """
    portfolio = StoredPortfolio(
        spark, output_dir or new_scratch_path(spark, "portfolio")
    )
    portfolio.add_loans(read_table(spark, data_dir, "loan_book"))
    portfolio.merge(read_table(spark, data_dir, "outcome_reports"))
    return portfolio.read().select(
        "loan_id", "target_raw", "is_default", "report_id", "label_changed"
    )

"""A stored copy of the portfolio, updated by upserting outcome reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.dates import month_start
from lendspark.functions.sql import literal, named_columns
from lendspark.operators.outcomes import (
    LATEST_REPORT_SCHEMA,
    apply_reports,
    standing_reports,
    with_rejection_reason,
)
from lendspark.sources.files import (
    create_append_writer,
    join_path,
    is_complete,
    create_overwrite_writer,
)
from lendspark.sources.keyed_table import KeyedTable
from lendspark.sources.tables import SCHEMAS


def open_latest_report_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table holding the latest report per loan. Raw report feed rows can be upserted directly."""
    return KeyedTable(spark, folder, LATEST_REPORT_SCHEMA, standing_reports)


class StoredPortfolio:
    """Stores the loans as originally booked, along with the latest outcome report for each reported loan.

    Reports change only a loan's outcome. Outcomes are kept in a separate narrow table so that a merge
    never rewrites the loan features.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._loans = join_path(folder, "loans_as_booked")
        self._inbox = join_path(folder, "reports")
        self._outcomes = open_latest_report_table(spark, join_path(folder, "outcomes"))

    def exists(self) -> bool:
        return is_complete(self._spark, self._loans)

    def add_loans(self, loans: DataFrame) -> None:
        """Insert the loans whose `loan_id` is not already stored."""
        if self.exists():
            create_append_writer(
                loans.join(self._booked(), "loan_id", "left_anti")
            ).parquet(self._loans)
        else:
            create_overwrite_writer(loans).parquet(self._loans)

    def merge(self, reports: DataFrame) -> None:
        """Upsert valid reports in batches by month received, and quarantine the invalid ones.

        Batch names combine the month and a checksum of its report IDs. A restart skips committed batches, but a
        month is reprocessed if it has gained valid reports, whether from new reports or newly added loans.
        """
        validated = with_rejection_reason(reports.distinct(), self._booked()).select(
            "*",
            *named_columns(
                status="IF(rejection IS NULL, 'usable', 'set_aside')",
                month=month_start("received_at"),
            ),
        )
        create_overwrite_writer(validated).partitionBy("status", "month").parquet(
            self._inbox
        )
        valid_reports = self._reports("usable")
        aggregates = named_columns(
            checksum="sum(CAST(xxhash64(report_id) AS DECIMAL(20)))"
        )
        monthly_checksums = sorted(
            valid_reports.groupBy("month").agg(*aggregates).collect()
        )
        self._outcomes.upsert_all(
            {
                f"{month:%Y-%m}_{checksum}": valid_reports.filter(
                    f"month = {literal(month)}"
                )
                for month, checksum in monthly_checksums
            }
        )

    def read(self) -> DataFrame:
        """Return all loans with their current outcome."""
        return apply_reports(self._booked(), self._outcomes.read())

    def set_aside(self) -> DataFrame:
        """Return the last merge's quarantined reports (unknown loan or missing target) with their `rejection` reason."""
        return self._reports("set_aside")

    def _booked(self) -> DataFrame:
        return self._spark.read.schema(SCHEMAS["loan_book"]).parquet(self._loans)

    def _reports(self, status: str) -> DataFrame:
        schema = (
            f"{SCHEMAS['outcome_reports']}, rejection string, status string, month date"
        )
        return (
            self._spark.read.schema(schema)
            .parquet(self._inbox)
            .filter(f"status = '{status}'")
            .drop("status")
        )

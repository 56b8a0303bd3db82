"""Tables updated incrementally from the stream of scored applications produced by `score_applications`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.credit import MANUAL_REVIEW
from lendspark.functions.sql import literal, named_columns
from lendspark.operators.ordering import get_latest_per_key
from lendspark.operators.underwriting import SUBMISSION_ORDER
from lendspark.runtime import cached, run_concurrently
from lendspark.sources.files import join_path
from lendspark.sources.keyed_table import KeyedTable
from lendspark.streaming.runner import BatchTable, run_stream

MAX_DELAY_HOURS = 24

_DECISION_COLUMNS = (
    "submission_id",
    "submitted_at",
    "received_at",
    "pd_default",
    "decision",
)
_DECISION_SCHEMA = """submission_id bigint, submitted_at timestamp_ntz, received_at timestamp_ntz,
    pd_default double, decision string"""
_SESSION_SCHEMA = """session_id bigint, submission_id bigint, submitted_at timestamp_ntz,
    pd_default double, decision string"""
_DAILY_SCHEMA = (
    "submitted_day date, decision string, n_submissions bigint, pd_sum double"
)

_MAX_ID_RANGES = 64


class DecisionLog:
    """Maintains a deduplicated log of submission decisions and a manual review queue."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self.decisions = BatchTable(
            spark, join_path(folder, "decisions"), _DECISION_SCHEMA
        )
        self.review_queue = BatchTable(
            spark, join_path(folder, "review_queue"), _DECISION_SCHEMA
        )

    def follow(self, decision_stream: DataFrame, interval: str | None = None) -> None:
        def process_batch(batch: DataFrame, batch_no: int) -> None:
            new_submissions = append_new_submissions(self.decisions, batch, batch_no)
            self.review_queue.append(
                new_submissions.filter(f"decision = '{MANUAL_REVIEW}'"), batch_no
            )

        run_stream(
            decision_stream.select(*_DECISION_COLUMNS),
            self._folder,
            process_batch,
            interval,
        )


class SessionTable:
    """Maintains the latest submission per session. The stored table is the only state, so sessions never expire."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._table = KeyedTable(
            spark, join_path(folder, "sessions"), _SESSION_SCHEMA, _latest_per_session
        )

    def follow(self, decision_stream: DataFrame, interval: str | None = None) -> None:
        projected = decision_stream.select(
            "session_id", "submission_id", "submitted_at", "pd_default", "decision"
        )
        run_stream(
            projected,
            self._folder,
            lambda batch, batch_no: self._table.upsert(str(batch_no), batch),
            interval,
        )

    def read(self) -> DataFrame:
        return self._table.read()


class DailyDecisionMix:
    """Aggregates decisions by submission date. Late-arriving submissions are excluded and stored separately."""

    def __init__(
        self, spark: SparkSession, folder: str, max_delay_hours: int = MAX_DELAY_HOURS
    ):
        self._folder = folder
        self._is_late = (
            f"received_at > submitted_at + INTERVAL {int(max_delay_hours)} HOURS"
        )
        self._seen = BatchTable(spark, join_path(folder, "decisions"), _DECISION_SCHEMA)
        self._daily = KeyedTable(
            spark, join_path(folder, "daily"), _DAILY_SCHEMA, _sum_per_day
        )
        self.too_late = BatchTable(
            spark, join_path(folder, "too_late"), _DECISION_SCHEMA
        )

    def follow(self, decision_stream: DataFrame, interval: str | None = None) -> None:
        """Update the daily totals from the stream, comparing `received_at` with `submitted_at` to detect late rows.

        A watermark would make lateness depend on arrival order and delay output for the most recent days.
        """

        def process_batch(batch: DataFrame, batch_no: int) -> None:
            new_submissions = append_new_submissions(self._seen, batch, batch_no)
            daily_columns = named_columns(
                submitted_day="date(submitted_at)",
                n_submissions="1L",
                pd_sum="pd_default",
            )
            on_time = new_submissions.filter(f"NOT ({self._is_late})").select(
                "decision", *daily_columns
            )
            run_concurrently(
                new_submissions.sparkSession,
                lambda: self._daily.upsert(str(batch_no), on_time),
                lambda: self.too_late.append(
                    new_submissions.filter(self._is_late), batch_no
                ),
            )

        run_stream(
            decision_stream.select(*_DECISION_COLUMNS),
            self._folder,
            process_batch,
            interval,
        )

    def read(self) -> DataFrame:
        return self._daily.read().selectExpr(
            "* EXCEPT (pd_sum)", "pd_sum / n_submissions AS mean_pd"
        )


def append_new_submissions(
    decisions: BatchTable, batch: DataFrame, batch_no: int
) -> DataFrame:
    """Deduplicate submissions within the batch and against earlier batches, then append and return the new ones.

    Duplicates can arrive at any time, so stateful streaming deduplication would have to retain every ID forever
    and would shuffle all duplicates of a submission to one task. Instead, duplicates are combined before the shuffle
    and the table itself serves as the state. Only row groups that overlap the batch's ID ranges are read.
    """
    submissions = batch.distinct()
    if batch_no == 0:
        return decisions.append(submissions, batch_no)
    with cached(submissions):
        existing = decisions.read(before=batch_no).filter(
            _build_id_range_predicate(submissions)
        )
        return decisions.append(
            submissions.join(existing, "submission_id", "left_anti"), batch_no
        )


def _build_id_range_predicate(submissions: DataFrame) -> str:
    """Build a predicate covering all submission IDs, with a range per day received. IDs mostly follow arrival order."""
    day_bucket = named_columns(
        day=f"pmod(unix_date(date(received_at)), {_MAX_ID_RANGES})"
    )
    ranges = (
        submissions.groupBy(*day_bucket)
        .agg(*named_columns(low="min(submission_id)", high="max(submission_id)"))
        .collect()
    )
    return (
        " OR ".join(
            f"submission_id BETWEEN {literal(r.low)} AND {literal(r.high)}"
            for r in ranges
        )
        or "FALSE"
    )


def _latest_per_session(rows: DataFrame) -> DataFrame:
    return get_latest_per_key(rows, ["session_id"], SUBMISSION_ORDER)


def _sum_per_day(rows: DataFrame) -> DataFrame:
    aggregates = named_columns(n_submissions="sum(n_submissions)", pd_sum="sum(pd_sum)")
    return rows.groupBy("submitted_day", "decision").agg(*aggregates)

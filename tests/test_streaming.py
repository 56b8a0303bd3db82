"""Streaming and merge jobs match the batch result regardless of batch boundaries, failures and restarts."""

import itertools
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from pytest import approx

from lendspark.errors import ResumeError
from lendspark.plans import ingestion, streams, training
from lendspark.session import BATCH_BYTES
from lendspark.sources.keyed_table import KeyedTable
from lendspark.sources.loan_files import read_quarantine
from lendspark.sources.models import load_model
from lendspark.sources.stored_portfolio import StoredPortfolio
from lendspark.streaming.decisions import DailyDecisionMix, DecisionLog
from tests import brute_force as brute
from tests.lender import write_rows
from tests.support import assert_matches_sql, assert_same_rows, read_records, settings

SOURCE_TABLES = {
    "stream_ingest_loan_files": "loan_lines",
    "stream_underwriting": "applications",
    "stream_latest_session_decision": "applications",
    "stream_daily_decision_mix": "applications",
    "stream_prediction_monitor": "predictions",
    "stream_outcome_backtest": "outcome_reports",
}


class FileStreamSimulator:
    """A copy of a data directory in which one table arrives file by file."""

    def __init__(self, source_dir: str, table: str, work_dir: Path):
        shutil.copytree(
            source_dir,
            work_dir / "data",
            ignore=shutil.ignore_patterns(f"{table}.parquet"),
        )
        self.rows = read_records(source_dir, table)
        self.data_dir = str(work_dir / "data")
        self.output_dir = str(work_dir / "output")
        self._table = table
        self._files = work_dir / "data" / f"{table}.parquet"
        self._files.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        """Write rows to a new file, with an mtime a month before the previous file's to simulate late arrival."""
        file_index = len(os.listdir(self._files))
        staging_path = self._files.with_name("draft")
        write_rows(staging_path, self._table, rows)
        os.utime(staging_path, (0, time.time() - file_index * 30 * 24 * 3600))
        staging_path.rename(self._files / f"{file_index}.parquet")

    def run_in_thirds_with_a_stop(self, spark, job, monkeypatch, **options):
        """Run the job over three batches; the second fails between write and commit, and is replayed."""
        first, second, third = itertools.batched(self.rows, len(self.rows) // 3 + 1)
        self.deliver(first)
        job(spark, self.data_dir, self.output_dir, **options)
        self.deliver(second)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped on purpose"
        ):
            foreach_batch = DataStreamWriter.foreachBatch
            patch.setattr(
                DataStreamWriter,
                "foreachBatch",
                lambda writer, func: foreach_batch(writer, _interrupt_after(func)),
            )
            job(spark, self.data_dir, self.output_dir, **options)
        self.deliver(third)
        job(spark, self.data_dir, self.output_dir, **options)
        return job(spark, self.data_dir, self.output_dir, **options)


@pytest.mark.parametrize("job", SOURCE_TABLES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    feed = FileStreamSimulator(odd_dir, SOURCE_TABLES[job], tmp_path)
    result = feed.run_in_thirds_with_a_stop(spark, getattr(streams, job), monkeypatch)

    assert_matches_sql(result, job, odd_dir)
    if job == "stream_ingest_loan_files":
        assert_matches_sql(
            read_quarantine(spark, f"{feed.output_dir}/lines"),
            "rejected_loan_lines",
            odd_dir,
        )
    if job == "stream_underwriting":
        review_rows = result.filter("decision = 'Manual Review'").collect()
        assert review_rows
        assert_same_rows(
            DecisionLog(spark, feed.output_dir)
            .review_queue.read()
            .select(result.columns),
            review_rows,
        )


@pytest.mark.parametrize("job", SOURCE_TABLES)
def test_stream_returns_no_rows_for_empty_input(spark, odd_dir, tmp_path, job):
    feed = FileStreamSimulator(odd_dir, SOURCE_TABLES[job], tmp_path)
    assert getattr(streams, job)(spark, feed.data_dir, feed.output_dir).collect() == []
    feed.deliver([])
    assert getattr(streams, job)(spark, feed.data_dir, feed.output_dir).collect() == []


def test_quarantines_late_submissions_when_input_is_in_arrival_order(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed = FileStreamSimulator(odd_dir, "applications", tmp_path)
    feed.rows.sort(key=lambda row: row["received_at"])
    result = feed.run_in_thirds_with_a_stop(
        spark, streams.stream_daily_decision_mix, monkeypatch
    )

    assert_matches_sql(result, "stream_daily_decision_mix", odd_dir)
    delays = {
        row["submission_id"]: row["received_at"] - row["submitted_at"]
        for row in feed.rows
    }
    late_ids = [
        (submission_id,)
        for submission_id, delay in delays.items()
        if delay.total_seconds() > 24 * 3600
    ]
    assert late_ids
    assert_same_rows(
        DailyDecisionMix(spark, feed.output_dir)
        .too_late.read()
        .select("submission_id"),
        late_ids,
    )


def test_backtest_recovers_from_failure_between_table_writes(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed = FileStreamSimulator(odd_dir, "outcome_reports", tmp_path)
    feed.deliver(feed.rows[:100])
    streams.stream_outcome_backtest(spark, feed.data_dir, feed.output_dir)
    feed.deliver(feed.rows[100:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(KeyedTable, "upsert", _interrupt_after(KeyedTable.upsert))
        streams.stream_outcome_backtest(spark, feed.data_dir, feed.output_dir)

    result = streams.stream_outcome_backtest(spark, feed.data_dir, feed.output_dir)
    assert_matches_sql(result, "stream_outcome_backtest", odd_dir)


def test_stream_with_trigger_interval_runs_until_stopped(spark, odd_dir, tmp_path):
    feed = FileStreamSimulator(odd_dir, "predictions", tmp_path)
    with settings(spark, {BATCH_BYTES: "1"}), ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_prediction_monitor,
            spark,
            feed.data_dir,
            feed.output_dir,
            "1 second",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            for rows in itertools.batched(feed.rows, 500):
                feed.deliver(rows)
            # The first call may return based on a file listing taken before the last file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
        assert_matches_sql(future.result(), "stream_prediction_monitor", odd_dir)


def test_ingests_each_new_text_file_exactly_once(spark, odd_dir, tmp_path):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    lines = sorted(tuple(line.values()) for line in read_records(odd_dir, "loan_lines"))
    for file_name, file_lines in itertools.groupby(lines, key=lambda line: line[0]):
        (landing_dir / file_name).write_bytes(
            "".join(f"{text}\n" for _, _, text in file_lines).encode()
        )
        result = streams.stream_ingest_loan_files(
            spark, str(landing_dir), str(tmp_path / "output")
        )

    assert_matches_sql(result, "stream_ingest_loan_files", odd_dir)
    assert_matches_sql(
        read_quarantine(spark, str(tmp_path / "output/lines")),
        "rejected_loan_lines",
        odd_dir,
    )


def test_model_refresh_fits_latest_labels(spark, odd_dir, tmp_path, monkeypatch):
    feed = FileStreamSimulator(odd_dir, "outcome_reports", tmp_path)
    loans = read_records(odd_dir, "loan_book")
    baseline = streams.stream_model_refresh(
        spark, feed.data_dir, feed.output_dir
    ).first()
    assert baseline.n_defaults == brute.labels(loans).sum()
    rows = feed.run_in_thirds_with_a_stop(
        spark, streams.stream_model_refresh, monkeypatch
    ).collect()

    sorted_reports = sorted(
        feed.rows, key=lambda report: (report["reported_at"], report["report_id"])
    )
    latest_reports = {
        report["loan_id"]: report
        for report in sorted_reports
        if report["target_raw"] is not None
    }
    y = brute.labels([latest_reports.get(loan["loan_id"], loan) for loan in loans])
    preprocessor = brute.Preprocessor(loans)
    x = preprocessor.matrix(loans)
    weights = 0.05 * brute.balanced(y)
    coefs = preprocessor.vector({row.term: row.coef for row in rows})
    assert rows[0].n_defaults == y.sum() != baseline.n_defaults
    assert rows[0].objective == approx(brute.objective(x, y, weights, coefs), rel=1e-10)
    assert rows[0].objective == approx(
        brute.objective(x, y, weights, brute.fit_l2(x, y, weights)), rel=1e-8
    )
    versions = sorted(Path(feed.output_dir, "models").iterdir())
    assert len({load_model(spark, str(version)).intercept for version in versions}) == 4


def test_model_refresh_over_multi_batch_backlog_matches_single_batch(
    spark, odd_dir, tmp_path
):
    feed = FileStreamSimulator(odd_dir, "outcome_reports", tmp_path)
    for batch_index in range(3):
        feed.deliver(feed.rows[batch_index::3])
    with settings(
        spark, {BATCH_BYTES: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        incremental = streams.stream_model_refresh(
            spark, feed.data_dir, feed.output_dir
        ).first()

    single_batch = streams.stream_model_refresh(spark, odd_dir).first()
    assert len(list(Path(feed.output_dir, "models").iterdir())) == 3
    assert (incremental.n_defaults, incremental.objective) == (
        single_batch.n_defaults,
        approx(single_batch.objective, rel=1e-8),
    )


def test_merge_resumes_and_reprocesses_months_with_new_reports(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed = FileStreamSimulator(odd_dir, "outcome_reports", tmp_path)
    feed.deliver(feed.rows[:150])
    upsert_all = KeyedTable.upsert_all

    def merge_last_month_only(table, batches):
        upsert_all(table, {max(batches): batches[max(batches)]})

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped on purpose"
    ):
        patch.setattr(KeyedTable, "upsert_all", _interrupt_after(merge_last_month_only))
        ingestion.merge_outcome_reports(spark, feed.data_dir, feed.output_dir)
    feed.deliver(feed.rows[150:])
    ingestion.merge_outcome_reports(spark, feed.data_dir, feed.output_dir)
    files_before_rerun = sorted(Path(feed.output_dir, "outcomes").rglob("*.parquet"))
    result = ingestion.merge_outcome_reports(spark, feed.data_dir, feed.output_dir)

    assert_matches_sql(result, "merge_outcome_reports", odd_dir)
    assert (
        sorted(Path(feed.output_dir, "outcomes").rglob("*.parquet"))
        == files_before_rerun
    )
    booked_ids = {loan["loan_id"] for loan in read_records(odd_dir, "loan_book")}
    rejected_ids = {
        (r["report_id"],)
        for r in feed.rows
        if r["loan_id"] not in booked_ids or r["target_raw"] is None
    }
    assert_same_rows(
        StoredPortfolio(spark, feed.output_dir).set_aside().select("report_id"),
        rejected_ids,
    )
    rescored_df = training.retrain_and_rescore(spark, feed.output_dir)
    assert_same_rows(
        rescored_df.select("loan_id", "is_default"),
        result.select("loan_id", "is_default").collect(),
    )


def test_merge_ingests_new_loans_and_their_previously_unmatched_reports(
    spark, odd_dir, tmp_path
):
    feed = FileStreamSimulator(odd_dir, "loan_book", tmp_path)
    feed.deliver(feed.rows[::2])
    ingestion.merge_outcome_reports(spark, feed.data_dir, feed.output_dir)
    feed.deliver(feed.rows[1::2])
    result = ingestion.merge_outcome_reports(spark, feed.data_dir, feed.output_dir)
    assert_matches_sql(result, "merge_outcome_reports", odd_dir)


def test_backtest_rejects_resume_with_different_review_band(spark, odd_dir, tmp_path):
    metrics = streams.stream_outcome_backtest(
        spark, odd_dir, str(tmp_path), review_from=0.35
    ).collect()
    assert {row.decision for row in metrics} == {"Approve", "Decline"}
    with pytest.raises(ResumeError, match="model_and_band"):
        streams.stream_outcome_backtest(spark, odd_dir, str(tmp_path))


def _interrupt_after(func):
    def call_then_raise(*args):
        func(*args)
        raise RuntimeError("stopped on purpose")

    return call_then_raise

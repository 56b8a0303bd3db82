"""Structured Streaming jobs.

Each job reads its source files as a stream, processes all available data and returns its stored result. Rerunning
with the same `output_dir` processes only new files. With an `interval`, such as '1 minute', the job keeps
running and polls for new files at that trigger interval. Stored decisions are not recomputed, even if a later run
uses a different model or review band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.credit import STANDARD_BAND, ReviewBand
from lendspark.operators.underwriting import score_applications
from lendspark.plans import inputs
from lendspark.runtime import create_local_dataframe, new_scratch_path
from lendspark.sources.loan_files import scan_loan_files
from lendspark.sources.models import load_model
from lendspark.sources.tables import (
    file_stream_reader,
    has_any_table,
    read_table,
    stream_table,
)
from lendspark.streaming.decisions import DailyDecisionMix, DecisionLog, SessionTable
from lendspark.streaming.ingestion import get_ingestion_totals, ingest_loan_files
from lendspark.streaming.monitoring import OutcomeBacktest, PredictionMonitor
from lendspark.streaming.refresh import VersionedModelStore


def stream_ingest_loan_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest loan files exactly once as they arrive, and quarantine malformed lines.

    Lines are parsed as in `ingest_loan_files` and appended to `lines`. Returns one row per file with its accepted
    and rejected totals so far.
    """
    output_path = output_dir or new_scratch_path(spark, "deliveries")
    if has_any_table(spark, data_dir):
        lines = stream_table(spark, data_dir, "loan_lines")
    else:
        lines = scan_loan_files(file_stream_reader(spark), data_dir)
    ingest_loan_files(lines, output_path, interval)
    return get_ingestion_totals(spark, output_path)


def stream_underwriting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
    form_dir: str | None = None,
) -> DataFrame:
    """Underwrite each application once as it arrives, and queue borderline cases for manual review.

    Appends to `decisions` and `review_queue`. Submissions are deduplicated, and late arrivals are never dropped.
    Returns all decisions so far.
    """
    band = ReviewBand(review_from, decline_from)
    decision_log = DecisionLog(
        spark, output_dir or new_scratch_path(spark, "decision-log")
    )
    decision_log.follow(
        _stream_scored_applications(spark, data_dir, model_dir, form_dir, band),
        interval,
    )
    return decision_log.decisions.read().select(
        "submission_id", "pd_default", "decision"
    )


def stream_latest_session_decision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
    form_dir: str | None = None,
) -> DataFrame:
    """Maintain a table of the latest scored application per session.

    Applications are ordered by submission time, so a late-arriving older one has no effect. Upserts into
    `sessions` and returns it, one row per session.
    """
    band = ReviewBand(review_from, decline_from)
    sessions = SessionTable(spark, output_dir or new_scratch_path(spark, "sessions"))
    sessions.follow(
        _stream_scored_applications(spark, data_dir, model_dir, form_dir, band),
        interval,
    )
    return sessions.read()


def stream_daily_decision_mix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
    form_dir: str | None = None,
) -> DataFrame:
    """Maintain daily decision counts, routing applications that arrive more than a day late to `too_late`.

    Upserts into `daily` and returns it: count and mean PD per submission date and decision.
    """
    band = ReviewBand(review_from, decline_from)
    decision_mix = DailyDecisionMix(
        spark, output_dir or new_scratch_path(spark, "daily-mix")
    )
    decision_mix.follow(
        _stream_scored_applications(spark, data_dir, model_dir, form_dir, band),
        interval,
    )
    return decision_mix.read()


def stream_prediction_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain running confusion counts and Brier scores per run as predictions arrive.

    Upserts into `figures` and returns it: one row per run and threshold (20%, 35% and 50%).
    """
    monitor = PredictionMonitor(spark, output_dir or new_scratch_path(spark, "monitor"))
    monitor.follow(stream_table(spark, data_dir, "predictions"), interval)
    return monitor.read()


def stream_outcome_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    review_from: float = STANDARD_BAND.low,
    decline_from: float = STANDARD_BAND.high,
) -> DataFrame:
    """Backtest the decision bands against outcomes as they are reported and corrected.

    Each loan is counted once, using its latest report. Upserts into `figures` and returns it: one row per decision,
    with its reported loans and their defaults. Resuming from an `output_dir` requires the original model and band.
    """
    band = ReviewBand(review_from, decline_from)
    backtest = OutcomeBacktest(spark, output_dir or new_scratch_path(spark, "backtest"))
    loans = inputs.load_loans(spark, data_dir)
    model = load_model(spark, model_dir or data_dir)
    backtest.follow(
        stream_table(spark, data_dir, "outcome_reports"), loans, model, band, interval
    )
    return backtest.read()


def stream_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Retrain the published model on current labels as outcome reports arrive.

    Each micro-batch publishes a new version under `models`. Returns the latest version's coefficients, one row
    per term and one for the intercept.
    """
    model_store = VersionedModelStore(
        spark, output_dir or new_scratch_path(spark, "refresh")
    )
    loans = read_table(spark, data_dir, "loan_book")
    model_store.follow(
        stream_table(spark, data_dir, "outcome_reports"), loans, interval
    )
    latest_fit = model_store.read()
    rows = [
        (term, coef, latest_fit.n_defaults, latest_fit.objective)
        for term, coef in latest_fit.coefs()
    ]
    return create_local_dataframe(
        spark, rows, "term string, coef double, n_defaults bigint, objective double"
    )


def _stream_scored_applications(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    form_dir: str | None,
    band: ReviewBand,
) -> DataFrame:
    form, model = inputs.load_form_and_model(spark, data_dir, model_dir, form_dir)
    return score_applications(
        stream_table(spark, data_dir, "applications"), form, model, band
    )

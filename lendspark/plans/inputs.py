"""Inputs that many jobs share.

A data folder normally holds Parquet tables. It may instead hold delivered text files in place of `loan_lines`,
one folder per run in place of `predictions` and `artifact_files`, or a portfolio with merged outcome reports in
place of `loan_book`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.model import RiskModel
from lendspark.operators.forms import ApplicationForm
from lendspark.operators.joins import lookup_join
from lendspark.operators.ranking import filter_valid_predictions
from lendspark.operators.scoring import with_label, with_pd
from lendspark.runtime import run_concurrently, materialize, spread
from lendspark.sources import artifacts, run_folders
from lendspark.sources.loan_files import read_loan_files
from lendspark.sources.models import load_model
from lendspark.sources.stored_portfolio import StoredPortfolio
from lendspark.sources.tables import has_any_table, read_table


def load_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The booked loans with `is_default`."""
    merged = StoredPortfolio(spark, data_dir)
    return (
        merged.read()
        if merged.exists()
        else with_label(read_table(spark, data_dir, "loan_book"))
    )


def load_scored_loans(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """The booked loans with `is_default` and `pd_default`, by the data folder's model unless another is given."""
    return with_pd(
        load_loans(spark, data_dir), load_model(spark, model_dir or data_dir)
    )


def load_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "applications")


def load_application_form(
    spark: SparkSession, data_dir: str, form_dir: str | None = None
) -> ApplicationForm:
    """The form that the portfolio implies now, unless the one published in `form_dir` is asked for."""
    if form_dir:
        return ApplicationForm.from_table(
            read_table(spark, form_dir, "application_form")
        )
    return ApplicationForm.from_portfolio(load_loans(spark, data_dir))


def load_form_and_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    form_dir: str | None = None,
) -> tuple[ApplicationForm, RiskModel]:
    """What it takes to decide an application."""
    loaders = (
        lambda: load_application_form(spark, data_dir, form_dir),
        lambda: load_model(spark, model_dir or data_dir),
    )
    return tuple(run_concurrently(spark, *loaders))


def loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_any_table(spark, data_dir):
        return spread(read_table(spark, data_dir, "loan_lines"))
    return read_loan_files(spark, data_dir)


def load_all_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_any_table(spark, data_dir):
        return read_table(spark, data_dir, "predictions")
    return run_folders.read_run_predictions(spark, data_dir)


def load_valid_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holdout predictions that can be evaluated."""
    return filter_valid_predictions(load_all_predictions(spark, data_dir))


def artifact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    if has_any_table(spark, data_dir):
        return read_table(spark, data_dir, "artifact_files")
    return run_folders.read_run_artifacts(spark, data_dir)


def load_stored_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ROC points of every run whose metrics document is readable."""
    archive = spread(artifact_files(spark, data_dir))
    if has_any_table(spark, data_dir):
        return artifacts.parse_stored_roc(archive)
    readable = (
        artifacts.get_metrics_file_states(archive)
        .filter("metrics_state = 'ok'")
        .select("run_name")
    )
    tabled = lookup_join(
        run_folders.read_run_roc_points(spark, data_dir),
        materialize(readable),
        ["run_name"],
    )
    return artifacts.parse_stored_roc(archive).unionByName(tabled)

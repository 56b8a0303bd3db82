"""Tests for the shared checkpoint directory, bounded collects and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lendspark.cli import build_parser, main
from lendspark.errors import LendsparkError, SizeLimitError
from lendspark.plans.catalog import JOBS
from lendspark.runtime import (
    collect_bounded,
    materialize,
    materialize_columnar,
    get_shared_folder,
)
from lendspark.session import CHECKPOINT_DIR


@pytest.mark.parametrize("cut_lineage", [materialize, materialize_columnar])
def test_materialize_writes_to_session_checkpoint_dir(spark, cut_lineage):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    df = cut_lineage(spark.range(5))
    assert set(checkpoint_dir.rglob("part-*")) - existing_files and df.count() == 5


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LendsparkError, match=CHECKPOINT_DIR):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(SizeLimitError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_cli_help_lists_all_jobs():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_cli_exposes_job_parameters_as_options():
    parse = build_parser().parse_args
    args = parse(["portfolio_report", "tables", "--purpose", "--housing", "HS1", "HS2"])
    assert (args.purpose, args.housing, args.checking_status) == (
        [],
        ["HS1", "HS2"],
        ("CK1", "CK2"),
    )
    assert (
        parse(["underwrite_applications", "tables", "--review-from", "0.1"]).review_from
        == 0.1
    )
    assert parse(["ingest_loan_files", "tables", "--strict"]).strict is True


def test_cli_books_and_scores_delivered_loans(spark, small_dir, tmp_path):
    book_dir = str(tmp_path / "book")
    scores_dir = str(tmp_path / "scores")
    assert (
        main(
            [
                "book_delivered_loans",
                small_dir,
                "--output-dir",
                book_dir,
                "--first-id",
                "100",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "score_portfolio",
                book_dir,
                "--model-dir",
                small_dir,
                "--result-dir",
                scores_dir,
            ]
        )
        == 0
    )

    scored_df = spark.read.parquet(f"{scores_dir}/score_portfolio").filter(
        "pd_default BETWEEN 0 AND 1"
    )
    loan_ids = sorted(row.loan_id for row in scored_df.collect())
    [unbooked_dir] = tmp_path.rglob("unbooked_loans")
    n_booked = (
        JOBS["ingest_loan_files"](spark, small_dir).count()
        - spark.read.parquet(str(unbooked_dir)).count()
    )
    assert loan_ids == list(range(100, 100 + n_booked))


def test_cli_failure_prints_error_and_returns_exit_code(
    spark, small_dir, tmp_path, capsys
):
    assert main(["score_portfolio", small_dir, "--model-dir", str(tmp_path)]) == 1
    assert "no saved model" in capsys.readouterr().err


def test_cli_error_includes_missing_table_name(spark, tmp_path, capsys):
    assert main(["balanced_weights", str(tmp_path)]) == 1
    assert "no table loan_book" in capsys.readouterr().err


def test_cli_verbose_flag_logs_progress(spark, small_dir, caplog):
    assert main(["fit_logistic_l2", small_dir, "--verbose"]) == 0
    assert "1 have converged" in caplog.messages[-1]

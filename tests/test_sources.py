"""Tests for text file ingestion, model persistence, CSV and JSON exports, and keyed tables."""

import json
import math
import shutil
from collections import defaultdict
from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from lendspark.errors import LendsparkError, MissingModelError, MalformedFileError
from lendspark.operators import ranking
from lendspark.plans import evaluation, governance, ingestion, portfolio
from lendspark.runtime import create_local_dataframe
from lendspark.session import TASK_ROWS
from lendspark.sources import csv_files, loan_files
from lendspark.sources.files import create_append_writer
from lendspark.sources.keyed_table import KeyedTable
from lendspark.sources.metrics_json import read_metrics
from lendspark.sources.models import load_model, load_models, save_model
from lendspark.sources.run_folders import export_run, read_run_artifacts
from tests.lender import EDGE_CASE_STRINGS, write_tables
from tests.support import assert_matches_sql, assert_same_rows, read_records, settings

# Synthetic names that cover CSV parsing edge cases.
EDGE_CASE_NAMES = [
    *EDGE_CASE_STRINGS,
    "run_name",
    "a\nb",
    "a\r\nb",
    "\r",
    '"',
    '""',
    "\\",
    "#x",
    " ",
    "\t",
    "null",
    "\ufeffx",
]
EDGE_CASE_NAMES += ['"\0', ' \0"x', "__HIVE_DEFAULT_PARTITION__", "é" * 300, "007"]


def test_text_file_ingestion_matches_loan_lines_table(
    spark, odd_dir, tmp_path, either_size
):
    lines_by_file = defaultdict(dict)
    for line in read_records(odd_dir, "loan_lines"):
        lines_by_file[line["file_name"]][line["line_no"]] = line["line_text"]
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes(
            "".join(f"{lines[line_no]}\n" for line_no in sorted(lines)).encode()
        )

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_matches_sql(
            ingestion.ingest_loan_files(spark, str(tmp_path)),
            "ingest_loan_files",
            odd_dir,
        )
        assert_matches_sql(
            ingestion.validate_loan_files(spark, str(tmp_path)),
            "validate_loan_files",
            odd_dir,
        )


def test_reload_overwrites_loans_and_quarantine(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path / "loaded")
    clean_lines = [
        line
        for line in read_records(odd_dir, "loan_lines")
        if line["file_name"] != "big.data"
    ]
    clean_dir = write_tables(tmp_path / "clean", {"loan_lines": clean_lines})

    ingestion.ingest_loan_files(spark, odd_dir, output_dir)
    assert_matches_sql(
        loan_files.read_quarantine(spark, f"{output_dir}/lines"),
        "rejected_loan_lines",
        odd_dir,
    )
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        reloaded_df = ingestion.ingest_loan_files(
            spark, clean_dir, output_dir, strict=True
        )
    assert_matches_sql(reloaded_df, "ingest_loan_files", clean_dir)
    assert loan_files.read_quarantine(spark, f"{output_dir}/lines").isEmpty()


def test_strict_load_reports_first_malformed_line_and_writes_nothing(
    spark, odd_dir, tmp_path
):
    [invalid_file] = (
        ingestion.validate_loan_files(spark, odd_dir).filter("NOT loadable").collect()
    )
    with pytest.raises(
        MalformedFileError, match=f"big.data, line {invalid_file.first_bad_line}:"
    ):
        ingestion.ingest_loan_files(
            spark, odd_dir, str(tmp_path / "loaded"), strict=True
        )
    assert not (tmp_path / "loaded").exists()


def test_booking_is_idempotent_and_preserves_existing_loans(spark, odd_dir, tmp_path):
    book_dir = tmp_path / "tables" / "loan_book.parquet"
    book_dir.mkdir(parents=True)
    shutil.copy(f"{odd_dir}/loan_book.parquet", book_dir)
    old_ids = sorted(loan["loan_id"] for loan in read_records(odd_dir, "loan_book"))
    subset_dir = write_tables(
        tmp_path / "first", {"loan_lines": read_records(odd_dir, "loan_lines")[::2]}
    )

    first_run = ingestion.book_delivered_loans(
        spark, subset_dir, str(book_dir.parent)
    ).collect()
    second_run = ingestion.book_delivered_loans(
        spark, odd_dir, str(book_dir.parent)
    ).collect()
    assert_same_rows(
        ingestion.book_delivered_loans(spark, odd_dir, str(book_dir.parent)), second_run
    )

    unbooked_df = spark.read.parquet(str(book_dir.parent / "unbooked_loans")).select(
        *loan_files.LINE_ID
    )
    accepted = (
        ingestion.ingest_loan_files(spark, odd_dir)
        .select(*loan_files.LINE_ID)
        .exceptAll(unbooked_df)
        .collect()
    )
    assert (
        set(first_run) < set(second_run)
        and unbooked_df.count() == unbooked_df.distinct().count()
    )
    assert_same_rows(
        accepted,
        [(loan.file_name, loan.line_no) for loan in second_run if loan.line_no],
    )
    assert sorted(loan.loan_id for loan in second_run) == old_ids + [
        old_ids[-1] + 1 + k for k in range(len(accepted))
    ]


def test_booking_preserves_values_and_rejects_lossy_casts(spark, tmp_path):
    other_fields = "SV1 EM1 2 PS1 OD1 2 PR1 30 IP1 HS1 1 JB1 1 TL1 FW1"
    cases = [
        ("24", "900", "2"),
        ("24e0", "900", "9"),
        ("24", "900", "NA"),
        ("24", "900", ""),
    ]
    cases += [("2.5", "900", "1"), ("24", "3000000000", "1"), ("24", "900", "1.5")]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.data").write_text(
        "".join(f"CK1 {d} CH1 PU1 {a} {other_fields} {t}\n" for d, a, t in cases)
    )

    book_df = ingestion.book_delivered_loans(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    numeric_cols = ["line_no", "duration_months", "credit_amount"]
    expected = [
        (1, 24, 900, 2),
        (2, 24, 900, 9),
        (3, 24, 900, None),
        (4, 24, 900, None),
    ]
    assert_same_rows(book_df.select(*numeric_cols, "target_raw"), expected)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "unbooked_loans")).select(
            *numeric_cols, "target", "reason"
        ),
        [
            (5, 2.5, 900.0, 1.0, "duration_months is not a whole number"),
            (6, 24.0, 3e9, 1.0, "credit_amount is out of range"),
            (7, 24.0, 900.0, 1.5, "target is not a whole number"),
        ],
    )


def test_booking_rejects_single_file_loan_book_before_writing(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/loan_book.parquet", tmp_path)
    with pytest.raises(LendsparkError, match="single file"):
        ingestion.book_delivered_loans(spark, odd_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["loan_book.parquet"]


def test_export_preserves_all_points_of_large_roc_curve(spark, small_dir, tmp_path):
    predictions_df = spark.range(50_000).selectExpr(
        "int(pmod(hash(id), 2)) AS y_true", "id / 50000 AS pd_default"
    )
    runs_dir = tmp_path / "runs"
    with settings(
        spark,
        {TASK_ROWS: "5000", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        export_run(load_model(spark, small_dir), predictions_df, str(runs_dir / "long"))
    roc_df = ranking.roc_points(
        ranking.build_score_table(predictions_df, []), []
    ).select("threshold", "fpr", "tpr")
    curve = sorted(map(tuple, roc_df.collect()), reverse=True)
    assert len(curve) > 10_000

    json_text = (runs_dir / "long" / "metrics.json").read_text()
    stored_curve = json.loads(json_text)["roc_curve"]
    assert (
        list(
            zip(
                stored_curve["thresholds"],
                stored_curve["fpr"],
                stored_curve["tpr"],
                strict=True,
            )
        )
        == curve
    )
    assert (
        len(
            read_run_artifacts(spark, str(runs_dir))
            .filter("file_name = 'metrics.json'")
            .first()
            .file_text
        )
        < 2_000
    )

    (runs_dir / "without a table").mkdir()
    (runs_dir / "without a table" / "metrics.json").write_text(json_text)
    shutil.copytree(runs_dir / "long" / "roc_points", runs_dir / "cut" / "roc_points")
    (runs_dir / "cut" / "metrics.json").write_text(json_text[: len(json_text) // 2])
    expected = [
        (run, i, *point)
        for run in ("long", "without a table")
        for i, point in enumerate(curve)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        assert (
            sorted(governance.stored_roc_points(spark, str(runs_dir)).collect())
            == expected
        )
    governance.model_card_report(spark, str(runs_dir), str(tmp_path / "cards"))
    assert (
        sorted(spark.read.parquet(str(tmp_path / "cards" / "roc_points")).collect())
        == expected
    )


def test_append_ignores_files_staged_by_killed_writer(spark, tmp_path):
    spark.range(100, 103).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_1_0000_m_000000")
    )
    create_append_writer(spark.range(3)).parquet(str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(0,), (1,), (2,)])


def test_model_save_load_round_trip(spark, odd_dir, tmp_path):
    for name, model in load_models(spark, odd_dir).items():
        save_model(spark, model, str(tmp_path), name)
        assert load_models(spark, str(tmp_path)) == {name: model}


def test_missing_model_raises(spark, odd_dir, tmp_path):
    with pytest.raises(MissingModelError, match="retired"):
        load_model(spark, odd_dir, "retired")
    with pytest.raises(MissingModelError):
        portfolio.score_portfolio(
            spark,
            write_tables(tmp_path, {"loan_book": read_records(odd_dir, "loan_book")}),
        )


def test_load_model_rejects_tables_from_different_saves(spark, odd_dir, tmp_path):
    model = load_model(spark, odd_dir)
    save_model(spark, model, str(tmp_path / "old"))
    save_model(spark, replace(model, intercept=9.0), str(tmp_path / "new"))
    header_df = spark.read.parquet(str(tmp_path / "new" / "risk_models.parquet"))
    header_df.write.mode("overwrite").parquet(
        str(tmp_path / "old" / "risk_models.parquet")
    )
    with pytest.raises(MissingModelError):
        load_model(spark, str(tmp_path / "old"))


def test_predictions_csv_round_trip_is_lossless(spark, tmp_path):
    scores = [0.1 + 0.2, 5e-324, math.nextafter(1, 0), 2e-3, 1 / 3]
    rows = [(name, 1, score) for name in EDGE_CASE_NAMES for score in scores]
    df = create_local_dataframe(
        spark, rows, "run_name string, y_true int, pd_default double"
    )
    csv_files.write_predictions(df, str(tmp_path))
    assert_same_rows(csv_files.read_run_predictions(spark, str(tmp_path)), rows, tol=0)


def test_coefficients_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        (f"cat__job_{name}", -0.5, 0.5, name)
        for name in [*EDGE_CASE_NAMES, "007", "a=b", "*"]
    ]
    df = create_local_dataframe(
        spark, rows, "feature string, coef double, abs_coef double, model_name string"
    )
    csv_files.write_coefficient_tables(df, str(tmp_path))
    assert_same_rows(
        csv_files.read_coefficient_tables(spark, str(tmp_path)), rows, tol=0
    )


def test_coefficient_files_are_sorted_by_descending_magnitude(spark, odd_dir, tmp_path):
    ranked_df = governance.coefficient_table(
        spark, odd_dir, str(tmp_path / "all")
    ).filter("model_name = 'champion'")
    csv_files.write_coefficients(
        spark, load_model(spark, odd_dir), str(tmp_path / "one.csv")
    )

    [exported_path] = (tmp_path / "all" / "coefficients" / "model_name=champion").glob(
        "*.csv"
    )
    for path in (exported_path, tmp_path / "one.csv"):
        assert path.read_text().startswith("feature,coef,abs_coef\n")
        assert csv_files.read_coefficients(spark, str(path)).collect() == [
            row[2:] for row in sorted(ranked_df.collect())
        ]


@pytest.mark.parametrize(
    "read",
    [
        csv_files.read_predictions,
        csv_files.read_run_predictions,
        csv_files.read_coefficients,
    ],
)
def test_csv_header_mismatch_raises(spark, tmp_path, read):
    columns = read(spark, str(tmp_path / "missing")).columns
    (tmp_path / "wrong.csv").write_text(
        f"{','.join(columns[:-1])},other\n{','.join('1' * len(columns))}\n"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="wrong.csv"):
        read(spark, str(tmp_path / "wrong.csv")).collect()


@pytest.mark.parametrize(
    "read",
    [
        csv_files.read_predictions,
        csv_files.read_run_predictions,
        csv_files.read_coefficients,
        csv_files.read_coefficient_tables,
        read_metrics,
    ],
)
def test_missing_export_returns_empty_dataframe(spark, tmp_path, read):
    assert read(spark, str(tmp_path / "missing")).collect() == []


def test_metrics_report_writes_nested_json_and_roc_table(spark, odd_dir, tmp_path):
    evaluation.metrics_report(spark, odd_dir, str(tmp_path))

    [document] = (
        read_metrics(spark, str(tmp_path / "documents"))
        .filter("run_name = 'reversed'")
        .collect()
    )
    assert {
        key: tuple(entry) for key, entry in document.confusion_at_thresholds.items()
    } == {
        "0.2": (0.2, 0, 6, 2, 3, 3 / 11),
        "0.35": (0.35, 0, 6, 4, 1, 1 / 11),
        "0.5": (0.5, 0, 6, 5, 0, 0.0),
    }
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "roc_points")), "roc_curve", odd_dir
    )


def test_keyed_table_applies_each_committed_batch_exactly_once(spark, tmp_path):
    schema = "key string, n bigint"

    def open_table():
        def sum_by_key(df):
            return df.groupBy("key").sum("n").toDF("key", "n")

        return KeyedTable(spark, str(tmp_path), schema, sum_by_key, compact_after=2)

    assert open_table().read().isEmpty()
    for batch_id in range(5):
        batch_df = create_local_dataframe(
            spark, [("all", 1), ("all", 1), (str(batch_id), 1)], schema
        )
        # Simulate the files left by a writer that was interrupted before committing.
        uncommitted_writer = batch_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        uncommitted_writer.parquet(
            str(tmp_path / "batches" / f"{batch_id + 1:010d}-{batch_id}")
        )
        assert not open_table().has(str(batch_id)) and open_table().read().count() == (
            batch_id and batch_id + 1
        )
        open_table().upsert(str(batch_id), batch_df)
        open_table().upsert("0", batch_df)
    assert_same_rows(
        open_table().read(),
        [("all", 10), *((str(batch_id), 1) for batch_id in range(5))],
    )
    assert len(list((tmp_path / "snapshots").iterdir())) == 2

"""Test the artifact parsers against Python's standard JSON and CSV readers."""

import csv
import io
import json
import math
import re
from collections import Counter

import numpy as np
import pytest

from lendspark.plans import governance
from tests import brute_force as brute
from tests.lender import write_tables
from tests.support import assert_matches_sql, assert_same_rows, read_records

COLUMNS = ("feature", "coef", "abs_coef")
DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def test_artifact_status(spark, data_dir):
    documents = _read_metrics_documents(data_dir)
    csv_texts = _read_artifact_texts(data_dir, "feature_importance.csv")
    prediction_counts = Counter(
        row["run_name"] for row in read_records(data_dir, "predictions")
    )

    def get_metrics_state(run):
        if run not in documents:
            return "missing"
        return (
            "unreadable"
            if documents[run] is None
            else "ok" if documents[run] else "empty"
        )

    def get_coefficients_state(run):
        if run not in csv_texts:
            return "missing"
        header, _, body = csv_texts[run].partition("\n")
        if not set(COLUMNS) <= set(next(csv.reader([header]))):
            return "bad_columns"
        return "ok" if body.strip() else "empty"

    status = {True: "Loaded", False: "Partially loaded"}
    expected = [
        (
            run,
            get_metrics_state(run),
            get_coefficients_state(run),
            prediction_counts[run],
            status[get_metrics_state(run) == "ok"],
        )
        for run in _read_run_names(data_dir)
    ]
    assert_same_rows(governance.artifact_status(spark, data_dir), expected)


def test_stored_confusion_counts(spark, data_dir):
    expected = [
        (
            run,
            key,
            _as_double(_get_field(entry, "threshold")),
            *(_as_bigint(_get_field(entry, cell)) for cell in ("tn", "fp", "fn", "tp")),
            _as_double(_get_field(entry, "accuracy")),
            *(
                _as_double(_get_field(document, "best_params", name))
                for name in ("model__C", "model__l1_ratio")
            ),
        )
        for run, document in _read_metrics_documents(data_dir).items()
        if isinstance(entries := _get_field(document, "confusion_at_thresholds"), dict)
        for key, entry in entries.items()
    ]
    assert_same_rows(
        governance.stored_confusion_counts(spark, data_dir), expected, tol=0
    )


def test_json_encoded_string_is_not_parsed_as_object(spark, tmp_path):
    entries = r""""a": {"tn": 1}, "a": "{\"tn\": 7}", "b": "{\u0022tn\u0022: 7}", "c\"": {"note": "\"\\", "tn": 3}"""
    text = f'{{"confusion_at_thresholds": {{{entries}}}}}'
    artifact = {"run_name": "run", "file_name": "metrics.json", "file_text": text}
    counts_df = governance.stored_confusion_counts(
        spark, write_tables(tmp_path, {"artifact_files": [artifact]})
    )
    assert_same_rows(
        counts_df.select("threshold_key", "tn"), [("a", None), ("b", None), ('c"', 3)]
    )


def test_audit_recomputes_each_stored_metric(spark, data_dir):
    def compare_metric(stored, recomputed):
        stored = (
            float(stored)
            if type(stored) in (int, float) and math.isfinite(stored)
            else None
        )
        recomputed = None if recomputed is None else float(recomputed)
        if stored is None or recomputed is None:
            return stored, recomputed, "unchecked"
        return (
            stored,
            recomputed,
            "agrees" if abs(stored - recomputed) <= 1e-9 else "differs",
        )

    runs, expected = brute.read_runs(data_dir), []
    for run, document in _read_metrics_documents(data_dir).items():
        metrics = brute.headline_metrics(*runs[run]) if run in runs else {}
        for name in (
            ("n", "default_rate", "roc_auc", "avg_precision", "brier")
            if document is not None
            else ()
        ):
            expected.append(
                (
                    run,
                    None,
                    name,
                    *compare_metric(document.get(name), metrics.get(name)),
                )
            )
        entries = _get_field(document, "confusion_at_thresholds")
        for key, entry in entries.items() if isinstance(entries, dict) else ():
            threshold, *_ = compare_metric(_get_field(entry, "threshold"), None)
            counts = (
                brute.confusion(*runs[run], threshold)
                if run in runs and threshold is not None
                else {}
            )
            for name in ("tn", "fp", "fn", "tp", "accuracy"):
                expected.append(
                    (
                        run,
                        key,
                        name,
                        *compare_metric(_get_field(entry, name), counts.get(name)),
                    )
                )
    assert_same_rows(governance.audit_stored_metrics(spark, data_dir), expected)


def test_stored_roc_points(spark, data_dir):
    assert_same_rows(
        governance.stored_roc_points(spark, data_dir),
        _expected_roc_points(data_dir),
        tol=0,
    )


def test_top_stored_coefficients(spark, data_dir):
    assert_same_rows(
        governance.top_stored_coefficients(spark, data_dir),
        _expected_top_coefficients(data_dir, 20),
        tol=0,
    )


@pytest.mark.parametrize("options", [{}, {"threshold": 0.35, "top_n": 2}])
def test_model_cards(spark, data_dir, tmp_path, options):
    summary_df = governance.model_card_report(spark, data_dir, str(tmp_path), **options)

    documents = _read_metrics_documents(data_dir)
    runs = brute.read_runs(data_dir)
    expected = []
    for run in _read_run_names(data_dir):
        stored = [
            _as_double(_get_field(documents.get(run), n))
            for n in ("roc_auc", "avg_precision", "brier", "default_rate")
        ]
        y, scores = runs.get(run, (np.zeros(0, int), np.zeros(0)))
        tn, fp, fn, tp = np.bincount(
            2 * y + (scores >= options.get("threshold", 0.5)), minlength=4
        ).tolist()
        rates = (
            ((tn + tp) / len(y), tp / max(tp + fp, 1), tp / max(tp + fn, 1))
            if len(y)
            else (None,) * 3
        )
        finite_metrics = [
            value if value is not None and math.isfinite(value) else None
            for value in stored
        ]
        expected.append((run, *finite_metrics, len(y), tn, fp, fn, tp, *rates))
    assert_same_rows(summary_df, expected)

    def read_section(name):
        return spark.read.parquet(str(tmp_path / name))

    assert_same_rows(read_section("roc_points"), _expected_roc_points(data_dir))
    assert_same_rows(
        read_section("top_coefficients"),
        _expected_top_coefficients(data_dir, options.get("top_n", 20)),
    )
    assert_matches_sql(read_section("calibration"), "calibration_curve", data_dir)
    assert_matches_sql(read_section("precision_recall"), "pr_curve", data_dir)


def _read_run_names(data_dir):
    return {
        row["run_name"]
        for table in ("predictions", "artifact_files")
        for row in read_records(data_dir, table)
    }


def _read_artifact_texts(data_dir, file_name):
    files = read_records(data_dir, "artifact_files")
    return {
        row["run_name"]: row["file_text"]
        for row in files
        if row["file_name"] == file_name
    }


def _read_metrics_documents(data_dir):
    def parse_json_object(text):
        try:
            document = json.loads(text)
        except ValueError:
            return None
        return document if isinstance(document, dict) else None

    return {
        run: parse_json_object(text)
        for run, text in _read_artifact_texts(data_dir, "metrics.json").items()
    }


def _get_field(value, *path):
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _as_double(value):
    return (
        float(value)
        if type(value) in (int, float) or value in ("NaN", "Infinity", "-Infinity")
        else None
    )


def _as_bigint(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def _expected_roc_points(data_dir):
    points = []
    for run, document in _read_metrics_documents(data_dir).items():
        arrays = [
            _get_field(document, "roc_curve", name)
            for name in ("thresholds", "fpr", "tpr")
        ]
        if all(
            isinstance(values, list) and len(values) == len(arrays[0])
            for values in arrays
        ):
            points += [
                (run, index, *map(_as_double, point))
                for index, point in enumerate(zip(*arrays))
            ]
    return points


def _expected_top_coefficients(data_dir, top_n):
    def is_finite_decimal(text):
        return DECIMAL.fullmatch(text or "") and math.isfinite(float(text))

    top_rows = []
    for run, text in _read_artifact_texts(data_dir, "feature_importance.csv").items():
        header, *lines = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
        records = [
            [dict(zip(header, line)).get(name) for name in COLUMNS] for line in lines
        ]
        valid = [
            (name, float(a), float(b))
            for name, a, b in records
            if name and is_finite_decimal(a) and is_finite_decimal(b)
        ]
        ranked = sorted(valid, key=lambda record: (-record[2], record[0], record[1]))
        top_rows += [
            (run, rank, *record) for rank, record in enumerate(ranked[:top_n], start=1)
        ]
    return top_rows

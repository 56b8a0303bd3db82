"""Parsers for the archive of training run reports, which has one row per run and file with the full file contents.

Archived files may be truncated, empty or malformed. These parsers return nulls or no rows for unparseable
input, so a corrupt file from one run never blocks processing of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.numbers import finite_or_null, parse_decimal
from lendspark.functions.sql import is_in, literal, named_columns
from lendspark.operators.ordering import get_latest_per_key
from lendspark.sources.csv_files import COEFFICIENT_COLUMNS

# File names of a run's reports.
METRICS_FILE = "metrics.json"
COEFFICIENTS_FILE = "feature_importance.csv"
PREDICTIONS_FILE = "test_predictions.csv"

STORED_METRICS = ("roc_auc", "avg_precision", "brier", "default_rate")

# Leaf fields are variants, so a type mismatch nulls only that value and not the enclosing array or map.
_ROC_SCHEMA = "roc_curve struct<fpr: array<variant>, tpr: array<variant>, thresholds: array<variant>>"
_CONFUSION_SCHEMA = (
    "best_params struct<model__C: variant, model__l1_ratio: variant>, "
    "confusion_at_thresholds map<string, string>"
)
_ENTRY_SCHEMA = "threshold variant, tn variant, fp variant, fn variant, tp variant, accuracy variant"

# JSON strings that are accepted as numeric values.
_QUOTED_NUMBERS = ("Infinity", "-Infinity", "NaN")

# Matches a JSON string. Its contents are captured, and so preserved, if it is a key or contains no escaped quotes.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_STRING_TOKEN = rf'"(?:((?:[^"\\]++|\\(?!"|u0022).)*+(?=")|{_STRING_BODY}(?="\s*+:))|{_STRING_BODY})"'
_STRING_REPLACEMENT = '"$1"'

# Matches a CSV field: an optional quoted section that allows commas, newlines and doubled quotes, then unquoted text.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+[^,\n]*+'


def get_metrics_file_states(archive: DataFrame) -> DataFrame:
    """Return `metrics_state` ('unreadable', 'empty' or 'ok') for each run that has a metrics file."""
    n_fields = _json_field_count_expr("file_text")
    state_expr = f"element_at(array('unreadable', 'empty', 'ok'), coalesce(int(sign({n_fields})), -1) + 2)"
    return _files(archive, METRICS_FILE).select(
        "run_name", *named_columns(metrics_state=state_expr)
    )


def parse_stored_metrics(
    archive: DataFrame, names: Sequence[str] = STORED_METRICS
) -> DataFrame:
    """Parse each valid document's summary metrics as `stored_<name>`. Anything but a finite number becomes null."""
    documents = _parse_metrics_documents(
        archive, ", ".join(f"{name} variant" for name in names)
    )
    metrics = documents.select(
        "run_name",
        *named_columns(**{name: _variant_to_double_expr(name) for name in names}),
    )
    return metrics.select(
        "run_name",
        *named_columns(**{f"stored_{name}": finite_or_null(name) for name in names}),
    )


def parse_stored_confusions(archive: DataFrame, whole_counts: bool = True) -> DataFrame:
    """Parse the confusion matrices into one row per run and threshold key, with the best hyperparameters.

    Duplicate keys keep the last entry. A count is null unless it is an integer (any number if `whole_counts` is false).
    """
    cast_count = _variant_to_bigint_expr if whole_counts else _variant_to_double_expr
    # Entries are extracted as text and parsed again, so blank out string values that could be mistaken for objects.
    sanitized_json = f"regexp_replace(file_text, {literal(_STRING_TOKEN)}, {literal(_STRING_REPLACEMENT)})"
    entries = _parse_metrics_documents(
        archive, _CONFUSION_SCHEMA, sanitized_json
    ).selectExpr(
        "run_name",
        "best_params",
        "posexplode(confusion_at_thresholds) AS (position, key, value)",
    )
    parsed_df = entries.selectExpr(
        "*", f"inline_outer(array({_from_json_expr('value', _ENTRY_SCHEMA)}))"
    ).select(
        "run_name",
        "position",
        *named_columns(
            threshold_key="key",
            threshold=_variant_to_double_expr("threshold"),
            **{cell: cast_count(cell) for cell in ("tn", "fp", "fn", "tp")},
            accuracy=_variant_to_double_expr("accuracy"),
            best_c=_variant_to_double_expr("best_params.model__C"),
            best_l1_ratio=_variant_to_double_expr("best_params.model__l1_ratio"),
        ),
    )
    return get_latest_per_key(
        parsed_df, ["run_name", "threshold_key"], ["position"]
    ).drop("position")


def parse_stored_roc(archive: DataFrame) -> DataFrame:
    """Parse the ROC curves into one row per run and point, skipping runs whose three arrays differ in length."""
    curves = _parse_metrics_documents(archive, _ROC_SCHEMA).select(
        "run_name", "roc_curve.*"
    )
    return (
        curves.filter("size(fpr) = size(tpr) AND size(fpr) = size(thresholds)")
        .selectExpr(
            "run_name",
            "posexplode(arrays_zip(thresholds, fpr, tpr)) AS (point_no, point)",
        )
        .select(
            "run_name",
            "point_no",
            *named_columns(
                threshold=_variant_to_double_expr("point.thresholds"),
                fpr=_variant_to_double_expr("point.fpr"),
                tpr=_variant_to_double_expr("point.tpr"),
            ),
        )
    )


def get_coefficient_file_states(archive: DataFrame) -> DataFrame:
    """Return `coefficients_state` ('bad_columns', 'empty' or 'ok') for each run that has a coefficient file."""
    state_expr = rf"""CASE WHEN NOT has_columns THEN 'bad_columns'
                      WHEN file_text RLIKE r'\A[^\n]*+\s++\S' THEN 'ok' ELSE 'empty' END"""
    return _parse_coefficient_headers(archive).select(
        "run_name", *named_columns(coefficients_state=state_expr)
    )


def parse_stored_coefficients(archive: DataFrame) -> DataFrame:
    """Parse the valid records of each coefficient file whose header has the three required columns, in any order."""
    body_expr = r"regexp_replace(file_text, r'\A[^\n]*+|\r(?=\n|\z)', '')"
    records_expr = f"regexp_extract_all({body_expr}, r'(?=[^\\n]){_CSV_FIELD}(?:,{_CSV_FIELD})*+', 0)"
    index_exprs = {
        f"{name}_at": f"int(array_position(header, '{name}')) - 1"
        for name in COEFFICIENT_COLUMNS
    }
    value_exprs = {
        name: _unquote_expr(f"get(fields, {name}_at)") for name in COEFFICIENT_COLUMNS
    }
    return (
        _parse_coefficient_headers(archive)
        .filter("has_columns")
        .select("run_name", "file_text", *named_columns(**index_exprs))
        .selectExpr("run_name", *index_exprs, f"explode({records_expr}) AS record")
        .selectExpr("*", f"explode(array({_csv_fields_expr('record')})) AS fields")
        .select("run_name", *named_columns(**value_exprs))
        .select(
            "run_name",
            "feature",
            *named_columns(
                coef=parse_decimal("coef"), abs_coef=parse_decimal("abs_coef")
            ),
        )
        .filter("feature <> '' AND coef IS NOT NULL AND abs_coef IS NOT NULL")
    )


def _files(archive: DataFrame, file_name: str) -> DataFrame:
    return archive.filter(f"file_name = {literal(file_name)}")


def _from_json_expr(json_expr: str, schema: str) -> str:
    return (
        f"from_json({json_expr}, {literal(schema)}, map('allowSingleQuotes', 'false'))"
    )


def _json_field_count_expr(json_expr: str) -> str:
    """Build a SQL expression for the field count of `json_expr`, or null unless it is exactly one complete JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the input is wrapped in
    an array and followed by a sentinel that it cannot contain. The sentinel must be the second and last element.
    """
    sentinel = f"md5({json_expr})"
    wrapped_json = f"""concat('[', {json_expr}, ',{{"', {sentinel}, '":0}}]')"""
    ends_with_sentinel = (
        f"size(items) = 2 AND map_contains_key(get(items, 1), {sentinel})"
    )
    items_expr = _from_json_expr(wrapped_json, "array<map<string, string>>")
    count_lambda = (
        f"items -> IF({ends_with_sentinel}, array_size(map_keys(get(items, 0))), NULL)"
    )
    return f"transform(array({items_expr}), {count_lambda})[0]"


def _parse_metrics_documents(
    archive: DataFrame, schema: str, json_expr: str = "file_text"
) -> DataFrame:
    """Parse the `schema` fields from each metrics file that contains a valid JSON object."""
    valid_df = _files(archive, METRICS_FILE).filter(
        f"{_json_field_count_expr('file_text')} IS NOT NULL"
    )
    return valid_df.selectExpr(
        "run_name", f"inline(array({_from_json_expr(json_expr, schema)}))"
    )


def _variant_to_double_expr(variant: str) -> str:
    type_name = f"left(schema_of_variant({variant}), 7)"
    is_quoted_number = is_in(f"try_cast({variant} AS STRING)", _QUOTED_NUMBERS)
    is_number = f"{type_name} IN ('BIGINT', 'DECIMAL', 'DOUBLE') OR {is_quoted_number}"
    return f"IF({is_number}, try_cast({variant} AS DOUBLE), NULL)"


def _variant_to_bigint_expr(variant: str) -> str:
    return f"IF(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS BIGINT), NULL)"


def _parse_coefficient_headers(archive: DataFrame) -> DataFrame:
    """Return the coefficient files with a parsed `header` and `has_columns`, true if all required columns exist."""
    first_line = r"regexp_replace(substring_index(file_text, chr(10), 1), r'\r\z', '')"
    header_expr = (
        f"transform({_csv_fields_expr(first_line)}, name -> {_unquote_expr('name')})"
    )
    has_columns = " AND ".join(
        f"array_contains(header, '{name}')" for name in COEFFICIENT_COLUMNS
    )
    files_with_header = _files(archive, COEFFICIENTS_FILE).selectExpr(
        "*", f"explode(array({header_expr})) AS header"
    )
    return files_with_header.select("*", *named_columns(has_columns=has_columns))


def _csv_fields_expr(record: str) -> str:
    return f"regexp_extract_all(',' || {record}, r',({_CSV_FIELD})', 1)"


def _unquote_expr(field: str) -> str:
    stripped_expr = f"""regexp_replace({field}, r'\\A"({_QUOTED_TEXT})"?', '$1')"""
    return f"""IF(startswith({field}, '"'), replace({stripped_expr}, '""', '"'), {field})"""

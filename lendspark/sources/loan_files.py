"""Parse and load raw loan files: headerless, whitespace-delimited text with the features followed by the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from lendspark.errors import LendsparkError, MalformedFileError
from lendspark.functions.credit import is_default
from lendspark.functions.numbers import parse_decimal
from lendspark.functions.sql import is_in, literal, named_columns, position_in
from lendspark.operators.joins import lookup_join
from lendspark.operators.ordering import over, with_row_number
from lendspark.operators.projections import select_with_optimizer_barrier
from lendspark.runtime import materialize, materialize_columnar
from lendspark.schema import LOAN_FEATURES, FeatureSpec
from lendspark.sources.files import (
    create_append_writer,
    exists,
    is_file,
    path_part_expr,
    read_or_empty,
    create_overwrite_writer,
)

# Tokens that are parsed as null.
MISSING_TOKENS = ("NA", "N/A", "NaN", "nan", "NULL", "null")

# A line is classified as the first matching kind. Short lines are accepted, with nulls for their missing fields.
LINE_KINDS = ("blank", "too_long", "bad_number", "short", "complete")
REJECTED_KINDS = ("too_long", "bad_number")

LINE_ID = ("file_name", "line_no")

_IS_REJECTED = is_in("kind", REJECTED_KINDS)


def read_loan_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` as (file_name, line_no, line_text) rows."""
    return number_lines(scan_loan_files(spark.read, path))


def scan_loan_files(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the text files at `path`, tagging each line with its file name and input split offset."""
    source_columns = named_columns(
        file_name=path_part_expr("([^/]+)"), split_start="_metadata.file_block_start"
    )
    return reader.text(path, lineSep="\n").select(
        *source_columns, *named_columns(line_text="value")
    )


def number_lines(raw_lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file, regardless of how many tasks read it.

    Each line number is the line's position within its split plus the row count of the file's preceding splits.
    """
    indexed = materialize(
        raw_lines.selectExpr("*", "monotonically_increasing_id() AS counter")
    )
    splits = indexed.groupBy("file_name", "split_start").agg(
        *named_columns(n="count(*)", last_counter="max(counter)")
    )
    offset_expr = f"sum(n) {over(['file_name'], ['split_start'])} - last_counter"
    offsets = materialize(
        splits.select("file_name", "split_start", *named_columns(shift=offset_expr))
    )
    with_offsets = lookup_join(indexed, offsets, ["file_name", "split_start"])
    return with_offsets.selectExpr(
        "file_name", "counter + shift AS line_no", "line_text"
    )


def parse_lines(lines: DataFrame, spec: FeatureSpec = LOAN_FEATURES) -> DataFrame:
    """Parse each line, adding its `kind`, rejection `reason` (if any), typed features, target and label."""
    n_fields = len(spec.features) + 1
    fields_expr = "array_remove(split(replace(replace(line_text, chr(9), ' '), chr(13), ' '), ' '), '')"
    positions = {feature: position for position, feature in enumerate(spec.features)}

    def token_expr(position: int) -> str:
        field = f"get(_fields, {position})"
        return f"IF({position_in(field, MISSING_TOKENS)} = 0, {field}, NULL)"

    numeric_exprs = {
        feature: parse_decimal(f"get(_fields, {positions[feature]})")
        for feature in spec.numeric
    }
    tokenized = select_with_optimizer_barrier(lines, "*", _fields=fields_expr)
    typed = select_with_optimizer_barrier(
        tokenized,
        "*",
        **numeric_exprs,
        _target=parse_decimal(f"get(_fields, {n_fields - 1})"),
    )
    parse_error_exprs = [
        f"IF({f} IS NULL AND {token_expr(positions[f])} IS NOT NULL, '{f}', NULL)"
        for f in spec.numeric
    ]
    validated = select_with_optimizer_barrier(
        typed,
        "*",
        _size="size(_fields)",
        _unparsed=f"coalesce({', '.join([*parse_error_exprs, 'NULL'])})",
    )
    kind_expr = f"""CASE WHEN _size = 0 THEN 'blank' WHEN _size > {n_fields} THEN 'too_long'
                    WHEN _unparsed IS NOT NULL THEN 'bad_number' WHEN _size < {n_fields} THEN 'short'
                    ELSE 'complete' END"""
    reason_expr = f"IF(_size > {n_fields}, _size || ' fields instead of {n_fields}', _unparsed || ' is not a number')"
    feature_exprs = {
        f: f if f in spec.numeric else token_expr(position)
        for f, position in positions.items()
    }
    return validated.select(
        *lines.columns,
        *named_columns(
            kind=kind_expr,
            reason=reason_expr,
            **feature_exprs,
            target="_target",
            is_default=is_default("_target"),
        ),
    )


def validate_files(lines: DataFrame, spec: FeatureSpec = LOAN_FEATURES) -> DataFrame:
    """Return each file's line counts by kind, its first rejected line, and whether it would pass a strict load."""
    count_exprs = {f"n_{kind}": f"count_if(kind = '{kind}')" for kind in LINE_KINDS}
    first_bad_line = f"min(IF({_IS_REJECTED}, line_no, NULL))"
    aggregates = named_columns(
        **count_exprs,
        first_bad_line=first_bad_line,
        loadable=f"{first_bad_line} IS NULL",
    )
    return parse_lines(lines, spec).groupBy("file_name").agg(*aggregates)


def get_rejected_lines(
    lines: DataFrame, spec: FeatureSpec = LOAN_FEATURES
) -> DataFrame:
    """Return the lines that fail validation, with their `kind` and `reason`."""
    return (
        parse_lines(lines, spec)
        .filter(_IS_REJECTED)
        .select(*LINE_ID, "kind", "reason", "line_text")
    )


def require_no_rejected_lines(
    lines: DataFrame, spec: FeatureSpec = LOAN_FEATURES
) -> None:
    """Raise `MalformedFileError` with the file name and line number of the first rejected line, if any."""
    first_rejected = (
        get_rejected_lines(lines, spec)
        .select(*LINE_ID, "reason")
        .orderBy(*LINE_ID)
        .first()
    )
    if first_rejected:
        raise MalformedFileError(*first_rejected)


def write_accepted_and_quarantine(
    lines: DataFrame, folder: str, spec: FeatureSpec = LOAN_FEATURES
) -> None:
    """Overwrite `folder` with valid loans in `status=accepted` and quarantined lines in `status=rejected`.

    Both partitions are written in a single pass and commit, so they stay consistent if the job is interrupted.
    """
    parsed = parse_lines(lines, spec).filter("kind <> 'blank'")
    with_status = parsed.select(
        *LINE_ID,
        *spec.features,
        "target",
        "is_default",
        "kind",
        "reason",
        *named_columns(
            line_text=f"IF({_IS_REJECTED}, line_text, NULL)",
            status=f"IF({_IS_REJECTED}, 'rejected', 'accepted')",
        ),
    )
    create_overwrite_writer(with_status).partitionBy("status").parquet(folder)


def read_accepted(
    spark: SparkSession, folder: str, spec: FeatureSpec = LOAN_FEATURES
) -> DataFrame:
    """Read the accepted loans from `folder` or its batch partitions."""
    return _read_status_partition(
        spark, folder, "accepted", f"{spec.ddl()}, is_default int"
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rejected lines from `folder` or its batch partitions."""
    return _read_status_partition(
        spark, folder, "rejected", "kind string, reason string, line_text string"
    )


def split_bookable(
    spark: SparkSession, folder: str, spec: FeatureSpec = LOAN_FEATURES
) -> tuple[DataFrame, DataFrame]:
    """Return the loans in `folder` that cast losslessly to the portfolio's int columns, and the rest with a `reason`."""
    loans = _read_status_partition(
        spark, folder, "accepted", f"{spec.ddl()}, target double"
    )
    rejection_clauses = " ".join(
        f"""WHEN {name} <> rint({name}) THEN '{name} is not a whole number'
            WHEN {name} NOT BETWEEN {-(2**31)} AND {2**31 - 1} THEN '{name} is out of range'"""
        for name in (*spec.numeric, "target")
    )
    validated = loans.select(
        "*", *named_columns(reason=f"CASE {rejection_clauses} END")
    )
    return validated.filter("reason IS NULL").drop("reason"), validated.filter(
        "reason IS NOT NULL"
    )


def set_aside(loans: DataFrame, folder: str) -> None:
    """Append the loans to the table in `folder`, skipping any whose (file_name, line_no) is already present."""
    existing_keys = read_or_empty(
        loans.sparkSession, folder, "file_name string, line_no bigint"
    )
    create_append_writer(loans.join(existing_keys, list(LINE_ID), "left_anti")).parquet(
        folder
    )


def require_appendable(spark: SparkSession, folder: str) -> None:
    if is_file(spark, folder):
        raise LendsparkError(
            f"{folder} is a single file; move it into a folder of that name to book loans into it"
        )


def book_loans(
    accepted: DataFrame,
    folder: str,
    first_id: int = 1,
    spec: FeatureSpec = LOAN_FEATURES,
) -> DataFrame:
    """Append stored bookable loans to the portfolio table in `folder` and return the updated table.

    Lines already in the table are skipped, so rerunning an interrupted job appends only the missing loans.
    New IDs start at the table's maximum ID plus one or at `first_id`, whichever is greater.
    """
    spark = accepted.sparkSession
    schema = f"""loan_id bigint, branch_id bigint, opened_at timestamp_ntz, {spec.ddl("int")}, target_raw int,
        file_name string, line_no bigint"""
    if exists(spark, folder):
        existing_loans = read_or_empty(spark, folder, schema)
        [first_id] = existing_loans.selectExpr(
            f"greatest(max(loan_id) + 1, {literal(first_id)})"
        ).first()
        accepted = materialize_columnar(
            accepted.join(existing_loans, list(LINE_ID), "left_anti")
        )
    create_append_writer(_to_portfolio_schema(accepted, first_id, spec)).parquet(folder)
    return read_or_empty(spark, folder, schema)


def _to_portfolio_schema(
    accepted: DataFrame, first_id: int, spec: FeatureSpec
) -> DataFrame:
    """Convert loans to the portfolio schema, assigning consecutive IDs in file and line order.

    The target keeps its raw value. A missing or non-numeric target is null.
    """
    numbered = with_row_number(accepted, [], LINE_ID, "loan_no")
    feature_exprs = {f: f"int({f})" if f in spec.numeric else f for f in spec.features}
    id_exprs = {"loan_id": f"loan_no + {first_id - 1}", "branch_id": "bigint(NULL)"}
    target_exprs = {"target_raw": "int(target)"}
    return numbered.select(
        *named_columns(
            **id_exprs,
            opened_at="CAST(NULL AS TIMESTAMP_NTZ)",
            **feature_exprs,
            **target_exprs,
        ),
        *LINE_ID,
    )


def _read_status_partition(
    spark: SparkSession, folder: str, status: str, fields_ddl: str
) -> DataFrame:
    df = read_or_empty(
        spark, folder, f"file_name string, line_no bigint, {fields_ddl}, status string"
    )
    return df.filter(f"status = '{status}'").drop("status", "batch")

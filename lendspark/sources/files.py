"""Path and I/O utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import logging
import secrets
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from lendspark.runtime import create_local_dataframe, resolve_path, new_scratch_path

_log = logging.getLogger(__name__)

_SUCCESS_MARKER = "_SUCCESS"


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for the job output `name` under `output_dir`, or under a new scratch folder if none is given.

    A rerun overwrites only these named outputs, never `output_dir` itself.
    """
    return join_path(output_dir or new_scratch_path(spark, "output"), name)


def path_part_expr(suffix_pattern: str) -> str:
    """Build a SQL expression that extracts the capture group of `suffix_pattern` from the end of a row's file path."""
    return f"url_decode(replace(regexp_extract(_metadata.file_path, '/{suffix_pattern}$'), '+', '%2B'))"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    fs, hadoop_path = resolve_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join_path(folder, _SUCCESS_MARKER))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def find_latest_complete_version(
    spark: SparkSession, folder: str, final_table: str
) -> str | None:
    """Return the path of the latest version, by name, whose `final_table` (written last) is complete, or None."""
    versions = (join_path(folder, name) for name in reversed(list_names(spark, folder)))
    return next(
        (
            version
            for version in versions
            if is_complete(spark, join_path(version, final_table))
        ),
        None,
    )


class PartFiles(NamedTuple):
    """A reference to the Spark part files in a folder, to be concatenated in file name order."""

    folder: str


def write_text(spark: SparkSession, path: str, *chunks: str | PartFiles) -> None:
    """Concatenate the chunks into one UTF-8 file, overwriting `path`. Part files are streamed, not held in memory."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as output_stream:
        for chunk in chunks:
            if isinstance(chunk, str):
                output_stream.write(bytearray(chunk.encode()))
                continue
            for name in list_names(spark, chunk.folder):
                part_fs, part_path = resolve_path(spark, join_path(chunk.folder, name))
                with closing(part_fs.open(part_path)) as input_stream:
                    input_stream.transferTo(output_stream)


def create_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that overwrites the entire target and adds a `_SUCCESS` marker, regardless of session config."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return rows.write.mode("overwrite").options(**options)


def create_append_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a writer that appends to its target.

    Files are staged under a random application attempt ID. With the default ID, the writer would also commit
    staged files left behind by a killed writer, duplicating those rows.
    """
    return rows.write.mode("append").option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
    )


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the Parquet table in `folder` and return a DataFrame that reads it back."""
    create_overwrite_writer(rows).parquet(folder)
    _log.info("wrote %s", folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def read_or_empty(
    spark: SparkSession, path: str, schema: str, reader: DataFrameReader | None = None
) -> DataFrame:
    """Read `path` with an explicit schema, as Parquet by default. Return an empty DataFrame if the path is missing."""
    if not exists(spark, path):
        return create_local_dataframe(spark, [], schema)
    return (reader or spark.read.format("parquet")).schema(schema).load(path)

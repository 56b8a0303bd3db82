"""Micro-batch stream execution and append-only output tables."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lendspark.errors import ResumeError
from lendspark.sources.files import (
    join_path,
    list_names,
    read_or_empty,
    create_overwrite_writer,
    write_text,
)

_log = logging.getLogger(__name__)


def run_stream(
    stream_df: DataFrame,
    base_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch and its ID, resuming from the checkpoint in `base_dir`.

    Without an `interval`, process all available input and return. With a trigger interval such as '1 minute',
    keep polling for input until the query is stopped.
    """

    def process_and_log(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        _log.info("batch %d is stored in %s", batch_id, base_dir)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_and_log)
        .trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", join_path(base_dir, "checkpoint")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def require_unchanged(
    spark: SparkSession, base_dir: str, setting: str, value: str
) -> None:
    """Save a stream setting in `base_dir` on the first run, and raise `ResumeError` if a later run changes it."""
    saved_values = list_names(spark, join_path(base_dir, setting))
    if not saved_values:
        write_text(spark, join_path(base_dir, setting, value), "")
    elif saved_values != [value]:
        raise ResumeError(
            f"{base_dir} was started with {setting} {saved_values[0]}, not {value}; use a new folder"
        )


def batch_folder(table_dir: str, batch_id: int) -> str:
    return join_path(table_dir, f"batch={batch_id}")


class BatchTable:
    """An append-only table partitioned by micro-batch ID."""

    def __init__(self, spark: SparkSession, table_dir: str, schema: str):
        self._spark = spark
        self._folder = table_dir
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's partition, overwriting any earlier attempt, and return the rows read back from storage."""
        partition_dir = batch_folder(self._folder, batch_id)
        create_overwrite_writer(df).parquet(partition_dir)
        return self._spark.read.schema(self._schema).parquet(partition_dir)

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those with a batch ID less than `before`."""
        df = read_or_empty(self._spark, self._folder, f"{self._schema}, batch bigint")
        return (df if before is None else df.filter(f"batch < {before}")).drop("batch")

"""Shared scratch storage and helpers for safely moving small datasets between the driver and Spark."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendspark.errors import LendsparkError, SizeLimitError
from lendspark.session import CHECKPOINT_DIR, get_default_parallelism

_MAX_CONCURRENT_JOBS = 8
_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    A local session without this setting falls back to a temporary folder that is deleted on process exit.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        current_checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
        if not folder:
            if not sc.master.startswith("local"):
                raise LendsparkError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="lendspark-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        if not current_checkpoint_dir:
            sc.setCheckpointDir(folder)
        return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temporary subfolder of the shared folder. Only the subfolder is deleted on application exit."""
    folder = new_scratch_path(spark, "temporary")
    fs, hadoop_path = resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, so that the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columnar(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Like `materialize`, but writes Parquet: higher upfront cost, much cheaper counts and rescans on large data."""
    folder = f"{create_temp_folder(rows.sparkSession)}/rows"
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job. Use it only as a performance heuristic."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_underpartitioned(rows: DataFrame) -> bool:
    """Return whether the partition count of a scan or cached DataFrame is at most half the default parallelism."""
    return 2 * rows.rdd.getNumPartitions() <= get_default_parallelism(rows.sparkSession)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition an underpartitioned scan across all cores before expensive per-row work; otherwise do not shuffle."""
    return (
        rows.repartition(get_default_parallelism(rows.sparkSession))
        if is_underpartitioned(rows)
        else rows
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Above `limit` rows, raise `SizeLimitError` instead of truncating."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise SizeLimitError(f"more than {limit} {description}")
    return collected_rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data. Uses Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]

"""Idempotent upserts on plain Parquet folders, for restartable jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators.joins import sparse_join
from lendspark.runtime import run_concurrently, create_local_dataframe
from lendspark.sources.files import (
    join_path,
    is_complete,
    list_names,
    create_overwrite_writer,
)

COMPACTION_THRESHOLD = 16


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key, updated in named batches.

    Each batch is reduced by `merge` and written to its own folder, so upsert cost scales with the batch size
    rather than the table size. Reads merge the latest snapshot with subsequent batches, and periodic compaction
    saves that result as a new snapshot. `merge` must reduce its input to one row per key and be associative.

    A folder is visible only after Spark marks it complete, and each batch name is applied only once, so replays
    are idempotent. Cleanup of folders superseded by a snapshot is left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self._spark = spark
        self._batches = join_path(folder, "batches")
        self._snapshots = join_path(folder, "snapshots")
        self._schema = schema
        self._merge = merge
        self._compact_after = compact_after

    def has(self, batch_name: str) -> bool:
        """Return whether the batch has been committed."""
        attempts = [
            name
            for name in list_names(self._spark, self._batches)
            if name.partition("-")[2] == batch_name
        ]
        return any(
            is_complete(self._spark, join_path(self._batches, name))
            for name in attempts
        )

    def upsert(self, batch_name: str, df: DataFrame) -> None:
        """Upsert `df` into the table, unless a batch with this name is already committed."""
        self.upsert_all({batch_name: df})

    def upsert_all(self, batches: Mapping[str, DataFrame]) -> None:
        """Upsert several batches concurrently. Each batch commits independently."""
        version, folders = self._current()
        writes = [
            partial(
                create_overwrite_writer(self._merge(df)).parquet,
                join_path(self._batches, f"{version + 1:010d}-{name}"),
            )
            for name, df in batches.items()
            if not self.has(name)
        ]
        run_concurrently(self._spark, *writes)
        if writes and len(folders) + len(writes) > self._compact_after:
            create_overwrite_writer(self.read()).parquet(
                join_path(self._snapshots, f"{version + 1:010d}")
            )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a point-in-time view of the table, unaffected by later upserts.

        `only` holds the distinct keys to read. Rows with other keys are filtered out before the merge.
        """
        _, folders = self._current()
        if not folders:
            return create_local_dataframe(self._spark, [], self._schema)
        df = self._spark.read.schema(self._schema).parquet(*folders)
        if only is not None:
            df = sparse_join(df, only, only.columns)
        return df if len(folders) == 1 else self._merge(df)

    def _current(self) -> tuple[int, list[str]]:
        """Return the current version number and the snapshot and batch folders that make up that version."""
        snapshot_version, folders = 0, []
        for name in reversed(list_names(self._spark, self._snapshots)):
            if is_complete(self._spark, join_path(self._snapshots, name)):
                snapshot_version = int(name)
                folders = [join_path(self._snapshots, name)]
                break
        version = snapshot_version
        for name in list_names(self._spark, self._batches):
            batch_version = int(name.partition("-")[0])
            if batch_version > snapshot_version and is_complete(
                self._spark, join_path(self._batches, name)
            ):
                version = batch_version
                folders.append(join_path(self._batches, name))
        return version, folders

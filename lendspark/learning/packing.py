"""Serialize training rows as compressed Arrow blocks.

An iterative fit reads the same rows many times. Caching them as packed blocks pays the Arrow conversion cost once,
so later passes only transfer bytes to the Python workers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_pandas_object
from pyspark.sql import DataFrame, Row

from lendspark.functions.sql import named_columns
from lendspark.runtime import materialize

_PACKED_SCHEMA = (
    "cohort bigint, class_rows array<bigint>, class_weights array<double>, block binary"
)
_MODULUS = 2**63


def pack(encoded_df: DataFrame) -> DataFrame:
    """Pack rows into blocks by `cohort`. Return one row per block, with its row count and total weight per label."""
    return encoded_df.mapInArrow(_pack_partition, _PACKED_SCHEMA)


def repartition_blocks(packed_df: DataFrame, n_partitions: int) -> DataFrame:
    """Distribute the blocks evenly across partitions.

    Blocks are materialized first because packing is nondeterministic: blocks recomputed after an executor failure
    could contain different rows, duplicating some rows and dropping others.
    """
    return materialize(packed_df).repartition(n_partitions)


def unpack(
    packed_batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Deserialize blocks within a task, yielding each block's cohort and encoded rows."""
    for batch in packed_batches:
        for cohort, block in zip(
            batch["cohort"].to_pylist(), batch["block"], strict=True
        ):
            with pa.ipc.open_stream(
                block.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
            ) as reader:
                yield cohort, reader.read_next_batch()


def cohort_sizes(packed_df: DataFrame) -> list[Row]:
    """Collect each cohort's `class_rows` and `class_weights` totals by label. Assumes a small number of cohorts."""
    sum_exprs = {
        name: f"array(sum({name}[0]), sum({name}[1]))"
        for name in ("class_rows", "class_weights")
    }
    return packed_df.groupBy("cohort").agg(*named_columns(**sum_exprs)).collect()


def checksum(packed_df: DataFrame) -> int:
    """Compute a checksum of all packed rows that is independent of row order and block boundaries."""

    def sum_hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = (
            hash_pandas_object(rows.to_pandas(use_threads=False), index=False)
            for _, rows in unpack(batches)
        )
        yield pa.record_batch(
            {"part": [sum(int(block.to_numpy().sum()) for block in hashes) % _MODULUS]}
        )

    checksums_df = packed_df.mapInArrow(sum_hashes, "part bigint")
    return (
        int(
            checksums_df.selectExpr(
                "coalesce(sum(CAST(part AS DECIMAL(20))), 0)"
            ).first()[0]
        )
        % _MODULUS
    )


def _pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in batches:
        cohorts = batch["cohort"].to_numpy()
        for cohort in np.unique(cohorts).tolist():
            rows = batch.filter(cohorts == cohort)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write_batch(rows)
            labels = rows["is_default"].to_numpy()
            weights = (
                rows["weight"].to_numpy()
                if "weight" in rows.column_names
                else np.ones(len(labels))
            )
            yield pa.record_batch(
                {
                    "cohort": [cohort],
                    "class_rows": [np.bincount(labels, minlength=2)],
                    "class_weights": [np.bincount(labels, weights, minlength=2)],
                    "block": [sink.getvalue().to_pybytes()],
                }
            )

"""Fit multiple logistic regressions together, with one Spark job per pass over the encoded rows."""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lendspark.functions.sql import columns
from lendspark.learning.encoding import MatrixLayout
from lendspark.learning.matrix import DENSE_WIDTH
from lendspark.learning.newton import LogLoss, NewtonFit, iter_design_blocks
from lendspark.learning.packing import unpack
from lendspark.learning.sparse import SparseVector

_log = logging.getLogger(__name__)

# Memory budget for partial sums in one pass. Limits both what each task holds and what the driver collects
# from all tasks without a shuffle.
PASS_BYTES = 64 * 2**20

Sums = np.ndarray | SparseVector

_FAN_IN = 64
_ESTIMATED_CELLS_PER_TERM = 40
_SUMS_SCHEMA = "fit_no bigint, task bigint, sums binary"


@dataclass(frozen=True)
class TrainingSet:
    """The cohorts to train on, their matrix layout and class weights, and the fits to run on them."""

    cohorts: Collection[int]
    layout: MatrixLayout
    class_weights: Sequence[float]
    fits: list[NewtonFit]


class _PassRequest(NamedTuple):
    """Task inputs for aggregating one training set's losses in one pass."""

    cohorts: Collection[int]
    layout: MatrixLayout
    class_weights: Sequence[float]
    fit_numbers: range
    points: np.ndarray


def max_fits_per_pass(width: int) -> int:
    """Return the maximum number of fits with this matrix width that can share a pass."""
    return max(1, PASS_BYTES // _estimate_sums_bytes(width))


def run_fits(packed: DataFrame, training_sets: Sequence[TrainingSet]) -> None:
    """Run every fit to convergence. The `packed` DataFrame should be cached."""
    n_tasks = packed.rdd.getNumPartitions()
    while any(
        not fit.done for training_set in training_sets for fit in training_set.fits
    ):
        _run_pass(packed, n_tasks, training_sets)


def _run_pass(
    packed: DataFrame, n_tasks: int, training_sets: Sequence[TrainingSet]
) -> None:
    width = training_sets[0].layout.width
    requests, fits = [], []
    for dataset in training_sets:
        active = [fit for fit in dataset.fits if not fit.done][
            : max_fits_per_pass(width) - len(fits)
        ]
        if active:
            fit_numbers = range(len(fits), len(fits) + len(active))
            points = np.array([fit.point for fit in active])
            requests.append(
                _PassRequest(
                    dataset.cohorts,
                    dataset.layout,
                    dataset.class_weights,
                    fit_numbers,
                    points,
                )
            )
            fits += active

    partial_sums_df = packed.mapInArrow(partial(_sum_partition, requests), _SUMS_SCHEMA)
    sums = _tree_reduce_sums(partial_sums_df, n_tasks, len(fits), width)
    for fit_no, fit in enumerate(fits):
        fit.advance(LogLoss.unpack(sums[fit_no], width))
    _log.info(
        "passed over the rows for %d fits, of which %d have converged",
        len(fits),
        sum(fit.done for fit in fits),
    )


def _sum_partition(
    requests: Sequence[_PassRequest], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requests_by_cohort = defaultdict(list)
    for request in requests:
        for cohort in request.cohorts:
            requests_by_cohort[cohort].append(request)
    sums: dict[int, Sums] = defaultdict(float)
    for cohort, rows in unpack(batches):
        for request in requests_by_cohort[cohort]:
            for block in iter_design_blocks(
                rows, request.layout, request.class_weights
            ):
                for fit_no, loss in zip(
                    request.fit_numbers, block.log_losses(request.points), strict=True
                ):
                    sums[fit_no] += loss.pack()
    if sums:
        yield _serialize_sums(TaskContext.get().partitionId(), sums)


def _tree_reduce_sums(
    partial_sums_df: DataFrame, n_tasks: int, n_fits: int, width: int
) -> dict[int, Sums]:
    """Merge the partial sums for each fit, tree-reducing them until they are small enough to collect."""
    deserialize = SparseVector.frombuffer if width > DENSE_WIDTH else np.frombuffer

    def sum_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        fit_no, task = (part.as_py() for part in key)
        total = sum(
            deserialize(packed.as_buffer())
            for batch in batches
            for packed in batch["sums"]
        )
        yield _serialize_sums(task, {fit_no: total})

    while n_tasks > 1 and n_tasks * n_fits * _estimate_sums_bytes(width) > PASS_BYTES:
        n_tasks = math.ceil(n_tasks / _FAN_IN)
        rekeyed_df = partial_sums_df.withColumns(columns({"task": f"task % {n_tasks}"}))
        partial_sums_df = rekeyed_df.groupBy("fit_no", "task").applyInArrow(
            sum_group, _SUMS_SCHEMA
        )
    sums: dict[int, Sums] = defaultdict(float)
    for row in partial_sums_df.collect():
        sums[row.fit_no] += deserialize(row.sums)
    return sums


def _serialize_sums(task: int, sums: dict[int, Sums]) -> pa.RecordBatch:
    serialized = [vector.tobytes() for vector in sums.values()]
    return pa.record_batch(
        {"fit_no": list(sums), "task": [task] * len(sums), "sums": serialized}
    )


def _estimate_sums_bytes(width: int) -> int:
    """Return the size in bytes of one fit's sums, allowing for row overhead. Sparse sizes are estimates."""
    if width > DENSE_WIDTH:
        return 16 * _ESTIMATED_CELLS_PER_TERM * width
    return 8 * (1 + width + width * (width + 1) // 2) + 1024

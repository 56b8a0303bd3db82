"""Rating grades: PD intervals that minimize the within-grade sum of squared errors (SSE).

Spark aggregates the scores into a fine-grained histogram of bounded size, on which dynamic programming finds the
optimal cut points (Fisher 1958). If the within-cell SSE is a fraction r of the total SSE, the total exceeds the
optimum by a fraction of at most 2 * sqrt(r) + 2 * r. Cells are split until this bound is below 2%.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from lendspark.functions.sql import count_below, literal, named_columns
from lendspark.operators.projections import with_bucket_index

N_GRADES = 7

_CELLS_PER_PASS = 2_048
_LARGEST_CELL_SHARE = 9e-5


class HistogramCell(NamedTuple):
    """Statistics for a contiguous range of scores: min, max, count, mean and sum of squared deviations."""

    low: float
    high: float
    n: int
    mean: float
    error: float


def with_grades(scored_df: DataFrame, n_grades: int = N_GRADES) -> DataFrame:
    """Add `grade` (starting at 1 for the lowest PDs) and `grade_pd` (the grade's mean PD)."""
    grades = _learn_grades(scored_df, n_grades)
    upper_bounds = [cells[-1].high for cells in grades[:-1]]
    means = [
        math.fsum(c.n * c.mean for c in cells) / sum(c.n for c in cells)
        for cells in grades
    ]
    graded_df = scored_df.select(
        "*", *named_columns(grade=f"1 + {count_below(upper_bounds, 'pd_default')}")
    )
    return graded_df.select(
        "*", *named_columns(grade_pd=f"double({literal(means)}[grade - 1])")
    )


def find_optimal_partition(
    cells: Sequence[HistogramCell], n_segments: int
) -> tuple[list[Sequence[HistogramCell]], float]:
    """Optimally split ascending cells into `n_segments` contiguous segments. Return them and their between-cell SSE."""
    weights, means = np.array([(cell.n, cell.mean) for cell in cells]).T
    min_sse = np.full((n_segments + 1, len(cells) + 1), np.inf)
    min_sse[0, 0] = 0.0
    best_starts = np.zeros(min_sse.shape, dtype=int)
    for end in range(1, len(cells) + 1):
        # Compute the SSE of every segment ending here. Centering on the last cell keeps tight clusters precise.
        n = weights[:end][::-1]
        deltas = means[:end][::-1] - means[end - 1]
        segment_sse = (
            np.cumsum(n * deltas**2) - np.cumsum(n * deltas) ** 2 / np.cumsum(n)
        )[::-1]
        candidates = min_sse[:-1, :end] + segment_sse
        best_starts[1:, end], min_sse[1:, end] = candidates.argmin(
            axis=1
        ), candidates.min(axis=1)
    cut_points = [len(cells)]
    for segment in range(n_segments, 0, -1):
        cut_points.insert(0, best_starts[segment, cut_points[0]])
    return [cells[start:end] for start, end in pairwise(cut_points)], float(
        min_sse[-1, -1]
    )


def _learn_grades(scored_df: DataFrame, n_grades: int) -> list[Sequence[HistogramCell]]:
    cells = _build_histogram(
        scored_df.select(
            "*", *named_columns(cell_no=f"floor(pd_default * {_CELLS_PER_PASS})")
        )
    )
    while cells:
        grades, between_sse = find_optimal_partition(cells, min(n_grades, len(cells)))
        within_sse = math.fsum(cell.error for cell in cells)
        has_converged = len(
            grades
        ) == n_grades and within_sse <= _LARGEST_CELL_SHARE * (between_sse + within_sse)
        if has_converged or all(cell.low == cell.high for cell in cells):
            return grades
        bounds = [(bound,) for bound in _refine_bounds(cells)]
        cells = _build_histogram(
            with_bucket_index(scored_df, "cell_no", bounds, ["pd_default"])
        )
    return []


def _build_histogram(scored_df: DataFrame) -> list[HistogramCell]:
    aggregations = named_columns(
        low="min(pd_default)",
        high="max(pd_default)",
        n="count(*)",
        mean="avg(pd_default)",
        error="var_pop(pd_default) * count(*)",
    )
    rows = scored_df.groupBy("cell_no").agg(*aggregations).collect()
    return sorted(
        HistogramCell(
            row.low,
            row.high,
            row.n,
            min(max(row.mean, row.low), row.high),
            row.error * (row.low < row.high),
        )
        for row in rows
    )


def _refine_bounds(cells: Sequence[HistogramCell]) -> list[float]:
    """Return the cells' upper bounds plus new cut points in the highest-SSE cells, allocated by cube root of SSE."""
    splittable_cells = sorted(
        (cell for cell in cells if cell.low < cell.high), key=lambda cell: -cell.error
    )
    cells_to_split = splittable_cells[: _CELLS_PER_PASS // 2]
    total_weight = math.fsum(math.cbrt(cell.error) for cell in cells_to_split) or 1.0
    bounds = {cell.high for cell in cells}
    for cell in cells_to_split:
        n_subcells = max(2, int(_CELLS_PER_PASS * math.cbrt(cell.error) / total_weight))
        bounds.update(
            np.linspace(cell.low, cell.high, n_subcells, endpoint=False).tolist()
        )
    return sorted(bounds)

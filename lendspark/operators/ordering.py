"""Running totals, lag values and top-k rows for groups of any size.

A window function processes each group in a single task. This module splits oversized groups into contiguous
slices, runs the window within each slice, and uses a small table of offsets to carry totals across slices.
"""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sql import (
    columns,
    is_in,
    named_columns,
    positional_struct,
    struct,
)
from lendspark.operators.joins import join_null_safe, lookup_join
from lendspark.operators.projections import with_bucket_index
from lendspark.runtime import materialize, materialize_columnar
from lendspark.session import get_shuffle_partitions, get_max_task_rows

_log = logging.getLogger(__name__)

# Cap the sample size, the number of boundaries in the plan and the broadcast slice table, regardless of input size.
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 24
_SLICES_PER_TASK = 4

_FOLD_FAN_IN = 128

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Reduces the sorted rows of a group or slice to a few rows, returned as a mapping of column name to values.
Reducer = Callable[[Iterator[pa.RecordBatch]], Mapping[str, Sequence]]


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by `keys` and sorted ascending on `by`, which must be non-null and unique within a group.

    `cuts` holds sampled slice boundaries as (group hash, *by) tuples. They only balance the load and never
    affect results.
    """

    rows: DataFrame
    keys: Sequence[str]
    by: Sequence[str]
    cuts: Sequence[tuple] = ()

    @classmethod
    def of_table(
        cls, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedRows:
        """Create an instance from a DataFrame that is cheap to scan repeatedly."""
        return cls(rows, keys, order_by, _sample_boundaries(rows, keys, order_by))

    @classmethod
    def of_result(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        at_most: float,
    ) -> OrderedRows:
        """Create an instance from an expensive DataFrame, computing it only once. `at_most` bounds the group size."""
        if at_most <= get_max_task_rows(rows.sparkSession):
            return cls(rows, keys, order_by)
        return cls.of_table(materialize_columnar(rows), keys, order_by)

    def running_totals(
        self, measures: Sequence[str], previous: Sequence[str] = (), keep: str = "TRUE"
    ) -> DataFrame:
        """Add each measure's inclusive running total, `<m>_through`, and group total, `<m>_total`.

        Fields listed in `previous` are lagged by one row into a struct of that name, null in a group's first row.

        `keep` is a SQL predicate on the measures and their totals. It must also hold for the totals of any slice
        that contains a matching row, because all other slices are pruned before the shuffle.
        """
        partition_cols = [*self.keys, "_slice"] if self.cuts else self.keys
        exprs = _window_sum_exprs(measures, partition_cols, self.by)
        if previous:
            exprs["previous"] = (
                f"lag(struct({', '.join(previous)})) {over(partition_cols, self.by)}"
            )
        if not self.cuts:
            return self.rows.select("*", *named_columns(**exprs)).filter(keep)

        for m in measures:
            exprs[f"{m}_through"] += f" + coalesce(_{m}_earlier, 0)"
            exprs[f"{m}_total"] = f"coalesce(_{m}_overall, {exprs[f'{m}_total']})"
        if previous:
            exprs["previous"] = f"coalesce({exprs['previous']}, _previous)"
        offsets_df = F.broadcast(self._carried_into_slices(measures, previous, keep))
        joined_df = join_null_safe(
            self._sliced(self.rows), offsets_df, partition_cols, "left"
        )
        return (
            joined_df.filter("_wanted IS NOT FALSE")
            .select(*self.rows.columns, *named_columns(**exprs))
            .filter(keep)
        )

    def with_previous(self, fields: Sequence[str]) -> DataFrame:
        """Add `previous`, a struct of the preceding row's `fields`, null in a group's first row."""
        return self.running_totals([], previous=fields)

    def slice_figures(self, measures: Sequence[str], **aggregates: str) -> DataFrame:
        """Aggregate each `_slice` of a group, using running totals that reset at each slice boundary.

        This takes one less pass than `running_totals` and suits metrics that can be adjusted per slice afterwards.
        """
        partition_cols = [*self.keys, "_slice"] if self.cuts else self.keys
        totals_df = self._sliced(self.rows).select(
            "*", *named_columns(**_window_sum_exprs(measures, partition_cols, self.by))
        )
        return totals_df.groupBy(*self.keys, "_slice").agg(*named_columns(**aggregates))

    def fold(
        self,
        fields: Mapping[str, str],
        summarize: Reducer,
        combine: Reducer,
        schema: str,
    ) -> DataFrame:
        """Reduce each group in sort order using Python, for logic that window functions cannot express.

        `summarize` reduces the `fields` of a slice to rows of `schema`, and `combine` merges the results of adjacent
        slices in a tree reduction. Both stream their input, so neither holds a whole slice in memory.
        """
        sliced_df = self._sliced(self.rows).select(
            *self.keys,
            "_slice",
            *named_columns(_order=positional_struct(self.by), **fields),
        )
        result_df = _reduce_slices(sliced_df, self.keys, summarize, schema)
        n_slices = len(self.cuts) + 1
        while n_slices > 1:
            parent_cols = columns(
                {
                    "_order": "struct(_slice, _order)",
                    "_slice": f"int(_slice DIV {_FOLD_FAN_IN})",
                }
            )
            result_df = _reduce_slices(
                result_df.withColumns(parent_cols), self.keys, combine, schema
            )
            n_slices = math.ceil(n_slices / _FOLD_FAN_IN)
        return result_df.drop("_slice", "_order")

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return with_bucket_index(
            rows, "_slice", self.cuts, [_group_hash_expr(self.keys), *self.by]
        )

    def _carried_into_slices(
        self, measures: Sequence[str], previous: Sequence[str], keep: str
    ) -> DataFrame:
        """Compute the offsets, group totals, lag values and pruning flag for each slice of a split group.

        There are at most two such slices per boundary.
        """
        slice_aggs = {m: f"sum({m})" for m in measures}
        carry_exprs = {"_wanted": keep}
        for m in measures:
            carry_exprs |= {
                f"_{m}_earlier": f"{m}_through - {m}",
                f"_{m}_overall": f"{m}_total",
            }
        if previous:
            slice_aggs["_last"] = _last(previous, self.by)
            carry_exprs["_previous"] = f"lag(_last) {over(self.keys, ['_slice'])}"
        split_groups_df = self.rows.filter(
            is_in(
                _group_hash_expr(self.keys),
                sorted({boundary[0] for boundary in self.cuts}),
            )
        )
        slices_df = (
            self._sliced(split_groups_df)
            .groupBy(*self.keys, "_slice")
            .agg(*named_columns(**slice_aggs))
        )
        totals_df = slices_df.select(
            "*", *named_columns(**_window_sum_exprs(measures, self.keys, ["_slice"]))
        )
        return totals_df.select(*self.keys, "_slice", *named_columns(**carry_exprs))


def over(keys: Sequence[str], order_by: Sequence[str] = (), frame: str = "") -> str:
    """Build a SQL OVER clause."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def bound_row_count(rows: DataFrame, copies: int = 1) -> float:
    """Return an upper bound on the row count times `copies`: the per-task row limit if it fits, otherwise infinity.

    Unlike a full count, this stops scanning as soon as the limit is exceeded.
    """
    max_rows = get_max_task_rows(rows.sparkSession)
    return math.inf if rows.select().offset(max_rows // copies).take(1) else max_rows


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number per group, ascending by the non-null `order_by` expressions. Scans `rows` repeatedly."""
    sort_exprs = {
        f"_order_{position}": expression for position, expression in enumerate(order_by)
    }
    ordered = OrderedRows.of_table(
        rows.select("*", *named_columns(**sort_exprs, _one="1L")),
        keys,
        list(sort_exprs),
    )
    return ordered.running_totals(["_one"]).select(
        *rows.columns, *named_columns(**{name: "_one_through"})
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], at_most: float, **aggregates: str
) -> DataFrame:
    """Add group-level aggregates to each row, using a window if `at_most` rows fit in one task and a join otherwise."""
    if at_most <= get_max_task_rows(rows.sparkSession):
        return rows.select(
            "*",
            *named_columns(
                **{
                    name: f"{agg_expr} {over(keys)}"
                    for name, agg_expr in aggregates.items()
                }
            ),
        )
    return lookup_join(
        rows, materialize(rows.groupBy(*keys).agg(*named_columns(**aggregates))), keys
    )


def get_top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank: str = "rank_no",
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1.

    For k up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark keeps only k rows per group in each
    task before the shuffle, so a large group costs no more than a small one.
    """
    return rows.select(
        "*", *named_columns(**{rank: f"row_number() {over(keys, order_by)}"})
    ).filter(f"{rank} <= {int(k)}")


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_df = rows.groupBy(*keys).agg(
        *named_columns(_latest=_last(value_cols, order_by))
    )
    return latest_df.select(*keys, "_latest.*").select(*rows.columns)


def _last(fields: Sequence[str], order_by: Sequence[str]) -> str:
    """Build an aggregate expression for a struct of `fields` at the greatest `order_by`.

    Aggregating structs forces Spark to use sort-based aggregation.
    """
    if len(order_by) == 1:
        return struct(**{field: f"max_by({field}, {order_by[0]})" for field in fields})
    return f"max_by(struct({', '.join(fields)}), {positional_struct(order_by)})"


def _window_sum_exprs(
    measures: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> dict[str, str]:
    frames = {"through": _CUMULATIVE_FRAME, "total": _UNBOUNDED_FRAME}
    return {
        f"{m}_{name}": f"sum({m}) {over(keys, order_by, frames[name])}"
        for m in measures
        for name in frames
    }


def _reduce_slices(
    sliced_df: DataFrame, keys: Sequence[str], reducer: Reducer, schema: str
) -> DataFrame:
    """Apply `reducer` to each slice sorted by `_order`, and number the output rows in a new `_order` column."""
    slice_keys = [*keys, "_slice"]

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[pa.Scalar, ...], pa.RecordBatch]]:
        for batch in batches:
            run_ends = {
                end
                for name in slice_keys
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for start, end in pairwise([0, *sorted(run_ends)]):
                yield tuple(batch[name][start] for name in slice_keys), batch.slice(
                    start, end - start
                )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key_values, keyed_batches in groupby(
            split_batches(batches), key=lambda pair: pair[0]
        ):
            result = pa.record_batch(dict(reducer(batch for _, batch in keyed_batches)))
            key_cols = {
                name: pa.repeat(value, result.num_rows)
                for name, value in zip(slice_keys, key_values)
            }
            result_cols = dict(zip(result.column_names, result.columns))
            yield pa.record_batch(
                {**key_cols, "_order": np.arange(result.num_rows), **result_cols}
            )

    # Python processing is expensive per byte, so fix the partition count to prevent size-based coalescing.
    partitioned_df = sliced_df.repartition(
        get_shuffle_partitions(sliced_df.sparkSession), *slice_keys
    )
    sorted_df = partitioned_df.sortWithinPartitions(*slice_keys, "_order").drop(
        "_order"
    )
    key_schema = sliced_df.select(*slice_keys).schema.toNullable().toDDL()
    return sorted_df.mapInArrow(
        reduce_partition, f"{key_schema}, _order bigint, {schema}"
    )


def _group_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _sample_boundaries(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[tuple]:
    """Sample evenly spaced slice boundaries for groups too large for one task. A table without keys is always split."""
    spark = rows.sparkSession
    if keys and bound_row_count(rows) <= get_max_task_rows(spark):
        return []
    n_rows = max(1, rows.count())
    n_tasks = math.ceil(n_rows / get_max_task_rows(spark))
    n_slices = min(
        _SLICES_PER_TASK * min(n_tasks, 4 * get_shuffle_partitions(spark)), _MAX_SLICES
    )
    fraction = min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows)
    samples = sorted(
        map(
            tuple,
            rows.sample(fraction, seed=0)
            .selectExpr(_group_hash_expr(keys), *order_by)
            .collect(),
        )
    )
    boundaries = samples[:: max(1, len(samples) // n_slices)]
    large_groups = {
        group
        for group, n in Counter(boundary[0] for boundary in boundaries).items()
        if n >= _SLICES_PER_TASK
    }
    _log.info(
        "ordering %d rows, with %d large groups cut into slices",
        n_rows,
        len(large_groups),
    )
    return [boundary for boundary in boundaries if boundary[0] in large_groups]

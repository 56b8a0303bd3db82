"""Fit a separate logistic regression per group, for any number of groups of any size.

A group small enough for one task runs all its iterations in that task, after a single shuffle. Larger groups are
distributed across the cluster and fitted together in shared passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lendspark.functions.sql import literal, named_columns
from lendspark.learning.encoding import Encoding, MatrixLayout
from lendspark.learning.newton import TOLERANCE, NewtonFit
from lendspark.learning.packing import repartition_blocks, pack
from lendspark.learning.passes import TrainingSet, max_fits_per_pass, run_fits
from lendspark.learning.training import SELECTED_PENALTY
from lendspark.model import Penalty
from lendspark.operators.joins import join_null_safe, lookup_join
from lendspark.operators.preprocessing import compute_balanced_class_weights, fit_design
from lendspark.runtime import (
    cached,
    create_local_dataframe,
    materialize,
    materialize_columnar,
)
from lendspark.schema import LOAN_FEATURES, FeatureSpec
from lendspark.session import get_shuffle_partitions, get_max_task_rows


@dataclass(frozen=True)
class GroupModel:
    """Model configuration shared by all groups. Balanced or unpenalised fits skip single-class groups."""

    layout: MatrixLayout
    penalty: Penalty | None
    balanced: bool = False
    tolerance: float = TOLERANCE

    def can_fit(self, n_rows: int, n_defaults: int) -> bool:
        return 0 < n_defaults < n_rows or (
            self.penalty is not None and not self.balanced
        )

    def class_weights(self, n_rows: int, n_defaults: int) -> list[float]:
        if not self.balanced:
            return [1.0, 1.0]
        return list(
            compute_balanced_class_weights(
                {0: n_rows - n_defaults, 1: n_defaults}
            ).values()
        )

    def new_fit(self, n_rows: int, width: int) -> NewtonFit:
        return NewtonFit(self.penalty, n_rows, np.zeros(width), self.tolerance)


def fit_groups(encoded_df: DataFrame, key: str, model: GroupModel) -> DataFrame:
    """Return one row per fitted group: its `key`, row count `n`, `coefs` in matrix column order, and `objective`."""
    sizes_df = encoded_df.groupBy(key).agg(
        *named_columns(n="count(*)", n_defaults="sum(is_default)")
    )
    large_df = sizes_df.filter(f"n > {get_max_task_rows(encoded_df.sparkSession)}")
    n_large = large_df.count()
    if not n_large:
        return _fit_in_tasks(encoded_df, key, model)

    # Fit large groups in batches (`_wave`) of bounded size. With multiple batches, partition the rows on disk by batch.
    n_batches = math.ceil(n_large / max_fits_per_pass(model.layout.width))
    large_df = materialize(
        large_df.select(
            "*", *named_columns(_wave=f"pmod(xxhash64({key}), {n_batches})")
        )
    )
    tagged_df = lookup_join(encoded_df, large_df.select(key, "_wave"), [key], "left")
    if n_batches > 1:
        tagged_df = materialize_columnar(tagged_df, partition_by="_wave")
    result_dfs = [
        _fit_in_tasks(tagged_df.filter("_wave IS NULL").drop("_wave"), key, model)
    ]
    for batch in range(n_batches):
        df = tagged_df.filter(f"_wave = {batch}").drop("_wave")
        groups = large_df.filter(f"_wave = {batch}").collect()
        result_dfs.append(materialize(_fit_distributed(df, key, model, groups)))
    return reduce(DataFrame.unionByName, result_dfs)


def fit_models_per_group(
    loans_df: DataFrame,
    key: str,
    penalty: Penalty = SELECTED_PENALTY,
    spec: FeatureSpec = LOAN_FEATURES,
) -> DataFrame:
    """Fit a class-balanced model for each non-null `key` with both classes. Return one row per group and term.

    All groups share the design learned from all loans, so that their coefficients are comparable.
    """
    design = fit_design(loans_df, spec)
    encoding = Encoding([design])
    encoded_df = encoding.encode(
        loans_df.filter(f"{key} IS NOT NULL"), [key, "is_default"]
    )
    fits_df = fit_groups(
        encoded_df, key, GroupModel(encoding.layout(design), penalty, balanced=True)
    )
    term_names = literal(["intercept", *(term.name for term in design.terms)])
    return fits_df.selectExpr("*", "posexplode(coefs) AS (column_no, coef)").selectExpr(
        key, f"{term_names}[column_no] AS term", "coef", "n AS n_loans", "objective"
    )


def _fit_in_tasks(encoded_df: DataFrame, key: str, model: GroupModel) -> DataFrame:
    def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_batches(list(batches))
        n_rows = rows.num_rows
        n_defaults = int(rows["is_default"].to_numpy().sum())
        if not model.can_fit(n_rows, n_defaults):
            return
        layout, used_columns = model.layout.narrowed_to(rows)
        fit = model.new_fit(n_rows, layout.width)
        fit.run_on(rows, layout, model.class_weights(n_rows, n_defaults))
        coefs = np.zeros(model.layout.width)
        coefs[used_columns] = fit.coefs
        yield pa.record_batch(
            {
                key: rows[key][:1],
                "n": [n_rows],
                "coefs": [coefs],
                "objective": [fit.objective],
            }
        )

    # Fitting is CPU-intensive, so set the partition count explicitly to stop AQE from coalescing small partitions.
    grouped = encoded_df.repartition(
        get_shuffle_partitions(encoded_df.sparkSession), key
    ).groupBy(key)
    return grouped.applyInArrow(fit_group, _result_schema(encoded_df, key))


def _fit_distributed(
    encoded_df: DataFrame, key: str, model: GroupModel, groups: Sequence[Row]
) -> DataFrame:
    """Fit one batch of large groups. The batch size bounds the broadcast size and driver memory use."""
    spark = encoded_df.sparkSession
    groups = [group for group in groups if model.can_fit(group.n, group.n_defaults)]
    cohort_rows = [(group[key], cohort) for cohort, group in enumerate(groups)]
    cohorts_df = create_local_dataframe(
        spark, cohort_rows, f"{key} {dict(encoded_df.dtypes)[key]}, cohort int"
    )
    train_df = join_null_safe(encoded_df, F.broadcast(cohorts_df), [key]).drop(key)
    results = [
        (group[key], group.n, coefs.tolist(), objective)
        for group, (coefs, objective) in zip(
            groups, _solve_by_passes(train_df, model, groups), strict=True
        )
    ]
    return create_local_dataframe(spark, results, _result_schema(encoded_df, key))


def _solve_by_passes(
    df: DataFrame, model: GroupModel, groups: Sequence[Row]
) -> list[tuple[np.ndarray, float]]:
    fits = [model.new_fit(group.n, model.layout.width) for group in groups]
    training_sets = [
        TrainingSet(
            [cohort],
            model.layout,
            model.class_weights(group.n, group.n_defaults),
            [fit],
        )
        for cohort, (group, fit) in enumerate(zip(groups, fits, strict=True))
    ]
    # Sort by cohort to produce large blocks, then repartition to avoid task skew regardless of the input layout.
    packed_df = repartition_blocks(
        pack(df.sortWithinPartitions("cohort")), get_shuffle_partitions(df.sparkSession)
    )
    with cached(packed_df):
        run_fits(packed_df, training_sets)
    return [(fit.coefs, fit.objective) for fit in fits]


def _result_schema(encoded_df: DataFrame, key: str) -> str:
    return f"{key} {dict(encoded_df.dtypes)[key]}, n bigint, coefs array<double>, objective double"

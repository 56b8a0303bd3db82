"""Feature screening: weight of evidence, information value and pairwise feature associations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.numbers import quantile_bin
from lendspark.functions.sql import literal, named_columns
from lendspark.operators.ordering import over, bound_row_count, with_group_aggregates
from lendspark.operators.profiling import (
    count_codes,
    count_numeric_values,
    rank_numeric_values,
)
from lendspark.operators.projections import finite_double_exprs
from lendspark.runtime import create_local_dataframe, materialize
from lendspark.schema import LOAN_FEATURES, FeatureSpec

# Added to both class counts of a bin, so that a single-class bin has a finite weight of evidence.
_SMOOTHING = 0.5

_MOMENTS = ("n", "a", "b", "aa", "ab", "bb")


def compute_weights_of_evidence(
    loans: DataFrame, spec: FeatureSpec = LOAN_FEATURES, n_bins: int = 10
) -> DataFrame:
    """Compute weight of evidence per category or quantile bin, and information value per feature.

    Nulls form a separate bin.
    """
    numeric_counts = count_numeric_values(
        loans, spec.numeric, n_defaults="sum(is_default)"
    )
    bin_expr = f"IF(value IS NULL, NULL, string({quantile_bin('n_through - n', 'n_total', n_bins)}))"
    numeric_bins = (
        rank_numeric_values(numeric_counts, ["feature"], ["n"])
        .groupBy("feature", *named_columns(value=bin_expr))
        .agg(*named_columns(n="sum(n + n_missing)", n_defaults="sum(n_defaults)"))
    )
    categorical_bins = count_codes(
        loans, spec.categorical, n_defaults="sum(is_default)"
    )
    bin_cols = named_columns(
        bin_name="value", n_good="n - n_defaults", n_defaults="n_defaults"
    )
    bins = materialize(
        numeric_bins.unionByName(categorical_bins).select("feature", *bin_cols)
    )
    max_rows = bound_row_count(bins)

    good, bad = (
        f"({count} + {literal(_SMOOTHING)})" for count in ("n_good", "n_defaults")
    )
    totals = with_group_aggregates(
        bins, ["feature"], max_rows, all_good=f"sum({good})", all_bad=f"sum({bad})"
    )
    good_share = f"({good} / all_good)"
    bad_share = f"({bad} / all_bad)"
    with_woe = totals.select("*", *named_columns(woe=f"ln({good_share} / {bad_share})"))
    with_iv = with_group_aggregates(
        with_woe,
        ["feature"],
        max_rows,
        feature_iv=f"sum(({good_share} - {bad_share}) * woe)",
    )
    return with_iv.select(*bins.columns, "woe", "feature_iv")


def compute_associations(
    loans: DataFrame, spec: FeatureSpec = LOAN_FEATURES
) -> DataFrame:
    """Compute Pearson's r for each numeric feature pair and Cramer's V for each categorical pair.

    Uses pairwise-complete rows; `strength` is null if either feature is constant over those rows.
    """
    return compute_correlations(loans, spec.numeric).unionByName(
        compute_cramers_v(loans, spec.categorical)
    )


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for each pair of numeric features."""
    pairs = list(combinations(sorted(features), 2))
    numeric_values = df.select(*named_columns(**finite_double_exprs(df, features)))

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Accumulate each pair's count, means and co-moments over a partition's batches (Chan et al. 1979)."""
        moments = np.zeros((len(pairs), 6))
        for batch in batches:
            columns = {
                name: batch[name].to_numpy(zero_copy_only=False) for name in features
            }
            for acc, pair in zip(moments, pairs):
                values = np.array([columns[name] for name in pair])
                values = values.compress(~np.isnan(values).any(axis=0), axis=1)
                if n := values.shape[1]:
                    # Shift by the first value so that the mean of a constant column is exact.
                    means = values[:, 0] + (values - values[:, :1]).mean(axis=1)
                    centred = values - means[:, None]
                    delta = means - acc[1:3]
                    weight = n / (acc[0] + n)
                    comoments = np.einsum("in,jn->ij", centred, centred) + acc[
                        0
                    ] * weight * np.outer(delta, delta)
                    acc += [n, *weight * delta, *comoments[np.triu_indices(2)]]
        yield pa.record_batch(
            [np.arange(len(pairs)), *moments.T], ["pair_no", *_MOMENTS]
        ).filter(moments[:, 0] > 0)

    partial_moments = numeric_values.mapInArrow(
        compute_partition_moments,
        "pair_no bigint" + "".join(f", {name} double" for name in _MOMENTS),
    )
    mean_deltas = {
        f"gap_{x}": f"{x} - sum(n * {x}) {over(['pair_no'])} / sum(n) {over(['pair_no'])}"
        for x in "ab"
    }
    aa, ab, bb = (f"sum({x}{y} + n * gap_{x} * gap_{y})" for x, y in ("aa", "ab", "bb"))
    has_variance = " AND ".join(
        f"(max({x}{x}) > 0 OR min({x}) < max({x}))" for x in "ab"
    )
    agg_cols = named_columns(
        n="bigint(sum(n))",
        strength=f"IF({has_variance}, try_divide({ab}, sqrt({aa}) * sqrt({bb})), NULL)",
    )
    return _fill_missing_pairs(
        partial_moments.select("*", *named_columns(**mean_deltas))
        .groupBy("pair_no")
        .agg(*agg_cols),
        pairs,
    )


def compute_cramers_v(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Cramer's V for each pair of categorical features.

    chi2 equals the sum of observed * (observed - expected) / expected, so the contingency table can omit empty cells.
    """
    pairs = list(combinations(sorted(features), 2))
    contingency = materialize(_pair_cells(df.select(*features), pairs))
    max_rows = bound_row_count(contingency)
    for name, margin_keys in {"n_pair": [], "n_a": ["a"], "n_b": ["b"]}.items():
        contingency = with_group_aggregates(
            contingency, ["pair_no", *margin_keys], max_rows, **{name: "sum(n)"}
        )
    min_cardinality = "rint(least(sum(n / n_a), sum(n / n_b)))"
    phi_squared = "greatest(sum(n * (n / n_a - n_b / n_pair) / n_b), 0D)"
    strength = f"sqrt(try_divide({phi_squared}, {min_cardinality} - 1))"
    return _fill_missing_pairs(
        contingency.groupBy("pair_no").agg(
            *named_columns(n="sum(n)", strength=strength)
        ),
        pairs,
    )


def _pair_cells(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return contingency table cells as (pair_no, a, b, n). Each batch is pre-aggregated before the shuffle."""

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = {
                name: batch[name].dictionary_encode("encode")
                for name in batch.column_names
            }
            indices = {
                name: column.indices.to_numpy().astype(np.int64)
                for name, column in encoded.items()
            }
            tables = []
            for pair_no, (a, b) in enumerate(pairs):
                cells, n = np.unique(indices[a] << 32 | indices[b], return_counts=True)
                categories = {
                    "a": encoded[a].dictionary.take(cells >> 32),
                    "b": encoded[b].dictionary.take(cells % 2**32),
                }
                tables.append(
                    pa.record_batch(
                        {"pair_no": np.full(len(n), pair_no), **categories, "n": n}
                    )
                )
            yield pa.concat_batches(tables).drop_null()

    partial_counts = df.mapInArrow(
        count_cells, "pair_no bigint, a string, b string, n bigint"
    )
    return partial_counts.groupBy("pair_no", "a", "b").agg(*named_columns(n="sum(n)"))


def _fill_missing_pairs(
    pair_stats: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    indexed_pairs = [(pair_no, *pair) for pair_no, pair in enumerate(pairs)]
    all_pairs = create_local_dataframe(
        pair_stats.sparkSession,
        indexed_pairs,
        "pair_no int, feature_a string, feature_b string",
    )
    return all_pairs.join(pair_stats, "pair_no", "left").selectExpr(
        "feature_a", "feature_b", "coalesce(n, 0) AS n", "strength"
    )

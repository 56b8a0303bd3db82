"""Exact counts, quantiles and moments of features.

All statistics derive from value counts, which Spark aggregates map-side before the shuffle. Quantiles come from
running totals of those counts, so no task holds all values of a feature as it would with `percentile`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendspark.functions.numbers import safe_divide
from lendspark.functions.sql import (
    INFINITY,
    array,
    columns,
    literal,
    lookup,
    named_columns,
    struct,
)
from lendspark.operators.ordering import OrderedRows, get_top_k_per_group
from lendspark.operators.projections import finite_double_exprs
from lendspark.runtime import create_local_dataframe, materialize
from lendspark.schema import LOAN_FEATURES, FeatureSpec


def aggregate_by_feature(
    rows: DataFrame,
    feature_exprs: Mapping[str, str],
    keys: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Aggregate by feature and value in one pass, returning (*keys, feature, value, n, *aggregates).

    `feature_exprs` maps feature names to expressions of the same type. Nulls form their own group.
    """
    unpivoted_df = rows.selectExpr(
        "*", f"posexplode({array(feature_exprs.values())}) AS (_feature_no, _value)"
    )
    grouped_df = unpivoted_df.groupBy(*keys, "_feature_no", "_value").agg(
        *named_columns(n="count(*)", **aggregates)
    )
    name_expr = f"string({literal(list(feature_exprs))}[_feature_no])"
    return grouped_df.select(
        *keys, *named_columns(feature=name_expr, value="_value"), "n", *aggregates
    )


def count_codes(
    rows: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Count categorical values with `aggregate_by_feature`."""
    feature_exprs = {feature: f"string({feature})" for feature in features}
    return aggregate_by_feature(rows, feature_exprs, keys, **aggregates)


def count_numeric_values(
    rows: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Count numeric values with `aggregate_by_feature`, treating NaN and infinity as null."""
    return aggregate_by_feature(
        rows, finite_double_exprs(rows, features), keys, **aggregates
    )


def rank_numeric_values(
    counts_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute running totals per group in ascending value order. The null count moves from `n` to `n_missing`."""
    count_exprs = {
        "n": "IF(value IS NULL, 0, n)",
        "n_missing": "IF(value IS NULL, n, 0)",
    }
    sortable_df = counts_df.withColumns(
        columns({**count_exprs, "_number": f"coalesce(value, {INFINITY})"})
    )
    return (
        OrderedRows.of_table(materialize(sortable_df), keys, ["_number"])
        .running_totals(measures)
        .drop("_number")
    )


def summarize_numeric_values(
    counts_df: DataFrame, keys: Sequence[str], parts: int = 2
) -> DataFrame:
    """Compute summary statistics per group from value counts.

    Returns n_values, n_missing, min_value, max_value, mean, the population variance, and `quantiles`: the
    linearly interpolated cut points of `parts` quantile bins (only the median by default).
    """
    ranked_df = rank_numeric_values(
        counts_df.select("*", *named_columns(mass="n * double(value)")),
        keys,
        ["n", "mass"],
    )
    mean_expr = safe_divide("mass_total", "n_total")
    return ranked_df.groupBy(*keys).agg(
        *named_columns(
            n_values="sum(n)",
            n_missing="sum(n_missing)",
            min_value="min(value)",
            max_value="max(value)",
            mean=f"max({mean_expr})",
            variance=f"sum({safe_divide(f'n * pow(value - {mean_expr}, 2)', 'n_total')})",
            quantiles=array(
                interpolated_quantile_expr(k, parts) for k in range(1, parts)
            ),
        )
    )


def compute_numeric_ranges(
    loans_df: DataFrame, spec: FeatureSpec = LOAN_FEATURES
) -> DataFrame:
    """Return the non-missing and missing counts, minimum, exact median and maximum of each numeric feature."""
    placeholder_rows = [(feature, None, 0) for feature in spec.numeric]
    placeholder_df = create_local_dataframe(
        loans_df.sparkSession,
        placeholder_rows,
        "feature string, value double, n bigint",
    )
    counts_df = count_numeric_values(loans_df, spec.numeric).unionByName(
        placeholder_df.coalesce(1)
    )
    return summarize_numeric_values(counts_df, ["feature"]).selectExpr(
        "feature",
        "n_values",
        "n_missing",
        "min_value",
        "quantiles[0] AS median_value",
        "max_value",
    )


def compute_quantile_edges(
    rows: DataFrame, features: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return the exact inner edges of `n_bins` quantile bins per feature, omitting features with no values."""
    summaries_df = summarize_numeric_values(
        count_numeric_values(rows, features), ["feature"], parts=n_bins
    )
    return dict(
        summaries_df.filter("n_values > 0").select("feature", "quantiles").collect()
    )


def get_most_frequent_codes(
    counts_df: DataFrame, features: Sequence[str], top_k: int
) -> dict[str, list[str]]:
    """Return up to `top_k` codes per feature from `count_codes` output, by descending count, then by code."""
    top_codes_df = get_top_k_per_group(
        counts_df.filter("value IS NOT NULL"), ["feature"], ["n DESC", "value"], top_k
    )
    codes: dict[str, list[str]] = {feature: [] for feature in features}
    for row in sorted(top_codes_df.collect(), key=lambda row: row.rank_no):
        codes[row.feature].append(row.value)
    return codes


@dataclass(frozen=True)
class Vocabulary:
    """Distinct codes of categorical features of any cardinality. Only sizes and modes are held on the driver."""

    counts: DataFrame
    sizes: Mapping[str, int]
    modes: Mapping[str, str]

    @classmethod
    def learn(cls, rows: DataFrame, features: Sequence[str]) -> Vocabulary:
        counts_df = materialize(count_codes(rows, features).filter("value IS NOT NULL"))
        mode_expr = f"min({struct(rarity='-n', code='value')}).code"
        feature_stats = (
            counts_df.groupBy("feature")
            .agg(*named_columns(size="count(*)", mode=mode_expr))
            .collect()
        )
        sizes = dict.fromkeys(features, 0) | {
            row.feature: row.size for row in feature_stats
        }
        return cls(counts_df, sizes, {row.feature: row.mode for row in feature_stats})

    def options(self) -> DataFrame:
        """Return one row per feature and code, with its count, rank in code point order and mode flag."""
        codes_df = self.counts.select("*", *named_columns(one="1L"))
        ordered_codes = OrderedRows.of_result(
            codes_df, ["feature"], ["value"], max(self.sizes.values(), default=0)
        )
        is_mode = f"value = {lookup('feature', self.modes)}"
        return ordered_codes.running_totals(["one"]).select(
            "feature",
            *named_columns(
                code="value", n_loans="n", option_no="int(one_through)", is_mode=is_mode
            ),
        )


def interpolated_quantile_expr(k: int, parts: int) -> str:
    """Build a SQL aggregate over ranked value counts that interpolates at the exact position (n - 1) * k / parts."""
    numerator = f"(n_total - 1) * {k}"
    lower = f"min(IF(n_through > {numerator} DIV {parts}, value, NULL))"
    upper = f"min(IF(n_through > ({numerator} + {parts - 1}) DIV {parts}, value, NULL))"
    remainder = f"max(IF(value IS NULL, NULL, {numerator} % {parts}))"
    return f"{lower} + ({upper} - {lower}) * {remainder} / {parts}"

"""Evaluate all of the analysts' saved portfolio filters in one batch.

Whether a loan matches a filter depends only on its segment (its codes for the filter features), so loans are
aggregated by segment and only the segments are joined to the filters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.numbers import equal_width_bin
from lendspark.functions.sql import array, literal, named_columns, struct
from lendspark.operators.joins import lookup_join
from lendspark.operators.ordering import (
    bound_row_count,
    get_top_k_per_group,
    with_group_aggregates,
)
from lendspark.operators.portfolio import (
    KPI_EXPRS,
    HISTOGRAM_BINS,
    PREVIEW_ROWS,
    BASE_AGGREGATES,
    compute_segment_default_rates,
)
from lendspark.operators.projections import select_with_optimizer_barrier
from lendspark.runtime import materialize
from lendspark.schema import SEGMENT_FEATURES

HISTOGRAM_MEASURES = ("pd_default", "credit_amount")


def match_filters(segments_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Return each row once per matching filter, with that filter's `filter_id`.

    A filter has a `<feature>_codes` list per segment feature; a null or empty list matches any value.
    The codes of the filter's first restricted feature serve as the join key, which avoids a cross join.
    """
    is_restricted = {
        feature: f"coalesce(size({feature}_codes), 0) > 0"
        for feature in SEGMENT_FEATURES
    }
    join_key_cases = " ".join(
        f"WHEN {condition} THEN transform(array_distinct({feature}_codes), code -> '{feature}=' || code)"
        for feature, condition in is_restricted.items()
    )
    keyed_filters_df = filters_df.selectExpr(
        "*", f"explode(CASE {join_key_cases} ELSE array('any') END) AS _anchor"
    )
    join_keys_expr = array(
        ["'any'", *(f"'{feature}=' || {feature}" for feature in SEGMENT_FEATURES)]
    )
    candidates_df = segments_df.selectExpr(
        "*", f"explode({join_keys_expr}) AS _anchor"
    ).join(keyed_filters_df, "_anchor")
    predicates = (
        f"IF({is_restricted[f]}, array_contains({f}_codes, {f}), TRUE)"
        for f in SEGMENT_FEATURES
    )
    return candidates_df.filter(" AND ".join(predicates)).select(
        "filter_id", *segments_df.columns
    )


def compute_kpis_per_filter(scored_df: DataFrame, filters_df: DataFrame) -> DataFrame:
    """Compute loan count, observed default rate and mean PD per filter. Filters with no matches have count 0."""
    segments_df = scored_df.groupBy(*SEGMENT_FEATURES).agg(
        *named_columns(**BASE_AGGREGATES)
    )
    placeholder_df = filters_df.selectExpr("filter_id", "0L AS n")
    matched_df = match_filters(segments_df, filters_df).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    return matched_df.groupBy("filter_id").agg(*named_columns(**KPI_EXPRS))


def compute_segment_rates_per_filter(
    loans_df: DataFrame, filters_df: DataFrame
) -> DataFrame:
    """Apply `compute_segment_default_rates` per filter. Filters with no matches are omitted."""
    segments_df = loans_df.groupBy(*SEGMENT_FEATURES).agg(
        *named_columns(size="count(*)", defaulted="sum(is_default)")
    )
    return compute_segment_default_rates(
        match_filters(segments_df, filters_df),
        SEGMENT_FEATURES,
        ["filter_id"],
        "size",
        "defaulted",
    )


def compute_histograms_per_filter(
    scored_df: DataFrame,
    filters_df: DataFrame,
    measures: Sequence[str] = HISTOGRAM_MEASURES,
    n_bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute equal-width histograms over each measure's range within each filter, including empty bins."""
    agg_specs = [(measure, agg) for measure in measures for agg in ("min", "max")]
    min_max_cols = named_columns(
        **{
            f"{measure}_{agg}": f"{agg}(double({measure}))"
            for measure, agg in agg_specs
        }
    )
    matched_df = materialize(
        match_filters(
            scored_df.groupBy(*SEGMENT_FEATURES).agg(*min_max_cols), filters_df
        )
    )
    range_exprs = {
        f"filter_{measure}_{agg}": f"{agg}({measure}_{agg})"
        for measure, agg in agg_specs
    }
    ranges_df = with_group_aggregates(
        matched_df, ["filter_id"], bound_row_count(matched_df), **range_exprs
    )

    bins_expr = array(
        struct(
            measure_no=str(i),
            low=f"filter_{measure}_min",
            high=f"filter_{measure}_max",
            bin_no=equal_width_bin(
                measure, f"filter_{measure}_min", f"filter_{measure}_max", n_bins
            ),
        )
        for i, measure in enumerate(measures)
    )
    histograms_df = (
        lookup_join(
            select_with_optimizer_barrier(scored_df, *SEGMENT_FEATURES, *measures),
            ranges_df,
            SEGMENT_FEATURES,
        )
        .selectExpr("filter_id", f"inline({bins_expr})")
        .filter("bin_no IS NOT NULL")
        .groupBy("filter_id", "measure_no", "bin_no")
        .agg(*named_columns(n="count(*)", low="min(low)", high="max(high)"))
        .groupBy("filter_id", "measure_no", "low", "high")
        .agg(*named_columns(counts="map_from_entries(collect_list(struct(bin_no, n)))"))
    )
    return histograms_df.selectExpr(
        "*", f"explode(sequence(0, IF(low = high, 0, {n_bins - 1}))) AS bin_no"
    ).select(
        "filter_id",
        *named_columns(
            measure=f"{literal(list(measures))}[measure_no]",
            bin_no="bin_no",
            bin_low=f"low + bin_no * (high - low) / {n_bins}",
            bin_high=f"low + (bin_no + 1) * (high - low) / {n_bins}",
            n_loans="coalesce(try_element_at(counts, bin_no), 0)",
        ),
    )


def preview_loans_per_filter(
    loans_df: DataFrame, filters_df: DataFrame, n_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return up to `n_rows` loans with the smallest IDs per filter, numbered by `row_no`.

    Only the first `n_rows` loans of each matching segment can qualify. They are selected by ID alone; the
    remaining columns are read only up to the largest selected ID.
    """
    ids_df = loans_df.select("loan_id", *SEGMENT_FEATURES)
    candidates_df = get_top_k_per_group(ids_df, SEGMENT_FEATURES, ["loan_id"], n_rows)
    matched_df = match_filters(candidates_df, filters_df).select("filter_id", "loan_id")
    selected_df = materialize(
        get_top_k_per_group(
            matched_df, ["filter_id"], ["loan_id"], n_rows, rank="row_no"
        )
    )
    [max_id] = selected_df.selectExpr("max(loan_id)").first()
    pruned_loans_df = loans_df.filter(f"loan_id <= {literal(max_id)}")
    return lookup_join(pruned_loans_df, selected_df, ["loan_id"]).select(
        "filter_id", "row_no", *loans_df.columns
    )

"""Display text for codes and feature names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.sql import columns, is_in, literal, lookup, named_columns
from lendspark.operators.joins import lookup_join
from lendspark.session import get_max_inline_codes


def decode_categories(
    df: DataFrame, code_labels_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace each labelled code with '<meaning> - <code>'. Unlabelled codes and nulls are left unchanged.

    A small lookup table is inlined into a single projection; a large one is joined once per feature.
    """
    lookup_df = _build_display_text_lookup(code_labels_df).filter(
        is_in("feature", features)
    )
    inline_limit = get_max_inline_codes(df.sparkSession) * len(features)
    entries = lookup_df.limit(inline_limit + 1).collect()
    if len(entries) <= inline_limit:
        decode_exprs = {}
        for feature in features:
            text_by_code = {
                entry.code: entry.display_text
                for entry in entries
                if entry.feature == feature
            }
            decode_exprs[feature] = (
                f"coalesce({lookup(feature, text_by_code)}, {feature})"
            )
        return df.withColumns(columns(decode_exprs))

    for feature in features:
        mapping_df = lookup_df.filter(f"feature = {literal(feature)}").select(
            *named_columns(**{feature: "code"}), "display_text"
        )
        joined_df = lookup_join(df, mapping_df, [feature], "left")
        df = joined_df.withColumns(
            columns({feature: f"coalesce(display_text, {feature})"})
        ).drop("display_text")
    return df


def with_display_text(codes_df: DataFrame, code_labels_df: DataFrame) -> DataFrame:
    """Add `display_text` to a table with one row per feature and code."""
    joined_df = codes_df.join(
        _build_display_text_lookup(code_labels_df), ["feature", "code"], "left"
    )
    return joined_df.withColumns(
        columns({"display_text": "coalesce(display_text, code)"})
    )


def with_title(summary_df: DataFrame, feature_titles_df: DataFrame) -> DataFrame:
    """Add `title` to a per-feature summary, falling back to the feature's column name."""
    joined_df = summary_df.join(feature_titles_df, "feature", "left")
    return joined_df.withColumns(columns({"title": "coalesce(title, feature)"}))


def with_labels(
    codes_df: DataFrame, code_labels_df: DataFrame, feature_titles_df: DataFrame
) -> DataFrame:
    """Insert `title` and `display_text` after the `code` column of a summary grouped by feature and code."""
    insert_at = codes_df.columns.index("code") + 1
    labelled_df = with_title(
        with_display_text(codes_df, code_labels_df), feature_titles_df
    )
    return labelled_df.select(
        *codes_df.columns[:insert_at],
        "title",
        "display_text",
        *codes_df.columns[insert_at:],
    )


def _build_display_text_lookup(code_labels_df: DataFrame) -> DataFrame:
    non_empty_df = code_labels_df.filter("meaning <> ''")
    return non_empty_df.select(
        "feature", "code", *named_columns(display_text="concat(meaning, ' - ', code)")
    )

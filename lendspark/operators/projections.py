"""Row-wise transformations that need more than a single expression."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from lendspark.functions.numbers import finite_or_null
from lendspark.functions.sql import (
    columns,
    literal,
    named_columns,
    lexicographic_less_than,
)

# Limit the comparisons in each generated method to keep it small enough for the JIT compiler.
_COMPARISONS_PER_METHOD = 16


def finite_double_exprs(rows: DataFrame, features: Iterable[str]) -> dict[str, str]:
    """Build SQL that casts each feature to a finite double or null. Integer columns need no finiteness check."""
    float_cols = _get_float_columns(rows)
    return {
        feature: (
            finite_or_null(feature) if feature in float_cols else f"double({feature})"
        )
        for feature in features
    }


def nullify_non_finite(rows: DataFrame, features: Collection[str]) -> DataFrame:
    """Replace NaN and infinity with null in the given features."""
    return rows.withColumns(
        columns(
            {
                name: finite_or_null(name)
                for name in _get_float_columns(rows)
                if name in features
            }
        )
    )


def with_bucket_index(
    rows: DataFrame, output_col: str, bounds: Sequence[tuple], key_exprs: Sequence[str]
) -> DataFrame:
    """Add a bucket index: the number of ascending `bounds` strictly less than the tuple of `key_exprs`.

    Supports any number of bounds. The binary search uses one projection per step, so it stays in generated code.
    """
    search_keys = {f"_sought_{i}": expr for i, expr in enumerate(key_exprs)}
    search_df, index_expr = rows.select("*", *named_columns(**search_keys)), "0"
    strides = [2**power for power in reversed(range(len(bounds).bit_length()))]
    for stride_batch in batched(
        strides, max(1, _COMPARISONS_PER_METHOD // len(key_exprs))
    ):
        if index_expr != "0":
            search_df = select_with_optimizer_barrier(
                search_df, *rows.columns, *search_keys, index_expr
            )
        steps = {}
        for stride in stride_batch:
            probe = [
                f"get({literal(list(field))}, {index_expr})"
                for field in zip(*bounds[stride - 1 :: 2 * stride])
            ]
            steps[f"_passed_{stride}"] = (
                f"shiftleft({index_expr}, 1) | IF({lexicographic_less_than(probe, search_keys)}, 1, 0)"
            )
            index_expr = f"_passed_{stride}"
        search_df = search_df.select("*", *named_columns(**steps))
    return search_df.select(*rows.columns, *named_columns(**{output_col: index_expr}))


def select_with_optimizer_barrier(
    rows: DataFrame, *keep: str, **expressions: str
) -> DataFrame:
    """Select columns and expressions through a single-row generator that acts as an optimizer barrier.

    Downstream filters reuse the computed values instead of inlining the expressions. Downstream operators are
    also generated as a separate method, which keeps long chains small enough for the JIT compiler.
    """
    return rows.select(*keep, *named_columns(**expressions)).selectExpr(
        "inline(array(struct(*)))"
    )


def _get_float_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype in ("float", "double")]

"""Class-stratified holdouts and folds with exact sizes.

Only block boundary rows are looked up by rank. Each row is then assigned a block by comparing its sort key with
the boundaries, so the table is neither shuffled nor joined and the result is independent of its physical layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lendspark.functions.sql import (
    array,
    count_tuples_below,
    literal,
    named_columns,
    positional_struct,
)
from lendspark.operators.ordering import OrderedRows

DEFAULT_SEED = 42
HOLDOUT_SHARE = 0.2
N_FOLDS = 5


def with_split(
    rows: DataFrame,
    id_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    holdout_share: float = HOLDOUT_SHARE,
    label: str = "is_default",
) -> DataFrame:
    """Add `split_name`: 'holdout' for a pseudo-random share of each class, to the nearest row, else 'train'."""
    if not 0 <= holdout_share <= 1:
        raise ValueError(f"the holdout share must be from 0 to 1, not {holdout_share}")
    hash_order = [f"xxhash64({literal(seed)}, {', '.join(id_cols)})", *id_cols]
    block_expr = _block_index_expr(
        rows, label, hash_order, [f"floor(n_total * {literal(holdout_share)} + 0.5D)"]
    )
    return rows.select(
        "*", *named_columns(split_name=f"IF({block_expr} = 0, 'holdout', 'train')")
    )


def with_folds(
    rows: DataFrame,
    id_cols: Sequence[str],
    n_folds: int = N_FOLDS,
    label: str = "is_default",
) -> DataFrame:
    """Add a 1-based `fold` column by splitting each class in ID order into near-equal blocks, largest first."""
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {n_folds}")
    end_ranks = [
        f"{k} * (n_total DIV {n_folds}) + least({k}, n_total % {n_folds})"
        for k in range(1, n_folds)
    ]
    return rows.select(
        "*",
        *named_columns(
            fold=f"1 + {_block_index_expr(rows, label, id_cols, end_ranks)}"
        ),
    )


def _block_index_expr(
    rows: DataFrame, label: str, order_by: Sequence[str], end_ranks: Sequence[str]
) -> str:
    """Build SQL for a row's 0-based block index within its class.

    `end_ranks` are expressions for the end rank of every block but the last, in terms of the class size `n_total`.
    """
    sort_keys = {f"_order_{i}": expr for i, expr in enumerate(order_by)}
    sort_keys_df = rows.select(*named_columns(label=label, n="1L", **sort_keys))
    is_boundary = " OR ".join(
        f"{end_rank} BETWEEN n_through - n + 1 AND n_through" for end_rank in end_ranks
    )
    ranked_df = OrderedRows.of_table(
        sort_keys_df, ["label"], list(sort_keys)
    ).running_totals(["n"], keep=is_boundary)
    candidates_df = ranked_df.select(
        "label",
        "n_through",
        *named_columns(
            last=positional_struct(sort_keys), end=f"explode({array(end_ranks)})"
        ),
    )
    boundaries = candidates_df.filter("n_through = `end`").collect()

    def class_block_expr(label_value: int) -> str:
        boundary_keys = sorted(
            tuple(boundary.last)
            for boundary in boundaries
            if boundary.label == label_value
        )
        empty_leading_blocks = len(end_ranks) - len(boundary_keys)
        return f"{empty_leading_blocks} + {count_tuples_below(boundary_keys, order_by)}"

    return f"IF({label} = 1, {class_block_expr(1)}, {class_block_expr(0)})"

"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from lendspark.functions.sql import is_in, named_columns, total
from lendspark.operators.key_filter import split_by_keys
from lendspark.runtime import estimate_size_bytes
from lendspark.session import (
    get_max_broadcast_bytes,
    get_shuffle_partitions,
    get_max_task_rows,
)

_log = logging.getLogger(__name__)

_SAMPLES_PER_TASK = 64
_ENTRY_BYTES = 40


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi join on same-named key columns using null-safe equality."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join of a possibly skewed `df` to a lookup table with few rows per key.

    The lookup is broadcast if it fits the broadcast limit. Otherwise, hot keys are salted across all shuffle
    partitions, and only the lookup rows for those keys are replicated. The lookup is read twice, so
    materialize it first if it is expensive to compute.
    """
    if fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return _salted_join(df, lookup_df, keys, how)


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join`, optimized for a `df` that is expensive to shuffle and has many unmatched rows.

    `lookup_df` should be materialized. If it is too large to broadcast, a Bloom filter on its keys excludes most
    unmatched rows from the shuffle. For a left join, this requires an extra scan of `df`.
    """
    if fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    candidates_df, unmatched_df = split_by_keys(df, lookup_df, keys)
    joined_df = _salted_join(candidates_df, lookup_df, keys, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose `keys` are not in the materialized `lookup_df`, without shuffling `df`.

    Filtering is best-effort, so unmatched rows may remain.
    """
    keys_df = lookup_df.select(*keys)
    if fits_broadcast(keys_df):
        return join_null_safe(df, F.broadcast(keys_df), keys, "left_semi")
    return split_by_keys(df, keys_df, keys)[0]


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(keys)})"
    hot_hashes = _find_skewed_values(df, key_hash)
    _log.info(
        "the lookup by %s is too large to broadcast; salting %d hot keys",
        ", ".join(keys),
        len(hot_hashes),
    )
    if not hot_hashes:
        return join_null_safe(df, lookup_df, keys, how)
    is_hot = is_in(key_hash, hot_hashes)
    n_salts = get_shuffle_partitions(df.sparkSession)
    # The partition ID spreads duplicate rows across salts and, unlike a random number, is stable across task retries.
    hashable_cols = [
        f"`{name}`"
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = f"int(pmod(xxhash64({', '.join(hashable_cols)}, spark_partition_id()), {n_salts}))"
    salted_df = df.select("*", *named_columns(_salt=f"IF({is_hot}, {salt}, 0)"))
    replicated_df = lookup_df.select(
        "*",
        *named_columns(_salt=f"explode(sequence(0, IF({is_hot}, {n_salts - 1}, 0)))"),
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the measured size of `df` as a hash table is within the broadcast limit.

    If the optimizer's size estimate exceeds the limit, first scan only up to the maximum row count that could fit.
    """
    max_bytes = get_max_broadcast_bytes(df.sparkSession)
    max_rows = max_bytes // (_ENTRY_BYTES + 8 * len(df.columns))
    if estimate_size_bytes(df) > max_bytes and df.select().offset(max_rows).take(1):
        return False
    row_bytes = total([str(_ENTRY_BYTES), *map(_field_size_expr, df.schema.fields)])
    [(size_bytes,)] = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").collect()
    return size_bytes <= max_bytes


def _field_size_expr(field: StructField) -> str:
    if isinstance(field.dataType, StringType | BinaryType):
        return f"8L + coalesce(octet_length({field.name}), 0)"
    if isinstance(field.dataType, AtomicType):
        return "8L"
    return f"8L + coalesce(octet_length(to_json({field.name})), 0)"


def _find_skewed_values(df: DataFrame, value_expr: str) -> list[int]:
    """Return the values whose row count, estimated from a sample, exceeds the per-task row limit.

    The result is capped at a few values per shuffle partition, since any others are too rare to cause skew.
    Sampling only affects partitioning, never the join result.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_TASK / get_max_task_rows(spark))
    counts_df = (
        df.select(*named_columns(value=value_expr))
        .sample(fraction, seed=0)
        .groupBy("value")
        .count()
    )
    skewed_df = counts_df.filter(
        f"count > {fraction * get_max_task_rows(spark)}"
    ).orderBy(F.desc("count"))
    return [
        row.value
        for row in skewed_df.limit(4 * get_shuffle_partitions(spark)).collect()
    ]

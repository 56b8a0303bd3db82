"""Uniformly shuffle a DataFrame into shards in two passes, using only built-in Spark functions.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation (Rao, 1961; Sandelius, 1962),
which is split into equal-sized shards.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from lendspark.functions.sql import named_columns, total
from lendspark.operators.joins import lookup_join
from lendspark.operators.ordering import OrderedRows
from lendspark.runtime import materialize_columnar
from lendspark.session import get_shuffle_partitions, get_max_task_rows

# Almost no row is swapped more often than this. The rare exceptions fall back to a full trace.
_USUAL_MOVES = 24


def shuffle_into_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = 32 * 2**20
) -> DataFrame:
    """Assign each row a zero-based `shard` and `slot` within it. Shard row counts differ by at most one.

    The order depends on row contents, the seed and the bucket count, not on the input's physical layout.
    Nulls and duplicate rows are preserved. Input columns named `shard` or `slot` are replaced.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    spark = rows.sparkSession
    records = _to_hashed_records(rows.drop("shard", "slot"), seed)
    key_stats = materialize_columnar(
        records.groupBy("key").agg(
            *named_columns(copies="count(*)", n_bytes="sum(n_bytes)")
        )
    )
    [(n_rows, n_bytes, max_copies)] = (
        key_stats.selectExpr("sum(copies)", "sum(n_bytes)", "max(copies)")
        .fillna(0)
        .collect()
    )
    n_buckets = max(
        get_shuffle_partitions(spark),
        math.ceil(max(n_bytes / bucket_bytes, n_rows / get_max_task_rows(spark))),
    )
    bucket_cols = named_columns(
        draw="xxhash64(key, copy)",
        bucket=f"int(pmod(xxhash64(key, copy), {n_buckets}))",
    )

    # Collapse duplicates into one row with a count, then re-expand them so each copy is bucketed independently.
    if max_copies > 1:
        duplicate_keys = materialize_columnar(
            key_stats.filter("copies > 1").select("key", "copies")
        )
        with_counts = lookup_join(records, duplicate_keys, ["key"], "left")
        copies = _explode_copies(
            with_counts.filter("copies > 1").dropDuplicates(["key"])
        )
        records = (
            with_counts.filter("copies IS NULL")
            .select("*", *named_columns(copy="0L"))
            .unionByName(copies)
        )
    else:
        records = records.select("*", *named_columns(copy="0L"))
    bucketed = records.select("record", *bucket_cols).repartitionById(
        n_buckets, "bucket"
    )
    numbered = bucketed.select(
        "*",
        *named_columns(
            step="row_number() OVER (PARTITION BY bucket ORDER BY draw) - 1"
        ),
    )

    sizes = materialize_columnar(
        _explode_copies(key_stats)
        .select(*bucket_cols)
        .groupBy("bucket")
        .agg(*named_columns(size="count(*)"))
    )
    permutations = _fisher_yates(sizes, seed, n_buckets)
    permuted = numbered.join(permutations.hint("merge"), "bucket").select(
        "record", *named_columns(place="places[step]")
    )
    sharded = permuted.select(
        "*", *named_columns(shard=f"int(place * {n_shards} DIV {max(n_rows, 1)})")
    )
    shard_start = f"(shard * {n_rows}L + {n_shards - 1}) DIV {n_shards}"
    return sharded.select(
        "record.*", "shard", *named_columns(slot=f"place - {shard_start}")
    )


def write_shards(rows: DataFrame, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write the shuffled rows as Parquet partitioned by shard, and read them back. `path` must not exist yet.

    Each file holds a sorted, contiguous range of slots, and a shard's files are in slot order when sorted by name.
    """
    shuffled = shuffle_into_shards(rows, n_shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return rows.sparkSession.read.schema(shuffled.schema).parquet(path)


def _to_hashed_records(rows: DataFrame, seed: int) -> DataFrame:
    """Pack each row into a struct and add its estimated size and a 128-bit content hash."""
    field_exprs = []
    for field in rows.schema.fields:
        name = "`" + field.name.replace("`", "``") + "`"
        field_exprs.append(
            f"string({name})"
            if isinstance(field.dataType, AtomicType)
            else f"to_json(array({name}))"
        )
    hash_args = "".join(
        f", {expr}, octet_length({expr}), {expr} IS NULL" for expr in field_exprs
    )
    key = f"struct(xxhash64({seed}L, 0{hash_args}) AS high, xxhash64({seed}L, 1{hash_args}) AS low)"
    n_bytes = total(f"8L + nvl(octet_length({expr}), 0)" for expr in field_exprs)
    return rows.select(*named_columns(record="struct(*)", key=key, n_bytes=n_bytes))


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, indexed by `copy`. Large counts are split across tasks to avoid skew."""
    chunk_size = get_max_task_rows(df.sparkSession)
    chunks = df.select(
        "*", *named_columns(first=f"explode(sequence(0L, copies - 1, {chunk_size}))")
    ).repartition("key", "first")
    return chunks.select(
        *df.columns,
        *named_columns(
            copy=f"explode(sequence(first, least(first + {chunk_size}, copies) - 1))"
        ),
    )


def _fisher_yates(sizes: DataFrame, seed: int, n_buckets: int) -> DataFrame:
    """Return (bucket, places), where `places` holds each row's global position after shuffling its bucket.

    Step i swaps position i with a random position from 0 to i. SQL arrays cannot be mutated in place, so each row
    is traced through the swaps instead. Its own step moves it to the drawn position. The next step that draws that
    position moves it to that step's index, and so on until no later step draws its current position. This takes
    about one move on average and yields exactly the same permutation as swapping in place.
    """
    buckets = (
        OrderedRows.of_table(sizes, [], ["bucket"])
        .running_totals(["size"])
        .repartitionById(n_buckets, "bucket")
    )
    steps = buckets.select(
        "bucket",
        *named_columns(
            start="size_through - size", step="explode(sequence(0, int(size) - 1))"
        ),
    )
    swaps = steps.select(
        "*",
        *named_columns(drawn=f"int(pmod(xxhash64({seed}L, bucket, step), step + 1))"),
    )
    # Add a marker row per position. Among the steps that draw that position, it sorts right after the position's own step.
    events = swaps.selectExpr(
        "bucket",
        "start",
        "step",
        "stack(2, drawn, FALSE, step, TRUE) AS (position, is_marker)",
    )
    position_window = "OVER (PARTITION BY bucket, position ORDER BY step, is_marker)"
    moves = events.select(
        "*",
        *named_columns(
            next=f"lead(IF(is_marker, NULL, step)) IGNORE NULLS {position_window}"
        ),
    )
    collect_sorted = (
        "array_sort(collect_list(struct(step, position, next)) FILTER (WHERE {}))"
    )
    move_tables = moves.groupBy("bucket", "start").agg(
        *named_columns(
            own=collect_sorted.format("NOT is_marker"),
            onward=collect_sorted.format("is_marker"),
        )
    )

    move_fn = "(at, n) -> nvl(onward[at].next, at)"
    finish_fn = f"last -> IF(onward[last].next IS NULL, last, aggregate(sequence(last, size(own)), last, {move_fn}))"
    final_position = (
        f"aggregate(sequence(1, {_USUAL_MOVES}), swap.next, {move_fn}, {finish_fn})"
    )
    positions = f"transform(own, swap -> start + IF(swap.next IS NULL, swap.position, {final_position}))"
    return move_tables.select("bucket", *named_columns(places=positions))

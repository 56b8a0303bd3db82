"""Tests that ordered operations and joins split skewed groups without changing their results."""

import math
import random
from itertools import accumulate

import pytest

from lendspark.operators import ordering
from lendspark.operators.joins import fits_broadcast, lookup_join
from lendspark.operators.ordering import OrderedRows, bound_row_count
from lendspark.runtime import create_local_dataframe
from lendspark.session import BROADCAST_BYTES, TASK_ROWS
from tests.support import AS_IF_HUGE, assert_same_rows, physical_plan, settings

GROUP_SIZES = {
    ("hot", 1): 700,
    (None, None): 300,
    ("a", None): 90,
    (None, 1): 3,
    ("one", 1): 1,
}


@pytest.fixture(scope="module")
def groups():
    """Return the sorted (position, amount) rows for each group key."""
    rng = random.Random(8)
    return {
        key: sorted((rng.random() ** 9, rng.randint(-5, 9)) for _ in range(n))
        for key, n in GROUP_SIZES.items()
    }


@pytest.fixture
def ordered(spark, groups, either_size):
    rows = [(*key, *row) for key, group in groups.items() for row in group]
    df = create_local_dataframe(
        spark,
        random.Random(9).sample(rows, len(rows)),
        "a string, b int, x double, m bigint",
    )
    return OrderedRows.of_table(df, ["a", "b"], ["x"])


def test_running_totals(ordered, groups):
    expected = [
        (*key, x, m, running_total, sum(m for _, m in group))
        for key, group in groups.items()
        for (x, m), running_total in zip(group, accumulate(m for _, m in group))
    ]
    assert_same_rows(ordered.running_totals(["m"]), expected)


def test_previous_rows(ordered, groups):
    expected = [
        (*key, *row, *prev)
        for key, group in groups.items()
        for row, prev in zip(group, [(None, None), *group])
    ]
    assert_same_rows(
        ordered.with_previous(["x", "m"]).select("a", "b", "x", "m", "previous.*"),
        expected,
    )


def test_running_totals_and_previous_rows_share_one_shuffle(ordered):
    combined_df = ordered.running_totals(["m"], previous=["x"])
    expected_df = ordered.running_totals(["m"]).join(
        ordered.with_previous(["x"]).select("x", "previous"), "x"
    )
    # When groups are split, the small per-slice table adds two more shuffles.
    assert physical_plan(combined_df).count("Exchange hashpartitioning") == (
        3 if ordered.cuts else 1
    )
    assert_same_rows(combined_df, expected_df.select(*combined_df.columns).collect())


def test_multilevel_fold_processes_all_rows_in_order(
    spark, ordered, groups, monkeypatch
):
    def concat_texts(batches):
        return {
            "text": [
                " ".join(
                    text for batch in batches for text in batch["text"].to_pylist()
                )
            ]
        }

    monkeypatch.setattr(ordering, "_FOLD_FAN_IN", 5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        folded_df = ordered.fold(
            {"text": "string(m)"}, concat_texts, concat_texts, "text string"
        )
        assert_same_rows(
            folded_df,
            [
                (*key, " ".join(str(m) for _, m in group))
                for key, group in groups.items()
            ],
        )


def test_splits_only_large_groups_and_respects_task_row_limit(spark):
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 500) AS key", "0.5D + id * 1e-15 AS x"
    )
    with settings(spark, {TASK_ROWS: "2000"}):
        slice_counts = (
            OrderedRows.of_table(df, ["key"], ["x"])
            ._sliced(df)
            .groupBy("key", "_slice")
            .count()
            .collect()
        )

    assert max(n for _, _, n in slice_counts) <= 2_000
    assert len([key for key, _, _ in slice_counts if key != -1]) == 500


def test_bound_row_count_detects_large_table_without_full_scan(spark):
    guarded_df = spark.range(0, 10_000, numPartitions=100).filter(
        "assert_true(id < 5000) IS NULL"
    )
    with settings(spark, {TASK_ROWS: "150"}):
        assert (
            bound_row_count(guarded_df)
            == bound_row_count(spark.range(151))
            == bound_row_count(spark.range(76), copies=2)
            == math.inf
        )
        assert (
            bound_row_count(spark.range(0)) == bound_row_count(spark.range(150)) == 150
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_joins(spark, either_size, how):
    rows = [
        (key, number)
        for number, key in enumerate(
            ["hot"] * 300 + [None] * 200 + ["lone", "unlisted"]
        )
    ]
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("lone", 4), ("unused", 5)]
    lookup_df = create_local_dataframe(spark, lookup_rows, "key string, value int")
    joined_df = lookup_join(
        create_local_dataframe(spark, rows, "key string, number int"),
        lookup_df,
        ["key"],
        how,
    )

    matched_rows = [
        (*row, value) for row in rows for key, value in lookup_rows if key == row[0]
    ]
    assert_same_rows(
        joined_df, matched_rows + [("unlisted", 501, None)] * (how == "left")
    )


def test_oversized_lookup_is_not_broadcast_and_hot_key_spans_partitions(spark):
    skewed_df = spark.range(3_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(3_000).selectExpr("id AS key", "repeat('x', 100) AS text")
    base_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    # Row size is the text, two 8-byte fields and 40 bytes of hash table overhead.
    lookup_bytes = 3_000 * (100 + 16 + 40)
    with settings(
        spark, {**base_conf, **AS_IF_HUGE, BROADCAST_BYTES: str(lookup_bytes - 1)}
    ):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"])
        assert "Broadcast" not in physical_plan(joined_df)
        key_partitions = joined_df.selectExpr(
            "key", "spark_partition_id() AS task"
        ).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 2
    with settings(spark, {**base_conf, BROADCAST_BYTES: str(lookup_bytes)}):
        assert "BroadcastHashJoin" in physical_plan(
            lookup_join(skewed_df, lookup_df, ["key"])
        )


def test_fits_broadcast_stops_scanning_at_broadcast_limit(spark):
    lookup_df = spark.range(0, 10**6, numPartitions=100).filter(
        "id < 50000 OR boolean(raise_error('read too far'))"
    )
    with settings(spark, {BROADCAST_BYTES: "100000"}):
        assert not fits_broadcast(lookup_df)

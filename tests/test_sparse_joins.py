"""Joins prefiltered by the lookup's keys return the same rows while shuffling few unmatched rows."""

import pytest

from lendspark.operators.joins import fits_broadcast, prefilter_by_keys, sparse_join
from lendspark.operators.key_filter import split_by_keys
from lendspark.runtime import create_local_dataframe
from lendspark.session import BROADCAST_BYTES, TASK_ROWS
from tests.support import assert_same_rows, physical_plan, settings


@pytest.mark.parametrize(
    "limit, most_mistaken", [(50_000, 0.02), (11_250, 0.2)], ids=["roomy", "full"]
)
def test_key_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, limit, most_mistaken
):
    df = spark.range(100_000)
    lookup_df = spark.range(0, 100_000, 5)
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        candidate_df, unmatched_df = split_by_keys(df, lookup_df, ["id"])
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in (candidate_df, unmatched_df)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(100_000))
    assert (
        all(key % 5 for key in unmatched_ids)
        and len(candidate_ids) - 20_000 < most_mistaken * 80_000
    )
    assert "hashpartitioning" not in physical_plan(candidate_df)


@pytest.mark.parametrize(
    "limit, key",
    [(0, "id"), (90, "id"), (9_000, "int(id)")],
    ids=["off", "too_many", "types"],
)
def test_all_rows_are_candidates_when_key_filter_is_unavailable(spark, limit, key):
    with settings(spark, {BROADCAST_BYTES: str(limit)}):
        candidate_df, unmatched_df = split_by_keys(
            spark.range(900), spark.range(200).selectExpr(f"{key} AS id"), ["id"]
        )
    assert (candidate_df.count(), unmatched_df.count()) == (900, 0)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "limit", [0, 100, 10_000], ids=["shuffled", "filtered", "broadcast"]
)
def test_sparse_join_returns_same_rows_for_every_strategy(spark, how, limit):
    keys = ["hot"] * 300 + [None] * 200 + ["lone", *map(str, range(100))]
    rows = [(key, index) for index, key in enumerate(keys)]
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("lone", 4), ("unused", 5)]
    df = create_local_dataframe(spark, rows, "key string, n int")
    lookup_df = create_local_dataframe(spark, lookup_rows, "key string, value int")
    with settings(spark, {BROADCAST_BYTES: str(limit), TASK_ROWS: "40"}):
        joined_df = sparse_join(df, lookup_df, ["key"], how)
        filtered_df = prefilter_by_keys(df, lookup_df, ["key"])

    matches = [
        (*row, value) for row in rows for key, value in lookup_rows if key == row[0]
    ]
    assert joined_df.columns == ["key", "n", "value"]
    assert_same_rows(
        joined_df, matches + [(*row, None) for row in rows[501:] if how == "left"]
    )
    assert_same_rows(filtered_df.filter("n < 501"), rows[:501])
    assert limit == 0 or filtered_df.count() < 510


def test_broadcast_size_estimate_uses_binary_column_length(spark):
    lookup_df = spark.range(10).selectExpr("binary(repeat('x', 1000)) AS payload")
    size_bytes = 10 * (1_000 + 8 + 40)
    for limit in (size_bytes - 1, size_bytes):
        with settings(spark, {BROADCAST_BYTES: str(limit)}):
            assert fits_broadcast(lookup_df) == (limit == size_bytes)

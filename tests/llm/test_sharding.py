"""Tests for shuffling into shards: round trip, uniformity, and equivalence to a sequential Fisher-Yates shuffle."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lendspark.llm import sharding
from lendspark.llm.jobs import shuffled_shards
from lendspark.llm.sharding import shuffle_into_shards, write_shards
from lendspark.runtime import create_local_dataframe
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_text
from tests.support import assert_same_rows, group_rows, physical_plan, read_records


def assert_balanced_and_gapless(sharded_df, n_shards: int) -> None:
    slots_by_shard = {
        shard: [row.slot for row in rows]
        for shard, rows in group_rows(sharded_df, "shard", "slot").items()
    }
    sizes = [len(slots_by_shard.get(shard, [])) for shard in range(n_shards)]
    assert set(slots_by_shard) <= set(range(n_shards)) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_write_shards_preserves_rows_and_spreads_duplicates_across_shards(
    spark, either_size, tmp_path
):
    rng = random.Random(1)
    rows = [
        *((n, make_text(rng, 5)) for n in range(400)),
        *[(7, "a third of all rows")] * 200,
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "map('k', doc_id) AS `odd.name`"
    )
    sharded_df = write_shards(docs_df, str(tmp_path / "shards"), 7)

    data_columns = [
        f"`{name}`" for name in docs_df.columns if name not in ("shard", "slot")
    ]
    assert_same_rows(
        sharded_df.select(*data_columns), docs_df.select(*data_columns).collect()
    )
    assert_balanced_and_gapless(sharded_df, 7)
    duplicates_per_shard = Counter(
        row.shard for row in sharded_df.filter("text = 'a third of all rows'").collect()
    )
    assert len(duplicates_per_shard) == 7 and max(duplicates_per_shard.values()) < 50
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    written_slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
    ]
    assert written_slots == sorted(written_slots)


def test_order_is_uniform_and_depends_on_seed_but_not_partitioning(spark):
    def get_shuffled_positions(df, seed: int) -> np.ndarray:
        sorted_rows = sorted(shuffle_into_shards(df, 10, seed).collect())
        return np.array([500 * row.shard + row.slot for row in sorted_rows])

    baseline = get_shuffled_positions(spark.range(5_000), seed=0)
    assert list(
        get_shuffled_positions(spark.range(5_000).repartition(3), seed=0)
    ) == list(baseline)
    for other in (
        np.arange(5_000),
        np.roll(baseline, 1),
        get_shuffled_positions(spark.range(5_000), seed=1),
    ):
        observed = np.bincount(baseline // 500 * 10 + other // 500, minlength=100)
        assert (
            45 < ((observed - 50) ** 2 / 50).sum() < 130
        ), "outside the usual range of chi-squared with 81 degrees"


@pytest.mark.parametrize("usual_moves", [1, 24])
def test_fisher_yates_matches_sequential_swaps(spark, monkeypatch, usual_moves):
    monkeypatch.setattr(sharding, "_USUAL_MOVES", usual_moves)
    sizes_df = create_local_dataframe(
        spark, [(0, 1), (1, 2), (3, 700)], "bucket int, size bigint"
    )
    steps_df = sizes_df.selectExpr(
        "bucket", "explode(sequence(0, int(size) - 1)) AS step"
    )
    swaps = group_rows(
        steps_df.selectExpr("*", "pmod(xxhash64(5L, bucket, step), step + 1) AS drawn"),
        "bucket",
        "step",
    )

    offset = 0
    for bucket, positions in sorted(
        sharding._fisher_yates(sizes_df, seed=5, n_buckets=4).collect()
    ):
        permutation = list(range(len(positions)))
        for _, step, swap_index in swaps[bucket]:
            permutation[step], permutation[swap_index] = (
                permutation[swap_index],
                permutation[step],
            )
        assert positions == list(offset + np.argsort(permutation))
        offset += len(permutation)
    assert offset == 703


def test_plan_shuffles_rows_once_without_python_udfs(spark, small_dir):
    plan = physical_plan(
        shuffle_into_shards(spark.read.parquet(f"{small_dir}/documents.parquet"), 4)
    )
    plan_above_scan = plan[: plan.index("documents.parquet")]
    assert plan_above_scan.count("Exchange") == 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("n_rows", [0, 2])
def test_write_shards_handles_fewer_rows_than_shards(spark, tmp_path, n_rows):
    sharded_df = write_shards(
        make_documents_df(spark, make_edge_case_rows()[:n_rows]),
        str(tmp_path / "shards"),
        5,
    )
    assert sharded_df.count() == n_rows
    assert_balanced_and_gapless(sharded_df, 5)


def test_write_shards_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("not a shard")
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(spark.range(3), str(tmp_path), 2)
    assert [path.name for path in tmp_path.iterdir()] == ["kept.txt"]


def test_manifest_matches_sample_documents(spark, small_dir):
    manifest_df = shuffled_shards(spark, small_dir)
    texts = [
        (row["doc_id"], row["text"].encode())
        for row in read_records(small_dir, "documents")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(manifest_df.drop("shard", "slot"), expected)
    assert_balanced_and_gapless(manifest_df, 24)

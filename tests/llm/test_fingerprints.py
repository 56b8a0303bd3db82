"""Tests for fingerprint diffs, checked against exact set differences of the paragraphs."""

import random

import xxhash

from lendspark.functions.sql import named_columns
from lendspark.llm.fingerprints import (
    N_CELLS,
    compare_versions,
    fingerprint_difference,
    with_fingerprint,
)
from lendspark.runtime import create_local_dataframe
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_text
from tests.support import physical_plan

PAIRS_SCHEMA = "n int, old_text string, new_text string"


def digests(text: str | None) -> set[int]:
    lines = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), seed=42), signed=True)
        for line in lines
    }


def fingerprint_pairs(spark, pairs):
    pairs_df = create_local_dataframe(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA
    )
    name_collision_df = pairs_df.selectExpr(
        "*", "1 AS size", "2 AS state", "3 AS difference"
    )
    return with_fingerprint(
        with_fingerprint(name_collision_df, "old_text", "old_"), "new_text", "new_"
    )


def test_compare_versions_recovers_exact_diff_and_grows_sketch_only_when_needed(spark):
    rng = random.Random(1)
    lines = [f"{number} {make_text(rng, 4)}" for number in range(9_000)]
    cases = [(0, 0, 0), (1, 0, 0), (5_000, 1, 2), (0, 2_000, 1_500), (10, 0, 300)]
    cases += [
        (rng.randint(0, 30), rng.randint(0, 15), rng.randint(0, 15)) for _ in range(200)
    ]
    pairs = []
    for n_common, n_removed, n_added in cases:
        sampled = rng.sample(lines, n_common + n_removed + n_added)
        pairs.append(
            ("\n".join(sampled[: n_removed + n_common]), "\n".join(sampled[n_removed:]))
        )
    pairs += [
        (None, None),
        (None, "new"),
        ("old", ""),
        ("a\nb\na", " b\r\n\n\na\t"),
        ("é\n😀", "è\n😀"),
    ]

    rows = sorted(
        compare_versions(fingerprint_pairs(spark, pairs), "old_", "new_")
        .select("n", "difference")
        .collect()
    )
    for (_, difference), (old, new) in zip(
        rows, (map(digests, pair) for pair in pairs), strict=True
    ):
        assert (difference.removed, difference.added) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert difference.likeness == (
            len(old & new) / len(old | new) if old | new else 1
        )
    assert rows[2].difference.n_cells == N_CELLS
    assert rows[3].difference.n_cells > 3_500


def test_fingerprint_difference_decodes_small_diff_and_returns_null_when_undecodable(
    spark,
):
    lines = [f"line {number}" for number in range(300)]
    pairs = [
        ("\n".join(lines), "\n".join(lines[1:])),
        ("\n".join(lines), "\n".join(lines[100:])),
    ]
    mixed_size_df = with_fingerprint(
        fingerprint_pairs(spark, pairs), "old_text", "wide_", n_cells=48
    )
    differences = {
        name: fingerprint_difference("old_fingerprint", f"{name}_fingerprint")
        for name in ("new", "wide")
    }
    small, large = (
        mixed_size_df.select("n", *named_columns(**differences)).orderBy("n").collect()
    )
    assert (set(small.new.removed), small.new.added) == (digests(lines[0]), [])
    assert large.new is None and small.wide is None


def test_fingerprints_match_iff_paragraph_sets_match(spark):
    fingerprinted_df = with_fingerprint(make_documents_df(spark, make_edge_case_rows()))
    pairs = {
        (frozenset(digests(row.text)), row.fingerprint)
        for row in fingerprinted_df.collect()
    }
    assert (
        len(pairs)
        == len({paragraphs for paragraphs, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert fingerprinted_df.count() == len(make_edge_case_rows())


def test_compare_versions_avoids_shuffles_and_python_udfs_and_handles_empty_input(
    spark, small_dir
):
    docs_df = with_fingerprint(spark.read.parquet(f"{small_dir}/documents.parquet"))
    assert not any(
        operator in physical_plan(compare_versions(docs_df, "", ""))
        for operator in ("Exchange", "Python", "Arrow")
    )
    assert (
        compare_versions(fingerprint_pairs(spark, []), "old_", "new_").collect() == []
    )

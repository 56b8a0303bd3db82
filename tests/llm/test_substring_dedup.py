"""Tests for suffix sorting (against Python's sort) and substring deduplication (against brute-force window counts)."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendspark.llm.jobs import repeated_passages
from lendspark.llm.substring_dedup import remove_duplicate_substrings
from lendspark.llm.suffix_sort import common_prefix_lengths, sort_suffixes
from tests.llm.corpora import (
    LARGE_DATA_CONF,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_text,
)
from tests.support import AS_IF_HUGE, assert_same_rows, read_records, settings


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                duplicate_mask[start : start + width] = True
        spans = [run.span() for run in re.finditer(b"\x01+", duplicate_mask.tobytes())]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            )
        )
    return results


def make_repetitive_rows(width: int) -> list[tuple]:
    rng = random.Random(width)
    passage = make_text(rng, 100, "de")
    duplicate_text = make_text(rng, 300, "fr")
    long_text = make_text(rng, 25_000)
    exact_width, too_short = (
        make_text(rng, width)[:length] for length in (width, width - 1)
    )
    texts = [
        f"{make_text(rng, rng.randint(0, 70))} {passage} {make_text(rng, rng.randint(0, 70))}"
        for _ in range(25)
    ]
    texts += [
        texts[0],
        texts[1] + " more",
        duplicate_text,
        duplicate_text,
        *(apply_random_edits(rng, duplicate_text, 3) for _ in range(4)),
    ]
    texts += [
        f"<{exact_width}>",
        f"[{exact_width}]",
        f"<{too_short}>",
        f"[{too_short}]",
        exact_width[: width // 2],
        exact_width[width // 2 :],
    ]
    texts += [
        "z" * width,
        "y" * (width + 1),
        "x" * 5 * width,
        make_text(rng, 80).join("(|)"),
        "é" * width + "è",
    ]
    texts += [long_text, long_text[130_000:133_000], f"shifted {long_text[100_000:]}"]
    return [*enumerate(texts), *make_edge_case_rows()]


@given(
    st.lists(
        st.tuples(st.sampled_from([0, 1, 2, 255]), st.booleans()),
        min_size=1,
        max_size=60,
    ),
    st.integers(1, 70),
)
def test_selected_suffixes_are_sorted_with_correct_common_prefix_lengths(
    flagged_bytes, depth
):
    data = np.array([byte for byte, _ in flagged_bytes], np.uint8)
    mask = np.array([flag for _, flag in flagged_bytes])
    suffixes = sort_suffixes(data, mask, depth)

    prefixes = [
        data[start:].tobytes().ljust(depth, b"\0")[:depth] for start in suffixes
    ]
    assert sorted(suffixes) == list(np.flatnonzero(mask))
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert list(common_prefix_lengths(data, suffixes, depth)) == expected_lcp


@pytest.mark.parametrize(
    "width, limits",
    [(400, {}), (400, LARGE_DATA_CONF), (400, AS_IF_HUGE), (21, {})],
    ids=["400", "400_filtered", "400_crowded", "21"],
)
def test_remove_duplicate_substrings_matches_brute_force(spark, width, limits):
    rows = make_repetitive_rows(width)
    with settings(spark, limits):
        result_rows = remove_duplicate_substrings(
            make_documents_df(spark, rows), width
        ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(
        [row[:3] for row in actual], [row[:3] for row in brute_force_dedup(rows, width)]
    )
    assert Counter(row[3] for row in actual) == Counter(
        row[3] for row in brute_force_dedup(rows, width)
    )


def test_job_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_dedup(rows, 400)
    ]
    assert_same_rows(repeated_passages(spark, small_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []

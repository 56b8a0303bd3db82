"""Tests for length bucketing (against an exhaustive search) and batch packing (by round-tripping the tokens)."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from lendspark.llm import tokens
from lendspark.llm.jobs import training_batches
from lendspark.llm.packing import (
    build_padded_batches,
    optimal_bucket_lengths,
    plan_batches,
)
from lendspark.llm.tokens import Encoder, Tokenizer
from lendspark.runtime import materialize
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_text
from tests.support import group_rows, read_records

PAD_TOKEN_ID = 50_256


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.load()


@pytest.fixture(scope="module")
def encoder(tokenizer) -> Encoder:
    return Encoder(tokenizer)


@pytest.fixture(scope="module")
def encode_whole(tokenizer):
    encoding_kwargs = {
        "pat_str": tokens._SPLIT_PATTERN,
        "mergeable_ranks": tokenizer.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **encoding_kwargs).encode_ordinary


def count_padded_tokens(histogram: dict[int, int], bucket_lengths) -> int:
    return sum(
        n * min(bound for bound in bucket_lengths if bound >= length)
        for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_bucket_lengths_minimize_padding(histogram, n_buckets):
    lengths = optimal_bucket_lengths(histogram, n_buckets)
    *shorter, longest = sorted(histogram)
    candidates = [
        (*bounds, longest)
        for bounds in combinations(shorter, min(n_buckets - 1, len(shorter)))
    ]
    assert len(lengths) <= n_buckets and lengths == sorted(set(lengths))
    assert count_padded_tokens(histogram, lengths) == min(
        count_padded_tokens(histogram, candidate) for candidate in candidates
    )


@given(
    texts=st.lists(st.text("ab's 7.\n\t\xa0\x85\x1c 　é世—", max_size=25), max_size=4)
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, encode_whole, texts):
    assert [encoder.encode(text) for text in texts] == [
        encode_whole(text) for text in texts
    ]
    assert list(encoder.count(pa.array(texts, pa.string()))) == [
        len(encode_whole(text)) for text in texts
    ]


def test_batches_respect_token_budget_and_preserve_all_tokens(
    spark, either_size, tokenizer, encode_whole
):
    rng = random.Random(1)
    rows = [
        *((n, make_text(rng, rng.randint(1, 70), "de")) for n in range(200)),
        *[(7, "one hot row")] * 100,
        *make_edge_case_rows(),
    ]
    docs_df = make_documents_df(spark, rows)
    plan_df = materialize(
        plan_batches(
            docs_df, tokenizer, max_length=256, n_buckets=5, token_budget=1_024
        )
    )

    batches = group_rows(plan_df, "batch_id")
    assert Counter(row.doc_id for row in batches.pop(None)) == Counter(
        doc_id for doc_id, text in rows if not text
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch_rows in batches.items():
        [(bucket, length)] = {(row.bucket, row.padded_length) for row in batch_rows}
        is_last_in_bucket = (
            batch_id + 1 not in batches or batches[batch_id + 1][0].bucket > bucket
        )
        assert sorted(row.slot for row in batch_rows) == list(range(len(batch_rows)))
        assert len(batch_rows) == 1_024 // length or (
            is_last_in_bucket and len(batch_rows) < 1_024 // length
        )

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        doc_tokens = encode_whole(text or "")
        expected.update(
            (doc_id, *doc_tokens[start : start + 256])
            for start in range(0, len(doc_tokens), 256)
        )
    for batch in build_padded_batches(
        docs_df, plan_df, tokenizer, PAD_TOKEN_ID
    ).collect():
        for doc_id, length, input_ids in zip(
            batch.doc_ids, batch.lengths, batch.input_ids, strict=True
        ):
            assert input_ids[length:] == [PAD_TOKEN_ID] * (
                batches[batch.batch_id][0].padded_length - length
            )
            actual[doc_id, *input_ids[:length]] += 1
    assert actual == expected


def test_encodes_long_text_without_spaces(encoder, tokenizer, encode_whole):
    assert encoder.encode("世界很大，" * 9_000) == encode_whole("世界很大，" * 9_000)
    text = "ab" * 300_000
    token_by_rank = {rank: token for token, rank in tokenizer.ranks.items()}
    encoded = encoder.encode(text)
    assert b"".join(map(token_by_rank.get, encoded)).decode() == text
    assert list(encoder.count(pa.array([text]))) == [len(encoded)]


def test_job_packs_sample_documents_with_minimal_padding(
    spark, small_dir, encode_whole
):
    rows = training_batches(spark, small_dir).collect()
    token_counts = defaultdict(int)
    histogram = Counter(row.n_tokens for row in rows)
    for row in rows:
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == {
        row["doc_id"]: len(encode_whole(row["text"]))
        for row in read_records(small_dir, "documents")
    }
    assert sum(row.padded_length for row in rows) == count_padded_tokens(
        histogram, optimal_bucket_lengths(histogram, 16)
    )


def test_empty_input_returns_no_batches(spark, tokenizer):
    assert plan_batches(make_documents_df(spark, []), tokenizer).collect() == []

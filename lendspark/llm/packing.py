"""Sequence batching that minimizes padding, using optimal length buckets and a fixed token budget per batch."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.sql import array, count_below, named_columns
from lendspark.llm.arrays import lengths_to_offsets
from lendspark.llm.corpus import (
    DIGEST,
    VALID_TEXT,
    Blocks,
    join_distinct_texts,
    map_texts,
)
from lendspark.llm.tokens import Encoder, Tokenizer
from lendspark.operators.joins import lookup_join
from lendspark.operators.ordering import with_row_number
from lendspark.runtime import materialize_columnar, spread


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Assign every token of `docs` (doc_id, text) to a batch. The result has one row per sequence.

    Each text is split into sequences of at most `max_length` tokens, defined by `token_start` and `n_tokens`. Each
    sequence is padded to the `padded_length` of its `bucket`. A batch holds as many padded sequences from one bucket
    as fit in `token_budget`; only a bucket's last batch may hold fewer. `batch_id` values are consecutive, and `slot`
    is the 0-based position within the batch.

    A null or empty text produces one row with zero tokens and nulls in `bucket` and all later columns. Duplicate rows
    are packed separately, ids are passed through, and other columns are ignored. `digest` identifies the text for
    `build_padded_batches`.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "max_length must be from 1 to token_budget, and n_buckets positive"
        )
    starts_expr = f"explode(sequence(0L, greatest(doc_tokens - 1, 0), {max_length}))"
    chunked_df = _count_tokens(docs, tokenizer).select(
        "*", *named_columns(token_start=starts_expr)
    )
    # The row id is only a tie-breaker for otherwise identical rows. Materializing it keeps it stable.
    sequence_cols = named_columns(
        n_tokens=f"int(least(doc_tokens - token_start, {max_length}))",
        row="monotonically_increasing_id()",
    )
    sequences_df = materialize_columnar(
        chunked_df.select("doc_id", "digest", "token_start", *sequence_cols)
    )

    non_empty_df = sequences_df.filter("n_tokens > 0")
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())
    bucket_lengths = optimal_bucket_lengths(histogram, n_buckets) or [max_length]
    batch_sizes = token_budget // np.array(bucket_lengths)
    sequence_counts = np.bincount(
        np.searchsorted(bucket_lengths, list(histogram)),
        list(histogram.values()),
        len(bucket_lengths),
    )
    batch_offsets = lengths_to_offsets(np.ceil(sequence_counts / batch_sizes))

    def lookup_by_bucket(values: np.ndarray | list[int]) -> str:
        return f"{array(map(str, values))}[bucket]"

    bucketed_df = non_empty_df.select(
        "*", *named_columns(bucket=count_below(bucket_lengths, "n_tokens"))
    )
    ranked_df = with_row_number(
        bucketed_df,
        ["bucket"],
        [f"xxhash64({seed}, doc_id, digest, token_start)", "row"],
        "rank",
    )
    assignment_cols = named_columns(
        padded_length=lookup_by_bucket(bucket_lengths),
        batch_id=f"{lookup_by_bucket(batch_offsets)} + (rank - 1) DIV {lookup_by_bucket(batch_sizes)}",
        slot=f"int((rank - 1) % {lookup_by_bucket(batch_sizes)})",
    )
    base_cols = ["doc_id", "digest", "token_start", "n_tokens"]
    empty_texts_df = sequences_df.filter("n_tokens = 0").select(*base_cols)
    return ranked_df.select(*base_cols, "bucket", *assignment_cols).unionByName(
        empty_texts_df, allowMissingColumns=True
    )


def build_padded_batches(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer, pad_id: int
) -> DataFrame:
    """Build a padded token id matrix per batch of a materialized plan, as (batch_id, doc_ids, lengths, input_ids)."""

    def encode(record_batches: Blocks) -> Blocks:
        encoder = Encoder(tokenizer)
        for record_batch in record_batches:
            tokens = pa.array(
                [encoder.encode(text) for text in record_batch["text"].to_pylist()],
                pa.list_(pa.int32()),
            )
            yield record_batch.drop_columns("text").append_column("tokens", tokens)

    assignments_df = plan.filter("n_tokens > 0")
    spans_df = materialize_columnar(
        assignments_df.groupBy("digest").agg(
            *named_columns(cuts="collect_set(array(token_start, n_tokens))")
        )
    )
    texts = join_distinct_texts(docs, spans_df).select(
        "digest", "cuts", *named_columns(text=VALID_TEXT)
    )
    encoded_df = map_texts(
        texts, encode, "digest binary, cuts array<array<bigint>>, tokens array<int>"
    )
    sequence_cols = named_columns(
        token_start="cut[0]", tokens="slice(tokens, int(cut[0]) + 1, int(cut[1]))"
    )
    sequences_df = materialize_columnar(
        encoded_df.select("*", *named_columns(cut="explode(cuts)")).select(
            "digest", *sequence_cols
        )
    )
    padded_expr = (
        f"concat(tokens, array_repeat({pad_id}, padded_length - n_tokens)) AS tokens"
    )
    agg_cols = named_columns(
        rows=f"sort_array(collect_list(struct(slot, doc_id, n_tokens, {padded_expr})))"
    )
    batches_df = (
        lookup_join(assignments_df, sequences_df, ["digest", "token_start"])
        .groupBy("batch_id")
        .agg(*agg_cols)
    )
    return batches_df.select(
        "batch_id",
        *named_columns(
            doc_ids="rows.doc_id", lengths="rows.n_tokens", input_ids="rows.tokens"
        ),
    )


def optimal_bucket_lengths(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most `n_buckets` ascending lengths that minimize the cost of padding each sequence up to the next one.

    Uses dynamic programming over the distinct lengths. The optimal start of the last bucket is non-decreasing in its
    end, so the divide-and-conquer optimization computes each layer in O(L log L) steps.
    """
    lengths = np.array(sorted(histogram))
    cumulative_counts = lengths_to_offsets(
        [histogram[length] for length in sorted(histogram)]
    )
    # costs[j] is the minimum padded token count for sequences of the first j lengths, given the buckets used so far.
    costs = cumulative_counts * np.append(0, lengths)
    backpointers = [np.zeros(len(costs), int)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        prev_costs, costs, best_starts = (
            costs,
            np.zeros_like(costs),
            np.zeros(len(costs), int),
        )
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start, end - 1) + 1)
                candidate_costs = (
                    prev_costs[candidates]
                    + (cumulative_counts[end] - cumulative_counts[candidates])
                    * lengths[end - 1]
                )
                costs[end], best_starts[end] = (
                    candidate_costs.min(),
                    min_start + candidate_costs.argmin(),
                )
                stack += [
                    (low, end - 1, min_start, best_starts[end]),
                    (end + 1, high, best_starts[end], max_start),
                ]
        backpointers.append(best_starts)
    bucket_lengths, end = [], len(lengths)
    while end:
        bucket_lengths.append(int(lengths[end - 1]))
        end = backpointers.pop()[end]
    return bucket_lengths[::-1]


def _count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    def add_token_counts(record_batches: Blocks) -> Blocks:
        encoder = Encoder(tokenizer)
        for record_batch in record_batches:
            yield record_batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(encoder.count(record_batch["text"]))
            )

    texts = docs.select(
        *named_columns(doc_id="bigint(doc_id)", digest=DIGEST, text=VALID_TEXT)
    )
    return map_texts(
        spread(texts),
        add_token_counts,
        "doc_id bigint, digest binary, doc_tokens bigint",
    )

"""A Bloom filter on join keys, used to identify unmatched rows before a shuffle.

Each key sets three bits in a single 64-bit word (Putze et al., 2007). At 0.5 to 2 bytes per key, the filter fits
over 100 times as many keys within the broadcast limit as the table itself would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sql import named_columns
from lendspark.runtime import materialize
from lendspark.session import get_max_broadcast_bytes

_TARGET_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 16
_WORDS_PER_PAGE = 1_024
# 8 bytes per word, plus amortized row overhead.
_WORD_BYTES = 9


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidate rows that may match `lookup_df` and rows that definitely do not. Matching is null-safe.

    The false positive rate is about 1%, rising to one in six at full capacity. All rows are returned as candidates
    if the filter would be too large to broadcast, or if the key types (and therefore their hashes) differ.
    """
    spark = df.sparkSession
    max_words = get_max_broadcast_bytes(spark) // _WORD_BYTES
    if not max_words or df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        return df, df.limit(0)
    n_keys = lookup_df.count()
    if n_keys > _MAX_KEYS_PER_WORD * max_words:
        return df, df.limit(0)

    n_words = min(n_keys // _TARGET_KEYS_PER_WORD + 1, max_words)
    hash_cols = named_columns(_hash=f"xxhash64({', '.join(keys)})")
    word_index = f"pmod(_hash, {n_words}L)"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(_hash, {shift}) & 63))"
        for shift in (46, 52, 58)
    )

    masks_df = lookup_df.select(*hash_cols).select(
        *named_columns(word=word_index, bits=bit_mask)
    )
    zero_words_df = spark.range(n_words, numPartitions=1).select(
        *named_columns(word="id", bits="0L")
    )
    words_df = (
        masks_df.union(zero_words_df)
        .groupBy("word")
        .agg(*named_columns(bits="bit_or(bits)"))
    )
    page_aggs = named_columns(
        _words="sort_array(collect_list(struct(word, bits))).bits"
    )
    pages_df = materialize(
        words_df.groupBy(*named_columns(_page=f"word DIV {_WORDS_PER_PAGE}")).agg(
            *page_aggs
        )
    )

    joined_df = df.select("*", *hash_cols).join(
        F.broadcast(pages_df), F.expr(f"{word_index} DIV {_WORDS_PER_PAGE} = _page")
    )
    may_match = f"(~_words[int({word_index} % {_WORDS_PER_PAGE})] & ({bit_mask})) = 0"
    candidates_df, unmatched_df = (
        joined_df.filter(f"({may_match}) = {is_candidate}")
        for is_candidate in (True, False)
    )
    return candidates_df.drop("_hash", *pages_df.columns), unmatched_df.drop(
        "_hash", *pages_df.columns
    )

"""Candidate generation for an exact Jaccard join, using partition-based pigeonhole filtering (Deng et al., 2015).

Sets are grouped into bands by size, and each band hash-partitions the shingle universe into its own number of
segments. Two similar sets differ in at most H shingles. Each set allocates H + 1 probe units across its segments: the
first unit on a segment finds sets with an identical subset there, and a second also finds those whose subset is one
deletion away. A set missed by every probe differs in at least H + 1 shingles, so there are no false negatives. More
units are available than needed, so those with the longest posting lists are skipped. This prevents boilerplate and
empty segments from generating candidates.

A set is indexed (*resident*) in its own band. It probes that band and any lower bands that could contain a match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sql import literal, named_columns
from lendspark.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
)
from lendspark.llm.corpus import Blocks, map_texts
from lendspark.llm.shingles import hash_shingle_sets
from lendspark.runtime import materialize_columnar
from lendspark.session import get_shuffle_partitions, get_max_task_rows

# Maximum set size for each band.
_BAND_UPPER_BOUNDS = np.ceil(4 * 1.5 ** np.arange(51)).astype(np.int64)
_SPARE_SEGMENTS = 4

# Index entry bit layout, from high to low: subset hash, segment and band (together, the signature),
# followed by these two flags.
_DELETION, _GUEST = 1, 2
_FLAG_BITS = 2
_BAND_BITS = 6

_ENTRIES_PER_SHARD = 2**20
_SAMPLES_PER_HOT_LIST = 32
_MAX_HOT_LISTS = 2**18
_COLLISIONS_SCHEMA = "node bigint, signature bigint, is_deletion boolean, is_resident boolean, n_subsets int, n_deletions int"


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least `percent`.

    One-deletion neighbourhoods are indexed in every `deletion_stride`-th segment. They have an entry per shingle
    instead of one per segment, so a stride of 1 gives the widest choice of probes but about triples the shuffle size.
    The stride does not affect which texts match.
    """

    shingle_words: int = 5
    percent: int = 80
    deletion_stride: int = 8

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.deletion_stride < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"not a usable similarity: {self}")

    def n_segments(self) -> np.ndarray:
        """Return each band's segment count, which exceeds the number of shingles its sets can differ by in a match."""
        return (
            _BAND_UPPER_BOUNDS * (100 - self.percent) // self.percent
            + 1
            + _SPARE_SEGMENTS
        )

    def segment_masks(self) -> np.ndarray:
        """Return each band's bit mask for the segment index."""
        return (np.int64(1) << np.frexp(self.n_segments())[1]) - 1


def build_probes_and_members(
    texts: DataFrame, sets_df: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Return two (node, list) DataFrames: the posting lists each text probes, and those where it collides with another.

    `texts` holds (node, text), including duplicates, and the materialized `sets_df` holds (node, n_shingles, copies).
    In each matching pair, the text with the larger set probes a list containing the other. For equal sizes, both do.
    """
    spark = texts.sparkSession
    n_texts, n_shingles = (
        sets_df.selectExpr("sum(copies)", "sum(copies * n_shingles)").fillna(0).first()
    )
    entries_per_shingle = 2 * (
        100 / similarity.percent - 1 + 1 / similarity.deletion_stride
    )
    n_entries = n_shingles * entries_per_shingle + n_texts * _SPARE_SEGMENTS
    n_shards = max(
        get_shuffle_partitions(spark), math.ceil(n_entries / _ENTRIES_PER_SHARD)
    )
    skew_threshold = get_max_task_rows(spark)
    hot_signatures = (
        _find_hot_signatures(texts, similarity, skew_threshold)
        if n_texts > skew_threshold
        else np.zeros(0, np.int64)
    )

    def find_shard_collisions(batches: Blocks) -> Blocks:
        if shard_batches := list(batches):
            nodes, entries = (
                np.concatenate([batch[name].flatten() for batch in shard_batches])
                for name in ("nodes", "entries")
            )
            yield _find_collisions(nodes, entries, hot_signatures, skew_threshold)

    shards_df = _build_postings(
        texts, similarity, n_shards, hot_signatures
    ).repartitionById(n_shards, "shard")
    collisions_df = materialize_columnar(
        shards_df.mapInArrow(find_shard_collisions, _COLLISIONS_SCHEMA)
    )
    members_df = collisions_df.filter("is_resident").select(
        "node", *named_columns(list="2 * signature + int(is_deletion)")
    )
    return (
        materialize_columnar(_select_probe_lists(collisions_df, sets_df, similarity)),
        members_df,
    )


def _build_postings(
    texts: DataFrame,
    similarity: SimilaritySettings,
    n_shards: int,
    hot_signatures: np.ndarray,
) -> DataFrame:
    """Build index entries, one row per batch and shard. Each signature maps to one shard; hot ones are salted."""

    def index_batches(batches: Blocks) -> Blocks:
        for batch in batches:
            nodes, first_indices = np.unique(
                batch["node"].to_numpy(), return_index=True
            )
            shingles, offsets = hash_shingle_sets(
                batch["text"].take(first_indices), similarity.shingle_words
            )
            set_ids, entries = _build_index_entries(shingles, offsets, similarity)
            signatures = entries >> _FLAG_BITS
            salts = np.where(np.isin(signatures, hot_signatures), nodes[set_ids], 0)
            shard_ids = (mix64((signatures ^ salts).view(np.uint64)) % n_shards).astype(
                np.int32
            )
            order = np.argsort(shard_ids, kind="stable")
            shard_offsets = run_offsets(shard_ids[order]).astype(np.int32)
            list_arrays = [
                pa.ListArray.from_arrays(shard_offsets, values[order])
                for values in (nodes[set_ids], entries)
            ]
            yield pa.record_batch(
                [shard_ids[order[shard_offsets[:-1]]], *list_arrays],
                ["shard", "nodes", "entries"],
            )

    return map_texts(
        texts, index_batches, "shard int, nodes array<bigint>, entries array<bigint>"
    )


def _build_index_entries(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilaritySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set ids and index entries, covering every band that each set probes."""
    sizes = np.diff(offsets)
    resident_bands = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
    lowest_bands = np.searchsorted(100 * _BAND_UPPER_BOUNDS, similarity.percent * sizes)
    n_bands = (resident_bands - lowest_bands + 1) * (sizes > 0)
    set_ids = segment_ids(lengths_to_offsets(n_bands))
    bands = ranges(lowest_bands, n_bands)

    n_segments = similarity.n_segments()[bands]
    subset_offsets = lengths_to_offsets(n_segments)
    shingle_hashes = shingles[ranges(offsets[set_ids], sizes[set_ids])]
    shingle_segments = (shingle_hashes >> 32).view(np.int64) * np.repeat(
        n_segments, sizes[set_ids]
    ) >> 32
    shingle_subsets = np.repeat(subset_offsets[:-1], sizes[set_ids]) + shingle_segments
    # A subset's fingerprint is the sum of its shingle hashes, so deleting a shingle just subtracts its hash.
    hash_sums = np.zeros(subset_offsets[-1], np.uint64)
    np.add.at(hash_sums, shingle_subsets, shingle_hashes)
    is_deletable = shingle_segments % similarity.deletion_stride == 0
    subset_ids = np.concatenate(
        [np.arange(len(hash_sums)), shingle_subsets[is_deletable]]
    )
    fingerprints = np.concatenate(
        [
            hash_sums,
            hash_sums[shingle_subsets[is_deletable]] - shingle_hashes[is_deletable],
        ]
    )

    set_band_ids = segment_ids(subset_offsets)[subset_ids]
    subset_hashes = (
        mix64(fingerprints).view(np.int64)
        & ~similarity.segment_masks()[bands[set_band_ids]]
    )
    signatures = (
        subset_hashes | subset_ids - subset_offsets[set_band_ids]
    ) << _BAND_BITS | bands[set_band_ids]
    flags = (
        _DELETION * (np.arange(len(subset_ids)) >= len(hash_sums))
        + _GUEST * (bands != resident_bands[set_ids])[set_band_ids]
    )
    return set_ids[set_band_ids], signatures << _FLAG_BITS | flags


def _find_hot_signatures(
    texts: DataFrame, similarity: SimilaritySettings, skew_threshold: int
) -> np.ndarray:
    """Estimate from a sample which signatures would overload a shard. Sampling affects performance, never matches."""
    fraction = min(1.0, _SAMPLES_PER_HOT_LIST / skew_threshold)
    postings_df = _build_postings(
        texts.sample(fraction, seed=0), similarity, 1, np.zeros(0, np.int64)
    )
    entries_df = postings_df.select(*named_columns(entry="explode(entries)"))
    counts_df = entries_df.groupBy(
        *named_columns(signature=f"shiftright(entry, {_FLAG_BITS})")
    ).count()
    hot_signatures_df = (
        counts_df.filter(f"count > {fraction * skew_threshold}")
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_LISTS)
    )
    return hot_signatures_df.toArrow()["signature"].to_numpy()


def _find_collisions(
    nodes: np.ndarray,
    entries: np.ndarray,
    hot_signatures: np.ndarray,
    skew_threshold: int,
) -> pa.RecordBatch:
    """Return a shard's entries that collide with another text's, with counts of other resident subsets and deletions."""
    order = np.argsort(entries)
    list_lengths = np.diff(run_offsets(entries[order] >> _FLAG_BITS))
    order = order[
        np.repeat(list_lengths > 1, list_lengths)
        | np.isin(entries[order] >> _FLAG_BITS, hot_signatures)
    ]
    # Deduplicate by (entry, node), since duplicate texts emit identical entries.
    order = order[np.lexsort((nodes[order], entries[order]))]
    order = order[run_offsets(entries[order], nodes[order])[:-1]]
    nodes, entries = nodes[order], entries[order]

    signatures = entries >> _FLAG_BITS
    is_deletion = entries & _DELETION > 0
    is_resident = entries & _GUEST == 0
    list_ids = segment_ids(run_offsets(signatures))
    other_shard_estimates = skew_threshold * np.isin(signatures, hot_signatures)

    def count_other_entries(mask: np.ndarray) -> np.ndarray:
        return (
            np.bincount(list_ids, mask)[list_ids] - mask + other_shard_estimates
        ).astype(np.int32)

    collisions = {
        "node": nodes,
        "signature": signatures,
        "is_deletion": is_deletion,
        "is_resident": is_resident,
        "n_subsets": count_other_entries(is_resident & ~is_deletion),
        "n_deletions": count_other_entries(is_resident & is_deletion) * ~is_deletion,
    }
    # Ignore collisions between two deletions: their subsets differ by two shingles, which no probe looks for.
    return pa.record_batch(collisions).filter(
        count_other_entries(~is_deletion)
        + count_other_entries(is_deletion) * ~is_deletion
        > 0
    )


def _select_probe_lists(
    collisions_df: DataFrame, sets_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Select the posting lists each set must probe, skipping its most expensive units.

    Units without collisions have zero cost. A segment's second unit depends on its first, so its cost is cumulative
    and it is skipped before the first.
    """

    def lookup_by_band(values: np.ndarray) -> str:
        return f"{literal(values.tolist())}[band]"

    band_segment_cols = named_columns(
        band=f"int(signature & {2**_BAND_BITS - 1})",
        segment=f"shiftright(signature, {_BAND_BITS}) & {lookup_by_band(similarity.segment_masks())}",
    )
    nonzero_cost_df = collisions_df.filter("n_subsets + n_deletions > 0").drop(
        "is_resident"
    )
    with_sizes_df = nonzero_cost_df.join(
        sets_df.select("node", "n_shingles").hint("merge"), "node"
    ).select("*", *band_segment_cols)
    unpivot_expr = "stack(2, IF(is_deletion, 2, 1), 2 * signature, n_subsets, 2, 2 * signature + 1, n_deletions)"
    candidate_lists_df = with_sizes_df.selectExpr(
        "node",
        "n_shingles",
        "band",
        "segment",
        f"{unpivot_expr} AS (unit, list, length)",
    )
    units_df = candidate_lists_df.filter(
        f"length > 0 OR unit = 2 AND segment % {similarity.deletion_stride} = 0"
    )

    partition_clause = "PARTITION BY node, n_shingles, band"
    costs_df = units_df.select(
        "*",
        *named_columns(
            cost=f"sum(length) OVER ({partition_clause}, segment ORDER BY unit)"
        ),
    )
    ranked_df = costs_df.select(
        "*",
        *named_columns(
            rank=f"dense_rank() OVER ({partition_clause} ORDER BY cost DESC, segment, unit DESC)"
        ),
    )
    n_segments = similarity.n_segments()
    n_units_expr = lookup_by_band(
        n_segments + 1 + (n_segments - 1) // similarity.deletion_stride
    )
    combined_size_expr = (
        f"n_shingles + least(n_shingles, {lookup_by_band(_BAND_UPPER_BOUNDS)})"
    )
    max_differences_expr = f"({combined_size_expr}) * {100 - similarity.percent} DIV {100 + similarity.percent}"
    return ranked_df.filter(
        f"{n_units_expr} - rank <= {max_differences_expr} AND length > 0"
    ).select("node", "list")

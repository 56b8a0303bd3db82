"""Exact substring deduplication: use suffix arrays to remove every long byte string that repeats in a corpus.

A corpus-wide suffix array cannot be built per partition, but only identical *windows* (substrings of the minimum
length) need to be adjacent in it. Windows are therefore partitioned by their *anchor*, or minimizer: the minimum
hash of the shorter n-grams they contain, which identical windows share. Consecutive windows with the same anchor
are shuffled together as one *piece* of text. A piece whose anchor is unique cannot match anything, so its bytes are
not shuffled. Each task sorts the suffixes of its pieces (`suffix_sort`), and a window is a duplicate if it matches
an adjacent suffix over its full length.

Hashes only determine partitioning. Equality is always checked on the bytes themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.sql import named_columns
from lendspark.llm.arrays import mix64, segment_ids, ranges, run_offsets
from lendspark.llm.corpus import DIGEST, TEXT, Blocks, join_deduplicated, map_texts
from lendspark.llm.suffix_sort import common_prefix_lengths, sort_suffixes
from lendspark.llm.words import raw_bytes
from lendspark.operators.joins import lookup_join, sparse_join
from lendspark.runtime import materialize_columnar, spread
from lendspark.session import get_shuffle_partitions, get_max_task_rows

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_BITS = 24
_WINDOWS_AT_ONCE = 2**17
_SORTED_BYTES = 2**21
_ROWS_PER_PIECE = 100


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove duplicate substrings from `docs` (doc_id, text), returning (doc_id, n_bytes, spans, kept) per row.

    A byte of the UTF-8 text is removed if it lies in a substring of `min_bytes` that also occurs elsewhere, in the
    same text or another row. All occurrences are removed, so duplicate rows lose their entire text if it is long
    enough. `spans` lists the maximal removed ranges as zero-based, end-exclusive (start, end). `kept` holds the
    remaining bytes; a span boundary may split a character. Null text is treated as empty, IDs are only passed
    through, and other columns are ignored.
    """
    if not 2 <= min_bytes <= _WINDOWS_AT_ONCE:
        raise ValueError(f"min_bytes must be from 2 to {_WINDOWS_AT_ONCE}")
    hashed_docs = spread(
        docs.select("doc_id", *named_columns(digest=DIGEST, text=f"binary({TEXT})"))
    )
    segments = hashed_docs.select("digest", "text", *named_columns(offset="0"))
    run_dfs = []
    # Pieces whose anchor is too frequent for one task are repartitioned with longer anchors. The final anchor
    # covers the whole window, which leaves one distinct piece per anchor.
    for anchor_bytes in sorted(
        {max(1, min_bytes // 4), min_bytes - min_bytes // 16, min_bytes}
    ):
        runs, segments = _find_duplicate_windows(segments, min_bytes, anchor_bytes)
        run_dfs.append(runs)
        if segments.isEmpty():
            break
    spans = materialize_columnar(
        _merge_runs_into_spans(reduce(DataFrame.unionByName, run_dfs), min_bytes)
    )

    joined = sparse_join(hashed_docs, spans, ["digest"], "left").select(
        "doc_id", "text", *named_columns(spans="nvl(spans, array())")
    )
    gap_bounds = "array_prepend(spans.end, 0), array_append(spans.start, length(text))"
    kept_expr = f"binary(array_join(zip_with({gap_bounds}, (a, b) -> string(substring(text, a + 1, b - a))), ''))"
    return joined.select(
        "doc_id",
        *named_columns(n_bytes="bigint(length(text))", spans="spans", kept=kept_expr),
    )


def _find_duplicate_windows(
    segments: DataFrame, width: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return duplicate window runs (digest, start, n_windows) and the unresolved segments (digest, text, offset)."""
    spark = segments.sparkSession
    locations = materialize_columnar(
        _locate_anchored_pieces(segments, width, anchor_bytes)
    )
    anchor_counts = locations.groupBy("anchor").agg(
        *named_columns(n_anchors="sum(n_anchors)")
    )
    shared_anchors = materialize_columnar(
        anchor_counts.filter("n_anchors > 1").select("anchor")
    )
    candidates = sparse_join(locations, shared_anchors, ["anchor"]).groupBy(
        "digest", "offset"
    )
    range_expr = "struct(anchor, start, n_windows)"
    segment_aggs = named_columns(
        cuts=f"collect_set({range_expr})",
        copies=f"count(*) DIV size(collect_set({range_expr}))",
    )
    piece_ranges = materialize_columnar(candidates.agg(*segment_aggs))

    exploded = join_deduplicated(
        segments, piece_ranges, ["digest", "offset"]
    ).selectExpr("* EXCEPT (cuts)", "inline(cuts)")
    piece_bytes = f"substring(text, start - offset + 1, n_windows + {width - 1})"
    grouped = exploded.select(
        "anchor", "digest", "start", "copies", *named_columns(text=piece_bytes)
    ).groupBy("anchor", "text")
    # Deduplicate pieces before suffix sorting, keeping a count. A piece's location only matters if it is unique.
    pieces = materialize_columnar(
        grouped.agg(
            *named_columns(
                copies="sum(copies)", digest="min(digest)", offset="min(start)"
            )
        )
    )

    max_pieces = max(2, get_max_task_rows(spark) // _ROWS_PER_PIECE)
    skew_flags = pieces.groupBy("anchor").agg(
        *named_columns(is_crowded=f"count(*) > {max_pieces} AND {anchor_bytes < width}")
    )
    skewed_anchors = materialize_columnar(skew_flags.filter("is_crowded"))
    unresolved = pieces.limit(0)
    sortable = pieces
    if not skewed_anchors.isEmpty():
        flagged = lookup_join(pieces, skewed_anchors, ["anchor"], "left")
        sortable = flagged.filter("is_crowded IS NULL").drop("is_crowded")
        unresolved = flagged.filter("is_crowded")

    unique = pieces.filter("copies = 1").select(
        "digest",
        *named_columns(start="offset", n_windows=f"length(text) - {width - 1}"),
    )
    duplicates = (
        piece_ranges.selectExpr("digest", "inline(cuts)")
        .drop("anchor")
        .join(unique, unique.columns, "left_anti")
    )
    # Duplicate pieces are already resolved, but continue under a surrogate digest so unique pieces can still match them.
    digest_cols = named_columns(digest="IF(copies = 1, digest, unhex(sha2(text, 256)))")
    runs = duplicates.unionByName(
        materialize_columnar(_find_runs_by_suffix_sort(sortable, width))
    )
    return runs, unresolved.select(*digest_cols, "text", "offset")


def _locate_anchored_pieces(
    segments: DataFrame, width: int, anchor_bytes: int
) -> DataFrame:
    """Group all windows into pieces and return their locations. `n_anchors` exceeds 1 if a piece repeats its anchor."""

    def locate_pieces(blocks: Blocks) -> Blocks:
        bases = np.array([[_HASH_BASE], [pow(_HASH_BASE, -1, 2**64)]], np.uint64)
        powers = np.cumprod(np.repeat(bases, _WINDOWS_AT_ONCE + width, axis=1), axis=1)
        for block in blocks:
            data, offsets = raw_bytes(block["text"])
            for chunk_start, chunk_end in _iter_chunk_ranges(offsets):
                bounds = (
                    np.clip(
                        [offsets[:-1], offsets[1:] - width + 1], chunk_start, chunk_end
                    )
                    - chunk_start
                )
                n_windows = np.maximum(bounds[1] - bounds[0], 0)
                if not n_windows.any():
                    continue
                windows = ranges(bounds[0], n_windows)
                gram_hashes, min_positions = _compute_minimizers(
                    data[chunk_start : chunk_end + width - 1],
                    width,
                    anchor_bytes,
                    powers,
                )
                anchors, starts, lengths, n_anchors = _split_by_anchor(
                    windows, min_positions[windows], gram_hashes, width
                )
                text_ids = (
                    np.searchsorted(offsets, chunk_start + starts, side="right") - 1
                )
                starts = (
                    chunk_start
                    + starts
                    - offsets[text_ids]
                    + block["offset"].to_numpy()[text_ids]
                )
                source_cols = {
                    name: block[name].take(text_ids) for name in ("digest", "offset")
                }
                piece_cols = dict(
                    zip(
                        ("start", "n_windows", "n_anchors"),
                        np.int32([starts, lengths, n_anchors]),
                    )
                )
                yield pa.record_batch({**source_cols, "anchor": anchors, **piece_cols})

    schema = "digest binary, offset int, anchor bigint, start int, n_windows int, n_anchors int"
    return map_texts(segments, locate_pieces, schema)


def _iter_chunk_ranges(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield bounded byte ranges covering the data. Only long texts are split, at the same offsets in every copy."""
    start = 0
    while start < offsets[-1]:
        last_boundary = offsets[
            np.searchsorted(offsets, start + _WINDOWS_AT_ONCE, side="right") - 1
        ]
        end = last_boundary if last_boundary > start else start + _WINDOWS_AT_ONCE
        yield start, end
        start = end


def _compute_minimizers(
    data: np.ndarray, width: int, gram_bytes: int, powers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash of each n-gram of `gram_bytes` and the position of each window's leftmost minimizer."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[0, : len(data)], out=prefix_sums[1:])
    gram_hashes = mix64(
        (prefix_sums[gram_bytes:] - prefix_sums[:-gram_bytes])
        * powers[1, : len(prefix_sums) - gram_bytes]
    )
    minima = gram_hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(gram_hashes), dtype=np.uint64
    )
    covered, n_grams = 1, width - gram_bytes + 1
    while covered < n_grams:
        step = min(covered, n_grams - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return gram_hashes.view(np.int64), (minima % 2**_POSITION_BITS).view(np.int64)


def _split_by_anchor(
    windows: np.ndarray, min_positions: np.ndarray, gram_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, first window, window count and anchor count for each run of windows sharing an anchor.

    In periodic text, every window has a new occurrence of the same anchor. Such runs are split every few widths.
    """
    text_offsets = run_offsets(windows - np.arange(len(windows)))
    occurrence_offsets = np.union1d(run_offsets(min_positions), text_offsets)
    starts = occurrence_offsets[:-1]
    anchors = gram_hashes[min_positions[starts]]
    text_ids = np.searchsorted(text_offsets, starts, side="right") - 1
    runs = run_offsets(
        anchors, text_ids, (starts - text_offsets[text_ids]) // (2 * width)
    )
    return (
        anchors[runs[:-1]],
        windows[starts[runs[:-1]]],
        np.diff(occurrence_offsets[runs]),
        np.diff(runs),
    )


def _find_runs_by_suffix_sort(pieces: DataFrame, width: int) -> DataFrame:
    """Find runs of duplicate windows in unique pieces, using suffix arrays built over complete anchor groups."""

    def find_runs(blocks: Blocks) -> Blocks:
        for block in _rebatch_by_anchor(blocks):
            data, offsets = raw_bytes(block["text"])
            is_window_start = np.zeros(len(data), bool)
            is_window_start[ranges(offsets[:-1], np.diff(offsets) - width + 1)] = True
            suffixes = sort_suffixes(data, is_window_start, width)
            matches = np.flatnonzero(
                common_prefix_lengths(data, suffixes, width) == width
            )
            is_duplicate = np.zeros(len(data), bool)
            is_duplicate[suffixes[matches]] = is_duplicate[suffixes[matches + 1]] = True

            duplicates = np.flatnonzero(is_duplicate)
            piece_ids = segment_ids(offsets)[duplicates]
            runs = run_offsets(piece_ids, duplicates - np.arange(len(duplicates)))
            sources = block.drop_columns("text").take(piece_ids[runs[:-1]])
            starts = (
                duplicates[runs[:-1]]
                - offsets[piece_ids[runs[:-1]]]
                + sources["offset"].to_numpy()
            )
            columns = [
                sources["digest"],
                starts.astype(np.int32),
                np.diff(runs).astype(np.int32),
            ]
            yield pa.record_batch(columns, ["digest", "start", "n_windows"]).filter(
                sources["copies"].to_numpy() == 1
            )

    partitioned = pieces.repartition(
        get_shuffle_partitions(pieces.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return map_texts(partitioned, find_runs, "digest binary, start int, n_windows int")


def _rebatch_by_anchor(blocks: Blocks) -> Blocks:
    """Rebatch anchor-sorted pieces into blocks of roughly equal size without splitting an anchor group."""
    pending: list[pa.RecordBatch] = []
    for block in blocks:
        pieces = pa.concat_batches([*pending, block])
        group_offsets = run_offsets(pieces["anchor"].to_numpy())
        bounds = group_offsets[
            run_offsets(
                raw_bytes(pieces["text"])[1][group_offsets[:-1]] // _SORTED_BYTES
            )
        ]
        blocks = [pieces.slice(start, end - start) for start, end in pairwise(bounds)]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _merge_runs_into_spans(runs: DataFrame, width: int) -> DataFrame:
    """Merge each text's disjoint window runs into maximal byte spans."""
    intervals = f"array_sort(collect_list(struct(start, start + n_windows + {width - 1} AS end)))"
    starts = (
        "filter(covers, (cover, i) -> i = 0 OR cover.start > covers[i - 1].end).start"
    )
    ends = "filter(covers, (cover, i) -> i = size(covers) - 1 OR covers[i + 1].start > cover.end).end"
    spans = f"zip_with({starts}, {ends}, (a, b) -> struct(a AS start, b AS end))"
    return (
        runs.groupBy("digest")
        .agg(*named_columns(covers=intervals))
        .select("digest", *named_columns(spans=spans))
    )

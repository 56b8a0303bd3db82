"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of selected suffixes, up to a fixed depth.

Only *S-type* suffixes, which sort before their successors, are compared directly. Every other suffix is one byte
followed by a suffix that sorts earlier, so its order is induced in one ascending scan over the first-byte buckets.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lendspark.llm.arrays import run_offsets

_PAIRS_PER_BATCH = 2**11


def sort_suffixes(data: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions selected by `mask`, sorted by their first `depth` bytes. The data is zero-padded."""
    data, mask = np.pad(data, (0, 1)), np.pad(mask, (0, 1))
    is_s_type = _s_type_mask(data)
    # A selected suffix is induced from the positions up to the next S-type suffix, so those must be sorted too.
    positions = np.arange(len(data), dtype=np.int32)
    last_selected = np.maximum.accumulate(np.where(mask, positions, -1))
    last_s_type = np.maximum.accumulate(np.where(is_s_type, positions, -1))
    is_required = last_selected > np.append(-1, last_s_type[:-1])
    induces_predecessor = np.append(False, (is_required & ~is_s_type)[:-1])

    prefixes = _prefixes(data, depth)
    s_type_buckets = dict(
        _bucket_by_first_byte(data, np.flatnonzero(is_required & is_s_type))
    )
    induced: dict[int, list[np.ndarray]] = defaultdict(list)
    sorted_chunks = [positions[:0]]

    def append_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        for first_byte, predecessors in _bucket_by_first_byte(
            data, suffixes[induces_predecessor[suffixes]] - 1
        ):
            induced[first_byte].append(predecessors)

    for byte in range(256):
        # Induced suffixes sort first within a bucket. Loop because a run of equal bytes refills the same bucket.
        while byte in induced:
            append_and_induce(np.concatenate(induced.pop(byte)))
        if byte in s_type_buckets:
            keys = prefixes[s_type_buckets[byte]].view(f"V{depth}").ravel()
            append_and_induce(s_type_buckets[byte][np.argsort(keys, kind="stable")])
    suffixes = np.concatenate(sorted_chunks)
    return suffixes[mask[suffixes]]


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at `depth` bytes."""
    prefixes = _prefixes(data, depth)
    lengths = [np.zeros(0, np.intp)]
    for start in range(0, len(suffixes) - 1, _PAIRS_PER_BATCH):
        batch = prefixes[suffixes[start : start + _PAIRS_PER_BATCH + 1]]
        differs = batch[1:] != batch[:-1]
        first_diff = differs.argmax(axis=1)
        lengths.append(
            np.where(differs[np.arange(len(first_diff)), first_diff], first_diff, depth)
        )
    return np.concatenate(lengths)


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, depth)), depth)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Mark S-type suffixes, whose first byte is less than the next differing byte. Trailing zeros are also S-type."""
    runs = run_offsets(data)
    run_bytes = data[runs[:-1]]
    return np.repeat(
        run_bytes < np.append(run_bytes[1:].astype(int), 256), np.diff(runs)
    )


def _bucket_by_first_byte(
    data: np.ndarray, suffixes: np.ndarray
) -> list[tuple[int, np.ndarray]]:
    """Group suffixes by first byte, preserving input order within each bucket."""
    bucketed = suffixes[np.argsort(data[suffixes], kind="stable")]
    first_bytes = data[bucketed]
    return [
        (int(first_bytes[start]), bucketed[start:end])
        for start, end in pairwise(run_offsets(first_bytes).tolist())
    ]

"""Word shingle sets for a block of texts. A text shorter than the shingle size yields one shorter shingle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lendspark.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    segment_ids,
    ranges,
)
from lendspark.llm.words import TokenizedTexts, hash_vocabulary, split_words

_MATRIX_CELLS = 2**22


def hash_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles as a flat array, plus per-text offsets."""
    words = split_words(texts)
    offsets = _shingle_offsets(words, shingle_size)
    word_hashes = np.append(hash_vocabulary(words.vocabulary), np.uint64(0))
    shingles = np.zeros(offsets[-1], np.uint64)
    for word_ids in _iter_words_by_position(words, offsets, shingle_size):
        shingles = mix64(shingles + word_hashes[word_ids])
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_first[offsets] = True
    distinct_indices = np.flatnonzero(is_first[: len(shingles)])
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def count_shared_shingles(texts: pa.Array, shingle_size: int) -> np.ndarray:
    """Return pairwise shingle intersection sizes for a small batch of texts, with set sizes on the diagonal.

    Shingles are dictionary-encoded rather than hashed, so collisions cannot affect the counts.
    """
    words = split_words(texts)
    offsets = _shingle_offsets(words, shingle_size)
    codes = np.zeros(offsets[-1], np.int64)
    for word_ids in _iter_words_by_position(words, offsets, shingle_size):
        prefix_keys = pa.array(codes * (len(words.vocabulary) + 1) + word_ids)
        codes = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    shingles, text_ids = np.divmod(
        distinct(codes * len(texts) + segment_ids(offsets)), len(texts)
    )
    set_sizes = np.bincount(text_ids, minlength=len(texts))

    is_shared = np.bincount(shingles) > 1
    columns = (np.cumsum(is_shared) - 1)[shingles[is_shared[shingles]]]
    text_ids = text_ids[is_shared[shingles]]
    overlaps = np.zeros((len(texts), len(texts)), np.int64)
    chunk_width = max(1, min(_MATRIX_CELLS // len(texts), is_shared.sum()))
    for start in range(0, is_shared.sum(), chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(texts), chunk_width), np.float32)
        incidence[text_ids[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(overlaps, set_sizes)
    return overlaps


def _shingle_offsets(words: TokenizedTexts, shingle_size: int) -> np.ndarray:
    lengths = np.diff(words.offsets)
    return lengths_to_offsets(np.maximum(lengths - shingle_size + 1, lengths > 0))


def _iter_words_by_position(
    words: TokenizedTexts, offsets: np.ndarray, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield every shingle's word ID at each position in turn, using a padding ID past the end of a text."""
    counts = np.diff(offsets)
    starts = ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    for pos in range(shingle_size):
        yield np.where(
            starts + pos < ends,
            words.ids.take(starts + pos, mode="clip"),
            len(words.vocabulary),
        )

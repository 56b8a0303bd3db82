"""Executor-side text utilities: size-bounded batching and vectorized tokenization into word IDs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lendspark.llm.arrays import run_offsets

BLOCK_BYTES = 2**21
WHITE_SPACE = b" \t\n\v\f\r"

_ASCII_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_OTHER_NON_LETTER = r"[^\p{L}\p{M}\x00-\x7f]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: text i consists of the `vocabulary` entries at `ids[offsets[i]:offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks whose non-null `text` column holds at most `block_bytes` plus one text."""
    for batch in batches:
        _, offsets = raw_bytes(batch["text"])
        for start, end in pairwise(run_offsets(offsets[:-1] // block_bytes)):
            yield batch.slice(start, end - start)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their offsets."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    if not len(binary) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(binary) + 1, np.int64)
    offsets = np.frombuffer(offset_buffer, np.int64, binary.offset + len(binary) + 1)[
        binary.offset :
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `raw_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-byte lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
) -> TokenizedTexts:
    """Split texts into words on any byte in `separators`, lowercasing ASCII letters if `lower` is set."""
    data, offsets = raw_bytes(texts)
    in_word = translate(
        data, bytes(code not in separators for code in range(256))
    ).view(bool)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
    word_bytes = (
        translate(data[in_word], bytes(range(256)).lower()) if lower else data[in_word]
    )
    bounds = np.append(np.flatnonzero(~prev_in_word[:-1][in_word]), len(word_bytes))
    encoded = from_bytes(word_bytes, bounds).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(), np.searchsorted(starts, offsets), encoded.dictionary
    )


def extract_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Extract lowercased runs of Unicode letters from valid UTF-8 texts."""
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_NON_LETTER, " "),
        _ASCII_NON_LETTERS,
    )
    return replace(words, vocabulary=words.vocabulary.cast(pa.large_string()))


def hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each entry that is stable across processes."""
    entries = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries))

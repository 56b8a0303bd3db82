"""A byte-level BPE tokenizer that is serialized with each task, so executors need no vocabulary file."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from lendspark.errors import LendsparkError
from lendspark.llm.arrays import reduce_segments
from lendspark.llm.words import from_bytes, raw_bytes, translate

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that the rank files' tokenizers apply before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# UTF-8 lead bytes of all whitespace characters. Some other characters also match.
_WHITESPACE_LEAD_BYTES = bytes([*range(33), 0xC2, 0xE1, 0xE2, 0xE3])
_MAX_RUN_LENGTH = 1_024
_LONG_RUN_PATTERN = "|".join(
    f"{char_class}{{{_MAX_RUN_LENGTH}}}" for char_class in (r"\w", r"\s", r"[^\w\s]")
)
_MAX_CACHED_CHUNKS = 2**19


@dataclass(frozen=True)
class Tokenizer:
    """BPE merge ranks. Texts are chunked before each space followed by a visible character, which no token spans.

    Unbroken runs of letters, spaces or symbols are also split every 1,024 characters, because merging a long run
    takes quadratic time. Natural text has no such runs.
    """

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, rank_file: str | None = None) -> Tokenizer:
        """Load a `.tiktoken` file on the driver, by default from the TOKENIZER_DIR directory."""
        if not rank_file and "TOKENIZER_DIR" not in os.environ:
            raise LendsparkError("name a rank file, or set TOKENIZER_DIR")
        lines = (
            Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )


class Encoder:
    """A per-task encoder with a bounded cache of token counts by chunk."""

    def __init__(self, tokenizer: Tokenizer):
        encoding = tiktoken.Encoding(
            "bpe",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=tokenizer.ranks,
            special_tokens={},
        )
        self._encode = encoding.encode_ordinary
        self._counts: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        chunks, chunk_ids, offsets = _split_into_chunks(texts)
        cache = self._counts
        counts = [
            cache.get(chunk) or len(self._encode_chunk(chunk)) for chunk in chunks
        ]
        if len(cache) < _MAX_CACHED_CHUNKS:
            cache.update(
                (chunk, count)
                for chunk, count in zip(chunks, counts)
                if len(chunk) <= 32
            )
        return reduce_segments(np.add, np.array(counts, np.int64)[chunk_ids], offsets)

    def encode(self, text: str) -> list[int]:
        chunks, chunk_ids, _ = _split_into_chunks(pa.array([text]))
        encoded = [self._encode_chunk(chunk) for chunk in chunks]
        return [token for chunk_id in chunk_ids.tolist() for token in encoded[chunk_id]]

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= _MAX_RUN_LENGTH:
            return self._encode(chunk)
        bounds = [
            0,
            *(run.end() for run in re.finditer(_LONG_RUN_PATTERN, chunk)),
            len(chunk),
        ]
        return [
            token
            for start, end in pairwise(bounds)
            for token in self._encode(chunk[start:end])
        ]


def _split_into_chunks(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct chunks, the texts as a flat array of chunk IDs, and per-text offsets into that array."""
    data, offsets = raw_bytes(texts)
    is_visible = translate(
        data, bytes(code not in _WHITESPACE_LEAD_BYTES for code in range(256))
    ).view(bool)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & is_visible[1:]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    encoded = from_bytes(data, bounds).dictionary_encode()
    chunks = (
        encoded.dictionary.cast(pa.large_string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
    return chunks, encoded.indices.to_numpy(), np.searchsorted(bounds, offsets)

"""Per-key random generators, cheap enough to create one for every row.

Most of the cost of `numpy.random.default_rng([seed, key])` is hashing the two numbers into a state. This module
vectorizes that hash (O'Neill's `seed_seq_fe`) over a column of keys and produces identical random streams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
from numpy.random.bit_generator import ISeedSequence

_POOL_WORDS = 4


def create_keyed_generators(
    seed: int, keys: np.ndarray
) -> Iterator[np.random.Generator]:
    """Return one generator per integer key, equivalent to `default_rng([seed % 2**64, key % 2**64])`."""
    high, low = divmod(seed % 2**64, 2**32)
    unsigned_keys = keys.astype(np.uint64)
    entropy = np.zeros((_POOL_WORDS, len(keys)), np.uint32)
    for words, value in zip(
        entropy,
        [*([low, high] if high else [low]), unsigned_keys % 2**32, unsigned_keys >> 32],
    ):
        words[:] = value

    salts = _generate_salts(0x43B0D7E5, 0x931E8875)
    pool = [_hash_words(words, *next(salts)) for words in entropy]
    for source, target in permutations(range(_POOL_WORDS), 2):
        mixed = 0xCA01F9DD * pool[target] - 0x4973F715 * _hash_words(
            pool[source], *next(salts)
        )
        pool[target] = mixed ^ mixed >> 16
    state_words = np.uint64(
        [
            _hash_words(words, *salt)
            for words, salt in zip(2 * pool, _generate_salts(0x8B51F9DD, 0x58F38DED))
        ]
    )
    states = np.ascontiguousarray((state_words[::2] | state_words[1::2] << 32).T)
    return (
        np.random.Generator(np.random.PCG64(_HashedSeed(state))) for state in states
    )


@dataclass
class _HashedSeed(ISeedSequence):
    state: np.ndarray

    def generate_state(self, n_words: int, dtype: type = np.uint32) -> np.ndarray:
        return self.state.view(dtype).reshape(n_words)


def _generate_salts(salt: int, multiplier: int) -> Iterator[tuple[int, int]]:
    while True:
        previous, salt = salt, salt * multiplier % 2**32
        yield previous, salt


def _hash_words(words: np.ndarray, mask: int, multiplier: int) -> np.ndarray:
    product = (words ^ mask) * multiplier
    return product ^ product >> 16

"""A convolutional text classifier in NumPy: hashed word embeddings, filters of several widths, max pooling.

A word's vector is the sum of the embedding rows that the word and its stems hash to. No vocabulary is stored, a hash
collision affects only part of the vector, and inflections unseen in training still resemble related word forms.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendspark.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    ranges,
    reduce_segments,
    sigmoid,
)
from lendspark.llm.words import hash_vocabulary, extract_letter_words, iter_text_blocks

_STEM_LETTERS = (4, 5, 6, 7)
_WINDOWS_AT_ONCE = 2**15
_BATCH_TEXTS = 32
_PRIOR_TEXTS = 4.0


@dataclass(frozen=True)
class CnnSettings:
    n_buckets: int = 2**20
    n_dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    epochs: int = 3
    min_steps: int = 300
    learning_rate: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class HashedTexts:
    """Texts encoded as word IDs, with the embedding rows that sum to each word's vector."""

    ids: np.ndarray
    offsets: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_buckets: int) -> HashedTexts:
        words = extract_letter_words(texts)
        word_hashes = hash_vocabulary(words.vocabulary)
        stem_hashes = [
            mix64(hash_vocabulary(pc.utf8_slice_codeunits(words.vocabulary, 0, n)) + n)
            for n in _STEM_LETTERS
        ]
        buckets = np.stack([word_hashes, word_hashes >> 32, *stem_hashes]) % n_buckets
        return cls(words.ids, words.offsets, buckets.astype(np.int32))

    @classmethod
    def joined(cls, parts: list[HashedTexts]) -> HashedTexts:
        id_offsets = lengths_to_offsets(
            [part.buckets.shape[1] for part in parts]
        ).tolist()
        ids = np.concatenate(
            [part.ids + offset for part, offset in zip(parts, id_offsets)]
        )
        lengths = np.concatenate([np.diff(part.offsets) for part in parts])
        return cls(
            ids,
            lengths_to_offsets(lengths),
            np.hstack([part.buckets for part in parts]),
        )

    def take(self, rows: np.ndarray) -> HashedTexts:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        ids = self.ids[ranges(self.offsets[rows], lengths)]
        return HashedTexts(
            np.arange(len(ids)),
            lengths_to_offsets(lengths),
            self.buckets.take(ids, axis=1),
        )


@dataclass(frozen=True)
class TextCnn:
    """A text CNN. `filters` is indexed by (window position, filter, dimension) and is zero beyond a filter's width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. Windows are processed in chunks to support any text length."""
        vectors, sequence, offsets = self._embed(
            HashedTexts.of(texts, len(self.embeddings))
        )
        pooled = np.zeros((len(self.weights), len(texts)), np.float32)
        for start in range(0, offsets[-1], _WINDOWS_AT_ONCE):
            end = min(start + _WINDOWS_AT_ONCE, offsets[-1])
            activations = self._convolve(
                vectors, sequence[start : end + len(self.filters) - 1]
            )
            pooled = np.maximum(
                pooled,
                reduce_segments(
                    np.maximum, activations, np.clip(offsets, start, end) - start
                ),
            )
        return sigmoid(self.weights.astype(float) @ pooled + self.bias)

    def gradients(
        self, texts: HashedTexts, labels: np.ndarray, sample_weights: np.ndarray
    ) -> dict[str, tuple]:
        """Return the weighted log loss gradient for each parameter as (affected rows, gradient in those rows)."""
        vectors, sequence, offsets = self._embed(texts)
        activations = self._convolve(vectors, sequence)
        max_indices = np.array(
            [
                start + activations[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        pooled = np.maximum(activations[np.arange(len(self.weights)), max_indices], 0)
        grad_logits = (
            sigmoid(pooled @ self.weights + self.bias) - labels
        ) * sample_weights
        grad_pooled = np.outer(grad_logits, self.weights) * (pooled > 0)

        windows = sequence[
            max_indices[:, None, :] + np.arange(len(self.filters))[:, None]
        ]
        grad_words = np.einsum("tf,pfd->tpfd", grad_pooled, self.filters)[windows >= 0]
        rows, inverse = np.unique(
            texts.buckets[:, windows[windows >= 0]], return_inverse=True
        )
        grad_embeddings = np.zeros((len(rows), self.embeddings.shape[1]))
        np.add.at(
            grad_embeddings,
            inverse,
            np.broadcast_to(grad_words, (len(inverse), *grad_words.shape)),
        )
        return {
            "embeddings": (rows, grad_embeddings),
            "filters": (
                ...,
                np.einsum("tf,tpfd->pfd", grad_pooled, vectors[windows])
                * (self.filters != 0),
            ),
            "filter_biases": (..., grad_pooled.sum(axis=0)),
            "weights": (..., grad_logits @ pooled),
            "bias": (..., grad_logits.sum(keepdims=True)),
        }

    def _embed(self, texts: HashedTexts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return word vectors, a flat ID sequence and its offsets. ID -1, the zero vector, pads each text's end."""
        vectors = sum(self.embeddings.take(rows, axis=0) for rows in texts.buckets)
        lengths = np.diff(texts.offsets)
        offsets = lengths_to_offsets(lengths + len(self.filters))
        sequence = np.full(offsets[-1] + len(self.filters) - 1, -1)
        sequence[ranges(offsets[:-1], lengths)] = texts.ids
        return np.pad(vectors, ((0, 1), (0, 0))), sequence, offsets

    def _convolve(self, vectors: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Apply each filter to every full window. Windows that start on padding produce zero."""
        n_windows = len(sequence) - len(self.filters) + 1
        embedded = vectors.take(sequence, axis=0)
        windows = np.hstack(
            [embedded[pos : pos + n_windows] for pos in range(len(self.filters))]
        )
        activations = np.hstack(self.filters) @ windows.T
        activations += self.filter_biases[:, None]
        activations[:, sequence[:n_windows] < 0] = 0
        return activations


def train_cnn(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Fit all layers with AdaGrad on the weighted log loss. If either class is missing, the score is constant."""
    rng = np.random.default_rng(settings.seed)
    positive_rate = (sample_weights @ labels + 0.25) / (sample_weights.sum() + 1)
    model = _init_model(settings, positive_rate, rng)
    if len(set(labels)) < 2:
        return replace(model, weights=np.zeros_like(model.weights))
    blocks = iter_text_blocks([pa.record_batch({"text": texts})])
    hashed = HashedTexts.joined(
        [HashedTexts.of(block["text"], settings.n_buckets) for block in blocks]
    )
    model.embeddings[:, 0] = _bucket_log_odds_ratios(
        hashed, labels, settings.n_buckets
    ) / len(hashed.buckets)

    # A positive initial accumulator damps updates for words that max pooling has selected only once or twice.
    accumulators = {
        name: np.full(values.shape, 0.1, np.float32)
        for name, values in vars(model).items()
    }
    sample_weights = sample_weights / sample_weights.mean()
    n_batches = math.ceil(len(labels) / _BATCH_TEXTS)
    for _ in range(max(settings.epochs, math.ceil(settings.min_steps / n_batches))):
        for batch in np.array_split(rng.permutation(len(labels)), n_batches):
            for name, (rows, grad) in model.gradients(
                hashed.take(batch), labels[batch], sample_weights[batch]
            ).items():
                accumulators[name][rows] += grad**2
                getattr(model, name)[rows] -= (
                    settings.learning_rate * grad / np.sqrt(accumulators[name][rows])
                )
    return model


def _init_model(
    settings: CnnSettings, share: float, rng: np.random.Generator
) -> TextCnn:
    """Initialize random filters biased towards the first dimension. Embedding rows unseen in training stay zero."""
    widths = np.repeat(settings.widths, settings.filters_per_width)
    filters = rng.normal(0, 0.3, (widths.max(), len(widths), settings.n_dimensions))
    filters[:, :, 0] = rng.uniform(0.5, 1.5, filters.shape[:2]) / widths
    filters[np.arange(widths.max())[:, None] >= widths] = 0
    return TextCnn(
        embeddings=np.zeros((settings.n_buckets, settings.n_dimensions), np.float32),
        filters=filters.astype(np.float32),
        filter_biases=np.tile(
            np.linspace(0.01, -1.5, settings.filters_per_width, dtype="f"),
            len(settings.widths),
        ),
        weights=(0.5 / widths**2).astype(np.float32),
        bias=np.array([math.log(share / (1 - share))], np.float32),
    )


def _bucket_log_odds_ratios(
    texts: HashedTexts, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return each bucket's log odds ratio of label 1 for texts that use it versus all texts, clipped at zero.

    Max pooling only propagates gradients to the words it selects. Initializing one dimension with these ratios makes
    it select predictive words immediately; random initialization would take many epochs to find them in long texts.
    """
    counts = np.zeros((2, n_buckets))
    for label, (start, end) in zip(labels, pairwise(texts.offsets)):
        counts[label, distinct(texts.buckets[:, texts.ids[start:end]].ravel())] += 1
    prior = counts[1].sum() / counts.sum() if counts.sum(axis=1).all() else 0.5
    # Use leave-one-out counts so that a text's label does not leak into its own features.
    positive_counts = np.maximum(counts[1] - 1, 0)
    odds = (positive_counts + _PRIOR_TEXTS * prior) / (
        counts[0] + _PRIOR_TEXTS * (1 - prior)
    )
    return np.maximum(np.log(odds * (1 - prior) / prior), 0)

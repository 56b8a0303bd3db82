"""Bootstrap confidence intervals for ROC-AUC using a single sort of the scores.

In a Poisson bootstrap (Hanley and MacGibbon 2006), each row gets an independent Poisson(1) weight in each
resample. Resampling therefore changes only the counts at each score, never the sort order, so all resamples
are aggregated in one pass over the sorted scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.numbers import safe_divide
from lendspark.functions.sql import literal, named_columns
from lendspark.operators.ranking import BY_RUN, order_scores
from lendspark.operators.sampling import DEFAULT_SEED

N_RESAMPLES = 200
CONFIDENCE = 0.95

# Each field has one element per resample, with the original sample first. The fields count positives (defaults),
# negatives, and concordant pairs (where the positive scores higher), with ties counting as 0.5.
_AUC_STATS_FIELDS = ("pos", "neg", "wins")
_AUC_STATS_SCHEMA = ", ".join(f"{name} array<double>" for name in _AUC_STATS_FIELDS)

_BLOCK_ROWS = 512
_QUANTILE_BITS = 13


def auc_intervals(
    predictions_df: DataFrame,
    keys: Sequence[str] = BY_RUN,
    n_resamples: int = N_RESAMPLES,
    seed: int = DEFAULT_SEED,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Compute the exact AUC per group, with its bootstrap standard error and percentile confidence interval.

    Only resamples containing both classes are used. Random draws depend only on the seed, group and score,
    not on storage layout or partitioning.
    """
    fields = {
        "pos": "pos",
        "neg": "neg",
        "stream": f"xxhash64({', '.join([literal(seed), *keys, 'score'])})",
    }
    stats_df = order_scores(predictions_df, keys).fold(
        fields,
        partial(_compute_auc_stats, n_resamples),
        _merge_auc_stats,
        _AUC_STATS_SCHEMA,
    )
    auc_df = stats_df.selectExpr(
        *keys, "posexplode(arrays_zip(pos, neg, wins)) AS (resample, tally)"
    ).select(
        *keys,
        "resample",
        *named_columns(
            n="tally.pos + tally.neg",
            auc=safe_divide("tally.wins", "tally.pos * tally.neg"),
        ),
    )
    resampled_auc = "IF(resample > 0, auc, NULL)"
    ci_bounds = f"percentile({resampled_auc}, {literal([(1 - confidence) / 2, (1 + confidence) / 2])})"
    return auc_df.groupBy(*keys).agg(
        *named_columns(
            n="bigint(min_by(n, resample))",
            roc_auc="min_by(auc, resample)",
            auc_se=f"stddev_samp({resampled_auc})",
            auc_low=f"{ci_bounds}[0]",
            auc_high=f"{ci_bounds}[1]",
        )
    )


def resample_counts(
    counts: np.ndarray, seeds: np.ndarray, n_resamples: int
) -> np.ndarray:
    """Return each count followed by `n_resamples` Poisson draws with that mean, using a per-row SplitMix64 stream."""
    samples = np.zeros((len(counts), 1 + n_resamples))
    samples[:, 0] = counts
    # Each random 64-bit word provides four draws.
    offsets = np.arange(1, 1 + math.ceil(n_resamples / 4), dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    for mean in np.unique(counts[counts > 0]):
        row_indices = np.flatnonzero(counts == mean)
        words = seeds[row_indices, None].view(np.uint64) + offsets
        words = (words ^ (words >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        words = (words ^ (words >> 27)) * np.uint64(0x94D049BB133111EB)
        quantile_indices = (words ^ (words >> 31)).view(np.uint16)[:, :n_resamples] >> (
            16 - _QUANTILE_BITS
        )
        samples[row_indices, 1:] = _poisson_quantiles(int(mean)).take(quantile_indices)
    return samples


def _poisson_quantiles(mean: int) -> np.ndarray:
    """Build a table of evenly spaced Poisson quantiles, so that each draw is a single lookup."""
    half_width = 6 * math.isqrt(mean) + 12
    values = np.arange(max(0, mean - half_width), mean + half_width, dtype=float)
    log_weights = np.cumsum(np.log(np.append(1.0, mean / values[1:])))
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return np.repeat(
        values,
        np.diff(
            np.rint(cumulative / cumulative[-1] * 2**_QUANTILE_BITS), prepend=0
        ).astype(int),
    )


def _compute_auc_stats(
    n_resamples: int, batches: Iterator[pa.RecordBatch]
) -> dict[str, list]:
    def compute_block_stats(block: pa.RecordBatch) -> np.ndarray:
        seeds = block["stream"].to_numpy()
        pos = resample_counts(block["pos"].to_numpy(), seeds, n_resamples)
        neg = resample_counts(block["neg"].to_numpy(), ~seeds, n_resamples)
        concordant_pairs = (
            np.einsum("ij,ij->j", pos, neg.cumsum(axis=0))
            - np.einsum("ij,ij->j", pos, neg) / 2
        )
        return np.array([pos.sum(axis=0), neg.sum(axis=0), concordant_pairs])

    blocks = (
        b.slice(start, _BLOCK_ROWS)
        for b in batches
        for start in range(0, b.num_rows, _BLOCK_ROWS)
    )
    return _accumulate_auc_stats(map(compute_block_stats, blocks))


def _merge_auc_stats(batches: Iterator[pa.RecordBatch]) -> dict[str, list]:
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name] for name in _AUC_STATS_FIELDS))
    )
    return _accumulate_auc_stats(
        np.array([field.values.to_numpy() for field in row]) for row in rows
    )


def _accumulate_auc_stats(partial_stats: Iterable[np.ndarray]) -> dict[str, list]:
    """Merge AUC statistics from ascending score ranges. Each positive outranks all negatives in earlier ranges."""

    def merge(acc: np.ndarray, stats: np.ndarray) -> np.ndarray:
        merged = acc + stats
        merged[2] += stats[0] * acc[1]
        return merged

    return {
        name: [values]
        for name, values in zip(
            _AUC_STATS_FIELDS, reduce(merge, partial_stats), strict=True
        )
    }

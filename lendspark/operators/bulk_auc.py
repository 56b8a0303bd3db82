"""Exact ROC-AUC for many models evaluated on the same rows.

A score table would shuffle and sort one row per loan and model. Instead, each task sorts its scores locally as
arrays, aggregates ties and splits them at shared boundaries, so only one chunk per task and score range is
shuffled. This is over ten times cheaper, which matters when evaluating dozens of models.

Variants of one model produce identical scores for many rows. Such a *family* of models shares its ranges and
chunks, and any score that a variant has in common with the family's first (base) model is shuffled only once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lendspark.functions.numbers import safe_divide
from lendspark.functions.sql import named_columns
from lendspark.operators.ordering import over
from lendspark.session import get_shuffle_partitions, get_max_task_rows

# Maps a partition's batches to (model number, labels, scores) tuples. May yield any number of tuples per model.
Scorer = Callable[
    [Iterable[pa.RecordBatch]], Iterator[tuple[int, np.ndarray, np.ndarray]]
]

# A score packed in an array is much smaller than a row, so a range can hold several tasks' worth of rows.
# The range limit applies across all models and bounds the sample size and the number of boundaries.
_TASKS_PER_RANGE = 4
_MAX_RANGES = 2**20
_SAMPLES_PER_RANGE = 16

_BUFFERED_SCORES = 2**22

# A chunk concatenates each model's distinct `scores` and their `counts`; `sizes` holds the length per model. For each
# base model score, `shared` flags the other models that have it with the same count and therefore omit it.
_CHUNK_SCHEMA = pa.schema(
    {
        "family": pa.int64(),
        "range_no": pa.int64(),
        "label": pa.int64(),
        "sizes": pa.list_(pa.int32()),
        "scores": pa.list_(pa.float64()),
        "counts": pa.list_(pa.int32()),
        "shared": pa.list_(pa.bool_()),
    }
)
_RANGE_COUNTS_SCHEMA = (
    "model_no bigint, range_no bigint, pos double, neg double, wins double"
)


def compute_auc_per_model(
    df: DataFrame, scorer: Scorer, n_models: int, max_rows: int, family_size: int = 1
) -> list[float | None]:
    """Return each model's AUC, or None if either class is absent. No model may score more than `max_rows` rows.

    Each group of `family_size` consecutive models forms a family. This affects only performance, not the result.
    """

    def count_pairs(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
        return _count_range_pairs(*(part.as_py() for part in key), chunks, family_size)

    boundaries = _sample_boundaries(df, scorer, n_models, max_rows, family_size)
    range_counts = (
        df.mapInArrow(
            partial(_build_sorted_chunks, scorer, boundaries, family_size),
            from_arrow_schema(_CHUNK_SCHEMA),
        )
        .repartition(get_shuffle_partitions(df.sparkSession), "family", "range_no")
        .groupBy("family", "range_no")
        .applyInArrow(count_pairs, _RANGE_COUNTS_SCHEMA)
    )
    cumulative = range_counts.select(
        "*",
        *named_columns(neg_below=f"sum(neg) {over(['model_no'], ['range_no'])} - neg"),
    )
    auc = named_columns(
        auc=safe_divide("sum(wins + pos * neg_below)", "sum(pos) * sum(neg)")
    )
    auc_by_model = dict(cumulative.groupBy("model_no").agg(*auc).collect())
    return [auc_by_model.get(model_no) for model_no in range(n_models)]


def _sample_boundaries(
    df: DataFrame, scorer: Scorer, n_models: int, max_rows: int, family_size: int
) -> dict[int, np.ndarray]:
    """Sample boundaries that split each family's scores into similarly sized ranges. They never affect the AUC.

    Each row yields `family_size` scores per family, so only 1 / `family_size` of the rows are scored.
    """
    n_families = math.ceil(n_models / family_size)
    target_ranges = math.ceil(
        max_rows * family_size / (_TASKS_PER_RANGE * get_max_task_rows(df.sparkSession))
    )
    n_ranges = min(target_ranges, _MAX_RANGES // n_families)
    if n_ranges <= 1:
        return {}

    def sample_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for model_no, _, scores in scorer(batches):
            sampled_scores = scores[
                rng.random(len(scores)) < _SAMPLES_PER_RANGE * n_ranges / max_rows
            ]
            if sampled_scores.size:
                family = np.full(sampled_scores.size, model_no // family_size, np.int32)
                yield pa.record_batch({"family": family, "score": sampled_scores})

    sample = (
        df.sample(1 / family_size, seed=0)
        .mapInArrow(sample_scores, "family int, score double")
        .toArrow()
    )
    families = sample["family"].to_numpy()
    scores = sample["score"].to_numpy()
    stride = slice(_SAMPLES_PER_RANGE, None, _SAMPLES_PER_RANGE)
    return {
        family: np.sort(scores[families == family])[stride]
        for family in range(n_families)
    }


def _build_sorted_chunks(
    scorer: Scorer,
    boundaries: Mapping[int, np.ndarray],
    family_size: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sorted chunks in batches, each about the size of one model's share of the buffer."""
    for buffer in _buffer_scores(scorer(batches)):
        # Defaults are usually the minority class, so flush them first to free memory for processing the other class.
        for label, family in sorted(
            {(label, model_no // family_size) for model_no, label in buffer},
            reverse=True,
        ):
            models = range(family * family_size, (family + 1) * family_size)
            score_counts = (
                _count_distinct_scores(buffer.pop((model_no, label), []))
                for model_no in models
            )
            edges = boundaries.get(family, [])
            chunks = (
                {"family": family, "label": label, **chunk}
                for chunk in _split_by_range(
                    *_deduplicate_shared_scores(score_counts), edges
                )
            )
            for chunk_batch in batched(chunks, len(edges) // family_size + 1):
                yield pa.RecordBatch.from_pylist(list(chunk_batch), _CHUNK_SCHEMA)


def _buffer_scores(
    scored: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> Iterator[dict[tuple[int, int], list]]:
    """Group scores by model and label, yielding them in buffers of bounded size."""
    buffer, size = defaultdict(list), 0
    for model_no, labels, scores in scored:
        for label in (0, 1):
            if (label_scores := scores[labels == label]).size:
                buffer[model_no, label].append(label_scores)
        size += len(scores)
        if size >= _BUFFERED_SCORES:
            yield buffer
            buffer, size = defaultdict(list), 0
    yield buffer


def _count_distinct_scores(
    score_arrays: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct scores in ascending order, with their counts."""
    scores, counts = np.unique(np.concatenate([[], *score_arrays]), return_counts=True)
    return scores, counts.astype(np.int32)


def _deduplicate_shared_scores(
    score_counts: Iterator[tuple[np.ndarray, np.ndarray]],
) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Remove from each variant the (score, count) pairs that it shares with the base model.

    Return each model's remaining scores and counts, and a mask of the shared pairs with one row per base model
    score and one column per other model.
    """
    base_scores, base_counts = next(score_counts)
    scores = [base_scores]
    counts = [base_counts]
    shared = []
    for model_scores, model_counts in score_counts:
        _, base_idx, model_idx = np.intersect1d(
            base_scores, model_scores, assume_unique=True, return_indices=True
        )
        counts_match = base_counts[base_idx] == model_counts[model_idx]
        is_shared = np.zeros(len(base_scores), bool)
        is_shared[base_idx[counts_match]] = True
        shared.append(is_shared)
        scores.append(np.delete(model_scores, model_idx[counts_match]))
        counts.append(np.delete(model_counts, model_idx[counts_match]))
    return scores, counts, np.array(shared, bool).T


def _split_by_range(
    scores: list[np.ndarray],
    counts: list[np.ndarray],
    shared: np.ndarray,
    boundaries: np.ndarray,
) -> Iterator[dict]:
    """Yield one chunk for each range that contains a score from any model in the family."""
    offsets = np.column_stack(
        [
            np.r_[0, np.searchsorted(values, boundaries, "right"), len(values)]
            for values in scores
        ]
    )
    sizes = np.diff(offsets, axis=0).astype(np.int32)
    for range_no in np.flatnonzero(sizes.any(axis=1)):
        slices = list(
            map(slice, offsets[range_no].tolist(), offsets[range_no + 1].tolist())
        )
        yield {
            "range_no": range_no,
            "sizes": sizes[range_no],
            "scores": np.concatenate(
                [values[range_slice] for values, range_slice in zip(scores, slices)]
            ),
            "counts": np.concatenate(
                [values[range_slice] for values, range_slice in zip(counts, slices)]
            ),
            "shared": shared[slices[0]].ravel(),
        }


def _count_range_pairs(
    family: int, range_no: int, chunks: pa.Table, family_size: int
) -> pa.Table:
    """Count each model's positives (defaults), negatives and concordant pairs within a score range.

    A pair is concordant if the positive scores higher than the negative. Ties count as half.
    """
    negatives, positives = (
        _merge(chunks.filter(chunks["label"].to_numpy() == label), family_size)
        for label in (0, 1)
    )
    range_counts = []
    for model_no, ((neg_scores, n_neg), (pos_scores, n_pos)) in enumerate(
        zip(negatives, positives), family * family_size
    ):
        cumulative_neg = np.append(0.0, n_neg.cumsum())
        neg_below = (
            sum(
                cumulative_neg[np.searchsorted(neg_scores, pos_scores, side)]
                for side in ("left", "right")
            )
            / 2
        )
        sums = {"pos": n_pos.sum(), "neg": n_neg.sum(), "wins": n_pos @ neg_below}
        range_counts.append({"model_no": model_no, "range_no": range_no, **sums})
    return pa.Table.from_pylist(range_counts)


def _merge(
    chunks: pa.Table, family_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge chunks and yield each model's scores in ascending order with their counts, restoring shared scores."""
    sizes, scores, counts, shared = (
        pc.list_flatten(chunks[name]).to_numpy()
        for name in ("sizes", "scores", "counts", "shared")
    )
    member_ids = np.repeat(np.arange(len(sizes), dtype=np.int32) % family_size, sizes)
    base_idx = np.flatnonzero(member_ids == 0)
    shared = shared.reshape(len(base_idx), family_size - 1)
    for member in range(family_size):
        idx = (
            np.append(
                base_idx[shared[:, member - 1]], np.flatnonzero(member_ids == member)
            )
            if member
            else base_idx
        )
        sorted_idx = idx[scores[idx].argsort(kind="stable")]
        yield scores[sorted_idx], counts[sorted_idx].astype(float)

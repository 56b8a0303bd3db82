"""Apriori search for minimal category combinations that define large, risky segments (Agrawal and Srikant 1994).

Adding a condition never increases the loan or default count, so a candidate is counted only if all its parent
segments meet the minimum counts and have not already qualified. The minimum support (`min_share`) bounds the number
of candidates regardless of portfolio size. Each level takes one pass, in which tasks count by intersecting bitmaps.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.sql import lookup, named_columns
from lendspark.operators.profiling import count_codes
from lendspark.runtime import cached, create_local_dataframe, spread

# A segment is a sorted tuple of condition IDs.
Segment = tuple[int, ...]

_SEGMENT_BATCH_SIZE = 512
_SCHEMA = "conditions string, n_conditions int, n_loans bigint, n_defaults bigint, default_rate double, lift double"


def find_risky_segments(
    loans: DataFrame, features: Sequence[str], min_share: float, min_lift: float
) -> DataFrame:
    """Return the minimal segments that meet the support and lift thresholds.

    A segment needs at least `min_share` of the loans, one default, and `min_lift` times the overall default rate.
    """
    if not (0 < min_share <= 1 and min_lift > 0):
        raise ValueError(
            "min_share must be above 0 and at most 1, and min_lift positive"
        )
    total_loans, total_defaults = loans.selectExpr(
        "count(*)", "count_if(is_default = 1)"
    ).first()
    min_loans = Fraction(str(min_share)) * total_loans
    min_rate = Fraction(str(min_lift)) * Fraction(total_defaults, max(total_loans, 1))
    min_defaults = max(min_rate * min_loans, 1)

    frequent_codes = count_codes(loans, features).filter(
        f"value IS NOT NULL AND n >= {math.ceil(min_loans)}"
    )
    conditions = sorted(
        ((row.feature, row.value) for row in frequent_codes.collect()),
        key=lambda c: (features.index(c[0]), c),
    )
    condition_ids = {
        f: {
            code: condition_id
            for condition_id, (feature, code) in enumerate(conditions)
            if feature == f
        }
        for f in features
    }
    encoding_exprs = {
        feature: f"int(coalesce({lookup(feature, code_to_id, -1)}, -1))"
        for feature, code_to_id in condition_ids.items()
        if code_to_id
    }

    results = []
    candidates = [(condition_id,) for condition_id in range(len(conditions))]
    with cached(
        spread(loans.select("is_default", *named_columns(**encoding_exprs)))
    ) as encoded:
        while candidates:
            frontier = []
            for segment, (n, n_defaults) in zip(
                candidates,
                _count_loans_and_defaults(encoded, conditions, candidates).tolist(),
            ):
                if n < min_loans or n_defaults < min_defaults:
                    continue
                if n_defaults < min_rate * n:
                    frontier.append(segment)
                    continue
                description = " & ".join(
                    "=".join(conditions[condition_id]) for condition_id in segment
                )
                rate = n_defaults / n
                results.append(
                    (
                        description,
                        len(segment),
                        n,
                        n_defaults,
                        rate,
                        rate / (total_defaults / total_loans),
                    )
                )
            candidates = list(_generate_candidates(frontier, conditions))
    return create_local_dataframe(loans.sparkSession, results, _SCHEMA)


def _generate_candidates(
    segments: list[Segment], conditions: list[tuple[str, str]]
) -> Iterator[Segment]:
    """Yield, in order, the candidates with one more condition whose parents are all in the sorted `segments`."""
    parents = set(segments)
    for prefix, siblings in groupby(segments, key=lambda segment: segment[:-1]):
        for first, second in combinations((segment[-1] for segment in siblings), 2):
            candidate = (*prefix, first, second)
            if conditions[first][0] != conditions[second][0] and parents.issuperset(
                combinations(candidate, len(prefix) + 1)
            ):
                yield candidate


def _count_loans_and_defaults(
    encoded: DataFrame, conditions: list[tuple[str, str]], segments: list[Segment]
) -> np.ndarray:
    """Count loans and defaults per segment. All segments must have the same number of conditions."""
    segment_matrix = np.array(segments)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, len(segment_matrix)), np.int64)
        for batch in batches:
            masks = [
                batch[feature].to_numpy() == condition_id
                for condition_id, (feature, _) in enumerate(conditions)
            ]
            bitmaps, [defaults] = _pack_bitmaps(masks), _pack_bitmaps(
                [batch["is_default"].to_numpy() == 1]
            )
            for start in range(0, len(segment_matrix), _SEGMENT_BATCH_SIZE):
                chunk = slice(start, start + _SEGMENT_BATCH_SIZE)
                matches = np.bitwise_and.reduce(bitmaps[segment_matrix[chunk].T])
                counts[:, chunk] += np.bitwise_count([matches, matches & defaults]).sum(
                    axis=2, dtype=np.int64
                )
        yield pa.record_batch(
            {
                "segment_no": np.arange(len(segment_matrix)),
                "n": counts[0],
                "n_defaults": counts[1],
            }
        )

    partial_counts = encoded.mapInArrow(
        count_partition, "segment_no bigint, n bigint, n_defaults bigint"
    )
    totals = (
        partial_counts.groupBy("segment_no")
        .sum("n", "n_defaults")
        .toArrow()
        .sort_by("segment_no")
    )
    return np.column_stack(totals.columns[1:])


def _pack_bitmaps(masks: list[np.ndarray]) -> np.ndarray:
    return np.packbits(np.pad(masks, ((0, 0), (0, -len(masks[0]) % 64))), axis=1).view(
        np.uint64
    )

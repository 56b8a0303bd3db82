"""Monte Carlo simulation of credit losses under a single-factor model (Vasicek 2002).

A loan defaults when `sqrt(correlation) * Z + sqrt(1 - correlation) * E` falls below the normal quantile of its PD.
All tasks share the same scenarios for the systematic factor Z, and the idiosyncratic shocks E are seeded by loan ID.
Losses can therefore be summed per scenario, and the result does not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.sql import columns, named_columns
from lendspark.operators.joins import join_null_safe
from lendspark.operators.seeding import create_keyed_generators
from lendspark.session import get_shuffle_partitions

LOSS_PERCENTILES = (50, 95, 99)

# Limits the standard errors of the estimated percentiles, in probability terms, to 0.0055, 0.0024 and 0.0011.
N_SCENARIOS = 8_192

_SCOPE_KEYS = ("scope_name", "branch_id")
_LOAN_BATCH_SIZE = 64
_BIT_MASKS = 1 << np.arange(8, dtype=np.uint8)
_BYTE_TO_BITS = np.float64(np.arange(256)[:, None] & _BIT_MASKS > 0)


def simulate_loss_quantiles(
    scored_df: DataFrame, correlation: float, seed: int, n_scenarios: int = N_SCENARIOS
) -> DataFrame:
    """Return the loan count, expected loss and simulated `LOSS_PERCENTILES` per branch and for the whole portfolio."""
    if not 0 <= correlation < 1:
        raise ValueError("the correlation must be at least 0 and below 1")
    loans_df = scored_df.select(
        "branch_id",
        "loan_id",
        "pd_default",
        *named_columns(amount="double(coalesce(credit_amount, 0))"),
    )

    def simulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total_losses = np.zeros(n_scenarios)
        branch_losses = chain(
            _simulate_branch_losses(batches, correlation, seed, n_scenarios), [None]
        )
        for index, ((branch_id, losses), next_branch) in enumerate(
            pairwise(branch_losses)
        ):
            total_losses += losses
            # Only the first and last branch of a range partition can have loans in other partitions.
            yield _build_loss_batch(
                "branch",
                branch_id,
                losses,
                is_whole=index > 0 and next_branch is not None,
            )
        yield _build_loss_batch("portfolio", None, total_losses, is_whole=False)

    def summarize_scope(
        scope: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        losses = sum(
            np.frombuffer(payload.as_buffer())
            for batch in chain([first_batch], batches)
            for payload in batch["losses"]
        )
        percentiles = (
            losses
            if first_batch["is_whole"][0].as_py()
            else _compute_loss_percentiles(losses)
        )
        loss_cols = {
            f"loss_{p}": [loss]
            for p, loss in zip(LOSS_PERCENTILES, percentiles, strict=True)
        }
        yield pa.record_batch(
            {
                **{
                    name: pa.repeat(value, 1) for name, value in zip(_SCOPE_KEYS, scope)
                },
                **loss_cols,
            }
        )

    n_partitions = get_shuffle_partitions(loans_df.sparkSession)
    # Range partitioning keeps a small branch in one partition and splits a large one across several.
    partitioned_df = loans_df.repartitionByRange(n_partitions, "branch_id", "loan_id")
    scope_schema = "scope_name string, branch_id bigint"
    partial_schema = f"{scope_schema}, is_whole boolean, losses binary"
    partial_df = partitioned_df.sortWithinPartitions("branch_id").mapInArrow(
        simulate_partition, partial_schema
    )
    loss_fields = "".join(f", loss_{p} double" for p in LOSS_PERCENTILES)
    # Each scope needs one UDF call regardless of its size, so these partitions must not be coalesced by size.
    simulated_df = (
        partial_df.repartition(n_partitions, *_SCOPE_KEYS)
        .groupBy(*_SCOPE_KEYS)
        .applyInArrow(summarize_scope, scope_schema + loss_fields)
    )

    # Sum as decimals so the result does not depend on summation order.
    branch_aggs = named_columns(
        n_loans="count(*)",
        expected_loss="sum(CAST(pd_default * amount AS DECIMAL(28, 16)))",
    )
    branches_df = loans_df.groupBy(
        *named_columns(scope_name="'branch'"), "branch_id"
    ).agg(*branch_aggs)
    total_aggs = named_columns(
        n_loans="coalesce(sum(n_loans), 0)", expected_loss="sum(expected_loss)"
    )
    scopes_df = branches_df.union(
        branches_df.agg(
            *named_columns(scope_name="'portfolio'", branch_id="bigint(NULL)"),
            *total_aggs,
        )
    )
    scopes_df = scopes_df.withColumns(
        columns({"expected_loss": "double(expected_loss)"})
    )
    result_df = join_null_safe(scopes_df, simulated_df, _SCOPE_KEYS, "left")
    return result_df.fillna(0.0, result_df.columns[3:])


def _simulate_branch_losses(
    batches: Iterator[pa.RecordBatch], correlation: float, seed: int, n_scenarios: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each branch ID with its per-scenario losses. The input must be sorted by branch."""

    def attach_generators(batch: pa.RecordBatch) -> Iterator[tuple]:
        loan_ids, pds, amounts = (
            batch[name].to_numpy() for name in ("loan_id", "pd_default", "amount")
        )
        return zip(
            batch["branch_id"].to_pylist(),
            pds.tolist(),
            amounts.tolist(),
            create_keyed_generators(seed, loan_ids),
        )

    systematic_factor = np.array(
        [_normal_quantile((index + 0.5) / n_scenarios) for index in range(n_scenarios)]
    )
    systematic_shift = (
        math.sqrt(correlation / (1 - correlation)) * systematic_factor
    ).astype(np.float32)
    draw_buffer = np.empty((_LOAN_BATCH_SIZE, n_scenarios), np.float32)
    for branch_id, branch_loans in groupby(
        chain.from_iterable(map(attach_generators, batches)), key=itemgetter(0)
    ):
        losses = np.zeros(n_scenarios)
        for loan_batch in batched(branch_loans, _LOAN_BATCH_SIZE):
            _, pds, amounts, generators = zip(*loan_batch)
            latent_values = draw_buffer[: len(loan_batch)]
            for generator, row in zip(generators, latent_values):
                generator.standard_normal(dtype=np.float32, out=row)
            latent_values += systematic_shift
            thresholds = np.float32(
                [_normal_quantile(pd) / math.sqrt(1 - correlation) for pd in pds]
            )
            losses += _sum_defaulted_amounts(
                amounts, latent_values < thresholds[:, None]
            )
        yield branch_id, losses


def _sum_defaulted_amounts(
    amounts: Sequence[float], defaults: np.ndarray
) -> np.ndarray:
    """Compute `amounts @ defaults` by packing eight loans' default flags into a byte that indexes a loss lookup table."""
    losses = np.zeros(defaults.shape[1])
    for start in range(0, len(amounts), 8):
        chunk = amounts[start : start + 8]
        packed_flags = np.einsum(
            "i,ij->j",
            _BIT_MASKS[: len(chunk)],
            defaults[start : start + 8].view(np.uint8),
        )
        losses += (_BYTE_TO_BITS[:, : len(chunk)] @ chunk).take(
            packed_flags, mode="wrap"
        )
    return losses


def _normal_quantile(probability: float) -> float:
    return (
        NormalDist().inv_cdf(probability)
        if 0 < probability < 1
        else math.copysign(math.inf, probability - 0.5)
    )


def _compute_loss_percentiles(losses: np.ndarray) -> np.ndarray:
    return np.percentile(losses, LOSS_PERCENTILES, method="inverted_cdf")


def _build_loss_batch(
    scope_name: str, branch_id: int | None, losses: np.ndarray, is_whole: bool
) -> pa.RecordBatch:
    """Serialize one partition's result for a scope: percentiles if the scope is complete, otherwise per-scenario losses."""
    scope = {"scope_name": [scope_name], "branch_id": pa.array([branch_id], pa.int64())}
    payload = _compute_loss_percentiles(losses) if is_whole else losses
    return pa.record_batch(
        {**scope, "is_whole": [is_whole], "losses": [payload.tobytes()]}
    )

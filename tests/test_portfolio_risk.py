"""Tests for segment search (against brute force), losses (against the exact distribution) and model promotion."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pytest
from pytest import approx

from lendspark.operators.losses import N_SCENARIOS, simulate_loss_quantiles
from lendspark.operators.promotion import rank_models
from lendspark.operators.scoring import with_pd
from lendspark.operators.seeding import create_keyed_generators
from lendspark.operators.segment_search import find_risky_segments
from lendspark.plans import governance, ingestion, inputs, portfolio
from lendspark.runtime import create_local_dataframe
from lendspark.schema import LOAN_FEATURES
from lendspark.sources import models
from tests import brute_force as brute
from tests.lender import write_tables
from tests.support import assert_same_rows, read_records, settings

SCORED_LOANS_SCHEMA = (
    "branch_id bigint, loan_id bigint, pd_default double, credit_amount int"
)


def test_risky_segments_match_brute_force_minimal_segments(spark, data_dir):
    features = LOAN_FEATURES.categorical[:7]
    loans = read_records(data_dir, "loan_book")
    n, n_defaults = Counter(), Counter()
    for loan in loans:
        conditions = [
            f"{feature}={loan[feature]}"
            for feature in features
            if loan[feature] is not None
        ]
        segments = [
            segment
            for size in range(len(conditions) + 1)
            for segment in combinations(conditions, size)
        ]
        n.update(segments)
        n_defaults.update(segments if loan["target_raw"] == 2 else [])
    lifts = {
        s: Fraction(n_defaults[s], n[s]) / Fraction(n_defaults[()], n[()])
        for s in n
        if 100 * n[s] >= n[()]
    }
    qualifying = {segment for segment, lift in lifts.items() if lift >= Fraction(8, 5)}
    minimal = [
        s for s in qualifying if not any(set(other) < set(s) for other in qualifying)
    ]

    assert max(map(len, minimal)) >= 3
    expected = [
        (
            " & ".join(s),
            len(s),
            n[s],
            n_defaults[s],
            n_defaults[s] / n[s],
            float(lifts[s]),
        )
        for s in minimal
    ]
    assert_same_rows(
        find_risky_segments(inputs.load_loans(spark, data_dir), features, 0.01, 1.6),
        expected,
    )


@pytest.mark.parametrize(
    "n_loans, found", [(0, []), (100, [("job=", 1, 1, 1, 1.0, 2.0)]), (102, [])]
)
def test_segment_thresholds_are_inclusive(spark, tmp_path, n_loans, found):
    loans = [
        {"loan_id": n, "job": None if n else "", "target_raw": 2 - n % 2}
        for n in range(n_loans)
    ]
    assert_same_rows(
        portfolio.discover_risky_segments(
            spark, write_tables(tmp_path, {"loan_book": loans})
        ),
        found,
    )


def test_loss_quantiles_match_exact_distribution_regardless_of_partitioning(spark):
    rng, normal = random.Random(1), NormalDist()
    branches = [1] * 300 + [2] * 12 + [3] * 2 + [None]
    loans = [
        (branch, n - 5, rng.uniform(0.01, 0.6), rng.randint(1, 9))
        for n, branch in enumerate(branches)
    ]
    deterministic_loans = [
        (4, 1_000, 1.0, 7),
        (4, 1_001, 0.0, 5),
        (4, 1_002, 0.5, None),
    ]
    schema = "branch_id bigint, loan_id bigint, pd_default double, credit_amount int"
    loans_df = create_local_dataframe(spark, loans + deterministic_loans, schema)
    rows = simulate_loss_quantiles(loans_df, correlation=0.1, seed=42).collect()
    assert_same_rows(
        simulate_loss_quantiles(loans_df.repartition(3), correlation=0.1, seed=42),
        rows,
        tol=0,
    )
    assert ("branch", 4, 3, 7.0, 7.0, 7.0, 7.0) in rows and len(rows) == 6

    factors, weights = np.polynomial.hermite_e.hermegauss(120)
    for row in (row for row in rows if row.branch_id != 4):
        scope_loans = [
            loan
            for loan in loans
            if row.scope_name == "portfolio" or loan[0] == row.branch_id
        ]
        deterministic_loss = 7 * (row.scope_name == "portfolio")
        conditional_pmf = np.zeros(
            (
                len(factors),
                sum(loan[3] for loan in scope_loans) + deterministic_loss + 1,
            )
        )
        conditional_pmf[:, deterministic_loss] = 1
        for _, _, pd, amount in scope_loans:
            pds = np.array(
                [
                    [normal.cdf((normal.inv_cdf(pd) - 0.1**0.5 * z) / 0.9**0.5)]
                    for z in factors
                ]
            )
            conditional_pmf = (1 - pds) * conditional_pmf + pds * np.roll(
                conditional_pmf, amount, axis=1
            )
        exact_pmf = weights @ conditional_pmf / weights.sum()
        assert row.expected_loss == approx(exact_pmf @ np.arange(len(exact_pmf)))
        for loss, level, tol in zip(row[-3:], (0.5, 0.95, 0.99), (0.02, 0.01, 0.004)):
            assert (
                exact_pmf[: int(loss)].sum() <= level + tol
                and exact_pmf[: int(loss) + 1].sum() >= level - tol
            )


@pytest.mark.parametrize("seed", [0, 42, -1, 2**32 - 1, 2**32, 2**64 + 7])
def test_keyed_generators_match_individually_seeded_generators(seed):
    keys = [0, 1, 1, -1, 2**32 - 1, 2**32, 5_000_000_002, 2**63 - 1, -(2**63)]
    states = [
        generator.bit_generator.state
        for generator in create_keyed_generators(seed, np.array(keys))
    ]
    assert states == [
        np.random.default_rng([seed % 2**64, key % 2**64]).bit_generator.state
        for key in keys
    ]


@pytest.mark.parametrize("n_tasks", ["1", "7"])
def test_loss_quantiles_match_per_loan_simulation(spark, n_tasks):
    rng, normal = random.Random(2), NormalDist()
    branches = (
        [None] * 3
        + [15] * 150
        + [branch for branch in range(30) for _ in range(1 + branch % 18)]
    )
    loans = [
        (branch, n % 400 - 5, rng.random(), rng.randint(-9, 2**31 - 1))
        for n, branch in enumerate(branches)
    ]
    systematic_shock = np.float32(
        [normal.inv_cdf((n + 0.5) / N_SCENARIOS) / 3 for n in range(N_SCENARIOS)]
    )
    counts = Counter()
    means = Counter()
    losses = Counter()
    for branch, loan_id, pd, amount in loans:
        idiosyncratic_shock = np.random.default_rng(
            [42, loan_id % 2**64]
        ).standard_normal(N_SCENARIOS, np.float32)
        for scope in (("branch", branch), ("portfolio", None)):
            counts[scope] += 1
            means[scope] += pd * amount
            losses[scope] += float(amount) * (
                idiosyncratic_shock + systematic_shock < normal.inv_cdf(pd) / 0.9**0.5
            )

    ranks = [-(-N_SCENARIOS * percent // 100) - 1 for percent in (50, 95, 99)]
    expected = [
        (*scope, counts[scope], means[scope], *np.sort(losses[scope])[ranks].tolist())
        for scope in counts
    ]
    conf = {
        "spark.sql.shuffle.partitions": n_tasks,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }
    with settings(spark, conf):
        assert_same_rows(
            simulate_loss_quantiles(
                create_local_dataframe(spark, loans, SCORED_LOANS_SCHEMA), 0.1, 42
            ),
            expected,
            tol=1e-13,
        )


def test_single_partition_branch_does_not_shuffle_scenarios(spark):
    def get_shuffle_bytes(plan) -> int:
        node_bytes = (
            plan.metrics().apply("dataSize").value()
            if plan.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            get_shuffle_bytes(plan.children().apply(n))
            for n in range(plan.children().size())
        )

    loans = [(n, n, 0.2, 100) for n in range(500)]
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = simulate_loss_quantiles(
            create_local_dataframe(spark, loans, SCORED_LOANS_SCHEMA), 0.1, 42
        )
        assert len(result.collect()) == len(loans) + 1
    assert (
        0
        < get_shuffle_bytes(result._jdf.queryExecution().executedPlan())
        < len(loans) * N_SCENARIOS * 8 / 10
    )


def test_empty_portfolio_has_zero_loss(spark):
    result = simulate_loss_quantiles(
        create_local_dataframe(spark, [], SCORED_LOANS_SCHEMA), 0.1, 42
    )
    assert_same_rows(result, [("portfolio", None, 0, 0.0, 0.0, 0.0, 0.0)])


def test_loss_job_covers_all_branches_and_portfolio(spark, odd_dir):
    counts = Counter(loan["branch_id"] for loan in read_records(odd_dir, "loan_book"))
    scopes_df = portfolio.portfolio_loss_quantiles(spark, odd_dir).select(
        "scope_name", "branch_id", "n_loans"
    )
    assert_same_rows(
        scopes_df,
        [
            ("portfolio", None, counts.total()),
            *(("branch", *entry) for entry in counts.items()),
        ],
    )


def test_best_model_on_current_outcomes_is_released_atomically(
    spark, data_dir, tmp_path, monkeypatch
):
    rows = governance.promote_best_model(spark, data_dir, str(tmp_path)).collect()

    saved_models = models.load_models(spark, data_dir)
    loans_df = inputs.load_loans(spark, data_dir)
    y = np.array(
        [
            row.is_default
            for row in sorted(
                ingestion.merge_outcome_reports(spark, data_dir).collect()
            )
        ]
    )
    assert [row.model_name for row in rows] == list(saved_models)
    for row in rows:
        pd = np.array(
            [
                loan.pd_default
                for loan in with_pd(loans_df, saved_models[row.model_name])
                .orderBy("loan_id")
                .collect()
            ]
        )
        assert row[1:6] == approx(
            (len(y), y.sum(), *list(brute.headline_metrics(y, pd).values())[2:])
        )
    [promoted_row] = [row for row in rows if row.is_promoted]
    assert promoted_row.roc_auc == max(row.roc_auc for row in rows)

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    other_model = next(
        model for name, model in saved_models.items() if name != promoted_row.model_name
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(models, "write_coefficients", raise_interrupt)
        models.release_model(other_model, spark.range(1), str(tmp_path))
    assert (
        models.load_model(spark, str(tmp_path)) == saved_models[promoted_row.model_name]
    )
    models.release_model(other_model, spark.range(1), str(tmp_path))
    assert models.load_model(spark, str(tmp_path)) == other_model


@pytest.mark.parametrize("kept", ["TRUE", "is_default = 0", "FALSE"])
def test_champion_is_retained_on_tie_or_missing_class(spark, odd_dir, kept):
    model = models.load_model(spark, odd_dir)
    ranked_df = rank_models(
        inputs.load_loans(spark, odd_dir).filter(kept),
        {"a": model, "champion": model},
        "champion",
    )
    assert_same_rows(
        ranked_df.select("model_name", "is_promoted"),
        [("a", False), ("champion", True)],
    )

"""Test bulk AUC computation, where scores shared between models are shuffled only once."""

import numpy as np
import pytest

from lendspark.operators.audit import ablate_features
from lendspark.operators.bulk_auc import compute_auc_per_model
from lendspark.plans import inputs
from lendspark.runtime import create_local_dataframe
from lendspark.session import TASK_ROWS
from lendspark.sources.models import load_model
from tests.brute_force import auc
from tests.support import assert_same_rows, settings


def make_score_variants(x: np.ndarray) -> list[np.ndarray]:
    """Return baseline scores followed by variants that leave all, some or none of them unchanged.

    Covers non-finite scores and changed scores that tie with other baseline scores.
    """
    with_non_finite = np.where(x % 7 == 0, np.nan, np.where(x % 11 == 0, np.inf, x))
    return [
        with_non_finite,
        x,
        np.where(x % 2 == 0, x, x + 1),
        np.zeros(len(x)),
        -x - 0.5,
        with_non_finite,
    ]


@pytest.mark.parametrize("family_size", [1, 4, 7])
def test_auc_is_independent_of_family_size(spark, either_size, family_size):
    rng = np.random.default_rng(0)
    x = np.where(rng.random(600) < 0.2, 50.0, rng.integers(0, 300, 600))
    y = (rng.random(600) < x / 300).astype(int)
    scores = np.column_stack(make_score_variants(x))
    df = create_local_dataframe(
        spark, zip(y.tolist(), scores.tolist()), "label int, scores array<double>"
    ).repartition(3)

    def score_batches(batches):
        for batch in batches:
            for model_no, model_scores in zip(
                [0, 1, 2, 3, 5, 6], np.array(batch["scores"].to_pylist()).T
            ):
                yield model_no, batch["label"].to_numpy(), model_scores

    expected = [auc(y, model_scores) for model_scores in scores.T]
    assert compute_auc_per_model(
        df, score_batches, 7, 600, family_size
    ) == pytest.approx([*expected[:4], None, *expected[4:]])


def test_family_range_bounds_are_computed_without_scoring_all_rows_twice(spark):
    df = spark.range(20_000).selectExpr(
        "int(id % 3 = 0) AS label", "double(id) AS score"
    )
    n_scored = spark.sparkContext.accumulator(0)

    def score_batches(batches):
        for batch in batches:
            n_scored.add(batch.num_rows)
            for model_no in range(10):
                yield model_no, batch["label"].to_numpy(), batch["score"].to_numpy()

    with settings(spark, {TASK_ROWS: "5000"}):
        actual = compute_auc_per_model(df, score_batches, 10, 20_000, family_size=10)
    assert actual == pytest.approx(
        [auc(np.arange(20_000) % 3 == 0, np.arange(20_000))] * 10
    )
    assert 20_000 < n_scored.value < 24_000


def test_ablation_does_not_reshuffle_unchanged_scores(spark, small_dir, monkeypatch):
    loans_df = inputs.load_loans(spark, small_dir)
    model = load_model(spark, small_dir)
    original_repartition = type(loans_df).repartition
    shuffled_dfs = []

    def spy_repartition(df, *args):
        shuffled_dfs.append(df)
        return original_repartition(df, *args)

    monkeypatch.setattr(type(loans_df), "repartition", spy_repartition)
    n_variants = 1 + ablate_features(loans_df, model).count()
    [shuffled_df] = shuffled_dfs
    assert (
        shuffled_df.toArrow()["scores"].nbytes < 0.7 * 8 * n_variants * loans_df.count()
    )


def test_ablation_handles_duplicate_single_class_and_empty_input(spark, small_dir):
    loans_df = inputs.load_loans(spark, small_dir)
    model = load_model(spark, small_dir)
    expected_doubled = [
        (*row[:-1], 2 * row.n_decisions_changed)
        for row in ablate_features(loans_df, model).collect()
    ]
    assert_same_rows(
        ablate_features(loans_df.union(loans_df).coalesce(1), model), expected_doubled
    )
    single_class_df = ablate_features(loans_df.filter("is_default = 0"), model)
    assert_same_rows(
        single_class_df.select("base_auc", "ablated_auc"), [(None, None)] * 20
    )
    assert_same_rows(ablate_features(loans_df.limit(0), model), [])

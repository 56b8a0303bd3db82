"""Train class-balanced logistic regression models of loan default on one or more training sets of a table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from lendspark.errors import FitError
from lendspark.learning.encoding import Encoding
from lendspark.learning.newton import NewtonFit
from lendspark.learning.packing import cohort_sizes, repartition_blocks, pack
from lendspark.learning.passes import TrainingSet, run_fits
from lendspark.model import Design, Penalty, RiskModel
from lendspark.operators.preprocessing import (
    compute_balanced_class_weights,
    fit_designs,
)
from lendspark.runtime import cached, is_underpartitioned
from lendspark.schema import LOAN_FEATURES, FeatureSpec
from lendspark.session import get_default_parallelism

# The C values for hyperparameter search, and the penalty it selected for routine retraining.
C_VALUES = (0.05, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0)
SELECTED_PENALTY = Penalty(c_value=0.05, l1_ratio=0.0)


class FitRequest(NamedTuple):
    """A request to fit a model on a training set. A warm start saves passes and reaches the same minimum."""

    set_no: int
    penalty: Penalty
    start: RiskModel | None = None


@dataclass(frozen=True)
class Fit:
    """A fitted model with its objective value and the row and default counts of its training set."""

    model: RiskModel
    objective: float
    n_rows: int
    n_defaults: int

    def coefs(self) -> list[tuple[str, float]]:
        """Return (name, coefficient) pairs for the intercept and all terms."""
        return [("intercept", self.model.intercept), *self.model.named_coefs()]


@dataclass(frozen=True)
class Trainer:
    """Fits models to training sets of encoded rows, which are cached as packed blocks. See `trainer_for`."""

    encoding: Encoding
    packed: DataFrame
    cohort_sizes: Sequence[Row]
    training_sets: Sequence[Collection[int]]
    designs: Sequence[Design]

    def class_sizes(
        self, cohorts: Collection[int], measure: str = "class_rows"
    ) -> Counter:
        """Sum `class_rows` or `class_weights` per label over the given cohorts."""
        sizes = (
            Counter(dict(enumerate(row[measure])))
            for row in self.cohort_sizes
            if row.cohort in cohorts
        )
        return sum(sizes, Counter())

    def fit(self, requests: Sequence[FitRequest]) -> list[Fit]:
        """Fit all requested models in shared data passes, each with its training set's design and class weights."""
        solvers, training_sets = [], {}
        for set_index, penalty, start in requests:
            class_weights, total_weight = self._weighting(set_index)
            initial_coefs = (
                self.encoding.to_vector(start)
                if start
                else np.zeros(self.encoding.width)
            )
            solvers.append(NewtonFit(penalty, total_weight, initial_coefs))
            if set_index not in training_sets:
                layout = self.encoding.layout(self.designs[set_index])
                training_sets[set_index] = TrainingSet(
                    self.training_sets[set_index], layout, class_weights, []
                )
            training_sets[set_index].fits.append(solvers[-1])
        run_fits(self.packed, list(training_sets.values()))

        fits = []
        for (set_index, penalty, _), solver in zip(requests, solvers, strict=True):
            sizes = self.class_sizes(self.training_sets[set_index])
            model = self.encoding.to_model(
                self.designs[set_index], solver.coefs, penalty
            )
            fits.append(Fit(model, solver.objective, sizes.total(), sizes[1]))
        return fits

    def _weighting(self, set_index: int) -> tuple[list[float], float]:
        """Return the class weights (non-default, default) and the total sample weight."""
        sizes = self.class_sizes(self.training_sets[set_index], "class_weights")
        if not (sizes[0] and sizes[1]):
            raise FitError("the training rows must hold both defaults and good loans")
        weights = compute_balanced_class_weights(sizes)
        return [weights[0], weights[1]], sizes.total()


@contextmanager
def trainer_for(
    rows: DataFrame,
    training_sets: Sequence[Collection[int]],
    spec: FeatureSpec = LOAN_FEATURES,
    designs: Sequence[Design] | None = None,
) -> Iterator[Trainer]:
    """Yield a `Trainer` for rows with the features, `is_default`, an integer `cohort` and an optional `weight`.

    Each training set is a collection of low-cardinality cohorts, such as folds or years. Unless `designs` are
    given, each set's design is fitted on that set's rows only.
    """
    designs = designs or fit_designs(rows, training_sets, spec)
    encoding = Encoding(designs)
    passthrough_cols = [
        name for name in ("cohort", "is_default", "weight") if name in rows.columns
    ]
    with trainer_for_encoded(
        encoding.encode(rows, passthrough_cols), encoding, training_sets, designs
    ) as trainer:
        yield trainer


@contextmanager
def trainer_for_encoded(
    encoded: DataFrame,
    encoding: Encoding,
    training_sets: Sequence[Collection[int]],
    designs: Sequence[Design],
) -> Iterator[Trainer]:
    """Like `trainer_for`, for rows whose features are already encoded."""
    with ExitStack() as stack:
        packed_df = stack.enter_context(cached(pack(encoded)))
        sizes = cohort_sizes(packed_df)
        if is_underpartitioned(packed_df):
            packed_df = stack.enter_context(
                cached(
                    repartition_blocks(
                        packed_df, get_default_parallelism(encoded.sparkSession)
                    )
                )
            )
        yield Trainer(encoding, packed_df, sizes, training_sets, designs)


def fit_models(
    rows: DataFrame,
    penalties: Sequence[Penalty],
    spec: FeatureSpec = LOAN_FEATURES,
    design: Design | None = None,
    start: RiskModel | None = None,
) -> list[Fit]:
    """Fit one model per penalty on all rows. If `design` is omitted, it is fitted on the same rows."""
    with trainer_for(
        rows.selectExpr("*", "0 AS cohort"), [[0]], spec, [design] if design else None
    ) as trainer:
        return trainer.fit([FitRequest(0, penalty, start) for penalty in penalties])


def fit_model(
    rows: DataFrame,
    penalty: Penalty = SELECTED_PENALTY,
    spec: FeatureSpec = LOAN_FEATURES,
    design: Design | None = None,
    start: RiskModel | None = None,
) -> Fit:
    """Fit a model with a single penalty. See `fit_models`."""
    [fit] = fit_models(rows, [penalty], spec, design, start)
    return fit

"""Challenger model: an additive model with nonlinear effects and pairwise interactions (Lou et al. 2013).

It extends the full linear design, which has a term for every category code. Each numeric feature gets a coefficient
per quantile bin in addition to its linear term, and the feature pairs with the strongest interactions get one per
combination of levels. The result is still a scorecard, so every effect is interpretable. Training is deterministic
and independent of storage layout.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.sql import count_below, lookup, named_columns
from lendspark.learning.training import SELECTED_PENALTY, fit_model
from lendspark.model import MAX_TERMS, Design, Penalty, RiskModel, Term
from lendspark.operators.preprocessing import fit_design
from lendspark.operators.profiling import count_codes, compute_quantile_edges
from lendspark.operators.projections import (
    select_with_optimizer_barrier,
    nullify_non_finite,
)
from lendspark.runtime import collect_bounded, run_concurrently, spread
from lendspark.schema import LOAN_FEATURES, FeatureSpec

MAX_INTERACTIONS = 6

# A main effect (one feature) or an interaction (two), with one coefficient per cell, i.e. combination of levels.
Effect = tuple[str, ...]

_N_BINS = 8
_N_BANDS = 16
_MAX_LEVELS = _N_BANDS + 2


@dataclass(frozen=True)
class FeatureDiscretizer:
    """SQL expressions that discretize each feature into a small number of integer levels.

    Numeric levels are the quantile bins and "missing". Categorical levels, used only in interactions, are
    "unseen", bins of codes with similar default rates, and "missing".
    """

    spec: FeatureSpec
    numbering: Mapping[str, str]

    @classmethod
    def learn(cls, loans_df: DataFrame, spec: FeatureSpec) -> FeatureDiscretizer:
        edges, bins = run_concurrently(
            loans_df.sparkSession,
            lambda: compute_quantile_edges(loans_df, spec.numeric, _N_BINS),
            lambda: _bin_categories_by_default_rate(loans_df, spec.categorical),
        )
        numeric_exprs = {
            f: f"IF({f} IS NULL, {_N_BINS}, {count_below(edges.get(f, []), f)})"
            for f in spec.numeric
        }
        categorical_exprs = {
            f: f"int(coalesce({lookup(f, bins[f], 0)}, {_N_BANDS + 1}))"
            for f in spec.categorical
        }
        return cls(spec, numeric_exprs | categorical_exprs)

    def select(self, rows: DataFrame, keep: Sequence[str], **derived: str) -> DataFrame:
        """Select the `keep` columns and the `derived` SQL expressions, which may use `cell` and `coarse`."""
        level_exprs = {
            self.cell((feature,)): expr for feature, expr in self.numbering.items()
        }
        binned_df = select_with_optimizer_barrier(
            nullify_non_finite(rows, self.spec.numeric), *keep, **level_exprs
        )
        return select_with_optimizer_barrier(binned_df, *keep, **derived)

    def cell(self, effect: Effect) -> str:
        if len(effect) == 1:
            return f"{effect[0]}_level"
        return f"{_MAX_LEVELS} * {self.coarse(effect[0])} + {self.coarse(effect[1])}"

    def coarse(self, feature: str) -> str:
        """Return the level expression used in interactions, where adjacent numeric bins are merged in pairs."""
        return (
            f"shiftright({feature}_level, 1)"
            if feature in self.spec.numeric
            else f"{feature}_level"
        )


@dataclass(frozen=True)
class Challenger:
    """A scorecard that encodes each effect's cell as an additional categorical feature."""

    levels: FeatureDiscretizer
    effects: Sequence[Effect]
    model: RiskModel

    def score(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Score `rows`, returning the `keep` columns and `pd_default`."""
        return _select_model_inputs(rows, self.levels, self.effects, keep).select(
            *keep, *named_columns(pd_default=self.model.pd())
        )


def fit_challenger(
    loans_df: DataFrame,
    spec: FeatureSpec = LOAN_FEATURES,
    penalty: Penalty = SELECTED_PENALTY,
    max_interactions: int = MAX_INTERACTIONS,
) -> Challenger:
    """Fit the discretizer, select interactions and train the model using only `loans_df`."""
    linear_design, discretizer = run_concurrently(
        loans_df.sparkSession,
        lambda: fit_design(loans_df, spec),
        lambda: FeatureDiscretizer.learn(loans_df, spec),
    )
    tables = _build_contingency_tables(loans_df, discretizer)
    aic_gains = {
        effect: interaction_aic_gain(table)
        for effect, table in tables.items()
        if len(effect) == 2
    }
    interactions = sorted(
        (pair for pair in aic_gains if aic_gains[pair] > 0),
        key=aic_gains.get,
        reverse=True,
    )
    effects = [(feature,) for feature in spec.numeric] + interactions[:max_interactions]

    design = _extend_design(
        linear_design, {effect: tables[effect][:, 0] for effect in effects}
    )
    fit_result = fit_model(
        _select_model_inputs(loans_df, discretizer, effects, ["is_default"]),
        penalty,
        design=design,
    )
    return Challenger(discretizer, effects, _round_model(fit_result.model))


def interaction_aic_gain(table: np.ndarray) -> float:
    """Return the AIC improvement of a saturated model over an additive one on a feature pair's contingency table.

    The additive model is a weighted least-squares fit to the cells' log-odds (Woolf 1955).
    """
    cells, n, n_defaults = table.T
    pos, neg = n_defaults + 0.5, n - n_defaults + 0.5
    sqrt_weights = np.sqrt(pos * neg / (pos + neg))
    additive_design = np.hstack(
        [level[:, None] == np.unique(level) for level in divmod(cells, _MAX_LEVELS)]
    )
    weighted_x = additive_design * sqrt_weights[:, None]
    weighted_y = np.log(pos / neg) * sqrt_weights
    coefs, _, rank, _ = np.linalg.lstsq(weighted_x, weighted_y)
    return float(
        np.sum((weighted_y - weighted_x @ coefs) ** 2) - 2 * max(len(cells) - rank, 1)
    )


def _bin_categories_by_default_rate(
    loans_df: DataFrame, features: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Map each category code to a 1-based bin, ordered by default rate.

    Each code gets its own bin if there are enough bins. Otherwise, bins have roughly equal row counts.
    """
    counts_df = count_codes(loans_df, features, n_defaults="sum(is_default)").filter(
        "value IS NOT NULL"
    )
    count_rows = collect_bounded(counts_df, MAX_TERMS, "codes to make model terms of")
    sorted_rows = sorted(
        count_rows, key=lambda row: ((row.n_defaults + 1) / (row.n + 2), row.value)
    )
    bins = {}
    for feature in features:
        feature_rows = [row for row in sorted_rows if row.feature == feature]
        weights = np.array(
            [row.n if len(feature_rows) > _N_BANDS else 1 for row in feature_rows]
        )
        midpoints = (np.cumsum(weights) - weights / 2) / weights.sum()
        bins[feature] = {
            row.value: 1 + int(_N_BANDS * midpoint)
            for row, midpoint in zip(feature_rows, midpoints)
        }
    return bins


def _build_contingency_tables(
    loans_df: DataFrame, discretizer: FeatureDiscretizer
) -> dict[Effect, np.ndarray]:
    """Build a table of (cell, row count, default count) for every numeric feature and every feature pair.

    Each task aggregates all tables in one pass. The tables are small because each feature has few levels.
    """
    spec = discretizer.spec
    effects = [
        *((feature,) for feature in spec.numeric),
        *combinations(spec.features, 2),
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(effects), _MAX_LEVELS**2, 2), np.int64)
        for batch in batches:
            arrays = {name: batch[name].to_numpy() for name in batch.column_names}
            for table, (first, *rest) in zip(counts, effects):
                cells = (
                    _MAX_LEVELS * arrays[first] + arrays[rest[0]]
                    if rest
                    else arrays[f"{first}_bin"]
                )
                table += np.bincount(
                    2 * cells + arrays["is_default"], minlength=table.size
                ).reshape(-1, 2)
        effect_no, cell = np.nonzero(counts.any(axis=2))
        neg, pos = counts[effect_no, cell].T
        yield pa.record_batch(
            {"effect_no": effect_no, "cell": cell, "n": neg + pos, "n_defaults": pos}
        )

    bin_exprs = {
        f"{feature}_bin": discretizer.cell((feature,)) for feature in spec.numeric
    }
    coarse_exprs = {feature: discretizer.coarse(feature) for feature in spec.features}
    binned_df = spread(
        discretizer.select(loans_df, ["is_default"], **bin_exprs, **coarse_exprs)
    )
    partial_df = binned_df.mapInArrow(
        aggregate_partition,
        "effect_no bigint, cell bigint, n bigint, n_defaults bigint",
    )
    counts_df = partial_df.groupBy("effect_no", "cell").agg(
        *named_columns(n="sum(n)", n_defaults="sum(n_defaults)")
    )
    tables = defaultdict(list)
    for effect_no, *entry in sorted(counts_df.collect()):
        tables[effects[effect_no]].append(entry)
    return {effect: np.array(table) for effect, table in tables.items()}


def _effect_column_name(effect: Effect) -> str:
    return "_by_".join(effect) + "_cell"


def _select_model_inputs(
    rows: DataFrame,
    discretizer: FeatureDiscretizer,
    effects: Sequence[Effect],
    keep: Sequence[str],
) -> DataFrame:
    cell_exprs = {
        _effect_column_name(effect): f"string({discretizer.cell(effect)})"
        for effect in effects
    }
    return discretizer.select(rows, [*keep, *discretizer.spec.features], **cell_exprs)


def _extend_design(
    design: Design, cells_by_effect: Mapping[Effect, Sequence[int]]
) -> Design:
    """Add an indicator term per cell. Cells are never null, so the choice of imputation value is arbitrary."""
    indicators = [
        Term(_effect_column_name(effect), code, fill_value=float(position == 0))
        for effect, cells in cells_by_effect.items()
        for position, code in enumerate(sorted(map(str, cells)))
    ]
    spec = FeatureSpec(
        (*design.spec.features, *map(_effect_column_name, cells_by_effect)),
        design.spec.numeric,
    )
    return Design(spec, (*design.terms, *indicators))


def _round_model(model: RiskModel) -> RiskModel:
    """Round parameters to seven digits for reproducible scores. Later digits depend on task summation order."""

    def round_value(value: float) -> float:
        return float(f"{value:.7g}")

    terms = tuple(
        replace(t, center=round_value(t.center), spread=round_value(t.spread))
        for t in model.design.terms
    )
    intercept, *coefs = (
        float(f"{coef:.7f}") for coef in (model.intercept, *model.coefs)
    )
    return RiskModel(Design(model.spec, terms), tuple(coefs), intercept, model.penalty)

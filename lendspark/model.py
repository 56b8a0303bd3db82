"""An immutable fitted risk model that compiles to a single Spark SQL expression."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable
from dataclasses import dataclass

from lendspark.functions.numbers import logistic
from lendspark.functions.sql import literal, lookup, total
from lendspark.schema import FeatureSpec

# A model has one term per numeric feature and per category code, regardless of the training set size.
MAX_TERMS = 1_000_000


@dataclass(frozen=True, order=True)
class Penalty:
    """Regularisation parameters. Training minimises the penalty plus `c_value` times the summed log loss.

    An `l1_ratio` of 0 gives L2 (half the sum of squared coefficients), 1 gives L1 (the sum of their absolute
    values), and values in between give elastic net. The intercept is penalised like any other coefficient.
    """

    c_value: float
    l1_ratio: float = 0.0


@dataclass(frozen=True)
class Term:
    """One column of the design matrix, computed as (x - center) / spread.

    x is the numeric feature value if `code` is None, otherwise a one-hot indicator for that code. If the
    feature is missing, x is imputed with `fill_value`.
    """

    feature: str
    code: str | None
    fill_value: float
    center: float = 0.0
    spread: float = 1.0

    @property
    def name(self) -> str:
        return (
            f"num__{self.feature}"
            if self.code is None
            else f"cat__{self.feature}_{self.code}"
        )

    def scale(self, x: float, coef: float = 1.0) -> float:
        return (x - self.center) * (coef / self.spread)

    def scaled_number(self, coef: float = 1.0) -> str:
        """Return SQL for a numeric term's imputed and scaled value, multiplied by `coef`."""
        centered = f"(coalesce({self.feature}, {literal(self.fill_value)}) - {literal(self.center)})"
        return f"({centered} * {literal(coef / self.spread)})"


@dataclass(frozen=True)
class Design:
    """Design matrix columns: numeric features first, then each categorical feature's codes in code point order."""

    spec: FeatureSpec
    terms: tuple[Term, ...]

    def numbered_terms(self, feature: str) -> list[tuple[int, Term]]:
        """Return a feature's terms with their column indices in the design matrix."""
        return [
            (index, term)
            for index, term in enumerate(self.terms)
            if term.feature == feature
        ]


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression model of loan default, with all the parameters needed for scoring.

    The generated SQL reads each feature from the column of the same name. Numeric values must be finite or null.
    """

    design: Design
    coefs: tuple[float, ...]
    intercept: float
    penalty: Penalty

    @property
    def spec(self) -> FeatureSpec:
        return self.design.spec

    def named_coefs(self) -> list[tuple[str, float]]:
        return [
            (term.name, coef)
            for term, coef in zip(self.design.terms, self.coefs, strict=True)
        ]

    def digest(self) -> str:
        """Return a short content hash that identifies the model."""
        return hashlib.sha256(repr(self).encode()).hexdigest()[:16]

    def pd(self) -> str:
        """Return SQL for the probability of default. Rows with equal features get bit-identical results."""
        return logistic(self.log_odds())

    def log_odds(self, without: Iterable[str] = ()) -> str:
        """Return SQL for the intercept plus the contributions of all features except those in `without`."""
        excluded = set(without)
        included = [
            feature for feature in self.spec.features if feature not in excluded
        ]
        return total([literal(self.intercept), *map(self.contribution, included)])

    def contribution(self, feature: str) -> str:
        """Return SQL for a feature's log-odds contribution. Categoricals use one lookup regardless of cardinality."""
        if feature in self.spec.numeric:
            return total(
                term.scaled_number(coef) for term, coef in self._weighted_terms(feature)
            )
        lookup_expr = lookup(
            feature,
            self.code_contributions(feature),
            otherwise=self.contribution_at(feature, 0.0),
        )
        return (
            f"coalesce({lookup_expr}, {literal(self.contribution_if_missing(feature))})"
        )

    def code_contributions(self, feature: str) -> dict[str, float]:
        """Return a categorical feature's contribution for each code that has a term."""
        baseline = self.contribution_at(feature, 0.0)
        return {
            term.code: baseline + coef / term.spread
            for term, coef in self._weighted_terms(feature)
        }

    def contribution_at(self, feature: str, value: float) -> float:
        """Return a numeric feature's contribution at `value`. For a categorical, 0 represents an unknown code."""
        return sum(
            term.scale(value, coef) for term, coef in self._weighted_terms(feature)
        )

    def contribution_if_missing(self, feature: str) -> float:
        """Return the contribution of a null, which is bit-identical to that of its imputed value."""
        weighted_terms = self._weighted_terms(feature)
        if feature in self.spec.numeric:
            return sum(
                term.scale(term.fill_value, coef) for term, coef in weighted_terms
            )
        fill_contribution = math.fsum(
            coef * term.fill_value / term.spread for term, coef in weighted_terms
        )
        return self.contribution_at(feature, 0.0) + fill_contribution

    def slope(self, feature: str) -> float:
        """Return the change in log-odds per unit of a numeric feature."""
        return sum(coef / term.spread for term, coef in self._weighted_terms(feature))

    def _weighted_terms(self, feature: str) -> list[tuple[Term, float]]:
        return [
            (term, self.coefs[index])
            for index, term in self.design.numbered_terms(feature)
        ]

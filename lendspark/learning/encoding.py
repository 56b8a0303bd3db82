"""A compact encoding of the training data shared by multiple designs, such as one per fold.

Numeric features are stored as is, and each categorical feature is stored as an integer slot. Design-specific steps
(imputation, scaling, category selection) are applied when a batch of rows is expanded into a design matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.sql import array, named_columns, position_in
from lendspark.learning.matrix import DesignMatrix
from lendspark.model import Design, Penalty, RiskModel, Term
from lendspark.operators.projections import finite_double_exprs

# Matrix column 0 is the intercept. No indicator uses it, so slot 0 also represents an unknown code.
INTERCEPT = 0


@dataclass(frozen=True)
class MatrixLayout:
    """Mapping from encoded rows to design matrix columns: the intercept, numeric features, then indicators.

    `categorical` maps each categorical feature to its number of indicator columns.
    """

    numeric: Sequence[Term] = ()
    categorical: Mapping[str, int] = field(default_factory=dict)
    column_of_slot: Sequence[int] = (INTERCEPT,)

    @property
    def width(self) -> int:
        return 1 + len(self.numeric) + sum(self.categorical.values())

    def matrix(self, batch: pa.RecordBatch) -> DesignMatrix:
        dense_cols = np.array([np.ones(batch.num_rows), *self._numbers(batch)])
        indicators = np.array([*self._indicator_columns(batch)], np.intp).reshape(
            -1, batch.num_rows
        )
        return DesignMatrix(dense_cols, indicators, self.width)

    def narrowed_to(self, batch: pa.RecordBatch) -> tuple[MatrixLayout, np.ndarray]:
        """Drop indicators that are never active in `batch`. Return the new layout and the retained column indices."""
        active_cols = [
            1 + np.flatnonzero(np.bincount(cols)[1:])
            for cols in self._indicator_columns(batch)
        ]
        retained_cols = np.concatenate([np.arange(1 + len(self.numeric)), *active_cols])
        sizes = dict(zip(self.categorical, map(len, active_cols), strict=True))
        return (
            MatrixLayout(
                self.numeric, sizes, np.searchsorted(retained_cols, self.column_of_slot)
            ),
            retained_cols,
        )

    def _numbers(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for term in self.numeric:
            values = batch[term.feature].to_numpy(zero_copy_only=False)
            yield term.scale(np.where(np.isnan(values), term.fill_value, values))

    def _indicator_columns(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        return (
            np.take(self.column_of_slot, batch[feature].to_numpy())
            for feature in self.categorical
        )


class Encoding:
    """Assigns a slot to every term in the given designs. Null codes get dedicated slots after the last term."""

    def __init__(self, designs: Sequence[Design]):
        self.spec = designs[0].spec
        features = (*self.spec.numeric, *self.spec.categorical)
        terms = {
            (term.feature, term.code) for design in designs for term in design.terms
        }
        sorted_terms = sorted(
            terms, key=lambda term: (features.index(term[0]), term[1] or "")
        )
        self.slots = {term: slot for slot, term in enumerate(sorted_terms, start=1)}
        self.width = 1 + len(sorted_terms)

    def code_slots(self, feature: str) -> dict[str, int]:
        return {
            code: slot for (name, code), slot in self.slots.items() if name == feature
        }

    def encode(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Select `passthrough_cols` and the encoded features, preserving the original column names."""
        encoded_exprs = finite_double_exprs(df, self.spec.numeric)
        for index, feature in enumerate(self.spec.categorical):
            slots = self.code_slots(feature)
            slot_expr = f"get({array(map(str, [INTERCEPT, *slots.values()]))}, {position_in(feature, list(slots))})"
            encoded_exprs[feature] = f"coalesce({slot_expr}, {self.width + index})"
        return df.select(*passthrough_cols, *named_columns(**encoded_exprs))

    def layout(self, design: Design) -> MatrixLayout:
        numeric_terms = [term for term in design.terms if term.code is None]
        mode_slots = [
            self.slots[t.feature, t.code]
            for t in design.terms
            if t.code is not None and t.fill_value
        ]
        sizes = {
            feature: len(self.code_slots(feature)) for feature in self.spec.categorical
        }
        return MatrixLayout(
            numeric_terms, sizes, np.array([*range(self.width), *mode_slots])
        )

    def to_model(
        self, design: Design, vector: np.ndarray, penalty: Penalty
    ) -> RiskModel:
        coefs = tuple(
            float(vector[self.slots[term.feature, term.code]]) for term in design.terms
        )
        return RiskModel(design, coefs, float(vector[INTERCEPT]), penalty)

    def to_vector(self, model: RiskModel) -> np.ndarray:
        """Return the model's coefficients in matrix column order, skipping terms that are not in this encoding."""
        vector = np.zeros(self.width)
        vector[INTERCEPT] = model.intercept
        for term, coef in zip(model.design.terms, model.coefs, strict=True):
            if (term.feature, term.code) in self.slots:
                vector[self.slots[term.feature, term.code]] = coef
        return vector

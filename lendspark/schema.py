"""Feature definitions and reserved column names for loan tables."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Non-feature columns used by training and scoring.
RESERVED_NAMES = (
    "cohort",
    "decision",
    "fold",
    "is_default",
    "model_no",
    "offset",
    "pd_default",
    "weight",
)


@dataclass(frozen=True)
class FeatureSpec:
    """A table's feature names in file order, and the numeric subset. All other features are categorical."""

    features: tuple[str, ...]
    numeric: tuple[str, ...]

    def __post_init__(self) -> None:
        for name in self.features:
            if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
                raise ValueError(f"feature name {name!r} is not a plain identifier")
            if name.lower() in RESERVED_NAMES:
                raise ValueError(f"a feature cannot be called {name!r}")
        if len({name.lower() for name in self.features}) < len(self.features):
            raise ValueError("feature names must be unique")
        if not set(self.numeric) <= set(self.features):
            raise ValueError("every numeric must be one of the features")

    @property
    def categorical(self) -> tuple[str, ...]:
        return tuple(name for name in self.features if name not in self.numeric)

    def only_numeric(self) -> FeatureSpec:
        return FeatureSpec(self.numeric, self.numeric)

    def ddl(self, numeric_type: str = "double") -> str:
        """Return the features as a DDL schema string."""
        return ", ".join(
            f"{name} {numeric_type if name in self.numeric else 'string'}"
            for name in self.features
        )


# Feature columns of a raw loan file, in file order. The target column comes last.
LOAN_FEATURES = FeatureSpec(
    features=(
        "checking_status",
        "duration_months",
        "credit_history",
        "purpose",
        "credit_amount",
        "savings_status",
        "employment_since",
        "installment_rate",
        "personal_status_sex",
        "other_debtors",
        "residence_since",
        "property",
        "age",
        "other_installment_plans",
        "housing",
        "existing_credits",
        "job",
        "num_dependents",
        "telephone",
        "foreign_worker",
    ),
    numeric=(
        "duration_months",
        "credit_amount",
        "installment_rate",
        "residence_since",
        "age",
        "existing_credits",
        "num_dependents",
    ),
)

# Features that analysts use to filter and segment the portfolio.
SEGMENT_FEATURES = ("purpose", "housing", "employment_since", "checking_status")

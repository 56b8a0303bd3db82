"""Application form imputation and validation, using default values and limits derived from the booked portfolio."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lendspark.errors import EmptyFeatureError
from lendspark.functions.sql import (
    array,
    columns,
    literal,
    named_columns,
    position_in,
    struct,
    total,
)
from lendspark.operators.joins import lookup_join
from lendspark.operators.profiling import (
    get_most_frequent_codes,
    count_codes,
    compute_numeric_ranges,
)
from lendspark.operators.projections import finite_double_exprs
from lendspark.runtime import run_concurrently, materialize
from lendspark.schema import LOAN_FEATURES, FeatureSpec
from lendspark.session import get_max_inline_codes

_RANGE_COLUMNS = ("min_value", "median_value", "max_value")


@dataclass(frozen=True)
class NumericRange:
    """A numeric feature's minimum, median and maximum. All are None if the portfolio has no values for it."""

    minimum: float | None
    median: float | None
    maximum: float | None


@dataclass(frozen=True)
class ApplicationForm:
    """Default values and validation limits for each feature.

    `common_codes` holds a bounded number of codes per categorical feature, most frequent first. High-cardinality
    features that exceed the limit also have a lookup table of all their codes in `long_code_lists`.
    """

    spec: FeatureSpec
    ranges: Mapping[str, NumericRange]
    common_codes: Mapping[str, Sequence[str]]
    long_code_lists: Mapping[str, DataFrame]

    @classmethod
    def from_portfolio(
        cls, loans: DataFrame, spec: FeatureSpec = LOAN_FEATURES
    ) -> ApplicationForm:
        return cls._fetch(
            lambda: compute_numeric_ranges(loans, spec),
            _count_non_null_codes(loans, spec),
            spec,
        )

    @classmethod
    def from_table(
        cls, table: DataFrame, spec: FeatureSpec = LOAN_FEATURES
    ) -> ApplicationForm:
        """Load a form from the output of `build_form_table`."""
        code_counts = table.filter("kind = 'code'").selectExpr(
            "feature", "code AS value", "n_loans AS n"
        )
        return cls._fetch(lambda: table.filter("kind = 'number'"), code_counts, spec)

    @classmethod
    def _fetch(
        cls,
        get_ranges: Callable[[], DataFrame],
        code_counts: DataFrame,
        spec: FeatureSpec,
    ) -> ApplicationForm:
        max_inline_codes = get_max_inline_codes(code_counts.sparkSession)
        ranges, codes = run_concurrently(
            code_counts.sparkSession,
            lambda: get_ranges().select("feature", *_RANGE_COLUMNS).collect(),
            lambda: get_most_frequent_codes(
                code_counts, spec.categorical, max_inline_codes + 1
            ),
        )
        lookup_tables = {
            feature: code_counts.filter(f"feature = {literal(feature)}").select(
                *named_columns(**{feature: "value"})
            )
            for feature in spec.categorical
            if len(codes[feature]) > max_inline_codes
        }
        return cls(
            spec,
            {feature: NumericRange(*stats) for feature, *stats in ranges},
            codes,
            lookup_tables,
        )

    def default(self, feature: str) -> float | str:
        """Return the portfolio median of a numeric feature or the mode of a categorical (smallest code on ties)."""
        if feature in self.spec.numeric:
            value = self.ranges[feature].median
        else:
            value = next(iter(self.common_codes[feature]), None)
        if value is None:
            raise EmptyFeatureError(feature)
        return value

    def complete(self, df: DataFrame) -> DataFrame:
        """Impute null and non-finite features with their default values, and count them in `n_filled`."""
        value_exprs = self._supplied(df)
        imputed = {
            name: f"coalesce({value}, {literal(self.default(name))})"
            for name, value in value_exprs.items()
        }
        n_filled = total(f"int({value} IS NULL)" for value in value_exprs.values())
        return df.withColumns(columns({**imputed, "n_filled": n_filled}))

    def with_violations(self, df: DataFrame) -> DataFrame:
        """Add a `violations` column of the supplied features that fail validation, comma-separated in file order."""
        prepared, violation_exprs = self._check(df)
        names = [
            f"IF({violation} IS NULL, NULL, '{feature}')"
            for feature, violation in violation_exprs.items()
        ]
        return prepared.select(
            *df.columns,
            *named_columns(violations=f"concat_ws(',', {', '.join(names)})"),
        )

    def list_violations(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per supplied value that fails validation, with the value and the violated bound."""
        prepared, violation_exprs = self._check(df)
        violation_structs = [
            struct(
                feature=literal(feature), problem=violation, **self._evidence(feature)
            )
            for feature, violation in violation_exprs.items()
        ]
        invalid_rows = prepared.filter(
            f"coalesce({', '.join(violation_exprs.values())}) IS NOT NULL"
        )
        return invalid_rows.selectExpr(
            *keys, f"inline({array(violation_structs)})"
        ).filter("problem IS NOT NULL")

    def _supplied(self, df: DataFrame) -> dict[str, str]:
        """Return SQL for each feature's value, which is null if missing or non-finite."""
        return {
            feature: feature for feature in self.spec.features
        } | finite_double_exprs(df, self.spec.numeric)

    def _limits(self, feature: str) -> tuple[str, str]:
        return literal(self.ranges[feature].minimum), literal(
            self.ranges[feature].maximum
        )

    def _check(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return `df` with any required lookup columns, and SQL for each feature's violation type (null if valid)."""
        violation_exprs = {}
        for feature, value in self._supplied(df).items():
            if feature in self.spec.numeric:
                low, high = self._limits(feature)
                cases = f"WHEN {value} < {low} THEN 'below_range' WHEN {value} > {high} THEN 'above_range'"
                violation_exprs[feature] = f"CASE {cases} END"
                continue
            is_unknown = f"{position_in(value, self.common_codes[feature])} = 0"
            if feature in self.long_code_lists:
                known_codes = self.long_code_lists[feature].selectExpr(
                    "*", f"TRUE AS _known_{feature}"
                )
                df = lookup_join(df, materialize(known_codes), [feature], "left")
                is_unknown = f"{value} IS NOT NULL AND _known_{feature} IS NULL"
            violation_exprs[feature] = f"IF({is_unknown}, 'unknown_code', NULL)"
        return df, violation_exprs

    def _evidence(self, feature: str) -> dict[str, str]:
        if feature not in self.spec.numeric:
            return {
                "given_number": "double(NULL)",
                "bound": "double(NULL)",
                "given_code": feature,
            }
        low, high = self._limits(feature)
        bound = f"double(IF({feature} < {low}, {low}, {high}))"
        return {
            "given_number": f"double({feature})",
            "bound": bound,
            "given_code": "string(NULL)",
        }


def build_form_table(loans: DataFrame, spec: FeatureSpec = LOAN_FEATURES) -> DataFrame:
    """Build the table of portfolio statistics that defines a form.

    It has one row of `kind` 'number' per numeric feature and one of `kind` 'code' per category code.
    """
    code_rows = _count_non_null_codes(loans, spec).select(
        "feature", *named_columns(kind="'code'", code="value", n_loans="n")
    )
    ranges = compute_numeric_ranges(loans, spec)
    numeric_rows = ranges.select(
        "feature", *named_columns(kind="'number'", n_loans="n_values"), *_RANGE_COLUMNS
    )
    return code_rows.unionByName(numeric_rows, allowMissingColumns=True)


def _count_non_null_codes(loans: DataFrame, spec: FeatureSpec) -> DataFrame:
    return count_codes(loans, spec.categorical).filter("value IS NOT NULL")

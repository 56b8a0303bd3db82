"""Fit the design matrix on training data and apply it to any DataFrame."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple
from itertools import accumulate

from pyspark.sql import DataFrame, Row

from lendspark.errors import EmptyFeatureError, SizeLimitError
from lendspark.functions.sql import (
    array,
    columns,
    is_in,
    literal,
    lookup,
    named_columns,
)
from lendspark.model import MAX_TERMS, Design, Term
from lendspark.operators.joins import lookup_join
from lendspark.operators.profiling import (
    Vocabulary,
    count_codes,
    count_numeric_values,
    summarize_numeric_values,
)
from lendspark.operators.projections import (
    finite_double_exprs,
    select_with_optimizer_barrier,
    nullify_non_finite,
)
from lendspark.runtime import (
    collect_bounded,
    run_concurrently,
    create_local_dataframe,
    materialize,
)
from lendspark.schema import LOAN_FEATURES, FeatureSpec

_DESIGN_SCHEMA = """term string, term_no int, feature string, code string,
    fill_value double, center double, spread double"""


def fit_design(rows: DataFrame, spec: FeatureSpec = LOAN_FEATURES) -> Design:
    """Fit imputation values, scaling parameters and category encodings on all rows.

    Numeric features are imputed with the median, then standardized by the mean and population standard deviation.
    Categorical features are imputed with the mode (the smallest code on ties), then one-hot encoded.
    """
    [design] = fit_designs(
        rows.select(*spec.features, *named_columns(cohort="0")), [[0]], spec
    )
    return design


def fit_designs(
    rows: DataFrame,
    training_sets: Sequence[Collection[int]],
    spec: FeatureSpec = LOAN_FEATURES,
) -> list[Design]:
    """Fit one design per training set, sharing a single scan of each feature.

    Each training set is defined by the values of the `cohort` column it includes, such as folds or years.
    """
    numeric_summaries, code_counts = run_concurrently(
        rows.sparkSession,
        lambda: _collect_numeric_summaries(rows, training_sets, spec),
        lambda: _collect_code_counts(rows, set().union(*training_sets), spec),
    )
    designs = []
    for set_no, cohorts in enumerate(training_sets):
        terms = [
            _build_numeric_term(feature, numeric_summaries.get((set_no, feature)))
            for feature in spec.numeric
        ]
        for feature in spec.categorical:
            terms += _build_indicator_terms(
                feature,
                sum((code_counts[cohort, feature] for cohort in cohorts), Counter()),
            )
        designs.append(Design(spec, tuple(terms)))
    return designs


def build_design_table(rows: DataFrame, spec: FeatureSpec = LOAN_FEATURES) -> DataFrame:
    """Return the `fit_design` parameters as one row per design matrix column, with no cardinality limit."""
    spark = rows.sparkSession
    numeric_terms, vocabulary = run_concurrently(
        spark,
        lambda: fit_design(rows, spec.only_numeric()).terms,
        lambda: Vocabulary.learn(rows, spec.categorical),
    )
    for feature, size in vocabulary.sizes.items():
        if not size:
            raise EmptyFeatureError(feature)
    column_offsets = dict(
        zip(
            vocabulary.sizes,
            accumulate(vocabulary.sizes.values(), initial=len(numeric_terms)),
        )
    )
    indicators_df = vocabulary.options().select(
        "feature",
        "code",
        *named_columns(
            term="'cat__' || feature || '_' || code",
            term_no=f"int({lookup('feature', column_offsets)} + option_no - 1)",
            fill_value="double(is_mode)",
            center="0D",
            spread="1D",
        ),
    )
    numeric_rows = [
        (term.name, term_no, *astuple(term))
        for term_no, term in enumerate(numeric_terms)
    ]
    return create_local_dataframe(spark, numeric_rows, _DESIGN_SCHEMA).unionByName(
        indicators_df
    )


def standardize(rows: DataFrame, design: Design) -> DataFrame:
    """Replace the design's numeric features with their imputed and scaled values."""
    scaled_exprs = {
        term.feature: term.scaled_number() for term in design.terms if term.code is None
    }
    return nullify_non_finite(rows, design.spec.numeric).withColumns(
        columns(scaled_exprs)
    )


def build_sparse_design_matrix(
    rows: DataFrame,
    terms: DataFrame,
    keys: Sequence[str],
    spec: FeatureSpec = LOAN_FEATURES,
) -> DataFrame:
    """Encode rows as a sparse matrix using the `terms` from `build_design_table`.

    Each input row yields one row per numeric feature and active indicator. Unseen codes activate no indicator.
    """
    # Duplicate the mode's term under a null join key so that missing codes are imputed with the mode.
    join_codes_expr = (
        "IF(code IS NOT NULL AND fill_value = 1, array(code, NULL), array(code))"
    )
    feature_no = lookup(
        "feature", {feature: i for i, feature in enumerate(spec.features)}
    )
    term_lookup_df = terms.selectExpr(
        f"int({feature_no}) AS feature_no",
        f"explode({join_codes_expr}) AS code",
        "* EXCEPT (feature, code)",
    )
    numeric_exprs = finite_double_exprs(rows, spec.numeric)
    values_df = select_with_optimizer_barrier(
        rows,
        *keys,
        codes=array(
            "string(NULL)" if feature in numeric_exprs else feature
            for feature in spec.features
        ),
        numbers=array(numeric_exprs.get(feature, "1D") for feature in spec.features),
    )
    entries_df = values_df.selectExpr(
        "*", "posexplode(codes) AS (feature_no, code)"
    ).selectExpr(*keys, "feature_no", "code", "numbers[feature_no] AS x")
    return lookup_join(
        entries_df, materialize(term_lookup_df), ["feature_no", "code"]
    ).selectExpr(
        *keys,
        "term_no",
        "term",
        "(coalesce(x, fill_value) - center) / spread AS term_value",
    )


def compute_balanced_class_weights(
    class_counts: Mapping[int, float],
) -> dict[int, float]:
    """Return the sample weight per class that gives each of the two classes half of the total weight."""
    n_rows = sum(class_counts.values())
    return {label: n_rows / (2 * count) for label, count in class_counts.items()}


def with_balanced_weights(rows: DataFrame, label: str = "is_default") -> DataFrame:
    """Add a `weight` column so that defaults and non-defaults contribute equally to training."""
    weights = compute_balanced_class_weights(
        dict(collect_bounded(rows.groupBy(label).count(), 2, "classes"))
    )
    weight_expr = (
        f"double(IF({label} = 1, {literal(weights.get(1))}, {literal(weights.get(0))}))"
    )
    return rows.select("*", *named_columns(weight=weight_expr))


def _collect_numeric_summaries(
    rows: DataFrame, training_sets: Sequence[Collection[int]], spec: FeatureSpec
) -> dict[tuple[int, str], Row]:
    if not spec.numeric:
        return {}
    membership_expr = array(is_in("cohort", cohorts) for cohorts in training_sets)
    counts_df = (
        count_numeric_values(rows, spec.numeric, ["cohort"])
        .selectExpr("*", f"posexplode({membership_expr}) AS (set_no, is_member)")
        .filter("is_member")
        .select("set_no", "feature", "value", "n")
    )
    if any(len(cohorts) > 1 for cohorts in training_sets):
        counts_df = counts_df.groupBy("set_no", "feature", "value").agg(
            *named_columns(n="sum(n)")
        )
    summaries_df = summarize_numeric_values(counts_df, ["set_no", "feature"])
    return {
        (summary.set_no, summary.feature): summary for summary in summaries_df.collect()
    }


def _collect_code_counts(
    rows: DataFrame, cohorts: Collection[int], spec: FeatureSpec
) -> dict[tuple[int, str], Counter]:
    """Collect code counts by cohort and feature. A code shared by cohorts counts once toward `MAX_TERMS`."""
    code_counts: dict[tuple[int, str], Counter] = defaultdict(Counter)
    if spec.categorical:
        counts_df = count_codes(rows, spec.categorical, ["cohort"]).filter(
            "value IS NOT NULL"
        )
        filtered_df = counts_df.filter(is_in("cohort", sorted(cohorts)))
        count_rows = filtered_df.limit(MAX_TERMS * len(cohorts) + 1).collect()
        if len({(row.feature, row.value) for row in count_rows}) > MAX_TERMS:
            raise SizeLimitError(f"more than {MAX_TERMS} codes to make model terms of")
        for cohort, feature, code, n in count_rows:
            code_counts[cohort, feature][code] = n
    return code_counts


def _build_numeric_term(feature: str, summary: Row | None) -> Term:
    if summary is None or not summary.n_values:
        raise EmptyFeatureError(feature)
    [median] = summary.quantiles
    if summary.min_value == summary.max_value:
        return Term(feature, None, median, center=median)
    missing_rate = summary.n_missing / (summary.n_values + summary.n_missing)
    delta = median - summary.mean
    variance = (1 - missing_rate) * (summary.variance + missing_rate * delta * delta)
    return Term(
        feature,
        None,
        median,
        summary.mean + missing_rate * delta,
        math.sqrt(variance) or 1.0,
    )


def _build_indicator_terms(feature: str, counts: Counter) -> list[Term]:
    if not counts:
        raise EmptyFeatureError(feature)
    codes = sorted(counts)
    mode = max(codes, key=counts.get)
    return [Term(feature, code, fill_value=float(code == mode)) for code in codes]

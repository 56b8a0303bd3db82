"""Test scalar functions at their boundary values."""

import bisect
import datetime
import itertools
import math
import random

import pytest

from lendspark.functions.credit import (
    STANDARD_BAND,
    ReviewBand,
    is_default,
    predicts_default,
)
from lendspark.functions.numbers import (
    equal_width_bin,
    finite_or_null,
    parse_decimal,
    floor_percent,
)
from lendspark.functions.sql import count_tuples_below, count_below, literal, lookup
from lendspark.operators.projections import with_bucket_index
from lendspark.operators.what_if import build_uniform_grid
from lendspark.runtime import create_local_dataframe
from lendspark.schema import FeatureSpec
from tests.lender import EDGE_CASE_STRINGS
from tests.support import settings


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression for each value of column `x`, in input order."""

    def evaluate_expression(expression, values, data_type="double"):
        df = create_local_dataframe(
            spark, enumerate(values), f"position int, x {data_type}"
        ).repartition(2)
        return [
            value
            for _, value in sorted(df.selectExpr("position", expression).collect())
        ]

    return evaluate_expression


@pytest.mark.parametrize("escaped", ["true", "false"])
def test_literals_round_trip_in_both_string_escaping_modes(spark, escaped):
    values = [
        *EDGE_CASE_STRINGS,
        "\0\n",
        "-- /*",
        -(2**63),
        5e-324,
        -1.7976931348623157e308,
        -math.inf,
        True,
        None,
        [1.5, 0.1],
    ]
    values += [
        datetime.date(1, 1, 1),
        datetime.datetime(2024, 9, 8, 0, 30, 0, 7),
        (1, "a"),
        {"k": 2},
    ]
    with settings(spark, {"spark.sql.parser.escapedStringLiterals": escaped}):
        assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


@pytest.mark.parametrize("n_codes", [0, 3, 25, 400])
def test_lookup_supports_any_mapping_size(evaluate, n_codes):
    codes = [*EDGE_CASE_STRINGS, *map(str, range(400))]
    mapping = {code: index / 2 for index, code in enumerate(codes[:n_codes])}
    assert evaluate(lookup("x", mapping), [*codes, None], "string") == [
        *map(mapping.get, codes),
        None,
    ]


@pytest.mark.parametrize("n_bounds", [0, 1, 24, 25, 32, 100])
def test_count_below_matches_bisect_left(evaluate, n_bounds):
    bounds = [float(i // 2) for i in range(n_bounds)]
    values = [i / 2 for i in range(-1, 102)]
    expected = [bisect.bisect_left(bounds, value) for value in values]
    assert evaluate(count_below(bounds, "x"), [*values, None]) == [*expected, 0]


@pytest.mark.parametrize("n_bounds", [0, 1, 7, 8, 70])
def test_count_tuples_below_and_bucket_index_match_bisect_left(spark, n_bounds):
    tuples = list(
        itertools.product(
            [-(2**63), 0], [False, True], EDGE_CASE_STRINGS, [-1.5, 0.0, 5e-324]
        )
    )
    bounds = sorted(random.Random(n_bounds).choices(tuples, k=n_bounds))
    df = create_local_dataframe(
        spark, tuples, "a bigint, b boolean, c string, d double"
    ).repartition(2)
    result_df = with_bucket_index(df, "n", bounds, df.columns).selectExpr(
        "*", count_tuples_below(bounds, df.columns)
    )
    assert {(*row, *[bisect.bisect_left(bounds, row)] * 2) for row in tuples} == set(
        map(tuple, result_df.collect())
    )


def test_is_default_only_when_target_is_two(evaluate):
    assert evaluate(is_default("x"), [1, 2, 3, None], "int") == [0, 1, 0, 0]


def test_score_equal_to_threshold_gets_stricter_decision(evaluate):
    scores = [math.nextafter(0.2, 0), 0.2, math.nextafter(0.35, 0), 0.35, math.nan]
    assert evaluate(STANDARD_BAND.decision("x"), scores) == [
        "Approve",
        *["Manual Review"] * 2,
        *["Decline"] * 2,
    ]
    assert evaluate(predicts_default("x"), [math.nextafter(0.5, 0), 0.5]) == [0, 1]


def test_floor_percent_is_exact_at_whole_percent_boundaries(evaluate):
    percents = range(1, 101)
    assert evaluate(floor_percent("x"), [k / 100 for k in percents]) == list(percents)
    assert evaluate(
        floor_percent("x"), [math.nextafter(k / 100, 0) for k in percents]
    ) == list(range(100))


def test_parse_decimal(evaluate):
    valid = {"24": 24.0, "24.": 24.0, "+.5": 0.5, "-2E-1": -0.2}
    invalid = [
        "",
        ".",
        "e1",
        "1e",
        "24d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1e999",
        " 1",
        "1\n",
        "２４",
        "1" * 5_000 + "x",
        None,
    ]
    assert evaluate(parse_decimal("x"), [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_finite_or_null(evaluate):
    assert evaluate(
        finite_or_null("x"), [1.5, math.nan, math.inf, -math.inf, None]
    ) == [1.5, None, None, None, None]
    assert evaluate(finite_or_null("x"), [-(2**31)], "int") == [-(2.0**31)]


def test_histogram_bins_include_max_value_and_do_not_overflow(evaluate):
    low, high = -(2**31), 2**31 - 1
    assert evaluate(
        equal_width_bin("x", str(low), str(high), 30), [low, 0, high, None], "int"
    ) == [0, 15, 29, None]
    assert evaluate(equal_width_bin("x", "7", "7", 30), [7], "int") == [0]


def test_grid_values_round_half_to_even():
    assert build_uniform_grid(4, 72, 1)[3::6] == [12, 30, 46, 64]
    assert build_uniform_grid(250, 18_424, 50)[::12] == [250, 9_350, 18_400]
    assert build_uniform_grid(3, 3, 1) == [3] * 25


@pytest.mark.parametrize(
    "limits", [(0.4, 0.3), (-0.1, 0.3), (0.1, 1.5), (math.nan, 0.3)]
)
def test_invalid_review_band_raises(limits):
    with pytest.raises(ValueError, match="review band"):
        ReviewBand(*limits)


@pytest.mark.parametrize(
    "features, numeric",
    [(("a b",), ()), (("a", "A"), ()), (("weight",), ()), (("a",), ("b",))],
)
def test_invalid_feature_spec_raises(features, numeric):
    with pytest.raises(ValueError):
        FeatureSpec(features, numeric)

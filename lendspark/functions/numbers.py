"""Numeric parsing, cleaning and binning."""

from __future__ import annotations

from lendspark.functions.sql import INFINITY

# ASCII digits with optional sign, decimal point and exponent. A plain cast would also accept "24d" or "0x1p3".
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def finite_or_null(value: str) -> str:
    """Cast `value` to double, returning null if it is NaN or infinite. Spark orders NaN above infinity."""
    return f"IF(abs(double({value})) < {INFINITY}, double({value}), NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid or non-finite."""
    parsed = finite_or_null(f"try_cast({text} AS DOUBLE)")
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', {parsed}, NULL)"


def safe_divide(numerator: str, denominator: str, otherwise: str = "NULL") -> str:
    """Return `numerator / denominator`, or `otherwise` if the denominator is zero."""
    return (
        f"IF(({denominator}) = 0, {otherwise}, double({numerator}) / ({denominator}))"
    )


def logistic(log_odds: str) -> str:
    return f"(1D / (1D + exp(-({log_odds}))))"


def equal_width_bin(value: str, low: str, high: str, n_bins: int) -> str:
    """Return the bin index among `n_bins` equal-width bins from `low` to `high`. The last bin includes `high`."""
    position = safe_divide(
        f"{n_bins} * (double({value}) - {low})",
        f"double({high}) - {low}",
        otherwise="0D",
    )
    return f"IF({value} IS NULL, NULL, int(least(floor({position}), {n_bins - 1})))"


def quantile_bin(n_below: str, n_total: str, n_bins: int) -> str:
    """Count the interpolated quantile edges strictly below an observed value, using only its rank.

    Edge k is at sorted position (n_total - 1) * k / n_bins. It is below the value if and only if that position
    precedes the value's first occurrence, so integer arithmetic suffices and the edges need not be computed.
    """
    n_edges_below = f"({n_bins} * ({n_below}) - 1) DIV greatest({n_total} - 1, 1)"
    return f"int(IF({n_below} = 0, 0, {n_edges_below}))"


def floor_percent(probability: str) -> str:
    """Return the largest integer k <= 100 such that `probability >= k / 100`.

    Scaling and flooring is not enough: in floating point, 0.29 * 100 is just under 29.
    """
    rounded_percent = f"rint(least({probability}, 1D) * 100)"
    return f"int({rounded_percent} - IF({probability} < {rounded_percent} / 100, 1, 0))"

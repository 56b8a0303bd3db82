"""Builders for literals, lookups and other general-purpose SQL expressions."""

from __future__ import annotations

import datetime
import math
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = "double('inf')"

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,:/<>=()+-]*")
_SHORT_LIST_BYTES = 80
_LINEAR_SEARCH_LIMIT = 32


def literal(value: Any) -> str:
    """Render an exact, typed SQL literal. A list becomes an array, a tuple a `positional_struct` and a dict a map."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"({value}L)"
        case float():
            return (
                f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
            )
        case str() if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        case str():
            # Hex-encode the string to bypass quoting rules and the parser's variable substitution.
            return f"string(X'{value.encode().hex()}')"
        case datetime.datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
        case datetime.date():
            return f"DATE '{value.isoformat()}'"
        case list():
            return array(map(literal, value))
        case tuple():
            return positional_struct(map(literal, value))
        case dict():
            return f"map({', '.join(literal(item) for entry in value.items() for item in entry)})"
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    return (
        f"struct({', '.join(f'{value} AS `{name}`' for name, value in fields.items())})"
    )


def positional_struct(items: Iterable[str]) -> str:
    """Build a struct with positional field names. Structs compare field by field, like tuples."""
    return struct(**{f"_{position}": item for position, item in enumerate(items)})


def total(terms: Iterable[str]) -> str:
    """Sum the terms from left to right, returning 0 if there are none."""
    return f"({' + '.join(terms) or '0'})"


def is_in(value: str, allowed_values: Iterable[Any]) -> str:
    in_list = ", ".join(map(literal, allowed_values))
    return f"({value} IN ({in_list}))" if in_list else "FALSE"


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for `select`, `groupBy` or `agg`."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in expressions.items()]


def columns(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert SQL expressions to a column mapping for `withColumns`."""
    return {name: F.expr(expr) for name, expr in expressions.items()}


def position_in(code: str, codes: Sequence[str]) -> str:
    """Return the 1-based index of `code` in the distinct `codes`, 0 if it is not found, or null for null input.

    Short lists, the common case, use one function call, keeping wide projections small enough to JIT-compile.
    Long lists are split into hash buckets because Spark searches arrays and maps linearly.
    """
    codes_csv = ",".join(codes)
    if len(codes_csv) <= _SHORT_LIST_BYTES and codes_csv.count(",") == len(codes) - 1:
        return f"find_in_set({code}, {literal(codes_csv)})"
    if len(codes) <= _LINEAR_SEARCH_LIMIT:
        return f"int(array_position({literal(list(codes))}, {code}))"
    buckets: list[dict[str, int]] = [{} for _ in range(len(codes) // 8)]
    for position, key in enumerate(codes, start=1):
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = position
    bucket_expr = (
        f"get({literal(buckets)}, int(crc32(binary({code})) % {len(buckets)}))"
    )
    return f"IF({code} IS NULL, NULL, int(coalesce(try_element_at({bucket_expr}, {code}), 0)))"


def lookup(code: str, mapping: Mapping[str, Any], otherwise: Any = None) -> str:
    """Look up `code` in `mapping`, returning `otherwise` if it is not found, or null for null input."""
    return f"get({literal([otherwise, *mapping.values()])}, {position_in(code, list(mapping))})"


def lexicographic_less_than(left: Iterable[str], right: Iterable[str]) -> str:
    """Check whether `left` is lexicographically less than `right`, avoiding the allocations of a struct comparison."""
    *leading_pairs, (left_last, right_last) = zip(left, right, strict=True)
    cases = " ".join(f"WHEN {a} <> {b} THEN {a} < {b}" for a, b in leading_pairs)
    return (
        f"CASE {cases} ELSE {left_last} < {right_last} END"
        if leading_pairs
        else f"({left_last} < {right_last})"
    )


def count_tuples_below(bounds: Sequence[tuple], values: Sequence[str]) -> str:
    """Count the tuples in `bounds` strictly below `values`. Expects a short list sorted in ascending order."""

    def build_binary_search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        is_above_bound = lexicographic_less_than(map(literal, bounds[mid]), values)
        return f"IF({is_above_bound}, {build_binary_search(mid + 1, high)}, {build_binary_search(low, mid)})"

    return build_binary_search(0, len(bounds))


def count_below(bounds: Sequence[Any], value: str) -> str:
    """Count the `bounds` strictly below `value`, or 0 for null. Expects a short list sorted in ascending order."""
    return count_tuples_below([(bound,) for bound in bounds], [value])

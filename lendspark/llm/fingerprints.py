"""Document fingerprints for set reconciliation: invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

A text is represented as the set of its paragraph digests. A *sketch* inserts each digest into three cells, each holding
a count, the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels the shared paragraphs.
A *pure* cell, left with a single digest, yields that digest, and removing it from its other cells exposes more pure
cells (*peeling*). Two small fingerprints can therefore identify the paragraphs that differ between two versions,
regardless of text length. If peeling fails, both sketches are rebuilt with more cells.

Everything is a row-level SQL expression, so there is no shuffle and no Python runs on the executors.
A sketch is stored as a sorted array of its non-empty cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lendspark.functions.sql import array, columns, struct
from lendspark.operators.projections import select_with_optimizer_barrier

N_CELLS = 24

_N_HASHES = 3
_GROWTH_FACTOR = 4
_MAX_RETRIES = 12
_MAX_ROUNDS = 48
_EMPTY_DIGESTS = "cast(array() AS array<bigint>)"


def with_fingerprint(
    docs: DataFrame, text_col: str = "text", prefix: str = "", n_cells: int = N_CELLS
) -> DataFrame:
    """Add or replace `<prefix>paragraphs` (paragraph digests) and `<prefix>fingerprint` (their serialized sketch).

    A paragraph is a non-blank line with surrounding whitespace trimmed. Order and duplicates are ignored.
    Null and blank texts have no paragraphs and share the same fingerprint. All rows and other columns are preserved.
    """
    if n_cells < _N_HASHES:
        raise ValueError(f"a sketch needs at least {_N_HASHES} cells")
    with_digests = docs.withColumns(
        columns({f"{prefix}paragraphs": paragraph_digests(text_col)})
    )
    sketch = _build_sketch(f"{prefix}paragraphs", str(n_cells))
    return with_digests.withColumns(
        columns({f"{prefix}fingerprint": _serialize_sketch(sketch, n_cells)})
    )


def compare_versions(
    pairs: DataFrame, old_prefix: str, new_prefix: str, output_col: str = "difference"
) -> DataFrame:
    """Add or replace `output_col` with a diff of two versions. Apply `with_fingerprint` with both prefixes first.

    The struct holds the `removed` and `added` digests, the `n_cells` needed for peeling, and `likeness`: the
    Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """
    n_old = f"size({old_prefix}paragraphs)"
    jaccard = f"nvl(try_divide({n_old} - size(d.removed), {n_old} + size(d.added)), IF(d IS NULL, NULL, 1D))"
    diff_struct = struct(
        removed="d.removed", added="d.added", n_cells="d.n_cells", likeness=jaccard
    )
    return select_with_optimizer_barrier(
        pairs.drop(output_col),
        "*",
        **{
            output_col: _let(
                "d", _difference_with_retries(old_prefix, new_prefix), diff_struct
            )
        },
    )


def paragraph_digests(text_col: str) -> str:
    """Return SQL for the 64-bit digests of a text's distinct paragraphs."""
    paragraphs = rf"transform(split(coalesce({text_col}, ''), '\n'), line -> btrim(line, ' \t\r'))"
    return f"array_distinct(transform(array_remove({paragraphs}, ''), paragraph -> xxhash64(paragraph)))"


def fingerprint_difference(old: str, new: str) -> str:
    """Return SQL for struct(removed, added, n_cells): the symmetric difference, decoded from two fingerprints alone.

    The result is null if the difference exceeds the sketch capacity, the sketch sizes differ, or either input is null.
    """
    old_size, new_size = (
        f"int(substring_index({fingerprint}, ':', 1))" for fingerprint in (old, new)
    )
    return f"IF({old_size} = {new_size}, {_let('size', old_size, _peel(_parse_sketch(old), _parse_sketch(new), 'size'))}, NULL)"


def _difference_with_retries(old_prefix: str, new_prefix: str) -> str:
    """Apply `fingerprint_difference` to the prefixed columns, retrying with larger sketches until peeling succeeds."""
    initial_size = f"bigint(substring_index({old_prefix}fingerprint, ':', 1))"
    retry_sizes = f"transform(sequence(1, {_MAX_RETRIES}), k -> int(least({initial_size} * pow({_GROWTH_FACTOR}, k), {2**30})))"
    # Peeling empties one cell per digest, so it needs at least as many cells as the difference in paragraph counts.
    is_too_small = (
        f"size < abs(size({old_prefix}paragraphs) - size({new_prefix}paragraphs))"
    )
    retry = _peel(
        _build_sketch(f"{old_prefix}paragraphs", "size"),
        _build_sketch(f"{new_prefix}paragraphs", "size"),
        "size",
    )
    first_attempt = fingerprint_difference(
        f"{old_prefix}fingerprint", f"{new_prefix}fingerprint"
    )
    return f"aggregate({retry_sizes}, {first_attempt}, (found, size) -> IF(found IS NOT NULL OR {is_too_small}, found, {retry}))"


def _let(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _cell_struct(cell: str, count: str, digests: str, checksums: str) -> str:
    return f"struct({cell} AS cell, {count} AS count, {digests} AS digests, {checksums} AS checksums)"


def _hash_to_cells(digests: str, count: int, n_cells: str) -> str:
    """Map each digest to one cell per hash. Each hash uses its own third of the table, so the cells are distinct."""
    cell_indices = (
        f"int(pmod(xxhash64(digest, {k}), {n_cells} DIV {_N_HASHES})) * {_N_HASHES} + {k}"
        for k in range(_N_HASHES)
    )
    cells = array(
        _cell_struct(index, str(count), "digest", "hash(digest)")
        for index in cell_indices
    )
    return f"flatten(transform({digests}, digest -> {cells}))"


def _merge_cells(cells: str) -> str:
    """Merge cells with the same index and drop those that cancel out."""
    starts = "filter(sequence(0, size(ordered)), i -> NOT get(ordered, i).cell <=> get(ordered, i - 1).cell)"
    merged_cell = _cell_struct(
        "a.cell",
        "a.count + b.count",
        "a.digests ^ b.digests",
        "a.checksums ^ b.checksums",
    )
    # Inside a lambda, `slice` would copy the whole array for each run.
    rest = "transform(sequence(starts[run] + 1, end - 1), i -> ordered[i])"
    first = "ordered[starts[run]]"
    run_sum = f"IF(end = starts[run] + 1, {first}, aggregate({rest}, {first}, (a, b) -> {merged_cell}))"
    sums = f"transform(slice(starts, 2, size(starts)), (end, run) -> {run_sum})"
    non_empty_cells = f"filter({sums}, sum -> sum.count <> 0 OR sum.digests <> 0 OR sum.checksums <> 0)"
    return _let(
        "ordered", f"sort_array({cells})", _let("starts", starts, non_empty_cells)
    )


def _build_sketch(digests: str, n_cells: str) -> str:
    return _merge_cells(_hash_to_cells(digests, 1, n_cells))


def _peel(old_sketch: str, new_sketch: str, n_cells: str) -> str:
    """Subtract two sketches and iteratively peel pure cells. The result is null unless every cell ends up empty."""
    negated = f"transform({new_sketch}, c -> {_cell_struct('c.cell', '-c.count', 'c.digests', 'c.checksums')})"

    def state_struct(cells: str, removed: str, added: str) -> str:
        return f"struct({cells} AS cells, {removed} AS removed, {added} AS added)"

    def pure_digests_expr(count: int) -> str:
        return f"array_distinct(filter(state.cells, c -> c.count = {count} AND c.checksums = hash(c.digests)).digests)"

    updated_cells = f"concat(state.cells, {_hash_to_cells('gone', -1, n_cells)}, {_hash_to_cells('come', 1, n_cells)})"
    next_state = state_struct(
        _merge_cells(updated_cells),
        "concat(state.removed, gone)",
        "concat(state.added, come)",
    )
    step = _let(
        "gone",
        pure_digests_expr(1),
        _let(
            "come",
            pure_digests_expr(-1),
            f"IF(size(gone) + size(come) > 0, {next_state}, NULL)",
        ),
    )
    initial_state = state_struct(
        _merge_cells(f"concat({old_sketch}, {negated})"), _EMPTY_DIGESTS, _EMPTY_DIGESTS
    )
    result = f"struct(sort_array(last.removed) AS removed, sort_array(last.added) AS added, {n_cells} AS n_cells)"
    return f"""aggregate(
        sequence(1, {_MAX_ROUNDS}),
        {initial_state},
        (state, round) -> IF(array_size(state.cells) > 0, {step}, state),
        last -> IF(array_size(last.cells) = 0, {result}, NULL))"""


def _serialize_sketch(sketch: str, n_cells: int) -> str:
    """Serialize a sketch as `<n_cells>:` followed by comma-separated `cell.count.digests.checksums` entries."""
    cells = f"transform({sketch}, c -> concat_ws('.', c.cell, c.count, c.digests, c.checksums))"
    return f"concat('{n_cells}:', array_join({cells}, ','))"


def _parse_sketch(fingerprint: str) -> str:
    cells = f"array_remove(split(substring_index({fingerprint}, ':', -1), ','), '')"
    cell = _cell_struct(
        "int(fields[0])", "int(fields[1])", "bigint(fields[2])", "int(fields[3])"
    )
    return rf"transform(transform({cells}, written -> split(written, r'\.')), fields -> {cell})"

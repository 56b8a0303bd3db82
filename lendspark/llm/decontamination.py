"""Finding benchmark items inside documents by SimHash, with built-in functions only.

A *window* is a run of a document's word shingles that is as long as some item, or a whole document that is a little
shorter. Windows and items get 64-bit SimHash fingerprints of their weighted shingles (Charikar, 2002). A multi-index
over blocks of bits finds every item whose fingerprint is within the radius of a window's (Norouzi et al., 2012), and
the exact weighted Jaccard similarity of the shingles decides.

A window's similarity to any item is at most the share of its weight that lies in shingles of the benchmark. Windows
for which that share is too low are not fingerprinted, which changes no result and spares most of a corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame

from lendspark.functions.sql import array, literal, named_columns
from lendspark.llm.corpus import DIGEST, VALID_TEXT, join_distinct_texts, anti_join
from lendspark.operators.joins import lookup_join, sparse_join
from lendspark.operators.projections import select_with_optimizer_barrier
from lendspark.runtime import materialize_columnar, spread
from lendspark.session import get_shuffle_partitions

_WORDS = rf"array_remove(split(lower({VALID_TEXT}), r'[^\p{{L}}\p{{M}}\p{{N}}]+'), '')"

# SimHash needs a counter per bit. Four counters of 16 bits share a long, so bit j + 16k is counted in long j.
# The two limits keep a window's counters below 2^14, and the running sums over two windows below 2^15.
_N_LONGS = 16
_ONE_PER_COUNTER = f"{0x0001_0001_0001_0001}L"
_MAX_WINDOW = 512
_MAX_WEIGHT = 31

# Hits are summed up over this many positions before they are shuffled. It affects only the cost.
_CELL_SHINGLES = 8


@dataclass(frozen=True)
class LeakRule:
    """A window is a leak of an item if their fingerprints are within `radius` bits and they reach `min_similarity`.

    `n_blocks` affects only the cost: fewer blocks give fewer false candidates and a larger index.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    n_blocks: int = 5

    def __post_init__(self) -> None:
        is_usable = (
            self.shingle_words > 0 and 0 < self.min_similarity <= 1 and self.radius >= 0
        )
        if not is_usable or not 2 <= self.n_blocks <= 64:
            raise ValueError(f"not a usable rule: {self}")


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """(doc_id, contaminated, leaks) for every row of `docs` (doc_id, text), against `benchmark` (item_id, text).

    `leaks` has the best window for each item found, as (item_id, similarity, distance, first_word, n_words), with
    words counted from 0. Words are runs of letters and digits in lower case. A shingle weighs less the more items
    have it. An item of over 512 shingles is cut into equal parts, any of which is a leak. Equal items count once,
    under their least id. Null and empty texts, and those shorter than a shingle, match nothing on either side.
    A text shorter than an item is compared whole if it has at least the share `min_similarity` of its length.
    Repeated rows repeat their result, ids are only carried along, and other columns are ignored.
    """
    found = "array_sort(collect_list(struct(item_id, similarity, distance, first_word, n_words)))"
    per_text = materialize_columnar(
        _find_leaks(docs, benchmark, rule)
        .groupBy("digest")
        .agg(*named_columns(leaks=found))
    )
    rows = lookup_join(
        docs.select("doc_id", *named_columns(digest=DIGEST)),
        per_text,
        ["digest"],
        "left",
    )
    return rows.select(
        "doc_id",
        *named_columns(contaminated="leaks IS NOT NULL", leaks="nvl(leaks, array())"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """The rows of `docs`, with all their columns, in which `contamination` finds nothing."""
    return anti_join(docs, _find_leaks(docs, benchmark, rule), {"digest": DIGEST})


def hamming_join(
    fingerprints: DataFrame, targets: DataFrame, keys: list[str], rule: LeakRule
) -> DataFrame:
    """Join each `fingerprint` once to each `target` that has its `keys` and differs in `distance` <= radius bits.

    Such a pair differs by at most radius // n_blocks bits in some block. So the index lists every value that near
    to a target's block, and a fingerprint looks up only its own blocks.
    """
    bounds = [64 * block // rule.n_blocks for block in range(rule.n_blocks + 1)]
    reach = rule.radius // rule.n_blocks

    def blocks(bits: str) -> list[str]:
        return [
            f"shiftrightunsigned({bits}, {low}) & {2 ** (high - low) - 1}L"
            for low, high in pairwise(bounds)
        ]

    single_bits = [
        [1 << bit for bit in range(high - low)] for low, high in pairwise(bounds)
    ]
    flips = [
        [sum(some) for n in range(reach + 1) for some in combinations(bits, n)]
        for bits in single_bits
    ]
    exact = targets.selectExpr(
        "*", f"posexplode({array(blocks('target'))}) AS (block, exact)"
    )
    near = exact.selectExpr("*", f"explode({literal(flips)}[block]) AS flip")
    index = near.select(*targets.columns, "block", *named_columns(bits="exact ^ flip"))
    probes = fingerprints.selectExpr(
        "*", f"posexplode({array(blocks('fingerprint'))}) AS (block, bits)"
    )
    met = lookup_join(probes, index, [*keys, "block", "bits"])
    close = met.select(
        "*", *named_columns(distance="bit_count(fingerprint ^ target)")
    ).filter(f"distance <= {rule.radius}")
    agreeing = array(
        f"bit_count({block}) <= {reach}" for block in blocks("fingerprint ^ target")
    )
    return close.filter(f"block = array_position({agreeing}, TRUE) - 1").drop(
        "block", "bits"
    )


def _find_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """The best window for each distinct text and item."""
    parts = materialize_columnar(_split_benchmark_items(benchmark, rule))
    [(n_parts, sizes)] = parts.selectExpr(
        "count(*)", "array_sort(collect_set(size(shingles)))"
    ).collect()
    sizes = sizes or [1]
    top_weight = min(max(n_parts, 1).bit_length(), _MAX_WEIGHT)
    holders = parts.select(
        *named_columns(shingle="explode(array_distinct(shingles))")
    ).groupBy("shingle")
    rarity = f"length(bin({n_parts} DIV count(*)))"
    weights = materialize_columnar(
        holders.agg(*named_columns(weight=f"least({rarity}, {top_weight})"))
    )
    items = materialize_columnar(_item_fingerprints(parts, weights))

    stretches = _repartition_spans(
        materialize_columnar(
            _find_candidate_spans(spread(docs.select("text")), weights, sizes, rule)
        )
    )
    sums = materialize_columnar(
        _compute_prefix_sums(stretches, weights, top_weight, rule)
    )
    windows = _window_fingerprints(spread(sums), sizes, rule)
    candidates = materialize_columnar(
        hamming_join(windows, items.select("part", "size", "target"), ["size"], rule)
    )

    leaks = _score_candidates(candidates, stretches, items, rule).filter(
        f"similarity >= {rule.min_similarity}D"
    )
    window = f"struct(similarity, distance, first_word, n_shingles + {rule.shingle_words - 1} AS n_words)"
    best = f"max_by({window}, struct(similarity, -first_word, n_shingles, -distance))"
    return (
        leaks.groupBy("digest", "item_id")
        .agg(*named_columns(best=best))
        .select("digest", "item_id", "best.*")
    )


def _score_candidates(
    candidates: DataFrame, stretches: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """The weighted Jaccard similarity of each candidate's window and item, on the shingles' own text and counts."""
    shingled = stretches.select(
        "digest",
        "origin",
        *named_columns(shingles=_shingles_expr("0", _shingle_count_expr(rule), rule)),
    )
    cut = named_columns(
        shingles="slice(shingles, at + 1, size)", first_word="origin + at"
    )
    windows = candidates.join(shingled, ["digest", "origin"]).select(
        *candidates.columns, *cut
    )
    paired = lookup_join(
        windows, items.select("part", "item_id", "item_weight", "terms"), ["part"]
    )
    in_window = "size(shingles) - size(array_remove(shingles, term.shingle))"
    shared = f"aggregate(terms, 0L, (sum, term) -> sum + term.weight * least(term.count, {in_window}))"
    facts = ["digest", "item_id", "distance", "first_word"]
    weighed = select_with_optimizer_barrier(
        paired,
        *facts,
        n_shingles="size(shingles)",
        shared=shared,
        both="weight + item_weight",
    )
    return weighed.select(
        *facts, "n_shingles", *named_columns(similarity="shared / (both - shared)")
    )


def _shingle_count_expr(rule: LeakRule) -> str:
    """SQL for the number of shingles of the array `words`."""
    return f"(size(words) - {rule.shingle_words - 1})"


def _shingles_expr(first: str, count: str, rule: LeakRule) -> str:
    """SQL for one or more consecutive shingles of the array `words`."""
    return f"transform(sequence({first}, {first} + {count} - 1), i -> {_shingle_expr('i', rule)})"


def _shingle_expr(first: str, rule: LeakRule) -> str:
    return f"concat_ws(' ', {_shingle_words('words', first, rule)})"


def _shingle_words(words: str, first: str, rule: LeakRule) -> str:
    """The words of one shingle as SQL arguments. Inside a lambda, `slice` would copy the whole array each time."""
    return ", ".join(
        f"{words}[{first} + {place}]" for place in range(rule.shingle_words)
    )


def _with_words(
    texts: DataFrame, rule: LeakRule, *keep: str, **expressions: str
) -> DataFrame:
    """The texts that have a shingle, as `words` and `n_shingles`."""
    split = select_with_optimizer_barrier(texts, *keep, **expressions, words=_WORDS)
    return split.select(
        "*", *named_columns(n_shingles=_shingle_count_expr(rule))
    ).filter("n_shingles > 0")


def _split_benchmark_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """(shingles, item_id, part) for each distinct item, or part of a long one."""
    items = _with_words(benchmark, rule, "item_id").select(
        "*", *named_columns(n=f"ceil(n_shingles / {_MAX_WINDOW})")
    )
    numbered = items.select("*", *named_columns(k="explode(sequence(0L, n - 1))"))
    first, end = (f"int({k} * n_shingles DIV n)" for k in ("k", "(k + 1)"))
    parts = numbered.select(
        "item_id",
        *named_columns(shingles=_shingles_expr(first, f"{end} - {first}", rule)),
    )
    distinct = parts.groupBy("shingles").agg(*named_columns(item_id="min(item_id)"))
    return distinct.select(
        "*", *named_columns(part="unhex(left(sha2(to_json(shingles), 256), 32))")
    )


def _simhash_counters(weight: str) -> dict[str, str]:
    """SQL for what a shingle adds to the packed counters: its weight wherever its hash has a one."""
    ones = (
        f"(shiftrightunsigned(xxhash64(shingle), {j}) & {_ONE_PER_COUNTER})"
        for j in range(_N_LONGS)
    )
    return {f"counters_{j}": f"{bits} * {weight}" for j, bits in enumerate(ones)}


def _simhash_from_counters(counters: list[str], weight: str) -> str:
    """SQL for the fingerprint: the bits whose counters exceed half the weight, which then carry into bit 14."""
    shortfall = f"({2**14 - 1} - {weight} DIV 2) * {_ONE_PER_COUNTER}"
    carries = (
        f"shiftright({packed} + {shortfall}, 14) & {_ONE_PER_COUNTER}"
        for packed in counters
    )
    return " | ".join(f"shiftleft({bits}, {j})" for j, bits in enumerate(carries))


def _item_fingerprints(parts: DataFrame, weights: DataFrame) -> DataFrame:
    """Each part's `size`, `item_weight`, fingerprint (`target`) and counted, weighted shingles (`terms`)."""
    shingles = parts.select(
        "part", "item_id", *named_columns(shingle="explode(shingles)")
    )
    terms = lookup_join(
        shingles.groupBy("part", "item_id", "shingle").count(), weights, ["shingle"]
    )
    counters = [
        f"sum({added})" for added in _simhash_counters("weight * count").values()
    ]
    figures = named_columns(
        size="int(sum(count))",
        item_weight="sum(weight * count)",
        target=_simhash_from_counters(counters, "sum(weight * count)"),
        terms="collect_list(struct(shingle, weight, count))",
    )
    return terms.groupBy("part", "item_id").agg(*figures)


def _find_candidate_spans(
    texts: DataFrame, weights: DataFrame, sizes: list[int], rule: LeakRule
) -> DataFrame:
    """(digest, origin, stretch): the stretches of distinct texts that hold enough shingles of the benchmark.

    A text is divided into steps as long as the longest window. A stretch holds whole all windows that start in one
    step and could be a leak, so it lies in that step and the next. It is given as its words with spaces between them.
    """
    longest = sizes[-1]

    def key(words: str, first: str) -> str:
        return f"xxhash64({_shingle_words(words, first, rule)})"

    known = weights.select(
        *named_columns(key=key("split(shingle, ' ')", "0"))
    ).distinct()
    places = _with_words(texts, rule, digest=DIGEST).select(
        "*", *named_columns(at="explode(sequence(0, n_shingles - 1))")
    )
    hits = sparse_join(
        places.select("digest", "at", *named_columns(key=key("words", "at"))),
        known,
        ["key"],
    )
    shortest_window = rule.min_similarity * sizes[0]
    least_hits = math.floor(rule.min_similarity * shortest_window)
    spans = _spans_around_hits(
        _hits_per_step(hits, longest).filter(f"n_hits >= {least_hits}"), longest, rule
    )
    wanted = materialize_columnar(
        spans.groupBy("digest").agg(
            *named_columns(spans="collect_list(struct(origin, end))")
        )
    )

    suspects = _with_words(join_distinct_texts(texts, wanted), rule, "digest", "spans")
    length = "least(end, n_shingles) - origin"
    stretch = (
        f"concat_ws(' ', slice(words, origin + 1, {length} + {rule.shingle_words - 1}))"
    )
    located = suspects.selectExpr("*", "inline(spans)")
    return located.select("digest", "origin", *named_columns(stretch=stretch))


def _hits_per_step(hits: DataFrame, longest: int) -> DataFrame:
    """The `first_hit` and `last_hit` in each `step` of a text and the next, and at most how many there are, `n_hits`.

    Copies of a text repeat its hits. In a short cell the distance from first to last bounds the distinct ones
    closely, whereas a distinct count would shuffle every hit.
    """
    cells = hits.groupBy(
        "digest",
        *named_columns(
            own_step=f"at - at % {longest}", cell=f"at DIV {_CELL_SHINGLES}"
        ),
    ).agg(
        *named_columns(
            first_hit="min(at)",
            last_hit="max(at)",
            n_hits="least(count(*), max(at) - min(at) + 1)",
        )
    )
    steps = cells.select(
        "*", *named_columns(step=f"explode(array(own_step, own_step - {longest}))")
    ).filter("step >= 0")
    figures = named_columns(
        first_hit="min(first_hit)", last_hit="max(last_hit)", n_hits="sum(n_hits)"
    )
    return steps.groupBy("digest", "step").agg(*figures)


def _spans_around_hits(steps: DataFrame, longest: int, rule: LeakRule) -> DataFrame:
    """(digest, origin, end): the span around its hits that a leak which starts in each `step` can cover.

    Shingles outside the benchmark weigh the most, so they are at most the share 1 - `min_similarity` of a leak's.
    No span ends within a text's first step, where its stretch could be taken for the whole of a short text.
    """
    longest_leak = f"least(n_hits / {rule.min_similarity}D, {longest})"
    margin = f"int(ceil((1 - {rule.min_similarity}D) * {longest_leak}))"
    origin = f"greatest(first_hit - {margin}, step)"
    end = f"greatest(least(last_hit + 1 + {margin}, step + {2 * longest}), {longest})"
    return steps.filter(f"{origin} < step + {longest}").select(
        "digest", *named_columns(origin=origin, end=end)
    )


def _repartition_spans(stretches: DataFrame) -> DataFrame:
    """(digest, origin, words), partitioned by stretch so that their many shingles need no shuffle of their own.

    The work per byte is high, so the partitions are fixed rather than merged by their size.
    """
    dealt = stretches.repartition(
        get_shuffle_partitions(stretches.sparkSession), "digest", "origin"
    )
    return dealt.select("digest", "origin", *named_columns(words="split(stretch, ' ')"))


def _compute_prefix_sums(
    stretches: DataFrame, weights: DataFrame, top_weight: int, rule: LeakRule
) -> DataFrame:
    """For each stretch, `sums[i]` over its first i shingles: all weight, weight in the benchmark, and counters."""
    places = stretches.select(
        "*", *named_columns(at=f"explode(sequence(0, {_shingle_count_expr(rule)} - 1))")
    )
    shingles = places.select(
        "digest", "origin", "at", *named_columns(shingle=_shingle_expr("at", rule))
    )
    weight = f"nvl(weight, {top_weight})"
    added = {"weight": weight, "known": "nvl(weight, 0)", **_simhash_counters(weight)}
    so_far = "OVER (PARTITION BY digest, origin ORDER BY at ROWS UNBOUNDED PRECEDING)"
    running = {name: f"sum({value}) {so_far}" for name, value in added.items()}
    summed = lookup_join(shingles, weights, ["shingle"], "left").select(
        "digest", "origin", "at", *named_columns(**running)
    )
    nothing = f"struct(-1 AS at, {', '.join(f'0L AS {name}' for name in added)})"
    sums = f"array_prepend(sort_array(collect_list(struct(at, {', '.join(added)}))), {nothing})"
    return summed.groupBy("digest", "origin").agg(*named_columns(sums=sums))


def _window_fingerprints(
    sums: DataFrame, sizes: list[int], rule: LeakRule
) -> DataFrame:
    """(digest, origin, at, size, weight, fingerprint) for every offset and item size that could be a leak."""

    def inside(name: str) -> str:
        return f"(sums[end].{name} - sums[at].{name})"

    left_in_step = f"{sizes[-1]} - origin % {sizes[-1]}"
    starts = sums.select(
        "*",
        *named_columns(
            at=f"explode(sequence(0, least({left_in_step}, size(sums) - 1) - 1))"
        ),
    )
    sized = starts.select(
        "*", *named_columns(size=f"explode({array(map(str, sizes))})")
    )
    windows = sized.select("*", *named_columns(end="least(at + size, size(sums) - 1)"))
    is_window = (
        f"end = at + size OR origin + at = 0 AND end >= {rule.min_similarity}D * size"
    )
    share = f"IF({is_window}, {inside('known')} / {inside('weight')}, 0)"
    figures = {name: inside(name) for name in ("weight", *_simhash_counters("1"))}
    place = ["digest", "origin", "at", "size"]
    counted = select_with_optimizer_barrier(
        windows.filter(f"{share} >= {rule.min_similarity}D"), *place, **figures
    )
    return select_with_optimizer_barrier(
        counted,
        *place,
        "weight",
        fingerprint=_simhash_from_counters(list(_simhash_counters("1")), "weight"),
    )

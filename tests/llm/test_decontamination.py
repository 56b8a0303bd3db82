"""Test benchmark contamination detection against a brute-force reference that fingerprints every window."""

import random
from collections import Counter

import numpy as np
import pytest
import regex
import xxhash

from lendspark.llm import decontamination
from lendspark.llm.decontamination import (
    LeakRule,
    detect_contamination,
    drop_contaminated,
    hamming_join,
)
from lendspark.llm.jobs import benchmark_leaks
from lendspark.runtime import create_local_dataframe, materialize_columnar
from tests.llm.corpora import (
    LARGE_DATA_CONF,
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_text,
)
from tests.support import (
    AS_IF_HUGE,
    assert_same_rows,
    physical_plan,
    read_records,
    settings,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def shingles(text: str | None, n: int) -> list[str]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return [" ".join(words[start : start + n]) for start in range(len(words) - n + 1)]


def brute_force_leaks(
    text: str | None, items: list[tuple], rule: LeakRule
) -> list[tuple]:
    distinct_items = {
        tuple(shingles(item, rule.shingle_words)): item_id
        for item_id, item in sorted(items, reverse=True)
    }
    distinct_items.pop((), None)
    doc_freq = Counter(shingle for item in distinct_items for shingle in set(item))

    def idf_weight(shingle: str) -> int:
        return (len(distinct_items) // max(doc_freq[shingle], 1)).bit_length()

    def compute_simhash_votes(sequence) -> np.ndarray:
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in sequence],
            np.uint64,
        )
        signs = (
            2 * (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int) - 1
        )
        return signs * np.array(list(map(idf_weight, sequence)))[:, None]

    doc_shingles = shingles(text, rule.shingle_words)
    leaks = []
    doc_votes = compute_simhash_votes(doc_shingles)
    for item, item_id in distinct_items.items():
        item_simhash = compute_simhash_votes(item).sum(axis=0) > 0
        candidates = []
        length = min(len(doc_shingles), len(item))
        for start in range(
            len(doc_shingles) - length + 1
            if length >= rule.min_similarity * len(item)
            else 0
        ):
            distance = int(
                (
                    (doc_votes[start : start + len(item)].sum(axis=0) > 0)
                    != item_simhash
                ).sum()
            )
            if distance <= rule.radius:
                a, b = Counter(doc_shingles[start : start + len(item)]), Counter(item)
                intersection, union = (
                    sum(map(idf_weight, counts.elements())) for counts in (a & b, a | b)
                )
                candidates.append((intersection / union, -start, distance))
        if candidates and max(candidates)[0] >= rule.min_similarity:
            similarity, start, distance = max(candidates)
            leaks.append(
                (item_id, similarity, distance, -start, length + rule.shingle_words - 1)
            )
    return sorted(leaks)


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    template = make_text(rng, 9)
    items = [
        make_text(rng, n, lang)
        for n, lang in [(5, "en"), (14, "de"), (30, "fr"), (30, "en"), (80, "en")]
    ]
    items += [f"{template} {make_text(rng, 20)}" for _ in range(4)] + ["la li " * 10]
    texts = [
        f"{make_text(rng, rng.randint(0, 200))} {item} {make_text(rng, rng.randint(0, 50))}"
        for item in items
    ]
    texts += [
        f"{make_text(rng, 70 + n)} {apply_random_edits(rng, items[4], n % 4)} {make_text(rng, 9)}"
        for n in range(12)
    ]
    texts += [
        items[3].upper().replace(" ", ",\n"),
        " ".join(items),
        f"{template} {make_text(rng, 40)}",
        items[4][:200],
    ]
    texts += [make_text(rng, 100) for _ in range(5)] + [texts[1]] * 50
    texts += [
        " ".join(items[4].split()[start:end])
        for start, end in [(0, 78), (3, 80), (5, 72), (0, 60)]
    ]
    return list(enumerate(texts)), [
        *enumerate([*items, items[2], "too short", "", None])
    ]


@pytest.mark.parametrize(
    "rule, limits",
    [
        (LeakRule(), {}),
        (LeakRule(), LARGE_DATA_CONF),
        (LeakRule(2, 0.6, 9, 4), AS_IF_HUGE),
    ],
    ids=["as_small", "as_large", "as_huge"],
)
def test_detected_leaks_match_brute_force(spark, rule, limits):
    rows, items = make_contaminated_corpus()
    rows += [row for row in make_edge_case_rows() if len(row[1] or "") < 1_000]
    with settings(spark, limits):
        actual = detect_contamination(
            make_documents_df(spark, rows),
            create_local_dataframe(spark, items, BENCHMARK_SCHEMA),
            rule,
        ).collect()

    leaks_by_text = {
        text: brute_force_leaks(text, items, rule)
        for text in {text for _, text in rows}
    }
    expected = [
        (doc_id, bool(leaks_by_text[text]), leaks_by_text[text])
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.contaminated, list(map(tuple, row.leaks))) for row in actual],
        expected,
    )
    assert any(
        similarity < 1
        for text_leaks in leaks_by_text.values()
        for _, similarity, *_ in text_leaks
    )


@pytest.fixture(scope="module")
def stored_steps(spark) -> list:
    """Capture the DataFrames materialized for a 620-word document that contains the shorter of two benchmark items."""
    rng = random.Random(4)
    items = [make_text(rng, 20), make_text(rng, 100)]
    materialized_dfs = []
    docs_df = make_documents_df(
        spark, [(1, f"{make_text(rng, 320)} {items[0]} {make_text(rng, 280)}")]
    )

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize_columnar(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(decontamination, "materialize_columnar", materialize_spy)
        assert (
            detect_contamination(
                docs_df,
                create_local_dataframe(spark, enumerate(items), BENCHMARK_SCHEMA),
            )
            .first()
            .contaminated
        )
    return materialized_dfs


@pytest.fixture
def shuffled_columns(stored_steps, capsys) -> list[set[str]]:
    """Return the input columns of each shuffle of corpus data."""
    for df in stored_steps:
        df.explain("formatted")
    exchange_inputs = regex.findall(
        r"\) Exchange\nInput.*digest#.*", capsys.readouterr().out
    )
    assert exchange_inputs
    return [
        set(regex.findall(r"(\w+)#", exchange_input))
        for exchange_input in exchange_inputs
    ]


def test_shingles_and_simhash_counters_are_not_shuffled(shuffled_columns):
    assert not any(
        columns & {"shingle", "shingles", "words"} or len(columns) > 16
        for columns in shuffled_columns
    )


def test_only_words_near_a_match_are_fingerprinted(stored_steps):
    [passages_df] = [df for df in stored_steps if "stretch" in df.columns]
    assert 20 <= sum(len(row.stretch.split()) for row in passages_df.collect()) <= 30


def test_hits_are_hash_aggregated_before_shuffle(stored_steps, shuffled_columns):
    [candidates_df] = [df for df in stored_steps if "spans" in df.columns]
    assert (
        regex.findall(r"(\w+)Aggregate\(keys?=\[digest", physical_plan(candidates_df))[
            -1
        ]
        == "Hash"
    )
    assert not any(
        "at" in columns and "part" not in columns for columns in shuffled_columns
    )


@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(1, 0.5), LeakRule(min_similarity=1.0)], ids=str
)
def test_truncated_item_detection_matches_brute_force_at_every_offset(spark, rule):
    rng = random.Random(5)
    items = [(1, make_text(rng, 24)), (2, make_text(rng, 34))]
    # Embed synthetic items, complete or truncated at either end, at the start, middle or end of a document.
    slices = [slice(None), slice(2, None), slice(-2), slice(-6)]
    excerpts = [
        " ".join(item.split()[word_slice]) for _, item in items for word_slice in slices
    ]
    texts = [
        f"{make_text(rng, n)} {text} {make_text(rng, m)}"
        for text in excerpts
        for n in range(40)
        for m in (0, 12)
    ]
    texts += texts[::3]
    actual = detect_contamination(
        make_documents_df(spark, enumerate(texts)),
        create_local_dataframe(spark, items, BENCHMARK_SCHEMA),
        rule,
    ).collect()
    expected = [
        (doc_id, brute_force_leaks(text, items, rule))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.leaks))) for row in actual], expected
    )


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(radius=3, n_blocks=4), LeakRule(radius=0, n_blocks=2)],
    ids=str,
)
def test_hamming_join_returns_each_pair_within_radius_once(spark, rule):
    rng = random.Random(2)
    targets = [rng.getrandbits(64) for _ in range(20)]
    probes = {
        target ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for target in targets
        for n in range(18)
    }

    def make_df(values, column: str):
        return create_local_dataframe(
            spark,
            [(1, value - 2**63) for value in values],
            f"size int, {column} bigint",
        )

    matches_df = hamming_join(
        make_df(probes, "fingerprint"), make_df(targets, "target"), ["size"], rule
    )
    pairs = [
        (probe - 2**63, target - 2**63, (probe ^ target).bit_count())
        for probe in probes
        for target in targets
    ]
    assert_same_rows(
        matches_df.select("fingerprint", "target", "distance"),
        [p for p in pairs if p[2] <= rule.radius],
    )


def test_drops_only_contaminated_rows_regardless_of_text_and_item_length(spark):
    rng = random.Random(3)
    long_item = make_text(rng, 3_000)
    item = make_text(rng, 20)
    contaminated_rows = [
        (1, f"{make_text(rng, 30_000)} {item}"),
        (2, long_item[4_000:13_000]),
        (None, item),
        (3, item),
        (3, item),
    ]
    contaminated_rows += [(4, item.rpartition(" ")[0])]
    docs_df = make_documents_df(spark, [*contaminated_rows, *make_edge_case_rows()])
    clean_df = drop_contaminated(
        docs_df,
        create_local_dataframe(spark, [(None, item), (1, long_item)], BENCHMARK_SCHEMA),
    )
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), make_edge_case_rows())


def test_empty_benchmark_flags_no_documents(spark):
    result_df = detect_contamination(
        make_documents_df(spark, [(1, "one two three four five six")]),
        create_local_dataframe(spark, [], BENCHMARK_SCHEMA),
    )
    assert_same_rows(result_df, [(1, False, [])])


def test_benchmark_leaks_job_counts_items_per_sample_document(spark, medium_dir):
    items = [row["text"] for row in read_records(medium_dir, "benchmark")]
    expected = [
        (row["doc_id"], sum(item in row["text"] for item in items))
        for row in read_records(medium_dir, "documents")
    ]
    assert_same_rows(
        benchmark_leaks(spark, medium_dir).select("doc_id", "n_items"), expected
    )

"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lendspark.llm import jaccard_join
from lendspark.llm.components import connected_components
from lendspark.llm.jaccard_join import drop_near_duplicates, similarity_groups
from lendspark.llm.jobs import similar_documents
from lendspark.llm.segment_index import SimilaritySettings, build_probes_and_members
from lendspark.runtime import create_local_dataframe
from lendspark.session import TASK_ROWS
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_text,
)
from tests.support import AS_IF_HUGE, assert_same_rows, read_records, settings


def shingle_set(text: str | None, n: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def find_similar_pairs(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    overlaps = (
        (i, j, len(sets[i] & sets[j])) for i, j in combinations(range(len(sets)), 2)
    )
    return [
        (i, j)
        for i, j, n in overlaps
        if n and 100 * n >= threshold_pct * (len(sets[i]) + len(sets[j]) - n)
    ]


def find_connected_components(
    n_nodes: int, edges: list[tuple[int, int]]
) -> list[set[int]]:
    components = [{node} for node in range(n_nodes)]
    for i, j in edges:
        if components[i] is not components[j]:
            merged = components[i] | components[j]
            for node in merged:
                components[node] = merged
    return components


def brute_force_clusters(
    rows: list[tuple], similarity: SimilaritySettings
) -> list[tuple]:
    sets = [shingle_set(text, similarity.shingle_words) for _, text in rows]
    pairs = find_similar_pairs(sets, similarity.percent)
    degrees = Counter(node for pair in pairs for node in pair)
    cluster_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in find_connected_components(len(rows), pairs)
    ]
    return [
        (doc_id, len(sets[i]), cluster_ids[i], degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def index(spark, texts: list[str], similarity: SimilaritySettings) -> tuple:
    rows = [
        (n, text.encode(), len(shingle_set(text, similarity.shingle_words)), 1)
        for n, text in enumerate(texts)
    ]
    nodes_df = create_local_dataframe(
        spark, rows, "node bigint, text binary, n_shingles bigint, copies bigint"
    )
    return build_probes_and_members(
        nodes_df.select("node", "text"), nodes_df.drop("text"), similarity
    )


def make_near_duplicates() -> list[tuple]:
    """Generate clusters of varied sizes near the thresholds: edit chains, a large star, prefixes and shared boilerplate."""
    rng, texts = random.Random(1), []
    for length in (1, 2, 3, 5, 8, 13, 21, 34, 50, 70, 105, 160, 400):
        texts.append(make_text(rng, length))
        texts += [texts[-1].upper(), f" {texts[-1]}\n"]
        for _ in range(4):
            texts.append(apply_random_edits(rng, texts[-1], 1 + length // 60))
    hub_text = make_text(rng, 120)
    prefix_words = make_text(rng, 90).split()
    boilerplate = make_text(rng, 30)
    texts += [apply_random_edits(rng, hub_text, rng.randint(0, 3)) for _ in range(70)]
    texts += [
        " ".join(prefix_words[:length])
        for length in (20, 22, 25, 31, 34, 38, 47, 52, 58, 70, 78, 90)
    ]
    texts += [f"{boilerplate} {make_text(rng, rng.randint(0, 12))}" for _ in range(50)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "similarity, limits",
    [
        (SimilaritySettings(3, 90), {}),
        (SimilaritySettings(5, 80), AS_IF_HUGE | {TASK_ROWS: "600"}),
    ],
    ids=["as_small", "as_huge"],
)
def test_clusters_and_degrees_match_brute_force(spark, similarity, limits):
    rows = make_near_duplicates()
    with settings(spark, limits):
        assert_same_rows(
            similarity_groups(make_documents_df(spark, rows), similarity),
            brute_force_clusters(rows, similarity),
        )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilaritySettings(1, 80, 1),
        SimilaritySettings(1, 50, 3),
        SimilaritySettings(2, 100),
    ],
    ids=str,
)
def test_probes_find_all_similar_pairs_with_long_posting_lists(spark, similarity):
    rng = random.Random(2)
    vocabulary = make_text(rng, 24).split()
    texts = list(
        {" ".join(rng.sample(vocabulary, rng.randint(1, 22))) for _ in range(260)}
    )
    texts += [text.upper() for text in texts[:20]]
    sets = [shingle_set(text, similarity.shingle_words) for text in texts]

    probe_keys = defaultdict(set)
    member_keys = defaultdict(set)
    with settings(spark, AS_IF_HUGE):
        for keys_by_node, df in zip(
            (probe_keys, member_keys), index(spark, texts, similarity)
        ):
            for row in df.collect():
                keys_by_node[row.node].add(row.list)
    pairs = find_similar_pairs(sets, similarity.percent)
    assert pairs
    for pair in pairs:
        assert all(
            probe_keys[i] & member_keys[j]
            for i, j in (pair, pair[::-1])
            if len(sets[i]) >= len(sets[j])
        )
    assert similarity.percent == 100 or any(
        key % 2 for keys in probe_keys.values() for key in keys
    ), "no deletion probed"


def test_shared_boilerplate_generates_no_candidates(spark):
    rng = random.Random(3)
    boilerplate = make_text(rng, 12)
    probes_df, members_df = index(
        spark,
        [f"{boilerplate} {make_text(rng, 60)}" for _ in range(300)],
        SimilaritySettings(3, 90),
    )
    assert members_df.count() > 0
    assert probes_df.count() == 0


def test_verification_input_is_bounded_for_many_small_clusters_just_below_threshold(
    spark, monkeypatch
):
    rng = random.Random(5)
    input_counts = []
    original_verify = jaccard_join._verify
    passage = make_text(rng, 100)
    suffixes = [make_text(rng, 9) for _ in range(150)]
    rows = list(
        enumerate(
            f"{passage} {suffix} {last_word}"
            for suffix in suffixes
            for last_word in ("one", "two")
        )
    )
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda *args: input_counts.append(args[0].count()) or original_verify(*args),
    )
    assert_same_rows(
        similarity_groups(make_documents_df(spark, rows), SimilaritySettings(3, 90)),
        brute_force_clusters(rows, SimilaritySettings(3, 90)),
    )
    assert sum(input_counts) < 12 * len(rows)


def test_job_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_records(small_dir, "documents")
    ]
    assert_same_rows(
        similar_documents(spark, small_dir),
        brute_force_clusters(rows, SimilaritySettings(3, 90)),
    )


@pytest.mark.parametrize(
    "limits", [{}, {TASK_ROWS: "600"}], ids=["in_one_tile", "in_many_tiles"]
)
def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, limits):
    rows = make_near_duplicates()
    docs_df = make_documents_df(spark, rows)
    with settings(spark, limits):
        deduplicated_df = drop_near_duplicates(docs_df)

    pairs = find_similar_pairs([shingle_set(text, 5) for _, text in rows], 80)
    representatives = {
        min(cluster, key=lambda i: (rows[i][0] is None, rows[i][0], i))
        for cluster in find_connected_components(len(rows), pairs)
    }
    assert deduplicated_df.schema.toNullable() == docs_df.schema.toNullable()
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[i] for i in representatives]
    )


def test_empty_input_returns_no_clusters(spark):
    assert similarity_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_handles_long_path_star_and_self_loops(spark):
    nodes = random.Random(4).sample(range(120), 120)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], node) for node in nodes[60:110]),
        (nodes[115], nodes[115]),
    ]
    expected = [
        (node, min(component))
        for node, component in enumerate(find_connected_components(120, edges))
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(
            create_local_dataframe(spark, edges * 2, "a bigint, b bigint")
        ),
        expected,
    )

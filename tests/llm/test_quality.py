"""Tests for the quality classifier: hand-computed statistics, tree splits vs. exhaustive search, and held-out accuracy."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from lendspark.llm.boosting import BoostingSettings, train_forest
from lendspark.llm.jobs import quality_scores
from lendspark.llm.quality import (
    document_statistics,
    fit_quality,
    score_quality,
    text_statistics,
)
from lendspark.runtime import create_local_dataframe
from tests import brute_force as brute
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_text
from tests.support import assert_same_rows, read_records

LABELS_SCHEMA = "doc_id bigint, label int"


def test_text_statistics_are_independent_of_adjacent_rows():
    text = "Buy buy now!\nBuy buy now!\n\nétagère 42 #"
    statistics = text_statistics(pa.array(["buy", text, "", "# #"]))
    expected = {
        "n_bytes": 41,
        "n_words": 9,
        "n_lines": 3,
        "longest_word_bytes": 9,
        "upper_case_share": 2 / 41,
        "non_ascii_share": 4 / 41,
        "symbol_share": 1 / 41,
        "doubled_word_share": 2 / 9,
        "distinct_word_share": 5 / 9,
        "top_word_share": 4 / 9,
        "top_pair_share": 2 / 9,
        "distinct_line_share": 2 / 3,
        "sentence_line_share": 2 / 3,
    }
    assert {name: statistics[name][1] for name in expected} == approx(expected)
    assert not any(values[2] for values in statistics.values())


def test_decision_stump_selects_highest_gain_split():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 9, (500, 4)).astype(float)
    labels = (values[:, 2] + rng.normal(0, 2, 500) > 5).astype(int)
    forest = train_forest(
        values, labels, BoostingSettings(n_trees=1, depth=1, feature_share=1.0)
    )

    base_score = brute.sigmoid(forest.base)

    def split_gain(right_mask: np.ndarray) -> float:
        children = (labels[right_mask], labels[~right_mask])
        return sum(
            (base_score - child).sum() ** 2
            / (len(child) * base_score * (1 - base_score) + 1)
            for child in children
        )

    best_gain = max(
        split_gain(values[:, feature] > threshold)
        for feature in range(4)
        for threshold in range(9)
    )
    assert split_gain(
        values[:, forest.features[0, 0]] > forest.thresholds[0, 0]
    ) == approx(best_gain)


def test_forest_learns_feature_interaction_and_matches_naive_traversal():
    rng = np.random.default_rng(2)
    values = rng.normal(size=(3_000, 3))
    labels = ((values[:, 0] > 0.3) != (abs(values[:, 1]) > 0.8)).astype(int)
    forest = train_forest(values[:2_500], labels[:2_500])
    scores = forest.scores(values[2_500:])
    assert np.mean((scores > 0.5) == labels[2_500:]) > 0.97

    for row, score in zip(values[2_500:2_520], scores):
        logit = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        assert score == approx(brute.sigmoid(logit))


def test_edge_case_rows_are_scored_and_equal_texts_get_equal_scores(spark):
    rng = random.Random(3)
    texts = [
        make_text(rng, 30) if n % 2 else make_text(rng, 30).upper().replace(" ", "!! ")
        for n in range(80)
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    stats_df = document_statistics(make_documents_df(spark, rows))
    forest = fit_quality(
        stats_df,
        create_local_dataframe(
            spark, [(n, n % 2) for n in [*range(60), 9_000]], LABELS_SCHEMA
        ),
        max_rows=50,
    )
    scored_rows = score_quality(stats_df, forest).collect()

    assert_same_rows([(row.doc_id,) for row in scored_rows], [row[:1] for row in rows])
    scores = {row.doc_id: row.score for row in scored_rows}
    assert all((scores[n] > 0.7) == n % 2 for n in range(60, 80))
    assert 0 < scores[9_000] == scores[9_001] < 1


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()[:4]], ids=["empty", "unlabelled"]
)
def test_scores_default_to_one_half_without_labels(spark, rows):
    stats_df = document_statistics(make_documents_df(spark, rows))
    scored_df = score_quality(
        stats_df,
        fit_quality(stats_df, create_local_dataframe(spark, [], LABELS_SCHEMA)),
    )
    assert [row.score for row in scored_df.collect()] == [0.5] * len(rows)


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    rows = {row.doc_id: row for row in quality_scores(spark, medium_dir).collect()}
    assert len(rows) == len(read_records(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in rows.values())
    held_out = [
        row
        for row in read_records(medium_dir, "labels")
        if rows[row["doc_id"]].held_out
    ]
    assert (
        np.mean([rows[row["doc_id"]].predicted == row["quality"] for row in held_out])
        > 0.97
    )

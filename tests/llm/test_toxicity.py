"""Tests for the toxicity CNN: agreement with a naive implementation, held-out accuracy, and per-language thresholds."""

import random
import shutil
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pytest import approx

from lendspark.llm import text_cnn, toxicity
from lendspark.llm.corpus import clean_labels
from lendspark.llm.jobs import toxicity_scores
from lendspark.llm.text_cnn import CnnSettings, HashedTexts, TextCnn, train_cnn
from lendspark.llm.toxicity import fit_toxicity, flag_by_language, score_toxicity
from lendspark.runtime import create_local_dataframe
from tests import brute_force as brute
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_text
from tests.support import assert_same_rows, read_records

# An insult that is made up for the test.
INSULT = "grobnix"
LABELS_SCHEMA = "doc_id bigint, label int"


@pytest.fixture
def random_model() -> TextCnn:
    rng = np.random.default_rng(1)
    filters = rng.normal(size=(3, 4, 5))
    filters[1:, 0] = filters[2:, 1] = 0
    return TextCnn(
        rng.normal(0, 0.2, (64, 5)),
        filters,
        rng.normal(size=4),
        rng.normal(0, 0.3, 4),
        np.array([0.1]),
    )


def test_scores_match_naive_convolution_regardless_of_chunk_size(
    random_model, monkeypatch
):
    rng, expected = random.Random(1), []
    texts = [make_text(rng, n) for n in (0, 1, 2, 30, 0, 9)]
    for text in texts:
        hashed = HashedTexts.of(pa.array([text]), 64)
        vectors = [
            random_model.embeddings[hashed.buckets[:, word_id]].sum(axis=0)
            for word_id in hashed.ids
        ]
        pooled = np.zeros(4)
        for start in range(len(vectors)):
            conv_output = sum(
                kernel_slice @ vector
                for kernel_slice, vector in zip(random_model.filters, vectors[start:])
            )
            pooled = np.maximum(pooled, conv_output + random_model.filter_biases)
        expected.append(brute.sigmoid(pooled @ random_model.weights + 0.1))
    assert random_model.scores(pa.array(texts)) == approx(expected)
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    assert random_model.scores(pa.array(texts)) == approx(expected)


def test_gradients_match_finite_differences(random_model):
    rng = random.Random(2)
    texts = pa.array([make_text(rng, n) for n in (8, 0, 3)])
    labels = np.array([1, 0, 0])
    weights = np.array([1, 2, 0.5])

    def compute_loss() -> float:
        return -weights @ np.log(abs(1 - labels - random_model.scores(texts)))

    for name, (indices, gradient) in random_model.gradients(
        HashedTexts.of(texts, 64), labels, weights
    ).items():
        params = getattr(random_model, name)
        loss_before = compute_loss()
        step = (
            1e-7
            * np.random.default_rng(3).normal(size=gradient.shape)
            * (params[indices] != 0)
        )
        params[indices] += step
        assert compute_loss() - loss_before == approx(
            (step * gradient).sum(), rel=1e-3
        ), name


def test_wide_filters_learn_word_order():
    rng = random.Random(3)
    labels = np.arange(600) % 2
    texts = [
        f"{make_text(rng, 3)} {'you fool' if label else 'fool you'} {make_text(rng, 3)}"
        for label in labels
    ]
    model = train_cnn(pa.array(texts[:500]), labels[:500], np.ones(500))
    assert np.mean((model.scores(pa.array(texts[500:])) >= 0.5) == labels[500:]) > 0.95


def test_trains_on_bounded_sample_and_scores_full_text_of_every_row(spark, monkeypatch):
    rng, samples = random.Random(4), []
    labels = [(n, int(n % 5 == 0)) for n in range(400)]
    rows = [
        *(
            (n, f"{make_text(rng, 9)} {INSULT * label} {make_text(rng, 9)}")
            for n, label in labels
        ),
        *make_edge_case_rows(),
    ]
    rows += [
        (-1, f"{make_text(rng, 50_000)} {INSULT.upper()}!"),
        (-2, f"these {INSULT}es"),
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (9_000, 0),
        (9_006, 0),
        (8_999, 0),
        (8_999, 0),
        (12_345, 1),
    ]
    monkeypatch.setattr(
        toxicity,
        "train_cnn",
        lambda texts, *args: samples.append(texts) or train_cnn(texts, *args),
    )

    docs_df = make_documents_df(spark, rows)
    valid_labels_df = clean_labels(
        create_local_dataframe(spark, labels + edge_case_labels, LABELS_SCHEMA), "label"
    )
    scored_rows = score_toxicity(
        docs_df, fit_toxicity(docs_df, valid_labels_df, max_rows=300, max_bytes=30_000)
    ).collect()
    assert (
        100 < len(samples[0]) <= 300 and len("".join(samples[0].to_pylist())) <= 30_000
    )
    expected = [(doc_id, INSULT in (text or "").lower()) for doc_id, text in rows]
    assert_same_rows([(row.doc_id, row.score >= 0.5) for row in scored_rows], expected)


@pytest.mark.parametrize(
    "rows, labels",
    [([], []), (make_edge_case_rows()[:5], [(9_003, 0)])],
    ids=["empty", "one_label"],
)
def test_scores_are_constant_and_low_without_both_classes(spark, rows, labels):
    docs_df = make_documents_df(spark, rows)
    model = fit_toxicity(
        docs_df,
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
        settings=CnnSettings(n_buckets=16),
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert (
        len(scores) == len(rows)
        and len(set(scores)) <= 1
        and all(0 < score < 0.5 for score in scores)
    )


def test_each_language_with_enough_labels_gets_its_own_threshold(spark):
    groups = [
        ("de", 0.1, 0, 10),
        ("de", 0.3, 1, 10),
        (None, 0.6, 0, 30),
        (None, 0.8, 1, 30),
        ("fr", 0.75, 0, 2),
    ]
    rows = [
        (n, *group[:3])
        for n, group in enumerate(group for group in groups for _ in range(group[3]))
    ]
    scored_df = create_local_dataframe(
        spark, rows, "doc_id bigint, lang string, score double, label int"
    )
    flagged_df = flag_by_language(
        scored_df.drop("label"), scored_df.select("doc_id", "label")
    )
    expected = [
        ("de", 0.2005, False),
        ("de", 0.2005, True),
        (None, 0.7005, False),
        (None, 0.7005, True),
    ]
    assert_same_rows(
        flagged_df.select("lang", "threshold", "flagged").distinct(),
        [*expected, ("fr", 0.7755, False)],
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = read_records(medium_dir, "labels")
    held_out = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    shutil.copy(Path(medium_dir, "documents.parquet"), tmp_path)
    flipped_labels = [
        {**row, "toxic": row["toxic"] ^ (row["doc_id"] in held_out)} for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")

    rows = {row.doc_id: row for row in toxicity_scores(spark, medium_dir).collect()}
    assert_same_rows(toxicity_scores(spark, str(tmp_path)), rows.values(), tol=1e-5)
    assert all(
        rows[row["doc_id"]].held_out == (row["doc_id"] in held_out) for row in labels
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows.values())
    assert (
        np.mean([rows[doc_id].predicted == toxic for doc_id, toxic in held_out.items()])
        > 0.95
    )
    assert (
        brute.auc(
            np.array(list(held_out.values())),
            np.array([rows[doc_id].score for doc_id in held_out]),
        )
        > 0.9
    )

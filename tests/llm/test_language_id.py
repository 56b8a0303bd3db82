"""Tests for language identification, including held-out accuracy and a hand-computed posterior."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from lendspark.llm.corpus import read_corpus
from lendspark.llm.jobs import corpus_languages
from lendspark.llm.language_id import (
    drop_unidentified,
    identify_languages,
    extract_text_and_language,
)
from lendspark.llm.language_model import fit_language_model
from lendspark.runtime import create_local_dataframe
from tests.llm.corpora import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    make_text,
)
from tests.support import assert_same_rows, read_records

# A word that is equally frequent in all three synthetic languages.
NEUTRAL_WORD = "taxi"
PAGES_SCHEMA = "page_id int, url string, declared string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    equal_length_texts = [
        (lang, make_text(rng, 400, lang).encode()[:1_500])
        for lang in list(SYLLABLES) * 10
    ]
    rows = [
        (n, f"{text.decode(errors='ignore')} {NEUTRAL_WORD}", lang)
        for n, (lang, text) in enumerate(equal_length_texts)
    ]
    rows += [
        (90, "a single text is no language", "xx"),
        (91, "", "yy"),
        (92, None, "de"),
        *make_edge_case_rows(),
    ]
    return fit_language_model(make_documents_df(spark, rows))


def test_identifies_held_out_documents_from_text_only(spark, medium_dir):
    docs_df = read_corpus(spark, medium_dir)
    model = fit_language_model(docs_df.filter("doc_id % 2 = 0"))
    rows = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), model, ["lang"]
    ).collect()
    assert np.mean([row.language == row.lang and row.accepted for row in rows]) > 0.98


def test_posterior_combines_text_markup_and_smoothed_host_prior(
    spark, either_size, model
):
    rng = random.Random(2)
    sites = [("https://shop.example.de/a", "de")] * 60 + [
        ("http://me@en.example.de:80/", "en")
    ] * 5
    sites += (
        [("other.de", "de")] * 3
        + [("https://www.example.co.uk", "fr")] * 2
        + [(None, "en")] * 30
    )
    rows = [
        (n, url, lang if n % 10 else "fr", make_text(rng, 30, lang))
        for n, (url, lang) in enumerate(sites)
    ]
    rows.append((-1, "HTTPS://EN.example.de./x?y", "FR-ca", NEUTRAL_WORD))
    predictions = identify_languages(
        create_local_dataframe(spark, rows, PAGES_SCHEMA),
        model,
        ["page_id"],
        "url",
        "declared",
    ).collect()

    assert model.languages == ("de", "en", "fr", "und")
    likelihoods = np.exp(model.log_likelihoods(pa.array([NEUTRAL_WORD]))[1][0])
    corpus_prior = (np.array([63, 35, 2, 0]) + (likelihoods == 1) + 1) / 105
    prior = 0.8 * np.array([1, 0, 0, 0]) + 0.2 * corpus_prior
    for other_page_counts in ([63, 5, 0, 0], [60, 5, 0, 0], [0, 5, 0, 0]):
        prior = (np.array(other_page_counts) + 10 * prior) / (
            sum(other_page_counts) + 10
        )
    reliability = (90 + (likelihoods[2] == 1) + 4) / 106
    joint = (
        likelihoods
        * prior
        * np.where(np.arange(4) == 2, reliability, (1 - reliability) / 3)
    )
    neutral_row, *unambiguous_rows = sorted(predictions)
    assert neutral_row.language == model.languages[joint.argmax()]
    assert neutral_row.confidence == approx(joint.max() / joint.sum())
    assert [row.language for row in unambiguous_rows] == [lang for _, lang in sites]


def test_host_tld_and_declared_language_each_resolve_ambiguous_text(spark, model):
    rng = random.Random(3)
    rows = [
        (0, f"https://{lang}.example.com", lang, make_text(rng, 30, lang))
        for lang in list(SYLLABLES) * 50
    ]
    rows += [
        (1, "https://fr.example.com/new", None, NEUTRAL_WORD),
        (2, "https://new.de", None, NEUTRAL_WORD),
    ]
    rows += [
        (3, "https://new.org", "en-GB", NEUTRAL_WORD),
        (4, None, "klingon", NEUTRAL_WORD),
    ]
    rows += [(5, None, "de", "слова другого языка")]
    predictions_df = identify_languages(
        create_local_dataframe(spark, rows, PAGES_SCHEMA),
        model,
        ["page_id"],
        "url",
        "declared",
    )
    language_by_page = {
        row.page_id: row.language if row.accepted else None
        for row in predictions_df.filter("page_id > 0").collect()
    }
    assert language_by_page == {1: "fr", 2: "de", 3: "en", 4: None, 5: None}


def test_extracts_visible_text_and_declared_language_from_html(spark):
    pages = [
        (
            "<HTML id=x LANG='de-AT'><script>a='</p>'</script><nav>up</nav><p>eins&nbsp;zwei<!-- <b>no</b> -->",
            "de-AT",
        ),
        (
            '<html><meta http-equiv="Content-Language" content="fr"><p>eins <i>zwei</i><style>cut off',
            "fr",
        ),
        ("eins zwei", None),
    ]
    rows = extract_text_and_language(
        create_local_dataframe(
            spark, [*pages, (None, None)], "html string, expected string"
        )
    ).collect()
    assert [(row.text and row.text.split(), row.declared) for row in rows] == [
        *((["eins", "zwei"], declared) for _, declared in pages),
        (None, None),
    ]


def test_drops_only_rows_with_unidentified_language(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    identified_df = drop_unidentified(docs_df, model, address="source")
    assert identified_df.columns == docs_df.columns
    assert_same_rows(
        identified_df.select("doc_id", "text"),
        [row for row in make_edge_case_rows() if len(set((row[1] or "").split())) > 9],
    )


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    [row] = identify_languages(
        make_documents_df(spark, [(1, "some words", "en")]), model, declared="lang"
    ).collect()
    assert (row.language, row.accepted) == ("und", False)


def test_job_covers_all_documents_and_pages(spark, medium_dir):
    actual = {
        (row.doc_id, row.page_id): row.language
        for row in corpus_languages(spark, medium_dir).collect()
    }
    expected = {
        (row["doc_id"], None): row["lang"]
        for row in read_records(medium_dir, "documents")
    }
    for page in read_records(medium_dir, "pages"):
        expected[None, page["page_id"]] = re.search('lang="(..)"', page["html"])[1]
    assert actual.keys() == expected.keys()
    assert np.mean([actual[key] == lang for key, lang in expected.items()]) > 0.99

"""Test corpus joins that prefilter documents by join key when the other side is too large to broadcast."""

import random

import pytest

from lendspark.functions.sql import named_columns
from lendspark.llm.corpus import DIGEST, join_distinct_texts, anti_join
from tests.llm.corpora import (
    LARGE_DATA_CONF,
    make_documents_df,
    make_edge_case_rows,
    make_text,
)
from tests.support import assert_same_rows, physical_plan, settings

ROWS = [
    *((n, make_text(random.Random(n % 150), 12)) for n in range(200)),
    *make_edge_case_rows(),
]
SELECTED_ROWS = [*ROWS[:40], ROWS[-1], ROWS[-4]]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


def test_anti_join_drops_only_matching_rows_and_preserves_schema(spark):
    docs_df = make_documents_df(spark, ROWS)
    join_keys = {"doc_id": "doc_id", "digest": DIGEST}
    result_df = anti_join(
        docs_df,
        make_documents_df(spark, SELECTED_ROWS).select(*named_columns(**join_keys)),
        join_keys,
    )
    assert result_df.dtypes == docs_df.dtypes and "_page" in physical_plan(result_df)
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [row for row in ROWS if row not in SELECTED_ROWS],
    )


def test_join_distinct_texts_returns_each_matching_text_once(spark):
    digests_df = make_documents_df(spark, SELECTED_ROWS).select(
        *named_columns(digest=DIGEST)
    )
    texts_df = join_distinct_texts(make_documents_df(spark, ROWS), digests_df)
    assert "_page" in physical_plan(texts_df)
    assert_same_rows(
        texts_df.select("text"), [(text or "",) for _, text in SELECTED_ROWS]
    )

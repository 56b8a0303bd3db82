"""Stage-by-stage tests for the pipeline, using a corpus with a targeted test case for each stage."""

import random
from collections import Counter

import corpus_pipeline
from lendspark.llm.corpus import read_corpus
from lendspark.runtime import create_local_dataframe, materialize_columnar
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    make_text,
)


def write_corpus(spark, corpus_dir, rows, benchmark_items) -> str:
    make_documents_df(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    benchmark_df = create_local_dataframe(
        spark, list(enumerate(benchmark_items)), "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, make_text(rng, 150, lang), lang, f"src{n % 2}")
        for n, lang in enumerate(["en", "de"] * 10)
    ]
    benchmark_item = make_text(rng, 25)
    # The password is made up for the test.
    text_with_secret = f"{make_text(rng, 50)} password=madeup12345 {make_text(rng, 50)}"
    target_rows = [
        (101, "слова совсем другого языка"),
        (102, clean_rows[0][1]),
        (103, apply_random_edits(rng, clean_rows[1][1], 1)),
    ]
    target_rows += [
        (104, f"{make_text(rng, 99)} {benchmark_item}"),
        (105, text_with_secret),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *target_rows, *make_edge_case_rows()],
        [benchmark_item],
    )

    docs_df, dropped_by_stage = read_corpus(spark, corpus_dir), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize_columnar(
            stage(spark, docs_df, corpus_dir)
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_by_stage[name] = Counter(
            row.doc_id for row in input_df.collect()
        ) - Counter(row.doc_id for row in docs_df.collect())
    assert dropped_by_stage == {
        "language_id": Counter(
            [101, None, 9_000, 9_001, 9_002, 9_003, 9_004, 9_005, 9_007]
        ),
        "jaccard_join": Counter([102, 103, 8_999, None]),
        "decontamination": Counter([104]),
        "secret_scan": Counter(),
    }
    masked = text_with_secret.replace("password=madeup12345", "[SECRET]")
    texts = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
    assert texts[105] == (masked, len(masked))
    assert all(texts[doc_id] == (text, len(text)) for doc_id, text, *_ in clean_rows)
    batches = corpus_pipeline.pack_into_batches(spark, docs_df, corpus_dir).collect()
    assert {row.doc_id for row in batches if row.batch_id is not None} == texts.keys()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )

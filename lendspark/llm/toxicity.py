"""Toxicity scoring with a convolutional classifier and per-language threshold calibration."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sql import literal, named_columns
from lendspark.llm.corpus import VALID_TEXT, Blocks, map_texts
from lendspark.llm.text_cnn import CnnSettings, TextCnn, train_cnn
from lendspark.operators.joins import lookup_join
from lendspark.runtime import create_local_dataframe, materialize, spread

_SCORE_STEPS = 1000


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 32 * 2**20,
    max_text_bytes: int = 2**18,
    settings: CnnSettings = CnnSettings(),
) -> TextCnn:
    """Train on untruncated texts from `docs` (doc_id, text) that have a row in `labels` (doc_id, label).

    The sample has at most `max_rows` texts, limited to `max_text_bytes` each and `max_bytes` in total. Sampling is
    hash-based, favours the minority class and is reweighted to the true class distribution. Duplicate rows count
    once. If either class is missing, the model gives every text the same score.
    """
    class_counts = np.zeros(2)
    for label, count in labels.groupBy("label").count().collect():
        class_counts[label] = count
    keyed = docs.select(
        *named_columns(
            doc_id="doc_id",
            key=f"xxhash64({settings.seed}, doc_id, text)",
            text=VALID_TEXT,
        )
    )
    doc_sizes = keyed.select("doc_id", "key", *named_columns(size="octet_length(text)"))
    eligible = doc_sizes.filter(f"size <= {min(max_text_bytes, max_bytes)}").distinct()
    priority = f"pmod(key, {2**40}) * get({literal(class_counts.tolist())}, label)"
    candidates = (
        eligible.join(labels, "doc_id")
        .orderBy(F.expr(priority), "key")
        .limit(max_rows)
        .collect()
    )
    n_sampled = np.searchsorted(
        np.cumsum([row.size for row in candidates]), max_bytes, side="right"
    )
    sampled_keys = create_local_dataframe(
        docs.sparkSession,
        [(row.key, row.label) for row in candidates[:n_sampled]],
        "key long, label int",
    )

    sample = (
        keyed.join(F.broadcast(sampled_keys), "key")
        .dropDuplicates(["key"])
        .toArrow()
        .sort_by("key")
    )
    sampled_labels = sample["label"].to_numpy()
    weights = class_counts[sampled_labels] / np.bincount(sampled_labels)[sampled_labels]
    return train_cnn(sample["text"].combine_chunks(), sampled_labels, weights, settings)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return (doc_id, lang, score) for every row, without a shuffle. The score uses the full text and nothing else.

    Null, empty and other texts without letters all get the baseline score, where no filter activates.
    """

    def score_blocks(blocks: Blocks) -> Blocks:
        for block in blocks:
            yield block.drop_columns("text").append_column(
                "score", pa.array(model.scores(block["text"]))
            )

    texts = docs.select(
        *named_columns(doc_id="bigint(doc_id)", lang="string(lang)", text=VALID_TEXT)
    )
    return map_texts(
        spread(texts), score_blocks, "doc_id bigint, lang string, score double"
    )


def flag_by_language(
    scored: DataFrame, labels: DataFrame, min_examples: int = 10
) -> DataFrame:
    """Add a per-language `threshold` and a `flagged` column to a materialized table (doc_id, lang, score).

    Each threshold maximizes F1 over the language's labelled rows, using score bins of 0.001, and lies midway between
    the adjacent scores; ties go to the lowest. Null is treated as its own language. A language with fewer than
    `min_examples` rows of either class falls back to the global threshold, or to 0.5 if there are too few overall.
    """
    binned = scored.select(
        "doc_id",
        "lang",
        *named_columns(
            step=f"least(floor(score * {_SCORE_STEPS}), {_SCORE_STEPS - 1})"
        ),
    )
    grouped = binned.join(labels, "doc_id").groupingSets(
        [["lang", "step"], ["step"]], "lang", "step"
    )
    histogram = grouped.agg(
        *named_columns(
            pooled="grouping(lang) = 1", toxic="sum(label)", clean="sum(1 - label)"
        )
    )
    lang_window = "PARTITION BY pooled, lang"
    true_positives, false_positives = (
        f"sum({column}) OVER ({lang_window} ORDER BY step DESC)"
        for column in ("toxic", "clean")
    )
    candidates = histogram.select(
        "*",
        *named_columns(
            f1=f"try_divide(2 * {true_positives}, {true_positives} + {false_positives} + sum(toxic) OVER ({lang_window}))",
            threshold=f"(step + lag(step + 1, 1, 0) OVER ({lang_window} ORDER BY step)) / {2 * _SCORE_STEPS}",
        ),
    )
    best = candidates.groupBy("pooled", "lang").agg(
        *named_columns(
            threshold="max_by(threshold, struct(f1, -step))",
            n_examples="least(sum(toxic), sum(clean))",
        )
    )
    thresholds = materialize(best.filter(f"n_examples >= {min_examples}"))
    fallback = next(
        (row.threshold for row in thresholds.filter("pooled").collect()), 0.5
    )
    lang_thresholds = thresholds.filter("NOT pooled").select("lang", "threshold")
    joined = lookup_join(
        scored.drop("threshold"), lang_thresholds, ["lang"], "left"
    ).fillna({"threshold": fallback})
    return joined.withColumn("flagged", F.expr("score >= threshold"))

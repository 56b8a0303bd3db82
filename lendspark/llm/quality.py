"""Document quality scoring with boosted trees trained on per-document text statistics."""

from __future__ import annotations

import string
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.sql import named_columns
from lendspark.llm.arrays import segment_ids, reduce_segments, run_offsets
from lendspark.llm.boosting import BoostingSettings, Forest, train_forest
from lendspark.llm.corpus import TEXT, Blocks, map_texts
from lendspark.llm.words import raw_bytes, split_words
from lendspark.runtime import spread

# Each byte class yields one feature: the fraction of a text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+=@^_`~",
    "markup": b"<>[]{}|/\\",
    "non_ascii": bytes(range(128, 256)),
}
_SENTENCE_ENDS = list(b".!?\"'")


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word, line and repetition statistics over each full text. All are 0 for an empty text."""
    data, offsets = raw_bytes(texts)
    byte_counts = np.bincount(
        segment_ids(offsets) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    words = split_words(texts)
    lines = split_words(texts, b"\r\n", lower=False)
    n_bytes = np.diff(offsets)
    n_words = np.diff(words.offsets)
    n_lines = np.diff(lines.offsets)
    word_sizes = np.diff(raw_bytes(words.vocabulary)[1])[words.ids]
    prev_word_ids = np.roll(words.ids, 1).astype(np.int64)
    prev_word_ids[words.offsets[:-1][n_words > 0]] = -1
    bigram_ids = (
        pa.array(prev_word_ids * len(words.vocabulary) + words.ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    n_distinct_words, top_word_count = _distinct_and_mode_counts(
        words.ids, words.offsets
    )
    n_distinct_bigrams, top_bigram_count = _distinct_and_mode_counts(
        bigram_ids, words.offsets
    )
    line_data, line_offsets = raw_bytes(lines.vocabulary)
    ends_sentence = np.isin(line_data[line_offsets[1:] - 1], _SENTENCE_ENDS)[lines.ids]

    per_byte = {
        f"{name}_share": byte_counts[:, list(codes)].sum(axis=1)
        for name, codes in _BYTE_CLASSES.items()
    }
    per_word = {
        "mean_word_bytes": reduce_segments(np.add, word_sizes, words.offsets),
        "short_word_share": reduce_segments(
            np.add, word_sizes <= 3, words.offsets, np.int64
        ),
        "doubled_word_share": reduce_segments(
            np.add, words.ids == prev_word_ids, words.offsets, np.int64
        ),
        "distinct_word_share": n_distinct_words,
        "distinct_pair_share": n_distinct_bigrams,
        "top_word_share": top_word_count,
        "top_pair_share": top_bigram_count,
    }
    per_line = {
        "words_per_line": n_words,
        "distinct_line_share": _distinct_and_mode_counts(lines.ids, lines.offsets)[0],
        "sentence_line_share": reduce_segments(
            np.add, ends_sentence, lines.offsets, np.int64
        ),
    }
    statistics = {"n_bytes": n_bytes, "n_words": n_words, "n_lines": n_lines}
    statistics["longest_word_bytes"] = reduce_segments(
        np.maximum, word_sizes, words.offsets
    )
    for counts, total in (
        (per_byte, n_bytes),
        (per_word, n_words),
        (per_line, n_lines),
    ):
        statistics |= {
            name: count / np.maximum(total, 1) for name, count in counts.items()
        }
    return {name: values.astype(np.float32) for name, values in statistics.items()}


def statistic_names() -> list[str]:
    return list(text_statistics(pa.array([""])))


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text_statistics` for each row. Null text is treated as empty; other columns are ignored."""

    def compute_statistics(batches: Blocks) -> Blocks:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **text_statistics(batch["text"])}
            )

    texts = docs.select(*named_columns(doc_id="bigint(doc_id)", text=f"binary({TEXT})"))
    return map_texts(
        spread(texts),
        compute_statistics,
        "doc_id bigint" + "".join(f", {name} float" for name in statistic_names()),
    )


def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    settings: BoostingSettings = BoostingSettings(),
) -> Forest:
    """Train on at most `max_rows` distinct labelled rows of `statistics`, sampled by a hash of `doc_id`."""
    labelled_df = statistics.distinct().join(labels, "doc_id")
    sample = (
        labelled_df.orderBy(
            F.xxhash64(F.lit(settings.seed), "doc_id"), *statistics.columns
        )
        .limit(max_rows)
        .toArrow()
    )
    return train_forest(
        _to_feature_matrix(sample, statistic_names()),
        sample["label"].to_numpy(),
        settings,
    )


def score_quality(statistics: DataFrame, forest: Forest) -> DataFrame:
    """Return (doc_id, score) for every row, including duplicates and null ids. A higher score means better text."""
    feature_names = statistic_names()

    def score_batches(batches: Blocks) -> Blocks:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": forest.scores(_to_feature_matrix(batch, feature_names)),
                }
            )

    return statistics.mapInArrow(score_batches, "doc_id bigint, score double")


def _to_feature_matrix(
    table: pa.Table | pa.RecordBatch, feature_names: list[str]
) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in feature_names]).astype(
        float
    )


def _distinct_and_mode_counts(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct ids and the count of the most frequent id for each sequence."""
    keys = np.sort(segment_ids(offsets) << 32 | ids)
    run_bounds = run_offsets(keys)
    first_run_indices = np.searchsorted(run_bounds, offsets)
    return np.diff(first_run_indices), reduce_segments(
        np.maximum, np.diff(run_bounds), first_run_indices
    )

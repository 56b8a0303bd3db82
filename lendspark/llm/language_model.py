"""A model that scores the likelihood of a text in each language from the byte trigrams of its words."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.functions.sql import named_columns, position_in
from lendspark.llm.arrays import segment_ids, reduce_segments
from lendspark.llm.corpus import VALID_TEXT, Blocks, map_texts
from lendspark.llm.words import extract_letter_words, raw_bytes
from lendspark.runtime import collect_bounded, spread

UNKNOWN = "und"

_BUCKET_BITS = 16
_MAX_LANGUAGES = 256
_SMOOTHING = 0.05
_FOREIGN_WORD_SHARE = 0.02


def ascii_lower(text_expr: str) -> str:
    """Return SQL to lowercase an ASCII tag or host name. Unlike `lower`, it loads no Unicode tables on executors."""
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def primary_tag(tag_expr: str) -> str:
    """Return SQL for the lowercase primary subtag of a language tag such as `en-GB`, or null if there is none."""
    language_expr = rf"regexp_extract(string({tag_expr}), r'^\s*([A-Za-z]{{2,3}})(?:[-_,;\s]|$)', 1)"
    return f"nullif({ascii_lower(language_expr)}, '')"


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities by language and hashed trigram. The last language, `UNKNOWN`, has a uniform distribution."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and its log likelihood per language, relative to the maximum.

        Any word may be a proper noun or a loanword, so smoothing prevents a single word from ruling out a language.
        """
        words = extract_letter_words(texts)
        trigrams, offsets = _hash_trigrams(words.vocabulary)
        word_scores = np.array(
            [
                reduce_segments(np.add, row.take(trigrams), offsets)
                for row in self.log_probabilities
            ]
        )
        relative_likelihoods = np.exp(word_scores - word_scores.max(axis=0))
        smoothed_scores = np.log(
            (1 - _FOREIGN_WORD_SHARE) * relative_likelihoods
            + _FOREIGN_WORD_SHARE * relative_likelihoods.mean(axis=0)
        )
        text_scores = np.array(
            [
                reduce_segments(np.add, row.take(words.ids), words.offsets, float)
                for row in smoothed_scores
            ]
        )
        return np.diff(words.offsets), (text_scores - text_scores.max(axis=0)).T


def fit_language_model(labelled_df: DataFrame, min_texts: int = 3) -> LanguageModel:
    """Fit a trigram model on all of `labelled_df` (text, lang), for up to 256 languages with at least `min_texts` rows.

    Rows with no valid `lang` or no letters add no trigrams. If no other rows exist, the model predicts `UNKNOWN`.
    """
    tagged_df = labelled_df.select(
        *named_columns(lang=primary_tag("lang"), text=VALID_TEXT)
    ).filter(f"lang <> '{UNKNOWN}'")
    frequent_languages_df = (
        tagged_df.groupBy("lang").count().filter(f"count >= {min_texts}")
    )
    languages = sorted(
        row.lang
        for row in collect_bounded(frequent_languages_df, _MAX_LANGUAGES, "languages")
    )

    def count_trigrams(batches: Blocks) -> Blocks:
        for batch in batches:
            words = extract_letter_words(batch["text"])
            trigrams, offsets = _hash_trigrams(words.vocabulary)
            word_languages = batch["language"].to_numpy()[segment_ids(words.offsets)]
            for language in np.unique(batch["language"]):
                word_counts = np.bincount(
                    words.ids[word_languages == language],
                    minlength=len(words.vocabulary),
                )
                counts = np.bincount(
                    trigrams, np.repeat(word_counts, np.diff(offsets))
                ).astype(np.int64)
                nonzero_buckets = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "cell": (int(language) << _BUCKET_BITS) + nonzero_buckets,
                        "n": counts[nonzero_buckets],
                    }
                )

    counts = np.zeros((len(languages) + 1, 2**_BUCKET_BITS))
    if languages:
        training_df = tagged_df.select(
            "text", *named_columns(language=f"{position_in('lang', languages)} - 1")
        ).filter("language >= 0")
        partial_counts_df = map_texts(
            spread(training_df), count_trigrams, "cell bigint, n bigint"
        )
        cell_counts = (
            partial_counts_df.groupBy("cell").agg(*named_columns(n="sum(n)")).toArrow()
        )
        counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    has_trigrams = counts[:-1].any(axis=1)
    smoothed_counts = counts[np.append(has_trigrams, True)] + _SMOOTHING
    log_probabilities = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        (*compress(languages, has_trigrams), UNKNOWN), log_probabilities
    )


def _hash_trigrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and the word offsets. Words are zero-padded."""
    data, offsets = raw_bytes(vocabulary)
    current_bytes = data.astype(np.uint32)
    prev_bytes = np.roll(current_bytes, 1)
    next_bytes = np.roll(current_bytes, -1)
    prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = 0
    return (prev_bytes << 16 | current_bytes << 8 | next_bytes) * np.uint32(
        0x9E3779B1
    ) >> 32 - _BUCKET_BITS, offsets

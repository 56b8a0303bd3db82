"""Language identification that combines a text's content with its declared language tag and its URL.

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | host, domain, suffix)

The text likelihood dominates when the text is long enough. The other two factors are estimated from the input
corpus, where each text votes for its most likely language. Host vote counts are smoothed towards the domain prior,
domain counts towards the suffix prior, and suffix counts towards the corpus distribution and the language of the
suffix's country. Priors are leave-one-out: a text's own vote is excluded to avoid double counting.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lendspark.functions.sql import (
    array,
    columns,
    literal,
    lookup,
    named_columns,
    position_in,
)
from lendspark.llm.corpus import DIGEST, VALID_TEXT, Blocks, map_texts, anti_join
from lendspark.llm.language_model import (
    UNKNOWN,
    LanguageModel,
    ascii_lower,
    primary_tag,
)
from lendspark.operators.joins import lookup_join
from lendspark.operators.projections import select_with_optimizer_barrier
from lendspark.runtime import materialize_columnar, spread

# Country-code top-level domains, keyed by the majority language of their sites.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}
_COUNTRY_WEIGHT = 0.8
_MAX_RELIABILITY = 0.99

_HOST_PATTERN = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
_HOST_LEVEL_PATTERNS = {
    "suffix": r"\.([a-z][^.]*)$",
    "domain": r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.(?=[a-z]{2}$))?[a-z][^.]*)$",
    "host": r"^(.+)$",
}


def extract_text_and_language(pages: DataFrame) -> DataFrame:
    """Replace `html` in `pages` (url, html, ...) with its visible `text` and its `declared` language.

    Scripts, styles, comments, navigation and footers are stripped. Character references are replaced with spaces.
    """
    strip_pattern = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[a-z/!?][^<>]*+>|&#?\w{1,10};"
    html_lang_pattern = r"(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*\W?([\w-]+)"
    meta_lang_pattern = (
        r"(?i)<meta\b[^<>]*?content-language[^<>]*?\scontent\s*=\s*\W?([\w-]+)"
    )
    tag_exprs = (
        f"nullif(regexp_extract(html, {literal(pattern)}, 1), '')"
        for pattern in (html_lang_pattern, meta_lang_pattern)
    )
    output_exprs = {
        "text": f"regexp_replace(html, {literal(strip_pattern)}, ' ')",
        "declared": f"coalesce({', '.join(tag_exprs)})",
    }
    return pages.withColumns(columns(output_exprs)).drop("html")


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    keep_cols: Sequence[str] = ("doc_id",),
    address: str = "NULL",
    declared: str = "NULL",
    min_confidence: float = 0.8,
    prior_strength: float = 10.0,
) -> DataFrame:
    """Classify each row's `text`, returning `keep_cols`, language, confidence, accepted, text_language and n_words.

    `address` is a SQL expression for a URL or host name, and `declared` is one for a language tag. Null values and
    tags unknown to the model add no evidence. Each host level is smoothed with `prior_strength` pseudo-counts from
    its parent level. `text_language` is the prediction from the text alone. Ties are broken alphabetically.

    A row is `accepted` if its language is identified with at least `min_confidence`. Texts with no letters, including
    null and empty ones, get `und` with confidence 0. Duplicate rows each cast a vote and each produce an output row.
    """
    languages = list(model.languages)
    n_languages = len(model.languages)
    host_expr = ascii_lower(
        f"regexp_extract(string({address}), {literal(_HOST_PATTERN)}, 1)"
    )
    feature_exprs = {
        level: f"nullif(regexp_extract({host_expr}, {literal(pattern)}, 1), '')"
        for level, pattern in _HOST_LEVEL_PATTERNS.items()
    }
    feature_exprs["claim"] = (
        f"nullif({position_in(primary_tag(declared), languages)} % {n_languages}, 0)"
    )
    texts = docs.select(
        *named_columns(
            kept=f"struct({', '.join(keep_cols)})", **feature_exprs, text=VALID_TEXT
        )
    )
    likelihoods_df = materialize_columnar(_with_likelihoods(spread(texts), model))

    vote_counts_expr = array(
        f"count_if(vote = {language_index})"
        for language_index in range(1, n_languages + 1)
    )
    vote_counts, n_matches, n_mismatches = likelihoods_df.selectExpr(
        vote_counts_expr, "count_if(claim = vote)", "count_if(claim <> vote)"
    ).first()
    corpus_prior = (np.array(vote_counts) + 1) / (sum(vote_counts) + n_languages)
    tag_reliability = min(
        max((n_matches + 4) / (n_matches + n_mismatches + 5), 1 / n_languages),
        _MAX_RELIABILITY,
    )

    priors_df = likelihoods_df.select(
        "*", *named_columns(prior=_country_prior(languages, corpus_prior))
    )
    for level in _HOST_LEVEL_PATTERNS:
        # The join is null-safe, so exclude null keys from the counts to leave rows without this level unmatched.
        level_counts_df = (
            likelihoods_df.filter(f"{level} IS NOT NULL")
            .groupBy(level)
            .agg(*named_columns(votes=vote_counts_expr, n_votes="count(vote)"))
        )
        other_votes_expr = "votes[i] - int(vote <=> i + 1)"
        other_total_expr = "n_votes - int(vote IS NOT NULL)"
        smoothed_expr = f"transform(prior, (p, i) -> ({other_votes_expr} + {prior_strength}D * p) / ({other_total_expr} + {prior_strength}D))"
        joined_df = lookup_join(
            priors_df, materialize_columnar(level_counts_df), [level], "left"
        )
        priors_df = joined_df.select(
            *likelihoods_df.columns,
            *named_columns(prior=f"IF(votes IS NULL, prior, {smoothed_expr})"),
        )

    tag_likelihood_ratio = (
        tag_reliability * max(n_languages - 1, 1) / (1 - tag_reliability)
    )
    joint_expr = f"transform(prior, (p, i) -> p * exp(log_likelihoods[i]) * IF(claim <=> i + 1, {tag_likelihood_ratio}D, 1D))"
    scored_df = select_with_optimizer_barrier(
        priors_df, "kept", "vote", "n_words", joint=joint_expr
    )

    def language_code_expr(index_expr: str) -> str:
        return f"IF(vote IS NULL, '{UNKNOWN}', element_at({literal(languages)}, int({index_expr})))"

    predictions_df = scored_df.select(
        "*",
        *named_columns(
            language=language_code_expr("array_position(joint, array_max(joint))"),
            confidence="IF(vote IS NULL, 0D, array_max(joint) / aggregate(joint, 0D, (a, b) -> a + b))",
        ),
    )
    accepted_expr = f"language <> '{UNKNOWN}' AND confidence >= {min_confidence}D"
    result_cols = named_columns(
        accepted=accepted_expr, text_language=language_code_expr("vote")
    )
    return predictions_df.select(
        "kept.*", "language", "confidence", *result_cols, "n_words"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, address: str = "NULL", declared: str = "NULL"
) -> DataFrame:
    """Filter `docs` to the rows accepted by `identify_languages`, keeping all columns."""
    join_keys = {
        "digest": DIGEST,
        "address": f"string({address})",
        "declared": f"string({declared})",
    }
    predictions_df = identify_languages(
        docs.select("text", *named_columns(**join_keys)),
        model,
        list(join_keys),
        "address",
        "declared",
    )
    return anti_join(docs, predictions_df.filter("NOT accepted"), join_keys)


def _with_likelihoods(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace `text` with `n_words`, `log_likelihoods` and `vote`, the 1-based index of the most likely language."""

    def score_batches(batches: Blocks) -> Blocks:
        for batch in batches:
            n_words, log_likelihoods = model.log_likelihoods(batch["text"])
            score_arrays = {
                "n_words": pa.array(n_words),
                "log_likelihoods": pa.array(
                    list(log_likelihoods), pa.list_(pa.float64())
                ),
                "vote": pa.array(log_likelihoods.argmax(axis=1) + 1, mask=n_words == 0),
            }
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                {
                    **dict(zip(passthrough.column_names, passthrough.columns)),
                    **score_arrays,
                }
            )

    score_schema = StructType.fromDDL(
        "n_words bigint, log_likelihoods array<double>, vote bigint"
    )
    return map_texts(
        texts, score_batches, StructType([*texts.drop("text").schema, *score_schema])
    )


def _country_prior(languages: list[str], corpus_prior: np.ndarray) -> str:
    """Return SQL for a suffix's initial prior: the corpus prior weighted towards its country's language."""
    country_priors = (
        _COUNTRY_WEIGHT * np.eye(len(languages)) + (1 - _COUNTRY_WEIGHT) * corpus_prior
    )
    prior_by_suffix = {
        suffix: prior
        for language, prior in zip(languages, country_priors.tolist())
        for suffix in COUNTRY_SUFFIXES.get(language, ())
    }
    return lookup(
        "nvl(suffix, '')",
        {"": corpus_prior.tolist(), **prior_by_suffix},
        corpus_prior.tolist(),
    )

"""Generate small test corpora. All words, names and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.runtime import create_local_dataframe
from lendspark.session import BROADCAST_BYTES

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# A broadcast threshold too low for almost any result, but high enough for a filter built from its keys.
LARGE_DATA_CONF = {BROADCAST_BYTES: "600"}

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "ed", "wh", "ly", "sh", "ble"],
    "de": ["sch", "ung", "keit", "ver", "ä", "ö", "tz", "pf", "ein", "ß"],
    "fr": ["eau", "é", "oi", "ment", "que", "ç", "aux", "è", "elle", "ou"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "digest doc node size key count score label shard slot bucket step record findings blob rules spans offset "
    "start words origin language prior vote rank root n_tokens is_rejected component_id fingerprint"
).split()


def make_words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def make_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(make_words(rng, n_words, lang))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with up to `n_edits` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = make_words(rng, rng.randint(0, 1))
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9_000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs."""
    rng = random.Random(99)
    duplicate_text = make_text(rng, 90)
    shared_text = make_text(rng, 90)
    short_texts = [None, "", " \t\n ", "x", "😀 naïve ΣΟΦΊΑ 世界 \x00 end", "12 34 !!"]
    rows = list(
        enumerate(
            [*short_texts, make_text(rng, 40_000), "ab " * 5_000, shared_text], first_id
        )
    )
    return [
        *rows,
        *[(first_id - 1, duplicate_text)] * 2,
        (first_id + 3, make_text(rng, 70)),
        (None, shared_text),
        (None, None),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, optionally adding `CONFLICTING_COLUMNS`."""
    padded = [(*row, None, None)[:4] for row in rows]
    df = create_local_dataframe(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded],
        DOCUMENTS_SCHEMA,
    )
    return (
        df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else df
    )

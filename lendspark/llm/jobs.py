"""Corpus jobs, each applying one operator to entire tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.functions.sql import is_in, named_columns
from lendspark.llm.corpus import TEXT, read_corpus, clean_labels
from lendspark.llm.decontamination import LeakRule, detect_contamination
from lendspark.llm.jaccard_join import similarity_groups
from lendspark.llm.language_id import identify_languages, extract_text_and_language
from lendspark.llm.language_model import fit_language_model
from lendspark.llm.packing import plan_batches
from lendspark.llm.quality import document_statistics, fit_quality, score_quality
from lendspark.llm.secret_scan import BASE_RULES, scan_secrets
from lendspark.llm.segment_index import SimilaritySettings
from lendspark.llm.sharding import write_shards
from lendspark.llm.substring_dedup import remove_duplicate_substrings
from lendspark.llm.tokens import Tokenizer
from lendspark.llm.toxicity import fit_toxicity, flag_by_language, score_toxicity
from lendspark.runtime import materialize_columnar
from lendspark.sources.files import resolve_output_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a convolutional model trained on `labels.toxic`.

    Returns doc_id, held_out, score, predicted (score >= 0.5), the per-language `threshold`, and whether the document
    is `flagged` at that threshold. A fifth of the ids are held out, and their labels are never used.
    """
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = _load_training_labels(spark, data_dir, "toxic", held_out)
    scored = materialize_columnar(score_toxicity(docs, fit_toxicity(docs, labels)))
    prediction_cols = named_columns(
        held_out=held_out, score="score", predicted="int(score >= 0.5)"
    )
    return flag_by_language(scored, labels).select(
        "doc_id", *prediction_cols, "threshold", "flagged"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with boosted trees trained on `labels.quality`.

    Returns doc_id, held_out, score and predicted (score >= 0.7). A quarter of the ids are held out, and their
    labels are never used.
    """
    held_out = _in_fold(2, of=4)
    features = materialize_columnar(document_statistics(read_corpus(spark, data_dir)))
    model = fit_quality(
        features, _load_training_labels(spark, data_dir, "quality", held_out)
    )
    prediction_cols = named_columns(
        held_out=held_out, score="score", predicted="int(score >= 0.7)"
    )
    return score_quality(features, model).select("doc_id", *prediction_cols)


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page, with a text model trained on `documents.lang`.

    Returns doc_id or page_id, whichever applies, then language, confidence, accepted, text_language and n_words.
    Pages are classified from their text, markup and URL, and documents from their text and source.
    """
    docs = read_corpus(spark, data_dir)
    pages = extract_text_and_language(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "declared", "text"
    )
    combined = docs.select("doc_id", "text", *named_columns(url="source")).unionByName(
        pages, allowMissingColumns=True
    )
    return identify_languages(
        combined, fit_language_model(docs), ["doc_id", "page_id"], "url", "declared"
    )


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, percent: int = 90
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `percent`.

    Returns doc_id, n_shingles, component_id (the smallest id in the connected component) and n_links.
    """
    return similarity_groups(
        read_corpus(spark, data_dir), SimilaritySettings(shingle_words, percent)
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 400
) -> DataFrame:
    """Report per-document statistics after removing all duplicate substrings of at least `min_bytes`.

    Returns doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes.
    """
    summary_cols = named_columns(
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )
    return remove_duplicate_substrings(read_corpus(spark, data_dir), min_bytes).select(
        "doc_id", "n_bytes", *summary_cols
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.8
) -> DataFrame:
    """Find documents that contain an exact or near match of a `benchmark` item.

    Returns doc_id, contaminated, n_items, and the item_id, similarity, first_word and n_words of the best match.
    """
    docs = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    results = detect_contamination(
        docs, benchmark, LeakRule(min_similarity=min_similarity)
    )
    best_match = "get(leaks, int(array_position(leaks.similarity, array_max(leaks.similarity))) - 1)"
    fields = {
        name: f"{best_match}.{name}"
        for name in ("item_id", "similarity", "first_word", "n_words")
    }
    return results.select(
        "doc_id",
        "contaminated",
        *named_columns(n_items="bigint(size(leaks))", **fields),
    )


def document_secrets(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Scan every document for secrets. With `ledger_dir`, later runs process only new texts and changed rules.

    Returns doc_id, a count for each of the three base secret types, the SHA-256 of their spans, and all `spans` as
    comma-separated kind:start:end entries.
    """

    def format_spans(findings: str) -> str:
        return f"array_join(transform({findings}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"

    kinds = [rule.kind for rule in BASE_RULES]
    counts = {
        f"n_{kind}": f"bigint(size(filter(findings, f -> f.kind = '{kind}')))"
        for kind in kinds
    }
    base_spans = format_spans(f"filter(findings, f -> {is_in('f.kind', kinds)})")
    scanned = scan_secrets(
        read_corpus(spark, data_dir).select("doc_id", "text"), ledger_dir
    )
    return scanned.select(
        "doc_id",
        *named_columns(
            **counts,
            base_sha256=f"sha2({base_spans}, 256)",
            spans=format_spans("findings"),
        ),
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 24,
    seed: int = 0,
) -> DataFrame:
    """Write all documents in random order to a new `shards` directory. Shard row counts differ by at most one.

    Returns a manifest of the output: doc_id, size (text bytes plus 8), text_crc32, the balancing strategy `law`
    ('rows'), shard and slot. `grown_shard` is null because this strategy does not define rebalancing onto a new shard.
    """
    sharded = write_shards(
        read_corpus(spark, data_dir),
        resolve_output_path(spark, output_dir, "shards"),
        n_shards,
        seed,
    )
    manifest_cols = named_columns(
        size=f"octet_length({TEXT}) + 8L",
        text_crc32=f"crc32(binary({TEXT}))",
        law="'rows'",
    )
    return sharded.select(
        "doc_id",
        *manifest_cols,
        "shard",
        "slot",
        *named_columns(grown_shard="int(NULL)"),
    )


def training_batches(
    spark: SparkSession,
    data_dir: str,
    rank_file: str | None = None,
    max_length: int = 4096,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Pack all documents into batches of at most `token_budget` tokens, bucketing by length to minimize padding.

    Returns one row per sequence: doc_id, token_start, n_tokens, bucket, padded_length, batch_id and slot.
    """
    docs = read_corpus(spark, data_dir)
    return plan_batches(
        docs, Tokenizer.load(rank_file), max_length, n_buckets, token_budget
    ).drop("digest")


def _in_fold(fold: int, of: int) -> str:
    """Return a SQL predicate for whether doc_id hashes to `fold`, one of `of` equal folds. Null ids match no fold."""
    return f"(crc32(binary(string(doc_id))) % {of} <=> {fold})"


def _load_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: str
) -> DataFrame:
    return materialize_columnar(
        clean_labels(read_corpus(spark, data_dir, "labels"), column).filter(
            f"NOT {held_out}"
        )
    )

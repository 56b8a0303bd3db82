"""Five-stage pipeline that turns raw documents into a training batch plan.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve the input columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.corpus import read_corpus
from lendspark.llm.decontamination import drop_contaminated
from lendspark.llm.jaccard_join import drop_near_duplicates
from lendspark.llm.language_id import drop_unidentified
from lendspark.llm.language_model import fit_language_model
from lendspark.llm.packing import plan_batches
from lendspark.llm.secret_scan import redact_secrets
from lendspark.llm.segment_index import SimilaritySettings
from lendspark.llm.tokens import Tokenizer
from lendspark.runtime import materialize_columnar


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language in the `documents` table in `sf_dir`.

    Detection ignores a document's own `lang`, so a null or incorrect label does not cause it to be dropped.
    """
    return drop_unidentified(
        docs, fit_language_model(read_corpus(spark, sf_dir)), address="source"
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per group of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilaritySettings(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` without dropping rows. `n_chars` is unchanged where `text` is null."""
    return redact_secrets(docs).withColumn(
        "n_chars", F.expr("nvl(bigint(length(text)), n_chars)")
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token sequence with its length bucket and batch. Null and empty texts are not batched."""
    return plan_batches(docs, Tokenizer.load()).drop("digest")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet to the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_columnar(stage(spark, docs, sf_dir))
    return docs

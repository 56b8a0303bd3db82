"""Read corpus tables and join narrow result tables back to their texts.

Operators work on text digests where possible. This deduplicates identical texts regardless of id and avoids
shuffling the texts themselves. If a result is too large to broadcast, the matching texts are shuffled for the
join; unmatched texts are shuffled only if a filter on the join keys is also too large.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendspark.functions.sql import named_columns
from lendspark.llm.words import BLOCK_BYTES, iter_text_blocks
from lendspark.operators.joins import prefilter_by_keys, sparse_join
from lendspark.runtime import materialize_columnar
from lendspark.sources.tables import table_path

# SQL expressions over the `text` column. Null text is treated as an empty string.
TEXT = "coalesce(text, '')"
VALID_TEXT = f"make_valid_utf8({TEXT})"
DIGEST = f"unhex(left(sha2({TEXT}, 256), 32))"

Blocks = Iterator[pa.RecordBatch]

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null ids, values other than 0 or 1, and ids with conflicting labels."""
    valid_df = labels.select("doc_id", F.col(label_col).alias("label")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    doc_labels = valid_df.groupBy("doc_id").agg(
        *named_columns(label="int(max(label))", least="min(label)")
    )
    return doc_labels.filter("label = least").drop("least")


def map_texts(
    texts: DataFrame, func: Callable[[Blocks], Blocks], schema: str | StructType
) -> DataFrame:
    """Run `mapInArrow` on a table with non-null `text`, for a `func` that needs many times its input size in memory.

    Spark's default batches hold up to 64 MiB, and the executor and its Python worker keep several off-heap copies.
    This therefore lowers the session's batch size limit to one block, unless a limit is already configured.
    """
    conf = texts.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is None:
        conf.set(_ARROW_BATCH_BYTES, BLOCK_BYTES)

    def process_batches(batches: Blocks) -> Blocks:
        yield from func(iter_text_blocks(batches))
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(process_batches, schema)


def join_distinct_texts(
    docs: DataFrame, lookup_df: DataFrame, key: str = "digest", key_expr: str = DIGEST
) -> DataFrame:
    """Add `text` from `docs` to a materialized table with one row per `key`, the text hash computed by `key_expr`."""
    return join_deduplicated(
        docs.select(*named_columns(**{key: key_expr}, text=TEXT)), lookup_df, [key]
    )


def join_deduplicated(
    texts: DataFrame, lookup_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Deduplicate `texts`, whose rows are identical per key, and join it to a materialized table with unique keys.

    Texts are shuffled once, after map-side filtering and deduplication.
    """
    return (
        prefilter_by_keys(texts, lookup_df, join_keys)
        .dropDuplicates(join_keys)
        .join(lookup_df, join_keys)
    )


def join_results(
    docs: DataFrame, results: DataFrame, key_exprs: Mapping[str, str], how: str = "left"
) -> DataFrame:
    """Wrap each row of `docs` in a `doc` struct and join it to the materialized `results` table.

    `key_exprs` maps each join key to a SQL expression over `docs`. The struct prevents the columns of
    `docs` from colliding with names used here.
    """
    return sparse_join(
        docs.select(*named_columns(doc="struct(*)", **key_exprs)),
        results,
        list(key_exprs),
        how,
    )


def anti_join(
    docs: DataFrame, rejected_df: DataFrame, key_exprs: Mapping[str, str]
) -> DataFrame:
    """Return the rows of `docs` whose join keys are not in `rejected_df`, preserving all columns."""
    rejected_keys = materialize_columnar(
        rejected_df.select(*key_exprs, *named_columns(is_rejected="TRUE")).distinct()
    )
    return (
        join_results(docs, rejected_keys, key_exprs)
        .filter("is_rejected IS NULL")
        .select("doc.*")
    )

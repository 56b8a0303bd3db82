"""Spark configuration keys used by the library, and a SparkSession builder with recommended defaults."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
TASK_ROWS = "spark.lendspark.taskRows"
BROADCAST_BYTES = "spark.lendspark.broadcastBytes"
INLINE_CODES = "spark.lendspark.inlineCodes"
BATCH_BYTES = "spark.lendspark.batchBytes"

_RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs repeat many stages, so use a larger codegen cache. Disable per-session class loaders,
    # which would slow down each compilation and force every streaming query to recompile.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use JVM case mappings, since loading the ICU tables takes many seconds on each executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def build_session(
    app_name: str = "lendspark",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended configuration. Results do not depend on that configuration."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_RECOMMENDED_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row count above which a single group is split across multiple tasks."""
    return int(spark.conf.get(TASK_ROWS, "200000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes, which applies to a lookup table's measured size."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def get_max_inline_codes(spark: SparkSession) -> int:
    """Return the maximum number of category codes per feature to inline in the query plan instead of using a join."""
    return int(spark.conf.get(INLINE_CODES, "500"))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size in bytes after which no more files are added to a streaming micro-batch."""
    return int(spark.conf.get(BATCH_BYTES, str(64 * 2**30)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism

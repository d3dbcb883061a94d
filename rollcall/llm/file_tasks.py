"""How many tasks read token files, whose rows are tiny while the files are large."""

from __future__ import annotations

from pyspark.sql import SparkSession

_IDS_PER_TASK = 256_000_000


def reading_tasks(spark: SparkSession, n_parts: int, n_ids: int) -> int:
    """At most a task per part; else enough for all cores, and more as the ids grow."""
    return max(1, min(n_parts, max(4 * spark.sparkContext.defaultParallelism, n_ids // _IDS_PER_TASK)))

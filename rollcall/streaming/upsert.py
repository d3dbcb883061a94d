"""A keyed output table maintained from micro-batches, exactly once.

Rows are spread over a fixed number of hash buckets of their key.  Each
micro-batch first stages its inputs under its batch id (a replayed batch
overwrites its own stage, so replays are idempotent); then every bucket the
batch touched is recomputed from the staged state and replaced with a
dynamic partition overwrite.  Readers see each bucket either before or
after a batch, never half of it, and a stop at any point followed by a
restart from the streaming checkpoint converges to the same table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

DEFAULT_BUCKETS = 64
_MARKER = "_placeholder"


class BucketedTable:
    """Output table under ``root`` with staged state and bucketed published rows."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self.buckets = buckets

    @property
    def data_path(self) -> str:
        return os.path.join(self.root, "data")

    def _state_path(self, name: str) -> str:
        return os.path.join(self.root, "state", name)

    def bucket_of(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)))

    def stage(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Write this batch's rows of state ``name``, replacing a replayed batch's."""
        path = os.path.join(self._state_path(name), f"batch_id={batch_id}")
        self.bucket_of(df).write.mode("overwrite").partitionBy("bucket").parquet(path)

    def state(self, name: str, schema, buckets: Sequence[int]) -> DataFrame:
        """Staged rows of ``name`` in the given buckets, across all batches."""
        path = self._state_path(name)
        full = StructType(list(schema.fields)).add("batch_id", LongType()).add("bucket", IntegerType())
        try:
            df = self.spark.read.schema(full).option("basePath", path).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], full)
        return df.where(F.col("bucket").isin(list(buckets)))

    def touched(self, *frames: DataFrame) -> list[int]:
        """Buckets holding rows of the given batch frames (at most ``buckets`` values)."""
        found: set[int] = set()
        for df in frames:
            found.update(r[0] for r in self.bucket_of(df.select(*self.keys)).select("bucket").distinct().collect())
        return sorted(found)

    def publish(self, rows: DataFrame, buckets: Sequence[int]) -> None:
        """Replace the published rows of ``buckets`` with ``rows`` (which carry ``bucket``).

        A placeholder row per bucket makes every touched bucket part of the
        write, so a bucket whose rows all went away is emptied too.
        """
        if not buckets:
            return
        placeholders = self.spark.createDataFrame([(int(b),) for b in buckets], "bucket int")
        marked = rows.withColumn(_MARKER, F.lit(False)).unionByName(
            placeholders.withColumn(_MARKER, F.lit(True)), allowMissingColumns=True)
        (marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.data_path))

    def read(self, columns: Sequence[str]) -> DataFrame:
        """The published table, without bucket bookkeeping."""
        df = self.spark.read.parquet(self.data_path)
        return df.where(~F.col(_MARKER)).select(*columns)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True):
    """Start ``stream`` with ``handler`` per micro-batch and a checkpoint; returns the query."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()

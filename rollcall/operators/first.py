"""Keep the first row per key in an explicit order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are smallest.

    Written as a ``min`` of a struct led by the order columns, which Spark
    computes as a partial aggregation on each map task before the shuffle,
    so a key holding a large share of the rows never reaches one task whole.
    The order columns must make the choice unique (for example a source
    position); null keys form their own group.
    """
    keys, order = list(keys), list(order)
    carried = [c for c in (columns if columns is not None else df.columns)
               if c not in keys and c not in order]
    first = F.min(F.struct(*[F.col(c) for c in order + carried])).alias("_first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col("_first")[c].alias(c) for c in order + carried])

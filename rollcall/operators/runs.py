"""Runs of consecutive working days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def working_day_streaks(df: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Maximal runs of dates per key, where weekends do not break a run.

    The next date continues a run when it is the next calendar day, or when
    every day between the two is a Saturday or a Sunday (so Friday then
    Monday continues).  Distinct dates are taken first, so the window over
    one key holds at most one row per calendar day.
    Returns ``keys``, ``streak_start``, ``streak_end`` and ``days``.
    """
    keys = list(keys)
    dates = df.select(*keys, F.col(day).cast("date").alias("_d")).where(F.col("_d").isNotNull()).distinct()
    w = Window.partitionBy(*keys).orderBy("_d")
    prev = F.lag("_d").over(w)
    gap = F.datediff(F.col("_d"), prev)
    # dayofweek: 1 is Sunday, 7 is Saturday.
    after_prev = F.dayofweek(F.date_add(prev, 1))
    bridged = ((gap == 2) & after_prev.isin(1, 7)) | ((gap == 3) & (after_prev == 7))
    starts = (gap.isNull() | ((gap != 1) & ~bridged)).cast("int")
    runs = dates.withColumn("_start", starts).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (runs.groupBy(*keys, "_run")
            .agg(F.min("_d").alias("streak_start"), F.max("_d").alias("streak_end"),
                 F.count(F.lit(1)).cast("int").alias("days"))
            .drop("_run"))

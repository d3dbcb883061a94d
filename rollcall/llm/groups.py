"""Give each row the aggregates of its group, however many rows the group has."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_group(rows: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], having: str = "true", how: str = "inner") -> DataFrame:
    """Join ``rows`` with the ``aggregates`` of all rows that have the same ``keys``.

    Groups that fail ``having`` join no rows; nor do null keys. Joined right after the
    aggregation, all rows of a group would go to the task that aggregated it. The hash in
    the condition makes Spark shuffle the groups once more instead, so that adaptive
    execution sees both sides by size and splits the rows of a large group among tasks.
    """
    groups = rows.groupBy(*keys).agg(*aggregates).where(having).withColumnsRenamed({k: f"_{k}" for k in keys})
    own = [f"_{k}" for k in keys]
    same = reduce(and_, (F.col(k) == F.col(o) for k, o in zip(keys, own)))
    return rows.join(groups, same & (F.xxhash64(*keys) == F.xxhash64(*own)), how).drop(*own)

"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.session import shared_dir


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component``, its smallest reachable id, for every end of the links ``a``, ``b``.

    Large-star and small-star steps alternate until every node points to its
    component's smallest id. Each step is a partial minimum and a join, and keeps
    no more edges than there were.
    """
    shared_dir(spark)
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    state = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("high", "low"), F.struct(F.col("low").alias("high"), F.col("high").alias("low")))))
        least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
        edges = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        least = edges.groupBy("high").agg(F.min("low").alias("least"))
        # An edge to the smallest neighbour stays; of any other, the lower end moves there.
        edges = edges.join(least, "high").select(F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("high")).alias("high"), F.col("least").alias("low"))
        edges = edges.distinct().checkpoint()
        last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == last:
            break
    return edges.select(F.col("high").alias("doc_id"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())

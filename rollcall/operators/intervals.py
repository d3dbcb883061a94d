"""Point-in-interval joins that stay linear when one key holds many rows.

Time is cut into aligned blocks of several sizes. An interval consists of a few
blocks that do not overlap, and a point lies in one block of each size. So a point
lies in an interval exactly when one of the point's blocks is a block of that
interval, and in exactly one of them:

* the blocks of all intervals can be pre-aggregated per (key, level, block)
  before any join, for example to the first interval in file order;
* each point joins at most one aggregated row per level, a many-to-one
  equi-join that Spark shuffles or broadcasts like any other;
* no pair of rows within a key is ever formed, however hot the key.

Most times are midnights, so there are two indexes. The first numbers each day's
midnight and the rest of that day, and holds the whole days of an interval. The
second holds the microseconds of a first or last day that an interval covers in part,
which only a bound with a time of day causes. A midnight needs the first index only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.session import shared_dir

# Sizes of blocks in either index: each is 8 or 16 times the next smaller one.
_DAY_LEVELS, _DAY_BITS = 8, 3
_TIME_LEVELS, _TIME_BITS = 10, 4
# Microseconds of a day fit these bits, so a day's blocks hold no other day's times.
_DAY_SHIFT = _TIME_LEVELS * _TIME_BITS
_DAY_MICROS = 86_400_000_000


def _day(ts: Column) -> Column:
    """Days since 0001-01-01 of a naive timestamp."""
    return F.date_diff(ts.cast("date"), F.lit("0001-01-01").cast("date")).cast("bigint")


def _time(ts: Column) -> Column:
    """Microseconds since midnight."""
    return F.timestamp_diff("MICROSECOND", ts.cast("date").cast("timestamp_ntz"), ts)


def _shl(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def _shr(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def _run(first: Column, last: Column) -> Column:
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def _blocks(lo: Column, hi: Column, levels: int, bits: int, first_level: int) -> Column:
    """The fewest aligned blocks that make up ``[lo, hi]``, as an array of (``_level``, ``_block``)."""
    def of_level(k: Column) -> Column:
        first = _shr(lo + _shl(F.lit(1).cast("bigint"), k * bits) - 1, k * bits)   # first block fully inside
        last = _shr(hi + 1, k * bits) - 1                                           # last block fully inside
        # Blocks inside a larger one that also fits are left to the next level.
        low, high = _shr(first + (1 << bits) - 1, F.lit(bits)), _shr(last + 1, F.lit(bits))
        split = (low < high) & (k < levels - 1)
        runs = F.concat(_run(first, F.when(split, (low * (1 << bits)) - 1).otherwise(last)),
                        _run(F.when(split, high * (1 << bits)).otherwise(last + 1), last))
        return F.transform(runs, lambda block: F.struct((k + first_level).alias("_level"), block.alias("_block")))

    return F.when(lo <= hi, F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels - 1)), of_level)))


def _interval_blocks(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows of ``df`` times the blocks of the closed interval: adds ``_level``, ``_block``."""
    marked = df.select("*", _day(F.col(start)).alias("_d0"), _time(F.col(start)).alias("_t0"),
                       _day(F.col(end)).alias("_d1"), _time(F.col(end)).alias("_t1"))
    d0, t0, d1, t1 = (F.col(c) for c in ("_d0", "_t0", "_d1", "_t1"))
    one_day = d0 == d1
    whole = _blocks(2 * (d0 + (t0 > 0).cast("bigint")), 2 * d1, _DAY_LEVELS, _DAY_BITS, 0)

    def part(day: Column, lo: Column, hi: Column) -> Column:
        base = _shl(day, F.lit(_DAY_SHIFT))
        return _blocks(base + lo, base + hi, _TIME_LEVELS, _TIME_BITS, _DAY_LEVELS)

    opening = F.when(t0 > 0, part(d0, t0, F.when(one_day, t1).otherwise(_DAY_MICROS - 1)))
    closing = F.when((t1 > 0) & ~(one_day & (t0 > 0)), part(d1, F.lit(0), t1))
    none = F.array().cast("array<struct<_level:int,_block:bigint>>")
    every = F.concat(*[F.coalesce(blocks, none) for blocks in (whole, opening, closing)])
    return marked.select(*df.columns, F.inline(every))


def _point_blocks(df: DataFrame, at: str) -> DataFrame:
    """Rows of ``df`` times the block of ``at`` at every level: 8 for a midnight, 18 for another time."""
    marked = df.select("*", _day(F.col(at)).alias("_d"), _time(F.col(at)).alias("_t"))
    last = F.when(F.col("_t") > 0, _DAY_LEVELS + _TIME_LEVELS - 1).otherwise(_DAY_LEVELS - 1)
    level = F.col("_level")
    in_days = _shr(2 * F.col("_d") + (F.col("_t") > 0).cast("bigint"), level * _DAY_BITS)
    in_day = _shr(_shl(F.col("_d"), F.lit(_DAY_SHIFT)) + F.col("_t"), (level - _DAY_LEVELS) * _TIME_BITS)
    return (marked.withColumn("_level", F.explode(F.sequence(F.lit(0), last)))
            .select(*df.columns, "_level", F.when(level < _DAY_LEVELS, in_days).otherwise(in_day).alias("_block")))


def _meet(probes: DataFrame, blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join points and intervals on their shared blocks, always by a shuffle.

    Spark estimates blocks by the size of the table that they are made of, which they
    outgrow many times. So it would broadcast them, and hold them all in the driver.
    """
    return probes.join(blocks.hint("merge"), [*keys, "_level", "_block"])


def _valid_intervals(intervals: DataFrame, start: str, end: str) -> DataFrame:
    return intervals.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))


def first_cover(points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str,
                start: str, end: str, order: str, value: str, out: str = "cover",
                checkpoint_points: bool = True) -> DataFrame:
    """Label each point with the covering interval that comes first in ``order``.

    A point ``(keys, at)`` is covered by an interval of the same keys when
    ``start <= at <= end``; intervals with a null or reversed bound cover
    nothing.  Adds ``out``, a struct ``(order, value)`` of the first cover,
    null when no interval covers the point.  The row count of ``points`` is
    unchanged, and duplicate points keep their duplicates.  The points are
    read twice (for the distinct probes and for the final join), so by
    default they are checkpointed once to the shared checkpoint folder
    rather than recomputed from their sources.
    """
    keys = list(keys)
    if checkpoint_points:
        shared_dir(points.sparkSession)
        points = points.checkpoint()
    blocks = (_interval_blocks(
        _valid_intervals(intervals, start, end).select(
            *keys, F.col(start).alias("_lo"), F.col(end).alias("_hi"),
            F.struct(F.col(order).alias("order"), F.col(value).alias("value")).alias("_cover")),
        "_lo", "_hi")
        .groupBy(*keys, "_level", "_block").agg(F.min("_cover").alias("_cover")))
    distinct_points = points.select(*keys, at).where(F.col(at).isNotNull()).distinct()
    probes = _point_blocks(distinct_points, at)
    labels = (_meet(probes, blocks, keys)
              .groupBy(*keys, at).agg(F.min("_cover").alias(out)))
    return points.join(labels, [*keys, at], "left")


def covering_values(points: DataFrame, intervals: DataFrame, keys: Sequence[str], at: str,
                    start: str, end: str, value: str, out: str = "values") -> DataFrame:
    """Distinct non-null ``value`` texts of all intervals covering each point.

    Returns one row per distinct covered point: ``keys``, ``at`` and ``out``,
    the values sorted ascending.  Blocks are deduplicated per value before
    the join, so a point meets each value at most once per level.
    """
    keys = list(keys)
    blocks = (_interval_blocks(
        _valid_intervals(intervals, start, end).where(F.col(value).isNotNull()).select(
            *keys, F.col(start).alias("_lo"), F.col(end).alias("_hi"),
            F.col(value).alias("_value")),
        "_lo", "_hi")
        .select(*keys, "_level", "_block", "_value").distinct())
    distinct_points = points.select(*keys, at).where(F.col(at).isNotNull()).distinct()
    probes = _point_blocks(distinct_points, at)
    pairs = _meet(probes, blocks, keys).select(*keys, at, "_value").distinct()
    return pairs.groupBy(*keys, at).agg(F.sort_array(F.collect_list("_value")).alias(out))


def covered_points(intervals: DataFrame, points: DataFrame, keys: Sequence[str], at: str,
                   start: str, end: str, order: str) -> DataFrame:
    """The distinct points that each interval of the same keys covers.

    Returns ``order``, which identifies the interval, and ``at``. Points meet an
    interval in one of its blocks only, so exactly the covered ones are formed;
    points whose keys have no interval are dropped before they are given blocks.
    """
    keys = list(keys)
    valid = _valid_intervals(intervals, start, end).select(*keys, F.col(start).alias("_lo"), F.col(end).alias("_hi"), order)
    blocks = _interval_blocks(valid, "_lo", "_hi")
    distinct_points = (points.select(*keys, at).where(F.col(at).isNotNull()).distinct()
                       .join(valid.select(*keys).distinct().hint("merge"), keys, "left_semi"))
    return _meet(_point_blocks(distinct_points, at), blocks, keys).select(order, at)


def overlapping_pairs(intervals: DataFrame, keys: Sequence[str], start: str, end: str,
                      order: str, value: str) -> DataFrame:
    """Every pair of intervals of the same keys whose closed ranges share an instant.

    For a pair ordered by (start, order), the later one's start lies inside
    the earlier interval; that start is probed against the earlier
    interval's blocks, so each overlapping pair is produced exactly once
    and no non-overlapping pair is ever formed.  Returns ``keys``,
    ``first_order``, ``second_order``, ``first_value``, ``second_value``,
    ``overlap_start`` and ``overlap_end``.
    """
    keys = list(keys)
    valid = _valid_intervals(intervals, start, end).select(
        *keys, F.col(start).alias("_s"), F.col(end).alias("_e"), F.col(order).alias("_o"),
        F.col(value).alias("_v"))
    earlier = _interval_blocks(
        valid.select(*keys, F.col("_s").alias("a_s"), F.col("_e").alias("a_e"), F.col("_o").alias("a_o"),
                     F.col("_v").alias("a_v")),
        "a_s", "a_e")
    later = _point_blocks(
        valid.select(*keys, F.col("_s").alias("b_s"), F.col("_e").alias("b_e"), F.col("_o").alias("b_o"),
                     F.col("_v").alias("b_v")),
        "b_s")
    pairs = _meet(later, earlier, keys).where(
        (F.col("a_s") < F.col("b_s")) | ((F.col("a_s") == F.col("b_s")) & (F.col("a_o") < F.col("b_o"))))
    a_first = F.col("a_o") < F.col("b_o")
    return pairs.select(
        *keys,
        F.least("a_o", "b_o").alias("first_order"),
        F.greatest("a_o", "b_o").alias("second_order"),
        F.when(a_first, F.col("a_v")).otherwise(F.col("b_v")).alias("first_value"),
        F.when(a_first, F.col("b_v")).otherwise(F.col("a_v")).alias("second_value"),
        F.col("b_s").alias("overlap_start"),
        F.least("a_e", "b_e").alias("overlap_end"),
    )


def merge_spans(intervals: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """Union of closed intervals per key, as maximal spans.

    Intervals that share an instant join.  Rows with the same start are
    pre-aggregated, so the window over a key holds one row per distinct
    start.  Returns ``keys``, ``span_start``, ``span_end`` and ``members``,
    the number of input intervals in the span.
    """
    keys = list(keys)
    starts = (_valid_intervals(intervals, start, end).groupBy(*keys, F.col(start).alias("_s"))
              .agg(F.max(end).alias("_e"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy(*keys).orderBy("_s")
    reach = F.max("_e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = starts.withColumn("_new", (reach.isNull() | (F.col("_s") > reach)).cast("int"))
    spans = flagged.withColumn("_span", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (spans.groupBy(*keys, "_span")
            .agg(F.min("_s").alias("span_start"), F.max("_e").alias("span_end"), F.sum("_n").alias("members"))
            .drop("_span"))

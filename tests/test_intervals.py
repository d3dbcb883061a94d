"""The interval operators against brute force on random rows with odd cases."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from rollcall.operators import intervals
from rollcall.operators import covered_points, covering_values, first_cover, merge_spans, overlapping_pairs, working_day_streaks

BASE = dt.datetime(2025, 3, 1)


def _stamp(rng):
    day = BASE + dt.timedelta(days=rng.randint(0, 40))
    if rng.random() < 0.2:
        day += dt.timedelta(hours=rng.randint(0, 23), minutes=rng.choice([0, 30]), seconds=rng.choice([0, 1]))
    return day


def _intervals(seed, n=300):
    rng = random.Random(seed)
    rows = []
    for order in range(n):
        key = 0 if rng.random() < 0.4 else rng.randint(1, 6)     # one hot key
        start = None if rng.random() < 0.05 else _stamp(rng)
        end = None if rng.random() < 0.05 else (
            start + dt.timedelta(days=rng.randint(-2, 9)) if start and rng.random() < 0.8 else _stamp(rng))
        value = None if rng.random() < 0.05 else rng.choice(["A", "B", "a", " A", "C"])
        rows.append((key, start, end, order * 3 + 1, value))
    return rows


def _points(seed, n=200):
    rng = random.Random(seed + 100)
    return [(0 if rng.random() < 0.4 else rng.randint(1, 7), None if rng.random() < 0.03 else _stamp(rng))
            for _ in range(n)]


def _covers(iv, key, t):
    return [r for r in iv if r[0] == key and r[1] is not None and r[2] is not None and t is not None
            and r[1] <= t <= r[2]]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_cover_matches_brute_force(spark, seed):
    iv, pts = _intervals(seed), _points(seed)
    idf = spark.createDataFrame(iv, "k bigint, s timestamp_ntz, e timestamp_ntz, o bigint, v string")
    pdf = spark.createDataFrame(pts, "k bigint, t timestamp_ntz")
    got = sorted(((r.k, r.t, r.cover.order if r.cover else None, r.cover.value if r.cover else None)
                  for r in first_cover(pdf, idf, ["k"], "t", "s", "e", "o", "v").collect()),
                 key=repr)
    expected = []
    for k, t in pts:
        hits = sorted(_covers(iv, k, t), key=lambda r: r[3])
        expected.append((k, t, hits[0][3] if hits else None, hits[0][4] if hits else None))
    assert got == sorted(expected, key=repr)


def test_covered_points_match_brute_force(spark):
    iv, pts = _intervals(8), _points(8)
    idf = spark.createDataFrame(iv, "k bigint, s timestamp_ntz, e timestamp_ntz, o bigint, v string")
    got = [tuple(r) for r in covered_points(idf, spark.createDataFrame(pts, "k bigint, t timestamp_ntz"), ["k"], "t", "s", "e", "o").collect()]
    assert sorted(got) == sorted((r[3], t) for k, t in set(pts) for r in _covers(iv, k, t))


@pytest.mark.parametrize("seed", [4, 5])
def test_covering_values_matches_brute_force(spark, seed):
    iv, pts = _intervals(seed), _points(seed)
    idf = spark.createDataFrame(iv, "k bigint, s timestamp_ntz, e timestamp_ntz, o bigint, v string")
    pdf = spark.createDataFrame(pts, "k bigint, t timestamp_ntz")
    got = {(r.k, r.t): list(r.values) for r in covering_values(pdf, idf, ["k"], "t", "s", "e", "v").collect()}
    expected = {}
    for k, t in set(pts):
        values = sorted({r[4] for r in _covers(iv, k, t) if r[4] is not None})
        if values:
            expected[(k, t)] = values
    assert got == expected


@pytest.mark.parametrize("seed", [6, 7])
def test_overlapping_pairs_match_brute_force(spark, seed):
    iv = _intervals(seed, 150)
    idf = spark.createDataFrame(iv, "k bigint, s timestamp_ntz, e timestamp_ntz, o bigint, v string")
    got = sorted((r.k, r.first_order, r.second_order, r.overlap_start, r.overlap_end)
                 for r in overlapping_pairs(idf, ["k"], "s", "e", "o", "v").collect())
    valid = [r for r in iv if r[1] is not None and r[2] is not None and r[1] <= r[2]]
    expected = []
    for i, a in enumerate(valid):
        for b in valid[i + 1:]:
            if a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2]):
                expected.append((a[0], min(a[3], b[3]), max(a[3], b[3]), max(a[1], b[1]), min(a[2], b[2])))
    assert got == sorted(expected)


@pytest.mark.parametrize("seed", [8, 9])
def test_merge_spans_match_brute_force(spark, seed):
    iv = _intervals(seed, 200)
    idf = spark.createDataFrame(iv, "k bigint, s timestamp_ntz, e timestamp_ntz, o bigint, v string")
    got = sorted((r.k, r.span_start, r.span_end, r.members) for r in merge_spans(idf, ["k"], "s", "e").collect())
    expected = []
    valid = sorted((r for r in iv if r[1] is not None and r[2] is not None and r[1] <= r[2]),
                   key=lambda r: (r[0], r[1]))
    for r in valid:
        if expected and expected[-1][0] == r[0] and r[1] <= expected[-1][2]:
            k, s, e, n = expected[-1]
            expected[-1] = (k, s, max(e, r[2]), n + 1)
        else:
            expected.append((r[0], r[1], r[2], 1))
    assert got == sorted(expected)


def test_working_day_streaks(spark):
    days = ["2025-03-03", "2025-03-04", "2025-03-07", "2025-03-10", "2025-03-12", "2025-03-15", "2025-03-17",
            "2025-03-17", "2025-03-22", "2025-03-23"]
    rows = [(1, dt.datetime.fromisoformat(d)) for d in days] + [(2, dt.datetime(2025, 3, 1, 14, 30)), (2, None)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz")
    got = sorted((r.k, str(r.streak_start), str(r.streak_end), r.days)
                 for r in working_day_streaks(df, ["k"], "t").collect())
    # Fri 7th to Mon 10th continues; Sat 15th to Mon 17th continues; Sat 22nd to Sun 23rd continues.
    assert got == [(1, "2025-03-03", "2025-03-04", 2), (1, "2025-03-07", "2025-03-10", 2),
                   (1, "2025-03-12", "2025-03-12", 1), (1, "2025-03-15", "2025-03-17", 2),
                   (1, "2025-03-22", "2025-03-23", 2), (2, "2025-03-01", "2025-03-01", 1)]


def test_points_and_intervals_need_few_blocks(spark):
    day = dt.timedelta(days=1)
    points = spark.createDataFrame([(1, BASE), (2, BASE + day / 3)], "i int, t timestamp_ntz")
    assert {(r.i, r["count"]) for r in intervals._point_blocks(points, "t").groupBy("i").count().collect()} == {(1, 8), (2, 18)}
    spans = [(1, BASE, BASE), (2, BASE, BASE + 30 * day), (3, dt.datetime(1900, 1, 1), dt.datetime(9999, 12, 31))]
    blocks = intervals._interval_blocks(spark.createDataFrame(spans, "i int, s timestamp_ntz, e timestamp_ntz"), "s", "e")
    counts = {r.i: r["count"] for r in blocks.groupBy("i").count().collect()}
    assert counts[1] == 1 and counts[2] <= 28 and counts[3] <= 112


def test_blocks_of_intervals_are_never_broadcast(spark, capsys):
    day = F.lit(BASE).cast("timestamp_ntz")
    leaves = spark.range(3).select(F.col("id").alias("k"), day.alias("s"), day.alias("e"), F.col("id").alias("o"), F.lit("A").alias("v"))
    points = spark.range(3).select(F.col("id").alias("k"), day.alias("t"))
    for found in (first_cover(points, leaves, ["k"], "t", "s", "e", "o", "v"),
                  covering_values(points, leaves, ["k"], "t", "s", "e", "v"),
                  covered_points(leaves, points, ["k"], "t", "s", "e", "o"),
                  overlapping_pairs(leaves, ["k"], "s", "e", "o", "v")):
        found.explain()
        joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "_block" in line]
        assert joins and all("SortMergeJoin" in line for line in joins)

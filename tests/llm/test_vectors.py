"""Nearest vectors against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import nearest_vectors as N

SCHEMA = "id long, vector array<float>, near string"


def _expected(vectors: dict[int, np.ndarray], k: int) -> dict[int, list[tuple[int, float]]]:
    out = {}
    for i, x in vectors.items():
        if i % 20 == 0:
            scores = [(-float(np.dot(x.astype(float), y.astype(float))), j) for j, y in vectors.items() if j != i]
            out[i] = [(j, -s) for s, j in sorted(scores)[:k]]
    return out


def _found(df) -> dict[int, list[tuple[int, float]]]:
    out: dict[int, list[tuple[int, float]]] = {}
    for row in df.orderBy("id", "rank").collect():
        out.setdefault(row.id, []).append((row.near, row.score))
        assert row.rank == len(out[row.id])
    return out


def test_recall_ties_and_copies(spark):
    made = np.random.default_rng(1)
    vectors = {i: x for i, x in enumerate(made.normal(size=(3000, 24)).astype(np.float32))}
    for i in range(3000, 3600):
        vectors[i] = vectors[7]
    for i in range(3600, 3700):
        vectors[i] = (vectors[8] + made.normal(size=24) / 100).astype(np.float32)
    odd = [(4000, None, ""), (4020, [0.0] * 24, ""), (4040, [float("nan")] * 24, ""), (4060, [1.0, None], ""), (4080, [], ""), (4100, [float("inf")], ""), (None, [1.0], "")]
    rows = [(i, x.tolist(), "") for i, x in vectors.items()]
    table = spark.createDataFrame([*rows, *odd, *rows[:50]], SCHEMA).repartition(5)
    found, expected = _found(N.nearest_vectors(spark, table, F.col("id") % 20 == 0)), _expected(vectors, 20)
    assert found.keys() == expected.keys()
    hits = sum(len({j for j, _ in found[i]} & {j for j, _ in near}) for i, near in expected.items())
    assert hits >= 0.9 * sum(map(len, expected.values()))
    for i, near in found.items():
        assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(score == pytest.approx(float(np.dot(vectors[i].astype(float), vectors[j].astype(float))), abs=1e-12) for j, score in near)
    assert [j for j, _ in found[3000]] == [7, *range(3001, 3020)]


def test_few_vectors_are_all_found(spark):
    vectors = {i: np.array(x, np.float32) for i, x in {0: [1, 0, 2], 1: [1, 1, 1], 2: [-1, 0, 0], 20: [0, 0, 3], 21: [5, 5, 5]}.items()}
    table = spark.createDataFrame([(i, x.tolist(), "") for i, x in vectors.items()], SCHEMA)
    assert _found(N.nearest_vectors(spark, table, F.col("id") % 20 == 0)) == _expected(vectors, 20)
    assert N.nearest_vectors(spark, table.where("false"), F.col("id") % 20 == 0).count() == 0
    assert N.nearest_vectors(spark, table.where("id = 0"), F.col("id") % 20 == 0).count() == 0


def test_large_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(N, "_BLOCK", 16)
    vectors = {i: x for i, x in enumerate(np.random.default_rng(2).normal(size=(400, 6)).astype(np.float32))}
    items = spark.createDataFrame([([i], x.tolist()) for i, x in vectors.items()], "ids array<long>, vector array<float>")
    queries = items.select(F.col("ids")[0].alias("id"), "vector").where("id % 20 = 0")
    found = _found(N._ranked(N._search(items, queries, 8, 20, 1, 16), 20))
    expected = _expected(vectors, 20)
    assert {i: [j for j, _ in near] for i, near in found.items()} == {i: [j for j, _ in near] for i, near in expected.items()}


def test_embedding_neighbours(spark, small_folder):
    table = spark.read.parquet(f"{small_folder}/embeddings.parquet").collect()
    vectors = {row.vec_id: np.array(row.embedding, np.float32) for row in table if row.embedding is not None}
    expected = _expected(vectors, 20)
    rows = N.embedding_neighbours(spark, small_folder).collect()
    found = {(row.query_id, row.vec_id) for row in rows}
    true = {(i, j) for i, near in expected.items() for j, _ in near}
    assert len(rows) == len(true) and len(found & true) >= 0.9 * len(true)

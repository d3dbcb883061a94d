"""Approximate nearest neighbours with cross-polytope hashing.

Every table rotates the unit vectors pseudo-randomly, by sign flips and Hadamard
transforms, and files each under the signed axis it lies nearest to. A query looks
under several axes of each table, in the order of its own nearness to them, and its
inner product with everything filed there is computed exactly.

How many axes that takes depends on the data: a bounded sample of queries is compared
with all vectors first, which shows how far down its lists the true neighbours stand.
Equal vectors are filed once, with the smallest of their ids, so that copies neither
crowd a bucket nor push other neighbours out. Large buckets are split into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.session import shared_dir

TABLES = 6
#: Queries compared with all vectors to choose the number of axes.
SAMPLE_QUERIES = 256
#: Vectors of one bucket that a task holds at a time, and inner products computed at once.
_BLOCK, _PRODUCTS = 1 << 14, 1 << 22


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows in double precision; shorter ones are filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    out = np.zeros((len(lists), width))
    sizes = np.diff(lists.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _axis_scores(vectors: np.ndarray, table: int) -> np.ndarray:
    """Nearness of each vector to the signed axes of one table's rotation: first the positive, then the negative ones."""
    n, width = vectors.shape
    x = vectors / np.abs(vectors).max(axis=1, initial=1e-300, keepdims=True)
    for flips in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        x, half = x * flips, 1
        while half < width:
            pairs = x.reshape(n, width // (2 * half), 2, half)
            x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2)
            half *= 2
        x = x.reshape(n, width)
    return np.hstack((x, -x))


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest scores of each row, highest first, ties to the first column."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    rows, columns = np.nonzero(scores >= least[:, None])
    order = np.lexsort((columns, -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], columns[keep]


def _probes(items: DataFrame, queries: DataFrame, width: int, k: int, recall: float) -> int:
    """Axes to look under in each table so that the sample finds the wanted share of its true neighbours."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).collect()
    ids = np.array([row.id for row in sample])
    asked = np.zeros((len(sample), width))
    for i, row in enumerate(sample):
        asked[i, : len(row.vector)] = row.vector

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [np.argsort(np.argsort(-_axis_scores(asked, table), axis=1), axis=1) for table in range(TABLES)]
        for batch in batches:
            vectors, own = _matrix(batch.column("vector"), width), batch.column("ids")
            alone = np.where(np.diff(own.offsets.to_numpy()) == 1, own.flatten().to_numpy()[own.offsets.to_numpy()[:-1] - own.offsets[0].as_py()], -1)
            scores = np.where(ids[:, None] == alone, -np.inf, asked @ vectors.T)
            place = np.min([at[:, _axis_scores(vectors, table).argmax(axis=1)] for table, at in enumerate(places)], axis=0)
            rows, columns = _best(scores, k)
            rows, columns = (x[np.isfinite(scores[rows, columns])] for x in (rows, columns))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(scores[rows, columns]), pa.array(place[rows, columns])], ["query", "score", "place"])

    near = items.mapInArrow(compare, "query long, score double, place long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "place"))
    found = sorted(row.place for row in near.withColumn("rank", rank).where(F.col("rank") <= k).select("place").collect())
    return found[math.ceil(recall * len(found)) - 1] + 1 if found else 1


def _search(items: DataFrame, queries: DataFrame, width: int, k: int, tables: int, probes: int) -> DataFrame:
    """The best ``k`` of each bucket a query looks into: ``id``, ``near`` (the ids of one vector) and ``score``."""
    columns = ["cell", "block", "asks", "ids", "vector"]
    vector_type = items.schema["vector"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            cells = np.concatenate([_axis_scores(vectors, table).argmax(axis=1) + 2 * width * table for table in range(tables)])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(cells, return_counts=True)], ["cell", "n"])

    # One count per table and axis, however many vectors there are.
    sizes = np.zeros(2 * width * tables, np.int64)
    for row in items.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        sizes[row.cell] = row.n
    blocks = -(-sizes // _BLOCK)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, n = _matrix(batch.column("vector"), width), batch.num_rows
            for table in range(tables):
                cells = _axis_scores(vectors, table).argmax(axis=1) + 2 * width * table
                block = np.random.default_rng(n).integers(0, 1 << 40, n) % blocks[cells]
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(block), pa.array(np.zeros(n, bool)), batch.column("ids"), batch.column("vector")], columns)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            for table in range(tables):
                cells = (np.argsort(-_axis_scores(vectors, table), axis=1, kind="stable")[:, :probes] + 2 * width * table).ravel()
                rows = np.repeat(np.repeat(np.arange(batch.num_rows), min(probes, 2 * width)), blocks[cells])
                block = np.arange(len(rows)) - np.repeat(np.cumsum(blocks[cells]) - blocks[cells], blocks[cells])
                arrays = [pa.array(np.repeat(cells, blocks[cells])), pa.array(block), pa.array(np.ones(len(rows), bool))]
                yield pa.RecordBatch.from_arrays([*arrays, *(batch.column(c).take(pa.array(rows)) for c in ("ids", "vector"))], columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, vectors = [], None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns[:3]], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part, here = batch.slice(a, b - a), tuple(keys[a, :2])
                if not keys[a, 2]:
                    held, key, vectors = ([*held, part] if here == key else [part]), here, None
                elif here == key:
                    if vectors is None:
                        table = pa.Table.from_batches(held).combine_chunks()
                        vectors, near = _matrix(table.column("vector"), width), table.column("ids").combine_chunks()
                    step = max(1, _PRODUCTS // len(vectors))
                    for some in (part.slice(i, step) for i in range(0, part.num_rows, step)):
                        asked = _matrix(some.column("vector"), width)
                        rows, found = _best(asked @ vectors.T, k + 1)
                        # One order of summation, so that a pair has the same score in every block.
                        scores = (asked[rows] * vectors[found]).sum(axis=1)
                        yield pa.RecordBatch.from_arrays([some.column("ids").flatten().take(pa.array(rows)), near.take(pa.array(found)), pa.array(scores)], ["id", "near", "score"])

    schema = f"cell long, block long, asks boolean, ids array<long>, vector {vector_type}"
    filed = items.mapInArrow(file, schema)
    asked = queries.select(F.array("id").alias("ids"), "vector").mapInArrow(ask, schema)
    tasks = max(items.sparkSession.sparkContext.defaultParallelism, int(sizes.sum()) // (2 * _BLOCK))
    met = filed.union(asked).repartition(tasks, "cell", "block").sortWithinPartitions("cell", "block", "asks", "ids")
    return met.mapInArrow(compare, "id long, near array<long>, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all that a query found, itself excluded."""
    pairs = found.select("id", F.explode("near").alias("near"), "score").where("id <> near")
    pairs = pairs.groupBy("id", "near").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "near"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_vectors(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95) -> DataFrame:
    """Find the ``k`` vectors with the largest inner product for each row that ``is_query`` selects.

    ``vectors`` has ``id`` and ``vector``. Returns ``id``, ``rank`` (from 1), ``near`` (the
    neighbour's id) and ``score``; equal scores are ranked by ``near``. About a share
    of ``recall`` of the true neighbours is found, as measured on a sample of the
    queries. A query that finds fewer than ``k`` is compared with all vectors, so it
    lacks neighbours only where the table does.

    Null vectors, zero vectors and those with a null or non-finite component take no
    part, as queries neither. A shorter vector counts as filled up with zeros. Repeated
    rows count once. If an id has several vectors, its neighbours are those of any.
    """
    shared_dir(spark)
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    queries = usable.where(is_query).select("id", "vector").distinct()
    copy = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    firsts = usable.select("id", "vector", copy.alias("copy")).where(F.col("copy") <= k + 1)
    items = firsts.groupBy("vector").agg(F.array_sort(F.collect_set("id")).alias("ids")).select("ids", "vector").checkpoint()
    longest = items.agg(F.max(F.size("vector"))).first()[0] or 1
    width = 1 << (longest - 1).bit_length()
    probes = _probes(items, queries, width, k, recall)
    found = _ranked(_search(items, queries, width, k, TABLES, probes), k).checkpoint()
    enough = found.where(F.col("rank") == k).select("id")
    short = queries.join(enough, "id", "left_anti").checkpoint()
    if not short.isEmpty():
        everywhere = _ranked(_search(items, short, width, k, 1, 2 * width), k)
        found = found.join(short.select("id").distinct(), "id", "left_anti").unionByName(everywhere)
    return found.select("id", F.col("rank").cast("int").alias("rank"), "near", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(spark, table, F.col("id") % 20 == 0)
    return found.select(F.col("id").alias("query_id"), "rank", F.col("near").alias("vec_id"), "score")

"""Pack token sequences into training sequences of a fixed capacity.

Pieces above a third of the capacity fit at most twice into a sequence, so they
are paired greedily, the largest with the largest partner that fits. Smaller
pieces then go, longest first, to the smallest gap that holds them.

Only lengths decide where a piece goes, and there are at most ``capacity`` of
them. The plan is therefore made from a count per length, whatever the size of
the corpus, and states which ranks of a length go to which run of sequences.
Tasks look their own pieces up in it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.token_ids import encoder, tokenizer_file
from rollcall.llm.word_arrays import slices
from rollcall.session import shared_dir

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, close each with ``end_id`` and cut those above ``capacity``.

    Only the first piece of a cut document may be shorter than ``capacity``. A
    null or empty text is one piece holding the end id. ``keep_ids`` adds the
    token ids themselves as an array; other columns of ``documents`` are ignored.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(tokenizer)
        end = np.array([end_id], own.dtype).tobytes()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            rows = []
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text").to_pylist())):
                ids = np.frombuffer(raw + end, own.dtype).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, stop - capacity) if piece else 0
                    part = ids[start:stop]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())) + (part.view("<i4"),) * keep_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * keep_ids
    return documents.select("doc_id", "text").mapInArrow(cut, _PIECES + ", ids array<int>" * keep_ids)


def packing_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are of each.

    Each row ``(length, rank, per_sequence, sequence, offset)`` places the pieces
    of a length from that rank on, until the next row of the same length:
    ``per_sequence`` to a sequence, in successive sequences from ``sequence``,
    from ``offset`` on.
    """
    left, done, rows, sequences = dict(counts), dict.fromkeys(counts, 0), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []

    def put(length: int, n: int, each: int, sequence: int, offset: int) -> None:
        rows.append((length, done[length], each, sequence, offset))
        done[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if n and gap:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((sequence, n))

    large = sorted((x for x in counts if 3 * x > capacity), reverse=True)
    for length in large:
        while left[length]:
            partner = next((x for x in large if x <= min(length, capacity - length) and left[x] > (x == length)), 0)
            twins = partner == length
            n = left[length] // 2 if twins else min(left[length], left.get(partner, left[length]))
            put(length, n << twins, 1 << twins, sequences, 0)
            if partner and not twins:
                put(partner, n, 1, sequences, length)
            leave(capacity - length - partner, sequences, n)
            sequences += n
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(order, length)
            if at == len(order):
                gap, each = capacity, capacity // length
                sequence, n = sequences, -(-left[length] // each)
                sequences += n
            else:
                gap = order[at]
                each = gap // length
                sequence, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], order[at]
            full, odd = divmod(min(left[length], n * each), each)
            put(length, full * each + odd, each, sequence, capacity - gap)
            leave(gap - each * length, sequence, full)
            leave(gap - odd * length, sequence + full, bool(odd))
            leave(gap, sequence + full + bool(odd), n - full - bool(odd))
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every piece is placed; sequences are gapless from offset 0 and equal lengths
    are interchangeable. The pieces are checkpointed, as they are read twice.
    """
    shared_dir(spark)
    names = pieces.columns
    pieces = pieces.withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    keys = (plan[:, 0] << 44) + plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (np.asarray(batch.column(x), np.int64) for x in ("length", "_rank"))
            row = plan[np.searchsorted(keys, (length << 44) + rank, side="right") - 1]
            nth = rank - row[:, 1]
            found = {"sequence_id": row[:, 3] + nth // row[:, 2], "offset": row[:, 4] + nth % row[:, 2] * length}
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in names), *map(pa.array, found.values())], [*names, *found])

    order = Window.partitionBy("length", "_part").orderBy(*(x for x in names if x in ("doc_id", "piece")), F.lit(0))
    ranked = pieces.join(parts, ["length", "_part"]).withColumn("_rank", F.col("_before") + F.row_number().over(order) - 1)
    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return ranked.select(*names, "_rank").mapInArrow(place, schema)


def sequence_tokens(packed: DataFrame) -> DataFrame:
    """The token ids of each packed sequence, in order; needs pieces that kept their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def pack_documents(spark: SparkSession, documents: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2, keep_ids: bool = True) -> DataFrame:
    """Tokenise ``documents`` and pack every piece into sequences of at most ``capacity`` tokens.

    Pieces carry their token ids, from which ``sequence_tokens`` builds the
    sequences. Without ``keep_ids`` only their places and checksums are returned.
    """
    return pack(spark, token_pieces(documents, tokenizer or tokenizer_file(), capacity, end_id, keep_ids), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), keep_ids=False)

"""Token files of directly addressable codes.

Ids are cut into chunks of eight bits. Level 0 holds the low chunk of every id
and a bitmap of those that continue; level 1 holds the next chunk of only these,
and so on. A directory of running bit counts turns a position on one level into
the position on the next, so any id is read without decoding its neighbours.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.file_tasks import reading_tasks
from rollcall.llm.token_ids import encoder, tokenizer_file
from rollcall.llm.word_arrays import slices
from rollcall.session import new_work_dir

_BLOCK = 64
#: A file is closed once it holds so many ids, which bounds a task's memory.
_IDS_PER_FILE = 8_000_000
#: Ids are read in runs of about this many.
_IDS_PER_RUN = 1_000_000


def encode_ids(ids: np.ndarray) -> bytes:
    """Ids as levels of chunks, each with its continuation bitmap and rank directory."""
    levels, out = 0, []
    while len(ids) or not levels:
        more = ids > 255
        bits = np.packbits(more)
        padded = np.zeros(-(-len(bits) // _BLOCK) * _BLOCK, np.uint8)
        padded[: len(bits)] = bits
        counts = np.bitwise_count(padded).reshape(-1, _BLOCK).sum(1, dtype=np.uint64)
        out += [np.array([len(ids)], "<u8"), (ids & 255).astype(np.uint8), padded, (np.cumsum(counts) - counts).astype("<u8")]
        ids, levels = ids[more] >> 8, levels + 1
    return b"".join([np.array([levels], "<u8").tobytes(), *(x.tobytes() for x in out)])


class TokenFile:
    """Reads single ids or runs of ids from the bytes of ``encode_ids``."""

    def __init__(self, data: bytes):
        self.levels, at = [], 8
        for _ in range(int(np.frombuffer(data, "<u8", 1)[0])):
            n = int(np.frombuffer(data, "<u8", 1, at)[0])
            blocks = -(-(-(-n // 8)) // _BLOCK)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, blocks * _BLOCK, at + 8 + n)
            ranks = np.frombuffer(data, "<u8", blocks, at + 8 + n + blocks * _BLOCK)
            self.levels.append((chunks, bits, ranks))
            at += 8 + n + blocks * (_BLOCK + 8)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def run(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop - 1``."""
        ids, where, shift = np.zeros(stop - start, np.uint32), np.arange(stop - start), 0
        for chunks, bits, ranks in self.levels:
            if start == stop:
                break
            ids[where] |= chunks[start:stop].astype(np.uint32) << np.uint32(shift)
            block = start // (8 * _BLOCK)
            head = np.unpackbits(bits[block * _BLOCK : -(-stop // 8)])
            head = head[: stop - block * 8 * _BLOCK]
            skip = start - block * 8 * _BLOCK
            more = head[skip:].astype(bool)
            start = int(ranks[block]) + int(head[:skip].sum())
            stop, where, shift = start + int(more.sum()), where[more], shift + 8
        return ids

    def __getitem__(self, position: int) -> int:
        return int(self.run(position, position + 1)[0])


def _checksums(ids: TokenFile, stops: np.ndarray) -> list[int]:
    """The CRC-32 of each document's ids, which end at ``stops``; whole runs of documents are decoded at once."""
    out, first, start = [], 0, 0
    while first < len(stops):
        last = max(first, int(np.searchsorted(stops, start + _IDS_PER_RUN, "right")) - 1)
        run = memoryview(ids.run(start, int(stops[last])).astype("<u4", copy=False)).cast("B")
        places = [0, *(4 * (stops[first : last + 1] - start)).tolist()]
        out += [zlib.crc32(run[a:b]) for a, b in zip(places, places[1:])]
        first, start = last + 1, int(stops[last])
    return out


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write whole texts, each closed by ``end_id``, as token files in ascending ``doc_id`` order.

    Returns a row per file: its path, its place in the order and the ids, tokens
    and doc_ids it holds. Each file appears under its name only once complete, so
    a task that runs again replaces it. Null texts hold only the end id; rows
    without a doc_id come first.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task = encoder(tokenizer), TaskContext.get()
        store, base = FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        store.create_dir(base)
        end = np.array([end_id], own.dtype).tobytes()
        docs, held, size, number = [], [], 0, 0

        def close() -> pa.RecordBatch:
            name = f"tokens-{task.partitionId():06d}-{number:04d}"
            lengths = [len(x) // own.dtype.itemsize for x in held]
            path, passing = posixpath.join(base, f"{name}.dac"), posixpath.join(base, f".{name}-{task.taskAttemptId()}")
            with store.open_output_stream(passing) as out:
                out.write(encode_ids(np.frombuffer(b"".join(held), own.dtype)))
            store.move(passing, path)
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}.dac"], "n_ids": [sum(lengths)], "doc_ids": pa.array([docs], pa.list_(pa.int64())), "lengths": [lengths]})

        for batch in (part for whole in batches for part in slices(whole, "text")):
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text").to_pylist())):
                docs.append(doc_id)
                held.append(raw + end)
                size += len(raw) // own.dtype.itemsize + 1
                if size >= _IDS_PER_FILE:
                    yield close()
                    docs, held, size, number = [], [], 0, number + 1
        if docs:
            yield close()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "path string, n_ids long, doc_ids array<long>, lengths array<long>")


def read_token_files(files: DataFrame) -> DataFrame:
    """A row per document of the files: its place among all ids, its length and the CRC-32 of its ids.

    The files' own rows give the running start; a file's ids are read in runs.
    """
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    bases = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, docs, lengths, base in (row.values() for batch in batches for row in batch.to_pylist()):
            store, name = FileSystem.from_uri(path if ":" in path else f"file://{path}")
            with store.open_input_stream(name) as source:
                ids = TokenFile(source.read())
            stops = np.cumsum(lengths)
            columns = [pa.array(docs, pa.int64()), pa.array(stops - lengths + base), pa.array(lengths, pa.int64()), pa.array(_checksums(ids, stops), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    n_files, n_ids = files.agg(F.count("*"), F.coalesce(F.sum("n_ids"), F.lit(0))).first()
    spread = files.select("path", "doc_ids", "lengths").join(bases, "path").repartition(reading_tasks(files.sparkSession, n_files, n_ids), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files under the shared folder and read every document back."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_work_dir(spark, "token_files")
    return read_token_files(write_token_files(documents, target, tokenizer_file(), end_id=0).checkpoint())

"""Count the tokens of each document in flat token files that have no index.

A file is only ids, one after another, each document closed by an end id. Blocks
are searched for end ids independently; a prefix scan over the blocks of a file
then tells each block how many documents end before it and where the last did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.file_tasks import reading_tasks
from rollcall.session import shared_dir


def count_tokens(spark: SparkSession, files: DataFrame, end_id: int, width: int = 2, block_ids: int = 4_000_000) -> DataFrame:
    """Return ``path``, ``ordinal``, ``start``, ``n_tokens`` for each document of the files.

    ``files`` has a ``path`` and its ``n_bytes``; ids are little-endian and
    ``width`` bytes wide. Counts include the end id. Ids after a file's last end
    id are a document too, marked by ``complete`` false. Empty files have no rows,
    and rows without a path or a size are ignored.
    """
    shared_dir(spark)
    sized = files.where("path is not null and n_bytes > 0").select("path", F.expr(f"n_bytes div {width}").alias("n_ids"))
    blocks = sized.where("n_ids > 0").select("path", "n_ids", F.explode(F.sequence(F.lit(0), F.col("n_ids") - 1, F.lit(block_ids).cast("long"))).alias("first"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, n_ids, first in (row.values() for batch in batches for row in batch.to_pylist()):
            store, name = FileSystem.from_uri(path if ":" in path else f"file://{path}")
            with store.open_input_file(name) as source:
                ids = np.frombuffer(source.read_at(min(block_ids, n_ids - first) * width, first * width), f"<u{width}")
            ends = np.flatnonzero(ids == end_id) + first
            yield pa.RecordBatch.from_pydict({"path": [path], "n_ids": [n_ids], "first": [first], "ends": pa.array([ends.tolist()], pa.list_(pa.int64()))})

    n_blocks, n_ids = sized.agg(F.coalesce(F.sum(F.ceil(F.col("n_ids") / block_ids)), F.lit(0)), F.coalesce(F.sum("n_ids"), F.lit(0))).first()
    found = blocks.repartition(reading_tasks(spark, n_blocks, n_ids), "path", "first").mapInArrow(search, "path string, n_ids long, first long, ends array<long>").checkpoint()
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    scan = found.select("path", "first", F.size("ends").alias("n"), F.element_at("ends", F.when(F.size("ends") > 0, -1)).alias("last"))
    scan = scan.select("path", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ordinal"), (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("open"))
    stitched = found.join(scan, ["path", "first"])
    ends = stitched.select("path", "ordinal", "open", "ends", F.posexplode("ends").alias("nth", "end"))
    start = F.when(F.col("nth") == 0, F.col("open")).otherwise(F.get("ends", F.col("nth") - 1) + 1)
    done = ends.select("path", (F.col("ordinal") + F.col("nth")).alias("ordinal"), start.alias("start"), (F.col("end") + 1 - start).alias("n_tokens"), F.lit(True).alias("complete"))
    tails = found.groupBy("path", "n_ids").agg(F.sum(F.size("ends")).alias("ordinal"), (F.coalesce(F.max(F.array_max("ends")), F.lit(-1)) + 1).alias("start"))
    tails = tails.where("start < n_ids").select("path", "ordinal", "start", (F.col("n_ids") - F.col("start")).alias("n_tokens"), F.lit(False).alias("complete"))
    return done.union(tails)

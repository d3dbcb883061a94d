"""Remove long word spans that stand earlier in the corpus.

The corpus is read as a De Bruijn graph: every run of ``edge_words`` words is an
edge, and edges that overlap in all but one word are neighbours. Writing each
edge out would cost many times the corpus, so neighbours are compacted first.
All edges of a text that share their smallest short word run, the *anchor*, form
one path piece; equal edges always share it, wherever they stand.

An anchor seen once cannot hold a repeated edge, and its piece is dropped. Where
a whole piece repeats, the path does not branch, and a join on the piece finds
its first place. Only pieces around a branch are opened into single edges. Two
independent hashes identify pieces and edges, the second taken at the source
coordinates, so that spans count as repeated only if 128 bits agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.groups import join_group
from rollcall.llm.word_arrays import SPACES, Words, mix, scan_words, slices, span_hashes
from rollcall.session import shared_dir

_ANCHOR_WORDS = 4


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of each run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _pieces(words: Words, edge_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First edge, number of edges and anchor of each path piece."""
    edges = words.window_starts(edge_words)
    if not len(edges):
        return edges, edges, edges.astype(np.uint64)
    size = min(_ANCHOR_WORDS, edge_words)
    runs = np.arange(len(words.hashes) - size + 1)
    runs = mix(span_hashes(words.hashes, runs, runs + size), 1)
    anchors = _smallest(runs, edge_words - size + 1)[edges]
    # The anchor is left behind where the edge before began with it; an equal run further on is another anchor.
    cut = np.flatnonzero(np.r_[True, (anchors[1:] != anchors[:-1]) | (runs[edges[:-1]] == anchors[:-1]) | (np.diff(edges) != 1)])
    return edges[cut], np.diff(np.r_[cut, len(edges)]), anchors[cut]


def _identity(words: Words, starts: np.ndarray, ends: np.ndarray) -> list[pa.Array]:
    """Two independent hashes of each word span."""
    return [pa.array(mix(span_hashes(values, starts, ends)).view(np.int64)) for values in (words.hashes, mix(words.hashes, 7))]


def path_pieces(documents: DataFrame, edge_words: int) -> DataFrame:
    """The path pieces of all texts: anchor, identity, document, first edge and number of edges."""
    names = ["anchor", "path", "proof", "doc_id", "start", "edges"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text")):
            words = scan_words(batch.column("text"), SPACES)
            starts, edges, anchors = _pieces(words, edge_words)
            texts = words.texts_of(starts)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchors.view(np.int64)), *_identity(words, starts, starts + edges + edge_words - 1), batch.column("doc_id").take(pa.array(texts)),
                pa.array((starts - words.first[texts]).astype(np.int32)), pa.array(edges.astype(np.int32))], names)

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(cut, "anchor long, path long, proof long, doc_id long, start int, edges int")


def _open_edges(texts: DataFrame, edge_words: int) -> DataFrame:
    """Every edge of the pieces listed in ``open`` with its identity and place."""
    names = ["path", "proof", "doc_id", "start"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("open").is_valid())
            for part in slices(batch, "text"):
                words, lists = scan_words(part.column("text"), SPACES), part.column("open")
                owner = np.asarray(pc.list_parent_indices(lists), np.int64)
                start, edges = (np.asarray(x, np.int64) for x in lists.flatten().flatten())
                owner, start = np.repeat(owner, edges), np.repeat(start, edges) + np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
                at = words.first[owner] + start
                yield pa.RecordBatch.from_arrays([*_identity(words, at, at + edge_words), part.column("doc_id").take(pa.array(owner)), pa.array(start.astype(np.int32))], names)

    return texts.mapInArrow(split, "path long, proof long, doc_id long, start int")


def _later(places: DataFrame, keys: list[str]) -> DataFrame:
    """Places whose key also stands earlier, with that first place as ``source``."""
    first = places.groupBy(*keys).agg(F.min(F.struct("doc_id", "start")).alias("source"), F.count("*").alias("n")).where("n > 1").drop("n")
    return places.join(first, keys).where("struct(doc_id, start) > source")


def repeated_spans(spark: SparkSession, documents: DataFrame, edge_words: int = 20) -> DataFrame:
    """Spans of at least ``edge_words`` words that also stand earlier: ``doc_id``, ``start``, ``end``, ``source``.

    Earlier means a smaller doc_id, or the same document and an earlier start.
    ``source`` is the first place of the span. Null, empty and shorter texts have
    none, rows without a doc_id are left out, and repeated rows with one doc_id
    are one document. Spans may overlap; together they cover exactly the words of
    repeated edges.
    """
    shared_dir(spark)
    pieces = path_pieces(documents, edge_words)
    shared = join_group(pieces, ["anchor"], [F.count("*").alias("n")], "n > 1").drop("n").checkpoint()
    paths = shared.groupBy("anchor", "path", "proof").agg(F.min(F.struct("doc_id", "start", "edges")).alias("first"))
    branches = paths.groupBy("anchor").count().where("count > 1").select("anchor")
    opened = paths.join(branches, "anchor").select("first.*")
    opened = opened.groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges")).alias("open"))
    texts = documents.select("doc_id", "text").join(opened, "doc_id", "left")
    span = lambda edges: ["doc_id", "start", (F.col("start") + edges + edge_words - 1).alias("end"), "source"]
    whole = _later(shared, ["anchor", "path", "proof"]).select(*span(F.col("edges")))
    return whole.union(_later(_open_edges(texts, edge_words), ["path", "proof"]).select(*span(F.lit(1))))


def _without(words: Words, text: int, spans: list[dict] | None) -> tuple[int, int, list[bytes]]:
    """Words of a text, how many the spans cover, and those that stay."""
    first, last = int(words.first[text]), int(words.first[text + 1])
    cover = np.zeros(last - first + 1, np.int64)
    if spans is not None and len(spans):
        start, end = (np.asarray(x, np.int64) for x in spans.flatten())
        np.add.at(cover, start, 1)
        np.add.at(cover, end, -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0) + first
    data = words.data
    return last - first, last - first - len(kept), [data[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist())]


def remove_repeated_spans(spark: SparkSession, documents: DataFrame, edge_words: int = 20) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, ``text`` and ``kept_sha256`` for each document.

    ``text`` is the input where nothing was removed, else the words that stay,
    joined by one space; ``kept_sha256`` is the digest of the latter form in both
    cases. A null text stays null and counts as no words.
    """
    spans = repeated_spans(spark, documents, edge_words)
    lists = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    names = ["doc_id", "n_words", "n_removed", "text", "kept_sha256"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            words, rows = scan_words(part.column("text"), SPACES), []
            words.data = words.data.tobytes()
            for i, (text, spans) in enumerate(zip(part.column("text"), part.column("spans"))):
                n, removed, kept = _without(words, i, spans.values if spans.is_valid else None)
                joined = b" ".join(kept)
                rows.append((n, removed, joined.decode() if removed else text.as_py(), hashlib.sha256(joined).hexdigest()))
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names)

    texts = documents.select("doc_id", "text").join(lists, "doc_id", "left")
    return texts.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string, kept_sha256 string")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat an earlier span of 20 words, and a digest of the rest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_spans(spark, documents).select("doc_id", "n_words", "n_removed", "kept_sha256")

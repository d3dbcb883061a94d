"""Find benchmark passages in training texts with a positional inverted index.

Only the rarest term of a benchmark window needs a posting list, since the window
cannot stand where that term does not. Where k of its words may differ, the k + 1
rarest terms need one, since at least one of them is unchanged. Term counts over the whole corpus choose
these terms. A posting keeps the words on both sides of its place, which are the
entries that the other terms' lists would have at the same offset; a window is
found where all of them agree.

Tasks that read texts know the wanted terms from a bit table of fixed size. A
term that shares a bit with a wanted one costs some rows and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.word_arrays import NOT_ALPHANUMERIC, count_words, scan_words, slices
from rollcall.session import shared_dir

_TABLE_BITS = 22


def windows(items: DataFrame, size: int) -> DataFrame:
    """The distinct windows of the items as arrays of word hashes, each with its items.

    An item of fewer words than ``size`` is one window; an item without words has
    none, and rows without an item_id are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            words, rows = scan_words(part.column("text"), NOT_ALPHANUMERIC, fold_case=True), []
            for item, a, b in zip(part.column("item_id").to_pylist(), words.first.tolist(), words.first[1:].tolist()):
                rows += [(item, words.hashes[i : min(i + size, b)].view(np.int64).tolist()) for i in range(a, max(a, b - size) + 1) if b > a]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["item_id", "words"])

    named = items.where("item_id is not null").select(F.col("item_id").cast("string"), "text")
    return named.mapInArrow(cut, "item_id string, words array<long>").groupBy("words").agg(F.collect_set("item_id").alias("items"))


def _table(terms: DataFrame) -> np.ndarray:
    """A bit for each possible top of a term's hash, set for the given terms; its size is fixed."""
    table = np.zeros(1 << _TABLE_BITS, bool)
    top = F.shiftrightunsigned("term", 64 - _TABLE_BITS).cast("int").alias("top")
    table[[row.top for row in terms.select(top).distinct().collect()]] = True
    return np.packbits(table)


def _wanted(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(table).view(bool)[hashes >> np.uint64(64 - _TABLE_BITS)])


def term_counts(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the terms stands in the whole corpus."""
    table = _table(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            hashes = scan_words(part.column("text"), NOT_ALPHANUMERIC, fold_case=True).hashes
            found, n = np.unique(hashes[_wanted(hashes, table)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["term", "n"])

    counts = documents.select("text").mapInArrow(count, "term long, n long")
    return terms.join(counts.groupBy("term").agg(F.sum("n").alias("n")), "term", "left").na.fill(0, ["n"])


def postings(documents: DataFrame, terms: DataFrame, reach: int) -> DataFrame:
    """The places of the terms: ``term``, ``doc_id``, ``place`` and the hashes of ``reach`` words on each side.

    Beyond the ends of a text the hash is 0.
    """
    table = _table(terms)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            words = scan_words(part.column("text"), NOT_ALPHANUMERIC, fold_case=True)
            places = _wanted(words.hashes, table)
            texts = words.texts_of(places)
            near = places[:, None] + np.arange(-reach, reach + 1)
            inside = (near >= words.first[texts][:, None]) & (near < words.first[texts + 1][:, None])
            around = np.where(inside, words.hashes[np.clip(near, 0, max(0, len(words.hashes) - 1))] if len(places) else near.astype(np.uint64), np.uint64(0))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1, dtype=np.int32) * (2 * reach + 1)), pa.array(around.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(words.hashes[places].view(np.int64)), part.column("doc_id").take(pa.array(texts)), pa.array((places - words.first[texts]).astype(np.int32)), lists], ["term", "doc_id", "place", "around"])

    named = documents.where("doc_id is not null").select("doc_id", "text")
    return named.mapInArrow(post, "term long, doc_id long, place int, around array<long>")


def passages(spark: SparkSession, documents: DataFrame, items: DataFrame, size: int = 13, least_share: float = 1.0) -> DataFrame:
    """Where windows of the items stand in the documents: ``doc_id``, ``start``, ``n_words``, ``items``.

    With ``least_share`` 1 the phrases are exact. Below 1 they are proximity
    matches: at least that share of the window's words stand at their own
    offsets, and ``exact`` tells whether all do. A match that hangs over the start
    of a text has a negative ``start``.
    """
    shared_dir(spark)
    phrases = windows(items, size).withColumn("phrase", F.monotonically_increasing_id()).checkpoint()
    terms = phrases.select("phrase", F.posexplode("words").alias("offset", "term"))
    counts = term_counts(documents, terms.select("term").distinct())
    ordered = terms.join(counts, "term").groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("n", "term", "offset"))).alias("terms"))
    least = F.ceil(F.lit(float(least_share)) * F.size("words")).cast("int")
    rarest = phrases.join(ordered, "phrase").select("phrase", "items", "words", least.alias("least"), F.explode(F.slice("terms", 1, F.size("words") - least + 1)).alias("rarest"))
    # A term that the corpus lacks is one of those that differ.
    rarest = rarest.where("rarest.n > 0").select("phrase", "items", "words", "least", "rarest.term", "rarest.offset").checkpoint()
    index = postings(documents, rarest.select("term").distinct(), size - 1)
    here = F.slice("around", size - F.col("offset"), F.size("words"))
    place = ["doc_id", (F.col("place") - F.col("offset")).alias("start"), F.size("words").alias("n_words"), "items"]
    if least_share >= 1:
        return index.join(rarest, "term").where(here == F.col("words")).select(*place)
    equal = F.filter(F.zip_with(here, "words", lambda a, b: a == b), lambda same: same)
    near = index.join(rarest, "term").where(F.size(equal) >= F.col("least")).select(*place, (here == F.col("words")).alias("exact"), "phrase")
    return near.dropDuplicates(["doc_id", "start", "phrase"]).drop("phrase")


def word_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``n_words`` of every row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(count_words(part.column("text"), NOT_ALPHANUMERIC))], ["doc_id", "n_words"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long")


def contamination(spark: SparkSession, documents: DataFrame, items: DataFrame, size: int = 13, near_share: float | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` and ``contaminated`` for each document.

    Words are lower-cased runs of letters, digits and characters above ASCII. A
    word is hit if it lies in an exact occurrence of a window. A document is
    contaminated if at least a twentieth of its words are hit. Null and empty
    texts have no words and are clean; repeated rows share one result. With
    ``near_share`` a column ``n_near_items`` counts the items of which a window
    stands with at least that share of its words, exact ones included.
    """
    found = passages(spark, documents, items, size, near_share or 1.0)
    near = None
    if near_share and near_share < 1:
        found = found.checkpoint()
        near = found.select("doc_id", F.explode("items").alias("item")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_near_items"))
        found = found.where("exact")
    hits = found.groupBy("doc_id", "start").agg(F.max("n_words").alias("n")).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "n"))).alias("spans"))
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n_hit"))

    def cover(state, span):
        end = F.greatest(state["end"], span["start"] + span["n"])
        return F.struct(end.alias("end"), (state["n_hit"] + end - F.greatest(state["end"], span["start"])).alias("n_hit"))

    hits = hits.select("doc_id", F.aggregate("spans", begin, cover)["n_hit"].alias("n_hit"))
    named = found.select("doc_id", F.explode("items").alias("item")).distinct().groupBy("doc_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    counted = word_counts(documents)
    joined = counted.join(hits.join(named, "doc_id"), "doc_id", "left").na.fill(0, ["n_hit"])
    items = F.coalesce("items", F.array().cast("array<string>"))
    columns = ["doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"), items.alias("items"), F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated")]
    if near is None:
        return joined.select(*columns)
    return joined.join(near, "doc_id", "left").na.fill(0, ["n_near_items"]).select(*columns, "n_near_items")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in the benchmark, a digest of the items it holds, and how many it holds nearly."""
    found = contamination(spark, *(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")), near_share=0.9)
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "n_near_items")

"""Group near-duplicate texts by the Jaccard similarity of their word shingles.

Each set of shingles gets a *fast similarity sketch*: in every round all elements
are hashed into the bins, and a bin keeps the smallest value of the first round
that reaches it. A second series of rounds aims at one bin each, so that every
coordinate is filled even for a set of one shingle. Runs of coordinates are
bands; sets that share a band are candidates, and whole sets decide.

A band may be shared by a large part of the corpus. Its members are therefore
compared with one pivot, not with each other. Two of them that stay in different
groups can still be near in two ways only: they share a shingle that the pivot
lacks, which makes it a narrower band, or all they share lies in the pivot, which
their sizes can rule out. No candidate is dropped on any other ground.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.components import components
from rollcall.llm.groups import join_group
from rollcall.llm.word_arrays import SPACES, mix, scan_words, slices, span_hashes
from rollcall.session import shared_dir

SHINGLE_WORDS = 5
_BINS, _BAND = 128, 4


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts, one text after another, and each text's first index.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = scan_words(texts, SPACES, fold_case=True)
    sizes = np.diff(words.first)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    starts = np.sort(np.r_[words.window_starts(SHINGLE_WORDS), words.first[short]])
    first = np.searchsorted(starts, words.first)
    hashes = mix(span_hashes(words.hashes, starts, np.minimum(starts + SHINGLE_WORDS, words.first[words.texts_of(starts) + 1])))
    sets = [np.unique(hashes[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def sketch(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """``n`` sketches of ``_BINS`` coordinates; an empty set keeps zeros."""
    out, filled = np.zeros((n, _BINS), np.uint64), np.ones((n, _BINS), bool)
    filled[np.unique(owner)] = False
    for round_no in range(2 * _BINS):
        open_sets = ~filled.all(1)
        use = open_sets[owner]
        if not use.any():
            break
        owner, hashes = owner[use], hashes[use]
        values = mix(hashes, round_no + 2)
        bins = (values >> np.uint64(57)).astype(np.int64) if round_no < _BINS else np.full(len(values), round_no - _BINS)
        order = np.argsort((owner.astype(np.uint64) << np.uint64(44)) | (bins.astype(np.uint64) << np.uint64(37)) | ((values << np.uint64(7)) >> np.uint64(27)))
        places = owner[order] * _BINS + bins[order]
        first = order[np.flatnonzero(np.r_[True, places[1:] != places[:-1]])]
        new = ~filled[owner[first], bins[first]]
        out[owner[first][new], bins[first][new]] = values[first][new]
        filled[owner[first], bins[first]] = True
    return out


def sketches(documents: DataFrame) -> DataFrame:
    """For each document the size of its shingle set, an identity of the set and its bands."""
    names = ["doc_id", "n_shingles", "set_a", "set_b", "bands"]
    n_bands = _BINS // _BAND

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", 1 << 20)):
            n = part.num_rows
            hashes, first = shingle_sets(part.column("text"))
            sizes = np.diff(first)
            rows = np.arange(0, n * _BINS, _BAND)
            bands = mix(span_hashes(sketch(np.repeat(np.arange(n), sizes), hashes, n).ravel(), rows, rows + _BAND) + np.tile(np.arange(n_bands, dtype=np.uint64), n))
            sums = [np.r_[np.uint64(0), np.cumsum(mix(hashes, seed), dtype=np.uint64)] for seed in (11, 12)]
            identity = [pa.array((x[first[1:]] - x[first[:-1]]).view(np.int64)) for x in sums]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * n_bands), pa.array(bands.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *identity, lists], names)

    return documents.where("doc_id is not null").select("doc_id", "text").mapInArrow(make, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def compared(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Compare the whole shingle sets of ``pivot`` and ``doc_id`` in each pair.

    Returns whether they are ``near``, the ``size`` of the document's set, how
    many shingles are ``common``, and those of the document ``outside`` the pivot.
    """
    names = ["pivot", "doc_id", "near", "size", "common", "outside"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", 1 << 20)):
            (left, i), (right, j) = (shingle_sets(part.column(x)) for x in ("pivot_text", "text"))
            outside = [np.setdiff1d(right[j[k] : j[k + 1]], left[i[k] : i[k + 1]], assume_unique=True) for k in range(part.num_rows)]
            sizes, first = np.diff(j), np.cumsum([0, *map(len, outside)])
            common = sizes - np.diff(first)
            near = 100 * common >= percent * (np.diff(i) + sizes - common)
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(np.concatenate(outside).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("pivot"), part.column("doc_id"), *map(pa.array, (near, sizes, common)), lists], names)

    pivots = texts.select(F.col("doc_id").alias("pivot"), F.col("text").alias("pivot_text"))
    joined = pairs.join(pivots, "pivot").join(texts, "doc_id").select("pivot", "doc_id", "pivot_text", "text")
    return joined.mapInArrow(compare, "pivot long, doc_id long, near boolean, size long, common long, outside array<long>")


def _pivot_pairs(bands: DataFrame) -> DataFrame:
    """Pair each member of a band with the member that shares most bands with others.

    The shared bands are read four times. They are stored first, as Spark's driver would
    otherwise plan and run all that they are made of once for each time.
    """
    shared = bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band").checkpoint()
    popular = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    ranked = shared.join(popular, "doc_id").select("band", "doc_id", "weight")
    pivots = ranked.groupBy("band").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("pivot"))
    return ranked.join(pivots, "band").where("pivot <> doc_id").select("pivot", "doc_id").distinct()


def _pairs_by_size(seen: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be near although all they share lies in their pivot.

    They then share no more than either has in common with the pivot, which must
    suffice for the size of both.
    """
    most = F.floor((100 + percent) * F.col("common") / percent).cast("long") - F.col("size")
    sized = seen.select("pivot", "doc_id", "component", "size", most.alias("most"))
    least = F.ceil(F.col("size") * percent / 100).cast("long")
    larger = sized.withColumn("fits", F.least("size", "most")).where(F.col("fits") >= least)
    larger = larger.select("pivot", F.col("doc_id").alias("other"), F.col("component").alias("apart"), F.col("size").alias("needs"), F.explode(F.sequence(least, "fits")).alias("size"))
    return larger.join(sized, ["pivot", "size"]).where("needs <= most and component <> apart").select(F.least("other", "doc_id").alias("pivot"), F.greatest("other", "doc_id").alias("doc_id"))


def _pairs_by_shingle(seen: DataFrame, percent: int) -> DataFrame:
    """Pairs in different groups that share enough shingles which their pivot lacks.

    A document ``needs`` some of those shingles in common with any near one. With
    the rarest first, near documents then meet before the last ``needs - 1`` of
    either, so that common shingles pair only documents with little else.
    Two documents with the same main pivot are paired under that one only.
    """
    keys, own = ["pivot", "shingle"], ["doc_id", "component", "main", "size", "common", "place", "after"]
    narrow = seen.select("pivot", "doc_id", "component", "main", "size", "common", F.explode("outside").alias("shingle"))
    split = narrow.groupBy(*keys).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high")
    document = Window.partitionBy("pivot", "doc_id")
    narrow = narrow.join(split.select(*keys, "n"), keys).withColumn("place", F.row_number().over(document.orderBy("n", "shingle")))
    needs = F.greatest(F.ceil(F.col("size") * percent / 100) - F.col("common"), F.lit(1))
    narrow = narrow.withColumn("after", F.count("*").over(document) - F.col("place")).where(F.col("after") >= needs - 1).select(*keys, *own)
    other = narrow.select(*keys, *(F.col(c).alias(f"other_{c}") for c in own))
    pairs = narrow.join(other, keys).where("component < other_component and (main <> other_main or main = pivot)")
    pairs = pairs.groupBy("pivot", "doc_id", "other_doc_id", "size", "other_size", "common", "other_common").agg(
        (F.count("*") + F.least(F.min("after"), F.min("other_after"))).alias("most")
    )
    pairs = pairs.where(f"{100 + percent} * (most + least(common, other_common)) >= {percent} * (size + other_size)")
    return pairs.select(F.least("other_doc_id", "doc_id").alias("pivot"), F.greatest("other_doc_id", "doc_id").alias("doc_id"))


def _main_pivots(seen: DataFrame) -> DataFrame:
    """Each document's ``main`` pivot, the one compared with most documents."""
    sizes = seen.groupBy("pivot").agg(F.count("*").alias("n"))
    return seen.select("pivot", "doc_id").join(sizes, "pivot").groupBy("doc_id").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("main"))


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, percent: int = 75) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Texts are linked if their sets of five-word shingles, with A-Z in lower case,
    have a Jaccard similarity of ``percent`` or more. ``component_id`` is the
    smallest doc_id reachable over links, and only that document is ``kept``.
    Texts without words are linked with nothing. Repeated rows count once, and
    rows without a doc_id are left out.
    """
    shared_dir(spark)
    made = sketches(documents).dropDuplicates(["doc_id"]).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    sets = made.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = join_group(made.select("doc_id", *same), same, [F.min("doc_id").alias("first")], "n_shingles > 0", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    bands = made.join(sets.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", F.explode("bands").alias("band"))
    pairs = _pivot_pairs(bands).checkpoint()
    paired = pairs.select("doc_id").union(pairs.select("pivot")).distinct()
    texts = documents.select("doc_id", "text").join(paired, "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    seen = compared(pairs, texts, percent).checkpoint()
    ends = [F.col("pivot").alias("a"), F.col("doc_id").alias("b")]
    links = seen.where("near").select(*ends)
    # Documents that are all near their pivot are one group already.
    apart = seen.groupBy("pivot").agg(F.count("*").alias("n"), F.every("near").alias("one")).where("n > 1 and not one")
    seen = seen.join(apart.select("pivot"), "pivot").checkpoint()
    # Those that met only a lesser pivot of their kind are compared with that pivot's own main one too.
    main = _main_pivots(seen)
    above = main.select(F.col("doc_id").alias("main"), F.col("main").alias("pivot"))
    higher = main.join(above, "main").select("pivot", "doc_id").where("pivot <> doc_id").join(seen, ["pivot", "doc_id"], "left_anti")
    higher = compared(higher, texts, percent).checkpoint()
    links = links.union(higher.where("near").select(*ends))
    groups = components(spark, links)
    seen = seen.union(higher)
    seen = seen.join(_main_pivots(seen), "doc_id").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    rest = _pairs_by_size(seen, percent).union(_pairs_by_shingle(seen, percent)).distinct()
    more = compared(rest, texts, percent).where("near").select(*ends)
    links = links.union(more).checkpoint()
    found = members.join(components(spark, links).withColumnRenamed("doc_id", "first"), "first", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(spark, spark.read.parquet(f"{folder}/documents.parquet"))

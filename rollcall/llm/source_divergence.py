"""How far the sources of each language differ in their choice of words.

The counts form a matrix of groups (a source within a language) and terms that is
mostly zero. Blocks of terms are held as quadtrees: each level tells which quadrants
hold a count at all. Pairs of groups walk down a tree together and enter only
quadrants in which one of them has a count. All other terms cost the same for a pair,
so that one multiplication prices them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.word_arrays import scan_words, slices
from rollcall.session import new_work_dir

#: Everything in ASCII that is no letter.
NOT_LETTERS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Groups of one side of a block of pairs, and counts in a block of terms on average.
_GROUPS, _CELLS = 64, 1 << 16


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its places ``n`` and the documents ``docs`` that hold it; null reads as empty."""
    names = ["lang", "source", "term", "n", "docs"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            words = scan_words(part.column("text"), NOT_LETTERS, fold_case=True)
            numbers, terms = words.numbered()
            langs, sources = (part.column(c).dictionary_encode() for c in names[:2])
            group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
            width = max(1, len(terms))
            in_text, n = np.unique(text * width + numbers, return_counts=True)
            found, at = np.unique(group[in_text // width] * width + in_text % width, return_inverse=True)
            lang, source = np.divmod(found // width, max(1, len(sources.dictionary)))
            texts = [langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms.take(pa.array(found % width))]
            sums = [np.bincount(at, n, len(found)).astype(np.int64), np.bincount(at, minlength=len(found))]
            yield pa.RecordBatch.from_arrays([*texts, *map(pa.array, sums)], names)

    filled = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counted = filled.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, size: str) -> Column:
    """A smoothed share of the language's ``terms`` in billionths, in whole numbers throughout."""
    return F.expr(f"1L + (1000000000BD * cast({n} + 2 as decimal(20, 0))) div cast({size} + 2 * terms as decimal(20, 0))")


def _difference(a: str, b: str) -> Column:
    return F.expr(f"(({a} - {b}) * ({a} - {b})) div ({a} + {b})")


def _quadrants(filled: np.ndarray) -> list[np.ndarray]:
    """The tree's levels from the cells up to the root: which quadrants hold a filled cell."""
    levels = []
    while True:
        filled = np.pad(filled, [(0, n % 2) for n in filled.shape])
        levels.append(filled)
        if max(filled.shape) <= 2:
            return [*levels, np.array([[filled.any()]])]
        filled = filled.reshape(filled.shape[0] // 2, 2, filled.shape[1] // 2, 2).any(axis=(1, 3))


def _walk(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows ``a`` and ``b`` with each column in which one of the two is filled."""
    pair, column = np.arange(len(a)), np.zeros(len(a), np.int64)
    for height in range(len(levels) - 1, -1, -1):
        level = levels[height]
        held = level[a[pair] >> height, column] | level[b[pair] >> height, column]
        pair, column = pair[held], column[held]
        if height:
            pair, column = np.repeat(pair, 2), np.repeat(column * 2, 2) + np.tile([0, 1], len(column))
    return pair, column


def _pair_sums(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """For pairs of numbered groups the summed ``value`` of the terms that either has, and how many those are."""
    names = ["lang", "a", "b", "value", "seen"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shares = np.array([[x["number"], x["term"], x["share"]] for x in row["cells"]], np.int64)
            empty = {x["number"]: x["empty"] for x in row["groups"]}
            members = np.array(sorted(empty))
            _, column = np.unique(shares[:, 1], return_inverse=True)
            at = np.searchsorted(members, shares[:, 0])
            filled = np.zeros((len(members), column.max() + 1), bool)
            filled[at, column] = True
            share = np.where(filled, 0, np.array([empty[i] for i in members.tolist()])[:, None])
            share[at, column] = shares[:, 2]
            a, b = np.triu_indices(len(members), 1)
            if row["low"] != row["high"]:
                apart = members[a] // _GROUPS != members[b] // _GROUPS
                a, b = a[apart], b[apart]
            pair, term = _walk(_quadrants(filled), a, b)
            p, q = share[a[pair], term], share[b[pair], term]
            # Sums of shares stay far below 2**53, where doubles are exact.
            value = np.bincount(pair, (p - q) ** 2 // (p + q), len(a)).astype(np.int64)
            sums = [members[a], members[b], value, np.bincount(pair, minlength=len(a))]
            yield pa.RecordBatch.from_arrays([pa.array([row["lang"]] * len(a), pa.string()), *map(pa.array, sums)], names)

    key, side = ["lang", "low", "high"], F.floor(F.col("number") / _GROUPS)
    sides = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_groups") - 1) / _GROUPS))

    def in_blocks(rows: DataFrame) -> DataFrame:
        split = rows.select("*", side.alias("side"), F.explode(sides).alias("other"))
        return split.select("*", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))

    members = in_blocks(groups).groupBy(*key).agg(F.collect_list(F.struct("number", "empty")).alias("groups"))
    block = F.pmod(F.xxhash64("term"), F.floor(F.col("n_cells") / _CELLS) + 1)
    numbered = cells.select("lang", "number", "n_groups", "share", F.xxhash64("term", F.lit(1)).alias("term"), block.alias("block"))
    held = in_blocks(numbered).groupBy(*key, "block").agg(F.collect_list(F.struct("number", "term", "share")).alias("cells"))
    tasks = cells.sparkSession.sparkContext.defaultParallelism
    joined = held.join(members, key).select(*key, "cells", "groups").repartition(4 * tasks)
    sums = joined.mapInArrow(compare, "lang string, a long, b long, value long, seen long")
    return sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))


def source_divergence(spark: SparkSession, documents: DataFrame, least_documents: int = 10, most_terms: int = 10) -> DataFrame:
    """Compare the term shares of every source with the other sources of its language and with the language.

    Terms are lower-cased runs of letters and characters above ASCII that stand in
    ``least_documents`` documents of the language. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` each other source and its
    distance, in part ``term`` the ``most_terms`` terms that the source uses more than
    its language does.

    Null texts, languages and sources read as empty text. A source without terms has
    a distance to the others like any; in a language without terms all are 0. Ties are
    ranked by item. Repeated rows count as documents of their own.
    """
    folder = new_work_dir(spark, "source-divergence")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    term = Window.partitionBy("lang", "term")
    counted = term_counts(documents).select("lang", "term", "source", "n", F.sum("docs").over(term).alias("docs"), F.sum("n").over(term).alias("total"), (F.min("source").over(term) == F.col("source")).alias("first"))
    kept = written(counted.where(F.col("docs") >= least_documents).drop("docs"), "terms")
    langs = kept.groupBy("lang").agg(F.count_if("first").alias("terms"), F.sum("n").alias("lang_size"), F.count("*").alias("n_cells"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    present = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    lang = Window.partitionBy("lang")
    groups = present.join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = groups.select("*", (F.row_number().over(lang.orderBy("source")) - 1).cast("long").alias("number"), F.count("*").over(lang).alias("n_groups"))
    groups = written(groups.withColumn("empty", F.when(F.col("terms") > 0, _share("0", "size")).otherwise(1)), "groups")

    cells = kept.join(groups, ["lang", "source"]).withColumn("share", _share("n", "size"))
    sums = _pair_sums(cells, groups.select("lang", "number", "n_groups", "empty"))
    both = sums.union(sums.select("lang", "b", "a", "value", "seen"))
    other = groups.select("lang", F.col("number").alias("b"), F.col("source").alias("item"), F.col("empty").alias("other_empty"))
    # The result itself has a row for every two sources of a language.
    pairs = groups.withColumnRenamed("number", "a").join(other, "lang").where("a <> b").join(both, ["lang", "a", "b"], "left").na.fill(0, ["value", "seen"])
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("value") + (F.col("terms") - F.col("seen")) * _difference("empty", "other_empty")).alias("value"))
    terms = cells.withColumn("usual", _share("total", "lang_size")).where("share > usual")
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("share", "usual").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= most_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and each source's most telling terms."""
    return source_divergence(spark, spark.read.parquet(f"{folder}/documents.parquet"))

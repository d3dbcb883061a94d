"""Phrases whose words stand together more often than apart, by partitioned mining.

The corpus is split into shards. A phrase that has its least count in the corpus has at
least that count over the number of shards in one of them, so the phrases that reach the
lowered count in some shard include all wanted ones. Only hashes are counted per shard:
first of pairs of frequent words, then of each longer phrase whose first and last part were
frequent in a shard. The last pass counts the candidates in the whole corpus by their text.

Tasks know the frequent words and phrases from bit tables of fixed size. One that shares a
bit with a frequent one is counted in vain and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.word_arrays import Words, mix, scan_words, slices
from rollcall.session import new_work_dir

#: Phrases do not reach across these, nor across the end of a text.
BREAKS = bytes(b".,;:!?\n\x0b\x0c\r")
#: The low bits of a phrase's key name its shard. More shards let more rare phrases pass.
SHARDS = 2
_SLOT_BITS = 20
#: Bits of a phrase's hash that are counted. Phrases that share them are counted together, and perhaps in vain.
_KEY_BITS = 40
#: Bytes of text that a task works on at a time.
_SLICE = 1 << 19


def _read(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, whether each is followed by another in its piece, and each word's text."""
    words = scan_words(part.column("text"), BREAKS + b" \t", fold_case=True)
    broken = np.r_[0, np.cumsum(np.isin(words.data, np.frombuffer(BREAKS, np.uint8)))]
    text = np.repeat(np.arange(part.num_rows), np.diff(words.first))
    follows = np.zeros(len(text), bool)
    follows[:-1] = (broken[words.ends[:-1]] == broken[words.starts[1:]]) & (text[:-1] == text[1:])
    return words, follows, text


def _held(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    bit = keys >> np.uint64(58 - _SLOT_BITS) & np.uint64(63)
    return (table[keys >> np.uint64(64 - _SLOT_BITS)] >> bit & np.uint64(1)).astype(bool)


def _table(keys: DataFrame) -> np.ndarray:
    """A table with a bit set for each ``key``; its size is fixed."""
    slot = F.shiftrightunsigned("key", 64 - _SLOT_BITS).alias("slot")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {58 - _SLOT_BITS}) & 63 as int))")
    found = keys.groupBy(slot).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << _SLOT_BITS, np.uint64)
    table[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _word_keys(words: Words, lang: np.ndarray) -> np.ndarray:
    return mix(words.hashes + lang, 1)


def _next(values: np.ndarray) -> np.ndarray:
    following = np.zeros_like(values)
    following[:-1] = values[1:]
    return following


def _frequent(words: Words, follows: np.ndarray, lang: np.ndarray, tables: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Where frequent phrases begin, by ``tables`` of one word, two words and so on.

    Also returns where phrases that are a word longer consist of frequent ones, and their hashes.
    """
    keys, possible, found = _word_keys(words, lang), np.ones(len(follows), bool), []
    for table in tables:
        held = possible & _held(table, keys)
        found.append(held)
        keys, possible = mix(keys + mix(_next(keys), 1)), held & _next(held) & follows
    return found, possible, keys


def _lang_hashes(part: pa.RecordBatch, text: np.ndarray) -> np.ndarray:
    return part.column("lang_hash").to_numpy().view(np.uint64)[text]


def word_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (a single word) and its places ``n``."""
    names = ["lang", "phrase", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text")):
            words, _, text = _read(part)
            numbers, terms = words.numbered()
            langs = part.column("lang").dictionary_encode()
            found, n = np.unique(langs.indices.to_numpy().astype(np.int64)[text] * max(1, len(terms)) + numbers, return_counts=True)
            lang, word = np.divmod(found, max(1, len(terms)))
            yield pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang)), terms.take(pa.array(word)), pa.array(n)], names)

    counted = documents.select("text", "lang").mapInArrow(count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame) -> np.ndarray:
    """The bit table of some words, given with their ``lang``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            found, _, text = _read(part)
            yield pa.RecordBatch.from_arrays([pa.array(_word_keys(found, _lang_hashes(part, text)).view(np.int64))], ["key"])

    return _table(words.select(F.col("phrase").alias("text"), F.xxhash64("lang").alias("lang_hash")).mapInArrow(keys, "key long"))


def frequent_phrases(documents: DataFrame, tables: list[np.ndarray], least: int) -> np.ndarray:
    """The bit table of the phrases that are frequent in one of the shards, a word longer than those in ``tables``."""
    unused = np.uint64(64 - _KEY_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", _SLICE)):
            words, follows, text = _read(part)
            _, possible, keys = _frequent(words, follows, _lang_hashes(part, text), tables)
            at = np.flatnonzero(possible)
            shard = part.column("shard").to_numpy().astype(np.uint64)[text[at]]
            found, n = np.unique(keys[at] >> unused << unused | shard, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    shard = F.pmod(F.xxhash64("text"), F.lit(SHARDS)).alias("shard")
    mined = documents.select("text", F.xxhash64("lang").alias("lang_hash"), shard).mapInArrow(count, "key long, n long")
    return _table(mined.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= -(-least // SHARDS)))


def phrase_counts(documents: DataFrame, tables: list[np.ndarray]) -> DataFrame:
    """``lang``, ``phrase`` (joined by spaces), its number of ``words``, from 2 to that of ``tables``, and its places ``n``."""
    names = ["lang", "phrase", "words", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "text", _SLICE)):
            words, follows, text = _read(part)
            numbers, terms = words.numbered()
            frequent, _, _ = _frequent(words, follows, _lang_hashes(part, text), tables)
            langs = part.column("lang").dictionary_encode()
            phrase, begins = langs.indices.to_numpy().astype(np.int64)[text] * max(1, len(terms)) + numbers, np.arange(len(text))
            for size, held in enumerate(frequent[1:], 2):
                going = held[begins]
                phrase, begins = phrase[going], begins[going]
                # Numbers of phrases stay small, since each step numbers the phrases found anew.
                _, first, phrase, n = np.unique(phrase * max(1, len(terms)) + numbers[begins + size - 1], return_index=True, return_inverse=True, return_counts=True)
                parts = [terms.take(pa.array(numbers[begins[first] + i])) for i in range(size)]
                lang = langs.dictionary.take(langs.indices.take(pa.array(text[begins[first]])))
                yield pa.RecordBatch.from_arrays([lang, pc.binary_join_element_wise(*parts, " "), pa.array(np.full(len(n), size)), pa.array(n)], names)

    found = documents.select("text", "lang", F.xxhash64("lang").alias("lang_hash")).mapInArrow(count, "lang string, phrase string, words long, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def collocations(spark: SparkSession, documents: DataFrame, least: int = 10, longest: int = 3, most: int = 2000) -> DataFrame:
    """The ``most`` phrases of each language that hold together best.

    A phrase of two to ``longest`` words with ``a`` places, ``least`` or more, is cut in
    two parts with ``l`` and ``r`` places; its score is a million times a * a / (l * r),
    rounded down, for the cut at which that is lowest. A phrase is left out if one that
    is longer by a word and holds it has at least half its places.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and
    ``score``. Null texts have no words, and a null language is ``und``. Ties are ranked by
    ``a`` and then by phrase. Repeated rows count as texts of their own.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    folder = new_work_dir(spark, "collocations")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = written(word_counts(texts), "words")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = words.where(F.col("n") >= least)
    tables = [frequent_words(words)]
    while len(tables) < longest:
        tables.append(frequent_phrases(texts, tables, least))
    phrases = written(phrase_counts(texts, tables).where(F.col("n") >= least), "phrases")
    frequent = words.union(phrases.select("lang", "phrase", "n"))
    found = phrases.withColumnRenamed("n", "a")

    ends = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)")))
    longer = found.where("words > 2").select("lang", ends.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = found.join(longer, ["lang", "phrase"], "left").where("longer is null or 2 * longer < a")

    cuts = apart.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), (F.col("words") - 1).cast("int"))).alias("k"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    for side in ("left", "right"):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])), ["lang", side])
    wide = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"(1000000BD * ({wide['a']} * {wide['a']})) div ({wide['l']} * {wide['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    # Parts of a language are ranked first, so that no task sorts all its phrases.
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")
    ranked = scored.withColumn("rank", part).where(F.col("rank") <= most).withColumn("rank", rank).where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return collocations(spark, spark.read.parquet(f"{folder}/documents.parquet"))

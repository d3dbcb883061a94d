"""Keep or reject texts by a table of thresholds, as one Spark projection.

Every measure is a column expression over the whole text; no user function runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_RUN = 5
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for on as are was at by this from "
    "der die das und ist von zu den mit für auf ein eine im nicht sich "
    "le la les de des et est un une que dans pour qui sur par au pas "
    "el los las y en es por con para se del lo no"
).split()


@dataclass(frozen=True)
class Threshold:
    """A text of at least ``words`` words fails if ``measure`` is below ``low`` or above ``high``."""

    measure: str
    low: float | None = None
    high: float | None = None
    words: int = 10


THRESHOLDS = (
    Threshold("word_chars / n_words", low=2, high=16),
    Threshold("n_symbols / n_words", high=0.1),
    Threshold("n_shouts / n_words", high=0.2),
    Threshold("n_letter_words / n_words", low=0.7),
    Threshold("n_stop_words", low=2, words=60),
    Threshold("n_dup_lines / n_lines", high=0.3),
    Threshold("n_bullet_lines / n_lines", high=0.9),
    Threshold("n_cut_lines / n_lines", high=0.3),
)


def _count(pattern: str) -> Column:
    return F.regexp_count("text", F.lit(pattern)).cast("long")


def _measures(documents: DataFrame) -> DataFrame:
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    trimmed = F.btrim("text", F.lit("\x20\x09\x0a\x0b\x0c\x0d"))
    words = F.when(trimmed != "", F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = text.select("*", words.alias("words"), lines.alias("lines")).select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
    runs = F.transform(F.sequence(F.lit(0), F.size("codes") - _RUN), lambda i: F.xxhash64(*(F.get("codes", i + k) for k in range(_RUN))))
    split = split.withColumn("runs", F.when(F.size("codes") >= _RUN, runs))
    placed = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    split = split.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    is_twin = lambda x, i: (x["run"] == F.get("placed", i + 1)["run"]) | (x["run"] == F.get("placed", i - 1)["run"])
    twins = F.sort_array(F.transform(F.filter("placed", is_twin), lambda x: x["at"]))
    covered = F.transform("twins", lambda at, i: F.least(F.lit(_RUN), F.coalesce(F.get("twins", i + 1) - at, F.lit(_RUN))))
    measures = (
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", r"[\x20\x09-\x0D]+", "")).cast("long").alias("word_chars"),
        _count(r"[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        _count(r"!!").alias("n_shouts"),
        _count(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D\p{L}]*\p{L}").alias("n_letter_words"),
        F.size(F.array_intersect("words", F.array(*map(F.lit, STOP_WORDS)))).alias("n_stop_words"),
        F.size(F.filter("lines", lambda line: line.rlike(r"^\s*[-*•]"))).alias("n_bullet_lines"),
        F.size(F.filter("lines", lambda line: line.rlike(r"(…|\.\.\.)\s*$"))).alias("n_cut_lines"),
    )
    # Spark copies what a filter on a verdict needs into the filter. A generated row is bound once instead.
    return split.withColumn("twins", twins).select("doc_id", F.inline(F.array(F.struct(*measures))))


def score_quality(documents: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """Measure each text and add ``base_failed``, ``failed`` (the broken thresholds) and ``kept``.

    Words are runs of anything but ASCII white space. ``base_failed`` marks texts
    of under ten words, or with over a fifth of their words in five-word windows
    that occur twice. A null or empty text has no words and fails; equal texts
    get equal verdicts, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    def broken(rule: Threshold) -> Column:
        limits = [f"{rule.measure} < {rule.low}"] * (rule.low is not None) + [f"{rule.measure} > {rule.high}"] * (rule.high is not None)
        return F.when(F.expr(f"n_words >= {rule.words} and ({' or '.join(limits)})"), F.lit(rule.measure))

    failed = F.array_compact(F.array(*map(broken, thresholds)))
    scored = _measures(documents).withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    return scored.withColumn("failed", failed).withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    scored = score_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed")

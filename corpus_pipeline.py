"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before left and the
folder of the input tables. Between stages the documents are written as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.contamination import contamination
from rollcall.llm.languages import held_out, keep_identified, train
from rollcall.llm.near_duplicates import near_duplicate_groups
from rollcall.llm.packing import pack_documents
from rollcall.llm.repeated_spans import remove_repeated_spans
from rollcall.session import new_work_dir, shared_dir

#: A text whose most likely language is less likely than this is rejected.
LEAST_CERTAIN = 0.5


def _with_ids(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ids are kept. Each task looks up its share of the ids, so that no texts are sorted."""
    return docs.join(kept.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and those whose language stays uncertain."""
    return keep_identified(docs, train(docs.where(~held_out())), LEAST_CERTAIN)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one row per id."""
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        shared_dir(spark)
        docs = docs.dropDuplicates(["doc_id"]).checkpoint()
    return _with_ids(docs, near_duplicate_groups(spark, docs).where("kept"))


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that stand earlier, and drop documents of which nothing stays."""
    cut = remove_repeated_spans(spark, docs).where("n_words > n_removed or n_words = 0").select("doc_id", F.col("text").alias("_kept")).dropDuplicates(["doc_id"])
    changed = {"text": F.col("_kept"), "n_chars": F.length("_kept").cast("long")}
    return docs.drop(*changed).join(cut, "doc_id").select(*(changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = contamination(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _with_ids(docs, found.where("not contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences; each piece carries its token ids."""
    return pack_documents(spark, docs, keep_ids=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated spans", cut_repeated_spans),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces with their token ids."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

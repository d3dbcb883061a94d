"""The stages in a row, on documents with one fault each."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from rollcall.llm.word_arrays import NOT_ALPHANUMERIC, count_words, scan_words

_PARTS = {"xa": "ka lo mi ta ro ne su".split(), "xb": "schu gen bei ung ler ost".split()}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of invented documents: clean ones, a copy, a near copy, a shared passage and a leaked benchmark item."""
    pick = random.Random(3)

    def text(lang: str, n: int = 80) -> list[str]:
        return ["".join(pick.choices(_PARTS[lang], k=4)) for _ in range(n)]

    made = {i: text("xa" if i % 2 else "xb") for i in range(1, 121)}
    item, shared = text("xa", 20), text("xb", 40)
    made |= {201: made[1], 202: [*made[3][:-1], "changed"], 203: shared + text("xb"), 204: text("xb") + shared, 205: item + text("xa", 60)}
    rows = [(i, " ".join(x), "xa" if i % 2 else "xb", "s", 0) for i, x in made.items()] + [(301, None, "xa", "s", 0), (302, "12 34 !", None, "s", 4)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", " ".join(item))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, made


def test_each_stage_drops_its_own_faults(spark, corpus):
    folder, made = corpus
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns
        before, docs = {row.doc_id for row in docs.collect()}, kept
        left.append(before - {row.doc_id for row in docs.collect()})
    assert left == [{301, 302}, {201, 202}, set(), {205}]
    texts = {row.doc_id: row.text.split() for row in docs.collect()}
    assert texts[203] == made[203] and texts[204] == made[204][:80]


def test_run_packs_what_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0]).collect()
    assert {row.doc_id for row in packed} == {*range(1, 121), 203, 204}
    assert all(row.length == len(row.ids) <= 1024 for row in packed)


def test_count_words():
    texts = pa.array(["one two", None, "", "three", "four", " five", "six ", "é7-8", "..", "x"])
    for part in (texts, texts.slice(3), texts.slice(2, 1), texts.slice(0, 0)):
        assert count_words(part, NOT_ALPHANUMERIC).tolist() == np.diff(scan_words(part, NOT_ALPHANUMERIC).first).tolist()

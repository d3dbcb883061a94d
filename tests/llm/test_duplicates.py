"""Near-duplicates, repeated spans and benchmark passages against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from corpus_pipeline import cut_repeated_spans, keep_one_of_near_duplicates
from pyspark.sql import functions as F
from rollcall.llm.contamination import contamination, passages
from rollcall.llm.groups import join_group
from rollcall.llm.near_duplicates import _pivot_pairs, near_duplicate_groups
from rollcall.llm.repeated_spans import remove_repeated_spans
from rollcall.session import shared_dir

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _rows(df) -> dict:
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def test_near_duplicate_groups(spark, documents, no_documents, texts):
    sets = {}
    for i, text in texts.items():
        own = _words((text or "").translate(_LOWER))
        sets[i] = {tuple(own[j : j + 5]) for j in range(max(1, len(own) - 4))} if own else set()
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    expected = {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert len({g for i, g in group.items() if 10 <= i < 60}) > 1
    assert _rows(near_duplicate_groups(spark, documents)) == expected
    assert _rows(near_duplicate_groups(spark, documents.union(documents))) == expected
    assert near_duplicate_groups(spark, no_documents).count() == 0


def test_pivot_pairs_plan_the_bands_once(spark, capsys):
    bands = spark.createDataFrame([(7, 1), (7, 2), (8, 2), (8, 3), (9, 4)], "band long, doc_id long").distinct()
    shared_dir(spark)
    pairs = _pivot_pairs(bands)
    capsys.readouterr()
    pairs.explain()
    assert 0 < capsys.readouterr().out.count("Exchange") <= 8
    assert sorted(map(tuple, pairs.collect())) == [(2, 1), (2, 3)]


def test_repeated_spans(spark, documents, no_documents, texts):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        own = _words(text)
        cover = [False] * len(own)
        for j in range(len(own) - 19):
            if (edge := tuple(own[j : j + 20])) in seen:
                cover[j : j + 20] = [True] * 20
            seen.add(edge)
        kept = " ".join(w for w, gone in zip(own, cover) if not gone)
        expected[i] = (len(own), sum(cover), kept if any(cover) else text, hashlib.sha256(kept.encode()).hexdigest())
    assert _rows(remove_repeated_spans(spark, documents)) == expected
    assert remove_repeated_spans(spark, no_documents).count() == 0


def test_repeated_rows_do_not_multiply(spark, documents):
    few = documents.where("doc_id in (4, 60, 70)")
    kept = keep_one_of_near_duplicates(spark, few.union(few).union(few), "")
    assert sorted(row.doc_id for row in kept.collect()) == [4, 60, 70]
    assert cut_repeated_spans(spark, few.union(few), "").count() == 6


def test_contamination(spark, documents, no_documents, texts):
    items = {"a": " ".join(texts[70].split("\n")[1].split()[3:30]).upper(), "b": "One!", "c": None, "d": "", "e": texts[60][:200], "f": "not there at all"}
    windows, expected = defaultdict(set), {}
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
    for item, text in items.items():
        own = split(text)
        for j in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[j : j + 13])].add(item)
    for i, text in texts.items():
        own, hit, found = split(text), set(), set()
        for window, holders in windows.items():
            for j in range(len(own) - len(window) + 1):
                if tuple(own[j : j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    found |= holders
        expected[i] = (len(own), len(hit), len(found), sorted(found), bool(hit) and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame([*items.items(), (None, "one")], "item_id string, text string")
    assert _rows(contamination(spark, documents, benchmark)) == expected
    assert contamination(spark, no_documents, benchmark).count() == 0
    assert contamination(spark, documents, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_proximity_matches(spark, documents):
    words = documents.where("doc_id = 60").first().text.split()[50:63]
    changed = spark.createDataFrame([("a", " ".join([*words[:5], "other", *words[6:]]))], "item_id string, text string")
    assert passages(spark, documents, changed).count() == 0
    near = passages(spark, documents, changed, least_share=0.9).select("doc_id", "start").orderBy("doc_id")
    assert [tuple(row) for row in near.collect()] == [(60, 50), (61, 50)]


def test_proximity_matches_where_the_rarest_word_changed(spark):
    words = [f"w{i}" for i in range(12)]
    rows = [(1, " ".join(["x", *words[:6], "changed", *words[6:]])), (2, "rare"), (3, " ".join([*words[:6], "rare", *words[6:]] * 2)), (4, " ".join(words * 3))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    item = spark.createDataFrame([("a", " ".join([*words[:6], "rare", *words[6:]]))], "item_id string, text string")
    near = passages(spark, documents, item, least_share=0.9)
    assert sorted(tuple(row) for row in near.select("doc_id", "start", "exact").collect()) == [(1, 1, False), (3, 0, True), (3, 13, True)]
    got = contamination(spark, documents, item, near_share=0.9).select("doc_id", "n_hit", "n_items", "n_near_items")
    assert _rows(got) == {1: (0, 0, 1), 2: (0, 0, 0), 3: (26, 1, 1), 4: (0, 0, 0)}


def test_groups_of_any_size_are_joined_whole(spark):
    rows = [("hot", i) for i in range(500)] + [("two", 1), ("two", 1), ("one", 7), (None, 1), (None, 2)]
    rows = spark.createDataFrame(rows, "k string, v long")
    sizes = [F.count("*").alias("n"), F.min("v").alias("least")]
    got = join_group(rows, ["k"], sizes, "n > 1").groupBy("k", "n", "least").count().collect()
    assert {tuple(r) for r in got} == {("hot", 500, 0, 500), ("two", 2, 1, 2)}
    left = join_group(rows, ["k"], sizes, "n > 1", "left")
    assert left.columns == ["k", "v", "n", "least"] and left.count() == 505 and left.where("n is null").count() == 3

"""Source divergence and collocations against brute force."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from rollcall.llm import collocations as C
from rollcall.llm import source_divergence as D

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _divergence(rows, least: int = 10, most: int = 10) -> set:
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ([x or "" for x in row] for row in rows):
        terms = [t.translate(_LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= least}
        groups = {s: {t: n for t, n in c.items() if t in kept} for (x, s), c in counts.items() if x == lang}
        usual = Counter()
        for own in groups.values():
            usual.update(own)

        def shares(own):
            return {t: 1 + 10**9 * (own.get(t, 0) + 2) // (sum(own.values()) + 2 * len(kept)) for t in kept}

        all_shares, q = {s: shares(own) for s, own in groups.items()}, shares(usual)
        for s, p in all_shares.items():
            pairs = [(-sum((p[t] - r[t]) ** 2 // (p[t] + r[t]) for t in kept), o.encode()) for o, r in all_shares.items() if o != s]
            terms = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode()) for t in groups[s] if p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


@pytest.fixture(scope="module")
def sourced(spark, texts):
    rows = [(text, ["en", "de", None][i % 3], f"s{i % 5}" if i % 7 else None) for i, text in texts.items()]
    rows += [(None, "xx", "a"), ("", "xx", "b"), ("one two", "xx", "c"), ("ÉÀ éa Zz" * 3, "de", "é"), *rows[10:30]]
    return rows, spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, n int").repartition(3)


def test_source_divergence(spark, sourced, no_documents):
    rows, table = sourced
    assert {tuple(row) for row in D.source_divergence(spark, table).collect()} == _divergence(rows)
    assert D.source_divergence(spark, no_documents).count() == 0


def test_source_divergence_in_blocks(spark, sourced, monkeypatch):
    monkeypatch.setattr(D, "_GROUPS", 2)
    monkeypatch.setattr(D, "_CELLS", 50)
    rows, table = sourced
    assert {tuple(row) for row in D.source_divergence(spark, table, 2, 3).collect()} == _divergence(rows, 2, 3)


def test_document_source_divergence(spark, small_folder):
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{small_folder}/documents.parquet").collect()]
    assert {tuple(row) for row in D.document_source_divergence(spark, small_folder).collect()} == _divergence(rows)


def _collocations(rows, least: int = 10, longest: int = 3, most: int = 2000) -> set:
    counts, sizes, out = defaultdict(Counter), Counter(), set()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in held:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        out |= {(lang, i + 1, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])}
    return out


def test_collocations(spark, sourced, no_documents):
    rows, table = sourced
    rows = [(text, lang) for text, lang, _ in rows] + [("A b\tc d! a b, c d. A  b c\x00 é", "xx")] * 12 + [("a b a b a b a", None)] * 3
    table = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    for options in ((10, 3, 2000), (3, 4, 7), (1, 2, 50)):
        assert {tuple(row) for row in C.collocations(spark, table, *options).collect()} == _collocations(rows, *options)
    assert C.collocations(spark, no_documents).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_counted_by_text(spark):
    table = spark.createDataFrame([("a b. b c. x y z", "xx")] * 12 + [("a b c", "xx")], "text string, lang string")
    tables = [C.frequent_words(C.word_counts(table))]
    for _ in range(2):
        tables.append(C.frequent_phrases(table, tables, 10))
    assert {(r.phrase, r.n) for r in C.phrase_counts(table, tables).collect()} == {("a b", 13), ("b c", 13), ("x y", 12), ("y z", 12), ("x y z", 12)}


def test_document_collocations(spark, small_folder):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{small_folder}/documents.parquet").collect()]
    assert {tuple(row) for row in C.document_collocations(spark, small_folder).collect()} == _collocations(rows)

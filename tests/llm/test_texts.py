"""Quality rules, license scan, languages and page text."""

from __future__ import annotations

import random
import re
from collections import Counter

from rollcall.llm.languages import identify, train
from rollcall.llm.licenses import BASE_PHRASES, scan_licenses
from rollcall.llm.pages import extract_text, main_text
from rollcall.llm.quality import score_quality


def test_quality_measures(documents, no_documents, texts):
    expected = {}
    for i, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(own[j : j + 5]) for j in range(len(own) - 4))
        covered = {k for j in range(len(own) - 4) if runs[tuple(own[j : j + 5])] > 1 for k in range(j, j + 5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        marks = sum(c in "#*$%&|<>" for c in text or "")
        expected[i] = (len(own), sum(map(len, own)), marks, len(lines) - len(set(lines)), len(covered), len(own) < 10 or 100 * len(covered) > 20 * len(own))
    scored = score_quality(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {row[0]: tuple(row)[1:] for row in scored.collect()} == expected
    assert score_quality(no_documents).count() == 0


def test_quality_verdict(spark):
    clean = "The cat and the dog of this house have been on the roof for a while, and it is late."
    rows = [(1, clean), (2, clean.upper().replace(" ", "!! ")), (3, clean.replace(" ", "%%% ")), (4, clean + "\n" + "- again it is\n" * 9)]
    kept = {row.doc_id for row in score_quality(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()}
    assert kept == {1}


def test_kept_texts_can_be_counted(spark, small_folder):
    scored = score_quality(spark.read.parquet(f"{small_folder}/documents.parquet"))
    kept = sum(row.kept for row in scored.select("doc_id", "kept").collect())
    assert scored.where("kept").select("doc_id").count() == kept > 0


def test_common_short_statements(spark):
    rows = {"SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: Apache-2.0": "apache", "GPLv3": "gpl", "Copyright (c) 2020 Foo": "copyright",
            "Licensed under MIT": "mit", "LGPLv2.1": "lgpl", "The MIT Licence": "mit", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
            "Apache is a helicopter, MIT is a school": "", "copyright 1999": "copyright", "SPDX-License-Identifier: GPL-2.0-only": "gpl"}
    found = scan_licenses(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")).collect()
    assert {list(rows)[row.doc_id]: row.labels for row in found} == rows


def test_license_statements(spark):
    rows = {
        1: "Licensed under CC BY-NC 4.0. All rights  reserved", 2: "GNU General\nPublic License, version 3", 3: None, 4: "",
        5: "The ccc by cc byx MIT", 6: "cc by " * 3000, 7: "Released under the MIT License.", 8: "é CC-BY é", 9: "K all rights reserved",
        10: "This file is under the terms of the Apache License, Version 2.0",
    }
    got = {row.doc_id: row for row in scan_licenses(spark.createDataFrame([*rows.items()], "doc_id long, text string")).collect()}
    for i, text in rows.items():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        hits = [j for phrase in BASE_PHRASES for j in range(len(own)) if own[j : j + len(phrase.split())] == phrase.split()]
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word) == (len(own), len(hits), min(hits, default=None), max(hits, default=None))
        assert set(filter(None, got[i].base_labels.split(","))) <= set(got[i].labels.split(",")) and 0 <= got[i].score <= 1
    assert [got[i].labels for i in (1, 2, 5, 7, 10)] == ["cc-by,cc-by-nc,reserved", "gpl", "", "mit", "apache"]


def test_neighbouring_licenses_are_all_found(spark):
    rows = [(1, "MIT License, 3-clause BSD"), (2, "CC Zero"), (3, "GPL 2, 2-clause BSD; Apache License 2.0"), (4, "GNU Lesser General Public License 3")]
    got = {row.doc_id: row.labels for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "bsd-3-clause,mit", 2: "cc0", 3: "apache,bsd-2-clause,gpl", 4: "gpl,lgpl"}


def test_overlapping_statements_are_kept_and_contained_ones_dropped(spark):
    rows = [(1, "the new BSD-style license"), (2, "x GNU Lesser General Public License, GPL"), (3, "MIT license " * 2000), (4, "Creative Commons Attribution-NonCommercial")]
    got = {row.doc_id: row.labels for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: "bsd,bsd-3-clause", 2: "gpl,lgpl", 3: "mit", 4: "cc-by-nc"}


def test_languages(spark, no_documents):
    pick = random.Random(4)
    parts = {"xa": "ka lo mi ta ro".split(), "xb": "schu gen bei ung ler".split(), "xc": "éau ouè tion que ré".split()}
    text = lambda lang: " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(40))
    made = [(i, text(lang), lang) for i, lang in enumerate([*parts] * 60)]
    rows = spark.createDataFrame([*made, (500, None, "xa"), (501, "12 !?", None), (502, "", None)], "doc_id long, text string, lang string")
    model = train(rows.where("doc_id < 120 or doc_id >= 500"))
    got = {row.doc_id: row for row in identify(rows, model).collect()}
    held = [(got[i].lang_pred, lang) for i, _, lang in made if i >= 120]
    assert sum(a == b for a, b in held) >= 0.98 * len(held)
    assert {(got[i].lang_pred, got[i].score) for i in (500, 501, 502)} == {("und", 0.0)}
    assert identify(no_documents, train(no_documents)).count() == 0


def test_comments_and_notices_are_no_article():
    long = "This is the text of the article, and it says what there is to say about all of it in one go."
    other = "I have read all of this, and it is not what I would have said of the matter if you had asked me."
    article, comments = f"<p>{long}</p>", f"<p>{other}</p>" * 4
    pages = [
        f"<article>{article}</article><div class='comments'>{comments}</div>", f"<main>{article}<section class='comments'>{comments}</section></main>",
        f"<div>{article}</div><div class='cookie-notice'>{comments}</div>", f"<div class='cookie-notice'>{comments}</div><div>{article}</div>",
        f"<article>{article}<article class='comment'>{comments}</article></article>", f"<article class='post comments-open'>{article}</article>",
        f"<div>{article}</div><div class=comments><article>{comments}</article></div>", f"<form action=/><div>{article}</div><div class=sidebar>{comments}</div></form>",
        f"<div class='page sidebar-left'><div>{article}</div><div class=comments>{comments}</div></div>", f"<div>{article}</div><div class=sidebar>{comments}</div>"]
    assert [main_text(page) for page in pages] == [long] * len(pages)
    assert main_text(f"<div class='cookies-on'><h1>Head</h1>{article}</div>") == f"Head\n{long}"


def test_page_text(spark):
    long = "This is the text of the article, and it says what there is to say about all of it in one go."
    page = (f"<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a href=/>Home</a></nav><div class='ad'>{long}</div>"
            f"<article><h1>Head &amp; tail</h1><p><b>Short.<br><p>{long}\n  More&nbsp;text</p><div id=comments><p>{long}</p></div><form>Mail</form></article>"
            f"<aside>{long}</aside><footer>&copy; x")
    assert main_text(page) == f"Head & tail\nShort.\n{long} More text"
    bare = f"<div><a href=/a>One</a> <a href=/b>Two</a></div><p>Lead</p><p>{long}</p><p>End</p><div><a href=/c>{long}</a></div>"
    assert main_text(bare).split("\n")[-3:-1] == ["Lead", long] or main_text(bare) == f"Lead\n{long}\nEnd"
    for name in ("layout has-sidebar", "no-sidebar", "page sidebar-left", "widget"):
        for tag in ("article", "main", "div"):
            wrapped = f"<p>Cookies</p><div class='{name}'><{tag}><p>{long}</p><p>{long}</p></{tag}><div class=sidebar>{long}</div></div>"
            assert main_text(wrapped).endswith(f"{long}\n{long}") and main_text(wrapped).count(long) == 2
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", "</b></article><article>")]
    got = {row.page_id: (row.url, row.text, row.n_chars) for row in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1][2] == len(got[1][1]) and {got[i][1:] for i in (2, 3, 5)} == {("", 0)}

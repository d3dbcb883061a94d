"""Extract the main text of web pages with two passes of block rules.

Markup that never holds the article is left out while reading. Elements named
like boilerplate are left out next, unless they hold ``main`` or most of the
page's own words and so wrap the article. The first pass then judges each block by its share of link text, its length and its share of
stop words. Short blocks stay open; the second pass gives them the label of the
nearest decided neighbour.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.quality import STOP_WORDS
from rollcall.llm.word_arrays import slices

_STOP_WORDS = frozenset(STOP_WORDS)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_SKIPPED = frozenset("head title script style noscript template svg canvas iframe object button select textarea nav footer aside dialog menu".split())
#: Words in a class, id or role that mark what surrounds an article.
_BOILERPLATE = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies disqus "
    "footer menu modal nav navbar navigation newsletter notice notices popup promo promoted related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split())
#: A name such as ``has-sidebar`` describes a layout and not the element itself.
_LAYOUT = re.compile(r"(?:^|[^a-z0-9])(?:has|no|with|without)[^a-z0-9]")
#: Themes also give these names to elements around the article.
_AROUND = frozenset(("sidebar", "widget"))
_LONG, _MOST_LINKS, _STOP_SHARE = 70, 0.4, 0.15


@dataclass
class Block:
    text: str
    link_chars: int
    in_article: bool
    named: tuple[int, ...]


class _Reader(HTMLParser):
    """Collects blocks of text; tags left open end with what encloses them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, bool, bool, bool, tuple[int, ...]]] = [("", False, False, False, ())]
        self.n_named = 0
        self.wrappers: set[int] = set()
        self.may_wrap: set[int] = set()
        self.text: list[str] = []
        self.links = 0

    def end_block(self) -> None:
        if text := " ".join("".join(self.text).split()):
            self.blocks.append(Block(text, self.links, self.open[-1][2], self.open[-1][4]))
        self.text, self.links = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in _INLINE:
            self.end_block()
        if tag in _VOID:
            return
        _, skipped, article, link, around = self.open[-1]
        own = {name: value or "" for name, value in attrs}
        names = " ".join(own.get(x, "") for x in ("class", "id", "role")).lower().split()
        named = re.split(r"[^a-z0-9]+", " ".join(name for name in names if not _LAYOUT.search(name)))
        hidden = "hidden" in own or re.search(r"display:\s*none", own.get("style", ""))
        skipped = skipped or tag in _SKIPPED or tag == "header" and not article or bool(hidden)
        # Themes note much about an article in its class; only a whole name says what it is.
        marks = _BOILERPLATE.intersection(names if tag == "article" else named)
        if tag in ("main", "h1") or own.get("role") == "main":
            self.wrappers.update(around)
        elif tag == "form" or tag not in ("html", "body") and marks:
            self.n_named += 1
            around = (*around, self.n_named)
            if marks <= _AROUND:
                self.may_wrap.add(self.n_named)
        self.open.append((tag, skipped, article or tag in ("article", "main") or "main" in named, link or tag == "a", around))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        _, skipped, _, link, _ = self.open[-1]
        if not skipped:
            self.text.append(data)
            self.links += link * len(data.strip())


def _first_pass(block: Block, has_article: bool) -> bool | None:
    """Whether a block belongs to the text, or None while that is open.

    Where a page names its article, blocks outside are not text, and those
    inside need no stop words.
    """
    if has_article and not block.in_article or block.link_chars > _MOST_LINKS * len(block.text):
        return False
    if len(block.text) < _LONG:
        return None
    if has_article:
        return True
    words = re.findall(r"\w+", block.text.lower())
    return sum(word in _STOP_WORDS for word in words) >= _STOP_SHARE * len(words)


def _second_pass(labels: list[bool | None], undecided: bool) -> list[bool]:
    """Open blocks take the label of the nearest decided one, of two equally near ones the good one."""
    distance = len(labels) + 1
    before, after, near = [], [], (distance, undecided)
    for label in labels:
        near = (0, label) if label is not None else (near[0] + 1, near[1])
        before.append(near)
    near = (distance, undecided)
    for label in reversed(labels):
        near = (0, label) if label is not None else (near[0] + 1, near[1])
        after.append(near)
    return [min(a, b, key=lambda x: (x[0], not x[1]))[1] for a, b in zip(before, reversed(after))]


def _without_boilerplate(reader: _Reader) -> list[Block]:
    """The blocks outside elements named like boilerplate, except those around the article.

    An element is around the article if it holds the page's main element or top
    heading. A form, or an element named like a sidebar, also is if nothing outside
    it reads like an article. Comments, notices and adverts never are for their length.
    """
    wrappers = set(reader.wrappers)
    while True:
        kept = [block for block in reader.blocks if wrappers.issuperset(block.named)]
        has_article = any(block.in_article for block in kept)
        outermost = {next(x for x in block.named if x not in wrappers) for block in reader.blocks if not wrappers.issuperset(block.named)}
        if any(_first_pass(block, has_article) for block in kept) or not outermost & reader.may_wrap:
            return kept
        wrappers |= outermost & reader.may_wrap


def main_text(html: str | None) -> str:
    """The blocks of the page's main text, one to a line; empty if there is none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    blocks = _without_boilerplate(reader)
    has_article = any(block.in_article for block in blocks)
    inside = [block for block in blocks if block.in_article or not has_article]
    labels = _second_pass([_first_pass(block, has_article) for block in inside], has_article)
    return "\n".join(block.text for block, good in zip(inside, labels) if good)


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each page, from its whole ``html``.

    Null, empty and textless pages have an empty text. Equal pages get equal
    texts, and other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, "html")):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    columns = pages.select("page_id", "url", "html")
    kind = columns.schema["page_id"].dataType.simpleString()
    return columns.mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))

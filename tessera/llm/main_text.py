"""Extract the main text of web pages.

Elements that are page furniture by name or role (menus, headers, footers, forms, adverts,
comments) go first. Every page is then paired with its nearest neighbours by URL path on the
same host, and their lines are aligned by the longest common subsequence. Shared lines, which
the site puts on every page, are no main text. If the page marks an article and that has text
of its own, the article is the main text; otherwise it is what the page doesn't share.
Copies of a page count as one page here, so that none is compared with itself.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import stored
from tessera.llm.words import slices
from tessera.operators.ranking import previous_in_group

_FURNITURE = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "button", "select",
              "textarea", "iframe", "object", "svg", "dialog", "menu"}
_BLOCKS = {"address", "article", "blockquote", "body", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
           "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "ol", "p", "pre",
           "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul", "title"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_ROLES = {"ad", "ads", "advert", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
          "comments", "consent", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation",
          "newsletter", "notice", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor",
          "sponsored", "subscribe"}

_ABOUT = {"has", "no", "not", "with", "without"}
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
OWN_TEXT = 100  # characters
ARTICLE, MAIN, BODY = range(3)


def main_text(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` with ``text``, the main text, instead of ``html``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by a line feed in page order. A null or empty page, or one without
    main text, gives an empty text. Null URLs form a host of their own. A ``text`` column of
    the input is replaced. The result doesn't depend on how pages are partitioned.

    Pages are compared by the hashes of their lines. Whole lines only move if a comparison
    changed what some page's text would be without neighbours.
    """
    keep = [c for c in pages.columns if c not in ("html", "text")]
    at = lambda pattern: F.regexp_extract(F.coalesce("url", F.lit("")), pattern, 1)
    page = pages.select(F.struct(*keep).alias("page"), at(r"^[^:/]*://([^/?#]*)").alias("host"),
                        at(r"^[^:/]*://[^/?#]*([^?#]*)").alias("path"), "html")
    schema = page.drop("html").limit(0).selectExpr(
        "*", "cast(array() as array<string>) as lines", "cast(array() as array<int>) as levels", "cast(array() as array<int>) as alone").schema
    read = page.mapInArrow(_lines, schema).withColumn("version", F.xxhash64("lines", "levels"))
    outlines = read.where("size(lines) > 0").select(
        "host", "path", "version", F.struct(F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
                                            F.transform("lines", F.length).alias("sizes"), "levels").alias("outline"))
    changed = stored(_compared(stored(outlines.groupBy("host", "version").agg(
        F.min("path").alias("path"), F.first("outline").alias("outline")), "page-outlines")), "page-lines")
    places = F.coalesce("places", "alone")
    text = F.array_join(F.transform(places, lambda i: F.get("lines", i)), "\n")
    return read.join(changed, ["host", "version"], "left").select("page", text.alias("text")).select("page.*", "text")


def _compared(versions: DataFrame) -> DataFrame:
    """``host, version, places``: the lines that make up the main text of each version of a page,
    where the one before or after it by path makes a difference."""
    before = previous_in_group(versions.select("host", "path", "version"), "host", ["path", "version"], "version", "before")
    after = before.where("before is not null").select("host", F.col("before").alias("version"), F.col("version").alias("after"))
    near = before.select("host", "version", "before").join(after, ["host", "version"], "left")
    other = lambda name: versions.select("host", F.col("version").alias(name), F.col("outline").alias(f"{name}_outline"))
    met = (versions.join(near, ["host", "version"]).join(other("before"), ["host", "before"], "left")
           .join(other("after"), ["host", "after"], "left").select("host", "version", "outline", "before_outline", "after_outline"))
    return met.mapInArrow(_main_places, "host string, version long, places array<int>")


def _lines(batches):
    for batch in slices(batches, "html"):
        found = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
        alone = [places_alone(list(map(len, lines)), levels) for lines, levels in found]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page", "host", "path")), pa.array([lines for lines, _ in found], pa.list_(pa.string())),
             pa.array([levels for _, levels in found], pa.list_(pa.int32())), pa.array(alone, pa.list_(pa.int32()))],
            names=["page", "host", "path", "lines", "levels", "alone"])


def _main_places(batches):
    for batch in batches:
        host, version, *outlines = (batch.column(c).to_pylist() for c in batch.schema.names)
        found = [(h, v, main_places(page, [o for o in others if o]), places_alone(page["sizes"], page["levels"]))
                 for h, v, page, *others in zip(host, version, *outlines)]
        changed = [(h, v, places) for h, v, places, alone in found if places != alone]
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in changed], kind) for i, kind in enumerate(
            (pa.string(), pa.int64(), pa.list_(pa.int32())))], names=["host", "version", "places"])


def places_alone(sizes: list[int], levels: list[int]) -> list[int]:
    """Places of a page's main text without regard to other pages: the lines in its article or
    main element, whichever holds more text (a teaser is no main story), else all lines."""
    length = [sum(size for size, own in zip(sizes, levels) if own == level) for level in (ARTICLE, MAIN)]
    level = BODY if not any(length) else ARTICLE if length[ARTICLE] >= length[MAIN] else MAIN
    return [i for i, own in enumerate(levels) if own == level]


def main_places(page: dict, others: list[dict]) -> list[int]:
    """Places of a page's main text, given the ``hashes, sizes, levels`` of its lines and those
    of its neighbours.

    Lines shared with the first neighbour that tells another story are site text. A marked
    article stays whole, repeated lines included, if it has text of its own. One that the
    site shows on every page gives way to a longer story beside it."""
    hashes, sizes, levels = page["hashes"], page["sizes"], page["levels"]
    alone = places_alone(sizes, levels)
    for other in others:
        shared, theirs = common_lines(hashes, other["hashes"]), common_lines(other["hashes"], hashes)
        own = [i for i in range(len(hashes)) if i not in shared]
        length = sum(sizes[i] for i in own)
        rest = sum(size for i, size in enumerate(other["sizes"]) if i not in theirs)
        if min(length, rest) >= min(OWN_TEXT, sum(sizes) / 4):  # else it is an edited copy
            marked = levels[alone[0]] != BODY
            return alone if marked and (not shared.issuperset(alone) or length <= sum(sizes[i] for i in alone)) else own
    return alone


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both.

    Repeats pair up in order, the n-th with the n-th, which makes lines unique and the
    search one for the longest rising run of places in ``b``."""
    def numbered(lines):
        seen = Counter()
        for line in lines:
            seen[line] += 1
            yield line, seen[line]

    place = {line: i for i, line in enumerate(numbered(b))}
    ends, tails, back = [], [], {}
    for i, line in enumerate(numbered(a)):
        if (j := place.get(line)) is not None:
            k = bisect_left(ends, j)
            back[i] = tails[k - 1] if k else None
            ends[k:k + 1], tails[k:k + 1] = [j], [i]
    out, i = set(), tails[-1] if tails else None
    while i is not None:
        out.add(i)
        i = back[i]
    return out


def page_blocks(html: str) -> tuple[list[str], list[int]]:
    """Text blocks outside page furniture, and the innermost of article, main and body that
    holds each."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader.lines, reader.levels


def page_lines(html: str) -> tuple[list[str], bool]:
    """Main text of a page without regard to others; and whether the page marks it."""
    lines, levels = page_blocks(html)
    places = places_alone(list(map(len, lines)), levels)
    return [lines[i] for i in places], any(levels[i] != BODY for i in places)


def _names_furniture(name: str) -> bool:
    """Whether a class, id or role such as ``site-nav`` names furniture; ``has-sidebar`` and
    ``no-ads`` speak of what else the page holds."""
    return not _ROLES.isdisjoint(takewhile(lambda word: word not in _ABOUT, re.findall("[a-z]+", name)))


class _Reader(HTMLParser):
    """Collects blocks, each with the innermost of article, main and body that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[str] = []
        self.levels: list[int] = []
        self.words: list[str] = []
        self.open = Counter()
        self.skipped, self.depth = None, 0

    def handle_starttag(self, tag, attrs):
        if self.skipped:
            if self.skipped == "head" and tag not in _IN_HEAD or tag == "main":
                self.skipped = None  # an unclosed head ends where content starts; furniture holds no main text
            elif self.skipped in ("p", "li") and tag in _BLOCKS and (tag == self.skipped or self.skipped == "p"):
                self.skipped = None  # an unclosed paragraph or item ends where the next one starts
            else:
                self.depth += tag == self.skipped
                return
        if tag in _BLOCKS or tag in _FURNITURE:
            self.end_block()
        elif tag == "br":
            self.words.append(" ")
        if tag in ("article", "main"):
            self.open[tag] += 1
        elif tag not in _VOID and self._furniture(tag, attrs):
            self.skipped, self.depth = tag, 1

    def _furniture(self, tag: str, attrs) -> bool:
        if tag in _FURNITURE or tag == "header" and not self.open["article"]:
            return True
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
        return tag not in ("html", "body", "main") and any(map(_names_furniture, names))

    def handle_endtag(self, tag):
        if self.skipped:
            if tag == self.skipped:
                self.depth -= 1
                if not self.depth:
                    self.skipped = None
            return
        if tag in _BLOCKS:
            self.end_block()
        if tag in ("article", "main") and self.open[tag]:
            self.open[tag] -= 1

    def handle_data(self, data):
        if not self.skipped:
            self.words.append(data)

    def end_block(self):
        text = " ".join("".join(self.words).split())
        self.words = []
        if text:
            self.lines.append(text)
            self.levels.append(ARTICLE if self.open["article"] else MAIN if self.open["main"] else BODY)

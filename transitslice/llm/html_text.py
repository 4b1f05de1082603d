"""Main text of web pages: the contiguous run of a page that scores highest.

A page is read as a row of items: words count for a region, tags against it.
How much each counts is learned from the pages whose markup names their
article: the rarer a kind of word or tag is inside articles compared with the
rest of the page, the more it counts against. One pass finds the run with the
largest sum; its text without menus, notices and the like is the result.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import table

TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)(?:>|\Z)""",
    re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is plain characters up to their end tag, never part of a text.
RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "template", "xmp", "noembed", "noframes"}
# Elements that hold no article text.
OUTSIDE = {"nav", "aside", "footer", "form", "button", "select", "svg", "canvas", "object", "dialog", "menu", "head"}
# Elements that do not end a block of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
    "ins", "kbd", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
    "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that a class, id or role never marks: they hold the page, the article or a heading.
UNMARKED = {"html", "body", "main", "article", "h1", "h2", "h3", "h4", "h5", "h6"}
# Words in a class, id or role that mark an element as not belonging to the article.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "masthead", "footer", "contentinfo", "sidebar",
    "complementary", "widget", "cookie", "cookies", "consent", "notice", "alert", "popup", "modal", "newsletter",
    "subscribe", "subscription", "signup", "login", "share", "sharing", "social", "related", "recommended", "comment",
    "comments", "disqus", "reply", "replies", "respond", "pagination", "pager", "toolbar", "search",
}
# Words in a name that only tells what an element comes with, as in "has-sidebar".
COMPANY = {"has", "with", "without", "no", "and", "not"}
# Tags of tables and lists: inside an article element they never count against its text.
TABULAR = {f"<{x}" for x in ("table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th", "ul", "ol", "li", "dl", "dt", "dd")}

# Weights without labelled pages: what a word and a tag count for. Tags that no labelled page has count little.
WORD_WEIGHT, TAG_WEIGHT, UNKNOWN_TAG = 1.0, -2.0, -0.2
Item = tuple[str, int, str | None, bool]


def page_items(page: str) -> list[Item]:
    """Items of a page as :func:`read_items` finds them.

    Elements with a compound name such as ``comment-list`` are left out, unless
    they hold more words than the rest of the page: then they only get less weight.
    """
    items, compound = read_items(page, True)
    if compound > sum(size for kind, size, _, _ in items if kind[0] not in "<|"):
        items, _ = read_items(page, False)
    return items


def read_items(page: str, strict: bool) -> tuple[list[Item], int]:
    """Items of a page: (kind, size, text, inside its article element).

    A tag has kind ``<name`` and size 1. A run of text has its number of words
    as size and kind ``word``, ``link``, or ``marked`` where a class, id or role
    only hints that the element is no part of an article. Elements that hold no article text
    give no items, so a region passes over them. Texts keep their spaces; a
    block ends at an item with kind ``|``. With ``strict``, elements with
    compound names that hint so are left out as well; their words are counted.
    """
    items: list[Item] = []
    compound, dropped = False, 0
    at, article, links, apart, depth, hinted, inner = 0, 0, 0, "", 0, "", 0

    def add(text: str) -> None:
        nonlocal dropped
        if apart and compound:
            dropped += len(text.split())
        if not apart:
            text = html.unescape(text)
            items.append(("link" if links else "marked" if hinted else "word", len(text.split()), text, article > 0))

    while found := TAG.search(page, at):
        if found.start() > at:
            add(page[at:found.start()])
        at = found.end()
        name = (found[2] or found[5] or "").lower()
        if not name:
            continue
        closing, attributes = bool(found[1] or found[4]), found[3] or found[6] or ""
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if apart and apart != name and (name in ("article", "main") or name == "h1" and compound):
            apart = ""  # an element before it was never closed, or holds the article
        if name in ("article", "main"):
            hinted = ""
        if name == "article":
            article = max(0, article + (-1 if closing else 1))
        if name == "a":
            links = 0 if closing else 1
        opens = not apart and not closing and name not in VOID
        mark = marked(attributes, name == "section" and article > 0) if opens and name not in UNMARKED else 0
        named = name in OUTSIDE or name == "header" and not article or mark == 3
        starts = opens and (named or strict and mark == 2)
        if not apart and not starts:
            items.append((f"<{name}", 1, None, article > 0 and not (name == "article" and not closing)))
        if name not in INLINE and not apart:
            items.append(("|", 0, None, article > 0))
        if apart:
            if name == apart:
                depth += -1 if closing else 1
                if not depth:
                    apart = ""
        elif starts:
            apart, depth, compound = name, 1, not named
        elif name == hinted:
            inner += -1 if closing else 1
            if not inner:
                hinted = ""
        elif mark and not hinted:
            hinted, inner = name, 1
    add(page[at:])
    return items, dropped


def marked(attributes: str, anchor: bool = False) -> int:
    """How surely a class, id or role says that the element is no part of an article.

    3 if one consists of such words only, 2 if one begins or ends with such a
    word, 1 if it has one inside or tells what the element comes with, else 0.
    With ``anchor`` an id may name the topic of a section and counts 1 at most.
    """
    sure = 0
    for name, *values in ATTRIBUTE.findall(attributes):
        for value in "".join(values).split():
            words = [word.lower() for word in WORD.findall(value)]
            hits = [word in MARKS for word in words]
            if any(hits):
                ends = (hits[0] or hits[-1]) and COMPANY.isdisjoint(words)
                sure = max(sure, 1 if anchor and name.lower() == "id" else 3 if all(hits) else 2 if ends else 1)
    return sure


def region_text(items: list[Item], weights: dict[str, float]) -> str:
    """Text of the run of items with the largest sum; the longer of equal runs."""
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, size, _, in_article) in enumerate(items):
        if total < 0:
            total, start = 0.0, i
        if not (in_article and kind in TABULAR):
            total += size * weights.get(kind, 0.0 if kind == "|" else UNKNOWN_TAG)
        if total >= best and total > 0:
            best, best_span = total, (start, i + 1)
    blocks = "".join("\n" if text is None and kind == "|" else text or "" for kind, _, text, _ in items[slice(*best_span)])
    return " ".join(blocks.split())


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Weight of every kind of item, from all pages that have exactly one article element.

    Words outside elements set apart always count for a region, tags always
    against it; how much follows from how often they stand inside articles.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for part in batches:
            for page in part["html"]:
                if len(re.findall(r"<article\b", page)) == 1:
                    for kind, size, _, in_article in page_items(page):
                        (inside if in_article else outside)[kind if len(kind) < 16 else "<other"] += size
        kinds = list(inside | outside)
        yield pd.DataFrame({"kind": pd.Series(kinds, dtype=object), "inside": [inside[k] for k in kinds], "outside": [outside[k] for k in kinds]})

    rows = (
        pages.select(F.col(html_col).alias("html")).where("html is not null")
        .mapInPandas(count, "kind string, inside long, outside long")
        .groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
        .orderBy(F.desc(F.col("inside") + F.col("outside")), "kind").limit(500).collect()
    )
    weights = {"word": WORD_WEIGHT, "link": WORD_WEIGHT / 2, "|": 0.0}
    for kind, inside, outside in rows:
        odds = math.log((inside + 1) / (outside + 1))
        if kind.startswith("<"):
            weights[kind] = min(-0.1, max(-5.0, odds + TAG_WEIGHT))
        elif kind in ("word", "link"):
            weights[kind] = min(3.0, max(0.2, odds))
    weights["marked"] = weights["word"] / 2
    return weights


def extract_text(pages: DataFrame, html_col: str = "html", into: str = "text") -> DataFrame:
    """``pages`` with the main text in column ``into`` (replaced if it exists); empty where there is none."""
    shared = pages.sparkSession.sparkContext.broadcast(learn_weights(pages, html_col))

    @F.pandas_udf("string")
    def main_text(source: pd.Series) -> pd.Series:
        return pd.Series([region_text(page_items(p), shared.value) if p else "" for p in source], dtype=object)

    return pages.withColumn(into, main_text(F.col(html_col)))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return extract_text(table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

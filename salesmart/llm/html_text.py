"""Main text of web pages, by the distribution of text over line blocks.

Markup is stripped so that every block of a page is one line. The lengths of
the lines are summed over a sliding window; where that curve leaves zero (a
surge) and comes back to it (a dive) a stretch of text begins and ends, and
stretches with a high enough peak are kept whole. Lines that are no article
text weigh nothing: page furniture by element or by class name, and lines made
of links. Where a page marks its article, nothing outside the marks weighs
anything, and every stretch inside counts, however low its peak.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3  # lines
PEAK = 80  # characters that a stretch reaches in one window, unless the page has no stretch that does

_RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
                  r"|<[!?][^>]*>", re.I | re.S)
_TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none""", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements that never hold article text, and the class names, ids and roles that say the same.
_FURNITURE = {"nav", "footer", "aside", "button", "select", "dialog", "menu"}
_FURNITURE_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr", "menu", "modal", "nav",
    "navbar", "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo", "recommended",
    "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget",
}
# Beside one of these they say something about an element's state or what it has around it (no-ads, comments-open).
_STATE_WORDS = {
    "allow", "closed", "disabled", "enabled", "free", "has", "hide", "is", "no", "non", "not", "off", "on", "open", "with", "without",
}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
    "legend", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


def _is_furniture(name: str, attributes: str, inside: bool) -> bool:
    if name in _FURNITURE or (name == "header" and not inside):
        return True
    return name not in ("html", "body", "main") and bool(attributes and _HIDDEN.search(attributes))


def _is_named_furniture(name: str, attributes: str) -> bool:
    """Whether a form, or an element with such a class name, id or role, is furniture unless it holds the article."""
    if name in ("html", "body", "main", "article"):
        return False
    names = (set(_WORD.findall(x)) for m in _NAMES.finditer(attributes) for x in (m[1] or m[2] or m[3] or "").lower().split())
    return name == "form" or any(x & _FURNITURE_WORDS and not x & _STATE_WORDS for x in names)


def _end_of(tags: list[re.Match], at: int) -> int:
    """The tag that closes tag ``at``; without one, the next block's tag."""
    name, depth = tags[at][2].lower(), 0
    for i in range(at, len(tags)):
        if tags[i][2].lower() == name:
            depth += -1 if tags[i][1] else 1
            if not depth:
                return i
    return next((i - 1 for i in range(at + 1, len(tags)) if tags[i][2].lower() in _BLOCKS), len(tags) - 1)


def _furniture(page: str, tags: list[re.Match]) -> dict[int, int]:
    """The tags that open page furniture, each with the tag that closes it.

    Named furniture is none if it holds the main element, the page's only
    article element or, when no article lies outside it, more text than is
    left elsewhere.
    """
    before = [0, *accumulate(len(page[a.end():b.start()].strip()) for a, b in zip(tags, tags[1:]))]
    opened = {x: [i for i, t in enumerate(tags) if not t[1] and t[2].lower() == x] for x in ("main", "article")}
    holds = opened["main"] + (opened["article"] if len(opened["article"]) == 1 else [])
    found, named, marked, left = {}, [], [], before[-1]
    part = (0, len(tags), 0)
    while part:
        i, stop, inside = part
        while i < stop:
            name, attributes = tags[i][2].lower(), tags[i][3]
            if tags[i][1]:
                inside = max(0, inside - (name in opened))
            elif name not in _VOID:
                sure = _is_furniture(name, attributes, inside > 0)
                if sure or _is_named_furniture(name, attributes):
                    found[i] = end = _end_of(tags, i)
                    left -= before[end] - before[i]
                    if not sure:
                        named.append((before[end] - before[i], i, end, inside))
                    i = end
                elif name in opened:
                    inside += 1
                    marked.append((i, _end_of(tags, i)))
            i += 1
        part = None
        for size, i, end, inside in sorted(named, reverse=True):
            if any(i < x < end for x in holds) or (
                    size > max(left, PEAK) and not any((b < i or a > end) and before[b] > before[a] for a, b in marked)):
                named.remove((size, i, end, inside))
                del found[i]
                left += size
                part = (i + 1, end, inside)
                break
    return found


def page_lines(page: str) -> tuple[list[str], np.ndarray, bool]:
    """The text of every block of a page, how much each weighs, and whether the page marks its article."""
    page = _RAW.sub(" ", page)
    tags = list(_TAG.finditer(page))
    furniture = _furniture(page, tags) if tags else {}
    lines, links, article = [], [], []
    text, linked, in_link, inside = [], 0, False, 0

    def close() -> None:
        nonlocal text, linked
        line = " ".join(html.unescape("".join(text)).split())
        if line or (lines and lines[-1]):
            lines.append(line)
            links.append(linked)
            article.append(inside > 0)
        text, linked = [], 0

    at = i = 0
    while i < len(tags):
        tag, name, ends = tags[i], tags[i][2].lower(), bool(tags[i][1])
        part = page[at:tag.start()]
        text.append(part)
        linked += len(part.strip()) * in_link
        at = tag.end()
        if i in furniture:
            close()
            i = furniture[i]
            at = tags[i].end()
        elif name in _BLOCKS:
            close()
            if name in ("article", "main"):
                inside = max(0, inside + (-1 if ends else 1))
        elif name == "a":
            in_link = not ends
        elif name in ("br", "td", "th"):
            text.append(" ")
        i += 1
    text.append(page[at:])
    close()
    weights = np.array([len(x) for x in lines], np.int64)
    own = np.array(article, bool)
    if (weights * own).any():
        return lines, weights * own, True
    return lines, np.where(2 * np.array(links) > weights, 0, weights), False


def main_text(page: str | None) -> str:
    """The main text of one page, its blocks joined by line feeds; empty if there is none."""
    if not page:
        return ""
    lines, weights, marked = page_lines(page)
    if not weights.any():
        return ""
    curve = np.convolve(weights, np.ones(WINDOW, np.int64))[WINDOW - 1:]  # from each line on
    least = 1 if marked else min(PEAK, int(curve.max()))
    flat = np.flatnonzero(np.diff(np.concatenate([[0], curve > 0, [0]])))
    kept = [line for surge, dive in zip(flat[::2], flat[1::2]) if curve[surge:dive].max() >= least
            for line, weight in zip(lines[surge:dive], weights[surge:dive]) if weight]
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page; ``pages`` needs page_id, url and html, other columns are ignored.

    A null or empty page has an empty text. Repeated rows are kept.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = pa.array([main_text(p.as_py()) for p in b["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([b["page_id"], b["url"], texts], ["page_id", "url", "text"])

    kept = pages.select("page_id", "url", "html")
    return kept.mapInArrow(run, kept.select("page_id", "url", F.col("html").alias("text")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of a folder's pages table, and its length in characters."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))

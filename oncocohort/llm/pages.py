"""Main text of web pages by the distribution of text over lines.

The markup is stripped into lines, one per block element.  Elements that never hold
the article (menus, footers, forms, scripts, adverts, notices, comments and so on,
told by tag, role, class or id) leave blank lines behind.  Text lengths are summed
over a sliding window of lines, links not counted.  The text surges where a window
gains enough of it and dives where the window runs empty; everything between the two
points is kept, short lines included.  Stretches that only removed elements separate
count as one, so a short paragraph between two adverts stays.  Lines of an ``article`` or ``main`` element
surge at the first character, so a short article is not missed, and when a page has
such an element, stretches without any of its lines are left out.

A null or empty page gives an empty text.  Character references are decoded, white
space in a line becomes one space, and lines are joined by one space.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_library
from .common import per_text, table, text_or_empty

WINDOW = 3
SURGE = 80
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset("head title script style noscript template nav footer aside form button select textarea "
                    "iframe object svg canvas dialog menu audio video".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu form".split())
NAMES = frozenset("ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner "
                  "cookie cookies consent gdpr notice notices alert newsletter subscribe subscription signup sidebar "
                  "menu nav navbar navigation breadcrumb breadcrumbs header masthead footer comment comments disqus "
                  "replies respond share sharing social related recommended popup modal overlay widget toolbar "
                  "pagination login".split())
OUTER = frozenset(("html", "body", "main"))
CONTENT = frozenset(("article", "main"))
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _is_boilerplate(tag: str, attributes: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in DROPPED or (tag == "header" and not in_article):
        return True
    if tag in OUTER or re.fullmatch(r"h[1-6]", tag):
        return False
    for name, value in attributes:
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ROLES):
            return True
        if name in ("class", "id") and value:
            if any(w.lower() in NAMES for w in _WORDS.findall(value)):
                return True
    return False


class _Lines(HTMLParser):
    """Collects (text, length without links, inside an article) for each line."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.plain = self.links = self.content = self.depth = 0
        self.dropped = ""

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.plain, self.content > 0))
        self.parts, self.plain = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.dropped:
            self.depth += tag == self.dropped
            return
        if tag not in INLINE:
            self.end_line()
        if tag not in VOID and _is_boilerplate(tag, attrs, self.content > 0):
            self.end_line()
            self.lines += [("", 0, False)] * WINDOW
            self.dropped, self.depth = tag, 1
            return
        self.links += tag == "a"
        self.content += tag in CONTENT

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.dropped:
            self.depth -= tag == self.dropped
            if not self.depth:
                self.dropped = ""
            return
        if tag not in INLINE:
            self.end_line()
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in CONTENT:
            self.content = max(0, self.content - 1)

    def handle_data(self, data: str) -> None:
        if not self.dropped:
            self.parts.append(data)
            if not self.links:
                self.plain += len(data.strip())


def _join_stretches(stretches: list[tuple[int, int]], lines: list[tuple[str, int, bool]]) -> list[tuple[int, int]]:
    """Stretches as one where only removed elements, which leave blank lines, lie between them."""
    joined = []
    for a, b in stretches:
        if joined and not any(text for text, _, _ in lines[joined[-1][1]:a]):
            a = joined.pop()[0]
        joined.append((a, b))
    return joined


def text_between(lines: list[tuple[str, int, bool]]) -> str:
    """The text from each surge to the following dive of the line distribution."""
    weights = [max(n, content) for _, n, content in lines] + [0] * WINDOW
    has_content = any(content for _, _, content in lines)
    window = sum(weights[:WINDOW])
    stretches, start = [], None
    for i in range(len(lines)):
        if start is None and window and weights[i]:
            start = i
        if start is not None and not window:
            stretches.append((start, i))
            start = None
        window += weights[i + WINDOW] - weights[i] if i + WINDOW < len(weights) else -weights[i]
    if start is not None:
        stretches.append((start, len(lines)))
    stretches = _join_stretches(stretches, lines)
    totals = [sum(weights[a:b]) for a, b in stretches]
    kept = [(a, b) for (a, b), total in zip(stretches, totals)
            if (any(line[2] for line in lines[a:b]) if has_content else total >= min(SURGE, max(totals)))]
    return " ".join(text for a, b in kept for text, _, content in lines[a:b] if text and (content or not has_content))


def main_text(html: str) -> str:
    """The article of one page."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return text_between(parser.lines)


def extract_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """``pages`` with the main text of each page's whole markup."""
    ship_library(pages.sparkSession)
    return pages.withColumn(output, per_text(main_text, "string", text_or_empty(html)))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, main text and its length in characters, for every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
